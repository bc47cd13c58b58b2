"""Reports over swaps, daily metrics and feature tables: top-k lists, lookups, divisions, summaries, mixes.

Top-k lists use ``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k followed by one small merge.
Global scalars (the latest date, the number of dates, totals) are one-row aggregates joined back as broadcasts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import labels
from tidepool.functions.dates import day_sequence
from tidepool.operators import features


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited result from 1 (the result holds at most k rows)."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_pools_by_swaps(swaps: DataFrame, pools: DataFrame, k: int = 5, day=None) -> DataFrame:
    """The ``k`` busiest pools with swaps, distinct senders-or-recipients and a name (the address when unresolved)."""
    s = swaps if day is None else swaps.where(F.col("date") == F.lit(day).cast("date"))
    order = [F.col("swaps").desc(), F.col("pool_address")]
    top = s.groupBy("pool_address").agg(F.count(F.lit(1)).alias("swaps")).orderBy(*order).limit(k)
    # Only the k busiest pools need their exact number of users.
    users = (s.join(top, "pool_address", "left_semi")
             .select("pool_address", F.explode(F.array("sender", "recipient")).alias("_addr"))
             .groupBy("pool_address").agg(F.count_distinct("_addr").alias("unique_users")))
    top = top.join(users, "pool_address")
    names = pools.select("pool_address", F.concat_ws("/", "token0_symbol", "token1_symbol").alias("_name"))
    top = top.join(names, "pool_address", "left").withColumn(
        "pool_name", F.coalesce(F.col("_name"), F.col("pool_address")))
    return _ranked(top, order).select("rank", "pool_address", "pool_name", "swaps", "unique_users")


def top_pools_trailing(metrics: DataFrame, as_of=None, days: int = 7, k: int = 100) -> DataFrame:
    """Pools with the largest summed count over ``[as_of - days, as_of]`` (``days + 1`` dates)."""
    if as_of is None:
        bound = metrics.agg(F.max("date").alias("_as_of"))
    else:
        bound = metrics.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of"))
    rows = metrics.crossJoin(F.broadcast(bound)).where(
        (F.col("date") >= F.date_sub(F.col("_as_of"), days)) & (F.col("date") <= F.col("_as_of")))
    totals = rows.groupBy("pool_address").agg(F.sum("tx_count").cast("bigint").alias("total_txs"))
    order = [F.col("total_txs").desc(), F.col("pool_address")]
    return _ranked(totals.orderBy(*order).limit(k), order).select("rank", "pool_address", "total_txs")


def pools_on_latest_date(features: DataFrame) -> DataFrame:
    """Pools with a row on the table's global latest date, with that row's fields and the number of such pools."""
    latest = features.agg(F.max("date").alias("date"))
    rows = features.join(F.broadcast(latest), "date", "left_semi")
    total = rows.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return rows.crossJoin(F.broadcast(total)).select(
        "pool_address", "date", "pool_name", "token0_symbol", "token1_symbol", "fee_percentage", "pool_type",
        "tx_count", "total")


def pool_history(features: DataFrame, address: str) -> DataFrame:
    """One pool's rows in date order, named from its earliest row."""
    one = features.where(F.col("pool_address") == address)
    first_name = F.min_by("pool_name", "date").over(Window.partitionBy("pool_address"))
    return one.select("pool_address", first_name.alias("pool_name"), "date", "tx_count", "unique_users",
                      "tx_count_cumulative").orderBy("date")


def complete_pools(features: DataFrame) -> DataFrame:
    """Relational division: pools with a row on every date that occurs in the table."""
    n_dates = features.agg(F.count_distinct("date").cast("bigint").alias("days"))
    per_pool = features.groupBy("pool_address").agg(F.count_distinct("date").cast("bigint").alias("_days"))
    return (per_pool.crossJoin(F.broadcast(n_dates)).where(F.col("_days") == F.col("days"))
            .select("pool_address", "days"))


def pool_gap_report(metrics: DataFrame) -> DataFrame:
    """Per pool: active span, active days, missing days and the longest run of consecutive missing days."""
    w = Window.partitionBy("pool_address").orderBy("date")
    gaps = metrics.select("pool_address", "date",
                          (F.datediff(F.col("date"), F.lag("date").over(w)) - 1).alias("_gap"))
    per = gaps.groupBy("pool_address").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"))
    missing = (F.datediff("last_date", "first_date") + 1 - F.col("active_days")).cast("bigint")
    return per.select("pool_address", "first_date", "last_date", "active_days", missing.alias("missing_days"),
                      "longest_gap")


def user_retention(swaps: DataFrame) -> DataFrame:
    """Per pool and week of first use, how many of its users took part again in each later week, weeks without any included.

    Senders and recipients are users. Weeks begin on Monday and run up to the week of the latest swap of all pools.
    """
    week = F.trunc("date", "week").alias("week")
    seen = swaps.where("date IS NOT NULL").select("pool_address", week, F.explode(F.array("sender", "recipient")).alias("user"))
    first = F.min("week").over(Window.partitionBy("pool_address", "user"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = seen.distinct().withColumn("cohort_week", first).groupBy("pool_address", "cohort_week", later).count()
    # A cohort has one count a week, so its counts fit a map.
    cohorts = active.groupBy("pool_address", "cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("weeks_later", "count"))).alias("_active"))
    last = swaps.agg(F.trunc(F.max("date"), "week").alias("_last"))
    weeks = F.sequence(F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int"))
    rows = cohorts.crossJoin(F.broadcast(last)).withColumn("weeks_later", F.explode(weeks))
    return rows.select("pool_address", "cohort_week", "weeks_later", F.col("_active")[F.lit(0)].alias("cohort_users"),
                       F.coalesce(F.try_element_at("_active", F.col("weeks_later")), F.lit(0)).alias("active_users"))


def token_daily_activity(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Per token and date: swaps summed over the resolved pools holding it, and the number of such pools."""
    joined = metrics.join(pools.select("pool_address", "token0", "token1", "token0_symbol", "token1_symbol"),
                          "pool_address")
    # A pool whose two tokens are equal counts once for that token (equal addresses carry equal symbols).
    sides = F.array_distinct(F.array(F.struct(F.col("token0").alias("t"), F.col("token0_symbol").alias("s")),
                                     F.struct(F.col("token1").alias("t"), F.col("token1_symbol").alias("s"))))
    per_side = joined.select("pool_address", "date", "tx_count", F.explode(sides).alias("_side"))
    return per_side.groupBy(F.col("_side.t").alias("token_address"), "date").agg(
        F.min(F.col("_side.s")).alias("symbol"),
        F.sum("tx_count").cast("bigint").alias("swaps"),
        F.count_distinct("pool_address").cast("bigint").alias("pools"))


def daily_activity_by_pool_type(metrics: DataFrame, classified: DataFrame) -> DataFrame:
    """Per date and pool type: swaps, active pools, summed users and the type's share of the date's swaps."""
    typed = metrics.join(classified, "pool_address", "left").withColumn(
        "pool_type", F.coalesce(F.col("pool_type"), F.lit("unresolved")))
    per = typed.groupBy("date", "pool_type").agg(
        F.sum("tx_count").cast("bigint").alias("swaps"),
        F.count(F.lit(1)).cast("bigint").alias("active_pools"),
        F.sum("unique_users").cast("bigint").alias("user_sum"))
    day_total = F.sum("swaps").over(Window.partitionBy("date"))
    return per.withColumn("share", F.lit(100.0) * F.col("swaps") / day_total)


def value_distribution(df: DataFrame, labels: dict[str, tuple[str, ...]]) -> DataFrame:
    """Count and percentage of each listed label per column; unused labels appear with zero; NULLs count in n."""
    spark = df.sparkSession
    listed = spark.createDataFrame([(c, lab) for c, labs in labels.items() for lab in labs],
                                   "column_name string, label string")
    cols = list(labels)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string")
                                                  .alias("label")) for c in cols])).alias("_v")).select("_v.*")
    counts = long.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("rows"))
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    out = listed.join(counts, ["column_name", "label"], "left").crossJoin(F.broadcast(n))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return out.select("column_name", "label", rows.alias("rows"),
                      F.when(F.col("_n") > 0, F.lit(100.0) * rows / F.col("_n")).alias("percentage"))


def exact_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact median of an integer column per group, from a histogram of its values.

    The histogram (one row per group and distinct value) is a partial aggregate, so no task holds a group's values;
    running counts over it locate the two middle positions, whose values are averaged.
    """
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value)
    hist = hist.select(*keys, value, F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                       F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"))
    lower = F.floor((F.col("_total") + 1) / 2)
    upper = F.floor(F.col("_total") / 2) + 1
    picks = hist.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lower, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= upper, F.col(value))).alias("_hi"))
    return picks.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias(out))


def dataset_summary(df: DataFrame, by: str | None = "split") -> DataFrame:
    """Rows, pools, days, date range, mean and median count: whole table as ``all``, and per ``by`` value."""
    scoped = df.withColumn("scope", F.lit("all"))
    if by is not None:
        scoped = scoped.unionByName(df.withColumn("scope", F.col(by)))
    stats = scoped.groupBy("scope").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("pool_address").cast("bigint").alias("pools"),
        F.count_distinct("date").cast("bigint").alias("days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("tx_count").alias("mean_tx_count"))
    medians = exact_median(scoped, ["scope"], "tx_count", "median_tx_count")
    return stats.join(medians, "scope").select("scope", "rows", "pools", "days", "first_date", "last_date",
                                              "mean_tx_count", "median_tx_count")


def calendar_coverage(rows: DataFrame, start_col: Column, end_col: Column, bounds: DataFrame) -> DataFrame:
    """Every date of ``[start, end]`` with swaps and distinct pools of ``rows`` that day (0 when none)."""
    cal = bounds.select(F.explode(day_sequence(start_col, end_col)).alias("date"))
    per = rows.groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("swaps"),
                                   F.count_distinct("pool_address").cast("bigint").alias("pools"))
    out = cal.join(per, "date", "left")
    swaps = F.coalesce("swaps", F.lit(0)).cast("bigint")
    return out.select("date", swaps.alias("swaps"), F.coalesce("pools", F.lit(0)).cast("bigint").alias("pools"),
                      (swaps > 0).alias("has_data"))


def top_pairs_by_days(df: DataFrame, k: int = 10) -> DataFrame:
    """Pool names with the most rows, with their mean count."""
    per = df.groupBy("pool_name").agg(F.count(F.lit(1)).cast("bigint").alias("days"),
                                      F.avg("tx_count").alias("mean_tx_count"))
    order = [F.col("days").desc(), F.col("pool_name")]
    return _ranked(per.orderBy(*order).limit(k), order)


def top_pairs_by_volume(df: DataFrame, k: int = 5) -> DataFrame:
    """Count, mean (one place) and sum of ``tx_count`` per pool name, largest sum first."""
    per = df.groupBy("pool_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                      F.bround(F.avg("tx_count"), 1).alias("mean_tx_count"),
                                      F.sum("tx_count").cast("bigint").alias("total_tx_count"))
    order = [F.col("total_tx_count").desc(), F.col("pool_name")]
    return _ranked(per.orderBy(*order).limit(k), order)


def distinct_token_pairs(df: DataFrame) -> DataFrame:
    """Distinct unordered symbol pairs of the pool names that contain ``/``, with how many rows carry each."""
    named = df.where(F.col("pool_name").contains("/"))
    pair = F.array_sort(F.split(F.col("pool_name"), "/", -1))
    return named.groupBy(F.array_join(pair, "/").alias("token_pair")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct("pool_address").cast("bigint").alias("pools"))


def impostor_tokens(tokens: DataFrame, listed: DataFrame, pools: DataFrame, swaps: DataFrame) -> DataFrame:
    """Tokens with the symbol of a listed token at another address, and the pools and swaps that they can mislead.

    ``listed`` has the known tokens' ``token`` (address) and ``symbol``. Symbols compare without outer spaces and the case of
    A to Z. A pool is mislabelled where the label by symbol takes it for a pair of stablecoins.
    """
    def plain(symbol: str) -> Column:
        return F.translate(F.trim(symbol), ascii_lowercase, ascii_uppercase)

    names = listed.groupBy(plain("symbol").alias("_plain")).agg(F.min("symbol").alias("listed_symbol"))
    found = (tokens.select("token_address", "symbol", F.lower("token_address").alias("token"), plain("symbol").alias("_plain"))
             .distinct().join(F.broadcast(names), "_plain")
             .join(F.broadcast(listed.select("token")), "token", "left_anti"))
    labelled = features.describe_pools(pools).withColumn(
        "_stable", labels.pair_type_by_symbol(F.col("token0_symbol"), F.col("token1_symbol")) == "stable_stable")
    sides = labelled.select("pool_address", "_stable", F.explode(F.array_distinct(F.array("token0", "token1"))).alias("token"))
    sides = sides.join(found.select("token"), "token", "left_semi")
    counts = swaps.groupBy("pool_address").agg(F.count(F.lit(1)).alias("_swaps"))
    held = sides.join(counts, "pool_address", "left").groupBy("token").agg(
        F.count(F.lit(1)).alias("pools"), F.sum("_swaps").alias("tx_count"), F.count_if("_stable").alias("mislabelled_pools"))
    return found.join(held, "token", "left").select(
        "token_address", "symbol", "listed_symbol",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pools", "tx_count", "mislabelled_pools")])
