"""Rolling pool-day features in the three dialects: ``export``, ``dense`` and ``sql``.

All windows share ``partitionBy(pool_address).orderBy(date)``, so Spark shuffles and sorts once for every frame.
Frames count rows, not days. Inputs are already aggregated to one row per pool-day, so a partition holds one row per
active day of a pool however busy that pool is.

Deviations are computed from exact integer sums: ``n * sum(c^2) - sum(c)^2`` is an exact BIGINT, so a deviation that
lands on a label boundary (0 or 2) is the same on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import labels as lb

POOL = "pool_address"


def pool_window():
    return Window.partitionBy(POOL).orderBy("date")


def trailing(n: int):
    return pool_window().rowsBetween(-(n - 1), 0)


def _moments(c: Column, frame):
    n = F.count(c).over(frame)
    s1 = F.sum(c).over(frame)
    s2 = F.sum(c * c).over(frame)
    return n, s1, s2


def population_std(c: Column, frame) -> Column:
    n, s1, s2 = _moments(c, frame)
    return F.sqrt((n * s2 - s1 * s1).cast("double") / (n * n).cast("double"))


def sample_std(c: Column, frame) -> Column:
    """Sample deviation; NULL for a single row."""
    n, s1, s2 = _moments(c, frame)
    return F.when(n > 1, F.sqrt((n * s2 - s1 * s1).cast("double") / (n * (n - 1)).cast("double")))


def forward_targets(c: Column, horizons=(3, 7)) -> list[Column]:
    """``target_tx_{h}d_ahead`` (count ``h`` rows ahead) and ``target_tx_{h}d_avg_ahead`` (mean of the next ``h``)."""
    out = []
    for h in horizons:
        ahead = pool_window().rowsBetween(1, h)
        complete = F.count(c).over(ahead) == h
        out.append(F.lead(c, h).over(pool_window()).cast("bigint").alias(f"target_tx_{h}d_ahead"))
        out.append(F.when(complete, F.avg(c).over(ahead)).alias(f"target_tx_{h}d_avg_ahead"))
    return out


def export_rolling(metrics: DataFrame) -> DataFrame:
    """The export dialect's window columns over ``(pool_address, date, tx_count, ...)``.

    Population deviation, 0 until seven rows exist; calendar days since the first date; growth 0 after a zero.
    """
    c = F.col("tx_count")
    w = pool_window()
    prev = F.lag(c).over(w)
    first_date = F.min("date").over(Window.partitionBy(POOL))
    return metrics.select(
        "*",
        F.avg(c).over(trailing(3)).alias("tx_count_3d_avg"),
        F.avg(c).over(trailing(7)).alias("tx_count_7d_avg"),
        F.when(F.count(c).over(trailing(7)) >= 7, population_std(c, trailing(7))).otherwise(F.lit(0.0))
        .alias("tx_count_7d_std"),
        F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("tx_count_cumulative"),
        F.datediff(F.col("date"), first_date).cast("int").alias("days_since_start"),
        F.row_number().over(w).cast("int").alias("day_number"),
        F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise((c - prev) / prev).alias("tx_growth_rate"),
        *forward_targets(c),
    )


def describe_pools(df: DataFrame, dialect: str = "export") -> DataFrame:
    """Name, symbol defaults, fee and fee percentage from ``token0_symbol``, ``token1_symbol`` and ``fee_tier``.

    ``export``: a missing or empty symbol makes ``Unknown Pool`` and defaults to ``TOKEN0``/``TOKEN1``; fee 0 when
    missing. ``dense``: a missing symbol does the same; fee 500 when missing.
    """
    s0, s1 = F.col("token0_symbol"), F.col("token1_symbol")
    if dialect == "export":
        missing0 = s0.isNull() | (s0 == "")
        missing1 = s1.isNull() | (s1 == "")
        default_fee = 0
    else:
        missing0 = s0.isNull()
        missing1 = s1.isNull()
        default_fee = 500
    fee = F.coalesce(F.col("fee_tier"), F.lit(default_fee)).cast("int")
    return (df.withColumn("pool_name", F.when(missing0 | missing1, F.lit("Unknown Pool"))
                          .otherwise(F.concat(s0, F.lit("/"), s1)))
            .withColumn("token0_symbol", F.when(missing0, F.lit("TOKEN0")).otherwise(s0))
            .withColumn("token1_symbol", F.when(missing1, F.lit("TOKEN1")).otherwise(s1))
            .withColumn("fee", fee)
            .withColumn("fee_percentage", fee / F.lit(1_000_000.0)))


EXPORT_COLUMNS = [
    "pool_address", "date", "tx_count", "unique_users", "pool_name", "token0_symbol", "token1_symbol", "fee",
    "fee_percentage", "pool_type", "tx_count_3d_avg", "tx_count_7d_avg", "tx_count_7d_std", "tx_count_cumulative",
    "days_since_start", "day_number", "tx_growth_rate", "target_tx_3d_ahead", "target_tx_3d_avg_ahead",
    "target_tx_7d_ahead", "target_tx_7d_avg_ahead", "stablecoin_pair_type", "activity_level", "pool_maturity",
    "volatility_level",
]

ROLLING_COLUMNS = [
    "pool_address", "date", "tx_count", "tx_count_3d_avg", "tx_count_7d_avg", "tx_count_7d_std",
    "tx_count_cumulative", "days_since_start", "day_number", "tx_growth_rate", "target_tx_3d_ahead",
    "target_tx_3d_avg_ahead", "target_tx_7d_ahead", "target_tx_7d_avg_ahead",
]

LABEL_COLUMNS = [
    "pool_address", "date", "pool_name", "token0_symbol", "token1_symbol", "fee", "fee_percentage", "pool_type",
    "stablecoin_pair_type", "activity_level", "pool_maturity", "volatility_level",
]


def export_labels(df: DataFrame) -> DataFrame:
    """Pair type and the three binned levels of the export dialect."""
    return df.select(
        "*",
        lb.pair_type_by_symbol(F.col("token0_symbol"), F.col("token1_symbol")).alias("stablecoin_pair_type"),
        lb.activity_level(F.col("tx_count"), "export").alias("activity_level"),
        lb.pool_maturity(F.col("days_since_start"), "export").alias("pool_maturity"),
        lb.volatility_level(F.col("tx_count_7d_std"), F.col("tx_count_7d_avg"), "export").alias("volatility_level"))


def export_features(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """The 25-column export table: active pool-days of resolved pools with windows, targets and labels.

    The windows run before the dimension join so they see every row of a pool; the inner join then keeps resolved
    pools. Symbols are taken before defaults, so an empty symbol names the pool ``Unknown Pool``.
    """
    return describe_export(export_rolling(metrics.select(POOL, "date", "tx_count", "unique_users")), pools)


def describe_export(rolled: DataFrame, pools: DataFrame) -> DataFrame:
    """Pool-days with their windows, joined to their resolved pools and labelled: the columns of the export table."""
    dims = pools.select(POOL, "token0_symbol", "token1_symbol", "fee_tier", "pool_type")
    joined = rolled.join(dims, POOL)
    described = describe_pools(joined, "export")
    return export_labels(described).select(*EXPORT_COLUMNS)


def dense_rolling(metrics: DataFrame) -> DataFrame:
    """The dense dialect's windows over gap-filled rows.

    Sample deviation (0 for one row), row index from 0 as days since start, growth ``+Infinity`` after a zero and 0
    when both are zero, and forward targets whose missing tail is filled with the pool's last available value.
    """
    c = F.col("tx_count")
    w = pool_window()
    prev = F.lag(c).over(w)
    growth = (F.when(prev.isNull(), F.lit(0.0))
              .when(prev == 0, F.when(c == 0, F.lit(0.0)).when(c > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
              .otherwise((c - prev) / prev))
    base = metrics.select(
        "*",
        F.avg(c).over(trailing(3)).alias("tx_count_3d_avg"),
        F.avg(c).over(trailing(7)).alias("tx_count_7d_avg"),
        F.coalesce(sample_std(c, trailing(7)), F.lit(0.0)).alias("tx_count_7d_std"),
        F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("tx_count_cumulative"),
        (F.row_number().over(w) - 1).cast("int").alias("days_since_start"),
        F.row_number().over(w).cast("int").alias("day_number"),
        growth.alias("tx_growth_rate"),
        *forward_targets(c),
    )
    fill = w.rowsBetween(Window.unboundedPreceding, 0)
    for name in ("target_tx_3d_ahead", "target_tx_3d_avg_ahead", "target_tx_7d_ahead", "target_tx_7d_avg_ahead"):
        base = base.withColumn(name, F.last(name, ignorenulls=True).over(fill))
    return base


def dense_features(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """The 25-column dense table of stablecoin pools from per-day counts (``daily_tx_metrics`` rows).

    Absent days between a pool's first and last date are filled with zeros first. The pool dimension is optional per
    pool (left join); every row is typed ``stablecoin``.
    """
    from tidepool.operators.metrics import fill_missing_days

    filled = fill_missing_days(metrics)
    rolled = dense_rolling(filled)
    dims = pools.select(POOL, "token0_symbol", "token1_symbol", "fee_tier")
    joined = rolled.join(dims, POOL, "left")
    described = describe_pools(joined, "dense").withColumn("pool_type", F.lit("stablecoin"))
    labelled = described.select(
        "*",
        lb.pair_family(F.col("pool_name"), curated=False).alias("stablecoin_pair_type"),
        lb.activity_level(F.col("tx_count"), "dense").alias("activity_level"),
        lb.pool_maturity(F.col("days_since_start"), "dense").alias("pool_maturity"),
        lb.volatility_level(F.col("tx_count_7d_std"), F.col("tx_count_7d_avg"), "dense").alias("volatility_level"))
    return labelled.select(*EXPORT_COLUMNS)


VIEW_COLUMNS = [
    "pool_address", "date", "tx_count", "unique_users", "tx_count_7d_avg", "tx_count_3d_avg", "tx_count_7d_std",
    "tx_count_cumulative", "days_since_start", "tx_growth_rate", "token0_symbol", "token1_symbol", "fee_tier",
    "pool_type", "fee_percentage",
]


def view_rolling(metrics: DataFrame) -> DataFrame:
    """The relational view's windows: sample deviation (0 for one row), row number from 1, growth 0 after zero."""
    c = F.col("tx_count")
    w = pool_window()
    prev = F.lag(c).over(w)
    return metrics.select(
        "*",
        F.avg(c).over(trailing(7)).alias("tx_count_7d_avg"),
        F.avg(c).over(trailing(3)).alias("tx_count_3d_avg"),
        F.coalesce(sample_std(c, trailing(7)), F.lit(0.0)).alias("tx_count_7d_std"),
        F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("tx_count_cumulative"),
        F.row_number().over(w).cast("int").alias("days_since_start"),
        F.when(prev > 0, (c - prev) / prev).otherwise(F.lit(0.0)).alias("tx_growth_rate"),
    )


def pool_features_view(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """The 15-column relational view over resolved pool-days, with the fee as a percentage (3000 is 0.3)."""
    dims = pools.select(POOL, "token0_symbol", "token1_symbol", "fee_tier", "pool_type")
    joined = metrics.select(POOL, "date", "tx_count", "unique_users").join(dims, POOL)
    rolled = view_rolling(joined)
    return rolled.withColumn("fee_percentage", F.col("fee_tier") / F.lit(10_000.0)).select(*VIEW_COLUMNS)


def calendar_training_view(view: DataFrame, as_of=None, dated: DataFrame | None = None) -> DataFrame:
    """View rows from ``as_of - 37`` days with the count exactly seven calendar days later as the target.

    The lookup is a range frame of ``[7, 7]`` days over the same pool window, so it needs no self-join. ``as_of``
    defaults to the day after the latest date of ``dated`` (the daily metrics of all pools), else of the view.
    """
    day = F.unix_date(F.col("date"))
    seven_ahead = Window.partitionBy(POOL).orderBy(day).rangeBetween(7, 7)
    rows = view.withColumn("target_tx_7d_ahead", F.max("tx_count").over(seven_ahead).cast("bigint"))
    rows = rows.withColumn("target_tx_7d_avg_ahead", F.col("target_tx_7d_ahead").cast("double"))
    if as_of is None:
        cutoff = (dated if dated is not None else rows).agg(F.date_add(F.max("date"), 1).alias("_as_of"))
    else:
        cutoff = rows.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of"))
    rows = rows.crossJoin(F.broadcast(cutoff)).where(F.col("date") >= F.date_sub(F.col("_as_of"), 37))
    return rows.select(
        "pool_address", "date", "tx_count", "unique_users", "tx_count_7d_avg", "tx_count_3d_avg", "tx_count_7d_std",
        "tx_count_cumulative", "days_since_start", "tx_growth_rate", "fee_tier", "fee_percentage", "pool_type",
        "target_tx_7d_ahead", "target_tx_7d_avg_ahead")


def latest_pool_features(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Each resolved pool's own latest day with windows over its whole history, previous count and growth."""
    c = F.col("tx_count")
    w = pool_window()
    prev = F.lag(c).over(w)
    rows = metrics.select(POOL, "date", "tx_count", "unique_users").select(
        "*",
        F.avg(c).over(trailing(7)).alias("tx_count_7d_avg"),
        sample_std(c, trailing(7)).alias("tx_count_7d_std"),
        F.avg(c).over(trailing(3)).alias("tx_count_3d_avg"),
        F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("tx_count_cumulative"),
        prev.cast("bigint").alias("prev_tx_count"),
        F.when(prev > 0, (c - prev) / prev).otherwise(F.lit(0.0)).alias("tx_growth_rate"),
        F.max("date").over(Window.partitionBy(POOL)).alias("_latest"))
    latest = rows.where(F.col("date") == F.col("_latest"))
    dims = pools.select(POOL, "token0_symbol", "token1_symbol", "fee_tier", "pool_type")
    return latest.join(dims, POOL).select(
        "pool_address", "date", "tx_count", "unique_users", "tx_count_7d_avg", "tx_count_7d_std", "tx_count_3d_avg",
        "tx_count_cumulative", "prev_tx_count", "token0_symbol", "token1_symbol", "fee_tier", "pool_type",
        "tx_growth_rate")


def recent_pool_stats(metrics: DataFrame, address: str, n: int = 7) -> DataFrame:
    """One pool's last ``n`` rows with trailing statistics over its whole history (deviation NULL for one row).

    The address filter is on the partition column, so Catalyst pushes it below the window and the aggregate.
    """
    c = F.col("tx_count")
    w = pool_window()
    one = metrics.where(F.col(POOL) == address.lower()).select(POOL, "date", "tx_count", "unique_users")
    rows = one.select(
        "*",
        F.avg(c).over(trailing(7)).alias("tx_count_7d_avg"),
        sample_std(c, trailing(7)).alias("tx_count_7d_std"),
        F.avg(c).over(trailing(3)).alias("tx_count_3d_avg"),
        F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("tx_count_cumulative"),
        F.row_number().over(Window.partitionBy(POOL).orderBy(F.col("date").desc())).alias("_from_end"))
    return rows.where(F.col("_from_end") <= n).drop("_from_end")
