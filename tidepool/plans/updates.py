"""Daily update of the published feature table from newly landed logs alone.

Three tables carry the state from run to run: the counts of every pool-day, the exported features, both kept by date, and
the *tails*, each pool's last rows with the totals of all rows before them. A window of seven rows and a target seven rows
ahead never reach past a tail, so a run reads the logs of the days that new logs fall on, the tails, and the exported
dates that it compares and rewrites. Only a pool whose late logs reach back beyond its tail is computed from all its counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import features, metrics, pools
from tidepool.plans import jobs
from tidepool.plans.context import ChainData
from tidepool.sources import dated, files

# Rows whose features a changed row can reach in either direction, and the rows that a tail keeps.
REACH = 7
TAIL = 4 * REACH

COUNTS, FEATURES, TAILS = "pool_counts", "pool_features_by_date", "pool_tails"
COUNT_COLUMNS = ["pool_address", "date", "tx_count", "unique_users"]


def pool_tails(rows: DataFrame) -> DataFrame:
    """Per pool its last rows, and the rows, swaps and first date of all before them.

    ``rows`` are consecutive pool-days up to each pool's last, with the totals before the first of them in
    ``rows_before``, ``swaps_before`` and ``first_date``.
    """
    place = F.row_number().over(Window.partitionBy("pool_address").orderBy(F.desc("date")))
    old = F.col("_place") > TAIL
    return rows.withColumn("_place", place).groupBy("pool_address").agg(
        (F.min("rows_before") + F.count_if(old)).alias("rows_before"),
        (F.min("swaps_before") + F.coalesce(F.sum(F.when(old, F.col("tx_count"))), F.lit(0))).alias("swaps_before"),
        F.min("first_date").alias("first_date"),
        F.array_sort(F.collect_list(F.when(~old, F.struct("date", "tx_count", "unique_users")))).alias("tail"))


def from_start(counts: DataFrame) -> DataFrame:
    """All rows of some pools, before which there are none."""
    first = F.min("date").over(Window.partitionBy("pool_address"))
    return counts.select(*COUNT_COLUMNS, F.lit(0).cast("long").alias("rows_before"),
                         F.lit(0).cast("long").alias("swaps_before"), first.alias("first_date"))


def continued_features(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """Export features of pool-days that continue earlier ones, for all rows that have their full windows in ``rows``."""
    rolled = features.export_rolling(rows).withColumns({
        "_whole": (F.col("rows_before") == 0) | (F.col("day_number") > REACH),
        "tx_count_cumulative": F.col("tx_count_cumulative") + F.col("swaps_before"),
        "day_number": (F.col("day_number") + F.col("rows_before")).cast("int"),
        "days_since_start": F.datediff("date", "first_date").cast("int")})
    return features.describe_export(rolled.where("_whole"), dims)


def differs(new: str, old: str, columns: list[tuple[str, str]]) -> Column:
    """Whether any column of two struct columns differs; NULL equals NULL, and doubles may differ by rounding."""
    changed = F.lit(False)
    for name, kind in columns:
        a, b = F.col(f"{new}.{name}"), F.col(f"{old}.{name}")
        same = a.eqNullSafe(b)
        if kind == "double":
            same = same | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        changed = changed | ~same
    return changed


def start_feature_table(data: ChainData, out: str) -> None:
    """Export the features of all logs in ``data`` as the first version of the table under ``out``."""
    counts = files.stage(data.daily_metrics, f"{out}/first_counts")
    dims = _dimension(data, counts)
    dated.write_dates(counts, out, COUNTS)
    dated.write_dates(features.export_features(counts, dims), out, FEATURES)
    tails = pool_tails(from_start(counts)).join(dims.select("pool_address", F.lit(True).alias("exported")), "pool_address", "left")
    files.publish_version(tails, out, TAILS)


def _dimension(data: ChainData, active: DataFrame) -> DataFrame:
    return pools.enrich_pools(active.select("pool_address"), data.pool_contracts, data.tokens, data.constants)


def update_feature_table(data: ChainData, since, out: str) -> DataFrame:
    """Bring the feature table under ``out`` up to date with the logs landed from ``since`` on.

    Returns the rows that are new or changed, with ``change`` telling which, and publishes dated and latest copies of the
    whole table. The table then equals an export of all logs; running the same update again changes nothing.
    """
    spark, work = data.spark, f"{out}/updates/{files.new_run_id()}"
    landed = data.narrowed(F.col("landed_at") >= F.lit(since))
    touched = files.stage(landed.swaps.select("pool_address", "date").distinct(), f"{work}/touched")
    days = dated.dates_of(touched)
    stored = dated.read_dates(spark, out, COUNTS, days)

    # Distinct users can't be added up, so the touched pool-days are counted again, from the logs of their days only.
    again = data.on_days(min(days), max(days)).swaps if days else landed.swaps
    recounted = metrics.daily_pool_metrics(again.join(touched, ["pool_address", "date"], "left_semi"))
    changed = files.stage(recounted.select(*COUNT_COLUMNS).join(stored, COUNT_COLUMNS, "left_anti"), f"{work}/changed")
    days = dated.dates_of(changed)
    kept = dated.read_dates(spark, out, COUNTS, days).join(changed, ["pool_address", "date"], "left_anti")
    dated.write_dates(kept.unionByName(changed), out, COUNTS)

    rows = files.stage(_changed_runs(data, changed, out), f"{work}/rows")
    dims = files.stage(_dimension(data, changed), f"{work}/pools")
    fresh = files.stage(continued_features(rows, dims), f"{work}/fresh")
    columns = [(name, kind) for name, kind in fresh.dtypes if name not in ("pool_address", "date")]
    before = dated.read_dates(spark, out, FEATURES, dated.dates_of(fresh))
    old = before.select("pool_address", "date", F.struct(*[name for name, _ in columns]).alias("old"))
    compared = (fresh.select("pool_address", "date", F.struct(*[name for name, _ in columns]).alias("new"))
                .join(old, ["pool_address", "date"], "left"))
    change = F.when(F.col("old").isNull(), "new").when(differs("new", "old", columns), "changed")
    changes = files.stage(compared.withColumn("change", change).where("change IS NOT NULL")
                          .select("pool_address", "date", "new.*", "change"), f"{work}/changes")
    days = dated.dates_of(changes)
    kept = dated.read_dates(spark, out, FEATURES, days).join(changes, ["pool_address", "date"], "left_anti")
    dated.write_dates(kept.unionByName(changes.drop("change")), out, FEATURES)

    tails = files.read_version(spark, out, TAILS)
    renewed = pool_tails(rows).join(dims.select("pool_address", F.lit(True).alias("exported")), "pool_address", "left")
    files.publish_version(tails.join(changed, "pool_address", "left_anti").unionByName(renewed), out, TAILS)
    jobs.publish_feature_files(dated.read_dates(spark, out, FEATURES), out)
    return changes


def _changed_runs(data: ChainData, changed: DataFrame, out: str) -> DataFrame:
    """The last rows of each pool with changed counts, back to where no feature changes, with the totals before them."""
    spark = data.spark
    since = changed.groupBy("pool_address").agg(F.min("date").alias("_since"))
    tails = files.read_version(spark, out, TAILS).join(since, "pool_address")
    settled = F.size(F.filter("tail", lambda row: row["date"] < F.col("_since")))
    # A pool that could not be resolved before has no exported rows yet: all of them are due.
    near = F.coalesce("exported", F.lit(False)) & ((F.col("rows_before") == 0) | (settled >= 2 * REACH))
    known = tails.withColumn("_near", near)
    totals = known.where("_near").select("pool_address", "rows_before", "swaps_before", "first_date", "tail")
    held = totals.select("pool_address", F.inline("tail"))
    recent = (held.join(changed, ["pool_address", "date"], "left_anti").select(*COUNT_COLUMNS)
              .unionByName(changed.join(totals.select("pool_address"), "pool_address", "left_semi").select(*COUNT_COLUMNS)))
    first = F.least("first_date", F.min("date").over(Window.partitionBy("pool_address")))
    recent = (recent.join(totals.drop("tail"), "pool_address").withColumn("first_date", first)
              .select(*COUNT_COLUMNS, "rows_before", "swaps_before", "first_date"))
    far = known.where("NOT _near").select("pool_address")
    new = changed.join(tails, "pool_address", "left_anti")
    if not far.isEmpty():
        new = new.unionByName(dated.read_dates(spark, out, COUNTS).join(far, "pool_address", "left_semi"))
    return recent.unionByName(from_start(new))
