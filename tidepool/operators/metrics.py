"""Per pool-day activity aggregates.

Both user measures are exact distinct counts. Spark plans a distinct count as two aggregation stages keyed first by
``(pool, date, value)``, so a pool holding a third of all swaps still spreads over many tasks before the small final
per-group merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.dates import day_sequence


def daily_pool_metrics(swaps: DataFrame) -> DataFrame:
    """Per ``(pool_address, date)``: swaps, and distinct addresses among senders and recipients taken together.

    Each swap becomes two rows (sender at position 0, recipient at 1) in one pass over the swaps.
    """
    parts = swaps.select("pool_address", "date", F.posexplode(F.array("sender", "recipient")).alias("_pos", "_addr"))
    return parts.groupBy("pool_address", "date").agg(
        F.count_if(F.col("_pos") == 0).cast("bigint").alias("tx_count"),
        F.count_distinct("_addr").cast("bigint").alias("unique_users"))


def daily_tx_metrics(swaps: DataFrame) -> DataFrame:
    """Per ``(pool_address, date)``: swaps, and distinct transaction hashes (the dense dialect's user measure)."""
    return swaps.groupBy("pool_address", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("tx_count"),
        F.count_distinct("tx_hash").cast("bigint").alias("unique_users"))


def fill_missing_days(metrics: DataFrame) -> DataFrame:
    """A zero row for every absent date between each pool's own first and last date."""
    spans = metrics.groupBy("pool_address").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    grid = spans.select("pool_address", F.explode(day_sequence(F.col("_lo"), F.col("_hi"))).alias("date"))
    filled = grid.join(metrics, ["pool_address", "date"], "left")
    return filled.select(
        "pool_address", "date",
        F.coalesce("tx_count", F.lit(0)).cast("bigint").alias("tx_count"),
        F.coalesce("unique_users", F.lit(0)).cast("bigint").alias("unique_users"))


# Amounts are added in groups of 15 digits, whose sums fit a 38-digit decimal for any number of swaps.
GROUP_DIGITS, GROUPS = 15, 6


def group_sums(amount: Column) -> Column:
    """Sums of each group of digits, the lowest first, over the absolute values of base-10 integers of up to 90 digits."""
    digits = F.lpad(F.regexp_replace(amount, "^[+-]", ""), GROUPS * GROUP_DIGITS, "0")
    return F.array(*[F.sum(F.substring(digits, k * GROUP_DIGITS + 1, GROUP_DIGITS).cast("decimal(15,0)")).cast("decimal(38,0)")
                     for k in reversed(range(GROUPS))])


def sum_text(sums: str) -> Column:
    """The exact total, as text, of sums made by ``group_sums``: each group hands what exceeds its digits to the next."""
    base = F.lit(10 ** GROUP_DIGITS).cast("decimal(38,0)")

    def add(state: Column, group: Column) -> Column:
        total = (state["carry"] + group).cast("decimal(38,0)")
        rest = total % base
        # The remainder is taken off first: a rounded quotient could be one too high.
        return F.struct(((total - rest) / base).cast("decimal(38,0)").alias("carry"), F.concat(
            F.lpad(rest.cast("decimal(15,0)").cast("string"), GROUP_DIGITS, "0"), state["text"]).alias("text"))

    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("carry"), F.lit("").alias("text"))
    whole = F.aggregate(sums, start, add, lambda state: F.concat(state["carry"].cast("string"), state["text"]))
    return F.regexp_replace(whole, "^0+(?=.)", "")


def daily_pool_volume(swaps: DataFrame) -> DataFrame:
    """Traded raw units of both tokens per pool and day; every swap counts with the size of its amounts."""
    sums = swaps.groupBy("pool_address", "date").agg(group_sums(F.col("amount0")).alias("_0"), group_sums(F.col("amount1")).alias("_1"))
    return sums.select("pool_address", "date", sum_text("_0").alias("volume_token0"), sum_text("_1").alias("volume_token1"))


def audit_stored_metrics(stored: DataFrame, counted: DataFrame) -> DataFrame:
    """Stored against recomputed pool-day counts on the days that both tables cover, with a status for each."""
    counts = ["tx_count", "unique_users"]
    sides = [df.select("pool_address", "date", *[F.col(c).alias(f"{side}_{c}") for c in counts])
             for side, df in (("stored", stored), ("counted", counted))]
    covers = [df.agg(F.min("date").alias("lo"), F.max("date").alias("hi")) for df in sides]
    both = covers[0].unionByName(covers[1]).agg(F.max("lo").alias("_lo"), F.min("hi").alias("_hi"))
    same = (F.col("stored_tx_count") == F.col("counted_tx_count")) & (
        F.col("stored_unique_users") == F.col("counted_unique_users"))
    status = (F.when(F.col("counted_tx_count").isNull(), "only_stored").when(F.col("stored_tx_count").isNull(), "only_counted")
              .when(same, "equal").otherwise("different"))
    return (sides[0].join(sides[1], ["pool_address", "date"], "full").crossJoin(F.broadcast(both))
            .where(F.col("date").between(F.col("_lo"), F.col("_hi")))
            .select("pool_address", "date", "stored_tx_count", "counted_tx_count", "stored_unique_users",
                    "counted_unique_users", status.alias("status")))


def swaps_per_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("swaps"))
