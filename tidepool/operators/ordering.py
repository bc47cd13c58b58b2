"""Order statistics without a single-task global sort.

A global ``row_number()`` or ``orderBy().limit()`` over facts runs in one task. These helpers find the row at a given
position of an ordering in three distributed steps: count rows per bucket (a prefix of the ordering), take running
totals over the small bucket table, then order only the rows of the one bucket that holds the position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kth_key(df: DataFrame, order_cols: list[str], position: Column, bucket_cols: list[Column]) -> DataFrame:
    """One-row DataFrame ``(kth)``: the struct of ``order_cols`` at 0-based ``position`` of the ascending ordering.

    ``position`` is an expression over the one-row aggregate of ``df`` with column ``n`` (its row count).
    ``bucket_cols`` must be monotone in the ordering (for instance a prefix of the first sort column), so every
    bucket holds a contiguous run of positions. Empty when the position is out of range.
    """
    keyed = df.select(*[c.alias(f"_b{i}") for i, c in enumerate(bucket_cols)], *order_cols)
    bnames = [f"_b{i}" for i in range(len(bucket_cols))]
    counts = keyed.groupBy(*bnames).agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(running), F.lit(0)))
    total = counts.agg(F.sum("_cnt").alias("n")).select(position.alias("_pos"))
    target = (counts.crossJoin(F.broadcast(total))
              .where((F.col("_pos") >= F.col("_before")) & (F.col("_pos") < F.col("_before") + F.col("_cnt")))
              .select(*bnames, (F.col("_pos") - F.col("_before")).alias("_offset")))
    in_bucket = keyed.join(F.broadcast(target), bnames, "inner")
    ranked = in_bucket.withColumn("_rn", F.row_number().over(Window.orderBy(*order_cols)) - 1)
    return ranked.where(F.col("_rn") == F.col("_offset")).select(F.struct(*order_cols).alias("kth"))


def before_position(df: DataFrame, order_cols: list[str], position: Column, bucket_cols: list[Column],
                    flag: str) -> DataFrame:
    """``df`` plus Boolean ``flag``: true for the rows that come before 0-based ``position`` in the ordering.

    The order columns must identify a row. When the position is at or past the end, every row is flagged.
    """
    kth = kth_key(df, order_cols, position, bucket_cols)
    # kth holds at most one row, so this outer join against it only appends a column.
    joined = df.join(F.broadcast(kth), how="left")
    key = F.struct(*[F.col(c) for c in order_cols])
    return joined.withColumn(flag, F.coalesce(key < F.col("kth"), F.lit(True))).drop("kth")
