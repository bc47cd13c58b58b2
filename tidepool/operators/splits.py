"""Exact dataset splits: seeded random, by time, adaptive, and a trailing holdout.

Split sizes are exact (``floor(0.8 n)`` rows, ``floor(0.8 d)`` dates, ``ceil(0.1 n)`` rows). Row-count cut-offs are
found with :func:`tidepool.operators.ordering.before_position`, which orders only one bucket of rows; date cut-offs
rank the distinct dates, a table of one row per date.

The splits read their input several times (counts, the cut-off bucket, the rows themselves); jobs pass a staged
(written) table so the input is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ordering import before_position


def random_split(df: DataFrame, seed: int, share: float = 0.8, keys=("pool_address", "date"),
                 flag: str = "is_train") -> DataFrame:
    """Flag a seeded pseudo-random ``floor(share * n)`` rows; the same seed gives the same rows.

    Rows are ordered by a 64-bit hash of the seed and the key; its top 12 bits bucket the ordering.
    """
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]))
    position = F.floor(F.col("n") * F.lit(share))
    out = before_position(keyed, ["_h", *keys], position, [F.shiftright(F.col("_h"), 52)], flag)
    return out.drop("_h")


def temporal_split(df: DataFrame, share: float = 0.8, split_col: str = "split") -> DataFrame:
    """``train`` for rows on the first ``floor(share * d)`` of the ``d`` distinct dates (all when that is 0)."""
    dates = df.select("date").distinct()
    ranked = dates.withColumn("_rank", F.row_number().over(Window.orderBy("date")))
    cut = ranked.agg(F.floor(F.count(F.lit(1)) * F.lit(share)).alias("_k"), F.count(F.lit(1)).alias("_d"))
    labelled = ranked.crossJoin(F.broadcast(cut)).select(
        "date", F.when((F.col("_k") == 0) | (F.col("_rank") <= F.col("_k")), "train").otherwise("test")
        .alias(split_col), "_d")
    return df.join(labelled, "date").drop("_d")


def adaptive_split(df: DataFrame, min_dates: int = 7, share: float = 0.8, split_col: str = "split") -> DataFrame:
    """By date when there are at least ``min_dates`` dates, else the first ``floor(share * n)`` rows by
    ``(date, pool_address)``."""
    by_date = temporal_split(df, share, "_by_date")
    by_row = before_position(by_date, ["date", "pool_address"], F.floor(F.col("n") * F.lit(share)),
                             [F.col("date"), F.substring("pool_address", 1, 4)], "_first_rows")
    n_dates = df.agg(F.count_distinct("date").alias("_n_dates"))
    out = by_row.crossJoin(F.broadcast(n_dates))
    row_split = F.when(F.col("_first_rows"), "train").otherwise("test")
    return (out.withColumn(split_col, F.when(F.col("_n_dates") >= min_dates, F.col("_by_date")).otherwise(row_split))
            .drop("_by_date", "_first_rows", "_n_dates"))


def tail_holdout(df: DataFrame, share: float = 0.1, order=("date", "pool_address"),
                 flag: str = "is_validation") -> DataFrame:
    """Flag the last ``ceil(share * n)`` rows by ``order`` as validation rows."""
    position = F.col("n") - F.ceil(F.col("n") * F.lit(share))
    out = before_position(df, list(order), position, [F.col(order[0])], "_train")
    return out.withColumn(flag, ~F.col("_train")).drop("_train")


def dense_ids(keys: DataFrame, key: str, id_col: str, prefix_len: int = 6) -> DataFrame:
    """Number the distinct values of ``key`` from 0 in ascending order, with no gaps.

    Values are bucketed by a text prefix; bucket sizes are summed in order over the small bucket table, and each row
    adds its number within its bucket, so no task holds all keys.
    """
    distinct = keys.select(key).distinct().withColumn("_bucket", F.substring(key, 1, prefix_len))
    counts = distinct.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    counts = counts.withColumn("_offset", F.coalesce(
        F.sum("_cnt").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    numbered = distinct.join(F.broadcast(counts.select("_bucket", "_offset")), "_bucket")
    return numbered.select(key, (F.col("_offset") + within).cast("int").alias(id_col))
