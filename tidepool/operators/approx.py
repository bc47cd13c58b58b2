"""Approximate distinct counts and quantiles for scale where exact ones cost too much.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each task builds a sketch per group and the shuffle
carries sketches, not values, so a pool holding a third of all swaps costs one sketch per task. Sketches of disjoint
block rings are unioned into the trailing windows, which keeps each estimate monotone in the window length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.graph import TIMEFRAMES

# log2 of the sketch's bucket count: relative standard error about 1.04 / sqrt(2^16) = 0.4%.
SKETCH_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_daily_users(swaps: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per pool-day: exact swaps and an HLL estimate of distinct senders and recipients together."""
    parts = swaps.select("pool_address", "date", F.posexplode(F.array("sender", "recipient")).alias("_pos", "_addr"))
    out = parts.groupBy("pool_address", "date").agg(
        F.count_if(F.col("_pos") == 0).cast("bigint").alias("tx_count"),
        F.hll_sketch_agg("_addr", lg_k).alias("_sketch"))
    return out.select("pool_address", "date", "tx_count",
                      F.hll_sketch_estimate("_sketch").cast("double").alias("approx_unique_users"))


def approx_activity_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per date: active pools and approximate 50th, 90th and 99th percentiles of their swap counts."""
    q = F.percentile_approx("tx_count", [0.5, 0.9, 0.99], accuracy)
    out = metrics.groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("pools"), q.alias("_q"))
    return out.select("date", "pools", *[F.col("_q")[i].cast("bigint").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))])


def approx_window_traders(swaps: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per trailing window and pool: exact swaps and an HLL estimate of distinct senders.

    Each swap falls in one ring (the shortest window holding it); ring sketches are built once and unioned into
    every longer window.
    """
    head = swaps.agg(F.max("block_number").alias("_head"))
    age = F.col("_head") - F.col("block_number")
    ring = None
    for i, (_, length) in enumerate(TIMEFRAMES):
        ring = F.when(age < length, F.lit(i)) if ring is None else ring.when(age < length, F.lit(i))
    rings = (swaps.select("pool_address", "sender", "block_number").crossJoin(F.broadcast(head))
             .withColumn("_ring", ring).where(F.col("_ring").isNotNull()))
    per_ring = rings.groupBy("pool_address", "_ring").agg(F.count(F.lit(1)).alias("_n"),
                                                         F.hll_sketch_agg("sender", lg_k).alias("_sketch"))
    frames = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(name).alias("timeframe"))
                       for i, (name, _) in enumerate(TIMEFRAMES)])
    spread = per_ring.select("*", F.explode(frames).alias("_tf")).where(F.col("_tf.i") >= F.col("_ring"))
    out = spread.groupBy(F.col("_tf.timeframe").alias("timeframe"), "pool_address").agg(
        F.sum("_n").cast("bigint").alias("swaps"), F.hll_union_agg("_sketch").alias("_sketch"))
    return out.select("timeframe", "pool_address", "swaps",
                      F.hll_sketch_estimate("_sketch").cast("double").alias("approx_senders"))
