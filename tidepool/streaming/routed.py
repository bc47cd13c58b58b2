"""Streaming extraction of aggregator-routed swap hops from the landed log stream.

A transaction's router log and its swap logs may land in different micro-batches, days apart. Each batch appends its
router transaction hashes and its decoded pool swaps (V2, V3 and Curve) to two key tables, then emits the hops that
became routed in this batch: new hops of any routed transaction, plus earlier hops of transactions first seen routed
now. An anti-join on ``(tx_hash, log_index)`` against the output keeps every hop once, also when a batch is replayed.

All three tables are partitioned by block bucket (7,200 blocks). A transaction's logs share one block, so every
lookup of a batch reads only the buckets its own logs fall in, whatever the size of the stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import decode
from tidepool.operators.routing import ROUTED_SWAP_COLUMNS
from tidepool.sources.files import read_if_written
from tidepool.sources.tables import ChainConstants
from tidepool.streaming.swaps import LOG_SCHEMA

ROUTERS = "routed_tx"
HOPS = "hops"
OUTPUT = "routed_swaps"
BUCKET_BLOCKS = 7200
HOP_COLUMNS = ["tx_hash", "log_index", "pool_address", "input_token", "output_token", "block_number", "protocol"]


def _bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("block_bucket", F.floor(F.col("block_number") / BUCKET_BLOCKS))


def _stored(spark, path: str, buckets: list[int]) -> DataFrame | None:
    """Rows of the stored table in the given block buckets only (partition pruning), or None before the first write."""
    stored = read_if_written(spark, path)
    return None if stored is None or not buckets else stored.where(F.col("block_bucket").isin(buckets))


def _append_new(df: DataFrame, path: str, keys: list[str], scratch: str, buckets: list[int]) -> DataFrame:
    """Append the rows of ``df`` whose keys are not stored yet; return those rows as written.

    A row's key fixes its block, so only the stored buckets the batch touches are compared. The new rows are staged
    in ``scratch`` first: a plan that reads ``path`` would see its own append afterwards.
    """
    spark = df.sparkSession
    stored = _stored(spark, path, buckets)
    fresh = df if stored is None else df.join(stored.select(*keys), keys, "left_anti")
    fresh.write.parquet(scratch)
    fresh = spark.read.parquet(scratch)
    fresh.write.mode("append").partitionBy("block_bucket").parquet(path)
    return fresh


def route_batch(batch: DataFrame, batch_id: int, constants: ChainConstants, pool_contracts: DataFrame,
                coin_lists: DataFrame, root: str) -> None:
    spark = batch.sparkSession
    scratch = f"{root}/_batches/{batch_id}-{uuid.uuid4().hex}"
    batch.write.parquet(f"{scratch}/logs")
    logs = spark.read.parquet(f"{scratch}/logs")
    buckets = [r[0] for r in _bucket(logs).select("block_bucket").distinct().collect()]
    routers = _bucket(logs.where(F.lower("address").isin(*constants.routers))
                      .select("tx_hash", "block_number")).dropDuplicates(["tx_hash"])
    pair = decode.decode_pair_swaps(logs, constants, pool_contracts)
    curve = decode.decode_curve_swaps(logs, constants, coin_lists)
    hops = _bucket(pair.unionByName(curve).select(*HOP_COLUMNS))
    _append_new(routers, f"{root}/{ROUTERS}", ["tx_hash"], f"{scratch}/routers", buckets)
    _append_new(hops, f"{root}/{HOPS}", ["tx_hash", "log_index"], f"{scratch}/hops", buckets)
    # A transaction's router log and its hops share a block, so both sides live in the batch's buckets.
    all_routers = _stored(spark, f"{root}/{ROUTERS}", buckets)
    all_hops = _stored(spark, f"{root}/{HOPS}", buckets)
    # All routed hops of these buckets are offered and those already written are left out, so a batch that is replayed
    # after it stopped between two writes still delivers its hops.
    emitted = all_hops.join(all_routers.select("tx_hash"), "tx_hash", "left_semi")
    emitted = emitted.dropDuplicates(["tx_hash", "log_index"]).select(
        *HOP_COLUMNS, F.lit("").alias("pool_id"), F.lit("").alias("sender"), F.lit("").alias("fee"), "block_bucket")
    _append_new(emitted.select(*ROUTED_SWAP_COLUMNS, "block_bucket"), f"{root}/{OUTPUT}", ["tx_hash", "log_index"],
                f"{scratch}/emitted", buckets)


def run_routed_stream(spark: SparkSession, source: str, constants: ChainConstants, pool_contracts: DataFrame,
                      coin_lists: DataFrame, root: str, checkpoint: str, files_per_batch: int = 1):
    stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (stream.writeStream.foreachBatch(
        lambda df, batch_id: route_batch(df, batch_id, constants, pool_contracts, coin_lists, root))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def routed_output(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{OUTPUT}").select(*ROUTED_SWAP_COLUMNS)
