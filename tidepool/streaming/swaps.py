"""Streaming swap landing and daily metrics from a stream of landed log files.

Logs arrive in landing order, possibly days late and possibly re-delivered. Each micro-batch (``foreachBatch``):

1. decodes its V3 swap logs and time-stamps them against the block headers, staging the result once;
2. drops keys already landed: a re-delivered log has the same block, so only the landed partitions of the batch's
   block buckets are read for the anti-join, whatever date a header that came in between gives the log now;
3. appends the new swaps to the swap table, partitioned by date and block bucket, and malformed swap logs to a
   quarantine table partitioned by block bucket;
4. recomputes the daily metrics of every touched date from the landed swaps and appends them, tagged with the batch
   id, to the metrics table. Readers take each pool-day's row of the highest batch id, so a late row replaces its
   day and nothing is ever overwritten.

Replaying a batch after a restart changes nothing: its swaps are already landed and its metrics recompute to the
same values. The stream's own checkpoint records which files were processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.dates import utc_date
from tidepool.operators import blocks as blk
from tidepool.operators import decode, metrics
from tidepool.sources.files import read_if_written
from tidepool.sources.tables import ChainConstants

LANDED = "swaps"
QUARANTINE = "quarantine"
METRICS = "daily_metrics"
LANDED_COLUMNS = decode.SWAP_COLUMNS + ["block_time", "date"]

LOG_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()), T.StructField("log_index", T.IntegerType()),
    T.StructField("tx_hash", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())), T.StructField("data", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


def block_bucket() -> F.Column:
    return F.floor(F.col("block_number") / decode.LANDING_BUCKET).alias("block_bucket")


def land_new(rows: DataFrame, path: str, partitions: list[str]) -> None:
    """Append the logs that ``path`` doesn't hold yet; only the block buckets of ``rows`` are compared."""
    stored = read_if_written(rows.sparkSession, path)
    if stored is not None:
        buckets = [r[0] for r in rows.select("block_bucket").distinct().collect()]
        known = stored.where(F.col("block_bucket").isin(buckets)).select("tx_hash", "log_index")
        rows = rows.join(known, ["tx_hash", "log_index"], "left_anti")
    rows.write.mode("append").partitionBy(*partitions).parquet(path)


def land_batch(batch: DataFrame, batch_id: int, blocks: DataFrame, constants: ChainConstants, root: str,
               with_metrics: bool) -> None:
    """Process one micro-batch of raw logs into the swap, quarantine and (optionally) metrics tables."""
    spark = batch.sparkSession
    swaps = decode.decode_swaps(batch, constants)
    swaps = blk.with_block_time(swaps, blocks).withColumn("date", utc_date(F.col("block_time")))
    staged_path = f"{root}/_batches/{batch_id}-{uuid.uuid4().hex}"
    swaps.select(*LANDED_COLUMNS, block_bucket()).write.parquet(staged_path)
    fresh = spark.read.parquet(staged_path)
    dates = [r[0] for r in fresh.select("date").distinct().collect()]
    land_new(fresh, f"{root}/{LANDED}", ["date", "block_bucket"])

    bad = decode.malformed_swaps(batch, constants)
    bad = bad.select("*", F.lit(batch_id).cast("bigint").alias("batch_id"), block_bucket())
    land_new(bad, f"{root}/{QUARANTINE}", ["block_bucket"])

    if with_metrics and dates:
        touched = spark.read.parquet(f"{root}/{LANDED}").where(F.col("date").isin(dates))
        daily = metrics.daily_pool_metrics(touched).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        daily.write.mode("append").parquet(f"{root}/{METRICS}")


def run_swap_stream(spark: SparkSession, source: str, blocks: DataFrame, constants: ChainConstants, root: str,
                    checkpoint: str, with_metrics: bool = True, files_per_batch: int = 1):
    """Process every log file now in ``source`` (``availableNow``), ``files_per_batch`` files per micro-batch."""
    stream = (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source))
    query = (stream.writeStream.foreachBatch(
        lambda df, batch_id: land_batch(df, batch_id, blocks, constants, root, with_metrics))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def landed_swaps(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{LANDED}").select(*LANDED_COLUMNS)


def quarantined_logs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{QUARANTINE}").drop("block_bucket")


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The metrics table as of the last batch: each pool-day's row from the highest batch id."""
    rows = spark.read.parquet(f"{root}/{METRICS}")
    latest = rows.groupBy("pool_address", "date").agg(
        F.max_by(F.struct("tx_count", "unique_users"), "batch_id").alias("_m"))
    return latest.select("pool_address", "date", F.col("_m.tx_count").alias("tx_count"),
                         F.col("_m.unique_users").alias("unique_users"))
