"""Shared derived tables of one folder of landed tables.

``ChainData`` builds each intermediate once per session object (decoded swaps, daily metrics, the resolved pool
dimension, the export table, ...) as lazy DataFrames, so a job that needs several of them gets one plan in which Spark
can reuse exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import utc_date
from tidepool.operators import blocks as blk
from tidepool.operators import decode, features, metrics, pools
from tidepool.sources.tables import ChainConstants, read_constants, read_table

SWAP_TABLE_COLUMNS = decode.SWAP_COLUMNS + ["block_time", "date"]


class ChainData:
    """``only`` limits the logs to those that meet a condition, which reaches their scan."""

    def __init__(self, spark: SparkSession, root: str, logs_path: str | None = None, only: Column | None = None):
        self.spark = spark
        self.root = root
        self.logs_path = logs_path
        self.only = only

    def narrowed(self, only: Column) -> ChainData:
        """The same tables with fewer logs."""
        return ChainData(self.spark, self.root, self.logs_path, only if self.only is None else self.only & only)

    def on_days(self, first, last) -> ChainData:
        """The same tables with the logs of UTC dates ``first`` to ``last`` only, found by their range of blocks."""
        dated = self.blocks.select("block_number", utc_date(F.col("block_time")).alias("date"))
        start = F.min(F.when(F.col("date") >= F.lit(first), F.col("block_number")))
        after = F.min(F.when(F.col("date") > F.lit(last), F.col("block_number")))
        start, after = dated.agg(start, after).first()
        low = F.col("block_number") >= F.lit(start)
        return self.narrowed(low if after is None else low & (F.col("block_number") < F.lit(after)))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def constants(self) -> ChainConstants:
        return read_constants(self.spark, self.root)

    @property
    def logs(self) -> DataFrame:
        """The landed logs: ``{root}/logs.parquet``, or a folder written by ``land_logs`` when one is given."""
        logs = self.spark.read.parquet(self.logs_path) if self.logs_path else self.table("logs")
        return logs if self.only is None else logs.where(self.only)

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @cached_property
    def swaps(self) -> DataFrame:
        """Decoded V3 swaps with block time (nearest header at or below) and UTC date."""
        decoded = decode.decode_swaps(self.logs, self.constants)
        timed = blk.with_block_time(decoded, self.blocks)
        return timed.withColumn("date", utc_date(F.col("block_time"))).select(*SWAP_TABLE_COLUMNS)

    @cached_property
    def daily_metrics(self) -> DataFrame:
        return metrics.daily_pool_metrics(self.swaps)

    @cached_property
    def pool_contracts(self) -> DataFrame:
        return self.table("pool_contracts")

    @cached_property
    def tokens(self) -> DataFrame:
        return self.table("tokens")

    @cached_property
    def enriched_pools(self) -> DataFrame:
        """The pools with a well-formed swap, resolved; their addresses come straight from the logs."""
        active = decode.valid_swap_logs(self.logs, self.constants).select(F.lower("address").alias("pool_address"))
        return pools.enrich_pools(active, self.pool_contracts, self.tokens, self.constants)

    @cached_property
    def measured_pools(self) -> DataFrame:
        """The same pools for plans that need the daily metrics anyway, so that these decode the logs once."""
        return pools.enrich_pools(self.daily_metrics.select("pool_address"), self.pool_contracts, self.tokens, self.constants)

    @cached_property
    def export(self) -> DataFrame:
        return features.export_features(self.daily_metrics, self.measured_pools)

    @cached_property
    def features_view(self) -> DataFrame:
        return features.pool_features_view(self.daily_metrics, self.measured_pools)
