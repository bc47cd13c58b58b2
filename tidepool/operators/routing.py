"""Aggregator-routed swaps: every pool swap inside a transaction that a router took part in.

Swap and router logs are partitioned once by transaction. A window over each transaction's few logs finds those that a
router took part in, and only their swaps are decoded and joined to pools.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import utc_date
from tidepool.operators import decode
from tidepool.operators.blocks import with_block_time
from tidepool.sources.tables import ChainConstants

ROUTED_SWAP_COLUMNS = ["tx_hash", "log_index", "pool_address", "input_token", "output_token", "block_number",
                       "protocol", "pool_id", "sender", "fee"]


def routed_logs(logs: DataFrame, constants: ChainConstants) -> DataFrame:
    """Swap logs of the transactions in which a router emitted a log, each log once."""
    swap = decode.first_topic(logs).isin(*[constants.topic(t) for t in ("v3_swap", "v2_swap", "curve_exchange")])
    router = F.coalesce(F.lower("address").isin(*constants.routers), F.lit(False))
    relevant = logs.where(swap | router).select("block_number", "log_index", "tx_hash", "address", "topics", "data")
    once = decode.dedupe_logs(relevant.repartition(F.col("tx_hash")))
    flagged = once.withColumn("_routed", F.max(router).over(Window.partitionBy("tx_hash")))
    return flagged.where("_routed").drop("_routed")


def routed_swaps(logs: DataFrame, constants: ChainConstants, pool_contracts: DataFrame, coin_lists: DataFrame,
                 direction: str = "trade") -> DataFrame:
    """Uniswap V2/V3 and Curve swaps of routed transactions, labelled by protocol; V4 swaps give no row.

    Both decoders read the same routed logs, whose exchange Spark reuses, so the logs are scanned and shuffled once.
    Pool id, sender and fee stay empty strings, as the stored window files have them.
    """
    routed = routed_logs(logs, constants)
    pair = decode.decode_pair_swaps(routed, constants, pool_contracts, direction)
    curve = decode.decode_curve_swaps(routed, constants, coin_lists)
    hops = pair.unionByName(curve)
    return hops.select("tx_hash", "log_index", "pool_address", "input_token", "output_token", "block_number",
                       "protocol", F.lit("").alias("pool_id"), F.lit("").alias("sender"), F.lit("").alias("fee"))


def router_protocol_mix(routed: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per UTC date and protocol: hops, routed transactions, pools and the protocol's share of the date's hops."""
    dated = with_block_time(routed.select("tx_hash", "pool_address", "block_number", "protocol"), blocks)
    dated = dated.withColumn("date", utc_date(F.col("block_time")))
    per = dated.groupBy("date", "protocol").agg(
        F.count(F.lit(1)).cast("bigint").alias("hops"),
        F.count_distinct("tx_hash").cast("bigint").alias("transactions"),
        F.count_distinct("pool_address").cast("bigint").alias("pools"))
    return per.withColumn("share", F.lit(100.0) * F.col("hops") / F.sum("hops").over(Window.partitionBy("date")))
