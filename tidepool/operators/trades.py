"""Patterns among the swaps of one block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sandwiched_swaps(swaps: DataFrame) -> DataFrame:
    """Swaps that another address traded ahead of and behind, in the same pool and block.

    The front swap goes the victim's way, the back swap the other way, each in a transaction of its own. One row per victim
    and attacker, with the attacker's nearest swaps. The attackers' round trips are found first: few blocks have any, and
    all joins stay within one pool's swaps of one block.
    """
    amount = F.col("amount0")
    side = F.when(amount.startswith("-"), -1).when(amount != "0", 1)
    place = ["pool_address", "block_number"]
    sided = swaps.select(*place, "tx_hash", "log_index", "recipient", "date", side.alias("side")).where("side IS NOT NULL")
    ends = sided.select(*place, F.col("recipient").alias("attacker"), "side", "tx_hash", "log_index")
    front = ends.withColumnsRenamed({"tx_hash": "front_tx", "log_index": "front_log_index"})
    back = ends.withColumnsRenamed({"tx_hash": "back_tx", "log_index": "back_log_index"}).withColumn("side", -F.col("side"))
    trips = front.join(back, [*place, "attacker", "side"]).where(
        (F.col("front_log_index") < F.col("back_log_index")) & (F.col("front_tx") != F.col("back_tx")))
    caught = sided.join(trips, [*place, "side"]).where(
        (F.col("log_index") > F.col("front_log_index")) & (F.col("log_index") < F.col("back_log_index"))
        & (F.col("recipient") != F.col("attacker")) & ~F.col("tx_hash").isin(F.col("front_tx"), F.col("back_tx")))
    victim = ["tx_hash", "log_index", "attacker", "recipient", "pool_address", "block_number", "date"]
    return caught.groupBy(*victim).agg(F.max("front_log_index").alias("front_log_index"),
                                       F.min("back_log_index").alias("back_log_index"))
