"""Log scanning and event decoding: swaps, pool creations, pair swaps and Curve exchanges.

Each decoder filters on the event's first topic, checks the payload shape with a regular expression, drops the
re-delivered copies of a log by ``(tx_hash, log_index)`` and slices hex words, all in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import hexwords as hx
from tidepool.sources.tables import ChainConstants

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"
# Blocks per partition folder of landed logs (about a day).
LANDING_BUCKET = 7200
MAX_CURVE_COINS = 8

SWAP_COLUMNS = ["block_number", "log_index", "tx_hash", "pool_address", "sender", "recipient", "amount0", "amount1",
                "sqrt_price_x96", "liquidity", "tick"]


def first_topic(logs: DataFrame | None = None) -> Column:
    """Lower-cased event signature; NULL for NULL or empty topics.

    Logs landed by :func:`tidepool.sources.landing.land_logs` carry it as a plain ``topic0`` column, which Parquet
    filters and row-group statistics can use; array elements cannot be pushed into a scan.
    """
    if logs is not None and "topic0" in logs.columns:
        return F.col("topic0")
    return F.lower(F.get(F.col("topics"), 0))


def dedupe_logs(df: DataFrame) -> DataFrame:
    """One row per ``(tx_hash, log_index)``; re-delivered copies of a log are identical."""
    return df.dropDuplicates(["tx_hash", "log_index"])


def dedupe_by_block(df: DataFrame) -> DataFrame:
    """One row per log, shuffled by ``block_number`` so the block-time join that follows reuses the partitioning.

    Copies of a log share its block, so hashing on the block keeps them together; a block holds a bounded number of
    logs, so no partition is hot. The deduplication and the later equi-join on the block then cost one shuffle.
    Deduplicating on the key (not the whole row) lets Catalyst drop columns no later step reads, so the 320-digit
    payload is not shuffled for queries that never decode the amounts.
    """
    return df.repartition(F.col("block_number")).dropDuplicates(["block_number", "tx_hash", "log_index"])


def scan_logs(logs: DataFrame, from_block: int, to_block: int, topics=None, addresses=None) -> DataFrame:
    """Logs of an inclusive block range, optionally of given first topics and emitters (compared lower-cased)."""
    out = logs.where(F.col("block_number").between(from_block, to_block))
    if "block_bucket" in logs.columns:
        out = out.where(F.col("block_bucket").between(from_block // LANDING_BUCKET, to_block // LANDING_BUCKET))
    if topics is not None:
        out = out.where(first_topic(logs).isin(*[t.lower() for t in topics]))
    if addresses is not None:
        out = out.where(F.lower("address").isin(*[a.lower() for a in addresses]))
    out = out.select("block_number", "log_index", "tx_hash", F.lower("address").alias("address"), "topics", "data")
    return dedupe_logs(out)


def valid_swap_logs(logs: DataFrame, constants: ChainConstants) -> DataFrame:
    """Logs with the V3 swap signature, exactly three topics and a payload of exactly five words; copies included."""
    candidates = logs.where(first_topic(logs) == constants.topic("v3_swap"))
    return candidates.where((F.size("topics") == 3) & hx.has_words(F.col("data"), 5))


def decode_swaps(logs: DataFrame, constants: ChainConstants) -> DataFrame:
    """V3 swap logs to typed swaps with exact 256-bit amounts as base-10 text.

    Kept are the logs of ``valid_swap_logs``, once each. Sender and recipient come from topics 1 and 2; amount0 and amount1 are signed, price and liquidity unsigned, and
    the tick is a signed 32-bit value.
    """
    narrow = dedupe_by_block(valid_swap_logs(logs, constants).select(
        "block_number", "log_index", "tx_hash",
        F.lower("address").alias("pool_address"),
        hx.topic_address(F.col("topics")[1]).alias("sender"),
        hx.topic_address(F.col("topics")[2]).alias("recipient"),
        "data"))
    d = F.col("data")
    return narrow.select(
        "block_number", "log_index", "tx_hash", "pool_address", "sender", "recipient",
        hx.signed_word_text(hx.word(d, 0)).alias("amount0"),
        hx.signed_word_text(hx.word(d, 1)).alias("amount1"),
        hx.unsigned_word_text(hx.word(d, 2)).alias("sqrt_price_x96"),
        hx.unsigned_word_text(hx.word(d, 3)).alias("liquidity"),
        hx.word_to_int32(hx.word(d, 4)).alias("tick"),
    )


def malformed_swaps(logs: DataFrame, constants: ChainConstants) -> DataFrame:
    """Logs with the V3 swap signature that fail the swap shape checks, once per ``(tx_hash, log_index)``."""
    candidates = logs.where(first_topic(logs) == constants.topic("v3_swap"))
    bad = candidates.where(~((F.size("topics") == 3) & hx.has_words(F.col("data"), 5)))
    return dedupe_logs(bad.select("block_number", "log_index", "tx_hash", F.lower("address").alias("address"),
                                  "topics", "data"))


def _topic_word(topic: Column) -> Column:
    return F.lower(F.substring(topic, 3, 64))


def decode_pool_created(logs: DataFrame, constants: ChainConstants) -> DataFrame:
    """Factory pool-creation events in either layout.

    Layout A: four topics (signature, token0, token1, fee) and two words (tick spacing, pool). Layout B: the
    signature alone and five words (token0, token1, fee, tick spacing, pool). Other shapes are dropped.
    """
    rows = logs.where((F.lower("address") == (constants.factory or ""))
                      & (first_topic(logs) == constants.topic("pool_created")))
    rows = dedupe_logs(rows.select("tx_hash", "log_index", "block_number", "topics", "data"))
    t = F.col("topics")
    d = F.col("data")
    layout_a = (F.size(t) == 4) & hx.has_words(d, 2)
    layout_b = (F.size(t) == 1) & hx.has_words(d, 5)
    out = rows.where(layout_a | layout_b).select(
        "tx_hash", "log_index", "block_number",
        F.when(layout_a, hx.topic_address(t[1])).otherwise(hx.word_address(d, 0)).alias("token0"),
        F.when(layout_a, hx.topic_address(t[2])).otherwise(hx.word_address(d, 1)).alias("token1"),
        F.when(layout_a, hx.word_to_int32(_topic_word(t[3]))).otherwise(hx.word_to_int32(hx.word(d, 2))).alias("fee"),
        F.when(layout_a, hx.word_to_int32(hx.word(d, 0))).otherwise(hx.word_to_int32(hx.word(d, 3)))
        .alias("tick_spacing"),
        F.when(layout_a, hx.word_address(d, 1)).otherwise(hx.word_address(d, 4)).alias("pool_address"),
    )
    return out


def pool_tokens(pool_contracts: DataFrame) -> DataFrame:
    """One row per lower-cased pool: ``pool_address, token0, token1, fee_tier`` with lower-cased tokens."""
    pc = pool_contracts.select(F.lower("pool_address").alias("pool_address"), F.lower("token0").alias("token0"),
                               F.lower("token1").alias("token1"), "fee_tier")
    return pc.dropDuplicates(["pool_address"])


def decode_pair_swaps(logs: DataFrame, constants: ChainConstants, pool_contracts: DataFrame,
                      direction: str = "trade") -> DataFrame:
    """Input and output token of Uniswap V2 and V3 swap logs from their pool's two tokens.

    ``trade``: a V3 swap (five words) sells token0 when amount0 is positive; a V2 swap (four words) sells token0 when
    amount0Out is zero. ``literal``: with four or more words the sign of word 2 picks each side, with two or three
    words token0 goes to token1.
    """
    v3 = constants.topic("v3_swap")
    v2 = constants.topic("v2_swap")
    rows = logs.where(first_topic(logs).isin(v3, v2)).select(
        "tx_hash", "log_index", "block_number", F.lower("address").alias("pool_address"),
        first_topic(logs).alias("_topic"), "data")
    rows = dedupe_logs(rows).join(pool_tokens(pool_contracts).drop("fee_tier"), "pool_address")
    n = hx.data_word_count(F.col("data"))
    is_v3 = F.col("_topic") == v3
    t0, t1 = F.col("token0"), F.col("token1")
    w0 = hx.word(F.col("data"), 0)
    w2 = hx.word(F.col("data"), 2)
    if direction == "trade":
        keep = F.when(is_v3, n == 5).otherwise(n == 4)
        sells0 = F.when(is_v3, hx.word_is_positive(w0)).otherwise(hx.word_is_zero(w2))
        inp = F.when(sells0, t0).otherwise(t1)
        out = F.when(sells0, t1).otherwise(t0)
    elif direction == "literal":
        keep = n >= 2
        wide = n >= 4
        inp = F.when(~wide, t0).when(hx.word_is_negative(w2), t0).otherwise(t1)
        out = F.when(~wide, t1).when(hx.word_is_positive(w2), t0).otherwise(t1)
    else:
        raise ValueError(f"unknown direction {direction!r}")
    return rows.where(F.coalesce(keep, F.lit(False))).select(
        "tx_hash", "log_index", "block_number", "pool_address",
        F.when(is_v3, "Uniswap V3").otherwise("Uniswap V2").alias("protocol"),
        inp.alias("input_token"), out.alias("output_token"))


def _valid_coin(c: Column) -> Column:
    return c.rlike("^0x[0-9a-fA-F]{40}$") & (F.lower(c) != ZERO_ADDRESS)


def curve_coin_lists(pool_coins: DataFrame) -> DataFrame:
    """Ordered coin list of each Curve-style pool from its index probes.

    An index's entry is the coin when it is a valid non-zero address, else the underlying coin under the same test.
    The list ends at the first index without an entry. At most eight indexes are probed, so each group is bounded.
    """
    entry = F.when(_valid_coin(F.col("coin")), F.lower("coin")).when(
        _valid_coin(F.col("underlying_coin")), F.lower("underlying_coin"))
    probes = (pool_coins.where(F.col("coin_index").between(0, MAX_CURVE_COINS - 1))
              .select(F.lower("pool_address").alias("pool_address"), "coin_index", entry.alias("coin"))
              .where(F.col("coin").isNotNull())
              .groupBy("pool_address", "coin_index").agg(F.min("coin").alias("coin")))
    lists = probes.groupBy("pool_address").agg(
        F.sort_array(F.collect_list(F.struct("coin_index", "coin"))).alias("_probes"))
    prefix = F.filter(F.col("_probes"), lambda p, i: p["coin_index"] == i)
    out = lists.select("pool_address", F.transform(prefix, lambda p: p["coin"]).alias("coins"))
    return out.where(F.size("coins") > 0).select("pool_address", "coins", F.size("coins").alias("n_coins"))


def decode_curve_swaps(logs: DataFrame, constants: ChainConstants, coin_lists: DataFrame) -> DataFrame:
    """Sold and bought token of Curve exchange logs from the pool's coin list.

    Four words: sold index in word 0, bought index in word 2. Two or three words: indexes 0 and 1. Indexes outside
    the list drop the row.
    """
    rows = logs.where(first_topic(logs) == constants.topic("curve_exchange")).select(
        "tx_hash", "log_index", "block_number", F.lower("address").alias("pool_address"), "data")
    rows = dedupe_logs(rows).join(coin_lists, "pool_address")
    n = hx.data_word_count(F.col("data"))
    sold = F.when(n == 4, hx.word_to_long(hx.word(F.col("data"), 0))).when(n.isin(2, 3), F.lit(0))
    bought = F.when(n == 4, hx.word_to_long(hx.word(F.col("data"), 2))).when(n.isin(2, 3), F.lit(1))
    rows = rows.withColumn("_sold", sold).withColumn("_bought", bought)
    in_range = (F.col("_sold").between(0, F.col("n_coins") - 1) & F.col("_bought").between(0, F.col("n_coins") - 1))
    return rows.where(F.coalesce(in_range, F.lit(False))).select(
        "tx_hash", "log_index", "block_number", "pool_address", F.lit("Curve").alias("protocol"),
        F.get(F.col("coins"), F.col("_sold").cast("int")).alias("input_token"),
        F.get(F.col("coins"), F.col("_bought").cast("int")).alias("output_token"))
