"""Routed swaps as stored window files, trailing block windows, token graphs and the sliding-window update.

A token graph is an edge list: one edge per (lesser token, greater token, pool) of pools with enough routed swaps.
It is never traversed, so it stays a DataFrame of edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trailing windows of the rolling graphs, in blocks: 1 day, 3 days, 1 week, 3 weeks and the "1M" window (42 days).
TIMEFRAMES = (("1D", 7200), ("3D", 21600), ("1W", 50400), ("3W", 151200), ("1M", 302400))
HEADER_PREFIX = "Transaction Hash"
ADAPTIVE_SHARE = 0.02
SLIDE_STEP = 300
GRAPH_LABEL = "UNKNOWN"

ROUTED_COLUMNS = ["source", "line_no", "tx_hash", "pool_address", "input_token", "output_token", "block_number",
                  "protocol", "pool_id", "sender", "fee"]


def read_routed_swaps(lines: DataFrame) -> DataFrame:
    """Parse window-file lines (``source, line_no, line``) of nine or five comma-separated fields.

    Lines are trimmed; blank lines, headers and lines of any other width are dropped. Five-field lines get protocol
    ``Unknown`` and empty pool id, sender and fee. Hashes and addresses are lower-cased; the block is NULL when the
    field is not an integer.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    parsed = lines.select("source", "line_no", text.alias("_text"))
    parsed = parsed.where((F.col("_text") != "") & ~F.col("_text").startswith(HEADER_PREFIX))
    parsed = parsed.withColumn("_f", F.split(F.col("_text"), ",", -1)).where(F.size("_f").isin(5, 9))
    f = F.col("_f")
    nine = F.size(f) == 9
    block_text = F.trim(f[4])
    return parsed.select(
        "source", "line_no",
        F.lower(f[0]).alias("tx_hash"), F.lower(f[1]).alias("pool_address"),
        F.lower(f[2]).alias("input_token"), F.lower(f[3]).alias("output_token"),
        F.when(block_text.rlike(r"^[+-]?[0-9]+$"), block_text.try_cast("bigint")).alias("block_number"),
        F.when(nine, f[5]).otherwise(F.lit("Unknown")).alias("protocol"),
        F.when(nine, f[6]).otherwise(F.lit("")).alias("pool_id"),
        F.when(nine, F.lower(f[7])).otherwise(F.lit("")).alias("sender"),
        F.when(nine, f[8]).otherwise(F.lit("")).alias("fee"))


def trailing_windows(routed: DataFrame, head: int | None = None) -> DataFrame:
    """Each row once per trailing window holding it: ``block_number > head - length``; head defaults to the max."""
    rows = routed.where(F.col("block_number").isNotNull())
    if head is None:
        heads = rows.agg(F.max("block_number").alias("_head"))
    else:
        heads = rows.sparkSession.range(1).select(F.lit(head).cast("bigint").alias("_head"))
    frames = F.array(*[F.struct(F.lit(n).alias("timeframe"), F.lit(length).alias("length"))
                       for n, length in TIMEFRAMES])
    tagged = rows.crossJoin(F.broadcast(heads)).withColumn("_tf", F.explode(frames))
    tagged = tagged.where(F.col("block_number") > F.col("_head") - F.col("_tf.length"))
    return tagged.withColumn("timeframe", F.col("_tf.timeframe")).drop("_tf", "_head")


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def graph_edges(rows: DataFrame, qualifying: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct edges of the qualifying pools: two different non-empty tokens, lesser first, label ``UNKNOWN``."""
    a, b = F.lower("input_token"), F.lower("output_token")
    usable = rows.where(_nonempty(F.col("input_token")) & _nonempty(F.col("output_token")) & (a != b))
    edges = usable.select(*keys, F.lower("pool_address").alias("contract"), F.least(a, b).alias("node1"),
                          F.greatest(a, b).alias("node2"))
    edges = edges.join(qualifying, [*keys, "contract"], "left_semi").distinct()
    return edges.select(*keys, "node1", "node2", "contract", F.lit(GRAPH_LABEL).alias("label"))


def token_graph(routed: DataFrame, min_txns: int = 10) -> DataFrame:
    """Edges of pools with at least ``min_txns`` rows whose two tokens are non-empty (self swaps count)."""
    counted = routed.where(_nonempty(F.col("input_token")) & _nonempty(F.col("output_token")))
    qualifying = (counted.groupBy(F.lower("pool_address").alias("contract")).count()
                  .where(F.col("count") >= min_txns).select("contract"))
    return graph_edges(routed, qualifying, [])


def rolling_token_graphs(routed: DataFrame, head: int | None = None, share: float = ADAPTIVE_SHARE) -> DataFrame:
    """A token graph per trailing window with threshold ``max(1, floor(rows_in_window * share))``.

    One scan serves all five windows: rows are tagged with every window holding them, then counted per
    ``(timeframe, pool)``; the per-window totals are five rows joined back as a broadcast.
    """
    tagged = trailing_windows(routed, head)
    per_pool = tagged.groupBy("timeframe", F.lower("pool_address").alias("contract")).agg(
        F.count(F.lit(1)).alias("_rows"))
    totals = per_pool.groupBy("timeframe").agg(
        F.greatest(F.lit(1), F.floor(F.sum("_rows") * F.lit(share))).alias("_min_txns"))
    qualifying = (per_pool.join(F.broadcast(totals), "timeframe").where(F.col("_rows") >= F.col("_min_txns"))
                  .select("timeframe", "contract"))
    return graph_edges(tagged, qualifying, ["timeframe"])


def slide_window(stored: DataFrame, fresh: DataFrame, head: int, length: int, eviction: str = "full",
                 step: int = SLIDE_STEP) -> DataFrame:
    """One hourly update of a stored window at ``head``.

    Evict old rows (everything before ``start``, or only ``[start - step, start)`` with ``eviction='slice'``), drop
    stored rows whose transaction occurs in ``fresh``, then append ``fresh``. Multi-hop rows all survive.
    """
    start = head - length + 1
    b = F.col("block_number")
    if eviction == "full":
        kept = stored.where(b >= start)
    elif eviction == "slice":
        kept = stored.where(~b.between(start - step, start - 1))
    else:
        raise ValueError(f"unknown eviction {eviction!r}")
    kept = kept.join(fresh.select("tx_hash").distinct(), "tx_hash", "left_anti")
    return kept.unionByName(fresh)


def replay_sliding_window(routed: DataFrame, length: int = 7200, step: int = 300, eviction: str = "full",
                          fresh_span: int = SLIDE_STEP) -> DataFrame:
    """The stored window after replaying every hourly update over ``routed``, computed in one pass.

    Runs happen at heads ``h_k = m + length - 1 + k * step`` while ``h_k <= M``. A row is appended by each run whose
    fresh span ``(h_k - fresh_span, h_k]`` holds its block; its last such run is arithmetic in the block. It survives
    when no later run evicts it and no later run appends another row of its transaction. Both tests are closed
    forms in run numbers, so no run is simulated and no state is carried between jobs.
    """
    m_col, big_m = F.col("_lo_block"), F.col("_hi_block")
    bounds = routed.agg(F.min("block_number").alias("_lo_block"), F.max("block_number").alias("_hi_block"))
    first_head = m_col + (length - 1)
    last_run = F.floor((big_m - first_head) / step)
    rows = routed.crossJoin(F.broadcast(bounds)).withColumn("_K", last_run)
    b = F.col("block_number")
    k_first = F.greatest(F.lit(0), F.ceil((b - first_head) / step))
    k_last = F.least(F.col("_K"), F.floor((b + (fresh_span - 1) - first_head) / step))
    rows = rows.withColumn("_k_last", k_last).where((F.col("_K") >= 0) & (F.col("_k_last") >= k_first))
    k = F.col("_k_last")
    if eviction == "full":
        start_last = m_col + F.col("_K") * step
        survives = (k == F.col("_K")) | (b >= start_last)
    elif eviction == "slice":
        j_lo = F.greatest(k + 1, F.floor((b - m_col) / step) + 1)
        j_hi = F.least(F.col("_K"), F.floor((b - m_col + fresh_span) / step))
        survives = j_lo > j_hi
    else:
        raise ValueError(f"unknown eviction {eviction!r}")
    # A later append of any row of the same transaction removes this one, even if that row is evicted afterwards.
    latest = rows.groupBy("tx_hash").agg(F.max("_k_last").alias("_tx_last"))
    rows = rows.where(survives).join(latest, "tx_hash").where(F.col("_k_last") == F.col("_tx_last"))
    return rows.drop("_lo_block", "_hi_block", "_K", "_k_last", "_tx_last")
