"""Token graphs from counts per pane of blocks, so that a moving window adds new panes and never counts old rows again.

A pane's counts have a row for each pool and token pair with its number of routed swaps. Rows that make no edge (an empty
token, or a swap of a token for itself) count toward their pool with NULL tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.graph import ADAPTIVE_SHARE, GRAPH_LABEL, SLIDE_STEP, TIMEFRAMES

# Heads whose thresholds travel together when busy pools are looked up.
STRETCH = 24


def pane_counts(routed: DataFrame, *keys: str) -> DataFrame:
    """Routed swaps per pool and token pair within ``keys``."""
    a, b = F.lower("input_token"), F.lower("output_token")
    usable = (a != "") & (b != "") & (a != b)
    return routed.groupBy(*keys, F.lower("pool_address").alias("contract"), F.when(usable, F.least(a, b)).alias("node1"),
                          F.when(usable, F.greatest(a, b)).alias("node2")).agg(F.count(F.lit(1)).alias("rows"))


def least_rows(rows: Column, share: float = ADAPTIVE_SHARE) -> Column:
    """Rows that a pool needs to be in the graph of a window of ``rows``."""
    return F.greatest(F.lit(1), F.floor(rows * F.lit(share)))


def graphs_of_counts(counts: DataFrame, share: float = ADAPTIVE_SHARE) -> DataFrame:
    """The token graph of each timeframe from the counts of the panes in its window."""
    per_pool = counts.groupBy("timeframe", "contract").agg(F.sum("rows").alias("rows"))
    limits = per_pool.groupBy("timeframe").agg(least_rows(F.sum("rows"), share).alias("_least"))
    busy = per_pool.join(F.broadcast(limits), "timeframe").where(F.col("rows") >= F.col("_least"))
    edges = counts.where(F.col("node1").isNotNull()).join(busy, ["timeframe", "contract"], "left_semi")
    return edges.select("timeframe", "node1", "node2", "contract", F.lit(GRAPH_LABEL).alias("label")).distinct()


def hourly_panes(routed: DataFrame, low: int, high: int, step: int = SLIDE_STEP) -> DataFrame:
    """Counts per pane of ``step`` blocks, numbered by ``at``: the first of the heads ..., high - step, high that sees it.

    Head 0 is the lowest one at or above ``low``.
    """
    at = F.lit((high - low) // step) - F.floor((F.lit(high) - F.col("block_number")) / step)
    return pane_counts(routed.where(F.col("block_number").isNotNull()).withColumn("at", at.cast("int")), "at")


def counts_over_time(panes: DataFrame, keys: list[str], last: int, step: int = SLIDE_STEP) -> DataFrame:
    """Rows of each trailing window within ``keys`` as the head moves on: one row per run of heads ``at`` to ``until``
    between which the number stays the same."""
    frames = F.array(*[F.struct(F.lit(n).alias("timeframe"), F.lit(length // step).alias("panes"))
                       for n, length in TIMEFRAMES])
    framed = panes.groupBy(*keys, "at").agg(F.sum("rows").alias("rows")).select("*", F.inline(frames))
    moves = F.array(F.struct(F.col("at"), F.col("rows").alias("change")),
                    F.struct((F.col("at") + F.col("panes")).alias("at"), (-F.col("rows")).alias("change")))
    moved = framed.select("timeframe", *keys, F.inline(moves).alias("at", "change")).where(F.col("at") <= last)
    moved = moved.groupBy("timeframe", *keys, "at").agg(F.sum("change").alias("change"))
    order = Window.partitionBy("timeframe", *keys).orderBy("at")
    return moved.select("timeframe", *keys, "at", (F.lead("at", 1, last + 1).over(order) - 1).alias("until"),
                        F.sum("change").over(order).alias("rows"))


def busy_pools(panes: DataFrame, last: int, share: float = ADAPTIVE_SHARE) -> DataFrame:
    """The pools in each window's graph at every head: timeframe, contract and ``at``.

    A pool's runs meet the thresholds in stretches of heads, and only those that reach the lowest one are looked at head by
    head. So the many quiet pools cost a row per stretch, not per head.
    """
    heads = counts_over_time(panes, [], last).select(
        "timeframe", F.explode(F.sequence("at", "until")).alias("head"), least_rows(F.col("rows"), share).alias("least"))
    limits = heads.groupBy("timeframe", F.floor(F.col("head") / STRETCH).alias("stretch")).agg(
        F.min("least").alias("lowest"), F.collect_list(F.struct("head", "least")).alias("limits"))
    stretches = F.sequence(F.floor(F.col("at") / STRETCH), F.floor(F.col("until") / STRETCH))
    runs = counts_over_time(panes, ["contract"], last).where(F.col("rows") > 0).withColumn("stretch", F.explode(stretches))
    near = runs.join(limits, ["timeframe", "stretch"]).where(F.col("rows") >= F.col("lowest"))
    near = near.select("timeframe", "contract", "at", "until", "rows", F.inline("limits"))
    return near.where(F.col("head").between(F.col("at"), F.col("until")) & (F.col("rows") >= F.col("least"))).select(
        "timeframe", "contract", F.col("head").alias("at"))


def graph_changes(panes: DataFrame, low: int, high: int, share: float = ADAPTIVE_SHARE, step: int = SLIDE_STEP) -> DataFrame:
    """Edges that appear in or disappear from each window's graph from one head to the next.

    ``panes`` comes from :func:`hourly_panes` with the same bounds. Every graph before the first head is empty.
    """
    last = (high - low) // step
    busy = busy_pools(panes, last, share)
    edge = ["contract", "node1", "node2"]
    ever = busy.select("contract").distinct()
    edges = panes.where(F.col("node1").isNotNull()).join(ever, "contract", "left_semi")
    seen = counts_over_time(edges, edge, last).where(F.col("rows") > 0)
    seen = seen.select("timeframe", *edge, F.explode(F.sequence("at", "until")).alias("at"))
    shown = seen.join(busy, ["timeframe", "contract", "at"], "left_semi")
    order = Window.partitionBy("timeframe", *edge).orderBy("at")
    shown = shown.select("*", F.lag("at", 1, -2).over(order).alias("before"), F.lead("at", 1, last + 2).over(order).alias("after"))
    at = F.col("at")
    changes = F.array(F.when(F.col("before") < at - 1, F.struct(at.alias("place"), F.lit("added").alias("change"))),
                      F.when((F.col("after") > at + 1) & (at < last), F.struct((at + 1).alias("place"), F.lit("removed").alias("change"))))
    found = shown.select("timeframe", *edge, F.inline(F.array_compact(changes)))
    return found.select((F.lit(high) - (F.lit(last) - F.col("place")) * F.lit(step)).cast("bigint").alias("head"), "timeframe",
                        "node1", "node2", "contract", "change")
