"""Streaming sliding-window state of routed swaps and its token graphs.

Routed-swap window lines arrive in batches. A micro-batch writes its own parsed rows and their counts per pane of 300 blocks,
and nothing else of the state: the window is what the panes above ``head - 302,400`` hold, the head being the largest block
seen. The graphs of the five trailing windows add up the counts of whole panes; rows are read only for the pane that a
window's edge cuts. A batch counts once its attempt is in the log, and only its newest attempt does, so a replayed batch
changes nothing. Graphs are published per timeframe, with dated snapshots of the 1D window and graph.

Days below the window are never read again; a retention rule on the state folder may remove them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import graph, panes
from tidepool.sources import files

LINE_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("line_no", T.LongType()),
                            T.StructField("line", T.StringType())])
WINDOW_BLOCKS = max(length for _, length in graph.TIMEFRAMES)
DAY_BLOCKS = 7200
STATE_LOG = "state_log"


def add_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write a batch's rows and pane counts in folders per day of blocks, then record the attempt."""
    spark, attempt = batch.sparkSession, files.new_run_id()
    block = F.col("block_number")
    rows = graph.read_routed_swaps(batch).where(block.isNotNull()).withColumns({
        "day": F.floor(block / DAY_BLOCKS), "pane": F.floor(block / graph.SLIDE_STEP), "attempt": F.lit(attempt)})
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day", "attempt").parquet(f"{root}/rows")
    own = spark.read.schema(rows.schema).parquet(f"{root}/rows").where(F.col("attempt") == attempt)
    counts = panes.pane_counts(own, "day", "attempt", "pane")
    counts.hint("rebalance", "day").write.mode("append").partitionBy("day", "attempt").parquet(f"{root}/counts")
    head = own.agg(F.max("block_number").alias("head"))
    head.select(F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(attempt).alias("attempt"), "head").write.mode(
        "append").parquet(f"{root}/{STATE_LOG}")


def window_state(spark: SparkSession, root: str, batch_id: int) -> tuple[int | None, DataFrame, DataFrame]:
    """Head, rows and pane counts of the window after a batch."""
    log = spark.read.parquet(f"{root}/{STATE_LOG}").where(F.col("batch_id") <= batch_id)
    newest = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"), F.max_by("head", "attempt").alias("head"))
    head = newest.agg(F.max("head")).first()[0]
    if head is None:
        return None, log, log
    first_day = (head - WINDOW_BLOCKS) // DAY_BLOCKS
    rows, counts = (spark.read.parquet(f"{root}/{name}").where(F.col("day") >= first_day)
                    .join(F.broadcast(newest.select("attempt")), "attempt", "left_semi") for name in ("rows", "counts"))
    return head, rows.where(F.col("block_number") > head - WINDOW_BLOCKS), counts


def window_graphs(head: int, rows: DataFrame, counts: DataFrame) -> DataFrame:
    """The token graph of each trailing window."""
    frames = F.array(*[F.struct(F.lit(name).alias("timeframe"), F.lit(head - length).alias("_after"),
                                F.lit((head - length) // graph.SLIDE_STEP).alias("_cut")) for name, length in graph.TIMEFRAMES])
    cuts = [(head - length) // graph.SLIDE_STEP for _, length in graph.TIMEFRAMES]
    days = [cut * graph.SLIDE_STEP // DAY_BLOCKS for cut in cuts]
    whole = counts.select("*", F.inline(frames)).where(F.col("pane") > F.col("_cut"))
    cut = rows.where(F.col("day").isin(days) & F.col("pane").isin(cuts)).select("*", F.inline(frames)).where(
        (F.col("pane") == F.col("_cut")) & (F.col("block_number") > F.col("_after")))
    columns = ["timeframe", "contract", "node1", "node2", "rows"]
    return panes.graphs_of_counts(whole.select(*columns).unionByName(panes.pane_counts(cut, "timeframe").select(*columns)))


def window_batch(batch: DataFrame, batch_id: int, root: str, as_of=None) -> None:
    """Add a batch to the window and publish its graphs; there are none before the first row with a block."""
    spark = batch.sparkSession
    add_batch(batch, batch_id, root)
    head, rows, counts = window_state(spark, root, batch_id)
    if head is None:
        return
    day = as_of or dt.datetime.now(dt.timezone.utc).date()
    path = f"{root}/graphs/{files.new_run_id()}"
    window_graphs(head, rows, counts).write.partitionBy("timeframe").parquet(path)
    files.record_version(spark, root, "graphs", "table", path)
    newest_day = rows.where((F.col("block_number") > head - DAY_BLOCKS) & (F.col("day") >= (head - DAY_BLOCKS) // DAY_BLOCKS))
    files.publish_snapshot(newest_day, root, "window_1D", day, files.write_routed_window)
    graphs = spark.read.parquet(path)
    files.publish_snapshot(graphs.where(F.col("timeframe") == "1D").drop("timeframe"), root, "graph_1D", day)


def run_graph_stream(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1,
                     as_of=None):
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: window_batch(df, batch_id, root, as_of))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def published_graphs(spark: SparkSession, root: str) -> DataFrame:
    graphs = spark.read.parquet(files.latest_path(spark, root, "graphs", "table"))
    return graphs.select("timeframe", "node1", "node2", "contract", "label")
