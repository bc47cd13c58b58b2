"""Streams over landed log files equal the batch queries, across micro-batches, restarts and re-deliveries."""

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.operators import decode, graph
from tidepool.plans import queries
from tidepool.plans.context import ChainData
from tidepool.streaming import graphs, routed, swaps


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land(df, folder, key, parts):
    """Write ``df`` as ``parts`` files in ``key`` order, one write after another (landing order)."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.001)
    chunk = F.lit(len(bounds))
    for i, b in reversed(list(enumerate(bounds))):
        chunk = F.when(F.col(key) <= b, i).otherwise(chunk)
    keyed = df.withColumn("_chunk", chunk)
    for i in range(parts):
        keyed.where(F.col("_chunk") == i).drop("_chunk", key).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


@pytest.fixture(scope="module")
def landed_logs(spark, sf01):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    logs = ChainData(spark, sf01).logs.select(*[f.name for f in swaps.LOG_SCHEMA.fields])
    land(logs.withColumn("_t", F.unix_micros("landed_at").cast("double")), f"{folder}/all", "_t", 5)
    return folder


def test_swap_stream_with_restart_and_redelivery(spark, sf01, landed_logs):
    data = ChainData(spark, sf01)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = f"{work}/source"
    for i in range(3):
        shutil.copytree(f"{landed_logs}/all/part{i:03d}", f"{source}/part{i:03d}")
    swaps.run_swap_stream(spark, f"{source}/*", data.blocks, data.constants, f"{work}/tables", f"{work}/ckpt")
    for i in range(3, 5):
        shutil.copytree(f"{landed_logs}/all/part{i:03d}", f"{source}/part{i:03d}")
    # The first file arrives a second time, as a re-delivery days later.
    shutil.copytree(f"{landed_logs}/all/part000", f"{source}/part900")
    swaps.run_swap_stream(spark, f"{source}/*", data.blocks, data.constants, f"{work}/tables", f"{work}/ckpt")
    assert rows(swaps.landed_swaps(spark, f"{work}/tables")) == rows(queries.decode_swap_logs(spark, sf01))
    assert rows(swaps.current_metrics(spark, f"{work}/tables")) == rows(queries.daily_pool_metrics(spark, sf01))
    bad = swaps.quarantined_logs(spark, f"{work}/tables")
    assert bad.count() == bad.dropDuplicates(["tx_hash", "log_index"]).count() > 0
    good = queries.decode_swap_logs(spark, sf01).select("tx_hash", "log_index")
    assert bad.join(good, ["tx_hash", "log_index"]).count() == 0


def test_routed_stream_equals_batch(spark, sf01, landed_logs):
    data = ChainData(spark, sf01)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lists = decode.curve_coin_lists(data.table("pool_coins"))
    routed.run_routed_stream(spark, f"{landed_logs}/all/*", data.constants, data.pool_contracts, lists,
                             f"{work}/tables", f"{work}/ckpt")
    assert rows(routed.routed_output(spark, f"{work}/tables")) == rows(queries.routed_swap_extraction(spark, sf01))


def test_graph_stream_equals_batch(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ChainData(spark, sf01).table("routed_lines").select("source", "line_no", "line")
    land(lines.withColumn("_k", F.col("line_no").cast("double")), f"{work}/source", "_k", 4)
    graphs.run_graph_stream(spark, f"{work}/source/*", f"{work}/tables", f"{work}/ckpt")
    got = rows(graphs.published_graphs(spark, f"{work}/tables"))
    assert got == rows(queries.rolling_token_graphs(spark, sf01).select("timeframe", "node1", "node2", "contract",
                                                                         "label"))


def test_window_batches_write_only_their_own_rows(spark, sf01):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ChainData(spark, sf01).table("routed_lines").select("source", "line_no", "line").cache()
    # The newest lines come first, and the second batch is replayed after a failure.
    parts = [lines.where("line_no % 3 = 2"), lines.where("line_no % 3 = 0"), lines.where("line_no % 3 = 1")]
    for batch_id, part in ((0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2])):
        graphs.window_batch(part, batch_id, work)
    written = spark.read.parquet(f"{work}/rows").groupBy("attempt").count().orderBy("attempt").collect()
    with_block = [graph.read_routed_swaps(p).where("block_number IS NOT NULL").count() for p in parts]
    assert [r["count"] for r in written] == [with_block[k] for k in (0, 1, 1, 2)]
    expected = graph.rolling_token_graphs(graph.read_routed_swaps(lines))
    assert rows(graphs.published_graphs(spark, work)) == rows(expected.select("timeframe", "node1", "node2", "contract", "label"))
