"""Hand-worked cases of scheduled collections, stored windows, token distances and pool yields; rows are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.operators import blocks, decode, graph, routing, states
from tidepool.plans import jobs, queries
from tidepool.plans.context import ChainData
from tidepool.sources import files
from tidepool.streaming import swaps


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def headers(spark, rows):
    return spark.createDataFrame([(n, dt.datetime(2025, 1, *t, tzinfo=dt.timezone.utc)) for n, t in rows],
                                 "block_number long, block_time timestamp")


def test_midnight_runs_end_at_the_newest_block_of_their_time(spark):
    chain = headers(spark, [(1, (1, 23, 59)), (2, (2, 0, 0)), (3, (2, 12, 0)), (4, (4, 1, 0))])
    got = blocks.scheduled_ranges(chain, width=10).orderBy("date").collect()
    assert [(r["date"].day, r["start_block"], r["end_block"]) for r in got] == [(2, -8, 2), (3, -7, 3), (4, -7, 3)]
    assert blocks.scheduled_ranges(chain.where("block_number = 1")).count() == 0


def test_replayed_collections_match_a_plain_count(spark, sf001):
    data = ChainData(spark, sf001)
    chain = data.blocks.toPandas().sort_values("block_number")
    logs = decode.decode_swaps(data.logs, data.constants).select("pool_address", "block_number", "sender", "recipient")
    logs = logs.toPandas()
    known = {r[0] for table in (data.table("stored_pools"), data.enriched_pools)
             for r in table.select("pool_address").collect()}
    want = {}
    day = chain.block_time.min().normalize()
    while (day := day + dt.timedelta(days=1)) <= chain.block_time.max():
        head = chain[chain.block_time <= day].block_number.max()
        for pool, rows in logs[logs.block_number.between(head - 7200, head)].groupby("pool_address"):
            if pool in known:
                want[pool, day.date()] = (len(rows), len({*rows.sender, *rows.recipient}))
    got = queries.scheduled_collection_replay(spark, sf001).collect()
    assert want and {(r["pool_address"], r["date"]): (r["tx_count"], r["unique_users"]) for r in got} == want


def test_hops_follow_the_shortest_path(spark):
    edges = [("a", "w"), ("b", "w"), ("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y"), ("a", "w")]
    edges = spark.createDataFrame(edges, "node1 string, node2 string")
    hops = dict(jobs.token_hops(edges, "w", scratch()).collect())
    assert hops == {"w": 0, "a": 1, "b": 1, "c": 2, "d": 3, "e": 4, "x": None, "y": None}
    assert set(dict(jobs.token_hops(edges, "absent", scratch()).collect()).values()) == {None}
    assert jobs.token_hops(edges.limit(0), "w", scratch()).count() == 0


@pytest.mark.parametrize("protocol, fields", [("Uniswap V3", 9), ("Unknown", 5)])
def test_window_files_read_back(spark, protocol, fields):
    row = ("0xa", "0xp", "", '0x"t"', 7, protocol, "", "", "")
    window = spark.createDataFrame([row, row], "tx_hash string, pool_address string, input_token string, output_token string,"
                                   "block_number long, protocol string, pool_id string, sender string, fee string")
    path = files.write_routed_window(window, f"{scratch()}/window")
    assert {line["value"].count(",") for line in spark.read.text(path).collect()} == {fields - 1}
    assert [tuple(r)[2:] for r in files.read_routed_files(spark, path).collect()] == [row, row]


def test_updated_windows_match_a_plain_merge(spark, sf01):
    data = ChainData(spark, sf01)
    columns = graph.ROUTED_COLUMNS[2:]
    head = data.logs.agg(F.max("block_number")).first()[0]
    fresh = [tuple(r) for r in queries.routed_swap_extraction(spark, sf01).select(*columns).collect() if r[4] > head - 300]
    hashes = {r[0] for r in fresh}
    stored = [tuple(r) for r in queries.read_routed_swaps(spark, sf01).select(*columns).collect()]
    rows = fresh + [r for r in stored if r[4] is not None and r[0] not in hashes]
    want = sorted((name, *r) for name, length in graph.TIMEFRAMES for r in rows if r[4] > head - length)
    done = jobs.update_routed_windows(data, graph.read_routed_swaps(data.table("routed_lines")), scratch(), "2025-03-17")
    assert sorted(map(tuple, done.table.collect())) == want
    back = [(name, *r) for name, path in done.paths.items() for r in files.read_routed_files(spark, path).select(*columns).collect()]
    assert sorted(back) == want


def test_routed_logs_keep_only_routed_transactions(spark, sf001):
    c = ChainData(spark, sf001).constants
    swap, router = [c.topic("v2_swap")], c.routers[0].upper().replace("0X", "0x")
    logs = [(1, 0, "t1", "0xp", swap, "0x"), (1, 0, "t1", "0xp", swap, "0x"), (1, 1, "t1", router, None, None),
            (1, 0, "t2", "0xp", swap, "0x"), (2, 0, "t3", None, swap, None)]
    logs = spark.createDataFrame(logs, "block_number long, log_index int, tx_hash string, address string, "
                                 "topics array<string>, data string")
    assert sorted((r["tx_hash"], r["log_index"]) for r in routing.routed_logs(logs, c).collect()) == [("t1", 0), ("t1", 1)]


def test_daily_liquidity_takes_the_last_swap(spark):
    day, q96 = dt.date(2025, 1, 1), 2 ** 96
    rows = [("0xp", day, 5, 1, "t", "10", str(2 * q96)), ("0xp", day, 5, 2, "t", "11", str(3 * q96)),
            ("0xp", day, 4, 9, "t", "12", str(q96)), ("0xq", day, 4, 9, "t", "13", str(q96))]
    rows = spark.createDataFrame(rows, "pool_address string, date date, block_number long, log_index int, tx_hash string,"
                                 "liquidity string, sqrt_price_x96 string")
    contracts = spark.createDataFrame([("0xP", "0xA", "0xB", 500)], "pool_address string, token0 string, token1 string, fee_tier int")
    tokens = spark.createDataFrame([("0xa", "A", 19, "A"), ("0xb", "B", None, "B")],
                                   "token_address string, symbol string, decimals int, name string")
    got = {r["pool_address"]: tuple(r)[2:] for r in states.pool_liquidity_history(rows, contracts, tokens).collect()}
    assert got["0xp"] == ("11", str(3 * q96), pytest.approx(90), pytest.approx(10), pytest.approx(90))
    assert got["0xq"] == ("13", str(q96), None, None, None)


def test_fee_yield_counts_the_weth_side(spark, sf001):
    c = ChainData(spark, sf001).constants
    eth = 10 ** 18
    pools = [("0xa", "V3", c.weth, "0xt", str(5 * eth), "1", 500), ("0xb", "v3", "0xt", c.weth, "1", "0", 500),
             ("0xc", "v3", c.weth, "0xt", str(eth), "1", None), ("0xd", "v2", c.weth, "0xt", str(eth), "1", None)]
    snapshots = spark.createDataFrame([(*p, "1", 9) for p in pools],
                                      "pool_address string, protocol string, token0 string, token1 string, reserve0 string,"
                                      "reserve1 string, fee_tier int, sqrt_price_x96 string, block_number long")
    tokens = spark.createDataFrame([], "token_address string, symbol string, decimals int, name string")
    traded = spark.createDataFrame([("0xa", str(-3 * eth), "7"), ("0xa", str(eth), "-7"), ("0xb", "9", str(2 * eth))],
                                   "pool_address string, amount0 string, amount1 string")
    got = {r["pool_address"]: tuple(r)[1:] for r in states.pool_fee_yield(traded, snapshots, tokens, c, days=5).collect()}
    assert got == {"0xa": pytest.approx((4, 0.002, 10, 0.0005, 0.002 / 10 * 73)), "0xb": (2, pytest.approx(0.001), 0, 0.0005, None),
                   "0xc": (0, None, 2, None, None)}


def test_log_delivered_again_after_a_late_header_lands_once(spark, sf001):
    data = ChainData(spark, sf001)
    one = decode.decode_swaps(data.logs, data.constants).limit(1).collect()[0]
    log = data.logs.where((F.col("tx_hash") == one["tx_hash"]) & (F.col("log_index") == one["log_index"]))
    before = headers(spark, [(one["block_number"] - 5, (1, 23, 59))])
    late = before.unionByName(headers(spark, [(one["block_number"] - 1, (2, 0, 1))]))
    root = scratch()
    for batch, chain in enumerate((before, late)):
        swaps.land_batch(log, batch, chain, data.constants, root, with_metrics=True)
    assert swaps.landed_swaps(spark, root).count() == 1
    assert [r["tx_count"] for r in swaps.current_metrics(spark, root).collect()] == [1]
