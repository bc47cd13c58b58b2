"""Hand-worked cases of collecting swaps and their daily counts; all rows are made up for the test."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tidepool.operators import decode, metrics
from tidepool.plans import jobs, queries
from tidepool.plans.context import ChainData
from tidepool.streaming import routed


def test_volumes_keep_every_digit(spark):
    day = dt.date(2025, 1, 1)
    groups = {"a": [10 ** 15 - 1, -1], "b": [10 ** 77 + 7, -(10 ** 77) - 5], "c": [0], "d": [10 ** 30 - 1, 10 ** 15]}
    rows = [(p, day, str(x), str(-x)) for p, xs in groups.items() for x in xs]
    got = metrics.daily_pool_volume(spark.createDataFrame(rows, "pool_address string, date date, amount0 string, amount1 string"))
    want = {p: str(sum(map(abs, xs))) for p, xs in groups.items()}
    assert {r["pool_address"]: (r["volume_token0"], r["volume_token1"]) for r in got.collect()} == {
        p: (x, x) for p, x in want.items()}


def test_audit_covers_common_days_only(spark):
    def table(rows):
        return spark.createDataFrame([(p, dt.date(2025, 1, d), n, u) for p, d, n, u in rows],
                                     "pool_address string, date date, tx_count long, unique_users long")

    stored = table([("a", 1, 5, 5), ("a", 2, 5, 5), ("b", 2, 1, 1), ("a", 3, 2, 2)])
    counted = table([("a", 2, 5, 5), ("c", 2, 1, 1), ("a", 3, 2, 1), ("a", 4, 9, 9)])
    got = {(r["pool_address"], r["date"].day): r["status"] for r in metrics.audit_stored_metrics(stored, counted).collect()}
    assert got == {("a", 2): "equal", ("b", 2): "only_stored", ("c", 2): "only_counted", ("a", 3): "different"}
    assert metrics.audit_stored_metrics(stored, counted.where("date > '2025-01-03'")).count() == 0


def test_swaps_at_and_past_the_head_get_the_last_day(spark, sf001):
    data = ChainData(spark, sf001)
    head, last = data.blocks.agg(F.max("block_number"), F.max(F.to_date("block_time"))).first()
    one = jobs.stablecoin_swap_logs(data).limit(1).collect()[0]
    log = data.logs.where((F.col("tx_hash") == one["tx_hash"]) & (F.col("log_index") == one["log_index"])).limit(1)
    late = [log.withColumns({"block_number": F.lit(head + k).cast("long"), "tx_hash": F.lit(f"0x{k}")}) for k in (0, 50)]
    data = type("WithLateLogs", (ChainData,), {"logs": late[0].unionByName(late[1])})(spark, sf001)
    assert [(r["block_number"] - head, r["date"]) for r in jobs.stablecoin_swap_rows(data).orderBy("block_number").collect()
            ] == [(0, last), (50, last)]


def test_routed_batch_replayed_after_a_stop_loses_no_hop(spark, sf001, monkeypatch):
    data = ChainData(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    coins = decode.curve_coin_lists(data.table("pool_coins"))
    append, calls = routed._append_new, []

    def stop_before_the_output(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError("stopped for the test")
        return append(*args)

    monkeypatch.setattr(routed, "_append_new", stop_before_the_output)
    for _ in range(2):
        try:
            routed.route_batch(data.logs, 0, data.constants, data.pool_contracts, coins, root)
        except InterruptedError:
            continue
    got = spark.read.parquet(f"{root}/{routed.OUTPUT}")
    expected = queries.routed_swap_extraction(spark, sf001)
    assert len(calls) == 6 and got.count() == expected.count() > 0


@pytest.mark.parametrize("line, block", [("9" * 18, 10 ** 18 - 1), ("9000000000000000000", 9 * 10 ** 18), ("9" * 19, None)])
def test_block_numbers_use_the_whole_range(spark, line, block):
    from tidepool.operators.graph import read_routed_swaps

    lines = spark.createDataFrame([("f", 1, f"0xa,0xb,0xc,0xd,{line}")], "source string, line_no long, line string")
    assert read_routed_swaps(lines).first()["block_number"] == block
