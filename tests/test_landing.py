"""Logs landed with a topic0 column and block-bucket folders decode exactly like the raw table, with the signature
filter pushed into the scan."""

import tempfile

import pytest

from tidepool.operators import decode, routing
from tidepool.plans.context import ChainData
from tidepool.sources.landing import land_logs


@pytest.fixture(scope="module")
def landed(spark, sf01):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/logs"
    land_logs(ChainData(spark, sf01).logs, path)
    return path


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_decoders_agree_on_landed_logs(spark, sf01, landed):
    raw = ChainData(spark, sf01)
    fast = ChainData(spark, sf01, logs_path=landed)
    assert rows(fast.swaps) == rows(raw.swaps)
    lists = decode.curve_coin_lists(raw.table("pool_coins"))
    a = routing.routed_swaps(raw.logs, raw.constants, raw.pool_contracts, lists)
    b = routing.routed_swaps(fast.logs, fast.constants, fast.pool_contracts, lists)
    assert rows(a) == rows(b)
    assert rows(decode.decode_pool_created(fast.logs, fast.constants)) == rows(
        decode.decode_pool_created(raw.logs, raw.constants))


def test_signature_and_block_filters_reach_the_scan(spark, sf01, landed):
    fast = ChainData(spark, sf01, logs_path=landed)
    plan = fast.swaps._jdf.queryExecution().executedPlan().toString()
    assert "topic0" in plan.split("PushedFilters")[1][:400]
    scan = decode.scan_logs(fast.logs, 21_800_000, 21_810_000)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block_bucket" in plan
