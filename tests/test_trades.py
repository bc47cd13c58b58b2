"""Sandwiches, position returns and graph changes against plain versions of their definitions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators import graph, trades
from tidepool.plans import jobs, queries
from tidepool.session import new_work_dir
from tidepool.streaming.graphs import window_batch


def test_sandwich_needs_three_transactions_and_one_attacker(spark):
    def swap(tx, log_index, recipient, amount0, block=7):
        return (tx, log_index, recipient, str(amount0), "pool", block, None)

    # Made-up swaps: "eve" surrounds "ann" twice; "bob" sits in the front swap's own transaction.
    rows = [swap("t1", 1, "eve", 5), swap("t1", 2, "bob", 5), swap("t2", 3, "eve", 9), swap("t3", 4, "ann", 1),
            swap("t3", 5, "ann", 0), swap("t4", 6, "eve", -3), swap("t5", 7, "eve", -3), swap("t6", 8, "eve", -3, block=8)]
    df = spark.createDataFrame(rows, "tx_hash string, log_index int, recipient string, amount0 string, pool_address string, "
                                     "block_number bigint, date date")
    found = {(r.tx_hash, r.log_index): (r.attacker, r.front_log_index, r.back_log_index)
             for r in trades.sandwiched_swaps(df).collect()}
    assert found == {("t3", 4): ("eve", 3, 6)}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_position_return_follows_its_definition(spark, request, folder):
    root = request.getfixturevalue(folder)
    fees = {r.pool_address: r.fee_tier for r in queries.enrich_pools(spark, root).collect()}
    swaps = defaultdict(list)
    for r in queries.decode_swap_logs(spark, root).collect():
        swaps[r.pool_address].append(r)
    got = {r.pool_address: r for r in queries.liquidity_position_return(spark, root).collect()}
    assert set(got) == set(fees)
    for pool, fee in fees.items():
        rows = sorted(swaps[pool], key=lambda r: (r.block_number, r.log_index, r.tx_hash))
        found, s0, s1 = got[pool], *(int(r.sqrt_price_x96) / 2 ** 96 for r in (rows[0], rows[-1]))
        assert (found.first_date, found.last_date, found.swaps) == (rows[0].date, rows[-1].date, len(rows))
        if not s0 or not s1:
            assert found.price_effect is found.fee_effect is found.total_effect is None
            continue
        held = s1 ** 2 / s0 + s0
        assert found.price_effect == pytest.approx(2 * s1 / held)
        if fee is None:
            assert found.fee_effect is found.total_effect is None
            continue
        income = [sum(max(int(a), 0) / int(r.liquidity) for r in rows[1:] if int(r.liquidity)
                      for a in [getattr(r, name)]) for name in ("amount0", "amount1")]
        earned = fee / 1e6 * (income[0] * s1 ** 2 + income[1]) / held
        assert found.fee_effect == pytest.approx(earned)
        assert found.total_effect == pytest.approx(2 * s1 / held + earned)


def test_graph_changes_add_up_to_the_current_graphs(spark, sf01):
    edge = ["timeframe", "node1", "node2", "contract"]
    change = F.when(F.col("change") == "added", 1).otherwise(-1)
    left = queries.token_graph_changes(spark, sf01).groupBy(*edge).agg(F.sum(change).alias("n"))
    assert left.where("n NOT IN (0, 1)").isEmpty()
    now = queries.rolling_token_graphs(spark, sf01).select(*edge)
    assert sorted(left.where("n = 1").select(*edge).collect()) == sorted(now.collect())


def test_no_routed_swaps_give_no_changes_and_no_graphs(spark):
    lines = spark.createDataFrame([("window", 0, "Transaction Hash,Pool"), ("window", 1, "")],
                                  "source string, line_no bigint, line string")
    routed = graph.read_routed_swaps(lines)
    assert jobs.token_graph_changes(routed, new_work_dir(spark, "no_changes")).isEmpty()
    window_batch(lines, 0, new_work_dir(spark, "no_graphs"))
