"""Exact split sizes and the one-pass sliding-window replay against a run-by-run simulation."""

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from tidepool.operators import graph, splits
from tidepool.operators.ordering import kth_key
from tidepool.plans import queries


def test_random_split_is_exact_disjoint_and_seeded(spark, sf01):
    # Splits read their input several times, so jobs stage it first; the test does the same.
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/export"
    queries.feature_export(spark, sf01).write.parquet(path)
    export = spark.read.parquet(path)
    n = export.count()
    first = splits.random_split(export, 7).where("is_train").select("pool_address", "date")
    again = splits.random_split(export, 7).where("is_train").select("pool_address", "date")
    other = splits.random_split(export, 8).where("is_train").select("pool_address", "date")
    assert first.count() == n * 8 // 10
    assert first.exceptAll(again).count() == 0
    assert first.exceptAll(other).count() > 0


def test_tail_holdout_and_adaptive_sizes(spark):
    rows = [(f"p{i % 7}", dt.date(2025, 1, 1 + i // 7)) for i in range(40)]
    df = spark.createDataFrame(rows, "pool_address string, date date")
    held = splits.tail_holdout(df, 0.1)
    assert held.where("is_validation").count() == 4
    latest = held.where("is_validation").agg(F.min("date")).first()[0]
    assert held.where(~F.col("is_validation") & (F.col("date") > latest)).count() == 0
    few = df.where(F.col("date") < dt.date(2025, 1, 4))
    split = splits.adaptive_split(few)
    assert split.where(F.col("split") == "train").count() == few.count() * 8 // 10


def test_kth_key_matches_sorted_order(spark):
    values = [random.Random(3).randint(0, 10_000) for _ in range(500)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    for position in (0, 250, 499):
        got = kth_key(df, ["v", "i"], F.lit(position), [F.floor(F.col("v") / 100)]).first()["kth"]
        assert (got.v, got.i) == sorted((v, i) for i, v in enumerate(values))[position]


def simulate(rows, length, step, eviction, span=300):
    lo, hi = min(r[2] for r in rows), max(r[2] for r in rows)
    state = []
    h = lo + length - 1
    while h <= hi:
        start = h - length + 1
        if eviction == "full":
            state = [r for r in state if r[2] >= start]
        else:
            state = [r for r in state if not (start - span <= r[2] < start)]
        fresh = [r for r in rows if h - span < r[2] <= h]
        hashes = {r[0] for r in fresh}
        state = [r for r in state if r[0] not in hashes] + fresh
        h += step
    return sorted(state)


def test_replay_equals_simulation(spark):
    rng = random.Random(11)
    # Made-up hops: several per transaction, some transactions spread over distant blocks.
    rows = []
    for t in range(400):
        base = rng.randint(0, 20_000)
        for k in range(rng.randint(1, 3)):
            rows.append((f"tx{t}", k, base + (rng.randint(0, 900) if rng.random() < 0.2 else 0)))
    df = spark.createDataFrame(rows, "tx_hash string, log_index int, block_number bigint")
    for length, step, eviction in ((7200, 300, "full"), (7200, 300, "slice"), (5000, 700, "slice"),
                                   (5000, 700, "full"), (3000, 200, "full")):
        got = sorted(tuple(r) for r in graph.replay_sliding_window(df, length, step, eviction).collect())
        assert got == simulate(rows, length, step, eviction), (length, step, eviction)


def test_exact_median_matches_statistics(spark):
    import statistics

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tidepool.operators.reports import exact_median

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.integers(0, 50), min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([("g", v) for v in values], "k string, v bigint")
        got = exact_median(df, ["k"], "v", "m").first().m
        assert got == statistics.median(values)

    check()
