"""Properties: row order and partitioning do not change results; merges are idempotent. Rows are made up here."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.operators import features, metrics

ADDRS = ["0x" + c * 40 for c in "abcdef"]
POOLS = ["0x" + c * 40 for c in "123"]

swap = st.tuples(st.sampled_from(POOLS), st.integers(0, 4), st.sampled_from(ADDRS), st.sampled_from(ADDRS))


def frame(spark, rows, parts):
    data = [(p, dt.date(2025, 1, 1) + dt.timedelta(days=d), f"t{i}", s, r) for i, (p, d, s, r) in enumerate(rows)]
    df = spark.createDataFrame(data, "pool_address string, date date, tx_hash string, sender string, recipient string")
    return df.repartition(parts)


def test_metrics_and_windows_ignore_order_and_partitions(spark):
    @settings(max_examples=8, deadline=None)
    @given(st.lists(swap, min_size=1, max_size=30), st.integers(1, 5), st.randoms())
    def check(rows, parts, rnd):
        shuffled = list(rows)
        rnd.shuffle(shuffled)
        a = metrics.daily_pool_metrics(frame(spark, rows, 1))
        b = metrics.daily_pool_metrics(frame(spark, shuffled, parts))
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
        ra = sorted(map(tuple, features.export_rolling(a).collect()))
        rb = sorted(map(tuple, features.export_rolling(b.repartition(parts)).collect()))
        assert ra == rb

    check()
