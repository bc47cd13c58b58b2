"""Approximate queries against their exact counterparts, within the stated error."""

import math

from pyspark.sql import functions as F

from tidepool.plans import queries


def test_daily_users_estimate(spark, sf01):
    approx = queries.approx_daily_users(spark, sf01)
    exact = queries.daily_pool_metrics(spark, sf01)
    rows = approx.join(exact, ["pool_address", "date"]).collect()
    assert len(rows) == exact.count()
    errors = [abs(r.approx_unique_users - r.unique_users) / r.unique_users for r in rows]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.02 for e in errors) >= 0.99 * len(errors)
    assert all(r.approx_unique_users == r.unique_users for r in rows if r.unique_users <= 100)


def test_quantiles_are_actual_counts_in_rank(spark, sf01):
    q = queries.approx_activity_quantiles(spark, sf01).collect()
    exact = {}
    for r in queries.daily_pool_metrics(spark, sf01).collect():
        exact.setdefault(r.date, []).append(r.tx_count)
    for r in q:
        counts = sorted(exact[r.date])
        n = len(counts)
        assert r.pools == n and r.p50 <= r.p90 <= r.p99
        for value, p in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            ranks = [i + 1 for i, c in enumerate(counts) if c == value]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)


def test_window_traders_estimate(spark, sf01):
    approx = queries.approx_window_traders(spark, sf01)
    swaps = queries.decode_swap_logs(spark, sf01)
    head = swaps.agg(F.max("block_number")).first()[0]
    frames = spark.createDataFrame([("1D", 7200), ("3D", 21600), ("1W", 50400), ("3W", 151200), ("1M", 302400)],
                                   "timeframe string, length bigint")
    exact = (swaps.crossJoin(frames).where(F.col("block_number") > head - F.col("length"))
             .groupBy("timeframe", "pool_address").agg(F.count("*").alias("n"), F.count_distinct("sender").alias("s")))
    rows = approx.join(exact, ["timeframe", "pool_address"]).collect()
    assert len(rows) == exact.count() == approx.count()
    assert all(r.swaps == r.n for r in rows)
    assert all(abs(r.approx_senders - r.s) <= 0.1 * r.s for r in rows)
