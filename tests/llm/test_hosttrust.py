"""Spreading trust until it settles."""

from tidepool.llm import hosttrust


def test_scores_settle_to_the_tolerance(spark):
    # Two hosts that link to each other pass trust back and forth: x = 0.4 + 0.6 y and y = 0.6 x.
    seeds = spark.createDataFrame([("trust", "a", 1.0)], "kind string, host string, seed double")
    links = spark.createDataFrame([("trust", "a", "b", 1.0), ("trust", "b", "a", 1.0)],
                                  "kind string, src string, dst string, weight double")
    got = {r["host"]: r["score"] for r in hosttrust.spread(seeds, links, 0.6, 1e-3).collect()}
    x = 0.4 / (1 - 0.6 ** 2)
    assert abs(got["a"] - x) < 3e-3 and abs(got["b"] - 0.6 * x) < 3e-3
