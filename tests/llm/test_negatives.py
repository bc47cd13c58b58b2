"""Hard negatives against brute force over plain whole-number products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, rank string"


def expected(rows, is_anchor):
    ok = [(i, [math.floor(256 * x) for x in v], k) for i, v, k, *_ in rows
          if v is not None and k is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, vector, label in ok:
        if not is_anchor(a):
            continue
        scores = {i: (sum(x * y for x, y in zip(vector, v)), k) for i, v, k in ok if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i][0], i))
        for p in [i for i in ranked if scores[i][1] == label][:5]:
            s = scores[p][0]
            fit = [i for i in ranked if scores[i][1] != label and 80 * s <= 100 * scores[i][0] <= 100 * s]
            found |= {(a, p, n + 1, i, s, scores[i][0]) for n, i in enumerate(fit[:5])}
    return found


@pytest.mark.parametrize("size", [0.2, 3.0, 1e6])
def test_negatives_match_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "CANDIDATES", 32)
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    rng = random.Random(5)
    centres = [[rng.gauss(0, size) for _ in range(7)] for _ in range(4)]
    rows = []
    for i in range(300):
        centre = centres[rng.randrange(4)]
        rows.append((i, [x + rng.gauss(0, size / 4) for x in centre], rng.randrange(3), "clash", "clash"))
    # Ties, rows that take no part, and a label with one row only.
    rows += [(400 + i, rows[i % 3][1], i % 3, "", "") for i in range(60)]
    rows += [(500, None, 1, "", ""), (510, [1.0] * 6 + [None], 1, "", ""), (520, [math.nan] * 7, 1, "", ""),
             (530, [math.inf] * 7, 1, "", ""), (540, [1.0] * 7, None, "", ""), (550, centres[0], 9, "", "")]
    got = negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert set(got) == expected(rows, lambda i: i % 10 == 0) and len(set(got)) == len(got) > 100


def test_empty_tables_and_tables_without_anchors_give_no_rows(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.1], 1, "", ""), (2, [0.5, 0.2], 2, "", "")], SCHEMA)
    assert negatives.mine_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert negatives.mine_negatives(frame, F.lit(False)).count() == 0


def test_packed_scores_are_exact():
    rng = np.random.default_rng(1)
    for low, high in ((-120, 120), (0, 9), (-3, 0), (-10 ** 8, 10 ** 8)):
        rows = rng.integers(low, high + 1, (53, 48))
        packing = negatives.Packing(48, int(rows.min()), float(rows.sum(1).max()), float((rows.astype(float) ** 2).sum(1).max()))
        assert packing.fields > 1 or high > 1000
        assert np.array_equal(packing.scores(rows[:9], packing.pack(rows), rows.sum(1)), rows[:9] @ rows.T)
