"""Quality rating of texts by ordinal cumulative-link regression.

One set of weights gives every text a score, and ordered thresholds turn it into the probability of each grade: the
chance of reaching grade k is the logistic function of the score minus the k-th threshold. The weights are shared by all
grades, so the grades keep their order. Features are hashed: which words a text holds, and how its tokens look (their
last characters by class, and repeats of the token before), as shares of all tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm import textbatch as tb

WORD_BUCKETS = 1 << 22
SHAPE_BUCKETS = 1 << 12
SHAPE_SCALE = 8.0
# Upper case, lower case and digits each become one class; other ASCII stays itself.
CLASSES = np.array([65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b
                    for b in range(256)], np.uint8)


class RatingModel(NamedTuple):
    """Non-zero weights by feature, and the ordered thresholds between the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value of all features of a run of texts."""
    starts, ends, text = tb.find_words(data, offsets, tb.PUNCTUATION)
    words = tb.range_hash(tb.prefix_hash(tb.lower_latin(data)), starts, ends) % np.uint64(WORD_BUCKETS)
    once = np.unique(text.astype(np.uint64) * np.uint64(WORD_BUCKETS) + words)
    starts, ends, token_text = tb.find_words(data, offsets)
    shapes = tb.range_hash(tb.prefix_hash(CLASSES[data]), np.maximum(ends - 3, starts), ends)
    shapes = (shapes % np.uint64(SHAPE_BUCKETS - 1)).astype(np.int64)
    tokens = tb.range_hash(tb.prefix_hash(data), starts, ends)
    repeats = np.flatnonzero((tokens[1:] == tokens[:-1]) & (token_text[1:] == token_text[:-1])) + 1
    looks = np.concatenate([shapes, np.full(len(repeats), SHAPE_BUCKETS - 1)]) + WORD_BUCKETS
    of = np.concatenate([token_text, token_text[repeats]])
    value = SHAPE_SCALE / tb.count_per_text(token_text, len(offsets) - 1)[of] if len(of) else np.zeros(0)
    return (np.concatenate([(once // np.uint64(WORD_BUCKETS)).astype(np.int64), of]),
            np.concatenate([(once % np.uint64(WORD_BUCKETS)).astype(np.int64), looks]),
            np.concatenate([np.ones(len(once)), value]))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_ratings(texts: list[bytes], ratings: np.ndarray, grades: int, rounds: int = 40, rate: float = 0.2,
                shrink: float = 1e-4, least_texts: int = 5, least_signal: float = 3.0, seed: int = 3) -> RatingModel:
    """Maximum likelihood by stochastic gradient steps.

    Only features tell grades apart that stand in ``least_texts`` texts or more, whose mean rating is ``least_signal``
    standard errors away from that of all texts; chance words are left out, so the model doesn't learn texts by heart.
    """
    parts, row = [], 0
    for first, data, offsets in tb.text_slices(pa.array(texts, pa.large_binary())):
        of, feature, value = text_features(data, offsets)
        parts.append((of + first, feature, value))
    of, feature, value = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, int),) * 3
    known, slot = np.unique(feature, return_inverse=True)
    pairs = np.unique(slot * (len(texts) + 1) + of)
    has, text = pairs // (len(texts) + 1), pairs % (len(texts) + 1)
    in_texts = np.bincount(has, minlength=len(known))
    offset = np.bincount(has, (ratings - ratings.mean())[text], len(known)) if len(texts) else np.zeros(0)
    signal = np.abs(offset) / np.sqrt(np.maximum(in_texts, 1)) / (ratings.std() if len(texts) and ratings.std() else 1.0)
    kept = ((in_texts >= least_texts) & (signal >= least_signal))[slot]
    of, slot, value = of[kept], slot[kept], value[kept]
    order = np.argsort(of, kind="stable")
    of, slot, value = of[order], slot[order], value[order]
    begins = np.searchsorted(of, np.arange(len(texts) + 1))
    weights, squares = np.zeros(len(known)), np.full(len(known), 1e-4)
    share = np.array([(ratings >= k).mean() if len(ratings) else 0.5 for k in range(1, grades)]).clip(0.01, 0.99)
    thresholds, threshold_squares = np.log(1 / share - 1), np.full(grades - 1, 1e-4)
    rng = np.random.default_rng(seed)
    for _ in range(rounds if len(texts) else 0):
        shuffled = rng.permutation(len(texts))
        for at in range(0, len(texts), 64):
            rows = shuffled[at:at + 64]
            sizes = begins[rows + 1] - begins[rows]
            where = np.repeat(begins[rows] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
            mine = np.repeat(np.arange(len(rows)), sizes)
            score = np.bincount(mine, weights[slot[where]] * value[where], len(rows))
            reach = np.concatenate([np.ones((len(rows), 1)), logistic(score[:, None] - thresholds),
                                    np.zeros((len(rows), 1))], 1)
            y = ratings[rows]
            here, above = reach[np.arange(len(rows)), y], reach[np.arange(len(rows)), y + 1]
            slope_here, slope_above = here * (1 - here), above * (1 - above)
            chance = np.maximum(here - above, 1e-9)
            pull = np.bincount(slot[where], ((slope_here - slope_above) / chance)[mine] * value[where], len(known)) / len(rows)
            pull -= shrink * weights
            squares += pull ** 2
            weights += rate * pull / np.sqrt(squares)
            push = (np.bincount(np.minimum(y, grades - 2), np.where(y < grades - 1, slope_above / chance, 0), grades - 1)
                    - np.bincount(np.maximum(y - 1, 0), np.where(y > 0, slope_here / chance, 0), grades - 1)) / len(rows)
            threshold_squares += push ** 2
            thresholds = np.maximum.accumulate(thresholds + rate * push / np.sqrt(threshold_squares))
    used = np.flatnonzero(weights)
    return RatingModel(known[used], weights[used].astype(np.float32), thresholds)


def train_ratings(documents: DataFrame, ratings: DataFrame, grades: int, most_rows: int = 3000) -> RatingModel:
    """Fit on up to ``most_rows`` rated documents, the first by a hash of their ids.

    ``ratings`` has doc_id and rating from 0 to ``grades`` - 1; others and nulls are left out.
    """
    sample = (ratings.filter(F.col("rating").between(0, grades - 1)).select("doc_id", "rating")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "rating").limit(most_rows))
    rows = (documents.filter("text IS NOT NULL").select("doc_id", F.encode("text", "UTF-8").alias("text"))
            .join(F.broadcast(sample), "doc_id").select("doc_id", "text", "rating").limit(most_rows).collect())
    rows = sorted((r["doc_id"], r["rating"], bytes(r["text"])) for r in rows)
    return fit_ratings([t for _, _, t in rows], np.array([r for _, r, _ in rows], int), grades)


def rate_documents(documents: DataFrame, model: RatingModel, wanted: int, least: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, tail_probability (of grade ``wanted`` or better) and selected, for every document.

    A document is selected if its tail probability is at least ``least``. ``documents`` needs doc_id and text; other
    columns are ignored. A text without words (null, empty or blank) has grade and probability 0. Repeated rows are
    rated each; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RatingModel(*shared.value)
        table = np.zeros(WORD_BUCKETS + SHAPE_BUCKETS, np.float32)
        table[known.features] = known.weights
        for batch in batches:
            grade, tail = [np.zeros(0)], [np.zeros(0)]
            for _, data, offsets in tb.text_slices(batch.column("text")):
                of, feature, value = text_features(data, offsets)
                n = len(offsets) - 1
                score = tb.count_per_text(of, n, table[feature] * value)
                reach = logistic(score[:, None] - known.thresholds) * (tb.count_per_text(of, n) > 0)[:, None]
                grade.append(reach.sum(1))
                tail.append(reach[:, wanted - 1])
            tail = np.concatenate(tail)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(grade)), pa.array(tail),
                                              pa.array(tail >= least)],
                                             ["doc_id", "expected_grade", "tail_probability", "selected"])

    given = documents.select("doc_id", F.col("text").cast("binary"))
    return given.mapInArrow(rate, T.StructType([
        given.schema["doc_id"], T.StructField("expected_grade", T.DoubleType()),
        T.StructField("tail_probability", T.DoubleType()), T.StructField("selected", T.BooleanType())]))
