"""Hard negatives for training embeddings, scored by Kronecker-packed products.

Vectors become whole numbers. Each component of several candidates, made positive by a common bias, goes into a field of
its own of one wide number, so that one multiplication per component of an anchor serves them all, and the sums come out
side by side, exact. The wide numbers stay below 2^53, where double precision is exact and matrix products are fast.
Anchors and candidates are scored block by block; only the best few of each block leave a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import staged

CANDIDATES = 4096
ANCHORS = 512
EXACT_BITS = 53
NONE = np.iinfo(np.int64).min


class Packing:
    """How candidates share wide numbers: the bias, the bits of a field and the number of fields."""

    def __init__(self, width: int, low: int, most_sum: float, most_square: float):
        self.width, self.bias = width, max(0, -low)
        # No product of two biased vectors is above the largest square of one; the margin covers rounding.
        largest = (most_square + 2.0 * self.bias * max(0.0, most_sum) + width * float(self.bias) ** 2) * 1.001
        self.bits = int(largest).bit_length() + 1
        self.fields = max(1, EXACT_BITS // max(1, self.bits))
        self.kind = np.float64 if self.bits <= EXACT_BITS else np.int64

    def pack(self, rows: np.ndarray) -> np.ndarray:
        """Wide numbers of ``fields`` candidates each; the last ones may have empty fields."""
        size = -(-len(rows) // self.fields)
        parts = np.zeros((self.fields, size, self.width), self.kind)
        parts.reshape(-1, self.width)[:len(rows)] = rows + self.bias
        return sum((parts[k] * self.kind(1 << self.bits * k) for k in range(1, self.fields)), parts[0])

    def scores(self, anchors: np.ndarray, packed: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Inner product of each anchor with each candidate; ``sums`` are the candidates' sums of components."""
        biased = anchors + self.bias
        wide = (biased.astype(self.kind) @ packed.T).astype(np.int64)
        if self.fields > 1:
            wide = np.concatenate([wide >> self.bits * k & (1 << self.bits) - 1 for k in range(self.fields)], 1)
        return wide[:, :len(sums)] - self.bias * (sums[None, :] + biased.sum(1)[:, None])


def integer_rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column of whole numbers as a matrix, shorter lists padded with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    rows = np.zeros((len(column), width), np.int64)
    rows[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        column.flatten().to_numpy(zero_copy_only=False)
    return rows


def in_blocks(rows: DataFrame, size: int, columns: dict[str, Callable[[pa.Table], np.ndarray]]) -> DataFrame:
    """``rows`` packed into rows of up to ``size``, each column the bytes of the array that its function makes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(table: pa.Table) -> pa.RecordBatch:
            table = table.sort_by("vec_id").combine_chunks()
            return pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(make(table)).tobytes()], pa.binary())
                                               for make in columns.values()], list(columns))

        waiting = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            while len(waiting) >= size:
                yield packed(waiting[:size])
                waiting = waiting[size:]
        if waiting is not None and len(waiting):
            yield packed(waiting)

    return rows.mapInArrow(pack, ", ".join(f"{name} binary" for name in columns))


def best_columns(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest allowed scores of each row; of equal scores the first columns win."""
    if scores.shape[1] > count:
        held = np.where(allowed, scores, NONE)
        allowed = allowed & (held >= np.partition(held, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[first], column[first]


def numbers(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)


def best_partners(anchors: DataFrame, candidates: DataFrame, packing: Packing, count: int, positives: int = 0) -> DataFrame:
    """anchor_id, place, other_id and score of the best partners of every anchor.

    Without ``positives`` these are rows of the anchor's own label, at place 0. Otherwise each anchor brings that many
    score ranges (``low`` and ``high``), and gets the best rows of other labels within each, at the range's place.
    """
    width = packing.width
    columns = {"a_ids": lambda t: numbers(t, "vec_id"), "a_labels": lambda t: numbers(t, "label"),
               "a_rows": lambda t: integer_rows(t["vector"].chunk(0), width)}
    if positives:
        columns |= {f"a_{side}": lambda t, side=side: integer_rows(t[side].chunk(0), positives) for side in ("low", "high")}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                given = {name: np.frombuffer(batch.column(name)[at].as_buffer(), np.int64)
                         for name in batch.schema.names if name != "packed"}
                packed = np.frombuffer(batch.column("packed")[at].as_buffer(), packing.kind).reshape(-1, width)
                scores = packing.scores(given["a_rows"].reshape(-1, width), packed, given["sums"])
                same = given["a_labels"][:, None] == given["labels"]
                if positives:
                    low, high = (given[side].reshape(-1, positives).T[:, :, None] for side in ("a_low", "a_high"))
                    allowed = [~same & (scores >= low[k]) & (scores <= high[k]) for k in range(positives)]
                else:
                    allowed = [same & (given["a_ids"][:, None] != given["ids"])]
                for place, fits in enumerate(allowed):
                    row, column = best_columns(scores, fits, count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(given["a_ids"][row]), pa.array(np.full(len(row), place, np.int32)),
                         pa.array(given["ids"][column]), pa.array(scores[row, column])],
                        ["anchor_id", "place", "other_id", "score"])

    # The anchors are a stated set of queries against all rows: blocks of both sides meet, never single rows.
    met = candidates.crossJoin(in_blocks(anchors, ANCHORS, columns))
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id")
    return (met.mapInArrow(score, "anchor_id long, place int, other_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count))


def mine_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``embeddings`` needs vec_id, embedding and label, a whole number; other columns are ignored. Components are multiplied
    by ``scale`` and rounded down, and a score is the inner product of two such vectors. An anchor's positives are the
    rows of its label with the highest scores. For each of them come the rows of other labels whose scores are highest but
    not above the positive's, and at least ``least_percent`` of it. Equal scores rank by vec_id.

    Rows with a null id, label, vector or component, or a non-finite component, take no part. Shorter vectors count as
    padded with zeros, and scores must fit into 64 bits. An id that repeats is one anchor, by its smallest label and
    vector, but each of its rows is a candidate for others. An empty table, or one without anchors, gives no rows.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = (embeddings.filter(fine & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    total = F.aggregate("vector", F.lit(0.0), lambda a, b: a + b)
    square = F.aggregate("vector", F.lit(0.0), lambda a, b: a + b.cast("double") * b)
    shape = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(total), F.max(square)).first()
    packing = Packing(*(x or 0 for x in shape))

    candidates = staged(in_blocks(rows.select("vec_id", "label", "vector"), CANDIDATES, {
        "ids": lambda t: numbers(t, "vec_id"), "labels": lambda t: numbers(t, "label"),
        "sums": lambda t: integer_rows(t["vector"].chunk(0), packing.width).sum(1),
        "packed": lambda t: packing.pack(integer_rows(t["vector"].chunk(0), packing.width))}), "candidates")
    anchors = staged(rows.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("vec_id", "row.*"), "anchors")

    near = staged(best_partners(anchors, candidates, packing, positives), "positives")
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("high"))
    # The smallest whole number that is at least the stated share of a positive score.
    low = F.transform("high", lambda x: F.ceil(x.cast("decimal(20,0)") * least_percent / 100).cast("long"))
    asked = anchors.join(ranges, "vec_id").withColumn("low", low)
    # Anchors with fewer positives get empty ranges for the rest.
    rest = F.array_repeat(F.lit(0).cast("long"), F.lit(positives) - F.size("high"))
    asked = asked.select("vec_id", "label", "vector", F.concat("low", F.transform(rest, lambda x: x + 1)).alias("low"),
                         F.concat("high", rest).alias("high"))
    found = best_partners(asked, candidates, packing, negatives, positives)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("other_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(named, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
