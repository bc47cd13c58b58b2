"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within epsilon = sqrt(2 - 2c) of each other. The vectors are turned to their
principal axes, put in order of their cells of an epsilon-wide grid on the leading axes, and cut into intervals. Pairs of
intervals are joined recursively: a pair whose bounding boxes are further apart than epsilon is skipped with all that
lies below it, first between ever shorter intervals of the whole sequence and then between blocks within a task.
Intervals that are left to compare meet as stored partitions and are not shuffled once per pair, so the disk in use grows
with the vectors and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.staging import staged

INTERVAL = 4096
BLOCK = 256
FANOUT = 8
GRID_AXES = 6


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of length one in double precision, shorter lists padded with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    rows = np.zeros((len(column), width))
    rows[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        column.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes of largest variance over all vectors, from sums of products that the tasks add up."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = unit_rows(batch.column("vector"), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    sums = vectors.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    matrix = np.zeros(width * width)
    for cell, value in sums.collect():
        matrix[cell] = value
    return np.linalg.eigh(matrix.reshape(width, width))[1][:, ::-1].copy()


def box_gap(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> np.ndarray:
    """Least distance between points of two boxes."""
    return np.sqrt((np.maximum(0, np.maximum(low_a - high_b, low_b - high_a)) ** 2).sum(-1))


def ordered_intervals(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """The vectors in grid order, packed into intervals: number, low and high corner, and the members' data."""
    width = len(axes)
    kind = vectors.schema["vector"].dataType.simpleString()
    cells = [f"c{k}" for k in range(min(GRID_AXES, width))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = np.floor(unit_rows(batch.column("vector"), width) @ axes[:, :len(cells)] / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cell.T.copy())],
                                             [*batch.schema.names, *cells])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            vector = table["vector"].chunk(0)
            turned = unit_rows(vector, width) @ axes
            data = [np.asarray(table["vec_id"]).astype(np.int64), np.asarray(table["copies"]).astype(np.int64),
                    np.diff(np.asarray(vector.offsets)).astype(np.int64), vector.flatten().to_numpy()]
            return pa.RecordBatch.from_arrays(
                [pa.array([int(data[0].min())]), pa.array([turned.min(0).tolist()]), pa.array([turned.max(0).tolist()]),
                 *(pa.array([x.tobytes()], pa.binary()) for x in data)],
                ["first_id", "low", "high", "ids", "copies", "sizes", "rows"])

        waiting = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            waiting = new if waiting is None else pa.concat_tables([waiting, new])
            while len(waiting) >= INTERVAL:
                yield packed(waiting[:INTERVAL])
                waiting = waiting[INTERVAL:]
        if waiting is not None and len(waiting):
            yield packed(waiting)

    placed = vectors.mapInArrow(place, f"vec_id long, copies long, vector {kind}, {', '.join(c + ' int' for c in cells)}")
    intervals = (placed.repartitionByRange(*cells, "vec_id").sortWithinPartitions(*cells, "vec_id")
                 .select("vec_id", "copies", "vector")
                 .mapInArrow(pack, "first_id long, low array<double>, high array<double>, ids binary, copies binary, "
                                   "sizes binary, rows binary")
                 .withColumn("place", F.monotonically_increasing_id()))
    intervals = staged(intervals, "intervals")
    numbers = intervals.select("place", (F.row_number().over(Window.orderBy("place")) - 1).alias("number"))
    return intervals.join(F.broadcast(numbers), "place").drop("place")


def near_intervals(intervals: DataFrame, epsilon: float) -> DataFrame:
    """Pairs a <= b of intervals whose boxes are within epsilon, found from long stretches down to single intervals."""
    width = len((intervals.select("low").first() or [[]])[0])
    level = intervals.select("number", "low", "high")
    levels = [level]
    while level.limit(2).count() > 1:
        level = level.groupBy(F.floor(F.col("number") / FANOUT).cast("int").alias("number")).agg(
            F.array(*[F.min(F.col("low")[k]) for k in range(width)]).alias("low"),
            F.array(*[F.max(F.col("high")[k]) for k in range(width)]).alias("high")).checkpoint()
        levels.append(level)
    pairs = level.select(F.col("number").alias("a"), F.col("number").alias("b"))
    for level in reversed(levels[:-1]):
        inside = level.select(F.floor(F.col("number") / FANOUT).cast("int").alias("parent"), "*")
        left = inside.select(F.col("parent").alias("a"), F.struct("number", "low", "high").alias("x"))
        right = inside.select(F.col("parent").alias("b"), F.struct("number", "low", "high").alias("y"))
        gaps = F.zip_with(F.zip_with("x.low", "y.high", lambda p, q: p - q), F.zip_with("y.low", "x.high", lambda p, q: p - q),
                          lambda p, q: F.greatest(F.lit(0.0), p, q))
        square = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        pairs = (pairs.join(left, "a").join(right, "b").filter("x.number <= y.number")
                 .filter(square <= epsilon * epsilon * (1 + 1e-9))
                 .select(F.col("x.number").alias("a"), F.col("y.number").alias("b"))).checkpoint()
    return pairs


def meeting_intervals(intervals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each pair of intervals as one row with the members' data of both, columns prefixed a_ and b_.

    An interval carries the numbers of those that it is to meet, half of them on either side, and stored partitions of
    intervals are read against each other.
    """
    even = (F.col("a") + F.col("b")) % 2 == 0
    meets = staged(pairs.select(F.when(even, F.col("a")).otherwise(F.col("b")).alias("number"),
                                F.when(even, F.col("b")).otherwise(F.col("a")).alias("other"))
                   .groupBy("number").agg(F.collect_list("other").alias("others")), "meets")
    data = ["number", "ids", "copies", "sizes", "rows"]
    left = intervals.join(meets, "number").select("others", *[F.col(c).alias(f"a_{c}") for c in data])
    right = intervals.select(*[F.col(c).alias(f"b_{c}") for c in data])
    return left.join(right, F.array_contains("others", F.col("b_number"))).drop("others")


def join_intervals(left: tuple, right: tuple, same: bool, least: float, epsilon: float) -> pa.RecordBatch:
    """Compare two intervals (or one with itself) block by block.

    A side is its ids, copies and sizes, its turned unit rows in double precision and the same in single precision, which
    tell the blocks without a link. Gives each linked vector its number of links and one link that keeps it in its local
    component, so a dense group costs a row per member instead of one per pair.
    """
    # Rounding moves a single-precision cosine by less than this.
    slack = (left[3].shape[1] + 8) * 2.0 ** -22
    near = np.zeros((len(left[0]), len(right[0])), bool)
    cuts = [[(at, side[3][at:at + BLOCK].min(0), side[3][at:at + BLOCK].max(0)) for at in range(0, len(side[0]), BLOCK)]
            for side in (left, right)]
    for i, low_i, high_i in cuts[0]:
        for j, low_j, high_j in cuts[1]:
            if same and j < i or box_gap(low_i, high_i, low_j, high_j) > epsilon * (1 + 1e-9):
                continue
            if (left[4][i:i + BLOCK] @ right[4][j:j + BLOCK].T).max() < least - slack:
                continue
            cosine = left[3][i:i + BLOCK] @ right[3][j:j + BLOCK].T
            found = (cosine >= least) & (left[2][i:i + BLOCK, None] == right[2][None, j:j + BLOCK])
            near[i:i + BLOCK, j:j + BLOCK] = found
            if same:
                near[j:j + BLOCK, i:i + BLOCK] = found.T
    if same:
        np.fill_diagonal(near, False)
    if not near.any():
        return linked_rows([], [], [])
    links = [near @ right[1], left[1] @ near]
    label = [left[0].copy(), right[0].copy()]
    rows, columns = near.any(1), near.any(0)
    while True:
        before = label[0].copy(), label[1].copy()
        for i in np.flatnonzero(rows):
            label[0][i] = min(label[0][i], label[1][near[i]].min())
        if same:
            label[1] = label[0]
        else:
            for j in np.flatnonzero(columns):
                label[1][j] = min(label[1][j], label[0][near[:, j]].min())
        if all(np.array_equal(x, y) for x, y in zip(before, label, strict=True)):
            break
    parts = [(left[0][rows], links[0][rows], label[0][rows])]
    if not same:
        parts.append((right[0][columns], links[1][columns], label[1][columns]))
    ids, counts, roots = (np.concatenate(x) for x in zip(*parts, strict=True))
    return linked_rows(ids, counts, roots)


def linked_rows(ids: Sequence[int], counts: Sequence[int], roots: Sequence[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, counts, roots)], ["vec_id", "links", "root"])


def interval_links(met: DataFrame, axes: np.ndarray, least: float, epsilon: float, kind: str) -> DataFrame:
    """vec_id, links and root of the vectors that are linked within each pair of intervals."""

    def side(row: dict, name: str) -> tuple:
        ids, copies, sizes = (np.frombuffer(row[f"{name}_{c}"], np.int64) for c in ("ids", "copies", "sizes"))
        values = pa.array(np.frombuffer(row[f"{name}_rows"], np.float32 if kind == "float" else np.float64))
        vectors = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)
        turned = unit_rows(vectors, len(axes)) @ axes
        return ids, copies, sizes, turned, turned.astype(np.float32)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, left = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at].as_py() if name.endswith("number") else column[at].as_buffer()
                       for name, column in zip(batch.schema.names, batch.columns, strict=True)}
                # An interval meets many others in a row.
                if row["a_number"] != number:
                    number, left = row["a_number"], side(row, "a")
                same = row["b_number"] == number
                yield join_intervals(left, left if same else side(row, "b"), same, least, epsilon)

    return met.mapInArrow(compare, "vec_id long, links long, root long")


def near_embeddings(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector.

    Vectors with a cosine of at least ``least`` are linked. ``embeddings`` needs vec_id and embedding; other columns are
    ignored. Vectors that are null, empty or zero, hold a null or non-finite number or have no vec_id link with nothing,
    and neither do vectors of different lengths. Equal vectors are compared once and linked to each other; an empty table gives no rows.
    """
    kind = "float" if embeddings.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    vector = F.transform("embedding", lambda x: x.cast(kind) + F.lit(0.0).cast(kind))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fine = F.coalesce(fine & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    given = embeddings.select("vec_id", F.when(fine, vector).alias("vector"))
    classes = (given.filter("vector IS NOT NULL").groupBy("vector")
               .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    classes = staged(classes.select("vec_id", "copies", "vector"), "vectors")
    width = classes.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    epsilon = float(np.sqrt(2 - 2 * least))
    axes = principal_axes(classes, width)
    intervals = ordered_intervals(classes, axes, epsilon)
    joined = interval_links(meeting_intervals(intervals, near_intervals(intervals, epsilon)), axes, least, epsilon, kind)
    joined = staged(joined, "links")
    groups = connected_components(joined.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = joined.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (classes.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
             .select(F.col("vector").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (given.join(found, given["vector"] == found["class"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
