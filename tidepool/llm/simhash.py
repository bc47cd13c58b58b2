"""SimHash near-duplicates with pigeonring filtering.

A fingerprint is cut into a ring of segments. If two fingerprints differ in at most t bits, some segment starts a chain
in which every 1, 2, 3, ... consecutive segments together differ in no more than their share of t. With three segments
and two bits, the first of the chain must be equal and the next may differ in one bit, so one half of it is equal too.
Segment and half make the join key; only pairs whose chain keeps within its budgets get the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.components import connected_components
from tidepool.llm.staging import numbered, staged

MOST_BITS = 2
# First bit and length of the ring's segments, and of the halves of each.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HASHES_AT_ONCE = 1 << 14


def fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of the XXH64 of all word shingles: a bit is set if more than half the hashes have it."""
    line = b" ".join((text or b"").lower().split())
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(line)]
    if len(starts) < shingle_words:
        return xxhash.xxh64_intdigest(line, seed)
    digest = xxhash.xxh64_intdigest
    ends = ends[shingle_words - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        stop = at + HASHES_AT_ONCE
        hashes = np.array([digest(line[s:e], seed) for s, e in zip(starts[at:stop], ends[at:stop])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words)
                                  for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    given = documents.select("doc_id", F.col("text").cast("binary"))
    return given.mapInArrow(compute, T.StructType([given.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def bits(value: Column, first: int, length: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << length) - 1))


def ring_keys(value: Column) -> Column:
    """Join keys of a fingerprint: each segment with either half of the next one."""
    keys = []
    for k, (first, length) in enumerate(SEGMENTS):
        after, size = SEGMENTS[(k + 1) % len(SEGMENTS)]
        half = size // 2
        for number, (at, n) in enumerate(((after, half), (after + half, size - half))):
            keys.append(F.struct(F.lit(2 * k + number).alias("kind"), bits(value, first, length).alias("segment"),
                                 bits(value, at, n).alias("half")))
    return F.array(*keys)


def within_budgets(difference: Column, kind: Column) -> Column:
    """Whether the chain that starts at the key's segment keeps within a proportional share of the bits."""
    counts = [F.bit_count(bits(difference, first, length)) for first, length in SEGMENTS]
    n = len(SEGMENTS)
    fits = F.lit(False)
    for k in range(n):
        chain = F.lit(True)
        for length in range(1, n + 1):
            so_far = sum((counts[(k + i) % n] for i in range(1, length)), counts[k])
            chain = chain & (so_far <= length * MOST_BITS // n)
        fits = fits | (F.floor(kind / 2) == k) & chain
    return fits


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs a < b of distinct fingerprints that differ in at most two bits. No value has over 2,080 such partners."""
    keyed = distinct.select("fingerprint", F.explode(ring_keys(F.col("fingerprint"))).alias("key")).select(
        "fingerprint", "key.*")
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    difference = F.col("a").bitwiseXOR(F.col("b"))
    near = (left["kind"] == right["kind"]) & (left["segment"] == right["segment"]) & (left["half"] == right["half"])
    near = near & (F.col("a") < F.col("b")) & within_budgets(difference, left["kind"])
    return left.join(right, near).filter(F.bit_count(difference) <= MOST_BITS).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most two bits are linked; component_id is the smallest doc_id reachable.
    ``documents`` needs doc_id and text; other columns are ignored. A text without words (null, empty or blank) has
    fingerprint zero and is linked like any other. A null doc_id links too, but names a group only if all its ids are
    null. Repeated rows are returned each; an empty table gives no rows.
    """
    marked = staged(fingerprints(documents, shingle_words), "simhash")
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = connected_components(near_fingerprints(classes.select("fingerprint")))
    grouped = (classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    names = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    found = grouped.join(names, "component").select("fingerprint", "component_id")
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(found, "fingerprint").select("doc_id", text.alias("fingerprint"), "component_id")


def first_of_groups(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each group of near-duplicates, all columns unchanged: the one with the smallest doc_id.

    Groups are those of ``near_duplicates``. Of repeated rows one stays, and a null doc_id comes after all others.
    """
    rows = numbered(documents, "documents")
    groups = near_duplicates(rows.select(F.col("at").alias("doc_id"), "row.text"), shingle_words)
    ids = rows.select("at", F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("ids.doc_id").isNull(), "ids.doc_id", "at")).alias("first")
    kept = (groups.select(F.col("doc_id").alias("at"), "component_id").join(ids.alias("ids"), "at")
            .groupBy("component_id").agg(first).select("first.at"))
    return rows.join(kept, "at", "left_semi").select("row.*")
