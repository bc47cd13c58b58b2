"""Exact removal of repeated text with buckets of equal substrings, refined as in suffix sorting.

A byte goes if a string of ``length`` bytes around it also starts in a document with a smaller id. Sorting every suffix of
a corpus would move each byte many times, so buckets are refined only where they can still tell something:

1. Every string of ``length`` bytes is put in the bucket of one of its q-grams, the one with the smallest hash. Equal
   strings choose the same q-gram, and neighbouring strings mostly share it, so a stretch of text costs one entry.
2. Within a bucket, equal stretches are settled at once: all but those of the smallest document are repeats. A bucket with
   a single stretch is settled too.
3. What is left is refined by bucket pointers: the strings in a bucket are sorted by the pair of their own bucket and that
   of the q-gram at a later offset, and the new buckets are refined in the same way until all their bytes are compared. A
   string that holds a q-gram with a bucket of its own needs no sorting.

A passage that many documents embed gives a bucket with a stretch for each of them. Such a crowded bucket is never held in one
place: its strings are dealt by a hash of the whole string, after those that repeat within a group of documents are settled.

Entries travel packed, a block for each pair of input batch and bucket group, because there is one for every 16 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm import textbatch as tb
from tidepool.llm.staging import staged

Q = 20
GROUP_BYTES = 8 << 20
# Bytes of text whose entries are packed together.
AT_ONCE = 12 << 20
# A bucket is crowded with more different stretches than this within ``AT_ONCE`` bytes of text, or in the whole corpus.
CROWD_AT_ONCE = 64
CROWD = 4096
PRIME = 2_147_483_647
ENTRY = (np.dtype("u4"), np.dtype("u8"), np.dtype("i8"), np.dtype("u4"), np.dtype("u1"))
SPAN = (np.dtype("i8"), np.dtype("u4"), np.dtype("u1"))
RUNS = "array<struct<start: long, end: long>>"


def pack(dtypes: tuple[np.dtype, ...], *columns: np.ndarray) -> bytes:
    """Columns as one compressed block; document ids (``i8``) are stored as differences."""
    raw = [(np.diff(c, prepend=0) if t == "i8" else c).astype(t).tobytes() for t, c in zip(dtypes, columns, strict=True)]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(raw))


def unpack(dtypes: tuple[np.dtype, ...], blocks: list[bytes]) -> list[np.ndarray]:
    parts = []
    for block in blocks:
        raw = zstandard.ZstdDecompressor().decompress(block)
        n, at, columns = len(raw) // sum(t.itemsize for t in dtypes), 0, []
        for t in dtypes:
            column = np.frombuffer(raw, t, n, at)
            columns.append(np.cumsum(column) if t == "i8" else column)
            at += n * t.itemsize
        parts.append(columns)
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, t) for t in dtypes]


def part_of(doc: np.ndarray, parts: int) -> np.ndarray:
    """The group of documents that a document belongs to; ``part_column`` is the same for Spark."""
    return doc % PRIME * 7919 % PRIME % parts


def part_column(doc: Column, parts: int) -> Column:
    return F.pmod(doc, F.lit(PRIME)) * 7919 % PRIME % parts


def grouped(key: np.ndarray) -> list[tuple[int, np.ndarray]]:
    order = np.argsort(key, kind="stable")
    cuts = np.flatnonzero(np.diff(key[order])) + 1
    return [(int(key[rows[0]]), rows) for rows in np.split(order, cuts)] if len(order) else []


def stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of strings of ``length`` bytes that share their smallest q-gram.

    Gives each run's q-gram hash, a hash of its whole text with the place of the q-gram, text number, start in the slice
    and number of strings. The last of equally small q-grams counts, wherever the string stands.
    """
    n = len(data) - length + 1
    if n <= 0:
        return [np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]
    sums = tb.prefix_hash(data)
    at = np.arange(len(data) - Q + 1)
    grams = tb.range_hash(sums, at, at + Q)
    low = np.uint64((1 << max(22, len(data).bit_length())) - 1)
    least = (grams & ~low) | (low - at.astype(np.uint64))
    reach, width = 1, length - Q + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[text + 1]
    change = np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]), [True]))
    first = np.flatnonzero(inside & (change[:-1] | ~np.concatenate(([False], inside[:-1]))))
    last = np.flatnonzero(inside & (change[1:] | ~np.concatenate((inside[1:], [False]))))
    gram = (low - (least[first] & low)).astype(np.int64)
    whole = tb.range_hash(sums, first, last + length)
    return grams[gram], tb.mixed(whole + (gram - first).astype(np.uint64)), text[first], first, last - first + 1


def find_entries(parts: int, length: int):
    """Map documents to bucket entries. Repeats within ``AT_ONCE`` bytes are settled there, so of the copies of a text
    only the first of each such run meets the others; the rest go straight to their documents (negative groups), as do
    the stretches of crowded buckets, for which one entry without strings stands in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id")).astype(np.int64)
            found, size = [], 0
            for row, data, offsets in tb.text_slices(batch.column("text"), 1 << 20):
                bucket, stretch, text, start, n = stretches(data, offsets, length)
                found.append((bucket, stretch, ids[row + text], (start - offsets[text]).astype(np.uint32), n.astype(np.uint8)))
                size += len(data)
                if size >= AT_ONCE or row + len(offsets) - 1 == len(ids):
                    yield packed_entries(found, parts)
                    found, size = [], 0

    return run


def packed_entries(found: list[tuple], parts: int) -> pa.RecordBatch:
    bucket, stretch, doc, start, n = (np.concatenate(c) for c in zip(*found, strict=True))
    repeat = doc > first_documents(stretch, doc)
    group = np.where(repeat, -1 - part_of(doc, parts), (bucket >> np.uint64(32)).astype(np.int64) % parts)
    left = np.flatnonzero(~repeat)
    crowded = left[stretches_in_bucket(bucket[left], stretch[left]) > CROWD_AT_ONCE]
    if len(crowded):
        names, at = np.unique(bucket[crowded], return_index=True)
        marks = group[crowded[at]]
        group[crowded] = -1 - parts - part_of(doc[crowded], parts)
        none = np.zeros(len(names), np.int64)
        bucket, group = np.concatenate((bucket, names)), np.concatenate((group, marks))
        stretch = np.concatenate((stretch, none.astype(np.uint64)))
        doc, start, n = (np.concatenate((c, none.astype(c.dtype))) for c in (doc, start, n))
    made = [(g, pack(ENTRY, bucket[r] & np.uint64(0xFFFFFFFF), stretch[r], doc[r], start[r], n[r])) for g, r in grouped(group)]
    return pa.RecordBatch.from_arrays([pa.array([g for g, _ in made], pa.int64()),
                                       pa.array([b for _, b in made], pa.binary())], ["grp", "data"])


def stretches_in_bucket(bucket: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """For each row the number of different stretches in its bucket."""
    if not len(bucket):
        return np.zeros(0, np.int64)
    order = np.lexsort((stretch, bucket))
    same = bucket[order][1:] == bucket[order][:-1]
    other = ~same | (stretch[order][1:] != stretch[order][:-1])
    names = np.cumsum(np.concatenate(([0], ~same)))
    number = np.empty(len(bucket), np.int64)
    number[order] = np.bincount(names, np.concatenate(([1], other)))[names]
    return number


def first_documents(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each row the smallest document that has the same key."""
    order = np.lexsort((doc, key))
    new = np.concatenate(([True], np.diff(key[order]) != 0))[:len(key)]
    first = np.empty(len(key), np.int64)
    first[order] = doc[order][np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))] if len(key) else doc
    return first


def spans_table(kinds: list[tuple[int, int, bytes]]) -> pa.Table:
    return pa.table({"part": pa.array([p for p, _, _ in kinds], pa.int64()), "grp": pa.array([g for _, g, _ in kinds], pa.int64()),
                     "data": pa.array([b for _, _, b in kinds], pa.binary())})


def settle_buckets(parts: int):
    """Spans that are repeats (group -1), those that must be refined together in the group of their bucket, and those of
    crowded buckets (group ``parts``)."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        group = key[0].as_py()
        if group < 0:
            crowded, part = divmod(-1 - group, parts)
            _, _, doc, start, n = unpack(ENTRY, table["data"].to_pylist())
            return spans_table([(part, parts if crowded else -1, pack(SPAN, doc, start, n))])
        bucket, stretch, doc, start, n = unpack(ENTRY, table["data"].to_pylist())
        repeat = doc > first_documents(stretch, doc)
        left = np.flatnonzero(~repeat & (n > 0))
        number = stretches_in_bucket(bucket[left], stretch[left])
        crowded = (number > CROWD) | np.isin(bucket[left], bucket[n == 0])
        made = []
        for kind, rows in ((-1, np.flatnonzero(repeat)), (group, left[(number > 1) & ~crowded]), (parts, left[crowded])):
            made += [(p, kind, pack(SPAN, doc[rows[r]], start[rows[r]], n[rows[r]]))
                     for p, r in grouped(part_of(doc[rows], parts))]
        return spans_table(made)

    return run


def texts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, bytes and offsets of a group of documents, in order of id."""
    table = table.sort_by("doc_id")
    column = pa.concat_arrays([c.cast(pa.large_binary()) for c in table["text"].chunks]) if len(table) else pa.array([], pa.large_binary())
    runs = list(tb.text_slices(column, 1 << 62))
    data, offsets = (runs[0][1], runs[0][2]) if runs else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
    return np.asarray(table["doc_id"]).astype(np.int64), data, offsets


def each_string(n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every string of joined stretches its stretch, its place in that and its place in all their bytes."""
    count = n.astype(np.int64)
    begin = np.cumsum(count + length - 1) - (count + length - 1)
    owner = np.repeat(np.arange(len(n)), count)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return owner, inside, begin[owner] + inside


def joined_spans(strings: np.ndarray, owner: np.ndarray, inside: np.ndarray, doc: np.ndarray, start: np.ndarray):
    """Document, start and number of strings of the runs that the chosen strings form in their stretches."""
    new = np.concatenate(([True], (np.diff(strings) != 1) | (np.diff(owner[strings]) != 0)))[:len(strings)]
    first = strings[new]
    return doc[owner[first]], start[owner[first]] + inside[first], np.diff(np.append(np.flatnonzero(new), len(strings)))


def cut_stretches(parts: int, length: int):
    """Fetch the text of the spans to refine and send it to the group of their bucket.

    Strings of crowded buckets are sent one by one to the group of their hash, each only for the first document here that
    holds it; for the others it is a repeat (negative groups).
    """

    def run(texts: pa.Table, spans: pa.Table) -> pa.Table:
        ids, data, offsets = texts_of(texts)
        made = []
        by_group: dict[int, list[bytes]] = {}
        for group, block in zip(spans["grp"].to_pylist(), spans["data"].to_pylist(), strict=True):
            by_group.setdefault(group, []).append(block)

        def bytes_of(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
            size = n.astype(np.int64) + length - 1
            begin = offsets[np.searchsorted(ids, doc)] + start
            return data[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]

        def send(group: int, *span: np.ndarray) -> None:
            made.append((group, pack(SPAN, *span), zstandard.ZstdCompressor(level=1).compress(bytes_of(*span).tobytes())))

        for group, blocks in by_group.items():
            doc, start, n = unpack(SPAN, blocks)
            if group < parts:
                send(group, doc, start, n)
                continue
            owner, inside, at = each_string(n, length)
            whole = tb.range_hash(tb.prefix_hash(bytes_of(doc, start, n)), at, at + length)
            repeat = doc[owner] > first_documents(whole, doc[owner])
            settled = joined_spans(np.flatnonzero(repeat), owner, inside, doc, start)
            made.append((-1 - int(part_of(doc[:1], parts)[0]), pack(SPAN, *settled), b""))
            left = np.flatnonzero(~repeat)
            for g, rows in grouped((whole[left] >> np.uint64(32)).astype(np.int64) % parts):
                one = left[rows]
                send(g, doc[owner[one]], start[owner[one]] + inside[one], np.ones(len(one), np.uint8))
        return pa.table({"grp": pa.array([g for g, _, _ in made], pa.int64()), "data": pa.array([d for _, d, _ in made], pa.binary()),
                         "bytes": pa.array([b for _, _, b in made], pa.binary())})

    return run


def shared_grams(grams: np.ndarray) -> np.ndarray:
    """False for q-grams that surely stand only once, by a table of the hashes' first bits."""
    bits = max(10, len(grams).bit_length() + 1)
    slot = (grams >> np.uint64(64 - bits)).astype(np.int64)
    last = np.zeros(1 << bits, np.int32)
    at = np.arange(len(grams), dtype=np.int32)
    last[slot] = at
    several = np.zeros(1 << bits, bool)
    several[slot[last[slot] != at]] = True
    return several[slot]


def equal_strings(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes at the given places may repeat, and a bucket number for each of those.

    The q-grams at later offsets cover the string. One that stands only once settles it; else the string's bucket is
    refined by one offset after the other.
    """
    start = np.arange(len(data) - Q + 1)
    grams = tb.range_hash(tb.prefix_hash(data), start, start + Q)
    later = [*range(0, length - Q, Q), length - Q]
    several = shared_grams(grams)
    open_ = np.flatnonzero(np.logical_and.reduce([several[at + k] for k in later]))
    numbers = np.unique(np.concatenate([grams[at[open_] + k] for k in later]), return_inverse=True)[1]
    numbers = numbers.reshape(len(later), -1).astype(np.uint64)
    buckets = numbers[0]
    for number in numbers[1:]:
        buckets = np.unique(buckets << np.uint64(32) | number, return_inverse=True)[1].astype(np.uint64)
    return open_, buckets


def refine_buckets(parts: int, length: int):
    """Compare all strings of the stretches in a group of buckets; give the spans that are repeats."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        group = key[0].as_py()
        if group < 0:
            return spans_table([(-1 - group, -1, block) for block in table["data"].to_pylist()])
        doc, start, n = unpack(SPAN, table["data"].to_pylist())
        data = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, table["bytes"].to_pylist())), np.uint8)
        if not len(doc):
            return spans_table([])
        owner, inside, place = each_string(n, length)
        open_, buckets = equal_strings(data, place, length)
        repeat = open_[doc[owner[open_]] > first_documents(buckets, doc[owner[open_]])]
        of, at, size = joined_spans(repeat, owner, inside, doc, start)
        return spans_table([(p, -1, pack(SPAN, of[r], at[r], size[r])) for p, r in grouped(part_of(of, parts))])

    return run


def cut_repeats(length: int):
    """Remove the spans of a group of documents: what is left of each text, and the runs of bytes that went."""

    def run(texts: pa.Table, spans: pa.Table) -> pa.Table:
        ids, data, offsets = texts_of(texts)
        doc, start, n = unpack(SPAN, spans["data"].to_pylist())
        begin = offsets[np.searchsorted(ids, doc)] + start
        depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + n + length - 1, minlength=len(data) + 1)
        gone = np.cumsum(depth)[:len(data)] > 0
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate(([False], gone))[:-1]))
        ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate((gone, [False]))[1:])) + 1
        first = np.searchsorted(starts, offsets)
        base = np.repeat(offsets[:-1], np.diff(first))
        runs = pa.StructArray.from_arrays([pa.array(starts - base, pa.int64()), pa.array(ends - base, pa.int64())], ["start", "end"])
        kept = (offsets - np.concatenate(([0], np.cumsum(gone)))[offsets]).astype(np.int32)
        rest = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
        return pa.table({"doc_id": ids, "text": rest, "removed": pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs)})

    return run


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """The documents without repeated text: doc_id, text (what is left) and removed (runs of bytes, each a start and an end).

    Texts are UTF-8 bytes, as a run may begin or end within a character, and strings never cross documents. The runs are
    places in the text as given, in order. Each byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller id is removed, judged on the texts as given. ``documents`` needs doc_id (a whole
    number) and text; other columns are ignored. Null texts are empty, and texts shorter than ``length`` stay whole. Rows
    that repeat an id are one document, for which the smallest of their texts stands. Rows without an id have no
    place in the order of documents: they stay whole and remove nothing. An empty table gives no rows.
    """
    given = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts = given.filter("doc_id IS NOT NULL")
    if not texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        texts = staged(texts.groupBy("doc_id").agg(F.min("text").alias("text")), "texts")
    unnamed = given.filter("doc_id IS NULL").select("doc_id", F.coalesce("text", F.lit(b"")).alias("text"),
                                                    F.array().cast(RUNS).alias("removed"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // GROUP_BYTES + 1
    span = "part long, grp long, data binary"
    entries = texts.mapInArrow(find_entries(parts, length), "grp long, data binary")
    settled = staged(entries.groupBy("grp").applyInArrow(settle_buckets(parts), span), "repeats")
    dealt = texts.withColumn("part", part_column(F.col("doc_id"), parts)).groupBy("part")
    open_ = settled.filter("grp >= 0").groupBy("part")
    cut = dealt.cogroup(open_).applyInArrow(cut_stretches(parts, length), "grp long, data binary, bytes binary")
    refined = cut.groupBy("grp").applyInArrow(refine_buckets(parts, length), span)
    repeats = settled.filter("grp < 0").unionByName(refined).groupBy("part")
    return dealt.cogroup(repeats).applyInArrow(cut_repeats(length), f"doc_id long, text binary, removed {RUNS}").unionByName(unnamed)
