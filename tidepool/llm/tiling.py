"""Benchmark decontamination by greedy string tiling.

A text holds a benchmark item if tiles, runs of words that stand in both, cover enough of the item. The longest tile is
marked first and no word is used twice, so an item is found even when its parts were put in another order. Seeds of a few
words, found by a running hash over every text, say where tiles can be; consecutive seeds add up to a longer match.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidepool.llm import textbatch as tb

STEP = np.uint64(0x9FB21C651E98DF25)
FILTER_BITS = 22


class ItemIndex(NamedTuple):
    """The seeds of a block of items, sorted by hash, with the item and word where each stands."""

    ids: list
    words: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    at: np.ndarray


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, without letter case and punctuation."""
    starts, ends, text = tb.find_words(data, offsets, tb.PUNCTUATION)
    return tb.range_hash(tb.prefix_hash(tb.lower_latin(data)), starts, ends), text


def seed_hashes(words: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``length`` words in one text."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    running = words[:n].copy()
    for k in range(1, length):
        running = running * STEP + words[k:k + n]
    whole = np.flatnonzero(text[:n] == text[length - 1:])
    return tb.mixed(running[whole]), whole


def index_items(ids: list, texts: list[str | None], seed_words: int) -> ItemIndex:
    column = pa.array([(t or "").encode() for t in texts], pa.large_binary())
    parts = [(row, *word_hashes(data, offsets)) for row, data, offsets in tb.text_slices(column)]
    words = np.concatenate([w for _, w, _ in parts] or [np.zeros(0, np.uint64)])
    text = np.concatenate([t + row for row, _, t in parts] or [np.zeros(0, np.int64)])
    seeds, first = seed_hashes(words, text, seed_words)
    begins = np.searchsorted(text, np.arange(len(ids)))
    order = np.argsort(seeds, kind="stable")
    item = text[first[order]] if len(first) else np.zeros(0, np.int64)
    return ItemIndex(ids, np.bincount(text, minlength=len(ids)), seeds[order], item, first[order] - begins[item])


def tiled_words(in_item: np.ndarray, in_text: np.ndarray, seed_words: int) -> int:
    """Words of an item that greedy tiles cover, from the places of all seeds that it shares with a text.

    Neighbouring seeds on one diagonal are one match. The longest match is marked first; what marked words leave of
    another match goes back in line if it still has a seed's length.
    """
    order = np.lexsort((in_item, in_text - in_item))
    a, b = in_item[order], in_text[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(a) != 1) | (np.diff(b) != 1))))
    lengths = np.diff(np.append(new, len(a))) + seed_words - 1
    line = [(-int(n), int(a[i]), int(b[i])) for i, n in zip(new, lengths, strict=True)]
    heapq.heapify(line)
    marked_a, marked_b, covered = set(), set(), 0
    while line:
        n, i, j = heapq.heappop(line)
        free = [k for k in range(-n) if i + k not in marked_a and j + k not in marked_b]
        if len(free) == -n:
            marked_a.update(range(i, i - n))
            marked_b.update(range(j, j - n))
            covered -= n
            continue
        for run in np.split(np.array(free, int), np.flatnonzero(np.diff(free) != 1) + 1):
            if len(run) >= seed_words:
                heapq.heappush(line, (-len(run), i + int(run[0]), j + int(run[0])))
    return covered


def item_matches(index: ItemIndex, column: pa.Array, seed_words: int, least: float) -> list[tuple[int, int, int]]:
    """Row, item number and covered words of all texts of a column that hold an item."""
    found = []
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[(index.seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
    for row, data, offsets in tb.text_slices(column):
        words, text = word_hashes(data, offsets)
        seeds, first = seed_hashes(words, text, seed_words)
        hit = np.flatnonzero(maybe[(seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        low, high = (np.searchsorted(index.seeds, seeds[hit], side) for side in ("left", "right"))
        times = high - low
        which = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = np.repeat(first[hit], times)
        pair = text[place] * len(index.ids) + index.item[which]
        order = np.argsort(pair, kind="stable")
        cuts = np.flatnonzero(np.diff(pair[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            item = int(index.item[which[group[0]]])
            at = index.at[which[group]]
            if len(np.unique(at[:, None] + np.arange(seed_words))) < least * index.words[item]:
                continue
            covered = tiled_words(at, place[group], seed_words)
            if covered >= least * index.words[item]:
                found.append((row + int(text[place[group[0]]]), item, covered))
    return found


def item_blocks(benchmark: DataFrame, seed_words: int, most_bytes: int = 8 << 20) -> Iterator[ItemIndex]:
    """The benchmark in blocks of up to ``most_bytes`` of text (or one longer item), each small enough to send out."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if ids and size + len(row["text"] or "") > most_bytes:
            yield index_items(ids, texts, seed_words)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"] or "")
    if ids:
        yield index_items(ids, texts, seed_words)


def find_leaks(documents: DataFrame, benchmark: DataFrame, seed_words: int = 5, least: float = 0.8) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, covered_words, item_words and coverage.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored. A pair is returned
    if tiles of at least ``seed_words`` words cover ``least`` of the item. Null and empty texts hold nothing, and items
    shorter than a seed are never found. Repeated rows are matched each; an empty table on either side gives no rows.
    The benchmark goes to the tasks in bounded blocks, with one pass over the documents for each.
    """
    spark = documents.sparkSession
    given = documents.selectExpr("doc_id", "CAST(text AS BINARY) AS text")
    schema = T.StructType([given.schema["doc_id"], benchmark.schema["item_id"],
                           T.StructField("covered_words", T.LongType()), T.StructField("item_words", T.LongType()),
                           T.StructField("coverage", T.DoubleType())])
    result = spark.createDataFrame([], schema)
    for index in item_blocks(benchmark, seed_words):
        shared = spark.sparkContext.broadcast(tuple(index))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = ItemIndex(*shared.value)
            for batch in batches:
                rows = item_matches(items, batch.column("text"), seed_words, least)
                total = [int(items.words[i]) for _, i, _ in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([r for r, _, _ in rows], pa.int64())),
                     pa.array([items.ids[i] for _, i, _ in rows], pa.int64()),
                     pa.array([n for _, _, n in rows], pa.int64()), pa.array(total, pa.int64()),
                     pa.array([n / t for (_, _, n), t in zip(rows, total, strict=True)], pa.float64())], schema.names)

        result = result.unionByName(given.mapInArrow(match, schema))
    return result


def drop_leaks(documents: DataFrame, benchmark: DataFrame, seed_words: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, all columns unchanged; the rules are those of ``find_leaks``."""
    for index in item_blocks(benchmark, seed_words):
        shared = documents.sparkSession.sparkContext.broadcast(tuple(index))

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = ItemIndex(*shared.value)
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                column = batch.column(batch.schema.get_field_index("text"))
                clean[[r for r, _, _ in item_matches(items, column, seed_words, least)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
