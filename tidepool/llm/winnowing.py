"""Document fingerprints by winnowing.

Every run of k characters is hashed, and of each window of neighbouring hashes the smallest is kept with its position,
the rightmost of equal ones. Two texts that share any passage of k + window - 1 characters then share a kept hash, and no
match shorter than k characters counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm import textbatch as tb

GRAM = 20
WINDOW = 30
FINGERPRINT = T.ArrayType(T.StructType([T.StructField("at", T.IntegerType()), T.StructField("hash", T.LongType())]))


def gram_hashes(data: np.ndarray, offsets: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``gram`` characters of some texts, and the number of them in each.

    A text with fewer characters has one hash, of all of it; an empty text has none.
    """
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(chars, offsets)
    size = np.diff(first)
    count = np.where(size > 0, np.maximum(size - gram, 0) + 1, 0)
    text = np.repeat(np.arange(len(size)), count)
    start = first[text] + np.arange(len(text)) - (np.cumsum(count) - count)[text]
    end = np.minimum(start + gram, first[text + 1])
    return tb.range_hash(tb.prefix_hash(data), chars[start], chars[end]), count


def window_minima(hashes: np.ndarray, count: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` of the smallest of each window, the rightmost of equal ones, and how many each text keeps.

    ``count`` tells how many neighbouring hashes belong to each text; windows stay within one. A text with fewer hashes
    than a window has a single window.
    """
    slots = np.where(count > 0, np.maximum(count, window), 0)
    begin, slot_begin = np.cumsum(count) - count, np.cumsum(slots) - slots
    text = np.repeat(np.arange(len(count)), count)
    place = np.full(slots.sum(), -1)
    place[np.arange(len(hashes)) - begin[text] + slot_begin[text]] = np.arange(len(hashes))
    value = np.where(place >= 0, hashes[place] if len(hashes) else 0, np.uint64(0xFFFFFFFFFFFFFFFF))
    covered = 1
    while covered < window and len(value):
        step = min(covered, window - covered)
        right = (value[step:] <= value[:-step]) & (place[step:] >= 0)
        value, place = np.where(right, value[step:], value[:-step]), np.where(right, place[step:], place[:-step])
        covered += step
    windows = np.maximum(slots - window + 1, 0) * (slots > 0)
    owner = np.repeat(np.arange(len(count)), windows)
    kept = place[np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner] + slot_begin[owner]]
    new = np.concatenate(([True], kept[1:] != kept[:-1]))[:len(kept)]
    return kept[new], tb.count_per_text(owner[new], len(count))


def fingerprint_column(column: pa.Array, gram: int, window: int) -> pa.Array:
    """The fingerprint of each text of a binary column: positions in characters, and hashes."""
    places, values, sizes = [], [], []
    for _, data, offsets in tb.text_slices(column):
        hashes, count = gram_hashes(data, offsets, gram)
        kept, size = window_minima(hashes, count, window)
        places.append(kept - np.repeat(np.cumsum(count) - count, size))
        values.append(hashes[kept].view(np.int64))
        sizes.append(size)
    places, values, sizes = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (places, values, sizes))
    entries = pa.StructArray.from_arrays([pa.array(places.astype(np.int32)), pa.array(values)], ["at", "hash"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), entries)


def add_fingerprints(documents: DataFrame, texts: dict[str, str], gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``documents`` with a fingerprint for each text column: ``texts`` maps new columns to the columns that they describe.

    A fingerprint is an array of (at, hash) in order: positions in characters from 0, and 64-bit hashes. It depends on the
    text alone, and any ``gram + window - 1`` characters that two texts share leave a hash in both. Null and empty texts
    have an empty one. All other columns stay, except earlier ones of the new names. Repeated rows get equal fingerprints;
    an empty table gives no rows.
    """
    given = documents.drop(*texts)
    schema = T.StructType([*given.schema, *(T.StructField(name, FINGERPRINT) for name in texts)])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [fingerprint_column(batch.column(batch.schema.get_field_index(c)).cast(pa.binary()), gram, window)
                       for c in texts.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], schema.names)

    return given.mapInArrow(compute, schema)


def likeness(one: str, other: str) -> Column:
    """Share of the distinct hashes of two fingerprints that are in both (0 to 1); two empty ones are alike."""
    hashes = [F.array_distinct(F.col(c)["hash"]) for c in (one, other)]
    total = F.size(hashes[0]) + F.size(hashes[1])
    return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(*hashes)) / total)


def as_string(fingerprint: str) -> Column:
    """A fingerprint in text form: ``position:hash`` for each entry, the hash in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(x["at"].cast("string"), F.lit(":"), F.hex(x["hash"]))), " ")
