"""Arrow batches of texts as flat byte arrays, for operators that work on every word or byte with numpy.

Texts are UTF-8 bytes. A polynomial prefix hash gives the hash of any byte range from two look-ups, so words and n-grams
are hashed without a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
# All ASCII but letters and digits separates words; bytes from 128 belong to non-ASCII characters.
PUNCTUATION = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])
ASCII_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_SCRAMBLED = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_slices(column: pa.Array, most_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of whole texts: first row, their bytes and the offsets of the texts in them.

    A run holds up to ``most_bytes`` or one longer text. Nulls are empty texts.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and the accented Latin-1 capitals (two bytes from C3 80 to C3 9E)."""
    lowered = LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    lowered[after] += 32
    return lowered


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES):
    """Start, end and text number of every word; words end at separators and where their text ends."""
    gap = np.concatenate(([True], separators[data], [True]))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    inside = ~gap[1:-1]
    starts = np.flatnonzero(inside & (gap[:-2] | first[:-1]))
    ends = np.flatnonzero(inside & (gap[2:] | first[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums that ``range_hash`` takes."""
    if len(_powers[0]) <= len(data):
        size = (1 << len(data).bit_length()) + 1
        for k, base in enumerate((BASE, INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SCRAMBLED[data] * _powers[0][:len(data)], out=sums[1:])
    return sums


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges, the same wherever equal bytes stand."""
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def count_per_text(texts: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(texts, weights=weights, minlength=n)[:n]
