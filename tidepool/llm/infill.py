"""Documents rearranged for fill-in-the-middle training, and put back.

A text is cut into prefix, middle and suffix. Sentinels are inserted before each part in one buffer, then two neighbouring
blocks of it change places by three reversals: suffix and middle, or all that stands before the suffix and the suffix.
The same exchange the other way round, and the sentinels taken out, give the text again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)


def exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the blocks before and after ``cut`` change places: reverse each, then both together."""
    for first, last in ((start, cut), (cut, end), (start, end)):
        buffer[first:last] = buffer[first:last][::-1]


def rearranged(text: str, form: str, prefix: int, middle: int) -> str:
    """``text`` in its form: plain, psm (prefix, suffix, middle) or spm (suffix, prefix, middle)."""
    if form == "plain":
        return text
    buffer = bytearray(text.encode())
    first = len(text[:prefix].encode())
    second = first + len(text[prefix:prefix + middle].encode())
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    exchange(buffer, first + MARK if form == "psm" else 0, second + 2 * MARK, len(buffer))
    return buffer.decode()


def restored(text: str, form: str) -> str:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return text
    buffer = bytearray(text.encode())
    start, cut = (buffer.index(SUFFIX), buffer.index(MIDDLE)) if form == "psm" else (0, buffer.index(PREFIX))
    exchange(buffer, start, cut, len(buffer))
    # Prefix, middle and suffix stand in order again; the suffix is as long as the block that came first.
    suffix = len(buffer) - (cut - start)
    middle = start if form == "psm" else buffer.index(MIDDLE)
    for at in (suffix, middle, 0):
        del buffer[at:at + MARK]
    return buffer.decode()


def with_texts(documents: DataFrame, change: Callable[..., str], *given: str) -> DataFrame:
    """``documents`` with each text replaced by ``change`` of the text and the ``given`` columns."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            rows = zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("text", *given)), strict=True)
            texts = pa.array((change(*(x.as_py() for x in row)) for row in rows), batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    fields = [T.StructField(f.name, f.dataType, True) for f in documents.schema]
    return documents.mapInArrow(convert, T.StructType(fields))


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The documents, each text in its training form, with columns form, prefix_chars and middle_chars.

    ``documents`` needs doc_id and text; other columns stay, but for earlier ones of those three names. Cuts and form are
    drawn from a hash of ``seed`` and doc_id, so reruns agree. Texts that are null (taken as empty), empty or hold a
    sentinel stay plain, with null counts, as do ``plain_percent`` of the others; ``suffix_first_percent`` of the rest put
    the suffix first. Documents without a doc_id draw alike. Repeated rows are changed alike; an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    text = F.coalesce("text", F.lit(""))
    size = F.char_length(text)
    cuts = [drawn[k] % (size + 1) for k in range(2)]
    plain = (size == 0) | (drawn[2] % 100 >= 100 - plain_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | text.contains(mark.decode())
    form = F.when(plain, "plain").when(drawn[3] % 100 < suffix_first_percent, "spm").otherwise("psm")

    def unless_plain(value: Column) -> Column:
        return F.when(~plain, value)

    marked = documents.withColumns({"form": form, "prefix_chars": unless_plain(F.least(*cuts)),
                                    "middle_chars": unless_plain(F.abs(cuts[0] - cuts[1])), "text": text})
    return with_texts(marked, rearranged, "form", "prefix_chars", "middle_chars")


def restore_texts(documents: DataFrame) -> DataFrame:
    """Documents of ``fill_in_middle`` with their first texts, rebuilt from text and form alone."""
    return with_texts(documents, restored, "form")
