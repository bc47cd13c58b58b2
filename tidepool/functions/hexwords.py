"""Column expressions over hex-encoded event payloads.

An event's ``data`` is ``0x`` followed by 32-byte words written as 64 hex digits each; ``word(data, 0)`` is the first.
Indexed arguments sit in ``topics``; an address argument is left-padded to 32 bytes, so its last 40 hex digits are the
address. Integers are big-endian; signed ones are two's complement over the full 256 bits.

Everything here is a JVM-side expression. No Spark number holds 256 bits (``DECIMAL`` stops at 38 digits), so exact
values are base-10 text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_HEX = 64


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def data_word_count(data: Column | str) -> Column:
    """Number of whole 32-byte words in a well-formed ``0x`` payload; NULL when the payload is not hex words."""
    d = col_of(data)
    well_formed = d.rlike(r"^0x([0-9a-fA-F]{64})*$")
    return F.when(well_formed, ((F.length(d) - 2) / WORD_HEX).cast("int"))


def has_words(data: Column | str, n: int) -> Column:
    """True when the payload is ``0x`` plus exactly ``n`` words of hex digits, in either letter case."""
    return F.coalesce(col_of(data).rlike(rf"^0x[0-9a-fA-F]{{{n * WORD_HEX}}}$"), F.lit(False))


def word(data: Column | str, i: int) -> Column:
    """The ``i``-th 32-byte word (64 hex digits, lower-cased), counting from 0."""
    return F.lower(F.substring(col_of(data), 3 + WORD_HEX * i, WORD_HEX))


def topic_address(topic: Column) -> Column:
    """An address argument from an indexed topic: ``0x`` plus its last 40 hex digits, lower-cased."""
    return F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40)))


def word_address(data: Column | str, i: int) -> Column:
    """An address argument from data word ``i``: ``0x`` plus the word's last 40 hex digits, lower-cased."""
    return F.concat(F.lit("0x"), F.substring(word(data, i), 25, 40))


def word_is_negative(w: Column) -> Column:
    """Two's-complement sign of a 64-digit word: the top bit is set."""
    return F.substring(w, 1, 1).isin("8", "9", "a", "b", "c", "d", "e", "f")


def word_is_zero(w: Column) -> Column:
    return w.rlike("^0+$")


def word_is_positive(w: Column) -> Column:
    return ~word_is_negative(w) & ~word_is_zero(w)


def word_to_long(w: Column) -> Column:
    """A signed word as BIGINT when its value fits in 64 bits, else NULL.

    A value fits when the top 48 hex digits are all 0 with a clear top bit below, or all ``f`` with that bit set.
    ``conv`` with a negative target base reads the low 16 digits as a signed 64-bit number.
    """
    high = F.substring(w, 1, 48)
    low = F.substring(w, 49, 16)
    low_negative = word_is_negative(low)
    fits = (high.rlike("^0{48}$") & ~low_negative) | (high.rlike("^f{48}$") & low_negative)
    return F.when(fits, F.conv(low, 16, -10).cast("bigint"))


def word_to_int32(w: Column) -> Column:
    """A signed word as INT when its value fits in 32 bits, else NULL (ticks, fees, tick spacings, indexes)."""
    v = word_to_long(w)
    return F.when(v.between(-(1 << 31), (1 << 31) - 1), v.cast("int"))


def unsigned_word_text(w: Column) -> Column:
    """Exact base-10 text of an unsigned 256-bit word, by a number parser of the commons-lang3 library that Spark ships."""
    parser = (F.lit("org.apache.commons.lang3.math.NumberUtils"), F.lit("createBigInteger"))
    return F.when(w.isNotNull(), F.reflect(*parser, F.concat(F.lit("0x"), w)))


def signed_word_text(w: Column) -> Column:
    """Exact base-10 text of a two's-complement 256-bit word, ``-`` for negatives.

    To negate a word, its trailing zeros stay, the last other digit is taken from 16 and each one before it from 15.
    """
    digits = F.rtrim(w, F.lit("0"))
    before, last = F.left(digits, F.length(digits) - 1), F.right(digits, F.lit(1))
    size = F.rpad(F.concat(F.translate(before, "0123456789abcdef", "fedcba9876543210"),
                           F.translate(last, "123456789abcdef", "fedcba987654321")), WORD_HEX, "0")
    negative = word_is_negative(w)
    text = unsigned_word_text(F.when(negative, size).otherwise(w))
    return F.when(negative, F.concat(F.lit("-"), text)).otherwise(text)


def word_to_double(w: Column, signed: bool) -> Column:
    """Approximate DOUBLE value of a word, folded from eight 32-bit limbs on the JVM side (no Python).

    A negative word is folded from its inverted limbs, ``-(~x + 1)``, so small negatives keep their precision.
    """
    def fold(invert: bool) -> Column:
        value = F.lit(0.0)
        for k in range(8):
            limb = F.conv(F.substring(w, 1 + 8 * k, 8), 16, 10).cast("double")
            if invert:
                limb = F.lit(4294967295.0) - limb
            value = value * F.lit(4294967296.0) + limb
        return value

    if not signed:
        return fold(False)
    return F.when(word_is_negative(w), -(fold(True) + F.lit(1.0))).otherwise(fold(False))


def decimal_text_to_double(text: Column) -> Column:
    """DOUBLE value of an exact base-10 text such as a 46-digit reserve; NULL when it is not an integer text."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.cast("double"))
