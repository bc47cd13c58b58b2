"""Date and time expressions that do not depend on the session time zone.

Chain times are instants; the jobs bucket them by UTC calendar day. Going through epoch microseconds keeps the result
the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian ordinal).
ORDINAL_OF_EPOCH = 719_163


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """The instant 00:00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY))


def date_ordinal(d: Column) -> Column:
    """Days counted from 0001-01-01 as 1, the ordinal the growth model uses as a feature."""
    return (F.unix_date(d) + F.lit(ORDINAL_OF_EPOCH)).cast("int")


def day_sequence(first: Column, last: Column) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive (empty when ``last`` is earlier)."""
    return F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
