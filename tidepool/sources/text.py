"""Text-line inputs: the pool address list of the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_address_list(lines: DataFrame) -> DataFrame:
    """One row per distinct line after trimming white space and lower-casing; blank lines are dropped."""
    value = F.lower(F.regexp_replace(F.col("line"), r"^\s+|\s+$", ""))
    return lines.select(value.alias("pool_address")).where(F.col("pool_address") != "").distinct()
