"""Intermediate tables written once to the shared work folder, so that no later step recomputes or loses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back: its lineage ends there.

    Zstandard keeps texts smaller than the default compression, and several stages' tables are on disk at once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Every row of ``df`` as a struct ``row`` with a number ``at`` of its own, staged so that the numbers stay.

    Rows can then be told apart where ids are null or repeated.
    """
    return staged(df.select(F.monotonically_increasing_id().alias("at"), F.struct("*").alias("row")), name)
