"""Stored tables kept by date.

Each write puts the rows of the dates that it touches into a new folder, then records a manifest that names the current
folder of every date. A reader opens only the folders of the dates it asks for, an update rewrites only the dates it
touches, and a failed write leaves the old manifest in force.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources import files

MANIFEST = "manifest"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def dates_of(df: DataFrame) -> list[dt.date | None]:
    """The distinct dates of ``df``, on the Spark driver: one per day of history."""
    return [r[0] for r in df.select("date").distinct().collect()]


def _manifest(spark: SparkSession, root: str, name: str) -> tuple[T.StructType, dict[dt.date | None, str]]:
    """The schema of the table's current version, and the run that holds each of its dates."""
    rows = spark.read.parquet(files.latest_path(spark, root, name, MANIFEST)).collect()
    schema = T.StructType.fromJson(json.loads(next(r["schema"] for r in rows if r["schema"])))
    return schema, {r["date"]: r["run"] for r in rows if r["run"]}


def write_dates(rows: DataFrame, root: str, name: str, dates: Iterable[dt.date | None] = ()) -> list[dt.date | None]:
    """Replace whole dates of table ``name`` by those of ``rows``, and return the dates of ``rows``.

    ``dates`` lists further dates to replace: those without a row end up empty. All other dates stay where they are.
    ``rows`` may be computed from the current version, whose folders are never changed.
    """
    spark, run = rows.sparkSession, files.new_run_id()
    _, current = _manifest(spark, root, name) if files.has_version(spark, root, name, MANIFEST) else (None, {})
    written = f"{root}/{name}/dates/run={run}"
    rows.hint("rebalance", "date").write.partitionBy("date").parquet(written)
    new = dates_of(spark.read.schema(rows.schema).parquet(written))
    current = {date: where for date, where in current.items() if date not in {*dates, *new}} | dict.fromkeys(new, run)
    manifest = [(None, None, rows.schema.json()), *((date, where, None) for date, where in current.items())]
    path = f"{root}/{name}/manifests/{run}"
    spark.createDataFrame(manifest, "date date, run string, schema string").coalesce(1).write.parquet(path)
    files.record_version(spark, root, name, MANIFEST, path)
    return new


def read_dates(spark: SparkSession, root: str, name: str, dates: Iterable[dt.date | None] | None = None) -> DataFrame:
    """The current version of a table written by :func:`write_dates`, or only its rows of ``dates``."""
    schema, current = _manifest(spark, root, name)
    wanted = current if dates is None else [date for date in set(dates) if date in current]
    base = f"{root}/{name}/dates"
    paths = [f"{base}/run={current[date]}/date={date or NO_DATE}" for date in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*[F.col(f.name) for f in schema])
