"""Files in and out: header CSV, daily partitions, dated snapshots, versioned tables and text-line inputs.

Every writer takes its destination as an argument. Nothing here deletes a path it did not create in the same call;
table versions are new folders and a small pointer names the current one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headers of the published CSV files, in their fixed column order.
FEATURE_CSV_COLUMNS = [
    "pool_address", "date", "tx_count", "unique_users", "pool_name", "token0_symbol", "token1_symbol", "fee",
    "fee_percentage", "pool_type", "tx_count_3d_avg", "tx_count_7d_avg", "tx_count_7d_std", "tx_count_cumulative",
    "days_since_start", "day_number", "tx_growth_rate", "target_tx_3d_ahead", "target_tx_3d_avg_ahead",
    "target_tx_7d_ahead", "target_tx_7d_avg_ahead", "stablecoin_pair_type", "activity_level", "pool_maturity",
    "volatility_level",
]
# Routed swap window files: the nine-field header, and the five-field header of files with no protocol detail.
ROUTED_CSV_HEADER = ["Transaction Hash", "Contract Address", "Input Token", "Output Token", "Block Number", "Protocol",
                     "Pool ID", "Sender", "Fee"]
ROUTED_CSV_HEADER_SHORT = ["Transaction Hash", "Contract Address", "Input Token", "Output Token", "Block Number"]
# Decoded swap history files.
SWAP_CSV_HEADER = ["blockNumber", "transactionHash", "poolAddress", "sender", "recipient", "amount0", "amount1",
                   "sqrtPriceX96", "liquidity", "tick", "timestamp"]
# Daily stablecoin swap files.
DAILY_SWAP_CSV_HEADER = ["block_number", "tx_hash", "pool_address", "date"]


# Text is written and read as it is: empty fields are NULL, spaces around a value belong to it, and a quote is doubled.
CSV_OPTIONS = {"header": True, "nullValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, header: list[str] | None = None,
              mode: str = "errorifexists") -> str:
    """Header CSV in a fixed column order with NULL written as an empty field."""
    cols = columns or df.columns
    out = df.select(*[F.col(c).alias(h) for c, h in zip(cols, header or cols)])
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | str, renames: dict[str, str] | None = None,
                   ignore_corrupt: bool = False) -> DataFrame:
    """Header CSV with a named schema (no inference); ``renames`` maps header names to column names."""
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", True).option("mode", "DROPMALFORMED")
    df = reader.csv(path)
    return df.withColumnsRenamed(renames) if renames else df


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None when it does not exist or holds no file yet; any other fault is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def written_dates(spark: SparkSession, path: str) -> DataFrame | None:
    """Dates already present in a date-partitioned Parquet folder, or None when nothing is written yet."""
    found = read_if_written(spark, path)
    return None if found is None else found.select("date").distinct()


def write_daily_partitions(df: DataFrame, path: str, skip_existing: bool = True) -> DataFrame:
    """One Parquet partition per date present in ``df`` (none for an empty day); already written days are skipped.

    The last written day is written again, because its data may not have been complete. Nothing is replaced: each call
    adds a ``run`` folder, and a day counts as its newest run has it. Returns the union of all days. Large days are
    written by several tasks.
    """
    spark = df.sparkSession
    todo = df
    if skip_existing:
        done = written_dates(spark, path)
        if done is not None:
            closed = done.where(F.col("date") < F.lit(done.agg(F.max("date")).first()[0]))
            todo = df.join(F.broadcast(closed), "date", "left_anti")
    (todo.hint("rebalance", "date").withColumn("run", F.lit(new_run_id())).write.mode("append")
     .partitionBy("run", "date").parquet(path))
    return newest_days(spark.read.parquet(path))


def newest_days(days: DataFrame) -> DataFrame:
    """The rows of each day's newest run."""
    newest = days.groupBy("date").agg(F.max("run").alias("run"))
    return days.join(F.broadcast(newest), ["date", "run"], "left_semi").drop("run")


def new_run_id() -> str:
    """Sortable, unique name of one publication: UTC time to the microsecond plus a random suffix."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def record_version(spark: SparkSession, root: str, name: str, kind: str, path: str, day: str | None = None) -> None:
    """Append one row to the table's version log; the log is append-only, so no earlier file is ever replaced."""
    row = [(kind, day, path, new_run_id())]
    spark.createDataFrame(row, "kind string, day string, path string, run string").write.mode("append").parquet(
        f"{root}/{name}/_versions")


def latest_path(spark: SparkSession, root: str, name: str, kind: str = "table") -> str:
    """Path of the newest publication of ``kind`` in the table's version log."""
    log = spark.read.parquet(f"{root}/{name}/_versions").where(F.col("kind") == kind)
    found = log.agg(F.max_by("path", "run")).first()[0]
    if found is None:
        raise FileNotFoundError(f"nothing of kind {kind!r} published for {name} under {root}")
    return found


def has_version(spark: SparkSession, root: str, name: str, kind: str = "table") -> bool:
    try:
        latest_path(spark, root, name, kind)
        return True
    except (AnalysisException, FileNotFoundError):
        return False


def write_routed_window(window: DataFrame, path: str) -> str:
    """Write routed swaps as a stored window: nine fields, or five when no row has a known protocol.

    Fields are never quoted, as :func:`read_routed_files` splits lines at every comma.
    """
    columns = ["tx_hash", "pool_address", "input_token", "output_token", "block_number", "protocol", "pool_id", "sender",
               "fee"]
    detailed = not window.where(F.col("protocol") != "Unknown").isEmpty()
    header = ROUTED_CSV_HEADER if detailed else ROUTED_CSV_HEADER_SHORT
    out = window.select(*[F.col(c).alias(h) for c, h in zip(columns, header)])
    out.write.options(**CSV_OPTIONS, emptyValue="", quote="").csv(path)
    return path


def publish_snapshot(df: DataFrame, root: str, name: str, as_of, write=write_csv) -> tuple[str, str]:
    """A dated copy and a latest copy of ``df``, each in a new folder recorded in the version log.

    Copies are header CSV unless ``write(df, path)`` says otherwise.

    Both copies are written from ``df``, so both keep its order; pass a staged table when its plan is long.
    """
    spark = df.sparkSession
    day = (as_of.isoformat() if isinstance(as_of, (dt.date, dt.datetime)) else str(as_of))[:10]
    run = new_run_id()
    dated = f"{root}/{name}/dated/{day}/{run}"
    latest = f"{root}/{name}/latest/{run}"
    write(df, dated)
    write(df, latest)
    record_version(spark, root, name, "dated", dated, day)
    record_version(spark, root, name, "latest", latest, day)
    return dated, latest


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the written table (cuts lineage, survives lost executors)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_version(df: DataFrame, root: str, name: str) -> str:
    """Write a new version of table ``name`` under ``root`` and then record it as current in the version log."""
    target = f"{root}/{name}/versions/{new_run_id()}"
    df.write.mode("errorifexists").parquet(target)
    record_version(df.sparkSession, root, name, "table", target)
    return target


def read_version(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a table written by :func:`publish_version`."""
    return spark.read.parquet(latest_path(spark, root, name, "table"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as ``source, line_no, line``; ``line_no`` counts from 0 within each file."""
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("source"),
                                         F.col("_metadata.file_block_start").alias("_split"))
    # Line order within a file: the split's byte offset first, then the row's position within its split.
    indexed = lines.withColumn("_id", F.monotonically_increasing_id())
    order = Window.partitionBy("source").orderBy("_split", "_id")
    return indexed.select("source", (F.row_number().over(order) - 1).cast("bigint").alias("line_no"), "line")


DAILY_SWAP_SCHEMA = T.StructType([
    T.StructField("block_number", T.LongType()), T.StructField("log_index", T.IntegerType()),
    T.StructField("tx_hash", T.StringType()), T.StructField("pool_address", T.StringType()),
    T.StructField("date", T.DateType()),
])


def read_daily_swaps(spark: SparkSession, path: str, start=None, end=None, fmt: str = "parquet") -> DataFrame:
    """The union of the daily swap files of ``[start, end]``; unreadable files are skipped, not fatal.

    Parquet folders are partitioned by ``date``, so the date range prunes whole days before any file is opened.
    Header CSV files (one per day) are read with a fixed schema and their date taken from the ``date`` column.
    """
    reader = spark.read.option("ignoreCorruptFiles", True)
    if fmt == "csv":
        df = (reader.option("header", True).option("mode", "DROPMALFORMED")
              .schema(DAILY_SWAP_SCHEMA).csv(path))
    else:
        df = newest_days(reader.parquet(path))
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    return df.select(*[f.name for f in DAILY_SWAP_SCHEMA.fields])


def read_address_file(spark: SparkSession, path: str) -> DataFrame:
    """A text file of pool addresses, one per line, as the normalised distinct ``pool_address`` list."""
    from tidepool.sources.text import read_address_list

    return read_address_list(spark.read.text(path).withColumnRenamed("value", "line"))


def read_routed_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored routed-swap window files parsed into typed rows (nine- and five-field lines)."""
    from tidepool.operators.graph import read_routed_swaps

    return read_routed_swaps(read_text_lines(spark, path))
