"""Import of CSV archives whose files name the same columns in different orders or under earlier headers."""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import zlib
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources import files

# Column: header name in the archive and type.
SWAP_FIELDS = {"block_number": ("blockNumber", "bigint"), "log_index": ("logIndex", "int"),
               "tx_hash": ("transactionHash", "string"), "pool_address": ("poolAddress", "string"), "date": ("date", "date")}
POOL_FIELDS = {"pool_address": ("poolAddress", "string"), "pool_name": ("poolName", "string"),
               "token0_symbol": ("symbol0", "string"), "token1_symbol": ("symbol1", "string"), "fee": ("fee", "int")}
TEXT_FEATURES = {"pool_address", "pool_name", "token0_symbol", "token1_symbol", "pool_type", "stablecoin_pair_type",
                 "activity_level", "pool_maturity", "volatility_level"}
WHOLE_FEATURES = {"tx_count", "unique_users", "tx_count_cumulative", "target_tx_3d_ahead", "target_tx_7d_ahead", "fee",
                  "days_since_start", "day_number"}
FEATURE_FIELDS = {c: (c, "date" if c == "date" else "string" if c in TEXT_FEATURES else "bigint" if c in WHOLE_FEATURES
                      else "double") for c in files.FEATURE_CSV_COLUMNS}


def cut_off_files(listed: DataFrame) -> DataFrame:
    """Paths of compressed files (gzip, bzip2) that end before their data does; each is decompressed once, piece by piece."""

    def broken(content: bytes, path: str) -> bool:
        try:
            with (gzip if path.endswith(".gz") else bz2).open(io.BytesIO(content)) as stream:
                while stream.read(1 << 20):
                    pass
            return False
        except (OSError, EOFError, zlib.error):
            return True

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = pa.array([broken(content.as_py(), path.as_py()) for path, content in zip(*batch.columns, strict=True)], pa.bool_())
            yield batch.select(["path"]).filter(bad)

    return listed.where(F.col("path").rlike(r"\.(gz|bz2)$")).select("path", "content").mapInArrow(check, "path string")


def read_csv_archive(spark: SparkSession, path: str, fields: dict[str, tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Rows of all CSV files under ``path``, with columns found by each file's own header, and the files left out.

    Files with the same header are read together. One that can't be opened or decompressed to its end, or lacks a column,
    is left out and listed as ``path``; an empty file has nothing to leave out. Text stays as it is, and an empty field is NULL.
    """
    found = spark.read.option("recursiveFileLookup", True)
    content = found.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("path"), "content")
    listed = content.select("path")
    lines = found.option("ignoreCorruptFiles", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_start"))
    first = (lines.where("_start = 0").withColumn("_id", F.monotonically_increasing_id())
             .groupBy("path").agg(F.min_by("value", "_id").alias("header"))
             .join(cut_off_files(content), "path", "left_anti"))
    parts, read = [], []
    for header, paths in first.groupBy("header").agg(F.collect_list("path")).collect():
        names = next(csv.reader([header.removeprefix("﻿")]), [])
        if {name for name, _ in fields.values()} <= set(names):
            read += paths
            schema = ", ".join(f"c{i} string" for i in range(len(names)))
            rows = (spark.read.options(**files.CSV_OPTIONS).option("ignoreCorruptFiles", True).schema(schema)
                    .csv([unquote(p) for p in paths]))
            parts.append(rows.select(*[F.nullif(F.col(f"c{names.index(name)}"), F.lit("")).try_cast(kind).alias(column)
                                       for column, (name, kind) in fields.items()]))
    if not parts:
        schema = ", ".join(f"{column} {kind}" for column, (_, kind) in fields.items())
        return spark.createDataFrame([], schema), listed
    done = spark.createDataFrame([(p,) for p in read], "path string")
    return reduce(DataFrame.unionByName, parts), listed.join(done, "path", "left_anti")


def import_swap_archive(spark: SparkSession, swaps_path: str, pools_path: str, out: str) -> DataFrame:
    """One typed table of the archived daily swaps with their pool's name, symbols and fee.

    The table and a list of the skipped files are written under ``out``.
    """
    swaps, bad_swaps = read_csv_archive(spark, swaps_path, SWAP_FIELDS)
    pools, bad_pools = read_csv_archive(spark, pools_path, POOL_FIELDS)
    facts = pools.withColumn("_pool", F.lower("pool_address")).drop("pool_address").dropDuplicates(["_pool"])
    rows = swaps.join(facts, F.lower(swaps["pool_address"]) == facts["_pool"], "left").drop("_pool")
    bad_swaps.unionByName(bad_pools).write.parquet(f"{out}/skipped")
    return files.stage(rows, f"{out}/swaps")
