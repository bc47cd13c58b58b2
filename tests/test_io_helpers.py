"""Sources, sinks and small helpers: round trips, skipped files, calendars, versions; rows are made up here."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from tidepool.operators import blocks as blk
from tidepool.operators import forecast, reports
from tidepool.plans import queries
from tidepool.sources import files


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_daily_partitions_skip_written_days_and_unreadable_files(spark):
    out = f"{scratch()}/daily"
    rows = [(100 + i, i, f"0x{i:064x}", "0x" + "a" * 40, dt.date(2025, 1, 1 + i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, files.DAILY_SWAP_SCHEMA)
    files.write_daily_partitions(df, out)
    again = files.write_daily_partitions(df, out)
    assert again.count() == 30
    folder = glob.glob(os.path.join(out, "run=*", "date=2025-01-02"))[0]
    with open(os.path.join(folder, "part-garbage.parquet"), "w") as fh:
        fh.write("not parquet")  # a corrupt file, made up for the test
    read = files.read_daily_swaps(spark, out, "2025-01-01", "2025-01-02")
    assert read.count() == 20


def test_last_written_day_is_completed_on_restart(spark):
    out = f"{scratch()}/daily"
    rows = [(k, 0, f"0x{k:064x}", "0x" + "a" * 40, dt.date(2025, 1, 1 + k // 5)) for k in range(10)]
    files.write_daily_partitions(spark.createDataFrame(rows[:7], files.DAILY_SWAP_SCHEMA), out)
    again = files.write_daily_partitions(spark.createDataFrame(rows, files.DAILY_SWAP_SCHEMA), out)
    assert sorted(r["block_number"] for r in again.collect()) == list(range(10))


def test_published_copies_keep_order_and_spaces(spark):
    table = spark.createDataFrame([(k, f" S{k} ") for k in range(40)], "n int, symbol string")
    dated, latest = files.publish_snapshot(table.repartition(4).orderBy(F.desc("n")), scratch(), "t", "2025-01-01")
    for path in (dated, latest):
        parts = sorted(glob.glob(f"{path}/part-*"))
        lines = [line for p in parts for line in open(p).read().splitlines()[1:]]
        assert [int(line.split(",")[0]) for line in lines] == list(range(39, -1, -1))
        read = files.read_csv_table(spark, path, "n int, symbol string")
        assert {r["symbol"] for r in read.collect()} == {f" S{k} " for k in range(40)}


def test_csv_round_trip_of_the_export(spark, sf001):
    export = queries.feature_export(spark, sf001)
    path = f"{scratch()}/export_csv"
    files.write_csv(export.select(*files.FEATURE_CSV_COLUMNS), path)
    back = files.read_csv_table(spark, path, export.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, export.collect()))


def test_versions_and_snapshots_never_overwrite(spark):
    root = scratch()
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    first = files.publish_version(one, root, "t")
    files.publish_version(two, root, "t")
    assert files.read_version(spark, root, "t").first().x == 2
    assert spark.read.parquet(first).first().x == 1
    dated, latest = files.publish_snapshot(two, root, "snap", dt.date(2025, 1, 5))
    assert "2025-01-05" in dated and spark.read.option("header", True).csv(latest).first().x == "2"


def test_collection_calendars(spark):
    daily = blk.collection_calendar(spark, "2025-01-30", "2025-02-02")
    assert [r.date.day for r in daily.orderBy("date").collect()] == [30, 31, 1, 2]
    month = blk.collection_calendar(spark, "2025-02-10", None, "month")
    assert month.count() == 28
    semi = blk.collection_calendar(spark, "2025-01-01", "2025-03-31", "semimonthly")
    assert semi.count() == 6
    listed = blk.collection_calendar(spark, None, None, "list", ["2025-01-03", "2025-01-03", "2025-01-09"])
    assert listed.count() == 2


def test_growth_percent_and_token_pairs(spark):
    df = spark.createDataFrame([("p1", "USDC/DAI", 0.1), ("p2", "DAI/USDC", 0.0), ("p3", "Unknown Pool", -0.1)],
                               "pool_address string, pool_name string, g double")
    assert [r[0] for r in df.select(forecast.growth_percent(F.col("g"))).collect()] == [10.52, 0.0, -9.52]
    pairs = reports.distinct_token_pairs(df).collect()
    assert [(r.token_pair, r.rows, r.pools) for r in pairs] == [("DAI/USDC", 2, 2)]


def test_text_file_readers(spark, sf01):
    folder = scratch()
    lines = [r.line for r in spark.read.parquet(f"{sf01}/address_lines.parquet").collect()]
    with open(f"{folder}/addresses.txt", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    from_file = sorted(r.pool_address for r in files.read_address_file(spark, f"{folder}/addresses.txt").collect())
    from_table = sorted(r.pool_address for r in queries.read_address_list(spark, sf01).collect())
    assert from_file == from_table
    routed = spark.read.parquet(f"{sf01}/routed_lines.parquet").where(F.col("source") == "window_1M.csv")
    with open(f"{folder}/window_1M.csv", "w") as fh:
        fh.write("\n".join(r.line for r in routed.orderBy("line_no").collect()) + "\n")
    parsed = files.read_routed_files(spark, f"{folder}/window_1M.csv")
    expected = queries.read_routed_swaps(spark, sf01).where(F.col("source") == "window_1M.csv")
    assert sorted(map(tuple, parsed.drop("source").collect())) == sorted(map(tuple, expected.drop("source").collect()))


def test_word_to_double(spark):
    from tidepool.functions import hexwords as hx

    words = ["f" * 64, format(10 ** 40, "064x"), "0" * 63 + "7"]
    got = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string")
           .select(hx.word_to_double(F.col("w"), True)).collect()]
    assert got == [-1.0, float(10 ** 40), 7.0]
