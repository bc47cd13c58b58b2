"""CSV archives with differing headers and damaged files; all files are made up for the test."""

import datetime as dt
import gzip
import tempfile
from pathlib import Path

from tidepool.plans import queries
from tidepool.sources import archive, files


def test_columns_are_found_by_name_and_bad_files_are_listed(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (root / "swaps").mkdir()
    (root / "pools").mkdir()
    (root / "swaps/a.csv").write_text("blockNumber,transactionHash,poolAddress,date,logIndex\n7,0x1,0xP,2025-01-02,3\n")
    (root / "swaps/b b.csv").write_text("﻿logIndex,date,extra,poolAddress,transactionHash,blockNumber\n4,2025-01-03,x,0xq,,8\n")
    (root / "swaps/short.csv").write_text("blockNumber,date\n1,2025-01-01\n")
    (root / "swaps/damaged.csv.gz").write_bytes(b"not a compressed file")
    rows = "".join(f"{n},0x{n * 7919:x},0xp,2025-01-02,{n}\n" for n in range(100, 40_000))
    packed = gzip.compress(("blockNumber,transactionHash,poolAddress,date,logIndex\n" + rows).encode())
    (root / "swaps/cut.csv.gz").write_bytes(packed[:len(packed) // 2])
    whole = b"blockNumber,transactionHash,poolAddress,date,logIndex\n9,0x9,0xz,2025-01-04,1\n"
    (root / "swaps/whole.csv.gz").write_bytes(gzip.compress(whole))
    (root / "swaps/empty.csv").write_text("")
    (root / "pools/p.csv").write_text('poolAddress,token0,token1,symbol0,symbol1,fee,poolName\n'
                                      '0xp,0x1,0x2," A,""é\\",,500," A,""é\\/"\n')
    got = archive.import_swap_archive(spark, str(root / "swaps"), str(root / "pools"), f"{root}/out")
    got = {r["block_number"]: r.asDict() for r in got.collect()}
    assert got == {
        7: {"block_number": 7, "log_index": 3, "tx_hash": "0x1", "pool_address": "0xP", "date": dt.date(2025, 1, 2),
            "pool_name": ' A,"é\\/', "token0_symbol": ' A,"é\\', "token1_symbol": None, "fee": 500},
        8: {"block_number": 8, "log_index": 4, "tx_hash": None, "pool_address": "0xq", "date": dt.date(2025, 1, 3),
            "pool_name": None, "token0_symbol": None, "token1_symbol": None, "fee": None},
        9: {"block_number": 9, "log_index": 1, "tx_hash": "0x9", "pool_address": "0xz", "date": dt.date(2025, 1, 4),
            "pool_name": None, "token0_symbol": None, "token1_symbol": None, "fee": None}}
    skipped = {r["path"].rsplit("/", 1)[1] for r in spark.read.parquet(f"{root}/out/skipped").collect()}
    assert skipped == {"short.csv", "damaged.csv.gz", "cut.csv.gz"}


def test_published_features_are_imported(spark, sf001):
    table = queries.feature_export(spark, sf001)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/features"
    files.write_csv(table.select(*reversed(files.FEATURE_CSV_COLUMNS)), path)
    back, skipped = archive.read_csv_archive(spark, path, archive.FEATURE_FIELDS)
    names = ["pool_address", "date", "tx_count", "fee", "tx_count_7d_avg", "target_tx_7d_ahead", "pool_name"]
    assert sorted(map(str, back.select(*names).collect())) == sorted(map(str, table.select(*names).collect()))
    assert skipped.count() == 0
