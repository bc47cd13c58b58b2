from tidepool.llm.staging import staged


def test_staged_tables_are_compressed_with_zstandard(spark):
    table = staged(spark.range(10), "numbers")
    assert table.count() == 10
    assert all(path.endswith(".zstd.parquet") for path in table.inputFiles())
