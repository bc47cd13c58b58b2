"""A dictionary file of an earlier model, made up for the test."""

import tempfile
from pathlib import Path

from tidepool.operators import forecast


def test_ids_are_kept_and_every_pool_has_a_status(spark):
    path = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "contracts.json"
    path.write_text('{\n  "0xB": 7,\n\n  "0xa" : 0, "0xc":3}\n')
    dictionary = forecast.import_dictionary(spark, str(path))
    rows = spark.createDataFrame([("0xa",), ("0xb",), ("0xb",), ("0xd",)], "pool_address string")
    got = {tuple(r) for r in forecast.dictionary_status(rows, dictionary).collect()}
    assert got == {("0xa", 0, "known"), ("0xb", 7, "known"), ("0xc", 3, "inactive"), ("0xd", -1, "unseen")}
    assert sorted(r["contract"] for r in forecast.encode_pools(rows, dictionary).collect()) == [-1, 0, 7, 7]
