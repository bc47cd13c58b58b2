"""Surrogates for values whose format allows few of them, for every kind of value, and for tables with odd columns."""

import random
import re

from pyspark.sql import functions as F

from tidepool.llm import surrogates

# All personal data here is made up for the test.


def replaced(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal(frame, "key").collect()}
    return [got[k] for k in range(len(texts))]


def test_values_with_few_surrogates_all_get_one(spark):
    mails = ["-@-.com", "-@-.org", *(f"{a}@{b}.com" for a in range(10) for b in range(10)), "0@0.net"]
    secrets = ["token=" + "-" * 16, "token=" + "_" * 16, "token=" + "-" * 17]
    got = replaced(spark, [*mails, *secrets])
    assert len(set(got)) == len(got) and not set(got) & {*mails, *secrets}
    assert all(re.fullmatch(r"\S+@\S+\.example", x) for x in got[:len(mails)])


def test_a_full_range_of_phone_numbers_gets_longer_ones(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "PATIENCE", 2)
    numbers = spark.range(10 ** 4).select(F.lit("phone").alias("kind"), F.lpad(F.col("id").cast("string"), 4, "0").alias("value"))
    got = surrogates.distinct_surrogates(numbers, "key").collect()
    new = {r["surrogate"] for r in got}
    assert len(got) == len(new) == 10 ** 4 and not new & {r["value"] for r in got} and all(x.isdigit() for x in new)


def test_columns_with_any_name_stay(spark):
    frame = spark.createDataFrame([(1, "to a@mail.org", 5, 6, 7), (2, None, 1, 2, 3)], "doc_id long, text string, _changes long, at long, row long")
    got = surrogates.replace_personal(frame, "key")
    assert got.columns == frame.columns
    rows = {r["doc_id"]: tuple(r)[2:] for r in got.collect()}
    assert rows == {1: (5, 6, 7), 2: (1, 2, 3)}
    assert surrogates.replace_personal(frame.limit(0), "key").count() == 0


def test_more_kinds_of_values_and_plain_texts(spark):
    cases = [
        ("seen by Dr. Maria Lopez today", r"seen by Dr\. \w+ \w+ today"),
        ("M. Durand est là", r"M\. \w+ est là"),
        ("ruf 0171 5551234 an", r"ruf \d{4} \d{7} an"),
        ("tel 01 23 45 67 89.", r"tel \d\d( \d\d){4}\."),
        ("host fe80::1ff:fe23:4567:890a up", r"host 2001:db8(:[0-9a-f]{4}){6} up"),
        ("host 2001:0db8:85a3:0000:0000:8a2e:0370:7334 up", r"host 2001:db8(:[0-9a-f]{4}){6} up")]
    plain = ["at 12:30:45 on 2024-01-05, std::map and ab::cd", "values 0.12 345 and 01/02/2024", "Drive to Main St"]
    got = replaced(spark, [given for given, _ in cases] + plain)
    assert got[len(cases):] == plain
    for (given, form), new in zip(cases, got, strict=False):
        assert re.fullmatch(form, new) and new != given


def test_texts_outside_the_values_stay_and_each_value_has_one_surrogate(spark):
    rng = random.Random(3)
    values = [f"u{rng.randrange(60)}@mail{rng.randrange(3)}.org" for _ in range(150)]
    values += [f"10.{rng.randrange(3)}.{rng.randrange(5)}.{rng.randrange(9)}" for _ in range(150)]
    rng.shuffle(values)
    rows = [values[k:k + 5] for k in range(0, 300, 5)]
    seen = {}
    for row, text in zip(rows, replaced(spark, [" é, ".join(["<", *row, ">"]) for row in rows]), strict=True):
        parts = text.split(" é, ")
        assert parts[0] == "<" and parts[-1] == ">" and len(parts) == 7
        for value, new in zip(row, parts[1:-1], strict=True):
            assert seen.setdefault(value, new) == new
    assert len(set(seen.values())) == len(seen) and not set(seen) & set(seen.values())
