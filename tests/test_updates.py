"""Tables stored by date, and the daily update of the feature table against a full export."""

import datetime as dt

from duck_compare import normalise
from pyspark.sql import functions as F

from tidepool.operators import features
from tidepool.plans import jobs, updates
from tidepool.plans.context import ChainData
from tidepool.session import new_work_dir
from tidepool.sources import dated


def rows(df, *columns):
    return normalise([tuple(r) for r in df.select(*columns or df.columns).collect()])


def test_only_touched_dates_move_to_a_new_folder(spark):
    out, day = new_work_dir(spark, "test"), lambda n: dt.date(2025, 1, n)
    frame = spark.createDataFrame([("a", day(1), 1), ("b", day(2), 2), ("c", None, 3)], "k string, date date, n long")
    dated.write_dates(frame, out, "t")
    first = dated.read_dates(spark, out, "t")
    assert rows(first) == rows(frame) and first.schema == frame.schema
    dated.write_dates(frame.where("k = 'b'").withColumn("n", F.lit(9).cast("long")), out, "t", [None])
    assert rows(dated.read_dates(spark, out, "t")) == [("a", day(1), 1), ("b", day(2), 9)]
    _, current = dated._manifest(spark, out, "t")
    assert len({current[day(1)], current[day(2)]}) == 2 and rows(first) == rows(frame)
    assert rows(dated.read_dates(spark, out, "t", [day(1), day(5)])) == [("a", day(1), 1)]
    assert dated.read_dates(spark, out, "t", []).count() == 0


def test_published_metrics_hold_every_date_after_an_upsert(spark, sf001):
    data, out = ChainData(spark, sf001), new_work_dir(spark, "test")
    stored = data.table("stored_daily_metrics")
    dated.write_dates(stored, out, jobs.DAILY_METRICS)
    before = dated._manifest(spark, out, jobs.DAILY_METRICS)[1]
    last = data.daily_metrics.where(F.col("date") >= stored.agg(F.max("date")).first()[0])
    merged = jobs.upsert_stored_metrics(last, out, "2025-04-01")
    after, touched = dated._manifest(spark, out, jobs.DAILY_METRICS)[1], set(dated.dates_of(last))
    assert set(after) == set(before) | touched and {d for d in before if after[d] != before[d]} == touched & set(before)
    again = jobs.upsert_stored_metrics(last, out, "2025-04-01")
    assert rows(again) == rows(merged) and merged.count() > stored.count()


def test_daily_updates_equal_a_full_export(spark, sf001, monkeypatch):
    data, out = ChainData(spark, sf001), new_work_dir(spark, "test")
    times = [dt.datetime(2025, 2, 20), dt.datetime(2025, 3, 10), dt.datetime(2025, 3, 12)]
    updates.start_feature_table(data.narrowed(F.col("landed_at") < F.lit(times[0])), out)
    for since, until in zip(times, [*times[1:], dt.datetime(2026, 1, 1)], strict=True):
        # The tails that the second update leaves are too short, so the third computes its pools from all their counts.
        monkeypatch.setattr(updates, "TAIL", (1 if since == times[1] else 4) * updates.REACH)
        before = {r[:2]: r for r in rows(dated.read_dates(spark, out, updates.FEATURES), *features.EXPORT_COLUMNS)}
        landed = data.narrowed(F.col("landed_at") < F.lit(until))
        changes = rows(updates.update_feature_table(landed, since, out), *features.EXPORT_COLUMNS, "change")
        full = rows(landed.export, *features.EXPORT_COLUMNS)
        assert rows(dated.read_dates(spark, out, updates.FEATURES), *features.EXPORT_COLUMNS) == full
        expected = [(*r, "changed" if r[:2] in before else "new") for r in full if before.get(r[:2]) != r]
        assert sorted(map(str, changes)) == sorted(map(str, expected)) and changes

