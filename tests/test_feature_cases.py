"""Worked values of one pool with a gap (2, 4, -, 6, 1, 20, 5, 21, 3 over nine January days)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.operators import features, forecast, metrics

COUNTS = {1: 2, 2: 4, 4: 6, 5: 1, 6: 20, 7: 5, 8: 21, 9: 3}
POOL = "0x" + "ab" * 20


@pytest.fixture()
def gap_pool(spark):
    rows = [(POOL, dt.date(2025, 1, d), c, c) for d, c in COUNTS.items()]
    return spark.createDataFrame(rows, "pool_address string, date date, tx_count bigint, unique_users bigint")


def col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def approx(values, digits=4):
    return [None if v is None else round(v, digits) for v in values]


def test_export_windows(gap_pool):
    out = features.export_rolling(gap_pool)
    assert approx(col(out, "tx_count_3d_avg")) == [2, 3, 4, 3.6667, 9, 8.6667, 15.3333, 9.6667]
    assert approx(col(out, "tx_count_7d_std")) == [0, 0, 0, 0, 0, 0, 7.7985, 7.6878]
    assert col(out, "days_since_start") == [0, 1, 3, 4, 5, 6, 7, 8]
    assert approx(col(out, "tx_growth_rate")) == [0, 1, 0.5, -0.8333, 19, -0.75, 3.2, -0.8571]
    assert col(out, "target_tx_3d_ahead") == [1, 20, 5, 21, 3, None, None, None]
    assert approx(col(out, "target_tx_3d_avg_ahead")) == [3.6667, 9, 8.6667, 15.3333, 9.6667, None, None, None]
    assert col(out, "target_tx_7d_ahead") == [3, None, None, None, None, None, None, None]


def test_view_deviation(gap_pool):
    out = features.view_rolling(gap_pool)
    assert approx(col(out, "tx_count_7d_std")) == [0, 1.4142, 2, 2.2174, 7.7330, 6.9474, 8.4233, 8.3038]


def test_dense_gap_filled(gap_pool):
    out = features.dense_rolling(metrics.fill_missing_days(gap_pool))
    assert col(out, "tx_count") == [2, 4, 0, 6, 1, 20, 5, 21, 3]
    assert approx(col(out, "tx_count_3d_avg")) == [2, 3, 2, 3.3333, 2.3333, 9, 8.6667, 15.3333, 9.6667]
    assert approx(col(out, "tx_count_7d_std")) == [0, 1.4142, 2, 2.5820, 2.4083, 7.4229, 6.7788, 8.7069, 8.7939]
    assert approx(col(out, "tx_growth_rate")) == [0, 1, -1, float("inf"), -0.8333, 19, -0.75, 3.2, -0.8571]
    assert col(out, "target_tx_3d_ahead") == [6, 1, 20, 5, 21, 3, 3, 3, 3]
    assert col(out, "target_tx_7d_ahead") == [21, 3, 3, 3, 3, 3, 3, 3, 3]


def test_model_matrix_and_target(spark, gap_pool):
    dictionary = spark.createDataFrame([(POOL, 0)], "pool_address string, contract int")
    feats = features.export_rolling(gap_pool).withColumn("fee_percentage", F.lit(0.003))
    matrix = forecast.model_feature_matrix(feats, dictionary)
    assert approx(col(matrix, "growth_rate")) == [None, 0.5108, 0.3365, -1.2528, 2.3514, -1.2528, 1.2993, -1.7047]
    assert approx(col(matrix, "rolling_mean_3d")) == [None, None, 0.5108, 0.4236, -0.1352, 0.4784, -0.0514, 0.7993]
    target = forecast.horizon_target(matrix, 1)
    assert approx(col(target, "target")) == [0.5108, 0.3365, -1.2528, 2.3514, -1.2528, 1.2993, -1.7047]
    assert col(matrix, "date_ordinal")[0] == dt.date(2025, 1, 1).toordinal()
