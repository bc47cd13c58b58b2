"""The growth model: fit beats a constant forecast, stored models round-trip, missing ones fail."""

import math
import uuid

import pytest
from pyspark.sql import functions as F

from tidepool.operators import forecast
from tidepool.plans import models
from tidepool.plans.context import ChainData
from tidepool.session import checkpoint_dir


@pytest.fixture(scope="module")
def fitted(spark, sf01):
    data = ChainData(spark, sf01)
    prepared = models.prepare(data)
    labelled = models.labelled_matrix(prepared, 1, 7)
    model = forecast.train_growth_model(labelled, 1, 7)
    return data, prepared, labelled, model


def test_model_beats_constant_on_holdout(fitted):
    _, _, labelled, model = fitted
    scored = model.predict(labelled)
    mean = scored.where(~F.col("is_validation")).agg(F.avg("target")).first()[0]
    val = scored.where("is_validation")
    model_loss = val.agg(F.avg(forecast.huber(F.col("target") - F.col("prediction")))).first()[0]
    constant_loss = val.agg(F.avg(forecast.huber(F.col("target") - F.lit(mean)))).first()[0]
    assert model.rounds >= 1
    assert all(math.isfinite(r.prediction) for r in scored.collect())
    assert model_loss <= constant_loss


def test_store_round_trip_and_missing_model(spark, fitted):
    data, prepared, labelled, model = fitted
    store = f"{checkpoint_dir(spark)}/tidepool-tests/models"
    store = f"{store}/{uuid.uuid4().hex}"
    models.save_model(spark, store, model, prepared.dictionary)
    loaded, dictionary = models.load_model(spark, store, 1, 7)
    a = sorted(r.prediction for r in model.predict(labelled).collect())
    b = sorted(r.prediction for r in loaded.predict(labelled).collect())
    assert a == pytest.approx(b)
    assert dictionary.count() == prepared.dictionary.count()
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, store, 3, 14)


def test_dictionary_is_dense_and_ordered(fitted):
    _, prepared, _, _ = fitted
    rows = prepared.dictionary.orderBy("contract").collect()
    assert [r.contract for r in rows] == list(range(len(rows)))
    assert [r.pool_address for r in rows] == sorted(r.pool_address for r in rows)


def test_forecast_ranks_complete_pools_on_latest_date(spark, fitted):
    data, prepared, _, model = fitted
    store = f"{checkpoint_dir(spark)}/tidepool-tests/models/{uuid.uuid4().hex}"
    models.save_model(spark, store, model, prepared.dictionary)
    top = models.predict_top_pools(data, store, horizon=1, max_lag=7, top_n=3).collect()
    pools = prepared.dictionary.count()
    assert len(top) == min(3, pools)
    assert all(r.total_pools == pools and r.forecast_horizon == 1 for r in top)
    assert [r.rank for r in top] == sorted(r.rank for r in top) and top[0].rank == 1
    latest = prepared.export.agg(F.max("date")).first()[0]
    assert all(r.prediction_date == latest and math.isfinite(r.predicted_growth_rate) for r in top)


def test_forecast_reads_the_logs_once(spark, fitted):
    data, prepared, _, model = fitted
    store = f"{checkpoint_dir(spark)}/tidepool-tests/models/{uuid.uuid4().hex}"
    models.save_model(spark, store, model, prepared.dictionary)
    top = models.predict_top_pools(data, store, horizon=1, max_lag=7, top_n=3)
    assert not [path for path in top.inputFiles() if "logs.parquet" in path]
