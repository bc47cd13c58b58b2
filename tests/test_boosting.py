"""Boosted trees: few Spark jobs a round, the same trees however the rows are partitioned, exact splits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators import forecast


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up rows: growth steps up by 0.5 where tx_count exceeds 300, and every tenth row is held out.
    rows = spark.range(1000).withColumn("tx_count", F.col("id") * 7 % 600)
    rows = rows.withColumn("target", F.when(F.col("tx_count") > 300, 0.5).otherwise(0.0) + F.sin("id") * 0.01)
    rest = [F.lit(None).cast("double").alias(n) for n in forecast.feature_names(3) if n != "tx_count"]
    return rows.select("*", *rest, (F.col("id") % 10 == 0).alias("is_validation"))


def fit(rows):
    return forecast.train_growth_model(rows, 1, 3, learning_rate=0.5, max_depth=2)


def test_a_round_needs_at_most_a_job_per_level(spark, labelled):
    context = spark.sparkContext
    context.setJobGroup("boosting", "")
    try:
        model = fit(labelled)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    rounds = len(model.history) - 1
    assert rounds >= 10
    assert len(context.statusTracker().getJobIdsForGroup("boosting")) <= 3 * rounds + 10


def test_partitioning_does_not_change_the_model(spark, labelled):
    one = fit(labelled.coalesce(1))
    many = fit(labelled.repartition(7))
    assert one.history == pytest.approx(many.history, abs=1e-9)
    assert one.trees[0].bound[0] == many.trees[0].bound[0]


def test_trees_find_the_step(spark, labelled):
    model = fit(labelled)
    assert 280 <= model.trees[0].bound[0] <= 320
    low, high = (model.predict(labelled.where(c)).agg(F.avg("prediction")).first()[0]
                 for c in ("tx_count < 250", "tx_count > 350"))
    assert low == pytest.approx(0.0, abs=0.05) and high == pytest.approx(0.5, abs=0.05)
    assert np.isfinite(model.history).all()


def test_without_training_rows_the_forecast_is_constant(spark, labelled):
    model = fit(labelled.where("is_validation"))
    assert {r.prediction for r in model.predict(labelled).select("prediction").distinct().collect()} == {0.0}
