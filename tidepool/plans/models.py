"""Growth-model jobs: train and store per (horizon, max_lag), evaluate on the holdout, score and rank pools.

A model is stored with its own pool dictionary under ``{store}/h{horizon}_lag{max_lag}``; loading a missing model
raises. The training matrix is staged once per job and reused by every model trained on it.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import forecast
from tidepool.operators.splits import tail_holdout
from tidepool.plans.context import ChainData
from tidepool.plans.jobs import rank_average
from tidepool.session import checkpoint_dir, new_work_dir
from tidepool.sources import files


# Models stored as separate MLlib trees are recorded as "model"; they count as missing and are trained again.
MODEL_KIND = "boosted_trees"


def model_store(spark: SparkSession, root: str) -> str:
    """The model folder of a table root, under the shared checkpoint folder."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/tidepool/models/{key}"


def model_name(horizon: int, max_lag: int) -> str:
    return f"h{horizon}_lag{max_lag}"


def has_model(spark: SparkSession, store: str, horizon: int, max_lag: int) -> bool:
    return files.has_version(spark, store, model_name(horizon, max_lag), MODEL_KIND)


def load_model(spark: SparkSession, store: str, horizon: int, max_lag: int):
    """The newest stored model and its dictionary for ``(horizon, max_lag)``; a missing model is an error."""
    if not has_model(spark, store, horizon, max_lag):
        raise FileNotFoundError(f"no growth model for horizon {horizon} and max_lag {max_lag} in {store}")
    path = files.latest_path(spark, store, model_name(horizon, max_lag), MODEL_KIND)
    return forecast.GrowthModel.load(spark, f"{path}/model"), spark.read.parquet(f"{path}/dictionary")


def save_model(spark: SparkSession, store: str, model: forecast.GrowthModel, dictionary: DataFrame) -> str:
    """Store a model with its dictionary in a new folder and record it in the version log."""
    name = model_name(model.horizon, model.max_lag)
    path = f"{store}/{name}/{files.new_run_id()}"
    model.save(spark, f"{path}/model")
    dictionary.write.parquet(f"{path}/dictionary")
    files.record_version(spark, store, name, MODEL_KIND, path)
    return path


@dataclass
class Trained:
    model: forecast.GrowthModel
    dictionary: DataFrame
    labelled: DataFrame
    scored: DataFrame


@dataclass
class Prepared:
    """The staged export table and pool dictionary every model of one job trains on."""

    export: DataFrame
    dictionary: DataFrame
    work: str


def prepare(data: ChainData) -> Prepared:
    work = new_work_dir(data.spark, "growth_model")
    export = files.stage(data.export, f"{work}/export")
    dictionary = files.stage(forecast.pool_dictionary(export), f"{work}/dictionary")
    return Prepared(export, dictionary, work)


def labelled_matrix(prepared: Prepared, horizon: int, max_lag: int) -> DataFrame:
    """Staged labelled rows with ``is_validation`` for one horizon and lag depth."""
    matrix = forecast.model_feature_matrix(prepared.export, prepared.dictionary, max_lag)
    labelled = tail_holdout(forecast.horizon_target(matrix, horizon), 0.1)
    return files.stage(labelled, f"{prepared.work}/labelled_h{horizon}_lag{max_lag}")


def train_and_store(data: ChainData, store: str, horizon: int = 1, max_lag: int = 7,
                    prepared: Prepared | None = None) -> Trained:
    prepared = prepared or prepare(data)
    dictionary = prepared.dictionary
    labelled = labelled_matrix(prepared, horizon, max_lag)
    model = forecast.train_growth_model(labelled, horizon, max_lag)
    save_model(data.spark, store, model, dictionary)
    scored = model.predict(labelled)
    return Trained(model, dictionary, labelled, scored)


def holdout_losses(trained: Trained) -> DataFrame:
    """One row: training and validation sizes, constant-forecast and model Huber losses, rounds kept."""
    scored = trained.scored
    mean_train = scored.where(~F.col("is_validation")).agg(F.avg("target").alias("_mean"))
    val = scored.where(F.col("is_validation")).crossJoin(F.broadcast(mean_train))
    losses = val.agg(F.avg(forecast.huber(F.col("target") - F.col("_mean"))).alias("constant_loss"),
                     F.avg(forecast.huber(F.col("target") - F.col("prediction"))).alias("model_loss"))
    sizes = scored.agg(F.count_if(~F.col("is_validation")).cast("bigint").alias("train_rows"),
                       F.count_if(F.col("is_validation")).cast("bigint").alias("validation_rows"))
    return sizes.crossJoin(losses)


def _concurrently(tasks, workers: int):
    """Run independent model fits as concurrent Spark jobs; each fit is a chain of small jobs."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def holdout_evaluation(data: ChainData, store: str, horizons=(1, 3, 7), max_lag: int = 7,
                       workers: int = 3) -> DataFrame:
    prepared = prepare(data)

    def evaluate(h: int) -> DataFrame:
        trained = train_and_store(data, store, h, max_lag, prepared)
        one = holdout_losses(trained).select(
            F.lit(h).cast("int").alias("horizon"), "train_rows", "validation_rows", "constant_loss", "model_loss",
            F.lit(trained.model.rounds).cast("int").alias("rounds"))
        return files.stage(one, f"{prepared.work}/holdout_h{h}")

    parts = _concurrently([lambda h=h: evaluate(h) for h in horizons], workers)
    return reduce(DataFrame.unionByName, parts)


def train_grid(data: ChainData, store: str, horizons=(1, 3, 7), lags=(3, 7, 14), workers: int = 9) -> DataFrame:
    prepared = prepare(data)

    def fit(h: int, lag: int) -> DataFrame:
        trained = train_and_store(data, store, h, lag, prepared)
        dict_rows = trained.dictionary.agg(F.count(F.lit(1)).cast("bigint").alias("dictionary_pools"))
        one = holdout_losses(trained).crossJoin(dict_rows).select(
            F.lit(h).cast("int").alias("horizon"), F.lit(lag).cast("int").alias("max_lag"),
            F.lit(len(forecast.feature_names(lag))).cast("int").alias("feature_count"),
            "train_rows", "validation_rows", "dictionary_pools", F.col("model_loss").alias("validation_loss"))
        return files.stage(one, f"{prepared.work}/grid_h{h}_lag{lag}")

    parts = _concurrently([lambda h=h, lag=lag: fit(h, lag) for h in horizons for lag in lags], workers)
    return reduce(DataFrame.unionByName, parts)


def encode_with_imported(data: ChainData, path: str, out: str) -> DataFrame:
    """Encode today's pools with the ids of an earlier model's dictionary file and write the model's input under ``out``.

    Returns every pool's id and whether the file, the feature table or both know it.
    """
    export = files.stage(data.export, f"{out}/export")
    dictionary = files.stage(forecast.import_dictionary(data.spark, path), f"{out}/dictionary")
    matrix = forecast.model_feature_matrix(export, forecast.pool_dictionary(export)).drop("contract")
    forecast.encode_pools(matrix, dictionary).write.parquet(f"{out}/model_input")
    return forecast.dictionary_status(export, dictionary)


def forecast_board(data: ChainData, store: str, horizons=(1, 3, 7), max_lag: int = 7) -> DataFrame:
    """Predicted growth of every complete pool on the latest date, as a log rate and in percent, per horizon.

    Each horizon's stored model is loaded with its dictionary; missing ones are trained first.
    """
    spark = data.spark
    prepared = prepare(data)
    missing = [h for h in horizons if not has_model(spark, store, h, max_lag)]
    _concurrently([lambda h=h: train_and_store(data, store, h, max_lag, prepared) for h in missing], workers=len(horizons))
    latest = prepared.export.agg(F.max("date")).first()[0]
    matrix = forecast.model_feature_matrix(prepared.export, prepared.dictionary, max_lag).drop("contract")
    rows = files.stage(matrix.where(F.col("date") == F.lit(latest)), f"{prepared.work}/latest")
    names = prepared.export.where(F.col("date") == F.lit(latest)).select("pool_address", "pool_name")
    parts = []
    for h in horizons:
        model, dictionary = load_model(spark, store, h, max_lag)
        scored = model.predict(forecast.encode_pools(rows, dictionary), "predicted_growth_rate")
        parts.append(scored.select("pool_address", F.lit(h).alias("horizon"), "date", "tx_count", "predicted_growth_rate"))
    board = reduce(DataFrame.unionByName, parts).join(names, "pool_address")
    return board.select("pool_address", "horizon", "pool_name", F.col("date").alias("prediction_date"),
                        F.col("tx_count").alias("current_tx_count"), "predicted_growth_rate",
                        forecast.growth_percent(F.col("predicted_growth_rate")).alias("growth_percent"))


def predict_top_pools(data: ChainData, store: str, horizon: int = 1, max_lag: int = 7, top_n: int = 10,
                      prepared: Prepared | None = None) -> DataFrame:
    """Score the complete pools on the latest date; rank descending with ties averaged, truncated; top ``top_n``.

    The export table and the scored rows are staged, so the logs are decoded once.
    """
    spark = data.spark
    model, dictionary = load_model(spark, store, horizon, max_lag)
    prepared = prepared or prepare(data)
    export = prepared.export
    matrix = forecast.model_feature_matrix(export, prepared.dictionary, max_lag)
    matrix = matrix.drop("contract").join(dictionary, "pool_address", "left").withColumn(
        "contract", F.coalesce(F.col("contract"), F.lit(-1)).cast("int"))
    latest = matrix.join(F.broadcast(matrix.agg(F.max("date").alias("date"))), "date", "left_semi")
    latest = files.stage(latest, f"{prepared.work}/scored_h{horizon}_lag{max_lag}")
    scored = model.predict(latest, "predicted_growth_rate")
    ranked = rank_average(scored, "predicted_growth_rate", [])
    total = latest.agg(F.count(F.lit(1)).cast("bigint").alias("total_pools"))
    fees = export.select("pool_address", "date", F.col("fee_percentage").alias("_fee"))
    out = ranked.join(fees, ["pool_address", "date"], "left").crossJoin(F.broadcast(total))
    out = forecast.decode_pools(out.drop("pool_address"), dictionary)
    top = out.orderBy(F.col("rank_avg"), F.col("pool_address")).limit(top_n)
    return top.select(F.floor("rank_avg").cast("int").alias("rank"), "pool_address", "predicted_growth_rate",
                      F.col("tx_count").cast("double").alias("current_tx_count"), F.col("_fee").alias("fee_percentage"),
                      F.col("date").alias("prediction_date"), F.lit(horizon).cast("int").alias("forecast_horizon"),
                      "total_pools")
