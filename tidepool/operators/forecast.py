"""Growth forecasting: model matrix, Huber-loss boosted trees on MLlib, persistence, scoring and ranking.

The target is growth in log transaction count ``h`` days ahead. MLlib's ``GBTRegressor`` offers only squared and
absolute loss and stops on a tolerance, so :mod:`tidepool.operators.boosting` fits the trees. Training data stays in
Spark; only sums of gradients and the trees reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import date_ordinal
from tidepool.operators import boosting
from tidepool.operators.boosting import HUBER_DELTA
from tidepool.operators.reports import complete_pools
from tidepool.operators.splits import dense_ids

LAGGED_MEAN_SIZES = (3, 5, 7, 14)
BASE_FEATURES = ["contract", "date_ordinal", "tx_count", "fee_percentage", "tx_count_cumulative", "growth_rate",
                 "day_number", "tx_transform"]


def matrix_columns(max_lag: int) -> list[str]:
    return (["pool_address", "date", "contract", "date_ordinal", "tx_count", "fee_percentage", "tx_count_cumulative",
             "growth_rate", "day_number", "tx_transform"] + [f"lag_{k}" for k in range(1, max_lag + 1)]
            + [f"rolling_mean_{n}d" for n in LAGGED_MEAN_SIZES])


def feature_names(max_lag: int) -> list[str]:
    return BASE_FEATURES + [f"lag_{k}" for k in range(1, max_lag + 1)] + [f"rolling_mean_{n}d"
                                                                        for n in LAGGED_MEAN_SIZES]


def pool_dictionary(features: DataFrame) -> DataFrame:
    """Dense ids from 0 for the complete pools, in ascending address order."""
    return dense_ids(complete_pools(features), "pool_address", "contract")


def import_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """``pool_address`` and ``contract`` from a JSON file that maps addresses to ids, as earlier models saved it.

    Ids stay as they are. Addresses are lower-cased; of spellings of one address the smallest id counts.
    """
    pairs = F.from_json("value", "map<string, int>")
    return (spark.read.text(path, wholetext=True).select(F.explode(pairs).alias("pool_address", "contract"))
            .groupBy(F.lower("pool_address").alias("pool_address")).agg(F.min("contract").alias("contract")))


def dictionary_status(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every pool of the feature table or the dictionary with its id, -1 for a pool that the dictionary lacks, and whether
    it is ``known`` to both, ``unseen`` by the dictionary or ``inactive``."""
    active = features.select("pool_address").distinct().withColumn("_active", F.lit(True))
    status = (F.when(F.col("contract").isNull(), "unseen").when(F.col("_active").isNull(), "inactive").otherwise("known"))
    return active.join(dictionary, "pool_address", "full").select(
        "pool_address", F.coalesce("contract", F.lit(-1)).alias("contract"), status.alias("status"))


def encode_pools(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Append ``contract``; an address absent from the dictionary becomes -1."""
    return df.join(dictionary, "pool_address", "left").withColumn(
        "contract", F.coalesce(F.col("contract"), F.lit(-1)).cast("int"))


def decode_pools(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Append ``pool_address`` for ``contract``; an id absent from the dictionary becomes ``Unknown (id)``."""
    named = dictionary.select(F.col("contract").alias("_id"), F.col("pool_address").alias("_addr"))
    out = df.join(named, df["contract"] == named["_id"], "left")
    return out.withColumn("pool_address", F.coalesce(
        F.col("_addr"), F.concat(F.lit("Unknown ("), F.col("contract").cast("string"), F.lit(")")))).drop("_id", "_addr")


def model_feature_matrix(features: DataFrame, dictionary: DataFrame, max_lag: int = 7) -> DataFrame:
    """Per complete pool-day: log count, its first difference, ``max_lag`` lags, four lagged means, id, ordinal.

    Lagged means average the non-NULL growth values of the ``n`` rows before the current one.
    """
    rows = features.join(dictionary.select("pool_address"), "pool_address", "left_semi")
    w = Window.partitionBy("pool_address").orderBy("date")
    rows = rows.select("pool_address", "date", "tx_count", "fee_percentage", "tx_count_cumulative", "day_number",
                       F.log1p(F.col("tx_count").cast("double")).alias("tx_transform"))
    rows = rows.withColumn("growth_rate", F.col("tx_transform") - F.lag("tx_transform").over(w))
    lags = [F.lag("growth_rate", k).over(w).alias(f"lag_{k}") for k in range(1, max_lag + 1)]
    means = [F.avg("growth_rate").over(w.rowsBetween(-n, -1)).alias(f"rolling_mean_{n}d") for n in LAGGED_MEAN_SIZES]
    rows = rows.select("*", *lags, *means)
    rows = encode_pools(rows, dictionary).withColumn("date_ordinal", date_ordinal(F.col("date")))
    return rows.select(*matrix_columns(max_lag))


def horizon_target(matrix: DataFrame, horizon: int = 1) -> DataFrame:
    """Append ``target``: the log count ``horizon`` rows ahead minus the current one; unlabelled rows are dropped."""
    w = Window.partitionBy("pool_address").orderBy("date")
    out = matrix.withColumn("target", F.lead("tx_transform", horizon).over(w) - F.col("tx_transform"))
    return out.where(F.col("target").isNotNull())


def growth_percent(log_growth):
    """A predicted log growth as a percentage change, ``(exp(r) - 1) * 100``, to two places."""
    return F.round(F.expm1(log_growth) * F.lit(100.0), 2)


def huber(residual):
    a = F.abs(residual)
    return F.when(a <= HUBER_DELTA, F.lit(0.5) * residual * residual).otherwise(
        F.lit(HUBER_DELTA) * (a - F.lit(0.5 * HUBER_DELTA)))


def feature_array(names: list[str]) -> Column:
    """The features as one array, with NULLs filled by 0 plus a 0/1 missing flag per nullable column."""
    values = []
    for n in names:
        values.append(F.coalesce(F.col(n).cast("double"), F.lit(0.0)))
        if n.startswith(("lag_", "rolling_mean_")) or n == "growth_rate":
            values.append(F.col(n).isNull().cast("double"))
    return F.array(*values)


@dataclass
class GrowthModel:
    """A fitted Huber booster: base score, learning rate and the kept trees, with the feature layout."""

    horizon: int
    max_lag: int
    base: float
    learning_rate: float
    trees: list[boosting.Tree] = field(default_factory=list)
    history: list[float] = field(default_factory=list)

    @property
    def rounds(self) -> int:
        return len(self.trees)

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Append ``out`` for rows carrying the model's feature columns."""
        base, rate, trees = self.base, self.learning_rate, self.trees

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
            total = np.full(len(x), base)
            for tree in trees:
                total += rate * tree.value[tree.nodes(x)]
            return pa.array(total)

        return df.withColumn(out, score(feature_array(feature_names(self.max_lag))))

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"horizon": self.horizon, "max_lag": self.max_lag, "base": self.base, "learning_rate": self.learning_rate,
                "trees": [[part.tolist() for part in tree] for tree in self.trees], "history": self.history}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GrowthModel:
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        trees = [boosting.Tree(*map(np.array, parts)) for parts in meta["trees"]]
        return cls(meta["horizon"], meta["max_lag"], meta["base"], meta["learning_rate"], trees, meta["history"])


def train_growth_model(labelled: DataFrame, horizon: int, max_lag: int, learning_rate: float = 0.1,
                       patience: int = 10, max_depth: int = 5, min_rows: int = 20,
                       checkpoint_every: int = 5) -> GrowthModel:
    """Huber-loss boosting over rows with ``target`` and ``is_validation``; early stop on validation loss.

    Training ends after ``patience`` rounds without a lower validation loss, and those rounds are dropped. A model that
    never improves keeps one tree without weight, and so is the constant forecast.
    """
    mean = F.avg(F.when(~F.col("is_validation"), F.col("target")))
    n_rows, base = labelled.agg(F.count(F.lit(1)), F.coalesce(mean, F.lit(0.0))).first()
    data = labelled.select(feature_array(feature_names(max_lag)), "target", "is_validation")
    trees, history = boosting.boost(data, n_rows, base, learning_rate, patience, max_depth, min_rows, checkpoint_every)
    best_rounds = max(len(trees) - patience, 0)
    return GrowthModel(horizon, max_lag, base, learning_rate if best_rounds else 0.0, trees[:max(best_rounds, 1)], history)
