"""The corpus pipeline: raw documents in, a training mix out.

Each stage takes the documents that the one before kept. Stages are written as Parquet in the shared work folder and read
again, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import language, mixing, queries, simhash, surrogates, tiling
from tidepool.llm.staging import staged
from tidepool.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is known."""
    return language.keep_identified(docs, language.train_on(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.first_of_groups(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return tiling.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.replace_personal(docs, queries.SURROGATE_KEY)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row per document and pass over its source, cut to the words taken."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language identification", identified),
    ("near-duplicates", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("personal data", pseudonymised),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
