"""The corpus operators applied to a folder of tables; each function takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import gridjoin, hosttrust, infill, language, mixing, quality, repeats, simhash, surrogates, tiling
from tidepool.sources.tables import read_table

URL_RULES = (
    hosttrust.UrlRule("block", "net", "/"),
    hosttrust.UrlRule("allow", "example.net", "/en/"),
    hosttrust.UrlRule("block", "example.com", "/de/"),
    hosttrust.UrlRule("allow", "org", "/fr/"),
)

# Stands in for the secret that a deployment keeps elsewhere; surrogates can't be undone without it.
SURROGATE_KEY = "example-key"


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with the rule or host trust that allows or blocks it."""
    return hosttrust.filter_urls(read_table(spark, root, "pages"), URL_RULES)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return (mix.groupBy("row_id", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
            .drop("row_id"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds."""
    return tiling.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of the labelled ones."""
    documents = read_table(spark, root, "documents")
    return language.identify_languages(documents, language.train_on(documents))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and the group that they form."""
    return gridjoin.near_embeddings(read_table(spark, root, "embeddings"))


def document_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected grade: 0 is toxic, 1 is clean but poor, 2 is clean and good, which is selected."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality"))
    model = quality.train_ratings(documents, labels.select("doc_id", grade.alias("rating")), grades=3)
    return quality.rate_documents(documents, model, wanted=2)


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document, its personal data replaced by surrogates."""
    return surrogates.replace_personal(read_table(spark, root, "documents"), SURROGATE_KEY)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size, the bytes and runs removed because an earlier document holds them, and a digest of the rest."""
    rest = repeats.remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return rest.select("doc_id", (F.octet_length("text") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def infill_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with digests of that form and of the text restored from it."""
    given = read_table(spark, root, "documents").select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n"))
    made = infill.fill_in_middle(given).withColumn("output_sha256", F.sha2("text", 256))
    return infill.restore_texts(made).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                                             F.sha2("text", 256).alias("restored_sha256"))
