"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target number of words. The mix is a sequence of slots: golden-ratio points fall into the sources'
cumulative shares, so any stretch of the mix holds the sources close to their shares. The k-th slot of a source takes
the k-th block of that source's shuffled stream of words; a source's blocks are equally long and add up to its target,
so a second pass over the stream begins only when the first is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.staging import numbered, staged

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
# frac(2^20 * golden ratio): slot numbers are split at 20 bits to keep the fractional part exact enough.
GOLDEN_HIGH = (GOLDEN * (1 << 20)) % 1.0
CELLS = 1024
SLOT_CHUNK = 1 << 16
STREAM_CHUNKS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_no, source_size and target words.

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all words. No target
    exceeds ``cap`` times its source; what a full source cannot take is shared among the others by weight. With the
    sources ordered by the level at which they fill up, the common level is the highest that any prefix of full
    sources leaves to the rest. The windows here run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    listed = per_source.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    listed = listed.withColumns({"weight": weight, "most": F.col("source_size") * F.lit(float(cap))})
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full_before) / weight_left
    return (listed.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source_no", "source", "source_size",
                    F.least("most", F.col("weight") * F.col("level")).alias("target")))


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The mix as slots: position, source_no, block (rank of the slot in its source) and n_blocks of the source.

    Ranks are counted per chunk of positions and added up over chunks, so a source with most of the slots is ranked
    by many tasks. A source too small to catch a point gets one slot after the others.
    """
    spark = targets.sparkSession
    spans = Window.orderBy("source_no")
    total = F.sum("target").over(Window.partitionBy())
    ranges = (targets.filter("target > 0")
              .withColumn("low", F.coalesce(F.sum("target").over(spans.rowsBetween(Window.unboundedPreceding, -1)),
                                            F.lit(0.0)) / total)
              .withColumn("high", F.coalesce(F.lead("low").over(spans), F.lit(2.0))))
    cells = ranges.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    position = F.col("id")
    point = (position % (1 << 20)) * F.lit(GOLDEN) + F.floor(position / (1 << 20)) * F.lit(GOLDEN_HIGH)
    slots = (spark.range(int(-(-words // block_words)))
             .withColumn("point", point - F.floor(point))
             .withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(cells, "cell")
             .filter("point >= low AND point < high")
             .select(F.col("id").alias("position"), "source_no", F.floor(F.col("id") / SLOT_CHUNK).alias("chunk")))
    chunks = slots.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("source_no", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("source_no")).alias("n_blocks"))
    in_chunk = Window.partitionBy("source_no", "chunk").orderBy("position")
    ranked = (slots.withColumn("rank", F.row_number().over(in_chunk))
              .join(chunks, ["source_no", "chunk"])
              .select("position", "source_no", (F.col("before") + F.col("rank") - 1).alias("block"), "n_blocks"))
    missed = (targets.filter("target > 0").join(chunks.select("source_no").distinct(), "source_no", "left_anti")
              .select((F.lit(int(words // block_words) + 1) + F.col("source_no")).alias("position"), "source_no",
                      F.lit(0).cast("long").alias("block"), F.lit(1).cast("long").alias("n_blocks")))
    return ranked.unionByName(missed)


def shuffled_streams(documents: DataFrame) -> DataFrame:
    """Each document's first word (``start``) in its source's stream, documents shuffled by their hash ``order``.

    Offsets are summed per chunk of hash values and then over chunks, so one large source keeps many tasks busy.
    """
    keyed = documents.withColumn("chunk", F.pmod("order", F.lit(STREAM_CHUNKS)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = keyed.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    chunks = chunks.select("source_no", "chunk", F.coalesce(F.sum("words").over(
        before.partitionBy("source_no").orderBy("chunk")), F.lit(0)).alias("chunk_start"))
    inside = F.coalesce(F.sum("size").over(before.partitionBy("source_no", "chunk").orderBy("order", "doc_id", "size")),
                        F.lit(0))
    return (keyed.withColumn("inside", inside).join(chunks, ["source_no", "chunk"])
            .withColumn("start", F.col("chunk_start") + F.col("inside")).drop("order", "chunk", "inside", "chunk_start"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, cap: float = 2.0,
                block_words: int = 1024, seed: int = 17, row_id: str | None = None) -> DataFrame:
    """The mix: one row per document and pass over its source with the words taken.

    ``documents`` needs doc_id, source and text; other columns are ignored. Returns row_id (the column of that name in
    ``documents``, or a number given to each row), doc_id, source, size, source_size, target, pass (0 or 1), taken
    (words; always the first ones of the document) and position (the first slot that takes them). A null or empty text
    has size 0 and takes nothing; a null source is a source of its own; repeated rows and rows without a doc_id are
    separate documents of the stream; an empty table gives no rows. The order of the mix depends on ``seed``, doc_id and
    text alone, so reruns agree in all but the numbers given to rows.
    """
    number = F.col(row_id) if row_id else F.monotonically_increasing_id()
    sizes = staged(documents.select(number.alias("row_id"), "doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.xxhash64(F.lit(seed), "doc_id", "text").alias("order")), "sizes")
    targets = staged(source_targets(sizes, weights, share, cap), "targets")
    schedule = staged(slot_schedule(targets, block_words), "schedule")
    with_target = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    streams = shuffled_streams(with_target)
    whole = F.floor("target")
    blocks = schedule.groupBy("source_no").agg(F.max("n_blocks").alias("n_blocks"))
    width = F.col("words") / F.col("n_blocks")
    passes = (streams.join(blocks, "source_no", "left")
              .withColumns({"words": whole, "pass": F.explode(F.array(F.lit(0), F.lit(1)))})
              .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size")))
    first = F.greatest(F.floor(F.col("start") / width) - 1, F.lit(0))
    last = F.least(F.floor((F.col("start") + F.col("size")) / width) + 1, F.col("n_blocks") - 1)
    pieces = passes.withColumn("block", F.explode_outer(
        F.when((F.col("size") > 0) & (first <= last), F.sequence(first, last))))
    begin = F.floor(F.col("block") * width)
    end = F.when(F.col("block") + 1 == F.col("n_blocks"), F.col("words")).otherwise(
        F.floor((F.col("block") + 1) * width))
    overlap = F.greatest(F.lit(0), F.least(end, F.col("start") + F.col("size")) - F.greatest(begin, F.col("start")))
    placed = (pieces.withColumn("part", F.coalesce(overlap, F.lit(0)))
              .join(schedule.select("source_no", "block", "position"), ["source_no", "block"], "left"))
    return (placed.groupBy("row_id", "doc_id", "source", "size", "source_size", "target", "pass", "start")
            .agg(F.sum(F.when(F.col("position").isNotNull(), F.col("part")).otherwise(0)).alias("taken"),
                 F.min(F.when(F.col("part") > 0, F.col("position"))).alias("position"))
            .drop("start"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    trimmed = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    parts = F.split(trimmed, GAP, n.cast("int") + 1)
    rest = F.when(F.size(parts) > n, F.element_at(parts, -1)).otherwise(F.lit(""))
    return F.rtrim(F.left(trimmed, F.length(trimmed) - F.length(rest)))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents as the mix uses them: a row per document and pass, its text cut to the words taken.

    Keeps all columns of ``documents`` and adds mix_position, mix_pass and mix_words, in place of any of these names.
    """
    documents = documents.drop("mix_position", "mix_pass", "mix_words")
    rows = numbered(documents, "documents")
    mix = mix_sources(rows.select("at", "row.doc_id", "row.source", "row.text"), row_id="at", **options)
    mix = mix.filter("taken > 0").select(F.col("row_id").alias("at"), "size", "pass", "taken", "position")
    text = F.col("row.text")
    cut = F.when(F.col("taken") < F.col("size"), first_words(text, F.col("taken"))).otherwise(text)
    return rows.join(mix, "at").select(
        *[(cut if c == "text" else F.col("row").getField(c)).alias(c) for c in documents.columns],
        F.col("pass").alias("mix_pass"), F.col("taken").alias("mix_words"), F.col("position").alias("mix_position"))
