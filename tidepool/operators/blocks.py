"""Block clock operators: as-of block times, day boundaries in blocks, and swap timestamping.

The block number is the chain's clock. Headers can be missing, so a time lookup takes the nearest header at or below
the wanted block. Spark has no as-of join; :func:`block_clock` turns the headers into a dense table with one row per
block number, after which every lookup is an equi-join that adaptive execution can broadcast when the clock is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import MICROS_PER_DAY, day_sequence, utc_date, utc_midnight

BLOCKS_PER_DAY = 7200
CLOCK_BUCKET = 65_536


def block_clock(blocks: DataFrame) -> DataFrame:
    """Dense ``(block_number, block_time, header_block)`` from the first header to the last.

    Each number takes the time of the nearest header at or below it. The next header is found per bucket of
    65,536 numbers with a partitioned window; a bucket's last header looks up the first header of the next non-empty
    bucket in the bucket table, which holds one row per bucket.
    """
    b = (blocks.select("block_number", "block_time")
         .where(F.col("block_number").isNotNull() & F.col("block_time").isNotNull())
         .withColumn("_bucket", F.floor(F.col("block_number") / CLOCK_BUCKET)))
    heads = b.groupBy("_bucket").agg(F.min("block_number").alias("_head"))
    heads = heads.withColumn("_next_head", F.lead("_head").over(Window.orderBy("_bucket"))).drop("_head")
    nxt = F.lead("block_number").over(Window.partitionBy("_bucket").orderBy("block_number"))
    linked = (b.withColumn("_next", nxt)
              .join(F.broadcast(heads), "_bucket")
              .withColumn("_next", F.coalesce("_next", "_next_head")))
    last = F.coalesce(F.col("_next") - 1, F.col("block_number"))
    return linked.select(
        F.explode(F.sequence(F.col("block_number"), last)).alias("block_number"),
        F.col("block_time"),
        F.col("block_number").alias("header_block"),
    )


def with_block_time(df: DataFrame, blocks: DataFrame, block_col: str = "block_number", out: str = "block_time",
                    header_out: str | None = None) -> DataFrame:
    """Append the time of the nearest header at or below ``block_col``; NULL before the first header.

    Past the last header the last header's time applies.
    """
    clock = block_clock(blocks)
    lookup = clock.select(F.col("block_number").alias("_clock_block"), F.col("block_time").alias("_clock_time"),
                          F.col("header_block").alias("_clock_header"))
    tail = blocks.agg(F.max("block_number").alias("_last_block"),
                      F.max_by("block_time", "block_number").alias("_last_time"))
    joined = (df.join(lookup, F.col(block_col) == F.col("_clock_block"), "left")
              .crossJoin(F.broadcast(tail)))
    past_end = F.col(block_col) > F.col("_last_block")
    result = joined.withColumn(out, F.when(past_end, F.col("_last_time")).otherwise(F.col("_clock_time")))
    if header_out:
        result = result.withColumn(header_out, F.when(past_end, F.col("_last_block")).otherwise(F.col("_clock_header")))
    return result.drop("_clock_block", "_clock_time", "_clock_header", "_last_block", "_last_time")


def _block_days(blocks: DataFrame, first_day, last_day) -> DataFrame:
    """Calendar of days: the given bounds, or the UTC dates of the earliest and latest header."""
    bounds = blocks.agg(F.min(utc_date(F.col("block_time"))).alias("_lo"),
                        F.max(utc_date(F.col("block_time"))).alias("_hi"))
    lo = F.lit(first_day).cast("date") if first_day is not None else F.col("_lo")
    hi = F.lit(last_day).cast("date") if last_day is not None else F.col("_hi")
    return bounds.select(F.explode(day_sequence(lo, hi)).alias("date"))


def first_block_of_day(blocks: DataFrame, first_day=None, last_day=None, min_block: int | None = None) -> DataFrame:
    """Per day, the first header at or after 00:00 UTC; the head when none; raised to ``min_block`` when lower.

    Header times increase with the number, so the first header at or after a midnight is the first header of the
    earliest non-empty date on or after that day. Per-date minima form a table of one row per date.
    """
    per_date = (blocks.groupBy(utc_date(F.col("block_time")).alias("date"))
                .agg(F.min("block_number").alias("_first")))
    head = blocks.agg(F.max("block_number").alias("_head"))
    days = _block_days(blocks, first_day, last_day)
    # Candidates: the requested days plus every date that has headers, so a day without headers can look ahead.
    cal = days.select("date", F.lit(True).alias("_wanted")).unionByName(
        per_date.select("date", F.lit(False).alias("_wanted")))
    cal = cal.groupBy("date").agg(F.max("_wanted").alias("_wanted")).join(per_date, "date", "left")
    ahead = Window.orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    cal = cal.withColumn("_first_ahead", F.min("_first").over(ahead)).where("_wanted")
    out = cal.crossJoin(F.broadcast(head)).withColumn("block_number", F.coalesce("_first_ahead", "_head"))
    if min_block is not None:
        out = out.withColumn("block_number", F.greatest(F.col("block_number"), F.lit(min_block).cast("bigint")))
    return out.select("date", F.col("block_number").cast("bigint").alias("block_number"))


def estimate_block_ranges(blocks: DataFrame, first_day=None, last_day=None, seconds_per_block: int = 12) -> DataFrame:
    """Per day, block numbers estimated from the head at 00:00:00 and 23:59:59 UTC with 12-second blocks."""
    head = blocks.agg(F.max("block_number").alias("_head"),
                      F.max_by("block_time", "block_number").alias("_head_time"))
    days = _block_days(blocks, first_day, last_day)
    step = seconds_per_block * 1_000_000
    head_us = F.unix_micros(F.col("_head_time"))
    t0 = F.unix_micros(utc_midnight(F.col("date")))
    t1 = t0 + F.lit(MICROS_PER_DAY - 1_000_000)
    est = days.crossJoin(F.broadcast(head))
    return est.select(
        "date",
        (F.col("_head") + F.floor((t0 - head_us) / F.lit(step))).cast("bigint").alias("start_block"),
        (F.col("_head") + F.floor((t1 - head_us) / F.lit(step))).cast("bigint").alias("end_block"),
    )


def label_block_ranges(df: DataFrame, ranges: DataFrame, block_col: str = "block_number",
                       bucket: int = BLOCKS_PER_DAY) -> DataFrame:
    """Range join: each row of ``df`` with every ``(date, start_block, end_block)`` range holding its block.

    Ranges are inclusive and may overlap. Each range is exploded into the fixed-width block buckets it touches, so the
    join is an equi-join on the bucket plus a range filter, never a nested loop over all ranges. There is one range a
    day, so they are broadcast and no bucket of busy days is gathered in one task.
    """
    exploded = ranges.select(
        "date", "start_block", "end_block",
        F.explode(F.sequence(F.floor(F.col("start_block") / bucket), F.floor(F.col("end_block") / bucket)))
        .alias("_bucket"))
    keyed = df.withColumn("_bucket", F.floor(F.col(block_col) / bucket))
    joined = keyed.join(F.broadcast(exploded), "_bucket").where(F.col(block_col).between(F.col("start_block"), F.col("end_block")))
    return joined.drop("_bucket", "start_block", "end_block")


def fixed_day_ranges(blocks: DataFrame, width: int = BLOCKS_PER_DAY, **kwargs) -> DataFrame:
    """Day ranges of ``width`` blocks from each day's first block."""
    firsts = first_block_of_day(blocks, **kwargs)
    return firsts.select("date", F.col("block_number").alias("start_block"),
                         (F.col("block_number") + width - 1).alias("end_block"))


def scheduled_ranges(blocks: DataFrame, width: int = BLOCKS_PER_DAY) -> DataFrame:
    """Block range of each midnight collection: the ``width`` blocks up to the newest one at its run date's 00:00 UTC.

    Runs start the day after the first header. A block is first seen by the run that follows its time; a run before
    which no new block came has the head of the one before.
    """
    seen = F.date_add(utc_date(F.col("block_time") - F.expr("INTERVAL 1 MICROSECOND")), 1)
    heads = blocks.groupBy(seen.alias("date")).agg(F.max("block_number").alias("_head"))
    bounds = blocks.agg(F.date_add(F.min(utc_date(F.col("block_time"))), 1).alias("_lo"),
                        F.max(utc_date(F.col("block_time"))).alias("_hi")).where("_lo <= _hi")
    runs = bounds.select(F.explode(day_sequence(F.col("_lo"), F.col("_hi"))).alias("date"), F.lit(True).alias("_run"))
    # One row per date, so the running maximum over all dates stays small.
    so_far = F.max("_head").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    dated = heads.join(runs, "date", "full").withColumn("end_block", so_far).where("_run")
    return dated.select("date", (F.col("end_block") - width).alias("start_block"), "end_block")


def stamp_batch_midpoint(swaps: DataFrame, blocks: DataFrame, start: int | None = None, end: int | None = None,
                         size: int = 1000) -> DataFrame:
    """Time each swap by the middle block of its ``size``-block batch, as batch collection does.

    Batches run from ``start`` in steps of ``size``; the last ends at ``end``. Defaults are the swaps' own smallest
    and largest block. Adds ``mid_block`` and ``timestamp``.
    """
    bounds = swaps.agg(F.min("block_number").alias("_start"), F.max("block_number").alias("_end"))
    s = F.lit(start).cast("bigint") if start is not None else F.col("_start")
    e = F.lit(end).cast("bigint") if end is not None else F.col("_end")
    bounds = bounds.select(s.alias("_start"), e.alias("_end"))
    rows = swaps.crossJoin(F.broadcast(bounds)).where(F.col("block_number").between(F.col("_start"), F.col("_end")))
    batch_start = F.col("_start") + F.floor((F.col("block_number") - F.col("_start")) / size) * size
    batch_end = F.least(batch_start + (size - 1), F.col("_end"))
    rows = rows.withColumn("mid_block", F.floor((batch_start + batch_end) / 2).cast("bigint")).drop("_start", "_end")
    return with_block_time(rows, blocks, "mid_block", "timestamp")


def stamp_nearest_anchor(swaps: DataFrame, blocks: DataFrame) -> DataFrame:
    """Time each swap by the nearest of three anchors: the blocks of the first, middle and last swap.

    Rows are ordered by ``(block_number, log_index)`` and numbered from 0; the middle one is ``floor(n / 2)``. A tie
    in distance goes to the lower anchor. Adds ``anchor_block`` and ``timestamp``.
    """
    from tidepool.operators.ordering import kth_key

    mid = kth_key(swaps, ["block_number", "log_index", "tx_hash"], F.floor(F.col("n") / 2),
                  [F.floor(F.col("block_number") / 256)])
    anchors = (swaps.agg(F.min("block_number").alias("_a0"), F.max("block_number").alias("_a2"))
               .crossJoin(mid.select(F.col("kth.block_number").alias("_a1"))))
    rows = swaps.crossJoin(F.broadcast(anchors))
    b = F.col("block_number")
    cand = F.array(*[F.struct(F.abs(b - F.col(a)).alias("d"), F.col(a).alias("a")) for a in ("_a0", "_a1", "_a2")])
    rows = rows.withColumn("anchor_block", F.array_min(cand)["a"]).drop("_a0", "_a1", "_a2")
    return with_block_time(rows, blocks, "anchor_block", "timestamp")


def day_ranges(blocks: DataFrame, mode: str = "fixed", **kwargs) -> DataFrame:
    """Day block ranges ``(date, start_block, end_block)``: ``fixed`` width from each day's first block, or
    ``estimated`` from the head with 12-second blocks."""
    if mode == "fixed":
        return fixed_day_ranges(blocks, **kwargs)
    if mode == "estimated":
        return estimate_block_ranges(blocks, **kwargs)
    raise ValueError(f"unknown mode {mode!r}")


def collection_calendar(spark, start, end, mode: str = "daily", dates=None) -> DataFrame:
    """Dates a backfill collects: every day of ``[start, end]``, one whole ``month`` (the month of ``start``),
    the 1st and 15th of each month (``semimonthly``), or an explicit ``list`` of dates."""
    one = spark.range(1)
    if mode == "list":
        return spark.createDataFrame([(d,) for d in dates or []], "d string").select(
            F.col("d").cast("date").alias("date")).distinct()
    lo = F.lit(start).cast("date")
    hi = F.last_day(lo) if mode == "month" else F.lit(end).cast("date")
    if mode == "month":
        lo = F.trunc(lo, "month")
    days = one.select(F.explode(day_sequence(lo, hi)).alias("date"))
    if mode == "semimonthly":
        days = days.where(F.dayofmonth("date").isin(1, 15))
    elif mode not in ("daily", "month"):
        raise ValueError(f"unknown mode {mode!r}")
    return days
