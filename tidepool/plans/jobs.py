"""End-to-end jobs: they compose operators, write their outputs under a given folder and return what they wrote.

Each job stages its main result as Parquet first and derives every published file from the staged copy, so the plan
runs once, lineage is cut, and a lost executor only re-runs the tasks of the current write.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions import labels as lb
from tidepool.operators import blocks as blk
from tidepool.operators import decode, features, graph, maintenance, metrics, panes, pools, reports, routing, splits
from tidepool.plans.context import ChainData
from tidepool.sources import dated, files

FEATURE_SPLIT_SEED = 20250101
DAILY_METRICS = "daily_metrics"


@dataclass
class Published:
    table: DataFrame
    paths: dict


def publish_feature_export(data: ChainData, out: str, as_of=None, seed: int = FEATURE_SPLIT_SEED) -> Published:
    """Stage the export table, publish it as dated and latest header CSV ordered newest first, and write an exact
    80/20 seeded random train/test split."""
    staged = files.stage(data.export, f"{out}/staged")
    dated, latest = publish_feature_files(staged, out, as_of)
    flagged = splits.random_split(staged, seed, 0.8)
    split = F.when(F.col("is_train"), "train").otherwise("test").alias("split")
    # One pass writes both sets: folders split=train and split=test, each a header CSV of the 25 columns.
    (flagged.select(*files.FEATURE_CSV_COLUMNS, split).write.options(**files.CSV_OPTIONS)
     .partitionBy("split").csv(f"{out}/split"))
    return Published(staged, {"dated": dated, "latest": latest, "train": f"{out}/split/split=train",
                              "test": f"{out}/split/split=test"})


def publish_feature_files(staged: DataFrame, out: str, as_of=None) -> tuple[str, str]:
    """Dated and latest header CSV of a staged feature table, newest and busiest rows first."""
    if as_of is None:
        as_of = staged.agg(F.max("date")).first()[0]
    ordered = staged.orderBy(F.col("date").desc(), F.col("tx_count").desc(), F.col("pool_address"))
    return files.publish_snapshot(ordered.select(*files.FEATURE_CSV_COLUMNS), out, "pool_features", as_of)


def stablecoin_swap_logs(data: ChainData) -> DataFrame:
    """Distinct swap-topic logs of stablecoin pools."""
    c = data.constants
    stable = pools.stablecoin_pools(data.pool_contracts, c)
    rows = data.logs.where(decode.first_topic(data.logs) == c.topic("v3_swap")).select(
        "block_number", "log_index", "tx_hash", F.lower("address").alias("pool_address"))
    return decode.dedupe_by_block(rows.join(stable, "pool_address", "left_semi"))


def backfill_calendar_days(data: ChainData, out: str, mode: str = "semimonthly", start=None, dates=None) -> DataFrame:
    """Stablecoin swaps of chosen days only: a partition per day, one table of all of them, and a file of the collected pools.

    Days are the 1st and 15th of each month, the whole ``month`` of ``start``, or a ``list``; each covers a day's number
    of blocks from its first block on, so a log can belong to two neighbouring days.
    """
    ranges = blk.fixed_day_ranges(data.blocks)
    lo, hi = ranges.agg(F.min("date"), F.max("date")).first()
    chosen = blk.collection_calendar(data.spark, start or lo, hi, mode, dates)
    rows = blk.label_block_ranges(stablecoin_swap_logs(data), ranges.join(chosen, "date", "left_semi"))
    days = files.write_daily_partitions(rows, f"{out}/daily_swaps")
    files.publish_version(days.select("block_number", "log_index", "tx_hash", "pool_address", "date"), out, "all_days")
    written = files.read_version(data.spark, out, "all_days")
    collected = data.enriched_pools.join(written.select("pool_address").distinct(), "pool_address", "left_semi")
    named = collected.withColumn("pool_name", F.concat_ws("/", "token0_symbol", "token1_symbol"))
    files.write_csv(named, f"{out}/pools")
    return written


def stablecoin_swap_rows(data: ChainData, first_day=None, last_day=None) -> DataFrame:
    """Swap-topic logs of stablecoin pools labelled with the day whose block range holds them.

    Day ``d`` runs from its first block (the first header at or after midnight) up to the next day's first block.
    Headers increase in time with the number, so a log's day is the UTC date of the nearest header at or below it. The
    last day has no upper end: the newest block, and later ones without a header, belong to it.
    """
    timed = blk.with_block_time(stablecoin_swap_logs(data), data.blocks).where(F.col("block_time").isNotNull())
    dated = timed.withColumn("date", blk.utc_date(F.col("block_time")))
    if first_day is not None:
        dated = dated.where(F.col("date") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        dated = dated.where(F.col("date") <= F.lit(last_day).cast("date"))
    return dated.select("block_number", "log_index", "tx_hash", "pool_address", "date")


def backfill_stablecoin_swaps(data: ChainData, out: str, first_day=None, last_day=None) -> DataFrame:
    """Write one partition per day with stablecoin swaps and return all days.

    Days already written are skipped, except the last: its range may still have been open, so it is written anew.
    """
    rows = stablecoin_swap_rows(data, first_day, last_day)
    written = files.write_daily_partitions(rows, f"{out}/daily_swaps", skip_existing=True)
    return written.select("block_number", "log_index", "tx_hash", "pool_address", "date")


def dense_stablecoin_table(daily_swaps: DataFrame, data: ChainData) -> DataFrame:
    """The gap-filled 25-column stablecoin feature table from daily swap rows.

    Names and fees come from the resolved pools, which are those with a well-formed swap.
    """
    return features.dense_features(metrics.daily_tx_metrics(daily_swaps), data.enriched_pools)


def curated_sets(dense: DataFrame) -> DataFrame:
    """Relabel dense rows with curated categories and split them by time (``split`` is train or test)."""
    rows = pools.filter_pool_type(dense, "stablecoin").select(
        "pool_address", "date", "pool_name", "tx_count", "days_since_start", "tx_count_7d_std", "tx_count_7d_avg")
    rows = rows.select(
        "pool_address", "date", "pool_name", "tx_count",
        lb.pair_family(F.col("pool_name"), curated=True).alias("stablecoin_pair_type"),
        lb.activity_level(F.col("tx_count"), "dense").alias("activity_level"),
        lb.pool_maturity(F.col("days_since_start"), "curated").alias("pool_maturity"),
        lb.volatility_level(F.col("tx_count_7d_std"), F.col("tx_count_7d_avg"), "dense").alias("volatility_level"))
    return splits.temporal_split(rows, 0.8, "split")


CURATED_LABELS = {
    "stablecoin_pair_type": lb.PAIR_FAMILY_LABELS,
    "activity_level": lb.DENSE_ACTIVITY_LABELS,
    "pool_maturity": lb.DENSE_MATURITY_LABELS,
    "volatility_level": lb.DENSE_VOLATILITY_LABELS,
}


def publish_training_sets(sets: DataFrame, out: str) -> Published:
    """Full, training and test CSV files plus the label distribution, per-split summary and top-pair reports."""
    staged = files.stage(sets, f"{out}/staged")
    files.write_csv(staged.drop("split"), f"{out}/full")
    files.write_csv(staged.where(F.col("split") == "train").drop("split"), f"{out}/train")
    files.write_csv(staged.where(F.col("split") == "test").drop("split"), f"{out}/test")
    reports.value_distribution(staged, CURATED_LABELS).write.parquet(f"{out}/label_distribution")
    reports.dataset_summary(staged, "split").write.parquet(f"{out}/summary")
    reports.top_pairs_by_days(staged).write.parquet(f"{out}/top_pairs_by_days")
    reports.top_pairs_by_volume(staged.where(F.col("split") == "train")).write.parquet(f"{out}/top_pairs_by_volume")
    return Published(staged, {"full": f"{out}/full", "train": f"{out}/train", "test": f"{out}/test"})


def collection_summary(data: ChainData, day, stored_pools: DataFrame, day_swaps: DataFrame | None = None) -> DataFrame:
    """One row for a collection run of ``day``: swaps, active/new/saved/skipped pools, mean, block range."""
    spark = data.spark
    d = F.lit(day).cast("date")
    swaps = day_swaps if day_swaps is not None else data.swaps.where(F.col("date") == d)
    active = swaps.select("pool_address").distinct()
    stored = stored_pools.select("pool_address").distinct()
    resolved = pools.enrich_pools(swaps.select("pool_address"), data.pool_contracts, data.tokens,
                                  data.constants).select("pool_address")
    known = stored.unionByName(resolved).distinct()
    flags = (active.join(stored.withColumn("_stored", F.lit(True)), "pool_address", "left")
             .join(known.withColumn("_known", F.lit(True)), "pool_address", "left"))
    pool_counts = flags.agg(F.count(F.lit(1)).alias("pools_active"),
                            F.count_if(F.col("_stored").isNull()).alias("pools_new"),
                            F.count_if(F.col("_known").isNotNull()).alias("metrics_saved"))
    swap_counts = swaps.agg(F.count(F.lit(1)).alias("swaps_collected"), F.min("block_number").alias("start_block"),
                            F.max("block_number").alias("end_block"))
    one = spark.range(1).select(d.alias("run_date")).crossJoin(swap_counts).crossJoin(pool_counts)
    return one.select(
        "run_date", F.col("swaps_collected").cast("bigint").alias("swaps_collected"),
        F.col("pools_active").cast("bigint").alias("pools_active"), F.col("pools_new").cast("bigint").alias("pools_new"),
        F.col("metrics_saved").cast("bigint").alias("metrics_saved"),
        (F.col("pools_active") - F.col("metrics_saved")).cast("bigint").alias("metrics_skipped"),
        F.when(F.col("pools_active") > 0, F.col("swaps_collected") / F.col("pools_active")).alias("avg_swaps_per_pool"),
        F.col("start_block").cast("bigint").alias("start_block"), F.col("end_block").cast("bigint").alias("end_block"))


def collect_daily(data: ChainData, day, stored_pools: DataFrame, stored_metrics: DataFrame, out: str,
                  as_of=None) -> Published:
    """One day's collection: upsert new and refreshed pools, upsert the day's metrics of known pools, summarise.

    The day's swaps are decoded once and staged. The new pool dimension is written as a fresh version under ``out``, and
    the metrics table there gets a new version of this day only; a first run takes over ``stored_metrics``. Rerunning a
    day replaces its counts with the same values, so the result does not change.
    """
    d = F.lit(day).cast("date")
    now = as_of if as_of is not None else f"{day} 23:59:59"
    day_swaps = files.stage(data.swaps.where(F.col("date") == d).select("pool_address", "date", "sender", "recipient",
                                                                        "block_number"), f"{out}/day_swaps")
    incoming_pools = pools.enrich_pools(day_swaps.select("pool_address"), data.pool_contracts, data.tokens,
                                        data.constants)
    dimension = maintenance.upsert_pools(stored_pools.select(*maintenance.POOL_COLUMNS), incoming_pools, now)
    files.publish_version(dimension, out, "pools")
    dimension = files.read_version(data.spark, out, "pools")
    incoming = pools.known_pool_metrics(metrics.daily_pool_metrics(day_swaps), dimension)
    if not files.has_version(data.spark, out, DAILY_METRICS, dated.MANIFEST):
        dated.write_dates(stored_metrics.select(*maintenance.METRIC_COLUMNS), out, DAILY_METRICS)
    table = upsert_stored_metrics(incoming, out, now)
    collection_summary(data, day, stored_pools, day_swaps).write.parquet(f"{out}/summary")
    return Published(table, {"pools": f"{out}/pools", "daily_metrics": f"{out}/{DAILY_METRICS}", "summary": f"{out}/summary"})


def upsert_stored_metrics(incoming: DataFrame, out: str, as_of) -> DataFrame:
    """Merge pool-day counts into the daily metrics stored under ``out`` and return the whole table.

    Only the dates of ``incoming`` are read and rewritten. The same counts again change nothing but ``updated_at``.
    """
    spark = incoming.sparkSession
    counts = files.stage(incoming, f"{out}/incoming/{files.new_run_id()}")
    current = dated.read_dates(spark, out, DAILY_METRICS, dated.dates_of(counts))
    dated.write_dates(maintenance.upsert_daily_metrics(current, counts, as_of), out, DAILY_METRICS)
    return dated.read_dates(spark, out, DAILY_METRICS)


def swap_history(data: ChainData, head=None, days: int = 30) -> DataFrame:
    """Decoded swaps of all pools in ``[head - 7200 * days, head]`` with batch-midpoint timestamps."""
    if head is None:
        head = data.logs.agg(F.max("block_number")).first()[0] or 0
    start = head - blk.BLOCKS_PER_DAY * days
    # Literal bounds reach the scan, so only the period's logs are read and decoded.
    rows = decode.decode_swaps(data.logs.where(F.col("block_number").between(start, head)), data.constants)
    size = 1000
    batch_start = F.lit(start) + F.floor((F.col("block_number") - start) / size) * size
    batch_end = F.least(batch_start + (size - 1), F.lit(head))
    rows = rows.select(*decode.SWAP_COLUMNS, F.floor((batch_start + batch_end) / 2).cast("bigint").alias("_mid"))
    timed = blk.with_block_time(rows, data.blocks, "_mid", "timestamp").drop("_mid")
    return timed.select(*decode.SWAP_COLUMNS, "timestamp")


def publish_swap_history(data: ChainData, out: str, head=None, days: int = 30) -> Published:
    staged = files.stage(swap_history(data, head, days), f"{out}/staged")
    files.write_csv(staged, f"{out}/swaps", columns=[
        "block_number", "tx_hash", "pool_address", "sender", "recipient", "amount0", "amount1", "sqrt_price_x96",
        "liquidity", "tick", "timestamp"], header=files.SWAP_CSV_HEADER)
    staged.agg(F.count(F.lit(1)).alias("swaps"), F.count_distinct("pool_address").alias("pools"),
               F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block")
               ).write.parquet(f"{out}/summary")
    return Published(staged, {"swaps": f"{out}/swaps", "summary": f"{out}/summary"})


def replay_collections(data: ChainData, stored_pools: DataFrame, out: str) -> Published:
    """Counts of every midnight collection under its run date, for known pools, with one record per run.

    Ranges of neighbouring runs can overlap; a swap counts in each run whose range holds it.
    """
    ranges = files.stage(blk.scheduled_ranges(data.blocks), f"{out}/ranges")
    swaps = decode.decode_swaps(data.logs, data.constants).select("pool_address", "block_number", "sender", "recipient")
    counts = files.stage(metrics.daily_pool_metrics(blk.label_block_ranges(swaps, ranges)), f"{out}/counts")
    active = counts.groupBy("date").agg(F.sum("tx_count").alias("_swaps"), F.count(F.lit(1)).alias("_pools"))
    (ranges.join(active, "date", "left").select(
        F.col("date").alias("run_date"), "start_block", "end_block",
        F.coalesce("_swaps", F.lit(0)).alias("swaps_collected"), F.coalesce("_pools", F.lit(0)).alias("pools_active"))
     .write.parquet(f"{out}/runs"))
    resolved = pools.enrich_pools(counts.select("pool_address"), data.pool_contracts, data.tokens, data.constants)
    known = stored_pools.select("pool_address").unionByName(resolved.select("pool_address")).distinct()
    return Published(pools.known_pool_metrics(counts, known), {"runs": f"{out}/runs"})


def update_routed_windows(data: ChainData, stored: DataFrame, out: str, as_of, span: int = graph.SLIDE_STEP) -> Published:
    """Merge the routed swaps of the newest ``span`` blocks into the stored ones, and publish each window and its graph.

    A transaction that is extracted again replaces its stored rows. Window files have the layout of the stored ones.
    """
    head = data.logs.agg(F.max("block_number")).first()[0] or 0
    recent = data.logs.where(F.col("block_number") > head - span)
    fresh = routing.routed_swaps(recent, data.constants, data.pool_contracts,
                                 decode.curve_coin_lists(data.table("pool_coins")))
    columns = graph.ROUTED_COLUMNS[2:]
    longest = max(length for _, length in graph.TIMEFRAMES)
    merged = graph.slide_window(stored.select(*columns), fresh.select(*columns), head, longest)
    updated = files.stage(merged, f"{out}/updated")
    windows = files.stage(graph.trailing_windows(updated, head).select("timeframe", *columns), f"{out}/windows")
    paths = {}
    for name, _ in graph.TIMEFRAMES:
        paths[name] = files.write_routed_window(windows.where(F.col("timeframe") == name), f"{out}/window_{name}")
    publish_rolling_graphs(updated, f"{out}/graphs", as_of, head)
    return Published(windows, paths)


def token_hops(edges: DataFrame, start: str, out: str) -> DataFrame:
    """Fewest edges from the token ``start`` to each token of a token graph, NULL where no path leads.

    Breadth-first: each step joins the tokens reached last to their neighbours and stages those not reached before, so
    only as many jobs run as the longest of the shortest paths has edges.
    """
    ends = edges.select("node1", "node2").unionByName(
        edges.select(F.col("node2").alias("node1"), F.col("node1").alias("node2")))
    links = files.stage(ends.distinct().toDF("token_address", "_next"), f"{out}/links")
    tokens = links.select("token_address").distinct()
    found = tokens.where(F.col("token_address") == start)
    for hops in itertools.count():
        found = files.stage(found.withColumn("hops", F.lit(hops)), f"{out}/reached/step={hops}")
        reached = edges.sparkSession.read.parquet(f"{out}/reached").select("token_address", "hops")
        if found.isEmpty():
            return tokens.join(reached, "token_address", "left")
        found = (links.join(found, "token_address").select(F.col("_next").alias("token_address")).distinct()
                 .join(reached, "token_address", "left_anti"))


def publish_rolling_graphs(routed: DataFrame, out: str, as_of, head: int | None = None) -> Published:
    """One graph file per timeframe, and dated snapshots of the 1D window and its graph."""
    staged = files.stage(graph.rolling_token_graphs(routed, head), f"{out}/staged")
    for name, _ in graph.TIMEFRAMES:
        path = f"{out}/graph_{name}/{files.new_run_id()}"
        files.write_csv(staged.where(F.col("timeframe") == name).drop("timeframe"), path)
        files.record_version(routed.sparkSession, out, f"graph_{name}", "table", path)
    window_1d = files.stage(graph.trailing_windows(routed, head).where(F.col("timeframe") == "1D"), f"{out}/staged_1D")
    files.publish_snapshot(window_1d, out, "window_1D", as_of, files.write_routed_window)
    files.publish_snapshot(staged.where(F.col("timeframe") == "1D").drop("timeframe"), out, "graph_1D", as_of)
    return Published(staged, {"root": out})


def token_graph_changes(routed: DataFrame, out: str) -> DataFrame:
    """The hourly change feed of the rolling graphs. The rows are counted per hour once; all later steps read the counts."""
    low, high = routed.agg(F.min("block_number"), F.max("block_number")).first()
    low, high = (0, 0) if low is None else (low, high)
    return panes.graph_changes(files.stage(panes.hourly_panes(routed, low, high), f"{out}/panes"), low, high)


def first_week_of_new_pools(data: ChainData) -> DataFrame:
    """Pools created in the covered period: creation block and date, tokens, and swaps in their first seven days."""
    created = decode.decode_pool_created(data.logs, data.constants)
    first = created.groupBy(F.lower("pool_address").alias("pool_address")).agg(
        F.min_by(F.struct("block_number", "token0", "token1"), F.struct("block_number", "log_index")).alias("_c"))
    first = first.select("pool_address", F.col("_c.block_number").alias("created_block"),
                         F.col("_c.token0").alias("token0"), F.col("_c.token1").alias("token1"))
    first = blk.with_block_time(first, data.blocks, "created_block", "_created_time")
    first = first.withColumn("created_date", blk.utc_date(F.col("_created_time"))).drop("_created_time")
    swaps = data.swaps.select("pool_address", "date").join(first.select("pool_address", "created_date"),
                                                           "pool_address")
    in_week = F.col("date").between(F.col("created_date"), F.date_add(F.col("created_date"), 6))
    per = swaps.groupBy("pool_address").agg(
        F.count_if(in_week).cast("bigint").alias("swaps_7d"),
        F.count_distinct(F.when(in_week, F.col("date"))).cast("bigint").alias("active_days_7d"),
        F.min(F.when(F.col("date") >= F.col("created_date"), F.col("date"))).alias("first_swap_date"))
    out = first.join(per, "pool_address", "left")
    return out.select("pool_address", "created_block", "created_date", "token0", "token1",
                      F.coalesce("swaps_7d", F.lit(0)).cast("bigint").alias("swaps_7d"),
                      F.coalesce("active_days_7d", F.lit(0)).cast("bigint").alias("active_days_7d"),
                      "first_swap_date")


def stablecoin_family_activity(dense: DataFrame) -> DataFrame:
    active = dense.where(F.col("tx_count") > 0)
    return active.groupBy("date", "stablecoin_pair_type").agg(
        F.sum("tx_count").cast("bigint").alias("swaps"), F.count(F.lit(1)).cast("bigint").alias("pools"),
        F.sum("unique_users").cast("bigint").alias("transactions"))


def rank_average(df: DataFrame, score: str, partition: list[str]) -> DataFrame:
    """Descending rank of ``score`` with ties averaged (1, 2.5, 2.5, 4) as ``rank_avg``."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc())
    ties = Window.partitionBy(*partition, score)
    return df.withColumn("rank_avg", F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)


STATE_REPORT_HEADER = ["pool_address", "protocol", "paired_token", "price", "reserve0_scaled", "reserve1_scaled",
                       "eth_reserve", "tvl_eth", "eth_price_usd", "tvl_usd", "fee_fraction", "as_of"]


def publish_pool_state_report(report: DataFrame, out: str, as_of) -> Published:
    """The 12-column pool-state CSV: the valuation columns plus the run time, with ``N/A`` for a missing or zero
    price."""
    staged = files.stage(report, f"{out}/staged")
    price = F.when(F.col("price").isNull() | (F.col("price") == 0), F.lit("N/A")).otherwise(
        F.col("price").cast("string"))
    text = staged.withColumn("price", price).withColumn("as_of", F.lit(str(as_of)))
    files.write_csv(text.select(*STATE_REPORT_HEADER), f"{out}/pool_state_report")
    return Published(staged, {"report": f"{out}/pool_state_report"})
