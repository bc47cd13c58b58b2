"""Named queries over a folder of landed tables: each takes ``(spark, root)`` and returns a DataFrame.

Every query reads the whole landed tables under ``root`` (or tables Spark derives from them) and returns its result
lazily; jobs that publish files write them under a fresh folder of ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import labels
from tidepool.functions.dates import utc_date
from tidepool.operators import blocks as blk
from tidepool.operators import (approx, decode, features, forecast, graph, metrics, pools, reports, routing, splits,
                                states, trades)
from tidepool.plans import jobs, models, updates
from tidepool.plans.context import ChainData
from tidepool.session import new_work_dir
from tidepool.sources import dated, files, text


def decode_swap_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed V3 swap log, once, as a typed swap with exact amounts, block time and UTC date."""
    return ChainData(spark, root).swaps


def daily_pool_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Swaps and distinct participating addresses per pool and UTC day."""
    return ChainData(spark, root).daily_metrics


def enrich_pools(spark: SparkSession, root: str) -> DataFrame:
    """Each swapping pool resolved to tokens, symbols, decimals, fee tier and type."""
    return ChainData(spark, root).enriched_pools


def rolling_pool_features(spark: SparkSession, root: str) -> DataFrame:
    """Export-dialect rolling statistics, counters, growth and forward targets per pool-day."""
    data = ChainData(spark, root)
    return features.export_rolling(data.daily_metrics.select("pool_address", "date", "tx_count")).select(
        *features.ROLLING_COLUMNS)


def pool_feature_labels(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive columns and category labels of the export table per resolved pool-day."""
    return ChainData(spark, root).export.select(*features.LABEL_COLUMNS)


def feature_export(spark: SparkSession, root: str) -> DataFrame:
    """The flagship 25-column export table of resolved pool-days, published as dated and latest header CSV (newest
    first) with a seeded 80/20 train/test split; returns the full table as staged."""
    data = ChainData(spark, root)
    return jobs.publish_feature_export(data, _work(spark, "feature_export")).table.select(*features.EXPORT_COLUMNS)


def feature_export_update(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the export table that the logs landed since the latest midnight add or change.

    The table is first exported from the logs landed before that midnight, then updated with the rest.
    """
    data, day = _latest_swap_day(spark, root)
    data, midnight = ChainData(spark, root), dt.datetime.combine(day or dt.date.min, dt.time(), dt.timezone.utc)
    out = _work(spark, "feature_export_update")
    updates.start_feature_table(data.narrowed(F.col("landed_at") < F.lit(midnight)), out)
    return updates.update_feature_table(data, midnight, out).select(*features.EXPORT_COLUMNS, "change")


# --- Parameters the registered queries use when a job takes one -------------------------------------------------

def _latest_swap_day(spark: SparkSession, root: str, days: int = 1) -> tuple[ChainData, object]:
    """The latest UTC date with swaps, which a daily run collects when no day is given, and the data of its blocks.

    The day, or the last ``days`` up to it, becomes a range of block numbers, so only their logs are read and decoded.
    The newest swap needs no shuffle: repeated copies of a log don't change the highest block.
    """
    data = ChainData(spark, root)
    newest = decode.valid_swap_logs(data.logs, data.constants).agg(F.max("block_number")).first()[0]
    dated = data.blocks.select("block_number", utc_date(F.col("block_time")).alias("date"))
    day = dated.where(F.col("block_number") <= F.lit(newest)).agg(F.max("date")).first()[0]
    if day is None:
        return data, None
    return data.on_days(day - dt.timedelta(days=days - 1), day), day


def _run_time(data: ChainData):
    """The time of the latest header, used as the run time of table maintenance."""
    return data.blocks.agg(F.max("block_time")).first()[0]


def _probe_pool(data: ChainData) -> str:
    """The pool looked up by single-pool reports: the oracle pool, the busiest pool of the chain."""
    return data.constants.oracle_pool or ""


def _work(spark: SparkSession, job: str) -> str:
    return new_work_dir(spark, job)


def _decoded_once(swaps: DataFrame, job: str) -> DataFrame:
    """The needed columns of the swaps, written once for a job that joins them with themselves."""
    return files.stage(swaps, f"{_work(swaps.sparkSession, job)}/swaps")


# --- Swaps, blocks and decoding -----------------------------------------------------------------------------------

def daily_tx_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Swaps and distinct transactions per pool and UTC day."""
    return metrics.daily_tx_metrics(ChainData(spark, root).swaps)


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct log over the whole block range, address lower-cased."""
    return decode.scan_logs(ChainData(spark, root).logs, 0, (1 << 63) - 1)


def decode_pool_created(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return decode.decode_pool_created(data.logs, data.constants)


def decode_pair_swaps(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return decode.decode_pair_swaps(data.logs, data.constants, data.pool_contracts).select(
        "tx_hash", "log_index", "pool_address", "protocol", "input_token", "output_token")


def curve_coin_lists(spark: SparkSession, root: str) -> DataFrame:
    return decode.curve_coin_lists(ChainData(spark, root).table("pool_coins"))


def decode_curve_swaps(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    lists = decode.curve_coin_lists(data.table("pool_coins"))
    return decode.decode_curve_swaps(data.logs, data.constants, lists).select(
        "tx_hash", "log_index", "pool_address", "protocol", "input_token", "output_token")


def routed_swap_extraction(spark: SparkSession, root: str) -> DataFrame:
    return _routed(ChainData(spark, root))


def _routed(data: ChainData) -> DataFrame:
    lists = decode.curve_coin_lists(data.table("pool_coins"))
    return routing.routed_swaps(data.logs, data.constants, data.pool_contracts, lists)


def first_block_of_day(spark: SparkSession, root: str) -> DataFrame:
    return blk.first_block_of_day(ChainData(spark, root).blocks)


def estimate_block_ranges(spark: SparkSession, root: str) -> DataFrame:
    return blk.estimate_block_ranges(ChainData(spark, root).blocks)


def assign_block_days(spark: SparkSession, root: str) -> DataFrame:
    """Swap-topic logs labelled with every fixed-width day range (first block of the day plus 7,200) holding them."""
    data = ChainData(spark, root)
    rows = decode.dedupe_logs(data.logs.where(decode.first_topic(data.logs) == data.constants.topic("v3_swap"))
                              .select("tx_hash", "log_index", "block_number"))
    return blk.label_block_ranges(rows, blk.day_ranges(data.blocks, "fixed")).select(
        "tx_hash", "log_index", "block_number", "date")


def stamp_batch_midpoint(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    stamped = blk.stamp_batch_midpoint(data.swaps.select("tx_hash", "log_index", "block_number"), data.blocks)
    return stamped.select("tx_hash", "log_index", "block_number", "mid_block", "timestamp")


def stamp_nearest_anchor(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    stamped = blk.stamp_nearest_anchor(data.swaps.select("tx_hash", "log_index", "block_number"), data.blocks)
    return stamped.select("tx_hash", "log_index", "block_number", "anchor_block", "timestamp")


def discover_stablecoin_pools(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    created = decode.decode_pool_created(data.logs, data.constants)
    span = data.logs.agg(F.min("block_number").alias("_lo"), F.max("block_number").alias("_hi"))
    bounded = created.crossJoin(F.broadcast(span))
    return pools.discover_stablecoin_pools(bounded, data.constants, F.col("_lo"), F.col("_hi"))


def stablecoin_swap_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Daily stablecoin swap partitions for every day of the data, written then read back as their union."""
    return jobs.backfill_stablecoin_swaps(ChainData(spark, root), _work(spark, "stablecoin_swap_backfill"))


def swap_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Swaps of the 30 days before the head with batch-midpoint times, published as header CSV with a summary."""
    return jobs.publish_swap_history(ChainData(spark, root), _work(spark, "swap_history_backfill")).table


def swaps_per_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics.swaps_per_day(jobs.stablecoin_swap_rows(ChainData(spark, root)))


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    rows = jobs.stablecoin_swap_rows(data)
    bounds = data.blocks.agg(F.min(utc_date(F.col("block_time"))).alias("_lo"),
                             F.max(utc_date(F.col("block_time"))).alias("_hi"))
    return reports.calendar_coverage(rows, F.col("_lo"), F.col("_hi"), bounds)


def new_pool_first_week(spark: SparkSession, root: str) -> DataFrame:
    return jobs.first_week_of_new_pools(ChainData(spark, root))


# --- Pools ----------------------------------------------------------------------------------------------------------

def classify_pools(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return pools.classify_pools(data.pool_contracts, data.constants)


def read_address_list(spark: SparkSession, root: str) -> DataFrame:
    return text.read_address_list(ChainData(spark, root).table("address_lines"))


def _classification(data: ChainData) -> DataFrame:
    addresses = text.read_address_list(data.table("address_lines"))
    return pools.classify_address_list(addresses, data.pool_contracts, data.tokens, data.constants)


def pool_classification_run(spark: SparkSession, root: str) -> DataFrame:
    """Classify the address list; the pool metadata CSV of resolved pools and the summary are written too."""
    data = ChainData(spark, root)
    out = _work(spark, "pool_classification_run")
    staged = files.stage(_classification(data), f"{out}/staged")
    files.write_csv(staged.where("resolved").select(
        "pool_address", "token0", "token1", "token0_symbol", "token1_symbol", "pool_name", "fee_tier", "pool_type"),
        f"{out}/pool_metadata")
    pools.classification_summary(staged).write.parquet(f"{out}/summary")
    return staged


def classification_summary(spark: SparkSession, root: str) -> DataFrame:
    return pools.classification_summary(_classification(ChainData(spark, root)))


def new_pools(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return pools.new_pools(data.swaps, data.table("stored_pools")).select("pool_address", "date", "swap_count")


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    data, day = _latest_swap_day(spark, root)
    return jobs.collection_summary(data, day, data.table("stored_pools"))


def daily_pool_volume(spark: SparkSession, root: str) -> DataFrame:
    """Exact traded amounts of both tokens per pool and day."""
    return metrics.daily_pool_volume(ChainData(spark, root).swaps)


def stored_metrics_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily metrics compared with counts recomputed from the logs."""
    data = ChainData(spark, root)
    return metrics.audit_stored_metrics(data.table("stored_daily_metrics"), data.daily_metrics)


def calendar_swap_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stablecoin swaps of the 1st and 15th of each month."""
    return jobs.backfill_calendar_days(ChainData(spark, root), _work(spark, "calendar_swap_backfill"))


def scheduled_collection_replay(spark: SparkSession, root: str) -> DataFrame:
    """Counts that each midnight collection stored under its run date, with a record of every run."""
    data = ChainData(spark, root)
    out = _work(spark, "scheduled_collection_replay")
    return jobs.replay_collections(data, data.table("stored_pools"), out).table


def pool_state_report(spark: SparkSession, root: str) -> DataFrame:
    """Value the WETH pools from their snapshots and write the 12-column CSV report (``N/A`` for no price)."""
    data = ChainData(spark, root)
    report = states.pool_state_report(data.table("pool_snapshots"), data.tokens, data.constants)
    return jobs.publish_pool_state_report(report, _work(spark, "pool_state_report"), _run_time(data)).table


def pool_liquidity_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily closing liquidity and price range of each pool, from the state its swap logs carry."""
    data = ChainData(spark, root)
    return states.pool_liquidity_history(data.swaps, data.pool_contracts, data.tokens)


def liquidity_position_return(spark: SparkSession, root: str) -> DataFrame:
    """What providing liquidity to each pool would have returned over the covered period, against holding its tokens."""
    data = ChainData(spark, root)
    swaps = data.swaps.select("pool_address", "block_number", "log_index", "tx_hash", "date", "sqrt_price_x96", "liquidity",
                              "amount0", "amount1")
    return states.liquidity_position_return(_decoded_once(swaps, "liquidity_position_return"), data.enriched_pools)


def sandwiched_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Swaps that another address front-ran and back-ran in the same pool and block."""
    swaps = ChainData(spark, root).swaps.select("pool_address", "block_number", "log_index", "tx_hash", "date", "recipient",
                                                "amount0")
    return trades.sandwiched_swaps(_decoded_once(swaps, "sandwiched_swaps"))


def impostor_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that carry a listed token's symbol at another address, with the pools and swaps that they mislead."""
    data = ChainData(spark, root)
    listed = data.table("chain_constants").where(F.lower(F.trim("list_name")).isin("weth", "stablecoin")).select(
        F.lower(F.trim("value")).alias("token"), F.col("label").alias("symbol")).distinct()
    return reports.impostor_tokens(data.tokens, listed, data.enriched_pools, data.swaps)


def pool_fee_yield(spark: SparkSession, root: str) -> DataFrame:
    """Yearly fee yield of the WETH pools, from the swaps of the last seven days."""
    data, _ = _latest_swap_day(spark, root, days=7)
    return states.pool_fee_yield(data.swaps, data.table("pool_snapshots"), data.tokens, data.constants, days=7)


def eth_price_usd(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return states.eth_price_usd(data.table("pool_snapshots"), data.tokens, data.constants)


# --- Features and reports -------------------------------------------------------------------------------------------

def pool_features_view(spark: SparkSession, root: str) -> DataFrame:
    return ChainData(spark, root).features_view


def calendar_training_view(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return features.calendar_training_view(data.features_view, dated=data.daily_metrics)


def latest_pool_features(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return features.latest_pool_features(data.daily_metrics, data.measured_pools)


def recent_pool_stats(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return features.recent_pool_stats(data.daily_metrics, _probe_pool(data))


def pool_feature_vector(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    view = data.features_view.where(F.col("pool_address") == _probe_pool(data).lower())
    latest = view.orderBy(F.col("date").desc()).limit(1)
    return latest.select("pool_address", "tx_count", "unique_users", "tx_count_7d_avg", "tx_count_3d_avg",
                         "tx_count_7d_std", "tx_count_cumulative", "days_since_start", "tx_growth_rate", "fee_tier",
                         "pool_type")


def pool_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each pool came back in the weeks after their first."""
    return reports.user_retention(ChainData(spark, root).swaps)


def pools_on_latest_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.pools_on_latest_date(ChainData(spark, root).export)


def pool_history(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return reports.pool_history(data.export, _probe_pool(data))


def complete_pools(spark: SparkSession, root: str) -> DataFrame:
    return reports.complete_pools(ChainData(spark, root).export)


def top_pools_by_swaps(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return reports.top_pools_by_swaps(data.swaps, data.enriched_pools, k=5)


def top_pools_trailing(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_pools_trailing(ChainData(spark, root).daily_metrics)


def pool_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.pool_gap_report(ChainData(spark, root).daily_metrics)


def token_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return reports.token_daily_activity(data.daily_metrics, data.measured_pools).select(
        "token_address", "date", "symbol", "swaps", "pools")


def daily_activity_by_pool_type(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    classified = pools.classify_pools(data.pool_contracts, data.constants)
    return reports.daily_activity_by_pool_type(data.daily_metrics, classified)


def router_protocol_mix(spark: SparkSession, root: str) -> DataFrame:
    data = ChainData(spark, root)
    return routing.router_protocol_mix(_routed(data), data.blocks)


# --- Stablecoin datasets --------------------------------------------------------------------------------------------

def _dense(data: ChainData) -> DataFrame:
    return jobs.dense_stablecoin_table(jobs.stablecoin_swap_rows(data), data)


def dense_stablecoin_features(spark: SparkSession, root: str) -> DataFrame:
    """The gap-filled stablecoin feature table built from freshly written daily swap files, also written as CSV."""
    data = ChainData(spark, root)
    out = _work(spark, "dense_stablecoin_features")
    jobs.backfill_stablecoin_swaps(data, out)
    daily = files.read_daily_swaps(spark, f"{out}/daily_swaps")
    staged = files.stage(jobs.dense_stablecoin_table(daily, data), f"{out}/features")
    files.write_csv(staged.select(*files.FEATURE_CSV_COLUMNS), f"{out}/features_csv")
    return staged


def pair_family_labels(spark: SparkSession, root: str) -> DataFrame:
    names = _dense(ChainData(spark, root)).select("pool_name").distinct()
    return names.select("pool_name", labels.pair_family(F.col("pool_name"), curated=False).alias("dense_pair_type"),
                        labels.pair_family(F.col("pool_name"), curated=True).alias("curated_pair_type"))


def stablecoin_training_sets(spark: SparkSession, root: str) -> DataFrame:
    sets = jobs.curated_sets(_dense(ChainData(spark, root)))
    return jobs.publish_training_sets(sets, _work(spark, "stablecoin_training_sets")).table.select(
        "pool_address", "date", "pool_name", "tx_count", "stablecoin_pair_type", "activity_level", "pool_maturity",
        "volatility_level", "split")


def adaptive_training_sets(spark: SparkSession, root: str) -> DataFrame:
    out = _work(spark, "adaptive_training_sets")
    rows = files.stage(_dense(ChainData(spark, root)).select("pool_address", "date", "tx_count"), f"{out}/rows")
    staged = files.stage(splits.adaptive_split(rows), f"{out}/staged")
    for part in ("train", "test"):
        files.write_csv(staged.where(F.col("split") == part).drop("split"), f"{out}/{part}")
    files.write_csv(staged.drop("split"), f"{out}/full")
    reports.dataset_summary(staged, "split").write.parquet(f"{out}/summary")
    return staged.select("pool_address", "date", "tx_count", "split")


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    sets = jobs.curated_sets(_dense(ChainData(spark, root)))
    return reports.value_distribution(sets, jobs.CURATED_LABELS)


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    sets = jobs.curated_sets(_dense(ChainData(spark, root)))
    return reports.dataset_summary(sets, "split")


def distinct_token_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unordered symbol pairs of the stablecoin feature table, with rows and pools per pair."""
    return reports.distinct_token_pairs(_dense(ChainData(spark, root)))


def stablecoin_family_activity(spark: SparkSession, root: str) -> DataFrame:
    return jobs.stablecoin_family_activity(_dense(ChainData(spark, root)))


# --- Routed swaps and token graphs ----------------------------------------------------------------------------------

def _routed_lines(data: ChainData) -> DataFrame:
    return graph.read_routed_swaps(data.table("routed_lines"))


def read_routed_swaps(spark: SparkSession, root: str) -> DataFrame:
    return _routed_lines(ChainData(spark, root))


def trailing_windows(spark: SparkSession, root: str) -> DataFrame:
    return graph.trailing_windows(_routed_lines(ChainData(spark, root))).select(
        "timeframe", "source", "line_no", "tx_hash", "pool_address", "input_token", "output_token", "block_number",
        "protocol")


def token_graph(spark: SparkSession, root: str) -> DataFrame:
    return graph.token_graph(_routed(ChainData(spark, root)), min_txns=10)


def rolling_token_graphs(spark: SparkSession, root: str) -> DataFrame:
    """Graphs of the five trailing windows of the stored routed swaps; one file per window and daily snapshots."""
    data = ChainData(spark, root)
    routed = _routed_lines(data)
    as_of = _run_time(data)
    return jobs.publish_rolling_graphs(routed, _work(spark, "rolling_token_graphs"), as_of).table


def token_graph_changes(spark: SparkSession, root: str) -> DataFrame:
    """Edges that appeared in and disappeared from the graph of each trailing window, hour by hour."""
    return jobs.token_graph_changes(_routed_lines(ChainData(spark, root)), _work(spark, "token_graph_changes"))


def routed_window_update(spark: SparkSession, root: str) -> DataFrame:
    """The five stored windows after merging the newest hour of routed swaps, published with their token graphs."""
    data = ChainData(spark, root)
    return jobs.update_routed_windows(data, _routed_lines(data), _work(spark, "routed_window_update"),
                                      _run_time(data)).table


def token_route_hops(spark: SparkSession, root: str) -> DataFrame:
    """Fewest swaps from WETH to each token of the routed-swap graph."""
    data = ChainData(spark, root)
    return jobs.token_hops(graph.token_graph(_routed(data), min_txns=1), data.constants.weth,
                           _work(spark, "token_route_hops"))


def sliding_window_replay(spark: SparkSession, root: str) -> DataFrame:
    state = graph.replay_sliding_window(_routed(ChainData(spark, root)))
    return state.select("tx_hash", "log_index", "pool_address", "input_token", "output_token", "block_number",
                        "protocol")


# --- Growth model ---------------------------------------------------------------------------------------------------

def pool_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return forecast.pool_dictionary(ChainData(spark, root).export)


def model_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    export = ChainData(spark, root).export
    return forecast.model_feature_matrix(export, forecast.pool_dictionary(export), max_lag=7)


def growth_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Train the horizon-1, lag-7 model, store it with its dictionary, and return each labelled row's prediction."""
    result = models.train_and_store(ChainData(spark, root), models.model_store(spark, root), horizon=1, max_lag=7)
    return result.scored.select("pool_address", "date", "is_validation", "target", "prediction")


def top_pool_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Score the complete pools on the latest date with the stored horizon-1 model (trained first when absent)."""
    data = ChainData(spark, root)
    store = models.model_store(spark, root)
    prepared = models.prepare(data)
    if not models.has_model(spark, store, 1, 7):
        models.train_and_store(data, store, horizon=1, max_lag=7, prepared=prepared)
    return models.predict_top_pools(data, store, horizon=1, max_lag=7, top_n=10, prepared=prepared)


def growth_forecast_board(spark: SparkSession, root: str) -> DataFrame:
    """Predicted growth in percent of every complete pool, 1, 3 and 7 days ahead."""
    return models.forecast_board(ChainData(spark, root), models.model_store(spark, root))


def growth_model_holdout_eval(spark: SparkSession, root: str) -> DataFrame:
    return models.holdout_evaluation(ChainData(spark, root), models.model_store(spark, root), horizons=(1, 3, 7))


def growth_model_grid(spark: SparkSession, root: str) -> DataFrame:
    return models.train_grid(ChainData(spark, root), models.model_store(spark, root), horizons=(1, 3, 7),
                             lags=(3, 7, 14))


# --- Approximate counts ---------------------------------------------------------------------------------------------

def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_users(ChainData(spark, root).swaps)


def approx_activity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_activity_quantiles(ChainData(spark, root).daily_metrics)


def approx_window_traders(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_window_traders(ChainData(spark, root).swaps)


# --- Relational database --------------------------------------------------------------------------------------------

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def _database(spark: SparkSession) -> tuple[str, dict]:
    """A new in-memory Derby database inside the Spark driver's JVM, which only that process sees.

    A deployment passes its own JDBC URL to :mod:`tidepool.sources.jdbc`.
    """
    name = new_work_dir(spark, "db").rsplit("/", 1)[-1]
    return f"jdbc:derby:memory:tidepool_{name};create=true", {"driver": DERBY_DRIVER}
