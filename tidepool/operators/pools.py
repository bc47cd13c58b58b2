"""Pool dimension operators: classification, enrichment with token facts, new and stablecoin pool discovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.decode import pool_tokens
from tidepool.sources.tables import ChainConstants

UNKNOWN_SYMBOL = "UNKNOWN"
DEFAULT_DECIMALS = 18


def pool_type(token0: Column, token1: Column, constants: ChainConstants) -> Column:
    """``eth_paired`` when either token is WETH, else ``stablecoin`` when both are listed stablecoins, else ``other``.

    Tokens must already be lower-case; symbols play no part, so a token that only shares a stable symbol is not stable.
    """
    stable = list(constants.stablecoins)
    return (F.when((token0 == constants.weth) | (token1 == constants.weth), "eth_paired")
            .when(token0.isin(*stable) & token1.isin(*stable), "stablecoin")
            .otherwise("other"))


def classify_pools(pool_contracts: DataFrame, constants: ChainConstants) -> DataFrame:
    """``pool_address, pool_type`` for every known pool."""
    pools = pool_tokens(pool_contracts)
    return pools.select("pool_address", pool_type(F.col("token0"), F.col("token1"), constants).alias("pool_type"))


def token_facts(tokens: DataFrame) -> DataFrame:
    """One row per lower-cased token address with its symbol and decimals as read (first by original address)."""
    t = tokens.select(F.lower("token_address").alias("token"), "token_address", "symbol", "decimals")
    return t.groupBy("token").agg(F.min_by(F.struct("symbol", "decimals"), "token_address").alias("_f")).select(
        "token", F.col("_f.symbol").alias("symbol"), F.col("_f.decimals").alias("decimals"))


def resolve_tokens(pools: DataFrame, tokens: DataFrame) -> DataFrame:
    """Append symbols and decimals of ``token0`` and ``token1``; a missing token or symbol is ``UNKNOWN``, 18 decimals."""
    facts = token_facts(tokens)
    out = pools
    for side in ("0", "1"):
        f = facts.select(F.col("token").alias(f"token{side}"), F.col("symbol").alias(f"_sym{side}"),
                         F.col("decimals").alias(f"_dec{side}"))
        out = out.join(f, f"token{side}", "left")
        out = (out.withColumn(f"token{side}_symbol", F.coalesce(F.col(f"_sym{side}"), F.lit(UNKNOWN_SYMBOL)))
               .withColumn(f"token{side}_decimals", F.coalesce(F.col(f"_dec{side}"), F.lit(DEFAULT_DECIMALS)))
               .drop(f"_sym{side}", f"_dec{side}"))
    return out


def enrich_pools(pool_addresses: DataFrame, pool_contracts: DataFrame, tokens: DataFrame,
                 constants: ChainConstants) -> DataFrame:
    """Resolve pools (a ``pool_address`` column) to tokens, fee tier, symbols, decimals and type.

    A pool without a contract row is dropped; a token without facts keeps the defaults.
    """
    active = pool_addresses.select("pool_address").distinct()
    pools = active.join(pool_tokens(pool_contracts), "pool_address")
    pools = resolve_tokens(pools, tokens)
    return pools.select(
        "pool_address", "token0", "token1", "fee_tier", "token0_symbol", "token1_symbol",
        F.col("token0_decimals").cast("int").alias("token0_decimals"),
        F.col("token1_decimals").cast("int").alias("token1_decimals"),
        pool_type(F.col("token0"), F.col("token1"), constants).alias("pool_type"))


def filter_pool_type(df: DataFrame, wanted: str) -> DataFrame:
    """Rows of one pool type."""
    return df.where(F.col("pool_type") == wanted)


def known_pool_metrics(metrics: DataFrame, pools: DataFrame) -> DataFrame:
    """Metrics of pools present in the dimension only (a semi-join; the dimension adds no columns)."""
    return metrics.join(pools.select("pool_address"), "pool_address", "left_semi")


def new_pools(swaps: DataFrame, stored_pools: DataFrame, day=None) -> DataFrame:
    """Pools swapping on a day (or per day) that the stored dimension lacks, with their swap count."""
    s = swaps if day is None else swaps.where(F.col("date") == F.lit(day).cast("date"))
    counts = s.groupBy("pool_address", "date").agg(F.count(F.lit(1)).alias("swap_count"))
    return counts.join(stored_pools.select("pool_address"), "pool_address", "left_anti")


def stablecoin_pools(pool_contracts: DataFrame, constants: ChainConstants) -> DataFrame:
    """Seed pools plus every known pool whose two tokens are listed stablecoins: one ``pool_address`` column."""
    both_stable = pool_tokens(pool_contracts).where(
        F.col("token0").isin(*constants.stablecoins) & F.col("token1").isin(*constants.stablecoins))
    seeds = pool_contracts.sparkSession.createDataFrame([(p,) for p in constants.seed_pools], "pool_address string")
    return both_stable.select("pool_address").unionByName(seeds).distinct()


def discover_stablecoin_pools(created: DataFrame, constants: ChainConstants, start_block, end_block,
                              lookback: int = 1_000_000) -> DataFrame:
    """Seed pools plus pools created with two stablecoins from ``start_block - lookback`` to ``end_block``.

    ``start_block`` and ``end_block`` are columns or numbers; ``created`` is the decoded creation events.
    """
    stable = list(constants.stablecoins)
    lo = (start_block if isinstance(start_block, Column) else F.lit(start_block)) - lookback
    hi = end_block if isinstance(end_block, Column) else F.lit(end_block)
    found = created.where(F.col("token0").isin(*stable) & F.col("token1").isin(*stable)
                          & F.col("block_number").between(lo, hi))
    seeds = created.sparkSession.createDataFrame([(p,) for p in constants.seed_pools], "pool_address string")
    both = (found.select(F.lower("pool_address").alias("pool_address"), F.lit("created").alias("source"))
            .unionByName(seeds.select("pool_address", F.lit("seed").alias("source"))))
    # "seed" sorts after "created", so the maximum prefers seed when a pool is both.
    return both.groupBy("pool_address").agg(F.max("source").alias("source"))


def classify_address_list(addresses: DataFrame, pool_contracts: DataFrame, tokens: DataFrame,
                          constants: ChainConstants) -> DataFrame:
    """Classification run over a list of addresses: resolved pools get tokens, symbols, name, fee and type.

    No address is dropped; unresolved ones keep NULL in every resolved column.
    """
    known = resolve_tokens(pool_tokens(pool_contracts), tokens)
    joined = addresses.select("pool_address").distinct().join(known, "pool_address", "left")
    resolved = F.col("token0").isNotNull()
    return joined.select(
        "pool_address", resolved.alias("resolved"), "token0", "token1",
        F.when(resolved, F.col("token0_symbol")).alias("token0_symbol"),
        F.when(resolved, F.col("token1_symbol")).alias("token1_symbol"),
        F.when(resolved, F.concat_ws("/", "token0_symbol", "token1_symbol")).alias("pool_name"),
        "fee_tier",
        F.when(resolved, pool_type(F.col("token0"), F.col("token1"), constants)).alias("pool_type"))


def classification_summary(run: DataFrame) -> DataFrame:
    """Processed, resolved and failed counts and each pool type's share of the resolved pools, all three types."""
    spark = run.sparkSession
    types = spark.createDataFrame([("eth_paired",), ("stablecoin",), ("other",)], "pool_type string")
    totals = run.agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("resolved")).alias("resolved"))
    per_type = run.where("resolved").groupBy("pool_type").agg(F.count(F.lit(1)).alias("pools"))
    out = types.join(per_type, "pool_type", "left").crossJoin(F.broadcast(totals))
    pools = F.coalesce(F.col("pools"), F.lit(0)).cast("bigint")
    return out.select(
        "pool_type", pools.alias("pools"),
        F.when(F.col("resolved") > 0, F.lit(100.0) * pools / F.col("resolved")).alias("share"),
        F.col("processed").cast("bigint").alias("processed"), F.col("resolved").cast("bigint").alias("resolved"),
        (F.col("processed") - F.col("resolved")).cast("bigint").alias("failed"))
