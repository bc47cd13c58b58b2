"""Pool valuation from snapshot state: V3 price, decimal-scaled reserves, ETH side, TVL and the oracle ETH price.

Reserves and prices arrive as exact decimal text of up to 78 digits; valuation needs only DOUBLE precision, so the
text is cast to DOUBLE on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.hexwords import decimal_text_to_double
from tidepool.operators.decode import pool_tokens
from tidepool.operators.pools import DEFAULT_DECIMALS, token_facts
from tidepool.sources.tables import ChainConstants

Q96 = float(2 ** 96)
FALLBACK_ETH_PRICE = 2500.0
V2_FEE_FRACTION = 0.003


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per lower-cased pool (the one at the highest block), with lower-cased tokens."""
    s = snapshots.select(F.lower("pool_address").alias("pool_address"), F.lower("protocol").alias("protocol"),
                         F.lower("token0").alias("token0"), F.lower("token1").alias("token1"), "reserve0",
                         "reserve1", "sqrt_price_x96", "fee_tier", "block_number")
    return s.groupBy("pool_address").agg(F.max_by(F.struct(*[c for c in s.columns if c != "pool_address"]),
                                                   "block_number").alias("_s")).select("pool_address", "_s.*")


def with_decimals(states: DataFrame, tokens: DataFrame) -> DataFrame:
    facts = token_facts(tokens)
    out = states
    for side in ("0", "1"):
        f = facts.select(F.col("token").alias(f"token{side}"), F.col("decimals").alias(f"_dec{side}"))
        out = out.join(f, f"token{side}", "left").withColumn(
            f"dec{side}", F.coalesce(F.col(f"_dec{side}"), F.lit(DEFAULT_DECIMALS))).drop(f"_dec{side}")
    return out


def v3_price(sqrt_price_text: Column, dec0: Column, dec1: Column) -> Column:
    """``(sqrt_price / 2^96)^2 * 10^dec0 / 10^dec1``: token1 per token0 in whole units."""
    return price_of_root(decimal_text_to_double(sqrt_price_text), dec0, dec1)


def price_of_root(sqrt_price: Column, dec0: Column, dec1: Column) -> Column:
    ratio = sqrt_price / F.lit(Q96)
    return ratio * ratio * F.pow(F.lit(10.0), dec0) / F.pow(F.lit(10.0), dec1)


def pool_liquidity_history(swaps: DataFrame, pool_contracts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Closing liquidity and price of each pool and day with swaps, and the day's lowest and highest price.

    The price of token0 in token1 rises with its root, so the extremes are taken before the pool's decimals are known.
    Pools without known tokens have no prices.
    """
    root = decimal_text_to_double(F.col("sqrt_price_x96"))
    closing = F.max_by(F.struct("liquidity", "sqrt_price_x96", root.alias("_root")),
                       F.struct("block_number", "log_index", "tx_hash"))
    days = swaps.groupBy("pool_address", "date").agg(closing.alias("_close"), F.min(root).alias("_low"),
                                                     F.max(root).alias("_high"))
    known = with_decimals(pool_tokens(pool_contracts), tokens).select("pool_address", "dec0", "dec1")
    price = [price_of_root(F.col(c), F.col("dec0"), F.col("dec1")).alias(name)
             for c, name in (("_close._root", "price"), ("_low", "price_low"), ("_high", "price_high"))]
    return days.join(known, "pool_address", "left").select(
        "pool_address", "date", "_close.liquidity", "_close.sqrt_price_x96", *price)


def liquidity_position_return(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """What a position over all prices would have returned in each pool, from its first swap to its last, against holding
    the two tokens: by the change of price, by fees, and together.

    Fees are those of the swaps after the first, in proportion to the liquidity that each met. Effects are NULL where the
    first or last price is 0; those with fees also where the pool's fee isn't known.
    """
    order = F.struct("block_number", "log_index", "tx_hash")
    state = F.struct(order.alias("place"), "date", (decimal_text_to_double(F.col("sqrt_price_x96")) / F.lit(Q96)).alias("root"))
    ends = swaps.groupBy("pool_address").agg(F.min(state).alias("_first"), F.max(state).alias("_last"),
                                             F.count(F.lit(1)).alias("swaps"))
    ends = pools.select("pool_address", "fee_tier").join(ends, "pool_address")
    liquidity = decimal_text_to_double(F.col("liquidity"))
    earning = swaps.join(ends.select("pool_address", "_first"), "pool_address").where(
        (order > F.col("_first.place")) & (liquidity > 0))
    income = [F.sum(F.greatest(decimal_text_to_double(F.col(f"amount{side}")), F.lit(0.0)) / liquidity).alias(f"_income{side}")
              for side in (0, 1)]
    out = ends.join(earning.groupBy("pool_address").agg(*income), "pool_address", "left")
    s0, s1 = F.col("_first.root"), F.col("_last.root")
    priced = (s0 != 0) & (s1 != 0)
    held = F.when(priced, s1 * s1 / F.when(priced, s0) + s0)
    fee = F.col("fee_tier") / F.lit(1_000_000.0)
    income0, income1 = (F.coalesce(F.col(f"_income{side}"), F.lit(0.0)) for side in (0, 1))
    price_effect, fee_effect = F.lit(2.0) * s1 / held, fee * (income0 * s1 * s1 + income1) / held
    return out.select("pool_address", F.col("_first.date").alias("first_date"), F.col("_last.date").alias("last_date"), "swaps",
                      price_effect.alias("price_effect"), fee_effect.alias("fee_effect"),
                      (price_effect + fee_effect).alias("total_effect"))


def pool_fee_yield(swaps: DataFrame, snapshots: DataFrame, tokens: DataFrame, constants: ChainConstants,
                   days: int = 7) -> DataFrame:
    """Yearly fee income of each V3 WETH pool as a fraction of its value, from the ``swaps`` of the last ``days`` days.

    Volume is counted on the pool's WETH side. A pool without swaps earns 0; one without a value or a fee has no yield.
    """
    weth = constants.weth
    report = pool_state_report(snapshots, tokens, constants).where("protocol = 'v3'")
    sides = latest_snapshots(snapshots).select("pool_address", (F.col("token0") == weth).alias("_weth0"))
    amount = F.abs(decimal_text_to_double(F.when(F.col("_weth0"), F.col("amount0")).otherwise(F.col("amount1"))))
    volumes = (swaps.select("pool_address", "amount0", "amount1").join(sides, "pool_address")
               .groupBy("pool_address").agg(F.sum(amount).alias("_raw")))
    decimals = token_facts(tokens).where(F.col("token") == weth).agg(
        F.coalesce(F.max("decimals"), F.lit(DEFAULT_DECIMALS)).alias("_decimals"))
    out = report.join(volumes, "pool_address", "left").crossJoin(F.broadcast(decimals))
    out = out.withColumn("volume_eth", F.coalesce(F.col("_raw") / F.pow(F.lit(10.0), F.col("_decimals")), F.lit(0.0)))
    out = out.withColumn("fees_eth", F.col("volume_eth") * F.col("fee_fraction"))
    apr = F.when(F.col("tvl_eth") != 0, F.col("fees_eth") / F.col("tvl_eth") * F.lit(365.0) / F.lit(days))
    return out.select("pool_address", "volume_eth", "fees_eth", "tvl_eth", "fee_fraction", apr.alias("fee_apr"))


def eth_price_usd(snapshots: DataFrame, tokens: DataFrame, constants: ChainConstants) -> DataFrame:
    """One row: the oracle pool's ETH price in USD (inverted when WETH is token1), else 2500 as ``fallback``."""
    oracle = latest_snapshots(snapshots).where(F.col("pool_address") == (constants.oracle_pool or ""))
    oracle = with_decimals(oracle, tokens)
    price = v3_price(F.col("sqrt_price_x96"), F.col("dec0"), F.col("dec1"))
    weth = constants.weth
    usd = (F.when(F.col("token0") == weth, price)
           .when(F.col("token1") == weth, F.when(price != 0, F.lit(1.0) / price)))
    candidate = oracle.select(F.when(price > 0, usd).alias("_p")).agg(F.max("_p").alias("_p"))
    return candidate.select(
        F.coalesce(F.col("_p"), F.lit(FALLBACK_ETH_PRICE)).alias("eth_price_usd"),
        F.when(F.col("_p").isNotNull(), "oracle").otherwise("fallback").alias("source"))


def pool_state_report(snapshots: DataFrame, tokens: DataFrame, constants: ChainConstants) -> DataFrame:
    """Value the WETH pools: price (V3 only), scaled reserves, ETH reserve, TVL in ETH and USD, fee fraction."""
    weth = constants.weth
    states = latest_snapshots(snapshots).where((F.col("token0") == weth) | (F.col("token1") == weth))
    states = with_decimals(states, tokens)
    r0 = decimal_text_to_double(F.col("reserve0")) / F.pow(F.lit(10.0), F.col("dec0"))
    r1 = decimal_text_to_double(F.col("reserve1")) / F.pow(F.lit(10.0), F.col("dec1"))
    is_v3 = F.col("protocol") == "v3"
    weth0 = F.col("token0") == weth
    out = states.select(
        "pool_address", "protocol",
        F.when(weth0, F.col("token1")).otherwise(F.col("token0")).alias("paired_token"),
        F.when(is_v3, v3_price(F.col("sqrt_price_x96"), F.col("dec0"), F.col("dec1"))).alias("price"),
        r0.alias("reserve0_scaled"), r1.alias("reserve1_scaled"),
        F.when(weth0, r0).otherwise(r1).alias("eth_reserve"),
        F.when(is_v3, F.col("fee_tier") / F.lit(1_000_000.0)).otherwise(F.lit(V2_FEE_FRACTION)).alias("fee_fraction"))
    price = eth_price_usd(snapshots, tokens, constants).select("eth_price_usd")
    out = out.withColumn("tvl_eth", F.lit(2.0) * F.col("eth_reserve")).crossJoin(F.broadcast(price))
    return out.select("pool_address", "protocol", "paired_token", "price", "reserve0_scaled", "reserve1_scaled",
                      "eth_reserve", "tvl_eth", "eth_price_usd", (F.col("tvl_eth") * F.col("eth_price_usd"))
                      .alias("tvl_usd"), "fee_fraction")
