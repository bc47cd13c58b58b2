"""Hand-made edge cases of the operators; every row here is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.functions import labels as lb
from tidepool.operators import blocks as blk_mod
from tidepool.operators import decode, graph, metrics, pools, reports, splits, states
from tidepool.plans.jobs import rank_average
from tidepool.sources.tables import ChainConstants

A, B, C = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "c" * 40
WETH, USDC, DAI, OTHER = "0x" + "1" * 40, "0x" + "2" * 40, "0x" + "3" * 40, "0x" + "9" * 40
POOL = "0x" + "5" * 40
D1 = dt.date(2025, 1, 1)

CONSTANTS = ChainConstants(
    weth=WETH, stablecoins=(USDC, DAI), stable_symbols={USDC: "USDC", DAI: "DAI"}, routers=(), v4_pool_manager=None,
    factory=None, topics={"v3_swap": "0x" + "e" * 64, "curve_exchange": "0x" + "d" * 64}, oracle_pool=None,
    seed_pools=())

SWAP_SCHEMA = "pool_address string, date date, tx_hash string, sender string, recipient string"


def test_users_are_senders_and_recipients_together(spark):
    swaps = spark.createDataFrame([(POOL, D1, "t1", A, B), (POOL, D1, "t2", B, C), (POOL, D1, "t3", A, A)],
                                  SWAP_SCHEMA)
    row = metrics.daily_pool_metrics(swaps).first()
    assert (row.tx_count, row.unique_users) == (3, 3)


def test_pool_types_by_address(spark):
    pc = spark.createDataFrame([("p1", WETH, USDC, 500), ("p2", USDC, DAI, 100), ("p3", USDC, OTHER, 3000)],
                               "pool_address string, token0 string, token1 string, fee_tier int")
    got = {r.pool_address: r.pool_type for r in pools.classify_pools(pc, CONSTANTS).collect()}
    assert got == {"p1": "eth_paired", "p2": "stablecoin", "p3": "other"}


def test_labels(spark):
    df = spark.createDataFrame([("crvUSD", "USDC", "OUSD/USDC", 0, 0), ("x", "y", "Unknown Pool", 1, 7),
                                ("a", "b", "A/B", 5, 0), ("a", "b", "A/B", 20, 0)],
                               "s0 string, s1 string, name string, c bigint, d int")
    rows = df.select(lb.pair_type_by_symbol(F.col("s0"), F.col("s1")).alias("p"),
                     lb.pair_family(F.col("name"), False).alias("dense"), lb.pair_family(F.col("name"), True)
                     .alias("curated"), lb.activity_level(F.col("c"), "export").alias("ae"),
                     lb.activity_level(F.col("c"), "dense").alias("ad"), lb.pool_maturity(F.col("d"), "export")
                     .alias("me"), lb.pool_maturity(F.col("d"), "dense").alias("md"),
                     lb.pool_maturity(F.col("d"), "curated").alias("mc")).collect()
    assert rows[0].p == "stable_other"
    assert (rows[0].dense, rows[0].curated, rows[1].dense, rows[1].curated) == ("other", "yield_bearing", "other",
                                                                                "unknown")
    assert [r.ae for r in rows] == ["low", "low", "medium", "high"]
    assert [r.ad for r in rows] == [None, "very_low", "low", "medium"]
    assert (rows[0].me, rows[1].me, rows[0].md, rows[1].md, rows[0].mc, rows[1].mc) == (
        "new", "young", "new", "new", None, "new")


def test_v3_price_of_unit_sqrt(spark):
    df = spark.createDataFrame([(str(2 ** 96), 6, 18)], "s string, d0 int, d1 int")
    price = df.select(states.v3_price(F.col("s"), F.col("d0"), F.col("d1"))).first()[0]
    assert abs(price - 1e-12) < 1e-24


def test_curve_index_out_of_range_is_dropped(spark):
    coins = spark.createDataFrame([(POOL, [A, B], 2)], "pool_address string, coins array<string>, n_coins int")

    def word(v):
        return format(v, "064x")

    logs = spark.createDataFrame(
        [(1, 0, "t1", POOL, [CONSTANTS.topic("curve_exchange")], "0x" + word(0) + word(5) + word(2) + word(7)),
         (1, 1, "t1", POOL, [CONSTANTS.topic("curve_exchange")], "0x" + word(1) + word(5) + word(0) + word(7))],
        "block_number bigint, log_index int, tx_hash string, address string, topics array<string>, data string")
    out = decode.decode_curve_swaps(logs, CONSTANTS, coins).collect()
    assert [(r.log_index, r.input_token, r.output_token) for r in out] == [(1, B, A)]


def test_token_graph_thresholds(spark):
    routed = spark.createDataFrame([(POOL, "x", "y"), (POOL, "x", "x")],
                                   "pool_address string, input_token string, output_token string")
    edges = graph.token_graph(routed, min_txns=2).collect()
    assert [(e.node1, e.node2, e.contract) for e in edges] == [("x", "y", POOL)]
    for n, expected in ((49, 1), (100, 2), (149, 2)):
        rows = spark.range(n).select(F.lit("f").alias("source"), F.col("id").alias("line_no"),
                                     F.lit("0xh").alias("tx_hash"), F.lit(POOL).alias("pool_address"),
                                     F.lit("x").alias("input_token"), F.lit("y").alias("output_token"),
                                     F.lit(1000).cast("bigint").alias("block_number"), F.lit("p").alias("protocol"))
        tagged = graph.trailing_windows(rows).where(F.col("timeframe") == "1D")
        total = tagged.count()
        assert max(1, int(total * 0.02)) == expected


def test_rank_ties_are_averaged(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 2.0), ("c", 2.0), ("d", 1.0)], "p string, s double")
    got = {r.p: r.rank_avg for r in rank_average(df, "s", []).collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0}
    assert sorted(int(v) for v in got.values()) == [1, 2, 2, 4]


def test_complete_pools_ignore_dates_nobody_has(spark):
    df = spark.createDataFrame([("p", dt.date(2025, 1, 1)), ("p", dt.date(2025, 1, 3)), ("q", dt.date(2025, 1, 1))],
                               "pool_address string, date date")
    assert [r.pool_address for r in reports.complete_pools(df).collect()] == ["p"]


def test_temporal_split_sizes(spark):
    for n_dates, train_dates in ((1, 1), (2, 1), (10, 8)):
        df = spark.createDataFrame([("p", dt.date(2025, 1, 1) + dt.timedelta(days=i)) for i in range(n_dates)],
                                   "pool_address string, date date")
        out = splits.temporal_split(df)
        assert out.where(F.col("split") == "train").count() == train_dates


def test_slide_window_evictions(spark):
    stored = spark.createDataFrame([(f"t{b}", b) for b in (2499, 2500, 2799, 2800, 2801)],
                                   "tx_hash string, block_number bigint")
    fresh = spark.createDataFrame([("new", 9900)], "tx_hash string, block_number bigint")
    full = sorted(r.block_number for r in graph.slide_window(stored, fresh, 10000, 7200, "full").collect())
    sliced = sorted(r.block_number for r in graph.slide_window(stored, fresh, 10000, 7200, "slice").collect())
    assert full == [2801, 9900]
    assert sliced == [2499, 2500, 2801, 9900]


def test_estimated_day_ranges_label_logs(spark, sf01):
    """Estimated ranges from the head with 12-second blocks, and the bucketed range join, against plain Python."""
    import datetime as dtm

    blocks = spark.read.parquet(f"{sf01}/blocks.parquet")
    head, head_time = blocks.orderBy(F.col("block_number").desc()).select("block_number", "block_time").first()
    ranges = {r.date: (r.start_block, r.end_block) for r in blk_mod.day_ranges(blocks, "estimated").collect()}
    epoch = dtm.datetime(1970, 1, 1)
    head_s = (head_time - epoch).total_seconds()
    for day, (lo, hi) in list(ranges.items())[:5]:
        t0 = (dtm.datetime.combine(day, dtm.time()) - epoch).total_seconds()
        assert lo == head + (t0 - head_s) // 12 and hi == head + (t0 + 86399 - head_s) // 12
    logs = spark.createDataFrame([(b,) for b in (lo, hi, hi + 1)], "block_number bigint")
    labelled = blk_mod.label_block_ranges(logs, blk_mod.day_ranges(blocks, "estimated")).collect()
    expected = sorted((b, d) for b in (lo, hi, hi + 1) for d, (s, e) in ranges.items() if s <= b <= e)
    assert sorted((r.block_number, r.date) for r in labelled) == expected
