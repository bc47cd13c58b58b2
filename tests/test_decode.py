"""Swap decoding against a plain-Python decoder over the same logs (exact 256-bit integers via int())."""

import bisect
import datetime as dt
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidepool.functions import hexwords as hx
from tidepool.plans import queries

FIVE_WORDS = re.compile(r"0x[0-9a-fA-F]{320}")


def _signed(h):
    v = int(h, 16)
    return v - (1 << 256) if v >= 1 << 255 else v


def brute_force_swaps(root):
    consts = pq.read_table(f"{root}/chain_constants.parquet").to_pylist()
    v3 = [c["value"].lower() for c in consts if c["list_name"] == "topic" and c["label"] == "v3_swap"][0]
    blocks = sorted((b["block_number"], b["block_time"]) for b in pq.read_table(f"{root}/blocks.parquet").to_pylist())
    numbers = [b[0] for b in blocks]
    out = {}
    for log in pq.read_table(f"{root}/logs.parquet").to_pylist():
        topics, data = log["topics"], log["data"]
        if not topics or topics[0] is None or topics[0].lower() != v3 or len(topics) != 3:
            continue
        if data is None or not FIVE_WORDS.fullmatch(data):
            continue
        words = [data[2 + 64 * i: 66 + 64 * i] for i in range(5)]
        i = bisect.bisect_right(numbers, log["block_number"]) - 1
        when = blocks[i][1] if i >= 0 else None
        tick = _signed(words[4])
        out[(log["tx_hash"], log["log_index"])] = (
            log["block_number"], log["address"].lower(), "0x" + topics[1][-40:].lower(), "0x" + topics[2][-40:].lower(),
            str(_signed(words[0])), str(_signed(words[1])), str(int(words[2], 16)), str(int(words[3], 16)),
            tick if -(1 << 31) <= tick < (1 << 31) else None,
            when.astimezone(dt.timezone.utc).replace(tzinfo=None) if when else None,
            when.astimezone(dt.timezone.utc).date() if when else None)
    return out


def test_decoded_swaps_equal_python_decoder(spark, sf01):
    expected = brute_force_swaps(sf01)
    got = {}
    for r in queries.decode_swap_logs(spark, sf01).collect():
        got[(r.tx_hash, r.log_index)] = (r.block_number, r.pool_address, r.sender, r.recipient, r.amount0, r.amount1,
                                         r.sqrt_price_x96, r.liquidity, r.tick, r.block_time, r.date)
    assert got.keys() == expected.keys()
    diffs = [k for k in got if got[k] != expected[k]]
    assert not diffs, [(k, got[k], expected[k]) for k in diffs[:3]]
    assert any(max(len(v[4].lstrip("-")), len(v[5].lstrip("-")), len(v[6]), len(v[7])) > 38 for v in got.values())


def test_word_edge_values(spark):
    words = ["f" * 64, "0" * 63 + "1", format(10 ** 38, "064x"), "8" + "0" * 63]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select(hx.signed_word_text(F.col("w")).alias("s"), hx.unsigned_word_text(F.col("w")).alias("u"),
                     hx.word_to_long(F.col("w")).alias("l")).collect()
    assert rows[0].s == "-1" and rows[0].l == -1
    assert rows[1].s == "1" and rows[1].l == 1
    assert rows[2].s == str(10 ** 38) and rows[2].l is None
    assert rows[3].s == str(-(1 << 255)) and rows[3].u == str(1 << 255)


def test_four_word_swap_is_dropped(spark, sf01):
    """A V3 swap log with four data words is malformed and never decoded."""
    decoded = queries.decode_swap_logs(spark, sf01)
    logs = spark.read.parquet(f"{sf01}/logs.parquet")
    four = logs.where(F.length("data") == 2 + 4 * 64).select("tx_hash", "log_index")
    assert decoded.join(four, ["tx_hash", "log_index"]).count() == 0


def test_swap_history_batches_and_midpoints(spark, sf01):
    """Swaps of the 30 days before the head, each timed by the header at or below its batch's middle block."""
    from tidepool.plans import jobs
    from tidepool.plans.context import ChainData

    data = ChainData(spark, sf01)
    history = {(r.tx_hash, r.log_index): (r.block_number, r.timestamp) for r in jobs.swap_history(data).collect()}
    head = spark.read.parquet(f"{sf01}/logs.parquet").agg(F.max("block_number")).first()[0]
    start = head - 7200 * 30
    swaps = {(r.tx_hash, r.log_index): r.block_number for r in queries.decode_swap_logs(spark, sf01).collect()
             if start <= r.block_number <= head}
    assert history.keys() == swaps.keys()
    blocks = sorted((b["block_number"], b["block_time"]) for b in pq.read_table(f"{sf01}/blocks.parquet").to_pylist())
    numbers = [b[0] for b in blocks]
    for key, (block, stamp) in list(history.items())[:500]:
        first = start + (block - start) // 1000 * 1000
        mid = (first + min(first + 999, head)) // 2
        expected = blocks[bisect.bisect_right(numbers, mid) - 1][1]
        assert stamp == expected.astimezone(dt.timezone.utc).replace(tzinfo=None), key
