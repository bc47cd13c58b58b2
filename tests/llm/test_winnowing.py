"""Winnowed fingerprints against a plain window search, and the promise that shared passages leave a shared hash."""

import random

import numpy as np
import pyarrow as pa

from tidepool.llm import textbatch as tb
from tidepool.llm import winnowing


def plain_minima(text, gram, window):
    """Kept positions by looking at each window on its own."""
    grams = [text[i:i + gram] for i in range(max(1, len(text) - gram + 1))] if text else []
    value = {}
    for g in grams:
        data = np.frombuffer(g.encode(), np.uint8)
        value[g] = int(tb.range_hash(tb.prefix_hash(data), np.array([0]), np.array([len(data)]))[0])
    kept = set()
    for at in range(max(1, len(grams) - window + 1) if grams else 0):
        kept.add(min(range(at, min(at + window, len(grams))), key=lambda i: (value[grams[i]], -i)))
    return [(i, value[grams[i]]) for i in sorted(kept)]


def test_fingerprints_match_plain_windows(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("ab cé😀") for _ in range(n)) for n in (1, 5, 19, 20, 21, 48, 49, 50, 51, 300, 3000)]
    texts += [None, "", "aaaa" * 40, texts[8], "long " * 60_000]
    frame = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, own string")
    found = winnowing.add_fingerprints(frame, {"own": "text"})
    assert found.columns == ["doc_id", "text", "own"]
    got = {r["doc_id"]: [(e["at"], e["hash"] % (1 << 64)) for e in r["own"]] for r in found.collect()}
    assert got == {k: plain_minima(t or "", winnowing.GRAM, winnowing.WINDOW) for k, t in enumerate(texts)}
    assert winnowing.add_fingerprints(frame.limit(0), {"own": "text"}).count() == 0


def test_a_shared_passage_leaves_a_shared_hash():
    rng = random.Random(7)

    def text(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    for _ in range(200):
        passage = text(winnowing.GRAM + winnowing.WINDOW - 1)
        pair = pa.array([(text(rng.randrange(90)) + passage + text(rng.randrange(90))).encode() for _ in range(2)], pa.binary())
        one, other = ({e["hash"] for e in x} for x in winnowing.fingerprint_column(pair, winnowing.GRAM, winnowing.WINDOW).to_pylist())
        assert one & other


def test_likeness_and_text_form(spark):
    base = "".join(random.Random(8).choices("abcdefgh ", k=4000))
    rows = [(1, base, base), (2, base, base[:2000] + base[:2000][::-1]), (3, base, base[::-1]), (4, "", None), (5, "", "x")]
    found = winnowing.add_fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"x": "a", "y": "b"})
    got = {r[0]: tuple(r)[1:] for r in found.select("doc_id", winnowing.likeness("x", "y"), winnowing.as_string("y")).collect()}
    assert got[1][0] == 1.0 and 0.4 < got[2][0] < 0.6 and got[3][0] == 0.0 and got[4] == (1.0, "") and got[5][0] == 0.0
    assert got[5][1].startswith("0:") and len(got[5][1]) <= 18
