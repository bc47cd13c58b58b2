"""Fill-in-the-middle forms against plain slicing, and back."""

import hashlib

from pyspark.sql import functions as F

from tidepool.llm import infill


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    first, second = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if h[3] % 100 < 20:
        return "spm", first, second - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", first, second - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_match_slices_and_texts_come_back(spark):
    texts = ["a", "ab", "żółć 😀 naïve", "line\nline\n" * 30, "<", "<P", "M>", "S><", "x<M>y", "<<S>", None, "", "é" * 200_000]
    rows = [(k, texts[k % len(texts)], "clash", k) for k in range(130)] + [(None, "no id", "clash", 1), (3, "again", "clash", 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, form string, n long")
    made = infill.fill_in_middle(frame)
    assert sorted(made.columns) == sorted([*frame.columns, "prefix_chars", "middle_chars"])
    got = made.withColumn("output", F.col("text"))
    got = sorted((tuple(r) for r in infill.restore_texts(got).select(
        "doc_id", "form", "prefix_chars", "middle_chars", "output", "text", "n").collect()), key=repr)
    assert got == sorted(((i, *expected(i, t), t or "", n) for i, t, _, n in rows), key=repr)
    assert {form for _, form, *_ in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(frame.limit(0)).count() == 0
