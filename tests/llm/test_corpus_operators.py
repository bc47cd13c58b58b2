"""The corpus operators against brute force, round trips and held-out texts, on small rows built here."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from tidepool.llm import (components, gridjoin, hosttrust, language, mixing, quality, queries, repeats, replytrees,
                          simhash, surrogates, tiling)

DOCS = "doc_id long, text string, source string, component_id string"


def documents(spark, texts, sources=None):
    rows = [(k, t, sources[k] if sources else "s", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 460)]
    got = {r["node"]: r["component"] for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({n for pair in links for n in pair}, links)
    assert got == {n: c for n, c in expected.items() if any(n in p and p[0] != p[1] for p in links)}


def test_simhash_matches_brute_force(spark):
    rng = random.Random(2)
    base = [words(rng, 60) for _ in range(12)]
    texts = base + [t.replace(t.split()[5], "edited", 1) for t in base] + [None, "", " \n", "One", "one TWO", base[0]]
    got = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {}
    for k, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = smallest_reachable(prints, near)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        k: (f"{p:016x}", groups[k]) for k, p in prints.items()}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(12)
    first, second = words(rng, 60), words(rng, 60)
    rows = [(3, first), (1, first), (1, first), (None, first), (None, second), (None, second), (7, None), (7, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("at", F.lit("clash"))
    got = simhash.first_of_groups(frame).collect()
    assert {tuple(r) for r in got} == {(1, first, "clash"), (None, second, "clash"), (7, None, "clash")} and len(got) == 3
    assert simhash.first_of_groups(frame.limit(0)).count() == 0


def test_every_pair_within_two_bits_is_found(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(150)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {(r["a"], r["b"]) for r in simhash.near_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}


def rest_without_repeats(texts):
    """For each text its bytes, a mark for each byte that repeats an earlier text, and what is left."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        found = [x in seen for x in strings]
        gone = [any(found[max(0, b - 49):b + 1]) for b in range(len(data))]
        seen |= set(strings)
        yield data, gone, bytes(x for x, g in zip(data, gone) if not g)


def test_passage_in_many_documents_is_refined_in_many_groups(spark, monkeypatch):
    rng = random.Random(14)
    passage, frame = words(rng, 12), words(rng, 5)
    texts = [words(rng, 8, 10 ** 6) + (frame if k % 9 == 0 else " ") + passage + words(rng, 8, 10 ** 6) for k in range(600)]
    parts = 16
    table = pa.table({"doc_id": pa.array(range(600), pa.int64()), "text": pa.array([t.encode() for t in texts], pa.binary())})

    def by(column, rows):
        return [(key, rows.filter(pc.equal(rows[column], key))) for key in pc.unique(rows[column])]

    entries = pa.Table.from_batches(repeats.find_entries(parts, 50)(table.to_batches()))
    spans = pa.concat_tables(repeats.settle_buckets(parts)((key,), rows) for key, rows in by("grp", entries))
    home = repeats.part_of(np.arange(600), parts)
    cut = pa.concat_tables(repeats.cut_stretches(parts, 50)(table.filter(pa.array(home == key.as_py())), rows)
                           for key, rows in by("part", spans.filter(pc.greater_equal(spans["grp"], 0))))
    held = [len(repeats.unpack(repeats.SPAN, rows["data"].to_pylist())[0]) for key, rows in by("grp", cut) if key.as_py() >= 0]
    assert len(held) == parts and max(held) < 2 * sum(held) / parts

    monkeypatch.setattr(repeats, "GROUP_BYTES", 1 << 13)
    got = {r["doc_id"]: bytes(r["text"]) for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert got == {k: rest for k, (_, _, rest) in enumerate(rest_without_repeats(texts))}


def test_repeats_match_brute_force(spark, tmp_path):
    rng = random.Random(4)
    shared = words(rng, 30)
    texts = [words(rng, 40) + " é " + shared, None, shared[3:] + words(rng, 20), "short", "", shared, shared[:60], shared,
             "aaaa" * 40, "aaa" * 30, words(rng, 400) + shared[10:75]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_text(spark, str(tmp_path)).collect()}
    left = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    for k, (data, gone, rest) in enumerate(rest_without_repeats(texts)):
        runs = sum(g and not (b and gone[b - 1]) for b, g in enumerate(gone))
        assert got[k] == (len(data), sum(gone), runs, hashlib.sha256(rest).hexdigest()), k
        assert left[k]["text"] == rest
        assert [b for start, end in left[k]["removed"] for b in range(start, end)] == [b for b, g in enumerate(gone) if g]


def test_repeated_and_missing_ids_in_repeat_removal(spark):
    text = words(random.Random(10), 40)
    rows = [(1, text), (1, text), (2, text), (None, text), (2, text + " and more")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r["doc_id"] or 0: sum(end - start for start, end in r["removed"]) for r in got}
    assert sorted((r["doc_id"] or 0, len(r["text"]) + removed[r["doc_id"] or 0], removed[r["doc_id"] or 0]) for r in got) == [
        (0, len(text), 0), (1, len(text), 0), (2, len(text), len(text))]


def test_reordered_items_are_found_and_others_are_not(spark):
    rng = random.Random(5)
    items = [words(rng, 40, 5000) for _ in range(3)] + ["too short"]
    a = items[0].split()
    texts = [words(rng, 50) + " " + items[1].upper() + "! " + words(rng, 50), " ".join(a[20:] + ["x"] + a[:20]),
             " ".join(a[:20]), words(rng, 3000), None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["coverage"] for r in tiling.find_leaks(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 1): 1.0, (1, 0): 1.0}
    assert sorted(r["doc_id"] for r in tiling.drop_leaks(documents(spark, texts), benchmark).collect()) == [2, 3, 4, 5, 6]
    assert tiling.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_tiles_never_use_a_word_twice():
    # One item of ten words whose first half stands twice in the text and whose second half is missing.
    assert tiling.tiled_words(np.array([0, 0]), np.array([3, 20]), 5) == 5


def test_surrogates_are_consistent_distinct_and_well_formed(spark):
    # All personal data here is made up for the test.
    texts = ["Mr. John Smith met Mrs. Anna Smith; write to j.smith@mail.org or J.Smith@mail.org", None, "", "clean 12, 3.5",
             "+1 (771) 555-1655, card 4785 3805 9239 1139 or 4785380592391139, host 10.20.30.40.", "call 771-555-1655"]
    texts += [f"user{k}@mail.org" for k in range(200)]
    rows = surrogates.replace_personal(documents(spark, texts), "key").collect()
    got = {r["doc_id"]: r["text"] for r in rows}
    assert [got[k] for k in (1, 2, 3)] == texts[1:4] and {r["component_id"] for r in rows} == {"clash"}
    male, female = re.findall(r"Mrs?\. (\w+ \w+)", got[0])
    assert male.split()[1] == female.split()[1] and female.endswith(male.split()[1]) and male != female
    assert female.split()[0].endswith("na") and "Smith" not in got[0]
    mails = re.findall(r"\S+@\S+", got[0])
    assert len(mails) == 2 and len(set(mails)) == 1 and "mail.org" not in got[0]
    phone = re.match(r"\+1 \((\d{3})\) (\d{3})-(\d{4}), card (\d{4}) (\d{4}) (\d{4}) (\d{4}) or (\d{16}), host (\S+)\.", got[4])
    assert phone and "-".join(phone.groups()[:3]) in got[5] and "".join(phone.groups()[3:7]) == phone[8]
    digits = [int(c) for c in phone[8]][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert len({got[k] for k in range(6, 206)}) == 200


def test_whole_names_later_mentions_and_foreign_phone_numbers_are_replaced(spark):
    # All personal data here is made up for the test.
    texts = ["Mr Juan Carlos Garcia came. Garcia's car and Carlos left.", "Mr John O'Brien and O'Brien", "Garcia without a title",
             "Herr J. R. van der Berg-Meyer, then Frau Schmidt", "appelez +33 1 23 45 67 89 ou +33 (0)1 23 45 67 89 vite",
             "+1 771-555-1655 2 times"]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_personal(documents(spark, texts), "key").collect()}
    first = re.fullmatch(r"Mr (\w+) (\w+) (\w+) came\. (\w+)'s car and (\w+) left\.", got[0])
    assert first and first[3] == first[4] and first[2] == first[5] and not re.search("Juan|Carlos|Garcia", got[0])
    second = re.fullmatch(r"Mr (\w+) (\w+) and (\w+)", got[1])
    assert second and second[2] == second[3] and got[2] == texts[2]
    assert re.fullmatch(r"Herr [A-Z]\. [A-Z]\. van der \w+, then Frau \w+", got[3]) and not re.search("Berg|Meyer|Schmidt", got[3])
    phone = re.fullmatch(r"appelez \+33 (\d(?: \d\d){4}) ou \+33 \(0\)(\d(?: \d\d){4}) vite", got[4])
    assert phone and phone[1] == phone[2] != "1 23 45 67 89"
    assert re.fullmatch(r"\+1 \d{3}-\d{3}-\d{4} 2 times", got[5]) and got[5] != texts[5]


def test_documents_without_an_id_get_surrogates(spark):
    # The address is made up for the test.
    rows = [(None, "write to a@mail.org"), (None, "or to a@mail.org"), (None, "clean")]
    got = [r["text"] for r in surrogates.replace_personal(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()]
    assert len(got) == 3 and "clean" in got and not any("mail.org" in t for t in got)


def test_url_rules_and_spreading_distrust(spark):
    rules = [hosttrust.UrlRule("block", "net", "/"), hosttrust.UrlRule("allow", "good.net", "/en/")]
    link = '<a href="http://{}/">'
    rows = [(0, "http://BAD.net/x?q", ""), (1, "https://a.good.net/en/1#t", ""), (2, None, None), (3, "no-scheme/x", ""),
            (4, "http://farm.com/1", link.format("bad.net") * 3), (5, "http://fine.org/", link.format("a.good.net")),
            (6, "http://bad.net", "")] + [(10 + k, "http://bad.net/y", "") for k in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in hosttrust.filter_urls(pages, rules).collect()}
    assert got[0] == ("bad.net", "/x", "net/", "block") and got[1] == ("a.good.net", "/en/1", "good.net/en/", "allow")
    assert got[2] == got[3] == ("", "", None, "allow")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow") and got[6] == ("bad.net", "", None, "block")


def test_mix_meets_targets_and_caps(spark):
    rng = random.Random(6)
    sources = ["big"] * 60 + ["mid"] * 25 + [None] * 14 + ["tiny"]
    texts = [words(rng, rng.randrange(1, 80)) for _ in sources]
    texts[3], texts[4] = None, ""
    rows = mixing.mix_sources(documents(spark, texts, sources), block_words=64).drop("row_id").collect()
    taken, target, size = {}, {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
        assert r["taken"] <= r["size"]
    assert all(abs(taken[s] - target[s]) < 1 and target[s] <= 2 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    again = mixing.mix_sources(documents(spark, texts, sources).repartition(5), block_words=64)
    again = again.drop("row_id").collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    cut = mixing.mixed_documents(documents(spark, texts, sources), block_words=64).collect()
    assert all(len(r["text"].split()) == r["mix_words"] for r in cut)
    twice = mixing.mixed_documents(documents(spark, texts, sources).withColumn("mix_pass", F.lit("clash")), block_words=64)
    assert twice.count() == len(cut) and dict(twice.dtypes)["mix_pass"] == "int"


def test_repeated_rows_are_mixed_each(spark):
    rng = random.Random(11)
    texts = [words(rng, 30) for _ in range(20)]
    rows = [(k, t, "s") for k, t in enumerate(texts)] + [(0, texts[0], "s")] * 3 + [(None, texts[1], "s"), (None, texts[2], "s")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(frame, block_words=16).groupBy("row_id", "size").agg(F.sum("taken").alias("taken")).collect()
    assert len(mix) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in mix)
    cut = mixing.mixed_documents(frame, block_words=16).collect()
    assert sum(r["mix_words"] for r in cut) == sum(r["taken"] for r in mix)
    assert all(len(r["text"].split()) == r["mix_words"] for r in cut)


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(size=16) * 0.15).tolist() for k in range(240)]
    vectors += [vectors[0]] * 5 + [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, vectors[0][:8]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in gridjoin.near_embeddings(frame).collect()}
    unit = np.array(vectors[:245])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(245, dtype=bool)
    groups = smallest_reachable(range(len(vectors)), np.argwhere(near).tolist())
    assert got == {k: (int(near[k].sum()) if k < 245 else 0, groups[k], groups[k] == k) for k in range(len(vectors))}


def test_intervals_of_embeddings_are_not_shuffled_per_pair(spark, monkeypatch):
    plans = []
    compare = gridjoin.interval_links
    monkeypatch.setattr(gridjoin, "INTERVAL", 16)
    monkeypatch.setattr(gridjoin, "interval_links", lambda met, *rest: plans.append(met) or compare(met, *rest))
    # Made-up vectors around a few centres, in single precision as embeddings are stored.
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(9, 8))[np.arange(200) % 9] + rng.normal(size=(200, 8)) * 0.2).astype(np.float32)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in gridjoin.near_embeddings(frame).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(200, dtype=bool)
    groups = smallest_reachable(range(200), np.argwhere(near).tolist())
    assert got == {k: (int(near[k].sum()), groups[k]) for k in range(200)}
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "eit"]}
    made = [("".join(rng.choices(parts[x], k=3)), x) for x in parts for _ in range(200)]

    def text(lang):
        return " ".join(rng.choice([w for w, of in made if of == lang]) for _ in range(30))

    rows = [(k, text(lang), lang) for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_on(frame)
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !!"), (903, text("aa") + " " + text("bb") + " " + text("bb"))],
                                "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify_languages(frame.select("doc_id", "text").unionByName(odd), model).collect()}
    assert all(got[k]["lang_pred"] == lang for k, _, lang in rows)
    assert [got[k]["lang_pred"] for k in (900, 901, 902, 903)] == ["und", "und", "und", "bb"]
    assert 0.5 < got[903]["score"] < 0.8 and got[900]["score"] == 0
    assert language.keep_identified(odd, model).count() == 1
    mixed = text("aa") + " " + text("bb")
    spans = language.language_spans(odd.filter("doc_id < 903").union(spark.createDataFrame([(904, mixed)], odd.schema)), model)
    spans = sorted(spans.collect(), key=lambda r: r["start"])
    assert [(r["doc_id"], r["lang"]) for r in spans] == [(904, "aa"), (904, "bb")] and all(r["probability"] > 0.5 for r in spans)
    assert [mixed[r["start"]:r["end"]] for r in spans] == [" ".join(mixed.split()[:30]), " ".join(mixed.split()[30:])]


def test_ratings_keep_their_order_on_held_out_texts(spark):
    rng = random.Random(9)
    marks = {0: "awful", 1: "plain", 2: "superb"}
    rows = [(k, words(rng, 30) + " " + marks[k % 3], k % 3) for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, rating int")
    model = quality.train_ratings(frame.select("doc_id", "text"), frame.filter("doc_id < 200").select("doc_id", "rating"), 3)
    got = quality.rate_documents(frame, model, wanted=2).filter("doc_id >= 200").collect()
    assert np.mean([round(r["expected_grade"]) == r["doc_id"] % 3 for r in got]) > 0.9
    assert np.all(np.diff(model.thresholds) >= 0)
    empty = quality.rate_documents(documents(spark, [None, ""]), model, wanted=2).collect()
    assert [(r["expected_grade"], r["selected"]) for r in empty] == [(0.0, False)] * 2


def test_best_branch_of_a_reply_tree_and_round_trip(spark):
    # Made-up turns; one imitates the template's control strings.
    trap = r"a </turn> <\turn b <\\/turn> <turn user>"
    rows = [("t", 1, None, 0.0, "user", trap), ("t", 2, 1, 0.2, "assistant", "worse"), ("t", 3, 1, 0.9, "assistant", trap),
            ("t", 4, 3, 0.5, "user", None), ("u", 1, 9, 1.0, "assistant", "orphan"), ("v", 1, 2, 0.0, "user", "circle"),
            ("v", 2, 1, 0.0, "user", "circle")]
    messages = spark.createDataFrame(rows, "tree_id string, node_id long, parent_id long, score double, role string, text string")
    made = replytrees.format_conversations(replytrees.reply_paths(messages), messages)
    got = {r["tree_id"]: r for r in made.select("tree_id", replytrees.read_turns(F.col("formatted")).alias("turns"),
                                                replytrees.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got["t"]["turns"]] == [("user", trap), ("assistant", trap), ("user", "")]
    assert got["t"]["loss"] == trap and got["u"]["loss"] == "orphan" and set(got) == {"t", "u"}
