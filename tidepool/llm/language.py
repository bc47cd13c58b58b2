"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a language by forward-backward, so texts that switch languages are read word by word. A word's
features are itself (the lexicon), its affixes and its byte trigrams, hashed into one table of weights per language. A
text's language is the one with the highest mean probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm import textbatch as tb

BUCKETS = 1 << 17
CHAIN = 32
AFFIXES = (1, 2, 3, 4)
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's lexicon and affix features, and of the trigram at each byte."""
    sums = tb.prefix_hash(data)
    columns = [tb.range_hash(sums, starts, ends)]
    for n in AFFIXES:
        columns.append(tb.range_hash(sums, starts, np.minimum(starts + n, ends)) + np.uint64(2 * n))
        columns.append(tb.range_hash(sums, np.maximum(ends - n, starts), ends) + np.uint64(2 * n + 1))
    at = np.arange(max(0, len(data) - 2))
    grams = tb.range_hash(sums, at, at + 3) + np.uint64(99)
    return np.stack([c % np.uint64(BUCKETS) for c in columns], 1).astype(np.int32), (grams % np.uint64(BUCKETS)).astype(np.int32)


def emissions(weights: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    own, grams = word_features(data, starts, ends)
    scores = weights[own[:, 0]]
    for k in range(1, own.shape[1]):
        scores = scores + weights[own[:, k]]
    long = np.flatnonzero(ends - starts >= 3)
    if len(long):
        edges = np.stack([starts[long], ends[long] - 2], 1).ravel()
        table = np.concatenate([weights[grams], np.zeros((1, weights.shape[1]), weights.dtype)])
        scores[long] += np.add.reduceat(table, edges, axis=0)[::2] / (ends[long] - starts[long] - 2)[:, None]
    return scores


def chain_slots(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Deal words into chains of up to ``CHAIN`` words of one text: step and chain of each word, number of chains."""
    index = np.arange(len(texts))
    new = np.concatenate(([True], texts[1:] != texts[:-1]))
    in_text = index - np.maximum.accumulate(np.where(new, index, 0))
    chain = np.cumsum(in_text % CHAIN == 0) - 1
    return in_text % CHAIN, chain, int(chain[-1]) + 1 if len(chain) else 0


def forward_backward(scores: np.ndarray, step: np.ndarray, chain: np.ndarray, n: int, transitions: np.ndarray):
    """Probabilities of each word's languages, and of each pair of neighbouring languages summed over the chains."""
    k = scores.shape[1]
    emit, there = np.ones((CHAIN, n, k)), np.zeros((CHAIN, n, 1), bool)
    emit[step, chain] = np.exp(scores - scores.max(1, keepdims=True))
    there[step, chain] = True
    move = np.exp(transitions)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0] / emit[0].sum(1, keepdims=True)
    for t in range(1, CHAIN):
        ahead[t] = (ahead[t - 1] @ move) * emit[t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    pairs = np.zeros((k, k))
    for t in range(CHAIN - 2, -1, -1):
        coming = emit[t + 1] * back[t + 1]
        back[t] = np.where(there[t + 1], coming @ move.T, 1.0)
        both = (ahead[t][:, :, None] * move) * coming[:, None, :] * there[t + 1][:, :, None]
        total = both.sum((1, 2), keepdims=True)
        pairs += (both / np.where(total > 0, total, 1.0)).sum(0)
        back[t] /= back[t].sum(1, keepdims=True)
    each = (ahead * back)[step, chain]
    return each / each.sum(1, keepdims=True), pairs


def fit_languages(texts: list[bytes], labels: list[str], rounds: int = 6, rate: float = 0.3, seed: int = 11) -> LanguageModel:
    """Train on texts of known language by stochastic gradient steps on the chains' likelihood.

    Half of the chains are continued by words of another text, so the transitions learn how languages change.
    """
    languages = sorted(set(labels))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((BUCKETS, k), np.float32), np.zeros((k, k)))
    if not texts or k < 2:
        return model
    parts, at = [], 0
    for row, raw, offsets in tb.text_slices(pa.array(texts, pa.large_binary()), 1 << 18):
        starts, ends, text = tb.find_words(raw, offsets)
        own, grams = word_features(tb.lower_latin(raw), starts, ends)
        parts.append((starts + at, ends + at, text + row, own, np.pad(grams, (0, len(raw) - len(grams)))))
        at += len(raw)
    starts, ends, text, own, grams = (np.concatenate(x) for x in zip(*parts, strict=True))
    label = np.array([languages.index(x) for x in labels])[text]
    step, chain, n = chain_slots(text)
    first = np.flatnonzero(step == 0)
    length = np.diff(np.append(first, len(text)))
    rng = np.random.default_rng(seed)
    squares = np.full(model.weights.shape, 1e-3, np.float64)
    squares_move = np.full((k, k), 1e-3)
    for _ in range(rounds):
        order, other = rng.permutation(n), rng.permutation(n)
        for at in range(0, n, 256):
            words, places, chains = [], [], []
            for c, (a, b) in enumerate(zip(order[at:at + 256], other[at:at + 256], strict=True)):
                mine = np.arange(first[a], first[a] + length[a])
                if c % 2:
                    mine = np.concatenate([mine[:CHAIN // 2], np.arange(first[b], first[b] + length[b])[:CHAIN // 2]])
                words.append(mine)
                places.append(np.arange(len(mine)))
                chains.append(np.full(len(mine), c))
            w, s, c = np.concatenate(words), np.concatenate(places), np.concatenate(chains)
            spans = np.maximum(ends[w] - starts[w] - 2, 0)
            owner = np.repeat(np.arange(len(w)), spans)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans)
            features = np.concatenate([own[w].ravel(), grams[starts[w][owner] + inside]])
            of = np.concatenate([np.repeat(np.arange(len(w)), own.shape[1]), owner])
            value = np.concatenate([np.ones(own[w].size), 1.0 / spans[owner]])
            scores = np.stack([np.bincount(of, model.weights[features, j] * value, len(w)) for j in range(k)], 1)
            found, pairs = forward_backward(scores, s, c, int(c[-1]) + 1, model.transitions)
            error = -found
            error[np.arange(len(w)), label[w]] += 1.0
            used, slot = np.unique(features, return_inverse=True)
            step_w = np.stack([np.bincount(slot, error[of, j] * value, len(used)) for j in range(k)], 1) / 256
            squares[used] += step_w ** 2
            model.weights[used] += (rate * step_w / np.sqrt(squares[used])).astype(np.float32)
            next_to = np.flatnonzero((c[1:] == c[:-1]))
            seen = np.bincount(label[w][next_to] * k + label[w][next_to + 1], minlength=k * k).reshape(k, k)
            step_m = (seen - pairs) / 256
            squares_move += step_m ** 2
            model.transitions[:] += rate * step_m / np.sqrt(squares_move)
    return model


def training_sample(labelled: DataFrame, per_language: int) -> tuple[list[bytes], list[str]]:
    """Up to ``per_language`` whole texts of each language, the first by a hash of the text."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = (labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language)
            .select("lang", F.encode("text", "UTF-8").alias("text")).collect())
    rows = sorted((r["lang"], bytes(r["text"])) for r in rows)
    return [t for _, t in rows], [lang for lang, _ in rows]


def has_letters(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold a letter of any script."""
    lettered = np.diff(np.concatenate(([0], np.cumsum(tb.ASCII_LETTERS[raw])))[offsets]) > 0
    for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
        lettered[i] = any(map(str.isalpha, raw[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return lettered


def word_languages(model: LanguageModel, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Probability of each language for every word."""
    step, chain, chains = chain_slots(text)
    return forward_backward(emissions(model.weights, tb.lower_latin(raw), starts, ends), step, chain, chains, model.transitions)[0]


def languages_of(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text of a binary column."""
    names, scores = [], []
    for _, raw, offsets in tb.text_slices(column):
        n = len(offsets) - 1
        starts, ends, text = tb.find_words(raw, offsets)
        lettered = has_letters(raw, offsets)
        if len(starts) and model.languages:
            each = word_languages(model, raw, starts, ends, text)
            total = np.stack([tb.count_per_text(text, n, each[:, j]) for j in range(each.shape[1])], 1)
            share = total / np.maximum(tb.count_per_text(text, n), 1)[:, None]
        else:
            share, lettered = np.zeros((n, 1)), np.zeros(n, bool)
        best = share.argmax(1)
        names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
        scores.append(np.where(lettered, share[np.arange(n), best], 0.0))
    return names, np.clip(np.concatenate(scores or [np.zeros(0)]), 0.0, 1.0)


def language_runs(model: LanguageModel, column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of words of one language in a binary column: row, first and last byte, language number and mean probability."""
    for row, raw, offsets in tb.text_slices(column):
        starts, ends, text = tb.find_words(raw, offsets)
        if not len(starts) or not model.languages:
            continue
        each = word_languages(model, raw, starts, ends, text)
        label = each.argmax(1)
        first = np.flatnonzero(np.concatenate(([True], (np.diff(label) != 0) | (np.diff(text) != 0))))
        size = np.diff(np.append(first, len(label)))
        mean = np.add.reduceat(each.max(1), first) / size
        known = has_letters(raw, offsets)[text[first]]
        base = offsets[text[first]]
        yield tuple(c[known] for c in (row + text[first], starts[first] - base, ends[first + size - 1] - base, label[first], mean))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id, and those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_on(documents: DataFrame, per_language: int = 250) -> LanguageModel:
    """Fit the model on a bounded sample of the documents that aren't held out."""
    return fit_languages(*training_sample(documents.filter(~held_out(F.col("doc_id"))), per_language))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document.

    ``documents`` needs doc_id and text; other columns are ignored. A null text, or one without a letter, is ``und``
    with score 0, as is every text when the model knows no language. Repeated rows are judged each; an empty table
    gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            names, scores = languages_of(known, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"),
                                              pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "held_out", "lang_pred", "score"])

    given = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary"))
    schema = T.StructType([given.schema["doc_id"], given.schema["held_out"], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return given.mapInArrow(judge, schema)


def language_spans(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The parts of every document by language: doc_id, start, end, lang and probability, a row for each run of words.

    ``start`` and ``end`` are places in the UTF-8 bytes of the text, ``probability`` is the mean over the run's words. Both
    these runs and the language of a whole document come from the same word probabilities. Texts that are ``und`` have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            for row, start, end, lang, mean in language_runs(known, batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row)), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
                    pa.array([known.languages[k] for k in lang], pa.string()), pa.array(mean, pa.float64())],
                    ["doc_id", "start", "end", "lang", "probability"])

    given = documents.select("doc_id", F.col("text").cast("binary"))
    return given.mapInArrow(label, T.StructType([
        given.schema["doc_id"], T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("lang", T.StringType()), T.StructField("probability", T.DoubleType())]))


def keep_identified(documents: DataFrame, model: LanguageModel, least_score: float = 0.3) -> DataFrame:
    """The documents whose language is known with at least ``least_score``, all columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        for batch in batches:
            names, scores = languages_of(known, batch.column(batch.schema.get_field_index("text")))
            yield batch.filter(pa.array((np.array(names, object) != UNKNOWN) & (scores >= least_score)))

    return documents.mapInArrow(keep, documents.schema)
