"""Language of words and documents by a linear-chain conditional random field.

Each word has features: the hashed starts and ends of the word, its runs of two
and three bytes, and the word itself if it is in the lexicon of frequent words.
Learned transitions say how likely the language changes from one word to the
next.  Forward-backward gives each word's probability for every language, also
in texts that switch between languages, and a document's share of a language is
the mean over its words.

A text is labelled in chains of up to ``CHAIN`` words.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.spans import chunks, mix, ranges, symbols_of, word_hashes, word_spans
from clicktrail.llm.store import schema_with

UNKNOWN = "und"
CHAIN = 64

# The training sample: labelled texts of each language, and characters of each.
SAMPLE_TEXTS = 600
SAMPLE_CHARS = 1500
# Frequent words of each language that have a feature of their own.
LEXICON = 400
HASHED = 1 << 16

NO_LETTER = np.ones(256, bool)
NO_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = False
LETTER = regex.compile(r"\p{L}")


@dataclass
class Words:
    """Letter words of several texts and their hashed features."""

    first: np.ndarray
    hashes: np.ndarray
    features: list[tuple[np.ndarray, np.ndarray]]  # (feature, words' first feature) for each kind


def words_of(texts: pa.Array) -> Words:
    data, offsets = symbols_of(pc.utf8_lower(pc.fill_null(texts, "")))
    starts, ends, first = word_spans(data, offsets, NO_LETTER)
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint64)
    grams = [padded[:-2] | padded[1:-1] << np.uint64(8)]
    grams.append(grams[0][:-1] | padded[2:-1] << np.uint64(16))
    size = ends - starts
    hashed = lambda values, kind: (mix(values + np.uint64(kind << 32)) % np.uint64(HASHED)).astype(np.int64)
    features = []
    for n, values in zip((2, 3), grams):
        counts = np.maximum(size - n + 1, 0)
        features.append((hashed(values, n)[ranges(starts, counts)], np.cumsum(counts) - counts))
    one = np.arange(len(starts))
    for n, values in zip((2, 3), grams):
        fits = size >= n
        for kind, at in ((10, starts), (20, np.maximum(ends - n, 0))):
            features.append((hashed(np.where(fits, values[at], padded[at]), kind + n), one))
    return Words(first, word_hashes(data, starts, ends), features)


def words_in_parts(texts: list[str], size: int = 200) -> Words:
    """``words_of`` for many texts, some at a time, so that little more than the features takes memory."""
    first, hashes, joined = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)], []
    for at in range(0, len(texts), size):
        # Features of short words reach into the text before.
        lead = min(at, 1)
        part = words_of(pa.array(texts[at - lead : at + size], pa.string()))
        skip = part.first[lead]
        first.append(part.first[lead + 1 :] - skip + first[-1][-1])
        hashes.append(part.hashes[skip:])
        joined = joined or [([], []) for _ in part.features]
        for (features, begins), (feature, begin) in zip(joined, part.features):
            start = np.append(begin, len(feature))[skip]
            begins.append((begin[skip:] - start + sum(map(len, features))).astype(np.int32))
            features.append(feature[start:].astype(np.int32))
    return Words(np.concatenate(first), np.concatenate(hashes), [(np.concatenate(x), np.concatenate(y)) for x, y in joined])


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray  # sorted word hashes; word i has feature HASHED + i
    weights: np.ndarray  # feature by language; the last feature is always zero
    steps: np.ndarray  # log score of going from one language to another

    def lexical(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.lexicon, hashes)
        found = np.append(self.lexicon, np.uint64(0))[at] == hashes
        return np.where(found & (at < len(self.lexicon)), HASHED + at, len(self.weights) - 1)

    def scores(self, words: Words) -> np.ndarray:
        """Log score of every word for every language."""
        total = self.weights[self.lexical(words.hashes)].astype(np.float64)
        for feature, begin in words.features:
            if len(feature) == len(begin):
                total += self.weights[feature]
            else:
                sums = np.zeros((len(feature) + 1, total.shape[1]))
                np.cumsum(self.weights[feature], axis=0, out=sums[1:])
                total += sums[np.append(begin[1:], len(feature))] - sums[begin]
        return total

    def label(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of every language for every word."""
        out = np.zeros_like(scores)
        n_words = np.diff(first)
        n_chains = -(-n_words // CHAIN)
        begin = ranges(np.zeros(len(n_chains), np.int64), n_chains) * CHAIN + np.repeat(first[:-1], n_chains)
        length = np.minimum(np.repeat(first[1:], n_chains) - begin, CHAIN)
        for low, high in ((0, 4), (4, 16), (16, CHAIN)):
            own = (length > low) & (length <= high)
            if own.any():
                at = np.minimum(begin[own, None] + np.arange(high), len(scores) - 1)
                inside = np.arange(high) < length[own, None]
                out[at[inside]] = forward_backward(scores[at], length[own], self.steps)[0][inside]
        return out


def forward_backward(scores: np.ndarray, length: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of every position of all chains, and the expected transitions."""
    n, size, k = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    go = np.exp(steps - steps.max())
    ahead, back = np.empty((size, n, k)), np.ones((size, n, k))
    ahead[0] = local[:, 0]
    for t in range(size):
        if t:
            ahead[t] = (ahead[t - 1] @ go) * local[:, t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    for t in range(size - 2, -1, -1):
        value = (back[t + 1] * local[:, t + 1]) @ go.T
        value /= value.sum(1, keepdims=True)
        back[t] = np.where((t + 1 < length)[:, None], value, 1.0)
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    # Summed over all positions at once, without a table of language pairs for each.
    here, after = ahead[:-1], back[1:] * local.transpose(1, 0, 2)[1:]
    weight = (np.arange(1, size)[:, None] < length) / ((here @ go) * after).sum(2)
    return both.transpose(1, 0, 2), go * np.tensordot(here * weight[:, :, None], after, ((0, 1), (0, 1)))


def train(texts: list[str], languages: list[str], rounds: int = 6, rate: float = 0.5, seed: int = 3) -> Model:
    """Fit the field to labelled texts.

    Chains are put together from stretches of different texts, so that the
    transitions are learned from text that does switch.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    words = words_in_parts(texts)
    truth = np.repeat([names.index(x) for x in languages], np.diff(words.first))
    lexicon: set[int] = set()
    for k in range(len(names)):
        values, counts = np.unique(words.hashes[truth == k], return_counts=True)
        lexicon.update(values[np.argsort(-counts, kind="stable")[:LEXICON]].tolist())
    known = np.array(sorted(lexicon), np.uint64)
    model = Model(names, known, np.zeros((HASHED + len(known) + 1, len(names)), np.float32), np.zeros((len(names), len(names))))
    # Stretches of 8 to 64 words of one text each, in random order.
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    cut = np.flatnonzero(np.diff(owner, prepend=-1) | (rng.random(len(owner)) < 1 / 40))
    stretches = np.split(np.arange(len(owner)), cut[1:]) if len(cut) else []
    squares, step_squares = np.full(model.weights.shape, 1e-6), np.full(model.steps.shape, 1e-6)
    kinds = [(model.lexical(words.hashes), np.arange(len(truth))), *words.features]
    for _ in range(rounds):
        order = [stretches[i] for i in rng.permutation(len(stretches))]
        order = np.concatenate(order) if order else np.zeros(0, np.int64)
        for start in range(0, len(order), CHAIN * 256):
            part = order[start : start + CHAIN * 256]
            size = min(CHAIN, len(part))
            part = part[: len(part) // size * size].reshape(-1, size)
            chosen = part.ravel()
            lists = []
            for feature, begin in kinds:
                counts = np.diff(np.append(begin, len(feature)))[chosen]
                lists.append((feature[ranges(begin[chosen], counts)], np.repeat(np.arange(len(chosen)), counts)))
            feature, word = (np.concatenate(x) for x in zip(*lists))
            scores = np.stack([np.bincount(word, model.weights[feature, k], len(chosen)) for k in range(len(names))], 1)
            expected, moves = forward_backward(scores.reshape(*part.shape, -1), np.full(len(part), size), model.steps)
            error = -expected.reshape(-1, len(names))
            error[np.arange(len(chosen)), truth[chosen]] += 1
            slope = np.stack([np.bincount(feature, error[word, k], len(model.weights)) for k in range(len(names))], 1) / len(chosen)
            slope[-1] = 0
            squares += slope**2
            model.weights += (rate * slope / np.sqrt(squares)).astype(np.float32)
            real = np.zeros_like(moves)
            np.add.at(real, (truth[part[:, :-1]], truth[part[:, 1:]]), 1)
            slope = (real - moves) / len(chosen)
            step_squares += slope**2
            model.steps += rate * slope / np.sqrt(step_squares)
    return model


def fit(labelled: DataFrame) -> Model | None:
    """Train on a bounded sample of the rows with ``text`` and ``lang``.

    The sample has about ``SAMPLE_TEXTS`` texts of each language, of each its
    first ``SAMPLE_CHARS`` characters.  None if there is nothing to learn from.
    One task learns from it, and only the model comes back.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == k, SAMPLE_TEXTS / n) for k, n in counts.items()])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.where(draw < share).select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text"), "lang")
    learned = sample.limit(2 * SAMPLE_TEXTS * len(counts)).coalesce(1).mapInArrow(_learn, "model binary").collect()
    return pickle.loads(learned[0].model) if learned else None


def _learn(batches):
    rows = sorted((r["text"], r["lang"]) for batch in batches for r in batch.to_pylist() if LETTER.search(r["text"]))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train([r[0] for r in rows], [r[1] for r in rows]))])], ["model"])


def identify(docs: DataFrame, model: Model | None, runs: bool = False) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, the share of that language.

    A text that is NULL or has no letter is ``und`` with score 0.  With ``runs``
    there is also ``lang_runs``: stretches of words of one language, as
    ``(lang, words)``, in order.  Columns of these names are replaced.
    """
    added = ["lang_pred", "score", *(["lang_runs"] if runs else [])]
    docs = docs.select(*[c for c in docs.columns if c not in added])
    schema = schema_with(docs, "lang_pred string, score double" + ", lang_runs array<struct<lang:string,words:int>>" * runs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(lambda batches: _identify(batches, shared.value, runs), schema)


def _identify(batches, model, runs):
    for batch in chunks(batches):
        texts = batch.column("text")
        words = words_of(texts)
        n = np.diff(words.first)
        named, score = np.full(len(n), UNKNOWN, object), np.zeros(len(n))
        found = np.zeros((0, 1))
        if model is not None and len(words.hashes):
            found = model.label(model.scores(words), words.first)
            sums = np.zeros((len(found) + 1, found.shape[1]))
            np.cumsum(found, axis=0, out=sums[1:])
            share = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(n, 1)[:, None]
            # Bytes beyond ASCII need not be letters.
            real = np.array([c > 0 and LETTER.search(t) is not None for c, t in zip(n, texts.to_pylist())], bool)
            named = np.where(real, np.array(model.languages, object)[share.argmax(1)], UNKNOWN)
            score = np.where(real, np.clip(share.max(1), 0, 1), 0.0)
        columns = [*batch.columns, pa.array(named, pa.string()), pa.array(score)]
        names = [*batch.schema.names, "lang_pred", "score"]
        if runs:
            best = found.argmax(1) if len(found) else np.zeros(0, np.int64)
            lists = []
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                own = best[a:b] if named[i] != UNKNOWN else best[:0]
                edges = np.flatnonzero(np.diff(own, prepend=-1))
                lists.append([{"lang": model.languages[own[e]], "words": int(s)} for e, s in zip(edges, np.diff(np.append(edges, len(own))))])
            columns.append(pa.array(lists, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))))
            names.append("lang_runs")
        yield pa.RecordBatch.from_arrays(columns, names)
