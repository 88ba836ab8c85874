"""Language labels: held-out accuracy, switches, and the field against a sum over all paths."""

import itertools
import random

import numpy as np
import pyarrow as pa

from clicktrail.llm import language

# Invented words of three made-up languages.
PARTS = {"aa": ["ki", "ra", "mo", "tu"], "bb": ["sch", "ung", "ber", "ein"], "cc": ["éau", "oir", "lle", "ça"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    scores, steps = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    for length in (1, 3, 4):
        want, moves = np.zeros((length, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=length):
            value = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(steps[a, b] for a, b in itertools.pairwise(path)))
            want[np.arange(length), path] += value
            for step in itertools.pairwise(path):
                moves[step] += value
        got, expected = language.forward_backward(scores, np.array([length]), steps)
        assert np.allclose(got[0, :length], want / want.sum(1, keepdims=True))
        assert np.allclose(expected, moves / want[0].sum())


def test_held_out_texts_and_switches(spark):
    rng = random.Random(1)
    made = [(i, text(rng, lang, rng.randint(3, 200)), lang) for i, lang in enumerate(list(PARTS) * 80)]
    model = language.fit(spark.createDataFrame(made[:150], "doc_id long, text string, lang string"))
    odd = [(900, None), (901, ""), (902, "12 — ١٢ !"), (903, text(rng, "bb", 30).upper()), (904, text(rng, "aa", 40) + " 1. " + text(rng, "cc", 30))]
    frame = spark.createDataFrame([(*r[:2], 5) for r in [*made[150:], *odd]], "doc_id long, text string, score int")
    rows = {r.doc_id: r for r in language.identify(frame, model, runs=True).collect()}
    right = [rows[i].lang_pred == lang for i, _, lang in made[150:]]
    assert np.mean(right) >= 0.97
    assert [(rows[i].lang_pred, rows[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert rows[903].lang_pred == "bb"
    assert [(r.lang, r.words) for r in rows[904].lang_runs] == [("aa", 40), ("cc", 30)]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit(empty) is None
    assert language.identify(empty, None).collect() == []


def test_a_task_learns_the_model(spark, monkeypatch):
    """The calling process keeps its memory for other work."""
    monkeypatch.setattr(language, "train", None)
    model = language.fit(spark.createDataFrame([(1, "kira motu", "aa"), (2, "schung berein", "bb")], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]


def test_training_words_take_memory_for_some_texts_at_a_time(monkeypatch):
    rng = random.Random(4)
    texts = [text(rng, rng.choice("abc") * 2, rng.randint(1, 9)) for _ in range(50)]
    whole, sizes, once = language.words_of(pa.array(texts)), [], language.words_of
    monkeypatch.setattr(language, "words_of", lambda part: sizes.append(len(part)) or once(part))
    words = language.words_in_parts(texts, size=7)
    assert max(sizes) == 8
    assert (words.first == whole.first).all() and (words.hashes == whole.hashes).all()
    for (feature, begin), (same, start) in zip(words.features, whole.features, strict=True):
        assert (feature == same).all() and (begin == start).all()
