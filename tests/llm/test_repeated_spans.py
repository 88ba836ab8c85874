"""Removed passages against a plain search over all runs of words."""

import random
import re

from clicktrail.llm.repeated_spans import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, window):
    first = {}
    words = {i: WORD.findall(t or "") for i, t in docs}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    out = {}
    for i, found in words.items():
        keep = [True] * len(found)
        for at in range(len(found) - window + 1):
            if first[tuple(found[at : at + window])] < i:
                keep[at : at + window] = [False] * window
        out[i] = (len(found), keep.count(False), " ".join(w for w, k in zip(found, keep) if k))
    return out


def made_up_texts(seed):
    """Texts invented for the test: shared passages in different surroundings, copies, loops and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["é", "and", "or", "not"]) + str(rng.randint(0, 40))
    passages = [[word() for _ in range(rng.choice((30, 49, 50, 51, 75, 200)))] for _ in range(8)]
    texts = [None, "", " \n", "one", "same " * 120, "same " * 200 + "end", " ".join(passages[4]), " ".join(passages[4])]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += [word() for _ in range(rng.randint(0, 60))]
            passage = rng.choice(passages)
            parts += passage[rng.choice((0, 0, 3)) : rng.choice((len(passage), len(passage), 60))]
        texts.append(rng.choice((" ", "\n", " \t ")).join(parts))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_removed_words_equal_plain_search(spark):
    docs = made_up_texts(3)
    frame = spark.createDataFrame([(t, i, 7) for i, t in docs], "text string, doc_id long, n_words int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in remove_repeats(frame, one_space=True).collect()}
    assert got == brute_force(docs, 50)


def test_original_white_space_stays(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    docs = [(1, f"a\n{passage} b"), (2, f"c\n\nd {passage}  e\tf\n")]
    got = {r.doc_id: r.text for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: docs[0][1], 2: "c\n\nd e\tf\n"}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_that_share_an_id_lose_only_what_repeats(spark):
    """Made-up rows: a document loaded twice, another text under its id, and one without an id."""
    passage = lambda letter: " ".join(f"{letter}{i}" for i in range(60))
    rows = [(1, passage("a")), (2, passage("b")), (2, passage("a") + " x"), (2, passage("b")), (None, passage("c")), (3, passage("c") + " y")]
    cut = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), one_space=True)
    assert cut.columns == ["doc_id", "text", "n_words", "n_removed"]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in cut.collect())
    assert got == [(0, 60, 0, passage("c")), (1, 60, 0, passage("a")), (2, 60, 0, passage("b")), (2, 60, 60, ""), (2, 61, 60, "x"), (3, 61, 60, "y")]
