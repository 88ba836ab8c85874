"""Near-duplicate links against a comparison of all pairs."""

import random
import re

from clicktrail.llm import ngram_join
from clicktrail.llm.ngram_join import link_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, words):
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")]
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(docs, percent, words):
    sets = {i: shingles(t, words) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts(seed, groups=25):
    """Texts invented for the test: originals, copies with few or many edits, and odd rows."""
    rng = random.Random(seed)
    texts = [None, "", "  \t", "One", "one", "one two three", "ONE two\nthree", "É two", "é two"]
    for _ in range(groups):
        words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.choice((6, 9, 15, 40, 150, 700)))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            edited = list(words)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                at = rng.randrange(len(edited))
                edited[at : at + rng.randint(0, 2)] = [f"w{rng.randint(0, 99)}"]
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_links_equal_all_pairs(spark):
    for seed, percent, words in ((1, 85, 4), (2, 80, 5), (3, 60, 2)):
        docs = made_up_texts(seed)
        frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component_id string")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(frame, percent / 100, words).collect()}
        assert got == brute_force(docs, percent, words)


def test_large_group_of_near_copies(spark):
    """Each copy is close to the original but not always to the other copies."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join("x" if rng.random() < 0.02 else w for w in words) for _ in range(60)]
    docs = list(enumerate([*texts, " ".join(words)]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == brute_force(docs, 80, 5)


def test_crowd_far_from_its_original(spark):
    """Most copies are too far from the original, but some of them are close to each other."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words)]
    for family in range(25):
        copy = [f"f{family}" if rng.random() < 0.05 else w for w in words]
        for _ in range(3):
            texts.append(" ".join(f"y{rng.randint(0, 9)}" if rng.random() < 0.015 else w for w in copy if rng.random() > 0.004))
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    for percent, size in ((85, 4), (80, 5)):
        got = link_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), percent / 100, size).collect()
        want = brute_force(docs, percent, size)
        assert 5 < len({c for _, c in want.values()}) < 70
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_empty_table(spark):
    assert link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_repeated_ids_lose_no_link(spark):
    """Two texts that share an id are told apart, and each keeps its own links."""
    text = lambda start: " ".join(f"w{i}" for i in range(start, start + 100))
    rows = [(4, text(0)), (4, text(500)), (7, text(0) + " end"), (9, text(500) + " end"), (2, text(900)), (2, text(900))]
    got = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (2, 2), (4, 4), (4, 4), (7, 4), (9, 4)]


def test_pairs_that_share_too_little_are_not_compared(spark):
    """Sets around one centre that have 81 of 100 features in common are too different for 0.8."""
    sets = [(i, [*range(81), *range(1000 * i + 1000, 1000 * i + 1019)]) for i in range(20)]
    sets += [(50, [*range(81), *range(500, 519)]), (51, [*range(81), *range(500, 515), *range(600, 604)])]
    crowd = spark.createDataFrame([(99, i, i, True) for i, _ in sets], "center long, doc_id long, component long, far boolean")
    found = ngram_join._pairs_by_rare_features(crowd, spark.createDataFrame(sets, "doc_id long, features array<long>"), 0.8)
    assert list(map(tuple, found.collect())) == [(50, 51)]


def test_marks_of_the_same_documents_count_once(spark, monkeypatch):
    """Two long copies share hundreds of marks, which all name the same pair."""
    rows, save = {}, ngram_join.saved

    def counted(df, name):
        table = save(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(ngram_join, "saved", counted)
    text = " ".join(f"w{i}" for i in range(900))
    got = link_near_duplicates(spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == [1, 1] and rows["shared-marks"] == 2
