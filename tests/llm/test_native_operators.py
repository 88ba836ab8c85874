"""Shards, fingerprints and URL verdicts against plain versions on invented rows."""

import hashlib
import zlib

from pyspark.sql import functions as F

from clicktrail.llm import host_reputation as hr
from clicktrail.llm import merkle, sharding

TEXTS = [None, "", "é" * 90, "One. Two, three.\nFour\n\nFive. ", "x", "x", "A b. " * 400, "A b. " * 400, "Z\n" * 50]


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i * 7 - 3, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, size string")


def test_shards_are_contiguous_and_even(spark):
    texts = [*TEXTS, *["word " * (i % 50) for i in range(500)]]
    rows = sorted(sharding.balanced_shards(frame(spark, texts), 16).collect())
    assert [r.doc_id for r in rows] == [i * 7 - 3 for i in range(len(texts))]
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((t or "").encode()) for t in texts]
    shards = [r.shard for r in rows]
    assert shards == sorted(shards) and set(shards) <= set(range(16))
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(16)]
    assert max(abs(s - sum(sizes) / 16) for s in sizes) <= max(r.size for r in rows)
    for s in set(shards):
        assert [r.slot for r in rows if r.shard == s] == list(range(shards.count(s)))


def test_edited_texts(spark):
    rows = {r.doc_id: r for r in merkle.compare_with_edits(frame(spark)).collect()}
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        row, following, cut = rows[i * 7 - 3], texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    prints = {}
    for i, text in enumerate(texts):
        prints.setdefault(rows[i * 7 - 3].fingerprint, set()).add(text)
    assert all(len(t) == 1 for t in prints.values()) and len(prints) == len(set(texts))


def test_rows_that_share_an_id_are_documents_of_their_own(spark):
    made = [(1, "one. two. "), (1, "three. four. "), (2, "five. six. "), (None, "seven. "), (2, "five. six. ")]
    rows = merkle.compare_with_edits(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in rows) == sorted((i or 0, len(t)) for i, t in made)
    assert len({r.fingerprint for r in rows}) == 4


def test_edits_of_texts_without_clauses_are_located(spark):
    words = " ".join(f"{'abcdefghijklmnopqrstuvwxyz'[i * i % 26]}{i * 7919 % 1000}" for i in range(400))
    texts = [words, "same words again " * 100, "x" * 900, "字" * 900, "One. " * 300, "Z\n" * 500]
    rows = merkle.compare_with_edits(frame(spark, texts)).collect()
    assert all(0.7 <= r.near_edited <= 0.8 for r in rows) and all(r.near_next < 0.1 for r in rows)


def test_likeness_counts_repeated_leaves_by_length(spark):
    pairs = [("a. a. a. long one. ", "a. long one. b. "), ("", ""), ("", "a"), ("a. b. ", "b. a. ")]
    both = spark.createDataFrame(pairs, "x string, y string").select(*[merkle.leaves(merkle.fingerprint(merkle.tree(F.col(c)))).alias(c) for c in "xy"])
    found = [r[0] for r in both.select(merkle.likeness(F.col("x"), F.col("y"))).collect()]
    assert found == [2 * 13 / 35, 1.0, 0.0, 1.0]


def test_resumes_after_an_insertion(spark):
    words = " ".join(f"{'abcdefghijklmnopqrstuvwxyz'[i * i % 26]}{i * 7919 % 1000}" for i in range(400))
    both = spark.createDataFrame([(words, "new " + words)], "x string, y string").select(*[merkle.leaves(merkle.fingerprint(merkle.tree(F.col(c)))).alias(c) for c in "xy"])
    assert both.select(merkle.likeness(F.col("x"), F.col("y"))).first()[0] > 0.9


def test_changed_branches_are_located(spark):
    pairs = [("a\nb. c\n\nd", "a\nb. X\n\nd"), ("a", "a"), ("a\n\nb", "a\n\nb\nc")]
    both = spark.createDataFrame(pairs, "x string, y string").select(*[merkle.fingerprint(merkle.tree(F.col(c))).alias(c) for c in "xy"])
    found = both.select(merkle.changed_paragraphs(F.col("x"), F.col("y")).alias("at")).collect()
    assert [[tuple(p) for p in r["at"]] for r in found] == [[(0, 1)], [], [(1, 0), (1, 1)]]


def test_urls(spark):
    rules = [hr.Rule(True, "com"), hr.Rule(False, "example.com", "/en/"), hr.Rule(True, "www.example.com", "/en/")]
    urls = {
        None: ("", "", None, "allow"),
        "no scheme/en/": ("", "", None, "allow"),
        "http://WWW.Example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1#/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://bad.spam.net/x://y": ("bad.spam.net", "/x://y", None, "block"),
        "http://new.spam.net?q": ("new.spam.net", "", None, "block"),
        "http://good.fine.net/": ("good.fine.net", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    labelled = [("bad.spam.net", 1)] * 60 + [("other.spam.net", 1)] * 60 + [("good.fine.net", 0)] * 300 + [(None, 1), ("x.fine.net", None)]
    rows = hr.filter_urls(pages, spark.createDataFrame(labelled, "host string, bad int"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == dict(enumerate(urls.values()))


def test_empty_tables(spark):
    empty = frame(spark).limit(0)
    assert sharding.balanced_shards(empty, 16).collect() == []
    assert merkle.compare_with_edits(empty).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string")
    assert hr.filter_urls(pages, spark.createDataFrame([], "host string, bad int"), []).collect() == []
