"""Dataset manifests against a plain tree that keeps every node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clicktrail.llm import dataset_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Top of a list of digests, and each one's siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            proofs[i] += [n for j, n in enumerate(nodes[start : start + 16], start) if j != place]
            at[i] = place // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def check(spark, sizes):
    """``sizes`` says how many rows each source has."""
    rows = [(i, source, f"text {source} {i}") for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", dataset_manifest.record_hash([F.col("doc_id"), F.col("text")]).alias("leaf"))
    found = dataset_manifest.manifest(leaves, "source", ["doc_id"])
    found = found.withColumn("hash", dataset_manifest.proof_hash(F.col("proof"))).withColumn("fold", dataset_manifest.folded(F.col("leaf"), F.col("proof")))
    got = {(r.source, r.doc_id): r for r in found.collect()}
    assert len(got) == len(rows)
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        texts = [f"text {source} {i}" for i in range(sizes[source])]
        trees[source] = plain_tree([sha(f"{len(str(i))}:{i}", f"{len(t.encode())}:{t}") for i, t in enumerate(texts)])
    root, above = plain_tree([trees[s][0] for s in sources])
    for source, rest in zip(sources, above):
        for i, proof in enumerate(trees[source][1]):
            row = got[source, i]
            assert (row.subroot, row.root, row.fold, row.hash) == (trees[source][0], root, root, sha(*proof, *rest))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "": 17, "a": 16, "é": 257, "z": 5}, {f"s{i}": 2 for i in range(20)} | {"big": 4353}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    check(spark, sizes)


def test_no_rows_and_values_that_run_together(spark):
    none = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert dataset_manifest.manifest(none, "source", ["doc_id"]).count() == 0
    pairs = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("-", "c"), ("", "c")], "x string, y string")
    assert pairs.select(dataset_manifest.record_hash([F.col("x"), F.col("y")])).distinct().count() == 5


def test_repeated_rows_and_clashing_names(spark):
    rows = [(1, "a", "x", 0), (1, "a", "x", 0), (1, "a", "y", 1)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, n int")
    found = dataset_manifest.manifest(leaves, "source", ["doc_id"]).collect()
    assert sorted(r.leaf for r in found) == ["x", "x", "y"] and {r.root for r in found} == {sha("x", "x", "y")}
