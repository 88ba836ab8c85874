"""A Merkle tree over all rows of a dataset, which proves single rows later.

Each group of rows (for example a source) has a tree of its own, and the trees'
tops are the leaves of one tree above them.  A node is the hash of up to ``RUN``
nodes in a row, written as hex digits.

Rows are numbered within their group and gathered in aligned blocks.  A block
keeps a level of its nodes as one string of fixed-width digests: substrings hash
to the parents, and what stands before and after a node in its run is its part of
the proof.  The tops of all blocks are numbered rows again, so the same step
repeats, a few times whatever the size of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.store import in_slices, saved, with_rows

# Nodes below one parent, and nodes in a block: two levels.
RUN = 16
BLOCK = RUN * RUN
DIGITS = 64


def record_hash(columns: Sequence[Column]) -> Column:
    """Hash of a record: each value as ``length:value`` in UTF-8 bytes, NULL as ``-``."""
    text = [column.cast("string") for column in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*sized), 256)


def proof_hash(proof: Column) -> Column:
    """Hash of all sibling digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def manifest(leaves: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """The columns of ``leaves`` with ``subroot``, ``root`` and ``proof`` of every row.

    ``leaves`` has a digest in ``leaf``, a text column ``group`` and columns to
    ``order`` a group's rows by; it should be narrow, as its rows are shuffled.
    Rows that tie are ordered by their leaves, so equal rows may swap places
    without any effect.  Groups are ordered by their text in UTF-8 bytes, NULL first.
    ``proof`` lists for each level the digests ``left`` and ``right`` of the node.
    A single row is its own root, with an empty proof; no rows give no rows.
    """
    rows = leaves.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)]).alias("place"),
        F.col("leaf").alias("digest"),
        F.struct(*[F.col(c) for c in leaves.columns]).alias("item"),
    )
    levels, tops = _climb(_numbered(rows))
    trees = tops.select(F.lit("").alias("tree"), F.struct("tree").alias("place"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("item"))
    upper, root = _climb(_numbered(trees))
    above = _descend(upper, root.select("tree", F.lit(0).cast("long").alias("pos"), F.struct(F.col("digest").alias("root")).alias("top"), _no_proof().alias("proof")))
    above = above.select("item.tree", F.lit(0).cast("long").alias("pos"), F.struct("item.subroot", "top.root").alias("top"), "proof")
    return _descend(levels, saved(above, "subroots")).select("item.*", "top.*", "proof")


def _no_proof() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows with their position in their tree, from 0, and the tree's number ``n`` of rows."""
    rows = in_slices(rows, "tree", "place", "digest")
    own = Window.partitionBy("tree")
    earlier = own.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("tree", "slice").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.select("tree", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(own).alias("n"))
    within = F.row_number().over(Window.partitionBy("slice", "tree").orderBy("place", "digest"))
    numbered = with_rows(rows.withColumn("within", within), saved(counts, "slice-counts"), ["tree", "slice"])
    return numbered.select("tree", "n", (F.col("before") + F.col("within") - 1).alias("pos"), "digest", "item")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every pass, the lowest first, and each tree's top digest."""
    passes = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("pos", "digest", "item")))
        blocks = nodes.groupBy("tree", "n", F.expr(f"pos div {BLOCK}").alias("block")).agg(members.alias("members"))
        level = F.array_join("members.digest", "")
        starts = F.sequence(F.lit(0), F.expr(f"cast((size(members) - 1) div {RUN} as int)"))
        blocks = blocks.withColumn("level", level).withColumn(
            "runs", F.transform(starts, lambda i: F.substring(F.col("level"), i * (RUN * DIGITS) + 1, F.lit(RUN * DIGITS)))
        )
        blocks = blocks.withColumn("parents", F.array_join(F.transform("runs", lambda run: F.sha2(run, 256)), ""))
        top = F.when(F.col("n") == 1, F.col("level")).when(F.col("n") <= RUN, F.col("parents")).otherwise(F.sha2("parents", 256))
        blocks = saved(blocks.withColumn("top", top).drop("level"), "manifest-blocks")
        passes.append(blocks)
        nodes = blocks.select("tree", F.expr(f"(n - 1) div {BLOCK} + 1").alias("n"), F.col("block").alias("pos"), F.col("top").alias("digest"), F.struct("block").alias("item"))
        if nodes.where("n > 1").isEmpty():
            return passes, nodes.select("tree", "digest")


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Hand down tops and proofs from the trees (``tree, pos, top, proof``) to the rows."""

    def around(text: Column, place: Column) -> Column:
        left, right = F.substring(text, F.lit(1), place * DIGITS), F.substring(text, (place + 1) * DIGITS + 1, F.lit(RUN * DIGITS))
        return F.struct(left.alias("left"), right.alias("right"))

    def member(m: Column, i: Column) -> Column:
        run = F.floor(i / RUN).cast("int")
        first, second = around(F.get("runs", run), i % RUN), around(F.col("parents"), run)
        own = F.when(F.col("n") == 1, _no_proof()).when(F.col("n") <= RUN, F.array(first)).otherwise(F.array(first, second))
        return F.struct(m["pos"].alias("pos"), m["item"].alias("item"), F.concat(own, F.col("proof")).alias("proof"))

    for blocks in reversed(passes):
        joined = blocks.join(above.select("tree", F.col("pos").alias("block"), "top", "proof").withColumnRenamed("top", "trunk"), ["tree", "block"])
        above = joined.select("tree", F.col("trunk").alias("top"), F.inline(F.transform("members", member)))
    return above
