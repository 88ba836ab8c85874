"""Merkle-tree fingerprints of documents, with Spark's own functions only.

A text is a list of sections (ended by a blank line), a section one of
paragraphs (lines), and a paragraph one of leaves (clauses, or parts of long
ones).  A leaf's hash is taken over its text and every other hash over the hashes
below it, so the roots of two trees are equal exactly if the texts are.  The
pieces keep their white space and punctuation; joined they are the text again.

A fingerprint reads ``root:leaves``: the root hash, then the start of each leaf's
hash followed by the leaf's length, with ``.`` between paragraphs and ``/``
between sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.store import in_slices, saved, with_row_ids, with_rows

SECTION_END = r"(?<=\n\n)"
PARAGRAPH_END = r"(?<=\n)"
# Long clauses end after words with certain last letters, so that the same words
# are cut alike wherever they stand; without such a word, at the last blank in
# reach, or else at full length.
CLAUSE_END = r"(?:[.!?,;:|] |[。！？，；：、])"
LONG_END = r"(?:[.!?,;:|dnstDNST0-4\x{80}-\x{10FFFF}] |[。！？，；：、])"
LEAF = rf"(?s).{{0,9}}?{CLAUSE_END}|.{{10,30}}?{LONG_END}|.{{11,31}} |.{{1,32}}"

# Hex digits of a leaf's hash that a fingerprint shows.
LEAF_DIGITS = 8


def tree(text: Column) -> Column:
    """Hash and length of all leaves, by section and paragraph (NULL: as empty text)."""
    leaf = lambda text: F.concat(F.md5(text), F.char_length(text).cast("string"))
    leaves = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), leaf)
    paragraphs = lambda section: F.transform(F.split(section, PARAGRAPH_END), leaves)
    return F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), paragraphs)


def fingerprint(tree: Column) -> Column:
    """The fingerprint of a column of trees."""
    above = lambda hashes: F.md5(F.array_join(hashes, " "))
    root = above(F.transform(tree, lambda section: above(F.transform(section, above))))
    short = lambda paragraph: F.array_join(F.transform(paragraph, lambda leaf: F.concat(F.substring(leaf, 1, LEAF_DIGITS), F.substring(leaf, 33, 9))), " ")
    shown = F.array_join(F.transform(tree, lambda section: F.array_join(F.transform(section, short), ".")), "/")
    return F.concat(root, F.lit(":"), shown)


def leaves(fingerprint: Column) -> Column:
    """All leaves that a fingerprint shows."""
    return F.array_remove(F.split(F.substring_index(fingerprint, ":", -1), "[ ./]"), "")


def likeness(one: Column, two: Column) -> Column:
    """Share of text in leaves, given as ``leaves``, that two fingerprints have in common: 0 to 1.

    A leaf that repeats counts as often as both have it.
    """
    # A number for each leaf: its hash, length and side, from high bits to low.
    length = lambda leaf: F.substring(leaf, LEAF_DIGITS + 1, 9).cast("long")
    number = lambda leaf, side: F.shiftleft(F.xxhash64(leaf), 7).bitwiseOR(length(leaf) * 2 + side)
    numbers = [F.transform(one, lambda leaf: number(leaf, 0)), F.transform(two, lambda leaf: number(leaf, 1))]
    # In their order, each leaf of the second text takes an equal one of the first's.
    zero = F.lit(0).cast("long")
    begin = F.struct(zero.alias("leaf"), zero.alias("free"), zero.alias("common"), zero.alias("total"))

    def step(state, number):
        leaf, size, second = F.shiftright(number, 1), F.shiftright(number, 1).bitwiseAND(63), number.bitwiseAND(1) == 1
        free = F.when(state["leaf"] == leaf, state["free"]).otherwise(zero)
        return F.struct(
            leaf.alias("leaf"),
            F.when(second, F.greatest(free - 1, zero)).otherwise(free + 1).alias("free"),
            F.when(second & (free > 0), state["common"] + size).otherwise(state["common"]).alias("common"),
            (state["total"] + size).alias("total"),
        )

    return F.aggregate(F.sort_array(F.concat(*numbers)), begin, step, lambda s: F.when(s["total"] > 0, 2.0 * s["common"] / s["total"]).otherwise(1.0))


def changed_paragraphs(one: Column, two: Column) -> Column:
    """``(section, paragraph)`` numbers, from 0, whose branches differ in two fingerprints.

    Empty if the roots are equal.  Branches are compared by their place.
    """
    sections = lambda f: F.split(F.substring_index(f, ":", -1), "/")
    a, b = sections(one), sections(two)
    part = lambda array, i: F.coalesce(F.get(array, i), F.lit(""))
    longest = lambda x, y: F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)

    def in_section(s):
        x, y = F.split(part(a, s), r"\."), F.split(part(b, s), r"\.")
        places = F.filter(longest(x, y), lambda p: part(x, p) != part(y, p))
        return F.transform(places, lambda p: F.struct(s.alias("section"), p.alias("paragraph")))

    changed = F.flatten(F.transform(longest(a, b), in_section))
    return F.when(F.substring_index(one, ":", 1) == F.substring_index(two, ":", 1), F.slice(changed, 1, 0)).otherwise(changed)


def next_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, for_doc, wanted)``: whom each document follows by doc_id, the last being followed by the first.

    ``wanted`` is a quarter of the followed document's length, rounded down.
    """
    ids = in_slices(docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars")), "doc_id")
    # One row for each slice: their number is set by the session, not the data.
    last = ids.groupBy("slice").agg(F.max(F.struct("doc_id", "n_chars")).alias("last"))
    everything = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = last.select("slice", F.coalesce(F.lag("last").over(Window.orderBy("slice")), F.last("last").over(everything)).alias("earlier"))
    before = F.lag(F.struct("doc_id", "n_chars")).over(Window.partitionBy("slice").orderBy("doc_id", "n_chars"))
    followed = ids.join(F.broadcast(last), "slice").select("doc_id", F.coalesce(before, "earlier").alias("followed"))
    return saved(followed.select("doc_id", F.col("followed.doc_id").alias("for_doc"), F.floor(F.col("followed.n_chars") / 4).cast("int").alias("wanted")), "next-documents")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edit replaces the last quarter of the code points by the first as many
    of the next document, in order of doc_id; the last document takes them from
    the first.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``: the likeness to the edited
    text's and to the next document's fingerprint.  NULL counts as empty text.
    Rows with the same doc_id follow each other in any order.
    """
    docs = with_row_ids(docs).select(F.col("doc_id").alias("_id"), F.col("_row").alias("doc_id"), "text")
    texts = docs.select("_id", "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    after = with_rows(texts, next_documents(docs), "doc_id").select(F.col("for_doc").alias("doc_id"), F.left("text", "wanted").alias("head"), tree(F.col("text")).alias("next"))
    after = after.select("doc_id", "head", fingerprint(F.col("next")).alias("next_print"))
    edited = texts.join(after, "doc_id").withColumn("n_chars", F.char_length("text"))
    edited = edited.withColumn("edited", F.concat(F.expr("left(text, n_chars - cast(floor(n_chars / 4) as int))"), "head"))
    edited = edited.select(F.col("_id").alias("doc_id"), F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"), tree(F.col("text")).alias("own"), tree(F.col("edited")).alias("other"), "next_print")
    prints = edited.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("other")).alias("edited_fingerprint"), "next_print")
    listed = prints.select("*", *[leaves(F.col(c)).alias(f"_{c}") for c in ("fingerprint", "edited_fingerprint", "next_print")])
    return listed.select(
        *prints.columns[:-1],
        likeness(F.col("_fingerprint"), F.col("_edited_fingerprint")).alias("near_edited"),
        likeness(F.col("_fingerprint"), F.col("_next_print")).alias("near_next"),
    )
