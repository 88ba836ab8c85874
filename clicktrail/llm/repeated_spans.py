"""Removal of long passages that repeat across documents.

The graph of all runs of ``window`` words (each run an edge from its first to
its last ``window - 1`` words) has long unbranched paths, one for each passage.
They are compacted without ever storing all edges:

* Consecutive edges that share their smallest inner run of ``ANCHOR_WORDS``
  words form one path piece.  Equal passages are cut into equal pieces, and
  edges that are equal always lie in pieces with the same anchor.
* Anchors found in one document only are dropped: nothing repeats there.
* Where all documents agree on the piece around an anchor, the path does not
  branch and the piece is handled as a whole.
* Where documents differ around an anchor, the path branches.  The source
  coordinates of each different piece are looked up once more, and its edges
  are compared one by one.

Pieces and edges are compared by 64-bit hashes within their anchor's 64-bit
hash, so two different runs would have to agree in both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.spans import chunks, ranges, running_hash, span_hash, symbols_of, word_hashes, word_spans
from clicktrail.llm.store import saved, schema_with, with_row_ids, with_rows

WINDOW_WORDS = 50
ANCHOR_WORDS = 20


def path_pieces(texts: pa.Array, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of all texts: text number, anchor hash, piece hash, first word, edges.

    The first word is counted within its text.
    """
    data, offsets = symbols_of(texts)
    starts, ends, first = word_spans(data, offsets)
    running = running_hash(word_hashes(data, starts, ends))
    edges = np.maximum(np.diff(first) - window + 1, 0)
    at = ranges(first[:-1], edges)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    begin = np.arange(len(starts) - anchor + 1)
    lowest, reach = span_hash(running, begin, begin + anchor), 1
    inner = window - anchor + 1
    while reach * 2 <= inner:
        lowest, reach = np.minimum(lowest[:-reach], lowest[reach:]), reach * 2
    if reach < inner:
        lowest = np.minimum(lowest[: len(lowest) - (inner - reach)], lowest[inner - reach :])
    mark, text = lowest[at], np.repeat(np.arange(len(edges)), edges)
    new = np.ones(len(at), bool)
    new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
    new = np.flatnonzero(new)
    counts = np.diff(np.append(new, len(at)))
    piece = span_hash(running, at[new], at[new] + counts - 1 + window)
    return text[new], mark[new].view(np.int64), piece.view(np.int64), at[new] - first[text[new]], counts


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, spans)``: words that repeat a passage of a smaller doc_id.

    Covers every run of ``window`` consecutive words that also starts in a
    document with a smaller doc_id.  ``spans`` lists word positions ``from`` and
    ``to`` (exclusive), which may overlap.  Documents without any are left out.
    doc_id must not repeat.
    """
    docs = docs.select("doc_id", "text")
    pieces = saved(
        docs.mapInArrow(lambda batches: _pieces(batches, window, anchor), "anchor long, piece long, doc_id long, word int, edges int"), "path-pieces"
    )
    seen = pieces.groupBy("anchor").agg(*[f(c).alias(f"{n}_{c}") for c in ("doc_id", "piece") for n, f in (("low", F.min), ("high", F.max))])
    seen = seen.where("low_doc_id < high_doc_id").select("anchor", (F.col("low_piece") < F.col("high_piece")).alias("branches"))
    pieces = saved(pieces.join(seen, "anchor"), "repeated-pieces")
    first = pieces.groupBy("anchor", "piece").agg(F.min("doc_id").alias("first_doc"))
    pieces = saved(pieces.join(first, ["anchor", "piece"]), "compact-paths")
    whole = pieces.where("doc_id > first_doc").select("doc_id", "word", "edges")

    sources = pieces.where("doc_id = first_doc and branches").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "word", "edges")).alias("at"))
    sources = saved(sources, "branch-sources")
    single = saved(
        with_rows(docs, sources, "doc_id", weight="size(at)").mapInArrow(lambda batches: _edges(batches, window), "anchor long, edge long, doc_id long, word int"),
        "branch-edges",
    )
    earliest = single.groupBy("anchor", "edge").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    single = single.join(earliest, ["anchor", "edge"]).where("doc_id > first_doc").select("doc_id", "word", F.lit(1).alias("edges"))

    to = F.col("word") + F.col("edges") - 1 + window
    spans = F.array_sort(F.collect_list(F.struct(F.col("word").alias("from"), to.alias("to"))))
    return whole.unionByName(single).groupBy("doc_id").agg(spans.alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, one_space: bool = False) -> DataFrame:
    """All columns of ``docs`` with repeated passages cut from ``text``.

    Adds ``n_words`` and ``n_removed`` (columns of these names are replaced).
    The first document of a passage, by doc_id, keeps it.  What is left of a
    text keeps its own white space, or one space between words if ``one_space``.
    A NULL text stays NULL and has no words.  A text shorter than ``window`` words is
    never cut.  Rows with the same doc_id are documents of their own, in any order.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    schema = schema_with(docs.select(*columns), "n_words long, n_removed long")
    docs = with_row_ids(docs.select(*columns))
    spans = saved(repeated_spans(docs.select(F.col("_row").alias("doc_id"), "text"), window), "repeated-spans")
    spans = spans.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans"))
    return docs.join(spans, "_row", "left").select(*columns, "_spans").mapInArrow(lambda batches: _cut(batches, one_space), schema)


def _pieces(batches, window, anchor):
    for batch in chunks(batches):
        text, mark, piece, word, edges = path_pieces(batch.column("text"), window, anchor)
        ids = batch.column("doc_id").take(pa.array(text))
        yield pa.RecordBatch.from_arrays(
            [pa.array(mark), pa.array(piece), ids, pa.array(word, pa.int32()), pa.array(edges, pa.int32())], ["anchor", "piece", "doc_id", "word", "edges"]
        )


def _edges(batches, window):
    for batch in chunks(batches):
        data, offsets = symbols_of(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        running = running_hash(word_hashes(data, starts, ends))
        lists = batch.column("at")
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        mark, word, edges = (lists.flatten().field(i).to_numpy() for i in range(3))
        word, owner = ranges(word.astype(np.int64), edges), np.repeat(rows, edges)
        begin = first[owner] + word
        edge = span_hash(running, begin, begin + window).view(np.int64)
        ids = batch.column("doc_id").take(pa.array(owner))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(mark, edges)), pa.array(edge), ids, pa.array(word, pa.int32())], ["anchor", "edge", "doc_id", "word"]
        )


def _cut(batches, one_space):
    for batch in chunks(batches):
        data, offsets = symbols_of(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        n_words, n_removed, kept = np.diff(first), np.zeros(batch.num_rows, np.int64), []
        spans = batch.column("_spans")
        for i, (text, cuts) in enumerate(zip(batch.column("text").cast(pa.large_binary()).to_pylist(), spans.to_pylist())):
            if cuts and text is not None:
                keep = np.ones(n_words[i] + 1, bool)
                for cut in cuts:
                    keep[cut["from"] : cut["to"]] = False
                keep[-1] = True
                n_removed[i] = len(keep) - keep.sum()
                begins = np.append(starts[first[i] : first[i + 1]] - offsets[i], len(text))
                edges = np.flatnonzero(np.diff(np.concatenate(([True], keep))))
                turns = [0, *begins[edges].tolist()]
                if len(turns) % 2:
                    turns.append(len(text))
                text = b"".join(text[a:b] for a, b in zip(turns[::2], turns[1::2]))
            kept.append(b" ".join(text.split()) if one_space and text is not None else text)
        columns = [batch.column(c) for c in batch.schema.names if c != "_spans"]
        names = [c for c in batch.schema.names if c != "_spans"]
        columns[names.index("text")] = pa.array(kept, pa.binary()).cast(batch.schema.field("text").type)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words), pa.array(n_removed)], [*names, "n_words", "n_removed"])
