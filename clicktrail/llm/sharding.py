"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.store import in_slices


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    Documents stay in the order of doc_id.  Each one's place in the corpus, in
    bytes, is the total of all slices before its own plus a running sum within
    its slice; the corpus is cut at equal multiples of its size, and a document
    on a cut goes where its middle lies.  So a shard's size is within one
    document's size of its share.  ``slot`` counts a shard's documents from 0.

    A document's size is its text's UTF-8 bytes plus 1, for NULL 1.  Rows that
    repeat a doc_id are placed one after another.  With fewer documents than
    shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sized = in_slices(sized, "doc_id", "text_crc32", "size")
    # One row for each slice: their number is set by the session, not the data.
    totals = sized.groupBy("slice").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = totals.select(
        "slice",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")],
        F.sum("bytes").over(everything).alias("total"),
    )
    within = Window.partitionBy("slice").orderBy("doc_id", "text_crc32", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.join(F.broadcast(totals), "slice").select(
        "doc_id",
        "size",
        "text_crc32",
        "total",
        (F.col("bytes_before") + F.sum("size").over(within)).alias("end"),
        (F.col("rows_before") + F.count(F.lit(1)).over(within) - 1).alias("number"),
    )
    placed = placed.withColumn("shard", F.expr(f"cast((2 * end - size) * {shards} div (2 * total) as int)"))
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))
