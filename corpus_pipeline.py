"""Prepares the documents table for model training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps;
the last returns the packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import language, ngram_join, packing, queries, repeated_spans, secrets
from clicktrail.llm.store import saved, with_row_ids, with_rows
from clicktrail.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language, as they have no letters; texts that mix languages stay."""
    judged = language.identify(docs, language.fit(docs))
    return judged.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest doc_id.

    Rows are told apart by a number of their own, as a doc_id can repeat.
    """
    numbered = with_row_ids(docs)
    groups = ngram_join.link_near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    groups = saved(groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row"), "document-groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    later = saved(groups.select("_row").join(first, "_row", "left_anti"), "later-duplicates")
    return with_rows(numbered, later, "_row", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop what is left empty."""
    cut = repeated_spans.remove_repeats(docs)
    return _with_length(cut.where("n_removed = 0 or n_removed < n_words")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    found = secrets.find_secrets(docs, secrets.fit(docs))
    return _with_length(secrets.mask_secrets(found)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents, packed into training sequences."""
    return packing.pack_documents(docs, queries.ranks_path(None))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
