"""Corpus jobs over a tables folder, one row per document, page, vector or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import aligned_pieces, host_reputation, language, merkle, neighbours, ngram_join, packing, prefix_bpe, repeated_spans, secrets, sharding
from clicktrail.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"

URL_RULES = [
    host_reputation.Rule(True, "com", "/"),
    host_reputation.Rule(False, "example.com", "/en/"),
    host_reputation.Rule(True, "www.example.com", "/en/"),
    host_reputation.Rule(False, "net", "/es/"),
    host_reputation.Rule(False, "net", "/fr/"),
]


def ranks_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat 50 words or more of an earlier one."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return repeated_spans.remove_repeats(docs, one_space=True).select("doc_id", "n_words", "n_removed", kept)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_join.link_near_duplicates(read_table(spark, root, "documents"), threshold=0.85, words=4)


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Merkle fingerprint of every document, and how it follows an edit."""
    return merkle.compare_with_edits(read_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and their decoded bytes, as digests."""
    return prefix_bpe.encoding_digests(read_table(spark, root, "documents"), ranks_path(tokenizer_dir))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit(docs))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text: Column = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.array_join(F.filter(text, lambda s: ~s.startswith("model")), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), F.array_join(text, ",").alias("spans")
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), ranks_path(tokenizer_dir))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by URL rules and the reputation of its host.

    A page's address names the document it shows (``/en/<doc_id>``); the page is
    bad if that document is labelled as toxic or of low quality.
    """
    pages = read_table(spark, root, "pages").select("page_id", "url")
    shown = F.regexp_extract(host_reputation.url_path(F.col("url")), r"^/[a-z]+/(\d{1,18})", 1)
    labels = read_table(spark, root, "labels").select("doc_id", F.when((F.col("toxic") == 1) | (F.col("quality") == 0), 1).otherwise(0).alias("bad"))
    named = pages.select(host_reputation.url_host(F.col("url")).alias("host"), F.when(shown != "", shown).cast("long").alias("doc_id"))
    return host_reputation.filter_urls(pages, named.join(labels, "doc_id").select("host", "bad"), URL_RULES)


def byte_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents in contiguous shards of nearly equal bytes."""
    placed = sharding.balanced_shards(read_table(spark, root, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def piece_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and their decoded text, as digests."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE)
    return aligned_pieces.encoding_digests(read_table(spark, root, "documents"), model)
