"""Intermediate tables in the shared folder, and joins with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.sources.tables import new_output_dir, write_parquet

# Rows of a few numbers each that may be sent to every executor (tens of MB).
BROADCAST_ROWS = 500_000
# Has Spark remove a query's shuffle files when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows handed to Python at once; with long texts Spark's usual 10,000 take tens of MB in each process.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and read it back.

    The copy stands for what was shuffled to make it, so that frees its disk space.
    """
    conf, wanted = df.sparkSession.conf, {FREE_SHUFFLES: "true", BATCH_ROWS: "1000"}
    before = {key: conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:
        return write_parquet(df, new_output_dir(df.sparkSession, name))
    finally:
        for key, value in before.items():
            conf.set(key, value) if value is not None else conf.unset(key)


def with_rows(df: DataFrame, narrow: DataFrame, on: str | list[str], how: str = "inner", weight: str = "1") -> DataFrame:
    """Join ``df`` with a saved table of few numeric columns.

    The narrow table is broadcast only if it is within ``BROADCAST_ROWS``, which
    spares shuffling the texts in ``df``.  Beyond that both sides are shuffled.
    ``weight`` says how many rows' worth of numbers one row holds.
    """
    size = narrow.agg(F.sum(F.expr(weight))).first()[0] or 0
    return df.join(F.broadcast(narrow) if size <= BROADCAST_ROWS else narrow, on, how)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which no two rows share: doc_id or, where that repeats, a number.

    Numbers ascend with doc_id, NULL first.  They are kept in a saved copy, so a task
    that runs again finds the same ones.
    """
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    # The place in the input spreads an id that many rows share.
    order = ["doc_id", "_row"]
    placed = docs.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(placed.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")


def in_slices(rows: DataFrame, *order: str) -> DataFrame:
    """Save narrow rows in contiguous slices of an order, numbered by ``slice``.

    The number is stored with the rows, so later steps agree on the slices even
    if a task runs again.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return saved(rows.repartitionByRange(n, *order).withColumn("slice", F.spark_partition_id()), "slices")


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the columns of a DDL text."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])
