"""Per-batch table versions for ``foreachBatch`` jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.tables import VersionedTable


class BatchTable:
    """A table whose versions are micro-batch ids.

    ``update`` applies one batch exactly once: if the batch's version is
    already committed (a replay after a stop) it does nothing.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.table = VersionedTable(spark, base)

    def committed(self, batch_id: int) -> bool:
        return batch_id in self.table.versions()

    def latest(self) -> DataFrame | None:
        return self.table.read()

    def update(self, batch_id: int, build) -> None:
        """``build(previous_or_None) -> DataFrame`` gives the new version."""
        if self.committed(batch_id):
            return
        self.table.commit(build(self.latest()), version=batch_id)


class BatchParts:
    """An append-only table: one committed part per micro-batch."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.table = VersionedTable(spark, base)

    def committed(self, batch_id: int) -> bool:
        return batch_id in self.table.versions()

    def append(self, batch_id: int, df: DataFrame, partition_by=None) -> None:
        if not self.committed(batch_id):
            self.table.commit(df, version=batch_id, partition_by=partition_by)

    def read_all(self, schema, before: int | None = None) -> DataFrame:
        """Union of committed parts (only those of batches before ``before``)."""
        versions = [v for v in self.table.versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [self.table.path(v) for v in versions]
        empty = self.spark.createDataFrame([], schema)
        # The version folders (v=...) are read as one more partition level.
        df = self.spark.read.option("basePath", self.table.base).parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in empty.schema.fields])


def run_available(stream: DataFrame, sink, checkpoint: str):
    """Run ``foreachBatch(sink)`` over everything now in the source, then stop.

    The checkpoint records which files each batch took, so running it again
    after a stop continues with the files not yet committed.
    """
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def file_stream(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``landing``, taken in delivery order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def checkpoint_dir(base: str, name: str) -> str:
    return os.path.join(base, "_checkpoints", name)
