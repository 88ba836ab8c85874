"""Parquet tables of the clickstream warehouse.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``.  Stored tables that are rewritten by the daily jobs
(sessions, attribution, health log) are kept as numbered versions so that a
job never overwrites the version it is reading, and a failed job leaves the
previous version intact.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WEB_EVENTS = "web_events"
FEED_LINES = "feed_lines"
SESSION_STORE = "session_store"
ATTRIBUTION_STORE = "attribution_store"
HEALTH_LOG = "health_log"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the tables folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and output tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="clicktrail-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one job's outputs."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a table is there; return the table.

    The rows are written beside ``path`` and moved there when complete, so a job
    that was stopped can run again: what stands at ``path`` is always whole.
    """
    spark = df.sparkSession
    if not folder_exists(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        attempt = f"{parent}/_attempt-{uuid.uuid4().hex[:12]}-{name}"
        df.write.parquet(attempt)
        source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
        if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
            raise OSError(f"could not move {attempt} to {path}")
    return spark.read.parquet(path)


def append_missing(df: DataFrame, path: str, keys: list[str], partition_by=None) -> DataFrame:
    """Append the rows of ``df`` whose keys the table at ``path`` lacks; return the table.

    A repeated run, or one after a stop, adds only what is not there yet.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if folder_exists(df.sparkSession, path):
        df = df.join(reader.parquet(path).select(*keys), keys, "left_anti").select(*df.columns)
    df.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)
    return reader.parquet(path)


class VersionedTable:
    """A table kept as numbered versions ``<base>/v=000001-<attempt>`` ...

    ``commit`` writes a new version into a fresh attempt folder and publishes
    it by writing a ``_COMMITTED`` marker, so readers only ever see complete
    versions and a crashed attempt is simply ignored.  Nothing is deleted:
    old versions and abandoned attempts stay for the operator to expire.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.base)
        return path.getFileSystem(conf), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.base)
        if not fs.exists(root):
            return []
        out = {}
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number = name[2:].split("-", 1)[0]
            if name.startswith("v=") and number.isdigit():
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_COMMITTED")
                if fs.exists(marker):
                    out.setdefault(int(number), sorted([name, out.get(int(number), name)])[0])
        self._names = out
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        """Folder of a committed version."""
        self.versions()
        return f"{self.base}/{self._names[version]}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def commit(self, df: DataFrame, version: int | None = None, partition_by=None) -> int:
        """Write ``df`` as a new version and publish it; returns the version.

        Rows of one partition folder are brought together first, so that the number
        of files does not grow with tasks times folders.
        """
        latest = self.latest()
        version = (0 if latest is None else latest) + 1 if version is None else version
        target = f"{self.base}/v={version:06d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(target)
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(target, "_COMMITTED"), True).close()
        return version
