"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.staging import stage_events
from clicktrail.sources.tables import WEB_EVENTS, new_output_dir, read_table, write_parquet


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WEB_EVENTS)


def staged(spark: SparkSession, root: str, compat: bool = False, keep=()) -> DataFrame:
    return stage_events(raw_events(spark, root), compat=compat, keep=keep)


def materialize(spark: SparkSession, df: DataFrame, name: str, out: str | None = None, partition_by=None) -> DataFrame:
    """Write a job result (to ``out`` or a fresh work folder) and read it back."""
    path = out or new_output_dir(spark, name)
    return write_parquet(df, path, partition_by=partition_by)
