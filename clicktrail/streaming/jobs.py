"""Streaming jobs over a landing folder of raw-event (or feed) Parquet files.

Each job runs its stream with an available-now trigger, which processes
every file now in the landing folder in delivery order and stops; run it
again (same ``out``) after new files land, or after a stop, and it resumes
from its checkpoint.  Each returns its current result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicktrail.config import QualityConfig
from clicktrail.operators.keys import RAW_COLUMNS
from clicktrail.streaming import aggregates, incremental
from clicktrail.streaming.state import checkpoint_dir, file_stream, run_available

RAW_SCHEMA = (
    "pkey string, client_id string, page_url string, referrer string, ts timestamp, event_name string, "
    "event_data string, user_agent string, clientId string, source_file string, source_line bigint"
)
FEED_SCHEMA = "file_name string, line_no bigint, line string"


def _events(spark, landing, files_per_batch):
    return file_stream(spark, landing, RAW_SCHEMA, files_per_batch)


def _complete(spark, aggregated, out, name):
    q, table = aggregates.publish_complete(spark, aggregated, os.path.join(out, name), checkpoint_dir(out, name))
    q.awaitTermination()
    return table.latest()


def stream_event_counts(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Running event counts per UTC day and event name."""
    return _complete(spark, aggregates.event_counts(_events(spark, landing, files_per_batch)), out, "event_counts")


def stream_health_metrics(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Raw-side health figures per UTC day."""
    res = _complete(spark, aggregates.health_figures(_events(spark, landing, files_per_batch)), out, "health_figures")
    return aggregates.finish_health(res)


def stream_bot_alerts(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1, limit: float = 0.05) -> DataFrame:
    """UTC hours whose crawler share exceeds ``limit``."""
    res = _complete(spark, aggregates.hourly_bots(_events(spark, landing, files_per_batch)), out, "hourly_bots")
    return aggregates.finish_alerts(res, limit)


def stream_dedupe_keys(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """The keyed raw table: each event key's first arrival."""
    sink, parts = incremental.dedupe_sink(spark, os.path.join(out, "keyed_events"), RAW_SCHEMA)
    run_available(_events(spark, landing, files_per_batch), sink, checkpoint_dir(out, "dedupe"))
    return parts.read_all(RAW_SCHEMA).select(*RAW_COLUMNS)


def stream_sessions(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """The session table kept current as events (late ones too) arrive."""
    sink, table = incremental.session_sink(spark, os.path.join(out, "sessions"))
    run_available(_events(spark, landing, files_per_batch), sink, checkpoint_dir(out, "sessions"))
    return incremental.final_sessions(table.latest())


def stream_attribution(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """The attribution table kept current as touches and purchases arrive."""
    sink, table = incremental.attribution_sink(spark, os.path.join(out, "attribution"), RAW_SCHEMA)
    run_available(_events(spark, landing, files_per_batch), sink, checkpoint_dir(out, "attribution"))
    return table.latest()


def stream_quality_report(
    spark: SparkSession, landing: str, out: str, files_per_batch: int = 1, cfg: QualityConfig | None = None
) -> DataFrame:
    """The data-quality report over everything that has arrived."""
    sink, report = incremental.quality_sink(spark, os.path.join(out, "quality"), cfg)
    stream = _events(spark, landing, files_per_batch)
    run_available(stream, sink, checkpoint_dir(out, "quality"))
    return report(spark.createDataFrame([], RAW_SCHEMA))


def stream_ingest_feed(
    spark: SparkSession, landing: str, out: str, known_events: DataFrame, files_per_batch: int = 1
) -> DataFrame:
    """Continuous ingest of delivered files (one landed file per delivered
    file); accepted rows under ``out/ingest/events``, quarantine under
    ``out/ingest/quarantine``."""
    sink, accepted, _quarantine, schema = incremental.ingest_sink(spark, os.path.join(out, "ingest"), known_events)
    stream = file_stream(spark, landing, FEED_SCHEMA, files_per_batch)
    run_available(stream, sink, checkpoint_dir(out, "ingest"))
    return accepted.read_all(schema)
