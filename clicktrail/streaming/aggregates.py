"""Streaming aggregations kept by Spark's state store.

Each job is a grouped aggregation over the event stream with ``complete``
output; every micro-batch publishes the full (small) result as a table
version, so the latest version is always the current answer.  Late rows
update their group because no watermark drops state (the groups are days
and hours, so the state stays small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import PURCHASE
from clicktrail.functions.bots import is_crawler, is_health_bot
from clicktrail.functions.payload import parsed_payload, payload_revenue
from clicktrail.functions.time import utc_date
from clicktrail.streaming.state import BatchTable


def event_counts(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("event_date"), "event_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def health_figures(events: DataFrame) -> DataFrame:
    revenue = F.when(F.col("event_name") == F.lit(PURCHASE), payload_revenue(parsed_payload("event_data")))
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("monitor_date"))
        .agg(
            F.count(F.lit(1)).alias("raw_event_count"),
            F.max("ts").alias("max_timestamp"),
            F.sum(revenue).alias("_raw_rev"),
            F.count_if(is_health_bot("user_agent")).alias("bot_event_count"),
        )
    )


def finish_health(figures: DataFrame) -> DataFrame:
    return figures.select(
        "monitor_date",
        F.col("raw_event_count").cast("long"),
        "max_timestamp",
        F.coalesce(F.col("_raw_rev"), F.lit(0)).cast("decimal(28,4)").alias("raw_revenue_sum"),
        F.col("bot_event_count").cast("long"),
        F.try_divide(F.col("bot_event_count").cast("double") * F.lit(100.0), F.col("raw_event_count").cast("double")).alias(
            "bot_percentage"
        ),
    )


def hourly_bots(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(is_crawler("user_agent")).alias("bot_events"))
    )


def finish_alerts(hours: DataFrame, limit: float = 0.05) -> DataFrame:
    share = F.col("bot_events").cast("double") / F.col("events").cast("double")
    return hours.select(
        F.col("w.start").alias("window_start"),
        F.col("events").cast("long"),
        F.col("bot_events").cast("long"),
        share.alias("bot_share"),
    ).where(F.col("bot_share") > F.lit(limit))


def publish_complete(spark: SparkSession, aggregated: DataFrame, table_dir: str, checkpoint: str, trigger=None):
    """Run a complete-mode aggregation, committing each batch's result."""
    table = BatchTable(spark, table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, lambda _prev: batch)

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(), table
