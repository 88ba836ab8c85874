"""Jobs that take a new delivery from its files to the reports."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import config
from clicktrail.operators import attribution, quality
from clicktrail.operators.staging import stage_events
from clicktrail.plans.common import materialize, raw_events
from clicktrail.plans.daily import Warehouse, midnight_after, run_days
from clicktrail.plans.feed import load_lines
from clicktrail.sources import feed
from clicktrail.sources.tables import FEED_LINES, HEALTH_LOG, VersionedTable, new_output_dir, read_table

DELIVERY_END = date(2025, 3, 10)


def load_csv_files(spark: SparkSession, root: str, paths: list[str], out: str | None = None) -> DataFrame:
    """Load delivered CSV files and return a receipt per file.

    Accepted records are appended to ``out/events``, partitioned by event_date,
    rejected ones to ``out/quarantine``.  A missing path raises before anything
    is written.
    """
    status, _ = load_lines(spark, root, feed.read_delivery(spark, paths), out or new_output_dir(spark, "load_csv_files"))
    # Empty files have no lines, so files are named by their paths.
    names = sorted({(path.rsplit("/", 1)[-1],) for path in paths})
    return feed.file_receipts(spark.createDataFrame(names, "file_name string"), status)


def late_touch_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Purchase days whose attribution the new delivery can change."""
    history = raw_events(spark, root)
    # Written once, as parsing costs far more than reading the events again.
    accepted = materialize(spark, feed.ingest_feed(read_table(spark, root, FEED_LINES), history), "accepted")
    accepted = accepted.select(*history.columns)
    return attribution.late_touch_days(stage_events(history.unionByName(accepted)), stage_events(accepted))


def process_delivery(
    spark: SparkSession, root: str, start: date = config.PERIOD_START, end: date = DELIVERY_END, out: str | None = None
) -> DataFrame:
    """Load the delivery, then run the daily job for each day it can change.

    Those are the days of its events and of the purchases within their reach,
    from ``start`` to ``end``.  Everything is kept under ``out``: a quality report
    of the delivered records as they came, events, quarantine and stored tables.
    A stopped job goes on where it stopped.  A delivery that has been processed
    changes nothing when it comes again.  Returns the health log.
    """
    wh = Warehouse(spark, root, out or new_output_dir(spark, "warehouse"))
    lines = read_table(spark, root, FEED_LINES)
    typed = materialize(spark, feed.conform_raw_events(feed.combine_daily_files(lines)).drop("event_date"), "delivered_records")
    checks = replace(config.QualityConfig(), as_of=midnight_after(end), revenue_start=start, revenue_end=end)
    VersionedTable(spark, os.path.join(wh.out, "delivery_quality")).commit(quality.validate_events(typed, checks))

    _, accepted = load_lines(spark, root, lines, wh.out)
    # The rows it brought name a delivery, whatever was loaded before a stop.
    rows = accepted.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("source_file", "source_line")), F.lit(0))).first()
    name = f"delivery_{start}_{end}_{rows[0]}_{rows[1] & (1 << 64) - 1:016x}"
    if not wh.is_done(f"{name}_0"):
        reached = attribution.late_touch_days(stage_events(wh.events()), stage_events(accepted.drop("event_date")))
        days = accepted.select("event_date").union(reached.select("purchase_date")).distinct()
        # At most one row for each day of the period.
        days = [day for (day,) in days.where(F.col("event_date").between(F.lit(start), F.lit(end))).collect()]
        if days:
            run_days(wh, {day: (midnight_after(day), day + timedelta(days=1)) for day in days}, name)
    return wh.current(HEALTH_LOG)
