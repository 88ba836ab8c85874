"""Jobs on the stored tables: refreshes, upserts, compaction, health log, keys."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clicktrail import config
from clicktrail.functions.time import utc_date
from clicktrail.operators import attribution, cleaning, keys, monitoring, stores
from clicktrail.operators.sessions import session_metrics
from clicktrail.plans.common import materialize, raw_events, staged
from clicktrail.sources import feed
from clicktrail.sources.tables import ATTRIBUTION_STORE, FEED_LINES, HEALTH_LOG, SESSION_STORE, VersionedTable, new_output_dir, read_table


def _versions(spark: SparkSession, root: str, name: str, out: str | None) -> tuple[VersionedTable, DataFrame]:
    """The versioned table in ``out`` and its current rows, at first those stored in ``root``."""
    table = VersionedTable(spark, out or new_output_dir(spark, name))
    current = table.read()
    return table, read_table(spark, root, name) if current is None else current


def refresh_sessions(
    spark: SparkSession, root: str, run_date=config.RUN_DATE, today=config.TODAY, out: str | None = None
) -> DataFrame:
    """Rebuild every visitor seen on ``run_date`` from full history; written
    as a new version of the table in ``out``, which another run continues."""
    table, stored = _versions(spark, root, SESSION_STORE, out)
    return table.read(table.commit(stores.refresh_sessions(stored, staged(spark, root), run_date, today)))


def refresh_sessions_compat(
    spark: SparkSession, root: str, run_date=config.RUN_DATE, today=config.TODAY, out: str | None = None
) -> DataFrame:
    """The legacy refresh: rebuild only the run day, numbering from 1."""
    new = stores.refresh_sessions_compat(
        read_table(spark, root, SESSION_STORE), staged(spark, root, compat=True), run_date, today
    )
    return materialize(spark, new, "session_store_compat", out)


def upsert_attribution(
    spark: SparkSession, root: str, run_date=config.RUN_DATE, today=config.TODAY, out: str | None = None
) -> DataFrame:
    """Upsert the run day's attributed purchases; written as a new version of
    the table in ``out``, which another run continues."""
    fresh = attribution.attribute_purchases(staged(spark, root), run_date)
    table, stored = _versions(spark, root, ATTRIBUTION_STORE, out)
    return table.read(table.commit(stores.upsert_attribution(stored, fresh, run_date, today)))


def attribution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored attributions that a fresh run would change."""
    fresh = attribution.attribute_purchases(staged(spark, root))
    return stores.attribution_drift(read_table(spark, root, ATTRIBUTION_STORE), fresh)


def session_store_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions that a full rebuild would change or remove."""
    return stores.session_store_drift(read_table(spark, root, SESSION_STORE), session_metrics(staged(spark, root)))


def compact_session_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove piled-up exact copies from the stored session table; written."""
    return materialize(spark, stores.compact_session_store(read_table(spark, root, SESSION_STORE)), "session_store", out)


def compact_attribution_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep the most recently written row per order id; written."""
    new = stores.compact_attribution_store(read_table(spark, root, ATTRIBUTION_STORE))
    return materialize(spark, new, "attribution_store", out)


def daily_health(
    spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END, as_of=config.AS_OF
) -> DataFrame:
    """Health rows for every day of the period from a fresh attribution."""
    st = staged(spark, root)
    attr = attribution.attribute_purchases(st)
    return monitoring.daily_health(raw_events(spark, root), attr, start, end, as_of)


def upsert_health(
    spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END, as_of=config.AS_OF, out: str | None = None
) -> DataFrame:
    """Upsert fresh health rows into the stored log; written as a new version."""
    fresh = daily_health(spark, root, start, end, as_of)
    new = stores.upsert_health(read_table(spark, root, HEALTH_LOG), fresh)
    return materialize(spark, new, "health_log", out)


def health_dashboard(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The latest ``n`` health rows, newest first."""
    return monitoring.health_dashboard(read_table(spark, root, HEALTH_LOG), n)


def enforce_primary_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Accepted/rejected flag per raw row; writes the keyed table and the
    quarantine under ``out`` and returns the flags."""
    flagged = keys.enforce_primary_key(raw_events(spark, root))
    base = out or new_output_dir(spark, "enforce_primary_key")
    written = materialize(spark, flagged, "flags", os.path.join(base, "flags"))
    materialize(spark, written.where("accepted").drop("accepted", "reason"), "keyed", os.path.join(base, "keyed_events"))
    materialize(spark, written.where("NOT accepted"), "quarantine", os.path.join(base, "quarantine"))
    return written.select("pkey", "source_file", "source_line", "accepted", "reason")


def dedupe_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per distinct raw event; written."""
    return materialize(spark, keys.dedupe_events(raw_events(spark, root)), "deduped_events", out)


def stitch_client_ids(spark: SparkSession, root: str) -> DataFrame:
    """Canonical visitor per id, linking ids seen together on one event."""
    return keys.stitch_client_ids(raw_events(spark, root))


def derive_event_keys(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Key all loaded and newly delivered events by their content; written."""
    loaded = raw_events(spark, root)
    # Written once, as parsing costs far more than reading the events again.
    delivered = materialize(spark, feed.conform_raw_events(feed.combine_daily_files(read_table(spark, root, FEED_LINES))), "delivered_records")
    delivered = delivered.select(*loaded.columns)
    return materialize(spark, keys.derive_event_keys(loaded.unionByName(delivered)), "keyed_events", out)


def clean_event_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First problem of every raw row; writes the clean event table, partitioned
    by event_date, and the quarantine under ``out``."""
    base = out or new_output_dir(spark, "clean_events")
    judged = materialize(spark, cleaning.first_problem(raw_events(spark, root)), "judged", os.path.join(base, "judged"))
    clean = judged.where("problem is null").drop("problem").withColumn("event_date", utc_date("ts"))
    materialize(spark, clean, "clean", os.path.join(base, "clean_events"), partition_by=["event_date"])
    materialize(spark, judged.where("problem is not null"), "quarantine", os.path.join(base, "quarantine"))
    return judged.select("pkey", "source_file", "source_line", "problem")
