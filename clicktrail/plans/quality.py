"""Data-quality jobs: the full report, its rule families and the daily report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import config
from clicktrail.config import QualityConfig
from clicktrail.operators import quality
from clicktrail.operators.reports import delivery_date
from clicktrail.plans.common import materialize, raw_events

DEFAULT = QualityConfig()


def validate_events(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT, out: str | None = None) -> DataFrame:
    """The data-quality report over the raw event table, as loaded; written."""
    return materialize(spark, quality.validate_events(raw_events(spark, root), cfg), "validate_events", out)


def validate_events_compat(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The report as the legacy SQL jobs computed it; written."""
    cfg = replace(DEFAULT, compat=True)
    return materialize(spark, quality.validate_events(raw_events(spark, root), cfg), "validate_events_compat", out)


def validate_day(
    spark: SparkSession, root: str, run_date=config.RUN_DATE, as_of=config.AS_OF, out: str | None = None
) -> DataFrame:
    """The report over one day's delivered files (late rows included).

    The revenue calendar runs from the earliest to the latest event date of
    those rows within the reporting period.
    """
    raw = raw_events(spark, root)
    day = raw.where(delivery_date("source_file") == F.lit(run_date))
    cfg = replace(DEFAULT, as_of=as_of, revenue_start=None, revenue_end=None)
    state = quality.quality_state(day, cfg)
    bounds = quality.event_date_bounds(day, (config.PERIOD_START, config.PERIOD_END))
    report = quality.report_from_state(state, cfg, quality.revenue_days(state["days"], cfg, bounds))
    return materialize(spark, report, "validate_day", out)


def dq_key_checks(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """NULL and repeated event keys."""
    raw = raw_events(spark, root)
    null_key = quality.whole_table_rules(raw, cfg, ["dq_null_key"])
    return null_key.unionByName(quality.duplicate_key_rules(raw, cfg))


def _whole(rule_ids):
    def job(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
        return quality.whole_table_rules(raw_events(spark, root), cfg, rule_ids)

    return job


_null_checks = _whole(["dq_null_timestamp", "dq_null_event_name", "dq_null_client", "dq_null_referrer"])
_format_checks = _whole(["dq_timestamp_range", "dq_time_span", "dq_invalid_json"])
_bot_checks = _whole(["dq_bot_traffic"])
_freshness = _whole(["dq_freshness"])


def dq_null_checks(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Shares of missing time, event name, visitor id and referrer."""
    return _null_checks(spark, root, cfg)


def dq_format_checks(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Out-of-range times, over-long span and invalid JSON payloads."""
    return _format_checks(spark, root, cfg)


def dq_bot_traffic(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """High crawler share."""
    return _bot_checks(spark, root, cfg)


def dq_freshness(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Stale data relative to the check time."""
    return _freshness(spark, root, cfg)


def dq_duplicate_rows(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Rows repeated in ids, time, name and payload."""
    return quality.duplicate_row_rules(raw_events(spark, root), cfg)


def dq_constraint_checks(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Unexpected event names and non-positive purchase revenue."""
    raw = raw_events(spark, root)
    bad_revenue = quality.whole_table_rules(raw, cfg, ["dq_invalid_revenue"])
    return quality.unexpected_event_rules(raw, cfg).unionByName(bad_revenue)


def dq_revenue_anomalies(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Zero-revenue days and revenue drops."""
    return quality.revenue_anomaly_rules(raw_events(spark, root), cfg)


def dq_heavy_clients(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Visitors with more events than the allowed maximum."""
    return quality.client_rules(raw_events(spark, root), cfg, ["dq_heavy_clients"])


def dq_session_checks(spark: SparkSession, root: str, cfg: QualityConfig = DEFAULT) -> DataFrame:
    """Out-of-order arrivals, long gaps, several agents, orphan checkouts."""
    raw = raw_events(spark, root)
    clients = quality.client_rules(raw, cfg, ["dq_inconsistent_agents", "dq_orphan_checkouts"])
    return quality.order_rules(raw, cfg).unionByName(clients)


def daily_revenue(spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Purchase revenue and purchases per calendar day, 0 on days without."""
    return quality.daily_revenue(raw_events(spark, root), start, end)


def revenue_anomaly_model(spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Daily revenue against its expected value from the trailing week."""
    from clicktrail.operators.monitoring import revenue_anomaly_model as model

    return model(quality.daily_revenue(raw_events(spark, root), start, end))
