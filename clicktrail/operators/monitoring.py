"""Daily pipeline-health log.

Each health row reconciles the revenue that reached the attribution table
with the revenue of the raw purchase events of the same day, and reports the
day's raw volume, data age and crawler share.  All figures for any number of
days come from two aggregations grouped by day (attribution rows and raw
events) joined to a calendar, so one job can backfill a whole range.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.config import PURCHASE, UTC
from clicktrail.functions.bots import is_health_bot
from clicktrail.functions.payload import parsed_payload, payload_revenue
from clicktrail.functions.time import hours_between, utc_date

HEALTH_COLUMNS = (
    "monitor_date",
    "daily_revenue",
    "purchase_count",
    "raw_event_count",
    "max_timestamp",
    "data_age_hours",
    "raw_revenue_sum",
    "reconciliation_diff",
    "bot_event_count",
    "bot_percentage",
)
DASHBOARD_COLUMNS = (
    "monitor_date",
    "daily_revenue",
    "purchase_count",
    "raw_event_count",
    "data_age_hours",
    "reconciliation_diff",
    "bot_percentage",
)


def calendar(spark, start, end) -> DataFrame:
    """One row per date from ``start`` to ``end`` (column ``day``)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))


def in_days(start, end) -> Column:
    """Whether ``ts`` lies in the UTC days from ``start`` to ``end``; the range reaches the Parquet scan."""
    lo = datetime.combine(start, time(0), tzinfo=UTC)
    hi = datetime.combine(end, time(0), tzinfo=UTC) + timedelta(days=1)
    return (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi))


def raw_day_figures(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Raw-side figures per UTC day: volume, latest time, raw revenue, bots."""
    rows = raw.where(F.col("ts").isNotNull())
    if start is not None:
        rows = rows.where(in_days(start, end))
    revenue = F.when(F.col("event_name") == F.lit(PURCHASE), payload_revenue(parsed_payload("event_data")))
    return rows.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("raw_event_count"),
        F.max("ts").alias("max_timestamp"),
        F.sum(revenue).alias("_raw_rev"),
        F.count_if(is_health_bot("user_agent")).alias("bot_event_count"),
    )


def attributed_day_figures(attribution: DataFrame) -> DataFrame:
    """Attributed revenue (non-NULL sum) and row count per purchase date."""
    return attribution.groupBy(F.col("purchase_date").alias("day")).agg(
        F.sum("revenue").alias("_attr_rev"), F.count(F.lit(1)).alias("purchase_count")
    )


def health_rows(days: DataFrame, raw_figures: DataFrame, attr_figures: DataFrame, as_of: datetime | Column) -> DataFrame:
    out = days.join(attr_figures, "day", "left").join(raw_figures, "day", "left")
    daily_revenue = F.coalesce(F.col("_attr_rev"), F.lit(0)).cast("decimal(28,4)")
    raw_revenue = F.coalesce(F.col("_raw_rev"), F.lit(0)).cast("decimal(28,4)")
    events = F.coalesce(F.col("raw_event_count"), F.lit(0)).cast("long")
    bots = F.coalesce(F.col("bot_event_count"), F.lit(0)).cast("long")
    return out.select(
        F.col("day").alias("monitor_date"),
        daily_revenue.alias("daily_revenue"),
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("long").alias("purchase_count"),
        events.alias("raw_event_count"),
        F.col("max_timestamp"),
        hours_between("max_timestamp", F.lit(as_of)).alias("data_age_hours"),
        raw_revenue.alias("raw_revenue_sum"),
        F.abs(daily_revenue - raw_revenue).cast("decimal(28,4)").alias("reconciliation_diff"),
        bots.alias("bot_event_count"),
        F.try_divide(bots.cast("double") * F.lit(100.0), events.cast("double")).alias("bot_percentage"),
    )


def daily_health(raw: DataFrame, attribution: DataFrame, start, end, as_of: datetime) -> DataFrame:
    """One health row per day from ``start`` to ``end``, also for empty days."""
    return reconciled_days(raw_day_figures(raw, start, end), attribution, start, end, as_of)


def reconciled_days(raw_figures: DataFrame, attribution: DataFrame, start, end, as_of: datetime) -> DataFrame:
    """``daily_health`` from the ``raw_day_figures`` of these days, or of more."""
    days = calendar(raw_figures.sparkSession, start, end)
    attr = attributed_day_figures(
        attribution.where((F.col("purchase_date") >= F.lit(start)) & (F.col("purchase_date") <= F.lit(end)))
    )
    return health_rows(days, raw_figures, attr, as_of)


def health_dashboard(health: DataFrame, n: int = 30) -> DataFrame:
    """The latest ``n`` log rows, newest first (a top-k, no gap filling)."""
    return health.select(*DASHBOARD_COLUMNS).orderBy(F.col("monitor_date").desc()).limit(n)


def revenue_anomaly_model(days: DataFrame, window_days: int = 7, k: float = 2.0, min_history: int = 3) -> DataFrame:
    """Expected daily revenue learned from the trailing days, and flagged falls.

    For each day the model takes the mean and standard deviation of the
    revenue of the previous ``window_days`` days (the day itself excluded).
    A day is flagged when its revenue falls below ``mean - k * stddev`` and
    at least ``min_history`` earlier days exist.  This replaces the fixed
    "fell by half since yesterday" rule with one that adapts to the usual
    day-to-day spread.  ``days`` holds one row per calendar day (``day``,
    ``revenue``), so the ordered window covers a short calendar only.
    """
    from pyspark.sql import Window

    w = Window.orderBy("day").rowsBetween(-window_days, -1)
    rev = F.col("revenue").cast("double")
    out = (
        days.withColumn("_mean", F.avg(rev).over(w))
        .withColumn("_std", F.coalesce(F.stddev_samp(rev).over(w), F.lit(0.0)))
        .withColumn("_n", F.count(rev).over(w))
    )
    lower = F.col("_mean") - F.lit(k) * F.col("_std")
    enough = F.col("_n") >= F.lit(min_history)
    return out.select(
        "day",
        F.col("revenue"),
        F.when(enough, F.col("_mean")).alias("expected_revenue"),
        F.when(enough, lower).alias("lower_bound"),
        F.coalesce(enough & (rev < lower), F.lit(False)).alias("flagged"),
    )
