"""Approximate answers for very large data, each with a stated error bound.

* distinct visitors per day: HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 0.5%, so a 2% bound is four deviations;
* session-length quantiles: a log-bucket histogram (relative-error sketch);
  every value in a bucket lies within ``alpha`` of the bucket's
  representative value, so the reported quantile is within ``alpha``
  relative of the exact one.  The histogram is a grouped count (combined
  map-side), so no device's durations are ever collected in one task;
* top pages: exact page-view counts per path from a map-side combined
  aggregation, reported for paths above a threshold between the "must
  appear" (1%) and "must not appear" (0.5%) shares.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import PAGE_VIEW
from clicktrail.functions.text import url_path
from clicktrail.functions.time import seconds_between, utc_date
from clicktrail.operators.staging import unified_client


def approx_daily_clients(raw: DataFrame, calendar: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct visitors with an event on each calendar day."""
    ev = raw.withColumn("_c", unified_client()).where(F.col("_c").isNotNull() & F.col("ts").isNotNull())
    per_day = ev.groupBy(utc_date("ts").alias("day")).agg(F.approx_count_distinct("_c", rsd).alias("_n"))
    return calendar.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("approx_clients")
    )


def approx_quantiles(
    values: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99), alpha: float = 0.004
) -> DataFrame:
    """Per group: exact count and approximate quantiles of a non-negative value.

    Zero is its own bucket and is reported exactly.
    """
    gamma = (1 + alpha) / (1 - alpha)
    log_gamma = math.log(gamma)
    v = F.col(value)
    bucket = F.when(v <= 0, F.lit(None)).otherwise(F.ceil(F.log(v) / F.lit(log_gamma)))
    hist = values.where(v.isNotNull()).groupBy(group, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(F.col("_b").asc_nulls_first())
    cum = hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    cum = cum.withColumn("_total", F.sum("_n").over(Window.partitionBy(group)))
    rep = F.when(F.col("_b").isNull(), F.lit(0.0)).otherwise(
        F.lit(2.0) * F.pow(F.lit(gamma), F.col("_b")) / F.lit(gamma + 1)
    )
    aggs = [F.first("_total").alias("sessions")]
    for q in quantiles:
        rank = F.ceil(F.col("_total") * F.lit(q))
        aggs.append(F.min_by(rep, F.when(F.col("_cum") >= rank, F.col("_cum"))).alias(f"p{_label(q)}"))
    return cum.groupBy(group).agg(*aggs)


def _label(q: float) -> str:
    s = f"{q * 100:g}"
    return s.replace(".", "_")


def approx_session_duration_quantiles(sessions: DataFrame) -> DataFrame:
    d = sessions.select("device", seconds_between("session_start", "session_end").alias("_d"))
    out = approx_quantiles(d, "device", "_d")
    return out.select("device", F.col("sessions").cast("long"), "p50", "p90", "p99")


def approx_top_pages(raw: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Page paths with at least ``min_share`` of all page views, and their views."""
    views = raw.where((F.col("event_name") == F.lit(PAGE_VIEW)) & F.col("page_url").isNotNull()).select(
        url_path("page_url").alias("path")
    )
    counts = views.groupBy("path").agg(F.count(F.lit(1)).alias("views"))
    total = counts.select(F.sum("views")).scalar()
    return (
        counts.where(F.col("views") >= total * F.lit(min_share))
        .select("path", F.col("views").cast("double").alias("views"))
    )
