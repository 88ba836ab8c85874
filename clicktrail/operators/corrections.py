"""Taking events back out of the warehouse: faulty deliveries and erased visitors.

Each function returns what a stored table holds afterwards.  They all start from
the tables as they were before, so a job can compute them in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.time import MICROS_PER_DAY, utc_date
from clicktrail.operators import monitoring, stores
from clicktrail.operators.attribution import CLIENT, attribute_purchases, kept_purchases
from clicktrail.operators.keys import stitch_client_ids
from clicktrail.operators.sessions import session_metrics
from clicktrail.operators.staging import unified_client


def visitors_of(events: DataFrame) -> DataFrame:
    """The known visitors of raw events."""
    return events.select(unified_client().alias(CLIENT)).where(F.col(CLIENT).isNotNull()).distinct()


def sessions_without(store: DataFrame, rest: DataFrame, visitors: DataFrame, today) -> DataFrame:
    """The session table with the sessions of ``visitors`` rebuilt from ``rest``, the staged events that stay."""
    fresh = session_metrics(rest.join(visitors, CLIENT, "left_semi")).withColumn("last_updated_date", F.lit(today).cast("date"))
    kept = store.join(visitors, CLIENT, "left_anti")
    return kept.select(*stores.SESSION_STORE_COLUMNS).unionByName(fresh.select(*stores.SESSION_STORE_COLUMNS))


def orders_of(staged: DataFrame, visitors: DataFrame) -> DataFrame:
    """Order ids whose kept purchase is one of ``visitors``'."""
    orders = kept_purchases(staged).join(visitors, CLIENT, "left_semi")
    return orders.select("transaction_id").where("transaction_id is not null").distinct()


def attribution_without(store: DataFrame, rest: DataFrame, orders: DataFrame, today) -> DataFrame:
    """The attribution table with the rows of ``orders`` as ``rest`` attributes them.

    Rows of orders that ``rest`` lacks go; no order is added, and purchase dates stay.
    """
    kept = kept_purchases(rest).join(orders, "transaction_id", "left_semi")
    # An order's kept purchase can now be another visitor's.
    events = rest.join(kept.select(CLIENT).distinct(), CLIENT, "left_semi")
    fresh = attribute_purchases(events, kept=kept).select("transaction_id", "revenue", "first_click_channel", "last_click_channel")
    corrected = store.select("transaction_id", "purchase_date").join(fresh, "transaction_id")
    corrected = corrected.withColumn("last_updated_date", F.lit(today).cast("date"))
    others = store.join(orders, "transaction_id", "left_anti")
    return others.select(*stores.ATTRIBUTION_STORE_COLUMNS).unionByName(corrected.select(*stores.ATTRIBUTION_STORE_COLUMNS))


def health_without(log: DataFrame, withdrawn: DataFrame, store: DataFrame, orders: DataFrame, rest: DataFrame, attribution: DataFrame) -> DataFrame:
    """The health log with the days that ``withdrawn`` events or ``orders`` reached computed anew.

    ``store`` is the attribution table before and ``attribution`` after the
    correction; ``rest`` holds the raw events that stay.  The log gets no new day.
    """
    reached = withdrawn.select(utc_date("ts").alias("day")).union(store.join(orders, "transaction_id", "left_semi").select("purchase_date"))
    days = log.select(F.col("monitor_date").alias("day")).join(reached, "day", "left_semi").distinct()
    raw = rest.withColumn("_day", utc_date("ts")).join(days.withColumnRenamed("day", "_day"), "_day", "left_semi")
    midnight_after = F.timestamp_micros((F.unix_date("day").cast("long") + 1) * F.lit(MICROS_PER_DAY))
    fresh = monitoring.health_rows(days, monitoring.raw_day_figures(raw), monitoring.attributed_day_figures(attribution), midnight_after)
    return stores.upsert_health(log, fresh)


def covered_ids(raw: DataFrame, requested: DataFrame) -> DataFrame:
    """Every id of the visitors whose ids are ``requested`` (one text column).

    An id that no event holds covers itself.  ``is_requested`` marks ids on the list.
    """
    asked = requested.toDF("client_key").where("client_key is not null").distinct().withColumn("_asked", F.lit(True))
    known = stitch_client_ids(raw).select("client_key", "canonical_client").join(asked, "client_key", "full")
    ids = known.select("client_key", F.coalesce("canonical_client", "client_key").alias("canonical_client"), F.coalesce("_asked", F.lit(False)).alias("is_requested"))
    return ids.join(ids.where("is_requested").select("canonical_client").distinct(), "canonical_client", "left_semi")


def without_visitors(rows: DataFrame, visitor, covered: DataFrame) -> DataFrame:
    """``rows`` whose ``visitor`` is not covered; rows without a visitor stay."""
    return rows.withColumn("client_key", visitor).join(covered, "client_key", "left_anti").select(*rows.columns)


def erasure_receipts(covered: DataFrame, raw: DataFrame, sessions: DataFrame) -> DataFrame:
    """What is erased for each visitor: ids asked for, ids covered, events and sessions."""
    # Both ids of an event belong to one visitor, so either finds its rows.
    events = raw.groupBy(unified_client().alias("client_key")).agg(F.count(F.lit(1)).alias("_events"))
    stored = sessions.groupBy(F.col(CLIENT).alias("client_key")).agg(F.count(F.lit(1)).alias("_sessions"))
    counted = covered.join(events, "client_key", "left").join(stored, "client_key", "left")
    return counted.groupBy("canonical_client").agg(
        F.count_if("is_requested").alias("requested_ids"),
        F.count(F.lit(1)).alias("covered_ids"),
        F.coalesce(F.sum("_events"), F.lit(0)).alias("events_erased"),
        F.coalesce(F.sum("_sessions"), F.lit(0)).alias("sessions_erased"),
    )
