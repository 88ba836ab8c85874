"""Jobs over staged events: staging, sessions, attribution and reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import config
from clicktrail.functions.channel import channel_name
from clicktrail.operators import approx, attribution, channel_value, crawlers, keys, propensity, reports, sessions, staging
from clicktrail.operators.monitoring import calendar
from clicktrail.plans.common import materialize, raw_events, staged
from clicktrail.sources.csv_io import write_csv
from clicktrail.sources.tables import ATTRIBUTION_STORE, new_output_dir, read_table


# ------------------------------------------------------------------ staging


def stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Each raw event with visitor, UTC date, channel, device and revenue."""
    return staged(spark, root)


def stage_events_compat(spark: SparkSession, root: str) -> DataFrame:
    """Staging with the legacy channel and device rules."""
    return staged(spark, root, compat=True)


def purchase_events(spark: SparkSession, root: str) -> DataFrame:
    """All purchase events with order id, revenue and day."""
    return staging.purchase_events(raw_events(spark, root))


# ------------------------------------------------------------------ sessions


def session_metrics(spark: SparkSession, root: str, gap: timedelta = config.SESSION_GAP) -> DataFrame:
    """30-minute inactivity sessions of every known visitor."""
    return sessions.session_metrics(staged(spark, root), gap)


def session_metrics_compat(spark: SparkSession, root: str, gap: timedelta = config.SESSION_GAP) -> DataFrame:
    """Sessions as the legacy SQL jobs computed them (alphabetical channels)."""
    return sessions.session_metrics(staged(spark, root, compat=True), gap, compat=True)


def assign_sessions(spark: SparkSession, root: str, gap: timedelta = config.SESSION_GAP) -> DataFrame:
    """Session number of every event of a known visitor."""
    return sessions.assign_sessions(staged(spark, root), gap)


def daily_sessions(spark: SparkSession, root: str, run_date=config.RUN_DATE, gap: timedelta = config.SESSION_GAP) -> DataFrame:
    """Sessions of one day's events only."""
    return sessions.daily_sessions(staged(spark, root), run_date, gap)


def _sessions_full(spark, root, gap=config.SESSION_GAP):
    return sessions.session_table(staged(spark, root, keep=("page_url",)), gap)


def conversion_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel of sessions by entry channel."""
    return reports.conversion_funnel_daily(session_metrics(spark, root))


def device_channel_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, purchases, revenue and mean length by device and channel."""
    return reports.device_channel_sessions(session_metrics(spark, root))


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Session length distribution by device in fixed buckets."""
    return reports.session_duration_histogram(session_metrics(spark, root))


def landing_page_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, bounces, purchases and revenue by landing page."""
    return reports.landing_page_performance(_sessions_full(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p90/p99 session length per device (1% relative)."""
    return approx.approx_session_duration_quantiles(session_metrics(spark, root))


def purchase_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every moment of every session with the behaviour so far and whether a purchase follows."""
    return propensity.purchase_moments(staged(spark, root))


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a purchase at the latest moment of every session that has not bought before.

    The model learns from four fifths of the visitors; ``held_out`` marks the rest.
    """
    moments = materialize(spark, purchase_training_set(spark, root), "purchase_moments")
    moments = moments.withColumn("held_out", F.crc32("unified_client") % 5 == 0)
    scored = propensity.score(moments, propensity.fit(moments.where("not held_out")))
    latest = F.max_by(F.struct("cut_ts", "score", "purchased", "held_out"), "cut_ts").alias("latest")
    return scored.groupBy("unified_client", "session_id").agg(latest).select("unified_client", "session_id", "latest.*")


def visitor_merge_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions over all ids that belong to one visitor."""
    return sessions.merged_sessions(staged(spark, root), keys.stitch_client_ids(raw_events(spark, root)))


# ------------------------------------------------------------------ attribution


def attribute_purchases(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """First-click and last-click channel of every purchase (7-day lookback)."""
    return attribution.attribute_purchases(staged(spark, root), run_date)


def attribute_purchases_compat(spark: SparkSession, root: str) -> DataFrame:
    """Attribution as the legacy SQL jobs computed it."""
    return attribution.attribute_purchases_compat(staged(spark, root, compat=True))


def purchase_touches(spark: SparkSession, root: str) -> DataFrame:
    """Every event of the buyer in the 7 days up to each purchase."""
    return attribution.purchase_touches(staged(spark, root))


def channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue by first-click and by last-click channel."""
    return reports.channel_revenue(attribute_purchases(spark, root))


def attribution_channel_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Hand-over from first-click to last-click channels."""
    return reports.attribution_channel_matrix(attribute_purchases(spark, root))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Touches, hours since first touch and distinct channels per purchase."""
    return reports.time_to_purchase(purchase_touches(spark, root))


def unattributed_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events whose revenue does not reach attribution, with the reason."""
    raw = raw_events(spark, root)
    attr = attribution.attribute_purchases(staging.stage_events(raw), with_key=True)
    return reports.unattributed_purchases(staging.purchase_events(raw), attr)


def _staged_with_names(spark, root):
    events = staged(spark, root, keep=("page_url", "referrer"))
    return events.withColumn("channel_name", channel_name("channel", "event_data", "page_url", "referrer")).drop("page_url", "referrer")


def channel_removal_effect(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue that would be lost without each channel."""
    table = materialize(spark, sessions.session_table(_staged_with_names(spark, root)), "sessions")
    return channel_value.channel_removal_effect(table)


def acquisition_channel_value(spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Returns, buyers and revenue of the visitors won through each channel, by age."""
    events = _staged_with_names(spark, root)
    return channel_value.acquisition_channel_value(events, attribution.attribute_purchases(events), start, end)


# ------------------------------------------------------------------ daily reports


def daily_kpis(spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Events, visitors, sessions, purchases, revenue and conversion per day."""
    st = staged(spark, root)
    return reports.daily_kpis(
        st, sessions.session_metrics(st), attribution.attribute_purchases(st), calendar(spark, start, end)
    )


def client_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime profile of every known visitor."""
    st = staged(spark, root)
    return reports.client_summary(st, sessions.session_metrics(st), attribution.attribute_purchases(st))


def channel_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct visitors per day and channel."""
    return reports.channel_mix_daily(staged(spark, root))


def new_vs_returning_daily(spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Active visitors per day split into new and returning."""
    return reports.new_vs_returning_daily(raw_events(spark, root), calendar(spark, start, end))


def bot_traffic_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Crawler agents: events, days, visitor ids, first and last time."""
    return reports.bot_traffic_by_agent(raw_events(spark, root))


def hidden_crawlers(spark: SparkSession, root: str) -> DataFrame:
    """Visitors who browse like crawlers but do not say so in their agent text."""
    return crawlers.hidden_crawlers(raw_events(spark, root))


def hourly_event_volume(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC hour and event name."""
    return reports.hourly_event_volume(raw_events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Events per event day and delivery day."""
    return reports.late_event_report(raw_events(spark, root))


def approx_daily_clients(spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Approximate distinct visitors per day (within 2%)."""
    return approx.approx_daily_clients(raw_events(spark, root), calendar(spark, start, end))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Most viewed page paths (at least 0.75% of page views)."""
    return approx.approx_top_pages(raw_events(spark, root))


def open_carts(spark: SparkSession, root: str, as_of=config.AS_OF) -> DataFrame:
    """Visitors who left products in the cart without buying."""
    return reports.open_carts(staged(spark, root), as_of)


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others that most of its visitors also viewed."""
    return reports.related_products(raw_events(spark, root))


def revenue_gap_orders(spark: SparkSession, root: str, start=config.PERIOD_START, end=config.PERIOD_END) -> DataFrame:
    """Orders behind the revenue difference of the health log, with the cause."""
    return reports.revenue_gap_orders(purchase_events(spark, root), read_table(spark, root, ATTRIBUTION_STORE), start, end)


def ad_click_conversions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ad click that led to each order.

    Also written as CSV files with a header to ``out/upload``, in a folder for each network.
    """
    raw, base = raw_events(spark, root), out or new_output_dir(spark, "ad_click_conversions")
    found = attribution.ad_click_conversions(attribution.attribute_purchases(staged(spark, root)), attribution.ad_clicks(raw))
    conversions = materialize(spark, found, "conversions", f"{base}/conversions")
    write_csv(conversions, f"{base}/upload", partition_by=["network"])
    return conversions


def orphan_checkout_clients(spark: SparkSession, root: str) -> DataFrame:
    """Buyers who never added a product to the cart."""
    return reports.orphan_checkout_clients(raw_events(spark, root))


def heavy_clients_list(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """Visitors with more than ``limit`` events."""
    return reports.heavy_clients_list(raw_events(spark, root), limit)


def inconsistent_agent_clients(spark: SparkSession, root: str) -> DataFrame:
    """Visitors seen with more than one agent."""
    return reports.inconsistent_agent_clients(raw_events(spark, root))


def out_of_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events that arrived after a later event of the same visitor."""
    from clicktrail.operators.quality import arrival_lags

    lags = arrival_lags(raw_events(spark, root))
    return lags.where(F.col("ts") < F.col("prev_ts")).select(
        "pkey", "unified_client", "source_file", "source_line", "ts", "prev_ts"
    )
