"""First-click and last-click attribution of purchases.

Purchases are the staged ``checkout_completed`` events with a visitor and a
time.  Re-sent purchases are de-duplicated: per order id the last purchase in
event order is kept; purchases without an order id are kept once per
(visitor, time).  A purchase's *touches* are the visitor's events from the
purchase time minus the lookback (7 days) to the purchase time, both ends
included; the purchase itself is a touch.

The first touch is the visitor's first event at or after ``purchase - 7 days``
and the last touch the last event at the purchase's own time, so both are
found without pairing purchases with events:

* last click: an equi-join on (visitor, time) with a per-(visitor, time)
  summary of the events;
* first click: an as-of lookup.  Lookup markers are placed in the visitor's
  time-sliced event stream; a window finds the next event within the slice,
  and a per-slice summary carries the answer over from later slices.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import ATTRIBUTION_LOOKBACK, CLICK_PARAMETERS, PURCHASE
from clicktrail.functions.payload import parsed_payload, payload_transaction_id
from clicktrail.functions.time import utc_date
from clicktrail.operators.slices import DEFAULT_SLICER, TimeSlicer
from clicktrail.operators.staging import event_order, unified_client

CLIENT = "unified_client"
ATTRIBUTION_COLUMNS = (
    "transaction_id",
    "unified_client",
    "purchase_ts",
    "revenue",
    "first_click_channel",
    "last_click_channel",
    "purchase_date",
)


def touch_events(staged: DataFrame) -> DataFrame:
    """Events that can be touches: with a visitor and a time."""
    return staged.where(F.col(CLIENT).isNotNull() & F.col("ts").isNotNull()).withColumn("_o", event_order())


def purchases_with_ids(staged: DataFrame) -> DataFrame:
    """Attributable purchases with their order id and order key."""
    return (
        touch_events(staged)
        .where(F.col("event_name") == F.lit(PURCHASE))
        .withColumn("transaction_id", payload_transaction_id(parsed_payload("event_data")))
    )


def kept_purchases(staged: DataFrame) -> DataFrame:
    """One purchase per order id (the last in event order), and one per
    (visitor, time) for purchases without an order id.

    Both reductions are aggregations (``max_by``), so re-sent orders are
    combined map-side and no order id has to fit in one task.
    """
    p = purchases_with_ids(staged)
    rec = F.struct(
        F.col("transaction_id"),
        F.col(CLIENT),
        F.col("ts").alias("purchase_ts"),
        F.col("revenue"),
        F.col("pkey"),
        F.col("_o"),
    )
    with_id = (
        p.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max_by(rec, F.col("_o")).alias("k"))
        .select("k.*")
    )
    without_id = (
        p.where(F.col("transaction_id").isNull())
        .groupBy(CLIENT, "ts")
        .agg(F.max_by(rec, F.col("_o")).alias("k"))
        .select("k.*")
    )
    return with_id.unionByName(without_id).withColumn("purchase_date", utc_date("purchase_ts"))


def per_time_channels(events: DataFrame) -> DataFrame:
    """Per (visitor, time): channel of the first and of the last event in
    event order at that time."""
    return events.groupBy(CLIENT, "ts").agg(
        F.min_by("channel", "_o").alias("_ch"), F.max_by("channel", "_o").alias("last_click_channel")
    )


def _first_touch(
    events: DataFrame, purchases: DataFrame, lookback: timedelta, slicer: TimeSlicer, per_time: DataFrame | None = None
) -> DataFrame:
    """Channel of the first event at or after ``purchase_ts - lookback``."""
    firsts = (per_time_channels(events) if per_time is None else per_time).select(CLIENT, "ts", "_ch")
    # Hot hours are sampled from the events themselves: a visitor-hour has at
    # most as many distinct times as events, so this never under-slices.
    hot = slicer.hot_slices(events, [CLIENT], "ts")
    marks = purchases.select(
        CLIENT,
        (F.col("purchase_ts") - F.lit(lookback)).alias("ts"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("_ch"),
        F.struct("transaction_id", "purchase_ts").alias("_p"),
    )
    stream = firsts.select(
        CLIENT, "ts", F.lit(1).alias("_kind"), "_ch", F.lit(None).cast(marks.schema["_p"].dataType).alias("_p")
    ).unionByName(marks)
    stream = slicer.apply(stream, [CLIENT], "ts", hot)
    hit = F.when(F.col("_kind") == 1, F.col("_ch"))
    # Latest first: the next event in time is then the last one seen, and the
    # frame only grows, so each row costs the same however many events there are.
    w = Window.partitionBy(CLIENT, "_slice").orderBy(F.desc("ts"), F.desc("_kind")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = stream.withColumn("_next", F.last(hit, ignorenulls=True).over(w))
    per_slice = stream.groupBy(CLIENT, "_slice").agg(F.min_by(hit, F.when(F.col("_kind") == 1, F.col("ts"))).alias("_sfirst"))
    ws = Window.partitionBy(CLIENT).orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select(CLIENT, "_slice", F.last("_sfirst", ignorenulls=True).over(ws).alias("_carry"))
    found = local.where(F.col("_kind") == 0).join(carry, [CLIENT, "_slice"], "left")
    return found.select(
        F.col("_p.transaction_id").alias("transaction_id"),
        CLIENT,
        F.col("_p.purchase_ts").alias("purchase_ts"),
        F.coalesce("_next", "_carry").alias("first_click_channel"),
    )


def attribute_purchases(
    staged: DataFrame,
    run_date=None,
    lookback: timedelta = ATTRIBUTION_LOOKBACK,
    slicer: TimeSlicer = DEFAULT_SLICER,
    with_key: bool = False,
    kept: DataFrame | None = None,
    last_date=None,
) -> DataFrame:
    """One row per kept purchase with its first-click and last-click channel.

    ``run_date`` keeps only purchases of that UTC day (touches may lie on
    earlier days), or of the days up to ``last_date``; ``None`` attributes every
    day.  ``with_key`` adds the event key (``pkey``) of the kept purchase event.
    ``kept`` supplies the kept purchases when they were de-duplicated over a
    wider set of events.
    """
    if lookback < timedelta(0):
        raise ValueError("lookback must not be negative")
    events = touch_events(staged)
    kept = kept_purchases(staged) if kept is None else kept
    if run_date is not None:
        last_date = last_date or run_date
        kept = kept.where(F.col("purchase_date").between(F.lit(run_date), F.lit(last_date)))
        # Only these days can hold a touch of the purchases.
        midnight, end = (datetime.combine(day, time(0), tzinfo=timezone.utc) for day in (run_date, last_date + timedelta(days=1)))
        events = events.where((F.col("ts") >= F.lit(midnight - lookback)) & (F.col("ts") < F.lit(end)))
    per_time = per_time_channels(events)
    lasts = per_time.select(CLIENT, F.col("ts").alias("purchase_ts"), "last_click_channel")
    with_last = kept.join(lasts, [CLIENT, "purchase_ts"], "left")
    firsts = _first_touch(events, kept, lookback, slicer, per_time)
    joined = with_last.join(
        firsts,
        with_last["transaction_id"].eqNullSafe(firsts["transaction_id"])
        & (with_last[CLIENT] == firsts[CLIENT])
        & (with_last["purchase_ts"] == firsts["purchase_ts"]),
        "left",
    )
    cols = [
        with_last["transaction_id"],
        with_last[CLIENT],
        with_last["purchase_ts"],
        with_last["revenue"],
        firsts["first_click_channel"],
        with_last["last_click_channel"],
        with_last["purchase_date"],
    ]
    if with_key:
        cols.append(with_last["pkey"])
    return joined.select(*cols)


def late_touch_days(
    staged: DataFrame, delivered: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK, slicer: TimeSlicer = DEFAULT_SLICER
) -> DataFrame:
    """Purchase days whose attribution the ``delivered`` events can change.

    ``staged`` holds all events, the delivered ones included.  A purchase is
    reached if its visitor has a delivered event within the lookback.  The
    earliest such event is the first at or after ``purchase - lookback``; the
    latest is found by the same lookup on mirrored times.
    """
    purchases = kept_purchases(staged)
    times = delivered.where(F.col(CLIENT).isNotNull() & F.col("ts").isNotNull()).select(CLIENT, "ts").distinct()

    def mirrored(name: str):
        return F.timestamp_micros(-F.unix_micros(name)).alias(name)

    def nearest(times: DataFrame, purchases: DataFrame, lookback: timedelta) -> DataFrame:
        marked = times.withColumn("_ch", F.unix_micros("ts").cast("string"))
        found = _first_touch(times, purchases, lookback, slicer, marked)
        return found.select("purchase_ts", F.timestamp_micros(F.col("first_click_channel").cast("long")).alias("ts"))

    first = nearest(times, purchases, lookback).select("purchase_ts", F.when(F.col("ts") <= F.col("purchase_ts"), F.col("ts")).alias("first"))
    back = nearest(times.select(CLIENT, mirrored("ts")), purchases.select("transaction_id", CLIENT, mirrored("purchase_ts")), timedelta(0))
    back = back.select(mirrored("purchase_ts"), mirrored("ts"))
    last = back.where(F.col("ts") >= F.col("purchase_ts") - F.lit(lookback)).select("purchase_ts", F.col("ts").alias("last"))
    both = first.withColumn("one", F.lit(1)).unionByName(last, allowMissingColumns=True)
    days = both.groupBy(utc_date("purchase_ts").alias("purchase_date")).agg(
        F.count("one").alias("purchases"),
        F.count("first").alias("reached_purchases"),
        F.min("first").alias("first_delivered_ts"),
        F.max("last").alias("last_delivered_ts"),
    )
    return days.where("reached_purchases > 0")


def ad_clicks(raw: DataFrame) -> DataFrame:
    """The ad click of each (visitor, time): network, click id and time.

    A click is an event whose page address, or else referrer, carries a click id.
    Of several at one time the one with the highest event key counts.
    """
    pattern = f"[?&]({'|'.join(CLICK_PARAMETERS)})=([^&#]+)"
    found = lambda url: F.when(F.regexp_extract(url, pattern, 2) != "", F.struct(F.regexp_extract(url, pattern, 1).alias("network"), F.regexp_extract(url, pattern, 2).alias("click_id")))
    clicks = raw.select(unified_client().alias(CLIENT), "ts", "pkey", F.coalesce(found("page_url"), found("referrer")).alias("_click"))
    clicks = clicks.where(F.col(CLIENT).isNotNull() & F.col("ts").isNotNull() & F.col("_click").isNotNull())
    order = F.struct(F.coalesce("pkey", F.lit("")), "_click")
    return clicks.groupBy(CLIENT, F.col("ts").alias("click_ts")).agg(F.max_by("_click", order).alias("_click")).select(CLIENT, "click_ts", "_click.*")


def ad_click_conversions(
    purchases: DataFrame, clicks: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK, slicer: TimeSlicer = DEFAULT_SLICER
) -> DataFrame:
    """Purchases with the visitor's latest ad click in the lookback; others are left out.

    The latest click is the first one after the purchase on mirrored times, so
    purchases are not paired with clicks.
    """
    mirrored = lambda name: F.timestamp_micros(-F.unix_micros(name))
    times = clicks.select(CLIENT, mirrored("click_ts").alias("ts"))
    marks = purchases.select("transaction_id", CLIENT, mirrored("purchase_ts").alias("purchase_ts"))
    found = _first_touch(times, marks, timedelta(0), slicer, times.withColumn("_ch", F.unix_micros("ts").cast("string")))
    latest = found.where("first_click_channel is not null").select(
        F.col("transaction_id").alias("_id"), CLIENT, mirrored("purchase_ts").alias("purchase_ts"),
        F.timestamp_micros(-F.col("first_click_channel").cast("long")).alias("click_ts"),
    )
    latest = latest.where(F.col("click_ts") >= F.col("purchase_ts") - F.lit(lookback)).join(clicks, [CLIENT, "click_ts"])
    led = purchases.join(latest, [CLIENT, "purchase_ts"]).where(F.col("transaction_id").eqNullSafe(F.col("_id")))
    return led.select("transaction_id", CLIENT, "purchase_ts", "revenue", "network", "click_id", "click_ts")


def _touch_days(purchases: DataFrame, lookback: timedelta) -> DataFrame:
    start = F.col("purchase_ts") - F.lit(lookback)
    return purchases.withColumn("_day", F.explode(F.sequence(utc_date(start), utc_date("purchase_ts"))))


def purchase_touches(
    staged: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK, purchases: DataFrame | None = None
) -> DataFrame:
    """Every (kept purchase, touch) pair: the buyer's events in the lookback.

    Each purchase is expanded to the calendar days its lookback covers and
    joined to the events on (visitor, day), so candidate pairs never reach
    beyond those days; skewed (visitor, day) partitions are split by
    adaptive execution.
    """
    events = touch_events(staged).withColumn("_day", F.col("event_date"))
    kept = kept_purchases(staged) if purchases is None else purchases
    days = _touch_days(kept, lookback)
    pairs = days.join(
        events.select(
            CLIENT,
            "_day",
            F.col("pkey").alias("touch_pkey"),
            F.col("ts").alias("touch_ts"),
            F.col("event_name").alias("touch_event_name"),
            F.col("channel").alias("touch_channel"),
        ),
        [CLIENT, "_day"],
        "inner",
    ).where(
        (F.col("touch_ts") >= F.col("purchase_ts") - F.lit(lookback)) & (F.col("touch_ts") <= F.col("purchase_ts"))
    )
    return pairs.select(
        "transaction_id",
        CLIENT,
        "purchase_ts",
        "touch_pkey",
        "touch_ts",
        "touch_event_name",
        "touch_channel",
    )


def attribute_purchases_compat(staged_compat: DataFrame, lookback: timedelta = ATTRIBUTION_LOOKBACK) -> DataFrame:
    """Attribution as the legacy SQL jobs computed it.

    Purchases are grouped by (order id, revenue, purchase date) with NULL
    equal to NULL; the touches of all purchases in a group are pooled and the
    alphabetically smallest and greatest touch channel are taken.
    """
    p = purchases_with_ids(staged_compat).select(
        "transaction_id",
        CLIENT,
        F.col("ts").alias("purchase_ts"),
        "revenue",
        F.col("event_date").alias("purchase_date"),
    )
    events = touch_events(staged_compat).select(CLIENT, F.col("event_date").alias("_day"), "ts", "channel")
    days = _touch_days(p, lookback)
    pairs = days.join(events, [CLIENT, "_day"], "inner").where(
        (F.col("ts") >= F.col("purchase_ts") - F.lit(lookback)) & (F.col("ts") <= F.col("purchase_ts"))
    )
    return pairs.groupBy("transaction_id", "revenue", "purchase_date").agg(
        F.min("channel").alias("first_click_channel"), F.max("channel").alias("last_click_channel")
    ).select("transaction_id", "revenue", "first_click_channel", "last_click_channel", "purchase_date")
