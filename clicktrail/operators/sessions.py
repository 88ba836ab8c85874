"""Gap-based sessions per visitor.

A visitor's events, in event order (time, key, channel), form one session
until the time to the next event is *more* than the gap (30 minutes by
default); exactly the gap still continues the session.  Sessions are
numbered 1, 2, ... per visitor.

Plan: events are windowed by (visitor, time slice) to cut them into
*pieces* (runs without an inner gap), pieces are aggregated where they are,
and only the small piece table is windowed by visitor to join pieces into
sessions.  Pieces are merged with a running maximum of their end times, so the
same merge also absorbs late events that fall inside or between earlier
sessions (used by the streaming refresh).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import ADD_TO_CART, CHECKOUT_STARTED, PAGE_VIEW, PURCHASE, SESSION_GAP
from clicktrail.operators.slices import DEFAULT_SLICER, TimeSlicer
from clicktrail.operators.staging import event_order

CLIENT = "unified_client"
SESSION_COLUMNS = (
    "unified_client",
    "session_id",
    "session_start",
    "session_end",
    "page_views",
    "add_to_carts",
    "checkouts_started",
    "purchases",
    "session_revenue",
    "first_channel",
    "last_channel",
    "device",
)

# Columns of the event on which a session starts, and their names in the session.
LANDING_COLUMNS = (("page_url", "landing_url"), ("channel_name", "entry_channel"))


def _count(name: str):
    return F.count_if(F.col("event_name") == F.lit(name))


def session_events(staged: DataFrame, compat: bool = False) -> DataFrame:
    """Events that take part in sessions: a time, and a visitor unless ``compat``.

    In compat mode events without a visitor form one NULL visitor.
    """
    cond = F.col("ts").isNotNull()
    if not compat:
        cond = cond & F.col(CLIENT).isNotNull()
    return staged.where(cond)


def _cut_pieces(events: DataFrame, gap: timedelta, slicer: TimeSlicer, size: int) -> DataFrame:
    ev = events.withColumn("_o", event_order())
    ev = slicer.dealt(slicer.slice_of(ev, [CLIENT], "ts"), size, CLIENT, "_slice")
    w = Window.partitionBy(CLIENT, "_slice").orderBy("_o")
    prev = F.lag("ts").over(w)
    ev = ev.withColumn("_brk", (prev.isNull() | ((F.col("ts") - prev) > F.lit(gap))).cast("int"))
    return ev.withColumn(
        "_piece", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_brk")


def _piece_aggregates(compat: bool, with_landing=()):
    aggs = [
        F.min("_o").alias("_first"),
        F.max("_o").alias("_last"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        _count(PAGE_VIEW).alias("page_views"),
        _count(ADD_TO_CART).alias("add_to_carts"),
        _count(CHECKOUT_STARTED).alias("checkouts_started"),
        _count(PURCHASE).alias("purchases"),
        F.sum("revenue").alias("session_revenue"),
        F.count(F.lit(1)).alias("events"),
    ]
    if compat:
        aggs += [
            F.min("channel").alias("first_channel"),
            F.max("channel").alias("last_channel"),
            F.min("device").alias("device"),
        ]
    else:
        aggs += [
            F.min_by("channel", "_o").alias("first_channel"),
            F.max_by("channel", "_o").alias("last_channel"),
            F.min_by("device", "_o").alias("device"),
        ]
    aggs += [F.min_by(column, "_o").alias(name) for column, name in with_landing]
    return aggs


def merge_pieces(pieces: DataFrame, gap: timedelta, compat: bool = False, with_landing=()) -> DataFrame:
    """Join per-visitor pieces into numbered sessions.

    ``pieces`` has one row per run of events without an inner gap, with the
    columns produced by the piece aggregation (``_first``/``_last`` order
    keys, start, end, counts, revenue, channels, device, events).
    """
    w = Window.partitionBy(CLIENT).orderBy("_first")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = (prev_end.isNull() | ((F.col("session_start") - prev_end) > F.lit(gap))).cast("long")
    numbered = pieces.withColumn("_new", starts).withColumn(
        "session_id", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    aggs = [
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("page_views").alias("page_views"),
        F.sum("add_to_carts").alias("add_to_carts"),
        F.sum("checkouts_started").alias("checkouts_started"),
        F.sum("purchases").alias("purchases"),
        F.sum("session_revenue").alias("session_revenue"),
        F.sum("events").alias("events"),
    ]
    if compat:
        aggs += [
            F.min("first_channel").alias("first_channel"),
            F.max("last_channel").alias("last_channel"),
            F.min("device").alias("device"),
        ]
    else:
        aggs += [
            F.min_by("first_channel", "_first").alias("first_channel"),
            F.max_by("last_channel", "_last").alias("last_channel"),
            F.min_by("device", "_first").alias("device"),
        ]
    aggs += [F.min_by(name, "_first").alias(name) for _, name in with_landing]
    return numbered.groupBy(CLIENT, "session_id").agg(*aggs)


def _finish(sessions: DataFrame, extra=()) -> DataFrame:
    cols = [
        F.col(CLIENT),
        F.col("session_id").cast("long").alias("session_id"),
        F.col("session_start"),
        F.col("session_end"),
        F.col("page_views").cast("long").alias("page_views"),
        F.col("add_to_carts").cast("long").alias("add_to_carts"),
        F.col("checkouts_started").cast("long").alias("checkouts_started"),
        F.col("purchases").cast("long").alias("purchases"),
        F.col("session_revenue").cast("decimal(28,4)").alias("session_revenue"),
        F.col("first_channel"),
        F.col("last_channel"),
        F.col("device"),
    ]
    cols += [F.col(c) for c in extra]
    return sessions.select(*cols)


def session_table(
    staged: DataFrame,
    gap: timedelta = SESSION_GAP,
    compat: bool = False,
    slicer: TimeSlicer = DEFAULT_SLICER,
    extra=(),
) -> DataFrame:
    """Sessions with internal columns: ``events``, those of ``LANDING_COLUMNS``
    that the staged rows carry, and the ``_first``/``_last`` order keys."""
    with_landing = [(column, name) for column, name in LANDING_COLUMNS if column in staged.columns]
    events = session_events(staged, compat)
    size = events.count()
    ev = _cut_pieces(events, gap, slicer, size)
    pieces = ev.groupBy(CLIENT, "_slice", "_piece").agg(*_piece_aggregates(compat, with_landing))
    return merge_pieces(slicer.dealt(pieces, size, CLIENT), gap, compat, with_landing)


def session_metrics(
    staged: DataFrame,
    gap: timedelta = SESSION_GAP,
    compat: bool = False,
    slicer: TimeSlicer = DEFAULT_SLICER,
) -> DataFrame:
    """One row per session: start, end, event counts, revenue, channels, device.

    ``first_channel``/``last_channel`` are the channels of the first and last
    event and ``device`` that of the first event.  ``compat=True`` takes the
    alphabetically smallest and greatest channel and the smallest device, and
    keeps events without a visitor as one NULL visitor.
    """
    return _finish(session_table(staged, gap, compat, slicer))


def assign_sessions(
    staged: DataFrame,
    gap: timedelta = SESSION_GAP,
    slicer: TimeSlicer = DEFAULT_SLICER,
    keep=(),
) -> DataFrame:
    """Every event of a known visitor tagged with its session number."""
    events = session_events(staged)
    ev = _cut_pieces(events, gap, slicer, events.count())
    pieces = ev.groupBy(CLIENT, "_slice", "_piece").agg(F.min("_o").alias("_first"), F.max("ts").alias("session_end"), F.min("ts").alias("session_start"))
    w = Window.partitionBy(CLIENT).orderBy("_first")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = (prev_end.isNull() | ((F.col("session_start") - prev_end) > F.lit(gap))).cast("long")
    ids = pieces.withColumn("_new", starts).select(
        CLIENT,
        "_slice",
        "_piece",
        F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("session_id"),
    )
    tagged = ev.join(ids, [CLIENT, "_slice", "_piece"], "inner")
    cols = ["pkey", CLIENT, "ts", "event_name", F.col("session_id").cast("long").alias("session_id")]
    return tagged.select(*cols, *keep)


def merged_sessions(
    staged: DataFrame, visitors: DataFrame, gap: timedelta = SESSION_GAP, slicer: TimeSlicer = DEFAULT_SLICER
) -> DataFrame:
    """Sessions over all ids of a visitor, with the number of ids in each.

    ``visitors`` gives the ``canonical_client`` of every ``client_key``.  Most ids
    stand alone, so only the others are looked up.
    """
    linked = visitors.where("client_key <> canonical_client").select(F.col("client_key").alias(CLIENT), "canonical_client")
    events = staged.join(linked, CLIENT, "left").withColumn("visitor_id", F.col(CLIENT))
    events = events.withColumn(CLIENT, F.coalesce("canonical_client", CLIENT)).drop("canonical_client")
    ids = assign_sessions(events, gap, slicer, keep=("visitor_id",)).groupBy(CLIENT, "session_id").agg(F.count_distinct("visitor_id").alias("visitor_ids"))
    found = session_metrics(events, gap, slicer=slicer).join(ids, [CLIENT, "session_id"])
    return found.select(F.col(CLIENT).alias("canonical_client"), "session_id", "visitor_ids", *SESSION_COLUMNS[2:])


def day_events(staged: DataFrame, day) -> DataFrame:
    """Staged events of one UTC day; the time range reaches the Parquet scan."""
    from datetime import datetime, time

    from clicktrail.config import UTC

    start = datetime.combine(day, time(0), tzinfo=UTC)
    end = start + timedelta(days=1)
    return staged.where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)) & (F.col("event_date") == F.lit(day))
    )


def daily_sessions(
    staged: DataFrame,
    run_date,
    gap: timedelta = SESSION_GAP,
    compat: bool = False,
    slicer: TimeSlicer = DEFAULT_SLICER,
) -> DataFrame:
    """Sessions from one day's events only, so they are cut at midnight."""
    return session_metrics(day_events(staged, run_date), gap, compat, slicer)
