"""What channels are worth: credit by removal, and the value of visitors they won."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import ATTRIBUTION_LOOKBACK
from clicktrail.operators.staging import event_order

CLIENT = "unified_client"
# Most channels whose chain is solved at once: 200 MB of numbers.
MOST_CHANNELS = 5_000

REMOVAL_SCHEMA = "channel string, removal_effect double"


def journeys(sessions: DataFrame, pause: timedelta = ATTRIBUTION_LOOKBACK) -> DataFrame:
    """Sessions with their ``journey`` number and the ``next`` step of the visitor.

    A journey ends after a session with a purchase, or when the visitor stays
    away for longer than ``pause``.  ``next`` is a struct of the next session's
    channel, or NULL with ``converted`` or not at the journey's end.
    """
    order = Window.partitionBy(CLIENT).orderBy("session_id")
    away = F.col("session_start") - F.lag("session_end").over(order) > F.lit(pause)
    begins = F.coalesce(away | (F.lag("purchases").over(order) > 0), F.lit(True))
    marked = sessions.withColumn("begins", begins)
    goes_on = ~F.coalesce(F.lead("begins").over(order), F.lit(True))
    journey = F.sum(F.col("begins").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return marked.select(
        CLIENT, journey.alias("journey"), "begins", "session_revenue", F.col("entry_channel").alias("channel"),
        (F.col("purchases") > 0).alias("converted"), goes_on.alias("goes_on"), F.lead("entry_channel").over(order).alias("next_channel"),
    )


def removal_effects(steps: list[tuple]) -> dict[str, float]:
    """Share of conversions lost without each channel, from counted steps.

    ``steps`` holds ``(from, to, converted, count)``: a NULL ``from`` is the start of
    journeys and a NULL ``to`` their end.  Whoever reaches a channel converts from
    there as often as anyone does, so what a channel's removal costs is the chance to
    reach it times the chance to convert from it.
    """
    names = sorted({c for s in steps for c in s[:2] if c is not None})
    if len(names) > MOST_CHANNELS:
        raise ValueError(f"{len(names)} channels are more than {MOST_CHANNELS}: join rare ones first")
    place = {name: i + 1 for i, name in enumerate(names)} | {None: 0}
    chain, ends = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = np.zeros(len(place))
    for start, to, converted, count in steps:
        total[place[start]] += count
        if to is not None:
            chain[place[start], place[to]] += count
        elif converted:
            ends[place[start]] += count
    if not ends.any():
        return {}
    visits = np.linalg.inv(np.eye(len(place)) - chain / total[:, None])
    convert = visits @ (ends / total)
    reach = visits[0] / visits.diagonal()
    return {name: float(reach[i] * convert[i] / convert[0]) for name, i in place.items() if i}


def channel_removal_effect(sessions: DataFrame, pause: timedelta = ATTRIBUTION_LOOKBACK) -> DataFrame:
    """Credit each channel with the purchases and revenue that would be lost without it.

    ``sessions`` carry the ``entry_channel`` of their first event and should be a
    written table.  Journeys are a first-order Markov chain over channels; only its
    step counts reach the driver, a row for each pair of channels that follow each
    other.  Without any purchase the credits are NULL.
    """
    touched = journeys(sessions, pause)
    begun = touched.where("begins").groupBy("channel").agg(F.count(F.lit(1)).alias("n"))
    onward = touched.groupBy("channel", F.when(F.col("goes_on"), F.col("next_channel")).alias("to"), "converted").agg(F.count(F.lit(1)).alias("n"))
    steps = [(None, r.channel, False, r.n) for r in begun.collect()] + [tuple(r) for r in onward.collect()]
    effects = removal_effects(steps)
    effect = sessions.sparkSession.createDataFrame(list(effects.items()), REMOVAL_SCHEMA)

    containing = touched.select("channel", CLIENT, "journey").distinct().groupBy("channel").agg(F.count(F.lit(1)).alias("journeys"))
    won = touched.where("converted").agg(F.count(F.lit(1)).alias("conversions"), F.coalesce(F.sum("session_revenue"), F.lit(0)).alias("revenue")).first()
    share = F.col("removal_effect") / F.lit(sum(effects.values()) or None).cast("double")
    return containing.join(effect, "channel", "left").select(
        "channel", "journeys", "removal_effect",
        (share * F.lit(float(won.conversions))).alias("credited_conversions"),
        (share * F.lit(float(won.revenue))).alias("credited_revenue"),
    )


def acquisition_channel_value(staged: DataFrame, attributed: DataFrame, start: date, end: date) -> DataFrame:
    """Visitors won through each channel, and what they do and buy by days since then.

    ``staged`` events carry ``channel_name``; ``attributed`` holds one row for each
    purchase.  A visitor counts at every age that it can have reached by ``end``.
    Figures are summed by channel, first day and age before ages are filled up, so
    no visitor takes more than its own days.
    """
    event_day = F.col("event_date")
    seen = staged.where(F.col(CLIENT).isNotNull() & event_day.between(F.lit(start), F.lit(end))).withColumn("_o", event_order())
    won = seen.groupBy(CLIENT).agg(F.min("event_date").alias("first_day"), F.min_by("channel_name", "_o").alias("channel"))
    cohort = ["channel", "first_day"]
    sizes = won.groupBy(*cohort).agg(F.count(F.lit(1)).alias("visitors"))
    age = lambda day: F.date_diff(day, "first_day").alias("age")

    active = seen.select(CLIENT, "event_date").distinct().join(won, CLIENT).groupBy(*cohort, age("event_date")).agg(F.count(F.lit(1)).alias("active"))
    bought = attributed.join(won, CLIENT).where(F.col("purchase_date").between(F.col("first_day"), F.lit(end)))
    bought = bought.groupBy(CLIENT, *cohort, "purchase_date").agg(F.sum("revenue").alias("revenue"))
    earlier = F.min("purchase_date").over(Window.partitionBy(CLIENT))
    bought = bought.withColumn("first", (F.col("purchase_date") == earlier).cast("long"))
    bought = bought.groupBy(*cohort, age("purchase_date")).agg(F.sum("first").alias("buyers"), F.sum("revenue").alias("revenue"))

    # One row for each cohort and age from here on.
    ages = F.explode(F.sequence(F.lit(0), F.date_diff(F.lit(end), "first_day"))).alias("age")
    table = sizes.select("*", ages).join(active, [*cohort, "age"], "left").join(bought, [*cohort, "age"], "left")
    so_far = Window.partitionBy(*cohort).orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    table = table.select("channel", "age", "visitors", "active", *[F.sum(c).over(so_far).alias(c) for c in ("buyers", "revenue")])
    return table.groupBy("channel", F.col("age").cast("long").alias("age")).agg(
        F.sum("visitors").alias("visitors"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("active", "buyers")],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
    )
