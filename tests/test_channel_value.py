"""Channel credit and cohorts against chains and loops worked out by hand."""

import datetime as dt
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from clicktrail.functions.channel import channel_name
from clicktrail.operators import attribution, channel_value
from clicktrail.plans import analytics

SESSIONS = "unified_client string, session_id long, session_start timestamp, session_end timestamp, purchases long, session_revenue double, entry_channel string"


def made_up_sessions(spark, journeys):
    """``journeys``: each visitor's (day, channel, purchases) sessions."""
    at = lambda day: dt.datetime(2025, 1, 1) + dt.timedelta(days=day)
    rows = [(f"v{v}", i, at(day), at(day), bought, 10.0 * bought, channel) for v, talk in enumerate(journeys) for i, (day, channel, bought) in enumerate(talk, 1)]
    return spark.createDataFrame(rows, SESSIONS)


def test_removal_effect_of_a_small_chain(spark):
    """Start leads to A twice and to B twice.  A leads to B once and ends once without
    a purchase; B converts twice and ends once.  From B 2/3 convert, from A 1/3, from
    the start 1/2.  Without A only half of the journeys begin at B: 1/3 convert."""
    frame = made_up_sessions(spark, [[(0, "A", 0), (1, "B", 1)], [(0, "A", 0), (8.5, "B", 1)], [(0, "B", 0)]])
    rows = {r.channel: r for r in channel_value.channel_removal_effect(frame).collect()}
    assert (rows["A"].journeys, rows["B"].journeys) == (2, 3)
    assert rows["A"].removal_effect == pytest.approx(1 - (1 / 3) / (1 / 2))
    assert rows["B"].removal_effect == pytest.approx(1)
    assert rows["A"].credited_conversions == pytest.approx(2 * (1 / 3) / (4 / 3))
    assert rows["B"].credited_revenue == pytest.approx(20 / (4 / 3))


def test_no_purchase_gives_no_credit(spark):
    rows = channel_value.channel_removal_effect(made_up_sessions(spark, [[(0, "A", 0), (1, "A", 0)]])).collect()
    assert [tuple(r) for r in rows] == [("A", 1, None, None, None)]


def test_removal_equals_leaving_the_channel_out():
    """Solved again for each channel, with every step into it ending without a purchase."""
    steps = [(None, "a", False, 5), (None, "b", False, 3), ("a", "a", False, 2), ("a", "b", False, 4), ("a", None, True, 1), ("b", "c", False, 5), ("b", None, False, 2), ("c", "a", False, 2), ("c", None, True, 3)]

    def chance(without):
        value = dict.fromkeys([None, "a", "b", "c"], 0.0)
        for _ in range(500):
            for start in value:
                own = [s for s in steps if s[0] == start]
                won = sum(n * (converted if to is None else value[to] * (to != without)) for _, to, converted, n in own)
                value[start] = won / sum(s[3] for s in own)
        return value[None]

    found = channel_value.removal_effects(steps)
    assert found == pytest.approx({c: 1 - chance(c) / chance("") for c in "abc"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts_equal_a_plain_count(spark, folder):
    root, start, end = data_dir(folder), dt.date(2025, 2, 23), dt.date(2025, 3, 8)
    staged = analytics.staged(spark, root, keep=("page_url", "referrer"))
    staged = staged.withColumn("name", channel_name("channel", "event_data", "page_url", "referrer"))
    events = staged.where(F.col("unified_client").isNotNull() & F.col("event_date").between(F.lit(start), F.lit(end)))
    first, days, bought = {}, defaultdict(set), defaultdict(list)
    for r in events.select("unified_client", "ts", "pkey", "channel", "name", "event_date").collect():
        order = (r.ts, (r.pkey or "").encode(), r.channel.encode())
        first[r.unified_client] = min(first.get(r.unified_client, (order, r.name)), (order, r.name))
        days[r.unified_client].add(r.event_date)
    for r in attribution.attribute_purchases(staged).collect():
        bought[r.unified_client].append((r.purchase_date, r.revenue or 0))
    want = defaultdict(lambda: [0, 0, 0, 0])
    for visitor, (_, name) in first.items():
        day = min(days[visitor])
        for age in range((end - day).days + 1):
            until = day + dt.timedelta(days=age)
            paid = [revenue for when, revenue in bought[visitor] if day <= when <= until]
            for i, value in enumerate((1, until in days[visitor], bool(paid), sum(paid))):
                want[name, age][i] += value
    got = analytics.acquisition_channel_value(spark, root).collect()
    assert {(r.channel, r.age): list(r)[2:] for r in got} == dict(want)
    assert all(r.active == r.visitors for r in got if r.age == 0)
