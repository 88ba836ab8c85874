"""Open carts, session drift and merged visitors against plain loops and laws."""

import datetime as dt
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from clicktrail.config import AS_OF
from clicktrail.operators import reports, sessions, stores
from clicktrail.plans import analytics
from clicktrail.plans import stores as store_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_carts_equal_a_plain_count(spark, folder):
    staged, as_of = analytics.staged(spark, data_dir(folder)), AS_OF.replace(tzinfo=None)
    talks, want = defaultdict(list), {}
    for r in staged.where("unified_client is not null and ts is not null").collect():
        if r.ts < as_of:
            talks[r.unified_client].append(r)
    for visitor, events in talks.items():
        times = lambda name: [r.ts for r in events if r.event_name == name]
        bought = max(times("checkout_completed"), default=dt.datetime.min)
        adds = [r for r in events if r.event_name == "product_added_to_cart" and r.ts > bought]
        if adds and max(r.ts for r in events) < as_of - dt.timedelta(minutes=30):
            first, last = min(r.ts for r in adds), max(r.ts for r in adds)
            channel = max(adds, key=lambda r: (r.ts, (r.pkey or "").encode(), r.channel.encode())).channel
            want[visitor] = (len(adds), first, last, any(t >= first for t in times("checkout_started")), bool(times("email_filled_on_popup")), channel)
    assert want and {r[0]: tuple(r)[1:] for r in reports.open_carts(staged, AS_OF).collect()} == want


def test_drift_names_what_a_rebuild_changes(spark):
    root = data_dir("sf0.01")
    fresh = sessions.session_metrics(analytics.staged(spark, root)).withColumn("last_updated_date", F.lit(None).cast("date"))
    assert stores.session_store_drift(fresh, fresh).isEmpty()
    one = fresh.orderBy("unified_client", "session_id").limit(1)
    odd = one.withColumn("device", F.lit(None).cast("string")).unionByName(one.withColumn("session_id", F.lit(99999).cast("long"))).unionByName(one)
    odd = odd.unionByName(one.withColumn("unified_client", F.lit("nobody"))).unionByName(one.withColumn("unified_client", F.lit(None).cast("string")))
    rows = stores.session_store_drift(odd, fresh).orderBy("change").collect()
    assert [(r.change, r.stored_device is None, r.fresh_device is None) for r in rows] == [("changed", True, False), ("removed", False, True)]
    assert store_jobs.session_store_drift(spark, root).columns == rows[0].__fields__


def test_ids_of_one_visitor_share_sessions(spark):
    """Made-up visits: two ids take turns, and a third visitor has one id."""
    at = lambda minute: dt.datetime(2025, 3, 1, 10) + dt.timedelta(minutes=minute)
    rows = [("a", at(0)), ("b", at(20)), ("a", at(40)), ("b", at(71)), ("c", at(0))]
    staged = spark.createDataFrame(
        [(c, f"k{i}", t, "page_viewed", "direct", "mobile", 0) for i, (c, t) in enumerate(rows)],
        "unified_client string, pkey string, ts timestamp, event_name string, channel string, device string, revenue int",
    )
    visitors = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "client_key string, canonical_client string")
    got = sessions.merged_sessions(staged, visitors).orderBy("canonical_client", "session_id").collect()
    assert [tuple(r)[:6] for r in got] == [("a", 1, 2, at(0), at(40), 3), ("a", 2, 1, at(71), at(71), 1), ("c", 1, 1, at(0), at(0), 1)]


def test_merged_sessions_keep_all_events(spark):
    root = data_dir("odd")
    apart, merged = analytics.session_metrics(spark, root), analytics.visitor_merge_sessions(spark, root)
    totals = [F.sum(c) for c in ("page_views", "add_to_carts", "checkouts_started", "purchases", "session_revenue")]
    assert apart.agg(*totals).first() == merged.agg(*totals).first() and merged.count() <= apart.count()
