"""Laws of the jobs, brute-force checks and plan checks."""

import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import data_dir

from clicktrail.operators import approx, quality, sessions, staging, stores
from clicktrail.plans import analytics, daily, stores as store_jobs
from clicktrail.sources.tables import new_output_dir, read_table


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_twice_changes_nothing(spark, root):
    once = store_jobs.refresh_sessions(spark, root)
    st = staging.stage_events(read_table(spark, root, "web_events"))
    again = stores.refresh_sessions(once, st, date(2025, 3, 8), date(2025, 3, 9))
    assert _same(once, again)


def test_refresh_day_by_day_equals_full_rebuild(spark, root):
    st = staging.stage_events(read_table(spark, root, "web_events"))
    full = sessions.session_metrics(st)
    table = spark.createDataFrame([], full.schema.add("last_updated_date", "date"))
    days = [r.event_date for r in st.where("unified_client IS NOT NULL AND ts IS NOT NULL").select("event_date").distinct().collect()]
    for d in sorted(days):
        table = stores.refresh_sessions(table, st, d, d).checkpoint()
    assert _same(table.drop("last_updated_date"), full)


def test_sessions_do_not_depend_on_partitioning(spark, root):
    raw = read_table(spark, root, "web_events")
    a = sessions.session_metrics(staging.stage_events(raw))
    b = sessions.session_metrics(staging.stage_events(raw.repartition(13, "pkey")))
    assert _same(a, b)


def test_session_count_matches_session_window(spark, root):
    st = staging.stage_events(read_table(spark, root, "web_events")).where("unified_client IS NOT NULL AND ts IS NOT NULL")
    ours = sessions.session_metrics(st).count()
    builtin = st.groupBy("unified_client", F.session_window("ts", "30 minutes")).count().count()
    assert ours == builtin


def test_assigned_sessions_match_metrics(spark, root):
    a = analytics.assign_sessions(spark, root).select("unified_client", "session_id").distinct().count()
    assert a == analytics.session_metrics(spark, root).count()


def test_upsert_health_twice_is_the_same(spark, root):
    once = store_jobs.upsert_health(spark, root)
    fresh = store_jobs.daily_health(spark, root)
    assert _same(stores.upsert_health(once, fresh), once)


def test_compaction_is_idempotent(spark, root):
    s = stores.compact_session_store(read_table(spark, root, "session_store"))
    assert _same(stores.compact_session_store(s), s)
    a = stores.compact_attribution_store(read_table(spark, root, "attribution_store"))
    assert _same(stores.compact_attribution_store(a), a)


def test_unattributed_plus_kept_is_every_purchase(spark, root):
    raw = read_table(spark, root, "web_events")
    purchases = staging.purchase_events(raw).count()
    kept = analytics.attribute_purchases(spark, root).count()
    missing = analytics.unattributed_purchases(spark, root)
    assert missing.count() + kept == purchases
    no_time = raw.where("event_name = 'checkout_completed' AND ts IS NULL").count()
    assert missing.where("reason = 'no_time'").count() == no_time


def test_approximate_answers_within_bounds(spark, root):
    raw = read_table(spark, root, "web_events")
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(date(2025, 2, 23)), F.lit(date(2025, 3, 8)))).alias("day"))
    approx_rows = {r.day: r.approx_clients for r in approx.approx_daily_clients(raw, cal).collect()}
    exact = {r.day: r.active for r in analytics.new_vs_returning_daily(spark, root).collect()}
    for d, n in exact.items():
        assert abs(approx_rows[d] - n) <= 0.02 * n
    ses = analytics.session_metrics(spark, root).select("device", (F.unix_micros("session_end") - F.unix_micros("session_start")).alias("us"))
    got = {r.device: r for r in approx.approx_session_duration_quantiles(analytics.session_metrics(spark, root)).collect()}
    by_dev = defaultdict(list)
    for r in ses.collect():
        by_dev[r.device].append(r.us / 1e6)
    import math

    for dev, vals in by_dev.items():
        vals.sort()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_q = vals[max(1, math.ceil(q * len(vals) - 1e-9)) - 1]
            assert abs(got[dev][col] - exact_q) <= 0.01 * exact_q
    views = raw.where("event_name = 'page_viewed' AND page_url IS NOT NULL").select(F.regexp_extract("page_url", "^([^?#]*)", 1).alias("p"))
    total = views.count()
    counts = {r.p: r["count"] for r in views.groupBy("p").count().collect()}
    top = {r.path: r.views for r in approx.approx_top_pages(raw).collect()}
    for p, c in counts.items():
        if c >= 0.01 * total:
            assert p in top and abs(top[p] - c) <= 0.01 * c
        if c < 0.005 * total:
            assert p not in top


def test_backfill_resumes_where_it_stopped(spark, root):
    out = new_output_dir(spark, "backfill-test")
    daily.backfill_days(spark, root, date(2025, 3, 6), date(2025, 3, 7), out=out)
    resumed = daily.backfill_days(spark, root, date(2025, 3, 6), date(2025, 3, 8), out=out)
    straight = daily.backfill_days(spark, root, date(2025, 3, 6), date(2025, 3, 8))
    cols = [c for c in straight.columns]
    assert _same(resumed.select(*cols), straight.select(*cols))


def test_daily_run_twice_gives_same_tables(spark, root):
    out = new_output_dir(spark, "rerun-test")
    first = daily.daily_run(spark, root, out=out).collect()
    wh = daily.Warehouse(spark, root, out)
    tables = {n: wh.current(n) for n in wh.NAMES}
    second = daily.daily_run(spark, root, out=out).collect()
    wh2 = daily.Warehouse(spark, root, out)
    assert first == second
    for n in wh.NAMES:
        assert _same(tables[n], wh2.current(n))


@pytest.mark.parametrize(
    "name", ["session_metrics", "attribute_purchases", "purchase_touches", "client_summary", "channel_revenue"]
)
def test_plans_stay_in_the_jvm(spark, root, name):
    plan = getattr(analytics, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_day_filter_reaches_the_scan(spark, root):
    plan = analytics.daily_sessions(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan


def test_revenue_model_matches_direct_computation(spark, root):
    import statistics

    from clicktrail.plans import quality as quality_jobs

    rows = sorted(quality_jobs.revenue_anomaly_model(spark, root).collect(), key=lambda r: r.day)
    revs = [float(r.revenue) for r in rows]
    for i, r in enumerate(rows):
        prev = revs[max(0, i - 7) : i]
        if len(prev) < 3:
            assert r.expected_revenue is None and not r.flagged
            continue
        mean = sum(prev) / len(prev)
        std = statistics.stdev(prev)
        assert r.expected_revenue == pytest.approx(mean)
        assert r.flagged == (revs[i] < mean - 2 * std)
