"""Hand-computed cases for channel, device, sessions, attribution, health and anomalies."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clicktrail.config import QualityConfig
from clicktrail.functions import payload
from clicktrail.operators import attribution, monitoring, quality, sessions, staging, stores
from clicktrail.operators.slices import TimeSlicer

UTC = timezone.utc
RAW = (
    "pkey string, client_id string, page_url string, referrer string, ts timestamp, event_name string, "
    "event_data string, user_agent string, clientId string, source_file string, source_line bigint"
)


def t(s):
    return datetime.fromisoformat(s).replace(tzinfo=UTC)


def raw(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(pkey=f"k{i}", client_id=None, page_url="/p", referrer=None, ts=None, event_name="page_viewed",
                 event_data=None, user_agent="Windows", clientId=None, source_file="events_20250301_000.csv",
                 source_line=i + 2)
        d.update(r)
        full.append(tuple(d[k] for k in ["pkey", "client_id", "page_url", "referrer", "ts", "event_name",
                                         "event_data", "user_agent", "clientId", "source_file", "source_line"]))
    return spark.createDataFrame(full, RAW)


CHANNEL_CASES = [
    ('{"utm_source":"email"}', "/p?utm_source=fb", None, "email", "email"),
    (None, "/p?utm_source=fb&x=1", None, "fb", "fb"),
    (None, "/p?utm_source=fb", None, "fb", "fb?"),
    (None, "/p?utm_source=fb", "https://g.example/s", "fb", "fb?https://g.example/s"),
    (None, "/p?gclid=G1&utm_source=fb", None, "G1", "G1"),
    (None, "/p", "https://b.example/?sfdr_ptcid=S1", "S1", "S1"),
    (None, None, "https://b.example/?sfdr_ptcid=S1", "S1", "b.example"),
    ("{broken", "/p", "https://g.example/s", "g.example", "g.example"),
    (None, "/p", "", "direct", "direct"),
    (None, "/p", None, "direct", "direct"),
    (None, "/p", "g.example", "direct", "direct"),
    (None, "/p?utm_source=&gclid=G2#frag", None, "G2", "G2#frag?"),
    (None, "/p?utm_source=a#x&y", None, "a", "a#x"),
    ('{"utm_source":null}', "/p?UTM_SOURCE=x", "https://h.example", "h.example", "h.example"),
    ('[1,2]', "/p", None, "direct", "direct"),
]


@pytest.mark.parametrize("payload,url,ref,expected,expected_compat", CHANNEL_CASES)
def test_channel(spark, payload, url, ref, expected, expected_compat):
    df = raw(spark, [dict(event_data=payload, page_url=url, referrer=ref)])
    assert staging.stage_events(df).first().channel == expected
    assert staging.stage_events(df, compat=True).first().channel == expected_compat


@pytest.mark.parametrize(
    "agent,expected,expected_compat",
    [("iPhone", "mobile", "mobile"), ("ANDROID", "mobile", "mobile"), ("Tablet", "tablet", "tablet"),
     ("Windows", "desktop", "desktop"), (None, "desktop", "desktop"), ("iPad Mobile", "tablet", "mobile")],
)
def test_device(spark, agent, expected, expected_compat):
    df = raw(spark, [dict(user_agent=agent)])
    assert staging.stage_events(df).first().device == expected
    assert staging.stage_events(df, compat=True).first().device == expected_compat


@pytest.mark.parametrize(
    "payload,name,expected",
    [('{"revenue":361.88125}', "checkout_completed", Decimal("361.8813")),
     ('{"revenue":"12.5"}', "checkout_completed", Decimal("12.5")),
     ('{"revenue":"n/a"}', "checkout_completed", None),
     ('{"revenue":true}', "checkout_completed", None),
     ('{"revenue":null}', "checkout_completed", None),
     ("{broken", "checkout_completed", None),
     ('{"revenue":10}', "page_viewed", Decimal(0)),
     ('{"revenue":10}', None, Decimal(0))],
)
def test_revenue(spark, payload, name, expected):
    df = raw(spark, [dict(event_data=payload, event_name=name)])
    got = staging.stage_events(df).first().revenue
    assert (got is None and expected is None) or got == expected


def test_many_rows_are_dealt_to_more_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    rows, slicer = spark.range(10), TimeSlicer(task_rows=100)
    assert slicer.dealt(rows, 100 * cores, "id") is rows
    assert slicer.dealt(rows, 100 * cores + 1, "id").rdd.getNumPartitions() == cores + 1


def _session_rows():
    return [
        dict(client_id="a", ts=t("2025-03-01 10:00:00"), event_name="page_viewed", event_data='{"utm_source":"zeta"}', user_agent="iPhone"),
        dict(client_id="a", ts=t("2025-03-01 10:30:00"), event_name="product_added_to_cart", event_data='{"utm_source":"alpha"}'),
        dict(client_id="a", ts=t("2025-03-01 11:00:01"), event_name="checkout_started", event_data='{"utm_source":"alpha"}'),
        dict(client_id="a", ts=t("2025-03-01 23:50:00"), event_name="page_viewed", event_data='{"utm_source":"zeta"}', user_agent="iPhone"),
        dict(client_id="a", ts=t("2025-03-02 00:10:00"), event_name="checkout_completed", event_data='{"revenue":100}', user_agent="iPhone"),
    ]


@pytest.mark.parametrize("slicer", [TimeSlicer(), TimeSlicer(max_rows=1, sample_fraction=1.0)])
def test_sessions_boundaries(spark, slicer):
    st = staging.stage_events(raw(spark, _session_rows()))
    rows = sorted(sessions.session_metrics(st, slicer=slicer).collect(), key=lambda r: r.session_id)
    assert [r.session_id for r in rows] == [1, 2, 3]
    s1 = rows[0]
    assert (s1.first_channel, s1.last_channel, s1.device, s1.page_views, s1.add_to_carts) == ("zeta", "alpha", "mobile", 1, 1)
    assert rows[2].session_revenue == Decimal(100) and rows[2].purchases == 1
    assert rows[1].session_revenue == Decimal(0)
    compat = sorted(sessions.session_metrics(staging.stage_events(raw(spark, _session_rows()), compat=True), compat=True).collect(), key=lambda r: r.session_id)
    assert (compat[0].first_channel, compat[0].last_channel, compat[0].device) == ("alpha", "zeta", "desktop")


def test_late_event_joins_sessions(spark):
    rows = _session_rows() + [dict(client_id="a", ts=t("2025-03-01 10:45:00"), event_name="page_viewed")]
    st = staging.stage_events(raw(spark, rows))
    got = sessions.session_metrics(st).orderBy("session_id").collect()
    assert len(got) == 2 and got[0].session_end == t("2025-03-01 11:00:01").replace(tzinfo=None)


def test_refresh_both_days(spark):
    st = staging.stage_events(raw(spark, _session_rows()))
    empty = spark.createDataFrame([], sessions_store_schema(spark))
    day1 = stores.refresh_sessions(empty, st, date(2025, 3, 1), date(2025, 3, 2))
    day2 = stores.refresh_sessions(day1, st, date(2025, 3, 2), date(2025, 3, 3))
    assert day2.count() == 3
    st_c = staging.stage_events(raw(spark, _session_rows()), compat=True)
    c1 = stores.refresh_sessions_compat(empty, st_c, date(2025, 3, 1), date(2025, 3, 2))
    c2 = stores.refresh_sessions_compat(c1, st_c, date(2025, 3, 2), date(2025, 3, 3)).collect()
    assert len(c2) == 1 and c2[0].session_start == datetime(2025, 3, 2, 0, 10)


def sessions_store_schema(spark):
    return (
        "unified_client string, session_id bigint, session_start timestamp, session_end timestamp, page_views bigint, "
        "add_to_carts bigint, checkouts_started bigint, purchases bigint, session_revenue decimal(28,4), "
        "first_channel string, last_channel string, device string, last_updated_date date"
    )


def _attribution_rows():
    return [
        dict(client_id="b", ts=t("2025-03-01 11:59:59"), event_data='{"utm_source":"aaa"}'),
        dict(client_id="b", ts=t("2025-03-01 12:00:00"), event_data='{"utm_source":"search"}'),
        dict(client_id="b", ts=t("2025-03-05 09:00:00"), event_data='{"utm_source":"email"}'),
        dict(client_id="b", ts=t("2025-03-08 12:00:00"), event_name="checkout_completed", event_data='{"transaction_id":"X1","revenue":250}'),
        dict(client_id="b", ts=t("2025-03-08 12:00:01"), event_data='{"utm_source":"zzz"}', user_agent="Googlebot"),
        dict(client_id=None, ts=t("2025-03-08 13:00:00"), event_name="checkout_completed", event_data='{"transaction_id":"X2","revenue":40}'),
        dict(client_id="c", ts=t("2025-03-08 14:00:00"), event_name="checkout_completed", event_data='{"transaction_id":"X3","revenue":80}'),
        dict(client_id="c", ts=t("2025-03-08 14:00:05"), event_name="checkout_completed", event_data='{"transaction_id":"X3","revenue":80}'),
    ]


@pytest.mark.parametrize("slicer", [TimeSlicer(), TimeSlicer(max_rows=1, sample_fraction=1.0)])
def test_attribution_and_health(spark, slicer):
    r = raw(spark, _attribution_rows())
    st = staging.stage_events(r)
    attr = attribution.attribute_purchases(st, slicer=slicer)
    got = {x.transaction_id: x for x in attr.collect()}
    assert set(got) == {"X1", "X3"}
    assert (got["X1"].first_click_channel, got["X1"].last_click_channel) == ("search", "direct")
    assert got["X3"].purchase_ts == datetime(2025, 3, 8, 14, 0, 5)
    compat = {x.transaction_id: x for x in attribution.attribute_purchases_compat(staging.stage_events(r, compat=True)).collect()}
    assert (compat["X1"].first_click_channel, compat["X1"].last_click_channel) == ("direct", "search")
    h = monitoring.daily_health(r, attr, date(2025, 3, 8), date(2025, 3, 8), t("2025-03-09 02:00:05")).first()
    assert (h.daily_revenue, h.purchase_count, h.raw_event_count) == (Decimal(330), 2, 5)
    assert h.data_age_hours == pytest.approx(12.0)
    assert (h.raw_revenue_sum, h.reconciliation_diff, h.bot_event_count) == (Decimal(450), Decimal(120), 1)
    assert h.bot_percentage == pytest.approx(20.0)


def test_upsert_keeps_purchase_date(spark):
    store = spark.createDataFrame(
        [("X1", Decimal(250), "search", "direct", date(2025, 3, 8), date(2025, 3, 9))],
        "transaction_id string, revenue decimal(18,4), first_click_channel string, last_click_channel string, purchase_date date, last_updated_date date",
    )
    fresh = spark.createDataFrame(
        [("X1", "b", None, Decimal(260), "search", "direct", date(2025, 3, 9))],
        "transaction_id string, unified_client string, purchase_ts timestamp, revenue decimal(18,4), first_click_channel string, last_click_channel string, purchase_date date",
    )
    row = stores.upsert_attribution(store, fresh, date(2025, 3, 9), date(2025, 3, 10)).first()
    assert (row.revenue, row.purchase_date, row.last_updated_date) == (Decimal(260), date(2025, 3, 8), date(2025, 3, 10))


def test_empty_day_health(spark):
    r = raw(spark, [])
    attr = spark.createDataFrame([], "revenue decimal(18,4), purchase_date date")
    h = monitoring.daily_health(r, attr, date(2025, 3, 8), date(2025, 3, 8), t("2025-03-09 00:00:00")).first()
    assert (h.daily_revenue, h.purchase_count, h.raw_event_count, h.bot_event_count) == (0, 0, 0, 0)
    assert h.max_timestamp is None and h.data_age_hours is None and h.bot_percentage is None


def test_revenue_anomalies(spark):
    days = spark.createDataFrame(
        [(date(2025, 3, 1) + timedelta(days=i), Decimal(v) if v is not None else Decimal(0)) for i, v in enumerate([100, 50, 20, 0, 80, None, 30])],
        "day date, revenue decimal(28,4)",
    )
    rows = {r.rule_id: r for r in quality.revenue_anomaly_rules(None or days, QualityConfig(), days).collect()}
    assert rows["dq_zero_revenue_days"].metric == 2
    assert rows["dq_revenue_drops"].details == "2025-03-03, 2025-03-04, 2025-03-06"


def test_duplicate_rows_compare_json_values(spark):
    rows = [dict(client_id="a", ts=t("2025-03-01 10:00:00"), event_data=p, pkey=f"k{i}")
            for i, p in enumerate(['{"a":1,"b":2}', '{"b":2, "a":1}', '{"a":1,"b":2}'])]
    rep = quality.duplicate_row_rules(raw(spark, rows), QualityConfig()).first()
    assert rep.metric == 3


def test_orphan_cleared_by_later_cart(spark):
    rows = [dict(client_id="a", ts=t("2025-03-01 10:00:00"), event_name="checkout_completed"),
            dict(client_id="a", ts=t("2025-03-02 10:00:00"), event_name="product_added_to_cart")]
    rep = {r.rule_id: r for r in quality.client_rules(raw(spark, rows), QualityConfig()).collect()}
    assert rep["dq_orphan_checkouts"].metric == 0


def test_empty_table_reports_always_rules(spark):
    rep = quality.validate_events(raw(spark, []), QualityConfig(revenue_start=None, revenue_end=None)).collect()
    assert len(rep) == 11
    assert not any(r.failed for r in rep)


def test_out_of_order_by_arrival(spark):
    rows = [dict(client_id="a", ts=t("2025-03-01 10:00:00"), source_line=2),
            dict(client_id="a", ts=t("2025-03-01 09:00:00"), source_line=3),
            dict(client_id="a", ts=t("2025-03-01 11:00:00"), source_line=4)]
    got = quality.out_of_order_count(raw(spark, rows), block_lines=2).first().ooo
    assert got == 1
    lags = quality.arrival_lags(raw(spark, rows), block_lines=2).where(F.col("ts") < F.col("prev_ts")).count()
    assert lags == 1


def test_payload_validity_and_revenue(spark):
    """Payloads made up for the test, some deliberately broken."""
    cases = {
        '{"revenue":1}': (True, 1.0), '{"revenue":1} x': (False, None), '{"a":1,"a":2}': (True, None), "{'a':1}": (False, None),
        "": (False, None), "null": (True, None), "1,2": (False, None), '1,"b":2': (False, None), '{"a":1}}': (False, None),
        '{"revenue":0.00001}': (True, 0.00001), '{"revenue":"-1e20"}': (True, -1e20), '{"revenue":"n/a"}': (True, None), None: (None, None),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    number = payload.payload_revenue_number(payload.parsed_payload("text"))
    got = {r[0]: (r[1], r[2]) for r in rows.select("text", payload.is_valid_json("text"), number).collect()}
    assert got == cases


def test_equal_json_numbers_have_one_key(spark):
    """However a number is written, it is the same value; text that looks like one is not."""
    same = ['{"a": 15, "b": "1e1"}', '{"b":"1e1","a":15.0}', '{"a":1.5e1,"b":"1e1"}', '{"a":150E-1,"b":"1e1"}']
    other = ['{"a":15,"b":"10"}', '{"a":"15","b":"1e1"}', '{"a":1.5e2,"b":"1e1"}']
    rows = spark.createDataFrame([(t,) for t in same + other], "text string").select(payload.canonical_payload("text").alias("key")).collect()
    assert len({r.key for r in rows[: len(same)]}) == 1 and len({r.key for r in rows}) == 1 + len(other)
