"""Withdrawn deliveries and erased visitors against full rebuilds and laws."""

from datetime import date, timedelta

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from clicktrail.config import TODAY
from clicktrail.operators import attribution, monitoring, sessions
from clicktrail.operators.staging import stage_events
from clicktrail.plans import corrections
from clicktrail.plans.daily import midnight_after
from clicktrail.sources.tables import new_output_dir, read_table

FILES = ("events_20250305_",)
STORES = ("web_events", "session_store", "attribution_store", "health_log")


def rows(df):
    return sorted(map(repr, df.collect()))


def tables(spark, root):
    return {name: rows(read_table(spark, root, name)) for name in STORES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawn_files_leave_no_trace(spark, folder):
    root, out = data_dir(folder), new_output_dir(spark, "withdraw")
    log = corrections.withdraw_delivery(spark, root, FILES, out=out)
    raw, old = read_table(spark, root, "web_events"), read_table(spark, root, "attribution_store").collect()
    gone, rest = raw.where("source_file like 'events_20250305%'"), raw.where("source_file not like 'events_20250305%'")
    assert rows(read_table(spark, out, "web_events")) == rows(rest)

    staged = stage_events(rest)
    touched = {r[0] for r in stage_events(gone).select("unified_client").distinct().collect()} - {None}
    stored = read_table(spark, root, "session_store")
    measures = [c for c in stored.columns if c != "last_updated_date"]
    want = [repr(r) for r in stored.select(measures).collect() if r.unified_client not in touched]
    want += [repr(r) for r in sessions.session_metrics(staged).select(measures).collect() if r.unified_client in touched]
    assert rows(read_table(spark, out, "session_store").select(measures)) == sorted(want)

    before = attribution.attribute_purchases(stage_events(raw)).collect()
    orders = {r.transaction_id for r in before if r.unified_client in touched} - {None}
    after = {r.transaction_id: r for r in attribution.attribute_purchases(staged).collect()}
    want = []
    for r in old:
        if r.transaction_id not in orders:
            want.append(tuple(r))
        elif new := after.get(r.transaction_id):
            want.append((r.transaction_id, new.revenue, new.first_click_channel, new.last_click_channel, r.purchase_date, TODAY))
    corrected = read_table(spark, out, "attribution_store")
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in corrected.collect())

    reached = {r[0] for r in stage_events(gone).select("event_date").distinct().collect()} | {r.purchase_date for r in old if r.transaction_id in orders}
    want = []
    for r in read_table(spark, root, "health_log").collect():
        day = r.monitor_date
        want.append(monitoring.daily_health(rest, corrected, day, day, midnight_after(day)).first() if day in reached else r)
    assert sorted(repr(tuple(r)) for r in log.collect()) == sorted(repr(tuple(r)) for r in want)


def test_withdrawing_again_or_after_a_stop_gives_the_same_tables(spark, monkeypatch):
    root = data_dir("sf0.001")
    straight = new_output_dir(spark, "straight")
    corrections.withdraw_delivery(spark, root, FILES, out=straight)
    want = tables(spark, straight)
    again = new_output_dir(spark, "again")
    corrections.withdraw_delivery(spark, straight, FILES, out=again)
    assert tables(spark, again) == want

    stopped, real = new_output_dir(spark, "stopped"), corrections.write_once
    for last in ("web_events", "session_store", "attribution_store", "health_log"):

        def write_once(df, path, last=last):
            if path.endswith(f"{last}.parquet"):
                raise RuntimeError("stopped")
            return real(df, path)

        monkeypatch.setattr(corrections, "write_once", write_once)
        with pytest.raises(RuntimeError):
            corrections.withdraw_delivery(spark, root, FILES, out=stopped)
    monkeypatch.setattr(corrections, "write_once", real)
    corrections.withdraw_delivery(spark, root, FILES, out=stopped)
    assert tables(spark, stopped) == want
    with pytest.raises(ValueError):
        corrections.withdraw_delivery(spark, root, ("events_20250306_",), out=stopped)


def test_conversions_name_the_latest_click(spark):
    """Made-up visits: several clicks, one too old, one after the purchase, and one visitor without any."""
    from datetime import datetime

    bought = datetime(2025, 3, 8, 12)
    url = "https://shop.example/a?"
    events = [
        ("k1", "a", url + "gclid=old", bought - timedelta(days=7, seconds=1)),
        ("k2", "b", url + "gclid=edge", bought - timedelta(days=7)),
        ("k3", "c", url + "gclid=first", bought - timedelta(days=2)),
        ("k4", "c", url + "gclid=&irclickid=x%20y#gclid=z", bought - timedelta(days=1)),
        ("k0", "c", url + "gclid=lower-key", bought - timedelta(days=1)),
        ("k5", "c", url + "utm_source=mail", bought - timedelta(hours=1)),
        ("k6", "c", url + "gclid=later", bought + timedelta(seconds=1)),
    ]
    raw = spark.createDataFrame([(k, v, None, u, None, t) for k, v, u, t in events], "pkey string, client_id string, clientId string, page_url string, referrer string, ts timestamp")
    orders = [("o1", "a", bought), ("o2", "b", bought), ("o3", "c", bought), (None, "c", bought), ("o4", "d", bought)]
    purchases = spark.createDataFrame(orders, "transaction_id string, unified_client string, purchase_ts timestamp").withColumn("revenue", F.lit(1))
    got = attribution.ad_click_conversions(purchases, attribution.ad_clicks(raw)).collect()
    assert {(r.transaction_id, r.network, r.click_id) for r in got} == {("o2", "gclid", "edge"), ("o3", "irclickid", "x%20y"), (None, "irclickid", "x%20y")}
    assert len(got) == 3


def test_gaps_of_a_day_sum_to_its_revenue_difference(spark):
    from clicktrail.plans import analytics

    root, day = data_dir("sf0.01"), date(2025, 3, 7)
    gap = analytics.revenue_gap_orders(spark, root).where(F.col("day") == F.lit(day)).agg(F.abs(F.sum("difference"))).first()[0]
    health = monitoring.daily_health(read_table(spark, root, "web_events"), read_table(spark, root, "attribution_store"), day, day, midnight_after(day))
    assert (gap or 0) == health.first().reconciliation_diff


def test_conversions_are_written_for_each_network(spark, tmp_path):
    from clicktrail.plans import analytics

    found = analytics.ad_click_conversions(spark, data_dir("sf0.01"), out=str(tmp_path))
    upload = spark.read.option("header", True).csv(str(tmp_path / "upload"))
    ids = lambda df: sorted(map(repr, df.select("network", "click_id").collect()))
    assert not found.isEmpty() and ids(upload) == ids(found)
