"""Jobs that run again: late events, stopped backfills, long chains and new columns."""

import datetime as dt
import os
import shutil

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from clicktrail.operators import attribution, reports
from clicktrail.operators.staging import stage_events
from clicktrail.plans import daily, stores
from clicktrail.sources.tables import new_output_dir, read_table

DAY = dt.date(2025, 3, 8)


@pytest.fixture
def tables(tmp_path):
    """The smallest tables, in a folder of their own that a test may add events to."""
    source = data_dir("sf0.001")
    for name in ("session_store", "attribution_store", "health_log"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), tmp_path)
    (tmp_path / "web_events.parquet").mkdir()
    shutil.copy(os.path.join(source, "web_events.parquet"), tmp_path / "web_events.parquet" / "loaded.parquet")
    return str(tmp_path)


def add_late_event(spark, tables):
    """One made-up page view of the day, delivered after the daily run."""
    raw = read_table(spark, tables, "web_events")
    late = raw.where("ts >= '2025-03-08' and ts < '2025-03-09' and clientId is not null").limit(1)
    late = late.withColumn("pkey", F.lit("late-1")).withColumn("clientId", F.lit("late-visitor")).withColumn("client_id", F.lit(None).cast("string"))
    late.write.mode("append").parquet(os.path.join(tables, "web_events.parquet"))


def test_backfill_after_a_daily_run_sees_late_events(spark, tables):
    out = new_output_dir(spark, "late")
    before = daily.daily_run(spark, tables, DAY, out=out).first()
    add_late_event(spark, tables)
    for _ in range(2):
        log = daily.backfill_days(spark, tables, DAY, DAY, out=out)
        assert log.where(F.col("monitor_date") == F.lit(DAY)).first().raw_event_count == before.raw_event_count + 1
    sessions = daily.Warehouse(spark, tables, out).current("session_store")
    assert sessions.where("unified_client = 'late-visitor'").count() == 1


def test_stopped_backfill_resumes_at_the_unfinished_day(spark, tables, monkeypatch):
    out, ran, real = new_output_dir(spark, "stopped"), [], daily.run_day

    def run_day(wh, day, *rest):
        ran.append(day.day)
        if ran == [7, 8]:
            raise RuntimeError("stopped")
        return real(wh, day, *rest)

    monkeypatch.setattr(daily, "run_day", run_day)
    with pytest.raises(RuntimeError):
        daily.backfill_days(spark, tables, dt.date(2025, 3, 7), DAY, out=out)
    daily.backfill_days(spark, tables, dt.date(2025, 3, 7), DAY, out=out)
    assert ran == [7, 8, 8]


def test_backfill_attributes_all_its_days_at_once(spark, tables, monkeypatch):
    """The work on the history does not grow with the number of days."""
    calls, real = [], attribution.attribute_purchases
    monkeypatch.setattr(daily.attribution, "attribute_purchases", lambda *args, **kw: calls.append(args) or real(*args, **kw))
    daily.backfill_days(spark, tables, dt.date(2025, 3, 6), DAY)
    assert len(calls) == 1


def tables_of(spark, root, out):
    wh = daily.Warehouse(spark, root, out)
    return [sorted(map(repr, wh.current(name).collect())) for name in wh.NAMES]


def test_days_split_stopped_and_repeated_give_one_result(spark, tables, monkeypatch):
    """However the days are split, the three tables are those of one run."""
    days = [dt.date(2025, 3, d) for d in (6, 7, 8)]
    straight, split = new_output_dir(spark, "straight"), new_output_dir(spark, "split")
    daily.backfill_days(spark, tables, days[0], days[2], out=straight)
    want = tables_of(spark, tables, straight)
    daily.daily_run(spark, tables, days[1], daily.midnight_after(days[1]), days[2], out=split)
    real, upsert = daily.run_day, daily.stores.upsert_attribution

    def stop(*args):
        raise RuntimeError("stopped")

    # Stops within a day, after its sessions are written.
    monkeypatch.setattr(daily.stores, "upsert_attribution", stop)
    with pytest.raises(RuntimeError):
        daily.backfill_days(spark, tables, days[0], days[1], out=split)
    monkeypatch.setattr(daily.stores, "upsert_attribution", upsert)
    # Stops between two days, so that a later day rests on replaced tables.
    monkeypatch.setattr(daily, "run_day", lambda wh, day, *rest: stop() if day == days[1] else real(wh, day, *rest))
    with pytest.raises(RuntimeError):
        daily.backfill_days(spark, tables, days[0], days[0], out=split)
    monkeypatch.setattr(daily, "run_day", real)
    daily.daily_run(spark, tables, days[2], daily.midnight_after(days[2]), days[2] + dt.timedelta(days=1), out=split)
    assert tables_of(spark, tables, split) == want


@pytest.mark.parametrize("job", [stores.refresh_sessions, stores.upsert_attribution])
def test_second_run_changes_nothing(spark, tables, job):
    out = new_output_dir(spark, "twice")
    first, second = job(spark, tables, out=out), job(spark, tables, out=out)
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_impossible_delivery_date_is_null(spark):
    names = spark.createDataFrame([("events_20251399_001.csv",), ("events_20250308_001.csv",)], "source_file string")
    assert [r[0] for r in names.select(reports.delivery_date()).collect()] == [None, DAY]


def test_touches_are_read_for_the_days_that_count(spark, tables):
    found = attribution.attribute_purchases(stage_events(read_table(spark, tables, "web_events")), DAY)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts,2025-03-01" in plan and "LessThan(ts,2025-03-09" in plan
    assert "unboundedfollowing" not in plan.lower()
