"""A new delivery, from its files to the reports."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clicktrail.operators import attribution
from clicktrail.operators.staging import stage_events
from clicktrail.plans import delivery
from clicktrail.plans.daily import Warehouse
from clicktrail.sources.tables import read_table

HEADER = "Pkey,ts,event_name,clientId"


def test_file_receipts(spark, tmp_path):
    """Made-up files: good, repeated and broken records, and a file with a header only."""
    files = {
        "a.csv": [HEADER, "k1,2025-03-09 10:00:00,page_viewed,v", HEADER, "", "k2,2025-03-09 09:00:00,page_viewed,v", "broken"],
        "b.csv": [HEADER, "k1,2025-03-09 11:00:00,page_viewed,v", ",2025-03-09 11:00:00,page_viewed,v"],
        "c.csv": [HEADER],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    paths, out = [str(tmp_path / name) for name in files], str(tmp_path / "out")
    with pytest.raises(AnalysisException):
        delivery.load_csv_files(spark, data_dir("sf0.001"), [*paths, str(tmp_path / "missing.csv")], out)
    assert not (tmp_path / "out").exists()
    for order in (paths, paths[::-1]):
        got = {r.file_name: tuple(r)[1:8] for r in delivery.load_csv_files(spark, data_dir("sf0.001"), order, out).collect()}
        assert got == {"a.csv": (4, 2, 1, 1, 0, 0, 0), "b.csv": (2, 0, 0, 0, 1, 0, 1), "c.csv": (0,) * 7}
    assert spark.read.parquet(f"{out}/events").count() == 2


def test_late_touch_days_match_all_pairs(spark):
    raw = read_table(spark, data_dir("sf0.001"), "web_events")
    staged = stage_events(raw)
    delivered = staged.where(F.crc32("pkey") % 5 == 0)
    purchase = ["transaction_id", "unified_client", "purchase_ts"]
    times = delivered.select("unified_client", F.col("ts").alias("touch_ts")).distinct()
    touches = attribution.purchase_touches(staged).join(times, ["unified_client", "touch_ts"])
    want = touches.groupBy(F.to_date("purchase_ts").alias("day")).agg(
        F.count_distinct(F.struct(*purchase)), F.min("touch_ts"), F.max("touch_ts")
    )
    totals = dict(attribution.kept_purchases(staged).groupBy("purchase_date").count().collect())
    got = attribution.late_touch_days(staged, delivered).collect()
    assert got and sorted((r[0], *r[2:]) for r in got) == sorted(map(tuple, want.collect()))
    assert all(r.purchases == totals[r.purchase_date] for r in got)


def test_delivery_reaches_the_reports_once(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path)
    day = dt.date(2025, 3, 10)
    first = delivery.process_delivery(spark, root, day, day, out).collect()
    row = next(r for r in first if r.monitor_date == day)
    assert row.raw_event_count > 0
    names = ("session_store", "attribution_store")
    stores = [Warehouse(spark, root, out).current(name) for name in names]
    assert sorted(delivery.process_delivery(spark, root, day, day, out).collect()) == sorted(first)
    for name, before in zip(names, stores):
        after = Warehouse(spark, root, out).current(name)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
