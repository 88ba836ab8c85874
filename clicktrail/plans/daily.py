"""The daily job and its backfill.

``daily_run`` refreshes the session table, upserts the day's attribution and
logs the day's health row.  Every table is written as a new committed
version (``clicktrail.sources.tables.VersionedTable``) under ``out``, so a
step never overwrites the version it reads and writing a table cuts the
lineage of the next step.

A day's result depends on the tables it started from, so ``out/runs`` keeps a
ledger of them.  A day that runs again starts from the tables it first saw, and
later days that had already run follow it again.  However the days were split
into runs, stopped or repeated, the tables are those of one run over all days.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import config
from clicktrail.config import UTC
from clicktrail.llm.store import saved
from clicktrail.operators import attribution, monitoring, sessions, stores
from clicktrail.plans.common import raw_events
from clicktrail.operators.staging import stage_events
from clicktrail.sources.tables import (
    ATTRIBUTION_STORE,
    HEALTH_LOG,
    SESSION_STORE,
    VersionedTable,
    new_output_dir,
    read_table,
)


@dataclass(frozen=True)
class Run:
    """A finished day: its check time, the job it was part of, and the store versions around it."""

    run_date: date
    as_of: datetime
    today: date
    job: str
    before: list[int]
    after: list[int]


RUN_SCHEMA = "run_date date, as_of timestamp, today date, job string, before array<int>, after array<int>"


class Warehouse:
    """Current versions of the three stored tables under ``out``.

    Before the first run the stored tables come from ``root``.
    """

    NAMES = (SESSION_STORE, ATTRIBUTION_STORE, HEALTH_LOG)

    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root, out
        self.tables = {n: VersionedTable(spark, os.path.join(out, n)) for n in self.NAMES}

    def current(self, name: str) -> DataFrame:
        return self.at(name, self.tables[name].latest() or 0)

    def at(self, name: str, version: int) -> DataFrame:
        """A version of a stored table; 0 is the table in ``root``."""
        return self.tables[name].read(version) if version else read_table(self.spark, self.root, name)

    def runs(self) -> dict[date, Run]:
        """Finished days in order: one small row each."""
        ledger = VersionedTable(self.spark, os.path.join(self.out, "runs")).read()
        rows = [] if ledger is None else ledger.orderBy("run_date").collect()
        return {r.run_date: Run(*r[:1], r.as_of.replace(tzinfo=UTC) if r.as_of.tzinfo is None else r.as_of, *r[2:]) for r in rows}

    def record(self, run: Run) -> None:
        kept = [r for day, r in self.runs().items() if day != run.run_date]
        rows = [(r.run_date, r.as_of, r.today, r.job, r.before, r.after) for r in (*kept, run)]
        VersionedTable(self.spark, os.path.join(self.out, "runs")).commit(self.spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1))

    def events(self) -> DataFrame:
        """Raw events: the history in ``root`` and what was delivered to ``out`` since."""
        raw, delivered = raw_events(self.spark, self.root), os.path.join(self.out, "events")
        if not _exists(self.spark, delivered):
            return raw
        return raw.unionByName(self.spark.read.schema(raw.schema).parquet(delivered).select(*raw.columns))

    def is_done(self, job: str) -> bool:
        return _exists(self.spark, os.path.join(self.out, "_jobs", job))

    def finish(self, job: str) -> None:
        _touch(self.spark, os.path.join(self.out, "_jobs", job))

    def open_job(self, name: str) -> str:
        """The stopped job of this name, or a new one."""
        number = 0
        while self.is_done(job := f"{name}_{number}"):
            number += 1
        return job


def _fs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark, path) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _touch(spark, path) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def midnight_after(day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time(0), tzinfo=UTC)


@dataclass(frozen=True)
class EventFigures:
    """What the events say about the days of a job; it does not depend on the stored tables."""

    visitors: DataFrame  # event_date and unified_client of the visitors seen each day
    sessions: DataFrame  # all sessions of these visitors
    purchases: DataFrame  # the attributed purchases of the days
    raw_figures: DataFrame  # the raw side of the health rows


def event_figures(raw: DataFrame, days: list[date]) -> EventFigures:
    """Work out the figures of all ``days`` together, so that the history is read once for a job."""
    staged, first, last = stage_events(raw), min(days), max(days)
    seen = staged.where(monitoring.in_days(first, last) & F.col("event_date").isin(days) & F.col("unified_client").isNotNull())
    visitors = saved(seen.select("event_date", "unified_client").distinct(), "visitors")
    history = staged.join(visitors.select("unified_client").distinct(), "unified_client", "left_semi")
    return EventFigures(
        visitors,
        saved(sessions.session_metrics(history), "sessions"),
        saved(attribution.attribute_purchases(staged, first, last_date=last), "purchases"),
        saved(monitoring.raw_day_figures(raw, first, last), "raw_figures"),
    )


def run_day(wh: Warehouse, run_date: date, as_of: datetime, today: date, start: list[int], found: EventFigures) -> list[int]:
    """One daily run from the store versions ``start``; returns the versions it wrote."""
    stored, attributed, log = (wh.at(name, version) for name, version in zip(wh.NAMES, start))
    visitors = found.visitors.where(F.col("event_date") == F.lit(run_date)).select("unified_client")
    written = [wh.tables[SESSION_STORE].commit(stores.replace_sessions(stored, found.sessions, visitors, today))]
    written.append(wh.tables[ATTRIBUTION_STORE].commit(stores.upsert_attribution(attributed, found.purchases, run_date, today)))
    health = monitoring.reconciled_days(found.raw_figures, wh.at(ATTRIBUTION_STORE, written[1]), run_date, run_date, as_of)
    return [*written, wh.tables[HEALTH_LOG].commit(stores.upsert_health(log, health))]


def run_days(wh: Warehouse, days: dict[date, tuple[datetime, date]], name: str) -> None:
    """Run ``days`` (each with its check time and write date) in order, and what depends on them.

    Days that had run before follow again if a day before them changes.  A job of
    this name that was stopped goes on after its last finished day.
    """
    job, runs = wh.open_job(name), wh.runs()
    known = list(runs.values())
    # After a stop some days may still rest on tables that have been replaced.
    outdated = [b.run_date for a, b in zip(known, known[1:]) if a.after != b.before]
    first = min([*days, *outdated])
    earlier = [r.after for day, r in runs.items() if day < first]
    later = [r.before for day, r in runs.items() if day >= first]
    state = earlier[-1] if earlier else later[0] if later else [0] * len(wh.NAMES)
    order, found = sorted({*days, *(d for d in runs if d >= first)}), None
    for day in order:
        done = runs.get(day)
        if done and done.job == job and done.before == state:
            state = done.after
            continue
        as_of, today = days.get(day) or (done.as_of, done.today)
        found = found or event_figures(wh.events(), [d for d in order if d >= day])
        after = run_day(wh, day, as_of, today, state, found)
        wh.record(Run(day, as_of, today, job, state, after))
        state = after
    wh.finish(job)


def daily_run(
    spark: SparkSession,
    root: str,
    run_date: date = config.RUN_DATE,
    as_of: datetime = config.AS_OF,
    today: date = config.TODAY,
    out: str | None = None,
) -> DataFrame:
    """Refresh sessions, upsert attribution and log health for ``run_date``; returns its health row."""
    wh = Warehouse(spark, root, out or new_output_dir(spark, "warehouse"))
    run_days(wh, {run_date: (as_of, today)}, f"day_{run_date}")
    return wh.current(HEALTH_LOG).where(F.col("monitor_date") == F.lit(run_date))


def backfill_days(
    spark: SparkSession,
    root: str,
    start: date = date(2025, 3, 1),
    end: date = config.PERIOD_END,
    out: str | None = None,
) -> DataFrame:
    """Run the daily job for each day from ``start`` to ``end`` in order.

    Each day runs on the tables the previous day left, with the check time
    at midnight after the day.  Returns the final health log.
    """
    wh = Warehouse(spark, root, out or new_output_dir(spark, "warehouse"))
    days = [start + timedelta(days=i) for i in range((end - start).days + 1)]
    run_days(wh, {day: (midnight_after(day), day + timedelta(days=1)) for day in days}, f"backfill_{start}")
    return wh.current(HEALTH_LOG)
