"""Merges into the stored tables: replace-by-key, upserts and compaction.

Plain Parquet has no MERGE, so each merge returns the new table as a
DataFrame (anti join of the kept stored rows plus the new rows) which the
caller writes as a new table version.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import SESSION_GAP
from clicktrail.operators.monitoring import HEALTH_COLUMNS
from clicktrail.operators.sessions import SESSION_COLUMNS, day_events, session_metrics
from clicktrail.operators.slices import DEFAULT_SLICER, TimeSlicer

SESSION_STORE_COLUMNS = SESSION_COLUMNS + ("last_updated_date",)
ATTRIBUTION_STORE_COLUMNS = (
    "transaction_id",
    "revenue",
    "first_click_channel",
    "last_click_channel",
    "purchase_date",
    "last_updated_date",
)


def replace_by_key(existing: DataFrame, fresh: DataFrame, keys, columns) -> DataFrame:
    """Stored rows whose key is absent from ``fresh`` (NULL keys never match),
    plus all of ``fresh``."""
    affected = fresh.select(*keys).where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).distinct()
    kept = existing.join(affected, list(keys), "left_anti")
    return kept.select(*columns).unionByName(fresh.select(*columns))


def refresh_sessions(
    store: DataFrame,
    staged: DataFrame,
    run_date,
    today,
    gap: timedelta = SESSION_GAP,
    slicer: TimeSlicer = DEFAULT_SLICER,
) -> DataFrame:
    """Rebuild every visitor seen on ``run_date`` from its full history.

    Stored rows of other visitors (NULL visitors and repeats included) stay
    unchanged.  Running it again on its own output gives the same table.
    """
    affected = (
        day_events(staged, run_date).where(F.col("unified_client").isNotNull()).select("unified_client").distinct()
    )
    history = staged.join(affected, "unified_client", "left_semi")
    return _with_sessions(store, session_metrics(history, gap, False, slicer), affected, today)


def replace_sessions(store: DataFrame, sessions: DataFrame, visitors: DataFrame, today) -> DataFrame:
    """``refresh_sessions`` with the day's ``visitors`` and their ``sessions`` at hand; those of others are not taken."""
    return _with_sessions(store, sessions.join(visitors, "unified_client", "left_semi"), visitors, today)


def _with_sessions(store: DataFrame, sessions: DataFrame, visitors: DataFrame, today) -> DataFrame:
    fresh = sessions.withColumn("last_updated_date", F.lit(today).cast("date"))
    kept = store.join(visitors, "unified_client", "left_anti")
    return kept.select(*SESSION_STORE_COLUMNS).unionByName(fresh.select(*SESSION_STORE_COLUMNS))


def refresh_sessions_compat(
    store: DataFrame, staged_compat: DataFrame, run_date, today, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """The legacy refresh: sessions of the run day only, numbered from 1,
    replacing every stored row of the day's non-NULL visitors."""
    fresh = session_metrics(day_events(staged_compat, run_date), gap, compat=True).withColumn(
        "last_updated_date", F.lit(today).cast("date")
    )
    return replace_by_key(store, fresh, ["unified_client"], SESSION_STORE_COLUMNS)


def upsert_attribution(store: DataFrame, fresh: DataFrame, run_date, today) -> DataFrame:
    """Upsert the run day's attributed purchases into the stored table.

    A stored row whose order id matches a fresh non-NULL id takes the fresh
    revenue and channels and ``last_updated_date = today`` but keeps its
    purchase date.  Stored NULL-id rows of the run day are dropped (the fresh
    NULL-id rows replace them).  Fresh rows with a NULL id or an id not stored
    are added.  Other stored rows stay unchanged, repeats included.
    """
    today_lit = F.lit(today).cast("date")
    f = fresh.where(F.col("purchase_date") == F.lit(run_date)).select(
        "transaction_id", "revenue", "first_click_channel", "last_click_channel", "purchase_date"
    )
    f_ids = f.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        F.col("revenue").alias("_rev"),
        F.col("first_click_channel").alias("_first"),
        F.col("last_click_channel").alias("_last"),
    )
    s = store.where(~(F.col("transaction_id").isNull() & (F.col("purchase_date") == F.lit(run_date))))
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    matched = s.join(f_ids.withColumn("_matched", F.lit(True)), "transaction_id", "left")
    updated = matched.select(
        "transaction_id",
        F.when(hit, F.col("_rev")).otherwise(F.col("revenue")).alias("revenue"),
        F.when(hit, F.col("_first")).otherwise(F.col("first_click_channel")).alias("first_click_channel"),
        F.when(hit, F.col("_last")).otherwise(F.col("last_click_channel")).alias("last_click_channel"),
        "purchase_date",
        F.when(hit, today_lit).otherwise(F.col("last_updated_date")).alias("last_updated_date"),
    )
    stored_ids = store.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    added = (
        f.where(F.col("transaction_id").isNotNull())
        .join(stored_ids, "transaction_id", "left_anti")
        .unionByName(f.where(F.col("transaction_id").isNull()))
        .withColumn("last_updated_date", today_lit)
    )
    return updated.select(*ATTRIBUTION_STORE_COLUMNS).unionByName(added.select(*ATTRIBUTION_STORE_COLUMNS))


def upsert_health(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Health rows of ``fresh`` replace stored rows of the same day."""
    return replace_by_key(existing, fresh, ["monitor_date"], HEALTH_COLUMNS)


def compact_session_store(store: DataFrame) -> DataFrame:
    """Drop piled-up exact copies (all columns equal, NULL equal to NULL)."""
    return store.select(*SESSION_STORE_COLUMNS).distinct()


def compact_attribution_store(store: DataFrame) -> DataFrame:
    """One row per order id: the most recently written one.

    Ties are broken by revenue and purchase date (both descending), then the
    two channels (ascending), NULLs last each time.  The choice is a single
    ``min_by`` over a rank key, so a hot id is combined map-side instead of
    becoming one window partition.  NULL-id rows stay, one per distinct row.
    """
    def desc(c):
        return [F.col(c).isNull(), -F.col(c)]

    def desc_date(c):
        return [F.col(c).isNull(), -F.unix_date(F.col(c))]

    def asc(c):
        return [F.col(c).isNull(), F.col(c)]

    rank = F.struct(
        *desc_date("last_updated_date"),
        *desc("revenue"),
        *desc_date("purchase_date"),
        *asc("first_click_channel"),
        *asc("last_click_channel"),
    )
    row = F.struct(*[F.col(c) for c in ATTRIBUTION_STORE_COLUMNS])
    chosen = (
        store.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min_by(row, rank).alias("r"))
        .select("r.*")
    )
    nulls = store.where(F.col("transaction_id").isNull()).select(*ATTRIBUTION_STORE_COLUMNS).distinct()
    return chosen.select(*ATTRIBUTION_STORE_COLUMNS).unionByName(nulls)


# Measures of a stored session, and what the drift report calls them.
SESSION_MEASURES = {
    "session_start": "start", "session_end": "end", "page_views": "page_views", "add_to_carts": "add_to_carts",
    "checkouts_started": "checkouts_started", "purchases": "purchases", "session_revenue": "revenue",
    "first_channel": "first_channel", "last_channel": "last_channel", "device": "device",
}


def session_store_drift(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored sessions that a full rebuild would change or remove, side by side.

    ``fresh`` holds the sessions of all events.  Stored rows of visitors without
    any are left alone by a rebuild, as are rows without a visitor.
    """
    key = ["unified_client", "session_id"]
    stored = store.join(fresh.select("unified_client").distinct(), "unified_client", "left_semi")
    stored = stored.select(*key, *[F.col(c).alias(f"stored_{name}") for c, name in SESSION_MEASURES.items()])
    rebuilt = fresh.select(*key, F.lit(True).alias("_found"), *[F.col(c).alias(f"fresh_{name}") for c, name in SESSION_MEASURES.items()])
    sides = [(f"stored_{name}", f"fresh_{name}") for name in SESSION_MEASURES.values()]
    differs = F.array_contains(F.array(*[~F.col(a).eqNullSafe(F.col(b)) for a, b in sides]), True)
    change = F.when(F.col("_found").isNull(), "removed").when(differs, "changed")
    both = stored.join(rebuilt, key, "left").withColumn("change", change)
    return both.where("change is not null").select(*key, "change", *[c for pair in sides for c in pair])


def attribution_drift(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows that a fresh attribution would change, side by side."""
    s = store.where(F.col("transaction_id").isNotNull())
    f = fresh.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        F.col("revenue").alias("fresh_revenue"),
        F.col("first_click_channel").alias("fresh_first"),
        F.col("last_click_channel").alias("fresh_last"),
        F.col("purchase_date").alias("fresh_purchase_date"),
    )
    j = s.join(f, "transaction_id", "inner")
    differs = (
        ~F.col("revenue").eqNullSafe(F.col("fresh_revenue"))
        | ~F.col("first_click_channel").eqNullSafe(F.col("fresh_first"))
        | ~F.col("last_click_channel").eqNullSafe(F.col("fresh_last"))
    )
    return j.where(differs).select(
        "transaction_id",
        F.col("revenue").alias("stored_revenue"),
        "fresh_revenue",
        F.col("first_click_channel").alias("stored_first"),
        "fresh_first",
        F.col("last_click_channel").alias("stored_last"),
        "fresh_last",
        F.col("purchase_date").alias("stored_purchase_date"),
        "fresh_purchase_date",
    )
