"""``foreachBatch`` jobs whose state is a committed table per micro-batch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.config import ATTRIBUTION_LOOKBACK, SESSION_GAP
from clicktrail.llm.store import saved
from clicktrail.operators import attribution, sessions
from clicktrail.operators.keys import RAW_COLUMNS
from clicktrail.operators.staging import stage_events
from clicktrail.streaming.state import BatchParts, BatchTable

# Hash buckets of the keyed and event stores (partition folders).
EVENT_BUCKETS = 256

# ---------------------------------------------------------------- sessions


def merge_sessions(state: DataFrame | None, batch_raw: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """New session state after one batch of raw events.

    The batch is cut into sessions of its own; for every visitor in the
    batch those are merged with the visitor's stored sessions (a late event
    may extend, join or split nothing but only ever join sessions), and the
    visitor's sessions are renumbered.  Other visitors' rows are kept.
    """
    fresh = sessions.session_table(stage_events(batch_raw), gap)
    pieces = fresh.drop("session_id")
    if state is None:
        return sessions.merge_pieces(pieces, gap)
    affected = fresh.select("unified_client").distinct()
    old = state.join(affected, "unified_client", "left_semi").drop("session_id")
    merged = sessions.merge_pieces(old.unionByName(pieces), gap)
    kept = state.join(affected, "unified_client", "left_anti")
    return kept.unionByName(merged.select(*state.columns))


def session_sink(spark: SparkSession, state_dir: str, gap: timedelta = SESSION_GAP):
    table = BatchTable(spark, state_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.update(batch_id, lambda prev: merge_sessions(prev, batch, gap))

    return sink, table


def final_sessions(state: DataFrame) -> DataFrame:
    return sessions._finish(state)


# ---------------------------------------------------------------- key de-duplication


def first_rows_by_key(batch_raw: DataFrame) -> DataFrame:
    """Per non-NULL key, the batch's first row in arrival order."""
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    order = F.struct("source_file", "source_line")
    return (
        batch_raw.where(F.col("pkey").isNotNull())
        .groupBy("pkey")
        .agg(F.min_by(row, order).alias("r"))
        .select("r.*")
    )


def dedupe_sink(spark: SparkSession, table_dir: str, schema):
    """Append each key's first arrival to the keyed table; later repeats,
    in the same or any later batch, are dropped.

    The keyed table is partitioned by key hash bucket, so a batch checks its
    keys against the buckets it touches only.
    """
    from clicktrail.sources.tables import work_root

    work_root(spark)
    parts = BatchParts(spark, table_dir)
    store_schema = f"{schema}, _bucket int"
    bucket = F.pmod(F.xxhash64(F.col("pkey")), F.lit(EVENT_BUCKETS)).cast("int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if parts.committed(batch_id):
            return
        firsts = first_rows_by_key(batch).withColumn("_bucket", bucket).checkpoint()
        buckets = [r[0] for r in firsts.select("_bucket").distinct().collect()]
        passed = parts.read_all(store_schema, before=batch_id).where(F.col("_bucket").isin(buckets)).select("pkey")
        parts.append(batch_id, firsts.join(passed, "pkey", "left_anti"), partition_by=["_bucket"])

    return sink, parts


# ---------------------------------------------------------------- attribution

def visitor_bucket(client) -> "F.Column":
    """Hash bucket of a visitor id; the event store is partitioned by it."""
    return F.pmod(F.xxhash64(client), F.lit(EVENT_BUCKETS)).cast("int")


def attribution_sink(
    spark: SparkSession, base: str, raw_schema, lookback: timedelta = ATTRIBUTION_LOOKBACK
):
    """Keep the attribution table current as events arrive.

    Raw events are appended to an event store partitioned by visitor hash
    bucket.  A batch touches the visitors it contains and the visitors of
    orders it re-sends; their purchases are re-attributed from the stored
    events of their buckets only (the bucket list, at most
    ``EVENT_BUCKETS`` numbers, prunes the store's partitions), order ids are
    de-duplicated over all stored purchases, and the touched rows replace
    the old ones.
    """
    from clicktrail.sources.tables import work_root

    work_root(spark)
    events = BatchParts(spark, f"{base}/events")
    table = BatchTable(spark, f"{base}/attribution")
    store_schema = f"{raw_schema}, _bucket int"

    def sink(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        client = F.coalesce(F.col("client_id"), F.col("clientId"))
        events.append(
            batch_id, batch.select(*RAW_COLUMNS).withColumn("_bucket", visitor_bucket(client)), partition_by=["_bucket"]
        )
        all_raw = events.read_all(store_schema)
        batch_staged = stage_events(batch)
        batch_clients = batch_staged.where(F.col("unified_client").isNotNull()).select("unified_client").distinct()
        batch_tx = (
            attribution.purchases_with_ids(batch_staged)
            .where(F.col("transaction_id").isNotNull())
            .select("transaction_id")
            .distinct()
        )
        purchases_all = stage_events(all_raw.where(F.col("event_name") == F.lit("checkout_completed")))
        # Written once, as finding them reads the events of all buckets.
        kept = saved(attribution.kept_purchases(purchases_all), "kept-purchases")
        tx_clients = kept.join(batch_tx, "transaction_id", "left_semi").select("unified_client")
        touched = batch_clients.unionByName(tx_clients).distinct().checkpoint()
        buckets = [r[0] for r in touched.select(visitor_bucket(F.col("unified_client"))).distinct().collect()]
        staged_touched = stage_events(all_raw.where(F.col("_bucket").isin(buckets))).join(
            touched, "unified_client", "left_semi"
        )
        # Written once, without what attribution does not read.
        staged_touched = saved(staged_touched.where("ts is not null").select("pkey", "unified_client", "ts", "channel"), "touched-events")
        kept_touched = kept.join(touched, "unified_client", "left_semi")
        fresh = attribution.attribute_purchases(staged_touched, lookback=lookback, kept=kept_touched)
        prev = table.latest()
        if prev is None:
            new = fresh
        else:
            stale = prev.join(touched, "unified_client", "left_anti").join(batch_tx, "transaction_id", "left_anti")
            new = stale.unionByName(fresh)
        table.table.commit(new, version=batch_id)

    return sink, table


# ---------------------------------------------------------------- quality report


def quality_sink(spark: SparkSession, base: str, cfg=None):
    """Append each batch's partial rule tables; the report is built from
    all parts merged (see ``clicktrail.operators.quality``)."""
    from clicktrail.config import QualityConfig
    from clicktrail.operators import quality

    cfg = cfg or QualityConfig()
    parts = {name: BatchParts(spark, f"{base}/{name}") for name in quality.STATE_PARTS}

    def sink(batch: DataFrame, batch_id: int) -> None:
        state = quality.quality_state(batch, cfg)
        for name in quality.STATE_PARTS:
            parts[name].append(batch_id, state[name])

    def report(schema_source: DataFrame) -> DataFrame:
        empty = quality.quality_state(schema_source.limit(0), cfg)
        merged = quality.merge_states({n: parts[n].read_all(empty[n].schema) for n in quality.STATE_PARTS})
        return quality.report_from_state(merged, cfg)

    return sink, report


# ---------------------------------------------------------------- feed ingest


def ingest_sink(spark: SparkSession, base: str, known_events: DataFrame):
    """Ingest whole delivered files per batch.

    A record's key is checked against the raw event table (known) and
    against every key accepted from earlier files (repeated).  Accepted rows
    and the quarantine of a batch are committed together, so a file is
    applied whole or not at all.
    """
    from clicktrail.sources import feed
    from clicktrail.sources.tables import work_root

    work_root(spark)
    accepted = BatchParts(spark, f"{base}/events")
    quarantine = BatchParts(spark, f"{base}/quarantine")
    accepted_schema = (
        "pkey string, client_id string, page_url string, referrer string, ts timestamp, event_name string, "
        "event_data string, user_agent string, clientId string, source_file string, source_line bigint, event_date date"
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        if quarantine.committed(batch_id):
            return
        earlier = accepted.read_all(accepted_schema, before=batch_id).select("pkey")
        status = feed.ingest_status(batch, known_events)
        again = earlier.select(F.col("pkey").alias("_seen"), F.lit(True).alias("_was"))
        status = status.join(again, status["pkey"] == again["_seen"], "left").withColumn(
            "reason",
            F.when(F.col("reason").isNull() & F.coalesce(F.col("_was"), F.lit(False)), F.lit("repeated_key")).otherwise(
                F.col("reason")
            ),
        ).drop("_seen", "_was")
        status = status.checkpoint()
        accepted.append(batch_id, feed.accepted_records(status))
        quarantine.append(batch_id, feed.rejected_records(status))

    return sink, accepted, quarantine, accepted_schema
