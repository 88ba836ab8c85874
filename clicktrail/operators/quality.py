"""Data-quality report over the raw event table.

Each rule yields at most one report row ``(rule_id, check_type,
issue_description, details, metric, failed)``.  Eleven rules always report;
the others report only when they fail.

The rules are computed from a *mergeable state*: a few partial tables, each
an aggregation (map-side combined) over the columns it needs.  Partial
tables of different parts of the data (for example micro-batches of a
stream) merge into the state of the whole, so the batch report and the
streaming report share one implementation:

* ``totals``: one row of whole-table counts, minimum and maximum time;
* ``keys``: rows per event key;
* ``dups``: rows per (ids, time, name, JSON payload value) group;
* ``names``: unexpected event names;
* ``days``: purchase revenue per UTC day;
* ``clients``: per visitor events, agent range, purchase and cart flags;
* ``blocks``: per (visitor, file, block of lines) the first and last time,
  the line range and the out-of-order count inside; consecutive blocks in
  delivery order give the out-of-order count across blocks;
* ``islands``: per visitor the runs of events without a gap over the gap
  threshold (time-sliced windows); merged runs give the long-gap count.

Shares divide by the number of rows; an empty table gives NULL shares.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import ADD_TO_CART, PURCHASE, QualityConfig
from clicktrail.functions.bots import is_crawler
from clicktrail.functions.payload import canonical_payload, is_valid_json, parsed_payload, payload_revenue, payload_revenue_number
from clicktrail.functions.time import MICROS_PER_DAY, hours_between, seconds_between, utc_date
from clicktrail.operators.slices import DEFAULT_SLICER, TimeSlicer, line_block
from clicktrail.operators.staging import unified_client

REPORT_COLUMNS = ("rule_id", "check_type", "issue_description", "details", "metric", "failed")
REPORT_SCHEMA = "rule_id string, check_type string, issue_description string, details string, metric double, failed boolean"

# Rule texts: (check type, issue description) per rule id.
RULES = {
    "dq_null_key": ("PK Check", "Null Pkey"),
    "dq_duplicate_key": ("PK Check", "Duplicate Pkey"),
    "dq_null_timestamp": ("Null Check", "High nulls in timestamp"),
    "dq_null_event_name": ("Null Check", "High nulls in event_name"),
    "dq_null_client": ("Null Check", "High nulls in unified client IDs"),
    "dq_null_referrer": ("Null Check", "High nulls in referrer"),
    "dq_duplicate_rows": ("Duplicate Check", "Duplicate rows (non-PK)"),
    "dq_timestamp_range": ("Format Check", "Invalid/future timestamps"),
    "dq_time_span": ("Format Check", "Span >14 days"),
    "dq_invalid_json": ("Format Check", "Invalid JSON in event_data"),
    "dq_unexpected_events": ("Constraint Check", "Invalid event_names"),
    "dq_invalid_revenue": ("Constraint Check", "Invalid revenues (<= {threshold})"),
    "dq_bot_traffic": ("Bot Check", "High bot traffic"),
    "dq_zero_revenue_days": ("Anomaly Check", "Zero/low revenue days"),
    "dq_revenue_drops": ("Anomaly Check", "Revenue drops on dates"),
    "dq_freshness": ("Freshness Check", "Stale data"),
    "dq_heavy_clients": ("Outlier Check", "Excessive events/client (> {limit})"),
    "dq_out_of_order": ("Session Check", "Out-of-order timestamps"),
    "dq_large_gaps": ("Session Check", "Large gaps (> {gap})"),
    "dq_inconsistent_agents": ("Session Check", "Inconsistent user_agents"),
    "dq_orphan_checkouts": ("Session Check", "Orphan checkouts"),
}


def _num(x) -> str:
    return f"{x:g}" if isinstance(x, float) else str(x)


def _interval_text(gap: timedelta) -> str:
    if gap % timedelta(days=1) == timedelta(0):
        n = gap // timedelta(days=1)
        return f"{n} day" if n == 1 else f"{n} days"
    if gap % timedelta(hours=1) == timedelta(0):
        n = gap // timedelta(hours=1)
        return f"{n} hour" if n == 1 else f"{n} hours"
    return f"{int(gap.total_seconds())} seconds"


def _texts(rule_id: str, cfg: QualityConfig):
    check, issue = RULES[rule_id]
    issue = issue.format(
        threshold=_num(cfg.revenue_threshold),
        limit=cfg.max_events_per_client,
        gap=_interval_text(cfg.session_gap_threshold),
    )
    return check, issue


def rule_row(rule_id: str, cfg: QualityConfig, metric: Column, details: Column, failed: Column, emit: Column) -> Column:
    check, issue = _texts(rule_id, cfg)
    return F.struct(
        F.lit(rule_id).alias("rule_id"),
        F.lit(check).alias("check_type"),
        F.lit(issue).alias("issue_description"),
        details.cast("string").alias("details"),
        metric.cast("double").alias("metric"),
        F.coalesce(failed, F.lit(False)).alias("failed"),
        F.coalesce(emit, F.lit(False)).alias("_emit"),
    )


def _rows(one_row: DataFrame, rows) -> DataFrame:
    """Unpivot rule structs of a one-row aggregate into report rows."""
    return one_row.select(F.inline(F.array(*rows))).where("_emit").drop("_emit")


def _pct(x: Column) -> Column:
    return F.format_string("%.4f%%", x * F.lit(100.0))


def _count_text(x: Column) -> Column:
    return x.cast("long").cast("string")


def _share(numerator: Column, total: Column) -> Column:
    return F.try_divide(numerator.cast("double"), total.cast("double"))


# ---------------------------------------------------------------- state

STATE_PARTS = ("totals", "keys", "dups", "names", "days", "clients", "blocks", "islands")


def _totals(raw: DataFrame, cfg: QualityConfig) -> DataFrame:
    as_of = F.lit(cfg.as_of)
    revenue = payload_revenue_number(parsed_payload("event_data"))
    return raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pkey").isNull()).alias("null_key"),
        F.count_if(F.col("ts").isNull()).alias("null_ts"),
        F.count_if(F.col("event_name").isNull()).alias("null_name"),
        F.count_if(F.col("client_id").isNull() & F.col("clientId").isNull()).alias("null_client"),
        F.count_if(F.col("referrer").isNull()).alias("null_ref"),
        F.count_if(
            (F.col("ts") > as_of + F.lit(cfg.future_tolerance)) | (F.col("ts") < as_of - F.lit(cfg.past_tolerance))
        ).alias("bad_ts"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        F.count_if(~is_valid_json("event_data")).alias("bad_json"),
        F.count_if((F.col("event_name") == F.lit(PURCHASE)) & (revenue <= F.lit(cfg.revenue_threshold))).alias("bad_revenue"),
        F.count_if(is_crawler("user_agent", cfg.bot_regex)).alias("bots"),
    )


def _keys(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("pkey").isNotNull()).groupBy("pkey").agg(F.count(F.lit(1)).alias("c"))


DUP_KEYS = ("client_id", "clientId", "ts", "event_name", "_payload")


def _dups(raw: DataFrame) -> DataFrame:
    return raw.groupBy(
        "client_id", "clientId", "ts", "event_name", canonical_payload("event_data").alias("_payload")
    ).agg(F.count(F.lit(1)).alias("c"))


def _names(raw: DataFrame, cfg: QualityConfig) -> DataFrame:
    return (
        raw.where(F.col("event_name").isNotNull() & ~F.col("event_name").isin(*cfg.expected_event_names))
        .select("event_name")
        .distinct()
    )


def _days(raw: DataFrame) -> DataFrame:
    purchases = raw.where((F.col("event_name") == F.lit(PURCHASE)) & F.col("ts").isNotNull())
    return purchases.groupBy(utc_date("ts").alias("day")).agg(
        F.sum(payload_revenue(parsed_payload("event_data"))).alias("rev"), F.count(F.lit(1)).alias("n")
    )


def _clients(raw: DataFrame) -> DataFrame:
    """Per visitor (NULL visitors as one group) events, agent range, flags."""
    return raw.groupBy(unified_client().alias("client")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("user_agent").alias("ua_min"),
        F.max("user_agent").alias("ua_max"),
        F.bool_or(F.col("event_name") == F.lit(PURCHASE)).alias("bought"),
        F.bool_or(F.col("event_name") == F.lit(ADD_TO_CART)).alias("carted"),
    )


def _visitor_rows(raw: DataFrame) -> DataFrame:
    return raw.withColumn("unified_client", unified_client()).where(
        F.col("unified_client").isNotNull() & F.col("ts").isNotNull()
    )


def _blocks(raw: DataFrame, block_lines: int = 1_000_000) -> DataFrame:
    ev = _visitor_rows(raw).withColumn("_block", line_block("source_line", block_lines))
    part = ["unified_client", "source_file", "_block"]
    w = Window.partitionBy(*part).orderBy("source_line")
    ev = ev.withColumn("_bad", F.coalesce(F.col("ts") < F.lag("ts").over(w), F.lit(False)))
    return ev.groupBy(*part).agg(
        F.min("source_line").alias("first_line"),
        F.max("source_line").alias("last_line"),
        F.min_by("ts", "source_line").alias("first_ts"),
        F.max_by("ts", "source_line").alias("last_ts"),
        F.count_if("_bad").alias("inner"),
    ).drop("_block")


def _islands(raw: DataFrame, gap: timedelta, slicer: TimeSlicer) -> DataFrame:
    ev = _visitor_rows(raw).select("unified_client", "ts")
    ev = slicer.slice_of(ev, ["unified_client"], "ts")
    w = Window.partitionBy("unified_client", "_slice").orderBy("ts")
    prev = F.lag("ts").over(w)
    brk = (prev.isNull() | ((F.col("ts") - prev) > F.lit(gap))).cast("int")
    ev = ev.withColumn("_run", F.sum(brk).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return ev.groupBy("unified_client", "_slice", "_run").agg(F.min("ts").alias("start"), F.max("ts").alias("end")).drop(
        "_slice", "_run"
    )


def quality_state(raw: DataFrame, cfg: QualityConfig = QualityConfig(), slicer: TimeSlicer = DEFAULT_SLICER) -> dict:
    """Partial tables of the report for ``raw`` (see the module docstring)."""
    return {
        "totals": _totals(raw, cfg),
        "keys": _keys(raw),
        "dups": _dups(raw),
        "names": _names(raw, cfg),
        "days": _days(raw),
        "clients": _clients(raw),
        "blocks": _blocks(raw),
        "islands": _islands(raw, cfg.session_gap_threshold, slicer),
    }


def merge_states(parts: dict) -> dict:
    """Combine unioned partial tables (of several parts) into whole-data state."""
    t = parts["totals"]
    return {
        "totals": t.agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "null_key", "null_ts", "null_name", "null_client", "null_ref", "bad_ts", "bad_json", "bad_revenue", "bots")],
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
        ),
        "keys": parts["keys"].groupBy("pkey").agg(F.sum("c").alias("c")),
        "dups": parts["dups"].groupBy(*DUP_KEYS).agg(F.sum("c").alias("c")),
        "names": parts["names"].distinct(),
        "days": parts["days"].groupBy("day").agg(F.sum("rev").alias("rev"), F.sum("n").alias("n")),
        "clients": parts["clients"].groupBy("client").agg(
            F.sum("events").alias("events"),
            F.min("ua_min").alias("ua_min"),
            F.max("ua_max").alias("ua_max"),
            F.bool_or("bought").alias("bought"),
            F.bool_or("carted").alias("carted"),
        ),
        "blocks": parts["blocks"],
        "islands": parts["islands"],
    }


# ---------------------------------------------------------------- rules from state


def totals_rules(totals: DataFrame, cfg: QualityConfig, rule_ids=None) -> DataFrame:
    as_of = F.lit(cfg.as_of)
    n = F.col("n")
    s_ts, s_name = _share(F.col("null_ts"), n), _share(F.col("null_name"), n)
    s_client, s_ref = _share(F.col("null_client"), n), _share(F.col("null_ref"), n)
    s_bot = _share(F.col("bots"), n)
    span_days = seconds_between("min_ts", "max_ts") / F.lit(86400.0)
    age_hours = hours_between("max_ts", as_of)
    stale = F.lit(cfg.stale_after.total_seconds() / 3600.0)
    rows = {
        "dq_null_key": rule_row("dq_null_key", cfg, F.col("null_key"), _count_text(F.col("null_key")), F.col("null_key") > 0, F.lit(True)),
        "dq_null_timestamp": rule_row("dq_null_timestamp", cfg, s_ts, _pct(s_ts), F.lit(True), s_ts > F.lit(cfg.timestamp_null_limit)),
        "dq_null_event_name": rule_row(
            "dq_null_event_name", cfg, s_name, _pct(s_name), F.lit(True), s_name > F.lit(cfg.event_name_null_limit)
        ),
        "dq_null_client": rule_row(
            "dq_null_client",
            cfg,
            s_client,
            F.concat(_pct(s_client), F.lit(f" (> {cfg.max_null_pct * 100:g}%)")),
            F.lit(True),
            s_client > F.lit(cfg.max_null_pct),
        ),
        "dq_null_referrer": rule_row("dq_null_referrer", cfg, s_ref, _pct(s_ref), F.lit(True), s_ref > F.lit(cfg.referrer_null_limit)),
        "dq_timestamp_range": rule_row(
            "dq_timestamp_range", cfg, F.col("bad_ts"), _count_text(F.col("bad_ts")), F.col("bad_ts") > 0, F.lit(True)
        ),
        "dq_time_span": rule_row(
            "dq_time_span",
            cfg,
            span_days,
            F.format_string("%.4f days", span_days),
            F.lit(True),
            span_days > F.lit(cfg.max_span.total_seconds() / 86400.0),
        ),
        "dq_invalid_json": rule_row(
            "dq_invalid_json", cfg, F.col("bad_json"), _count_text(F.col("bad_json")), F.col("bad_json") > 0, F.lit(True)
        ),
        "dq_invalid_revenue": rule_row(
            "dq_invalid_revenue", cfg, F.col("bad_revenue"), _count_text(F.col("bad_revenue")), F.col("bad_revenue") > 0, F.lit(True)
        ),
        "dq_bot_traffic": rule_row(
            "dq_bot_traffic",
            cfg,
            s_bot,
            F.concat(_pct(s_bot), F.lit(" ("), _count_text(F.col("bots")), F.lit(" events)")),
            F.lit(True),
            s_bot > F.lit(cfg.bot_share_limit),
        ),
        "dq_freshness": rule_row(
            "dq_freshness",
            cfg,
            age_hours,
            F.date_format("max_ts", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"),
            F.lit(True),
            age_hours > stale,
        ),
    }
    chosen = [r for k, r in rows.items() if rule_ids is None or k in rule_ids]
    return _rows(totals, chosen)


def key_rules(keys: DataFrame, totals: DataFrame, cfg: QualityConfig) -> DataFrame:
    agg = keys.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("dups"))
    if cfg.compat:
        agg = agg.unionByName(totals.select(F.col("null_key").alias("dups"))).agg(F.sum("dups").alias("dups"))
    m = F.col("dups")
    return _rows(agg, [rule_row("dq_duplicate_key", cfg, m, _count_text(m), F.lit(True), m > 0)])


def dup_rules(dups: DataFrame, cfg: QualityConfig) -> DataFrame:
    agg = dups.agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("d"))
    m = F.col("d")
    return _rows(agg, [rule_row("dq_duplicate_rows", cfg, m, _count_text(m), m > 0, F.lit(True))])


def name_rules(names: DataFrame, cfg: QualityConfig) -> DataFrame:
    agg = names.agg(
        F.count(F.lit(1)).alias("k"),
        F.expr("listagg(event_name, ', ') within group (order by event_name)").alias("names"),
    )
    m = F.col("k")
    return _rows(agg, [rule_row("dq_unexpected_events", cfg, m, F.col("names"), m > 0, F.lit(True))])


def revenue_days(days_state: DataFrame, cfg: QualityConfig, bounds=None) -> DataFrame:
    """The revenue calendar the anomaly rules use.

    Default: every date from ``revenue_start`` to ``revenue_end`` (0 on days
    without purchases).  When those are None the calendar spans the
    purchase-free dates too, from the earliest to the latest event date
    within ``bounds`` (given as a one-row table ``a``, ``b``; by default the
    first and last purchase date).  Compat: only
    dates with a purchase, with NULL revenue when none is numeric.
    """
    spark = days_state.sparkSession
    if cfg.compat:
        return days_state.select("day", F.col("rev").cast("decimal(28,4)").alias("revenue"))
    if cfg.revenue_start is not None and cfg.revenue_end is not None:
        cal = spark.range(1).select(
            F.explode(F.sequence(F.lit(cfg.revenue_start).cast("date"), F.lit(cfg.revenue_end).cast("date"))).alias("day")
        )
    else:
        if bounds is None:
            bounds = days_state.agg(F.min("day").alias("a"), F.max("day").alias("b"))
        cal = bounds.where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    return cal.join(days_state, "day", "left").select(
        "day", F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(28,4)").alias("revenue")
    )


def revenue_anomaly_rules(raw: DataFrame, cfg: QualityConfig, days: DataFrame | None = None) -> DataFrame:
    if days is None:
        days = revenue_days(_days(raw), cfg)
    w = Window.orderBy("day")  # one row per day: a single small partition
    prev = F.lag("revenue").over(w)
    ratio = F.try_divide(F.col("revenue").cast("double"), prev.cast("double"))
    flagged = days.withColumn("_drop", F.coalesce(ratio < F.lit(1.0 - cfg.anomaly_drop_threshold), F.lit(False)))
    agg = flagged.agg(
        F.count_if(F.col("revenue") <= 0).alias("zero"),
        F.count_if("_drop").alias("drops"),
        F.expr("listagg(CASE WHEN _drop THEN date_format(day, 'yyyy-MM-dd') END, ', ') within group (order by day)").alias(
            "drop_days"
        ),
    )
    z, d = F.col("zero"), F.col("drops")
    rows = [
        rule_row("dq_zero_revenue_days", cfg, z, _count_text(z), F.lit(True), z > 0),
        rule_row("dq_revenue_drops", cfg, d, F.col("drop_days"), F.lit(True), d > 0),
    ]
    return _rows(agg, rows)


def client_state_rules(clients: DataFrame, cfg: QualityConfig, rule_ids=None) -> DataFrame:
    prof = clients if cfg.compat else clients.where(F.col("client").isNotNull())
    agg = prof.agg(
        F.count_if(F.col("events") > F.lit(cfg.max_events_per_client)).alias("heavy"),
        F.count_if(F.col("ua_min") != F.col("ua_max")).alias("agents"),
        F.count_if(F.coalesce(F.col("bought"), F.lit(False)) & ~F.coalesce(F.col("carted"), F.lit(False))).alias("orphans"),
    )
    h, a, o = F.col("heavy"), F.col("agents"), F.col("orphans")
    rows = {
        "dq_heavy_clients": rule_row("dq_heavy_clients", cfg, h, _count_text(h), h > 0, F.lit(True)),
        "dq_inconsistent_agents": rule_row("dq_inconsistent_agents", cfg, a, _count_text(a), a > 0, F.lit(True)),
        "dq_orphan_checkouts": rule_row("dq_orphan_checkouts", cfg, o, _count_text(o), o > 0, F.lit(True)),
    }
    return _rows(agg, [r for k, r in rows.items() if rule_ids is None or k in rule_ids])


def out_of_order_from_blocks(blocks: DataFrame) -> DataFrame:
    w = Window.partitionBy("unified_client").orderBy("source_file", "first_line")
    edges = blocks.withColumn("_edge", F.coalesce(F.col("first_ts") < F.lag("last_ts").over(w), F.lit(False)))
    return edges.agg((F.coalesce(F.sum("inner"), F.lit(0)) + F.count_if("_edge")).alias("ooo"))


def gaps_from_islands(islands: DataFrame, gap: timedelta) -> DataFrame:
    """Long gaps = merged runs per visitor minus one, summed."""
    w = Window.partitionBy("unified_client").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_run = prev_end.isNotNull() & ((F.col("start") - prev_end) > F.lit(gap))
    return islands.withColumn("_new", new_run).agg(F.count_if("_new").alias("gaps"))


def order_state_rules(blocks: DataFrame, islands: DataFrame, cfg: QualityConfig) -> DataFrame:
    if cfg.compat:
        ooo = islands.sparkSession.range(1).select(F.lit(0).cast("long").alias("ooo"))
    else:
        ooo = out_of_order_from_blocks(blocks)
    gaps = gaps_from_islands(islands, cfg.session_gap_threshold)
    m1, m2 = F.col("ooo"), F.col("gaps")
    r1 = _rows(ooo, [rule_row("dq_out_of_order", cfg, m1, _count_text(m1), m1 > 0, F.lit(True))])
    r2 = _rows(gaps, [rule_row("dq_large_gaps", cfg, m2, _count_text(m2), m2 > 0, F.lit(True))])
    return r1.unionByName(r2)


def report_from_state(state: dict, cfg: QualityConfig, days: DataFrame | None = None) -> DataFrame:
    """All rule rows from a (merged) state."""
    if days is None:
        days = revenue_days(state["days"], cfg)
    parts = [
        totals_rules(state["totals"], cfg),
        key_rules(state["keys"], state["totals"], cfg),
        dup_rules(state["dups"], cfg),
        name_rules(state["names"], cfg),
        revenue_anomaly_rules(None, cfg, days),
        client_state_rules(state["clients"], cfg),
        order_state_rules(state["blocks"], state["islands"], cfg),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


# ---------------------------------------------------------------- rule families over raw events


def whole_table_rules(raw: DataFrame, cfg: QualityConfig, rule_ids=None) -> DataFrame:
    return totals_rules(_totals(raw, cfg), cfg, rule_ids)


def duplicate_key_rules(raw: DataFrame, cfg: QualityConfig) -> DataFrame:
    return key_rules(_keys(raw), _totals(raw, cfg), cfg)


def duplicate_row_rules(raw: DataFrame, cfg: QualityConfig) -> DataFrame:
    return dup_rules(_dups(raw), cfg)


def unexpected_event_rules(raw: DataFrame, cfg: QualityConfig) -> DataFrame:
    return name_rules(_names(raw, cfg), cfg)


def client_rules(raw: DataFrame, cfg: QualityConfig, rule_ids=None) -> DataFrame:
    return client_state_rules(_clients(raw), cfg, rule_ids)


def order_rules(raw: DataFrame, cfg: QualityConfig, slicer: TimeSlicer = DEFAULT_SLICER) -> DataFrame:
    return order_state_rules(_blocks(raw), _islands(raw, cfg.session_gap_threshold, slicer), cfg)


def out_of_order_count(raw: DataFrame, block_lines: int = 1_000_000) -> DataFrame:
    """Number of visitor events earlier than the previous one in delivery order."""
    return out_of_order_from_blocks(_blocks(raw, block_lines))


def large_gap_count(raw: DataFrame, gap: timedelta, slicer: TimeSlicer = DEFAULT_SLICER) -> DataFrame:
    """Number of consecutive visitor events (time order) more than ``gap`` apart."""
    return gaps_from_islands(_islands(raw, gap, slicer), gap)


def arrival_lags(raw: DataFrame, block_lines: int = 1_000_000) -> DataFrame:
    """Each visitor event with ``prev_ts``: the time of the visitor's previous
    event in delivery order (source file as text, then line).

    Windows run per (visitor, file, block of lines); the first row of a block
    takes the last time of the visitor's previous block from the per-block
    summary.
    """
    ev = _visitor_rows(raw).withColumn("_block", line_block("source_line", block_lines))
    part = ["unified_client", "source_file", "_block"]
    w = Window.partitionBy(*part).orderBy("source_line")
    ev = ev.withColumn("_prev", F.lag("ts").over(w)).withColumn("_rn", F.row_number().over(w))
    last = ev.groupBy(*part).agg(F.max_by("ts", "source_line").alias("_last"))
    wb = Window.partitionBy("unified_client").orderBy("source_file", "_block")
    carry = last.select(*part, F.lag("_last").over(wb).alias("_carry"))
    out = ev.join(carry, part, "left")
    return out.withColumn("prev_ts", F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev"))).drop(
        "_prev", "_rn", "_carry", "_block"
    )


def daily_revenue(raw: DataFrame, start=None, end=None, bounds=None) -> DataFrame:
    """Purchase revenue and purchase count per UTC day, 0 on days without any.

    The calendar runs from ``start`` to ``end``; when they are None it spans
    the earliest to the latest event date within ``bounds`` (a date pair).
    """
    per_day = _days(raw)
    spark = raw.sparkSession
    if start is not None and end is not None:
        cal = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    else:
        cal = event_date_bounds(raw, bounds).where(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    out = cal.join(per_day, "day", "left")
    return out.select(
        "day",
        F.coalesce(F.col("rev"), F.lit(0)).cast("decimal(28,4)").alias("revenue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("purchases"),
    )


def event_date_bounds(raw: DataFrame, bounds=None) -> DataFrame:
    """One row (a, b): earliest and latest event date, within ``bounds``."""
    d = utc_date("ts")
    dated = raw.where(F.col("ts").isNotNull())
    if bounds is not None:
        dated = dated.where((d >= F.lit(bounds[0])) & (d <= F.lit(bounds[1])))
    return dated.agg(F.min(d).alias("a"), F.max(d).alias("b"))


# ---------------------------------------------------------------- report

RULE_ORDER = list(RULES)


def validate_events(raw: DataFrame, cfg: QualityConfig = QualityConfig(), slicer: TimeSlicer = DEFAULT_SLICER, days=None) -> DataFrame:
    """The full data-quality report; run it on the table as loaded, before
    key enforcement, so key rules can fail."""
    return report_from_state(quality_state(raw, cfg, slicer), cfg, days)


def report_order(report: DataFrame) -> DataFrame:
    """Sort a report in rule order (for display)."""
    order = F.array_position(F.array(*[F.lit(r) for r in RULE_ORDER]), F.col("rule_id"))
    return report.orderBy(order)
