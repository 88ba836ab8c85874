"""Business and operations reports built on staged events, sessions and
attribution.  Each is a grouped aggregation (partial aggregation first), so
skewed groups are combined map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import ADD_TO_CART, CHECKOUT_STARTED, EMAIL_LEFT, PAGE_VIEW, PURCHASE, SESSION_GAP
from clicktrail.functions.bots import is_crawler
from clicktrail.functions.text import url_path
from clicktrail.functions.time import seconds_between, utc_date, utc_hour
from clicktrail.operators.staging import event_order, unified_client

MONEY_SUM = "decimal(28,4)"


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def channel_revenue(attribution: DataFrame) -> DataFrame:
    """Purchases and revenue by first-click and by last-click channel."""
    first = attribution.select(F.lit("first_click").alias("model"), F.col("first_click_channel").alias("channel"), "revenue")
    last = attribution.select(F.lit("last_click").alias("model"), F.col("last_click_channel").alias("channel"), "revenue")
    return (
        first.unionByName(last)
        .groupBy("model", "channel")
        .agg(F.count(F.lit(1)).alias("purchases"), _money_sum("revenue").alias("revenue"))
    )


def open_carts(staged: DataFrame, as_of, idle=SESSION_GAP) -> DataFrame:
    """Visitors who left products in the cart, with how far they got.

    Products added after the last purchase are open.  A visitor counts once it has
    been away for longer than ``idle`` before ``as_of``; later events are ignored.
    Both passes are aggregations, and only cart events take part in the second.
    """
    events = staged.where(F.col("unified_client").isNotNull() & (F.col("ts") < F.lit(as_of)))
    latest = lambda name: F.max(F.when(F.col("event_name") == name, F.col("ts")))
    visitors = events.groupBy("unified_client").agg(
        F.max("ts").alias("last_seen"),
        latest(PURCHASE).alias("last_purchase"),
        latest(CHECKOUT_STARTED).alias("last_checkout"),
        latest(EMAIL_LEFT).isNotNull().alias("email_left"),
    )
    adds = events.where(F.col("event_name") == ADD_TO_CART).select("unified_client", "ts", "channel", event_order().alias("_o"))
    adds = adds.join(visitors.where(F.col("last_seen") < F.lit(as_of - idle)), "unified_client")
    carts = adds.where("last_purchase is null or ts > last_purchase").groupBy("unified_client").agg(
        F.count(F.lit(1)).alias("adds"),
        F.min("ts").alias("first_add_ts"),
        F.max("ts").alias("last_add_ts"),
        F.max("last_checkout").alias("last_checkout"),
        F.bool_or("email_left").alias("email_left"),
        F.max_by("channel", "_o").alias("channel"),
    )
    started = F.coalesce(F.col("last_checkout") >= F.col("first_add_ts"), F.lit(False))
    return carts.select("unified_client", "adds", "first_add_ts", "last_add_ts", started.alias("checkout_started"), "email_left", "channel")


def attribution_channel_matrix(attribution: DataFrame) -> DataFrame:
    """Purchases, revenue and share of purchases per (first, last) channel pair.

    The total is an uncorrelated scalar subquery (``DataFrame.scalar``),
    evaluated once inside the plan, so no join is needed.
    """
    pairs = attribution.groupBy("first_click_channel", "last_click_channel").agg(
        F.count(F.lit(1)).alias("purchases"), _money_sum("revenue").alias("revenue")
    )
    total = pairs.select(F.sum("purchases")).scalar()
    return pairs.select(
        "first_click_channel",
        "last_click_channel",
        "purchases",
        "revenue",
        F.try_divide(F.col("purchases").cast("double"), total.cast("double")).alias("share"),
    )


def conversion_funnel_daily(sessions: DataFrame) -> DataFrame:
    """Sessions per day and entry channel reaching each funnel stage."""
    return sessions.groupBy(utc_date("session_start").alias("session_date"), "first_channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("page_views") > 0).alias("viewed"),
        F.count_if(F.col("add_to_carts") > 0).alias("carted"),
        F.count_if(F.col("checkouts_started") > 0).alias("checkout"),
        F.count_if(F.col("purchases") > 0).alias("bought"),
        _money_sum("session_revenue").alias("revenue"),
    )


def device_channel_sessions(sessions: DataFrame) -> DataFrame:
    """Session volume, purchases, revenue and mean length per device and channel."""
    return sessions.groupBy("device", "first_channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
        _money_sum("session_revenue").alias("revenue"),
        F.avg(seconds_between("session_start", "session_end")).alias("avg_duration_seconds"),
    )


DURATION_BUCKETS = (("0-60", 60), ("60-300", 300), ("300-1800", 1800), ("1800-7200", 7200))


def duration_bucket(seconds):
    expr = F.when(seconds == 0, F.lit("0"))
    for label, upper in DURATION_BUCKETS:
        expr = expr.when(seconds <= F.lit(float(upper)), F.lit(label))
    return expr.otherwise(F.lit("7200+"))


def session_duration_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions per device and duration bucket, with the share of the device."""
    d = seconds_between("session_start", "session_end")
    counts = sessions.groupBy("device", duration_bucket(d).alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))
    totals = counts.groupBy("device").agg(F.sum("sessions").alias("_all"))
    return counts.join(totals, "device").select(
        "device",
        "bucket",
        "sessions",
        (F.col("sessions").cast("double") / F.col("_all").cast("double")).alias("share"),
    )


def landing_page_performance(sessions_with_landing: DataFrame) -> DataFrame:
    """Sessions, bounces, purchases and revenue by landing page path."""
    s = sessions_with_landing
    return s.groupBy(url_path("landing_url").alias("landing_path")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("events") == 1).alias("bounces"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
        _money_sum("session_revenue").alias("revenue"),
    )


def daily_kpis(staged: DataFrame, sessions: DataFrame, attribution: DataFrame, calendar: DataFrame) -> DataFrame:
    """Events, visitors, sessions, purchases, revenue and conversion per day."""
    ev = staged.where(F.col("ts").isNotNull()).groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("unified_client").alias("clients")
    )
    se = sessions.groupBy(utc_date("session_start").alias("day")).agg(F.count(F.lit(1)).alias("sessions"))
    at = attribution.groupBy(F.col("purchase_date").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("_rev")
    )
    out = calendar.join(ev, "day", "left").join(se, "day", "left").join(at, "day", "left")
    sessions_n = F.coalesce(F.col("sessions"), F.lit(0)).cast("long")
    purchases_n = F.coalesce(F.col("purchases"), F.lit(0)).cast("long")
    return out.select(
        "day",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.col("clients"), F.lit(0)).cast("long").alias("clients"),
        sessions_n.alias("sessions"),
        purchases_n.alias("purchases"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.try_divide(purchases_n.cast("double"), sessions_n.cast("double")).alias("conversion_rate"),
    )


def client_summary(staged: DataFrame, sessions: DataFrame, attribution: DataFrame) -> DataFrame:
    """Lifetime profile of every known visitor."""
    ev = staged.where(F.col("unified_client").isNotNull())
    timed = F.when(F.col("ts").isNotNull(), event_order())
    base = ev.groupBy("unified_client").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct("user_agent").alias("agents"),
        F.min_by("channel", timed).alias("first_channel"),
    )
    se = sessions.groupBy("unified_client").agg(F.count(F.lit(1)).alias("sessions"))
    at = attribution.groupBy("unified_client").agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("_rev"))
    out = base.join(se, "unified_client", "left").join(at, "unified_client", "left")
    return out.select(
        "unified_client",
        "events",
        "first_seen",
        "last_seen",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.col("agents").cast("long").alias("agents"),
        "first_channel",
    )


def time_to_purchase(touches: DataFrame) -> DataFrame:
    """Touch count, hours since the first touch and distinct channels per purchase."""
    return touches.groupBy("transaction_id", "unified_client", "purchase_ts").agg(
        F.count(F.lit(1)).alias("touches"),
        (seconds_between(F.min("touch_ts"), F.col("purchase_ts")) / F.lit(3600.0)).alias("hours_since_first_touch"),
        F.count_distinct("touch_channel").alias("distinct_channels"),
    )


def channel_mix_daily(staged: DataFrame) -> DataFrame:
    """Events and distinct visitors per day and channel."""
    return (
        staged.where(F.col("ts").isNotNull())
        .groupBy("event_date", "channel")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("unified_client").alias("clients"))
    )


def new_vs_returning_daily(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Active visitors per day split into first-time and returning.

    A visitor's first day is the date of its earliest time over the whole
    table; visitors active on a day are distinct (visitor, day) pairs.
    """
    ev = raw.withColumn("unified_client", unified_client()).where(
        F.col("unified_client").isNotNull() & F.col("ts").isNotNull()
    ).select("unified_client", utc_date("ts").alias("day"))
    active = ev.distinct()
    first = active.groupBy("unified_client").agg(F.min("day").alias("_first"))
    tagged = active.join(first, "unified_client")
    per_day = tagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"), F.count_if(F.col("day") == F.col("_first")).alias("new_clients")
    )
    out = calendar.join(per_day, "day", "left")
    a = F.coalesce(F.col("active"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("new_clients"), F.lit(0)).cast("long")
    return out.select("day", a.alias("active"), n.alias("new_clients"), (a - n).alias("returning_clients"))


def bot_traffic_by_agent(raw: DataFrame) -> DataFrame:
    """Per crawler agent: events, active days, visitor ids, first and last time."""
    bots = raw.where(F.col("user_agent").isNotNull() & is_crawler("user_agent"))
    return bots.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(utc_date("ts")).alias("days"),
        F.count_distinct(unified_client()).alias("clients"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def hourly_event_volume(raw: DataFrame) -> DataFrame:
    """Events per UTC hour and event name."""
    return (
        raw.where(F.col("ts").isNotNull())
        .groupBy(utc_hour("ts").alias("hour"), "event_name")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def delivery_date(source_file: str = "source_file"):
    """Delivery date written as ``events_YYYYMMDD`` in the file name; NULL if there is no such day."""
    digits = F.regexp_extract(F.col(source_file), "events_([0-9]{8})", 1)
    return F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")).cast("date")


def late_event_report(raw: DataFrame) -> DataFrame:
    """Events per (event date, delivery date) and how many days late."""
    rows = raw.where(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("event_date"), delivery_date().alias("delivery_date")
    )
    return rows.groupBy("event_date", "delivery_date").agg(
        F.count(F.lit(1)).alias("events"),
    ).withColumn("days_late", F.datediff("delivery_date", "event_date").cast("int"))


def orphan_checkout_clients(raw: DataFrame) -> DataFrame:
    """Visitors with a completed checkout and no add-to-cart at any time."""
    ev = raw.withColumn("unified_client", unified_client()).where(F.col("unified_client").isNotNull())
    is_purchase = F.col("event_name") == F.lit(PURCHASE)
    prof = ev.groupBy("unified_client").agg(
        F.count_if(is_purchase).alias("purchases"),
        F.min(F.when(is_purchase, F.col("ts"))).alias("first_purchase_ts"),
        F.bool_or(F.col("event_name") == F.lit(ADD_TO_CART)).alias("_carted"),
    )
    return prof.where((F.col("purchases") > 0) & ~F.coalesce(F.col("_carted"), F.lit(False))).select(
        "unified_client", "purchases", "first_purchase_ts"
    )


def heavy_clients_list(raw: DataFrame, limit: int = 100) -> DataFrame:
    """Visitors with more than ``limit`` events, agent count and crawler flag."""
    ev = raw.withColumn("unified_client", unified_client()).where(F.col("unified_client").isNotNull())
    prof = ev.groupBy("unified_client").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_agent").alias("agents"),
        F.bool_or(is_crawler("user_agent")).alias("any_bot"),
    )
    return prof.where(F.col("events") > F.lit(limit)).select(
        "unified_client", "events", F.col("agents").cast("long").alias("agents"), F.coalesce("any_bot", F.lit(False)).alias("any_bot")
    )


def inconsistent_agent_clients(raw: DataFrame) -> DataFrame:
    """Visitors seen with more than one distinct agent."""
    ev = raw.withColumn("unified_client", unified_client()).where(F.col("unified_client").isNotNull())
    prof = ev.groupBy("unified_client").agg(
        F.count_distinct("user_agent").alias("agents"), F.count(F.lit(1)).alias("events")
    )
    return prof.where(F.col("agents") > 1).select("unified_client", F.col("agents").cast("long").alias("agents"), "events")


def unattributed_purchases(purchases: DataFrame, attribution: DataFrame) -> DataFrame:
    """Purchase events whose revenue does not reach the attribution table.

    Every purchase event is matched to the kept purchase of its attribution
    row by (order id, visitor, time, key); of exact copies of a kept event one
    is kept, found with a per-copy-group row number bounded by the copies.
    """
    kept = attribution.select(
        F.col("transaction_id").alias("_tx"),
        F.col("unified_client").alias("_c"),
        F.col("purchase_ts").alias("_t"),
        F.col("pkey").alias("_k"),
        F.col("revenue").alias("_r"),
        F.lit(True).alias("_kept"),
    )
    p = purchases.withColumn("_rid", F.monotonically_increasing_id())
    # The first copy of each kept event (by a stable row id) is the kept one.
    cond = (
        p["transaction_id"].eqNullSafe(kept["_tx"])
        & (p["unified_client"] == kept["_c"])
        & (p["ts"] == kept["_t"])
        & p["pkey"].eqNullSafe(kept["_k"])
        & p["revenue"].eqNullSafe(kept["_r"])
    )
    matched = p.join(kept, cond, "left")
    first_copy = matched.where("_kept").groupBy("_tx", "_c", "_t", "_k", "_r").agg(F.min("_rid").alias("_rid"))
    flagged = matched.join(first_copy.select("_rid", F.lit(True).alias("_winner")), "_rid", "left")
    reason = (
        F.when(F.col("ts").isNull(), F.lit("no_time"))
        .when(F.col("unified_client").isNull(), F.lit("no_client"))
        .otherwise(F.lit("repeat"))
    )
    return flagged.where(~F.coalesce(F.col("_winner"), F.lit(False))).select(
        "pkey", "unified_client", "ts", "transaction_id", "revenue", reason.alias("reason")
    )


def revenue_gap_orders(purchases: DataFrame, store: DataFrame, start, end) -> DataFrame:
    """Orders whose raw and stored revenue disagree on a day, with the cause.

    Both sides are summed by (day, order) first, so that repeats are combined
    before the shuffle and an order has at most one row for each day.  Purchases
    without an order id count as one order a day.
    """
    raw = purchases.select(F.col("event_date").alias("day"), "transaction_id", F.lit(1).alias("_raw"), F.col("revenue").alias("_raw_revenue"))
    stored = store.select(F.col("purchase_date").alias("day"), "transaction_id", F.lit(1).alias("_stored"), F.col("revenue").alias("_stored_revenue"))
    both = raw.unionByName(stored, allowMissingColumns=True).groupBy("day", "transaction_id").agg(
        F.count("_raw").alias("raw_events"),
        F.count("_stored").alias("stored_rows"),
        _money_sum("_raw_revenue").alias("raw_revenue"),
        _money_sum("_stored_revenue").alias("stored_revenue"),
    )
    order = Window.partitionBy("transaction_id")
    known = F.col("transaction_id").isNotNull()
    # A side without a row here has its rows, if any, on other days.
    elsewhere = lambda side: known & (F.col(side) == 0) & (F.sum(side).over(order) > 0)
    both = both.withColumn("_elsewhere", elsewhere("raw_events") | elsewhere("stored_rows"))
    cause = (
        F.when(F.col("_elsewhere"), "other_day")
        .when(F.col("stored_rows") == 0, "not_stored")
        .when(F.col("raw_events") == 0, "not_in_raw")
        .when((F.col("raw_events") > 1) | (F.col("stored_rows") > 1), "repeated")
        .otherwise("revenue")
    )
    gaps = both.where(F.col("day").between(F.lit(start), F.lit(end)) & (F.col("raw_revenue") != F.col("stored_revenue")))
    difference = (F.col("raw_revenue") - F.col("stored_revenue")).cast(MONEY_SUM)
    return gaps.select(
        "day", "transaction_id", cause.alias("cause"), "raw_events", "stored_rows", "raw_revenue", "stored_revenue", difference.alias("difference")
    )


def related_products(raw: DataFrame, top: int = 10) -> DataFrame:
    """For each product, the ``top`` others that most of its visitors also viewed.

    Crawlers are left out.  A visitor counts once for each product, so its share of
    the pairs is bounded by the catalogue, however many events it has.  Visitors
    who viewed the same products are counted first and paired once.
    """
    product = F.regexp_extract("page_url", "^[^?#]*?/products/([^/?#]*)", 1)
    views = raw.where((F.col("event_name") == PAGE_VIEW) & ~is_crawler("user_agent"))
    views = views.select(unified_client().alias("visitor"), product.alias("product")).where("visitor is not null and product != ''").distinct()
    # A set holds at most the whole catalogue.
    tastes = views.groupBy("visitor").agg(F.array_sort(F.collect_set("product")).alias("products")).groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    one = tastes.select("products", "n", F.posexplode("products").alias("_at", "product"))
    totals = one.groupBy("product").agg(F.sum("n").alias("visitors"))
    later = F.expr("slice(products, _at + 2, size(products))")
    pairs = one.select("product", "n", F.explode(later).alias("related_product"))
    pairs = pairs.groupBy("product", "related_product").agg(F.sum("n").alias("common_visitors"))
    pairs = pairs.select("common_visitors", F.explode(F.array(F.struct("product", "related_product"), F.struct(F.col("related_product").alias("product"), F.col("product").alias("related_product")))).alias("p"))
    best = Window.partitionBy("product").orderBy(F.desc("common_visitors"), "related_product")
    ranked = pairs.select("p.*", "common_visitors").withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    return ranked.join(totals, "product").select("product", F.col("position").cast("long").alias("position"), "related_product", "common_visitors", "visitors")
