"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result over the warehouse tables registered
as views under their own names (``web_events``, ``session_store``, ...),
with the jobs' default parameters.  The tests run the Spark jobs and these
queries on the same tables and compare the results.  They are written for
clarity (plain windows over whole partitions), not for scale.
"""

from __future__ import annotations

# Staged events: visitor, UTC date, channel, device and revenue per raw row.
STAGED = """
staged AS (
  SELECT
    coalesce(client_id, clientId) AS unified_client,
    pkey, ts, event_name, event_data, user_agent,
    CAST(timezone('UTC', ts) AS DATE) AS event_date,
    coalesce(
      CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.utm_source') END,
      nullif(regexp_extract(page_url, '[?&](utm_source|gclid|irclickid|sfdr_ptcid)=([^&#]+)', 2), ''),
      nullif(regexp_extract(referrer, '[?&](utm_source|gclid|irclickid|sfdr_ptcid)=([^&#]+)', 2), ''),
      nullif(regexp_extract(referrer, '://([^/]*)', 1), ''),
      'direct') AS channel,
    CASE WHEN contains(lower(user_agent), 'ipad') OR contains(lower(user_agent), 'tablet') THEN 'tablet'
         WHEN contains(lower(user_agent), 'mobile') OR contains(lower(user_agent), 'android')
              OR contains(lower(user_agent), 'iphone') THEN 'mobile'
         ELSE 'desktop' END AS device,
    CASE WHEN event_name = 'checkout_completed'
         THEN TRY_CAST(CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.revenue') END AS DECIMAL(18,4))
         ELSE 0 END AS revenue,
    CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.transaction_id') END AS transaction_id,
    page_url, referrer, client_id, clientId, source_file, source_line
  FROM web_events
)"""

# Staging as the legacy SQL jobs computed it (URL + '?' + referrer; phones first).
STAGED_COMPAT = """
staged AS (
  SELECT
    coalesce(client_id, clientId) AS unified_client,
    pkey, ts, event_name, event_data, user_agent,
    CAST(timezone('UTC', ts) AS DATE) AS event_date,
    coalesce(
      CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.utm_source') END,
      nullif(regexp_extract(page_url || '?' || coalesce(nullif(referrer, ''), ''),
                            '[?&](utm_source|gclid|irclickid|sfdr_ptcid)=([^&]+)', 2), ''),
      nullif(regexp_extract(referrer, '://([^/]*)', 1), ''),
      'direct') AS channel,
    CASE WHEN contains(lower(user_agent), 'mobile') OR contains(lower(user_agent), 'android')
              OR contains(lower(user_agent), 'iphone') THEN 'mobile'
         WHEN contains(lower(user_agent), 'ipad') OR contains(lower(user_agent), 'tablet') THEN 'tablet'
         ELSE 'desktop' END AS device,
    CASE WHEN event_name = 'checkout_completed'
         THEN TRY_CAST(CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.revenue') END AS DECIMAL(18,4))
         ELSE 0 END AS revenue,
    CASE WHEN json_valid(event_data) THEN json_extract_string(event_data, '$.transaction_id') END AS transaction_id,
    page_url, referrer, client_id, clientId, source_file, source_line
  FROM web_events
)"""

STAGE_EVENTS = f"""WITH {STAGED}
SELECT unified_client, pkey, ts, event_name, event_data, user_agent, event_date, channel, device, revenue
FROM staged"""

STAGE_EVENTS_COMPAT = f"""WITH {STAGED_COMPAT}
SELECT unified_client, pkey, ts, event_name, event_data, user_agent, event_date, channel, device, revenue
FROM staged"""

PURCHASE_EVENTS = f"""WITH {STAGED}
SELECT pkey, unified_client, ts, event_date, transaction_id, revenue
FROM staged WHERE event_name = 'checkout_completed'"""

# Sessions: 30-minute gap in event order (ts, key with NULL as '', channel).
SESSIONIZED = """
ev AS (
  SELECT *, coalesce(pkey, '') AS pk FROM staged
  WHERE {client_filter} ts IS NOT NULL
),
lagged AS (
  SELECT *, lag(ts) OVER (PARTITION BY unified_client ORDER BY ts, pk, channel) AS prev_ts FROM ev
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL '30 minutes' THEN 1 ELSE 0 END)
            OVER (PARTITION BY unified_client ORDER BY ts, pk, channel ROWS UNBOUNDED PRECEDING) AS session_id
  FROM lagged
)"""


def _sessions_select(compat: bool) -> str:
    if compat:
        chans = "min(channel) AS first_channel, max(channel) AS last_channel, min(device) AS device"
    else:
        chans = (
            "first(channel ORDER BY ts, pk, channel) AS first_channel, "
            "last(channel ORDER BY ts, pk, channel) AS last_channel, "
            "first(device ORDER BY ts, pk, channel) AS device"
        )
    return f"""
SELECT unified_client, CAST(session_id AS BIGINT) AS session_id,
  min(ts) AS session_start, max(ts) AS session_end,
  CAST(count(*) FILTER (WHERE event_name = 'page_viewed') AS BIGINT) AS page_views,
  CAST(count(*) FILTER (WHERE event_name = 'product_added_to_cart') AS BIGINT) AS add_to_carts,
  CAST(count(*) FILTER (WHERE event_name = 'checkout_started') AS BIGINT) AS checkouts_started,
  CAST(count(*) FILTER (WHERE event_name = 'checkout_completed') AS BIGINT) AS purchases,
  CAST(sum(revenue) AS DECIMAL(28,4)) AS session_revenue,
  {chans}
FROM numbered GROUP BY unified_client, session_id"""


SESSIONS_CTE = SESSIONIZED.format(client_filter="unified_client IS NOT NULL AND")
SESSION_METRICS = f"WITH {STAGED},{SESSIONS_CTE}{_sessions_select(False)}"
SESSION_METRICS_COMPAT = f"WITH {STAGED_COMPAT},{SESSIONIZED.format(client_filter='')}{_sessions_select(True)}"

ASSIGN_SESSIONS = f"""WITH {STAGED},{SESSIONS_CTE}
SELECT pkey, unified_client, ts, event_name, CAST(session_id AS BIGINT) AS session_id FROM numbered"""

DAILY_SESSIONS = (
    "WITH "
    + STAGED.replace("FROM web_events", "FROM web_events WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2025-03-08'")
    + ","
    + SESSIONS_CTE
    + _sessions_select(False)
)

SESSION_TABLE = f"""{STAGED},{SESSIONS_CTE},
sessions AS ({_sessions_select(False)})"""

CONVERSION_FUNNEL_DAILY = f"""WITH {SESSION_TABLE}
SELECT CAST(timezone('UTC', session_start) AS DATE) AS session_date, first_channel,
  count(*) AS sessions,
  count(*) FILTER (WHERE page_views > 0) AS viewed,
  count(*) FILTER (WHERE add_to_carts > 0) AS carted,
  count(*) FILTER (WHERE checkouts_started > 0) AS checkout,
  count(*) FILTER (WHERE purchases > 0) AS bought,
  CAST(coalesce(sum(session_revenue), 0) AS DECIMAL(28,4)) AS revenue
FROM sessions GROUP BY 1, 2"""

DEVICE_CHANNEL_SESSIONS = f"""WITH {SESSION_TABLE}
SELECT device, first_channel, count(*) AS sessions, CAST(sum(purchases) AS BIGINT) AS purchases,
  CAST(coalesce(sum(session_revenue), 0) AS DECIMAL(28,4)) AS revenue,
  avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_seconds
FROM sessions GROUP BY 1, 2"""

SESSION_DURATION_HISTOGRAM = f"""WITH {SESSION_TABLE},
d AS (
  SELECT device, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS s FROM sessions
),
b AS (
  SELECT device, CASE WHEN s = 0 THEN '0' WHEN s <= 60 THEN '0-60' WHEN s <= 300 THEN '60-300'
    WHEN s <= 1800 THEN '300-1800' WHEN s <= 7200 THEN '1800-7200' ELSE '7200+' END AS bucket FROM d
)
SELECT device, bucket, count(*) AS sessions,
  count(*) / sum(count(*)) OVER (PARTITION BY device) AS share
FROM b GROUP BY 1, 2"""

LANDING_PAGE_PERFORMANCE = f"""WITH {STAGED},{SESSIONS_CTE},
s AS (
  SELECT unified_client, session_id, count(*) AS events,
    first(page_url ORDER BY ts, pk, channel) AS landing_url,
    count(*) FILTER (WHERE event_name = 'checkout_completed') AS purchases,
    sum(revenue) AS session_revenue
  FROM numbered GROUP BY 1, 2
)
SELECT regexp_extract(landing_url, '^([^?#]*)', 1) AS landing_path, count(*) AS sessions,
  count(*) FILTER (WHERE events = 1) AS bounces, CAST(sum(purchases) AS BIGINT) AS purchases,
  CAST(coalesce(sum(session_revenue), 0) AS DECIMAL(28,4)) AS revenue
FROM s GROUP BY 1"""

# Attribution: kept purchases, touches in [purchase - 7 days, purchase].
KEPT = """
purchases AS (
  SELECT *, coalesce(pkey, '') AS pk FROM staged
  WHERE event_name = 'checkout_completed' AND unified_client IS NOT NULL AND ts IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id,
      CASE WHEN transaction_id IS NULL THEN unified_client END,
      CASE WHEN transaction_id IS NULL THEN ts END
    ORDER BY ts DESC, pk DESC, channel DESC) AS rn
  FROM purchases
),
kept AS (SELECT * FROM ranked WHERE rn = 1),
touches AS (
  SELECT k.transaction_id, k.unified_client, k.ts AS purchase_ts, k.revenue, k.event_date AS purchase_date,
    k.pkey AS purchase_pkey, t.pkey AS touch_pkey, t.ts AS touch_ts, coalesce(t.pkey, '') AS tpk,
    t.event_name AS touch_event_name, t.channel AS touch_channel
  FROM kept k JOIN staged t
    ON t.unified_client = k.unified_client AND t.ts >= k.ts - INTERVAL '168 hours' AND t.ts <= k.ts
),
attribution AS (
  SELECT transaction_id, unified_client, purchase_ts, revenue,
    first(touch_channel ORDER BY touch_ts, tpk, touch_channel) AS first_click_channel,
    last(touch_channel ORDER BY touch_ts, tpk, touch_channel) AS last_click_channel,
    purchase_date
  FROM touches GROUP BY transaction_id, unified_client, purchase_ts, revenue, purchase_date
)"""

ATTRIBUTE_PURCHASES = f"""WITH {STAGED},{KEPT}
SELECT * FROM attribution"""

PURCHASE_TOUCHES = f"""WITH {STAGED},{KEPT}
SELECT transaction_id, unified_client, purchase_ts, touch_pkey, touch_ts, touch_event_name, touch_channel
FROM touches"""

ATTRIBUTE_PURCHASES_COMPAT = f"""WITH {STAGED_COMPAT},
p AS (
  SELECT * FROM staged
  WHERE event_name = 'checkout_completed' AND unified_client IS NOT NULL AND ts IS NOT NULL
),
t AS (
  SELECT p.transaction_id, p.revenue, p.event_date AS purchase_date, e.channel
  FROM p JOIN staged e
    ON e.unified_client = p.unified_client AND e.ts >= p.ts - INTERVAL '168 hours' AND e.ts <= p.ts
)
SELECT transaction_id, revenue, min(channel) AS first_click_channel, max(channel) AS last_click_channel, purchase_date
FROM t GROUP BY transaction_id, revenue, purchase_date"""

CHANNEL_REVENUE = f"""WITH {STAGED},{KEPT}
SELECT 'first_click' AS model, first_click_channel AS channel, count(*) AS purchases,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
FROM attribution GROUP BY 1, 2
UNION ALL
SELECT 'last_click', last_click_channel, count(*), CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4))
FROM attribution GROUP BY 1, 2"""

ATTRIBUTION_CHANNEL_MATRIX = f"""WITH {STAGED},{KEPT}
SELECT first_click_channel, last_click_channel, count(*) AS purchases,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
  count(*) / sum(count(*)) OVER () AS share
FROM attribution GROUP BY 1, 2"""

TIME_TO_PURCHASE = f"""WITH {STAGED},{KEPT}
SELECT transaction_id, unified_client, purchase_ts, count(*) AS touches,
  (epoch_us(purchase_ts) - epoch_us(min(touch_ts))) / 3.6e9 AS hours_since_first_touch,
  count(DISTINCT touch_channel) AS distinct_channels
FROM touches GROUP BY transaction_id, unified_client, purchase_ts"""

CALENDAR = """
calendar AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-02-23', DATE '2025-03-09', INTERVAL 1 DAY) t(d))"""

DAILY_KPIS = f"""WITH {STAGED},{SESSIONS_CTE},
sessions AS ({_sessions_select(False)}),{KEPT},{CALENDAR}
SELECT c.day,
  (SELECT count(*) FROM staged s WHERE s.event_date = c.day) AS events,
  (SELECT count(DISTINCT unified_client) FROM staged s WHERE s.event_date = c.day) AS clients,
  (SELECT count(*) FROM sessions s WHERE CAST(timezone('UTC', s.session_start) AS DATE) = c.day) AS sessions,
  (SELECT count(*) FROM attribution a WHERE a.purchase_date = c.day) AS purchases,
  CAST(coalesce((SELECT sum(revenue) FROM attribution a WHERE a.purchase_date = c.day), 0) AS DECIMAL(28,4)) AS revenue,
  CASE WHEN (SELECT count(*) FROM sessions s WHERE CAST(timezone('UTC', s.session_start) AS DATE) = c.day) = 0 THEN NULL
       ELSE (SELECT count(*) FROM attribution a WHERE a.purchase_date = c.day)
            / (SELECT count(*) FROM sessions s WHERE CAST(timezone('UTC', s.session_start) AS DATE) = c.day) END
    AS conversion_rate
FROM calendar c"""

CLIENT_SUMMARY = f"""WITH {STAGED},{SESSIONS_CTE},
sessions AS ({_sessions_select(False)}),{KEPT}
SELECT s.unified_client, count(*) AS events, min(s.ts) AS first_seen, max(s.ts) AS last_seen,
  coalesce((SELECT count(*) FROM sessions x WHERE x.unified_client = s.unified_client), 0) AS sessions,
  coalesce((SELECT count(*) FROM attribution a WHERE a.unified_client = s.unified_client), 0) AS purchases,
  CAST(coalesce((SELECT sum(revenue) FROM attribution a WHERE a.unified_client = s.unified_client), 0) AS DECIMAL(28,4)) AS revenue,
  count(DISTINCT s.user_agent) AS agents,
  first(s.channel ORDER BY s.ts, coalesce(s.pkey, ''), s.channel) FILTER (WHERE s.ts IS NOT NULL) AS first_channel
FROM staged s WHERE s.unified_client IS NOT NULL GROUP BY s.unified_client"""

CHANNEL_MIX_DAILY = f"""WITH {STAGED}
SELECT event_date, channel, count(*) AS events, count(DISTINCT unified_client) AS clients
FROM staged WHERE ts IS NOT NULL GROUP BY 1, 2"""

NEW_VS_RETURNING_DAILY = f"""WITH {STAGED},{CALENDAR},
firsts AS (SELECT unified_client, min(event_date) AS first_day FROM staged
           WHERE unified_client IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
active AS (SELECT DISTINCT unified_client, event_date AS day FROM staged
           WHERE unified_client IS NOT NULL AND ts IS NOT NULL)
SELECT c.day, count(a.unified_client) AS active,
  count(a.unified_client) FILTER (WHERE f.first_day = c.day) AS new_clients,
  count(a.unified_client) - count(a.unified_client) FILTER (WHERE f.first_day = c.day) AS returning_clients
FROM calendar c LEFT JOIN active a ON a.day = c.day LEFT JOIN firsts f ON f.unified_client = a.unified_client
GROUP BY c.day"""

BOT_TRAFFIC_BY_AGENT = f"""WITH {STAGED}
SELECT user_agent, count(*) AS events, count(DISTINCT event_date) AS days,
  count(DISTINCT unified_client) AS clients, min(ts) AS first_ts, max(ts) AS last_ts
FROM staged WHERE regexp_matches(user_agent, '(bot|crawler|spider|googlebot|ahrefs)', 'i')
GROUP BY 1"""

HOURLY_EVENT_VOLUME = """
SELECT date_trunc('hour', timezone('UTC', ts)) AT TIME ZONE 'UTC' AS hour, event_name, count(*) AS events
FROM web_events WHERE ts IS NOT NULL GROUP BY 1, 2"""

LATE_EVENT_REPORT = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
  strptime(regexp_extract(source_file, 'events_([0-9]{8})', 1), '%Y%m%d')::DATE AS delivery_date,
  count(*) AS events,
  CAST(date_diff('day', CAST(timezone('UTC', ts) AS DATE),
       strptime(regexp_extract(source_file, 'events_([0-9]{8})', 1), '%Y%m%d')::DATE) AS INTEGER) AS days_late
FROM web_events WHERE ts IS NOT NULL GROUP BY 1, 2"""

ORPHAN_CHECKOUT_CLIENTS = f"""WITH {STAGED}
SELECT unified_client, count(*) FILTER (WHERE event_name = 'checkout_completed') AS purchases,
  min(ts) FILTER (WHERE event_name = 'checkout_completed') AS first_purchase_ts
FROM staged WHERE unified_client IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_name = 'checkout_completed') > 0
   AND count(*) FILTER (WHERE event_name = 'product_added_to_cart') = 0"""

HEAVY_CLIENTS_LIST = f"""WITH {STAGED}
SELECT unified_client, count(*) AS events, count(DISTINCT user_agent) AS agents,
  coalesce(bool_or(regexp_matches(user_agent, '(bot|crawler|spider|googlebot|ahrefs)', 'i')), false) AS any_bot
FROM staged WHERE unified_client IS NOT NULL GROUP BY 1 HAVING count(*) > 100"""

INCONSISTENT_AGENT_CLIENTS = f"""WITH {STAGED}
SELECT unified_client, count(DISTINCT user_agent) AS agents, count(*) AS events
FROM staged WHERE unified_client IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_agent) > 1"""

OUT_OF_ORDER_EVENTS = f"""WITH {STAGED},
l AS (
  SELECT pkey, unified_client, source_file, source_line, ts,
    lag(ts) OVER (PARTITION BY unified_client ORDER BY source_file, source_line) AS prev_ts
  FROM staged WHERE unified_client IS NOT NULL AND ts IS NOT NULL
)
SELECT * FROM l WHERE ts < prev_ts"""

DAILY_REVENUE = f"""WITH {STAGED},{CALENDAR}
SELECT c.day, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(28,4)) AS revenue, count(s.ts) AS purchases
FROM calendar c LEFT JOIN staged s ON s.event_date = c.day AND s.event_name = 'checkout_completed'
GROUP BY c.day"""

DAILY_HEALTH_BODY = """
raw_day AS (
  SELECT event_date AS day, count(*) AS n, max(ts) AS max_ts,
    sum(CASE WHEN event_name = 'checkout_completed' THEN revenue END) AS raw_rev,
    count(*) FILTER (WHERE contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'crawler')
                     OR contains(lower(user_agent), 'googlebot') OR contains(lower(user_agent), 'ahrefs')) AS bots
  FROM staged WHERE ts IS NOT NULL GROUP BY 1
),
attr_day AS (SELECT purchase_date AS day, sum(revenue) AS rev, count(*) AS k FROM attribution GROUP BY 1),
health AS (
  SELECT c.day AS monitor_date,
    CAST(coalesce(a.rev, 0) AS DECIMAL(28,4)) AS daily_revenue,
    coalesce(a.k, 0) AS purchase_count,
    coalesce(r.n, 0) AS raw_event_count,
    r.max_ts AS max_timestamp,
    (epoch_us(TIMESTAMPTZ '2025-03-09 00:00:00+00') - epoch_us(r.max_ts)) / 3.6e9 AS data_age_hours,
    CAST(coalesce(r.raw_rev, 0) AS DECIMAL(28,4)) AS raw_revenue_sum,
    CAST(abs(coalesce(a.rev, 0) - coalesce(r.raw_rev, 0)) AS DECIMAL(28,4)) AS reconciliation_diff,
    coalesce(r.bots, 0) AS bot_event_count,
    CASE WHEN coalesce(r.n, 0) = 0 THEN NULL ELSE 100.0 * r.bots / r.n END AS bot_percentage
  FROM calendar c LEFT JOIN attr_day a ON a.day = c.day LEFT JOIN raw_day r ON r.day = c.day
)"""

DAILY_HEALTH = f"""WITH {STAGED},{KEPT},{CALENDAR},{DAILY_HEALTH_BODY}
SELECT * FROM health"""

UPSERT_HEALTH = f"""WITH {STAGED},{KEPT},{CALENDAR},{DAILY_HEALTH_BODY}
SELECT * FROM health
UNION ALL
SELECT * FROM health_log WHERE monitor_date NOT IN (SELECT monitor_date FROM health)"""

HEALTH_DASHBOARD = """
SELECT monitor_date, daily_revenue, purchase_count, raw_event_count, data_age_hours, reconciliation_diff, bot_percentage
FROM health_log ORDER BY monitor_date DESC LIMIT 30"""

COMPACT_SESSION_STORE = "SELECT DISTINCT * FROM session_store"

COMPACT_ATTRIBUTION_STORE = """
SELECT transaction_id, revenue, first_click_channel, last_click_channel, purchase_date, last_updated_date FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated_date DESC NULLS LAST,
    revenue DESC NULLS LAST, purchase_date DESC NULLS LAST, first_click_channel ASC NULLS LAST,
    last_click_channel ASC NULLS LAST) AS rn
  FROM attribution_store WHERE transaction_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT DISTINCT * FROM attribution_store WHERE transaction_id IS NULL"""

ATTRIBUTION_DRIFT = f"""WITH {STAGED},{KEPT}
SELECT s.transaction_id, s.revenue AS stored_revenue, a.revenue AS fresh_revenue,
  s.first_click_channel AS stored_first, a.first_click_channel AS fresh_first,
  s.last_click_channel AS stored_last, a.last_click_channel AS fresh_last,
  s.purchase_date AS stored_purchase_date, a.purchase_date AS fresh_purchase_date
FROM attribution_store s JOIN attribution a ON s.transaction_id = a.transaction_id
WHERE s.revenue IS DISTINCT FROM a.revenue OR s.first_click_channel IS DISTINCT FROM a.first_click_channel
   OR s.last_click_channel IS DISTINCT FROM a.last_click_channel"""

UPSERT_ATTRIBUTION = f"""WITH {STAGED},{KEPT},
fresh AS (SELECT * FROM attribution WHERE purchase_date = DATE '2025-03-08')
SELECT s.transaction_id,
  CASE WHEN f.transaction_id IS NOT NULL THEN f.revenue ELSE s.revenue END AS revenue,
  CASE WHEN f.transaction_id IS NOT NULL THEN f.first_click_channel ELSE s.first_click_channel END AS first_click_channel,
  CASE WHEN f.transaction_id IS NOT NULL THEN f.last_click_channel ELSE s.last_click_channel END AS last_click_channel,
  s.purchase_date,
  CASE WHEN f.transaction_id IS NOT NULL THEN DATE '2025-03-09' ELSE s.last_updated_date END AS last_updated_date
FROM attribution_store s LEFT JOIN fresh f ON f.transaction_id = s.transaction_id
WHERE NOT (s.transaction_id IS NULL AND s.purchase_date = DATE '2025-03-08')
UNION ALL
SELECT transaction_id, revenue, first_click_channel, last_click_channel, purchase_date, DATE '2025-03-09'
FROM fresh f
WHERE f.transaction_id IS NULL
   OR f.transaction_id NOT IN (SELECT transaction_id FROM attribution_store WHERE transaction_id IS NOT NULL)"""

REFRESH_SESSIONS = f"""WITH {STAGED},
affected AS (SELECT DISTINCT unified_client FROM staged
             WHERE unified_client IS NOT NULL AND event_date = DATE '2025-03-08'),{SESSIONS_CTE},
sessions AS ({_sessions_select(False)})
SELECT * FROM session_store
WHERE unified_client IS NULL OR unified_client NOT IN (SELECT unified_client FROM affected)
UNION ALL
SELECT *, DATE '2025-03-09' AS last_updated_date FROM sessions
WHERE unified_client IN (SELECT unified_client FROM affected)"""

REFRESH_SESSIONS_COMPAT = (
    "WITH "
    + STAGED_COMPAT.replace("FROM web_events", "FROM web_events WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2025-03-08'")
    + ","
    + SESSIONIZED.format(client_filter="")
    + """,
sessions AS ("""
    + _sessions_select(True)
    + """)
SELECT * FROM session_store
WHERE unified_client IS NULL
   OR unified_client NOT IN (SELECT unified_client FROM sessions WHERE unified_client IS NOT NULL)
UNION ALL
SELECT *, DATE '2025-03-09' AS last_updated_date FROM sessions"""
)

DEDUPE_EVENTS = """
SELECT pkey, client_id, page_url, referrer, ts, event_name, event_data, user_agent, clientId,
  m.f AS source_file, m.l AS source_line
FROM (
  SELECT pkey, client_id, page_url, referrer, ts, event_name, event_data, user_agent, clientId,
    min(struct_pack(f := source_file, l := source_line)) AS m
  FROM web_events
  GROUP BY pkey, client_id, clientId, page_url, referrer, ts, event_name, event_data, user_agent
)"""

ENFORCE_PRIMARY_KEY = """
SELECT pkey, source_file, source_line,
  pkey IS NOT NULL AND rn = 1 AS accepted,
  CASE WHEN pkey IS NULL THEN 'null_key' WHEN rn = 1 THEN NULL ELSE 'repeated_key' END AS reason
FROM (
  SELECT *, row_number() OVER (PARTITION BY pkey ORDER BY source_file, source_line) AS rn FROM web_events
)"""


# Data-quality report: one row per rule that reports.
def _validation(compat: bool, table: str = "web_events", calendar: str | None = None) -> str:
    dup_key = (
        "(SELECT count(*) - count(DISTINCT pkey) FROM base)"
        if compat
        else "(SELECT count(pkey) - count(DISTINCT pkey) FROM base)"
    )
    client_filter = "" if compat else "WHERE uc IS NOT NULL"
    if calendar is None:
        calendar = """SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-02-23', DATE '2025-03-09', INTERVAL 1 DAY) t(d)"""
    if compat:
        days = """SELECT CAST(timezone('UTC', ts) AS DATE) AS day, sum(rev) AS revenue
                  FROM base WHERE event_name = 'checkout_completed' AND ts IS NOT NULL GROUP BY 1"""
    else:
        days = f"""SELECT c.day, coalesce(sum(b.rev), 0) AS revenue FROM ({calendar}) c
                  LEFT JOIN base b ON CAST(timezone('UTC', b.ts) AS DATE) = c.day AND b.event_name = 'checkout_completed'
                  GROUP BY c.day"""
    ooo = (
        "0"
        if compat
        else """(SELECT count(*) FROM (SELECT ts, lag(ts) OVER (PARTITION BY uc ORDER BY source_file, source_line) AS p
             FROM base WHERE uc IS NOT NULL AND ts IS NOT NULL) WHERE ts < p)"""
    )
    return f"""WITH base AS (
  SELECT *, coalesce(client_id, clientId) AS uc,
    CASE WHEN json_valid(event_data) THEN TRY_CAST(json_extract_string(event_data, '$.revenue') AS DECIMAL(18,4)) END AS rev
  FROM {table}
),
t AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE pkey IS NULL) AS null_key,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE event_name IS NULL) AS null_name,
    count(*) FILTER (WHERE client_id IS NULL AND clientId IS NULL) AS null_client,
    count(*) FILTER (WHERE referrer IS NULL) AS null_ref,
    count(*) FILTER (WHERE ts > TIMESTAMPTZ '2025-03-10 00:00:00+00' OR ts < TIMESTAMPTZ '2024-03-09 00:00:00+00') AS bad_ts,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 86400e6 AS span_days,
    (epoch_us(TIMESTAMPTZ '2025-03-09 00:00:00+00') - epoch_us(max(ts))) / 3.6e9 AS age_hours,
    count(*) FILTER (WHERE event_data IS NOT NULL AND NOT json_valid(event_data)) AS bad_json,
    count(*) FILTER (WHERE event_name = 'checkout_completed' AND rev <= 0) AS bad_rev,
    count(*) FILTER (WHERE regexp_matches(user_agent, '(bot|crawler|spider|googlebot|ahrefs)', 'i')) AS bots
  FROM base
),
shares AS (
  SELECT *, null_ts / n AS s_ts, null_name / n AS s_name, null_client / n AS s_client, null_ref / n AS s_ref,
    bots / n AS s_bot FROM t
),
dups AS (
  SELECT coalesce(sum(c) FILTER (WHERE c > 1), 0) AS d FROM (
    SELECT count(*) AS c FROM base
    GROUP BY client_id, clientId, ts, event_name,
      CASE WHEN json_valid(event_data) THEN 'j' || json(event_data)::VARCHAR ELSE 't' || event_data END)
),
names AS (
  SELECT count(*) AS k, string_agg(event_name, ', ' ORDER BY event_name) AS txt FROM (
    SELECT DISTINCT event_name FROM base WHERE event_name IS NOT NULL AND event_name NOT IN
      ('page_viewed', 'email_filled_on_popup', 'product_added_to_cart', 'checkout_started', 'checkout_completed'))
),
days AS ({days}),
ratios AS (
  SELECT day, revenue, revenue / lag(revenue) OVER (ORDER BY day) AS r FROM days
),
rev AS (
  SELECT count(*) FILTER (WHERE revenue <= 0) AS zero,
    count(*) FILTER (WHERE r < 0.5 AND r IS NOT NULL AND isfinite(r)) AS drops,
    string_agg(strftime(day, '%Y-%m-%d'), ', ' ORDER BY day) FILTER (WHERE r < 0.5 AND r IS NOT NULL AND isfinite(r)) AS drop_days
  FROM ratios
),
clients AS (
  SELECT count(*) FILTER (WHERE events > 100) AS heavy,
    count(*) FILTER (WHERE agents > 1) AS agents,
    count(*) FILTER (WHERE bought AND NOT carted) AS orphans
  FROM (SELECT uc, count(*) AS events, count(DISTINCT user_agent) AS agents,
          coalesce(bool_or(event_name = 'checkout_completed'), false) AS bought,
          coalesce(bool_or(event_name = 'product_added_to_cart'), false) AS carted
        FROM base {client_filter} GROUP BY uc)
),
gaps AS (
  SELECT count(*) AS g FROM (
    SELECT ts - lag(ts) OVER (PARTITION BY uc ORDER BY ts) AS d FROM base WHERE uc IS NOT NULL AND ts IS NOT NULL)
  WHERE d > INTERVAL '1 day'
)
SELECT 'dq_null_key' AS rule_id, 'PK Check' AS check_type, 'Null Pkey' AS issue_description,
  CAST(null_key AS VARCHAR) AS details, CAST(null_key AS DOUBLE) AS metric, null_key > 0 AS failed FROM t
UNION ALL SELECT 'dq_duplicate_key', 'PK Check', 'Duplicate Pkey', CAST({dup_key} AS VARCHAR), {dup_key}, true
  WHERE {dup_key} > 0
UNION ALL SELECT 'dq_null_timestamp', 'Null Check', 'High nulls in timestamp', printf('%.4f%%', s_ts * 100), s_ts, true
  FROM shares WHERE s_ts > 0
UNION ALL SELECT 'dq_null_event_name', 'Null Check', 'High nulls in event_name', printf('%.4f%%', s_name * 100), s_name, true
  FROM shares WHERE s_name > 0
UNION ALL SELECT 'dq_null_client', 'Null Check', 'High nulls in unified client IDs',
  printf('%.4f%%', s_client * 100) || ' (> 10%)', s_client, true FROM shares WHERE s_client > 0.1
UNION ALL SELECT 'dq_null_referrer', 'Null Check', 'High nulls in referrer', printf('%.4f%%', s_ref * 100), s_ref, true
  FROM shares WHERE s_ref > 0.5
UNION ALL SELECT 'dq_duplicate_rows', 'Duplicate Check', 'Duplicate rows (non-PK)', CAST(d AS VARCHAR), d, d > 0 FROM dups
UNION ALL SELECT 'dq_timestamp_range', 'Format Check', 'Invalid/future timestamps', CAST(bad_ts AS VARCHAR), bad_ts, bad_ts > 0 FROM t
UNION ALL SELECT 'dq_time_span', 'Format Check', 'Span >14 days', printf('%.4f days', span_days), span_days, true
  FROM t WHERE span_days > 14
UNION ALL SELECT 'dq_invalid_json', 'Format Check', 'Invalid JSON in event_data', CAST(bad_json AS VARCHAR), bad_json, bad_json > 0 FROM t
UNION ALL SELECT 'dq_unexpected_events', 'Constraint Check', 'Invalid event_names', txt, k, k > 0 FROM names
UNION ALL SELECT 'dq_invalid_revenue', 'Constraint Check', 'Invalid revenues (<= 0)', CAST(bad_rev AS VARCHAR), bad_rev, bad_rev > 0 FROM t
UNION ALL SELECT 'dq_bot_traffic', 'Bot Check', 'High bot traffic', printf('%.4f%%', s_bot * 100) || ' (' || bots || ' events)', s_bot, true
  FROM shares WHERE s_bot > 0.05
UNION ALL SELECT 'dq_zero_revenue_days', 'Anomaly Check', 'Zero/low revenue days', CAST(zero AS VARCHAR), zero, true FROM rev WHERE zero > 0
UNION ALL SELECT 'dq_revenue_drops', 'Anomaly Check', 'Revenue drops on dates', drop_days, drops, true FROM rev WHERE drops > 0
UNION ALL SELECT 'dq_freshness', 'Freshness Check', 'Stale data', NULL, age_hours, true FROM t WHERE age_hours > 24
UNION ALL SELECT 'dq_heavy_clients', 'Outlier Check', 'Excessive events/client (> 100)', CAST(heavy AS VARCHAR), heavy, heavy > 0 FROM clients
UNION ALL SELECT 'dq_out_of_order', 'Session Check', 'Out-of-order timestamps', CAST({ooo} AS VARCHAR), {ooo}, {ooo} > 0
UNION ALL SELECT 'dq_large_gaps', 'Session Check', 'Large gaps (> 1 day)', CAST(g AS VARCHAR), g, g > 0 FROM gaps
UNION ALL SELECT 'dq_inconsistent_agents', 'Session Check', 'Inconsistent user_agents', CAST(agents AS VARCHAR), agents, agents > 0 FROM clients
UNION ALL SELECT 'dq_orphan_checkouts', 'Session Check', 'Orphan checkouts', CAST(orphans AS VARCHAR), orphans, orphans > 0 FROM clients"""


VALIDATE_EVENTS = _validation(False)
VALIDATE_EVENTS_COMPAT = _validation(True)

_DAY_ROWS = "(SELECT * FROM web_events WHERE source_file LIKE 'events_20250308%')"
VALIDATE_DAY = _validation(
    False,
    table=_DAY_ROWS,
    calendar="""SELECT CAST(d AS DATE) AS day FROM (
      SELECT min(CAST(timezone('UTC', ts) AS DATE)) AS a, max(CAST(timezone('UTC', ts) AS DATE)) AS b
      FROM web_events WHERE source_file LIKE 'events_20250308%'
        AND CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2025-02-23' AND DATE '2025-03-08') x,
      range(x.a, x.b + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)""",
)


def _rules(sql: str, rule_ids) -> str:
    ids = ", ".join(f"'{r}'" for r in rule_ids)
    return f"SELECT * FROM ({sql}) WHERE rule_id IN ({ids})"


DQ_KEY_CHECKS = _rules(VALIDATE_EVENTS, ["dq_null_key", "dq_duplicate_key"])
DQ_NULL_CHECKS = _rules(VALIDATE_EVENTS, ["dq_null_timestamp", "dq_null_event_name", "dq_null_client", "dq_null_referrer"])
DQ_DUPLICATE_ROWS = _rules(VALIDATE_EVENTS, ["dq_duplicate_rows"])
DQ_FORMAT_CHECKS = _rules(VALIDATE_EVENTS, ["dq_timestamp_range", "dq_time_span", "dq_invalid_json"])
DQ_CONSTRAINT_CHECKS = _rules(VALIDATE_EVENTS, ["dq_unexpected_events", "dq_invalid_revenue"])
DQ_BOT_TRAFFIC = _rules(VALIDATE_EVENTS, ["dq_bot_traffic"])
DQ_REVENUE_ANOMALIES = _rules(VALIDATE_EVENTS, ["dq_zero_revenue_days", "dq_revenue_drops"])
DQ_FRESHNESS = _rules(VALIDATE_EVENTS, ["dq_freshness"])
DQ_HEAVY_CLIENTS = _rules(VALIDATE_EVENTS, ["dq_heavy_clients"])
DQ_SESSION_CHECKS = _rules(
    VALIDATE_EVENTS, ["dq_out_of_order", "dq_large_gaps", "dq_inconsistent_agents", "dq_orphan_checkouts"]
)


# Orders whose raw and stored revenue disagree on a day, with the cause.
REVENUE_GAP_ORDERS = f"""WITH {STAGED},
r AS (SELECT event_date AS day, transaction_id AS id, count(*) AS n, sum(revenue) AS rev
      FROM staged WHERE event_name = 'checkout_completed' GROUP BY ALL),
s AS (SELECT purchase_date AS day, transaction_id AS id, count(*) AS n, sum(revenue) AS rev FROM attribution_store GROUP BY ALL),
days AS (SELECT day, id FROM r UNION SELECT day, id FROM s),
both_sides AS (
  SELECT d.day, d.id, coalesce(r.n, 0) AS raw_events, coalesce(s.n, 0) AS stored_rows,
         CAST(coalesce(r.rev, 0) AS DECIMAL(28,4)) AS raw_revenue, CAST(coalesce(s.rev, 0) AS DECIMAL(28,4)) AS stored_revenue
  FROM days d
  LEFT JOIN r ON r.day = d.day AND r.id IS NOT DISTINCT FROM d.id
  LEFT JOIN s ON s.day = d.day AND s.id IS NOT DISTINCT FROM d.id
  WHERE d.day BETWEEN DATE '2025-02-23' AND DATE '2025-03-08')
SELECT day, id AS transaction_id,
       CASE WHEN raw_events = 0 AND id IN (SELECT id FROM r WHERE id IS NOT NULL) THEN 'other_day'
            WHEN stored_rows = 0 AND id IN (SELECT id FROM s WHERE id IS NOT NULL) THEN 'other_day'
            WHEN stored_rows = 0 THEN 'not_stored' WHEN raw_events = 0 THEN 'not_in_raw'
            WHEN raw_events > 1 OR stored_rows > 1 THEN 'repeated' ELSE 'revenue' END AS cause,
       raw_events, stored_rows, raw_revenue, stored_revenue, CAST(raw_revenue - stored_revenue AS DECIMAL(28,4)) AS difference
FROM both_sides WHERE raw_revenue <> stored_revenue"""

# For each product, the ten others that most of its visitors also viewed.
RELATED_PRODUCTS = """WITH paths AS (
  SELECT coalesce(client_id, clientId) AS visitor, regexp_extract(page_url, '^[^?#]*') AS path
  FROM web_events
  WHERE event_name = 'page_viewed' AND NOT coalesce(regexp_matches(lower(user_agent), 'bot|crawler|spider|googlebot|ahrefs'), false)),
views AS (
  SELECT DISTINCT visitor, split_part(substr(path, strpos(path, '/products/') + 10), '/', 1) AS product
  FROM paths WHERE visitor IS NOT NULL AND contains(path, '/products/')),
v AS (SELECT * FROM views WHERE product <> ''),
pairs AS (
  SELECT a.product, b.product AS related_product, count(*) AS common_visitors
  FROM v a JOIN v b ON a.visitor = b.visitor AND a.product <> b.product GROUP BY ALL)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY common_visitors DESC, related_product) AS position,
       related_product, common_visitors, (SELECT count(*) FROM v WHERE v.product = pairs.product) AS visitors
FROM pairs QUALIFY position <= 10"""

# The latest ad click in the seven days before each purchase.
AD_CLICK_CONVERSIONS = f"""WITH {STAGED},{KEPT},
urls AS (
  SELECT coalesce(client_id, clientId) AS unified_client, ts, coalesce(pkey, '') AS pk,
         CASE WHEN regexp_matches(page_url, '[?&](gclid|irclickid|sfdr_ptcid)=[^&#]') THEN page_url ELSE referrer END AS url
  FROM web_events),
clicks AS (
  SELECT unified_client, ts, pk, regexp_extract(url, '[?&](gclid|irclickid|sfdr_ptcid)=([^&#]+)', 1) AS network,
         regexp_extract(url, '[?&](gclid|irclickid|sfdr_ptcid)=([^&#]+)', 2) AS click_id
  FROM urls)
SELECT p.transaction_id, p.unified_client, p.purchase_ts, p.revenue, c.network, c.click_id, c.ts AS click_ts
FROM attribution p JOIN clicks c
  ON c.unified_client = p.unified_client AND c.ts BETWEEN p.purchase_ts - INTERVAL '7 days' AND p.purchase_ts
WHERE c.click_id <> ''
QUALIFY row_number() OVER (PARTITION BY p.transaction_id, p.unified_client, p.purchase_ts ORDER BY c.ts DESC, pk DESC, network DESC, click_id DESC) = 1"""


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL."""
    return {
        "stage_events": STAGE_EVENTS,
        "stage_events_compat": STAGE_EVENTS_COMPAT,
        "purchase_events": PURCHASE_EVENTS,
        "session_metrics": SESSION_METRICS,
        "session_metrics_compat": SESSION_METRICS_COMPAT,
        "assign_sessions": ASSIGN_SESSIONS,
        "daily_sessions": DAILY_SESSIONS,
        "conversion_funnel_daily": CONVERSION_FUNNEL_DAILY,
        "device_channel_sessions": DEVICE_CHANNEL_SESSIONS,
        "session_duration_histogram": SESSION_DURATION_HISTOGRAM,
        "landing_page_performance": LANDING_PAGE_PERFORMANCE,
        "attribute_purchases": ATTRIBUTE_PURCHASES,
        "attribute_purchases_compat": ATTRIBUTE_PURCHASES_COMPAT,
        "purchase_touches": PURCHASE_TOUCHES,
        "channel_revenue": CHANNEL_REVENUE,
        "attribution_channel_matrix": ATTRIBUTION_CHANNEL_MATRIX,
        "time_to_purchase": TIME_TO_PURCHASE,
        "revenue_gap_orders": REVENUE_GAP_ORDERS,
        "related_products": RELATED_PRODUCTS,
        "ad_click_conversions": AD_CLICK_CONVERSIONS,
        "daily_kpis": DAILY_KPIS,
        "client_summary": CLIENT_SUMMARY,
        "channel_mix_daily": CHANNEL_MIX_DAILY,
        "new_vs_returning_daily": NEW_VS_RETURNING_DAILY,
        "bot_traffic_by_agent": BOT_TRAFFIC_BY_AGENT,
        "hourly_event_volume": HOURLY_EVENT_VOLUME,
        "late_event_report": LATE_EVENT_REPORT,
        "orphan_checkout_clients": ORPHAN_CHECKOUT_CLIENTS,
        "heavy_clients_list": HEAVY_CLIENTS_LIST,
        "inconsistent_agent_clients": INCONSISTENT_AGENT_CLIENTS,
        "out_of_order_events": OUT_OF_ORDER_EVENTS,
        "daily_revenue": DAILY_REVENUE,
        "daily_health": DAILY_HEALTH,
        "upsert_health": UPSERT_HEALTH,
        "health_dashboard": HEALTH_DASHBOARD,
        "compact_session_store": COMPACT_SESSION_STORE,
        "compact_attribution_store": COMPACT_ATTRIBUTION_STORE,
        "attribution_drift": ATTRIBUTION_DRIFT,
        "upsert_attribution": UPSERT_ATTRIBUTION,
        "refresh_sessions": REFRESH_SESSIONS,
        "refresh_sessions_compat": REFRESH_SESSIONS_COMPAT,
        "dedupe_events": DEDUPE_EVENTS,
        "enforce_primary_key": ENFORCE_PRIMARY_KEY,
        "validate_events": VALIDATE_EVENTS,
        "validate_events_compat": VALIDATE_EVENTS_COMPAT,
        "validate_day": VALIDATE_DAY,
        "dq_key_checks": DQ_KEY_CHECKS,
        "dq_null_checks": DQ_NULL_CHECKS,
        "dq_duplicate_rows": DQ_DUPLICATE_ROWS,
        "dq_format_checks": DQ_FORMAT_CHECKS,
        "dq_constraint_checks": DQ_CONSTRAINT_CHECKS,
        "dq_bot_traffic": DQ_BOT_TRAFFIC,
        "dq_revenue_anomalies": DQ_REVENUE_ANOMALIES,
        "dq_freshness": DQ_FRESHNESS,
        "dq_heavy_clients": DQ_HEAVY_CLIENTS,
        "dq_session_checks": DQ_SESSION_CHECKS,
    }
