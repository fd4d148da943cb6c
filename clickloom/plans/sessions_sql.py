"""DuckDB SQL equivalents of the queries in :mod:`clickloom.plans.sessions`."""

from clickloom.plans.sql_parts import (
    COMPLETE_CLICKS,
    MILLISECOND,
    anchored_clicks,
    floor_to,
    seconds,
    sessions,
    timestamp,
    utc_day,
    with_session_id,
)


def duration_buckets(clicks: str) -> str:
    """Return SQL that buckets session time per user and category in ``clicks``."""
    return f"""
    SELECT category, user_id, sum(DISTINCT duration_s)::BIGINT AS total_s,
        CASE WHEN total_s < 60 THEN '<1' WHEN total_s <= 300 THEN '1 to 5' ELSE '>5' END
            AS duration_bucket
    FROM {sessions(clicks)} GROUP BY category, user_id"""


def bucket_pivot(clicks: str) -> str:
    """Return SQL that counts users in ``clicks`` per category, pivoted by duration bucket."""
    return f"""
    SELECT category, max(users) FILTER (duration_bucket = '<1') AS users_under_1,
        max(users) FILTER (duration_bucket = '1 to 5') AS users_1_to_5,
        max(users) FILTER (duration_bucket = '>5') AS users_over_5
    FROM (
        SELECT category, duration_bucket, count(user_id) AS users
        FROM ({duration_buckets(clicks)}) GROUP BY ALL)
    GROUP BY category"""


GAP_SESSIONS = f"""
SELECT c.user_id, c.category, product, event_time, event_type, c.session_id, session_start,
    session_end
FROM {with_session_id("shop_events")} c JOIN {sessions("shop_events")} s
    ON c.user_id IS NOT DISTINCT FROM s.user_id AND c.category IS NOT DISTINCT FROM s.category
    AND c.session_id = s.session_id"""

SESSION_SUMMARY = f"""
SELECT user_id, category, session_start, last_event, session_end, event_count, duration_s, active_s
FROM {sessions("shop_events")}"""

ANCHORED_SESSIONS = f"""
SELECT user_id, category, make_timestamptz(t * 1000) AS event_time, event_count, session_no,
    make_timestamptz(anchor * 1000) AS session_start
FROM {anchored_clicks("shop_events")}"""

_GUEST_CLICKS = (
    "(SELECT * FROM shop_events WHERE user_id = 'guest' AND category = 'garden tools')"
)

ANCHORED_SESSION_TIMELINE = f"""
SELECT user_id, category, make_timestamptz(t * 1000) AS event_time,
    row_number() OVER (ORDER BY t) AS row_no, session_no,
    strftime(make_timestamp(anchor * 1000), '%Y-%m-%d %H:%M:%S') AS session_start,
    strftime(make_timestamp(t * 1000), '%Y-%m-%d %H:%M:%S') AS session_end
FROM {anchored_clicks(_GUEST_CLICKS)}"""

AVG_SESSION_DURATION = f"""
SELECT category, count(duration_s) AS sessions, avg(duration_s) FILTER (copy = 1) AS avg_distinct_s,
    avg(duration_s) AS avg_per_session_s
FROM (
    SELECT *, row_number() OVER (PARTITION BY category, user_id, duration_s) AS copy
    FROM {sessions("shop_events")})
GROUP BY category"""

USER_DURATION_BUCKETS = duration_buckets("shop_events")

DURATION_BUCKET_PIVOT = bucket_pivot("shop_events")

SESSION_DURATION_PERCENTILES = f"""
SELECT category, count(*) AS sessions, quantile_cont(active_s, 0.5) AS p50_s,
    quantile_cont(active_s, 0.9) AS p90_s, quantile_cont(active_s, 0.99) AS p99_s,
    max(active_s) AS max_s
FROM {sessions(COMPLETE_CLICKS)} GROUP BY ROLLUP (category) HAVING count(*) > 0"""

_CLICKS_PER_GAP = (
    f"(SELECT *, unnest([60, 300, 900, 1800, 3600]) AS gap_s FROM {COMPLETE_CLICKS})"
)

SESSION_GAP_SWEEP = f"""
SELECT gap_s, category, count(*) AS sessions, count(*) FILTER (clicks = 1) AS single_event_sessions,
    avg(active_s) AS avg_active_s, max(clicks) AS max_events
FROM (
    SELECT gap_s, category, count(*) AS clicks, max(sec) - min(sec) AS active_s
    FROM {with_session_id(_CLICKS_PER_GAP, "gap_s, user_id, category", "gap_s")}
    GROUP BY gap_s, user_id, category, session_id)
GROUP BY ALL"""

SESSION_RULE_COMPARISON = f"""
WITH both_rules AS (
    SELECT user_id, category, session_id, session_no,
        count(*) OVER (PARTITION BY user_id, category, session_no) AS anchored_size
    FROM (SELECT *, {MILLISECOND} AS t FROM {with_session_id(COMPLETE_CLICKS)})
    JOIN {anchored_clicks(COMPLETE_CLICKS)} USING (user_id, category, t)
), by_gap AS (
    SELECT category, count(DISTINCT session_no) AS parts, count(*) = max(anchored_size) AS same_size
    FROM both_rules GROUP BY user_id, category, session_id
), by_anchor AS (
    SELECT category, count(DISTINCT (user_id, session_no)) AS anchored_sessions
    FROM both_rules GROUP BY category
)
SELECT category, count(*) AS gap_sessions, anchored_sessions,
    count(*) FILTER (parts = 1 AND same_size) AS identical_sessions,
    count(*) FILTER (parts > 1) AS split_sessions
FROM by_gap JOIN by_anchor USING (category) GROUP BY ALL"""

DAILY_SESSION_METRICS = f"""
WITH scoped AS (
    SELECT user_id, unnest([category, NULL]) AS category, {utc_day("first_sec")} AS session_day,
        event_count, active_s
    FROM {sessions(COMPLETE_CLICKS)}
)
SELECT session_day, category, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (session_day > first_day) AS returning_users,
    avg((event_count = 1)::INT) AS bounce_rate, avg(active_s) AS avg_active_s
FROM (SELECT *, min(session_day) OVER (PARTITION BY user_id, category) AS first_day FROM scoped)
GROUP BY ALL"""

USER_RETENTION_COHORTS = f"""
WITH days AS (
    SELECT user_id, {utc_day(seconds("event_time"))} AS day,
        min(day) OVER (PARTITION BY user_id) AS cohort_day
    FROM {COMPLETE_CLICKS}
), cohorts AS (
    SELECT cohort_day, count(DISTINCT user_id) AS size FROM days GROUP BY cohort_day
)
SELECT cohort_day, (day - cohort_day)::INT AS days_later, count(DISTINCT user_id) AS users,
    users / size AS retention
FROM days JOIN cohorts USING (cohort_day) GROUP BY cohort_day, day, size"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH spans AS MATERIALIZED {sessions(COMPLETE_CLICKS)}, starts AS (
    SELECT a.category, a.first_sec, count(*) AS open_now
    FROM spans a JOIN spans b
        ON a.category = b.category AND a.first_sec BETWEEN b.first_sec AND b.last_sec
    GROUP BY a.user_id, a.category, a.first_sec
)
SELECT category, {utc_day("first_sec")} AS session_day, count(*) AS sessions_started,
    max(open_now) AS peak_open,
    {timestamp("first(first_sec ORDER BY open_now DESC, first_sec)")} AS peak_at
FROM starts GROUP BY ALL"""

SESSION_STATS_WITHOUT_BOTS = f"""
WITH scripted AS (
    SELECT user_id FROM {COMPLETE_CLICKS} GROUP BY user_id, {floor_to(seconds("event_time"), 60)}
    HAVING count(DISTINCT category) > 5 OR count(*) > 1000
)
SELECT category, count(*) AS sessions, count(*) FILTER (NOT flagged) AS clean_sessions,
    count(DISTINCT user_id) FILTER (flagged) AS flagged_users, avg(active_s) AS avg_active_s,
    avg(active_s) FILTER (NOT flagged) AS clean_avg_active_s
FROM (SELECT *, user_id IN (FROM scripted) AS flagged FROM {sessions(COMPLETE_CLICKS)})
GROUP BY category"""

_EARLIER_EXPORTS = (
    f"(SELECT * FROM {COMPLETE_CLICKS} WHERE export_day < DATE '2025-03-14')"
)

INCREMENTAL_SESSION_MERGE = f"""
SELECT user_id, category, session_start, coalesce(n.last_event, o.last_event) AS last_event,
    coalesce(n.event_count, o.event_count) AS event_count,
    CASE WHEN o.event_count IS NULL THEN 'inserted' WHEN n.event_count IS NULL THEN 'deleted'
        WHEN o.event_count = n.event_count AND o.last_event = n.last_event THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM {sessions(_EARLIER_EXPORTS)} o FULL JOIN {sessions(COMPLETE_CLICKS)} n
    USING (user_id, category, session_start)"""
