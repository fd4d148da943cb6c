"""DuckDB SQL batch equivalents of the queries in :mod:`clickloom.plans.streams`."""

from clickloom.plans.alerts_sql import BLOCKS, STORED_ALERTS
from clickloom.plans.products_sql import SESSION_FUNNEL
from clickloom.plans.sql_parts import (
    ARRIVAL_MINUTE,
    DECODED_MESSAGES,
    COMPLETE_CLICKS,
    TIMED_EVENTS,
    anchored_clicks,
    floor_to,
    problem,
    seconds,
    sessions,
    timestamp,
)

# The two alert jobs also write a timestamp and an id, omitted because they depend on the run time.
EVENT_TIME_ALERT_LABELS = f"""
WITH kept AS MATERIALIZED (
    SELECT *, {floor_to("unix_time", 60)} AS window_start FROM {DECODED_MESSAGES}
    WHERE topic = 'site.activity' AND unix_time BETWEEN 0 AND {seconds("arrived_at")} + 60
)
SELECT ip, window_start, {problem()} AS problem FROM kept
WHERE window_start + 120 <= (SELECT max(unix_time) FROM kept)
GROUP BY ip, window_start HAVING problem IS NOT NULL"""

ARRIVAL_TIME_ALERT_LABELS = f"""
SELECT ip, {ARRIVAL_MINUTE} AS window_start, {problem(whole_ratio=True)} AS problem
FROM {DECODED_MESSAGES} WHERE topic = 'site.activity' AND complete
GROUP BY ip, window_start HAVING problem IS NOT NULL"""

STREAM_REDELIVERY_SAFE_ALERTS = f"""
SELECT ip, {floor_to("unix_time", 60)} AS window_start, {problem()} AS problem, count(*) AS calls
FROM (SELECT DISTINCT * FROM {DECODED_MESSAGES})
WHERE topic = 'site.activity' AND complete AND unix_time BETWEEN 0 AND {seconds("arrived_at")} + 60
GROUP BY ip, window_start HAVING problem IS NOT NULL"""

# Spark drops late events using the watermark from two deliveries earlier.
STREAM_WINDOW_COUNTS_LATE_DROP = f"""
WITH delivered AS MATERIALIZED (
    SELECT *, {floor_to(seconds("arrived_at"), 43200)} AS delivery FROM {TIMED_EVENTS}
), marks AS (
    SELECT delivery, max(max(unix_time)) OVER () AS final_mark, max(max(unix_time)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS mark
    FROM delivered GROUP BY delivery
)
SELECT ip, window_start, count(*) AS calls FROM delivered JOIN marks USING (delivery)
WHERE window_start + 120 <= final_mark AND coalesce(window_start + 120 > mark, true) GROUP BY ALL"""

STREAM_SLIDING_ALERTS = f"""
SELECT ip, window_start, {problem()} AS problem, count(*) AS calls
FROM (
    SELECT ip, event_type, category_id,
        {floor_to("unix_time", 15)} - unnest([0, 15, 30, 45]) AS window_start
    FROM {TIMED_EVENTS})
WHERE window_start + 120 <= (SELECT max(unix_time) FROM {TIMED_EVENTS})
GROUP BY ip, window_start HAVING problem IS NOT NULL"""

STREAM_EARLY_ALERTS = f"""
SELECT ip, window_start,
    if(categories > 5, 'Frequent category switch', 'Enormous event rate') AS problem,
    event_id, arrived_at, calls_so_far
FROM (
    SELECT *, count(*) OVER so_far AS calls_so_far,
        count(DISTINCT category_id) OVER so_far AS categories
    FROM {TIMED_EVENTS}
    WINDOW so_far AS (PARTITION BY ip, window_start ORDER BY arrived_at, event_id))
WHERE categories > 5 OR calls_so_far > 1000
QUALIFY calls_so_far = min(calls_so_far) OVER (PARTITION BY ip, window_start)"""

STREAM_IP_BLOCKLIST = BLOCKS

STREAM_CLICKS_WITHOUT_VIEW = f"""
SELECT event_id, ip, category_id, unix_time FROM {TIMED_EVENTS} c
WHERE event_type = 'click' AND category_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM activity_events v
    WHERE v.event_type = 'view' AND v.ip = c.ip AND v.category_id = c.category_id
        AND v.unix_time BETWEEN c.unix_time - 300 AND c.unix_time)"""

STREAM_IP_RUNNING_TOTALS = f"""
SELECT ip, count(*) AS calls, count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'view') AS view_count,
    count(DISTINCT ({ARRIVAL_MINUTE}, category_id)) AS category_total,
    count(DISTINCT {ARRIVAL_MINUTE}) AS active_minutes
FROM activity_events WHERE COLUMNS(*) IS NOT NULL GROUP BY ip"""

STREAM_KNOWN_OFFENDER_TRAFFIC = f"""
SELECT {floor_to("unix_time", 3600)} AS hour_start,
    CASE WHEN sec >= unix_time - 604800 THEN problem END AS known_problem, count(*) AS calls,
    count(*) FILTER (event_type = 'click') AS click_count
FROM {TIMED_EVENTS} e
ASOF LEFT JOIN (SELECT ip, sec, min(problem) AS problem FROM {STORED_ALERTS} GROUP BY ALL) a
    ON e.ip = a.ip AND e.unix_time >= a.sec
GROUP BY ALL"""

STREAM_GAP_SESSIONS = f"""
SELECT user_id, category, {timestamp("first_sec")} AS session_start,
    {timestamp("last_sec")} AS last_event, event_count, active_s
FROM {sessions(COMPLETE_CLICKS)} QUALIFY last_sec + 360 <= max(last_sec) OVER ()"""

STREAM_ANCHORED_SESSIONS = f"""
SELECT user_id, category, make_timestamptz(anchor * 1000) AS session_start,
    make_timestamptz(max(t) * 1000) AS last_event, sum(event_count)::BIGINT AS event_count
FROM {anchored_clicks(COMPLETE_CLICKS)} GROUP BY user_id, category, anchor"""

STREAM_PRODUCT_DWELL = f"""
SELECT category, product, sum(credit)::BIGINT AS total_s,
    (rank() OVER (PARTITION BY category ORDER BY total_s DESC))::INT AS product_rank
FROM (
    SELECT *, lead(sec) OVER (PARTITION BY user_id, category ORDER BY event_time, product) - sec
        AS credit
    FROM (SELECT *, {seconds("event_time")} AS sec FROM {COMPLETE_CLICKS} WHERE product IS NOT NULL))
WHERE credit IS NOT NULL GROUP BY category, product QUALIFY product_rank <= 10"""

STREAM_SESSION_FUNNEL = SESSION_FUNNEL
