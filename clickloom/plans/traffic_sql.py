"""DuckDB SQL queries that produce the same results as :mod:`clickloom.plans.traffic`."""

from clickloom.plans.sql_parts import TIMED_EVENTS, floor_to

IP_BEHAVIOUR_PROFILE = f"""
SELECT ip, count(*) AS calls, count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'view') AS view_count, count(DISTINCT category_id) AS categories,
    count(*) FILTER (category_id <> before) AS switches, max(last_60s) AS peak_60s,
    avg(gap) FILTER (gap <= 300) AS gap_mean_s, stddev_pop(gap) FILTER (gap <= 300) AS gap_sd_s
FROM (
    SELECT *, lag(category_id IGNORE NULLS) OVER in_order AS before,
        unix_time - lag(unix_time) OVER in_order AS gap,
        count(*) OVER (PARTITION BY ip ORDER BY unix_time RANGE 59 PRECEDING) AS last_60s
    FROM {TIMED_EVENTS} WINDOW in_order AS (PARTITION BY ip ORDER BY unix_time, event_id))
GROUP BY ip"""

CATEGORY_TRAFFIC_SPIKES = f"""
WITH hours AS MATERIALIZED (
    SELECT category_id, hour_start, sum(ip_calls)::BIGINT AS calls,
        first(ip ORDER BY ip_calls DESC, ip) AS top_ip, max(ip_calls) AS top_ip_calls
    FROM (
        SELECT category_id, {floor_to("unix_time", 3600)} AS hour_start, ip, count(*) AS ip_calls
        FROM {TIMED_EVENTS} WHERE category_id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT h.category_id, h.hour_start, h.calls, avg(coalesce(earlier.calls, 0)) AS baseline, h.top_ip,
    h.top_ip_calls
FROM hours h
JOIN (SELECT DISTINCT hour_start FROM hours) live
    ON live.hour_start BETWEEN h.hour_start - 86400 AND h.hour_start - 3600
LEFT JOIN hours earlier
    ON earlier.category_id = h.category_id AND earlier.hour_start = live.hour_start
GROUP BY h.category_id, h.hour_start, h.calls, h.top_ip, h.top_ip_calls
HAVING count(*) >= 12 AND h.calls >= 20
    AND h.calls * count(*) > 5 * sum(coalesce(earlier.calls, 0))"""

CLICK_RING_COMPONENTS = f"""
WITH RECURSIVE hits AS MATERIALIZED (
    SELECT ip, category_id, window_start FROM {TIMED_EVENTS}
    WHERE event_type = 'click' AND category_id IS NOT NULL GROUP BY ALL HAVING count(*) > 3
), pairs AS MATERIALIZED (
    SELECT a.ip, b.ip AS other FROM hits a JOIN hits b USING (category_id, window_start)
    WHERE a.ip <> b.ip GROUP BY ALL HAVING count(*) >= 3
), reach(ip, other) AS (
    SELECT ip, ip FROM pairs
    UNION
    SELECT r.ip, p.other FROM reach r JOIN pairs p ON r.other = p.ip
)
SELECT ip, min(other) AS ring, count(DISTINCT other) AS ring_size, links
FROM reach JOIN (SELECT ip, count(*) AS links FROM pairs GROUP BY ip) USING (ip) GROUP BY ALL"""
