"""DuckDB reference queries for :mod:`clickloom.plans.alerts`."""

from clickloom.plans.sql_parts import (
    ALERT_MINUTES,
    ARRIVAL_MINUTE,
    TIMED_EVENTS,
    with_anchored_sessions,
    floor_to,
    in_seconds,
    problem,
    seconds,
)

IP_WINDOW_ACTIVITY = f"""
SELECT ip, {floor_to("unix_time", 60)} AS window_start, count(ip) AS calls,
    count(DISTINCT category_id) AS categories,
    count(*) FILTER (event_type = 'click') AS click_count,
    count(*) FILTER (event_type = 'view') AS view_count
FROM activity_events WHERE unix_time IS NOT NULL GROUP BY ALL"""

CLASSIFY_IP_WINDOWS = f"""
SELECT ip, window_start,
    count(*) FILTER (event_type = 'click') / greatest(count(*) FILTER (event_type = 'view'), 1)
        AS click_ratio,
    {problem()} AS problem, {problem(whole_ratio=True)} AS problem_whole
FROM {TIMED_EVENTS} GROUP BY ip, window_start"""

ALERT_BACKFILL = f"""
SELECT *, count(id) OVER (PARTITION BY id) > 1 AS id_shared
FROM (
    SELECT ip, problem, window_start + 60 AS ts,
        CASE WHEN regexp_full_match(replace(ip, '.', ''), '[0-9]{{1,18}}')
            THEN replace(ip, '.', '')::BIGINT + ts END AS id
    FROM {ALERT_MINUTES})"""

STORED_ALERTS = f"""(
    SELECT ip, problem, {in_seconds("ts")} AS sec FROM alert_history WHERE ip IS NOT NULL)"""

ALERT_TABLE_UPSERT_JOB = f"""
SELECT ip, alert_minute, coalesce(n.problem, o.problem) AS problem,
    CASE WHEN n.problem IS NULL THEN 'kept' WHEN o.problem IS NULL THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM (
    SELECT ip, {floor_to("sec", 60)} AS alert_minute,
        first(problem ORDER BY sec DESC, problem) AS problem
    FROM {STORED_ALERTS} GROUP BY ALL) o
FULL JOIN (SELECT ip, window_start + 60 AS alert_minute, problem FROM {ALERT_MINUTES}) n
    USING (ip, alert_minute)"""

ALERT_TABLE_RETENTION = f"""
SELECT ip, {floor_to("sec", 60)} AS alert_minute, problem, sec AS ts, id
FROM (SELECT ip, problem, id, {in_seconds("ts")} AS sec FROM alert_history WHERE ip IS NOT NULL)
QUALIFY sec >= 1742040000 - 604800 AND row_number() OVER (
    PARTITION BY ip, alert_minute ORDER BY sec DESC, problem, id NULLS LAST) = 1"""

ALERT_REVIEW_JOB = f"""
SELECT ip, row_number() OVER (ORDER BY count(*) DESC, sum(calls) DESC, ip) AS queue_no,
    count(*) AS alerts, sum(calls)::BIGINT AS evidence_events,
    first(window_start ORDER BY calls DESC, window_start) AS busiest_minute,
    ip IN (SELECT ip FROM {STORED_ALERTS}) AS in_history
FROM {ALERT_MINUTES} ANTI JOIN (FROM ip_verdicts WHERE is_bot IS NOT NULL) USING (ip)
GROUP BY ip"""

ALERT_EPISODES = f"""
SELECT ip, min(window_start) AS episode_start, max(window_start) + 60 AS episode_end,
    count(*) AS calls, max(m.calls) AS peak_calls, count(DISTINCT category_id) AS categories
FROM {TIMED_EVENTS} JOIN (
    SELECT *, window_start - 60 * row_number() OVER (PARTITION BY ip ORDER BY window_start)
        AS episode
    FROM {ALERT_MINUTES}) m USING (ip, window_start)
GROUP BY ip, episode"""

CATEGORY_CLEAN_TRAFFIC = f"""
SELECT category_id, {floor_to("unix_time", 86400)} AS day_start, count(*) AS calls,
    count(problem) AS suspect_calls,
    count(*) FILTER (problem IS NULL AND event_type = 'click') AS clean_clicks,
    count(*) FILTER (problem IS NULL AND event_type = 'view') AS clean_views,
    clean_clicks / nullif(clean_views, 0) AS clean_click_rate
FROM {TIMED_EVENTS} LEFT JOIN {ALERT_MINUTES} USING (ip, window_start)
GROUP BY category_id, day_start"""

_IS_VALID_IPV4 = """len(parts) = 4
    AND len([part FOR part IN parts IF try_cast(part AS UTINYINT)::VARCHAR = part]) = 4"""

SUBNET_WINDOW_ALERTS = f"""
SELECT array_to_string(parts[1:3], '.') || '.0/24' AS subnet, window_start, {problem()} AS problem,
    count(DISTINCT ip) AS ips, count(*) AS calls
FROM (SELECT *, string_split(ip, '.') AS parts FROM {TIMED_EVENTS})
    ANTI JOIN {ALERT_MINUTES} USING (ip, window_start)
WHERE {_IS_VALID_IPV4}
GROUP BY subnet, window_start HAVING problem IS NOT NULL"""

CLIENT_ADDRESS_ALERTS = rf"""
WITH hops AS (
    SELECT *, lower(trim(split_part(ip, ',', 1), ' ')) AS hop FROM {TIMED_EVENTS}
), clients AS (
    SELECT *, CASE WHEN regexp_full_match(hop, '[\d.]+:\d+') THEN split_part(hop, ':', 1)
        WHEN regexp_full_match(hop, '\[[0-9a-f:]+\](:\d+)?') THEN split_part(hop[2:], ']', 1)
        ELSE hop END AS client,
        string_split(client, '.') AS parts
    FROM hops
)
SELECT client AS ip, window_start, {problem()} AS problem, count(*) AS calls,
    count(raised) = 0 AS missed
FROM clients
    LEFT JOIN (SELECT ip, window_start, 1 AS raised FROM {ALERT_MINUTES}) USING (ip, window_start)
WHERE regexp_full_match(client, '([0-9a-f]{{0,4}}:){{2,7}}[0-9a-f]{{0,4}}') OR {_IS_VALID_IPV4}
GROUP BY client, window_start HAVING problem IS NOT NULL"""

BLOCKS = f"""
SELECT ip, anchor AS blocked_from, anchor + 600 AS blocked_until, count(*) - 1 AS suppressed
FROM {with_anchored_sessions(f"(SELECT ip, window_start + 60 AS t FROM {ALERT_MINUTES})", "ip", 600)}
GROUP BY ip, anchor"""

BLOCK_IMPACT = f"""
SELECT {floor_to("unix_time", 86400)} AS day_start, is_bot, count(DISTINCT e.ip) AS ips,
    count(DISTINCT b.ip) AS blocked_ips, count(*) AS calls, count(b.ip) AS blocked_calls
FROM {TIMED_EVENTS} e LEFT JOIN ip_verdicts v ON e.ip = v.ip
    LEFT JOIN ({BLOCKS}) b
    ON e.ip = b.ip AND unix_time >= blocked_from AND unix_time < blocked_until
GROUP BY ALL"""

REPEAT_OFFENDERS = f"""
WITH alerts AS (
    SELECT ip, problem, {floor_to("sec", 60)} AS minute, {floor_to("sec", 86400)} // 86400 AS day,
        max(sec) AS last_ts
    FROM {STORED_ALERTS} GROUP BY ALL
), streaks AS (
    SELECT *, day - dense_rank() OVER (PARTITION BY ip ORDER BY day) AS streak FROM alerts
)
SELECT ip, count(*) AS alerts, count(DISTINCT day) AS alert_days, max(length) AS longest_streak,
    max(last_ts) AS last_ts, first(problem ORDER BY alike DESC, problem) AS main_problem
FROM (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY ip, streak) AS length,
        count(*) OVER (PARTITION BY ip, problem) AS alike
    FROM streaks)
GROUP BY ip HAVING alert_days >= 3"""

ALERT_THRESHOLD_SWEEP = f"""
SELECT max_categories, max_calls, max_ratio, count(ip) AS alerts, count(DISTINCT ip) AS ips,
    coalesce(sum(calls), 0)::BIGINT AS calls
FROM unnest([3, 5, 8]) a(max_categories) CROSS JOIN unnest([100, 1000, 2000]) b(max_calls)
    CROSS JOIN unnest([2, 3, 5]) c(max_ratio)
    LEFT JOIN ({IP_WINDOW_ACTIVITY}) ON categories > max_categories OR calls > max_calls
        OR click_count > max_ratio * greatest(view_count, 1)
GROUP BY ALL"""

RULE_PRECISION_RECALL = f"""
WITH flags AS (
    SELECT DISTINCT ip, rule_name, fires FROM (
        SELECT ip, unnest(['categories', 'rate', 'ratio', 'any']) AS rule_name,
            unnest([wide, fast, clicky, wide OR fast OR clicky]) AS fires
        FROM (
            SELECT ip, categories > 5 AS wide, calls > 1000 AS fast,
                click_count > 3 * greatest(view_count, 1) AS clicky
            FROM ({IP_WINDOW_ACTIVITY})))
    WHERE fires
)
SELECT rule_name, count(*) FILTER (fires AND is_bot) AS true_pos,
    count(*) FILTER (fires AND NOT is_bot) AS false_pos,
    count(*) FILTER (fires IS NULL AND is_bot) AS false_neg,
    count(*) FILTER (fires IS NULL AND NOT is_bot) AS true_neg,
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM unnest(['categories', 'rate', 'ratio', 'any']) r(rule_name) LEFT JOIN ip_verdicts ON true
    LEFT JOIN flags USING (ip, rule_name)
GROUP BY rule_name"""

ALERT_READER_DISAGREEMENT = f"""
SELECT ip, window_start, e.problem AS event_time_problem, a.problem AS arrival_time_problem
FROM {ALERT_MINUTES} e FULL JOIN (
    SELECT ip, {ARRIVAL_MINUTE} AS window_start, {problem(whole_ratio=True)} AS problem
    FROM activity_events WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL) a USING (ip, window_start)
WHERE e.problem IS DISTINCT FROM a.problem"""

LATE_EVENT_AUDIT = f"""
SELECT event_id, ip, {floor_to("unix_time", 60)} AS window_start,
    max(unix_time) OVER (
        ORDER BY arrived_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_water,
    high_water - unix_time AS behind_s
FROM activity_events WHERE unix_time IS NOT NULL QUALIFY window_start + 120 <= high_water"""

LATE_ALERT_CORRECTIONS = f"""
SELECT ip, window_start, {problem("in_time")} AS first_problem, {problem()} AS final_problem,
    CASE WHEN first_problem IS NULL THEN 'raise' WHEN final_problem IS NULL THEN 'withdraw'
        ELSE 'relabel' END AS correction,
    count(*) FILTER (NOT in_time) AS late_events
FROM (SELECT *, {seconds("arrived_at")} < window_start + 120 AS in_time FROM {TIMED_EVENTS})
GROUP BY ip, window_start HAVING first_problem IS DISTINCT FROM final_problem"""

ALERT_DETECTION_DELAY = f"""
WITH arrivals AS (
    SELECT *, {ARRIVAL_MINUTE} AS minute FROM activity_events WHERE ip IS NOT NULL
), first_alerts AS (
    SELECT ip, min(minute) + 60 AS alerted_at, arg_min(problem, minute) AS problem
    FROM (SELECT ip, minute, {problem()} AS problem FROM arrivals GROUP BY ip, minute)
    WHERE problem IS NOT NULL GROUP BY ip
)
SELECT ip, alerted_at, problem, alerted_at - min(minute) AS delay_s,
    count(*) FILTER (minute < alerted_at) AS calls_before,
    count(*) FILTER (minute >= alerted_at) AS calls_after
FROM arrivals JOIN first_alerts USING (ip) GROUP BY ip, alerted_at, problem"""

CLIENT_CLOCK_OFFSETS = f"""
SELECT ip, count(*) AS events, count(*) FILTER (lead_s > 0) AS early_events,
    max(lead_s) AS offset_s, if(offset_s > 0, 'ahead', 'behind') AS clock
FROM (SELECT ip, try(unix_time - {seconds("arrived_at")}) AS lead_s FROM {TIMED_EVENTS})
GROUP BY ip HAVING offset_s > 0 OR (offset_s < -60 AND events > 1)"""
