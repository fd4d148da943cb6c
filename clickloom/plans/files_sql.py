"""DuckDB reference queries for :mod:`clickloom.plans.files`."""

from clickloom.plans.sessions_sql import bucket_pivot
from clickloom.plans.sql_parts import (
    with_decoded_events,
    floor_to,
    in_seconds,
    problem,
    seconds,
    sessions,
    utc_day,
)

_CSV_LINES = r"""(
    SELECT file_name, line_no, trim(line_text, ' ') = '' AS is_blank, len(fields) AS width,
        fields[1] AS category, fields[2] AS product, fields[3] AS user_id, fields[5] AS event_type,
        CASE WHEN regexp_full_match(
            fields[4], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
        THEN try_cast(fields[4] || '+00' AS TIMESTAMPTZ) END AS event_time
    FROM (
        SELECT *, [
            nullif(CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '\"', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
        ] AS fields
        FROM shop_file_lines))"""

CLICK_CSV_PARSE = f"""
SELECT category, product, user_id, event_time, event_type
FROM {_CSV_LINES} WHERE line_no <> 1 AND NOT is_blank"""

_CSV_CLICKS = f"({CLICK_CSV_PARSE})"

CLICK_SESSION_REPORT_JOB = f"""
SELECT p.category, sessions, avg_duration_s, users_under_1, users_1_to_5, users_over_5
FROM ({bucket_pivot(_CSV_CLICKS)}) p JOIN (
    SELECT category, sum(alike)::BIGINT AS sessions, avg(duration_s) AS avg_duration_s
    FROM (
        SELECT category, user_id, duration_s, count(*) AS alike
        FROM {sessions(_CSV_CLICKS)} GROUP BY ALL)
    GROUP BY category) d ON p.category IS NOT DISTINCT FROM d.category"""

CLICK_FILE_QUALITY = f"""
SELECT file_name, count(*) FILTER (kind <> 'header') AS data_lines,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'width') AS wrong_width,
    count(*) FILTER (kind = 'time') AS bad_time, count(*) FILTER (kind = 'key') AS missing_key,
    count(*) FILTER (kind = 'good') AS good_lines,
    min(event_time) FILTER (kind = 'good') AS first_time,
    max(event_time) FILTER (kind = 'good') AS last_time
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN is_blank THEN 'blank'
        WHEN width <> 5 THEN 'width' WHEN event_time IS NULL THEN 'time'
        WHEN category IS NULL OR user_id IS NULL THEN 'key' ELSE 'good' END AS kind
    FROM {_CSV_LINES})
GROUP BY file_name"""

CLICK_SORTED_EXPORT = """
SELECT row_number() OVER (ORDER BY event_time NULLS FIRST, user_id NULLS FIRST,
        category NULLS FIRST, product NULLS FIRST, event_type NULLS FIRST) AS row_no,
    category, product, user_id, event_time, event_type, count(*) AS copies
FROM shop_events GROUP BY category, product, user_id, event_time, event_type"""

EXPORT_DELAY_PROFILE = f"""
SELECT click_day, days_late, count(*) AS clicks, count(*) FILTER (exports > 1) AS exported_again,
    sum(clicks) OVER (PARTITION BY click_day ORDER BY days_late)
        / sum(clicks) OVER (PARTITION BY click_day) AS complete_share
FROM (
    SELECT {utc_day(seconds("event_time"))} AS click_day,
        (min(export_day) - click_day)::INT AS days_late, count(DISTINCT export_day) AS exports
    FROM shop_events WHERE event_time IS NOT NULL
    GROUP BY category, product, user_id, event_time, event_type)
GROUP BY click_day, days_late"""

SPELLING_VARIANTS = """
SELECT column_name, spelling, count(*) AS clicks, first(spelling) OVER alike AS usual_spelling,
    first(clicks) OVER alike AS usual_clicks
FROM shop_events UNPIVOT (spelling FOR column_name IN (category, product, user_id, event_type))
GROUP BY column_name, spelling
WINDOW alike AS (
    PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' ')))
    ORDER BY clicks DESC, spelling)
QUALIFY spelling <> usual_spelling"""

EVENT_FILE_LOAD_JOB = f"""
SELECT file_name, line_no, (dense_rank() OVER (ORDER BY file_name) << 38)
        + min(line_no) OVER segment + row_number() OVER segment - 1 AS id,
    event_type, ip, {in_seconds("unix_time")} AS unix_time, category_id
FROM {with_decoded_events("activity_file_lines", "line_text")}
WINDOW segment AS (PARTITION BY file_name, line_no // 1000000 ORDER BY line_no) QUALIFY complete"""

FILE_TAIL_INGEST_JOB = """
SELECT file_name, line_no, 'site.activity' AS topic, (turn % 3)::INT AS partition_no,
    turn // 3 AS offset_no, to_json(line_text)::VARCHAR AS payload
FROM (
    SELECT *, row_number() OVER (ORDER BY md5(file_name) >= '8', file_name, line_no) - 1 AS turn
    FROM activity_file_lines)"""

FILE_TO_ALERTS_JOB = f"""
SELECT ip, {floor_to("unix_time", 60)} AS window_start, {problem()} AS problem, count(*) AS calls
FROM ({EVENT_FILE_LOAD_JOB}) GROUP BY ip, window_start HAVING problem IS NOT NULL"""
