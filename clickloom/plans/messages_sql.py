"""DuckDB reference queries for :mod:`clickloom.plans.messages`."""

from clickloom.plans.sql_parts import (
    DECODED_MESSAGES,
    PAYLOAD_TEXT,
    with_decoded_events,
    floor_to,
    in_seconds,
    seconds,
    utc_day,
)

_VALIDATED_MESSAGES = rf"""(
    SELECT *, unix_time::HUGEINT * if(unix_time >= 100000000000, 1000, 1000000) AS micros,
        CASE WHEN payload IS NULL OR regexp_full_match({PAYLOAD_TEXT}, '[ \t\r\n]*') THEN 'empty'
            WHEN doc IS NULL THEN 'unparsable'
            WHEN NOT complete THEN 'bad_field'
            WHEN micros NOT BETWEEN 0 AND epoch_us(arrived_at) + 60000000 THEN 'bad_time'
        END AS reason
    FROM {DECODED_MESSAGES})"""

DECODE_MESSAGES_PERMISSIVE = f"""
SELECT topic, partition_no, offset_no, event_type, ip, unix_time, category_id
FROM {DECODED_MESSAGES}"""

DECODE_MESSAGES_STRICT = f"""
SELECT topic, partition_no, offset_no, event_type, ip, category_id,
    if(unix_time >= 100000000000, 'ms', 's') AS time_unit,
    make_timestamptz(micros::BIGINT) AS event_time
FROM {_VALIDATED_MESSAGES} WHERE reason IS NULL"""

DEAD_LETTER_MESSAGES = f"""
SELECT topic, partition_no, offset_no, payload, reason,
    CASE WHEN reason <> 'bad_field' THEN NULL WHEN event_type IS NULL THEN 'type'
        WHEN ip IS NULL THEN 'ip' WHEN unix_time IS NULL THEN 'unix_time'
        ELSE 'category_id' END AS field_name
FROM {_VALIDATED_MESSAGES} WHERE reason IS NOT NULL"""

_UNQUOTED_PAYLOAD = f"""CASE WHEN try(json_type({PAYLOAD_TEXT})) = 'VARCHAR'
    THEN try(json_extract_string({PAYLOAD_TEXT}, '$')) END"""

DEAD_LETTER_REPLAY = f"""
SELECT DISTINCT topic, partition_no, offset_no, event_type, ip,
    {in_seconds("unix_time")} AS unix_time, category_id
FROM {with_decoded_events("topic_messages", _UNQUOTED_PAYLOAD)} WHERE complete"""

MESSAGE_SCHEMA_DRIFT = f"""
SELECT topic, field_name, value_kind, count(*) AS messages, min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen,
    (field_name IN ('type', 'ip') AND value_kind = 'string')
        OR (field_name IN ('unix_time', 'category_id') AND value_kind = 'number') AS declared
FROM (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS value_kind
    FROM (
        SELECT topic, arrived_at, unnest(json_keys(doc)) AS field_name,
            unnest(json_type(doc, '$.*')) AS kind
        FROM {DECODED_MESSAGES}))
GROUP BY topic, field_name, value_kind"""

TOPIC_OFFSET_AUDIT = """
SELECT topic, partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) AS deliveries, count(*) - count(DISTINCT offset_no) AS redeliveries,
    last_offset - first_offset + 1 - count(DISTINCT offset_no) AS missing_offsets,
    count(*) FILTER (step > 1) AS gaps, greatest(coalesce(max(step), 1) - 1, 0) AS longest_gap
FROM (
    SELECT *, offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
        AS step
    FROM topic_messages)
GROUP BY topic, partition_no"""

PUBLISH_EVENTS_JOB = """
SELECT event_id, 'site.probe' AS topic, NULL::VARCHAR AS message_key,
    '{"unix_time": ' || unix_time * 1000 || ', "category_id": ' || category_id
        || ', "ip": ' || to_json(ip) || ', "type": ' || to_json(event_type) || '}' AS payload
FROM activity_events
WHERE event_type IS NOT NULL AND ip IS NOT NULL AND category_id IS NOT NULL
    AND unix_time >= 0 AND unix_time < 100000000000"""

PROBE_ROUND_TRIP_JOB = f"""
SELECT ((row_number() OVER sent - 1) % 3)::INT AS partition_no,
    (row_number() OVER sent - 1) // 3 AS offset_no, event_type, ip, unix_time * 1000 AS time_ms,
    category_id
FROM activity_events SEMI JOIN ({PUBLISH_EVENTS_JOB}) USING (event_id)
WINDOW sent AS (ORDER BY event_id)"""

VALID_MESSAGE_COUNT_JOB = f"""
SELECT {floor_to(seconds("arrived_at"), 5)} AS batch_start,
    count(*) FILTER (complete) AS valid_messages, count(*) FILTER (NOT complete) AS invalid_messages
FROM {DECODED_MESSAGES} WHERE topic = 'site.probe' GROUP BY ALL"""

STREAM_MESSAGE_ARCHIVE = f"""
SELECT DISTINCT topic, partition_no, offset_no, arrived_at,
    {utc_day(seconds("arrived_at"))} AS arrival_day, payload
FROM topic_messages"""
