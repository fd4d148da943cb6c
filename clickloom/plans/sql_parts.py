"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def floor_to(value: str, step: int) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``step``."""
    return f"(({value}) - ((({value}) % {step}) + {step}) % {step})"


def seconds(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to epoch seconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp_expr})', 1_000_000)} // 1000000)"


def timestamp(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp."""
    return f"make_timestamptz(({epoch_seconds}) * 1000000)"


def utc_day(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"(DATE '1970-01-01' + ({floor_to(epoch_seconds, 86400)} // 86400)::INTEGER)"


def in_seconds(epoch: str) -> str:
    """Return SQL that normalizes an epoch value in seconds or milliseconds to seconds."""
    return f"(CASE WHEN {epoch} >= 100000000000 THEN {epoch} // 1000 ELSE {epoch} END)"


def problem(condition: str = "true", whole_ratio: bool = False) -> str:
    """Return SQL that derives a group's bot label from the events matching ``condition``."""
    clicks = f"count(*) FILTER ({condition} AND event_type = 'click')"
    views = f"greatest(count(*) FILTER ({condition} AND event_type = 'view'), 1)"
    return f"""CASE
        WHEN count(DISTINCT category_id) FILTER ({condition}) > 5 THEN 'Frequent category switch'
        WHEN count(ip) FILTER ({condition}) > 1000 THEN 'Enormous event rate'
        WHEN {clicks} {"//" if whole_ratio else "/"} {views} > 3
            THEN 'Suspiciuos view/clicks ratio' END"""


def with_session_id(
    clicks: str, keys: str = "user_id, category", gap: str = "300"
) -> str:
    """Return SQL that adds ``sec`` (epoch seconds) and ``session_id`` to ``clicks``."""
    return f"""(
    SELECT *, (sum(opens) OVER (PARTITION BY {keys} ORDER BY sec NULLS FIRST))::BIGINT
              - (count(sec) OVER (PARTITION BY {keys}) = count(*) OVER (PARTITION BY {keys}))::INT
              AS session_id
    FROM (
        SELECT *, (sec IS NOT NULL AND coalesce(
            sec - lag(sec) OVER (PARTITION BY {keys} ORDER BY sec NULLS FIRST) > {gap}, true
        ))::INT AS opens
        FROM (SELECT *, {seconds("event_time")} AS sec FROM {clicks})))"""


def sessions(clicks: str) -> str:
    """Return SQL that aggregates ``clicks`` into sessions, using a five-minute inactivity gap."""
    return f"""(
    SELECT *,
        coalesce(lead(session_start) OVER (PARTITION BY user_id, category ORDER BY session_id),
                 last_event) AS session_end,
        coalesce(lead(first_sec) OVER (PARTITION BY user_id, category ORDER BY session_id),
                 last_sec) - first_sec AS duration_s
    FROM (
        SELECT user_id, category, session_id, min(event_time) AS session_start,
            max(event_time) AS last_event, count(*) AS event_count, min(sec) AS first_sec,
            max(sec) AS last_sec, max(sec) - min(sec) AS active_s
        FROM {with_session_id(clicks)} GROUP BY ALL))"""


def with_anchored_sessions(event_times: str, keys: str, session_length: int) -> str:
    """Return SQL that adds ``session_no`` and ``anchor`` (the session start) to ``event_times``.

    The input rows must be unique on ``keys`` and ``t``.
    """
    return f"""(
    WITH RECURSIVE keyed AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {keys}) AS key_no FROM {event_times}
    ), hops AS MATERIALIZED (
        SELECT a.key_no, a.t, b.t AS next_t
        FROM keyed a ASOF JOIN keyed b ON a.key_no = b.key_no AND a.t + {session_length} <= b.t
    ), anchors(key_no, anchor, session_no) AS (
        SELECT key_no, min(t), 0::BIGINT FROM keyed GROUP BY key_no
        UNION ALL
        SELECT a.key_no, h.next_t, a.session_no + 1
        FROM anchors a JOIN hops h ON a.key_no = h.key_no AND a.anchor = h.t
    )
    SELECT k.*, a.anchor, a.session_no
    FROM keyed k ASOF JOIN anchors a ON k.key_no = a.key_no AND k.t >= a.anchor)"""


def anchored_clicks(clicks: str) -> str:
    """Return SQL that assigns distinct click times ``t`` (epoch ms) to fixed-length sessions."""
    event_times = f"""(
        SELECT user_id, category, {MILLISECOND} AS t, count(*) AS event_count
        FROM {clicks} WHERE event_time IS NOT NULL GROUP BY ALL)"""
    return with_anchored_sessions(event_times, "user_id, category", 300_000)


def with_decoded_events(relation: str, json_expr: str) -> str:
    """Return SQL that parses ``json_expr`` for each row of ``relation``.

    The query adds the JSON object ``doc``, its event fields and a ``complete`` flag.
    """

    def extract_field(name: str, json_types: str, sql_type: str) -> str:
        value = f"try_cast(json_extract_string(doc, '$.{name}') AS {sql_type})"
        return (
            f"CASE WHEN json_type(doc, '$.{name}') IN ({json_types}) THEN {value} END"
        )

    return rf"""(
    SELECT *, event_type IS NOT NULL AND ip IS NOT NULL AND unix_time IS NOT NULL
              AND category_id IS NOT NULL AS complete
    FROM (
        SELECT *, {extract_field("type", "'VARCHAR'", "VARCHAR")} AS event_type,
            {extract_field("ip", "'VARCHAR'", "VARCHAR")} AS ip,
            {extract_field("unix_time", "'BIGINT', 'UBIGINT'", "BIGINT")} AS unix_time,
            {extract_field("category_id", "'BIGINT', 'UBIGINT'", "BIGINT")} AS category_id
        FROM (
            SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
            FROM (SELECT *, regexp_replace({json_expr}, ',[ \t\r\n]*$', '') AS body FROM {relation}))))"""


MILLISECOND = f"({floor_to('epoch_us(event_time)', 1000)} // 1000)"
ARRIVAL_MINUTE = floor_to(seconds("arrived_at"), 60)

COMPLETE_CLICKS = """(
    SELECT * FROM shop_events
    WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_time IS NOT NULL)"""

TIMED_EVENTS = f"""(
    SELECT *, {floor_to("unix_time", 60)} AS window_start FROM activity_events
    WHERE ip IS NOT NULL AND unix_time IS NOT NULL)"""

ALERT_MINUTES = f"""(
    SELECT ip, window_start, count(*) AS calls, {problem()} AS problem
    FROM {TIMED_EVENTS} GROUP BY ip, window_start HAVING problem IS NOT NULL)"""

PAYLOAD_TEXT = "try(decode(payload))"
DECODED_MESSAGES = with_decoded_events("topic_messages", PAYLOAD_TEXT)
