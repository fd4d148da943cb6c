"""Decode, validate and encode event messages in batch or streaming DataFrames.

An event is one standard JSON object with the strings ``type`` and ``ip`` and the 64-bit integers
``unix_time`` and ``category_id``. Trailing whitespace and one comma are allowed, as in event files.
"""

import re
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    split,
    struct,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)

from clickloom.functions import json_text
from clickloom.functions.columns import ColumnOrName, as_column, with_column_once
from clickloom.functions.json_text import NUMBER, STRING
from clickloom.functions.times import is_milliseconds, to_seconds

MESSAGE_KEY = ("topic", "partition_no", "offset_no")
MAX_AHEAD_S = 60

# Event schema fields in validation order, and their output columns.
EVENT_FIELDS = {
    "type": STRING,
    "ip": STRING,
    "unix_time": NUMBER,
    "category_id": NUMBER,
}
EVENT_COLUMNS = ("event_type", "ip", "unix_time", "category_id")

# Rejection reasons.
EMPTY = "empty"
UNPARSABLE = "unparsable"
BAD_FIELD = "bad_field"
BAD_TIME = "bad_time"

# Payload template for published events.
PAYLOAD_FORMAT = '{"unix_time": %d, "category_id": %d, "ip": %s, "type": %s}'

_FIELD_TO_COLUMN = dict(zip(EVENT_FIELDS, EVENT_COLUMNS, strict=True))
_PLAIN_VALUE_PATTERNS = {
    "%d": r"(?:0|[1-9]\d{0,17}+)",
    "%s": f'"{json_text.PLAIN_TEXT}"',
}
_PLAIN_TOKENS = [
    _PLAIN_VALUE_PATTERNS.get(token, re.escape(token))
    for token in re.findall(r'"\w+"|%\w|\S', PAYLOAD_FORMAT)
]
_PLAIN_EVENT_PATTERN = r"[ \t\r\n]*+".join(["^", *_PLAIN_TOKENS, ",?", r"\z"])
_PLAIN_PARTS = PAYLOAD_FORMAT.replace("%s", '""').split('"')


def is_plain_event(payload: ColumnOrName) -> Column:
    """Check whether the payload matches ``PAYLOAD_FORMAT`` with no escapes or oversized numbers.

    Whitespace between tokens is ignored. Nearly all messages match and can skip the JSON parser,
    which is several times slower.
    """
    return json_text.decode_utf8(payload).rlike(_PLAIN_EVENT_PATTERN)


def decode_events(df: DataFrame, payload: ColumnOrName = "payload") -> DataFrame:
    """Parse ``payload`` (bytes or text) into the four event columns where possible.

    A missing or mistyped field is null. ``reason`` is null if the payload is any JSON object, and
    otherwise ``EMPTY`` or ``UNPARSABLE``.
    """
    text = as_column(payload).cast("string")
    parts = col("_parts")
    event = col("_event")
    plain_event = struct(
        *[_extract_plain_field(parts, name).alias(name) for name in EVENT_FIELDS]
    )
    parsed_event = json_text.parse_json_object(
        json_text.decode_utf8(payload), EVENT_FIELDS
    )
    fields = {column: event[name] for name, column in _FIELD_TO_COLUMN.items()}
    failure_reason = when(json_text.is_blank(text), EMPTY).otherwise(UNPARSABLE)
    return (
        df.withColumn("_parts", when(is_plain_event(payload), split(text, '"')))
        .transform(
            with_column_once,
            "_event",
            when(parts.isNull(), parsed_event).otherwise(plain_event),
        )
        .withColumns({**fields, "reason": when(event.isNull(), failure_reason)})
        .drop("_parts", "_event")
    )


def require_fields(decoded: DataFrame) -> DataFrame:
    """Reject events with a missing field and record the first one in ``field_name``."""
    first_missing = coalesce(
        *[when(col(column).isNull(), name) for name, column in _FIELD_TO_COLUMN.items()]
    )
    annotated = decoded.withColumn(
        "field_name", when(col("reason").isNull(), first_missing)
    )
    return reject_where(annotated, col("field_name").isNotNull(), BAD_FIELD)


def validate_event_time(
    decoded: DataFrame, unit: str = "auto", max_ahead_s: int = MAX_AHEAD_S
) -> DataFrame:
    """Add ``time_unit`` and ``event_time``, and reject missing, pre-1970 and future timestamps.

    A single timestamp far ahead of ``arrived_at`` would advance a stream's watermark so far that
    every subsequent event would be dropped as late.
    """
    unix_time = col("unix_time")
    is_millis = is_milliseconds("unix_time", unit)
    max_time = when(
        is_millis, unix_millis("arrived_at") + max_ahead_s * 1000
    ).otherwise(unix_seconds("arrived_at") + max_ahead_s)
    valid_time = when(unix_time.between(0, max_time), unix_time)
    timestamped = decoded.withColumns(
        {
            "time_unit": when(is_millis, "ms").otherwise("s"),
            "event_time": timestamp_millis(
                valid_time * when(is_millis, 1).otherwise(1000)
            ),
        }
    )
    return reject_where(timestamped, valid_time.isNull(), BAD_TIME)


def reject_where(decoded: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on rows that match ``condition`` and are not already rejected."""
    return decoded.withColumn("reason", coalesce("reason", when(condition, reason)))


def validate_messages(messages: DataFrame, unit: str = "auto") -> DataFrame:
    """Decode broker messages and apply all validation checks."""
    return validate_event_time(require_fields(decode_events(messages)), unit)


def filter_valid_rows(decoded: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return decoded.filter(col("reason").isNull())


def dead_letters(decoded: DataFrame) -> DataFrame:
    """Return rejected broker messages with their original payload and rejection reason."""
    field_name = col("field_name") if "field_name" in decoded.columns else lit(None)
    return decoded.filter(col("reason").isNotNull()).select(
        *MESSAGE_KEY, "payload", "reason", field_name.cast("string").alias("field_name")
    )


def unquoted_payload() -> Column:
    """Return the unquoted ``payload`` if it is a single JSON string, otherwise null."""
    return json_text.unquote(json_text.decode_utf8("payload"))


def recover_quoted_events(messages: DataFrame) -> DataFrame:
    """Recover complete events from double-encoded payloads, deduplicated, with times in seconds."""
    unquoted = with_column_once(messages, "text", unquoted_payload())
    decoded = decode_events(unquoted.filter(col("text").isNotNull()), "text")
    return (
        filter_valid_rows(require_fields(decoded))
        .withColumn("unix_time", to_seconds("unix_time"))
        .select(*MESSAGE_KEY, *EVENT_COLUMNS)
        .distinct()
    )


def encode_event() -> Column:
    """Serialize an event with all four columns to a payload, with its time in milliseconds."""
    values = [
        (col("unix_time") * 1000).cast("string"),
        col("category_id").cast("string"),
        json_text.quote("ip"),
        json_text.quote("event_type"),
    ]
    *prefixes, suffix = map(lit, re.split("%[ds]", PAYLOAD_FORMAT))
    return concat(*chain.from_iterable(zip(prefixes, values, strict=True)), suffix)


def _extract_plain_field(parts: Column, name: str) -> Column:
    """Extract a field from a plain event payload that has been split on double quotes."""
    key_index = _PLAIN_PARTS.index(name)
    if EVENT_FIELDS[name] == STRING:
        return parts[key_index + 2]
    return btrim(parts[key_index + 1], lit(f":,{json_text.WHITE_SPACE}")).try_cast(
        "bigint"
    )
