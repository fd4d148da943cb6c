"""Explicit schemas for the input tables, so reads never need schema inference."""

CLICKS = "category string, product string, user_id string, event_time timestamp, event_type string"
SHOP_EVENTS = f"{CLICKS}, export_day date"
ACTIVITY_EVENTS = (
    "event_id bigint, event_type string, ip string, unix_time bigint, category_id bigint, "
    "arrived_at timestamp"
)
MESSAGES = "topic string, partition_no int, offset_no bigint, arrived_at timestamp, payload binary"
FILE_LINES = "file_name string, line_no bigint, line_text string"
ALERTS = "ip string, problem string, ts bigint, id bigint"
VERDICTS = "ip string, is_bot boolean, reviewed_on date"

TABLES = {
    "shop_events": SHOP_EVENTS,
    "shop_file_lines": FILE_LINES,
    "activity_events": ACTIVITY_EVENTS,
    "activity_file_lines": FILE_LINES,
    "topic_messages": MESSAGES,
    "alert_history": ALERTS,
    "ip_verdicts": VERDICTS,
}

# Timestamps are in seconds on the site traffic topic and in milliseconds on the probe topic.
ACTIVITY_TOPIC = "site.activity"
PROBE_TOPIC = "site.probe"
TOPIC_PARTITIONS = 3
