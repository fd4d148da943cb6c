"""Publishing typed events as JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from clickloom.functions.columns import integer_divide
from clickloom.functions.times import MILLISECONDS_THRESHOLD
from clickloom.operators.messages import (
    BAD_TIME,
    filter_valid_rows,
    encode_event,
    reject_where,
    require_fields,
)
from clickloom.operators.ordering import with_row_no
from clickloom.schemas import TOPIC_PARTITIONS
from clickloom.sinks.connectors import Connector, Destination
from clickloom.sinks.folders import append_missing, read_folder, write_if_absent

PUBLISHED_SCHEMA = "event_id bigint, topic string, message_key string, payload binary"


def publish_events(
    events: DataFrame,
    destination: Destination,
    topic: str,
    quarantine: str,
    ledger: str | None = None,
    partitions: int = TOPIC_PARTITIONS,
) -> int:
    """Publish each unsent event as a keyless message and return the topic's cumulative count.

    For a topic folder, messages are assigned to partitions round-robin, so offsets are contiguous,
    and the folder itself tracks what has been sent. A connector needs a ``ledger`` folder for that.
    Delivery is then at-least-once: the ledger is written after sending, so a crash in between
    causes that run's messages to be resent.

    Events with a missing field or a timestamp out of range for epoch seconds are written to
    ``quarantine`` with the rejection reason.
    """
    is_connector = isinstance(destination, Connector)
    if is_connector and ledger is None:
        raise ValueError("publishing to a connector needs a ledger folder")
    tracking_path = ledger if is_connector else destination
    validated = require_fields(events.withColumn("reason", lit(None).cast("string")))
    validated = reject_where(
        validated, ~col("unix_time").between(0, MILLISECONDS_THRESHOLD - 1), BAD_TIME
    )
    append_missing(
        validated.filter(col("reason").isNotNull()), quarantine, ["event_id"]
    )

    published = read_folder(events.sparkSession, tracking_path, PUBLISHED_SCHEMA)
    matches_topic = col("topic") == topic
    total_count, topic_count = published.agg(
        count("*"), count_if(matches_topic)
    ).first()
    new_events = filter_valid_rows(validated).join(
        published.filter(matches_topic), "event_id", "left_anti"
    )
    sequence_no = col("row_no") - 1 + topic_count
    messages = with_row_no(new_events, ["event_id"]).select(
        "event_id",
        lit(topic).alias("topic"),
        (sequence_no % partitions).cast("int").alias("partition_no"),
        integer_divide(sequence_no, partitions).alias("offset_no"),
        current_timestamp().alias("arrived_at"),
        lit(None).cast("string").alias("message_key"),
        encode_event().cast("binary").alias("payload"),
    )
    if new_count := messages.count():
        if is_connector:
            destination.append(messages)
            messages = messages.select("event_id", "topic")
        write_if_absent(messages, tracking_path, f"load={total_count}")
    return topic_count + new_count
