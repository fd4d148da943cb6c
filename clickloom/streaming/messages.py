"""Streaming jobs that count and archive raw messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.times import period_start, utc_day
from clickloom.operators.messages import (
    MESSAGE_KEY,
    dead_letters,
    decode_events,
    require_fields,
)
from clickloom.sinks.folders import append_batch, append_missing, read_folder
from clickloom.sinks.keyed_table import CounterTable, partition_by_day
from clickloom.streaming.run import StreamRun

logger = logging.getLogger(__name__)

BATCH_S = 5

_ARCHIVE_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, arrived_at timestamp, arrival_day date, "
    "payload binary"
)


def message_count_table(spark: SparkSession, path: str) -> CounterTable:
    """Return the table of valid and invalid message counts per arrival-time interval."""
    schema = "batch_start bigint, valid_messages bigint, invalid_messages bigint"
    return CounterTable(
        spark, path, schema, ["batch_start"], partition_by_day("batch_start")
    )


def start_message_counts(
    messages: DataFrame,
    run: StreamRun,
    counts: CounterTable,
    quarantine: str,
    batch_s: int = BATCH_S,
) -> list[StreamingQuery]:
    """Count valid and invalid messages per ``batch_s`` seconds and log each micro-batch's totals.

    Counts are added to the table incrementally, so late messages are always counted.
    """
    valid_count = count_if(col("reason").isNull()).alias("valid_messages")
    invalid_count = count("reason").alias("invalid_messages")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(dead_letters(batch), quarantine, batch_id)
        counts.upsert(
            batch.groupBy("batch_start").agg(valid_count, invalid_count), batch_id
        )
        totals = batch.agg(valid_count, invalid_count).first()
        logger.info("delivery %d: %d valid, %d invalid", batch_id, *totals)

    validated = require_fields(decode_events(messages)).select(
        *MESSAGE_KEY,
        period_start("arrived_at", batch_s).alias("batch_start"),
        when(col("reason").isNotNull(), col("payload")).alias("payload"),
        "reason",
        "field_name",
    )
    return [run.each_batch(validated, "counts", count_batch, hold=True)]


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the records written by :func:`start_archive`."""
    return read_folder(spark, archive, _ARCHIVE_SCHEMA).fillna("", ["topic"])


def start_archive(
    messages: DataFrame, run: StreamRun, archive: str
) -> list[StreamingQuery]:
    """Archive each broker record once, partitioned by topic and UTC arrival day.

    A redelivered record keeps its arrival time, so each batch is deduplicated against only the
    matching day partitions of the archive. No streaming state accumulates, and duplicates may
    arrive arbitrarily late.
    """

    def archive_batch(batch: DataFrame, _: int) -> None:
        records = batch.distinct().withColumn(
            "arrival_day", utc_day(unix_seconds("arrived_at"))
        )
        append_missing(records, archive, MESSAGE_KEY, ("topic", "arrival_day"))

    return [run.each_batch(messages, "archive", archive_batch, hold=True)]
