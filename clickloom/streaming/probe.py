"""Round-trip probe that publishes events and streams them back to check that each arrives once."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.jobs.publish import publish_events
from clickloom.operators.messages import (
    filter_valid_rows,
    dead_letters,
    decode_events,
    require_fields,
)
from clickloom.sinks.connectors import Destination
from clickloom.sinks.folders import append_batch, read_folder
from clickloom.streaming.intake import quarantine_rows
from clickloom.streaming.run import StreamRun, await_queries

logger = logging.getLogger(__name__)

RECEIVED_EVENTS_SCHEMA = (
    "partition_no int, offset_no bigint, event_type string, ip string, time_ms bigint, "
    "category_id bigint"
)


def run_probe(
    events: DataFrame,
    destination: Destination,
    open_topic: Callable[[], DataFrame],
    topic: str,
    progress_path: str,
    output_path: str,
) -> DataFrame:
    """Publish ``events``, consume all available messages, and return all events received so far.

    ``open_topic`` streams the destination topic from the earliest offset. The ``received``,
    ``rejected`` and ``unsent`` tables are written under ``output_path``. An error is logged if the
    sent and received counts differ. On a rerun with the same paths, both stages process only new
    data.
    """
    sent_count = publish_events(
        events, destination, topic, f"{output_path}/unsent", f"{progress_path}/ledger"
    )
    await_queries([_start_reader(open_topic(), StreamRun(progress_path), output_path)])
    received = read_folder(
        events.sparkSession, f"{output_path}/received", RECEIVED_EVENTS_SCHEMA
    )
    received_count = received.count()
    level = logging.INFO if received_count == sent_count else logging.ERROR
    logger.log(level, "topic %s: %d sent, %d read", topic, sent_count, received_count)
    return received


def _start_reader(
    messages: DataFrame, run: StreamRun, output_path: str
) -> StreamingQuery:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        valid_rows = filter_valid_rows(batch).withColumnRenamed("unix_time", "time_ms")
        append_batch(
            valid_rows.to(StructType.fromDDL(RECEIVED_EVENTS_SCHEMA)),
            f"{output_path}/received",
            batch_id,
        )
        quarantine_rows(dead_letters(batch), run, f"{output_path}/rejected", batch_id)
        logger.info("batch %d: %d valid messages", batch_id, valid_rows.count())

    return run.each_batch(
        require_fields(decode_events(messages)), "reader", process_batch, hold=True
    )
