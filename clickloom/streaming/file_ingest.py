"""Streaming jobs that ingest event files into a topic and generate alerts from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions import json_text
from clickloom.functions.columns import integer_divide
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.operators.ordering import with_sum_before
from clickloom.schemas import TOPIC_PARTITIONS
from clickloom.sinks.connectors import Destination
from clickloom.sinks.folders import append_batch
from clickloom.sinks.keyed_table import CounterTable
from clickloom.sources.line_files import index_blocks, number_lines, with_position
from clickloom.sources.tail import TriggerLimit, tail_files
from clickloom.sources.topics import stream_topic_folder
from clickloom.streaming.alerts import start_quoted_line_alerts
from clickloom.streaming.clock import EventClock
from clickloom.streaming.run import StreamRun, await_queries
from clickloom.workspace import temporary_folder

FORWARDED_LINES_SCHEMA = (
    "file_name string, line_no bigint, topic string, partition_no int, offset_no bigint, "
    "payload binary"
)
TAILED_LINES_SCHEMA = f"{FORWARDED_LINES_SCHEMA}, byte_offset bigint"

_STAGE = "forward"
_LINES_READ_SCHEMA = "path string, done bigint"
_BLOCK_ORDER = ("file_name", "first_line_no", "path")


def start_line_forwarding(
    lines: DataFrame,
    run: StreamRun,
    topic_folder: str,
    topic: str,
    num_partitions: int = TOPIC_PARTITIONS,
) -> list[StreamingQuery]:
    """Publish each line from ``stream_lines`` or ``tail_files`` to a topic as a JSON string.

    Lines are not validated. They are assigned to partitions round-robin, so offsets are contiguous
    and each file's order is preserved within a partition. Positions are derived from per-block line
    counts, which avoids sorting the lines.
    """
    spark = lines.sparkSession
    sequence_no = col("turn")
    lines_read = CounterTable(
        spark, f"{run.progress}/lines_read", _LINES_READ_SCHEMA, ["path"]
    )

    def to_messages(numbered_lines: DataFrame) -> DataFrame:
        return numbered_lines.select(
            "file_name",
            "line_no",
            *(["byte_offset"] if "byte_offset" in lines.columns else []),
            lit(topic).alias("topic"),
            (sequence_no % num_partitions).cast("int").alias("partition_no"),
            integer_divide(sequence_no, num_partitions).alias("offset_no"),
            current_timestamp().alias("arrived_at"),
            json_text.quote("line_text").cast("binary").alias("payload"),
        )

    def forward_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch's input splits are fixed, so both passes over it see the same positions.
        batch = with_position(batch)
        previous_counts = lines_read.read(before=batch_id)
        sent_count = previous_counts.agg(F.sum("done")).first()[0] or 0
        blocks = (
            index_blocks(batch)
            .join(previous_counts, "path", "left")
            .withColumn(
                "first_line_no", col("first_line_no") + coalesce("done", lit(0))
            )
        )
        with temporary_folder(spark) as temp_path:
            blocks = with_sum_before(
                blocks, _BLOCK_ORDER, "lines", "ahead", f"{temp_path}/blocks"
            )
            numbered_lines = number_lines(batch, blocks)
            numbered_lines = numbered_lines.withColumn(
                "turn", sent_count + col("ahead") + col("index")
            )
            append_batch(to_messages(numbered_lines), topic_folder, batch_id)
            new_counts = blocks.groupBy("path").agg(F.sum("lines").alias("done"))
            lines_read.upsert(new_counts, batch_id)

    return [run.each_batch(lines, _STAGE, forward_batch)]


def stream_tailed_lines(spark: SparkSession, folder: str, run: StreamRun) -> DataFrame:
    """Stream lines from growing files for :func:`start_line_forwarding` with the same ``run``.

    With a trigger interval, each trigger reads up to ``run.trigger_bytes``. Without one, all
    available data is read in one batch, whose tasks still read one block each and keep no state.
    """
    limit = TriggerLimit(run.trigger_bytes, run.checkpoint_of(_STAGE))
    return tail_files(spark, folder, limit=None if run.interval_s is None else limit)


def start_file_tailing(
    spark: SparkSession, folder: str, run: StreamRun, topic_folder: str, topic: str
) -> list[StreamingQuery]:
    """Tail the files in ``folder`` and forward each line once it is complete.

    Per-file offsets are checkpointed, so a restart resumes where the job stopped.
    """
    return start_line_forwarding(
        stream_tailed_lines(spark, folder, run), run, topic_folder, topic
    )


def start_files_to_alerts(
    lines: DataFrame,
    run: StreamRun,
    topic_folder: str,
    topic: str,
    alerts: Destination,
    quarantine: Destination,
    clock: EventClock,
    rules: BotRules = DEFAULT_RULES,
) -> list[StreamingQuery]:
    """Start both stages: forward files to the topic, and write bot rule violations to ``alerts``.

    With a trigger interval, the stages run concurrently. Without one, the second starts after the
    first has finished so that it sees all available lines.
    """
    forwarding_queries = start_line_forwarding(lines, run, topic_folder, topic)
    if run.interval_s is None:
        await_queries(forwarding_queries)
    messages = stream_topic_folder(
        lines.sparkSession, topic_folder, topic, **run.file_limits
    )
    return forwarding_queries + start_quoted_line_alerts(
        messages, run, alerts, quarantine, rules, clock
    )
