"""The first stage of a job that rejects rows, which reads and validates each source row once.

A streaming query has a single sink, and a second query on the source would fetch and parse
everything again. The intake therefore writes rejected rows to the quarantine and stages valid rows
as typed Parquet for the job's downstream stateful stage to read.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from clickloom import filesystem
from clickloom.operators.messages import filter_valid_rows
from clickloom.sinks.connectors import Connector, Destination
from clickloom.sinks.folders import append_batch, empty_dataframe
from clickloom.sources.tables import stream_table
from clickloom.streaming.run import BatchStep, StreamRun, await_queries

Stage = Callable[[DataFrame, StreamRun], StreamingQuery]

# Observation name for the intake's rejected row count in Spark's progress events.
INTAKE_METRICS = "intake"

# Number of recent staged batches to retain, since either stage may retry its last batch.
_RETAINED_BATCHES = 3


def quarantine_rows(
    rejected: DataFrame, run: StreamRun, quarantine: Destination | None, batch_id: int
) -> None:
    """Append a batch's rejected rows to ``quarantine``, by default under the progress folder."""
    if isinstance(quarantine, Connector):
        quarantine.append(rejected)
    elif not rejected.isEmpty():
        append_batch(rejected, quarantine or f"{run.progress}/quarantined", batch_id)


def start_with_intake(
    validated: DataFrame,
    columns: Sequence[str],
    run: StreamRun,
    quarantine: Destination | None,
    start_query: Stage,
    distinct: bool = False,
    condense: BatchStep | None = None,
) -> list[StreamingQuery]:
    """Quarantine rows that have a ``reason`` and call ``start_query`` on ``columns`` of the rest.

    Returns the intake query and the downstream query. ``distinct`` deduplicates rows within each
    batch. ``condense``, if given, transforms each batch before it is staged.

    The intake stages a batch only after the downstream query has processed the previous one. That
    query therefore sees complete source batches one at a time, and processed batches can be
    deleted. Without a trigger interval, both queries process all input and stop before this returns.
    """

    def prepare_batch(batch: DataFrame) -> DataFrame:
        valid_rows = filter_valid_rows(batch).select(*columns)
        valid_rows = valid_rows.distinct() if distinct else valid_rows
        return valid_rows if condense is None else condense(valid_rows)

    spark = validated.sparkSession
    staging_path = f"{run.progress}/accepted"
    staged_folders = []
    staged_stream = stream_table(
        spark,
        staging_path,
        prepare_batch(empty_dataframe(spark, validated.schema)).schema,
    )
    poll_s = min(run.interval_s or 0, 1)
    downstream_run = replace(
        run, interval_s=poll_s, after_batch=partial(_remove_old_batches, staged_folders)
    )
    downstream_query = start_query(staged_stream, downstream_run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        downstream_query.processAllAvailable()
        staged_folders.append(
            append_batch(prepare_batch(batch), staging_path, batch_id)
        )
        quarantine_rows(
            batch.filter(col("reason").isNotNull()), run, quarantine, batch_id
        )

    with ExitStack() as cleanup:
        cleanup.callback(downstream_query.stop)
        observed = validated.observe(INTAKE_METRICS, count("reason").alias("rejected"))
        intake_query = run.each_batch(observed, "intake", process_batch, hold=True)
        if run.interval_s is None:
            await_queries([intake_query])
            downstream_query.processAllAvailable()
        else:
            cleanup.pop_all()
    return [intake_query, downstream_query]


def _remove_old_batches(made: list[filesystem.ManagedFolder | None]) -> None:
    while len(made) > _RETAINED_BATCHES:
        if (folder := made.pop(0)) is not None:
            folder.remove()
