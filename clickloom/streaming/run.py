"""Helpers for starting, awaiting and stopping streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom import filesystem
from clickloom.settings import sql_settings, stream_defaults
from clickloom.sinks.connectors import Connector, Destination
from clickloom.sinks.folders import append_batch, append_unless_empty
from clickloom.sources.tables import stream_table
from clickloom.workspace import cached

BatchHandler = Callable[[DataFrame, int], None]
BatchStep = Callable[[DataFrame], DataFrame]
Queries = Sequence[StreamingQuery]

TRIGGER_BYTES = 16 << 30

_POLL_S = 5


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    A job restarted with the same ``progress`` directory resumes from its checkpoints. Without
    ``interval_s``, it processes the available input and stops. ``trigger_bytes`` is a soft limit
    on the bytes read from a file source per trigger. ``after_batch`` is called at the end of each
    micro-batch, while the query is not polling its source.
    """

    progress: str
    interval_s: int | None = None
    trigger_bytes: int = TRIGGER_BYTES
    after_batch: Callable[[], None] | None = None

    @property
    def file_limits(self) -> dict[str, int]:
        """File source options that limit each trigger to ``trigger_bytes``."""
        return {"maxBytesPerTrigger": self.trigger_bytes}

    def checkpoint_of(self, name: str) -> str:
        """Return the checkpoint directory for the query started as ``name``."""
        return f"{self.progress}/{name}"

    def follow(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Read the Parquet files under ``path`` as a stream."""
        return stream_table(spark, path, schema, **self.file_limits)

    def append(
        self,
        df: DataFrame,
        name: str,
        destination: Destination,
        transform: BatchStep | None = None,
        one_pass: bool = False,
    ) -> StreamingQuery:
        """Append a stream to a Parquet directory (exactly once) or to a connector.

        ``transform`` is a stateless transformation applied to each micro-batch before writing.
        If it scans the full batch exactly once, set ``one_pass`` to write to a directory without
        caching the batch first.

        Spark's built-in file sink is avoided because it skips replayed batches without reading
        them, which stalls the watermark. Its metadata log also grows and slows the job over time.
        """
        hold = not one_pass or isinstance(destination, Connector)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = batch_df if transform is None else transform(batch_df)
            if isinstance(destination, Connector):
                destination.append(output_df)
            elif hold:
                append_batch(output_df, destination, batch_id)
            elif not append_unless_empty(output_df, destination, batch_id):
                # A replayed batch is not rewritten, but must be evaluated to commit its state.
                batch_df.count()

        return self.each_batch(df, name, write_batch, hold)

    def each_batch(
        self, df: DataFrame, name: str, handler: BatchHandler, hold: bool = False
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its ID, with at-least-once semantics.

        If ``hold`` is set, each batch is cached and fully evaluated first, and skipped if empty.
        Stateful streams require this because state is only committed when a batch is evaluated.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if hold else nullcontext():
                if not hold or batch_df.count():
                    handler(batch_df, batch_id)
            if self.after_batch is not None:
                self.after_batch()

        return self._start(df, name, df.writeStream.foreachBatch(process_batch))

    def end_signal(self, spark: SparkSession) -> DataFrame:
        """Return a stream that stays empty until :meth:`signal_end` is called."""
        return spark.readStream.text(
            filesystem.make_folder(spark, f"{self.progress}/end")
        )

    def signal_end(self, spark: SparkSession) -> None:
        """Permanently close all open windows. Call only after all input has been processed."""
        if not filesystem.exists(spark, signal_path := f"{self.progress}/end/signal"):
            filesystem.write_text_atomically(spark, signal_path, "end\n")

    def _start(
        self, df: DataFrame, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        if self.interval_s is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=f"{self.interval_s} seconds")
        checkpoint_dir = self.checkpoint_of(name)
        with sql_settings(df.sparkSession, stream_defaults(df.sparkSession)):
            return writer.start(
                outputMode="append",
                queryName=checkpoint_dir,
                checkpointLocation=checkpoint_dir,
            )


def get_stage_name(query: StreamingQuery) -> str:
    """Return the name under which :class:`StreamRun` started the query."""
    return query.name.rpartition("/")[2]


def stop_all(queries: Queries) -> None:
    """Stop all active queries in ``queries``."""
    for query in queries:
        if query.isActive:
            query.stop()


def await_queries(queries: Queries, on_poll: Callable[[], None] | None = None) -> None:
    """Block until all queries terminate, calling ``on_poll`` periodically and once at the end.

    If one query fails, the others are stopped and its error is raised.
    """
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(_POLL_S)
            ]
            if on_poll is not None:
                on_poll()
    finally:
        stop_all(queries)
