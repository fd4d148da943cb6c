"""Backfill support: replay a stored table through a streaming job, one micro-batch at a time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from clickloom import filesystem
from clickloom.functions.columns import ColumnOrName, floor_to
from clickloom.functions.times import DAY, period_start
from clickloom.settings import sql_settings
from clickloom.streaming.clock import EventClock
from clickloom.streaming.run import Queries, StreamRun, stop_all
from clickloom.workspace import temporary_folder

Job = Callable[[DataFrame, StreamRun], Queries]

# Stored tables may contain pre-1970 or future timestamps, which a backfill must include.
BACKFILL_CLOCK = EventClock(origin_s=-(10**12), max_ahead_s=None)

# These checkpoints last for one call, so use the basic file manager and disable checksums.
TEMP_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# No-data micro-batches are not needed to close windows while more deliveries are pending.
_SKIP_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class ReplaySource:
    """File source that feeds a table to ``stream`` in order of integer ``delivery`` partition."""

    def __init__(self, df: DataFrame, base_dir: str) -> None:
        self.spark: SparkSession = df.sparkSession
        staging_dir = f"{base_dir}/staged"
        df.write.partitionBy("delivery").parquet(staging_dir)
        self.pending = sorted(
            filesystem.glob(self.spark, f"{staging_dir}/delivery=*"),
            key=_parse_delivery_number,
        )
        self.inbox = filesystem.make_folder(self.spark, f"{base_dir}/inbox")
        reader = self.spark.readStream.schema(df.drop("delivery").schema)
        self.stream = reader.parquet(self.inbox, recursiveFileLookup=True)

    def deliver(self) -> None:
        """Move the next pending partition into the input directory of ``stream``."""
        if self.pending:
            partition_dir = self.pending.pop(0)
            filesystem.publish(
                self.spark,
                partition_dir,
                f"{self.inbox}/{_parse_delivery_number(partition_dir)}",
            )

    def delivered_rows(self) -> int:
        """Return the number of rows delivered so far."""
        reader = self.spark.read.schema(self.stream.schema)
        return reader.parquet(self.inbox, recursiveFileLookup=True).count()


def with_arrival_delivery(df: DataFrame, period_s: int = DAY) -> DataFrame:
    """Add a ``delivery`` column that buckets ``arrived_at`` into ``period_s`` intervals.

    A delivery's windows remain in the state store until the next delivery, so reduce the period
    as traffic grows.
    """
    return df.withColumn("delivery", period_start("arrived_at", period_s))


def delivery_by_event_time(
    df: DataFrame, event_time_s: ColumnOrName, received_s: Column, period_s: int = DAY
) -> Column:
    """Return a ``delivery`` column that buckets event time by ``period_s``, so no row is late.

    Event times are clamped to the range of ``received_s``, so outliers fall into the first or last
    delivery instead of creating new ones. Nulls go to the first delivery.
    """
    bounds = df.agg(F.min(received_s), F.max(received_s)).first()
    lower, upper = (lit(bound or 0) for bound in bounds)
    return floor_to(least(greatest(event_time_s, lower), upper), period_s).alias(
        "delivery"
    )


def replay(
    df: DataFrame,
    job: Job,
    drain: bool = False,
    observe: Callable[[Queries, ReplaySource], None] | None = None,
) -> None:
    """Run ``job`` over ``df`` with one micro-batch per distinct ``delivery`` value.

    The job is stopped and resumed from its checkpoint before the last delivery. If ``drain`` is
    set, end of input is signaled afterwards. The ``observe`` callback runs after every step and
    can be used to inspect query progress.
    """
    spark = df.sparkSession
    with temporary_folder(spark) as temp_dir:
        source = ReplaySource(df, temp_dir)
        run = StreamRun(f"{temp_dir}/progress", interval_s=0)

        def run_steps(steps: list[Callable[[], None]], conf: dict[str, str]) -> None:
            steps[0]()
            with sql_settings(spark, conf):
                queries = job(source.stream, run)
            try:
                for next_step in [*steps[1:], None]:
                    for query in queries:
                        query.processAllAvailable()
                    if observe is not None:
                        observe(queries, source)
                    if next_step is not None:
                        next_step()
            finally:
                stop_all(queries)

        if initial_steps := [source.deliver for _ in source.pending[1:]]:
            run_steps(initial_steps, TEMP_CHECKPOINT_CONF | _SKIP_EMPTY_BATCHES_CONF)
        drain_steps = [lambda: run.signal_end(spark)] if drain else []
        run_steps([source.deliver, *drain_steps], TEMP_CHECKPOINT_CONF)


def _parse_delivery_number(staged: str) -> int:
    return int(staged.rpartition("=")[2])
