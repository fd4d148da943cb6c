"""Health metrics for streaming jobs, stored as one row per stage and trigger."""

import json
import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickloom.sinks.folders import read_folder, write_if_absent
from clickloom.streaming.clock import DEFAULT_CLOCK, SPAN_S, EventClock
from clickloom.streaming.intake import INTAKE_METRICS
from clickloom.streaming.run import Queries, get_stage_name

logger = logging.getLogger(__name__)

HEALTH_SCHEMA = (
    "stage string, batch_id bigint, triggered_at timestamp, duration_ms bigint, input_rows bigint, "
    "rejected_rows bigint, input_rows_per_s double, processed_rows_per_s double, "
    "backlog_rows bigint, state_rows bigint, state_bytes bigint, latest_event_time timestamp, "
    "watermark timestamp, late_groups_dropped bigint"
)


@dataclass
class _StageState:
    """Summary of the triggers recorded so far for one stage."""

    triggers: int = 0
    last_batch: int = -1
    last_end_ms: int = 0
    consumed: int = 0
    rejected: int | None = None


class HealthLog:
    """Persist a job's progress reports to ``table``, since Spark retains only recent ones.

    If ``table`` is ``None``, only warnings about dropped late data are logged.

    * ``input_rows_per_s`` is a trigger's row count divided by the time since the stage's previous
      trigger ended. Unlike Spark's own metric, it is available for the first trigger after startup.
    * ``backlog_rows`` counts rows delivered to the stage but not yet read. Kafka reports its own
      lag, and the stage downstream of an intake receives the rows that the intake accepts.
    * Spark counts late data after partial aggregation in each task, so ``late_groups_dropped``
      shows that events were dropped, but not how many.
    """

    def __init__(
        self, spark: SparkSession, table: str | None, clock: EventClock = DEFAULT_CLOCK
    ) -> None:
        self.spark = spark
        self.table = table
        self.clock = clock
        start_ms = int(datetime.now(UTC).timestamp() * 1000)
        self._stages = defaultdict(lambda: _StageState(last_end_ms=start_ms))
        if table is not None:
            self._resume()

    def _resume(self) -> None:
        end_ms = unix_millis("triggered_at") + col("duration_ms")
        agg_exprs = [
            F.max("batch_id"),
            F.max(end_ms),
            F.sum("input_rows"),
            F.sum("rejected_rows"),
        ]
        for name, *values in (
            self.read().groupBy("stage").agg(count("*"), *agg_exprs).collect()
        ):
            self._stages[name] = _StageState(*values)

    def read(self) -> DataFrame:
        """Return the metrics for all triggers recorded so far."""
        return read_folder(self.spark, self.table, HEALTH_SCHEMA)

    def record(self, queries: Queries, delivered: int | None = None) -> None:
        """Append metrics for the triggers since the last call, and warn about dropped late data.

        ``delivered`` is the total number of rows the job's source has received, if known.
        """
        rows = []
        for query in queries:
            stage = self._stages[get_stage_name(query)]
            rows += self._new_triggers(query, stage, delivered)
            delivered = (
                None if stage.rejected is None else stage.consumed - stage.rejected
            )
        if rows and self.table is not None:
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(HEALTH_SCHEMA))
            )
            name = f"upto={sum(stage.triggers for stage in self._stages.values())}"
            write_if_absent(
                self.spark.createDataFrame(arrow_table).coalesce(1), self.table, name
            )

    def _new_triggers(
        self, query: StreamingQuery, stage: _StageState, delivered: int | None
    ) -> list:
        rows = []
        for report in (json.loads(progress.json) for progress in query.recentProgress):
            if (
                "addBatch" not in report["durationMs"]
                or report["batchId"] <= stage.last_batch
            ):
                continue
            row = {
                "stage": get_stage_name(query),
                **extract_health_metrics(report, self.clock),
            }
            end_ms = round(row["triggered_at"].timestamp() * 1000) + row["duration_ms"]
            row["input_rows_per_s"] = (
                1000 * row["input_rows"] / max(end_ms - stage.last_end_ms, 1)
            )
            stage.triggers += 1
            stage.consumed += row["input_rows"]
            stage.last_batch, stage.last_end_ms = row["batch_id"], end_ms
            if row["rejected_rows"] is not None:
                stage.rejected = (stage.rejected or 0) + row["rejected_rows"]
            if delivered is not None:
                row["backlog_rows"] = max(delivered - stage.consumed, 0)
            if row["late_groups_dropped"]:
                message = "batch %(batch_id)d dropped late data in %(late_groups_dropped)d groups"
                logger.warning(message, row)
            rows.append(row)
        return rows


def extract_health_metrics(report: dict, clock: EventClock = DEFAULT_CLOCK) -> dict:
    """Return the ``HEALTH_SCHEMA`` columns that can be derived from one Spark progress report."""
    sources = report["sources"]
    state_operators = report["stateOperators"]
    event_time = report.get("eventTime", {})
    return {
        "batch_id": report["batchId"],
        "triggered_at": datetime.fromisoformat(report["timestamp"]),
        "duration_ms": report["durationMs"]["triggerExecution"],
        "input_rows": sum(source["numInputRows"] for source in sources),
        "rejected_rows": report.get("observedMetrics", {})
        .get(INTAKE_METRICS, {})
        .get("rejected"),
        "processed_rows_per_s": report.get("processedRowsPerSecond"),
        "backlog_rows": _broker_backlog(sources),
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in state_operators),
        "latest_event_time": _epoch_micros(event_time.get("max"), clock),
        "watermark": _epoch_micros(event_time.get("watermark"), clock),
        "late_groups_dropped": sum(
            operator["numRowsDroppedByWatermark"] for operator in state_operators
        ),
    }


def _epoch_micros(timestamp: str | None, clock: EventClock) -> int | None:
    """Convert a reported clock timestamp to epoch microseconds.

    Returns ``None`` before the first event and after the end of the input.
    """
    offset_s = (
        int(np.datetime64(timestamp.removesuffix("Z"), "s").astype(np.int64))
        if timestamp
        else 0
    )
    return (offset_s + clock.origin_s) * 1_000_000 if 0 < offset_s <= SPAN_S else None


def _broker_backlog(sources: list[dict]) -> int | None:
    lags = [
        latest_offset - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in sources
        if source["description"].startswith("Kafka") and source.get("latestOffset")
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    ]
    return sum(lags) if lags else None
