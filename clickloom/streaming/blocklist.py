"""Streaming job that maintains a table of temporary IP address blocks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.functions.times import DAY, MINUTE
from clickloom.operators.activity import filter_alerts
from clickloom.operators.blocks import BLOCK_S, alert_times, open_blocks
from clickloom.sinks.connectors import Destination
from clickloom.sinks.keyed_table import KeyedTable, partition_by_day
from clickloom.streaming.clock import DEFAULT_CLOCK, EventClock
from clickloom.streaming.run import StreamRun
from clickloom.streaming.windows import (
    collect_pane_bundles,
    count_panes,
    start_on_valid_events,
    total_panes,
)
from clickloom.workspace import cached


def block_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of active and expired blocks, with times in epoch seconds."""
    schema = "ip string, blocked_from bigint, blocked_until bigint, suppressed bigint"
    return KeyedTable(
        spark, path, schema, ["ip", "blocked_from"], partition_by_day("blocked_from")
    )


def start_blocklist(
    events: DataFrame,
    run: StreamRun,
    blocks: KeyedTable,
    rules: BotRules = DEFAULT_RULES,
    block_s: int = BLOCK_S,
    clock: EventClock = DEFAULT_CLOCK,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Block an IP address for ``block_s`` seconds from the end of a minute that raises an alert.

    For each alerted IP address, blocks that may still be active are read from the table's relevant
    day partitions. Each block represents the alerts it has covered so far and is recomputed
    together with the micro-batch's new alerts.
    """

    def upsert_blocks(alerts: DataFrame, batch_id: int) -> None:
        lookback = alerts.groupBy("ip").agg((F.min("time") - block_s).alias("since"))
        days = sequence("since", col("since") + block_s + DAY, lit(DAY))
        existing_blocks = (
            blocks.read(
                batch_id, near=lookback.select(explode(days).alias("blocked_from"))
            )
            .join(lookback, "ip")
            .filter(col("blocked_from") > col("since"))
            .select("ip", "blocked_from", col("suppressed") + 1)
        )
        blocks.upsert(open_blocks(alerts.union(existing_blocks), block_s), batch_id)

    def process_batch(closed_bundles: DataFrame, batch_id: int) -> None:
        with cached(
            alert_times(filter_alerts(total_panes(closed_bundles), rules))
        ) as alerts:
            if alerts.count():
                upsert_blocks(alerts, batch_id)

    def start_query(panes: DataFrame, run: StreamRun) -> StreamingQuery:
        closed_bundles = collect_pane_bundles(
            clock.stamp(panes, "unix_time", run), clock, MINUTE, MINUTE
        )
        return run.each_batch(closed_bundles, "blocks", process_batch, hold=True)

    pre_aggregate = partial(count_panes, window_s=MINUTE, slide_s=MINUTE)
    return start_on_valid_events(
        events, run, clock, quarantine, start_query, pre_aggregate
    )
