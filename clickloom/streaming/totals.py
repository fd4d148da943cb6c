"""Running totals over the event stream, stored in keyed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import floor_to
from clickloom.functions.times import DAY, HOUR
from clickloom.operators.activity import (
    address_totals,
    filter_complete_events,
    count_by_second,
    assign_event_windows,
)
from clickloom.operators.alerts import normalize_stored_alerts
from clickloom.operators.joins import build_daily_timeline, join_as_of
from clickloom.sinks.keyed_table import (
    CounterTable,
    KeyedTable,
    partition_by_day,
    partition_by_hash,
)
from clickloom.streaming.clock import DEFAULT_CLOCK, EventClock
from clickloom.streaming.run import StreamRun
from clickloom.streaming.windows import aggregate_arrival_minutes
from clickloom.workspace import new_temp_path

ADDRESS_TOTALS_SCHEMA = (
    "ip string, calls bigint, click_count bigint, view_count bigint, category_total bigint, "
    "active_minutes bigint"
)


def address_total_table(spark: SparkSession, path: str) -> CounterTable:
    """Return the table of running totals per IP address."""
    return CounterTable(
        spark, path, ADDRESS_TOTALS_SCHEMA, ["ip"], partition_by_hash("ip")
    )


def offender_traffic_table(spark: SparkSession, path: str) -> CounterTable:
    """Return the table of call and click counts per hour and known problem."""
    schema = "hour_start bigint, known_problem string, calls bigint, click_count bigint"
    return CounterTable(
        spark,
        path,
        schema,
        ["hour_start", "known_problem"],
        partition_by_day("hour_start"),
    )


def start_running_totals(
    events: DataFrame,
    run: StreamRun,
    totals: CounterTable,
    clock: EventClock = DEFAULT_CLOCK,
) -> list[StreamingQuery]:
    """Update the running totals per IP address as each one-minute arrival window closes.

    Only complete events are counted. ``category_total`` sums per-minute distinct category counts.
    """

    def upsert_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals.upsert(address_totals(batch_df), batch_id)

    minute_totals_df = aggregate_arrival_minutes(
        filter_complete_events(events), run, clock
    )
    return [run.each_batch(minute_totals_df, "totals", upsert_totals, hold=True)]


def start_offender_traffic(
    events: DataFrame,
    run: StreamRun,
    history: DataFrame,
    traffic: CounterTable,
    memory_s: int = 7 * DAY,
) -> list[StreamingQuery]:
    """Aggregate hourly traffic by each IP's latest alert within ``memory_s`` before the event.

    ``history`` is read once at startup and partitioned by day, so each batch reads only the days
    it covers. Ties between alerts in the same second go to the smallest ``problem`` string.
    """
    alerts_df = (
        normalize_stored_alerts(history)
        .groupBy("ip", "ts")
        .agg(F.min("problem").alias("problem"))
    )
    timeline_df = build_daily_timeline(alerts_df, "ip", "ts", "problem", memory_s)
    spark = events.sparkSession
    path = new_temp_path(spark, "alert-timeline")
    key_columns = ["ip", "_day", "_since"]
    timeline_table = KeyedTable(
        spark,
        path,
        timeline_df.schema.toNullable().toDDL(),
        key_columns,
        partition_by_day("_day"),
    )
    timeline_table.replace(timeline_df)

    def upsert_traffic(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = batch_df.select(
            "ip", floor_to("unix_time", DAY).alias("_day")
        ).distinct()
        batch_alerts_df = timeline_table.read(near=batch_keys_df).join(
            batch_keys_df, ["ip", "_day"], "left_semi"
        )
        hourly_totals_df = (
            join_as_of(
                count_by_second(batch_df),
                batch_alerts_df,
                "ip",
                "unix_time",
                "known_problem",
            )
            .groupBy(floor_to("unix_time", HOUR).alias("hour_start"), "known_problem")
            .agg(
                F.sum("calls").alias("calls"), F.sum("click_count").alias("click_count")
            )
        )
        traffic.upsert(hourly_totals_df, batch_id)

    projected_df = assign_event_windows(events).select("ip", "unix_time", "event_type")
    return [run.each_batch(projected_df, "traffic", upsert_traffic)]
