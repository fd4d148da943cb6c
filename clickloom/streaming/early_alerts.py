"""Alerts raised as soon as an event crosses the category or rate threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    lit,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import is_true, one_if
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.operators.activity import assign_event_windows
from clickloom.settings import sql_settings
from clickloom.sinks.folders import append_batch
from clickloom.sinks.keyed_table import KeyedTable, partition_by_day
from clickloom.streaming.run import StreamRun
from clickloom.workspace import cached

EARLY_ALERTS_SCHEMA = (
    "ip string, window_start bigint, problem string, event_id bigint, arrived_at timestamp, "
    "calls_so_far bigint"
)

_KEY_COLUMNS = ["ip", "window_start"]
_MINUTE_STATE_SCHEMA = "ip string, window_start bigint, counted bigint, seen array<bigint>, alerted boolean"


def start_early_alerts(
    events: DataFrame, run: StreamRun, alerts: str, rules: BotRules = DEFAULT_RULES
) -> list[StreamingQuery]:
    """Append one alert per IP address and minute, in the micro-batch that crosses a threshold.

    Micro-batches must be in arrival order. No event is dropped as late: the counts for all minutes
    are kept in a state table, and each batch reads only the day partitions its events fall in.
    """
    state_path = f"{run.progress}/minutes"
    state_table = KeyedTable(
        events.sparkSession,
        state_path,
        _MINUTE_STATE_SCHEMA,
        _KEY_COLUMNS,
        partition_by_day("window_start"),
    )

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        with cached(
            _update_minute_state(
                batch, state_table.lookup(batch, before=batch_id), rules
            )
        ) as new_state:
            new_alerts = new_state.filter(col("trigger").isNotNull()).select(
                *_KEY_COLUMNS, "trigger.*"
            )
            append_batch(new_alerts, alerts, batch_id)
            state_table.upsert(new_state, batch_id)

    windowed = assign_event_windows(events).select(
        *_KEY_COLUMNS, "arrived_at", "event_id", "category_id"
    )
    # Push down the window group limit so each task drops a hot key's excess rows before the shuffle.
    limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(rules.max_calls + 1)
    }
    with sql_settings(events.sparkSession, limit_conf):
        return [run.each_batch(windowed, "alerts", raise_alerts)]


def _update_minute_state(
    events: DataFrame, previous_state: DataFrame, rules: BotRules
) -> DataFrame:
    """Return the new state of each not-yet-alerted minute in ``events``, with any ``trigger``.

    The rate rule fires by event ``max_calls + 1`` at the latest, so no later event can be the
    trigger. ``seen`` does not need to grow past the category threshold.
    """
    arrival_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("arrived_at", "event_id")
    position = col("position")
    category = col("category_id")
    first_position = F.min(position).over(Window.partitionBy(*_KEY_COLUMNS, category))
    is_new_category = (position == first_position) & is_true(
        ~array_contains("seen", category)
    )
    running_counts = (
        events.withColumn("position", row_number().over(arrival_window))
        .filter(position <= rules.max_calls + 1)
        .join(previous_state, _KEY_COLUMNS, "left")
        .filter(~is_true(col("alerted")))
        .withColumn("seen", coalesce("seen", array().cast("array<bigint>")))
        .withColumn("fresh", is_new_category)
        .withColumns(
            {
                "calls": coalesce("counted", lit(0)) + position,
                "categories": size("seen")
                + F.sum(one_if(col("fresh"))).over(arrival_window),
            }
        )
        .withColumn("problem", rules.volume_problem())
    )
    exceeds_threshold = col("problem").isNotNull()
    trigger = struct(
        col("calls").alias("calls_so_far"), "problem", "event_id", "arrived_at"
    )
    new_categories = collect_list(when(col("fresh") & ~exceeds_threshold, category))
    return running_counts.groupBy(*_KEY_COLUMNS).agg(
        F.max("calls").alias("counted"),
        concat(first("seen"), new_categories).alias("seen"),
        bool_or(exceeds_threshold).alias("alerted"),
        F.min(when(exceeds_threshold, trigger)).alias("trigger"),
    )
