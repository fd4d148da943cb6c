"""Detect clicks with no recent view of the same category from the same IP address."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import floor_to, is_true
from clickloom.operators.activity import CLICK, VIEW, filter_complete_events
from clickloom.sinks.connectors import Destination
from clickloom.streaming.bundles import (
    collect_window_bundles,
    explode_bundles,
    with_bundle_id,
)
from clickloom.streaming.clock import DEFAULT_CLOCK, EventClock
from clickloom.streaming.run import StreamRun
from clickloom.streaming.windows import start_on_valid_events

UNEXPLAINED_CLICKS_SCHEMA = (
    "event_id bigint, ip string, category_id bigint, unix_time bigint"
)
LOOK_BACK_S = 300

_CLICK_COLUMNS = ("event_id", "ip", "category_id", "unix_time")
_NUM_SALTS = 32


def start_unexplained_clicks(
    events: DataFrame,
    run: StreamRun,
    clicks: Destination,
    look_back_s: int = LOOK_BACK_S,
    clock: EventClock = DEFAULT_CLOCK,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Append each click with no view in the preceding ``look_back_s``, once its window closes.

    Clicks are never joined to individual views. Time is bucketed into slots of ``look_back_s``,
    so only the first view in a click's slot and the last view in the previous slot need checking.
    Each click joins one summary of those two slots; both are evicted when the slot closes.

    Clicks and summaries are buffered in bundles until then, so the join itself is stateless. A
    slot's clicks are salted across tasks, and its summary is replicated to each salt in use.
    """

    def start_query(pre_aggregated_df: DataFrame, run: StreamRun) -> StreamingQuery:
        bundles_df = _collect_slot_bundles(pre_aggregated_df, run, look_back_s, clock)
        return run.append(
            bundles_df,
            "clicks",
            clicks,
            partial(_find_unexplained_clicks, look_back_s=look_back_s),
        )

    pre_aggregate = partial(_pre_aggregate_events, look_back_s=look_back_s)
    return start_on_valid_events(
        events, run, clock, quarantine, start_query, pre_aggregate
    )


def _pre_aggregate_events(events: DataFrame, look_back_s: int) -> DataFrame:
    """Return clicks, plus first and last view times and a salt bitmask per IP, category and slot."""
    event_time = col("unix_time")
    is_click = col("event_type") == CLICK
    filtered_df = filter_complete_events(events).filter(
        col("event_type").isin(CLICK, VIEW)
    )
    summaries_df = filtered_df.groupBy(
        "ip", "category_id", floor_to(event_time, look_back_s).alias("slot")
    ).agg(
        F.max(event_time).alias("unix_time"),
        F.min(when(~is_click, event_time)).alias("first_view"),
        F.max(when(~is_click, event_time)).alias("last_view"),
        bit_or(when(is_click, call_function("shiftleft", lit(1), _salt()))).alias(
            "salts"
        ),
        lit(False).alias("is_click"),
    )
    clicks_df = filtered_df.filter(is_click).select(
        *_CLICK_COLUMNS, lit(True).alias("is_click")
    )
    combined_df = clicks_df.unionByName(
        summaries_df.drop("slot"), allowMissingColumns=True
    )
    return with_bundle_id(combined_df, look_back_s)


def _collect_slot_bundles(
    pre_aggregated_df: DataFrame, run: StreamRun, look_back_s: int, clock: EventClock
) -> DataFrame:
    """Emit each slot's bundled rows as it closes, including the previous slot's view summaries."""
    event_time = col("unix_time")
    is_click = col("is_click")
    # Watermark clicks separately so that views with later event times cannot make them late.
    clicks_df = clock.stamp(pre_aggregated_df.filter(is_click), event_time, run)
    summaries_df = clock.stamp(pre_aggregated_df.filter(~is_click), event_time, run)
    in_current_slot = event_time >= clock.seconds("window.start") + look_back_s
    windowed_df = (
        clicks_df.union(summaries_df)
        .select(*pre_aggregated_df.columns, clock.window(2 * look_back_s, look_back_s))
        .filter(in_current_slot | col("last_view").isNotNull())
    )
    return collect_window_bundles(
        windowed_df, clock, pre_aggregated_df.drop("bundle").columns
    )


def _find_unexplained_clicks(closed: DataFrame, look_back_s: int) -> DataFrame:
    exploded_df = explode_bundles(closed)
    event_time = col("unix_time")
    is_click = col("is_click")
    in_current_slot = event_time >= col("window_start") + look_back_s
    key_columns = ["window_start", "ip", "category_id"]
    salts_in_use = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
    )
    summaries_df = (
        exploded_df.filter(~is_click)
        .groupBy(*key_columns)
        .agg(
            F.max(when(~in_current_slot, col("last_view"))).alias("last_view_before"),
            F.min(when(in_current_slot, col("first_view"))).alias("first_view"),
            bit_or(when(in_current_slot, col("salts"))).alias("salts"),
        )
        .filter(col("salts").isNotNull())
        .withColumn("salt", explode(salts_in_use))
    )
    has_recent_view = (col("first_view") <= event_time) | (
        col("last_view_before") >= event_time - look_back_s
    )
    return (
        exploded_df.filter(is_click)
        .select("window_start", *_CLICK_COLUMNS, _salt().alias("salt"))
        .join(summaries_df, [*key_columns, "salt"])
        .filter(~is_true(has_recent_view))
        .select(*_CLICK_COLUMNS)
    )


def _salt() -> Column:
    return pmod(F.hash("event_id"), lit(_NUM_SALTS))
