"""Streaming window aggregations per IP address."""

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, unix_seconds, xxhash64
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import floor_to
from clickloom.functions.times import MINUTE
from clickloom.operators.activity import (
    COUNTERS,
    count_by_category,
    counters,
    roll_up_categories,
)
from clickloom.operators.messages import EVENT_COLUMNS
from clickloom.sinks.connectors import Destination
from clickloom.streaming.bundles import (
    collect_window_bundles,
    explode_bundles,
    with_bundle_id,
)
from clickloom.streaming.clock import DEFAULT_CLOCK, EventClock
from clickloom.streaming.intake import Stage, start_with_intake
from clickloom.streaming.run import BatchStep, StreamRun

WINDOW_COUNTS_SCHEMA = "ip string, window_start bigint, calls bigint"


def start_on_valid_events(
    events: DataFrame,
    run: StreamRun,
    clock: EventClock,
    quarantine: Destination | None,
    start_query: Stage,
    pre_aggregate: BatchStep | None = None,
) -> list[StreamingQuery]:
    """Start a query on the typed events that have an IP address and a valid event time.

    Events whose time ``clock`` rejects go to ``quarantine`` before they can advance the watermark.
    """
    non_null_df = events.dropna(subset=["ip", "unix_time"])
    checked_df = non_null_df.withColumn("reason", clock.objection("unix_time"))
    columns = ["event_id", *EVENT_COLUMNS]
    return start_with_intake(
        checked_df, columns, run, quarantine, start_query, condense=pre_aggregate
    )


def aggregate_windows(
    watermarked_df: DataFrame,
    clock: EventClock,
    window_s: int = MINUTE,
    exact: bool = True,
) -> DataFrame:
    """Aggregate totals per IP address and window, emitting each once when the window closes.

    ``exact=False`` approximates the distinct category count, saving a shuffle and a state store.
    """
    window = clock.window(window_s)
    if exact:
        totals_df = roll_up_categories(
            count_by_category(watermarked_df, window, "ip"), "window", "ip"
        )
    else:
        approx_categories = approx_count_distinct("category_id").alias("categories")
        totals_df = watermarked_df.groupBy(window, "ip").agg(
            *counters(), approx_categories
        )
    return totals_df.withColumn("window_start", clock.seconds("window.start")).drop(
        "window"
    )


def count_panes(events: DataFrame, window_s: int, slide_s: int) -> DataFrame:
    """Aggregate a batch's ``COUNTERS`` per IP address, category and pane, and assign bundle IDs.

    A pane is a time interval that no window boundary splits. Each row keeps the maximum time of
    its events, so it falls in the same windows and advances the watermark as far as they would.
    """
    pane_s = gcd(window_s, slide_s)
    pane = floor_to("unix_time", pane_s).alias("pane")
    grouped = events.groupBy("ip", "category_id", pane)
    pane_counts_df = grouped.agg(*counters(), F.max("unix_time").alias("unix_time"))
    # This estimate only determines the number of bundles. All totals are exact.
    approx_row_count = approx_count_distinct(xxhash64("ip", "category_id"), rsd=0.15)
    return with_bundle_id(
        pane_counts_df.drop("pane"), pane_s, events.groupBy(pane).agg(approx_row_count)
    )


def collect_pane_bundles(
    watermarked_df: DataFrame, clock: EventClock, window_s: int, slide_s: int
) -> DataFrame:
    """Bundle the rows from :func:`count_panes` and emit them for each window as it closes."""
    windowed_df = watermarked_df.select("*", clock.window(window_s, slide_s))
    return collect_window_bundles(windowed_df, clock, ["ip", "category_id", *COUNTERS])


def total_panes(bundles_df: DataFrame) -> DataFrame:
    """Aggregate a batch from :func:`collect_pane_bundles` into totals per IP address and window."""
    sums = [F.sum(counter).alias(counter) for counter in COUNTERS]
    category_counts_df = (
        explode_bundles(bundles_df)
        .groupBy("window_start", "ip", "category_id")
        .agg(*sums)
    )
    return roll_up_categories(category_counts_df, "window_start", "ip")


def aggregate_arrival_minutes(
    events: DataFrame, run: StreamRun, clock: EventClock
) -> DataFrame:
    """Aggregate per IP address and ``arrived_at`` minute. End of input closes the last window."""
    projected_df = events.select("event_type", "ip", "category_id", "arrived_at")
    return aggregate_windows(
        clock.stamp(projected_df, unix_seconds("arrived_at"), run), clock
    )


def start_window_counts(
    events: DataFrame,
    run: StreamRun,
    counts: Destination,
    clock: EventClock = DEFAULT_CLOCK,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Append call counts per IP as each one-minute window closes. Late events are dropped."""

    def start_query(valid_df: DataFrame, run: StreamRun) -> StreamingQuery:
        counts_df = (
            clock.stamp(valid_df, "unix_time", run)
            .groupBy(clock.window(MINUTE), "ip")
            .agg(count("*").alias("calls"))
            .select("ip", clock.seconds("window.start").alias("window_start"), "calls")
        )
        return run.append(counts_df, "counts", counts)

    return start_on_valid_events(events, run, clock, quarantine, start_query)
