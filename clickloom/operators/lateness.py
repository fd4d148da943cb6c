"""Analysis of late events and their effect on windows with a fixed allowed lateness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_subtract, unix_seconds, when

from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.functions.times import MINUTE
from clickloom.operators.activity import COUNTERS, counters, assign_event_windows
from clickloom.operators.ordering import with_max_before

LATENESS_S = 60


def find_late_events(events: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Return events that arrived after the watermark had closed their one-minute window."""
    windowed = assign_event_windows(events, keep_anonymous=True).select(
        "arrived_at", "event_id", "ip", "unix_time", "window_start"
    )
    high_water_mark = col("high_water")
    return (
        with_max_before(windowed, ["arrived_at", "event_id"], "unix_time", "high_water")
        .filter(col("window_start") + MINUTE + lateness_s <= high_water_mark)
        .select(
            "event_id",
            "ip",
            "window_start",
            high_water_mark,
            (high_water_mark - col("unix_time")).alias("behind_s"),
        )
    )


def correct_alerts(
    events: DataFrame, rules: BotRules = DEFAULT_RULES, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Return the (IP, minute) windows whose label changes when late events are included."""
    keys = ["ip", "window_start"]
    deadline = col("window_start") + MINUTE + lateness_s
    on_time_aggs = counters(unix_seconds("arrived_at") < deadline, prefix="first_")
    category_counts = (
        assign_event_windows(events)
        .groupBy(*keys, "category_id")
        .agg(*counters(), *on_time_aggs)
    )
    counter_cols = [*COUNTERS, *[f"first_{counter}" for counter in COUNTERS]]
    minute_counts = category_counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counter_cols],
        count("category_id").alias("categories"),
        count(when(col("first_calls") > 0, col("category_id"))).alias(
            "first_categories"
        ),
    )
    first_label = col("first_problem")
    final_label = col("final_problem")
    return (
        minute_counts.select(
            *keys,
            rules.problem().alias("final_problem"),
            (col("calls") - col("first_calls")).alias("late_events"),
            *[col(f"first_{name}").alias(name) for name in (*COUNTERS, "categories")],
        )
        .withColumn("first_problem", rules.problem())
        .filter(~first_label.eqNullSafe(final_label))
        .select(
            *keys,
            first_label,
            final_label,
            when(first_label.isNull(), "raise")
            .when(final_label.isNull(), "withdraw")
            .otherwise("relabel")
            .alias("correction"),
            "late_events",
        )
    )


def find_clock_skew(events: DataFrame, tolerance_s: int = LATENESS_S) -> DataFrame:
    """Return the IPs whose clock skew puts events in the wrong minute, with their offsets.

    ``offset_s`` is the maximum of event time minus arrival time. Delivery only adds latency, so the
    fastest event gives the best estimate. Any positive offset marks the clock as ``ahead``. It is
    ``behind`` if there are at least two events and even the fastest lags by over ``tolerance_s``.
    """
    event_offset = try_subtract("unix_time", unix_seconds("arrived_at"))
    clock_offset = col("offset_s")
    is_behind = (clock_offset < -tolerance_s) & (col("events") > 1)
    return (
        events.filter(col("ip").isNotNull() & col("unix_time").isNotNull())
        .groupBy("ip")
        .agg(
            count("*").alias("events"),
            count_if(event_offset > 0).alias("early_events"),
            F.max(event_offset).alias("offset_s"),
        )
        .withColumn("clock", when(clock_offset > 0, "ahead").when(is_behind, "behind"))
        .filter(col("clock").isNotNull())
    )
