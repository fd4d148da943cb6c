"""IP address and category profiles computed over all traffic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from clickloom.functions.columns import floor_to, one_if
from clickloom.functions.times import HOUR, MINUTE
from clickloom.operators.activity import COUNTERS, count_by_second, assign_event_windows
from clickloom.operators.ordering import repartition_by_range, with_range_no

MAX_GAP_S = 300


def profile_addresses(events: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return event counts, category switches, peak rate and gap statistics for each IP."""
    return (
        address_timing(events, max_gap_s)
        .join(category_hopping(events), "ip", "left")
        .fillna(0, ["categories", "switches"])
        .select(
            "ip",
            *COUNTERS,
            "categories",
            "switches",
            "peak_60s",
            "gap_mean_s",
            "gap_sd_s",
        )
    )


def address_timing(events: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return counters, the peak event count in any 60 seconds, and gap statistics for each IP.

    Gaps are intervals of up to ``max_gap_s`` between consecutive events, including zeros. Events
    are aggregated per second and partitioned by hour, with a lookback into the previous hour.
    """
    second, calls = col("unix_time"), col("calls")
    hours = sequence(floor_to(second, HOUR), second + max(max_gap_s, MINUTE), lit(HOUR))
    window = Window.partitionBy("ip", "hour").orderBy(second)
    cumulative_calls = F.sum(calls).over(window)
    expired_calls = F.sum(calls).over(
        window.rangeBetween(Window.unboundedPreceding, -MINUTE)
    )
    interval_s = second - lag(second).over(window)
    per_second = (
        count_by_second(assign_event_windows(events))
        .withColumn("hour", explode_outer(hours))
        .withColumns(
            {
                "last_60s": cumulative_calls - coalesce(expired_calls, lit(0)),
                "gap": when(interval_s <= max_gap_s, interval_s),
            }
        )
        .filter(second >= col("hour"))
    )
    gap_count = F.sum(calls - 1) + count("gap")
    gap = coalesce("gap", lit(0))
    mean = try_divide(F.sum(gap), gap_count)
    return per_second.groupBy("ip").agg(
        *[F.sum(counter).alias(counter) for counter in COUNTERS],
        F.max("last_60s").alias("peak_60s"),
        gap_count.alias("gaps"),
        mean.alias("gap_mean_s"),
        sqrt(F.abs(try_divide(F.sum(gap * gap), gap_count) - mean * mean)).alias(
            "gap_sd_s"
        ),
    )


def category_hopping(events: DataFrame) -> DataFrame:
    """Count each IP's distinct categories and category switches between consecutive events.

    Events are sorted within equal-sized range partitions to avoid skew, even for a one-second
    burst. Switches across range boundaries are derived from each range's first and last category.
    """
    sort_cols = ["unix_time", "event_id"]
    category = col("category_id")
    categorized = (
        assign_event_windows(events)
        .filter(category.isNotNull())
        .select("ip", *sort_cols, category)
    )
    window = Window.partitionBy("ip", "range_no").orderBy(*sort_cols)
    prev_range_category = lag("last_category").over(
        Window.partitionBy("ip").orderBy("range_no")
    )
    switches = (
        repartition_by_range(with_range_no(categorized, ["ip", *sort_cols]))
        .withColumns(
            {"before": lag(category).over(window), "after": lead(category).over(window)}
        )
        .groupBy("ip", "range_no")
        .agg(
            count_if(col("before") != category).alias("inside"),
            F.max(when(col("before").isNull(), category)).alias("first_category"),
            F.max(when(col("after").isNull(), category)).alias("last_category"),
        )
        .withColumn("on_entry", one_if(prev_range_category != col("first_category")))
        .groupBy("ip")
        .agg(F.sum(col("inside") + col("on_entry")).alias("switches"))
    )
    category_counts = categorized.groupBy("ip").agg(
        count_distinct(category).alias("categories")
    )
    return category_counts.join(switches, "ip")


def find_spikes(
    events: DataFrame,
    factor: int = 5,
    min_calls: int = 20,
    history_hours: int = 24,
    min_live_hours: int = 12,
) -> DataFrame:
    """Find the hours where a category exceeds ``factor`` times its rolling mean, with the top IP.

    The mean covers only the *live* hours in the preceding ``history_hours``: those with an event
    in any category. This keeps a site-wide outage from lowering the baseline.
    """
    hourly_counts = (
        assign_event_windows(events, HOUR)
        .filter(col("category_id").isNotNull())
        .groupBy("category_id", col("window_start").alias("hour_start"), "ip")
        .count()
        .groupBy("category_id", "hour_start")
        .agg(
            F.sum("count").alias("calls"),
            F.min(struct(-col("count"), "ip"))["ip"].alias("top_ip"),
            F.max("count").alias("top_ip_calls"),
        )
    )
    start = col("hour_start")
    following_hours = sequence(start + HOUR, start + history_hours * HOUR, lit(HOUR))
    live_hour_counts = (
        hourly_counts.select(start)
        .distinct()
        .select(explode(following_hours).alias("hour_start"))
        .groupBy(start)
        .agg(count("*").alias("live_hours"))
        .filter(col("live_hours") >= min_live_hours)
    )
    lookback = (
        Window.partitionBy("category_id")
        .orderBy(start)
        .rangeBetween(-history_hours * HOUR, -HOUR)
    )
    calls = col("calls")
    earlier_calls = col("earlier_calls")
    return (
        hourly_counts.withColumn(
            "earlier_calls", coalesce(F.sum(calls).over(lookback), lit(0))
        )
        .filter(calls >= min_calls)
        .join(live_hour_counts, "hour_start")
        .filter(calls * col("live_hours") > factor * earlier_calls)
        .select(
            "category_id",
            start,
            calls,
            (earlier_calls / col("live_hours")).alias("baseline"),
            "top_ip",
            "top_ip_calls",
        )
    )
