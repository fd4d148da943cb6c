"""Aggregate site events by IP address and window, and label the totals using the bot rules.

Aggregation runs in two stages, first per category and then across categories. Both stages are
additive, so they are partially aggregated before the shuffle and need no per-group category set.
This also keeps the distinct count exact in streaming queries, where ``count_distinct`` is unsupported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clickloom.functions.columns import ColumnOrName, floor_to, one_if
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.functions.times import MINUTE

CLICK, VIEW = "click", "view"
COUNTERS = ("calls", "click_count", "view_count")
# Maps each per-IP peak column to the window total it is the maximum of.
PEAKS = {
    "peak_calls": "calls",
    "peak_categories": "categories",
    "peak_clicks": "click_count",
}


def assign_event_windows(
    events: DataFrame, window_s: int = MINUTE, keep_anonymous: bool = False
) -> DataFrame:
    """Add ``window_start``, dropping events with no timestamp or, unless ``keep_anonymous``, no IP."""
    if not keep_anonymous:
        events = events.filter(col("ip").isNotNull())
    return events.filter(col("unix_time").isNotNull()).withColumn(
        "window_start", floor_to("unix_time", window_s)
    )


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep the events whose four fields are all non-null."""
    for name in ("event_type", "ip", "unix_time", "category_id"):
        events = events.filter(col(name).isNotNull())
    return events


def counters(predicate: Column | bool = True, prefix: str = "") -> list[Column]:
    """Build the ``COUNTERS`` aggregates for events matching ``predicate``. Calls require an IP."""
    event_type = col("event_type")
    conditions = [col("ip").isNotNull(), event_type == CLICK, event_type == VIEW]
    return [
        F.sum(one_if(condition & predicate)).alias(prefix + name)
        for name, condition in zip(COUNTERS, conditions, strict=True)
    ]


def count_by_category(events: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the ``COUNTERS`` grouped by ``keys`` and ``category_id``."""
    return events.groupBy(*keys, "category_id").agg(*counters())


def count_by_second(events: DataFrame) -> DataFrame:
    """Compute the ``COUNTERS`` per IP and second, so rows per IP are bounded by the time range."""
    return events.groupBy("ip", "unix_time").agg(*counters())


def roll_up_categories(category_counts: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum the counters and count ``categories``; rows must be unique on ``keys`` and ``category_id``."""
    return category_counts.groupBy(*keys).agg(
        F.sum("calls").alias("calls"),
        count("category_id").alias("categories"),
        F.sum("click_count").alias("click_count"),
        F.sum("view_count").alias("view_count"),
    )


def aggregate_window_activity(windowed_events: DataFrame) -> DataFrame:
    """Count calls, distinct categories, clicks and views per ``ip`` and ``window_start``."""
    return roll_up_categories(
        count_by_category(windowed_events, "ip", "window_start"), "ip", "window_start"
    )


def address_totals(activity: DataFrame) -> DataFrame:
    """Compute sums and ``PEAKS`` across each IP's windows. Categories count once per window."""
    return activity.groupBy("ip").agg(
        *[F.sum(counter).alias(counter) for counter in COUNTERS],
        F.sum("categories").alias("category_total"),
        count("*").alias("active_minutes"),
        *[F.max(total).alias(peak) for peak, total in PEAKS.items()],
    )


def filter_alerts(activity: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Keep the rows that violate a rule, adding the first violated rule's label as ``problem``."""
    return activity.filter(rules.broken()).withColumn("problem", rules.problem())


def minute_alerts(events: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Return an alert for each IP and event-time minute that violates a rule."""
    return filter_alerts(aggregate_window_activity(assign_event_windows(events)), rules)
