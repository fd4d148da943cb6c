"""Evaluate bot rules across thresholds, by event or arrival time, and against labelled verdicts."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clickloom.functions.columns import is_true, sum_if
from clickloom.functions.rules import DEFAULT_RULES, BotRules, click_ratio
from clickloom.functions.times import MINUTE, period_start
from clickloom.operators.activity import (
    filter_complete_events,
    filter_alerts,
    minute_alerts,
    aggregate_window_activity,
)


def label_with_both_ratios(
    activity: DataFrame, rules: BotRules = DEFAULT_RULES
) -> DataFrame:
    """Label each window using both the floating-point and the integer click ratio."""
    return activity.select(
        "ip",
        "window_start",
        click_ratio().alias("click_ratio"),
        replace(rules, whole_ratio=False).problem().alias("problem"),
        replace(rules, whole_ratio=True).problem().alias("problem_whole"),
    )


def sweep_thresholds(
    activity: DataFrame,
    max_categories: Sequence[int] = (3, 5, 8),
    max_calls: Sequence[int] = (100, 1000, 2000),
    max_ratio: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count alerts, flagged IPs and flagged calls for every threshold combination in one pass."""
    thresholds = {
        "max_categories": max_categories,
        "max_calls": max_calls,
        "max_ratio": max_ratio,
    }
    strictest = BotRules(*map(min, thresholds.values()))
    # Add an all-null row so that combinations with no alerts still appear in the result.
    null_row = activity.sparkSession.range(0, 1, numPartitions=1).select()
    candidates = activity.filter(strictest.broken()).unionByName(
        null_row, allowMissingColumns=True
    )
    for name, values in thresholds.items():
        candidates = candidates.withColumn(name, explode(lit(sorted(set(values)))))
    is_flagged = BotRules(*map(col, thresholds)).broken()
    return (
        candidates.filter(is_flagged | col("calls").isNull())
        .groupBy(*thresholds)
        .agg(
            count("calls").alias("alerts"),
            count_distinct("ip").alias("ips"),
            coalesce(F.sum("calls"), lit(0)).alias("calls"),
        )
    )


def score_rules(
    activity: DataFrame, verdicts: DataFrame, rules: BotRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each rule's confusion matrix, precision and recall against the non-null verdicts.

    A rule flags an IP if it fires in any window. IPs without traffic are not flagged.
    """
    conditions = {
        "categories": rules.too_many_categories(),
        "rate": rules.too_many_calls(),
        "ratio": rules.too_many_clicks(),
        "any": rules.broken(),
    }
    flags = (
        activity.filter(rules.broken())
        .groupBy("ip")
        .agg(
            *[bool_or(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    labelled = verdicts.join(flags, "ip", "left")
    return confusion_matrices(
        labelled, {name: col(name) for name in conditions}, "rule_name"
    )


def confusion_matrices(
    df: DataFrame, flags: Mapping[object, Column], key_col: str
) -> DataFrame:
    """Return a confusion matrix against ``is_bot`` for each of ``flags``, keyed by ``key_col``.

    Null flags are treated as false, and rows with a null ``is_bot`` are excluded.
    """
    is_bot = col("is_bot")
    true_pos = col("true_pos")
    matrices = [
        struct(
            lit(key).alias(key_col),
            count_if(flag & is_bot).alias("true_pos"),
            count_if(flag & ~is_bot).alias("false_pos"),
            count_if(~is_true(flag) & is_bot).alias("false_neg"),
            count_if(~is_true(flag) & ~is_bot).alias("true_neg"),
        )
        for key, flag in flags.items()
    ]
    return (
        df.agg(array(*matrices).alias("matrices"))
        .select(inline("matrices"))
        .withColumns(
            {
                "precision_rate": try_divide(true_pos, true_pos + col("false_pos")),
                "recall_rate": try_divide(true_pos, true_pos + col("false_neg")),
            }
        )
    )


def compare_event_and_arrival_alerts(
    events: DataFrame, rules: BotRules = DEFAULT_RULES
) -> DataFrame:
    """Return the (IP, minute) pairs that the event-time and arrival-time jobs label differently."""
    arrivals = filter_complete_events(events).withColumn(
        "window_start", period_start("arrived_at", MINUTE)
    )
    keys = ["ip", "window_start"]
    by_event = minute_alerts(events, rules)
    by_arrival = filter_alerts(
        aggregate_window_activity(arrivals), replace(rules, whole_ratio=True)
    )
    return (
        by_event.select(*keys, col("problem").alias("event_time_problem"))
        .join(
            by_arrival.select(*keys, col("problem").alias("arrival_time_problem")),
            keys,
            "full",
        )
        .filter(~col("event_time_problem").eqNullSafe(col("arrival_time_problem")))
    )


def measure_detection_delay(
    events: DataFrame, rules: BotRules = DEFAULT_RULES
) -> DataFrame:
    """Return each flagged IP's first alert, its detection delay, and the calls before and after.

    Windows use arrival time, so client clock skew cannot inflate the delay, and each IP's partition
    holds at most one row per wall-clock minute. An alert fires at the end of its minute, and
    ``delay_s`` is measured from the start of the IP's first minute to that point.
    """
    arrivals = events.filter(col("ip").isNotNull()).withColumn(
        "window_start", period_start("arrived_at", MINUTE)
    )
    minute = col("window_start")
    alerted_at = col("alerted_at")
    alert = struct(
        (minute + MINUTE).alias("alerted_at"), rules.problem().alias("problem")
    )
    return (
        aggregate_window_activity(arrivals)
        .withColumn(
            "first", F.min(when(rules.broken(), alert)).over(Window.partitionBy("ip"))
        )
        .filter(col("first").isNotNull())
        .select("ip", "first.*", minute, "calls")
        .groupBy("ip", "alerted_at", "problem")
        .agg(
            (alerted_at - F.min(minute)).alias("delay_s"),
            sum_if(minute < alerted_at, "calls").alias("calls_before"),
            sum_if(minute >= alerted_at, "calls").alias("calls_after"),
        )
    )
