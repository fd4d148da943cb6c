"""Temporary IP blocks triggered by alerts, and their impact on traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from clickloom.functions.columns import floor_to, sum_if
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.functions.times import DAY, MINUTE
from clickloom.operators.activity import (
    count_by_second,
    minute_alerts,
    assign_event_windows,
)
from clickloom.operators.anchored import sessionize_counts_anchored
from clickloom.operators.joins import build_daily_timeline, join_as_of
from clickloom.workspace import materialize

BLOCK_S = 600


def alert_times(alerts: DataFrame) -> DataFrame:
    """Convert minute alerts to :func:`open_blocks` input. Each takes effect when its minute ends."""
    return alerts.select(
        "ip", (col("window_start") + MINUTE).alias("time"), lit(1).alias("event_count")
    )


def open_blocks(alerts: DataFrame, block_s: int = BLOCK_S) -> DataFrame:
    """Derive block intervals from ``event_count`` alerts per ``ip`` and ``time`` (epoch seconds).

    Alerts during a block are counted as ``suppressed`` and do not extend it, so blocks are
    equivalent to fixed-length sessions of alerts.
    """
    alert_counts = alerts.withColumn("event_time", timestamp_seconds("time"))
    return (
        sessionize_counts_anchored(alert_counts, ["ip"], block_s)
        .groupBy("ip", unix_seconds("session_start").alias("blocked_from"))
        .agg((F.sum("event_count") - 1).alias("suppressed"))
        .withColumn("blocked_until", col("blocked_from") + block_s)
    )


def measure_block_impact(
    events: DataFrame,
    bot_labels: DataFrame,
    rules: BotRules = DEFAULT_RULES,
    block_s: int = BLOCK_S,
) -> DataFrame:
    """Count total and blocked IPs and calls per UTC day and ``is_bot`` label (null if unknown)."""
    blocks = materialize(
        open_blocks(alert_times(minute_alerts(events, rules)), block_s)
    )
    timeline = build_daily_timeline(
        blocks, "ip", "blocked_from", "blocked_until", block_s - 1
    )
    return (
        join_as_of(
            count_by_second(assign_event_windows(events)),
            timeline,
            "ip",
            "unix_time",
            "block",
        )
        .groupBy("ip", floor_to("unix_time", DAY).alias("day_start"))
        .agg(
            F.sum("calls").alias("calls"),
            sum_if(col("block").isNotNull(), "calls").alias("blocked"),
        )
        .join(bot_labels, "ip", "left")
        .groupBy("day_start", "is_bot")
        .agg(
            count("*").alias("ips"),
            count_if(col("blocked") > 0).alias("blocked_ips"),
            F.sum("calls").alias("calls"),
            F.sum("blocked").alias("blocked_calls"),
        )
    )
