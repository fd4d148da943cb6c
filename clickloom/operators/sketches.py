"""Approximate traffic metrics computed from mergeable, bounded-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_seconds,
    xxhash64,
)

from clickloom.functions.times import DAY, HOUR, period_start
from clickloom.operators.activity import assign_event_windows
from clickloom.operators.lateness import LATENESS_S


def approximate_window_activity(
    windowed_df: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Count calls and estimate distinct categories per IP and window, in a single shuffle."""
    return windowed_df.groupBy("ip", "window_start").agg(
        count("ip").alias("calls"),
        approx_count_distinct("category_id", relative_error).alias("approx_categories"),
    )


def summarize_visitors(events: DataFrame, precision: int = 14) -> DataFrame:
    """Count calls and build a HyperLogLog sketch of the IPs per category and UTC day.

    A sketch has at most ``2 ** precision`` registers; the default gives about 0.8% relative error.
    """
    return (
        assign_event_windows(events, DAY)
        .filter(col("category_id").isNotNull())
        .groupBy("category_id", col("window_start").alias("day_start"))
        .agg(
            count("*").alias("calls"),
            # Hash first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("ip"), precision).alias("visitors"),
        )
    )


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct IPs per category and day; null keys mark cube totals."""
    return sketches.cube("category_id", "day_start").agg(
        F.sum("calls").alias("calls"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("approx_ips"),
    )


def delay_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.0005,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Compute approximate delay quantiles and the exact late event count per arrival hour."""
    delay = unix_seconds("arrived_at") - col("unix_time")
    probabilities = [pct / 100 for pct in percentiles]
    return (
        events.filter(col("unix_time").isNotNull())
        .groupBy(period_start("arrived_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(delay > lateness_s).alias(f"over_{lateness_s}s"),
            percentile_approx(delay, probabilities, ceil(1 / rank_error)).alias(
                "found"
            ),
        )
        .withColumns(
            {f"p{pct}_s": col("found")[i] for i, pct in enumerate(percentiles)}
        )
        .drop("found")
    )


def heavy_hitters(
    events: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find IPs with at least ``min_share`` of a UTC day's events, using a frequent-items sketch.

    Counts are overestimated by at most ``error`` times the day's event count and are never
    underestimated, so an IP just below ``min_share`` may also be reported.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must be positive and below the share")
    k = ceil(1 / (min_share - error))
    max_items_tracked = ceil(4 / error)
    top_k = call_function(
        "approx_top_k", col("ip"), lit(k), lit(max(max_items_tracked, k))
    )
    return (
        assign_event_windows(events, DAY)
        .groupBy(col("window_start").alias("day_start"))
        .agg(count("*").alias("day_calls"), top_k.alias("top"))
        .select("day_start", inline("top").alias("ip", "approx_calls"), "day_calls")
        .filter(col("approx_calls") >= (min_share - error / 2) * col("day_calls"))
    )
