"""Behavioural features per IP address. None is derived from the address string itself."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from clickloom.operators.activity import (
    address_totals,
    assign_event_windows,
    aggregate_window_activity,
)
from clickloom.operators.profiles import address_timing

# Pseudocounts that smooth the features of low-traffic addresses towards typical behaviour.
_PRIOR_CALLS, _PRIOR_CLICKS = 4, 1
_PRIOR_GAPS = 3


def build_address_profiles(events: DataFrame) -> DataFrame:
    """Return one row per IP address with the columns required by :func:`behaviour_features`."""
    timing = address_timing(events).select("ip", "gaps", "gap_mean_s", "gap_sd_s")
    return address_totals(aggregate_window_activity(assign_event_windows(events))).join(
        timing, "ip"
    )


def volume_features() -> dict[str, Column]:
    """Return features over ``address_totals``, which a streaming job can update each minute."""
    calls = col("calls")
    minutes = col("active_minutes")
    return {
        "calls": log(calls),
        "click_share": (col("click_count") + _PRIOR_CLICKS) / (calls + _PRIOR_CALLS),
        "calls_per_minute": log(calls / minutes),
        "categories_per_minute": log1p(col("category_total") / minutes),
        "peak_calls": log("peak_calls"),
        "peak_categories": log1p("peak_categories"),
        "peak_clicks": log1p("peak_clicks"),
    }


def behaviour_features() -> dict[str, Column]:
    """Return the volume features plus ``irregularity``, which is low for evenly spaced events."""
    sample_weight = greatest(col("gaps") - 1, lit(0))
    variation = coalesce((col("gap_sd_s") + 1) / (col("gap_mean_s") + 1), lit(1.0))
    irregularity = log(
        (variation * sample_weight + _PRIOR_GAPS) / (sample_weight + _PRIOR_GAPS)
    )
    return {**volume_features(), "irregularity": irregularity}


def standardize(df: DataFrame, features: Sequence[Column]) -> tuple[list[Column], int]:
    """Return the features scaled to mean 0 and variance 1 (0 if constant), and the row count."""
    moments = [array(avg(feature), stddev_pop(feature)) for feature in features]
    row_count, *stats = df.agg(count("*"), *moments).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return scaled, row_count
