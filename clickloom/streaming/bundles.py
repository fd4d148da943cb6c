"""Buffer rows in streaming state as bundles until their window closes.

Spark's state store has a much higher per-row cost for writes and evictions than a shuffle, and
overlapping windows would store several rows per event. To reduce that cost, the intake stage
pre-aggregates each batch and splits it into bundles. State then holds one row per window and
bundle, and ordinary batch transformations evaluate the bundles of closed windows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from clickloom.functions.columns import floor_to
from clickloom.streaming.clock import EventClock

ROWS_PER_BUNDLE = 512


def with_bundle_id(
    df: DataFrame, period_s: int, period_counts: DataFrame | None = None
) -> DataFrame:
    """Add a ``bundle`` column that splits each period's rows in a batch into similar-sized groups.

    Busier periods get more bundles instead of larger ones, which spreads a spike across all tasks.

    Counting the rows evaluates ``df`` a second time. If that is expensive, pass ``period_counts``
    with each period's start and approximate row count.
    """
    bucketed = df.withColumn("_period", floor_to("unix_time", period_s))
    if period_counts is None:
        period_counts = bucketed.groupBy("_period").count()
    bundle_counts = period_counts.toDF("_period", "_rows").select(
        "_period", ceil(col("_rows") / ROWS_PER_BUNDLE).alias("_bundles")
    )
    bundle_id = pmod(
        F.hash(monotonically_increasing_id()), coalesce("_bundles", lit(1))
    )
    return (
        bucketed.join(
            broadcast(bundle_counts.filter(col("_bundles") > 1)), "_period", "left"
        )
        .withColumn("bundle", bundle_id)
        .drop("_period", "_bundles")
    )


def collect_window_bundles(
    windowed: DataFrame, clock: EventClock, columns: Sequence[str]
) -> DataFrame:
    """Collect ``columns`` into an array per ``window`` and ``bundle``, emitted on window close."""
    return (
        windowed.groupBy("window", "bundle")
        .agg(collect_list(struct(*columns)).alias("rows"))
        .select(clock.seconds("window.start").alias("window_start"), "rows")
    )


def explode_bundles(closed_bundles: DataFrame) -> DataFrame:
    """Explode a batch of closed bundles into individual rows, each with its ``window_start``."""
    return closed_bundles.select("window_start", inline("rows"))
