"""Order-dependent operations that avoid shuffling an entire key or table to a single task."""

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    get,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    split,
    struct,
    unix_seconds,
    when,
)

from clickloom.functions.columns import ColumnOrName, as_column, floor_to
from clickloom.functions.times import HOUR, seconds_between
from clickloom.settings import shuffle_partitions
from clickloom.workspace import checkpoint, materialize


def with_previous_click(
    clicks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback_s: int,
    bucket_s: int = HOUR,
) -> DataFrame:
    """Add ``previous``: the ``order`` columns of the key's preceding click within ``lookback_s``.

    ``order`` must start with ``event_time``. Each time bucket is sorted independently, together
    with the clicks from the end of the previous bucket that fall within the lookback.
    """
    epoch_s = unix_seconds("event_time")
    width_s = max(bucket_s, lookback_s)
    buckets = sequence(floor_to(epoch_s, width_s), epoch_s + lookback_s, lit(width_s))
    bucket_window = Window.partitionBy("_stretch", *keys).orderBy(*order)
    within_lookback = seconds_between("previous.event_time", "event_time") <= lookback_s
    return (
        clicks.withColumn("_stretch", explode_outer(buckets))
        .withColumn("previous", lag(struct(*order)).over(bucket_window))
        .filter(epoch_s >= col("_stretch"))
        .withColumn("previous", when(within_lookback, col("previous")))
        .drop("_stretch")
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: ColumnOrName,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: the ``columns`` of the key's preceding row, with no lookback limit.

    ``stretch`` splits each key's ordered rows into contiguous buckets, such as hours. The lag is
    computed per bucket; only each bucket's first and last rows are then shuffled by key. Rows
    must be unique on ``keys`` and ``order``.
    """
    return _with_adjacent_row(rows, keys, order, stretch, columns, "previous", 1)


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: ColumnOrName,
    columns: Sequence[str],
    one_pass: bool = False,
) -> DataFrame:
    """Add ``next``: like :func:`with_previous`, but for the following row.

    A bucket's interior rows skip the final shuffle, which requires reading the previous shuffle
    twice. Downstream of a cached table Spark would recompute ``rows`` for that, so set ``one_pass``
    there: interior rows then go through the final shuffle too, still partitioned by bucket.
    """
    return _with_adjacent_row(rows, keys, order, stretch, columns, "next", -1, one_pass)


def with_range_no(
    rows: DataFrame, order: Sequence[ColumnOrName], folder: str | None = None
) -> DataFrame:
    """Range-partition by ``order`` into roughly equal parts and add their ID as ``range_no``.

    Spark samples the range boundaries, so the result is materialized, in ``folder`` if given, to
    keep them stable. Use this when time buckets may not split the data, as in a one-second burst.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "range_no", spark_partition_id()
    )
    return materialize(partitioned, folder)


def repartition_by_range(df: DataFrame) -> DataFrame:
    """Use ``range_no`` as the partition ID; hashing it would give some tasks several ranges."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "range_no")


def with_row_no(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally and add a consecutive ``row_no`` starting at 1. The result stays sorted."""
    ranked = checkpoint(
        rows.orderBy(*order).withColumns(
            {"range_no": spark_partition_id(), "row_no": monotonically_increasing_id()}
        )
    )
    range_stats = _collect_range_stats(
        ranked, count("*").alias("size"), F.min("row_no").alias("first_id")
    )
    first_row_nos = accumulate((stats["size"] for stats in range_stats), initial=1)
    offsets = {
        stats["range_no"]: first_row_no - stats["first_id"]
        for stats, first_row_no in zip(range_stats, first_row_nos, strict=False)
    }
    return ranked.withColumn("row_no", col("row_no") + _lookup_by_range(offsets)).drop(
        "range_no"
    )


def with_max_before(
    rows: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the max of ``value_col`` (a non-null integer) over all preceding rows."""
    partitioned, in_range, in_earlier_ranges = _prefix_aggregate(
        rows, order, F.max(value_col), max
    )
    return partitioned.withColumn(
        output_col, greatest(in_range, in_earlier_ranges)
    ).drop("range_no")


def with_sum_before(
    rows: DataFrame,
    order: Sequence[str],
    value_col: str,
    output_col: str,
    folder: str | None = None,
) -> DataFrame:
    """Add ``output_col``: the sum of ``value_col`` (a non-null integer) over all preceding rows."""
    partitioned, *partial_sums = _prefix_aggregate(
        rows, order, F.sum(value_col), operator.add, folder
    )
    in_range, in_earlier_ranges = (
        coalesce(partial_sum, lit(0)) for partial_sum in partial_sums
    )
    return partitioned.withColumn(output_col, in_range + in_earlier_ranges).drop(
        "range_no"
    )


def _with_adjacent_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    stretch: ColumnOrName,
    columns: Sequence[str],
    output_col: str,
    offset: int,
    one_pass: bool = False,
) -> DataFrame:
    bucket_window = Window.partitionBy("_stretch", *keys).orderBy(*order)
    adjacent_row = lag(struct(*columns), offset)
    bucketed = rows.withColumn("_stretch", as_column(stretch)).withColumns(
        {
            output_col: adjacent_row.over(bucket_window),
            "_far_edge": lag(lit(False), -offset, True).over(bucket_window),
        }
    )
    is_boundary = col(output_col).isNull() | col("_far_edge")

    def fill_across_buckets(df: DataFrame, *partition_cols: Column) -> DataFrame:
        key_window = Window.partitionBy(*partition_cols, *keys).orderBy(*order)
        return df.withColumn(
            output_col, coalesce(output_col, adjacent_row.over(key_window))
        )

    if one_pass:
        filled = fill_across_buckets(bucketed, when(~is_boundary, col("_stretch")))
    else:
        filled = bucketed.filter(~is_boundary).unionByName(
            fill_across_buckets(bucketed.filter(is_boundary))
        )
    return filled.drop("_stretch", "_far_edge")


def _prefix_aggregate(
    rows: DataFrame,
    order: Sequence[str],
    aggregate: Column,
    combine: Callable[[int, int], int],
    folder: str | None = None,
) -> tuple[DataFrame, Column, Column]:
    """Return the range-partitioned rows and two partial prefix aggregates.

    The first covers the preceding rows in the same range; the second covers all earlier ranges.
    """
    partitioned = with_range_no(rows, order, folder)
    range_stats = _collect_range_stats(partitioned, aggregate.alias("value"))
    cumulative = accumulate((stats["value"] for stats in range_stats), combine)
    prefixes = {
        stats["range_no"]: value
        for stats, value in zip(range_stats[1:], cumulative, strict=False)
    }
    preceding_window = (
        Window.partitionBy("range_no")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_range(partitioned),
        aggregate.over(preceding_window),
        _lookup_by_range(prefixes),
    )


def _collect_range_stats(df: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one summary row per range, in order. There is at most one per shuffle partition."""
    summaries = df.groupBy("range_no").agg(*aggregates).collect()
    return sorted(summaries, key=lambda summary: summary["range_no"])


def _lookup_by_range(values: dict[int, int]) -> Column:
    """Look up each row's ``range_no`` in ``values``, returning null if it is absent."""
    # A string literal needs one JVM call, whereas a list would need several per range.
    serialized = ",".join(
        str(values.get(range_no)) for range_no in range(max(values, default=0) + 1)
    )
    return get(split(lit(serialized), ",").try_cast("array<bigint>"), "range_no")
