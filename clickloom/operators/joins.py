"""Null-safe, salted and as-of join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from clickloom.functions.columns import floor_to
from clickloom.functions.times import DAY
from clickloom.settings import shuffle_partitions


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The key columns come from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed ``df`` to ``lookup`` using salted, null-safe join keys.

    Each key's rows are distributed across all partitions by the hash of ``salt_by``. A ``lookup``
    row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    ``df`` is read twice and should be cheap to compute.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    salted_lookup = join_null_safe(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return join_null_safe(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def build_daily_timeline(
    facts: DataFrame, key: str, time_col: str, value_col: str, ttl_s: int
) -> DataFrame:
    """Bucket ``facts`` by day for :func:`join_as_of`.

    ``facts`` has one row per key and epoch second. A fact is valid until the next one for its key,
    for at most ``ttl_s`` seconds, and is replicated to every day on which it is valid.
    """
    valid_from = col(time_col)
    # Only a day's last fact can carry forward, so only those are shuffled to one task per key.
    daily_latest = facts.groupBy(key, floor_to(valid_from, DAY).alias("_day")).agg(
        F.max(struct(valid_from, value_col)).alias("_last")
    )
    next_day = lead("_day").over(Window.partitionBy(key).orderBy("_day"))
    forward_filled = (
        daily_latest.withColumn(
            "_until", least(next_day, floor_to(col("_last")[time_col] + ttl_s, DAY))
        )
        .filter(col("_until") > col("_day"))
        .select(
            key,
            "_last.*",
            explode(sequence(col("_day") + DAY, "_until", lit(DAY))).alias("_day"),
        )
    )
    same_day = facts.select(
        key, time_col, value_col, floor_to(valid_from, DAY).alias("_day")
    )
    fact = struct((valid_from + ttl_s).alias("until"), col(value_col).alias("value"))
    return same_day.unionByName(forward_filled).select(
        key, "_day", valid_from.alias("_since"), fact.alias("_fact")
    )


def join_as_of(
    df: DataFrame, timeline: DataFrame, key: str, time_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the value in effect for each row's key at its epoch second, or null.

    Rows and facts are merged in time order per key and day, so each row matches at most one fact.
    Pre-aggregate ``df`` by key and second so that a task processes at most two rows per second.
    """
    running_window = (
        Window.partitionBy(key, "_day")
        .orderBy(time_col, col("_fact").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_day", floor_to(time_col, DAY))
        .unionByName(
            timeline.withColumnRenamed("_since", time_col), allowMissingColumns=True
        )
        .withColumn("_latest", last("_fact", ignorenulls=True).over(running_window))
        .filter(col("_fact").isNull())
        .select(
            *df.columns,
            when(col(time_col) <= col("_latest.until"), col("_latest.value")).alias(
                output_col
            ),
        )
    )
