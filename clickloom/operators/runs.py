"""Product runs (a user's consecutive clicks on one product) and rankings by run duration.

Within each user and category, clicks are ordered by time and then by product. A run starts at the
first click, after a click with a null product, or when the product changes. A null-product click
(counted in ``blanks``) therefore closes the current run.

To limit skew from high-volume users, partial runs (``piece``) are first computed within each hour.
One summary row per hour then determines which of them continue across hour boundaries. If a single
user's hour is still too large for one task, pass a shorter ``stretch_s``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    greatest,
    inline_outer,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from clickloom.functions.columns import is_true, one_if, repeat_rows, sum_if
from clickloom.functions.times import HOUR, period_start, seconds_between
from clickloom.operators.sessions import SESSION_KEYS

# ``key`` wraps the user and category in a struct, which makes joins on it null-safe.
_KEY_HOUR = ["hour", "key"]


def build_product_runs(clicks: DataFrame, stretch_s: int = HOUR) -> DataFrame:
    """Return one row per run, numbered from 0 within each user and category.

    A run ends when the next starts. The last run ends at its last click, or has a null end if that
    is its only click. ``ends_blank`` is true if a run's last click has a null product. Clicks with
    a null timestamp are ignored.
    """
    # Repartition once so the hourly aggregation and the join back to it share a shuffle.
    partials = _hourly_partial_runs(clicks, stretch_s).repartition(*_KEY_HOUR)
    runs = _expand_null_product_runs(
        _merge_partial_runs(partials, _link_hour_boundaries(partials))
    )
    end = coalesce("next_start", when(col("event_count") > 1, col("last_event")))
    return runs.select(
        "key.*",
        "run_no",
        "product",
        "run_start",
        end.alias("run_end"),
        seconds_between("run_start", end).alias("duration_s"),
        "event_count",
        (col("blanks") > 0).alias("ends_blank"),
    )


def rank_products(totals: DataFrame, max_rank: int, longest_first: bool) -> DataFrame:
    """Add ``product_rank`` by ``total_s`` per category and keep ranks up to ``max_rank``.

    Ties share a rank and are all kept. Null totals sort as the smallest value.
    """
    order = desc_nulls_last("total_s") if longest_first else asc_nulls_first("total_s")
    rank = F.rank().over(Window.partitionBy("category").orderBy(order))
    return totals.withColumn("product_rank", rank).filter(
        col("product_rank") <= max_rank
    )


def shortest_viewed_products(
    clicks: DataFrame, max_rank: int = 9, stretch_s: int = HOUR
) -> DataFrame:
    """Return the products with the lowest total run duration in each category.

    The null product is ranked too: every run containing a null-product click adds to its total.
    """
    product_entry = when(col("product").isNotNull(), struct("product", "duration_s"))
    null_entry = struct(lit(None).alias("product"), col("blank_s").alias("duration_s"))
    attributions = array(product_entry, when(col("blanks") > 0, null_entry))
    totals = (
        _run_durations(clicks, stretch_s)
        .select("category", inline_outer(array_compact(attributions)))
        .groupBy("category", "product")
        .agg(F.sum("duration_s").alias("total_s"))
    )
    return rank_products(totals, max_rank, longest_first=False)


def longest_viewed_products(
    clicks: DataFrame, max_rank: int = 10, stretch_s: int = HOUR
) -> DataFrame:
    """Return each category's top products by total run duration, with run and user counts."""
    totals = (
        _run_durations(clicks, stretch_s)
        .dropna(subset=["category", "product", "duration_s"])
        .groupBy("category", "product")
        .agg(
            F.sum("duration_s").alias("total_s"),
            count("*").alias("runs"),
            count_distinct("user_id").alias("users"),
        )
    )
    return rank_products(totals, max_rank, longest_first=True)


def _continues_run(prev_product: Column, product: Column) -> Column:
    return is_true(coalesce(product, prev_product) == prev_product)


def _run_count(null_count_col: str) -> Column:
    """Count the runs in a partial run: one, plus one per duplicate closing null-product click.

    Each duplicate follows a null-product click, so it starts a new run.
    """
    return greatest(null_count_col, lit(1))


def _hourly_partial_runs(clicks: DataFrame, stretch_s: int) -> DataFrame:
    """Collapse duplicate clicks, then compute runs independently within each hour."""
    keys = ["hour", *SESSION_KEYS]
    click_window = Window.partitionBy(*keys).orderBy("event_time", "product")
    running_window = click_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hour_window = Window.partitionBy(*keys).orderBy("piece_no")
    is_null_product = col("product").isNull()
    partial_run = struct(
        (F.sum(_run_count("blanks")).over(hour_window) - _run_count("blanks")).alias(
            "runs_before"
        ),
        lead("run_start").over(hour_window).alias("next_start"),
        col("run_product").alias("product"),
        "run_start",
        "last_event",
        "event_count",
        "blanks",
    )
    return (
        clicks.filter(col("event_time").isNotNull())
        .groupBy(*SESSION_KEYS, "event_time", "product")
        .agg(count("*").alias("copies"))
        .withColumn("hour", period_start("event_time", stretch_s))
        .withColumn("before", lag("product").over(click_window))
        .withColumn("opens", one_if(~_continues_run(col("before"), col("product"))))
        .withColumn("piece_no", F.sum("opens").over(running_window))
        .groupBy(*keys, "piece_no", coalesce("product", "before").alias("run_product"))
        .agg(
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("last_event"),
            F.sum(when(is_null_product, 1).otherwise(col("copies"))).alias(
                "event_count"
            ),
            sum_if(is_null_product, "copies").alias("blanks"),
        )
        .select("hour", struct(*SESSION_KEYS).alias("key"), partial_run.alias("piece"))
    )


def _run_durations(clicks: DataFrame, stretch_s: int) -> DataFrame:
    """Compute ``duration_s`` per run, and ``blank_s``, which adds its duplicate null-product runs.

    Run numbers are not needed here, so only each hour's first and last partial runs go into the
    shared window partition for their key.
    """
    is_first_in_hour = col("runs_before") == 0
    is_interior = ~is_first_in_hour & col("next_start").isNotNull()
    window = Window.partitionBy("key", "inner_hour").orderBy("hour", "runs_before")
    open_product = lag(when(col("blanks") == 0, col("product"))).over(window)
    is_continuation = is_first_in_hour & _continues_run(open_product, col("product"))
    has_duplicate_nulls = col("blanks") > 1
    has_duration = has_duplicate_nulls | (col("event_count") > 1)
    end = coalesce("next_start", when(has_duration, col("last_event")))
    product_end = when(has_duplicate_nulls, col("last_event")).otherwise(end)
    return (
        _hourly_partial_runs(clicks, stretch_s)
        .select("hour", "key", "piece.*")
        .withColumn("inner_hour", when(is_interior, col("hour")))
        .withColumns(
            {
                "opens": one_if(~is_continuation),
                "run_product": when(is_continuation, open_product).otherwise(
                    col("product")
                ),
                "following": coalesce("next_start", lead("run_start").over(window)),
            }
        )
        .withColumn("run", F.sum("opens").over(window))
        .groupBy("key", "inner_hour", "run", "run_product")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("last_event").alias("last_event"),
            max_by("following", "hour").alias("next_start"),
            F.sum("event_count").alias("event_count"),
            F.sum("blanks").alias("blanks"),
        )
        .select(
            "key.*",
            col("run_product").alias("product"),
            "blanks",
            seconds_between("run_start", product_end).alias("duration_s"),
            seconds_between("run_start", end).alias("blank_s"),
        )
    )


def _link_hour_boundaries(partials: DataFrame) -> DataFrame:
    """Summarize how runs cross hour boundaries, with one row per key and hour.

    Each row holds the run ``carried`` over from earlier hours, the hour's first run number, the
    start of the next hour's first partial run, and whether the last run continues into it.
    """
    window = Window.partitionBy("key").orderBy("hour")
    prior_hours = window.rowsBetween(Window.unboundedPreceding, -1)
    open_product = lag(when(col("tail.blanks") == 0, col("tail.product"))).over(window)
    hourly_summary = (
        partials.groupBy(*_KEY_HOUR)
        .agg(F.min("piece").alias("head"), F.max("piece").alias("tail"))
        .withColumns(
            {
                "open_product": open_product,
                "tail_events": coalesce(
                    F.sum("tail.event_count").over(prior_hours), lit(0)
                ),
            }
        )
        .withColumn("joined", _continues_run(col("open_product"), col("head.product")))
    )
    is_continuation = col("joined")
    n_runs = col("tail.runs_before") + _run_count("tail.blanks")
    # A run can span entire hours, so its origin is the most recent tail that started a new run.
    is_new = ~is_continuation | (col("tail.runs_before") > 0)
    origin = last(
        when(is_new, struct("tail.run_start", "tail_events")), ignorenulls=True
    )
    carried = struct(
        col("open_product").alias("product"),
        "origin.run_start",
        (col("tail_events") - col("origin.tail_events")).alias("event_count"),
    )
    return hourly_summary.withColumn("origin", origin.over(prior_hours)).select(
        *_KEY_HOUR,
        when(is_continuation, carried).alias("carried"),
        (F.sum(n_runs - one_if(is_continuation)).over(window) - n_runs).alias(
            "first_run_no"
        ),
        lead("head.run_start").over(window).alias("next_hour_start"),
        lead(is_continuation, default=False).over(window).alias("goes_on"),
    )


def _merge_partial_runs(partials: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Keep the last partial run of each run and merge in the state carried from earlier hours."""
    carried = when(col("piece.runs_before") == 0, col("carried"))
    carried_events = coalesce(carried["event_count"], lit(0))
    return (
        partials.join(boundaries, _KEY_HOUR, "left")
        .filter(col("piece.next_start").isNotNull() | ~col("goes_on"))
        .select(
            "key",
            (col("first_run_no") + col("piece.runs_before")).alias("run_no"),
            coalesce(carried["product"], "piece.product").alias("product"),
            coalesce(carried["run_start"], "piece.run_start").alias("run_start"),
            coalesce("piece.next_start", "next_hour_start").alias("next_start"),
            (carried_events + col("piece.event_count")).alias("event_count"),
            "piece.last_event",
            "piece.blanks",
        )
    )


def _expand_null_product_runs(runs: DataFrame) -> DataFrame:
    """Add a run for each duplicate null-product click, as counted by :func:`_run_count`."""
    index = col("repeat")
    last_index = _run_count("blanks") - 1
    last_event = col("last_event")
    return repeat_rows(runs, _run_count("blanks"), "repeat").withColumns(
        {
            "run_no": col("run_no") + index,
            "product": when(index == 0, col("product")),
            "run_start": when(index == 0, col("run_start")).otherwise(last_event),
            "event_count": when(index == 0, col("event_count")).otherwise(1),
            "next_start": when(index == last_index, col("next_start")).otherwise(
                last_event
            ),
        }
    )
