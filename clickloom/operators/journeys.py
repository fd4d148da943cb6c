"""User journey analysis: cross-category visits and the add-to-cart funnel.

All functions expect clicks with a user, a category and a time (see ``filter_complete_clicks``).
Clicks are deduplicated before sorting and are only sorted within time buckets, so neither a highly
active user nor a heavily duplicated row is concentrated in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    first,
    lit,
    struct,
    when,
)

from clickloom.functions.times import seconds_between
from clickloom.operators.ordering import with_previous_click
from clickloom.operators.sessions import (
    GAP_S,
    SESSION_ID_KEYS,
    SESSION_KEYS,
    SLOT_KEYS,
    aggregate_click_slots,
    assign_span_session_ids,
    time_slot,
    span_aggregates,
    aggregate_session_spans,
)

ADD_TO_CART = "add to cart"
# Maps each purchase funnel step's report column to the event type that completes the step.
CART_FUNNEL = {
    "opened": "open details",
    "checked": "check stock",
    "carted": ADD_TO_CART,
}


def summarize_visits(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Return one row per visit (a cross-category session) with its entry, exit and switch count."""
    order = ["event_time", "category"]
    deduplicated = clicks.groupBy("user_id", *order).agg(count("*").alias("copies"))
    steps = with_previous_click(deduplicated, ["user_id"], order, gap_s)
    is_switch = col("previous.category") != col("category")
    spans = aggregate_click_slots(
        steps,
        F.sum("copies").alias("clicks"),
        count_if(is_switch).alias("switches"),
        gap_s=gap_s,
    )
    visits = aggregate_session_spans(
        assign_span_session_ids(
            spans.withColumn("event_count", col("clicks")), ["user_id"], gap_s
        ),
        F.min(struct("first_event", "category"))["category"].alias("entry_category"),
        F.max(struct("last_event", "category"))["category"].alias("exit_category"),
        count_distinct("category").alias("categories"),
        F.sum("switches").alias("switches"),
        keys=["user_id"],
    )
    return visits.select(
        "user_id",
        col("session_start").alias("visit_start"),
        col("last_event").alias("visit_end"),
        "entry_category",
        "exit_category",
        "event_count",
        "categories",
        "switches",
    )


def funnel_times(
    clicks: DataFrame, steps: Mapping[str, str] = CART_FUNNEL, gap_s: int = GAP_S
) -> DataFrame:
    """Return the time at which each session reached each funnel step.

    A step is reached by the earliest matching click at or after the previous step. Slots are
    aggregated independently of earlier session progress, so each computes candidate times for
    every possible entry step. These few candidates per slot are then resolved per session.
    """
    step_times = _resolve_step_times(
        _aggregate_funnel_slots(clicks, steps, gap_s), list(steps), gap_s
    )
    return step_times.select(*SESSION_ID_KEYS, *steps).distinct()


def extend_funnels(
    latest_sessions: DataFrame,
    clicks: DataFrame,
    steps: Mapping[str, str] = CART_FUNNEL,
    gap_s: int = GAP_S,
) -> DataFrame:
    """Merge new ``clicks`` with each key's latest session and return the resulting sessions.

    A session has ``first_event``, ``last_event`` and, per step, the time it was reached and
    ``last_<step>``, the latest matching click. That click may still count if a click for the
    previous step arrives with the same timestamp. No click may predate its key's ``last_event``.
    """
    prior_spans = latest_sessions.withColumns(
        {name: array(name, f"last_{name}") for name in steps}
    )
    spans = (
        _aggregate_funnel_slots(clicks, steps, gap_s)
        .select(prior_spans.columns)
        .union(prior_spans)
    )
    last_time_aggs = [
        F.max(f"last_{name}").alias(f"last_{name}") for name in ("event", *steps)
    ]
    return (
        _resolve_step_times(spans, list(steps), gap_s)
        .groupBy(*SESSION_ID_KEYS, *steps)
        .agg(F.min("first_event").alias("first_event"), *last_time_aggs)
    )


def cart_funnel(clicks: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Return session counts per ``CART_FUNNEL`` step and the mean time to cart, by category."""
    return (
        funnel_times(clicks, CART_FUNNEL, gap_s)
        .groupBy("category")
        .agg(
            count("*").alias("sessions"),
            *[count(step).alias(step) for step in CART_FUNNEL],
            avg(seconds_between("opened", "carted")).alias("avg_to_cart_s"),
        )
    )


def _aggregate_funnel_slots(
    clicks: DataFrame, steps: Mapping[str, str], gap_s: int
) -> DataFrame:
    """Return one span per slot, with an array of candidate times for each step."""
    step_names = list(steps)
    event_time = col("event_time")
    event_type = col("event_type")
    slotted = (
        clicks.select(*SESSION_KEYS, "event_time", "event_type")
        .distinct()
        .withColumn("slot", time_slot(gap_s))
    )
    slot_window = Window.partitionBy(*SLOT_KEYS)
    for index, name in enumerate(step_names):
        is_step = event_type == steps[name]
        conditions = [
            event_time >= col(step_names[index - 1])[entry] for entry in range(index)
        ] + [lit(True)]
        slotted = slotted.withColumn(
            name,
            array(
                *[
                    F.min(when(is_step & cond, event_time)).over(slot_window)
                    for cond in conditions
                ]
            ),
        )
    return slotted.groupBy(*SLOT_KEYS).agg(
        *span_aggregates(),
        *[first(name).alias(name) for name in step_names],
        *[
            F.max(when(event_type == steps[name], event_time)).alias(f"last_{name}")
            for name in step_names
        ],
    )


def _resolve_step_times(
    spans: DataFrame, step_names: list[str], gap_s: int
) -> DataFrame:
    """Assign session IDs to spans and resolve each step's candidates to one time per session."""
    sessionized = assign_span_session_ids(spans, gap_s=gap_s)
    session_window = Window.partitionBy(*SESSION_ID_KEYS)
    for name, previous in zip(step_names, ["first_event", *step_names], strict=False):
        sessionized = sessionized.withColumn(
            name, F.min(_earliest_at_or_after(name, previous)).over(session_window)
        )
    return sessionized


def _earliest_at_or_after(candidates_col: str, lower_bound_col: str) -> Column:
    return array_min(
        F.filter(candidates_col, lambda time: time >= col(lower_bound_col))
    )
