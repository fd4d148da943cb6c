"""Gap-based sessionization: a new session starts after more than ``gap_s`` seconds of inactivity.

Clicks in the same ``gap_s``-wide time *slot* always share a session, so they are pre-aggregated per
slot (map-side, before the shuffle) and session boundaries are found between slots. With the default
gap, the window step sorts at most 288 rows per key per day, regardless of click volume.

Timestamps are truncated to whole seconds before taking differences. Null keys are grouped together,
and a key's clicks with a null timestamp form one extra session that sorts first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead

from clickloom.functions.columns import is_true, one_if, repeat_rows
from clickloom.functions.times import period_start, seconds_between
from clickloom.operators.joins import join_null_safe

GAP_S = 300
SESSION_KEYS = ("user_id", "category")
# The columns that identify a slot and a session.
SLOT_KEYS = ("slot", *SESSION_KEYS)
SESSION_ID_KEYS = (*SESSION_KEYS, "session_id")


def filter_complete_clicks(clicks: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop clicks with a null user, category or timestamp, or a null in any of ``extra_cols``."""
    for col_name in (*SESSION_KEYS, "event_time", *extra_cols):
        clicks = clicks.filter(col(col_name).isNotNull())
    return clicks


def time_slot(gap_s: int = GAP_S) -> Column:
    """Return the start of the time slot containing ``event_time``."""
    return period_start("event_time", max(gap_s, 1))


def aggregate_click_slots(
    clicks: DataFrame,
    *measures: Column,
    keys: Sequence[str] = SESSION_KEYS,
    gap_s: int = GAP_S
) -> DataFrame:
    """Aggregate clicks into one span per key and slot.

    Each span has ``first_event``, ``last_event``, ``event_count`` and any extra ``measures``.
    """
    return clicks.groupBy(*keys, time_slot(gap_s).alias("slot")).agg(
        *span_aggregates(), *measures
    )


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions for a span's first event, last event and event count."""
    return [
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        count("*").alias("event_count"),
    ]


def assign_span_session_ids(
    spans: DataFrame, keys: Sequence[str] = SESSION_KEYS, gap_s: int | Column = GAP_S
) -> DataFrame:
    """Add a ``session_id`` to each span, numbered from 0 per key.

    Spans may overlap, but must not contain a gap longer than ``gap_s``.
    """
    window = Window.partitionBy(*keys).orderBy("first_event")
    max_prior_end = F.max("last_event").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = ~is_true(seconds_between(max_prior_end, "first_event") <= gap_s)
    return (
        spans.withColumn("_opens", one_if(is_start))
        .withColumn("session_id", F.sum("_opens").over(window) - 1)
        .drop("_opens")
    )


def aggregate_session_spans(
    spans: DataFrame, *measures: Column, keys: Sequence[str] = SESSION_KEYS
) -> DataFrame:
    """Aggregate spans by key and ``session_id`` into time bounds, event count and ``active_s``."""
    return (
        spans.groupBy(*keys, "session_id")
        .agg(
            F.min("first_event").alias("session_start"),
            F.max("last_event").alias("last_event"),
            F.sum("event_count").alias("event_count"),
            *measures,
        )
        .withColumn("active_s", seconds_between("session_start", "last_event"))
    )


def summarize_sessions(
    clicks: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap_s: int = GAP_S,
    include_idle: bool = True,
) -> DataFrame:
    """Return one row per session with its active time, ``session_end`` and ``duration_s``.

    With ``include_idle``, a session ends when the next one for its key starts, and only the final
    session ends at its last click. Otherwise, every session ends at its last click.
    """
    slots = assign_span_session_ids(
        aggregate_click_slots(clicks, keys=keys, gap_s=gap_s), keys, gap_s
    )
    end = col("last_event")
    if include_idle:
        window = Window.partitionBy(*keys).orderBy("session_id")
        end = coalesce(lead("session_start").over(window), end)
    return (
        aggregate_session_spans(slots, keys=keys)
        .withColumn("session_end", end)
        .withColumn("duration_s", seconds_between("session_start", "session_end"))
    )


def assign_sessions(
    clicks: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    gap_s: int = GAP_S,
    include_idle: bool = True,
) -> DataFrame:
    """Add ``session_id``, ``session_start`` and ``session_end`` to every click.

    ``session_end`` is defined as in :func:`summarize_sessions`. Each click joins exactly one slot,
    which spreads hot keys across partitions. Duplicate clicks are collapsed before the join and
    restored afterwards.
    """
    slots = assign_span_session_ids(
        aggregate_click_slots(clicks, keys=keys, gap_s=gap_s), keys, gap_s
    )
    span_end = col("last_event")
    if include_idle:
        key_window = Window.partitionBy(*keys).orderBy("first_event")
        span_end = coalesce(lead("first_event").over(key_window), span_end)
    session_window = Window.partitionBy(*keys, "session_id")
    bounds = slots.withColumn("reach", span_end).select(
        *keys,
        "slot",
        "session_id",
        F.min("first_event").over(session_window).alias("session_start"),
        F.max("reach").over(session_window).alias("session_end"),
    )
    distinct_clicks = clicks.groupBy(*clicks.columns).agg(count("*").alias("_copies"))
    clicks_with_slot = distinct_clicks.withColumn("slot", time_slot(gap_s))
    joined = join_null_safe(clicks_with_slot, bounds, ["slot", *keys], "left")
    return repeat_rows(joined, col("_copies"), "_copy").drop("slot", "_copies", "_copy")


def extend_sessions(
    sessions: DataFrame, clicks: DataFrame, gap_s: int = GAP_S
) -> DataFrame:
    """Incrementally merge new ``clicks`` into already summarized ``sessions``.

    A late-arriving click can extend a session at either end or merge two sessions. Previously
    processed clicks are not needed.
    """
    spans = sessions.select(
        *SESSION_KEYS,
        col("session_start").alias("first_event"),
        "last_event",
        "event_count",
    ).unionByName(aggregate_click_slots(clicks, gap_s=gap_s).drop("slot"))
    return aggregate_session_spans(assign_span_session_ids(spans, gap_s=gap_s))
