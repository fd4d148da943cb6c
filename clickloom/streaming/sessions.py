"""Streaming sessionization, funnels and dwell time for shop clicks.

Order-dependent jobs store their state in keyed tables and run the batch operators on each
micro-batch. A per-key state function would route all clicks for a hot key through one Python task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    session_window,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.columns import is_true, one_if
from clickloom.functions.times import HOUR, period_start, seconds_between
from clickloom.operators.anchored import LENGTH_S, sessionize_counts_anchored
from clickloom.operators.joins import join_salted
from clickloom.operators.journeys import CART_FUNNEL, extend_funnels
from clickloom.operators.ordering import with_next
from clickloom.operators.runs import rank_products
from clickloom.operators.sessions import GAP_S, SESSION_KEYS, filter_complete_clicks
from clickloom.settings import sql_settings
from clickloom.sinks.connectors import Destination
from clickloom.sinks.keyed_table import CounterTable, KeyedTable, partition_by_hash
from clickloom.streaming.clock import DEFAULT_CLOCK, EventClock
from clickloom.streaming.intake import quarantine_rows, start_with_intake
from clickloom.streaming.run import StreamRun
from clickloom.workspace import Materializer, cached, keeping

CLOSED_SESSIONS_SCHEMA = (
    "user_id string, category string, session_start timestamp, last_event timestamp, "
    "event_count bigint, active_s bigint"
)

# Quarantine reason for a click older than the stored state for its user and category.
LATE = "late"

_KEY_COLUMNS = list(SESSION_KEYS)
_PRODUCT_COLUMNS = ["category", "product"]
_DWELL_SCHEMA = "category string, product string, total_s bigint"


def ranking_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current top products per category, ranked by dwell time."""
    return KeyedTable(
        spark, path, f"{_DWELL_SCHEMA}, product_rank int", _PRODUCT_COLUMNS
    )


def funnel_table(spark: SparkSession, path: str) -> CounterTable:
    """Return the per-category table of sessions at each funnel step and total seconds to cart."""
    counters_ddl = ", ".join(
        f"{name} bigint" for name in ("sessions", *CART_FUNNEL, "to_cart_s")
    )
    return CounterTable(spark, path, f"category string, {counters_ddl}", ["category"])


def start_gap_sessions(
    clicks: DataFrame,
    run: StreamRun,
    sessions: Destination,
    gap_s: int = GAP_S,
    clock: EventClock = DEFAULT_CLOCK,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Append each gap-based session once it closes, with timestamps truncated to seconds.

    Clicks have no arrival time, so ``clock`` validates them against the batch timestamp.
    """
    rejection_reason = clock.objection(unix_seconds("event_time"), current_timestamp())
    checked_df = filter_complete_clicks(clicks).withColumn("reason", rejection_reason)
    start_query = partial(
        _start_session_windows, sessions=sessions, gap_s=gap_s, clock=clock
    )
    return start_with_intake(
        checked_df, [*_KEY_COLUMNS, "event_time"], run, quarantine, start_query
    )


def _start_session_windows(
    clicks: DataFrame,
    run: StreamRun,
    sessions: Destination,
    gap_s: int,
    clock: EventClock,
) -> StreamingQuery:
    watermarked_df = clock.stamp(clicks, unix_seconds("event_time"), run)
    start_s = F.min(unix_seconds("event_time"))
    last_event_s = F.max(unix_seconds("event_time"))
    sessions_df = (
        watermarked_df.groupBy(
            session_window("clock", f"{gap_s} seconds"), *_KEY_COLUMNS
        )
        .agg(
            timestamp_seconds(start_s).alias("session_start"),
            timestamp_seconds(last_event_s).alias("last_event"),
            count("*").alias("event_count"),
            (last_event_s - start_s).alias("active_s"),
        )
        .drop("session_window")
    )
    # Merge sessions within each partition first, so a hot key shuffles only a few rows.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    with sql_settings(clicks.sparkSession, local_merge_conf):
        return run.append(sessions_df, "sessions", sessions)


def start_anchored_sessions(
    clicks: DataFrame,
    run: StreamRun,
    sessions: KeyedTable,
    length_s: int = LENGTH_S,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Upsert fixed-length sessions, including open ones, into a ``session_table``.

    Batches should arrive in event-time order. A click that precedes the start of its key's latest
    session could shift all later session starts, so it is quarantined as late. Only the latest
    session for each key in the batch is read from state.
    """
    path = f"{run.progress}/latest_sessions"
    schema = sessions.schema.toDDL()
    state_table = KeyedTable(
        clicks.sparkSession,
        path,
        schema,
        _KEY_COLUMNS,
        partition_by_hash(*_KEY_COLUMNS),
    )
    latest_session = F.max(struct("session_start", "last_event", "event_count")).alias(
        "newest"
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            state_table.lookup(batch_df, before=batch_id)
        ) as state_df, keeping() as materializer:
            on_time_df, late_df = _split_late_clicks(
                batch_df, state_df.select(*_KEY_COLUMNS, "session_start")
            )
            quarantine_rows(late_df, run, quarantine, batch_id)
            with cached(
                _extend_sessions(state_df, on_time_df, length_s, materializer)
            ) as updates_df:
                sessions.upsert(updates_df, batch_id)
                state_table.upsert(
                    updates_df.groupBy(*_KEY_COLUMNS)
                    .agg(latest_session)
                    .select("*", "newest.*"),
                    batch_id,
                )

    return [
        run.each_batch(
            filter_complete_clicks(clicks), "sessions", upsert_sessions, hold=True
        )
    ]


def start_product_dwell(
    clicks: DataFrame,
    run: StreamRun,
    ranking: KeyedTable,
    max_rank: int = 10,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Refresh the dwell time ranking after each batch. Batches should arrive in event-time order.

    A click's dwell time runs until the user's next click in the same category, so the latest click
    per user and category is stored in state for a later batch. An older click arriving after it
    would double-count dwell time and is quarantined as late.
    """
    spark = clicks.sparkSession
    order_columns = ["event_time", "product"]
    schema = "user_id string, category string, event_time timestamp, product string"
    state_table = KeyedTable(
        spark,
        f"{run.progress}/latest_clicks",
        schema,
        _KEY_COLUMNS,
        partition_by_hash(*_KEY_COLUMNS),
    )
    totals = CounterTable(
        spark, f"{run.progress}/viewing_time", _DWELL_SCHEMA, _PRODUCT_COLUMNS
    )

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        with cached(state_table.lookup(batch_df, before=batch_id)) as state_df:
            on_time_df, late_df = _split_late_clicks(
                batch_df, state_df.select(*_KEY_COLUMNS, "event_time")
            )
            quarantine_rows(late_df, run, quarantine, batch_id)
            click_counts_df = (
                state_df.union(on_time_df.select(*state_df.columns))
                .groupBy(*_KEY_COLUMNS, *order_columns)
                .count()
            )
            hour = period_start("event_time", HOUR)
            transitions_df = with_next(
                click_counts_df,
                _KEY_COLUMNS,
                order_columns,
                hour,
                ["event_time"],
                one_pass=True,
            )
            with cached(transitions_df):
                state_table.upsert(
                    transitions_df.filter(col("next").isNull()), batch_id
                )
                totals.upsert(_compute_dwell_time(transitions_df), batch_id)
        ranking.replace(
            rank_products(totals.read(), max_rank, longest_first=True), batch_id
        )

    return [
        run.each_batch(
            filter_complete_clicks(clicks, "product"),
            "dwell",
            update_ranking,
            hold=True,
        )
    ]


def start_session_funnel(
    clicks: DataFrame,
    run: StreamRun,
    funnel: CounterTable,
    gap_s: int = GAP_S,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Incrementally update a ``funnel_table``, including open sessions.

    State is one row per key for its latest session, regardless of session length. Each batch adds
    its deltas to the counters. Batches should arrive in event-time order: a click older than its
    key's latest click could reorder the funnel steps, so it is quarantined as late.
    """
    time_columns = [
        "first_event",
        "last_event",
        *CART_FUNNEL,
        *(f"last_{step}" for step in CART_FUNNEL),
    ]
    schema = ", ".join(
        [
            *(f"{key} string" for key in _KEY_COLUMNS),
            *(f"{name} timestamp" for name in time_columns),
        ]
    )
    path = f"{run.progress}/latest_funnels"
    state_table = KeyedTable(
        clicks.sparkSession,
        path,
        schema,
        _KEY_COLUMNS,
        partition_by_hash(*_KEY_COLUMNS),
    )
    latest_session = F.max(struct(*time_columns)).alias("newest")

    def update_funnel(batch_df: DataFrame, batch_id: int) -> None:
        with cached(state_table.lookup(batch_df, before=batch_id)) as state_df:
            on_time_df, late_df = _split_late_clicks(
                batch_df, state_df.select(*_KEY_COLUMNS, "last_event")
            )
            quarantine_rows(late_df, run, quarantine, batch_id)
            with cached(
                extend_funnels(state_df, on_time_df, gap_s=gap_s)
            ) as updates_df:
                funnel.upsert(_compute_funnel_deltas(state_df, updates_df), batch_id)
                state_table.upsert(
                    updates_df.groupBy(*_KEY_COLUMNS)
                    .agg(latest_session)
                    .select("*", "newest.*"),
                    batch_id,
                )

    return [
        run.each_batch(
            filter_complete_clicks(clicks), "funnel", update_funnel, hold=True
        )
    ]


def _split_late_clicks(
    clicks: DataFrame, cutoffs_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split clicks into on-time (at or after their key's cutoff time) and late.

    A click at or after the maximum cutoff cannot be late, so only earlier clicks are joined by key.
    """
    cutoffs_df = cutoffs_df.toDF(*_KEY_COLUMNS, "reached")
    may_be_late = is_true(col("event_time") < _get_overlap_end(clicks, cutoffs_df))
    joined_df = join_salted(
        clicks.filter(may_be_late), cutoffs_df, _KEY_COLUMNS, col("event_time"), "left"
    )
    is_late = is_true(col("event_time") < col("reached"))
    late_df = joined_df.filter(is_late).select(
        *clicks.columns, lit(LATE).alias("reason")
    )
    on_time_df = clicks.filter(~may_be_late).union(
        joined_df.filter(~is_late).select(*clicks.columns)
    )
    return on_time_df, late_df


def _get_overlap_end(clicks: DataFrame, cutoffs_df: DataFrame) -> Column:
    """Return the maximum cutoff time as a literal, or null if no click precedes it."""
    times_df = clicks.select("event_time").unionByName(
        cutoffs_df, allowMissingColumns=True
    )
    overlap_end = when(F.min("event_time") < F.max("reached"), F.max("reached"))
    # Collect as epoch microseconds because Python's datetime cannot represent years after 9999.
    [micros] = times_df.agg(unix_micros(overlap_end)).first()
    return timestamp_micros(lit(micros).cast("bigint"))


def _extend_sessions(
    state_df: DataFrame, clicks: DataFrame, length_s: int, materializer: Materializer
) -> DataFrame:
    event_counts_df = (
        state_df.select(
            *_KEY_COLUMNS, col("session_start").alias("event_time"), "event_count"
        )
        .union(state_df.select(*_KEY_COLUMNS, "last_event", lit(0)))
        .union(clicks.select(*_KEY_COLUMNS, "event_time", lit(1)))
    )
    return (
        sessionize_counts_anchored(
            event_counts_df, _KEY_COLUMNS, length_s, keep=materializer
        )
        .groupBy(*_KEY_COLUMNS, "session_start")
        .agg(
            F.max("event_time").alias("last_event"),
            F.sum("event_count").alias("event_count"),
        )
    )


def _compute_funnel_deltas(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the per-category change in funnel counters from ``before_df`` to ``after_df``."""
    measures = {
        "sessions": lit(1),
        **{step: one_if(col(step).isNotNull()) for step in CART_FUNNEL},
        "to_cart_s": coalesce(seconds_between("opened", "carted"), lit(0)),
    }
    additions_df, retractions_df = (
        sessions_df.select(
            "category", *[(sign * m).alias(name) for name, m in measures.items()]
        )
        for sessions_df, sign in ((after_df, 1), (before_df, -1))
    )
    return (
        additions_df.union(retractions_df)
        .groupBy("category")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def _compute_dwell_time(transitions_df: DataFrame) -> DataFrame:
    """Sum dwell seconds per product. A click followed only by a duplicate is included as zero."""
    dwell_s = coalesce(seconds_between("event_time", "next.event_time"), lit(0))
    return (
        transitions_df.filter(col("next").isNotNull() | (col("count") > 1))
        .groupBy(*_PRODUCT_COLUMNS)
        .agg(F.sum(dwell_s).alias("total_s"))
    )
