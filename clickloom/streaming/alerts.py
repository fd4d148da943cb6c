"""Streaming jobs that emit an alert for each IP address and window that violates a bot rule.

Write times come from the micro-batch timestamp, which Spark stores in the checkpoint. A retried
batch therefore produces identical rows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    unix_millis,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.addresses import legacy_alert_id
from clickloom.functions.columns import floor_to, with_column_once
from clickloom.functions.rules import DEFAULT_RULES, WHOLE_RATIO_RULES, BotRules
from clickloom.functions.times import MINUTE, to_seconds
from clickloom.operators.activity import (
    count_by_category,
    filter_alerts,
    roll_up_categories,
)
from clickloom.operators.messages import (
    EVENT_COLUMNS,
    decode_events,
    require_fields,
    validate_event_time,
    unquoted_payload,
)
from clickloom.sinks.connectors import Destination
from clickloom.streaming.clock import DEFAULT_CLOCK, EventClock
from clickloom.streaming.intake import start_with_intake
from clickloom.streaming.run import StreamRun
from clickloom.streaming.windows import (
    aggregate_arrival_minutes,
    collect_pane_bundles,
    aggregate_windows,
    count_panes,
    start_on_valid_events,
    total_panes,
)

SLIDE_S = 15

TIMED_ALERTS = "ip string, window_start bigint, problem string, ts bigint, id bigint"
COUNTED_ALERTS = "ip string, window_start bigint, problem string, calls bigint"


def start_event_time_alerts(
    messages: DataFrame,
    run: StreamRun,
    alerts: Destination,
    quarantine: Destination,
    rules: BotRules = DEFAULT_RULES,
    clock: EventClock = DEFAULT_CLOCK,
    time_unit: str = "s",
    exact: bool = True,
) -> list[StreamingQuery]:
    """Apply the bot rules per IP address and event-time minute, keeping partially parsed events.

    Messages without a valid event time are quarantined before they can advance the watermark.
    ``ts`` is the write time in seconds and ``id`` is the IP address's digits plus ``ts``.
    """

    def build_alerts(events: DataFrame) -> DataFrame:
        watermarked = clock.stamp(events, to_seconds("unix_time", time_unit), run)
        write_time = unix_seconds(current_timestamp()).alias("ts")
        return (
            filter_alerts(aggregate_windows(watermarked, clock, exact=exact), rules)
            .select("ip", "window_start", "problem", write_time)
            .withColumn("id", legacy_alert_id("ip", "ts"))
        )

    decoded = validate_event_time(decode_events(messages), time_unit)
    return _start(decoded, EVENT_COLUMNS, run, build_alerts, alerts, quarantine)


def start_redelivery_safe_alerts(
    messages: DataFrame,
    run: StreamRun,
    alerts: Destination,
    quarantine: Destination,
    rules: BotRules = DEFAULT_RULES,
    clock: EventClock = DEFAULT_CLOCK,
) -> list[StreamingQuery]:
    """Apply the bot rules to complete events per event-time minute, deduplicating broker records.

    A duplicate has the same event time as its original, so it either matches the deduplication
    state or falls behind the watermark. State holds only the records within the allowed lateness.
    """
    dedup_keys = ["partition_no", "offset_no"]

    def build_alerts(events: DataFrame) -> DataFrame:
        watermarked = clock.stamp(events, "unix_time", run)
        return _select_alert_counts(
            aggregate_windows(
                watermarked.dropDuplicates([*dedup_keys, "clock"]), clock
            ),
            rules,
        )

    decoded = validate_event_time(require_fields(decode_events(messages)), "s")
    return _start(
        decoded,
        [*dedup_keys, *EVENT_COLUMNS],
        run,
        build_alerts,
        alerts,
        quarantine,
        distinct=True,
    )


def start_arrival_time_alerts(
    messages: DataFrame,
    run: StreamRun,
    alerts: Destination,
    quarantine: Destination,
    rules: BotRules = WHOLE_RATIO_RULES,
    clock: EventClock = DEFAULT_CLOCK,
) -> list[StreamingQuery]:
    """Apply the bot rules per IP address and minute of broker arrival, using complete events only.

    Client timestamps are ignored. ``ts`` is the write time in milliseconds and ``id`` is a hash of
    the IP address and the window start.
    """

    def build_alerts(events: DataFrame) -> DataFrame:
        return filter_alerts(
            aggregate_arrival_minutes(events, run, clock), rules
        ).select(
            "ip",
            "window_start",
            "problem",
            unix_millis(current_timestamp()).alias("ts"),
            xxhash64("ip", "window_start").alias("id"),
        )

    decoded = require_fields(decode_events(messages))
    reason = coalesce("reason", clock.objection(unix_seconds("arrived_at")))
    columns = [*EVENT_COLUMNS, "arrived_at"]
    return _start(
        decoded.withColumn("reason", reason),
        columns,
        run,
        build_alerts,
        alerts,
        quarantine,
    )


def start_quoted_line_alerts(
    messages: DataFrame,
    run: StreamRun,
    alerts: Destination,
    quarantine: Destination,
    rules: BotRules = DEFAULT_RULES,
    clock: EventClock = DEFAULT_CLOCK,
) -> list[StreamingQuery]:
    """Apply the bot rules to the event file lines that ``start_line_forwarding`` publishes.

    Event times may be in seconds or milliseconds. Files can arrive out of order, so give ``clock``
    an allowed lateness that covers the oldest pending file, or set ``lateness_s=None`` and signal
    the end of the input. With ``None``, any event time is accepted, however extreme.
    """

    def build_alerts(events: DataFrame) -> DataFrame:
        event_time_s = to_seconds("unix_time")
        if clock.lateness_s is not None:
            return _select_alert_counts(
                aggregate_windows(clock.stamp(events, event_time_s, run), clock), rules
            )
        # A constant timestamp buffers all minutes in one window until the end-of-input signal.
        bucketed = events.withColumn("window_start", floor_to(event_time_s, MINUTE))
        watermarked = clock.stamp(bucketed, lit(MINUTE), run)
        group_keys = ("window_start", "ip")
        category_counts = count_by_category(
            watermarked, clock.window(MINUTE), *group_keys
        )
        return _select_alert_counts(
            roll_up_categories(category_counts, "window", *group_keys), rules
        )

    text = coalesce(unquoted_payload(), col("payload").cast("string"))
    decoded = require_fields(
        decode_events(with_column_once(messages, "text", text), "text")
    )
    if clock.lateness_s is not None:
        decoded = validate_event_time(decoded)
    return _start(
        decoded.drop("text"), EVENT_COLUMNS, run, build_alerts, alerts, quarantine
    )


def start_sliding_alerts(
    events: DataFrame,
    run: StreamRun,
    alerts: Destination,
    rules: BotRules = DEFAULT_RULES,
    clock: EventClock = DEFAULT_CLOCK,
    slide_s: int = SLIDE_S,
    quarantine: Destination | None = None,
) -> list[StreamingQuery]:
    """Check typed events over sliding one-minute windows to catch bursts across minute boundaries."""

    def build_alerts(closed_bundles: DataFrame) -> DataFrame:
        return _select_alert_counts(total_panes(closed_bundles), rules)

    def start_query(panes: DataFrame, run: StreamRun) -> StreamingQuery:
        closed_bundles = collect_pane_bundles(
            clock.stamp(panes, "unix_time", run), clock, MINUTE, slide_s
        )
        return run.append(closed_bundles, "alerts", alerts, build_alerts, one_pass=True)

    pre_aggregate = partial(count_panes, window_s=MINUTE, slide_s=slide_s)
    return start_on_valid_events(
        events, run, clock, quarantine, start_query, pre_aggregate
    )


def _select_alert_counts(windows: DataFrame, rules: BotRules) -> DataFrame:
    return filter_alerts(windows, rules).select(
        "ip", "window_start", "problem", "calls"
    )


def _start(
    decoded: DataFrame,
    columns: Sequence[str],
    run: StreamRun,
    build_alerts: Callable[[DataFrame], DataFrame],
    alerts: Destination,
    quarantine: Destination,
    distinct: bool = False,
) -> list[StreamingQuery]:
    def start_query(events: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.append(build_alerts(events), "alerts", alerts)

    # Only quarantined rows need the raw payload.
    validated = decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
    validated = validated.drop("time_unit", "event_time")
    return start_with_intake(validated, columns, run, quarantine, start_query, distinct)
