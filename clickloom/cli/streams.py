"""Streaming commands. Each starts its queries, and :func:`run_stream` awaits their termination.

For commands that read messages, ``source`` is a Kafka URI or a topic folder. Otherwise it is a
folder monitored for new files. Where ``quarantine`` is optional, it defaults to ``quarantined``
under ``progress``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.cli.locations import (
    parse_alert_destination,
    read_line_stream,
    read_message_stream,
)
from clickloom.functions.rules import DEFAULT_RULES, WHOLE_RATIO_RULES, BotRules
from clickloom.jobs.session_table import session_table
from clickloom.operators.anchored import LENGTH_S
from clickloom.operators.blocks import BLOCK_S
from clickloom.operators.lateness import LATENESS_S
from clickloom.operators.sessions import GAP_S
from clickloom.sinks.connectors import kafka_topic
from clickloom.sources.topics import stream_topic_folder
from clickloom.streaming import messages, sessions, totals
from clickloom.streaming.alerts import (
    SLIDE_S,
    start_arrival_time_alerts,
    start_event_time_alerts,
    start_redelivery_safe_alerts,
    start_sliding_alerts,
)
from clickloom.streaming.blocklist import block_table, start_blocklist
from clickloom.streaming.bot_scoring import start_bot_scoring
from clickloom.streaming.clock import EventClock
from clickloom.streaming.early_alerts import start_early_alerts
from clickloom.streaming.file_ingest import start_files_to_alerts, start_line_forwarding
from clickloom.streaming.health import HealthLog
from clickloom.streaming.run import TRIGGER_BYTES, Queries, StreamRun, await_queries
from clickloom.streaming.unexplained_clicks import LOOK_BACK_S, start_unexplained_clicks
from clickloom.streaming.windows import start_window_counts


def run_stream(
    spark: SparkSession,
    start: Callable[[StreamRun], Queries],
    progress: str,
    interval_s: int = messages.BATCH_S,
    once: bool = False,
    drain: bool = False,
    health: str | None = None,
    trigger_bytes: int = TRIGGER_BYTES,
) -> None:
    """Resume from the checkpoints in --progress and poll for input every --interval-s seconds.

    With --once, stop after processing all available input. With --drain, also close all open
    windows and end the stream permanently. --health specifies a metrics table with one row per
    trigger. Each trigger reads about --trigger-bytes of a folder's new files and defers the rest.
    """
    run = StreamRun(progress, None if once or drain else interval_s, trigger_bytes)
    health_log = HealthLog(spark, health)

    def run_queries() -> None:
        queries = start(run)
        await_queries(queries, partial(health_log.record, queries))

    run_queries()
    if drain:
        run.signal_end(spark)
        run_queries()


def forward_files(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    destination: str,
    topic: str = schemas.ACTIVITY_TOPIC,
    growing: bool = False,
) -> Queries:
    """Forward lines from new text files to a topic folder; use --growing to tail the files."""
    lines_df = read_line_stream(spark, source, growing, run)
    return start_line_forwarding(lines_df, run, destination, topic)


def files_to_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    topic_folder: str,
    alerts: str,
    quarantine: str,
    topic: str = schemas.ACTIVITY_TOPIC,
    growing: bool = False,
    lateness_s: int = LATENESS_S,
    never_late: bool = False,
    rules: BotRules = DEFAULT_RULES,
) -> Queries:
    """Ingest event files into a topic folder and apply the bot detection rules.

    With --never-late, the one-minute windows stay open until a final run with --drain closes them.
    """
    lines_df = read_line_stream(spark, source, growing, run)
    clock = EventClock(None if never_late else lateness_s)
    return start_files_to_alerts(
        lines_df, run, topic_folder, topic, alerts, quarantine, clock, rules
    )


def relay_to_kafka(
    spark: SparkSession, run: StreamRun, source: str, brokers: str, topic: str
) -> Queries:
    """Relay a topic folder to Kafka at least once; the last batch may be resent after a crash."""
    messages_df = stream_topic_folder(spark, source, topic, **run.file_limits)
    return [run.append(messages_df, "relay", kafka_topic(brokers, topic))]


def count_messages(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    table: str,
    quarantine: str,
    topic: str = schemas.PROBE_TOPIC,
) -> Queries:
    """Count a topic's valid and invalid messages in five-second windows."""
    messages_df = _read_messages(spark, run, source, topic)
    target_table = messages.message_count_table(spark, table)
    return messages.start_message_counts(messages_df, run, target_table, quarantine)


def archive_messages(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    archive: str,
    topic: str = schemas.ACTIVITY_TOPIC,
) -> Queries:
    """Archive deduplicated broker records, partitioned by topic and arrival date."""
    return messages.start_archive(
        _read_messages(spark, run, source, topic), run, archive
    )


def event_time_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    alerts: str,
    quarantine: str,
    topic: str = schemas.ACTIVITY_TOPIC,
    lateness_s: int = LATENESS_S,
    time_unit: str = "s",
    estimate_categories: bool = False,
    rules: BotRules = DEFAULT_RULES,
) -> Queries:
    """Emit per-IP alerts from messages using one-minute event-time windows."""
    return start_event_time_alerts(
        _read_messages(spark, run, source, topic),
        run,
        parse_alert_destination(alerts),
        quarantine,
        rules,
        EventClock(lateness_s),
        time_unit,
        exact=not estimate_categories,
    )


def arrival_time_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    alerts: str,
    quarantine: str,
    topic: str = schemas.ACTIVITY_TOPIC,
    lateness_s: int = LATENESS_S,
    rules: BotRules = WHOLE_RATIO_RULES,
) -> Queries:
    """Emit per-IP alerts from messages using one-minute windows on broker arrival time."""
    messages_df = _read_messages(spark, run, source, topic)
    sink = parse_alert_destination(alerts)
    clock = EventClock(lateness_s)
    return start_arrival_time_alerts(messages_df, run, sink, quarantine, rules, clock)


def redelivery_safe_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    alerts: str,
    quarantine: str,
    topic: str = schemas.ACTIVITY_TOPIC,
    lateness_s: int = LATENESS_S,
    rules: BotRules = DEFAULT_RULES,
) -> Queries:
    """Deduplicate redelivered records and emit alerts using one-minute event-time windows."""
    messages_df = _read_messages(spark, run, source, topic)
    clock = EventClock(lateness_s)
    return start_redelivery_safe_alerts(
        messages_df, run, alerts, quarantine, rules, clock
    )


def sliding_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    alerts: str,
    quarantine: str | None = None,
    slide_s: int = SLIDE_S,
    lateness_s: int = LATENESS_S,
    rules: BotRules = DEFAULT_RULES,
) -> Queries:
    """Emit alerts from typed events using one-minute sliding windows."""
    events_df = _read_events(spark, run, source)
    clock = EventClock(lateness_s)
    return start_sliding_alerts(
        events_df, run, alerts, rules, clock, slide_s, quarantine
    )


def early_alerts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    alerts: str,
    rules: BotRules = DEFAULT_RULES,
) -> Queries:
    """Emit an alert as soon as an event crosses the category count or event rate threshold."""
    return start_early_alerts(_read_events(spark, run, source), run, alerts, rules)


def blocklist(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    table: str,
    quarantine: str | None = None,
    block_s: int = BLOCK_S,
    lateness_s: int = LATENESS_S,
    rules: BotRules = DEFAULT_RULES,
) -> Queries:
    """Maintain a table of temporary blocks for IP addresses that trigger alerts."""
    target_table = block_table(spark, table)
    clock = EventClock(lateness_s)
    events_df = _read_events(spark, run, source)
    return start_blocklist(
        events_df, run, target_table, rules, block_s, clock, quarantine
    )


def unexplained_clicks(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    quarantine: str | None = None,
    look_back_s: int = LOOK_BACK_S,
    lateness_s: int = LATENESS_S,
) -> Queries:
    """Append clicks that have no matching view in the lookback window."""
    events_df = _read_events(spark, run, source)
    clock = EventClock(lateness_s)
    return start_unexplained_clicks(
        events_df, run, output, look_back_s, clock, quarantine
    )


def window_counts(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    quarantine: str | None = None,
    lateness_s: int = LATENESS_S,
) -> Queries:
    """Append event counts per IP address as each one-minute window closes."""
    events_df = _read_events(spark, run, source)
    clock = EventClock(lateness_s)
    return start_window_counts(events_df, run, output, clock, quarantine)


def running_totals(
    spark: SparkSession, run: StreamRun, source: str, table: str
) -> Queries:
    """Maintain running totals per IP address across all one-minute arrival-time windows."""
    target_table = totals.address_total_table(spark, table)
    return totals.start_running_totals(
        _read_events(spark, run, source), run, target_table
    )


def offender_traffic(
    spark: SparkSession, run: StreamRun, source: str, history: str, table: str
) -> Queries:
    """Maintain hourly traffic totals grouped by each IP address's latest stored alert."""
    alerts_df = spark.read.schema(schemas.ALERTS).parquet(history)
    target_table = totals.offender_traffic_table(spark, table)
    return totals.start_offender_traffic(
        _read_events(spark, run, source), run, alerts_df, target_table
    )


def live_bot_scores(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    verdicts: str,
    models: str,
    output: str,
) -> Queries:
    """Score live traffic with a model that is retrained as verdicts arrive."""
    labels_df = run.follow(spark, verdicts, schemas.VERDICTS)
    return start_bot_scoring(
        _read_events(spark, run, source), labels_df, run, models, output
    )


def gap_sessions(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    output: str,
    quarantine: str | None = None,
    gap_s: int = GAP_S,
    lateness_s: int = LATENESS_S,
) -> Queries:
    """Sessionize clicks by inactivity gap and append sessions as they close."""
    clicks_df = _read_clicks(spark, run, source)
    clock = EventClock(lateness_s)
    return sessions.start_gap_sessions(clicks_df, run, output, gap_s, clock, quarantine)


def anchored_sessions(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    table: str,
    quarantine: str | None = None,
    length_s: int = LENGTH_S,
) -> Queries:
    """Maintain a table of fixed-length sessions, including open sessions."""
    clicks_df = _read_clicks(spark, run, source)
    target_table = session_table(spark, table)
    return sessions.start_anchored_sessions(
        clicks_df, run, target_table, length_s, quarantine
    )


def product_dwell(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    table: str,
    quarantine: str | None = None,
) -> Queries:
    """Maintain the top ten products per category by dwell time."""
    clicks_df = _read_clicks(spark, run, source)
    target_table = sessions.ranking_table(spark, table)
    return sessions.start_product_dwell(
        clicks_df, run, target_table, quarantine=quarantine
    )


def session_funnel(
    spark: SparkSession,
    run: StreamRun,
    source: str,
    table: str,
    quarantine: str | None = None,
    gap_s: int = GAP_S,
) -> Queries:
    """Maintain session counts per category at each step of the cart funnel."""
    clicks_df = _read_clicks(spark, run, source)
    target_table = sessions.funnel_table(spark, table)
    return sessions.start_session_funnel(
        clicks_df, run, target_table, gap_s, quarantine
    )


def _read_messages(
    spark: SparkSession, run: StreamRun, source: str, topic: str
) -> DataFrame:
    return read_message_stream(spark, source, topic, **run.file_limits)


def _read_events(spark: SparkSession, run: StreamRun, folder: str) -> DataFrame:
    return run.follow(spark, folder, schemas.ACTIVITY_EVENTS)


def _read_clicks(spark: SparkSession, run: StreamRun, folder: str) -> DataFrame:
    return run.follow(spark, folder, schemas.CLICKS)
