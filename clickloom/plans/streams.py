"""Streaming alert, traffic and session jobs, replayed over the stored tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, try_divide, unix_date, unix_seconds

from clickloom.functions.times import DAY, HOUR
from clickloom.jobs.session_table import session_table
from clickloom.operators.messages import decode_events
from clickloom.schemas import ACTIVITY_TOPIC
from clickloom.sinks.folders import read_folder
from clickloom.sources.tables import read_table
from clickloom.streaming import alerts, sessions, totals
from clickloom.streaming.blocklist import block_table, start_blocklist
from clickloom.streaming.bot_scoring import BOT_SCORES_SCHEMA, start_bot_scoring
from clickloom.streaming.early_alerts import EARLY_ALERTS_SCHEMA, start_early_alerts
from clickloom.streaming.far_times import OutlierTimeMapper
from clickloom.streaming.health import HealthLog
from clickloom.streaming.replay import (
    BACKFILL_CLOCK,
    Job,
    delivery_by_event_time,
    with_arrival_delivery,
    replay,
)
from clickloom.streaming.run import Queries, StreamRun
from clickloom.streaming.unexplained_clicks import (
    UNEXPLAINED_CLICKS_SCHEMA,
    start_unexplained_clicks,
)
from clickloom.streaming.windows import WINDOW_COUNTS_SCHEMA, start_window_counts
from clickloom.workspace import new_temp_path


def event_time_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bot rules to the activity topic in one-minute event-time windows."""
    output_paths = _alert_folders(spark)
    job = partial(alerts.start_event_time_alerts, **output_paths)
    replay(_read_topic_by_event_time(spark, data_dir), job)
    return read_folder(spark, output_paths["alerts"], alerts.TIMED_ALERTS)


def stream_redelivery_safe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bot rules to the activity topic, deduplicating redelivered broker records."""
    output_paths = _alert_folders(spark)
    job = partial(
        alerts.start_redelivery_safe_alerts, **output_paths, clock=BACKFILL_CLOCK
    )
    replay(_read_topic_by_event_time(spark, data_dir), job, drain=True)
    return read_folder(spark, output_paths["alerts"], alerts.COUNTED_ALERTS)


def arrival_time_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bot rules to the activity topic in one-minute arrival-time windows.

    The click-to-view ratio uses integer division.
    """
    output_paths = _alert_folders(spark)
    job = partial(
        alerts.start_arrival_time_alerts, **output_paths, clock=BACKFILL_CLOCK
    )
    replay(
        with_arrival_delivery(_read_activity_topic(spark, data_dir)), job, drain=True
    )
    return read_folder(spark, output_paths["alerts"], alerts.TIMED_ALERTS)


def stream_health_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert stream's rate, backlog, state size, watermark and late drops per trigger."""
    health_log = HealthLog(spark, new_temp_path(spark, "health"))
    replay(
        with_arrival_delivery(_read_activity_topic(spark, data_dir), 12 * HOUR),
        partial(alerts.start_event_time_alerts, **_alert_folders(spark)),
        observe=lambda queries, source: health_log.record(
            queries, source.delivered_rows()
        ),
    )
    return health_log.read()


def stream_window_counts_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per IP and closed one-minute window in arrival order, dropping late events."""
    output_path = new_temp_path(spark, "window-counts")
    time_mapper = _read_timed_events(spark, data_dir)
    health_log = HealthLog(spark, f"{output_path}/health", BACKFILL_CLOCK)
    replay(
        with_arrival_delivery(time_mapper.folded, 12 * HOUR),
        partial(
            start_window_counts, counts=f"{output_path}/counts", clock=BACKFILL_CLOCK
        ),
        observe=lambda queries, _: health_log.record(queries),
    )
    return time_mapper.unfold(
        read_folder(spark, f"{output_path}/counts", WINDOW_COUNTS_SCHEMA),
        "window_start",
    )


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bot rules over one-minute windows that slide every 15 seconds."""
    output_path = new_temp_path(spark, "sliding-alerts")
    time_mapper = _read_timed_events(spark, data_dir)
    job = partial(alerts.start_sliding_alerts, alerts=output_path, clock=BACKFILL_CLOCK)
    replay(_with_event_time_delivery(time_mapper.folded), job)
    return time_mapper.unfold(
        read_folder(spark, output_path, alerts.COUNTED_ALERTS), "window_start"
    )


def stream_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit category and rate alerts as soon as an event crosses the threshold."""
    output_path = new_temp_path(spark, "early-alerts")
    replay(
        with_arrival_delivery(_read_events(spark, data_dir)),
        partial(start_early_alerts, alerts=output_path),
    )
    return read_folder(spark, output_path, EARLY_ALERTS_SCHEMA)


def stream_ip_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-minute blocks per flagged IP, with the alerts that each block suppressed."""
    blocks = block_table(spark, new_temp_path(spark, "blocks"))
    job = partial(start_blocklist, blocks=blocks, clock=BACKFILL_CLOCK)
    time_mapper = _read_timed_events(spark, data_dir)
    replay(_with_event_time_delivery(time_mapper.folded), job, drain=True)
    return time_mapper.unfold(blocks.read(), "blocked_from", "blocked_until")


def stream_clicks_without_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with no matching view in the preceding five minutes."""
    output_path = new_temp_path(spark, "unexplained-clicks")
    job = partial(start_unexplained_clicks, clicks=output_path, clock=BACKFILL_CLOCK)
    time_mapper = _read_timed_events(spark, data_dir)
    replay(_with_event_time_delivery(time_mapper.folded), job, drain=True)
    return time_mapper.unfold(
        read_folder(spark, output_path, UNEXPLAINED_CLICKS_SCHEMA), "unix_time"
    )


def stream_ip_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per IP across the stream's one-minute windows."""
    table = totals.address_total_table(spark, new_temp_path(spark, "address-totals"))
    job = partial(totals.start_running_totals, totals=table, clock=BACKFILL_CLOCK)
    replay(with_arrival_delivery(_read_events(spark, data_dir)), job, drain=True)
    return table.read()


def stream_known_offender_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic by each IP's latest stored alert from the preceding week."""
    table = totals.offender_traffic_table(
        spark, new_temp_path(spark, "offender-traffic")
    )
    alert_history = read_table(spark, data_dir, "alert_history")
    job = partial(totals.start_offender_traffic, history=alert_history, traffic=table)
    replay(with_arrival_delivery(_read_events(spark, data_dir)), job)
    return table.read()


def stream_online_bot_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming traffic with a bot model that is retrained as verdicts arrive."""
    output_path = new_temp_path(spark, "bot-scores")
    events = _read_events(spark, data_dir)
    verdicts = read_table(spark, data_dir, "ip_verdicts")

    def job(stream: DataFrame, run: StreamRun) -> Queries:
        is_event = col("event_id").isNotNull()
        traffic = stream.filter(is_event)
        labels = stream.filter(~is_event).select(verdicts.columns)
        output_paths = f"{output_path}/models", f"{output_path}/scores"
        return start_bot_scoring(traffic, labels, run, *output_paths, BACKFILL_CLOCK)

    # Replay both tables together: each delivery contains one day of traffic and, from the second
    # delivery on, one week of verdicts.
    traffic = _with_periodic_delivery(events, unix_seconds("arrived_at"), DAY, first=0)
    labels = _with_periodic_delivery(verdicts, unix_date("reviewed_on"), 7, first=1)
    replay(traffic.unionByName(labels, allowMissingColumns=True), job, drain=True)
    return read_folder(spark, f"{output_path}/scores", BOT_SCORES_SCHEMA)


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed gap sessions from the click stream."""
    output_path = new_temp_path(spark, "closed-sessions")
    job = partial(
        sessions.start_gap_sessions, sessions=output_path, clock=BACKFILL_CLOCK
    )
    _replay_clicks(spark, data_dir, job)
    return read_folder(spark, output_path, sessions.CLOSED_SESSIONS_SCHEMA)


def stream_anchored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixed-length sessions from the click stream, including open sessions."""
    table = session_table(spark, new_temp_path(spark, "anchored-sessions"))
    _replay_clicks(
        spark, data_dir, partial(sessions.start_anchored_sessions, sessions=table)
    )
    return table.read()


def stream_product_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running top ten products per category by dwell time."""
    table = sessions.ranking_table(spark, new_temp_path(spark, "product-ranking"))
    _replay_clicks(
        spark, data_dir, partial(sessions.start_product_dwell, ranking=table)
    )
    return table.read()


def stream_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running cart funnel per category: sessions at each step and mean time to cart."""
    table = sessions.funnel_table(spark, new_temp_path(spark, "session-funnel"))
    _replay_clicks(
        spark, data_dir, partial(sessions.start_session_funnel, funnel=table)
    )
    avg_to_cart_s = try_divide("to_cart_s", "carted")
    return table.read().withColumn("avg_to_cart_s", avg_to_cart_s).drop("to_cart_s")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_events")


def _read_activity_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "topic_messages")
    return messages.filter(col("topic") == ACTIVITY_TOPIC)


def _alert_folders(spark: SparkSession) -> dict[str, str]:
    output_path = new_temp_path(spark, "alerts")
    return {
        "alerts": f"{output_path}/alerts",
        "quarantine": f"{output_path}/quarantine",
    }


def _read_timed_events(spark: SparkSession, data_dir: str) -> OutlierTimeMapper:
    return OutlierTimeMapper(
        _read_events(spark, data_dir).dropna(subset=["ip", "unix_time"])
    )


def _with_event_time_delivery(events: DataFrame) -> DataFrame:
    return events.select(
        "*", delivery_by_event_time(events, "unix_time", unix_seconds("arrived_at"))
    )


def _read_topic_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = _read_activity_topic(spark, data_dir)
    delivery = delivery_by_event_time(messages, "unix_time", unix_seconds("arrived_at"))
    return decode_events(messages).select(*messages.columns, delivery)


def _with_periodic_delivery(
    df: DataFrame, time_col: Column, period: int, first: int
) -> DataFrame:
    period_index = floor(time_col / period)
    return df.withColumn(
        "delivery", period_index - (df.agg(F.min(period_index)).first()[0] or 0) + first
    )


def _replay_clicks(spark: SparkSession, data_dir: str, job: Job) -> None:
    clicks = read_table(spark, data_dir, "shop_events")
    export_time_s = unix_date("export_day").cast("bigint") * DAY
    delivery = delivery_by_event_time(
        clicks, unix_seconds("event_time"), export_time_s, 7 * DAY
    )
    replay(clicks.select("*", delivery), job)
