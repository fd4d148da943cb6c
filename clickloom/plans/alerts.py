"""Queries that apply the bot detection rules to stored events and report on the alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from clickloom.jobs import alert_retention, alert_review, alert_tables
from clickloom.operators import alerts, blocks, lateness, rule_tuning
from clickloom.operators.activity import assign_event_windows, aggregate_window_activity
from clickloom.sources.tables import read_table
from clickloom.workspace import new_temp_path


def ip_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, distinct categories, clicks and views per IP and one-minute window."""
    return aggregate_window_activity(
        assign_event_windows(_read_events(spark, data_dir), keep_anonymous=True)
    )


def classify_ip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the bot rules per IP and minute, using both fractional and integer click ratios."""
    return rule_tuning.label_with_both_ratios(_load_window_activity(spark, data_dir))


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the alert table in batch and flag ID collisions."""
    table = alert_tables.backfill_table(spark, new_temp_path(spark, "alert-backfill"))
    alert_tables.backfill_alerts(_read_events(spark, data_dir), table)
    return alerts.flag_shared_ids(table.read())


def alert_table_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an alert table from the cleaned history and upsert newly computed alerts."""
    output_dir = new_temp_path(spark, "alert-upsert")
    table = alert_tables.minute_alert_table(spark, f"{output_dir}/alerts")
    history = read_table(spark, data_dir, "alert_history")
    alert_tables.import_history(history, table, f"{output_dir}/quarantine")
    alert_tables.upsert_alerts(_read_events(spark, data_dir), table)
    return table.read()


def alert_table_retention(
    spark: SparkSession, data_dir: str, now: int = 1_742_040_000, writes: int = 3
) -> DataFrame:
    """Write the alert history in batches, then expire alerts over a week old as of ``now``."""
    output_dir = new_temp_path(spark, "alert-retention")
    table = alert_retention.current_alert_table(spark, f"{output_dir}/alerts")
    history = read_table(spark, data_dir, "alert_history")
    for batch_index in range(writes):
        batch = history.filter(pmod(F.hash("ts"), lit(writes)) == batch_index)
        alert_retention.store_alerts(batch, table, f"{output_dir}/quarantine")
    alert_retention.expire_alerts(table, now)
    return table.read()


def alert_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue alerted IPs that have no verdict for review, with their events as evidence."""
    output_dir = new_temp_path(spark, "alert-review")
    queue = alert_review.queue_table(spark, f"{output_dir}/queue")
    alert_review.queue_for_review(
        _read_events(spark, data_dir),
        read_table(spark, data_dir, "alert_history"),
        read_table(spark, data_dir, "ip_verdicts"),
        queue,
        alert_review.evidence_table(spark, f"{output_dir}/evidence"),
    )
    return queue.read()


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each IP's consecutive alerting minutes into episodes."""
    return alerts.merge_episodes(_read_events(spark, data_dir))


def category_clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and views per category and day, excluding bot traffic."""
    return alerts.clean_traffic(_read_events(spark, data_dir))


def subnet_window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots that evade the per-IP thresholds by spreading traffic across a subnet."""
    return alerts.subnet_alerts(_read_events(spark, data_dir))


def client_address_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts per client IP, normalized by stripping padding, ports and proxy hops."""
    return alerts.client_alerts(_read_events(spark, data_dir))


def block_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the known bot, known human and unlabelled traffic ten-minute blocks would stop."""
    verdicts = read_table(spark, data_dir, "ip_verdicts")
    return blocks.measure_block_impact(_read_events(spark, data_dir), verdicts)


def alert_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each alerted IP's detection delay and its calls before and after the first alert."""
    return rule_tuning.measure_detection_delay(_read_events(spark, data_dir))


def client_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clock skew of IPs whose clocks run ahead or more than a minute behind."""
    return lateness.find_clock_skew(_read_events(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs with stored alerts on at least three distinct days."""
    return alerts.find_repeat_offenders(read_table(spark, data_dir, "alert_history"))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts, IPs and events that each of 27 threshold combinations would flag."""
    return rule_tuning.sweep_thresholds(_load_window_activity(spark, data_dir))


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bot rule's precision and recall against the manual verdicts."""
    verdicts = read_table(spark, data_dir, "ip_verdicts")
    return rule_tuning.score_rules(_load_window_activity(spark, data_dir), verdicts)


def alert_reader_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (IP, minute) pairs on which the event-time and arrival-time jobs disagree."""
    return rule_tuning.compare_event_and_arrival_alerts(_read_events(spark, data_dir))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that a one-minute watermark could drop, given their actual arrival order."""
    return lateness.find_late_events(_read_events(spark, data_dir))


def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alerts to raise, withdraw or relabel once late events are included."""
    return lateness.correct_alerts(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_events")


def _load_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_window_activity(
        assign_event_windows(_read_events(spark, data_dir))
    )
