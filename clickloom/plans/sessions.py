"""Sessionization and session statistics for shop clicks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.jobs.session_table import compare_sessions, merge_exports, session_table
from clickloom.operators import session_stats
from clickloom.operators.anchored import sessionize_clicks_anchored, session_timeline
from clickloom.operators.sessions import (
    assign_sessions,
    filter_complete_clicks,
    summarize_sessions,
)
from clickloom.sources.tables import read_table
from clickloom.workspace import new_temp_path


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each click with its session id, start and end, using a five-minute inactivity gap."""
    clicks = _read_clicks(spark, data_dir)
    return assign_sessions(
        clicks.select("user_id", "category", "product", "event_time", "event_type")
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap session's bounds, event count, duration with idle time, and active time."""
    return summarize_sessions(_read_clicks(spark, data_dir)).select(
        "user_id",
        "category",
        "session_start",
        "last_event",
        "session_end",
        "event_count",
        "duration_s",
        "active_s",
    )


def anchored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct click time to a fixed-length session.

    A session covers the clicks less than five minutes after its first click.
    """
    return sessionize_clicks_anchored(_read_clicks(spark, data_dir)).drop("row_no")


def anchored_session_timeline(
    spark: SparkSession,
    data_dir: str,
    user_id: str = "guest",
    category: str = "garden tools",
) -> DataFrame:
    """Return a user's fixed-length sessions in one category, in order and with formatted times."""
    return session_timeline(_read_clicks(spark, data_dir), user_id, category)


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean duration per category, over each user's distinct durations and all sessions."""
    return session_stats.mean_durations(
        summarize_sessions(_read_clicks(spark, data_dir))
    )


def user_duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket session time per user and category: under 1, 1 to 5, or over 5 minutes."""
    return session_stats.bucket_users(summarize_sessions(_read_clicks(spark, data_dir)))


def duration_bucket_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per category, pivoted to one column per duration bucket."""
    return session_stats.pivot_buckets(user_duration_buckets(spark, data_dir))


def session_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of active session time, per category and overall."""
    return session_stats.active_time_percentiles(_load_sessions(spark, data_dir))


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and lengths for inactivity timeouts from a minute to an hour."""
    return session_stats.sweep_gaps(
        filter_complete_clicks(_read_clicks(spark, data_dir))
    )


def session_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gap-based and fixed-length sessionization of the same clicks."""
    return session_stats.compare_session_rules(
        filter_complete_clicks(_read_clicks(spark, data_dir))
    )


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sessions, users, returning users, bounce rate and active time, with totals."""
    return session_stats.daily_metrics(_load_sessions(spark, data_dir))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of users first seen on the same day."""
    return session_stats.retention_cohorts(
        filter_complete_clicks(_read_clicks(spark, data_dir))
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per category and day."""
    return session_stats.peak_concurrency(_load_sessions(spark, data_dir))


def session_stats_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session statistics with and without users flagged by the category or rate rule."""
    clicks = filter_complete_clicks(_read_clicks(spark, data_dir))
    flagged_users = session_stats.find_scripted_users(clicks)
    return session_stats.stats_without_users(summarize_sessions(clicks), flagged_users)


def incremental_session_merge(
    spark: SparkSession, data_dir: str, first_new_export: date = date(2025, 3, 14)
) -> DataFrame:
    """Build a session table from the earlier exports, merge the rest, and compare the snapshots."""
    clicks = _read_clicks(spark, data_dir)
    table = session_table(spark, new_temp_path(spark, "sessions"))
    merge_exports(clicks.filter(col("export_day") < first_new_export), table)
    previous_sessions = table.read()
    merge_exports(clicks, table)
    return compare_sessions(previous_sessions, table.read())


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events")


def _load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_sessions(filter_complete_clicks(_read_clicks(spark, data_dir)))
