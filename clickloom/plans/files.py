"""File ingestion, validation and export. The jobs run on files restored from the line tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from clickloom.jobs.click_files import check_click_files, export_sorted
from clickloom.jobs.event_files import activity_table, load_event_files
from clickloom.jobs.session_report import run_session_report
from clickloom.operators.click_audit import (
    find_spelling_variants,
    profile_export_delays,
)
from clickloom.schemas import ACTIVITY_TOPIC
from clickloom.settings import sql_settings
from clickloom.sinks.folders import read_folder
from clickloom.sinks.text_files import (
    restore_click_csv,
    restore_files,
    with_stored_line_numbers,
)
from clickloom.sources.click_csv import read_click_csv
from clickloom.sources.line_files import stream_lines
from clickloom.sources.tables import read_table
from clickloom.streaming.alerts import COUNTED_ALERTS
from clickloom.streaming.clock import EventClock
from clickloom.streaming.file_ingest import (
    FORWARDED_LINES_SCHEMA,
    start_files_to_alerts,
    start_line_forwarding,
)
from clickloom.streaming.replay import TEMP_CHECKPOINT_CONF
from clickloom.streaming.run import StreamRun, await_queries
from clickloom.workspace import new_temp_path, temporary_folder


def click_session_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read click CSV files, write sessions and rankings, and return the report per category."""
    with temporary_folder(spark) as scratch:
        restore_click_csv(
            read_table(spark, data_dir, "shop_file_lines"), f"{scratch}/csv"
        )
        return run_session_report(
            spark, f"{scratch}/csv", new_temp_path(spark, "session-report")
        )


def click_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse click CSV files into typed rows, setting unparsable fields to null."""
    csv_dir = new_temp_path(spark, "click-csv")
    restore_click_csv(read_table(spark, data_dir, "shop_file_lines"), csv_dir)
    return read_click_csv(spark, csv_dir)


def click_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid click file lines and count each file's lines by validation status."""
    lines = read_table(spark, data_dir, "shop_file_lines")
    return check_click_files(lines, new_temp_path(spark, "rejected-lines"))


def click_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated clicks, numbered in global event-time order."""
    return export_sorted(
        read_table(spark, data_dir, "shop_events"), new_temp_path(spark, "export")
    )


def export_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each day's clicks after each successive daily export."""
    return profile_export_delays(read_table(spark, data_dir, "shop_events"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case, padding and Unicode variants of each name's or user ID's most common spelling."""
    return find_spelling_variants(read_table(spark, data_dir, "shop_events"))


def event_file_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON event files and upsert them into the activity table."""
    output_dir = new_temp_path(spark, "event-load")
    table = activity_table(spark, f"{output_dir}/activity")
    with temporary_folder(spark) as scratch:
        load_event_files(
            _restore_event_files(spark, data_dir, scratch),
            table,
            f"{output_dir}/quarantine",
        )
    return with_stored_line_numbers(table.read(), _read_event_lines(spark, data_dir))


def file_tail_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event files and forward each line to a three-partition topic as a JSON string.

    The job forwards about half the files and stops, then restarts after the rest are added.
    """
    topic_dir = new_temp_path(spark, "topic")
    lines = _read_event_lines(spark, data_dir)
    in_first_run = md5("file_name") < "8"
    with temporary_folder(spark) as scratch, sql_settings(spark, TEMP_CHECKPOINT_CONF):
        run = StreamRun(f"{scratch}/progress")
        for file_filter in (in_first_run, ~in_first_run):
            restore_files(lines.filter(file_filter), f"{scratch}/files")
            stream = stream_lines(spark, f"{scratch}/files")
            await_queries(start_line_forwarding(stream, run, topic_dir, ACTIVITY_TOPIC))
    messages = read_folder(spark, topic_dir, FORWARDED_LINES_SCHEMA)
    messages = with_stored_line_numbers(messages, lines)
    return messages.withColumn("payload", col("payload").cast("string"))


def file_to_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event file lines through a topic as JSON strings and apply the bot rules."""
    output_dir = new_temp_path(spark, "file-alerts")
    with temporary_folder(spark) as scratch, sql_settings(spark, TEMP_CHECKPOINT_CONF):
        run = StreamRun(f"{scratch}/progress")
        start_queries = partial(
            start_files_to_alerts,
            stream_lines(
                spark, _restore_event_files(spark, data_dir, scratch), **run.file_limits
            ),
            run,
            topic_folder=f"{output_dir}/topic",
            topic=ACTIVITY_TOPIC,
            alerts=f"{output_dir}/alerts",
            quarantine=f"{output_dir}/dead_letters",
            clock=EventClock(lateness_s=None),
        )
        await_queries(start_queries())
        run.signal_end(spark)
        await_queries(start_queries())
    return read_folder(spark, f"{output_dir}/alerts", COUNTED_ALERTS)


def _read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_file_lines")


def _restore_event_files(spark: SparkSession, data_dir: str, scratch: str) -> str:
    files_dir = f"{scratch}/files"
    restore_files(_read_event_lines(spark, data_dir), files_dir)
    return files_dir
