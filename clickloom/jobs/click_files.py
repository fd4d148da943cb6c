"""Validation of incoming click files and export of clicks for replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from clickloom.operators.file_quality import (
    classify_click_lines,
    quality_by_file,
    rejected_lines,
    tally_lines,
)
from clickloom.operators.ordering import with_row_no
from clickloom.sinks.folders import append_missing
from clickloom.sources.click_csv import CLICK_COLUMNS
from clickloom.workspace import materialize

EXPORT_ORDER = ("event_time", "user_id", "category", "product", "event_type")


def check_click_files(lines: DataFrame, quarantine: str) -> DataFrame:
    """Quarantine lines that cannot be sessionized and return data quality counts per file."""
    line_counts = materialize(tally_lines(classify_click_lines(lines)))
    append_missing(rejected_lines(line_counts), quarantine, ["file_name", "line_no"])
    return quality_by_file(line_counts)


def export_sorted(clicks: DataFrame, output_folder: str) -> DataFrame:
    """Deduplicate clicks, number them in ``EXPORT_ORDER`` and write them to a new folder.

    The output is globally sorted when the files are read in name order.
    """
    deduplicated = clicks.groupBy(*CLICK_COLUMNS).agg(count("*").alias("copies"))
    numbered = with_row_no(deduplicated, EXPORT_ORDER).select(
        "row_no", *CLICK_COLUMNS, "copies"
    )
    return materialize(numbered, output_folder)
