"""Reader for click CSV files, which have a header followed by one click event per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_csv, trim

from clickloom.functions.columns import ColumnOrName, with_column_once
from clickloom.functions.times import parse_utc
from clickloom.sources.line_files import read_data_lines

HEADER = "category,product,userId,eventTime,eventType"
CLICK_COLUMNS = ("category", "product", "user_id", "event_time", "event_type")

# Read the event time as a string and parse it separately, because the CSV reader would also accept
# a bare year or a different time zone as a timestamp.
_RAW_SCHEMA = ", ".join(f"{name} string" for name in CLICK_COLUMNS)
_CSV_OPTIONS = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}


def read_click_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read click events from a CSV file or folder.

    Only LF and CRLF terminate a line. Each file's first line and lines containing only spaces are
    skipped. Extra fields are ignored; empty, missing or unparseable fields become null.
    """
    lines_df = read_data_lines(spark, path).filter(trim("line_text") != "")
    parsed_df = with_column_once(
        lines_df, "fields", split_click_line("line_text")
    ).select("fields.*")
    return parsed_df.select(*CLICK_COLUMNS).withColumn(
        "event_time", parse_utc("event_time")
    )


def split_click_line(line: ColumnOrName) -> Column:
    """Parse a CSV line into five string fields plus the corrupt-record field ``misfit``.

    ``misfit`` is null if the line has exactly five fields.
    """
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return from_csv(line, f"{_RAW_SCHEMA}, misfit string", options)
