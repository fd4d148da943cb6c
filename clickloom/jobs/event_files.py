"""Loading JSON event files into the activity table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, shiftright, when

from clickloom.functions.times import to_seconds
from clickloom.operators.joins import join_salted
from clickloom.operators.messages import (
    EMPTY,
    filter_valid_rows,
    decode_events,
    require_fields,
)
from clickloom.operators.ordering import with_row_no
from clickloom.sinks.folders import append_missing
from clickloom.sinks.keyed_table import KeyedTable
from clickloom.sources.line_files import scan_lines, with_line_numbers
from clickloom.workspace import temporary_folder

_LINE_BITS = 38
_SCHEMA = (
    "file_name string, line_no bigint, id bigint, event_type string, ip string, unix_time bigint, "
    "category_id bigint"
)


def activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the event table keyed by ``id``, with times in seconds and the source file and line.

    Each partition covers 1,024 files in load order, so loading new files leaves older partitions
    untouched.
    """
    return KeyedTable(spark, path, _SCHEMA, ["id"], shiftright("id", _LINE_BITS + 10))


def load_event_files(input_folder: str, table: KeyedTable, quarantine: str) -> None:
    """Upsert valid lines from all files and quarantine invalid ones, skipping blank lines.

    Each ``id`` packs the file number into the high bits and the line number into the low bits.
    Unlike a hash it cannot collide, and reloading a file is idempotent.
    """
    reason = col("reason")
    with temporary_folder(table.spark) as temp_dir:
        validated = require_fields(
            decode_events(scan_lines(table.spark, input_folder), "line_text")
        )
        validated = validated.withColumn(
            "line_text", when(reason.isNotNull(), col("line_text"))
        )
        validated = with_line_numbers(validated, temp_dir)
        rejected = validated.filter(reason != EMPTY).select(
            "file_name", "line_no", "line_text", "reason", "field_name"
        )
        append_missing(rejected, quarantine, ["file_name", "line_no"])
        files = _register_files(validated, f"{table.path}/files")
        events = join_salted(
            filter_valid_rows(validated), files, ["file_name"], col("line_no")
        )
        event_id = shiftleft("file_no", _LINE_BITS) + col("line_no")
        table.upsert(
            events.withColumns({"id": event_id, "unix_time": to_seconds("unix_time")})
        )


def _register_files(lines: DataFrame, path: str) -> DataFrame:
    """Assign sequential numbers to new files and return the full file registry."""
    schema = "file_name string, file_no bigint"
    registry = KeyedTable(lines.sparkSession, path, schema, ["file_name"])
    known_files = registry.read()
    new_files = (
        lines.select("file_name").distinct().join(known_files, "file_name", "left_anti")
    )
    numbered = with_row_no(new_files, ["file_name"])
    registry.upsert(numbered.withColumn("file_no", known_files.count() + col("row_no")))
    return registry.read()
