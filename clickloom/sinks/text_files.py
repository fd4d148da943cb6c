"""Export a table of lines back to text files, as input for the file-based jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    monotonically_increasing_id,
    row_number,
    when,
)

from clickloom.functions.columns import integer_divide
from clickloom.sources.click_csv import HEADER
from clickloom.workspace import materialize

SEGMENT_LINES = 1_000_000

_BYTE_ORDER_MARK = "\ufeff"


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_segment: int = SEGMENT_LINES
) -> None:
    """Write new files to ``folder`` in the segment layout that ``sources.line_files`` reads.

    Gaps in ``line_no`` shift the later lines of a segment up. Use :func:`with_stored_line_numbers`
    to restore the original line numbers in the results.
    """
    # Readers strip a file's leading byte order mark, so duplicate one that is part of the data.
    text = col("line_text")
    has_leading_bom = (col("line_no") == col("first_line")) & text.startswith(
        _BYTE_ORDER_MARK
    )
    text = concat(when(has_leading_bom, _BYTE_ORDER_MARK).otherwise(""), text)
    (
        _assign_segments(lines_df, lines_per_segment)
        .sortWithinPartitions("file_name", "first_line", "line_no")
        .select("file_name", "first_line", text)
        .write.partitionBy("file_name", "first_line")
        .option("maxRecordsPerFile", 0)
        .mode("append")
        .text(folder)
    )


def with_stored_line_numbers(
    df: DataFrame, lines_df: DataFrame, lines_per_segment: int = SEGMENT_LINES
) -> DataFrame:
    """Map ``line_no`` in rows read from restored files to its original value in ``lines_df``."""
    shifted_df = materialize(
        _assign_segments(lines_df, lines_per_segment)
        .filter(col("written_no") != col("line_no"))
        .select("file_name", "written_no", "line_no")
    )
    return (
        df.withColumnRenamed("line_no", "written_no")
        .join(shifted_df, ["file_name", "written_no"], "left")
        .withColumn("line_no", coalesce("line_no", "written_no"))
        .select(*df.columns)
    )


def restore_click_csv(lines_df: DataFrame, folder: str) -> None:
    """Write a table of click file lines to a new folder of CSV files, one per task."""
    # The lower 33 bits of the ID hold the row number within the partition.
    is_first_row = monotonically_increasing_id() % (1 << 33) == 0
    text = concat(when(is_first_row, f"{HEADER}\n").otherwise(""), "line_text")
    records_df = lines_df.filter(col("line_no") != 1).select(text)
    records_df.write.option("maxRecordsPerFile", 0).text(folder)


def _assign_segments(lines_df: DataFrame, lines_per_segment: int) -> DataFrame:
    """Add each line's segment, its start (``first_line``) and the output line (``written_no``)."""
    window = Window.partitionBy("file_name", "segment").orderBy("line_no")
    first_line = F.min("line_no").over(window)
    return lines_df.withColumn(
        "segment", integer_divide("line_no", lines_per_segment)
    ).withColumns(
        {
            "first_line": first_line,
            "written_no": first_line + row_number().over(window) - 1,
        }
    )
