"""Line-by-line validation of click files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim, when

from clickloom.functions.columns import sum_if, with_column_once
from clickloom.functions.times import parse_utc
from clickloom.sources.click_csv import split_click_line

BLANK, GOOD = "blank_lines", "good_lines"
WRONG_WIDTH, BAD_TIME, MISSING_KEY = REJECTED = (
    "wrong_width",
    "bad_time",
    "missing_key",
)


def classify_click_lines(lines: DataFrame) -> DataFrame:
    """Add ``event_time`` and ``line_class`` (the first matching class, or null for a header)."""
    fields = col("_fields")
    line_class = (
        when(col("line_no") == 1, None)
        .when(trim("line_text") == "", BLANK)
        .when(fields["misfit"].isNotNull(), WRONG_WIDTH)
        .when(col("event_time").isNull(), BAD_TIME)
        .when(fields["category"].isNull() | fields["user_id"].isNull(), MISSING_KEY)
        .otherwise(GOOD)
    )
    return (
        with_column_once(lines, "_fields", split_click_line("line_text"))
        .withColumn("event_time", parse_utc(fields["event_time"]))
        .withColumn("line_class", line_class)
        .drop("_fields")
    )


def tally_lines(classified_lines: DataFrame) -> DataFrame:
    """Count lines per file and class, keeping each rejected line as a separate row.

    The result feeds both the quarantine and the quality report, so the files are parsed only once.
    """
    rejected = when(col("line_class").isin(*REJECTED), struct("line_no", "line_text"))
    return classified_lines.groupBy(
        "file_name", "line_class", rejected.alias("rejected")
    ).agg(
        count("*").alias("lines"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def rejected_lines(line_counts: DataFrame) -> DataFrame:
    """Return the non-blank lines that cannot be sessionized."""
    return line_counts.filter(col("rejected").isNotNull()).select(
        "file_name", "rejected.line_no", "line_class", "rejected.line_text"
    )


def quality_by_file(line_counts: DataFrame) -> DataFrame:
    """Report each file's line counts by class and the time range of its valid lines."""
    line_class = col("line_class")
    return line_counts.groupBy("file_name").agg(
        sum_if(line_class.isNotNull(), "lines").alias("data_lines"),
        *[
            sum_if(line_class == name, "lines").alias(name)
            for name in (BLANK, *REJECTED, GOOD)
        ],
        F.min(when(line_class == GOOD, col("first_time"))).alias("first_time"),
        F.max(when(line_class == GOOD, col("last_time"))).alias("last_time"),
    )
