"""Read text files as rows of ``file_name``, ``line_no`` and ``line_text``.

A file is either a plain file or, if it is too large for one writer, a directory of *segments*
partitioned as ``file_name=<name>/first_line=<number>/<part>``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    instr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
    xxhash64,
)

from clickloom import filesystem
from clickloom.shipping import register_module_by_value
from clickloom.workspace import materialize, new_temp_path

register_module_by_value(__name__)

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_BLOCK_KEYS = ["path", "block_start"]
_SEGMENT_PATH_PATTERN = r"^file_name=([^/]+)/first_line=(-?\d+)/"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under ``folder``, stripping LF or CRLF. Large files are split across tasks."""
    numbered_df = with_line_numbers(scan_lines(spark, folder))
    return numbered_df.select(
        "file_name", "line_no", _strip_trailing_cr().alias("line_text")
    )


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text``, skipping each file's header, in a single pass without a shuffle."""
    text_df = spark.read.text(path, **_TEXT_OPTIONS)
    path_hash = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    )
    lines = text_df.select(
        coalesce(path_hash, lit(0)).alias("opening"), text_df.value.alias("line_text")
    )
    data_lines = lines.mapInArrow(_skip_headers, "line_text string")
    return data_lines.select(_strip_trailing_cr().alias("line_text"))


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line_text`` with its ``path`` (relative URI) and its split's ``block_start``."""
    return _select_line_columns(spark.read.text(folder, **_TEXT_OPTIONS), folder)


def stream_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream lines from new, complete files with the same schema as :func:`scan_lines`.

    Use ``tail_files`` for files that are still being appended to.
    """
    folder = filesystem.make_folder(spark, folder)
    text_df = spark.readStream.options(**options).text(folder, **_TEXT_OPTIONS)
    return _select_line_columns(text_df, folder)


def with_line_numbers(scanned_df: DataFrame, temp_dir: str | None = None) -> DataFrame:
    """Add ``file_name`` and ``line_no`` to the output of :func:`scan_lines`.

    The input must retain all rows in their original order and partitions. It is materialized first
    because a second scan could produce different splits if executors have been added or removed.
    """
    temp_dir = temp_dir or new_temp_path(scanned_df.sparkSession, "lines")
    lines = materialize(with_position(scanned_df), f"{temp_dir}/lines")
    return number_lines(lines, materialize(index_blocks(lines), f"{temp_dir}/blocks"))


def with_position(lines: DataFrame) -> DataFrame:
    """Add ``position``, a sequential ID within each block. Apply directly after the scan."""
    return lines.withColumn("position", monotonically_increasing_id())


def index_blocks(lines: DataFrame) -> DataFrame:
    """Aggregate lines with a ``position`` into one row per ``path`` and ``block_start``.

    Each row includes the block's ``file_name``, ``first_line_no`` and line count (``lines``).
    """
    relative_path = _percent_decode(col("path"))
    segment_file = nullif(
        regexp_extract(relative_path, _SEGMENT_PATH_PATTERN, 1), lit("")
    )
    segment_start = regexp_extract(relative_path, _SEGMENT_PATH_PATTERN, 2).try_cast(
        "bigint"
    )
    running_sum = F.sum("lines").over(Window.partitionBy("path").orderBy("block_start"))
    return (
        lines.groupBy(*_BLOCK_KEYS)
        .agg(count("*").alias("lines"), F.min("position").alias("first_position"))
        .withColumns(
            {
                "file_name": coalesce(_percent_decode(segment_file), relative_path),
                "first_line_no": coalesce(segment_start, lit(1))
                + running_sum
                - col("lines"),
            }
        )
    )


def number_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join lines to their block metadata and add ``index`` (within the block) and ``line_no``."""
    return (
        lines.join(blocks, _BLOCK_KEYS, "left")
        .withColumn("index", col("position") - col("first_position"))
        .withColumn("line_no", col("first_line_no") + col("index"))
    )


def _skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop each file's header, detected where ``opening`` changes to a nonzero value.

    ``opening`` is the file path hash in a file's first block and 0 in all later blocks.
    """
    previous_hash = 0
    for batch in batches:
        hashes = np.append(previous_hash, batch["opening"].to_numpy())
        previous_hash = hashes[-1]
        yield batch.select(["line_text"]).filter(
            (hashes[1:] == hashes[:-1]) | (hashes[1:] == 0)
        )


def _strip_trailing_cr() -> Column:
    text = col("line_text")
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _select_line_columns(text_df: DataFrame, folder: str) -> DataFrame:
    uri_prefix = filesystem.get_uri_prefix(text_df.sparkSession, folder)
    path = col("_metadata.file_path")
    return text_df.select(
        substr(path, instr(path, uri_prefix) + len(uri_prefix)).alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line_text"),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
