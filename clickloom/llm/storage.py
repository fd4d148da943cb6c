"""Corpus table I/O and checkpointing of intermediate results."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from clickloom import filesystem
from clickloom.settings import sql_settings
from clickloom.workspace import new_temp_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` from ``<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def checkpoint_rows(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` or a new directory in ``spark.checkpoint.dir``, and read it back.

    Downstream stages can then survive executor loss without recomputing ``df``, so Spark is
    configured to delete its shuffle files immediately. They can be as large as the corpus.
    """
    spark = df.sparkSession
    path = path or new_temp_path(spark, "corpus")
    _write(df, path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_row_no(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with a unique ``row_no``, a salt that distributes even duplicate rows.

    The values are read back from the files, so partitioning is deterministic across task retries.
    """
    return checkpoint_rows(df.withColumn("row_no", monotonically_increasing_id()))


def write_atomically(df: DataFrame, path: str) -> None:
    """Write ``df`` to a sibling staging directory, then rename it to the unused ``path``."""
    parent, _, name = filesystem.qualify_path(df.sparkSession, path).rpartition("/")
    staging_path = f"{parent}/_{name}-{uuid.uuid4().hex}"
    _write(df, staging_path)
    filesystem.publish(df.sparkSession, staging_path, path)


def _write(df: DataFrame, path: str) -> None:
    with sql_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(path, compression="zstd")
