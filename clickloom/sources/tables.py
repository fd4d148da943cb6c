"""Batch and streaming readers for Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom import filesystem
from clickloom.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``TABLES`` from ``<table_name>.parquet``, either a file or a folder."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder`` or any of its subfolders."""
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(
        filesystem.make_folder(spark, folder), recursiveFileLookup=True
    )
