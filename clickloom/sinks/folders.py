"""Append-only Parquet tables with idempotent writes.

Rows are written to a hidden staging folder and renamed into place, so readers never see a partial
write. Like Spark's streaming checkpoints, this requires a file system with atomic rename.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickloom import filesystem
from clickloom.filesystem import ManagedFolder


def read_folder(
    spark: SparkSession, table_path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if it does not exist."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not filesystem.exists(spark, table_path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(table_path).select(*schema.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(lit(False))


def write_if_absent(
    df: DataFrame, table_path: str, subfolder: str
) -> ManagedFolder | None:
    """Write ``df`` to ``subfolder`` and return the folder, or return None if it already exists."""
    if filesystem.exists(df.sparkSession, f"{table_path}/{subfolder}"):
        return None
    folder = ManagedFolder(df.sparkSession, f"{table_path}/_staging")
    df.write.parquet(folder.path, "append")
    folder.publish(f"{table_path}/{subfolder}")
    return folder


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> ManagedFolder | None:
    """Append a micro-batch's output unless an earlier attempt already wrote it."""
    return write_if_absent(df, table_path, f"batch={batch_id}")


def append_unless_empty(df: DataFrame, table_path: str, batch_id: int) -> bool:
    """Like :func:`append_batch`, but skip empty batches. Return False if already written.

    A stream's first batch is written even if empty, so readers can infer the table's schema.
    """
    spark = df.sparkSession
    subfolder = f"batch={batch_id}"
    if batch_id == 0 or filesystem.exists(spark, f"{table_path}/{subfolder}"):
        return append_batch(df, table_path, batch_id) is not None
    staging = ManagedFolder(spark, f"{table_path}/_staging")
    batch_col = lit(batch_id).alias("batch")
    df.select("*", batch_col).write.partitionBy("batch").parquet(staging.path, "append")
    if filesystem.exists(spark, f"{staging.path}/{subfolder}"):
        filesystem.publish(
            spark, f"{staging.path}/{subfolder}", f"{table_path}/{subfolder}"
        )
    staging.remove()
    return True


def append_missing(
    df: DataFrame, table_path: str, key: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append rows whose non-null ``key`` is not already present in their target partition.

    Only the partitions that occur in ``df`` are listed and read.
    """
    spark = df.sparkSession
    new_df = df.join(
        _read_matching_partitions(df, table_path, partition_by), list(key), "left_anti"
    )
    staging = ManagedFolder(spark, f"{table_path}/_staging")
    partition_cols = [*partition_by, "load"]
    output_df = new_df.select(*df.columns, lit(f"l{staging.name}").alias("load"))
    output_df.write.partitionBy(*partition_cols).parquet(staging.path, "append")
    for folder in filesystem.glob(spark, staging.path + "/*=*" * len(partition_cols)):
        filesystem.publish(
            spark, folder, table_path + folder.removeprefix(staging.path)
        )
    staging.remove()


def _read_matching_partitions(
    df: DataFrame, table_path: str, partition_by: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    if not partition_by:
        return read_folder(spark, table_path, df.schema)
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    partitions_df = df.select(
        *[col(name).cast("string") for name in partition_by]
    ).distinct()
    paths = [
        "/".join(
            [
                table_path,
                *map(catalog_utils.getPartitionPathString, partition_by, values),
            ]
        )
        for values in partitions_df.collect()
    ]
    if existing_paths := [path for path in paths if filesystem.exists(spark, path)]:
        existing_df = (
            spark.read.schema(df.schema)
            .option("basePath", table_path)
            .parquet(*existing_paths)
        )
        # Spark reads empty-string partition values back as null.
        return existing_df.fillna("", list(partition_by))
    return empty_dataframe(spark, df.schema)
