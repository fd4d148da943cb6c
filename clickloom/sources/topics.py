"""Message streams from Kafka or from a folder that simulates a broker.

Both use the ``schemas.MESSAGES`` schema, so every job can run on either source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.schemas import MESSAGES
from clickloom.sources.tables import stream_table


def kafka_options(
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id: str | None = None,
) -> dict[str, str]:
    """Build options for Spark's Kafka source. Offsets are stored in the job's checkpoint folder."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return options if group_id is None else {**options, "kafka.group.id": group_id}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``MESSAGES`` schema."""
    return records_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


def stream_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream from Kafka using :func:`kafka_options`. Requires the ``spark-sql-kafka`` package."""
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def stream_topic_folder(
    spark: SparkSession, folder: str, topic: str, **options: object
) -> DataFrame:
    """Stream the messages for ``topic`` from a folder of Parquet files."""
    return stream_table(spark, folder, MESSAGES, **options).filter(
        col("topic") == topic
    )
