"""Resolve command-line paths and URIs to sources and sinks."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from clickloom.sinks.connectors import (
    Destination,
    cassandra_table,
    console,
    kafka_topic,
)
from clickloom.sources.line_files import stream_lines
from clickloom.sources.topics import kafka_options, stream_kafka, stream_topic_folder
from clickloom.streaming.file_ingest import stream_tailed_lines
from clickloom.streaming.run import StreamRun


def parse_kafka_options(source: str, topic: str) -> dict[str, str] | None:
    """Parse options from ``kafka://host:port,...?option=value``; return ``None`` for a folder."""
    url = urlsplit(source)
    if url.scheme != "kafka":
        return None
    return {**kafka_options(url.netloc, topic), **dict(parse_qsl(url.query))}


def read_message_stream(
    spark: SparkSession, source: str, topic: str, **limits: int
) -> DataFrame:
    """Stream ``topic`` from Kafka or a topic folder. ``limits`` apply only to folders."""
    if options := parse_kafka_options(source, topic):
        return stream_kafka(spark, options)
    return stream_topic_folder(spark, source, topic, **limits)


def read_line_stream(
    spark: SparkSession, folder: str, tail: bool, run: StreamRun
) -> DataFrame:
    """Stream lines from a folder of complete files, or of growing files if ``tail`` is set."""
    if tail:
        return stream_tailed_lines(spark, folder, run)
    return stream_lines(spark, folder, **run.file_limits)


def parse_topic_destination(destination: str, topic: str) -> Destination:
    """Parse a topic sink: ``kafka://host:port`` or a topic folder path."""
    url = urlsplit(destination)
    return kafka_topic(url.netloc, topic) if url.scheme == "kafka" else destination


def open_whole_topic(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Stream a topic like :func:`read_message_stream`, but from the earliest Kafka offsets."""
    if options := parse_kafka_options(source, topic):
        return stream_kafka(spark, options | {"startingOffsets": "earliest"})
    return stream_topic_folder(spark, source, topic)


def parse_alert_destination(destination: str) -> Destination:
    """Parse an alert sink: ``cassandra://host/keyspace/table``, ``console`` or a folder path."""
    url = urlsplit(destination)
    if url.scheme == "cassandra":
        keyspace, table = url.path.strip("/").split("/")
        return cassandra_table(url.netloc, keyspace, table)
    return console() if destination == "console" else destination
