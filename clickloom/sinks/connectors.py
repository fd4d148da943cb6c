"""Sinks for external systems. Their Spark connector packages must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Columns of a database alert table. The primary key must be ``((has_ip, ip), window_start)``:
# two one-minute windows for an IP can share ``ts`` and ``id``, and key columns cannot be null.
ALERT_COLUMNS = (
    "ip IS NOT NULL AS has_ip",
    "coalesce(ip, '') AS ip",
    "window_start",
    "problem",
    "ts",
    "id",
)


@dataclass(frozen=True)
class Connector:
    """An append-mode sink defined by a Spark format, options and SQL column expressions.

    A retried micro-batch writes the same values again, so writes are idempotent if the target
    store upserts by key.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    columns: tuple[str, ...] = ("*",)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the destination."""
        writer = df.selectExpr(*self.columns).write.format(self.format)
        writer.options(**self.options).mode("append").save()


Destination = str | Connector


def cassandra_table(
    host: str, keyspace: str, table: str, columns: tuple[str, ...] = ALERT_COLUMNS
) -> Connector:
    """Return a connector that writes to a Cassandra table."""
    options = {
        "spark.cassandra.connection.host": host,
        "keyspace": keyspace,
        "table": table,
    }
    return Connector("org.apache.spark.sql.cassandra", options, columns)


def kafka_topic(brokers: str, topic: str) -> Connector:
    """Return a Kafka connector that publishes each ``payload`` without a key, with ``acks=all``."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "topic": topic,
    }
    return Connector("kafka", options, ("payload AS value",))


def console() -> Connector:
    """Return a console connector for debugging. It prints every row, so keep batches small."""
    return Connector("console", {"truncate": "false", "numRows": str(2**31 - 1)})
