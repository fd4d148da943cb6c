"""An alert table that stores the latest alert per IP address and minute, with a retention period."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from clickloom.functions.columns import floor_to
from clickloom.functions.times import DAY, MINUTE
from clickloom.operators.alerts import normalize_stored_alerts
from clickloom.sinks.folders import append_batch
from clickloom.sinks.keyed_table import KeyedTable, partition_by_day
from clickloom.workspace import materialize, temporary_folder

logger = logging.getLogger(__name__)

RETENTION_S = 7 * DAY


def current_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current alerts, keyed by IP address and minute, with times in seconds."""
    schema = "ip string, alert_minute bigint, problem string, ts bigint, id bigint"
    return KeyedTable(
        spark, path, schema, ["ip", "alert_minute"], partition_by_day("alert_minute")
    )


def store_alerts(alerts: DataFrame, table: KeyedTable, quarantine: str) -> None:
    """Upsert ``alerts`` into ``table``, writing rows with a null IP address to ``quarantine``.

    Each key keeps the row with the latest ``ts``, breaking ties by the smallest ``problem`` and
    then the smallest ``id``. The resulting table is unaffected by write order or repeated writes.
    """
    append_batch(alerts.filter(col("ip").isNull()), quarantine, table.next_version())
    sort_key = struct(-col("ts"), "problem", isnull("id"), "id", "ts")

    def select_latest(versions: DataFrame) -> DataFrame:
        latest = versions.groupBy(*table.key).agg(F.min(sort_key).alias("best"))
        return latest.select(*table.key, "best.problem", "best.ts", "best.id")

    incoming = normalize_stored_alerts(alerts).withColumn(
        "alert_minute", floor_to("ts", MINUTE)
    )
    with temporary_folder(table.spark) as temp_dir:
        incoming = materialize(select_latest(incoming), f"{temp_dir}/offered")
        table.upsert(select_latest(incoming.unionByName(table.lookup(incoming))))


def expire_alerts(
    table: KeyedTable, now: int, retention_s: int = RETENTION_S
) -> list[str]:
    """Compact the table into one folder, dropping old versions and expired alerts.

    The replacement is atomic, so an interruption leaves the old table intact. Superseded folders
    that ``table`` wrote in this run are then deleted. The library never deletes folders from
    earlier runs; they are logged and returned for external cleanup.
    """
    table.replace(table.read().filter(col("ts") >= now - retention_s))
    table.release_old_versions()
    unused_folders = table.superseded_folders()
    for folder in unused_folders:
        logger.info("no longer used: %s", folder)
    return unused_folders
