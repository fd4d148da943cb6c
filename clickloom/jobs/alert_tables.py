"""Batch maintenance of alert tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from clickloom.functions.addresses import legacy_alert_id
from clickloom.functions.columns import floor_to
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.functions.times import DAY, MINUTE
from clickloom.operators.activity import minute_alerts, assign_event_windows
from clickloom.operators.alerts import normalize_stored_alerts
from clickloom.schemas import ALERTS
from clickloom.sinks.folders import append_batch
from clickloom.sinks.keyed_table import KeyedTable, partition_by_day
from clickloom.workspace import materialize, temporary_folder

KEPT = "kept"
INSERTED = "inserted"
REPLACED = "replaced"


def backfill_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the legacy-schema alert table, keyed by IP address and one-minute window end."""
    return KeyedTable(
        spark, path, ALERTS, ["ip", "ts"], partition_by_day(col("ts") - MINUTE)
    )


def minute_alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table keyed by IP and minute; ``outcome`` tracks changes since import."""
    schema = "ip string, alert_minute bigint, problem string, outcome string"
    return KeyedTable(
        spark, path, schema, ["ip", "alert_minute"], partition_by_day("alert_minute")
    )


def backfill_alerts(
    events: DataFrame, table: KeyedTable, rules: BotRules = DEFAULT_RULES
) -> None:
    """Overwrite the table's alerts for every UTC day present in ``events``.

    Other day partitions are neither read nor rewritten.
    """
    alerts = (
        minute_alerts(events, rules)
        .withColumn("ts", col("window_start") + MINUTE)
        .withColumn("id", legacy_alert_id("ip", "ts"))
    )
    if table.next_version() == 0:
        table.replace(alerts)
        return
    # Represent each backfilled day by the end of its first one-minute window.
    days = (
        assign_event_windows(events, DAY)
        .select((col("window_start") + MINUTE).alias("ts"))
        .distinct()
    )
    with temporary_folder(table.spark) as temp_dir:
        alerts = materialize(alerts, f"{temp_dir}/alerts")
        days = materialize(days, f"{temp_dir}/days")
        stale_alerts = (
            table.read(near=days)
            .withColumn("day", floor_to(col("ts") - MINUTE, DAY) + MINUTE)
            .join(days.toDF("day"), "day", "left_semi")
            .join(alerts, table.key, "left_anti")
        )
        table.upsert(alerts, delete=stale_alerts)


def import_history(history: DataFrame, table: KeyedTable, quarantine: str) -> None:
    """Initialize the table from historical alerts; do nothing if it is already initialized.

    Keep the latest alert per IP address and minute, breaking ties by the smallest ``problem``.
    Alerts with a null IP address are written to ``quarantine``.
    """
    if table.next_version() > 0:
        return
    append_batch(history.filter(col("ip").isNull()), quarantine, 0)
    table.replace(
        normalize_stored_alerts(history)
        .groupBy("ip", floor_to("ts", MINUTE).alias("alert_minute"))
        .agg(F.min(struct(-col("ts"), "problem"))["problem"].alias("problem"))
        .withColumn("outcome", lit(KEPT))
    )


def upsert_alerts(
    events: DataFrame, table: KeyedTable, rules: BotRules = DEFAULT_RULES
) -> None:
    """Compute alerts from ``events`` and upsert them by IP address and one-minute window end."""
    alerts = minute_alerts(events, rules).withColumn(
        "alert_minute", col("window_start") + MINUTE
    )
    with temporary_folder(table.spark) as temp_dir:
        alerts = materialize(alerts, f"{temp_dir}/alerts")
        imported = table.lookup(alerts).filter(col("outcome") != INSERTED)
        replaced = imported.select(*table.key, lit(REPLACED).alias("outcome"))
        table.upsert(
            alerts.join(replaced, table.key, "left").fillna({"outcome": INSERTED})
        )
