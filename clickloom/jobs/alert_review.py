"""The review queue of alerted IP addresses and the events that triggered their alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.operators.activity import minute_alerts, assign_event_windows
from clickloom.operators.joins import join_salted
from clickloom.operators.ordering import with_row_no
from clickloom.schemas import ACTIVITY_EVENTS
from clickloom.sinks.keyed_table import KeyedTable, partition_by_day
from clickloom.workspace import materialize, temporary_folder

_QUEUE_SCHEMA = (
    "ip string, queue_no bigint, alerts bigint, evidence_events bigint, busiest_minute bigint, "
    "in_history boolean"
)


def queue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of IP addresses awaiting a verdict, ranked by descending alert count."""
    return KeyedTable(spark, path, _QUEUE_SCHEMA, ["ip"])


def evidence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of events in each queued IP's alert windows, with the rule that fired."""
    schema = f"{ACTIVITY_EVENTS}, window_start bigint, problem string"
    return KeyedTable(
        spark,
        path,
        schema,
        ["window_start", "event_id"],
        partition_by_day("window_start"),
    )


def queue_for_review(
    events: DataFrame,
    history: DataFrame,
    verdicts: DataFrame,
    queue: KeyedTable,
    evidence: KeyedTable,
    rules: BotRules = DEFAULT_RULES,
) -> None:
    """Overwrite the queue and evidence tables, dropping IP addresses that now have a verdict.

    The evidence is written first, so no address is ever queued without it.
    """
    reviewed = verdicts.filter(col("is_bot").isNotNull())
    with temporary_folder(events.sparkSession) as temp_dir:
        open_alerts = minute_alerts(events, rules).join(reviewed, "ip", "left_anti")
        open_alerts = materialize(open_alerts, f"{temp_dir}/alerts")
        evidence.replace(_join_evidence_events(open_alerts, events))
        queue.replace(_rank_addresses(open_alerts, history))


def _join_evidence_events(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Join events to alerts by IP address and minute, salting to limit skew from traffic bursts."""
    join_keys = ["ip", "window_start"]
    return join_salted(
        assign_event_windows(events),
        alerts.select(*join_keys, "problem"),
        join_keys,
        col("event_id"),
    )


def _rank_addresses(alerts: DataFrame, history: DataFrame) -> DataFrame:
    known_ips = history.select("ip", lit(True).alias("in_history")).distinct()
    busiest_minute = F.min(struct(-col("calls"), "window_start"))["window_start"]
    addresses = (
        alerts.groupBy("ip")
        .agg(
            count("*").alias("alerts"),
            F.sum("calls").alias("evidence_events"),
            busiest_minute.alias("busiest_minute"),
        )
        .join(known_ips, "ip", "left")
        .fillna({"in_history": False})
    )
    priority_order = [desc("alerts"), desc("evidence_events"), "ip"]
    return with_row_no(addresses, priority_order).withColumnRenamed(
        "row_no", "queue_no"
    )
