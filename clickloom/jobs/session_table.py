"""A session table updated incrementally from daily click exports."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from clickloom.operators.sessions import (
    GAP_S,
    SESSION_KEYS,
    filter_complete_clicks,
    extend_sessions,
)
from clickloom.sinks.keyed_table import KeyedTable, partition_by_hash
from clickloom.workspace import materialize, temporary_folder

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"

_KEY = [*SESSION_KEYS, "session_start"]
_SCHEMA = (
    "user_id string, category string, session_start timestamp, last_event timestamp, "
    "event_count bigint"
)


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the session table, keyed by user, category and start time."""
    return KeyedTable(spark, path, _SCHEMA, _KEY, partition_by_hash(*SESSION_KEYS))


def merge_exports(clicks: DataFrame, table: KeyedTable, gap_s: int = GAP_S) -> None:
    """Merge unprocessed exports from ``clicks`` into the table; each export must be complete.

    Only the sessions of users and categories with new clicks are recomputed. The merged
    ``export_day`` values are committed atomically with the changes, so no export is counted twice.
    """
    merged_days = json.loads(table.note() or "[]")
    incoming_days = {
        str(row.export_day) for row in clicks.select("export_day").distinct().collect()
    }
    new_days = sorted(incoming_days.difference(merged_days))
    if not new_days:
        return
    is_new_export = col("export_day").isin([lit(day).cast("date") for day in new_days])
    new_clicks = filter_complete_clicks(clicks).filter(is_new_export)
    affected = table.lookup(new_clicks.select(*SESSION_KEYS))
    outcome = col("outcome")
    with temporary_folder(table.spark) as temp_dir:
        session_diff = compare_sessions(
            affected, extend_sessions(affected, new_clicks, gap_s)
        )
        changes = materialize(
            session_diff.filter(outcome != UNCHANGED), f"{temp_dir}/changes"
        )
        table.upsert(
            changes.filter(outcome != DELETED),
            delete=changes.filter(outcome == DELETED),
            note=json.dumps(merged_days + new_days),
        )


def compare_sessions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label every session in either input with its ``outcome``; deleted rows keep old values."""
    values = struct("last_event", "event_count")
    before, after = col("before"), col("after")
    outcome = (
        when(before.isNull(), INSERTED)
        .when(after.isNull(), DELETED)
        .when(before == after, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        old.select(*_KEY, values.alias("before"))
        .join(new.select(*_KEY, values.alias("after")), _KEY, "full")
        .withColumn("values", coalesce(after, before))
        .select(*_KEY, "values.*", outcome.alias("outcome"))
    )
