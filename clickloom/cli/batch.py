"""Batch commands. ``source`` is a Parquet table unless otherwise noted."""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clickloom import schemas
from clickloom.cli.locations import open_whole_topic, parse_topic_destination
from clickloom.functions.rules import DEFAULT_RULES, BotRules
from clickloom.jobs import (
    alert_retention,
    alert_review,
    alert_tables,
    click_files,
    dead_letters,
    event_files,
    publish,
)
from clickloom.jobs.session_report import run_session_report
from clickloom.jobs.session_table import merge_exports, session_table
from clickloom.learning import addresses
from clickloom.learning.features import build_address_profiles
from clickloom.learning.logistic import LogisticModel
from clickloom.operators.anchored import LENGTH_S
from clickloom.operators.sessions import GAP_S
from clickloom.plans.catalog import named_queries
from clickloom.sources.line_files import read_lines
from clickloom.streaming.blocklist import block_table
from clickloom.streaming.messages import message_count_table
from clickloom.streaming.probe import run_probe
from clickloom.streaming.sessions import funnel_table, ranking_table
from clickloom.streaming.totals import address_total_table, offender_traffic_table

KEYED_TABLES = {
    "sessions": session_table,
    "activity": event_files.activity_table,
    "backfilled-alerts": alert_tables.backfill_table,
    "minute-alerts": alert_tables.minute_alert_table,
    "current-alerts": alert_retention.current_alert_table,
    "review-queue": alert_review.queue_table,
    "review-evidence": alert_review.evidence_table,
    "message-counts": message_count_table,
    "blocks": block_table,
    "address-totals": address_total_table,
    "offender-traffic": offender_traffic_table,
    "product-ranking": ranking_table,
    "session-funnel": funnel_table,
}


def session_report(
    spark: SparkSession,
    source: str,
    output: str,
    gap_s: int = GAP_S,
    length_s: int = LENGTH_S,
) -> None:
    """Sessionize click CSV files and write session statistics to a new folder."""
    run_session_report(spark, source, output, gap_s, length_s)


def check_click_files(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> None:
    """Quarantine invalid lines in click CSV files and write per-file counts."""
    click_files.check_click_files(read_lines(spark, source), quarantine).write.parquet(
        output
    )


def export_clicks(spark: SparkSession, source: str, output: str) -> None:
    """Export deduplicated clicks to a new folder, globally sorted by time."""
    click_files.export_sorted(_read_parquet(spark, source, schemas.CLICKS), output)


def merge_sessions(
    spark: SparkSession, source: str, table: str, gap_s: int = GAP_S
) -> None:
    """Merge unprocessed click exports into the session table."""
    merge_exports(
        _read_parquet(spark, source, schemas.SHOP_EVENTS),
        session_table(spark, table),
        gap_s,
    )


def load_event_files(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> None:
    """Validate JSON event files and upsert them into the activity table."""
    event_files.load_event_files(
        source, event_files.activity_table(spark, table), quarantine
    )


def publish_events(
    spark: SparkSession,
    source: str,
    destination: str,
    unsent: str,
    topic: str = schemas.PROBE_TOPIC,
    ledger: str | None = None,
) -> None:
    """Publish each typed event once to a topic folder, or to Kafka with a --ledger folder."""
    sink = parse_topic_destination(destination, topic)
    publish.publish_events(_read_events(spark, source), sink, topic, unsent, ledger)


def probe(
    spark: SparkSession,
    source: str,
    destination: str,
    progress: str,
    output: str,
    topic: str = schemas.PROBE_TOPIC,
) -> None:
    """Publish typed events to a topic, consume them and reconcile the counts."""
    sink = parse_topic_destination(destination, topic)
    read_topic = partial(open_whole_topic, spark, destination, topic)
    run_probe(_read_events(spark, source), sink, read_topic, topic, progress, output)


def replay_dead_letters(spark: SparkSession, source: str, table: str) -> None:
    """Recover quarantined events that are valid apart from double JSON encoding."""
    dead_letters.replay_dead_letters(
        _read_parquet(spark, source, schemas.MESSAGES), table
    )


def backfill_alerts(
    spark: SparkSession, source: str, table: str, rules: BotRules = DEFAULT_RULES
) -> None:
    """Recompute alerts for the days covered by the source events."""
    target_table = alert_tables.backfill_table(spark, table)
    alert_tables.backfill_alerts(_read_events(spark, source), target_table, rules)


def upsert_alerts(
    spark: SparkSession,
    source: str,
    history: str,
    table: str,
    quarantine: str,
    rules: BotRules = DEFAULT_RULES,
) -> None:
    """Compute and upsert alerts by IP address and minute, seeding a new table from --history."""
    target_table = alert_tables.minute_alert_table(spark, table)
    alert_tables.import_history(
        _read_parquet(spark, history, schemas.ALERTS), target_table, quarantine
    )
    alert_tables.upsert_alerts(_read_events(spark, source), target_table, rules)


def expire_alerts(
    spark: SparkSession,
    table: str,
    history: str | None = None,
    now: int | None = None,
    retention_s: int = alert_retention.RETENTION_S,
) -> None:
    """Load any --history into the current alerts table, expire old alerts and compact the table."""
    target_table = alert_retention.current_alert_table(spark, table)
    if history is not None:
        history_df = _read_parquet(spark, history, schemas.ALERTS)
        alert_retention.store_alerts(history_df, target_table, f"{table}/quarantine")
    alert_retention.expire_alerts(
        target_table, int(time.time()) if now is None else now, retention_s
    )


def queue_for_review(
    spark: SparkSession,
    source: str,
    history: str,
    verdicts: str,
    queue: str,
    evidence: str,
    rules: BotRules = DEFAULT_RULES,
) -> None:
    """Queue flagged IP addresses with no verdict for review, along with the supporting events."""
    alert_review.queue_for_review(
        _read_events(spark, source),
        _read_parquet(spark, history, schemas.ALERTS),
        _read_parquet(spark, verdicts, schemas.VERDICTS),
        alert_review.queue_table(spark, queue),
        alert_review.evidence_table(spark, evidence),
        rules,
    )


def train_bot_model(
    spark: SparkSession, source: str, verdicts: str, model: str
) -> None:
    """Train a bot detection model on events and verdicts, and save it to a new JSON file."""
    profiles_df = build_address_profiles(_read_events(spark, source))
    trained_model = addresses.train_bot_model(
        profiles_df, _read_parquet(spark, verdicts, schemas.VERDICTS)
    )
    trained_model.save(spark, model)


def score_bots(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Score every IP address in the events with a saved bot detection model."""
    profiles_df = build_address_profiles(_read_events(spark, source))
    scored_df = addresses.score_bots(profiles_df, LogisticModel.load(spark, model))
    scored_df.select("ip", "calls", "bot_score").write.parquet(output)


def read_table(
    spark: SparkSession,
    kind: str,
    table: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Print the current rows of a keyed table, or export them as plain Parquet."""
    if kind not in KEYED_TABLES:
        raise SystemExit(
            f"no kind of table {kind!r}; there are: {', '.join(KEYED_TABLES)}"
        )
    _write_or_show(KEYED_TABLES[kind](spark, table).read(), output, rows)


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None, rows: int = 20
) -> None:
    """Run a named query on a folder of input tables, and write or print its result."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(f"no query {name!r}; there are: {', '.join(sorted(queries))}")
    _write_or_show(queries[name](spark, data), output, rows)


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_events(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, schemas.ACTIVITY_EVENTS)


def _write_or_show(df: DataFrame, output: str | None, rows: int) -> None:
    if output is None:
        df.show(rows, truncate=False)
    else:
        df.write.parquet(output)
