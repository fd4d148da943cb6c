"""Tests for the command-line interface. Hosts and file contents are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import current_date

from clickloom import schemas
from clickloom.cli import parse
from clickloom.cli.commands import COMMANDS, StreamCommand
from clickloom.cli.locations import parse_alert_destination, parse_kafka_options
from clickloom.functions.rules import CLICK_RATIO, BotRules
from clickloom.settings import sql_settings
from clickloom.sinks.connectors import cassandra_table
from clickloom.sources.click_csv import HEADER
from clickloom.sources.topics import from_kafka_records
from clickloom.streaming.messages import message_count_table
from tests.helpers import (
    T0,
    at,
    make_user_clicks,
    event_json,
    events,
    messages,
    rows_of,
    table,
)

# Command lines that each write one row to OUT, paired with the table kind if OUT is a keyed table.
ONE_ROW_JOBS = [
    ("export-clicks --source IN/clicks --output OUT", None),
    ("merge-sessions --source IN/clicks --table OUT", "sessions"),
    (
        "load-event-files --source IN/files/one --table OUT --quarantine OUT-bad",
        "activity",
    ),
    ("replay-dead-letters --source IN/topic --table OUT", None),
    ("backfill-alerts --source IN/events --table OUT", "backfilled-alerts"),
    (
        "upsert-alerts --source IN/events --history IN/history --table OUT --quarantine OUT-bad",
        "minute-alerts",
    ),
    (
        "files-to-alerts --source IN/files --topic-folder OUT-topic --alerts OUT "
        "--quarantine OUT-bad",
        None,
    ),
    ("archive-messages --source IN/topic/part=plain --archive OUT", None),
    (
        "event-time-alerts --source IN/topic --alerts OUT --quarantine OUT-bad --health OUT-h",
        None,
    ),
    (
        "expire-alerts --history IN/history --table OUT --now 1742000000",
        "current-alerts",
    ),
    (
        "queue-for-review --source IN/events --history IN/history --verdicts IN/undecided "
        "--queue OUT --evidence OUT-evidence",
        "review-queue",
    ),
    (
        "redelivery-safe-alerts --source IN/topic --alerts OUT --quarantine OUT-bad "
        "--config IN/any-call.toml",
        None,
    ),
    ("sliding-alerts --source IN/events --alerts OUT --slide-s 60", None),
    ("early-alerts --source IN/events --alerts OUT --config IN/strict.toml", None),
    ("blocklist --source IN/events --table OUT", "blocks"),
    ("unexplained-clicks --source IN/events --output OUT", None),
    ("window-counts --source IN/events --output OUT", None),
    ("running-totals --source IN/events --table OUT", "address-totals"),
    (
        "offender-traffic --source IN/events --history IN/history --table OUT",
        "offender-traffic",
    ),
    (
        "live-bot-scores --source IN/events --verdicts IN/verdicts --models OUT-m --output OUT",
        None,
    ),
    ("gap-sessions --source IN/clicks --output OUT", None),
    ("anchored-sessions --source IN/clicks --table OUT", "sessions"),
    ("product-dwell --source IN/clicks --table OUT", "product-ranking"),
    ("session-funnel --source IN/clicks --table OUT", "session-funnel"),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write one bot burst and one duplicated shop click in every input format the commands read."""
    input_dir = tmp_path_factory.mktemp("inputs")
    click_json = event_json("click", "bot", T0)
    burst = [
        ("click", "bot", 0, 2),
        ("view", "bot", 0, 1),
        *[("click", "bot", 0, 1)] * 3,
    ]
    tables = {
        "events": events(spark, burst),
        "clicks": make_user_clicks(spark, 0, 0).withColumn(
            "export_day", current_date()
        ),
        "history": table(spark, [("bot", CLICK_RATIO, T0 + 60, 1)], schemas.ALERTS),
        "verdicts": table(spark, [("bot", True, date(2025, 3, 20))], schemas.VERDICTS),
        "undecided": table(spark, [("bot", None, date(2025, 3, 20))], schemas.VERDICTS),
        "topic/part=plain": messages(spark, [(0, click_json)] * 4).replace(
            [1, 2, 3], 0, "offset_no"
        ),
        "topic/part=quoted": messages(
            spark, [(0, json.dumps(click_json))], first_offset=1
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}")
    (input_dir / "files/one").mkdir(parents=True)
    (input_dir / "files/one/event.json").write_text(click_json)
    (input_dir / "files/three.json").write_text(f"{click_json},\n" * 3)
    (input_dir / "strict.toml").write_text("[rules]\nmax_calls = 4\n")
    (input_dir / "any-call.toml").write_text("[rules]\nmax_calls = 0\n")
    return input_dir


def run(spark, command_line: str) -> None:
    name, options, _ = parse(command_line.split())
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        COMMANDS[name](spark, **options)


def test_flags_override_config_file(tmp_path):
    config = tmp_path / "jobs.toml"
    config.write_text(
        '[spark]\n"spark.master" = "local[2]"\n[rules]\nmax_calls = 9\n'
        '[backfill-alerts]\nsource = "events"\ntable = "from-file"\n'
    )
    assert parse(
        ["backfill-alerts", "--config", str(config), "--table", "from-flag"]
    ) == (
        "backfill-alerts",
        {"source": "events", "table": "from-flag", "rules": BotRules(max_calls=9)},
        {"spark.master": "local[2]"},
    )


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        parse(["session-report", "--source", "clicks"])
    assert "needs --output" in capsys.readouterr().err


def test_parses_source_and_destination_uris():
    assert parse_kafka_options("/data/topic", "events") is None
    assert parse_kafka_options("kafka://a:1,b:2?kafka.group.id=bots", "events") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "events",
        "startingOffsets": "latest",
        "kafka.group.id": "bots",
    }
    assert parse_alert_destination("hdfs://data/alerts") == "hdfs://data/alerts"
    assert parse_alert_destination("cassandra://db/site/bots") == cassandra_table(
        "db", "site", "bots"
    )


def test_converts_kafka_records_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(
        table(spark, [(None, b"{}", "events", 2, 9, at(0))], schema)
    )
    assert messages_df.dtypes == table(spark, [], schemas.MESSAGES).dtypes
    assert rows_of(messages_df) == [("events", 2, 9, at(0), b"{}")]


def test_validates_click_files_and_writes_session_report(spark, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    lines = [
        HEADER,
        "tea,green,u1,2025-03-14 00:00:00,upvote",
        "tea,black,u1,2025-03-14 00:01:30,",
    ]
    (tmp_path / "csv/day.csv").write_text(
        "\r\n".join([*lines, "", "tea,black,u1,soon,upvote"])
    )
    source = f"--source {tmp_path}/csv"
    quarantine = f"{tmp_path}/quarantine"
    run(
        spark,
        f"check-click-files {source} --output {tmp_path}/quality --quarantine {quarantine}",
    )
    run(spark, f"session-report {source} --output {tmp_path}/report")

    rejected = rows_of(
        spark.read.parquet(quarantine), "file_name", "line_no", "line_class"
    )
    assert rejected == [("day.csv", 5, "bad_time")]
    reports = {
        path.name: spark.read.parquet(str(path)) for path in tmp_path.glob("report/*")
    }
    assert rows_of(reports.pop("category_report")) == [("tea", 2, 90.0, None, 1, None)]
    assert {name: df.count() for name, df in reports.items()} == {
        "gap_sessions": 3,
        "anchored_sessions": 2,
        "product_ranking": 2,
    }
    assert "avg_duration_s" in capsys.readouterr().out


def test_published_events_are_counted_and_raise_alerts(spark, tmp_path):
    source = f"{tmp_path}/events"
    topic = f"{tmp_path}/topic"
    events(spark, [("click", "bot", 0, 1)] * 4).write.parquet(source)
    run(
        spark,
        f"publish-events --source {source} --destination {topic} --unsent {topic}-x",
    )

    def run_consumer(command: str, output: str) -> None:
        common_args = (
            f"--source {topic} --topic {schemas.PROBE_TOPIC} --quarantine {output}-bad"
        )
        run(spark, f"{command} {output} {common_args} --progress {output}-progress")

    run_consumer("count-messages --once --table", f"{tmp_path}/counts")
    run_consumer("arrival-time-alerts --drain --alerts", f"{tmp_path}/alerts")
    counts_df = message_count_table(spark, f"{tmp_path}/counts").read()
    assert rows_of(counts_df, "valid_messages", "invalid_messages") == [(4, 0)]
    alerts_df = spark.read.parquet(f"{tmp_path}/alerts")
    assert rows_of(alerts_df, "ip", "problem") == [("bot", CLICK_RATIO)]


@pytest.mark.parametrize(
    ("line", "kind"), ONE_ROW_JOBS, ids=[line.split()[0] for line, _ in ONE_ROW_JOBS]
)
def test_command_writes_its_result(spark, inputs, tmp_path, line, kind):
    if isinstance(COMMANDS[line.split()[0]], StreamCommand):
        line += " --progress OUT-progress --drain"
    output = f"{tmp_path}/output"
    run(spark, line.replace(" IN/", f" {inputs}/").replace(" OUT", f" {output}"))
    if kind is not None:
        run(spark, f"read-table --kind {kind} --table {output} --output {output}-plain")
        output += "-plain"
    assert spark.read.parquet(output).count() == 1


def test_scores_bots_with_saved_model(spark, inputs, tmp_path):
    common_args = f"--source {inputs}/events --model {tmp_path}/model.json"
    run(spark, f"train-bot-model {common_args} --verdicts {inputs}/verdicts")
    run(spark, f"score-bots {common_args} --output {tmp_path}/scores")
    assert rows_of(spark.read.parquet(f"{tmp_path}/scores")) == [
        ("bot", 5, pytest.approx(2 / 3))
    ]


def test_prints_named_query_result(spark, awkward_dir, capsys):
    run(spark, f"query --name topic_offset_audit --data {awkward_dir}")
    assert "longest_gap" in capsys.readouterr().out
