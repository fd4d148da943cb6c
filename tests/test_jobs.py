"""Tests for batch job side outputs and rerun behaviour. Malformed lines are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from clickloom import schemas
from clickloom.functions.rules import CLICK_RATIO, EVENT_RATE
from clickloom.functions.times import DAY
from clickloom.jobs import alert_retention, alert_review, alert_tables
from clickloom.jobs.click_files import check_click_files, export_sorted
from clickloom.jobs.event_files import activity_table, load_event_files
from clickloom.jobs.publish import publish_events
from clickloom.jobs.session_report import run_session_report
from clickloom.jobs.session_table import merge_exports, session_table
from clickloom.operators.topic_audit import audit_offsets
from clickloom.settings import sql_settings
from clickloom.sinks.connectors import Connector, kafka_topic
from clickloom.sinks.text_files import restore_files, with_stored_line_numbers
from clickloom.sources.click_csv import HEADER, read_click_csv
from clickloom.sources.line_files import read_lines
from clickloom.sources.topics import stream_topic_folder
from clickloom.streaming.probe import run_probe
from tests.helpers import T0, at, make_user_clicks, event_json, events, rows_of, table


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 3) for line_no in range(400)]
    (tmp_path / "a b+c%.txt").write_text("\n".join(lines) + "\n")
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = rows_of(read_lines(spark, str(tmp_path)))
    assert actual == [
        ("a b+c%.txt", line_no, text) for line_no, text in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("step", [1, 2])
def test_large_file_is_restored_in_few_segments_despite_missing_lines(
    spark, tmp_path, step
):
    rows = [
        ("big", line_no, f"text {line_no}")
        for line_no in range(1, 40, step)
        if line_no != 17
    ]
    lines_df = table(spark, reversed(rows), schemas.FILE_LINES)
    output_dir = f"{tmp_path}/files"
    restore_files(lines_df, output_dir, 10)
    assert len(list(tmp_path.glob("files/*/first_line=*"))) == 4
    assert (
        rows_of(with_stored_line_numbers(read_lines(spark, output_dir), lines_df, 10))
        == rows
    )


def test_reloading_files_preserves_ids_and_quarantined_rows(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    activity = activity_table(spark, f"{tmp_path}/activity")
    quarantine = f"{tmp_path}/quarantine"
    (input_dir / "b.json").write_text(
        f"{event_json('view', 'x', T0 * 1000)},\n\n{{broken\n"
    )
    load_event_files(str(input_dir), activity, quarantine)
    [original] = rows_of(activity.read())

    (input_dir / "a.json").write_text(event_json("view", "x", T0))
    load_event_files(str(input_dir), activity, quarantine)
    new, existing = rows_of(activity.read())
    assert (
        existing == original
        and new[2] != existing[2]
        and new[3:] == existing[3:] == ("view", "x", T0, 1)
    )
    rejected_df = spark.read.parquet(quarantine).select(
        "file_name", "line_no", "line_text", "reason"
    )
    assert rows_of(rejected_df) == [("b.json", 3, "{broken", "unparsable")]


def test_export_is_globally_sorted_across_files(spark, tmp_path):
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_sorted(
            make_user_clicks(spark, *range(199, -1, -1)), f"{tmp_path}/export"
        )
    files = sorted(tmp_path.glob("export/*.parquet"))
    exported_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["row_no"] for row in exported_rows] == list(range(1, 201))


def test_republishing_sends_only_new_events(spark, tmp_path):
    valid_row = ("view", "a", 0, 1)
    rows = [valid_row, ("view", None, 0, 1), ("view", "a", -T0 - 1, 1), valid_row]
    for snapshot in (rows[:3], rows):
        publish_events(
            events(spark, snapshot), f"{tmp_path}/topic", "probe", f"{tmp_path}/unsent"
        )
    assert rows_of(spark.read.parquet(f"{tmp_path}/topic"), "event_id") == [(0,), (3,)]
    unsent = rows_of(
        spark.read.parquet(f"{tmp_path}/unsent"), "event_id", "reason", "field_name"
    )
    assert unsent == [(1, "bad_field", "ip"), (2, "bad_time", None)]


def test_backfill_overwrites_only_covered_days(spark, tmp_path):
    alerts = alert_tables.backfill_table(spark, str(tmp_path))
    bursts = [("click", "a", second, 1) for second in (0, 2 * DAY - 1, 2 * DAY)] * 4
    alert_tables.backfill_alerts(events(spark, bursts), alerts)
    alert_tables.backfill_alerts(
        events(spark, [("view", "b", DAY, 1), *bursts[::3]]), alerts
    )
    assert rows_of(alerts.read(), "ts") == [(T0 + 60,), (T0 + 2 * DAY + 60,)]


def test_alert_upsert_is_idempotent(spark, tmp_path):
    alerts = alert_tables.minute_alert_table(spark, f"{tmp_path}/alerts")
    history_rows = [(ip, EVENT_RATE, T0 + 61, 1) for ip in ("a", "b", None)]
    history_df = table(spark, history_rows, schemas.ALERTS)
    for _ in range(2):
        alert_tables.import_history(history_df, alerts, f"{tmp_path}/quarantine")
        alert_tables.upsert_alerts(
            events(spark, [("click", ip, 0, 1) for ip in "bc" * 4]), alerts
        )
        assert rows_of(alerts.read(), "ip", "problem", "outcome") == [
            ("a", EVENT_RATE, "kept"),
            ("b", CLICK_RATIO, "replaced"),
            ("c", CLICK_RATIO, "inserted"),
        ]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 1


def test_each_export_is_merged_once_regardless_of_arrival_order(spark, tmp_path):
    def make_export(day: int, *seconds: int):
        clicks_df = make_user_clicks(spark, *seconds)
        return clicks_df.withColumn("export_day", lit(date(2025, 3, day)))

    sessions = session_table(spark, str(tmp_path))
    combined_df = make_export(16, 0, 500).union(make_export(15, 250))
    for clicks_df in (make_export(16, 0, 500), combined_df, combined_df):
        merge_exports(clicks_df, sessions)
    assert rows_of(sessions.read()) == [("u1", "lights", at(0), at(500), 3)]
    assert sessions.next_version() == 2


def test_csv_reader_and_file_check_split_lines_consistently(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    row_template = "tea,{},u1,2025-03-14 00:00:00,upvote"
    body = f"\t\n{row_template.format('lone\rreturn')}\n  \n{row_template.format('crlf')}\r\n"
    (tmp_path / "csv/a.csv").write_text(f"{HEADER}\r\n{body * 20}")
    (tmp_path / "csv/b.csv").write_text(f"\n{HEADER}\n")
    with sql_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        clicks_df = read_click_csv(spark, f"{tmp_path}/csv")
        assert rows_of(
            clicks_df.groupBy("category", "product", "event_type").count()
        ) == [
            ("\t", None, None, 20),
            ("category", "product", "eventType", 1),
            ("tea", "crlf", "upvote", 20),
            ("tea", "lone\rreturn", "upvote", 20),
        ]
    quality_df = check_click_files(
        read_lines(spark, f"{tmp_path}/csv"), f"{tmp_path}/rejected"
    )
    assert rows_of(quality_df, "good_lines", "wrong_width", "bad_time") == [
        (0, 0, 1),
        (40, 20, 0),
    ]


def test_report_prints_every_category(spark, tmp_path, capsys):
    lines = [f"shelf {n},lamp,u1,2025-03-14 00:00:00,upvote" for n in range(120)]
    (tmp_path / "clicks.csv").write_text("\n".join([HEADER, *lines]))
    run_session_report(spark, f"{tmp_path}/clicks.csv", f"{tmp_path}/report")
    assert capsys.readouterr().out.count("shelf") == 120


def test_unsent_events_leave_no_offset_gaps_in_any_partition(spark, tmp_path):
    rows = [("view", None if i % 4 == 1 else "a", 0, 1) for i in range(20)]
    for snapshot in (rows[:6], rows, rows):
        sent_count = publish_events(
            events(spark, snapshot), f"{tmp_path}/topic", "p", f"{tmp_path}/unsent"
        )
    audit_df = audit_offsets(spark.read.parquet(f"{tmp_path}/topic"))
    actual = rows_of(
        audit_df, "partition_no", "first_offset", "deliveries", "missing_offsets"
    )
    assert sent_count == 15 and actual == [
        (partition, 0, 5, 0) for partition in range(3)
    ]


def test_publishes_each_event_to_connector_once(spark, tmp_path):
    broker = Connector(
        "parquet", {"path": f"{tmp_path}/broker"}, kafka_topic("b:1", "p").columns
    )
    for count in (2, 3, 3):
        events_df = events(spark, [("view", "a", 0, 1)] * count)
        publish_events(
            events_df, broker, "p", f"{tmp_path}/unsent", f"{tmp_path}/ledger"
        )
    assert len(rows_of(spark.read.parquet(f"{tmp_path}/broker"), "value")) == 3


def test_probe_resumes_and_reports_lost_message(spark, tmp_path, caplog):
    def read_lossy_topic():
        return stream_topic_folder(spark, f"{tmp_path}/topic", "p").filter(
            "offset_no < 1"
        )

    for count, is_reported in [(2, False), (3, False), (4, True)]:
        events_df = events(spark, [("view", "a", 0, 1)] * count)
        probe_dirs = (f"{tmp_path}/progress", f"{tmp_path}/output")
        received_df = run_probe(
            events_df, f"{tmp_path}/topic", read_lossy_topic, "p", *probe_dirs
        )
        assert ("4 sent, 3 read" in caplog.text) == is_reported
    assert rows_of(received_df, "partition_no", "time_ms") == [
        (n, T0 * 1000) for n in range(3)
    ]


def test_purges_expired_alerts_and_old_versions_from_storage(spark, tmp_path):
    alerts = alert_retention.current_alert_table(spark, f"{tmp_path}/alerts")
    batches = [
        [("a", EVENT_RATE, (T0 + 9) * 1000, None), ("old", EVENT_RATE, T0 - 1, 1)],
        [
            ("a", EVENT_RATE, T0 + 9, 7),
            ("a", CLICK_RATIO, T0 + 9, 1),
            (None, EVENT_RATE, T0, 1),
        ],
        [("a", EVENT_RATE, T0 + 8, 1), ("edge", EVENT_RATE, T0, 7)],
    ]
    for rows in batches:
        alert_retention.store_alerts(
            table(spark, rows, schemas.ALERTS), alerts, f"{tmp_path}/bad"
        )
    for _ in range(2):
        assert alert_retention.expire_alerts(alerts, now=T0 + 7 * DAY) == []
        expected = [("a", T0, EVENT_RATE, T0 + 9, 7), ("edge", T0, EVENT_RATE, T0, 7)]
        assert rows_of(alerts.read()) == expected
        [file] = tmp_path.glob("alerts/**/*.parquet")
        assert pq.read_metadata(file).num_rows == 2
    assert spark.read.parquet(f"{tmp_path}/bad").count() == 1


def test_verdict_removes_ip_from_queue_and_evidence_tables(spark, tmp_path):
    bursts = [("click", "a", 0, 1), ("click", "b", 0, 1), ("click", "b", 60, 1)] * 4
    events_df = events(spark, [*bursts, ("view", "a", 60, 1), ("click", "b", 61, 1)])
    history_df = table(spark, [("a", EVENT_RATE, 0, 1)] * 2, schemas.ALERTS)
    queue = alert_review.queue_table(spark, f"{tmp_path}/queue")
    evidence = alert_review.evidence_table(spark, f"{tmp_path}/evidence")
    for is_bot, expected_queue, evidence_count in [
        (None, [("a", 2, 1, 4, T0, True), ("b", 1, 2, 9, T0 + 60, False)], 13),
        (False, [("a", 1, 1, 4, T0, True)], 4),
    ]:
        verdicts_df = table(spark, [("b", is_bot, date(2025, 3, 20))], schemas.VERDICTS)
        alert_review.queue_for_review(
            events_df, history_df, verdicts_df, queue, evidence
        )
        assert rows_of(queue.read()) == expected_queue
        assert rows_of(evidence.read(), "problem") == [(CLICK_RATIO,)] * evidence_count
