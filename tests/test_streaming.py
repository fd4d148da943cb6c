"""Streaming tests over multiple deliveries, restarting after each. Bad messages are synthetic."""

import json
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id, when

from clickloom import schemas
from clickloom.functions.rules import CATEGORY_SWITCH, CLICK_RATIO, EVENT_RATE, BotRules
from clickloom.jobs.session_table import session_table
from clickloom.settings import sql_settings
from clickloom.sinks.connectors import console
from clickloom.sources.line_files import stream_lines
from clickloom.sources.tables import stream_table
from clickloom.sources.tail import tail_files
from clickloom.streaming.alerts import (
    start_event_time_alerts,
    start_redelivery_safe_alerts,
    start_sliding_alerts,
)
from clickloom.streaming.blocklist import block_table, start_blocklist
from clickloom.streaming.bot_scoring import start_bot_scoring
from clickloom.streaming.early_alerts import start_early_alerts
from clickloom.streaming.file_ingest import start_file_tailing, start_line_forwarding
from clickloom.streaming.health import HealthLog, extract_health_metrics
from clickloom.streaming.messages import read_archive, start_archive
from clickloom.streaming.replay import BACKFILL_CLOCK, ReplaySource
from clickloom.streaming.run import StreamRun, stop_all, await_queries
from clickloom.streaming.sessions import (
    ranking_table,
    start_anchored_sessions,
    start_gap_sessions,
    start_product_dwell,
)
from clickloom.streaming.unexplained_clicks import start_unexplained_clicks
from clickloom.streaming.windows import start_window_counts
from tests.helpers import (
    T0,
    at,
    make_user_clicks,
    simulate_crash_before_commit,
    event_json,
    events,
    messages,
    rows_of,
    table,
)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job once per delivery; ``delivery_ids`` assigns each row to a delivery."""

    def run_job(df, delivery_ids, job, drain=False, observe=None):
        row_index = monotonically_increasing_id().cast("int")
        replay_df = df.coalesce(1).withColumn("delivery", lit(delivery_ids)[row_index])
        source = ReplaySource(replay_df, f"{tmp_path}/feed")
        run = StreamRun(f"{tmp_path}/progress")
        with sql_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            drain_steps = [partial(run.signal_end, spark)] if drain else []
            for step in [source.deliver] * len(source.pending) + drain_steps:
                step()
                queries = job(source.stream, run)
                await_queries(queries)
                if observe:
                    observe(queries, source.delivered_rows())
        return queries[-1]

    return run_job


def read_output_rows(spark, path: str) -> list[tuple]:
    return rows_of(spark.read.parquet(path).drop("batch"))


def state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.mark.parametrize("exact", [True, False])
def test_quarantines_future_timestamps_and_drops_late_events(
    spark, feed, output, exact
):
    def make_click(ip, event_time, arrival_s):
        return arrival_s, event_json("click", ip, event_time)

    deliveries = [
        [
            make_click("future", T0 * 1000, 0),
            (0, "noise"),
            *[make_click("bot", T0, 0)] * 2,
        ],
        [make_click("bot", T0 + 1, 1)],
        [make_click("bot", T0 + 2, 2), make_click("person", T0 + 125, 125)],
        [make_click("person", T0 + 130, 130)],
        [make_click("late bot", T0 + 30, 200)] * 4,
    ]
    records = [record for delivery in deliveries for record in delivery]
    ids = [
        delivery_id for delivery_id, delivery in enumerate(deliveries) for _ in delivery
    ]
    job = partial(
        start_event_time_alerts, alerts=output, quarantine=f"{output}-bad", exact=exact
    )

    def open_health_log():
        return HealthLog(spark, f"{output}-health")

    feed(
        messages(spark, records),
        ids,
        job,
        observe=lambda *args: open_health_log().record(*args),
    )
    assert rows_of(spark.read.parquet(output), "ip", "problem") == [
        ("bot", CLICK_RATIO)
    ]
    quarantined_df = spark.read.parquet(f"{output}-bad")
    assert rows_of(quarantined_df, "reason") == [("bad_time",), ("unparsable",)]
    metrics = open_health_log().read().toPandas().sort_values("batch_id")
    intake, alerts = (metrics[metrics.stage == stage] for stage in ("intake", "alerts"))
    assert list(alerts.batch_id) == list(range(len(alerts)))
    assert (intake.input_rows.sum(), intake.rejected_rows.sum()) == (len(records), 2)
    assert alerts.input_rows.sum() == len(records) - 2 and set(
        metrics.backlog_rows
    ) == {0}
    assert (alerts.late_groups_dropped.sum(), alerts.state_rows.iloc[-1]) == (1, 1)


def test_trigger_limit_defers_files_and_reports_backlog(spark, output, tmp_path):
    for _ in range(3):
        events(spark, [("view", "a", 0, 1)] * 2).coalesce(1).write.parquet(
            f"{tmp_path}/in", "append"
        )
    run = StreamRun(f"{tmp_path}/progress", trigger_bytes=1)
    health_log = HealthLog(spark, f"{output}-h")
    source = run.follow(spark, f"{tmp_path}/in", schemas.ACTIVITY_EVENTS)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        await_queries(queries := start_window_counts(source, run, output))
    health_log.record(queries, delivered=6)
    nonempty_batches_df = health_log.read().where("input_rows > 0")
    assert rows_of(nonempty_batches_df, "stage", "input_rows", "backlog_rows") == [
        (stage, 2, backlog) for stage in ("counts", "intake") for backlog in (0, 2, 4)
    ]
    assert (
        "rocksdbSstFileSize" in queries[-1].lastProgress.stateOperators[0].customMetrics
    )


def test_running_intake_retains_only_recent_batches(spark, output, tmp_path):
    run = StreamRun(f"{tmp_path}/progress", interval_s=0)
    source = run.follow(spark, f"{tmp_path}/in", schemas.ACTIVITY_EVENTS)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        queries = start_window_counts(source, run, output)
    try:
        for _ in range(7):
            events(spark, [("view", "a", 0, 1)]).coalesce(1).write.parquet(
                f"{tmp_path}/in", "append"
            )
            queries[0].processAllAvailable()
        queries[1].processAllAvailable()
        run.signal_end(spark)
        queries[1].processAllAvailable()
    finally:
        stop_all(queries)
    assert len(list(tmp_path.glob("progress/accepted/batch=*"))) == 3
    assert read_output_rows(spark, output) == [("a", T0, 7)]


@pytest.mark.parametrize(
    ("job", "rows"),
    [("sliding", 4), ("blocks", 1), ("unexplained", 4), ("counts", 3)],
)
def test_millisecond_timestamp_is_quarantined_without_dropping_later_events(
    spark, feed, output, job, rows
):
    blocks = block_table(spark, output)
    start = {
        "sliding": partial(start_sliding_alerts, alerts=output),
        "blocks": partial(start_blocklist, blocks=blocks),
        "unexplained": partial(start_unexplained_clicks, clicks=output),
        "counts": partial(start_window_counts, counts=output),
    }[job]
    views = [("view", ip, 0, 1) for ip in ("wrong clock", "a", "b")]
    time_scale = when(col("ip") == "wrong clock", 1000).otherwise(1)
    events_df = events(spark, views + [("click", "bot", 5, 1)] * 4)
    events_df = events_df.withColumn("unix_time", col("unix_time") * time_scale)
    feed(
        events_df,
        [0, 0, 1, 2, 2, 2, 2],
        partial(start, quarantine=f"{output}-bad"),
        drain=True,
    )
    assert (
        blocks.read() if job == "blocks" else spark.read.parquet(output)
    ).count() == rows
    quarantined_df = spark.read.parquet(f"{output}-bad")
    assert rows_of(quarantined_df, "unix_time", "reason") == [(T0 * 1000, "bad_time")]


def test_redelivered_messages_raise_no_alert_after_restart(spark, feed, output):
    person_df = messages(spark, [(0, event_json("click", "person", T0))] * 2)
    bot_df = messages(spark, [(0, event_json("click", "bot", T0))] * 4, first_offset=2)
    job = partial(
        start_redelivery_safe_alerts, alerts=output, quarantine=f"{output}-bad"
    )
    messages_df = (
        person_df.union(bot_df).union(person_df).union(person_df).union(bot_df)
    )
    query = feed(messages_df, [0] * 4 + [1] * 10, job, drain=True)
    assert read_output_rows(spark, output) == [("bot", T0, CLICK_RATIO, 4)]
    assert state_rows(query) == 0


def test_late_click_is_quarantined_without_inflating_dwell_time(spark, feed, output):
    ranking = ranking_table(spark, output)
    job = partial(start_product_dwell, ranking=ranking, quarantine=f"{output}-late")
    feed(make_user_clicks(spark, 0, 1000, 10), [0, 0, 1], job)
    assert rows_of(ranking.read(), "total_s") == [(1000,)]
    assert rows_of(spark.read.parquet(f"{output}-late"), "event_time", "reason") == [
        (at(10), "late")
    ]


def test_output_is_exactly_once_with_crash_after_every_write(
    spark, feed, output, tmp_path
):
    rows = [("view", "a", second, 1) for second in (0, 200, 210, 400, 600)]
    job = partial(start_window_counts, counts=output)

    def simulate_crash(*_):
        simulate_crash_before_commit(tmp_path / "progress")

    feed(events(spark, rows), [0, 0, 1, 1, 2], job, drain=True, observe=simulate_crash)
    assert rows_of(spark.read.parquet(output), "window_start", "calls") == [
        (T0 + start, calls) for start, calls in [(0, 1), (180, 2), (360, 1), (600, 1)]
    ]


def test_console_sink_commits_all_state(spark, feed):
    rows = [("view", str(ip), 0, 1) for ip in range(200)]
    job = partial(start_window_counts, counts=console())
    query = feed(events(spark, rows), [0] * len(rows), job, drain=True)
    assert query.lastProgress.stateOperators[0].numRowsRemoved == len(rows)


def test_health_log_reports_original_event_time_with_backfill_clock(
    spark, feed, output
):
    health_log = HealthLog(spark, f"{output}-health", clock=BACKFILL_CLOCK)
    job = partial(start_window_counts, counts=output, clock=BACKFILL_CLOCK)
    feed(events(spark, [("view", "a", 90, 1)]), [0], job, observe=health_log.record)
    metrics_df = health_log.read().where("stage = 'counts'")
    actual = rows_of(metrics_df, "batch_id", "latest_event_time", "watermark")
    assert actual == [(0, at(90), None), (1, None, at(30))]


def test_kafka_backlog_is_total_offset_lag():
    source = {
        "description": "KafkaV2[Subscribe[events]]",
        "numInputRows": 5,
        "endOffset": {"events": {"0": 10, "1": 20}},
        "latestOffset": {"events": {"0": 13, "1": 20, "2": 4}},
    }
    progress = {
        "batchId": 0,
        "timestamp": "2025-03-14T00:00:00.000Z",
        "durationMs": {"triggerExecution": 1},
        "sources": [source],
        "stateOperators": [],
    }
    assert extract_health_metrics(progress)["backlog_rows"] == 7


def test_early_alerts_accumulate_counts_across_deliveries_and_fire_once(
    spark, feed, output
):
    views = [
        ("wide", 1),
        ("fast", 1),
        ("wide", 2),
        ("wide", 1),
        ("fast", None),
        ("fast", 1),
    ]
    views += [("wide", 3), ("fast", 1), ("wide", 4), ("fast", 1)]
    rows = [("view", ip, 0, category) for ip, category in views] + [
        ("view", "slow", -999, 1)
    ] * 4
    rules = BotRules(max_categories=2, max_calls=3)
    job = partial(start_early_alerts, alerts=output, rules=rules)
    feed(events(spark, rows), [0, 0, 1, 1, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3], job)
    assert rows_of(
        spark.read.parquet(output), "ip", "problem", "event_id", "batch"
    ) == [
        ("fast", EVENT_RATE, 7, 2),
        ("slow", EVENT_RATE, 13, 3),
        ("wide", CATEGORY_SWITCH, 6, 2),
    ]


def test_out_of_order_view_matches_click_and_is_evicted_from_state(spark, feed, output):
    actions = [("click", 20), ("view", 10), ("click", 310), ("click", 311)]
    rows = [(event_type, "a", second, 1) for event_type, second in actions]
    job = partial(start_unexplained_clicks, clicks=output)
    query = feed(events(spark, rows), [0, 1, 1, 1], job, drain=True)
    assert rows_of(spark.read.parquet(output), "event_id") == [(3,)]
    assert state_rows(query) == 0


def test_active_block_suppresses_alerts_in_later_deliveries(spark, feed, output):
    blocks = block_table(spark, output)
    rows = [
        ("click", "bot", 60 * minute, 1) for minute in (0, 3, 9, 10) for _ in range(4)
    ]
    job = partial(start_blocklist, blocks=blocks)
    feed(events(spark, rows), [0] * 8 + [1] * 8, job, drain=True)
    assert rows_of(blocks.read()) == [
        ("bot", T0 + 60, T0 + 660, 2),
        ("bot", T0 + 660, T0 + 1260, 0),
    ]


def test_bot_scoring_uses_new_model_without_restart(spark, output, tmp_path):
    def make_batch(minute: int):
        rows = [("click", "bot", 0, 1)] * 9 + [("view", "person", 0, 1)]
        return (
            events(spark, rows).withColumn("arrived_at", lit(at(60 * minute))),
            "events",
        )

    day = date(2025, 3, 14)
    verdicts_df = table(
        spark, [("bot", True, day), ("person", False, day)], schemas.VERDICTS
    )
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        [query] = start_bot_scoring(
            stream_table(spark, f"{tmp_path}/events", schemas.ACTIVITY_EVENTS),
            stream_table(spark, f"{tmp_path}/verdicts", schemas.VERDICTS),
            StreamRun(f"{tmp_path}/progress", interval_s=0),
            f"{tmp_path}/models",
            output,
        )
    try:
        for df, subdir in [
            make_batch(0),
            make_batch(5),
            (verdicts_df, "verdicts"),
            make_batch(10),
        ]:
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{subdir}")
            query.processAllAvailable()
    finally:
        query.stop()
    scores = spark.read.parquet(output).select(
        "model_examples", "ip", F.round("bot_score", 1)
    )
    assert rows_of(scores) == [
        (0, "bot", 0.5),
        (0, "person", 0.5),
        (2, "bot", 1),
        (2, "person", 0),
    ]


def test_gap_session_spans_deliveries_and_closes_six_minutes_after_last_event(
    spark, feed, output
):
    clicks_df = make_user_clicks(spark, 0, 300.9, 660)
    query = feed(clicks_df, [0, 1, 2], partial(start_gap_sessions, sessions=output))
    assert read_output_rows(spark, output) == [("u1", "lights", at(0), at(300), 2, 300)]
    assert state_rows(query) == 1


def test_anchored_session_preserves_start_across_deliveries(
    spark, feed, output, tmp_path
):
    sessions = session_table(spark, output)
    clicks_df = make_user_clicks(spark, 0, 200, 200, 299.999, 300, -5)
    feed(
        clicks_df,
        [0, 0, 1, 1, 1, 1],
        partial(start_anchored_sessions, sessions=sessions),
    )
    actual = rows_of(sessions.read(), "session_start", "last_event", "event_count")
    assert actual == [(at(0), at(299.999), 4), (at(300), at(300), 1)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/progress/quarantined")
    assert rows_of(quarantined_df, "event_time", "reason") == [(at(-5), "late")]


def test_archive_deduplicates_messages_redelivered_days_later(
    spark, feed, output, tmp_path
):
    messages_df = messages(spark, [(0, b"\xff"), (3 * 86400, None)])
    feed(
        messages_df.union(messages_df),
        [0, 1, 2, 2],
        partial(start_archive, archive=output),
    )
    assert rows_of(spark.read.parquet(output), "offset_no", "payload") == [
        (0, b"\xff"),
        (1, None),
    ]
    assert len(list(tmp_path.glob("output/topic=*/arrival_day=*"))) == 2


def test_archive_preserves_empty_topic_name(spark, feed, output):
    duplicates_df = messages(spark, [(0, b"")]).withColumn(
        "topic", explode(lit(["", ""]))
    )
    feed(duplicates_df, [0, 1], partial(start_archive, archive=output))
    assert rows_of(read_archive(spark, output), "topic", "offset_no") == [("", 0)]


def test_offsets_continue_across_new_files(spark, output, tmp_path):
    src = tmp_path / "ü files+%"
    run = StreamRun(f"{tmp_path}/progress")
    src.mkdir()
    for name in ("b %20", "a"):
        (src / name).write_text("one\ntwo")
        await_queries(
            start_line_forwarding(stream_lines(spark, str(src)), run, output, "lines")
        )
        simulate_crash_before_commit(run.progress)
    sent = rows_of(
        spark.read.parquet(output), "offset_no", "partition_no", "file_name", "line_no"
    )
    assert sent == [
        (0, 0, "b %20", 1),
        (0, 1, "b %20", 2),
        (0, 2, "a", 1),
        (1, 0, "a", 2),
    ]


def test_tailed_lines_are_forwarded_exactly_once_in_order(spark, output, tmp_path):
    src = tmp_path / "event files"
    run = StreamRun(f"{tmp_path}/progress")
    src.mkdir()
    long_line = "ü" * 5000

    def forward_lines():
        lines_df = tail_files(spark, str(src), block_bytes=4001)
        await_queries(start_line_forwarding(lines_df, run, output, "lines"))

    (src / "b").write_text(f"one\n\n{long_line}\nhalf")
    forward_lines()
    simulate_crash_before_commit(run.progress)
    forward_lines()
    with (src / "b").open("a") as file:
        file.write(" and half\nlast\n")
    (src / "a").write_text("new\n")
    forward_lines()

    sent = rows_of(
        spark.read.parquet(output),
        "offset_no",
        "partition_no",
        "file_name",
        "line_no",
        "payload",
    )
    assert [row[:2] for row in sent] == [divmod(index, 3) for index in range(6)]
    assert [
        (name, line_no, json.loads(payload)) for *_, name, line_no, payload in sent
    ] == [
        ("b", 1, "one"),
        ("b", 2, ""),
        ("b", 3, long_line),
        ("a", 1, "new"),
        ("b", 4, "half and half"),
        ("b", 5, "last"),
    ]
    file_b_df = spark.read.parquet(output).where("file_name = 'b'")
    assert rows_of(file_b_df, "byte_offset") == [(0,), (4,), (5,), (10_006,), (10_020,)]


def test_file_tailing_respects_trigger_limit_before_and_after_crash(
    spark, output, tmp_path
):
    src = tmp_path / "files"
    run = StreamRun(f"{tmp_path}/progress", 0, trigger_bytes=100)
    src.mkdir()
    lines = [f"line {index:03}" for index in range(30)]

    def tail_and_get_offsets() -> list[int]:
        [query] = start_file_tailing(spark, str(src), run, output, "lines")
        query.processAllAvailable()
        query.stop()
        offset_files = sorted((tmp_path / "progress/forward/offsets").glob("[0-9]*"))
        offsets = (
            json.loads(path.read_text().splitlines()[-1]) for path in offset_files
        )
        return [sum(offset["lengths"].values()) for offset in offsets]

    (src / "b").write_text("".join(f"{line}\n" for line in lines[:20]))
    assert tail_and_get_offsets() == [100, 180]
    simulate_crash_before_commit(run.progress)
    (src / "a").write_text("new\n" * 5)
    with (src / "b").open("a") as file:
        file.writelines(f"{line}\n" for line in lines[20:])
    assert tail_and_get_offsets() == [100, 180, 280, 290]

    sent = rows_of(spark.read.parquet(output), "file_name", "line_no", "payload")
    assert [json.loads(payload) for *_, payload in sent] == ["new"] * 5 + lines
