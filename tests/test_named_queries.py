"""Each deterministic named query matches its reference SQL on edge-case data."""

from importlib import import_module
from importlib.util import find_spec

import pyarrow.parquet as pq
import pytest

from clickloom import schemas
from clickloom.plans import streams, streams_sql
from clickloom.plans.catalog import named_queries
from clickloom.streaming.replay import ReplaySource
from tests.helpers import (
    assert_same_rows,
    simulate_crash_before_commit,
    rows_of,
    run_sql,
)

QUERIES = named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(autouse=True)
def crash_midway(monkeypatch):
    """Force every replayed stream to reprocess a micro-batch whose output is already written."""
    original_deliver = ReplaySource.deliver

    def crash_and_deliver(source):
        if len(source.pending) == 1:
            simulate_crash_before_commit(
                source.inbox.removesuffix("inbox") + "progress"
            )
        original_deliver(source)

    monkeypatch.setattr(ReplaySource, "deliver", crash_and_deliver)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    expected = run_sql(awkward_dir, STATEMENTS[name])
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


def test_event_time_alerts_have_write_timestamp_and_id_from_ip_digits(
    spark, awkward_dir
):
    alerts = streams.event_time_alert_job(spark, awkward_dir)
    expected = run_sql(awkward_dir, streams_sql.EVENT_TIME_ALERT_LABELS)
    assert_same_rows(alerts.drop("ts", "id"), expected)
    alert_rows = rows_of(alerts, "ip", "ts", "id")
    digits = {ip: alert_id and alert_id - ts for ip, ts, alert_id in alert_rows}
    assert digits["1.23.4.5"] == digits["12.3.4.5"] == 12345
    assert (
        digits["fe80::1"] is digits[None] is digits[""] is digits["1.2.3.4\n"] is None
    )
    assert all(10**9 < ts < 10**11 for (ts,) in rows_of(alerts, "ts"))


def test_arrival_time_alerts_have_millisecond_timestamps_and_unique_ids(
    spark, awkward_dir
):
    alerts = streams.arrival_time_alert_job(spark, awkward_dir)
    expected = run_sql(awkward_dir, streams_sql.ARRIVAL_TIME_ALERT_LABELS)
    assert_same_rows(alerts.drop("ts", "id"), expected)
    assert len(set(rows_of(alerts, "id"))) == expected.num_rows
    assert all(ts > 10**12 for (ts,) in rows_of(alerts, "ts"))


@pytest.fixture(scope="module")
def far_times_dir(awkward_dir, tmp_path_factory) -> str:
    """Write tables where some IPs have times in microseconds or at the out-of-range boundary."""
    data_dir = tmp_path_factory.mktemp("far-times")
    sql = """
        SELECT * REPLACE (CASE ip
            WHEN 'flood' THEN unix_time + 1741910400000000
            WHEN 'ring 1' THEN unix_time * 1000000
            WHEN '1.23.4.5' THEN unix_time + 9000000000000000000
            WHEN '12.3.4.5' THEN unix_time - 9000000000000000000
            WHEN 'fe80::1' THEN unix_time + 108000000000
            WHEN '01.2.3.4' THEN unix_time - 107999996400
            ELSE unix_time END AS unix_time)
        FROM activity_events"""
    pq.write_table(run_sql(awkward_dir, sql), data_dir / "activity_events.parquet")
    for name in schemas.TABLES.keys() - {"activity_events"}:
        (data_dir / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_clicks_without_view",
        "stream_ip_blocklist",
        "stream_sliding_alerts",
        "stream_window_counts_late_drop",
    ],
)
def test_replay_counts_events_outside_timestamp_range(spark, far_times_dir, name):
    expected = run_sql(far_times_dir, STATEMENTS[name])
    assert any(
        isinstance(v, int) and v > 10**15 for row in rows_of(expected) for v in row
    )
    assert_same_rows(QUERIES[name](spark, far_times_dir), expected)


def test_health_metrics_cover_every_trigger_of_both_stages(
    spark, sample_dir, monkeypatch
):
    monkeypatch.undo()
    metrics = (
        streams.stream_health_metrics(spark, sample_dir)
        .toPandas()
        .sort_values("batch_id")
    )
    intake, alerts = (metrics[metrics.stage == stage] for stage in ("intake", "alerts"))
    sql = """SELECT count(*) FROM topic_messages WHERE topic = 'site.activity'
             GROUP BY epoch_ms(arrived_at) // 43200000 ORDER BY min(arrived_at)"""
    assert list(intake.input_rows) == run_sql(sample_dir, sql)[0].to_pylist()
    accepted_counts = list(intake.input_rows - intake.rejected_rows)
    assert (
        len(intake) > 5
        and list(alerts.input_rows[alerts.input_rows > 0]) == accepted_counts
    )
    assert list(metrics.input_rows_per_s > 0) == list(metrics.input_rows > 0)
    assert set(metrics.backlog_rows) == {0}
    assert (alerts.state_rows > 0).all() and (alerts.state_bytes > 0).all()
    assert alerts.watermark.iloc[1:].is_monotonic_increasing
    assert (
        alerts.latest_event_time.max() - alerts.watermark.max()
    ).total_seconds() == 60
    assert alerts.late_groups_dropped.sum() > 0
