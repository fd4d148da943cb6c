"""Tests for sliding-window alerts: passes per micro-batch and edge cases. All data is synthetic."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickloom.functions.rules import CLICK_RATIO
from clickloom.settings import sql_settings
from clickloom.sinks.folders import read_folder
from clickloom.streaming import alerts
from clickloom.streaming.bundles import ROWS_PER_BUNDLE
from clickloom.streaming.replay import replay
from clickloom.streaming.run import StreamRun, await_queries
from clickloom.streaming.windows import count_panes, total_panes
from clickloom.workspace import cached
from tests.helpers import (
    T0,
    simulate_crash_before_commit,
    events,
    rows_of,
    count_shuffled_rows,
)

FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}


def replay_single_batch(spark, rows: list[tuple], output_dir: str) -> None:
    job = partial(alerts.start_sliding_alerts, alerts=output_dir)
    with sql_settings(spark, FEW_PARTITIONS_CONF):
        replay(events(spark, rows).withColumn("delivery", lit(0)), job)


def test_large_cached_batch_is_aggregated_once_into_bounded_bundles(
    spark, event_log_dir, tmp_path
):
    num_ips = 8 * ROWS_PER_BUNDLE
    panes_dir = f"{tmp_path}/panes"
    events_df = events(spark, [("view", f"ip{i}", 0, 1) for i in range(num_ips)])
    with cached(events_df) as batch_df:
        write = partial(count_panes(batch_df, 60, 15).write.parquet, panes_dir)
        assert count_shuffled_rows(spark, event_log_dir, write) < 1.5 * num_ips
    bundle_sizes = rows_of(
        spark.read.parquet(panes_dir).groupBy("bundle").count(), "count"
    )
    assert sum(size for (size,) in bundle_sizes) == num_ips
    assert max(bundle_sizes)[0] < 1.5 * ROWS_PER_BUNDLE


def test_hot_key_does_not_increase_bundle_count(spark):
    regular_rows = [("view", f"ip{i}", 0, 1) for i in range(50)]
    batch_df = events(
        spark, [("click", "bot", 0, 1)] * 8 * ROWS_PER_BUNDLE + regular_rows
    )
    assert rows_of(count_panes(batch_df, 60, 15), "bundle") == [(0,)] * 51


def test_closed_windows_are_evaluated_without_caching(spark, tmp_path, monkeypatch):
    cached_flags = []

    def spy_total_panes(closed_df: DataFrame) -> DataFrame:
        cached_flags.append(closed_df.storageLevel.useMemory)
        return total_panes(closed_df)

    monkeypatch.setattr(alerts, "total_panes", spy_total_panes)
    replay_single_batch(
        spark, [("click", "bot", 0, 1)] * 4 + [("view", "a", 200, 1)], str(tmp_path)
    )
    assert rows_of(spark.read.parquet(str(tmp_path)), "ip") == [("bot",)] * 4
    assert set(cached_flags) == {False}


def test_low_volume_or_invalid_traffic_produces_empty_table(spark, tmp_path):
    low_volume_dir = f"{tmp_path}/quiet"
    invalid_dir = f"{tmp_path}/unusable"
    replay_single_batch(
        spark, [("view", "a", 0, 1), ("view", "a", 200, 1)], low_volume_dir
    )
    replay_single_batch(
        spark, [("view", None, 0, 1), ("view", "a", None, 1)], invalid_dir
    )
    assert rows_of(spark.read.parquet(low_volume_dir), "ip", "problem") == []
    assert rows_of(read_folder(spark, invalid_dir, alerts.COUNTED_ALERTS)) == []


def test_null_and_duplicate_events_are_processed_exactly_once_across_crashes(
    spark, tmp_path
):
    bot_click = ("click", "bot", 5, None)
    human_view = ("view", "person", 400, 1)
    batches = [
        [bot_click, bot_click, ("click", None, 5, 1), ("click", "bot", None, 1)],
        [bot_click, bot_click, (None, "bot", 5, 1), ("view", "", 100, 1)],
        [human_view],
        [human_view],
    ]
    source_dir = f"{tmp_path}/events"
    output_dir = tmp_path / "alerts"
    run = StreamRun(f"{tmp_path}/progress")
    for rows in batches:
        batch_df = events(spark, rows)
        batch_df.write.parquet(source_dir, "append")
        stream = run.follow(spark, source_dir, batch_df.schema.toDDL())
        with sql_settings(spark, FEW_PARTITIONS_CONF):
            await_queries(
                queries := alerts.start_sliding_alerts(stream, run, str(output_dir))
            )
        simulate_crash_before_commit(run.progress)
    actual = spark.read.parquet(str(output_dir))
    assert rows_of(actual.drop("batch")) == [
        ("bot", T0 + start, CLICK_RATIO, 5) for start in (-45, -30, -15, 0)
    ]
    assert queries[-1].lastProgress.stateOperators[0].numRowsTotal == 4
    alert_partitions = {f"batch={batch_id}" for (batch_id,) in rows_of(actual, "batch")}
    assert {path.name for path in output_dir.glob("batch=*")} <= {
        "batch=0",
        *alert_partitions,
    }
