"""Tests for state store write volume in windowed streams, using synthetic traffic from many IPs."""

import random
from collections import defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from clickloom.functions.rules import CATEGORY_SWITCH, CLICK_RATIO
from clickloom.settings import sql_settings
from clickloom.streaming.alerts import start_sliding_alerts
from clickloom.streaming.blocklist import block_table, start_blocklist
from clickloom.streaming.bundles import ROWS_PER_BUNDLE, with_bundle_id
from clickloom.streaming.replay import replay
from clickloom.streaming.unexplained_clicks import start_unexplained_clicks
from tests.helpers import T0, events, in_order, rows_of


@pytest.fixture(scope="module")
def traffic() -> list[tuple]:
    """Generate twelve minutes of (type, ip, second, category) events in time order."""
    rng = random.Random(5)
    return [
        (
            rng.choice(["click", "click", "view"]),
            f"ip{rng.randrange(100)}",
            second,
            category,
        )
        for second in range(720)
        for category in rng.choices([None, *range(8)], k=8)
    ]


def count_state_rows_written(
    spark, traffic: list[tuple], job, drain: bool = False
) -> int:
    """Replay ``traffic`` with a mid-window restart and count rows written to the state store."""
    updates_by_batch = {}

    def record_updates(queries, _) -> None:
        for progress in queries[-1].recentProgress:
            count = sum(operator.numRowsUpdated for operator in progress.stateOperators)
            updates_by_batch[progress.batchId] = max(
                count, updates_by_batch.get(progress.batchId, 0)
            )

    delivery = (col("unix_time") >= T0 + 337).cast("int")
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        replay(
            events(spark, traffic).withColumn("delivery", delivery),
            job,
            drain,
            record_updates,
        )
    return sum(updates_by_batch.values())


def test_traffic_spike_increases_bundle_count_not_size(spark):
    spike_df = spark.range(20 * ROWS_PER_BUNDLE).select(lit(T0).alias("unix_time"))
    bundle_sizes = rows_of(
        with_bundle_id(spike_df, 15).groupBy("bundle").count(), "count"
    )
    assert len(bundle_sizes) == 20
    assert max(bundle_sizes)[0] < 1.5 * ROWS_PER_BUNDLE


@pytest.mark.parametrize("slide_s", [15, 25])
def test_sliding_alerts_are_exact_with_few_state_rows(
    spark, tmp_path, traffic, slide_s
):
    windows, expected = defaultdict(list), []
    for event_type, ip, second, category in traffic:
        event_time = T0 + second
        for window_start in range(
            event_time - event_time % slide_s, event_time - 60, -slide_s
        ):
            if window_start + 120 <= T0 + traffic[-1][2]:
                windows[ip, window_start].append((event_type, category))
    for key, window_events in windows.items():
        click_count = sum(event_type == "click" for event_type, _ in window_events)
        if len({category for _, category in window_events} - {None}) > 5:
            expected.append((*key, CATEGORY_SWITCH, len(window_events)))
        elif click_count > 3 * max(len(window_events) - click_count, 1):
            expected.append((*key, CLICK_RATIO, len(window_events)))
    job = partial(start_sliding_alerts, alerts=str(tmp_path), slide_s=slide_s)
    rows_written = count_state_rows_written(spark, traffic, job)
    assert rows_of(spark.read.parquet(str(tmp_path)).drop("batch")) == in_order(
        expected
    )
    assert 0 < rows_written < len(traffic) / 10


def test_blocklist_writes_few_state_rows(spark, tmp_path, traffic):
    blocks = block_table(spark, str(tmp_path))
    rows_written = count_state_rows_written(
        spark, traffic, partial(start_blocklist, blocks=blocks)
    )
    assert not blocks.read().isEmpty()
    assert 0 < rows_written < len(traffic) / 10


def test_unexplained_clicks_are_exact_with_few_state_rows(spark, tmp_path, traffic):
    view_times = defaultdict(list)
    for event_type, ip, second, category in traffic:
        if event_type == "view":
            view_times[ip, category].append(second)
    expected = [
        (event_id, ip, category, T0 + second)
        for event_id, (event_type, ip, second, category) in enumerate(traffic)
        if event_type == "click" and category is not None
        if not any(
            second - 300 <= view_time <= second
            for view_time in view_times[ip, category]
        )
    ]
    job = partial(start_unexplained_clicks, clicks=str(tmp_path))
    rows_written = count_state_rows_written(spark, traffic, job, drain=True)
    assert rows_of(spark.read.parquet(str(tmp_path)).drop("batch")) == expected
    assert 0 < rows_written < len(traffic) / 10
