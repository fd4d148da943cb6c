"""Tests for micro-batch shuffle volume and edge cases in the click streams, on synthetic data."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from clickloom import schemas
from clickloom.jobs.session_table import session_table
from clickloom.settings import sql_settings
from clickloom.streaming.replay import replay
from clickloom.streaming.sessions import (
    LATE,
    ranking_table,
    start_anchored_sessions,
    start_product_dwell,
)
from tests.helpers import at, rows_of, count_shuffled_rows, table, collect_task_metrics

USERS, SECONDS = 4, 1200

# Each delivery's clicks as (user, product, second).
EDGE_CASE_DELIVERIES = [
    [("ahead", "lamp", 1000), ("behind", "lamp", 0), ("", "bulb", 0), ("", "bulb", 0)],
    [(None, "lamp", 5), ("ahead", "lamp", None)],
    [
        *[("ahead", "lamp", 999)] * 2,
        ("ahead", "shade", 1000),
        *[("behind", "lamp", 0)] * 2,
        ("behind", None, 10),
        ("behind", "cord", 400),
        ("new", "cord", -7),
    ],
]


def make_deliveries_df(spark, deliveries: list[list[tuple]]) -> DataFrame:
    rows = [
        ("lights", product, user, at(second), "upvote", delivery_no)
        for delivery_no, delivery in enumerate(deliveries)
        for user, product, second in delivery
    ]
    return table(spark, rows, f"{schemas.CLICKS}, delivery int")


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.fixture
def steady_clicks(spark) -> DataFrame:
    """Return one click per second for each user, split mid-session into two deliveries."""
    clicks = [
        (f"u{user}", "lamp", second)
        for second in range(SECONDS)
        for user in range(USERS)
    ]
    return make_deliveries_df(spark, [clicks[: 450 * USERS], clicks[450 * USERS :]])


@pytest.mark.parametrize("stragglers", [[], [("u0", "lamp", 1)]])
def test_anchored_sessions_shuffle_each_click_once(
    spark, event_log_dir, tmp_path, steady_clicks, stragglers
):
    sessions = session_table(spark, str(tmp_path))
    cached_before = get_cached_rdd_ids(spark)
    clicks_df = steady_clicks.union(make_deliveries_df(spark, [[], stragglers]))
    job = partial(start_anchored_sessions, sessions=sessions)
    shuffled_rows = count_shuffled_rows(
        spark, event_log_dir, lambda: replay(clicks_df, job)
    )
    assert rows_of(sessions.read()) == [
        (f"u{user}", "lights", at(start), at(start + 299), 300)
        for user in range(USERS)
        for start in range(0, SECONDS, 300)
    ]
    assert shuffled_rows < 1.5 * USERS * SECONDS
    assert get_cached_rdd_ids(spark) <= cached_before


def test_late_clicks_are_detected_per_session_key(spark, tmp_path):
    sessions = session_table(spark, f"{tmp_path}/sessions")
    quarantine = f"{tmp_path}/late"
    job = partial(start_anchored_sessions, sessions=sessions, quarantine=quarantine)
    replay(make_deliveries_df(spark, EDGE_CASE_DELIVERIES), job)
    assert rows_of(sessions.read().drop("category")) == [
        ("", at(0), at(0), 2),
        ("ahead", at(1000), at(1000), 2),
        ("behind", at(0), at(10), 4),
        ("behind", at(400), at(400), 1),
        ("new", at(-7), at(-7), 1),
    ]
    late_row = ("lights", "lamp", "ahead", at(999), "upvote", LATE)
    assert rows_of(spark.read.parquet(quarantine).drop("batch")) == [late_row] * 2


def test_session_after_year_9999_does_not_mark_other_users_late(spark, tmp_path):
    sessions = session_table(spark, f"{tmp_path}/sessions")
    quarantine = f"{tmp_path}/late"
    clicks_df = make_deliveries_df(
        spark, [[(user, "lamp", s) for user in ("far", "near")] for s in (0, 1)]
    )
    is_far_future = (col("user_id") == "far") & (col("delivery") == 0)
    time = when(is_far_future, timestamp_seconds(lit(10**12))).otherwise(
        col("event_time")
    )
    job = partial(start_anchored_sessions, sessions=sessions, quarantine=quarantine)
    replay(clicks_df.withColumn("event_time", time), job)
    assert rows_of(sessions.read(), "user_id", "event_count") == [
        ("far", 1),
        ("near", 2),
    ]
    assert rows_of(spark.read.parquet(quarantine), "user_id", "event_time") == [
        ("far", at(1))
    ]


def test_product_dwell_shuffle_volume_is_bounded(
    spark, event_log_dir, tmp_path, steady_clicks
):
    ranking = ranking_table(spark, str(tmp_path))
    job = partial(start_product_dwell, ranking=ranking)
    shuffled_rows = count_shuffled_rows(
        spark, event_log_dir, lambda: replay(steady_clicks, job)
    )
    assert rows_of(ranking.read()) == [("lights", "lamp", USERS * (SECONDS - 1), 1)]
    assert shuffled_rows < 3.5 * USERS * SECONDS


def test_product_dwell_spreads_skewed_user_across_tasks(spark, event_log_dir, tmp_path):
    ranking = ranking_table(spark, str(tmp_path))
    minutes = 3000
    clicks_df = make_deliveries_df(
        spark, [[("guest", "lamp", 60 * minute) for minute in range(minutes)]]
    )
    job = partial(start_product_dwell, ranking=ranking)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tasks = collect_task_metrics(
            spark, event_log_dir, lambda: replay(clicks_df, job)
        )
    assert rows_of(ranking.read(), "total_s") == [(60 * (minutes - 1),)]
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < minutes / 2
    )


def test_product_dwell_handles_null_duplicate_tied_and_late_clicks(spark, tmp_path):
    ranking = ranking_table(spark, f"{tmp_path}/ranking")
    quarantine = f"{tmp_path}/late"
    job = partial(start_product_dwell, ranking=ranking, quarantine=quarantine)
    replay(make_deliveries_df(spark, EDGE_CASE_DELIVERIES), job)
    assert rows_of(ranking.read()) == [
        ("lights", "bulb", 0, 2),
        ("lights", "lamp", 400, 1),
    ]
    assert (
        rows_of(spark.read.parquet(quarantine), "user_id", "event_time")
        == [("ahead", at(999))] * 2
    )
