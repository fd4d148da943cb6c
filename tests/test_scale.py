"""Tests for query plan scans and shuffles, including skew from hot keys and duplicate rows."""

import re
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from clickloom import schemas
from clickloom.operators.action_patterns import mine_action_patterns
from clickloom.plans.catalog import named_queries
from clickloom.settings import sql_settings
from tests.helpers import at, rows_of, run_sql, table, collect_task_metrics

QUERIES = named_queries()
ROWS_PER_THIRD = 20_000

# Per table: the column overrides that set the hot key, and a projection that keeps any IDs unique.
SKEWS = {
    "shop_events": ("'guest' AS user_id, 'garden tools' AS category", "*"),
    "activity_events": (
        "'192.0.2.1' AS ip",
        "* REPLACE (row_number() OVER () AS event_id)",
    ),
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_dir(sample_dir, tmp_path_factory) -> str:
    """Write tables with equal parts regular rows, hot-key rows and duplicates of a single row."""
    data_dir = tmp_path_factory.mktemp("skewed")
    for name, (hot_key, columns) in SKEWS.items():
        sql = f"""
            WITH usual AS (FROM {name} LIMIT {ROWS_PER_THIRD})
            SELECT {columns} FROM (
                FROM usual
                UNION ALL SELECT * REPLACE ({hot_key}) FROM usual
                UNION ALL SELECT one.* FROM (FROM usual LIMIT 1) one, range({ROWS_PER_THIRD}))"""
        pq.write_table(run_sql(sample_dir, sql), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def plan_of(spark, awkward_dir, capsys) -> Callable[[str], str]:
    """Return a function that gets a query's physical plan for tables too large to broadcast."""

    def explain(name: str) -> str:
        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with sql_settings(
            spark, {**no_broadcast_conf, "spark.sql.adaptive.enabled": "false"}
        ):
            QUERIES[name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_shuffle_read(
    spark, log_dir: Path, build_df: Callable[[], DataFrame]
) -> int:
    """Return the maximum shuffle records read by any task while building and running a query."""
    tasks = collect_task_metrics(
        spark, log_dir, lambda: build_df().write.format("noop").mode("append").save()
    )
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


@pytest.mark.parametrize(
    "name",
    [
        "gap_sessions",
        "session_summary",
        "session_action_patterns",
        "product_rank_shortest",
        "anchored_sessions",
        "product_runs",
        "user_visits",
        "session_funnel",
        "product_transitions",
        "click_sorted_export",
        "alert_episodes",
        "category_clean_traffic",
        "ip_behaviour_profile",
        "late_event_audit",
        "alert_detection_delay",
        "product_vote_scores",
        "click_ring_components",
        "product_recommender",
    ],
)
def test_hot_keys_and_duplicate_rows_do_not_skew_shuffle(
    spark, event_log_dir, skewed_dir, name
):
    with sql_settings(spark, MANY_PARTITIONS_CONF):
        max_rows = largest_shuffle_read(
            spark, event_log_dir, lambda: QUERIES[name](spark, skewed_dir)
        )
    assert 0 < max_rows < ROWS_PER_THIRD / 2


def test_sessions_with_same_first_action_do_not_skew_shuffle(spark, event_log_dir):
    num_sessions, results = 2000, []
    rows = [
        ("lights", "lamp", f"u{user}", at(second), event_type)
        for user in range(num_sessions)
        for second, event_type in enumerate(["upvote", "downvote"])
    ]

    def mine_patterns() -> DataFrame:
        results.append(mine_action_patterns(table(spark, rows, schemas.CLICKS)))
        return results[0]

    with sql_settings(spark, MANY_PARTITIONS_CONF):
        assert (
            largest_shuffle_read(spark, event_log_dir, mine_patterns) < num_sessions / 2
        )
    assert rows_of(results[0]) == [
        ("upvote", "downvote", None, None, None, num_sessions, 1.0)
    ]


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("ip_window_activity_approx", 1, 1),
        ("classify_ip_windows", 1, 2),
        ("session_summary", 1, 2),
        ("user_duration_buckets", 1, 2),
        ("product_runs", 1, 5),
        ("product_rank_shortest", 1, 5),
        ("top_products_by_dwell", 1, 6),
        ("category_clean_traffic", 1, 3),
        ("subnet_window_alerts", 1, 3),
        ("product_vote_scores", 1, 2),
        ("price_watch_conversion", 1, 2),
        ("alert_detection_delay", 1, 3),
        ("client_clock_offsets", 1, 1),
    ],
)
def test_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(name), re.M)
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not [operator for operator in operators if "Python" in operator]


def test_lookup_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("anchored_session_timeline")
    assert "EqualTo(user_id,guest), EqualTo(category,garden tools)" in plan
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<category:string,user_id:string,event_time:timestamp>"
    }
