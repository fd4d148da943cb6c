"""Check gap sessions, anchored sessions and product runs against examples and Python references."""

import random
from collections import Counter, defaultdict

import pytest

from clickloom import schemas
from clickloom.operators import session_stats
from clickloom.operators.anchored import sessionize_clicks_anchored, session_timeline
from clickloom.operators.journeys import funnel_times
from clickloom.operators.runs import build_product_runs, shortest_viewed_products
from clickloom.operators.sessions import (
    assign_sessions,
    extend_sessions,
    summarize_sessions,
)
from clickloom.settings import sql_settings
from tests.helpers import at, make_user_clicks, in_order, rows_of, table


@pytest.mark.parametrize(
    ("seconds", "expected"),
    [
        ([0, 300, 601], [(0, 2, 601), (601, 1, 0)]),
        ([0, 299, 598], [(0, 3, 598)]),
        ([0, 300.999], [(0, 2, 300)]),
        ([0.999, 301], [(0.999, 1, 301), (301, 1, 0)]),
        ([None, None, 0, 60], [(None, 2, None), (0, 2, 60)]),
    ],
)
def test_session_splits_only_when_gap_exceeds_300_whole_seconds(
    spark, seconds, expected
):
    sessions = summarize_sessions(make_user_clicks(spark, *seconds))
    actual = rows_of(sessions, "session_start", "event_count", "duration_s")
    assert actual == [
        (at(start), count, duration) for start, count, duration in expected
    ]


@pytest.mark.parametrize(("include_idle", "first_end"), [(True, 900), (False, 10)])
def test_session_ends_at_next_session_start_or_last_click(
    spark, include_idle, first_end
):
    sessionized = assign_sessions(
        make_user_clicks(spark, 0, 10, 900), include_idle=include_idle
    )
    actual = rows_of(sessionized, "session_id", "session_end")
    assert actual == [(0, at(first_end)), (0, at(first_end)), (1, at(900))]


def test_distinct_mean_deduplicates_durations_per_user(spark):
    means = session_stats.mean_durations(
        summarize_sessions(make_user_clicks(spark, 0, 400, 800))
    )
    assert rows_of(means) == [("lights", 3, 200.0, pytest.approx(800 / 3))]


@pytest.mark.parametrize(("distinct", "total"), [(True, 400), (False, 800)])
def test_user_total_deduplicates_durations_only_when_distinct_is_set(
    spark, distinct, total
):
    sessions = summarize_sessions(make_user_clicks(spark, 0, 400, 800))
    assert rows_of(
        session_stats.bucket_users(sessions, distinct=distinct), "total_s"
    ) == [(total,)]


def test_bucket_bounds_and_empty_buckets(spark):
    totals = [("a", "u1", 59), ("a", "u2", 60), ("a", "u3", 300), ("b", "u4", 301)]
    totals += [("b", "u5", None), ("b", None, 0)]
    sessions = table(
        spark, totals, "category string, user_id string, duration_s bigint"
    )
    pivot = session_stats.pivot_buckets(session_stats.bucket_users(sessions))
    assert rows_of(pivot) == [("a", 1, 2, None), ("b", 0, None, 2)]


def test_late_click_merges_two_stored_sessions(spark):
    stored = summarize_sessions(make_user_clicks(spark, 0, 200, 400, 900, 5000))
    merged = extend_sessions(stored, make_user_clicks(spark, 10, 650))
    actual = rows_of(merged, "session_start", "last_event", "event_count")
    assert actual == [(at(0), at(900), 6), (at(5000), at(5000), 1)]


def test_funnel_enforces_step_order_across_time_buckets(spark):
    steps = [
        (0, "b"),
        (10, "a"),
        (20, "c"),
        (310, "c"),
        (320, "b"),
        (320, "c"),
        (500, "a"),
    ]
    rows = [
        ("lights", "lamp", "u1", at(second), event_type) for second, event_type in steps
    ]
    times = funnel_times(
        table(spark, rows, schemas.CLICKS), {step: step for step in "abcd"}
    )
    assert rows_of(times, *"abcd") == [(at(10), at(320), at(320), None)]


def test_timeline_starts_new_session_at_exactly_five_minutes(spark):
    clicks = make_user_clicks(spark, 300, 299.999, 100, 100, 0, None)
    timeline = session_timeline(clicks, "u1", "lights").drop(
        "user_id", "category", "event_time"
    )
    assert [tuple(row) for row in timeline.collect()] == [
        (1, 0, "2025-03-14 00:00:00", "2025-03-14 00:00:00"),
        (2, 0, "2025-03-14 00:00:00", "2025-03-14 00:01:40"),
        (3, 0, "2025-03-14 00:00:00", "2025-03-14 00:04:59"),
        (4, 1, "2025-03-14 00:05:00", "2025-03-14 00:05:00"),
    ]


@pytest.mark.parametrize("length_s", [7, 300, 5000])
def test_anchored_sessions_match_sequential_reference(spark, length_s):
    rng = random.Random(length_s)
    clicks = {
        user: Counter(
            step * rng.randrange(-(10**7) // step, 10**7 // step) for _ in range(count)
        )
        for user, count, step in [
            ("busy", 4000, 1),
            ("regular", 600, 100_000),
            (None, 25, 1),
        ]
    }
    expected = []
    for user, counts_by_ms in clicks.items():
        start, session_id = None, -1
        for row_no, ms in enumerate(sorted(counts_by_ms), 1):
            if start is None or ms - start >= length_s * 1000:
                start, session_id = ms, session_id + 1
            session = (session_id, at(start / 1000))
            expected.append(
                (user, None, at(ms / 1000), counts_by_ms[ms], *session, row_no)
            )
    rows = [
        (None, None, u, at(ms / 1000), None)
        for u in clicks
        for ms in clicks[u].elements()
    ]
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = rows_of(
            sessionize_clicks_anchored(
                table(spark, rows, schemas.CLICKS), length_s=length_s
            )
        )
    assert actual == in_order(expected)
    with_minute_blocks = sessionize_clicks_anchored(
        table(spark, rows, schemas.CLICKS), length_s=length_s, block_s=60
    )
    assert rows_of(with_minute_blocks) == actual


def test_final_single_click_run_has_null_duration(spark):
    runs = build_product_runs(make_user_clicks(spark, (0, "A"), (10, "A"), (20, "B")))
    assert rows_of(runs, "product", "duration_s") == [("A", 20), ("B", None)]


def test_run_duration_is_also_attributed_to_trailing_null_product(spark):
    clicks = make_user_clicks(spark, (0, "A"), (10, None), (30, "B"))
    ranking = rows_of(
        shortest_viewed_products(clicks), "product", "total_s", "product_rank"
    )
    assert ranking == [(None, 30, 2), ("A", 30, 2), ("B", None, 1)]


def test_product_runs_match_sequential_reference(spark):
    rng = random.Random(3)
    clicks = defaultdict(list)
    for _ in range(3000):
        user = rng.choice([None, "busy", *map(str, range(rng.randrange(1, 150)))])
        click = (rng.randrange(40) * 900, rng.choice([None, "A", "A", "A", "B"]))
        clicks[user] += [click] * rng.choice([1, 1, 1, 2, 3])

    expected = []
    for user, user_clicks in clicks.items():
        runs, prev_product = [], None
        for second, product in in_order(user_clicks):
            if prev_product is None or product not in (None, prev_product):
                runs.append([])
            runs[-1].append((second, product))
            prev_product = product
        for run_id, run in enumerate(runs):
            fallback_end = run[-1][0] if len(run) > 1 else None
            end = runs[run_id + 1][0][0] if run_id + 1 < len(runs) else fallback_end
            start, product = run[0]
            expected.append(
                (user, run_id, product, at(start), at(end), len(run), not run[-1][1])
            )

    rows = [
        ("c", product, user, at(s), None)
        for user in clicks
        for s, product in clicks[user]
    ]
    runs = build_product_runs(table(spark, rows, schemas.CLICKS))
    assert rows_of(runs.drop("category", "duration_s")) == in_order(expected)

    totals = Counter()
    for _, _, product, start, end, _, ends_with_null in expected:
        for attributed_product in {product, None} if ends_with_null else {product}:
            totals[attributed_product] += ((end or start) - start).total_seconds()
    for bucket_s in (900, 3600, 20_000):
        ranking = shortest_viewed_products(
            table(spark, rows, schemas.CLICKS), stretch_s=bucket_s
        )
        assert dict(rows_of(ranking, "product", "total_s")) == totals
