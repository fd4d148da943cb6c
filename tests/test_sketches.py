"""Sketch estimates match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from clickloom.operators.sketches import heavy_hitters
from clickloom.plans import traffic
from clickloom.plans.alerts_sql import IP_WINDOW_ACTIVITY
from clickloom.plans.sql_parts import TIMED_EVENTS, floor_to, seconds
from tests.helpers import rows_of, run_sql

DAY_START = floor_to("unix_time", 86400)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_category_counts_are_within_tolerance(spark, data_dir):
    expected = rows_of(run_sql(data_dir, IP_WINDOW_ACTIVITY))
    actual = rows_of(traffic.ip_window_activity_approx(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    pairs = [
        (row[3], exact_row[3]) for row, exact_row in zip(actual, expected, strict=True)
    ]
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    num_accurate = sum(
        abs(estimate - exact) <= max(1, 0.15 * exact) for estimate, exact in pairs
    )
    assert num_accurate >= 0.99 * len(pairs)


def test_approx_unique_ips_and_cube_totals_are_within_tolerance(spark, data_dir):
    sql = f"""SELECT category_id, {DAY_START} AS day, count(*) AS calls, count(DISTINCT ip) AS ips
        FROM {TIMED_EVENTS} WHERE category_id IS NOT NULL GROUP BY CUBE (category_id, day)"""
    actual = rows_of(traffic.approx_unique_ips(spark, data_dir))
    for row, exact_row in zip(actual, rows_of(run_sql(data_dir, sql)), strict=True):
        assert row[:3] == exact_row[:3]
        assert abs(row[3] - exact_row[3]) <= max(2, 0.05 * exact_row[3])


def test_delay_quantiles(spark, data_dir):
    sql = f"""SELECT {floor_to(seconds("arrived_at"), 3600)} AS hour,
        list_sort(list({seconds("arrived_at")} - unix_time)) AS delays
        FROM activity_events WHERE unix_time IS NOT NULL GROUP BY hour"""
    delays_by_hour = dict(rows_of(run_sql(data_dir, sql)))
    actual = rows_of(traffic.approx_arrival_delay_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == list(delays_by_hour)
    for hour, calls, late_calls, *quantiles in actual:
        delays = delays_by_hour[hour]
        assert (calls, late_calls) == (len(delays), sum(delay > 60 for delay in delays))
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert value in delays
            assert bisect_left(delays, value) <= (probability + 0.002) * calls + 1
            assert bisect_right(delays, value) >= (probability - 0.002) * calls - 1


def test_heavy_hitters(spark, data_dir):
    sql = f"""SELECT {DAY_START} AS day, ip, count(*) AS calls,
        (sum(calls) OVER (PARTITION BY day))::BIGINT AS total
        FROM {TIMED_EVENTS} GROUP BY day, ip"""
    actual = {
        row[:2]: row[2:] for row in rows_of(traffic.heavy_hitter_ips(spark, data_dir))
    }
    for day, ip, calls, total in rows_of(run_sql(data_dir, sql)):
        if (day, ip) in actual:
            estimate, day_calls = actual.pop((day, ip))
            assert day_calls == total
            assert calls >= 0.001 * total >= abs(estimate - calls)
        else:
            assert calls < 0.002 * total
    assert not actual


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    ip = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE string(id) END"
    events = spark.range(400_000).selectExpr(f"{ip} AS ip", "id % 86400 AS unix_time")
    [(_, ip, estimate, total)] = rows_of(heavy_hitters(events))
    assert (ip, total) == ("heavy", 400_000)
    assert 800 <= estimate <= 1000
