"""Tests for bot rule thresholds, alerts and block impact. All IP addresses are synthetic."""

from datetime import date

from clickloom import schemas
from clickloom.functions.addresses import normalize_client_address
from clickloom.functions.rules import CATEGORY_SWITCH, CLICK_RATIO, EVENT_RATE, BotRules
from clickloom.operators.activity import (
    minute_alerts,
    assign_event_windows,
    aggregate_window_activity,
)
from clickloom.operators.alerts import client_alerts
from clickloom.operators.blocks import measure_block_impact
from clickloom.operators.rule_tuning import label_with_both_ratios, sweep_thresholds
from tests.helpers import T0, events, rows_of, table

# Per minute: (clicks, views, categories, label with float ratio, label with integer ratio).
CASES = [
    (0, 5, 5, None, None),
    (0, 6, 6, CATEGORY_SWITCH, CATEGORY_SWITCH),
    (0, 1000, 1, None, None),
    (0, 1001, 1, EVENT_RATE, EVENT_RATE),
    (3, 0, 1, None, None),
    (4, 0, 1, CLICK_RATIO, CLICK_RATIO),
    (7, 2, 1, CLICK_RATIO, None),
    (1001, 0, 1, EVENT_RATE, EVENT_RATE),
    (1001, 0, 6, CATEGORY_SWITCH, CATEGORY_SWITCH),
]


def test_first_rule_exceeding_threshold_labels_window(spark):
    rows = [
        (event_type, str(case_id), i % 60, i % categories)
        for case_id, (clicks, views, categories, _, _) in enumerate(CASES)
        for i, event_type in enumerate(["click"] * clicks + ["view"] * views)
    ]
    labelled = label_with_both_ratios(
        aggregate_window_activity(assign_event_windows(events(spark, rows)))
    )
    assert rows_of(labelled, "ip", "problem", "problem_whole") == [
        (str(case_id), *expected[3:]) for case_id, expected in enumerate(CASES)
    ]


def test_thresholds_are_configurable(spark):
    alerts = minute_alerts(
        events(spark, [("view", "a", 0, 1)] * 3), BotRules(max_calls=2)
    )
    assert rows_of(alerts, "ip", "problem") == [("a", EVENT_RATE)]


def test_threshold_sweep_includes_settings_with_no_alerts(spark):
    activity = aggregate_window_activity(
        assign_event_windows(events(spark, [("click", "a", 0, 1)] * 3))
    )
    sweep = sweep_thresholds(activity, [5], [1000], [2, 3])
    assert rows_of(sweep) == [(5, 1000, 2, 1, 1, 3), (5, 1000, 3, 0, 0, 0)]


def test_client_address_normalizes_to_first_ip_without_port(spark):
    expected = {
        " 192.0.2.1 ": "192.0.2.1",
        "192.0.2.1:8443, 192.0.2.9": "192.0.2.1",
        "[2001:DB8::1]:443": "2001:db8::1",
        "2001:db8::1:443": "2001:db8::1:443",
        "192.0.2.256": None,
        "unknown, 192.0.2.1": None,
        "": None,
    }
    actual = table(spark, zip(expected), "ip string").select(
        "ip", normalize_client_address("ip")
    )
    assert dict(rows_of(actual)) == expected


def test_bot_rotating_ports_is_detected_as_one_client(spark):
    rows = [
        ("click", ip, 0, 1)
        for port in range(4)
        for ip in (f"192.0.2.1:{port}", "192.0.2.2")
    ]
    assert rows_of(client_alerts(events(spark, rows)), "ip", "missed") == [
        ("192.0.2.1", True),
        ("192.0.2.2", False),
    ]


def test_block_lasts_ten_minutes_from_alert_window_end(spark):
    rows = [("click", "a", 0, 1)] * 4 + [
        ("view", "a", second, 1) for second in (59, 60, 659, 660)
    ]
    verdicts = table(spark, [("a", False, date(2025, 3, 20))], schemas.VERDICTS)
    assert rows_of(measure_block_impact(events(spark, rows), verdicts)) == [
        (T0, False, 1, 1, 8, 2)
    ]
