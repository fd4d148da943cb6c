"""Tests for reports on small synthetic inputs, against hand-computed or brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from clickloom import schemas
from clickloom.functions.rules import CATEGORY_SWITCH, CLICK_RATIO, EVENT_RATE
from clickloom.functions.times import DAY, HOUR
from clickloom.operators.journeys import ADD_TO_CART
from clickloom.plans.catalog import named_queries
from tests.helpers import T0, at, in_order, rows_of, table


def day(offset_days: int) -> date:
    return date(2025, 3, 14) + timedelta(offset_days)


def click(
    user, second, product="lamp", kind="upvote", category="lights", exported=0
) -> tuple:
    return category, product, user, at(second), kind, day(exported)


@pytest.fixture
def answer(spark, tmp_path):
    """Run a named query on a single source table and return the sorted rows."""

    def run_query(
        query_name: str, rows: list[tuple], source: str = "shop_events"
    ) -> list[tuple]:
        if source == "activity_events":
            rows = [(event_id, *row) for event_id, row in enumerate(rows)]
        table(spark, rows, schemas.TABLES[source]).write.parquet(
            f"{tmp_path}/{source}.parquet"
        )
        return rows_of(named_queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_peak_concurrency_includes_session_started_on_previous_day(answer):
    sessions = {"a": (-100, 100), "b": (50, 60), "c": (60, 200), "d": (101, 101)}
    clicks = [
        click(user, second) for user, bounds in sessions.items() for second in bounds
    ]
    assert answer("peak_concurrent_sessions", clicks) == [
        ("lights", day(-1), 1, 1, at(-100)),
        ("lights", day(0), 3, 3, at(60)),
    ]


def test_returning_user_counts_as_new_in_another_category(answer):
    clicks = [
        click("a", 0),
        click("a", 30),
        click("b", 0),
        click("a", DAY, category="tea"),
    ]
    assert answer("daily_session_metrics", clicks) == [
        (day(0), None, 2, 2, 0, 0.5, 15.0),
        (day(0), "lights", 2, 2, 0, 0.5, 15.0),
        (day(1), None, 1, 1, 1, 1.0, 0.0),
        (day(1), "tea", 1, 1, 0, 1.0, 0.0),
    ]


def test_spike_baseline_includes_all_hours_with_traffic(answer):
    baseline = [("x", hour, 1) for hour in range(12)] * 4 + [("x", 0, 2)] * 6
    peak = [("x", 12, 1)] * 20 + [("b", 12, 2), ("a", 12, 2)] * 10
    rows = [
        ("view", ip, T0 + hour * HOUR, category, at(0))
        for ip, hour, category in baseline + peak
    ]
    spikes = answer("category_traffic_spikes", rows, "activity_events")
    assert spikes == [(2, T0 + 12 * HOUR, 20, 0.5, "a", 10)]


def test_repeat_offenders_deduplicates_alerts_within_same_minute(answer):
    alerts = [(EVENT_RATE, T0), (EVENT_RATE, (T0 + 59) * 1000), (CLICK_RATIO, T0 + DAY)]
    rows = [(ip, problem, ts, 1) for ip in ("a", "b") for problem, ts in alerts]
    rows.append(("a", CLICK_RATIO, (T0 + 3 * DAY) * 1000 + 999, None))
    offenders = answer("repeat_offenders", rows, "alert_history")
    assert offenders == [("a", 3, 3, 2, T0 + 3 * DAY, CLICK_RATIO)]


def test_late_events_raise_withdraw_and_relabel_alerts(answer):
    on_time = [
        ("click", ip, 1) for ip in ["raised"] * 3 + ["withdrawn", "relabelled"] * 4
    ]
    late = [("click", "raised", 1), *[("view", "withdrawn", 1)] * 2]
    late += [("click", "relabelled", category) for category in range(2, 7)]
    rows = [
        (kind, ip, T0, category, at(arrival_s))
        for arrival_s, events in [(119, on_time), (120, late)]
        for kind, ip, category in events
    ]
    assert answer("late_alert_corrections", rows, "activity_events") == [
        ("raised", T0, None, CLICK_RATIO, "raise", 1),
        ("relabelled", T0, CLICK_RATIO, CATEGORY_SWITCH, "relabel", 5),
        ("withdrawn", T0, CLICK_RATIO, None, "withdraw", 2),
    ]


def test_cart_reach_probability_multiplies_transition_probabilities(answer):
    clicks = [
        click("a", 0, "A"),
        click("a", 1, "B", ADD_TO_CART),
        click("a", 2, "after"),
    ]
    clicks += [click("b", 0, "A"), click("c", 0, "B")]
    expected = [("lights", "A", 2, 0.25), ("lights", "B", 2, 0.5)]
    assert answer("cart_reach_probability", clicks) == expected


def test_cart_attribution_credits_preceding_products(answer):
    clicks = [
        click("a", 0, "A"),
        click("a", 1, "B", ADD_TO_CART),
        click("a", 2, "after"),
    ]
    clicks += [click("b", 0, "B", ADD_TO_CART), click("c", 0, "A")]
    expected = [("lights", "A", 1, 0, 1, 0.5), ("lights", "B", 1, 2, 0, 1.5)]
    assert answer("cart_attribution", clicks) == expected


def test_cohort_retention_is_measured_from_first_active_day(answer):
    visits = [("a", 0), ("b", 0), ("a", 2), ("a", 2), ("c", 2)]
    assert answer(
        "user_retention_cohorts", [click(user, n * DAY) for user, n in visits]
    ) == [
        (day(0), 0, 2, 1.0),
        (day(0), 2, 1, 0.5),
        (day(2), 0, 1, 1.0),
    ]


def test_export_delay_uses_first_export_of_duplicate_click(answer):
    exports = [("a", 0), ("a", 1), ("b", 0), ("c", 0), ("d", 2)]
    profile = answer(
        "export_delay_profile", [click(user, 5, exported=n) for user, n in exports]
    )
    assert profile == [(day(0), 0, 3, 1, 0.75), (day(0), 2, 1, 0, 1.0)]


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(
    answer,
):
    products = ["café", "café", "Café ", "café", "cafe"]
    assert answer(
        "spelling_variants", [click("a", 0, product) for product in products]
    ) == [
        ("product", "Café ", 1, "café", 2),
        ("product", "café", 1, "café", 2),
    ]


def test_session_action_patterns_match_brute_force(answer):
    rng = random.Random(14)
    sessions = [
        [
            (rng.randrange(size + 1) / 10, rng.choice([*"aaabbc", None]))
            for _ in range(size)
        ]
        for size in [2000, *rng.choices([1, 2, 3, 5, 9, 30], k=249)]
    ]
    pattern_counts = Counter()
    for actions in sessions:
        patterns = {()}
        for event_time in sorted({second for second, _ in actions}):
            kinds = {kind for second, kind in actions if second == event_time and kind}
            patterns |= {
                (*steps, kind) for steps in patterns if len(steps) < 5 for kind in kinds
            }
        pattern_counts.update(steps for steps in patterns if len(steps) > 1)
    clicks = [
        click(str(n), s, kind=k)
        for n, actions in enumerate(sessions)
        for s, k in actions
    ]
    assert answer("session_action_patterns", clicks) == in_order(
        (*steps, *[None] * (5 - len(steps)), count, count / 250)
        for steps, count in pattern_counts.items()
        if count >= 3
    )


def test_vote_scores_use_latest_vote_per_user_and_favor_larger_samples(answer):
    lamp = [
        click(f"u{n}", 0, kind="upvote" if n < 90 else "downvote") for n in range(100)
    ]
    bulb = [click("fan", second, "bulb") for second in range(50)]
    bulb += [click("won over", 0, "bulb", "downvote"), click("won over", 1, "bulb")]
    shade = [click("torn", 5, "shade"), click("torn", 5, "shade", "downvote")]
    assert answer(
        "product_vote_scores", [*lamp, *bulb, *shade, click("fan", 0, None)]
    ) == [
        ("lights", "bulb", 2, 0, 52, pytest.approx(0.3424, abs=1e-4)),
        ("lights", "lamp", 90, 10, 100, pytest.approx(0.8256, abs=1e-4)),
        ("lights", "shade", 0, 1, 2, pytest.approx(0)),
    ]


def test_price_watch_conversion_requires_later_add_to_cart_of_same_product(answer):
    actions = {
        "buys later": ["open details", "watch price", ADD_TO_CART, "watch price"],
        "bought before": ["open details", ADD_TO_CART, "watch price"],
        "never watches": ["open details", ADD_TO_CART],
        "only looks": ["open details"],
        "only buys": [ADD_TO_CART],
    }
    clicks = [
        click(u, n * DAY, kind=kind)
        for u in actions
        for n, kind in enumerate(actions[u])
    ]
    clicks.append(click("only looks", DAY, "bulb", ADD_TO_CART))
    assert answer("price_watch_conversion", clicks) == [("lights", 2, 1, 2, 1)]


def test_detection_delay_ends_at_first_arrival_window_with_alert(answer):
    bot_events = [
        ("view", 10, 1),
        *[("click", 130, 1)] * 4,
        *[("view", 180, n) for n in range(6)],
    ]
    rows = [
        (kind, "bot", 0, category, at(arrival_s))
        for kind, arrival_s, category in bot_events
    ]
    rows += [("view", "person", T0, 1, at(0)), *[("click", None, T0, 1, at(0))] * 9]
    assert answer("alert_detection_delay", rows, "activity_events") == [
        ("bot", T0 + 180, CLICK_RATIO, 180, 5, 6)
    ]


def test_late_delivery_is_not_reported_as_clock_skew(answer):
    offsets = {
        "fast": [7, -3],
        "slow": [-61, -500],
        "delayed": [-60, -9000],
        "once": [-9000],
    }
    rows = [
        ("view", ip, T0 + offset_s, 1, at(0))
        for ip in offsets
        for offset_s in offsets[ip]
    ]
    assert answer("client_clock_offsets", rows, "activity_events") == [
        ("fast", 2, 1, 7, "ahead"),
        ("slow", 2, 0, -61, "behind"),
    ]
