"""Tests for the streaming cart funnel against a hand-computed example."""

from clickloom import schemas
from clickloom.operators.journeys import CART_FUNNEL
from clickloom.streaming.run import StreamRun, await_queries
from clickloom.streaming.sessions import LATE, funnel_table, start_session_funnel
from tests.helpers import at, simulate_crash_before_commit, rows_of, table

OPEN, CHECK, CART = CART_FUNNEL.values()
# Each delivery's clicks and the expected totals: sessions, the three funnel steps, seconds to cart.
DELIVERIES = [
    ([(0, CART), (10, CHECK)], (1, 0, 0, 0, 0)),
    # The earlier stock check now counts, as its timestamp ties with OPEN. The click at 5 is late.
    ([(10, OPEN), (5, OPEN), (300, "upvote")], (1, 1, 1, 0, 0)),
    # A 300-second gap continues the session; a 301-second gap starts a new one.
    ([(600, CART), (901, OPEN), (902, CART)], (2, 2, 1, 1, 590)),
]


def test_funnel_state_persists_across_deliveries_and_crashes(spark, tmp_path):
    source = f"{tmp_path}/clicks"
    quarantine = f"{tmp_path}/late"
    run = StreamRun(f"{tmp_path}/progress")
    funnel = funnel_table(spark, f"{tmp_path}/funnel")
    for delivery, expected_totals in DELIVERIES:
        rows = [
            ("lights", "lamp", "u1", at(second), event_type)
            for second, event_type in delivery
        ]
        table(spark, rows, schemas.CLICKS).write.parquet(source, "append")
        clicks_df = run.follow(spark, source, schemas.CLICKS)
        await_queries(
            start_session_funnel(clicks_df, run, funnel, quarantine=quarantine)
        )
        assert rows_of(funnel.read()) == [("lights", *expected_totals)]
        simulate_crash_before_commit(run.progress)
    assert rows_of(spark.read.parquet(quarantine), "event_time", "reason") == [
        (at(5), LATE)
    ]
