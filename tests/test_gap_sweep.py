"""Tests for the inactivity timeout sweep, on synthetic clicks."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from clickloom import schemas
from clickloom.operators.session_stats import sweep_gaps
from clickloom.operators.sessions import summarize_sessions
from tests.helpers import assert_same_rows, at, make_user_clicks, table


def test_sweep_plan_has_one_sort_and_no_per_session_aggregation(spark, capsys):
    sweep_gaps(make_user_clicks(spark, 0, 100, 1000)).explain("formatted")
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.M)
    assert (plan_nodes.count("Sort"), plan_nodes.count("HashAggregate")) == (1, 4)
    assert plan_nodes.index("Sort") < plan_nodes.index("Generate")


def test_sweep_matches_separate_sessionization_per_timeout(spark):
    rng, gaps_s = random.Random(3), (60, 90, 300)
    seconds = [None, -61, -0.5, 0, 60.9, 121, *range(200, 9000, 30)]
    rows = [
        (
            rng.choice(["a", "b", None]),
            "lamp",
            rng.choice("uvw"),
            at(rng.choice(seconds)),
            "upvote",
        )
        for _ in range(900)
    ]
    clicks_df = table(
        spark, [*rows, *[("a", "lamp", "u", None, "upvote")] * 2], schemas.CLICKS
    )
    for gap_s in gaps_s:
        expected_df = (
            summarize_sessions(clicks_df, gap_s=gap_s)
            .groupBy(lit(gap_s).alias("gap_s"), "category")
            .agg(
                count("*").alias("sessions"),
                count_if(col("event_count") == 1).alias("single_event_sessions"),
                avg("active_s").alias("avg_active_s"),
                F.max("event_count").alias("max_events"),
            )
        )
        assert_same_rows(
            sweep_gaps(clicks_df, gaps_s).filter(col("gap_s") == gap_s),
            expected_df.toArrow(),
        )
