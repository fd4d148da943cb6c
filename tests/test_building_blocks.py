"""Test the generic operators against brute force, with partitioning and tiling forced on."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import accumulate, permutations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, floor, format_string, lit

from clickloom.functions.times import DAY
from clickloom.operators.graphs import connected_components, pagerank
from clickloom.operators.joins import build_daily_timeline, join_as_of, join_salted
from clickloom.operators.ordering import (
    with_max_before,
    with_next,
    with_previous,
    with_previous_click,
    with_row_no,
    with_sum_before,
)
from clickloom.operators.overlaps import count_overlaps, summarize_links
from clickloom.operators.rings import find_click_rings
from clickloom.settings import sql_settings
from tests.helpers import at, make_user_clicks, in_order, rows_of, table


@pytest.fixture
def many_partitions(spark):
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize(
    ("add", "name", "step"),
    [
        (with_previous, "previous", -1),
        (with_next, "next", 1),
        (partial(with_next, one_pass=True), "next", 1),
    ],
)
def test_lag_and_lead_cross_bucket_boundaries(spark, add, name, step):
    rng = random.Random(1)
    sizes = {"a": 200, None: 12, "b": 1}
    times = {key: sorted(rng.sample(range(300), size)) for key, size in sizes.items()}
    df = table(
        spark, [(key, t) for key in times for t in times[key]], "key string, t int"
    )
    result_df = add(df, ["key"], ["t"], floor(col("t") / 10), ["t"])
    assert rows_of(result_df.select("key", "t", col(name)["t"])) == in_order(
        (key, t, series[i + step] if 0 <= i + step < len(series) else None)
        for key, series in times.items()
        for i, t in enumerate(series)
    )


@pytest.mark.parametrize("reach_s", [300, 5000])
def test_finds_previous_click_within_lookback_across_hour_boundaries(spark, reach_s):
    gaps = random.Random(reach_s).choices([1, 40, reach_s, reach_s + 1], k=400)
    seconds = list(accumulate(gaps, initial=0))
    clicks = make_user_clicks(spark, *seconds)
    result_df = with_previous_click(clicks, ["user_id"], ["event_time"], reach_s)
    assert rows_of(result_df, "event_time", "previous.event_time") == [
        (at(second), at(second - gap) if gap <= reach_s else None)
        for second, gap in zip(seconds, [DAY, *gaps], strict=True)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_running_sum_carries_across_partitions(spark):
    values = random.Random(8).choices(range(100), k=500)
    df = table(spark, enumerate(values), "place int, value bigint")
    actual = rows_of(
        with_sum_before(df, ["place"], "value", "before"), "place", "before"
    )
    assert actual == list(enumerate(accumulate(values[:-1], initial=0)))


@pytest.mark.usefixtures("many_partitions")
def test_rows_are_numbered_across_partitions_and_stay_sorted(spark):
    values = [None, *range(0, 1500, 3)]
    df = table(spark, zip(random.Random(2).sample(values, len(values))), "value int")
    assert [tuple(row) for row in with_row_no(df, ["value"]).collect()] == [
        (value, row_number) for row_number, value in enumerate(values, 1)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_running_max_carries_across_partitions(spark):
    rng = random.Random(3)
    values = [
        -1000 + position + rng.choice([0, 0, 0, -90, 150]) for position in range(500)
    ]
    df = table(spark, enumerate(values), "place int, value bigint")
    actual = rows_of(
        with_max_before(df, ["place"], "value", "before"), "place", "before"
    )
    assert actual == list(enumerate([None, *accumulate(values[:-1], max)]))


def test_as_of_join_returns_latest_unexpired_record(spark):
    rng = random.Random(4)
    events = [(key, step * DAY // 4) for key in "ab" for step in range(-40, 60)]
    updates = [(key, t, f"{key}{t}") for key, t in sorted(rng.sample(events, 25))]
    updates_df = table(spark, updates, "k string, t long, v string")
    timeline = build_daily_timeline(updates_df, "k", "t", "v", 2 * DAY)
    result_df = join_as_of(
        table(spark, events, "k string, t long"), timeline, "k", "t", "v"
    )

    def get_value_as_of(key: str, t: int) -> str | None:
        valid_values = [
            v
            for k, valid_from, v in updates
            if k == key and 0 <= t - valid_from <= 2 * DAY
        ]
        return valid_values[-1] if valid_values else None

    assert rows_of(result_df) == [
        (key, t, get_value_as_of(key, t)) for key, t in events
    ]


@pytest.mark.parametrize(("at_least", "best"), [(2, 3), (3, None)])
def test_overlaps_are_exact_when_large_groups_are_tiled(spark, at_least, best):
    rng = random.Random(5)
    groups = [
        (
            scope,
            group_id,
            rng.sample([f"m{i}" for i in range(30 if size > 4 else 45)], size),
        )
        for scope, sizes in [
            ("mixed", [1, 2, 3, 4] * 90 + [5, 12, 25, 30]),
            ("small", [4] * 150),
        ]
        for group_id, size in enumerate(sizes)
    ]
    overlap_counts = Counter(
        (s, *pair) for s, _, members in groups for pair in permutations(members, 2)
    )
    overlaps_by_member = defaultdict(list)
    for (scope, member, other), count in sorted(
        overlap_counts.items(), key=lambda e: (-e[1], e[0])
    ):
        if count >= at_least:
            overlaps_by_member[scope, member].append((scope, member, other, count))

    rows = [
        (scope, group_id, member)
        for scope, group_id, members in groups
        for member in members
    ]
    memberships = table(spark, rows, "scope string, number int, member string")
    result_df = count_overlaps(
        memberships, ["number"], at_least, best, small_group=4, tile_pairs=300
    )
    assert rows_of(result_df, "scope", "member", "other", "shared") == sorted(
        pair for pairs in overlaps_by_member.values() for pair in pairs[:best]
    )


def test_link_summaries_give_exact_degrees_and_components(spark):
    rng = random.Random(9)
    weights = {f"{prefix}{n}": rng.randint(1, 5) for prefix in "ab" for n in range(40)}
    groups = [
        rng.sample([name for name in weights if name[0] == prefix], size)
        for prefix in "ab"
        for size in [2, 3, 4] * 20 + [9, 14, 20]
    ]
    overlap_counts = Counter(
        pair for members in groups for pair in permutations(members, 2)
    )
    edges = [pair for pair, count in overlap_counts.items() if count >= 2]
    degrees = Counter()
    for member, other in edges:
        degrees[member] += weights[other]

    rows = [
        ("", n, name, weights[name])
        for n, members in enumerate(groups)
        for name in members
    ]
    memberships = table(
        spark, rows, "scope string, number int, member string, weight long"
    )
    summaries = summarize_links(
        memberships, ["number"], 2, small_group=4, tile_pairs=300
    ).toArrow()
    summaries = spark.createDataFrame(summaries)
    assert dict(rows_of(summaries.groupBy("member").sum("partners"))) == degrees
    forest_df = summaries.select("member", "other").dropna().toDF("source", "target")
    all_edges_df = table(spark, edges, "source string, target string")
    assert rows_of(connected_components(forest_df)) == rows_of(
        connected_components(all_edges_df)
    )


def test_detects_large_ring_of_similar_ips_without_materializing_all_pairs(spark):
    # Each IP clicks three categories common to all IPs, plus one shared with each neighbour.
    targets = array(*map(lit, (-1, -2, -3)), col("id"), (col("id") + 1) % 5000)
    ip_categories = spark.range(5000).select(
        format_string("bot %04d", "id").alias("ip"),
        explode(targets).alias("category_id"),
    )
    clicks = ip_categories.withColumns(
        {"event_type": lit("click"), "unix_time": explode(lit([0] * 4))}
    )
    rings = find_click_rings(clicks).groupBy("ring", "ring_size", "links").count()
    assert rows_of(rings) == [("bot 0000", 5000, 4999, 5000)]

    memberships = ip_categories.selectExpr(
        "'' AS scope", "ip AS member", "1L AS weight", "category_id"
    )
    assert summarize_links(memberships, ["category_id"], 3).count() == 5000


def test_salted_join_matches_unsalted_join(spark):
    rows = [(None if n % 7 == 0 else n % 3 and n, n) for n in range(100)]
    lookup = {None: "none", 0: "hot", 5: "cold", 1000: "unused"}
    joined_df = join_salted(
        table(spark, rows, "key int, n int"),
        table(spark, lookup.items(), "key int, fact string"),
        ["key"],
        col("n"),
        "left",
    )
    assert rows_of(joined_df) == in_order((key, n, lookup.get(key)) for key, n in rows)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(6).sample(range(10, 90), 80)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (3, 1),
        (1, 3),
        (2, 3),
        (1, 2),
        (7, 5),
    ]
    result_df = connected_components(table(spark, edges, "source int, target int"))
    expected = [
        (1, 1),
        (2, 1),
        (3, 1),
        (5, 5),
        (7, 5),
        *[(node, 10) for node in range(10, 90)],
    ]
    assert rows_of(result_df) == expected


def test_pagerank_matches_matrix_power_iteration(spark):
    weights = np.random.default_rng(7).integers(0, 4, (8, 8))
    weights[[2, 5], :] = weights[:, 5] = 0
    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected_scores = np.full(8, 1 / 8)
    for _ in range(3):
        expected_scores = 0.15 / 8 + 0.85 * expected_scores @ (
            transition_weights / transition_weights.sum(axis=1, keepdims=True)
        )

    edges = [(a, b, weights[a, b]) for a, b in np.argwhere(weights)]
    nodes = table(spark, zip(range(8)), "node long")
    result_df = pagerank(
        nodes, table(spark, edges, "source long, target long, weight long"), 0.85, 3
    )
    assert [score for _, score in rows_of(result_df)] == pytest.approx(
        expected_scores, rel=1e-12
    )
