"""Tests for exact deduplication against a dict-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest

from clickloom.llm import exact_dedup
from clickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from clickloom.llm.storage import checkpoint_rows
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    physical_plan,
    collect_sorted_rows,
)

CONFLICTING_COLUMNS = ("digest", "winner", "rank", "row", "group_size", "seniority")
ROWS = [
    *make_edge_case_rows(),
    *[
        (100 + n, "a  frequent\ttext" if n % 2 else "a frequent text")
        for n in range(150)
    ],
    (100, "a frequent text"),
    (None, "a frequent text"),
    *[(300 + n, f"rare {n % 120}") for n in range(200)],
    (600, " rare 1"),
    (601, "Rare 1"),
    (-5, "rare\n1"),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), not n, digest) for n, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [1, 8, 4096])
def test_heavy_hitter_split_does_not_change_result(spark, counters):
    docs_df = documents(spark, ROWS, *CONFLICTING_COLUMNS)
    expected = in_order(brute_force_dedup(ROWS))
    assert collect_sorted_rows(find_exact_duplicates(docs_df, counters)) == expected
    deduped_df = drop_exact_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(docs_df))
    assert collect_sorted_rows(deduped_df.select("doc_id")) == in_order(
        row[:1] for row in expected if row[3]
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = checkpoint_rows(
        exact_dedup._compute_row_digests(documents(spark, ROWS))
    )
    heavy_hitters_df = exact_dedup.find_heavy_hitters(digests_df, counters=8)
    assert collect_sorted_rows(
        heavy_hitters_df.select("winner.doc_id", "group_size")
    ) == [(100, 152)]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    for operator in (find_exact_duplicates, drop_exact_duplicates):
        assert operator(documents(spark, [])).collect() == []
        assert not re.search(
            "Python|Arrow", physical_plan(operator(documents(spark, ROWS[:3])))
        )
