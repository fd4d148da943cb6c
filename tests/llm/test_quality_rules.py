"""Test quality metrics against a Python reference, and shrinkage of host failure rates."""

import random
import re
from collections import Counter

import pytest

from clickloom.llm import quality_rules
from clickloom.llm.quality_rules import apply_quality_rules, compute_text_metrics
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    physical_plan,
    generate_text,
    collect_sorted_rows,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randrange(5, 90), vocabulary=2) for _ in range(60)]
    texts += ["a " * n for n in (7, 8, 9)] + [
        "x #\n \nx #\n \nx #\r\n\nx #",
        "<a|b> $5 & 7% *",
    ]
    texts += [f"{generate_text(rng, n)} {'1 2 3 4 5 6 7 8 9 ' * 2}" for n in (41, 42)]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    docs = documents(spark, rows, "source", "host", "words", "lines", "kept", "_salt")
    result_df = apply_quality_rules(docs).select("doc_id", *METRIC_COLUMNS)
    assert collect_sorted_rows(result_df) == in_order(
        (doc_id, *brute_force_metrics(text)) for doc_id, text in rows
    )


def test_blocks_large_failing_host_but_not_small_sample_host(spark):
    rng = random.Random(4)
    host_stats = {f"good{n}": (40, rng.randrange(2, 7)) for n in range(20)}
    host_stats |= {"farm": (60, 54), "unlucky": (3, 2), None: (20, 19)}
    rows = [
        (n, "too short" if n < failures else generate_text(rng, 30), host)
        for host, (size, failures) in host_stats.items()
        for n in range(size)
    ]
    result_df = apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    kept_counts = Counter(row.host for row in result_df.collect() if row.kept)
    assert kept_counts == {
        host: size - failures
        for host, (size, failures) in host_stats.items()
        if host != "farm"
    }


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = random.Random(5)
    sizes = [rng.randrange(5, 200) for _ in range(3000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    prior = quality_rules._fit_beta_prior(
        spark.createDataFrame(host_stats, "rows long, failures long")
    )
    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_empty_input_returns_no_rows_and_metrics_use_no_python_udfs(spark):
    assert apply_quality_rules(documents(spark, [], "source")).collect() == []
    plan = physical_plan(
        compute_text_metrics(documents(spark, make_edge_case_rows(), "source"))
    )
    assert not re.search("Python|Arrow", plan)
