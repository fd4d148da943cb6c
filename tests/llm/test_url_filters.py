"""Test URL filtering with allow/block lists and mined rules. All URLs are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.errors import PythonException

from clickloom.llm.queries import URL_RULES
from clickloom.llm.url_filters import (
    MinedRule,
    MiningConfig,
    judge_urls,
    mine_rules,
    url_tokens,
)
from clickloom.llm.url_lists import (
    BROADCAST_BYTES,
    ListedRule,
    apply_listed_rules,
    parse_listed_rules,
    read_listed_rules,
)
from tests.llm.corpus import in_order, collect_sorted_rows

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/15", "example.org", "/en/15", "example.org/en/1", "block"),
    ("http://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://org/", "org", "/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.com/de/a\nb#c", "example.com", "/de/a\nb", "com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://É.test/u://example.com/de/", "É.test", "/u://example.com/de/", None, "allow"),
    ("http://casino.example.com/fr/", "casino.example.com", "/fr/", "com/fr/", "allow"),
    ("http://casino.example.net/fr/", "casino.example.net", "/fr/", None, "block"),
    ("http://a.test/" + "b/" * 50_000, "a.test", "/" + "b/" * 50_000, None, "allow"),
    ("casino.example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def generate_labelled_urls(rng, count):
    """Yield (url, label, true label) tuples with 2% label noise.

    A URL is blocked if its host contains "casino", or contains "free" and has a "pills" path.
    """
    for _ in range(count):
        host_tokens = rng.sample(
            ["casino", "free", "news", "shop", "wiki", "mail", "docs", "maps"], 2
        )
        path = rng.choice(["pills", "books", "about", "games"])
        should_block = "casino" in host_tokens or (
            "free" in host_tokens and path == "pills"
        )
        url = f"https://{'-'.join(host_tokens)}.test/{path}/{rng.randrange(999)}"
        yield url, should_block != (rng.random() < 0.02), should_block


def brute_force_rules(labelled_df):
    baskets = [
        (set(t), b)
        for t, b in labelled_df.select(url_tokens(), "blocked").dropna().collect()
    ]
    expected = {}
    for size in (1, 2, 3):
        for tokens in combinations(sorted(set().union(*(t for t, _ in baskets))), size):
            labels = [
                blocked for basket, blocked in baskets if basket.issuperset(tokens)
            ]
            is_minimal = not any(set(itemset) < set(tokens) for itemset in expected)
            if is_minimal and sum(labels) >= 8 and sum(labels) / len(labels) >= 0.9:
                expected[tokens] = sum(labels), sum(labels) / len(labels)
    return expected


def test_longest_listed_rule_takes_precedence_over_shorter_and_mined_rules(spark):
    pages = spark.createDataFrame(
        [(c[0], 1, 2) for c in CASES], "url string, host int, rule int"
    )
    result_df = judge_urls(pages, URL_RULES, [MinedRule(("host:casino",), 10, 1.0)])
    assert collect_sorted_rows(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == in_order(CASES)


def test_applies_large_host_list_and_resolves_ties_to_block(spark):
    listed_rules = [
        ListedRule("block", f"site{number}.test") for number in range(100_000)
    ]
    listed_rules += [
        ListedRule("allow", "site7.test"),
        ListedRule("allow", "a.site7.test", "/docs"),
    ]
    expected = [
        ("http://site99999.test/", "block"),
        ("http://site100000.test/", "allow"),
        ("http://a.site7.test/", "block"),
        ("http://" + "x." * 5000 + "a.site7.test/docs/1", "allow"),
    ]
    pages = spark.createDataFrame([case[:1] for case in expected], "url string")
    assert collect_sorted_rows(
        judge_urls(pages, listed_rules, []).select("url", "verdict")
    ) == in_order(expected)


def test_join_and_broadcast_strategies_agree_on_edge_cases(spark):
    rows = [(case[0], 1, 2, 3, 4) for case in CASES]
    pages = spark.createDataFrame(
        rows, "url string, host int, rule int, row int, digest int"
    )
    joined_df, broadcast_df = (
        apply_listed_rules(pages, URL_RULES, n) for n in (0, BROADCAST_BYTES)
    )
    assert joined_df.dtypes == broadcast_df.dtypes and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(broadcast_df)
    assert apply_listed_rules(pages.limit(0), URL_RULES, 0).collect() == []


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_verdicts_from_rule_files_match_brute_force(spark, tmp_path, broadcast_bytes):
    rng = random.Random(3)

    def generate_host_and_path(max_depth):
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_depth)))
        return host, "/" + "".join(rng.choices("x/é🙂", k=rng.randrange(max_depth + 2)))

    def build_expected_row(host, path):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.name), r.verdict == "block", r.name),
            default=None,
        )
        return (
            f"http://{host}{path}",
            host,
            path,
            best_rule and best_rule.name,
            best_rule and best_rule.verdict,
        )

    rules = [
        ListedRule(rng.choice(["allow", "block"]), *generate_host_and_path(3))
        for _ in range(90)
    ]
    (tmp_path / "list").write_text(
        "\n\n".join(f"{r.verdict} {r.name}" for r in rules), "utf-8"
    )
    expected = [build_expected_row(*generate_host_and_path(5)) for _ in range(9000)] + [
        build_expected_row("a.unlisted", "/x")
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    result_df = apply_listed_rules(
        pages, read_listed_rules(spark, str(tmp_path)), broadcast_bytes
    )
    assert collect_sorted_rows(result_df) == in_order(expected)
    assert {row[-1] for row in expected} == {"allow", "block", None}


def test_rule_file_error_includes_invalid_line(spark, tmp_path):
    (tmp_path / "list").write_text("allow org\nforbid ads.test\n")
    with pytest.raises(PythonException, match="forbid ads.test"):
        read_listed_rules(spark, str(tmp_path))


def test_parses_rule_list_and_reports_invalid_line_number():
    assert parse_listed_rules(
        "# ads\n\nblock Ads.Test/Big/  # since May\nallow org"
    ) == [
        ListedRule("block", "ads.test", "/Big/"),
        ListedRule("allow", "org", "/"),
    ]
    with pytest.raises(ValueError, match="line 2"):
        parse_listed_rules("allow org\nblock http://ads.test/")


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    rng = random.Random(11)
    rows = [row[:2] for row in generate_labelled_urls(rng, 1500)] + [
        (None, True),
        ("http://a.test/", None),
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_URLS_SCHEMA)
    rules = mine_rules(labelled_df)

    expected = brute_force_rules(labelled_df)
    assert {rule.tokens: (rule.support, rule.confidence) for rule in rules} == expected
    assert set(expected) == {("host:casino",), ("host:free", "path:pills")}

    holdout_df = spark.createDataFrame(
        [row[::2] for row in generate_labelled_urls(rng, 300)], LABELLED_URLS_SCHEMA
    )
    assert all(
        (r.verdict == "block") == r.blocked
        for r in judge_urls(holdout_df, [], rules).collect()
    )


def test_repeated_long_url_does_not_cause_candidate_explosion(spark):
    url = "http://a.test/" + "/".join("x" * n for n in range(1, 80))
    labelled_df = spark.createDataFrame(
        [(url, True), ("http://a.test/", False)] * 20, LABELLED_URLS_SCHEMA
    )
    rules = mine_rules(labelled_df, MiningConfig(max_tokens=6))
    assert len(rules) == 79 and all(
        rule.tokens[0].startswith("path:x") for rule in rules
    )
    conflicting_labels_df = spark.createDataFrame(
        [(url, True), (url, False)] * 20, LABELLED_URLS_SCHEMA
    )
    assert mine_rules(conflicting_labels_df, MiningConfig(max_candidates=5000)) == []
    with pytest.raises(ValueError, match="raise min_support"):
        mine_rules(conflicting_labels_df, MiningConfig(max_candidates=500))


@pytest.mark.parametrize("max_tokens", [0, 7, 11])
def test_mines_all_rules_when_urls_exceed_fp_growth_token_limit(spark, max_tokens):
    rng = random.Random(5)
    paths = [
        rng.sample("abcdefghijklmn", rng.randint(1, 9) + (n % 40 == 0))
        for n in range(600)
    ]
    rows = [
        ("http://a.test/" + "/".join(path), {*"abc"} <= {*path} or rng.random() < 0.45)
        for path in paths
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_URLS_SCHEMA)
    expected = brute_force_rules(labelled_df)
    rules = mine_rules(labelled_df, MiningConfig(max_tokens=max_tokens))
    assert {rule.tokens: (rule.support, rule.confidence) for rule in rules} == expected
    assert ("path:a", "path:b", "path:c") in expected


def test_empty_input_returns_no_rules_or_verdicts(spark):
    empty_df = spark.createDataFrame([], LABELLED_URLS_SCHEMA)
    assert (
        mine_rules(empty_df) == []
        and judge_urls(empty_df, URL_RULES, []).collect() == []
    )
