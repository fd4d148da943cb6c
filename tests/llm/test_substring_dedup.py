"""Test the FM-index and substring deduplication against brute-force references."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickloom.llm import arrays, substring_dedup
from clickloom.llm.fm_index import FmIndex, WaveletTree
from clickloom.llm.substring_dedup import (
    RepeatSearchConfig,
    drop_repeats,
    remove_repeats,
)
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)

hypothesis_settings = settings(deadline=None, database=None)


def brute_force_dedup(rows, window_size):
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, words in sorted(ranked_docs):
        for i in range(len(words) - window_size + 1):
            min_rank_by_ngram.setdefault(tuple(words[i : i + window_size]), rank)
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        starts = range(len(words) - window_size + 1)
        repeat_starts = [
            i
            for i in starts
            if min_rank_by_ngram[tuple(words[i : i + window_size])] < rank
        ]
        removed = {i + n for i in repeat_starts for n in range(window_size)}
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


def outcome(docs, search):
    result_rows = remove_repeats(docs, search).collect()
    return in_order(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in result_rows
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(values):
    tree = WaveletTree(np.array(values))
    positions = np.arange(len(values) + 1)
    for symbol in range(max(values) + 1):
        counts = tree.rank(np.full(len(positions), symbol), positions)
        assert counts.tolist() == [values[:end].count(symbol) for end in positions]


def test_wavelet_tree_size_is_near_entropy_bound():
    sequence = np.unique(
        np.random.default_rng(0).zipf(1.5, 100_000), return_inverse=True
    )[1]
    probabilities = np.bincount(sequence) / len(sequence)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    rank_overhead = 1.5
    assert 8 * WaveletTree(sequence).nbytes < rank_overhead * (entropy + 1) * len(
        sequence
    )


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("123", min_size=1, max_size=25)),
        min_size=1,
    )
)
def test_matching_statistics_match_brute_force(passages):
    text = np.array(
        [int(symbol) for _, passage in passages for symbol in passage + "0"]
    )
    offsets = arrays.lengths_to_offsets([len(passage) + 1 for _, passage in passages])
    doc_ranks = np.repeat([rank for rank, _ in passages], np.diff(offsets))
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    match_lengths = FmIndex(text, doc_ranks).matching_statistics(
        text, starts, np.arange(len(text)), doc_ranks
    )
    expected = []
    for rank, passage in passages:
        earlier_text = " ".join(
            other for other_rank, other in passages if other_rank < rank
        )
        for end in range(len(passage) + 1):
            expected.append(
                max(n for n in range(end + 1) if passage[end - n : end] in earlier_text)
            )
    assert match_lengths.tolist() == expected


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(13, 5, 40, 3),
        RepeatSearchConfig(4, 1, 500, 50),
        RepeatSearchConfig(6, 6),
    ],
)
def test_dedup_matches_brute_force_regardless_of_sharding(spark, search):
    rng = random.Random(8)
    shared_passages = [generate_text(rng, n) for n in (5, 12, 13, 14, 60)] + [
        "ha " * 40
    ]
    texts = [
        "\n".join(
            rng.choice([generate_text(rng, rng.randrange(20)), *shared_passages])
            for _ in range(4)
        )
        for _ in range(80)
    ]
    texts += [generate_text(rng, 120, vocabulary=2) for _ in range(30)]
    rows = [
        *make_edge_case_rows(),
        *zip(rng.sample(range(-500, -1), len(texts)), texts),
    ]
    rows += [
        (None, texts[0]),
        (900, make_edge_case_rows()[13][1][5000:9000]),
        (900, texts[1]),
        rows[-1],
    ]
    docs = documents(
        spark, rows, "n_words", "identity", "row", "cut", "starts", "seniority"
    )
    assert outcome(docs, search) == in_order(brute_force_dedup(rows, search.window))


def test_dedup_matches_brute_force_with_duplicate_doc_ids(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 30)
    rows = [
        (doc_id, f"{generate_text(rng, rng.randrange(40))} {passage}")
        for doc_id in (None, 50, 60) * 8
    ]
    rows += [*make_edge_case_rows(), *[(70, passage)] * 9]
    docs = documents(spark, rows, "row_no", "_salt", "identity", "count")
    assert outcome(docs, RepeatSearchConfig(crowd=5)) == in_order(
        brute_force_dedup(rows, 13)
    )


def test_matches_windows_against_original_text_and_preserves_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "x\ta b c d\ne"),
        (3, " c d e\n\nf  g "),
        (4, "a b c"),
        (5, None),
    ]
    docs = documents(spark, rows).withColumn("n_chars", lit(-1))
    search = RepeatSearchConfig(window=3, anchor_words=2)
    result_rows = remove_repeats(docs, search).orderBy("doc_id").collect()
    assert [list(map(tuple, r.removed)) for r in result_rows] == [
        [],
        [(1, 4)],
        [(0, 3)],
        [(0, 3)],
        [],
    ]
    assert collect_sorted_rows(drop_repeats(docs, search, "n_chars")) == [
        (1, "a b c", -1),
        (2, "x\td\ne", 5),
        (3, " f  g ", 6),
        (5, None, -1),
    ]


def test_hot_passage_is_distributed_across_shards(spark, tmp_path):
    passages = spark.range(3000).select(
        lit(7).cast("bigint").alias("anchor"),
        col("id").alias("seniority"),
        col("id").alias("text_hash"),
        lit(0).alias("start"),
        lit(generate_text(random.Random(9), 14)).alias("words"),
    )
    sharded_df = substring_dedup._assign_shards(
        passages, RepeatSearchConfig(crowd=100), str(tmp_path)
    )
    shard_stats = (
        sharded_df.groupBy("shard").agg(count("*"), F.min("seniority")).collect()
    )
    assert all(size < 150 and min_rank == 0 for _, size, min_rank in shard_stats)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
