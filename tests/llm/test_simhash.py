"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clickloom.llm import golay
from clickloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bits = sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(bits)


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_golay_code_corrects_up_to_three_bit_errors():
    words = np.arange(0, 1 << 23, 997)
    codewords = words ^ golay._SYNDROME_TABLE[golay._syndromes(words)]
    assert np.bitwise_count(words ^ codewords).max() == 3
    assert set(np.bitwise_count(codewords).tolist()) <= {0, 7, 8, 11, 12, 15, 16, 23}
    assert (
        golay.nearest_codeword_indices(codewords[5] ^ golay._SYNDROME_TABLE)
        == codewords[5] >> 11
    ).all()


@pytest.mark.parametrize("base", [0, -1, 0x1234_5678_9ABC_DEF1, -0x0FED_CBA9_8765_4321])
def test_fingerprints_within_hamming_distance_three_share_a_key(base):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    row_indices, keys = golay.fuzzy_keys(
        np.array([to_signed_int64(base ^ mask) for mask in flip_masks])
    )
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        flip_masks
    )


@pytest.mark.parametrize(("distance", "crowd"), [(3, 0), (3, 4), (3, 1024), (1, 16)])
def test_fingerprint_connectivity_matches_brute_force(spark, distance, crowd):
    rng = random.Random(6)
    fingerprints = [to_signed_int64(rng.getrandbits(64)) for _ in range(4)]
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            to_signed_int64(
                rng.choice(fingerprints[:150]) ^ sum(1 << bit for bit in flipped_bits)
            )
        )
    fingerprints = set(fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_sorted_rows(link_fingerprints(fingerprints_df, distance, crowd))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_sparse_edges_instead_of_all_pairs(spark):
    edges = link_fingerprints(spark.range(1024).toDF("fingerprint")).distinct()
    assert 1023 <= edges.count() < len(find_near_duplicate_pairs(range(1024))) / 10


def test_near_duplicate_components_match_brute_force(spark):
    rng = random.Random(7)
    texts = []
    for _ in range(8):
        words = generate_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = generate_text(rng, 1)
            texts += [" ".join(words), "\n".join(words).replace("th", "TH")]
    rng.shuffle(texts)
    rows = [*make_edge_case_rows(), *enumerate(texts, 100), (None, texts[0])]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]
    assert max(map(len, components.values())) > 4

    docs = documents(spark, rows, "fingerprint", "identity", "row", "copy_no")
    assert collect_sorted_rows(find_near_duplicates(docs)) == in_order(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == in_order(
        {row[2:] for row in expected}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), max_distance=4)
