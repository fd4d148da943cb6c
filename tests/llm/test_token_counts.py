"""Test token counts and ids using the tokenizers library as the reference."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import memo
from clickloom.llm.queries import CHAT_TOKENIZER, WORD_TOKENIZER
from clickloom.llm.token_counts import (
    FastPathEncoder,
    count_tokens,
    verify_whole_tokens,
)
from clickloom.llm.vocabulary import IdLists, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return FastPathEncoder(verify_whole_tokens(resolve_tokenizer_path(WORD_TOKENIZER)))


def assert_same_ids(encoder, reference_tokenizer, texts):
    expected = IdLists.of(
        [
            reference_tokenizer.encode(t or "", add_special_tokens=False).ids
            for t in texts
        ]
    )
    assert (
        encoder.encode(pa.array(texts, pa.string())).as_column() == expected.as_column()
    )


def test_token_counts_match_reference(spark, library):
    rows = make_edge_case_rows()
    result_df = count_tokens(
        documents(spark, rows, "n_tokens"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    expected_counts = [
        len(library.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]
    assert collect_sorted_rows(result_df) == in_order(
        (doc_id, len((text or "").encode()), n_tokens, n_tokens > 2048)
        for (doc_id, text), n_tokens in zip(rows, expected_counts)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_TEXTS[1:-1])).map(
            "".join
        )
    )
)
def test_ids_match_reference_for_arbitrary_text(encoder, library, texts):
    assert_same_ids(encoder, library, texts)


def test_ids_match_reference_for_recently_assigned_code_points(encoder, library):
    code_points = [
        *range(0x10500, 0x11500),
        *range(0x16D00, 0x16F00),
        *range(0x323A0, 0x323C0),
    ]
    assert_same_ids(
        encoder, library, [" ".join(f"a{chr(c)}1{chr(c)}!" for c in code_points)]
    )


def test_ids_match_reference_for_all_latin_character_pairs(encoder, library):
    latin_chars = [chr(code) for code in range(0x300) if code not in (0x85, 0xA0)]
    texts = [
        separator.join(latin_chars[n:]) + separator
        for n, separator in enumerate(latin_chars)
    ]
    assert_same_ids(encoder, library, texts)


def test_custom_normalizer_applies_to_latin_words(tmp_path):
    definition = json.loads(Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text())
    definition["normalizer"]["normalizers"][0] = {"type": "NFKC"}
    path = tmp_path / "compatible.json"
    path.write_text(json.dumps(definition))
    encoder = FastPathEncoder(verify_whole_tokens(str(path)))
    assert_same_ids(encoder, Tokenizer.from_file(str(path)), ["½ m² ĳs Plain"])


def test_ids_match_reference_after_cache_eviction(encoder, library, monkeypatch):
    monkeypatch.setattr(memo, "_REMEMBERED_BYTES", 10)
    for seed in range(3):
        assert_same_ids(encoder, library, [generate_text(random.Random(seed), 200)])


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    definition = json.loads(Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text())
    entries = ["a", "b", "c</w>", "ab", "bc</w>", "abc</w>"]
    definition["added_tokens"] = []
    definition["model"] |= {
        "vocab": {entry: token_id for token_id, entry in enumerate(entries)},
        "merges": [["a", "b"], ["b", "c</w>"], ["a", "bc</w>"]],
    }
    (tmp_path / "tiny.json").write_text(json.dumps(definition))
    vocabulary = verify_whole_tokens(str(tmp_path / "tiny.json"))
    assert vocabulary.whole_tokens == {"c": 2, "bc": 4}
    assert FastPathEncoder(vocabulary).count(pa.array(["abc", "bc"])).to_pylist() == [
        2,
        1,
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="drops white space"):
        verify_whole_tokens(resolve_tokenizer_path(CHAT_TOKENIZER))
