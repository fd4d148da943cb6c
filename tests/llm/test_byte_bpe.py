"""Tests for byte-level BPE: parity with tiktoken IDs and ``tokenizers`` offsets, and round trips."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import byte_bpe
from clickloom.llm.byte_bpe import SPLIT_PATTERN, ByteCodec, load_byte_level_definition
from clickloom.llm.queries import BYTE_RANKS
from clickloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
)


def tiktoken_encoder(name=BYTE_RANKS, pattern=SPLIT_PATTERN):
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_token_ids(codec, text):
    return np.frombuffer(
        codec.encode(pa.array([text]))[0]["ids"].as_py(), "<u4"
    ).tolist()


@pytest.fixture(scope="module")
def definition():
    return load_byte_level_definition(resolve_tokenizer_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def codec(definition):
    return ByteCodec(definition)


@pytest.fixture(scope="module")
def expected_ids():
    return tiktoken_encoder()


def test_encoding_matches_tiktoken_and_round_trips(spark, definition, expected_ids):
    docs_df = documents(spark, make_edge_case_rows(), "ids", "decoded_text", "other")
    two_pass_df = byte_bpe.decode_ids(
        byte_bpe.encode_texts(docs_df, definition), definition
    )
    single_pass_df = byte_bpe.encode_and_decode(docs_df, definition)
    assert collect_sorted_rows(single_pass_df) == collect_sorted_rows(
        two_pass_df.select(single_pass_df.columns)
    )
    rows = two_pass_df.collect()
    tokenizer = Tokenizer.from_str(definition)
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == expected_ids(text)
        assert list(zip(row.starts, row.ends)) == tokenizer.encode(text).offsets
        assert (row.decoded_bytes, row.decoded_text, row.other) == (
            text.encode(),
            text,
            "extra",
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(max_size=8) | st.sampled_from(EDGE_CASE_TEXTS[1:-1])).map("".join)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected_ids, text):
    assert encode_token_ids(codec, text) == expected_ids(text)


def test_whitespace_runs_are_not_split(codec, expected_ids):
    spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    text = "".join(f"ab{space}  cd {space} {space}{space} é " for space in spaces)
    assert encode_token_ids(codec, text) == expected_ids(text)


def test_supports_custom_ranks_and_split_pattern():
    name = "byte_bpe_multi_50k.tiktoken"
    pattern = r" ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+"
    codec = ByteCodec(load_byte_level_definition(resolve_tokenizer_path(name), pattern))
    reference = tiktoken_encoder(name, pattern)
    assert [encode_token_ids(codec, text) for text in EDGE_CASE_TEXTS[1:]] == list(
        map(reference, EDGE_CASE_TEXTS[1:])
    )


def test_decodes_truncated_character_unknown_id_and_null_ids(
    spark, definition, expected_ids
):
    full_ids = expected_ids("a🙂")
    rows = [
        (np.array(ids, "<u4").tobytes(),)
        for ids in (full_ids[:-1], [full_ids[0], 999_999])
    ]
    decoded_df = byte_bpe.decode_ids(
        spark.createDataFrame([*rows, (None,)], "ids binary"), definition
    )
    truncated, unknown, missing = decoded_df.collect()
    assert (
        "a🙂".encode().startswith(truncated.decoded_bytes)
        and len(truncated.decoded_bytes) > 1
    )
    assert [row.decoded_text for row in (truncated, unknown, missing)] == [
        "a\ufffd",
        "a\ufffd",
        "",
    ]


def test_empty_input_returns_no_rows(spark, definition):
    encoded_df = byte_bpe.encode_texts(documents(spark, []), definition)
    assert byte_bpe.decode_ids(encoded_df, definition).collect() == []
    assert byte_bpe.encode_and_decode(documents(spark, []), definition).collect() == []
