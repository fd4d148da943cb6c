"""Tests that sequence packing preserves all tokens and respects length and padding limits."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm.packing import Packer, Piece, assemble_sequences, pack_documents
from clickloom.llm.queries import WORD_TOKENIZER
from clickloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def make_pieces(lengths):
    return [
        Piece(n, 0, length, np.arange(length, dtype="<u4").tobytes())
        for n, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[piece.length for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(max_tokens=10, open_windows=2, max_padding=0.5)
    windows = list(packer.pack(make_pieces([6, 7, 2, 5])))
    assert get_piece_lengths(windows) == [[7, 2], [6], [5]]
    assert [window.is_leftover for window in windows] == [False, True, True]


def test_splits_piece_to_fill_window_exceeding_max_padding():
    packer = Packer(max_tokens=10, open_windows=1, max_padding=0.1)
    assert get_piece_lengths(
        packer.pack(make_pieces([6, 6, 7]), is_last_level=True)
    ) == [[6, 4], [2, 7]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 5), st.sampled_from([0, 0.1, 1]))
def test_packs_each_token_once_and_only_last_window_is_underfilled(
    lengths, open_windows, max_padding
):
    packed = list(
        Packer(20, open_windows, max_padding).pack(
            make_pieces(lengths), is_last_level=True
        )
    )
    ids_by_doc = defaultdict(bytes)
    for piece in sorted(piece for window in packed for piece in window.pieces):
        assert piece.length and 4 * piece.start == len(ids_by_doc[piece.doc_id])
        ids_by_doc[piece.doc_id] += piece.ids
    assert ids_by_doc == {piece.doc_id: piece.ids for piece in make_pieces(lengths)}
    sizes = [sum(window) for window in get_piece_lengths(packed)]
    assert max(sizes, default=0) <= 20 and min(sizes[:-1], default=20) >= 20 * (
        1 - max_padding
    )


@pytest.mark.parametrize("merge_width", [2, 256])
def test_packed_documents_round_trip(spark, merge_width):
    rng = random.Random(2)
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(rng, rng.randrange(90))) for n in range(300)
    ]
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    docs_df = documents(spark, rows, "ids", "offset", "left_by").repartition(5)
    pieces_df = pack_documents(docs_df, path, 2, Packer(300, 4, 0.02), merge_width)

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    actual, sequences = Counter(), defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.offset) == (
            len(ids),
            len(sequences[piece.sequence_id]),
        )
        sequences[piece.sequence_id] += ids
        actual.update(
            (piece.doc_id, piece.doc_tokens, *e) for e in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert sorted(map(len, sequences.values()))[1] >= 294

    assembled = assemble_sequences(pieces_df, 300, pad_id=7).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        assert (
            np.frombuffer(row.ids, "<u4")[: row.n_tokens].tolist()
            == sequences[row.sequence_id]
        )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    pieces_df = spark.createDataFrame(
        [(n, 0, n, np.ones(n, "<u4").tobytes()) for n in (3, 4)],
        "sequence_id bigint, offset bigint, length bigint, ids binary",
    )
    padded = assemble_sequences(pieces_df, 8, pad_id=7).orderBy("sequence_id").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in padded] == [
        [1] * 3 + [7] * 5,
        [1] * 4,
    ]


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 2
        ).collect()
        == []
    )
