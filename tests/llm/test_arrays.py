"""The array helpers that tasks use."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import arrays
from tests.llm.corpus import split_words

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\u00a0é")), st.integers(0, 2))
def test_words_are_split_at_ascii_white_space_only(texts, skipped):
    words, bounds = arrays.split_words(pa.array(texts, pa.string())[skipped:])
    assert arrays.to_list_array(words, bounds).to_pylist() == [
        split_words(t) for t in texts[skipped:]
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 8), max_size=60), st.integers(1, 9), st.integers(1, 9))
def test_recut_batches_split_no_key_and_stay_near_their_size(keys, batch_rows, rows):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    recut = [
        b["key"].to_pylist()
        for b in arrays.rebatch_by_key(table.to_batches(batch_rows), "key", rows)
    ]
    assert [key for batch in recut for key in batch] == sorted(keys)
    assert all(before[-1] < after[0] for before, after in zip(recut, recut[1:]))
    assert all(batch.index(batch[-1]) < rows for batch in recut)


def test_binaries_survive_slicing():
    column = arrays.to_binary_array(
        np.arange(6, dtype="<u4"), np.array([0, 2, 2, 5, 6])
    )
    values, bounds = arrays.flatten_binaries(column[1:3], np.dtype("<u4"))
    assert (values.tolist(), bounds.tolist()) == ([2, 3, 4], [0, 0, 3])
