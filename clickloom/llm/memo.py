"""Bounded per-task cache of encoded strings, effective because most words in a corpus repeat."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.vocabulary import TOKEN_ID, IdLists

_REMEMBERED_BYTES = 8 << 20
_STRINGS_PER_CALL = 1 << 9


class EncodingCache:
    """Caches the encoding of each distinct string, resetting to the seed entries when full."""

    def __init__(self, encode: Callable[[pa.Array], IdLists], seed: dict[str, int]):
        self._encode = encode
        seed_ids = IdLists(
            np.array(list(seed.values()), TOKEN_ID), np.arange(len(seed) + 1)
        )
        self._seed = pa.array(list(seed), pa.string()), seed_ids
        self._strings, self.encoded = self._seed

    def rows_of(self, strings: pa.Array) -> np.ndarray:
        """Return each string's row index in ``encoded``, valid only until the next call."""
        if self._strings.nbytes > self._seed[0].nbytes + _REMEMBERED_BYTES:
            self._strings, self.encoded = self._seed
        dict_array = strings.cast(pa.string()).dictionary_encode()
        rows = self._look_up(dict_array.dictionary)
        if len(misses := np.flatnonzero(rows < 0)):
            rows[misses] = len(self._strings) + np.arange(len(misses))
            new_strings = dict_array.dictionary.take(misses)
            self._strings = pa.concat_arrays([self._strings, new_strings])
            self.encoded = IdLists.stacked([self.encoded, self._encode(new_strings)])
        return rows[dict_array.indices.to_numpy()]

    def _look_up(self, distinct: pa.Array) -> np.ndarray:
        """Return each string's row index, or -1 on a cache miss.

        The hash table is built on ``distinct`` because it is the smaller side.
        """
        positions = pc.index_in(self._strings, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        rows = np.full(len(distinct), -1, np.int32)
        rows[positions[hits]] = hits
        return rows


def batch_strings(strings: pa.Array) -> Iterator[list[str]]:
    """Yield the strings in batches small enough for a single tokenizer call."""
    for start in range(0, len(strings), _STRINGS_PER_CALL):
        yield strings[start : start + _STRINGS_PER_CALL].to_numpy(
            zero_copy_only=False
        ).tolist()
