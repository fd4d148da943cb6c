"""Compressed FM-index, built by each task over one shard of passages.

Searches are vectorized: all queries on a shard advance one symbol per step, so each step takes a
few array operations regardless of the number of queries.
"""

import numpy as np

from clickloom.llm import arrays

SEPARATOR = 0
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = arrays.lengths_to_offsets(
            np.bitwise_count(self._words)
        ).astype(np.int32)
        self.zeros = len(bits) - int(self._ones_before[-1])
        self.nbytes = self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words[word_idx] & _LOW_BITS[positions & 63]
        )
        return self._ones_before[word_idx] + ones_in_word


class WaveletTree:
    """Answers rank queries on a sequence, using less than its entropy plus one bit per symbol.

    The tree has the shape of a Shannon code, so frequent symbols have short paths. Each level is
    one bit vector with the leaves at its end (the wavelet matrix of Claude, Navarro and Ordonez).
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.maximum(np.bincount(sequence), 1)
        self._depths = np.ceil(np.log2((counts.sum() + 1) / counts)).astype(np.int8)
        self._paths = np.zeros(len(counts), np.int32)
        nodes = np.zeros(1, np.int32)
        for level in range(self._depths.max()):
            leaves = np.flatnonzero(self._depths == level + 1)
            nodes = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._paths[leaves] = np.split(nodes, [len(nodes) - len(leaves)])
        self._levels = []
        paths = self._paths[sequence]
        finished_counts = np.bincount(
            self._depths[sequence] - 1, minlength=self._depths.max()
        )
        for level, n_finished in enumerate(finished_counts):
            bits = paths & 1 << level != 0
            self._levels.append(_BitVector(bits))
            paths = np.concatenate([paths.compress(~bits), paths.compress(bits)])
            paths = paths[: len(paths) - n_finished]
        symbols = np.arange(len(counts))
        self._leaf_starts = self._descend(symbols, np.zeros_like(symbols))
        self.nbytes = sum(level.nbytes for level in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of ``symbols[i]`` before ``positions[..., i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(self._depths[symbols], kind="stable")
        symbols = symbols[order]
        offsets = positions.take(order, axis=-1)
        paths = self._paths[symbols]
        depths = self._depths[symbols]
        for level, bits in enumerate(self._levels):
            active = slice(np.searchsorted(depths, np.int8(level), "right"), None)
            pos = offsets[..., active]
            ones = bits.rank(pos)
            pos[:] = np.where(paths[active] & 1 << level, bits.zeros + ones, pos - ones)
        leaf_positions = np.empty_like(offsets)
        leaf_positions[..., order] = offsets
        return leaf_positions


class _RangeMinTree:
    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value below its limit."""
        found = np.zeros(len(limits), bool)
        queries = np.arange(len(limits))
        for values in self._levels:
            is_active = (low < high) & ~found[queries]
            queries = queries[is_active]
            low = low[is_active]
            high = high[is_active]
            if not len(queries):
                break
            found[queries] = np.minimum(values[low], values[high - 1]) < limits[queries]
            low, high = low + 1 >> 1, high >> 1
        return found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array. Separators are ranked by position, so comparisons stop at them."""
    is_separator = text == SEPARATOR
    ranks = np.where(is_separator, np.cumsum(is_separator), is_separator.sum() + text)
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(text), np.int64)
        for step in range(63 // rank_bits):
            keys <<= rank_bits
            shifted_ranks = ranks[step * prefix_length :]
            keys[: len(shifted_ranks)] |= shifted_ranks
        prefix_length *= 63 // rank_bits
        order = np.argsort(keys)
        is_run_start = arrays.run_starts(keys[order])
        if is_run_start.all():
            return order
        ranks[order] = np.cumsum(is_run_start)


class FmIndex:
    """FM-index over ``text``: passages of positive symbols, each followed by ``SEPARATOR``.

    ``doc_ranks`` holds the rank of the document at each position. A query matches only documents
    with a lower rank than its own, so one index serves every document in the shard.
    """

    def __init__(self, text: np.ndarray, doc_ranks: np.ndarray):
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._first_rows = arrays.lengths_to_offsets(np.bincount(text))
        self._ages = _RangeMinTree(doc_ranks[suffixes])

    def matching_statistics(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest matching suffix of each ``stream[start:end]``.

        Uses backward search and matches only lower-ranked documents. ``stream`` must use the same
        alphabet as the indexed text.
        """
        lengths = np.zeros(len(ends), np.int64)
        queries = np.flatnonzero(starts < ends)
        symbols = stream[ends[queries] - 1]
        sa_ranges = np.stack([self._first_rows[symbols], self._first_rows[symbols + 1]])
        while len(queries):
            is_match = self._ages.any_below(*sa_ranges, doc_ranks[queries])
            lengths[queries] += is_match
            is_active = is_match & (lengths[queries] < ends[queries] - starts[queries])
            queries = queries[is_active]
            sa_ranges = sa_ranges.compress(is_active, axis=1)
            symbols = stream[ends[queries] - lengths[queries] - 1]
            sa_ranges = self._first_rows[symbols] + self._transform.rank(
                symbols, sa_ranges
            )
        return lengths

    def long_matches(
        self,
        stream: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ranks: np.ndarray,
        min_length: int,
    ) -> np.ndarray:
        """Find intervals that cover all matches of at least ``min_length`` symbols.

        Returns query indices, starts and ends. Matching statistics are skipped at positions that
        cannot extend the coverage.
        """
        matches = [np.zeros((3, 0), np.int64)]
        queries = np.arange(len(ends))
        while (is_active := ends - starts[queries] >= min_length).any():
            queries = queries[is_active]
            ends = ends[is_active]
            lengths = self.matching_statistics(
                stream, starts[queries], ends, doc_ranks[queries]
            )
            matches.append(
                np.stack([queries, ends - lengths, ends])[:, lengths >= min_length]
            )
            ends = ends - np.maximum(lengths - min_length, 0) - 1
        return np.concatenate(matches, axis=1)
