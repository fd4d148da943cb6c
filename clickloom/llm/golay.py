"""Fuzzy hash keys based on the binary Golay code: nearby 64-bit fingerprints always share a key.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. A fingerprint is split into three segments, and each is decoded to the index of
its nearest codeword. Two segments that differ by one bit may decode to different codewords, but one
of them has even parity. That segment also emits the codewords of its one-bit neighbours, for at
most six indices.

With three differing bits, either each segment has one, or one segment matches exactly and another
differs by at most one bit. A key therefore combines either an index from each of the three
segments, or one exact segment with an index from another. This yields about 50 keys of roughly 33
bits each.
"""

from itertools import combinations, permutations

import numpy as np

from clickloom.llm import arrays

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << bit - _CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    error_bits = [bits for n in range(4) for bits in combinations(range(_WORD_BITS), n)]
    error_patterns = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    return error_patterns[np.argsort(_syndromes(error_patterns))]


_SYNDROME_TABLE = _build_syndrome_table()


def nearest_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _SYNDROME_TABLE[_syndromes(words)]) >> _CHECK_BITS


def nearby_codeword_indices(
    segments: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened codeword indices of all segments, with per-segment offsets."""
    even_parity = np.bitwise_count(segments) % 2 == 0
    masks = np.append(0, 1 << np.arange(width))
    indices = np.sort(
        nearest_codeword_indices(segments[:, None] ^ masks * even_parity[:, None])
    )
    is_run_start = np.diff(indices, prepend=-1) != 0
    return indices[is_run_start], arrays.lengths_to_offsets(is_run_start.sum(axis=1))


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hash keys. Fingerprints within ``MAX_DISTANCE`` bits share a key."""
    exact = [fingerprints >> shift & (1 << width) - 1 for shift, width in _SEGMENTS]
    fuzzy = [
        nearby_codeword_indices(segment, width)
        for segment, (_, width) in zip(exact, _SEGMENTS)
    ]
    layouts = [(exact[i], [fuzzy[j]]) for i, j in permutations(range(3), 2)]
    layouts.append((np.zeros_like(fingerprints), fuzzy))
    all_rows, all_keys = [], []
    for layout_id, (keys, fuzzy_segments) in enumerate(layouts):
        rows = np.arange(len(fingerprints))
        for indices, offsets in fuzzy_segments:
            counts = np.diff(offsets)[rows]
            key_bits = indices[arrays.concat_ranges(offsets[rows], counts)]
            rows = np.repeat(rows, counts)
            keys = np.repeat(keys, counts) << _INDEX_BITS | key_bits
        all_rows.append(rows)
        all_keys.append(keys * len(layouts) + layout_id)
    return np.concatenate(all_rows), np.concatenate(all_keys)
