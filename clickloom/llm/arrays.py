"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Bytes of text a task processes at once. Intermediate arrays use about 50 times as much memory.
CHUNK_BYTES = 1 << 20

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and rows where any column differs from the row before."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` at ``offsets`` into an Arrow binary array of each segment's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binaries(array: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_binary_array` for a binary or string array without nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``chunk_bytes``."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(run_starts(byte_offsets // chunk_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text``, releasing unused memory between chunks."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def chunked_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that transforms rows in chunks; ``make_transform`` runs once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = make_transform()
        for batch in batches:
            for row_slice in chunk_slices(batch, chunk_bytes):
                yield transform(batch[row_slice])

    return arrow_udf(apply, result_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` to about ``target_rows`` per batch, never splitting a key."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows = 0
    for batch in batches:
        while buffered_rows + len(batch) > target_rows:
            remaining = target_rows - buffered_rows
            last_key = (
                batch[key][remaining - 1] if remaining > 0 else buffer[-1][key][-1]
            ).as_py()
            split_index = int(np.searchsorted(batch[key].to_numpy(), last_key, "right"))
            if split_index == len(batch):
                break
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer = []
            buffered_rows = 0
            batch = batch[split_index:]
        if len(batch):
            buffer.append(batch)
            buffered_rows += len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, parts.offsets.to_numpy().astype(np.int64)
    return words.filter(is_word), lengths_to_offsets(is_word)[parts.offsets.to_numpy()]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, raw), np.uint64, len(raw))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the same hashes as :func:`hash_strings`, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``n`` hashes."""
    count = max(len(hashes) - n + 1, 0)
    mixed = np.full(count, n, np.uint64)
    for shift in range(n):
        mixed *= _GOLDEN_RATIO_64
        mixed += hashes[shift : shift + count]
    mixed ^= mixed >> np.uint64(31)
    return mixed * _MIX_MULTIPLIER
