"""Bounded-space online bin packing of tokenized documents into training sequences.

Each partition keeps a fixed number of open windows (bins). Pieces are placed by best fit, and when
a piece fits in no window, the fullest one is emitted to free a slot. Windows still open at the end
of a partition are combined in a tree merge, so only the token ids in those few windows are ever
shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm import arrays
from clickloom.llm.storage import checkpoint_rows
from clickloom.llm.token_counts import CHUNK_BYTES, FastPathEncoder, verify_whole_tokens
from clickloom.llm.vocabulary import TOKEN_ID
from clickloom.shipping import broadcast_with_code

# ``left_by`` is the partition that left a piece's window open, or null once placement is final.
_PLACEMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "doc_tokens"), pa.int64()),
        "ids": pa.binary(),
        **dict.fromkeys(("length", "sequence_id", "offset"), pa.int64()),
        "left_by": pa.int32(),
    }
)
_TOKENS_PER_BATCH = 1 << 20
# Sequence id layout, from high to low bits: merge level, partition id, counter.
_LEVEL_SHIFT, _PARTITION_SHIFT = 58, 32
_CAPACITY_KEY = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // TOKEN_ID.itemsize

    def part(self, begin: int, end: int) -> "Piece":
        """Return the slice of tokens in ``[begin, end)``."""
        ids = self.ids[begin * TOKEN_ID.itemsize : end * TOKEN_ID.itemsize]
        return self._replace(start=self.start + begin, ids=ids)


@dataclass
class Window:
    """A sequence being packed, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False

    def fill(self, piece: Piece) -> Piece:
        """Append as much of ``piece`` as fits and return the remainder."""
        n_added = min(self.room, piece.length)
        self.pieces.append(piece.part(0, n_added))
        self.room -= n_added
        return piece.part(n_added, piece.length)


@dataclass(frozen=True)
class Packer:
    """Best-fit packer for sequences of ``max_tokens`` tokens.

    A document is split only if it is longer than a sequence, or to fill a window whose unused
    fraction would otherwise exceed ``max_padding``.
    """

    max_tokens: int = 4096
    open_windows: int = 64
    max_padding: float = 0.005

    def __post_init__(self):
        if self.max_tokens < 1 or self.open_windows < 1:
            raise ValueError("max_tokens and open_windows must be positive")

    def pack(
        self, pieces: Iterable[Piece], is_last_level: bool = False
    ) -> Iterator[Window]:
        """Yield windows as they are completed, followed by those still open."""
        windows: list[Window] = []
        for piece in pieces:
            for begin in range(0, piece.length, self.max_tokens):
                yield from self._place(
                    windows, piece.part(begin, begin + self.max_tokens)
                )
        if is_last_level:
            yield from self._close(windows)
        else:
            yield from (Window(window.room, window.pieces, True) for window in windows)

    def _place(self, windows: list[Window], piece: Piece) -> Iterator[Window]:
        """Place ``piece`` by best fit, keeping ``windows`` sorted from fullest to emptiest."""
        if len(windows) == self.open_windows and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if self._is_wasteful(fullest):
                piece = fullest.fill(piece)
            yield fullest
        best_fit = bisect_left(windows, piece.length, key=_CAPACITY_KEY)
        window = (
            windows.pop(best_fit)
            if best_fit < len(windows)
            else Window(self.max_tokens)
        )
        window.fill(piece)
        if window.room:
            insort(windows, window, key=_CAPACITY_KEY)
        else:
            yield window

    def _close(self, windows: list[Window]) -> Iterator[Window]:
        """Fill the fullest windows from the emptiest; only the last may exceed ``max_padding``."""
        while windows:
            fullest = windows.pop(0)
            while windows and self._is_wasteful(fullest):
                emptiest = windows[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                if (remainder := fullest.fill(piece)).length:
                    emptiest.fill(remainder)
                if not emptiest.pieces:
                    windows.pop()
            yield fullest

    def _is_wasteful(self, window: Window) -> bool:
        return window.room > self.max_padding * self.max_tokens


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packer: Packer = Packer(),
    merge_width: int = 16,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_id`` to each, and assign every token to exactly one piece.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``
    tokens, its ``ids`` and ``length``, and its ``offset`` in sequence ``sequence_id``. Each task
    merges the open windows of at most ``merge_width`` partitions. Placement depends on row order,
    so each level is checkpointed to prevent a retried task from placing a piece twice.

    A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null id are packed
    normally. Empty input yields no pieces, and other columns are ignored.
    """
    if merge_width < 2:
        raise ValueError("merge_width must be at least 2")
    vocabulary = broadcast_with_code(
        docs.sparkSession, verify_whole_tokens(tokenizer_path)
    )
    eos_bytes = np.array([eos_id], TOKEN_ID).tobytes()

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _tokenize(batches, FastPathEncoder(vocabulary.value), eos_bytes)
        return _to_record_batches(packer.pack(documents), level=0)

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    levels = [
        checkpoint_rows(
            texts.mapInArrow(pack_texts, from_arrow_schema(_PLACEMENT_SCHEMA))
        )
    ]
    while (last_partition := levels[-1].agg(F.max("left_by")).first()[0]) is not None:
        n_tasks = last_partition // merge_width + 1
        levels.append(
            checkpoint_rows(_merge_leftovers(levels[-1], packer, len(levels), n_tasks))
        )
    placements = reduce(DataFrame.union, levels)
    return placements.where(col("left_by").isNull()).drop("left_by")


def assemble_sequences(
    pieces: DataFrame, max_tokens: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, unpadded ``n_tokens``, and ``lengths``.

    ``lengths`` holds the piece lengths in order, for masking attention across documents. A sequence
    is padded to ``max_tokens`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        max_tokens - col("n_tokens")
    )
    pad_hex = lit(np.array([pad_id], TOKEN_ID).tobytes().hex())
    unpadded_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        concat(unpadded_ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.length").alias("lengths"),
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], encoder: FastPathEncoder, eos_bytes: bytes
) -> Iterator[Piece]:
    for chunk in arrays.rebatch_by_text_size(batches, CHUNK_BYTES):
        encoded = encoder.encode(chunk["text"]).as_column()
        for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded):
            ids = ids.as_py() + eos_bytes
            yield Piece(doc_id, 0, len(ids) // TOKEN_ID.itemsize, ids)


def _merge_leftovers(
    placements: DataFrame, packer: Packer, level: int, n_tasks: int
) -> DataFrame:
    def pack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(**row) for batch in batches for row in batch.to_pylist())
        return _to_record_batches(
            packer.pack(pieces, is_last_level=n_tasks == 1), level
        )

    leftovers = placements.where(col("left_by").isNotNull()).repartitionById(
        n_tasks, "left_by"
    )
    longest_first = leftovers.sortWithinPartitions(desc("length"), "doc_id", "start")
    return longest_first.select(*Piece._fields).mapInArrow(
        pack_pieces, placements.schema
    )


def _to_record_batches(
    windows: Iterator[Window], level: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    first_id = level << _LEVEL_SHIFT | partition_id << _PARTITION_SHIFT
    rows, n_tokens = [], 0
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        left_by = partition_id if window.is_leftover else None
        for piece in window.pieces:
            rows.append((*piece, piece.length, sequence_id, offset, left_by))
            offset += piece.length
        n_tokens += offset
        if n_tokens >= _TOKENS_PER_BATCH:
            yield _to_record_batch(rows)
            rows, n_tokens = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows)), schema=_PLACEMENT_SCHEMA)
