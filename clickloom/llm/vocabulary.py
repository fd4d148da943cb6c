"""Tokenizer loading and the storage format for token ids.

Token ids are stored in ``binary`` columns as little-endian unsigned 32-bit integers, the layout
that trainers memory-map. Decode a single value with ``numpy.frombuffer(ids, "<u4")``.
"""

import codecs
import os
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from clickloom.llm import arrays

TOKEN_ID = np.dtype("<u4")


def _byte_characters() -> str:
    unused_code_points = count(256)
    visible = [
        chr(byte).isprintable() and not chr(byte).isspace() for byte in range(256)
    ]
    return "".join(
        chr(byte if visible[byte] else next(unused_code_points)) for byte in range(256)
    )


# Byte-to-Unicode mapping used by byte-level vocabularies: a byte maps to its Latin-1 character if
# that is printable and not whitespace, otherwise to the next unused code point starting at 256.
_BYTE_CHARACTERS = _byte_characters()
_CHARACTER_BYTES = {
    ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
}


def spell_bytes(raw: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return codecs.charmap_decode(raw, "strict", _BYTE_CHARACTERS)[0]


def spelling_to_bytes(token: str) -> bytes:
    """Convert a byte-level token string back to bytes; the inverse of :func:`spell_bytes`."""
    return codecs.charmap_encode(token, "strict", _CHARACTER_BYTES)[0]


@dataclass(frozen=True)
class IdLists:
    """One list of token ids per row, stored as a flat array with row offsets."""

    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> "IdLists":
        """Build an instance from Python lists of token ids."""
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, lists), np.int64, len(lists))
        )
        return cls(
            np.fromiter(chain.from_iterable(lists), TOKEN_ID, offsets[-1]), offsets
        )

    @classmethod
    def stacked(cls, parts: list["IdLists"]) -> "IdLists":
        """Concatenate the rows of all parts in order."""
        parts = parts or [cls.of([])]
        lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(
            np.concatenate([part.ids for part in parts]),
            arrays.lengths_to_offsets(lengths),
        )

    def take(self, indices: np.ndarray) -> "IdLists":
        """Select the rows at ``indices``, in the given order."""
        return IdLists(
            *arrays.flatten_binaries(self.as_column().take(indices), TOKEN_ID)
        )

    def grouped(self, group_offsets: np.ndarray) -> "IdLists":
        """Merge the rows between each pair of consecutive ``group_offsets`` into one row."""
        return IdLists(self.ids, self.bounds[group_offsets])

    def as_column(self) -> pa.BinaryArray:
        """Return an Arrow array with one binary value per row."""
        return arrays.to_binary_array(self.ids, self.bounds)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``.

    Only the submitting machine needs the file; its content is broadcast.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds the tokenizer files"
        )
    return str(Path(directory) / name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON, without truncation or padding and single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def id_count(ids: Column | str) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (octet_length(ids) / TOKEN_ID.itemsize).cast("bigint")
