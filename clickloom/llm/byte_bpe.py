"""Byte-level BPE encoding (with character offsets) and decoding, using the tokenizers library.

Token ids are stored in binary columns, as described in :mod:`clickloom.llm.vocabulary`.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from clickloom.llm import arrays
from clickloom.llm.memo import EncodingCache, batch_strings
from clickloom.llm.vocabulary import (
    TOKEN_ID,
    IdLists,
    load_tokenizer,
    spell_bytes,
    spelling_to_bytes,
)

# Standard pre-tokenization pattern for byte-level BPE. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_CHUNK_BYTES = 2 << 20
_ENCODED_SCHEMA = "ids binary, starts array<int>, ends array<int>"


def load_byte_level_definition(path: str, pattern: str = SPLIT_PATTERN) -> str:
    """Load a byte-level tokenizer's JSON definition from a JSON or ``.tiktoken`` file.

    ``pattern`` applies only to ``.tiktoken`` rank files. It must not match across a word and the
    following space, because texts are split there to encode each distinct fragment only once.
    """
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".tiktoken"):
        return content
    entries = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    merge_pairs = (
        _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    model = models.BPE(
        vocab={spell_bytes(token): rank for token, rank in ranks.items()},
        merges=[
            tuple(map(spell_bytes, pair)) for pair in merge_pairs if len(pair) == 2
        ],
        ignore_merges=True,
    )
    tokenizer = Tokenizer(model)
    steps = (
        []
        if pattern == SPLIT_PATTERN
        else [pre_tokenizers.Split(Regex(pattern), "isolated")]
    )
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=not steps)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([*steps, byte_level])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes in rank order and return the parts left before the final merge.

    Whenever BPE produces this token, it does so by merging these two parts.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = (left + right for left, right in zip(parts, parts[1:]))
        candidates = [
            (ranks[pair], idx) for idx, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            break
        _, idx = min(candidates)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return parts


class ByteCodec:
    """Encodes and decodes batches of rows within a single task.

    Special token strings are encoded as ordinary text unless ``special_tokens`` is set.
    """

    def __init__(self, definition: str, special_tokens: bool = False):
        self._tokenizer = load_tokenizer(definition)
        self._tokenizer.encode_special_tokens = not special_tokens
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        tokens = {
            token_id: spelling_to_bytes(token) for token, token_id in vocab.items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            tokens[token_id] = added_token.content.encode()
        unknown_bytes = "\N{REPLACEMENT CHARACTER}".encode()
        self._bytes = pa.array(
            [tokens.get(idx, unknown_bytes) for idx in range(max(tokens) + 2)]
        )
        self._memo = EncodingCache(self._encode, {})

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Encode each text to token ``ids`` with ``starts`` and ``ends`` offsets in code points."""
        fragments, offsets = _split_fragments(texts.fill_null(""))
        cache_rows = self._memo.rows_of(fragments)
        encoded = self._memo.encoded.take(cache_rows).grouped(offsets)
        spans = [
            arrays.to_list_array(values, encoded.bounds)
            for values in self._offsets(encoded)
        ]
        return pa.StructArray.from_arrays(
            [encoded.as_column(), *spans], ["ids", "starts", "ends"]
        )

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode each row's token ids to bytes."""
        token_ids, row_offsets = arrays.flatten_binaries(ids.fill_null(b""), TOKEN_ID)
        raw, byte_offsets = self.token_bytes(token_ids)
        return arrays.to_binary_array(raw, byte_offsets[row_offsets])

    def token_bytes(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token bytes and the offsets that delimit each token."""
        tokens = self._bytes.take(np.minimum(token_ids, len(self._bytes) - 1))
        return arrays.flatten_binaries(tokens, np.uint8)

    def _encode(self, fragments: pa.Array) -> IdLists:
        encoded_batches = []
        for batch in batch_strings(fragments):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(IdLists.of([encoding.ids for encoding in encodings]))
        return IdLists.stacked(encoded_batches)

    def _offsets(self, encoded: IdLists) -> tuple[np.ndarray, np.ndarray]:
        """Convert token byte offsets to character offsets, widened to whole characters."""
        raw, byte_offsets = self.token_bytes(encoded.ids)
        char_offsets = arrays.lengths_to_offsets(raw & 0xC0 != 0x80)
        base = np.repeat(
            char_offsets[byte_offsets[encoded.bounds[:-1]]], np.diff(encoded.bounds)
        )
        starts = char_offsets[byte_offsets[:-1] + 1] - 1 - base
        ends = char_offsets[byte_offsets[1:]] - base
        return starts.astype(np.int32), ends.astype(np.int32)


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space known to follow a word; return fragments and per-text offsets."""
    raw, offsets = arrays.flatten_binaries(texts, np.uint8)
    spaces = np.flatnonzero(raw[2:] == ord(" ")) + 2
    may_follow_space = (raw[spaces - 1] >= 0x80) & np.isin(
        raw[spaces - 2], _WIDE_SPACE_BYTES
    )
    is_split = np.zeros(len(raw) + 1, bool)
    is_split[spaces[(raw[spaces - 1] > ord(" ")) & ~may_follow_space]] = is_split[
        offsets
    ] = True
    splits = np.flatnonzero(is_split)
    return arrays.to_binary_array(raw, splits).cast(pa.string()), np.searchsorted(
        splits, offsets
    )


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """Add token ``ids`` for ``text``, with their ``starts`` and ``ends`` offsets in code points.

    Special token strings are treated as ordinary text. Null or empty text yields no tokens. All
    rows and other columns are preserved, and existing output columns are overwritten. Does not
    shuffle.
    """
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    encode_udf = arrays.chunked_udf(
        lambda: ByteCodec(definition_bc.value).encode, _ENCODED_SCHEMA, _CHUNK_BYTES
    )
    encoded = encode_udf(col("text"))
    return docs.withColumns({name: encoded[name] for name in ("ids", "starts", "ends")})


def decode_ids(df: DataFrame, definition: str) -> DataFrame:
    """Decode each row's ``ids``, adding the exact ``decoded_bytes`` and their ``decoded_text``.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens decode
    correctly. An incomplete character becomes U+FFFD in ``decoded_text``, and an unknown id becomes
    U+FFFD in both columns. Null ids decode as empty. All rows and other columns are preserved, and
    existing output columns are overwritten.
    """
    definition_bc = df.sparkSession.sparkContext.broadcast(definition)
    decoded = arrays.chunked_udf(
        lambda: ByteCodec(definition_bc.value).decode, "binary"
    )(col("ids"))
    text = make_valid_utf8(decoded.cast("string"))
    return df.withColumns({"decoded_bytes": decoded, "decoded_text": text})


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Return ``doc_id``, the :func:`encode_texts` columns and the round-trip ``decoded_bytes``.

    Use this to validate a corpus's token ids in a single pass with one worker per task, which takes
    half the memory of chaining the two steps. Edge cases are handled as in those steps; other
    columns are ignored.
    """
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteCodec(definition_bc.value)
        for batch in arrays.rebatch_by_text_size(batches, _CHUNK_BYTES):
            encoded = pa.RecordBatch.from_struct_array(codec.encode(batch["text"]))
            decoded = encoded.append_column(
                "decoded_bytes", codec.decode(encoded["ids"])
            )
            yield decoded.add_column(0, "doc_id", batch["doc_id"])

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        round_trip, f"doc_id bigint, {_ENCODED_SCHEMA}, decoded_bytes binary"
    )
