"""Token counting and encoding with a fast path for BPE tokenizers with an end-of-word suffix.

Most pre-tokens encode to a single token. Before the job starts, every vocabulary entry is run
through the BPE merges to check whether it encodes to one token on its own. Tasks look up pre-tokens
in these verified entries and fall back to the merges only for the rest.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, Tokenizer, pre_tokenizers

from clickloom.llm import arrays
from clickloom.llm.memo import EncodingCache, batch_strings
from clickloom.llm.vocabulary import (
    TOKEN_ID,
    IdLists,
    load_tokenizer,
    spell_bytes,
    spelling_to_bytes,
)
from clickloom.shipping import broadcast_with_code

CHUNK_BYTES = 4 << 20
_WORD_END = "\x00"

# The standard normalizer for these tokenizers. It is equivalent to ``str.lower`` for words without
# combining marks, non-ASCII whitespace or characters outside the Latin blocks.
_STANDARD_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NOT_PLAIN_LATIN = re.compile(r"[^\x00-\x84\x86-\x9f\xa1-\u02ff]")


@dataclass(frozen=True)
class VerifiedVocabulary:
    """A tokenizer definition, its pre-tokenizer regex and its verified single-token entries."""

    definition: str
    pattern: str
    whole_tokens: dict[str, int]
    ends_word: np.ndarray
    only_lowers_latin: bool


def verify_whole_tokens(tokenizer_path: str) -> VerifiedVocabulary:
    """Find the vocabulary entries that BPE encodes to exactly their own token id.

    Being in the vocabulary is not enough, since the merges may segment a string differently.
    Raises ``ValueError`` if the tokenizer keeps whitespace or has no end-of-word suffix.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pattern, suffix = _pattern_and_suffix(config)
    has_standard_normalizer = config["normalizer"] == {
        "type": "Sequence",
        "normalizers": _STANDARD_NORMALIZER,
    }
    tokenizer = load_tokenizer(definition)
    whole_tokens = {}
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        ends_word[token_id] = entry.endswith(suffix)
        byte_level_text = entry.removesuffix(suffix)
        raw = spelling_to_bytes(byte_level_text)
        text = raw.decode(errors="ignore")
        if text.encode() == raw and [
            t.id for t in tokenizer.model.tokenize(byte_level_text)
        ] == [token_id]:
            whole_tokens[text] = token_id
    return VerifiedVocabulary(
        definition, pattern, whole_tokens, ends_word, has_standard_normalizer
    )


def _pattern_and_suffix(config: dict) -> tuple[str, str]:
    match config:
        case {
            "model": {"type": "BPE", "end_of_word_suffix": str(suffix)},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if suffix and regex.findall(pattern, "\ta \n\v\f\r b ") == ["a", "b"]:
            return pattern, suffix
    raise ValueError(
        "expected a BPE tokenizer that drops white space and marks word ends"
    )


class FastPathEncoder:
    """Per-task batch encoder whose output is identical to the original tokenizer's."""

    def __init__(self, vocabulary: VerifiedVocabulary):
        tokenizer = load_tokenizer(vocabulary.definition)
        special_tokens = {
            t.content: token_id
            for token_id, t in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._only_lowers_latin = vocabulary.only_lowers_latin
        self._pattern = regex.compile(vocabulary.pattern)
        self._splitter = pre_tokenizers.Split(
            Regex(vocabulary.pattern), "removed", invert=True
        )
        self._splits_alike: dict[str, bool] = {}
        self._merges = Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            spell_bytes(b" ")
        )
        self._ends_word = vocabulary.ends_word
        self._pre_tokens = EncodingCache(
            self._merge, vocabulary.whole_tokens | special_tokens
        )
        self._words = EncodingCache(self._encode_words, {})

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        words, offsets = arrays.split_words(texts)
        cache_idx = self._words.rows_of(words)
        token_offsets = arrays.lengths_to_offsets(
            np.diff(self._words.encoded.bounds)[cache_idx]
        )
        return pa.array(np.diff(token_offsets[offsets]))

    def encode(self, texts: pa.Array) -> IdLists:
        """Return the token ids of each text."""
        words, offsets = arrays.split_words(texts)
        cache_idx = self._words.rows_of(words)
        return self._words.encoded.take(cache_idx).grouped(offsets)

    def _encode_words(self, words: pa.Array) -> IdLists:
        pre_tokens, counts = zip(*map(self._pre_tokenize, batch_strings(words)))
        cache_idx = self._pre_tokens.rows_of(pa.concat_arrays(pre_tokens))
        return self._pre_tokens.encoded.take(cache_idx).grouped(
            arrays.lengths_to_offsets(np.concatenate(counts))
        )

    def _pre_tokenize(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens and the pre-token count of each word.

        All words are split in one call, with a per-word fallback if any could be split incorrectly.
        """
        joined = f" {_WORD_END} ".join([*words, ""])
        is_plain_latin = self._only_lowers_latin and not _NOT_PLAIN_LATIN.search(joined)
        normalized = joined.lower() if is_plain_latin else self._normalize(joined)
        if (
            joined.count(_WORD_END) == len(words)
            and not self._special.search(joined)
            and all(map(self._is_split_alike, set(normalized)))
        ):
            pre_tokens = pa.array(self._pattern.findall(normalized), pa.string())
            is_word_end = pc.equal(pre_tokens, _WORD_END).to_numpy(zero_copy_only=False)
            return (
                pre_tokens.filter(~is_word_end),
                np.diff(np.flatnonzero(is_word_end), prepend=-1) - 1,
            )
        splits = [self._pre_tokenize_word(word) for word in words]
        pre_tokens = pa.array(
            [pre_token for split in splits for pre_token in split], pa.string()
        )
        return pre_tokens, np.array([len(split) for split in splits])

    def _pre_tokenize_word(self, word: str) -> list[str]:
        pre_tokens = []
        for i, part in enumerate(self._special.split(word)):
            pre_tokens += [part] if i % 2 else self._split(self._normalize(part))
        return pre_tokens

    def _split(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]

    def _is_split_alike(self, char: str) -> bool:
        """Check that both regex engines agree on ``char``; their Unicode versions may differ."""
        if char not in self._splits_alike:
            probe = char.join("a1!a")
            self._splits_alike[char] = self._pattern.findall(probe) == self._split(
                probe
            )
        return self._splits_alike[char]

    def _merge(self, pre_tokens: pa.Array) -> IdLists:
        id_batches = []
        for batch in batch_strings(pre_tokens):
            byte_level_text = spell_bytes(" ".join(batch).encode())
            id_batches.append(
                np.array(
                    self._merges.encode_batch_fast([byte_level_text])[0].ids, TOKEN_ID
                )
            )
        ids = np.concatenate(id_batches)
        return IdLists(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag for each row.

    Texts are not truncated and no special tokens are added. Null or empty text has zero bytes and
    tokens, and a special token's string in a text counts as that token. Each input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored. No shuffle
    is required.
    """
    vocabulary = broadcast_with_code(
        docs.sparkSession, verify_whole_tokens(tokenizer_path)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = FastPathEncoder(vocabulary.value)
        for batch in arrays.rebatch_by_text_size(batches, CHUNK_BYTES):
            n_bytes = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
            counts = {"n_bytes": n_bytes, "n_tokens": encoder.count(batch["text"])}
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    return (
        docs.select(col("doc_id").cast("bigint"), "text")
        .mapInArrow(
            count_partition_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
        )
        .withColumn("over_limit", col("n_tokens") > limit)
    )
