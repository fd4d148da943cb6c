"""Chat formatting with offset-aligned loss masks.

Each conversation is rendered in full and tokenized once, with token offsets. Assistant text spans
are then mapped to tokens by binary search.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, isnull, rank
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.functions.columns import floor_to
from clickloom.llm import arrays
from clickloom.llm.byte_bpe import ByteCodec
from clickloom.llm.columns import text_or_empty
from clickloom.llm.storage import checkpoint_rows, checkpoint_with_row_no
from clickloom.llm.vocabulary import TOKEN_ID, load_tokenizer
from clickloom.operators.joins import join_salted
from clickloom.operators.ordering import with_row_no

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "loss_tokens": pa.int64(),
    }
)
_DECODED_PART_SCHEMA = pa.unify_schemas(
    [
        _AUDIT_SCHEMA,
        pa.schema({"part": pa.int64(), "turns": pa.string(), "loss": pa.string()}),
    ]
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_ROWS_PER_BATCH = 128
_BLOCK_SHIFT = 32


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``body``, text, ``closing``; one token per marker.

    A marker or ``reserved`` string inside a role or text is escaped by inserting a backslash after
    its first character, in addition to any already there. Escaping is reversible and leaves other
    text unchanged.
    """

    opening: str = "<|turn|>"
    body: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    def __post_init__(self):
        for left, right in product(self.controls, repeat=2):
            overlaps = any(right.startswith(left[n:]) for n in range(1, len(left)))
            if (
                not re.fullmatch(r"[^\s\\]{2,}", left)
                or overlaps
                or (left != right and left in right)
            ):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} could be confused"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The delimiters that structure a rendered conversation."""
        return self.opening, self.body, self.closing

    @property
    def controls(self) -> tuple[str, ...]:
        """The markers and reserved strings, which are escaped in roles and texts."""
        return (*self.markers, *self.reserved)

    def escape(self, text: str) -> str:
        """Escape the control strings in ``text``."""
        return self._to_escape.sub(lambda match: f"{match[0]}\\", text)

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape`."""
        return self._escaped.sub(lambda match: match[0][:-1], text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the (start, end) spans of ``learned_role`` texts."""
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            header = self.opening + self.escape(role) + self.body
            text = self.escape(text)
            if role == self.learned_role and text:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            rendered_turns.append(header + text + self.closing)
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), np.array(spans, np.int64).reshape(-1, 2)

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, text) pairs."""
        turns = (
            turn.removeprefix(self.opening)
            for turn in rendered.split(self.closing)[:-1]
        )
        return [tuple(map(self.unescape, turn.split(self.body))) for turn in turns]

    @cached_property
    def _to_escape(self) -> re.Pattern:
        return self._control_pattern("*")

    @cached_property
    def _escaped(self) -> re.Pattern:
        return self._control_pattern("+")

    def _control_pattern(self, quantifier: str) -> re.Pattern:
        patterns = (
            rf"{re.escape(c[0])}\\{quantifier}(?={re.escape(c[1:])})"
            for c in self.controls
        )
        return re.compile("|".join(patterns))


def add_chat_tokens(definition: str, template: ChatTemplate = ChatTemplate()) -> str:
    """Add the template's markers to a byte-level tokenizer definition as special tokens."""
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens(list(template.markers))
    special_tokens = {
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    }
    if unreserved := special_tokens - set(template.controls):
        raise ValueError(
            f"the template must reserve the special tokens {sorted(unreserved)}"
        )
    return tokenizer.to_str()


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask with 1 for tokens that overlap any of the sorted ``spans``, and 0 elsewhere."""
    first_tokens = np.searchsorted(ends, spans[:, 0], "right")
    mask = np.zeros(len(starts), np.uint8)
    mask[
        arrays.concat_ranges(
            first_tokens, np.searchsorted(starts, spans[:, 1]) - first_tokens
        )
    ] = 1
    return mask


def format_conversations(
    turns: DataFrame,
    definition: str,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Format each ``conv_id`` as ``text``, token ``ids`` and a ``loss_mask`` (one byte per token).

    A conversation yields a single row flagged ``is_whole``, unless it has more than ``max_turns``
    rows, its turn numbers cross a multiple of ``max_turns``, or its texts exceed ``max_chars``. It
    is then split at turn boundaries into rows ordered by ``part``, so that no task has to hold or
    encode an entire oversized conversation.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null id form one
    conversation. Empty input gives an empty result, and other columns are ignored.
    """
    definition_bc = turns.sparkSession.sparkContext.broadcast(
        add_chat_tokens(definition, template)
    )
    turns = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns, blocks = _assign_blocks(turns, max_turns)
    conv_window = Window.partitionBy("conv_id")
    block_no = rank().over(conv_window.orderBy(asc_nulls_last("block"))) - 1
    headers = blocks.withColumns(
        {"block_no": block_no, "blocks": count("*").over(conv_window)}
    )
    encode = partial(
        _format_blocks, definition=definition_bc, template=template, max_chars=max_chars
    )
    return (
        turns.unionByName(headers, allowMissingColumns=True)
        .repartition("conv_id", "block")
        .sortWithinPartitions(
            "conv_id", "block", isnull("blocks"), "turn", "role", "text"
        )
        .mapInArrow(
            partial(_map_rows, encode, _FORMATTED_SCHEMA),
            from_arrow_schema(_FORMATTED_SCHEMA),
        )
    )


def audit_conversations(
    formatted: DataFrame, definition: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode formatted conversations from their token ids for round-trip validation.

    Returns one row per ``conv_id`` with ``n_turns``, the SHA-256 of all roles and texts (each
    followed by a newline), the length and SHA-256 of the unescaped text selected by the loss mask,
    and the formatted size.
    """
    definition_bc = formatted.sparkSession.sparkContext.broadcast(
        add_chat_tokens(definition, template)
    )
    decode = partial(_decode_parts, definition=definition_bc, template=template)
    return (
        formatted.select("conv_id", "part", "is_whole", "ids", "loss_mask")
        .mapInArrow(
            partial(_map_rows, decode, _DECODED_PART_SCHEMA),
            from_arrow_schema(_DECODED_PART_SCHEMA),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            partial(_map_rows, _merge_parts, _AUDIT_SCHEMA),
            from_arrow_schema(_AUDIT_SCHEMA),
        )
    )


def _assign_blocks(turns: DataFrame, max_turns: int) -> tuple[DataFrame, DataFrame]:
    """Assign each turn to a ``block`` of at most ``max_turns`` rows; return the turns and blocks.

    Turns are bucketed by turn number. If duplicate or null numbers overfill a block, e.g. when many
    chats were logged under one id, the conversation is renumbered using a distributed sort.
    """
    block = floor_to("turn", max_turns)
    key_cols = ["conv_id", "block"]
    block_sizes = checkpoint_rows(
        turns.withColumn("block", block).groupBy(key_cols).count()
    )
    skewed_ids = block_sizes.where(col("count") > max_turns).select("conv_id")
    if skewed_ids.isEmpty():
        return turns.withColumn("block", block), block_sizes.select(key_cols)
    indexed_turns = checkpoint_with_row_no(turns)
    skewed, non_skewed = (
        join_salted(
            indexed_turns, skewed_ids.distinct(), ["conv_id"], col("row_no"), how
        )
        for how in ("left_semi", "left_anti")
    )
    numbered = with_row_no(
        skewed, ["conv_id", asc_nulls_last("turn"), "role", "text", "row_no"]
    )
    renumbered = numbered.withColumn("turn", col("row_no") - 1)
    turns = non_skewed.unionByName(renumbered).drop("row_no").withColumn("block", block)
    return turns, turns.select(key_cols).distinct()


def _map_rows(
    function: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for row in batch[start : start + _ROWS_PER_BATCH].to_pylist()
    )
    for results in _chunk_rows(function(rows)):
        yield pa.RecordBatch.from_pylist(results, schema)


def _chunk_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(
            len(value) if isinstance(value, str) else 8 for value in row.values()
        )
        if size >= arrays.CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _format_blocks(
    rows: Iterator[dict], definition: Broadcast, template: ChatTemplate, max_chars: int
) -> Iterator[dict]:
    codec = ByteCodec(definition.value, special_tokens=True)
    for parts in _chunk_rows(_render_blocks(rows, template, max_chars)):
        for part, encoded in zip(
            parts, codec.encode(pa.array([part["text"] for part in parts]))
        ):
            starts, ends = (
                encoded[field].values.to_numpy() for field in ("starts", "ends")
            )
            mask = loss_mask(starts, ends, part.pop("spans"))
            yield part | {"ids": encoded["ids"].as_py(), "loss_mask": mask.tobytes()}


def _render_blocks(
    rows: Iterator[dict], template: ChatTemplate, max_chars: int
) -> Iterator[dict]:
    for (conv_id, _), block_rows in groupby(rows, itemgetter("conv_id", "block")):
        header = next(block_rows)
        for part_no, (turns, is_last) in enumerate(
            _split_at_turn_boundaries(block_rows, max_chars)
        ):
            text, spans = template.render(turns)
            yield {
                "conv_id": conv_id,
                "part": header["block_no"] << _BLOCK_SHIFT | part_no,
                "is_whole": header["blocks"] == 1 and part_no == 0 and is_last,
                "text": text,
                "spans": spans,
            }


def _split_at_turn_boundaries(
    rows: Iterator[dict], max_chars: int
) -> Iterator[tuple[list, bool]]:
    turns, n_chars = [], 0
    for row in rows:
        if n_chars > max_chars:
            yield turns, False
            turns, n_chars = [], 0
        turns.append((row["role"], row["text"]))
        n_chars += 1 + len(row["role"]) + len(row["text"])
    yield turns, True


def _decode_parts(
    rows: Iterator[dict], definition: Broadcast, template: ChatTemplate
) -> Iterator[dict]:
    """Decode each row, hashing whole conversations here so only split ones shuffle their text."""
    codec = ByteCodec(definition.value, special_tokens=True)
    for row in rows:
        raw, offsets = codec.token_bytes(np.frombuffer(row["ids"], TOKEN_ID))
        raw, mask = raw.tobytes(), np.frombuffer(row["loss_mask"], np.uint8)
        spans = offsets[np.flatnonzero(np.diff(mask, prepend=0, append=0))].reshape(
            -1, 2
        )
        rendered = raw.decode()
        turns = template.parse(rendered)
        texts = {
            "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
            "loss": "".join(
                template.unescape(raw[start:end].decode()) for start, end in spans
            ),
        }
        counts = (
            len(turns),
            len(texts["loss"]),
            len(rendered),
            len(mask),
            int(mask.sum()),
        )
        if row["is_whole"]:
            texts = {
                f"{k}_sha256": hashlib.sha256(v.encode()).hexdigest()
                for k, v in texts.items()
            }
        yield {
            "conv_id": row["conv_id"],
            "part": row["part"],
            **dict(zip(_COUNT_COLUMNS, counts)),
            **texts,
        }


def _merge_parts(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        merged = {"conv_id": conv_id, **dict.fromkeys(_COUNT_COLUMNS, 0)}
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            for name in _COUNT_COLUMNS:
                merged[name] += part[name]
            for name, hasher in hashers.items():
                hasher.update((part[name] or "").encode())
                merged[f"{name}_sha256"] = part[f"{name}_sha256"] or hasher.hexdigest()
        yield merged
