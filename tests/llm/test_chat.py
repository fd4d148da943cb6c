"""Round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from clickloom.llm import chat
from clickloom.llm.byte_bpe import load_byte_level_definition
from clickloom.llm.chat import ChatTemplate, audit_conversations, format_conversations
from clickloom.llm.queries import CHAT_TOKENIZER
from clickloom.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    in_order,
    generate_text,
    collect_sorted_rows,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    "\\",
    "<",
    "/s>",
    "[",
    "INST]",
    "|turn|>",
    " ",
    "\n",
    "é",
]


@pytest.fixture(scope="module")
def definition():
    return load_byte_level_definition(resolve_tokenizer_path(CHAT_TOKENIZER))


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort()
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        full_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_hash, len(loss_text), loss_hash


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.sampled_from(FRAGMENTS)).map("".join)] * 2), max_size=4
    )
)
def test_template_round_trips_arbitrary_roles_and_texts(turns):
    rendered, _ = TEMPLATE.render(turns)
    assert TEMPLATE.parse(rendered) == turns
    assert all(rendered.count(marker) == len(turns) for marker in TEMPLATE.markers)
    assert not any(reserved in rendered for reserved in TEMPLATE.reserved)


def test_loss_mask_selects_only_assistant_tokens(spark, definition):
    rows = [(1, 1, "assistant", " Hi </s> C:\\x"), (1, 0, "user", "Hello")]
    (row,) = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), definition
    ).collect()
    assert (
        row.text
        == "<|turn|>user<|text|>Hello</s><|turn|>assistant<|text|> Hi <\\/s> C:\\x</s>"
    )
    tokenizer = Tokenizer.from_str(chat.add_chat_tokens(definition))
    ids = np.frombuffer(row.ids, "<u4")
    mask = np.frombuffer(row.loss_mask, bool)
    assert row.is_whole and ids.tolist() == tokenizer.encode(row.text).ids
    assert (
        tokenizer.decode(ids[mask].tolist(), skip_special_tokens=False)
        == " Hi <\\/s> C:\\x"
    )


@pytest.mark.parametrize("limits", [{}, {"max_turns": 4, "max_chars": 30}])
def test_conversations_round_trip_regardless_of_splitting(spark, definition, limits):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "ends in <",
        "\\/s> goes on",
        "<|turn|><|text|>",
    ]
    rows = [(1, 2 * n, "user", text) for n, text in enumerate(texts)]
    rows += [(1, 2 * n + 1, "assistant", text) for n, text in enumerate(texts)]
    rows += [
        (2, 0, "assistant", generate_text(random.Random(12), 30_000)),
        (3, 0, "user", "no answer"),
    ]
    rows += [
        (4, None, "assistant", "last"),
        (4, -9, None, "first"),
        (4, 0, "a</s>", "tie"),
    ]
    rows += [(4, 0, "assistant", "twice")] * 2 + [(None, 0, "assistant", "no id")]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).repartition(3)
    turns_df = turns_df.withColumns(
        dict.fromkeys(("block", "blocks", "part", "ids"), lit("extra"))
    )
    formatted_df = format_conversations(turns_df, definition, **limits)
    audit_df = audit_conversations(formatted_df, definition)
    assert collect_sorted_rows(audit_df.select(audit_df.columns[:5])) == in_order(
        compute_expected_digests(rows)
    )
    lengths_df = formatted_df.groupBy("conv_id").agg(F.sum(length("text")))
    assert collect_sorted_rows(
        audit_df.select("conv_id", "formatted_chars")
    ) == collect_sorted_rows(lengths_df)
    assert (formatted_df.filter("conv_id = 1").count() > 1) == bool(limits)


def test_tied_or_null_turn_numbers_split_in_order_within_max_turns(spark, definition):
    rng = random.Random(4)
    rows = [
        (
            conv_id,
            rng.choice([None, 0, 1]),
            rng.choice(["user", "assistant"]),
            generate_text(rng, 1, 9),
        )
        for conv_id in (None, 7) * 60
    ]
    rows += [(8, 0, "assistant", "again")] * 30 + [
        (9, 1, "assistant", "Hi"),
        (9, 0, "user", "Yo"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).repartition(3)
    formatted_df = format_conversations(turns_df, definition, max_turns=8)
    audit_df = audit_conversations(formatted_df, definition)
    assert collect_sorted_rows(audit_df.select(audit_df.columns[:5])) == in_order(
        compute_expected_digests(rows)
    )
    for part in formatted_df.collect():
        assert len(TEMPLATE.parse(part.text)) <= 8 and part.is_whole == (
            part.conv_id == 9
        )


def test_empty_input_returns_no_rows(spark, definition):
    formatted_df = format_conversations(
        spark.createDataFrame([], TURNS_SCHEMA), definition
    )
    assert audit_conversations(formatted_df, definition).collect() == []


def test_rejects_templates_vulnerable_to_token_injection(definition):
    with pytest.raises(ValueError, match="could be confused"):
        ChatTemplate(closing="###")
    with pytest.raises(ValueError, match="must reserve"):
        chat.add_chat_tokens(definition, ChatTemplate(reserved=()))
