"""Tests for strict JSON handling against Python's parser, on synthetic and malformed payloads."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from clickloom.functions import json_text
from clickloom.operators.messages import (
    EVENT_COLUMNS,
    PAYLOAD_FORMAT,
    decode_events,
    encode_event,
    validate_messages,
)
from clickloom.operators.topic_audit import profile_payload_fields
from tests.helpers import T0, as_bytes, at, event_json, events, messages, rows_of, table

TEXTS = ["", " ", "[x]", '"', "\\", '\\"', '" ', "\\u0022 ", "\t\n\x00\x1f\x7f"]
TEXTS += ["%s", "茶 \U0001f4a1"]
VALUES = [
    *map(json.dumps, TEXTS),
    *[
        "7",
        "-0",
        "-7",
        '"7"',
        "1.0",
        "1e3",
        "1e999",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ],
    *[
        "null",
        "true",
        "[]",
        '["a"]',
        '{"ip":"inner","ip":2}',
        "NaN",
        "'a'",
        "01",
        "+1",
        '"\\q"',
    ],
]
FIELD_NAMES = [
    '"type"',
    '"ip"',
    '"unix_time"',
    '"category_id"',
    '"IP"',
    '" ip"',
    '"\\u0069p"',
    '"_end"',
]
ENDINGS = [
    "",
    "",
    "",
    ",",
    " , \r\n",
    ",,",
    "x",
    "{}",
    ",{}",
    "]",
    ',{"_end":0}]',
    "\x0c",
]
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def generate_payloads() -> list[bytes | None]:
    rng = random.Random(11)
    payloads = [None, b"", b",", b"\xff{}", b'{"ip":"\xc3"}', "﻿{}", "[{}]", *VALUES]
    for _ in range(4000):
        fields = [
            f"{rng.choice(FIELD_NAMES)} :\t{rng.choice(VALUES)}"
            for _ in range(rng.randrange(6))
        ]
        text = f"{rng.choice(['', ' '])}{{{','.join(fields)}}}{rng.choice(ENDINGS)}"
        if rng.random() < 0.2:
            cut_index = rng.randrange(len(text))
            text = text[:cut_index] + rng.choice(["", text[cut_index + 1 :]])
        payloads.append(text)
    # The published format bypasses the parser, so test it with one edge-case value or suffix each.
    defaults = ["5", "0", '"a"', '"view"']
    template = PAYLOAD_FORMAT.replace("%d", "%s")
    for index in range(4):
        for value in [
            *VALUES,
            '"ip"',
            '"type"',
            '", "',
            '": "',
            '"\t"',
            '"茶"',
            "9" * 18,
        ]:
            payloads.append(
                template % (*defaults[:index], value, *defaults[index + 1 :])
            )
    payloads += [
        template % tuple(defaults) + ending for ending in [*ENDINGS, "\n", "\nx"]
    ]
    spacings = ["", "\t\r\n ", "\x0c", "\u00a0"]
    payloads += [
        (f" {template} , " % tuple(defaults)).replace(" ", space) for space in spacings
    ]
    payloads.append((template % tuple(defaults)).replace(":", " :").replace(",", "\n,"))
    payloads.append((template % ("5", "0", '"\xff"', '"view"')).encode("latin-1"))
    return [as_bytes(payload) for payload in payloads]


def parse_object(payload: bytes | None) -> dict | None:
    try:
        text = payload.decode().rstrip(json_text.WHITE_SPACE).removesuffix(",")
        value = json.loads(text, parse_constant=int)
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def get_typed_field(document: dict | None, name: str, field_type: type) -> object:
    value = (document or {}).get(name)
    is_valid = type(value) is field_type and (
        field_type is str or -(2**63) <= value < 2**63
    )
    return value if is_valid else None


def test_decoding_matches_standard_parser(spark):
    fields = [("type", str), ("ip", str), ("unix_time", int), ("category_id", int)]
    decoded_df = decode_events(
        messages(spark, [(0, payload) for payload in generate_payloads()])
    )
    for payload, reason, *values in rows_of(
        decoded_df, "payload", "reason", *EVENT_COLUMNS
    ):
        document = parse_object(payload)
        assert (reason is None) == (document is not None), payload
        assert values == [
            get_typed_field(document, name, dtype) for name, dtype in fields
        ], payload


def test_field_profile_matches_standard_parser(spark):
    expected = Counter(
        (name, JSON_TYPE_NAMES.get(type(value), "number"))
        for payload in generate_payloads()
        for name, value in (parse_object(payload) or {}).items()
    )
    profile_df = profile_payload_fields(
        messages(spark, [(0, payload) for payload in generate_payloads()])
    )
    actual = rows_of(profile_df, "field_name", "value_kind", "messages")
    assert {(name, json_type): count for name, json_type, count in actual} == expected


def test_quote_unquote_round_trip(spark):
    quoted = json_text.quote("text")
    df = table(spark, zip(TEXTS), "text string")
    for text, as_json, unquoted in rows_of(
        df.select("text", quoted, json_text.unquote(quoted))
    ):
        assert text == unquoted == json.loads(as_json)
        assert as_json.lower() == json.dumps(text, ensure_ascii=False).lower()


def test_unquote_returns_null_unless_input_is_single_json_string(spark):
    df = table(
        spark, zip(['"a","b"', '"a"]', '"a",', '"a', "5", '"\\q"', None]), "text string"
    )
    assert set(rows_of(df.select(json_text.unquote("text")))) == {(None,)}


def test_event_encode_decode_round_trip(spark):
    events_df = events(spark, [(text, text, 5, -(2**63)) for text in TEXTS])
    decoded_df = decode_events(events_df.select(encode_event().alias("payload")))
    expected_df = events_df.withColumn("unix_time", col("unix_time") * 1000)
    assert rows_of(decoded_df, *EVENT_COLUMNS) == rows_of(expected_df, *EVENT_COLUMNS)


@pytest.mark.parametrize(
    ("unit", "times"),
    [("s", [60, None]), ("ms", [(T0 + 60) / 1000 - T0, 0.25]), ("auto", [60, 0.25])],
)
def test_time_units(spark, unit, times):
    records = [
        (0, event_json("view", "a", time)) for time in (T0 + 60, T0 * 1000 + 250)
    ]
    validated_df = validate_messages(messages(spark, records), unit)
    assert rows_of(validated_df, "offset_no", "event_time", "reason") == [
        (offset, at(time), None if time else "bad_time")
        for offset, time in enumerate(times)
    ]
