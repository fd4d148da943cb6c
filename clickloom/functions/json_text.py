"""Strict reading and writing of JSON text, with built-in functions only.

On its own ``from_json`` is too forgiving to validate messages: it ignores whatever follows the
first value, and it reads ``5`` and ``"5"`` alike into a string field. Two edits to the text before
parsing close both gaps.

* A space goes after every quote that delimits a string. Behind a closing quote it is mere white
  space; behind an opening quote it marks the string. A field read as text is then a *token*: a
  string if it starts with the space, and otherwise the JSON source of some other kind of value.
* The text becomes the first element of an array that ends in an unmarked element. The parser gets
  that element in second place only if the text was exactly one value.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_validate_utf8,
    when,
)

from clickloom.functions.columns import ColumnOrName, as_column, let

STRING, NUMBER = "string", "number"
WHITE_SPACE = " \t\r\n"
# The pattern of a text that stands in a JSON string as it is, without any escape.
PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'

_STRING_MARKER = " "
_JSON_STRING_PATTERN = r'^[ \t\r\n]*+"(?:[^"\\]++|\\.)*+"[ \t\r\n]*+\z'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_utf8(payload: ColumnOrName) -> Column:
    """Bytes as text, or null if they are not UTF-8."""
    return try_validate_utf8(as_column(payload).cast("string"))


def is_blank(text: ColumnOrName) -> Column:
    """Whether the text is null or holds nothing but JSON white space."""
    text = as_column(text)
    return text.isNull() | (btrim(text, lit(WHITE_SPACE)) == "")


def quote(text: ColumnOrName) -> Column:
    """``text`` as a JSON string; only quotes, backslashes and control characters are escaped."""
    text, mark = as_column(text), lit('"')
    escaped = btrim(to_json(array(text)), lit("[]"))
    return when(text.rlike(rf"^{PLAIN_TEXT}\z"), concat(mark, text, mark)).otherwise(
        escaped
    )


def unquote(text: ColumnOrName) -> Column:
    """The content of a text that is exactly one JSON string, else null."""
    text = as_column(text)
    return when(text.rlike(_JSON_STRING_PATTERN), try_parse_json(text).cast("string"))


def parse_json_object(text: ColumnOrName, kinds: Mapping[str, str]) -> Column:
    """A struct of the fields named in ``kinds``; null unless the text is one JSON object.

    A kind is ``STRING`` or ``NUMBER``, which means a 64-bit integer, and a value of any other kind
    is null. White space and one comma may follow the object. Of a repeated name the last counts.
    """
    readers = {STRING: _string_value, NUMBER: _integer_value}
    marked = ", ".join(f"`{_STRING_MARKER}{name}`: string" for name in kinds)

    def typed(tokens: Column) -> Column:
        return struct(
            *[
                readers[kind](tokens[_STRING_MARKER + name]).alias(name)
                for name, kind in kinds.items()
            ]
        )

    return _parse_object(as_column(text), f"struct<{marked}, _end: string>", typed)


def infer_field_types(text: ColumnOrName) -> Column:
    """The top-level fields as ``(field_name, value_kind)``; null unless the text is one object.

    The kinds are string, number, boolean, null, object and array.
    """

    def describe(entry: Column) -> Column:
        name = _string_value(entry["key"])
        kind = _value_kind(entry["value"])
        return struct(name.alias("field_name"), kind.alias("value_kind"))

    def described(tokens: Column) -> Column:
        return transform(_deduplicate_entries(tokens), describe)

    return _parse_object(as_column(text), "map<string, string>", described)


def _parse_object(
    text: Column, token_type: str, read: Callable[[Column], Column]
) -> Column:
    """``read`` of the object's tokens, if the text is exactly one object."""
    separator = when(btrim(text, lit(WHITE_SPACE)).endswith(","), "").otherwise(",")
    wrapped = concat(lit("["), _mark_strings(text), separator, lit('{"_end":0}]'))

    def read_first(elements: Column) -> Column:
        first = get(elements, 0)
        second = get(elements, 1)
        return when(first.isNotNull() & second["_end"].isNotNull(), read(first))

    return let(
        from_json(wrapped, f"array<{token_type}>", _STRICT_JSON_OPTIONS), read_first
    )


def _mark_strings(text: Column) -> Column:
    """Spell escaped backslashes and quotes as code points; the quotes left all delimit strings."""
    for old, new in (
        ("\\\\", "\\u005c"),
        ('\\"', "\\u0022"),
        ('"', f'"{_STRING_MARKER}'),
    ):
        text = replace(text, lit(old), lit(new))
    return text


def _deduplicate_entries(tokens: Column) -> Column:
    """The entries of a parsed map, which keeps repeated names, without the overridden ones."""
    entries = map_entries(tokens)
    names = map_keys(tokens)

    def is_last(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(names, index + 2, size(names)), entry["key"])

    has_repeats = size(array_distinct(names)) < size(names)
    return when(has_repeats, F.filter(entries, is_last)).otherwise(entries)


def _string_value(token: Column) -> Column:
    return when(
        token.startswith(_STRING_MARKER), substr(token, lit(len(_STRING_MARKER) + 1))
    )


def _integer_value(token: Column) -> Column:
    return when(token.rlike(r"^-?\d+\z"), token.try_cast("bigint"))


def _value_kind(token: Column) -> Column:
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_MARKER), STRING)
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .otherwise(NUMBER)
    )
