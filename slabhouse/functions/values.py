"""Helpers for nested and semi-structured values."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    nullif,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_END_SENTINEL = "end of the JSON text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. `lit` would create one expression per entry."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating an expensive `value` only once however often `body` references it.

    The binding is implemented as an aggregate over an empty array.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _parse_as_variant(text: Column, path: str, data_type: str) -> Column:
    """Parse JSON as a variant and extract `path`. Tolerates type mismatches, but not duplicate object keys.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, parse
    `[text, sentinel]`: the sentinel is the second element only if the text holds exactly one value.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    return let(
        wrapped,
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL,
            struct(try_variant_get(parsed, f"$[0]{path}", data_type).alias("content")),
        ),
    )


def _is_valid_json(text: Column) -> Column:
    """Check that the text is a single valid JSON value. Only syntax is checked, as no content is extracted."""
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped = concat(lit('{"content":'), text, lit(f',"mark":"{_END_SENTINEL}"}}'))
    return is_single_value & (
        from_json(wrapped, "mark string", _STRICT_JSON_OPTIONS)["mark"] == _END_SENTINEL
    )


def parse_json_array(text: Column, element_type: str, key: str | None = None) -> Column:
    """Parse a JSON array, at the top level or under `key`, into a struct's `content` field. Invalid JSON yields null.

    Values that don't match the type become null. For duplicate keys, the last value is used. Only input
    with duplicate keys or invalid syntax falls back to the slower path of parsing each element separately.
    """
    raw_elements = (
        from_json(text, f"`{key}` array<string>")[key]
        if key
        else from_json(text, "array<string>")
    )
    elements = transform(raw_elements, lambda element: from_json(element, element_type))
    variant_result = _parse_as_variant(
        text, f".{key}" if key else "", f"array<{element_type}>"
    )
    return coalesce(
        variant_result, when(_is_valid_json(text), struct(elements.alias("content")))
    )


def json_number(value: Column, number_type: str = "double") -> Column:
    """Cast a numeric variant to `number_type`. Other JSON values, such as `"12"` or `true`, yield null."""
    text = to_json(value)
    return nullif(text, lit("null")).try_cast(number_type)
