"""HTML and XML parsing with Spark array functions.

A document is an array of tokens. A token is one tag or comment plus the text up to the next one. Its fields are
`raw`, `name` (prefixed with a slash for an end tag) and `level`, which increases with nesting depth.
An element is the slice of tokens from its start tag up to the next token at the same or a shallower level.
"""

import html
import html.entities
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    conv,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from slabhouse.functions.values import collection_literal, let

XML_ENTITIES = {"amp;": "&", "lt;": "<", "gt;": ">", "quot;": '"', "apos;": "'"}
# Browsers decode numeric references in this control character range as Windows-1252.
_WINDOWS_1252_ENTITIES = {
    f"#{code};": html.unescape(f"&#{code};") for code in range(128, 160)
}
# Spark map lookups are linear scans, so the most common entities come first.
HTML_ENTITIES = {
    **XML_ENTITIES,
    "#39;": "'",
    "nbsp;": "\xa0",
    **_WINDOWS_1252_ENTITIES,
    **html.entities.html5,
}


def extract_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def scan(
    items: Column, initial_state: Column, transition: Callable[[Column, Column], Column]
) -> Column:
    """Fold over an array and emit one integer per item.

    `transition(state, item)` returns a struct with the next `state` and the `number` to emit. The output is
    accumulated in a string, which Spark extends by copying bytes rather than element by element.
    """

    def make_accumulator(state: Column, numbers: Column) -> Column:
        return struct(state.alias("state"), numbers.alias("numbers"))

    def merge(acc: Column, item: Column) -> Column:
        return let(
            transition(acc["state"], item),
            lambda step: make_accumulator(
                step["state"],
                concat(acc["numbers"], lit(","), step["number"].cast("string")),
            ),
        )

    numbers = aggregate(items, make_accumulator(initial_state, lit("")), merge)[
        "numbers"
    ]
    return array_remove(split(numbers, ","), "").cast("array<int>")


def _element(tokens: Column, start: Column, end: Column) -> Column:
    """Return the tokens of the element that starts at index `start` and is known to end before index `end`."""
    level = tokens[start]["level"]
    end_flags = transform(
        F.slice(tokens, start + 2, end - start - 1),
        lambda token: token["level"] <= level,
    )
    return F.slice(
        tokens,
        start + 1,
        array_position(array_append(end_flags, True), True).cast("int"),
    )


def elements(tokens: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return all elements whose first token matches `predicate`, including nested ones, in document order."""

    def slice_elements(start_indices: Column) -> Column:
        def slice_element(start: Column, match_index: Column) -> Column:
            next_start = get(start_indices, match_index + 1)
            next_is_outside = get(tokens, next_start)["level"] <= tokens[start]["level"]
            return _element(
                tokens, start, when(next_is_outside, next_start).otherwise(size(tokens))
            )

        return transform(start_indices, slice_element)

    return let(
        array_compact(
            transform(tokens, lambda token, index: when(predicate(token), index))
        ),
        slice_elements,
    )


def first_element(tokens: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element whose first token matches `predicate`, or null if there is none."""
    position = array_position(transform(tokens, predicate), True).cast("int")
    return let(
        position, lambda pos: when(pos > 0, _element(tokens, pos - 1, size(tokens)))
    )


def _decode_entity(reference: Column, entities: Mapping[str, str]) -> Column:
    """Decode a character reference such as `&amp;`, `&#228;` or `&#xE4;`. Any other text yields null."""
    decimal = regexp_extract(reference, r"\A&#0*(\d{1,7});", 1).try_cast("int")
    hexadecimal = conv(
        regexp_extract(reference, r"\A&#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
    ).try_cast("int")

    def decode_code_point(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        return when(
            is_valid, F.decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )

    named = try_element_at(
        collection_literal(entities, "map<string, string>"), substr(reference, lit(2))
    )
    return when(
        reference.startswith("&"),
        coalesce(named, let(coalesce(decimal, hexadecimal), decode_code_point)),
    )


def decode_entities(text: Column, entities: Mapping[str, str]) -> Column:
    """Decode numeric and named character references, leaving unknown ones unchanged."""

    def decode(encoded: Column) -> Column:
        segments = extract_all_matches(encoded, r"&#?\w++;?|[^&]++|&")
        decoded = transform(
            segments,
            lambda segment: coalesce(_decode_entity(segment, entities), segment),
        )
        return when(encoded.contains("&"), array_join(decoded, "")).otherwise(encoded)

    return let(text, decode)
