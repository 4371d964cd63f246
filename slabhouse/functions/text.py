"""Trimming, keyword matching and word tokenization."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    lit,
    lower,
    ltrim,
    map_filter,
    map_values,
    regexp_replace,
    split,
    try_element_at,
)

from slabhouse.functions.values import collection_literal, let

# The ideographic space is the highest Unicode whitespace code point.
WHITESPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. By default, Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_bom(text: Column) -> Column:
    """Strip the UTF-8 byte order mark that some servers and editors prepend and Spark's parsers reject."""
    return ltrim(text, lit("\N{BYTE ORDER MARK}"))


def lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up `key` in a small constant mapping, returning null if absent. Spark map lookups are linear scans."""
    return try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def find_keywords(text: Column, keywords: Iterable[str]) -> Column:
    """Return the distinct keywords found in `text` by case-insensitive substring match, in `keywords` order."""
    keywords_by_lowercase: dict[str, str] = {}
    for keyword in keywords:
        keywords_by_lowercase.setdefault(keyword.lower(), keyword)
    keyword_map = collection_literal(keywords_by_lowercase, "map<string, string>")
    return let(
        lower(text),
        lambda lowered: map_values(
            map_filter(keyword_map, lambda key, _: lowered.contains(key))
        ),
    )


def extract_lowercase_words(text: Column) -> Column:
    """Split text on non-letter characters and return the words in lowercase."""
    # Find word boundaries before lowercasing, which can expand a letter into a letter and a combining mark.
    return array_remove(split(lower(regexp_replace(text, r"\P{L}+", " ")), " "), "")
