"""Parse article lists from HTML. Open elements are tracked on a stack to handle nested lists and omitted end tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    call_function,
    concat,
    get,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from slabhouse.functions import markup
from slabhouse.functions.markup import extract_all_matches
from slabhouse.functions.text import trimmed
from slabhouse.functions.values import let

# CSS class that identifies the article list on a section page.
LIST_CLASS = "loop-block"

# Void elements have no end tag; optional end tags may be omitted before the next sibling.
_VOID_TAGS = "area base br col embed hr img input link meta source track wbr".split()
_OPTIONAL_END_TAGS = ["li", "p"]

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_ATTRIBUTE = (
    r"""([^\s=/>]++)(?:\s*+=\s*+(["']?)((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)\2)?"""
)
_IGNORED_MARKUP = rf"<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\z)|<[!?][^>]*+>?"
# Group 2 captures the tag name, group 3 its attributes and group 4 the trailing text.
_TOKEN = rf"(?is)(?=<)(?:{_IGNORED_MARKUP}|<(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)((?:[^<]++|<(?!/?[a-z]|[!?]))*+)"
# Sentinel pushed onto the stack above an open article list. It cannot collide with a tag name.
_IN_ARTICLE_LIST = "/*/"


def _get_attribute(raw_token: Column, name: str) -> Column:
    """Return the value of a tag's attribute, or null if the attribute is missing."""

    def extract_value(attributes: Column) -> Column:
        position = array_position(
            extract_all_matches(lower(attributes), _ATTRIBUTE, 1), name
        ).cast("int")
        return get(extract_all_matches(attributes, _ATTRIBUTE, 3), position - 1)

    return let(regexp_extract(raw_token, _TOKEN, 3), extract_value)


def _pop_closed_elements(path: Column, tag_name: Column) -> Column:
    """Pop the elements a tag closes from `path`, the stack of open elements (innermost first, e.g. `/li/ul/body/`).

    A list item or paragraph is never closed from inside a list nested within it.
    """
    element_name = ltrim(tag_name, lit("/"))
    segment = concat(lit("/"), element_name, lit("/"))
    inner_path = call_function("substring_index", path, segment, lit(1))
    closes_element = (
        tag_name.startswith("/") | tag_name.isin(_OPTIONAL_END_TAGS)
    ) & path.contains(segment)
    in_nested_list = element_name.isin(_OPTIONAL_END_TAGS) & inner_path.rlike(
        r"/[ou]l(/|\z)"
    )
    return when(
        closes_element & ~in_nested_list,
        substr(path, length(inner_path) + length(segment)),
    ).otherwise(path)


def _advance(path: Column, token: Column) -> Column:
    """Return the path after a token and the length of its parent path, negated directly inside an article list."""
    tag_name, raw_token = token["name"], token["raw"]
    is_self_closing = raw_token.contains("/>") & raw_token.rlike(
        rf"""\A<{_ATTRIBUTES}(?<=["'\s]/|<\w{{1,20}}/)>"""
    )
    skip_push = (
        tag_name.startswith("/") | tag_name.isin("", *_VOID_TAGS) | is_self_closing
    )
    is_article_list = (tag_name == "ul") & array_contains(
        split(_get_attribute(raw_token, "class"), r"\s+"), LIST_CLASS
    )

    def push_element(parent_path: Column) -> Column:
        next_path = (
            when(skip_push, parent_path)
            .when(is_article_list, concat(lit(f"{_IN_ARTICLE_LIST}ul"), parent_path))
            .otherwise(concat(lit("/"), tag_name, parent_path))
        )
        signed_level = when(parent_path.startswith(_IN_ARTICLE_LIST), -1).otherwise(
            1
        ) * octet_length(parent_path)
        return struct(next_path.alias("state"), signed_level.alias("number"))

    return let(_pop_closed_elements(path, tag_name), push_element)


def _tokenize(page: Column) -> Column:
    def build_tag(raw_token: Column, tag_name: Column) -> Column:
        return struct(raw_token.alias("raw"), lower(tag_name).alias("name"))

    def with_nesting(tag: Column, signed_level: Column) -> Column:
        return tag.withField("level", F.abs(signed_level)).withField(
            "is_listed", signed_level < 0
        )

    tags = zip_with(
        extract_all_matches(page, _TOKEN),
        extract_all_matches(page, _TOKEN, 2),
        build_tag,
    )
    return let(
        tags,
        lambda tokens: zip_with(
            tokens, markup.scan(tokens, lit("/"), _advance), with_nesting
        ),
    )


def _find_first_element(element: Column, tag_name: str) -> Column:
    return let(
        element,
        lambda tokens: markup.first_element(
            tokens, lambda token: token["name"] == tag_name
        ),
    )


def _decode_entities(text: Column) -> Column:
    return markup.decode_entities(text, markup.HTML_ENTITIES)


def _extract_text(element: Column) -> Column:
    fragments = transform(
        element,
        lambda token: trimmed(
            _decode_entities(regexp_extract(token["raw"], _TOKEN, 4))
        ),
    )
    return array_join(fragments, "")


def _parse_article(item: Column) -> Column:
    def build_article(anchor: Column) -> Column:
        link = _decode_entities(_get_attribute(get(anchor, 0)["raw"], "href"))
        return struct(
            _extract_text(anchor).alias("title"),
            link.alias("link"),
            _extract_text(_find_first_element(item, "p")).alias("summary"),
        )

    return let(_find_first_element(_find_first_element(item, "h2"), "a"), build_article)


def listed_articles(page: Column) -> Column:
    """Extract the `title`, `link` and `summary` of each list item in page order. Missing fields are null."""

    def find_list_items(tokens: Column) -> Column:
        return markup.elements(
            tokens, lambda token: token["is_listed"] & (token["name"] == "li")
        )

    return transform(let(_tokenize(page), find_list_items), _parse_article)
