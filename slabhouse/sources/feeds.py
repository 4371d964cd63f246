"""Parse RSS 2.0 news feeds.

Spark's XML parser is only used to check well-formedness. It is unsuitable for extraction because it matches names
case-insensitively, keeps the last repeated child and leaves nested tags in text. External resources are never resolved.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    from_xml,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    transform,
    when,
    zip_with,
)

from slabhouse.functions import markup
from slabhouse.functions.clock import parse_mail_time
from slabhouse.functions.markup import extract_all_matches
from slabhouse.functions.text import trimmed, strip_bom
from slabhouse.functions.values import let
from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.sources import responses

_TEXT_FIELDS = ("title", "link", "description")
FEED_ITEMS_SCHEMA = "array<struct<title: string, link: string, description: string, published_utc: timestamp_ntz>>"

_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_QUOTED = r""" "[^"]*+"|'[^']*+' """.strip()
_ATTRIBUTES = rf"""(?:[^>"']++|{_QUOTED})*+"""
_DOCTYPE = rf"""<!DOCTYPE(?:[^>\["']++|{_QUOTED}|\[(?:{_COMMENT_OR_PI}|{_QUOTED}|[^\]])*+\])*+>"""
# Group 1 captures the tag name and group 2 the trailing text.
_TOKEN = rf"(?s)(?:<(/?[^\s/>!?]++){_ATTRIBUTES}>|{_CDATA}|{_COMMENT_OR_PI}|{_DOCTYPE})([^<]*+)"
# Spark's parser stops at the root's end tag. Only comments and processing instructions may follow it.
_ROOT = rf"<([^\s/>]++){_ATTRIBUTES}(?:(?<=/)>|>(?:[^<]++|{_CDATA}|{_COMMENT_OR_PI}|<(?!/\1\s*>))*+</\1\s*>)"
_COMPLETE_DOCUMENT = (
    rf"(?s)\A(?:\s++|{_COMMENT_OR_PI}|{_DOCTYPE})*+{_ROOT}(?:\s++|{_COMMENT_OR_PI})*+\z"
)

_ENTITY_DECLARATION = (
    r"""(?s)<!ENTITY\s+((?!(?:amp|lt|gt|quot|apos)\s)[\p{L}\d_.:-]+)\s+(["'])(.*?)\2"""
)
# Guard against entity expansion attacks. Entities beyond these limits stay unexpanded, making the feed malformed.
_MAX_ENTITY_DEPTH = 8
_MAX_EXPANDED_BYTES = 2 << 20


def _expand_entity(document: Column, declaration: Column) -> Column:
    name, value = (
        regexp_extract(declaration, _ENTITY_DECLARATION, group) for group in (1, 3)
    )
    reference = format_string("&%s;", name)
    ref_count = (
        octet_length(document) - octet_length(replace(document, reference))
    ) / octet_length(reference)
    within_limit = (
        octet_length(document) + ref_count * octet_length(value) <= _MAX_EXPANDED_BYTES
    )
    pattern = format_string(
        rf"(?s)\G((?:[^<&]++|{_CDATA}|{_COMMENT_OR_PI}|(?!\Q%1$s\E).)*+)\Q%1$s\E",
        reference,
    )
    replacement = concat(lit("$1"), regexp_replace(value, r"[\\$\d]", r"\\$0"))
    return when(
        (ref_count > 0) & within_limit, regexp_replace(document, pattern, replacement)
    ).otherwise(document)


def _normalize_document(body: Column) -> Column:
    """Normalize line endings as XML requires and expand the entities declared in the document."""

    def expand_entities(document: Column) -> Column:
        declarations = extract_all_matches(
            regexp_extract(
                document, rf"(?s)\A(?:\s++|{_COMMENT_OR_PI})*+({_DOCTYPE})", 1
            ),
            _ENTITY_DECLARATION,
        )
        return aggregate(
            flatten(array_repeat(declarations, _MAX_ENTITY_DEPTH)),
            document,
            _expand_entity,
        )

    text = strip_bom(body)
    return let(
        when(body.contains("\r"), regexp_replace(text, "\r\n?", "\n")).otherwise(text),
        expand_entities,
    )


def _is_self_closing(token: Column) -> Column:
    return token["raw"].contains("/>") & token["raw"].rlike(
        rf"\A<(?![!?]){_ATTRIBUTES}(?<=/)>"
    )


def _advance(depth: Column, token: Column) -> Column:
    def build_step(level: Column, next_depth: Column) -> Column:
        return struct(next_depth.alias("state"), level.alias("number"))

    return (
        when(token["name"].startswith("/"), build_step(depth - 1, depth - 1))
        .when((token["name"] == "") | _is_self_closing(token), build_step(depth, depth))
        .otherwise(build_step(depth, depth + 1))
    )


def _tokenize(document: Column) -> Column:
    def with_levels(tags: Column) -> Column:
        return zip_with(
            tags,
            markup.scan(tags, lit(0), _advance),
            lambda tag, level: tag.withField("level", level),
        )

    raw_tokens, tag_names = (
        extract_all_matches(document, _TOKEN, group) for group in (0, 1)
    )
    return let(
        arrays_zip(raw_tokens.alias("raw"), tag_names.alias("name")), with_levels
    )


def _extract_text(element: Column) -> Column:
    """Extract all character data from an element and its descendants."""

    def extract_token_text(token: Column, index: Column) -> Column:
        raw_token = token["raw"]
        cdata = when(
            raw_token.startswith("<!["),
            regexp_extract(raw_token, r"(?s)\A<!\[CDATA\[(.*?)\]\]>", 1),
        )
        text = concat_ws(
            "",
            cdata,
            markup.decode_entities(
                regexp_extract(raw_token, _TOKEN, 2), markup.XML_ENTITIES
            ),
        )
        return when((index > 0) | ~_is_self_closing(token), text)

    return trimmed(array_join(transform(element, extract_token_text), ""))


def _parse_item(tokens: Column) -> Column:
    def extract_child_text(tag_name: Column) -> Column:
        level = tokens[0]["level"] + 1
        return _extract_text(
            markup.first_element(
                tokens,
                lambda token: (token["name"] == tag_name) & (token["level"] == level),
            )
        )

    def build_item(texts: Column) -> Column:
        published_utc = let(texts[len(_TEXT_FIELDS)], parse_mail_time).alias(
            "published_utc"
        )
        return struct(
            *(texts[index].alias(name) for index, name in enumerate(_TEXT_FIELDS)),
            published_utc,
        )

    return let(
        transform(lit([*_TEXT_FIELDS, "pubDate"]), extract_child_text), build_item
    )


def _items(document: Column) -> Column:
    """Parse every `item` element in a document, or return null if the document is malformed."""
    parsed = from_xml(
        document, "unread string, fault string", {"columnNameOfCorruptRecord": "fault"}
    )
    items = let(
        _tokenize(document),
        lambda tokens: markup.elements(tokens, lambda token: token["name"] == "item"),
    )
    return when(
        document.rlike(_COMPLETE_DOCUMENT) & parsed["fault"].isNull(),
        transform(items, _parse_item).cast(FEED_ITEMS_SCHEMA),
    )


@cache
def _build_parsers() -> tuple[Column, Column]:
    """Build the `document` and `items` expressions. Cached, as building them is slower than running a small batch."""
    return _normalize_document(col("body")), _items(col("document"))


def parse_feeds(fetches_df: DataFrame) -> DataFrame:
    """Return one row per feed fetch, with its `outcome` and `items`. Missing item fields are null."""
    document_expr, items_expr = _build_parsers()
    feeds_df = with_pushdown_barrier(
        with_pushdown_barrier(
            responses.filter_fetches_by_kind(fetches_df, "news_feed"),
            document=document_expr,
        ),
        items=items_expr,
    )
    outcome = responses.outcome(
        malformed=col("items").isNull(), empty=array_size("items") == 0
    )
    return feeds_df.select(*responses.FETCH_ORDER, outcome, "items")


def items(feeds_df: DataFrame) -> DataFrame:
    """Explode accepted feeds into one row per item, with `item_no`, the text fields and `published_utc`."""
    return responses.explode_accepted_fetches(feeds_df, "items", "item_no")
