"""Parser tests using synthetic files and responses, many of them deliberately corrupted."""

import json
import os
from contextlib import suppress
from datetime import UTC
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from slabhouse.sources import (
    feeds,
    power_json,
    price_files,
    responses,
    section_pages,
    steel_pages,
)
from slabhouse.sources.article_lists import listed_articles
from slabhouse.sources.order_files import read_order_files, write_order_files
from slabhouse.sources.tables import SourceTables
from tests.support import (
    day,
    evaluate_expression,
    make_feed_body,
    make_feed_item,
    make_fetch_row,
    create_df,
    make_list_item,
    make_power_body,
    collect_sorted_rows,
    make_section_body,
    steel_body,
    time,
)


def fetches(spark, kind, bodies, *extra_rows):
    return create_df(
        spark,
        "web_fetches",
        [
            *(
                make_fetch_row(fetch_id, kind, body)
                for fetch_id, body in enumerate(bodies)
            ),
            *extra_rows,
        ],
    )


def collect_outcomes(parsed_df):
    return [
        outcome for _, outcome in collect_sorted_rows(parsed_df, "fetch_id", "outcome")
    ]


@pytest.fixture
def landed(spark, data_root):
    return SourceTables(spark, str(data_root / "sf0.01"))["web_fetches"]


def collect_successful_bodies(fetches_df, kind):
    return collect_sorted_rows(
        fetches_df.filter(
            f"kind = '{kind}' AND http_status = 200 AND body IS NOT NULL"
        ),
        "fetch_id",
        "body",
    )


def assert_matches_python_xml_parser(fetches_df):
    fields = ("title", "link", "description")
    expected = []
    for fetch_id, body in collect_successful_bodies(fetches_df, "news_feed"):
        with suppress(ElementTree.ParseError):
            for item_no, item in enumerate(
                ElementTree.fromstring(body).iter("item"), start=1
            ):
                children = map(item.find, fields)
                texts = (
                    None if child is None else "".join(child.itertext()).strip()
                    for child in children
                )
                expected.append((fetch_id, item_no, *texts))
    assert (
        collect_sorted_rows(
            feeds.items(feeds.parse_feeds(fetches_df)), "fetch_id", "item_no", *fields
        )
        == expected
        != []
    )


def test_feed_items_match_python_xml_parser(landed):
    assert_matches_python_xml_parser(landed)


def make_feed_with_entities(declarations, *items):
    return make_feed_body(*items).replace(
        "<rss", f"<!DOCTYPE rss [{declarations}]><rss"
    )


def test_edge_case_feeds_match_python_xml_parser(spark, tmp_path):
    (tmp_path / "private.txt").write_text("never to be read")
    billion_laughs = '<!ENTITY e0 "ha">' + "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10)
    )
    bodies = [
        make_feed_body(
            make_feed_item(
                description='Sport <a href="/wirtschaft?a>b">heute</a> a<br/>b<!-- c --><?d e?> 1 > 0'
            )
        ),
        make_feed_body(
            "<item><TITLE>loud</TITLE><pubdate>x</pubdate><title/>tail<link>a</link><link>b</link></item>"
        ),
        f"<rss>{make_feed_item('outside')}<channel><extra>{make_feed_item('deep')}</extra>text</channel></rss>",
        make_feed_body(
            "<item><item><title>inner</title></item><title>outer</title></item>",
            make_feed_item("next"),
        ),
        make_feed_body(
            "<item><g><g></g><title>deep</title></g><title\n>a<title>b</title>c</title\n></item>"
        ),
        make_feed_body(
            make_feed_item(
                "&#x1F4C8;&#150;&amp;lt;",
                "a\r\nb\rc",
                "<![CDATA[&amp;<item>]]><![CDATA[]]>&quot;",
            )
        ),
        f"<feed>{make_feed_item()}<!-- {make_feed_item()} --></feed>",
        make_feed_item("root"),
        make_feed_with_entities(
            '<!ENTITY s "St&#228;hle $1"><!ENTITY t "2 &s;">',
            make_feed_item("<![CDATA[&s;]]>", "&t; &s;"),
        ),
        make_feed_with_entities(
            f"<!ENTITY whole '{make_feed_item()}'>", "&whole;&whole;"
        ),
        make_feed_with_entities(
            f'<!ENTITY leak SYSTEM "{(tmp_path / "private.txt").as_uri()}">',
            make_feed_item("&leak;"),
        ),
        make_feed_with_entities(billion_laughs, make_feed_item("&e10;")),
        *(
            make_feed_body(make_feed_item(invalid_xml))
            for invalid_xml in (
                "&nbsp;",
                "<a></b>",
                "&#0;",
                '<a b="1" b="2"/>',
                "<a b=1/>",
                "]]>",
            )
        ),
    ]
    assert_matches_python_xml_parser(fetches(spark, "news_feed", bodies))


def test_readings_match_python_json_parser(landed):
    market_fetches_df = landed.dropna(subset="market_id")
    expected = []
    for fetch_id, body in collect_successful_bodies(market_fetches_df, "power_price"):
        with suppress(json.JSONDecodeError):
            for reading_no, element in enumerate(
                json.loads(body).get("data") or (), start=1
            ):
                with suppress(TypeError, ValueError):
                    timestamp, value = time(element.get("date")), element.get("value")
                    price = value if type(value) in (int, float) else None
                    if timestamp.tzinfo:
                        expected.append(
                            (
                                fetch_id,
                                reading_no,
                                timestamp.astimezone(UTC).replace(tzinfo=None),
                                price,
                            )
                        )
    readings_df = power_json.readings(power_json.parse_responses(market_fetches_df))
    assert (
        collect_sorted_rows(readings_df, "fetch_id", "reading_no", "time_utc", "price")
        == expected
        != []
    )


def test_order_files_are_read_by_column_position_in_file_order(spark, tmp_path):
    (tmp_path / "2.csv").write_text(
        "id,customer,ordered,total,due\n7,1,someday,x,2025-01-09\n8,1\n"
    )
    (tmp_path / "1.csv").write_text(
        "Auftrag,Kunde,Datum,Summe,Termin\r\n7,2,2025-01-02,5000.50,2025-01-25\r\n"
    )
    assert collect_sorted_rows(
        read_order_files(spark, "customer_orders", str(tmp_path))
    ) == [
        (1, 7, 2, day("2025-01-02"), Decimal("5000.50"), day("2025-01-25")),
        (2, 7, 1, None, None, day("2025-01-09")),
        (3, 8, 1, None, None, None),
    ]


def test_order_line_numbers_continue_across_folders(spark, tmp_path):
    for month in (1, 2):
        (tmp_path / f"2025-0{month}").mkdir()
        (tmp_path / f"2025-0{month}/orders.csv").write_text(
            f"a,b,c,d,e\n7,{month},2025-01-02,5.00,2025-01-25\n"
        )
    orders_df = read_order_files(spark, "customer_orders", f"{tmp_path}/*/orders.csv")
    assert collect_sorted_rows(orders_df, "line_no", "customer_id") == [(1, 1), (2, 2)]


def test_order_files_round_trip(spark, tmp_path):
    rows = [
        (1, 5, 1, -3, Decimal("-0.10"), 9),
        (2, None, None, None, None, None),
        (3, 5, 2, 0, None, 9),
    ]
    write_order_files(
        create_df(spark, "order_positions", rows[::-1]), str(tmp_path / "out")
    )
    assert (
        collect_sorted_rows(
            read_order_files(spark, "order_positions", str(tmp_path / "out"))
        )
        == rows
    )


def test_classify_lines_assigns_first_matching_status(spark):
    expected_statuses = {
        "31.03.2024;02:00;CET;03:00;CET;-1.234,5": "ok",
        '29.02.2024;23:59;"x;y;z;7': "ok",
        "05.02.2025;07:00;;08:00;CET;0,10": "incomplete",
        "": "blank",
        "Datum": "header",
        " ": "field_count",
        "05.02.2025;07:00;CET;08:00;CET;1,00;": "field_count",
        "29.02.2025;07:00;CET;08:00;CET;": "bad_time",
        "5.2.2025;07:00;CET;08:00;CET;1,00": "bad_time",
        "05.02.2025;24:00;CET;01:00;CET;1,00": "bad_time",
        "05.02.2025;07:00:00;CET;08:00;CET;1,00": "bad_time",
        "05.02.2025;07:00;;;;": "missing_price",
        "05.02.2025;07:00;CET;08:00;CET;12.40": "bad_price",
        "05.02.2025;07:00;CET;08:00;CET;12,": "bad_price",
        "05.02.2025;07:00;CET;08:00;CET;12,40 ": "bad_price",
        "05.02.2025;07:00;CET;08:00;CET;12,40\n": "bad_price",
        "05.02.2025;07:00;CET;08:00;CET;nan": "bad_price",
    }
    lines_df = create_df(
        spark,
        "price_history",
        [(line_no, 1, line) for line_no, line in enumerate(expected_statuses)],
    )
    assert (
        dict(
            collect_sorted_rows(
                price_files.classify_lines(lines_df), "raw_line", "status"
            )
        )
        == expected_statuses
    )
    assert collect_sorted_rows(price_files.points(lines_df)) == [
        (0, 1, time("2024-03-31 02:00"), -1234.5),
        (1, 1, time("2024-02-29 23:59"), 7.0),
        (2, 1, time("2025-02-05 07:00"), 0.1),
    ]


def test_price_files_round_trip(spark, tmp_path):
    rows = [
        (1, 4, price_files.HEADER),
        (2, 4, ""),
        (3, 4, "05.02.2025;07:00;CET;08:00;CET;12,40"),
    ]
    price_files.write_price_files(
        create_df(spark, "price_history", [*rows[::-1], (1, 5, "x")]),
        str(tmp_path / "out"),
    )
    assert (
        collect_sorted_rows(
            price_files.read_price_file(spark, str(tmp_path / "out/market_id=4"), 4)
        )
        == rows
    )


def test_response_files_are_read_as_fetch_rows(spark, tmp_path):
    page_path = tmp_path / "page.html"
    page_path.write_bytes(steel_body('[{"value": 812.5}]').encode() + b"\xff")
    os.utime(page_path, (86400, 86400))
    parsed_df = steel_pages.parse_pages(
        responses.read_response_files(spark, str(tmp_path), "steel_price")
    )
    assert collect_sorted_rows(parsed_df, "fetched_at", "price") == [
        (time("1970-01-02"), 812.5)
    ]


def test_invalid_reading_does_not_affect_other_readings(spark):
    timestamp = "2024-10-27T02:00:00+01:00"
    body = json.dumps(
        {
            "data": [
                5,
                None,
                {"date": timestamp, "value": "7"},
                {"value": 1},
                {"date": timestamp, "value": 2},
            ]
        }
    )
    readings_df = power_json.readings(
        power_json.parse_responses(fetches(spark, "power_price", [body]))
    )
    assert collect_sorted_rows(readings_df, "reading_no", "time_utc", "price") == [
        (3, time("2024-10-27 01:00"), None),
        (5, time("2024-10-27 01:00"), 2.0),
    ]


def test_invalid_power_responses_report_failure_reason(spark):
    valid_body = make_power_body(("2025-02-05T07:15:00Z", 1.5))
    bodies = [
        valid_body,
        None,
        valid_body[:-2],
        valid_body + "<!-- proxy -->",
        '{"data": null}',
        '{"data": {}}',
        f"[{valid_body}]",
    ]
    extra_rows = (
        make_fetch_row(7, "power_price", valid_body, status=503),
        make_fetch_row(8, "power_price", valid_body, market_id=None),
    )
    parsed_df = power_json.parse_responses(
        fetches(
            spark,
            "power_price",
            bodies,
            *extra_rows,
            make_fetch_row(9, "news_feed", valid_body),
        )
    )
    assert collect_outcomes(parsed_df) == [
        "ok",
        "failed",
        *["invalid_json"] * 2,
        *["empty"] * 3,
        "failed",
        "no_market",
    ]
    assert power_json.readings(parsed_df).count() == 1


def test_duplicate_json_key_is_valid_and_uses_last_value(spark):
    valid_body = '{"unit": "a", "unit": "b", "data": [{"date": "2025-02-05T07:15:00Z", "value": 1, "value": 2.5}]}'
    invalid_bodies = [
        valid_body[:-1],
        valid_body + "]",
        valid_body + ', "more": 1',
        valid_body.replace('"a"', "'a'"),
        valid_body.replace('"a"', "NaN"),
    ]
    parsed_df = power_json.parse_responses(
        fetches(spark, "power_price", [valid_body, *invalid_bodies])
    )
    assert collect_outcomes(parsed_df) == [
        "ok",
        *["invalid_json"] * len(invalid_bodies),
    ]
    assert collect_sorted_rows(power_json.readings(parsed_df), "price") == [(2.5,)]

    page = steel_body('[{"value": 0, "value": 812.5}]')
    assert collect_sorted_rows(
        steel_pages.parse_pages(fetches(spark, "steel_price", [page])), "price"
    ) == [(812.5,)]


def test_json_with_duplicate_keys_and_type_mismatches_is_valid(spark):
    reading_template = '{"date": "2025-02-05T07:15:00Z", "value": %s}'
    elements = ", ".join(
        [
            "7",
            reading_template % "1.25",
            "[]",
            "null",
            reading_template % '{"a": 1, "a": 2}',
            '"text"',
            reading_template % '"3"',
        ]
    )
    bodies = [
        f'{{"unit": 1, "unit": 2, "data": {data}}}' for data in (f"[{elements}]", "5")
    ]
    parsed_df = power_json.parse_responses(fetches(spark, "power_price", bodies))
    assert collect_outcomes(parsed_df) == ["ok", "empty"]
    assert collect_sorted_rows(
        power_json.readings(parsed_df), "reading_no", "price"
    ) == [(2, 1.25), (5, None), (7, None)]

    pages = map(
        steel_body,
        ('[{"value": 0, "value": 812.5}, 7]', '[7, {"value": 0, "value": 1}]'),
    )
    parsed_df = steel_pages.parse_pages(fetches(spark, "steel_price", pages))
    assert collect_sorted_rows(parsed_df, "fetch_id", "outcome", "price") == [
        (0, "ok", 812.5),
        (1, "no_value", None),
    ]


def test_byte_order_mark_is_ignored_in_feeds_and_response_files(spark, tmp_path):
    feed_with_bom = "\N{BYTE ORDER MARK}" + make_feed_body(make_feed_item())
    assert collect_outcomes(
        feeds.parse_feeds(fetches(spark, "news_feed", [feed_with_bom]))
    ) == ["ok"]

    (tmp_path / "prices.json").write_text(
        make_power_body(("2025-02-05T07:15:00Z", 1.5)), encoding="utf-8-sig"
    )
    fetches_df = responses.read_response_files(
        spark, str(tmp_path), "power_price", market_id=1
    )
    assert collect_outcomes(power_json.parse_responses(fetches_df)) == ["ok"]


def test_steel_price_is_parsed_only_from_first_script_assignment(spark):
    quote_json = '[{"value": 812.5, "range": [1, 2]}, {"value": 3}]'
    decoy = 'TEChartsMeta = [{"value": 1}];'
    expected_by_page = {
        steel_body(quote_json): ("ok", 812.5),
        f"<pre>{decoy}</pre><!-- <script>{decoy}</script> --><SCRIPT async>TEChartsMeta\n=\n{quote_json};</SCRIPT >": (
            "ok",
            812.5,
        ),
        f"<script>if (window.TEChartsMeta) draw([1]); var old{decoy}</script>{steel_body(quote_json)}": (
            "ok",
            812.5,
        ),
        f"<script>var a;</script>{decoy}<script></script>": ("no_chart_data", None),
        steel_body(quote_json).replace("TECharts", "teCharts"): ("no_chart_data", None),
        steel_body("[{value: 1}]") + steel_body(quote_json): ("invalid_json", None),
        steel_body(f"{quote_json}, other = [2]"): ("invalid_json", None),
        **dict.fromkeys(
            map(steel_body, ("[]", "[7]", '[{"value": 0.0}]', '[{"value": "9"}]')),
            ("no_value", None),
        ),
    }
    parsed_df = steel_pages.parse_pages(fetches(spark, "steel_price", expected_by_page))
    assert [
        row[1:]
        for row in collect_sorted_rows(parsed_df, "fetch_id", "outcome", "price")
    ] == list(expected_by_page.values())


def test_feed_items_distinguish_missing_from_empty_fields(spark):
    body = make_feed_body(
        make_feed_item(
            " a?x=1&amp;y=&#50; ", "\n Stahl \t", " <![CDATA[<b>A & B</b>]]> &lt;"
        ),
        make_feed_item("", None, "null", "soon"),
        "<item/>",
        '<item><source><title>nested</title></source><link rel="x">b</link></item>',
    )
    items_df = feeds.items(feeds.parse_feeds(fetches(spark, "news_feed", [body])))
    assert collect_sorted_rows(
        items_df, "item_no", "title", "link", "description", "published_utc"
    ) == [
        (1, "Stahl", "a?x=1&y=2", "<b>A & B</b> <", time("2025-02-05 06:15")),
        (2, None, "", "null", None),
        (3, None, None, None, None),
        (4, None, "b", None, None),
    ]


def test_feed_items_are_read_from_all_channels(spark):
    body = make_feed_body(
        make_feed_item("a"),
        "</channel><channel/><channel>",
        make_feed_item("b"),
        make_feed_item("c"),
    )
    items_df = feeds.items(feeds.parse_feeds(fetches(spark, "news_feed", [body])))
    assert collect_sorted_rows(items_df, "item_no", "link") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_entire_feed_must_be_well_formed_xml(spark):
    valid_body = make_feed_body(make_feed_item())
    expected_by_body = {
        valid_body + "\n<!-- cached -->\n": "ok",
        valid_body.replace("<rss", '<!DOCTYPE rss SYSTEM "rss.dtd"><rss'): "ok",
        make_feed_body(
            *[make_feed_item(description="<![CDATA[</rss>]]>")] * 5000
        ): "ok",
        make_feed_body(): "empty",
        valid_body.removesuffix("</rss>"): "malformed",
        valid_body + "junk": "malformed",
        valid_body + valid_body: "malformed",
        valid_body.replace("Stahl", "A & B"): "malformed",
        valid_body.replace("</item>", "</item><open>"): "malformed",
        "": "malformed",
        None: "failed",
    }
    assert collect_outcomes(
        feeds.parse_feeds(fetches(spark, "news_feed", expected_by_body))
    ) == list(expected_by_body.values())


ITEM = make_list_item("a", "Title", "Summary")
ARTICLE = ("Title", "a", "Summary")


@pytest.mark.parametrize(
    "page, articles",
    [
        (
            make_section_body(
                make_list_item(
                    "?a&amp;b", " A &amp; <b> B </b>", "\n1 < 2 <!-- c --> 3<br>4 "
                )
            ),
            [("A &B", "?a&b", "1 < 234")],
        ),
        (
            make_section_body(
                '<li><h2><a href="a">Title</a></h2><ul><li>tag</li></ul><p>Summary</p></li>',
                ITEM,
            ),
            [ARTICLE] * 2,
        ),
        (
            make_section_body(
                "<li><a href=x><img></a><H2><A HREF=a>Title</A></H2><p>Summary<p>More",
                ITEM,
            ),
            [ARTICLE] * 2,
        ),
        (
            make_section_body(
                make_list_item("a", "Title", "Summary<script>var li = '<li>';</script>")
            ),
            [ARTICLE],
        ),
        (make_section_body(f"<div>{ITEM}</div>", f"<!-- {ITEM} -->"), []),
        (f'<ul class="loop-blocks">{ITEM}</ul><ol class="loop-block">{ITEM}</ol>', []),
        (
            make_section_body('<li><h2><a>Title</a><a href="b">B</a></h2></li>'),
            [("Title", None, None)],
        ),
        (make_section_body(ITEM).partition("<p>")[0], [("Title", "a", None)]),
    ],
    ids=[
        "text pieces",
        "nested list",
        "loose markup",
        "script",
        "no children",
        "other lists",
        "missing parts",
        "cut",
    ],
)
def test_listed_articles(spark, page, articles):
    assert evaluate_expression(spark, listed_articles, [page]) == [articles]


def test_articles_are_parsed_after_thousands_of_unmatched_tags(spark):
    page = "<b>" * 15_000 + "</i>" * 15_000 + make_section_body(ITEM)
    assert evaluate_expression(spark, listed_articles, [page]) == [[ARTICLE]]


def test_malformed_item_invalidates_entire_page(spark):
    valid_item = make_list_item("a", "", "<b>Linz, 5. März 2025</b> | a | b")
    bodies = [
        make_section_body(valid_item),
        make_section_body(valid_item, "<li></li>"),
        make_section_body(),
        "<p>moved</p>",
        None,
    ]
    pages_df = section_pages.parse_pages(fetches(spark, "news_section", bodies))
    assert collect_outcomes(pages_df) == ["ok", "broken", "empty", "empty", "failed"]
    assert collect_sorted_rows(
        section_pages.items(pages_df), "fetch_id", "title", "date_text", "published_on"
    ) == [(0, "", "Linz, 5. März 2025", day("2025-03-05"))]
