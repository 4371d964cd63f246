"""Edge-case tests for business rules, with hand-calculated expected results."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from slabhouse.plans import news, production
from slabhouse.queries.catalog import QUERIES
from tests.support import (
    day,
    make_feed_body,
    make_feed_item,
    make_fetch_row,
    create_df,
    make_list_item,
    make_power_body,
    price_lines,
    collect_sorted_rows,
    make_section_body,
)


@pytest.fixture
def run(spark, source):
    return lambda name, **tables: QUERIES[name](spark, source.put(**tables).folder)


def test_repeated_dst_hours_stay_separate_until_deduplicated_by_key(run):
    body = make_power_body(
        ("2024-10-27T02:15:00+02:00", 1),
        ("2024-10-27T02:15:00+01:00", 2),
        ("2024-10-27T03:00:00Z", 3),
    )
    assert collect_sorted_rows(
        run("power_price_hourly", web_fetches=[make_fetch_row(1, "power_price", body)]),
        "time_key",
        "price",
    ) == [
        ("2024-10-27:02-00", 1.0),
        ("2024-10-27:02-00", 2.0),
        ("2024-10-27:03-00", None),
        ("2024-10-27:04-00", 3.0),
    ]
    assert collect_sorted_rows(run("power_price_job"), "time_key", "price")[0] == (
        "2024-10-27:02-00",
        2.0,
    )
    assert collect_sorted_rows(run("price_history_append"), "raw_line") == [
        ("27.10.2024;02:00;CET;03:00;CET;1,00",),
        ("27.10.2024;04:00;CET;05:00;CET;3,00",),
    ]


def test_append_skips_existing_hour_even_if_stored_line_is_malformed(run):
    body = make_power_body(
        ("2025-02-05T22:00:00+01:00", 1), ("2025-02-05T23:00:00+01:00", -0.004)
    )
    existing_lines = [(1, 1, "05.02.2025;22:00")]
    appended_df = run(
        "price_history_append",
        web_fetches=[make_fetch_row(1, "power_price", body)],
        price_history=existing_lines,
    )
    assert collect_sorted_rows(appended_df, "raw_line") == [
        ("05.02.2025;23:00;CET;00:00;CET;0,00",)
    ]


def test_reconciliation_tolerance_is_inclusive(run):
    body = make_power_body(
        *(
            (f"2025-03-01T0{hour}:00:00+01:00", price)
            for hour, price in enumerate((8.345, 8.3451, 1))
        )
    )
    tables = {
        "web_fetches": [make_fetch_row(1, "power_price", body)],
        "price_history": price_lines({1: [8.34, 8.34]}),
    }
    statuses = collect_sorted_rows(
        run("price_feed_reconciliation", **tables), "time_key", "status"
    )
    assert [status for _, status in statuses] == ["equal", "different", "missing"]


def test_price_on_iqr_fence_is_not_an_outlier(run):
    # In double precision, 0.3 + 1.5 * (0.3 - 0.2) is slightly less than 0.45.
    lines = price_lines({1: [0.04, 0.2, 0.25, 0.3, 0.45], 2: [7.7] * 3})
    assert collect_sorted_rows(
        run("price_outliers", price_history=lines), "price", "side", "fence"
    ) == [(0.04, "low", 0.05)]
    assert collect_sorted_rows(
        run("price_boxplot"), "whisker_low", "whisker_high", "outliers"
    ) == [(0.2, 0.45, 1), (7.7, 7.7, 0)]


def test_constant_series_has_zero_stddev_and_null_autocorrelation(run):
    stats_df = run(
        "price_exploration_job", price_history=price_lines({1: [0.1] * 3, 2: [5.0]})
    )
    assert collect_sorted_rows(stats_df, "market_id", "mean_price", "std_price") == [
        (1, 0.1, 0.0),
        (2, 5.0, None),
    ]
    assert (
        collect_sorted_rows(run("price_autocorrelation"), "autocorrelation")
        == [(None,)] * 4
    )


def test_price_frames_require_series_longer_than_frame(run):
    frames_df = run(
        "price_frames", price_history=price_lines({1: range(360), 2: range(361)})
    )
    ((market_id, inputs, targets),) = collect_sorted_rows(
        frames_df, "market_id", "inputs", "targets"
    )
    assert (market_id, inputs + targets) == (2, [price / 360 for price in range(360)])


def test_purchases_are_rounded_up_but_consumption_is_not(run):
    tables = {
        "customer_orders": [(1, 1, 1, "2025-04-01", 1, "2025-04-30")],
        "order_positions": [
            (1, 1, 1, 100, 1, 1),
            (2, 2, 1, 3, 1, 1),
            (3, 3, 1, -20, 1, 1),
        ],
        "product_materials": [(1, 1, 5, "0.07", "2025-04-30")],
    }
    assert collect_sorted_rows(
        run("purchase_order_creation", **tables), "position_id", "quantity"
    ) == [(1, 7), (2, 1), (3, -1)]
    assert collect_sorted_rows(run("material_outflow")) == [
        (5, day("2025-04-30"), 3, Decimal("5.81"))
    ]


def test_maintenance_counts_reported_hours_across_months(spark):
    start_times = (
        "2025-01-31 23:00",
        "2025-01-31 23:30",
        "2025-02-01 07:00",
        "2025-04-01 00:00",
        "2025-04-01 01:00",
    )
    reports = [
        (-i, 1, start_time, 1.0, None, 1, 80 + i, 5.0)
        for i, start_time in enumerate(start_times)
    ]
    hours_df = production.operating_hours(
        create_df(spark, "production_orders", reports), maintenance=(2, 3)
    )
    assert collect_sorted_rows(
        hours_df, "operating_hours", "load_pct", "scrap_qty"
    ) == [
        (1, 80, None),
        (2, 0, 0.0),
        (3, 0, 0.0),
        (4, 84, None),
    ]


def classify_news(spark, texts, rules=news.DEFAULT_RULES):
    text_col = col("text")
    items_df = create_df(spark, "text string", [(text,) for text in texts])
    return news.with_sentiment(
        news.with_category(items_df, text_col, rules), text_col, rules
    )


def test_mean_score_at_sentiment_threshold_is_neutral(spark):
    expected = [
        ("GUT-schwach", 2, "neutral"),
        ("gut2gut schlecht", 3, "positiv"),
        ("guter İgut", 0, "neutral"),
        ("knapp knapp knapp", 3, "neutral"),
        ("knapp teuer", 2, "negativ"),
        ("leicht leicht leicht", 3, "neutral"),
    ]
    assert (
        collect_sorted_rows(
            classify_news(spark, [text for text, *_ in expected]),
            "text",
            "hits",
            "sentiment",
        )
        == expected
    )


def test_category_follows_keyword_priority_not_text_order(spark):
    expected = [
        ("EXPORT von Edelstahl", "Stahl"),
        ("Zoelle, Zo\N{COMBINING DIAERESIS}lle", None),
        ("ZÖLLE", "Zölle"),
    ]
    assert (
        collect_sorted_rows(
            classify_news(spark, [text for text, _ in expected]), "text", "keyword"
        )
        == expected
    )


def test_large_and_small_lexicons_produce_same_sentiment(spark):
    texts = [
        "GUT-schwach",
        "gut2gut schlecht",
        "knapp teuer",
        "knapp teuer",
        "knapp knapp knapp",
        "nichts",
        "",
        None,
    ]
    padded_rules = news.NewsRules(
        word_scores={**{f"wört{i}": 1 for i in range(30_000)}, **news.WORD_SCORES}
    )
    large_lexicon_df = classify_news(spark, texts, padded_rules)
    small_lexicon_df = classify_news(spark, texts)
    assert large_lexicon_df.dtypes == small_lexicon_df.dtypes
    assert collect_sorted_rows(large_lexicon_df) == collect_sorted_rows(
        small_lexicon_df
    )


def test_news_rules_are_configurable_and_apply_to_full_text(spark):
    text = "word " * 50_000 + "Coal is great"
    rules = news.NewsRules(
        categories={"Fuel": ["coal"]}, word_scores={"Great": 1, "poor": -0.25}
    )
    assert collect_sorted_rows(
        classify_news(spark, [text], rules), "category", "polarity"
    ) == [("Fuel", 1.0)]
    empty_rules = news.NewsRules(categories={}, word_scores={})
    assert collect_sorted_rows(
        classify_news(spark, [text], empty_rules), "category", "polarity"
    ) == [("Sonstiges", 0.0)]


def test_drops_feed_with_missing_field_or_undated_relevant_item(run):
    feed_bodies = (
        make_feed_body(
            make_feed_item("kept"),
            make_feed_item("irrelevant", title="Sport", published=None),
        ),
        make_feed_body(
            make_feed_item("lost"), make_feed_item("undated", published="soon")
        ),
        make_feed_body(make_feed_item("lost too"), make_feed_item(None, title="Sport")),
    )
    articles_df = run(
        "feed_news_load",
        web_fetches=[
            make_fetch_row(i, "news_feed", body) for i, body in enumerate(feed_bodies)
        ],
    )
    assert collect_sorted_rows(articles_df, "link", "time_key") == [
        ("kept", "2025-02-05:07-00")
    ]


def test_link_in_both_sources_merges_page_title_with_feed_fields(run):
    page_fetch = make_fetch_row(
        2,
        "news_section",
        make_section_body(make_list_item("l", "Seite", "1. Mai 2025 | schlecht")),
        "2025-05-02",
    )
    feed_fetch = make_fetch_row(
        1, "news_feed", make_feed_body(make_feed_item("l", "Export gut")), "2025-02-06"
    )
    assert collect_sorted_rows(
        run("news_job", web_fetches=[page_fetch, feed_fetch])
    ) == [("l", "Seite", "Text", "Außenhandelspolitik", "positiv", "2025-02-05:07-00")]
