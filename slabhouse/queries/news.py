"""Queries for news articles from section pages and feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabhouse.jobs.news import load_feed_news, load_news, load_section_news
from slabhouse.operators.keyed import overwrite
from slabhouse.plans import news, steel_prices
from slabhouse.plans.news import DEFAULT_RULES, NewsRules
from slabhouse.queries.dry_run import create_empty_warehouse
from slabhouse.sources import feeds, section_pages, steel_pages
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import NEWS

_ITEM = ("fetch_id", "item_no")


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir)["web_fetches"]


def _read_section_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return section_pages.items(
        section_pages.parse_pages(_read_fetches(spark, data_dir))
    )


def _read_feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.items(feeds.parse_feeds(_read_fetches(spark, data_dir)))


def section_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed article's title, link, summary and date text. Pages with any malformed item are dropped."""
    return _read_section_items(spark, data_dir).select(
        *_ITEM, "title", "link", "summary", "date_text"
    )


def section_item_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listed article's German dateline into a date and time key, flagging failures as rejected."""
    published_on = col("published_on")
    return _read_section_items(spark, data_dir).select(
        *_ITEM,
        "date_text",
        published_on,
        news.publication_key(published_on),
        published_on.isNull().alias("rejected")
    )


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every item from well-formed feeds, with its UTC publication time and time key."""
    published_utc = col("published_utc")
    return _read_feed_items(spark, data_dir).select(
        *_ITEM,
        "title",
        "link",
        "description",
        published_utc,
        news.publication_key(published_utc)
    )


def news_keyword_filter(
    spark: SparkSession, data_dir: str, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Return feed items that match any economic keyword, with the count of distinct keywords matched."""
    relevant = news.relevant(
        _read_feed_items(spark, data_dir), news.full_text("title", "description"), rules
    )
    return relevant.select(*_ITEM, "link", "keyword_count")


def news_category(
    spark: SparkSession, data_dir: str, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Return each feed item's policy category and the keyword that determined it."""
    categorised = news.with_category(
        _read_feed_items(spark, data_dir), news.full_text("title", "description"), rules
    )
    return categorised.select(*_ITEM, "keyword", "category")


def news_sentiment(
    spark: SparkSession, data_dir: str, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Return each feed item's lexicon-based polarity and sentiment label (positive, negative or neutral)."""
    scored = news.with_sentiment(
        _read_feed_items(spark, data_dir), news.full_text("title", "description"), rules
    )
    return scored.select(*_ITEM, "hits", "polarity", "sentiment")


def section_news_load(
    spark: SparkSession, data_dir: str, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Load only section pages and return the news table: one row per link, with date, category and sentiment."""
    warehouse = create_empty_warehouse(spark)
    load_section_news(warehouse, _read_fetches(spark, data_dir), rules)
    return warehouse[NEWS].read()


def feed_news_load(
    spark: SparkSession, data_dir: str, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Load only economic articles from the feeds and return the news table."""
    warehouse = create_empty_warehouse(spark)
    load_feed_news(warehouse, _read_fetches(spark, data_dir), rules)
    return warehouse[NEWS].read()


def news_job(
    spark: SparkSession, data_dir: str, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Run the daily load (section pages first, then feeds) and return the news table."""
    warehouse = create_empty_warehouse(spark)
    load_news(warehouse, _read_fetches(spark, data_dir), rules).raise_failures()
    return warehouse[NEWS].read()


def news_market_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily news sentiment per category, with the steel price and its week-over-week change."""
    fetches = _read_fetches(spark, data_dir)
    section_articles = news.build_section_articles(_read_section_items(spark, data_dir))
    feed_articles = news.build_feed_articles(
        feeds.items(news.screen_feeds(feeds.parse_feeds(fetches)))
    )
    articles = overwrite(section_articles, feed_articles, NEWS.key, NEWS.insert_only)
    return news.build_market_context(
        articles, steel_prices.get_hourly_prices(steel_pages.parse_pages(fetches))
    )
