"""News article filtering, categorisation and sentiment scoring."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    exists,
    explode,
    get,
    lit,
    max_by,
    min_by,
    struct,
    transform,
    try_divide,
    when,
)

from slabhouse.functions import clock, text
from slabhouse.functions.numbers import zero_if_null
from slabhouse.operators.keyed import keep_last
from slabhouse.operators.lexicon import with_word_scores
from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.plans import steel_prices
from slabhouse.scratch import materialize
from slabhouse.sources import responses

# Keywords that identify a feed item as economic news.
ECONOMIC_KEYWORDS = (
    "Wirtschaft",
    "Industrie",
    "Stahl",
    "Energiepreise",
    "Rohstoffe",
    "Infrastruktur",
    "Export",
    "Import",
    "Zölle",
    "Inflation",
    "Arbeitsmarkt",
    "Konjunktur",
    "BIP",
    "Stahlindustrie",
    "Auftragslage",
    "Aufschwung",
    "Rezession",
    "Wirtschaftswachstum",
)
# Policy categories and their keywords, in order of precedence, followed by the fallback category.
CATEGORIES = {
    "Wirtschafts- und Handelspolitik": ("Wirtschaft", "Industrie", "Stahl"),
    "Energie- und Klimapolitik": ("Energiepreise", "Rohstoffe"),
    "Verkehrs- und Infrastrukturpolitik": ("Infrastruktur",),
    "Außenhandelspolitik": ("Export", "Import", "Zölle"),
}
OTHER_CATEGORY = "Sonstiges"
# Sentiment lexicon (word polarity from -1 to 1), followed by the three sentiment labels.
WORD_SCORES = {
    "gut": 0.7,
    "stark": 0.5,
    "stabil": 0.3,
    "leicht": 0.1,
    "knapp": -0.1,
    "teuer": -0.3,
    "schwach": -0.5,
    "schlecht": -0.7,
}
POSITIVE = "positiv"
NEUTRAL = "neutral"
NEGATIVE = "negativ"


@dataclass(frozen=True)
class NewsRules:
    """Configuration for article filtering, categorisation and sentiment scoring.

    Attributes:
        keywords: A feed item is kept if it contains any of these.
        categories: Keywords per category. The first listed keyword that matches determines the category.
        word_scores: The polarity of whole words, from -1 to 1.
        neutral_up_to: Maximum absolute mean polarity for an article to be classified as neutral.
    """

    keywords: Sequence[str] = ECONOMIC_KEYWORDS
    categories: Mapping[str, Sequence[str]] = field(default_factory=lambda: CATEGORIES)
    word_scores: Mapping[str, float] = field(default_factory=lambda: WORD_SCORES)
    neutral_up_to: float = 0.1

    @classmethod
    def from_file(cls, path: str) -> "NewsRules":
        """Load rules from a TOML file, using defaults for omitted attributes."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


DEFAULT_RULES = NewsRules()


def full_text(title: Column | str, body: Column | str) -> Column:
    """Concatenate the title and body with a space for rule matching, treating nulls as empty strings."""
    return concat(coalesce(title, lit("")), lit(" "), coalesce(body, lit("")))


def _keyword_count(content: Column, rules: NewsRules) -> Column:
    return array_size(text.find_keywords(content, rules.keywords))


def relevant(
    items: DataFrame, content: Column, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to items that match at least one keyword, adding `keyword_count`."""
    return with_pushdown_barrier(
        items, keyword_count=_keyword_count(content, rules)
    ).filter(col("keyword_count") > 0)


def with_category(
    items: DataFrame, content: Column, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Add the highest-precedence matching `keyword` and its `category`."""
    category_by_keyword: dict[str, str] = {}
    for category, keywords in rules.categories.items():
        for keyword in keywords:
            category_by_keyword.setdefault(keyword, category)
    keyword = get(text.find_keywords(content, category_by_keyword), 0)
    category = coalesce(
        text.lookup(col("keyword"), category_by_keyword), lit(OTHER_CATEGORY)
    )
    return items.withColumn("keyword", keyword).withColumn("category", category)


def with_sentiment(
    items: DataFrame, content: Column, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Add the number of lexicon matches (`hits`), their mean score (`polarity`) and the `sentiment` label."""
    scored = with_word_scores(items, content, rules.word_scores)
    # Classify on decimal sums so that a mean exactly at the threshold is neutral.
    total = col("score_total")
    threshold = col("hits") * lit(Decimal(str(rules.neutral_up_to)))
    return scored.withColumns(
        {
            "polarity": zero_if_null(try_divide(total, "hits").cast("double")),
            "sentiment": when(total > threshold, POSITIVE)
            .when(total < -threshold, NEGATIVE)
            .otherwise(NEUTRAL),
        }
    ).drop("score_total")


def publication_key(published: Column) -> Column:
    """Return the time key of the next full hour after publication. A date without a time is treated as midnight."""
    return clock.time_key(clock.next_hour(published.cast("timestamp_ntz"))).alias(
        "time_key"
    )


def screen_feeds(feeds: DataFrame, rules: NewsRules = DEFAULT_RULES) -> DataFrame:
    """Add a `relevant` flag to each item, and mark otherwise OK feeds with an invalid item as 'incomplete'.

    An item is invalid if it has no title, description or link, or if it is relevant but has no publication time.
    """

    def flag_relevance(item: Column) -> Column:
        return item.withField(
            "relevant",
            _keyword_count(full_text(item.title, item.description), rules) > 0,
        )

    def is_invalid(item: Column) -> Column:
        is_missing_text = (
            item.title.isNull() | item.description.isNull() | item.link.isNull()
        )
        return is_missing_text | (item.relevant & item.published_utc.isNull())

    screened = with_pushdown_barrier(
        feeds.withColumnRenamed("items", "_items"),
        items=transform("_items", flag_relevance),
    )
    is_incomplete = (col("outcome") == responses.OK) & exists("items", is_invalid)
    outcome = when(is_incomplete, "incomplete").otherwise(col("outcome"))
    return screened.withColumn("outcome", outcome).drop("_items")


def _to_article_observations(
    items: DataFrame, summary_column: str, published_column: str
) -> DataFrame:
    observation_order = struct(*responses.FETCH_ORDER, "item_no")
    return items.select(
        "link",
        "title",
        col(summary_column).alias("summary"),
        publication_key(col(published_column)),
        observation_order.alias("first_seen"),
        observation_order.alias("last_seen"),
    )


def _deduplicate_and_classify(observations: DataFrame, rules: NewsRules) -> DataFrame:
    """Deduplicate by link, then classify. Articles repeat across polls, so only the latest text is classified."""
    observations = observations.withColumn("last_title", col("title"))
    latest = keep_last(
        observations, ["link"], ["last_seen"], from_first=["title", "first_seen"]
    )
    content = full_text("last_title", "summary")
    return with_sentiment(with_category(latest, content, rules), content, rules).select(
        "link",
        "title",
        "summary",
        "category",
        "sentiment",
        "time_key",
        "first_seen",
        "last_seen",
    )


def build_feed_articles(
    screened_items: DataFrame, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Build one article per relevant link, taking the title from its first item and the rest from its latest."""
    return _deduplicate_and_classify(
        _to_article_observations(
            screened_items.filter("relevant"), "description", "published_utc"
        ),
        rules,
    )


def build_section_articles(
    items: DataFrame, rules: NewsRules = DEFAULT_RULES
) -> DataFrame:
    """Build articles from dated section page items, as in `build_feed_articles`. Trade sites need no keyword filter."""
    return _deduplicate_and_classify(
        _to_article_observations(
            items.dropna(subset="published_on"), "summary", "published_on"
        ),
        rules,
    )


def merge_by_sighting(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge stored and incoming articles on `link`, resolving conflicts by fetch order rather than load order."""
    first_seen_columns = ("title", "first_seen")
    aggregations = (
        (
            min_by(name, "first_seen")
            if name in first_seen_columns
            else max_by(name, "last_seen")
        ).alias(name)
        for name in stored.columns
        if name != "link"
    )
    return stored.unionByName(arrived).groupBy("link").agg(*aggregations)


def build_market_context(articles: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Join daily sentiment counts per category with the steel price as of that day and one week earlier."""
    news_date = col("news_date")
    sentiment = col("sentiment")
    daily_sentiment = materialize(
        articles.groupBy(
            clock.time_key_to_date(col("time_key")).alias("news_date"), "category"
        ).agg(
            count("*").alias("articles"),
            count_if(sentiment == POSITIVE).alias("positive"),
            count_if(sentiment == NEGATIVE).alias("negative"),
        )
    )
    lookup_dates = daily_sentiment.select(
        explode(array(news_date, date_sub(news_date, 7))).alias("day")
    )
    as_of_prices = steel_prices.get_prices_as_of(market_prices, lookup_dates)
    same_day_prices = as_of_prices.select(
        col("day").alias("news_date"), col("price").alias("steel_price")
    )
    prior_week_prices = as_of_prices.select(
        date_add("day", 7).alias("news_date"), col("price").alias("price_week_before")
    )
    return (
        daily_sentiment.join(same_day_prices, "news_date", "left")
        .join(prior_week_prices, "news_date", "left")
        .withColumn("week_change", try_divide("steel_price", "price_week_before") - 1)
    )
