"""Streaming upsert of polled feed articles into the news table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slabhouse.plans import news
from slabhouse.plans.news import DEFAULT_RULES, NewsRules
from slabhouse.sources import feeds
from slabhouse.sources.tables import read_stream
from slabhouse.streaming.running import AVAILABLE_NOW, Pace, start_stream
from slabhouse.warehouse import FEED_NEWS, Warehouse


def apply_items(
    warehouse: Warehouse, items: DataFrame, rules: NewsRules = DEFAULT_RULES
) -> None:
    """Upsert the batch's articles, resolving conflicts by fetch time so late polls never overwrite newer data."""
    warehouse[FEED_NEWS].upsert(
        news.build_feed_articles(items, rules), resolve=news.merge_by_sighting
    )


def start(
    warehouse: Warehouse,
    inbox: str,
    pace: Pace = AVAILABLE_NOW,
    rules: NewsRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Stream `web_fetches` files from `inbox`, skipping invalid feeds. Files may arrive in any order."""
    fetches = read_stream(warehouse.spark, "web_fetches", inbox, pace.files_per_batch)
    items = feeds.items(news.screen_feeds(feeds.parse_feeds(fetches), rules))
    return start_stream(
        "feed_news", items, warehouse, partial(apply_items, rules=rules), pace
    )
