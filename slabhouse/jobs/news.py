"""News job: loads section pages, then feeds, into one table of categorized and rated articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slabhouse.jobs.steps import JobReport, quarantine_rows, run_concurrently
from slabhouse.plans import news
from slabhouse.plans.news import DEFAULT_RULES, NewsRules
from slabhouse.scratch import materialize
from slabhouse.sources import feeds, responses, section_pages
from slabhouse.warehouse import (
    NEWS,
    SKIPPED_FEEDS,
    SKIPPED_SECTION_PAGES,
    UNDATED_ARTICLES,
    Warehouse,
)


def load_section_news(
    warehouse: Warehouse, fetches: DataFrame, rules: NewsRules = DEFAULT_RULES
) -> JobReport:
    """Upsert articles from section pages. Quarantine unusable pages and items with unparseable dates."""
    pages = materialize(section_pages.parse_pages(fetches))
    items = section_pages.items(pages)
    saved_count, skipped_count, undated_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse[NEWS].upsert(news.build_section_articles(items, rules)).count,
        lambda: quarantine_rows(
            warehouse[SKIPPED_SECTION_PAGES], responses.skipped(pages)
        ),
        lambda: quarantine_rows(
            warehouse[UNDATED_ARTICLES], items.filter(col("published_on").isNull())
        ),
    )
    return JobReport(
        {
            "section articles saved": saved_count,
            "pages newly skipped": skipped_count,
            "new unreadable dates": undated_count,
        }
    )


def load_feed_news(
    warehouse: Warehouse, fetches: DataFrame, rules: NewsRules = DEFAULT_RULES
) -> JobReport:
    """Upsert economic news articles from feeds. Quarantine failed, malformed and incomplete feeds."""
    screened_feeds = news.screen_feeds(feeds.parse_feeds(fetches), rules)
    screened_feeds = materialize(
        screened_feeds.withColumn(
            "items", F.filter("items", lambda item: item["relevant"])
        )
    )
    saved_count, skipped_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse[NEWS]
        .upsert(news.build_feed_articles(feeds.items(screened_feeds), rules))
        .count,
        lambda: quarantine_rows(
            warehouse[SKIPPED_FEEDS], responses.skipped(screened_feeds)
        ),
    )
    return JobReport(
        {"feed articles saved": saved_count, "feeds newly skipped": skipped_count}
    )


def load_news(
    warehouse: Warehouse, fetches: DataFrame, rules: NewsRules = DEFAULT_RULES
) -> JobReport:
    """Load section pages and feeds. A failure in one load doesn't stop the other.

    Feeds are loaded second, so a link found in both keeps the section page's title and gets the feed's other values.
    """
    report = JobReport()
    for source, load in {
        "sections": load_section_news,
        "feeds": load_feed_news,
    }.items():
        with report.tolerating(source):
            report.counts.update(load(warehouse, fetches, rules).counts)
    return report
