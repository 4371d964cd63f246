"""Fetch health monitoring for the polled sites."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slabhouse.plans.news import screen_feeds
from slabhouse.sources import feeds, power_json, section_pages, steel_pages
from slabhouse.sources.tables import SourceTables


def fetch_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches by kind, UTC date and outcome (accepted, or the reason the loads skip them)."""
    fetches = SourceTables(spark, data_dir)["web_fetches"]
    parsed_by_kind = {
        "power_price": power_json.parse_responses(fetches),
        "steel_price": steel_pages.parse_pages(fetches),
        "news_section": section_pages.parse_pages(fetches),
        "news_feed": screen_feeds(feeds.parse_feeds(fetches)),
    }
    fetch_date = col("fetched_at").cast("date").alias("fetch_date")
    outcomes = (
        df.select(lit(kind).alias("kind"), fetch_date, "outcome", "fetch_id")
        for kind, df in parsed_by_kind.items()
    )
    return (
        reduce(DataFrame.unionByName, outcomes)
        .groupBy("kind", "fetch_date", "outcome")
        .agg(count("*").alias("fetches"), F.min("fetch_id").alias("first_fetch_id"))
    )
