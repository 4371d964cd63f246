"""Streaming queries, each run by replaying its source tables in several micro-batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from slabhouse.queries.dry_run import create_empty_warehouse
from slabhouse.sinks.table import TableSpec
from slabhouse.sources.tables import SourceTables
from slabhouse.streaming import (
    feed_news,
    order_intake,
    power_prices,
    price_lines,
    production_totals,
    stock_alerts,
)
from slabhouse.streaming.running import replay
from slabhouse.warehouse import (
    FEED_NEWS,
    HOURLY_POWER_PRICES,
    PRICE_POINTS,
    PRODUCTION_TOTALS,
    PURCHASES,
    STOCK_ALERTS,
)


def _replay_and_read(
    source: SourceTables,
    tables: list[str],
    start: Callable[..., StreamingQuery],
    output_spec: TableSpec,
) -> DataFrame:
    warehouse = create_empty_warehouse(source.spark)
    inputs_by_path = {
        (warehouse.folder / "inbox" / table).path: source[table] for table in tables
    }
    replay(inputs_by_path, partial(start, warehouse, *inputs_by_path))
    return warehouse[output_spec].read()


def stream_hourly_power_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed responses into hourly power prices, updating hours with late or revised readings."""
    return _replay_and_read(
        SourceTables(spark, data_dir),
        ["web_fetches"],
        power_prices.start,
        HOURLY_POWER_PRICES,
    )


def stream_price_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate streamed price lines, keeping the first record per market and timestamp."""
    return _replay_and_read(
        SourceTables(spark, data_dir),
        ["price_history"],
        price_lines.start,
        PRICE_POINTS,
    )


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate purchases from the order and line item streams, processing each line item once."""
    source = SourceTables(spark, data_dir)
    start = partial(order_intake.start, source=source)
    return _replay_and_read(
        source, ["customer_orders", "order_positions"], start, PURCHASES
    )


def stream_production_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily output, scrap and energy totals per machine as reports and corrections arrive."""
    source = SourceTables(spark, data_dir)
    return _replay_and_read(
        source, ["production_orders"], production_totals.start, PRODUCTION_TOTALS
    )


def stream_feed_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated economic articles from streamed feed polls, with their first and last fetch times."""
    articles = _replay_and_read(
        SourceTables(spark, data_dir), ["web_fetches"], feed_news.start, FEED_NEWS
    )
    return articles.withColumns(
        {name: col(name)["fetched_at"] for name in ("first_seen", "last_seen")}
    )


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a ledger entry takes a material below minimum stock, once per continuous shortage."""
    return _replay_and_read(
        SourceTables(spark, data_dir),
        ["stock_entries"],
        stock_alerts.start,
        STOCK_ALERTS,
    )
