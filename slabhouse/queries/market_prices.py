"""Power prices from JSON responses and steel prices from web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from slabhouse.jobs import market_prices
from slabhouse.plans import power_prices, price_series
from slabhouse.queries.dry_run import (
    create_empty_warehouse,
    create_warehouse_with_price_files,
)
from slabhouse.scratch import create_scratch_folder
from slabhouse.sinks.market_files import append_to_files
from slabhouse.sources import power_json, price_files, steel_pages
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import FACT_POWER_PRICE, MARKET_PRICES


def _read_power_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return power_json.readings(
        power_json.parse_responses(SourceTables(spark, data_dir)["web_fetches"])
    )


def power_price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed responses into one typed row per 15-minute reading, with UTC and local timestamps."""
    time_local = power_prices.to_local_time("time_utc").alias("time_local")
    return _read_power_readings(spark, data_dir).select(
        "fetch_id", "reading_no", "market_id", "time_utc", time_local, "price"
    )


def power_price_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each response to hourly prices, keeping empty hours and both hours of the autumn DST overlap."""
    hourly_prices = power_prices.resample(_read_power_readings(spark, data_dir))
    return hourly_prices.select(
        "fetch_id", "hour_utc", "market_id", "time_key", "readings", "price"
    )


def power_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the power price job, which also appends to the CSV history, and return the price fact table."""
    source = SourceTables(spark, data_dir)
    warehouse = create_warehouse_with_price_files(source)
    market_prices.load_power_prices(warehouse, source["web_fetches"])
    return warehouse[FACT_POWER_PRICE].read()


def price_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new prices from the landed responses to each market's CSV history and return the added lines."""
    warehouse = create_warehouse_with_price_files(SourceTables(spark, data_dir))
    hourly_readings = power_prices.aggregate_hourly_readings(
        _read_power_readings(spark, data_dir)
    )
    fields = split("raw_line", price_files.SEPARATOR)
    return market_prices.append_price_history(
        warehouse, hourly_readings
    ).details.select(
        "market_id",
        fields[0].alias("day_text"),
        fields[1].alias("start_text"),
        "raw_line",
    )


def price_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new hours from the landed responses to each market's plain price file and return the full series."""
    source = SourceTables(spark, data_dir)
    folder = create_scratch_folder(spark)
    append_to_files(
        folder, source["price_history"].filter(~col("raw_line").rlike("[\r\n]"))
    )
    market_prices.update_price_files(folder, source["web_fetches"])
    series = price_series.with_point_numbers(
        price_files.points(price_files.read_price_files(spark, folder.path))
    )
    return series.select(
        "market_id",
        col("line_no").alias("file_line"),
        "point_no",
        "price_time",
        "price",
    )


def price_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile current hourly prices against the CSV history, marking each as missing, equal or different."""
    prices = power_prices.get_current_prices(
        power_prices.resample(_read_power_readings(spark, data_dir))
    )
    return power_prices.reconcile(
        prices, price_files.points(SourceTables(spark, data_dir)["price_history"])
    )


def steel_page_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote parsed from each fetched steel price page, or the reason it is missing."""
    return steel_pages.parse_pages(SourceTables(spark, data_dir)["web_fetches"])


def steel_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the steel price job and return the market price table: the latest quote for each local hour."""
    warehouse = create_empty_warehouse(spark)
    market_prices.load_steel_prices(
        warehouse, SourceTables(spark, data_dir)["web_fetches"]
    )
    return warehouse[MARKET_PRICES].read()
