"""Helpers for running jobs in isolation from any real warehouse."""

from datetime import date

from pyspark.sql import SparkSession

from slabhouse.jobs.market_prices import bootstrap_price_history
from slabhouse.scratch import create_scratch_folder
from slabhouse.sources.order_files import OrderTable, write_order_files
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import Warehouse

# Reporting period and default dates for queries.
FIRST_DAY = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)
BACKTEST_DAY = date(2025, 4, 24)
RUN_DAY = date(2025, 4, 30)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse. Monthly partitions suit its full-history loads better than daily ones."""
    return Warehouse(spark, create_scratch_folder(spark).path, grain="month")


def create_warehouse_with_price_files(source: SourceTables) -> Warehouse:
    """Create a scratch warehouse and seed its CSV history with the source's unmodified price lines."""
    warehouse = create_empty_warehouse(source.spark)
    bootstrap_price_history(warehouse, source["price_history"])
    return warehouse


def write_scratch_csv_files(source: SourceTables, table: OrderTable) -> str:
    """Write order or position records to a scratch directory in their original CSV format and return its path."""
    path = (create_scratch_folder(source.spark) / table).path
    write_order_files(source[table], path)
    return path
