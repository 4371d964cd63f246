"""Queries for reading, validating and exploring the hourly power price history."""

from pyspark.sql import DataFrame, SparkSession

from slabhouse.jobs import price_analysis
from slabhouse.plans import price_series, price_statistics
from slabhouse.queries.dry_run import (
    create_empty_warehouse,
    create_warehouse_with_price_files,
)
from slabhouse.scratch import materialize
from slabhouse.sources import price_files
from slabhouse.sources.tables import SourceTables


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_files.points(SourceTables(spark, data_dir)["price_history"])


def price_history_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the German-format CSV history into a typed series per market, numbered chronologically."""
    history = create_warehouse_with_price_files(
        SourceTables(spark, data_dir)
    ).price_history
    series = price_series.with_point_numbers(price_files.points(history.lines()))
    return series.select("line_no", "market_id", "point_no", "price_time", "price")


def price_history_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count valid and rejected lines per market, broken down by rejection reason."""
    lines = SourceTables(spark, data_dir)["price_history"]
    return price_analysis.validate_prices(
        create_empty_warehouse(spark), lines, strict
    ).details


def price_series_preview(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first and last `count` points of each series to show the range a market's file covers."""
    return price_series.preview(_read_points(spark, data_dir), count)


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing hours in each series. These gaps shift the model's windows."""
    return price_series.gaps(_read_points(spark, data_dir))


def price_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the CSV history, write the chart datasets and return summary statistics per market."""
    warehouse = create_warehouse_with_price_files(SourceTables(spark, data_dir))
    return price_analysis.explore_prices(
        warehouse, warehouse.price_history.lines()
    ).details


def price_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notched box plot statistics for each market's prices."""
    return price_statistics.get_boxplot_statistics(
        price_statistics.compute_distribution(_read_points(spark, data_dir))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices outside each market's box plot fences."""
    return price_statistics.outliers(materialize(_read_points(spark, data_dir)))


def price_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per market and calendar month (yearly seasonality)."""
    return price_statistics.average_by_month(_read_points(spark, data_dir))


def price_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per market and hour of day (daily seasonality)."""
    return price_statistics.average_by_hour(_read_points(spark, data_dir))


def price_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median, mean and maximum price per market and day of week."""
    return price_statistics.summarize_by_weekday(_read_points(spark, data_dir))


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autocorrelation over each market's first 14 days, with confidence bands."""
    return price_statistics.compute_first_window_autocorrelation(
        _read_points(spark, data_dir)
    )


def price_autocorrelation_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the autocorrelation over each market's full history for every lag in the model's input window."""
    return price_statistics.compute_full_autocorrelation(
        price_series.with_point_numbers(_read_points(spark, data_dir))
    )


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price percentiles across all markets, within a rank error of 0.1%."""
    return price_statistics.estimate_monthly_quantiles(_read_points(spark, data_dir))
