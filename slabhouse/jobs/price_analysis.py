"""Price analysis job and validation of its input price files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from slabhouse.jobs.steps import JobReport, quarantine_rows, run_concurrently
from slabhouse.plans import price_series, price_statistics
from slabhouse.scratch import materialize
from slabhouse.sources import price_files
from slabhouse.warehouse import (
    PRICE_AUTOCORRELATION,
    PRICE_BOXPLOT,
    PRICE_BY_HOUR,
    PRICE_BY_MONTH,
    PRICE_BY_WEEKDAY,
    PRICE_SERIES,
    PRICE_STATISTICS,
    REJECTED_PRICE_LINES,
    Warehouse,
)


class BadPriceLine(ValueError):
    """Raised when strict validation finds a line with an unparseable timestamp."""


def validate_prices(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> JobReport:
    """Count lines by status and quarantine the rejected ones. If `strict`, raise on an unparseable timestamp."""
    is_rejected = ~col("status").isin(*price_files.POINT_STATUSES)
    raw_line_if_rejected = when(is_rejected, col("raw_line")).alias("raw_line")
    classified = price_files.classify_lines(lines)
    classified = materialize(
        classified.select("line_no", "market_id", "status", raw_line_if_rejected)
    )
    quarantine_table = warehouse[REJECTED_PRICE_LINES]
    rejected_count = quarantine_rows(quarantine_table, classified.filter(is_rejected))
    if strict and (
        bad_row := quarantine_table.read()
        .filter(col("status") == "bad_time")
        .orderBy("line_no")
        .first()
    ):
        raise BadPriceLine(
            f"Line {bad_row.line_no} of market {bad_row.market_id} has no readable time: {bad_row.raw_line!r}"
        )
    return JobReport(
        {"lines dropped": rejected_count},
        price_statistics.count_line_statuses(classified),
    )


def explore_prices(warehouse: Warehouse, lines: DataFrame) -> JobReport:
    """Write the cleaned price series, its statistics and all chart datasets in a single load."""
    series = price_series.with_point_numbers(price_files.points(lines))
    points = series.select("line_no", "market_id", "price_time", "price")
    distribution = materialize(price_statistics.compute_distribution(points))
    outputs = {
        PRICE_SERIES: series,
        PRICE_STATISTICS: price_statistics.get_basic_statistics(distribution),
        PRICE_BOXPLOT: price_statistics.get_boxplot_statistics(distribution),
        PRICE_BY_WEEKDAY: price_statistics.summarize_by_weekday(points),
        PRICE_BY_MONTH: price_statistics.average_by_month(points),
        PRICE_BY_HOUR: price_statistics.average_by_hour(points),
        PRICE_AUTOCORRELATION: price_statistics.compute_first_window_autocorrelation(
            points
        ),
    }
    with warehouse[PRICE_SERIES].loads.begin() as load:
        writes = (
            partial(warehouse[spec].reload, df, load, allow_empty=True)
            for spec, df in outputs.items()
        )
        write_results = run_concurrently(warehouse.spark, *writes)
    counts = {
        f"{spec.name} rows": result.count
        for spec, result in zip(outputs, write_results)
    }
    return JobReport(counts, warehouse[PRICE_STATISTICS].read())
