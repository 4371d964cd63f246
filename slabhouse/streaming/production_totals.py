"""Streaming aggregation of daily machine totals that handles corrected reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from slabhouse.plans import production
from slabhouse.sources.tables import read_stream
from slabhouse.streaming.running import AVAILABLE_NOW, Pace, start_stream
from slabhouse.streaming.summaries import refresh_summary
from slabhouse.warehouse import ARRIVED_REPORTS, PRODUCTION_TOTALS, Warehouse


def _compute_daily_totals(reports: DataFrame) -> DataFrame:
    return production.compute_daily_totals(production.facts(reports))


def apply_reports(warehouse: Warehouse, reports: DataFrame) -> None:
    """Recompute the daily machine totals affected by the batch, using the latest report per fact key."""
    refresh_summary(
        warehouse[ARRIVED_REPORTS],
        warehouse[PRODUCTION_TOTALS],
        reports,
        _compute_daily_totals,
    )


def start(
    warehouse: Warehouse, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream `production_orders` files from `inbox`, dropping reports with no product. Files may arrive in any order."""
    reports = read_stream(
        warehouse.spark, "production_orders", inbox, pace.files_per_batch
    )
    valid_reports = reports.dropna(subset="product_id").withColumn(
        "production_date", col("start_time").cast("date")
    )
    return start_stream(
        "production_totals", valid_reports, warehouse, apply_reports, pace
    )
