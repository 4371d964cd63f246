"""The end-to-end daily pipeline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from slabhouse.jobs import daily, intake
from slabhouse.jobs.market_prices import bootstrap_price_history
from slabhouse.jobs.steps import run_concurrently
from slabhouse.queries.dry_run import (
    RUN_DAY,
    write_scratch_csv_files,
    create_empty_warehouse,
)
from slabhouse.sources.tables import SourceTables


def daily_warehouse_job(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run all scheduled jobs from the previous day's closing state and summarize each warehouse table."""
    source = SourceTables(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    order_files, position_files, *_ = run_concurrently(
        spark,
        lambda: write_scratch_csv_files(source, "customer_orders"),
        lambda: write_scratch_csv_files(source, "order_positions"),
        lambda: intake.take_over(warehouse, source, run_day - timedelta(days=1)),
        lambda: bootstrap_price_history(warehouse, source["price_history"]),
    )
    return (
        daily.run_day(warehouse, source, order_files, position_files, run_day)
        .raise_failures()
        .details
    )
