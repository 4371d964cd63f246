"""Fact table loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabhouse.jobs import facts
from slabhouse.plans.orders import get_valid_records
from slabhouse.queries.dry_run import RUN_DAY, create_empty_warehouse
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import FACT_PRODUCTION, FACT_SALES, FACT_STOCK


def facts_job(spark: SparkSession, data_dir: str, run_day: date = RUN_DAY) -> DataFrame:
    """Load production, sales and the run day's stock, and report input and stored row counts per table."""
    return (
        facts.load_facts(
            create_empty_warehouse(spark), SourceTables(spark, data_dir), run_day
        )
        .raise_failures()
        .details
    )


def production_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the production fact table: the latest record per product, machine and start minute."""
    warehouse = create_empty_warehouse(spark)
    facts.load_production_facts(
        warehouse, SourceTables(spark, data_dir)["production_orders"]
    )
    return warehouse[FACT_PRODUCTION].read()


def sales_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the sales fact table: one row per order and product, with order and delivery time keys."""
    warehouse = create_empty_warehouse(spark)
    facts.load_sales_facts(warehouse, *get_valid_records(SourceTables(spark, data_dir)))
    return warehouse[FACT_SALES].read()


def stock_snapshot_load(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Load a snapshot of each material's stock as of the run day and return the stock fact table."""
    warehouse = create_empty_warehouse(spark)
    facts.load_stock_snapshot(
        warehouse, SourceTables(spark, data_dir)["stock_entries"], run_day
    )
    return (
        warehouse[FACT_STOCK]
        .read()
        .withColumn("quantity", col("quantity").cast("decimal(18,4)"))
    )


def time_dimension_completion(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Load facts, backfill time dimension rows missing for production and stock, and count the affected facts."""
    warehouse = create_empty_warehouse(spark)
    facts.load_facts(warehouse, SourceTables(spark, data_dir), run_day).raise_failures()
    return facts.complete_time_dimension(warehouse).details
