"""The order intake job and its individual steps."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slabhouse.jobs import intake
from slabhouse.jobs.steps import run_concurrently
from slabhouse.plans.master_data import get_current_recipes
from slabhouse.plans.orders import DATE_COLUMNS, find_ignored_corrections
from slabhouse.queries.dry_run import (
    RUN_DAY,
    write_scratch_csv_files,
    create_empty_warehouse,
)
from slabhouse.sources.order_files import read_order_files
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import ORDERS, POSITIONS, PURCHASES


def order_intake_job(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Run the order intake from the previous day's closing state and report what it added to each table."""
    source = SourceTables(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    order_files, position_files, _ = run_concurrently(
        spark,
        lambda: write_scratch_csv_files(source, "customer_orders"),
        lambda: write_scratch_csv_files(source, "order_positions"),
        lambda: intake.take_over(warehouse, source, run_day - timedelta(days=1)),
    )
    recipes = get_current_recipes(source["product_materials"])
    return intake.run_intake(
        warehouse, order_files, position_files, recipes, run_day
    ).details


def order_import(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Import orders from CSV up to the run day and return the table: the first complete record per ID."""
    source = SourceTables(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    records = read_order_files(
        spark, "customer_orders", write_scratch_csv_files(source, "customer_orders")
    )
    intake.import_orders(warehouse, records, run_day)
    return warehouse[ORDERS].read()


def position_import(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Import positions from CSV and return the table: the first complete record per ID with a matching order."""
    source = SourceTables(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    records, _ = run_concurrently(
        spark,
        lambda: read_order_files(
            spark, "order_positions", write_scratch_csv_files(source, "order_positions")
        ),
        lambda: intake.import_orders(warehouse, source["customer_orders"], run_day),
    )
    intake.import_positions(warehouse, records)
    return warehouse[POSITIONS].read().drop(*DATE_COLUMNS)


def purchase_order_creation(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Create one purchase order per position and recipe row, treating all positions up to the run day as new."""
    source = SourceTables(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    recipes = get_current_recipes(source["product_materials"])
    intake.import_orders(warehouse, source["customer_orders"], run_day)
    intake.import_positions_with_purchases(
        warehouse, source["order_positions"], recipes
    )
    return warehouse[PURCHASES].read().drop("order_id")


def ignored_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order and position records with a duplicate ID but different values. Loads silently keep the first."""
    source = SourceTables(spark, data_dir)
    order_corrections, position_corrections = (
        find_ignored_corrections(source[table], key).select(
            lit(table).alias("source_table"), "*"
        )
        for table, key in (
            ("customer_orders", "order_id"),
            ("order_positions", "position_id"),
        )
    )
    return order_corrections.unionByName(position_corrections)
