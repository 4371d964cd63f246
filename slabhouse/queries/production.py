"""Queries for machine reports, shifts, machine load and energy consumption."""

from pyspark.sql import DataFrame, SparkSession

from slabhouse.jobs.facts import backfill_production
from slabhouse.plans import orders, production
from slabhouse.plans.master_data import get_latest_records
from slabhouse.queries.dry_run import create_empty_warehouse
from slabhouse.sources import price_files
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import PRODUCTION_REPORTS


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.facts(SourceTables(spark, data_dir)["production_orders"])


def production_order_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully backfill and return the operational production table. Duplicate keys update measures, not the product."""
    warehouse = create_empty_warehouse(spark)
    backfill_production(warehouse, SourceTables(spark, data_dir))
    return warehouse[PRODUCTION_REPORTS].read()


def machine_operating_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's cumulative operating hours, with measures zeroed during its maintenance interval."""
    return production.operating_hours(
        SourceTables(spark, data_dir)["production_orders"]
    )


def machine_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each machine's hourly reports, caused by downtime or reports not yet backfilled."""
    return production.find_report_gaps(
        SourceTables(spark, data_dir)["production_orders"]
    )


def production_shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output, scrap, energy and mean load per machine and eight-hour shift."""
    return production.summarize_shifts(_build_facts(spark, data_dir))


def production_load_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's mean day and night load, with counts of records outside the planned range."""
    return production.summarize_load_bands(_build_facts(spark, data_dir))


def production_rating_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each report with the output and energy expected from its machine's rating and load."""
    source = SourceTables(spark, data_dir)
    ratings = get_latest_records(
        source["machines"], "machine_id", "capacity", "energy_rate"
    )
    return production.compare_to_machine_ratings(source["production_orders"], ratings)


def production_versus_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly output and scrap with the quantity due to customers."""
    sales = orders.sales(*orders.get_valid_records(SourceTables(spark, data_dir)))
    return production.compare_to_deliveries(_build_facts(spark, data_dir), sales)


def production_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's monthly energy cost in euros at hourly spot prices."""
    points = price_files.points(SourceTables(spark, data_dir)["price_history"])
    return production.compute_energy_cost(_build_facts(spark, data_dir), points)


def scrap_share_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate scrap share quantiles per product, within a rank error of 0.1%."""
    return production.estimate_scrap_share_quantiles(_build_facts(spark, data_dir))
