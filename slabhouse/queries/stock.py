"""Stock level and stock movement queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabhouse.jobs import facts, intake
from slabhouse.plans import orders, stock
from slabhouse.plans.master_data import get_current_recipes
from slabhouse.queries.dry_run import (
    FIRST_DAY,
    RUN_DAY,
    YEAR_END,
    create_empty_warehouse,
)
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import STOCK_LEDGER, STOCK_SNAPSHOTS


def material_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past and future purchase deliveries by material and day."""
    return stock.inflow(SourceTables(spark, data_dir)["purchase_orders"])


def material_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily material consumption from customer deliveries and the bill of materials."""
    source = SourceTables(spark, data_dir)
    return stock.outflow(
        *orders.get_valid_records(source),
        get_current_recipes(source["product_materials"])
    )


def _build_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock.combine_movements(
        material_inflow(spark, data_dir), material_outflow(spark, data_dir)
    )


def stock_ledger_update(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Post the receipts and consumption for `run_day` to the ledger and return the appended entries."""
    warehouse = create_empty_warehouse(spark)
    intake.bootstrap_table(
        warehouse, STOCK_LEDGER, SourceTables(spark, data_dir)["stock_entries"]
    )
    return (
        intake.post_stock_movements(
            warehouse, _build_movements(spark, data_dir), run_day
        )
        .read()
        .select(
            "material_id",
            "stock_date",
            "opening",
            "inflow",
            "outflow",
            col("quantity").alias("closing"),
            "minimum",
        )
    )


def latest_stock_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last posted entry for each material, with zeros for materials that have no entries."""
    source = SourceTables(spark, data_dir)
    return stock.join_latest_entry(
        source["stock_entries"],
        source["materials"].select("material_id").distinct(),
        "full",
    )


def stock_as_of_entries(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Return all ledger entries from each material's latest stock date on or before `day`."""
    return stock.get_entries_as_of(SourceTables(spark, data_dir)["stock_entries"], day)


def stock_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = RUN_DAY,
) -> DataFrame:
    """Backfill and return daily stock snapshots for a date range, flagging days below minimum stock."""
    warehouse = create_empty_warehouse(spark)
    facts.backfill_stock_snapshots(
        warehouse, SourceTables(spark, data_dir), first_day, last_day
    )
    return warehouse[STOCK_SNAPSHOTS].read()


def stock_ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running balance per material from all receipts and consumption, starting at 0."""
    return stock.compute_running_balance(_build_movements(spark, data_dir))


def stock_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger changes not explained by receipts and consumption, such as losses or posting errors."""
    return stock.find_ledger_discrepancies(
        SourceTables(spark, data_dir)["stock_entries"],
        _build_movements(spark, data_dir),
    )


def stock_shortage_outlook(
    spark: SparkSession, data_dir: str, run_day: date = RUN_DAY
) -> DataFrame:
    """Forecast when and how far each material falls below minimum stock, given open purchases and deliveries."""
    entries = SourceTables(spark, data_dir)["stock_entries"]
    return stock.forecast_shortages(entries, _build_movements(spark, data_dir), run_day)


def supplier_lead_times(
    spark: SparkSession, data_dir: str, promised_days: int = max(orders.DELIVERY_DAYS)
) -> DataFrame:
    """Compute lead times and late delivery quantities per supplier and month."""
    return orders.compute_lead_times(
        SourceTables(spark, data_dir)["purchase_orders"], promised_days
    )
