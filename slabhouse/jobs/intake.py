"""Daily intake job: ingests new orders and positions, creates their purchases and posts stock movements."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from slabhouse.functions.numbers import zero_if_null
from slabhouse.jobs.steps import JobReport, quarantine_rows, run_concurrently
from slabhouse.operators.keyed import keep_last
from slabhouse.operators.ordered import number_rows
from slabhouse.plans import orders, stock
from slabhouse.sinks.loads import PendingLoad
from slabhouse.sinks.table import TableSpec, WriteResult
from slabhouse.sources.order_files import read_order_files
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import (
    LAST_STOCK_ENTRIES,
    ORDERS,
    POSITIONS,
    PURCHASES,
    REJECTED_ORDERS,
    REJECTED_POSITIONS,
    STOCK_LEDGER,
    Warehouse,
)

log = logging.getLogger(__name__)

# Target tables of the intake, each with the column that is summed in the job report.
_TARGETS = {
    "orders": (ORDERS, "order_total"),
    "positions": (POSITIONS, "line_total"),
    "purchases": (PURCHASES, "quantity"),
    "stock": (STOCK_LEDGER, "quantity"),
}


def import_orders(
    warehouse: Warehouse, records: DataFrame, run_date: date
) -> WriteResult:
    """Insert orders with new ids dated on or before `run_date`. Existing orders are never updated."""
    eligible_orders = orders.get_first_complete_records(
        records.filter(col("order_date") <= run_date), "order_id"
    )
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[ORDERS].insert_new(eligible_orders),
        lambda: quarantine_rows(warehouse[REJECTED_ORDERS], orders.incomplete(records)),
    )
    return write_result


def import_positions(
    warehouse: Warehouse, records: DataFrame, load: PendingLoad | None = None
) -> WriteResult:
    """Insert positions with new ids that match a stored order. Unmatched positions are deferred to a later run."""
    matched_records = orders.with_order_dates(
        records, warehouse[ORDERS].read()
    ).dropna()
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[POSITIONS].insert_new(
            orders.get_first_complete_records(matched_records, "position_id"), load
        ),
        lambda: quarantine_rows(
            warehouse[REJECTED_POSITIONS], orders.incomplete(records)
        ),
    )
    return write_result


def import_positions_with_purchases(
    warehouse: Warehouse, records: DataFrame, recipes: DataFrame
) -> tuple[WriteResult, WriteResult]:
    """Import positions and create purchases for the new ones in a single atomic commit."""
    with warehouse[POSITIONS].loads.begin() as load:
        new_positions = import_positions(warehouse, records, load)
        return new_positions, warehouse[PURCHASES].append(
            orders.purchases(new_positions.read(), recipes), load
        )


def _append_ledger_entries(
    warehouse: Warehouse, entries: DataFrame, load: PendingLoad | None = None
) -> WriteResult:
    """Append entries with new, higher ids to the ledger, and upsert the latest entry for each material."""
    ledger = warehouse[STOCK_LEDGER]
    with ledger.loads.begin(load) as load:
        write_result = ledger.append(entries, load)
        warehouse[LAST_STOCK_ENTRIES].upsert(
            keep_last(write_result.read(), ["material_id"], ["stock_id"]), load
        )
        return write_result


def post_stock_movements(
    warehouse: Warehouse, movements: DataFrame, run_date: date
) -> WriteResult:
    """Append one ledger entry per material with movements on `run_date`, assigning the next sequential ids."""
    ledger = warehouse[STOCK_LEDGER]
    with ledger.loads.begin() as load:
        last_entries = warehouse[LAST_STOCK_ENTRIES].read()
        entries = stock.build_ledger_entries(
            last_entries, ledger.read_days(run_date, run_date), movements, run_date
        )
        entries = number_rows(entries, ["stock_date"], ["material_id"], "entry_no")
        max_id = last_entries.select(zero_if_null(F.max("stock_id"))).scalar()
        return _append_ledger_entries(
            warehouse,
            entries.withColumn("stock_id", max_id + 1 + col("entry_no")),
            load,
        )


def bootstrap_table(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> int:
    """Seed an empty table with rows from another system. Missing columns are filled with null."""
    table = warehouse[spec]
    if table.exists():
        log.warning("%s already holds rows, so none are taken over", spec.name)
        return 0
    df = df.to(table.schema)
    return (
        _append_ledger_entries(warehouse, df)
        if spec == STOCK_LEDGER
        else table.append(df)
    ).count


def take_over(
    warehouse: Warehouse, source: SourceTables, cutoff_date: date
) -> JobReport:
    """Bootstrap the operational tables from a legacy system that ran the intake through `cutoff_date`.

    The legacy system has already created the purchases for its positions, so none are created here.
    """
    _, purchase_count, entry_count = run_concurrently(
        warehouse.spark,
        lambda: import_orders(warehouse, source["customer_orders"], cutoff_date),
        lambda: bootstrap_table(warehouse, PURCHASES, source["purchase_orders"]),
        lambda: bootstrap_table(warehouse, STOCK_LEDGER, source["stock_entries"]),
    )
    # Positions and purchases share a version file, so they must not be loaded concurrently.
    position_count = import_positions(warehouse, source["order_positions"]).count
    return JobReport(
        {
            "positions": position_count,
            "purchases": purchase_count,
            "stock entries": entry_count,
        }
    )


def _summarize_load(
    target: str, before_load: DataFrame, write_result: WriteResult, amount_col: str
) -> DataFrame:
    """Return a one-row summary of a table's previous row count and the rows and amount added."""
    total = zero_if_null(F.sum(amount_col)).cast("decimal(28,4)").alias("amount_added")
    return (
        write_result.read()
        .agg(total)
        .select(
            lit(target).alias("target"),
            before_load.select(count("*")).scalar().alias("rows_before"),
            lit(write_result.count).cast("bigint").alias("rows_added"),
            "amount_added",
        )
    )


def run_intake(
    warehouse: Warehouse,
    order_files: str,
    position_files: str,
    recipes: DataFrame,
    run_date: date,
) -> JobReport:
    """Import the order and position CSV files and post the stock movements for `run_date`.

    Each step depends on the previous one, so any error aborts the job.
    """
    spark = warehouse.spark
    before_load = {
        target: warehouse[spec].read() for target, (spec, _) in _TARGETS.items()
    }
    order_records, position_records = run_concurrently(
        spark,
        lambda: read_order_files(spark, "customer_orders", order_files),
        lambda: read_order_files(spark, "order_positions", position_files),
    )

    results = {"orders": import_orders(warehouse, order_records, run_date)}
    results["positions"], results["purchases"] = import_positions_with_purchases(
        warehouse, position_records, recipes
    )
    received = stock.inflow(warehouse[PURCHASES].read_days(run_date, run_date))
    consumed = stock.compute_consumption(
        warehouse[POSITIONS].read().filter(col("delivery_date") == run_date), recipes
    )
    results["stock"] = post_stock_movements(
        warehouse, stock.combine_movements(received, consumed), run_date
    )

    counts = {f"new {target}": result.count for target, result in results.items()}
    summaries = (
        _summarize_load(target, before_load[target], results[target], amount_col)
        for target, (_, amount_col) in _TARGETS.items()
    )
    return JobReport(counts, reduce(DataFrame.unionByName, summaries))
