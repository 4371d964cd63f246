"""Fact jobs: production, sales and daily stock snapshot loads, plus historical backfills."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from slabhouse.functions import clock
from slabhouse.jobs.steps import (
    JobReport,
    add_time_keys,
    quarantine_rows,
    run_concurrently,
)
from slabhouse.operators.keyed import keep_last
from slabhouse.plans import master_data, orders, production, stock
from slabhouse.scratch import materialize
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import (
    DIM_TIME,
    FACT_PRODUCTION,
    FACT_SALES,
    FACT_STOCK,
    NEWS,
    ORDERS,
    POSITIONS,
    PRODUCTION_REPORTS,
    REJECTED_REPORTS,
    STOCK_LEDGER,
    STOCK_SNAPSHOTS,
    Warehouse,
)

log = logging.getLogger(__name__)

_TARGETS = {
    "production": FACT_PRODUCTION,
    "sales": FACT_SALES,
    "time": DIM_TIME,
    "stock": FACT_STOCK,
}
_LOADED_WITHOUT_TIME_ROWS = (FACT_PRODUCTION, FACT_STOCK, NEWS)


def load_production_facts(warehouse: Warehouse, reports: DataFrame) -> int:
    """Upsert production facts and quarantine reports without a product. Return the number of reports with one."""
    facts = production.facts(reports, count_as="reports").withColumn(
        "time_key", clock.time_key(col("start_time"))
    )
    write_result, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[FACT_PRODUCTION].upsert(facts, counting="reports"),
        lambda: quarantine_rows(
            warehouse[REJECTED_REPORTS], reports.filter(col("product_id").isNull())
        ),
    )
    return write_result.count


def load_sales_facts(
    warehouse: Warehouse, valid_orders: DataFrame, positions: DataFrame
) -> int:
    """Upsert sales facts and return the number of positions with a matching order.

    The facts are committed after their time dimension rows.
    """
    table = warehouse[FACT_SALES]
    sales = orders.with_time_keys(orders.sales(valid_orders, positions))
    with table.loads.begin() as load:
        write_result = table.upsert(sales, load, counting="positions")
        time_key = explode(array("order_time_key", "delivery_time_key")).alias(
            "time_key"
        )
        add_time_keys(warehouse, write_result.read().select(time_key))
    return write_result.count


def load_stock_snapshot(
    warehouse: Warehouse, entries: DataFrame, run_date: date
) -> int:
    """Upsert each material's latest stock under the run date's time key. Return the number of entries in effect."""
    closing_balances = keep_last(
        entries, ["material_id", "stock_date"], ["stock_id"], count_as="entries"
    )
    snapshot = stock.build_snapshot(closing_balances, run_date).withColumn(
        "time_key", clock.date_to_time_key(lit(run_date))
    )
    return warehouse[FACT_STOCK].upsert(snapshot, counting="entries").count


def load_facts(
    warehouse: Warehouse,
    source: SourceTables,
    run_date: date,
    from_intake: bool = False,
    since: date | None = None,
) -> JobReport:
    """Run the three fact loads. An empty or failing load is reported and doesn't stop the others.

    If `from_intake` is set, sales and stock are read from the warehouse tables maintained by the intake job.
    If `since` is set, earlier reports and orders are filtered out, so that a daily run touches only
    recent partitions. It must be early enough to cover late-arriving data.
    """
    report = JobReport()
    input_counts = dict.fromkeys(_TARGETS, 0)

    def read_production_reports() -> DataFrame:
        return source["production_orders"].filter(
            clock.in_date_range("start_time", since)
        )

    def read_sales_records() -> tuple[DataFrame, DataFrame]:
        is_recent = clock.in_date_range("order_date", since)
        if from_intake:
            valid_orders, positions = (
                warehouse[spec].read().filter(is_recent) for spec in (ORDERS, POSITIONS)
            )
            return valid_orders, positions.drop(*orders.DATE_COLUMNS)
        valid_orders, positions = orders.get_valid_records(source)
        return valid_orders.filter(is_recent), positions

    def read_stock_entries() -> DataFrame:
        return (
            warehouse[STOCK_LEDGER].read() if from_intake else source["stock_entries"]
        )

    def run_load(target: str, load: Callable[[], int]) -> None:
        with report.tolerating(target):
            input_counts[target] = load()
            if not input_counts[target]:
                log.warning("Nothing to load into %s", _TARGETS[target].name)

    loads = {
        "production": lambda: load_production_facts(
            warehouse, read_production_reports()
        ),
        "sales": lambda: load_sales_facts(warehouse, *read_sales_records()),
        "stock": lambda: load_stock_snapshot(warehouse, read_stock_entries(), run_date),
    }
    run_concurrently(
        warehouse.spark,
        *(partial(run_load, target, load) for target, load in loads.items())
    )
    # Each position contributes two input rows to the time dimension: its order date and its delivery date.
    input_counts["time"] = 2 * input_counts["sales"]
    summaries = (
        warehouse[spec]
        .read()
        .select(
            lit(target).alias("target"),
            lit(input_counts[target]).cast("bigint").alias("rows_offered"),
            count("*").alias("rows_stored"),
        )
        for target, spec in _TARGETS.items()
    )
    report.details = reduce(DataFrame.unionByName, summaries)
    return report


def complete_time_dimension(warehouse: Warehouse) -> JobReport:
    """Insert the time dimension rows that the production, stock and news loads don't create.

    Without them, an inner join with the dimension drops those facts. The report counts them per table and month.
    """
    dim_time = warehouse[DIM_TIME].read()
    orphans_per_table = (
        master_data.find_orphan_keys(
            warehouse[spec].read(), dim_time, "time_key"
        ).withColumn("fact_table", lit(spec.name))
        for spec in _LOADED_WITHOUT_TIME_ROWS
    )
    missing_keys = materialize(
        reduce(DataFrame.unionByName, orphans_per_table).withColumnRenamed(
            "missing_id", "time_key"
        )
    )
    month = clock.month_start(clock.time_key_to_date(col("time_key"))).alias(
        "month_start"
    )
    monthly_counts = missing_keys.groupBy("fact_table", month).agg(
        count("*").alias("missing_keys"), F.sum("row_count").alias("facts_affected")
    )
    return JobReport(
        {"time rows added": add_time_keys(warehouse, missing_keys)}, monthly_counts
    )


def backfill_production(
    warehouse: Warehouse,
    source: SourceTables,
    first_day: date | None = None,
    last_day: date | None = None,
) -> JobReport:
    """Upsert the machine reports in a date range and report daily row counts. Both bounds are optional.

    A report's date is part of its key, so days are independent and the range is loaded in a single batch.
    """
    raw_reports = source["production_orders"].filter(
        clock.in_date_range("start_time", first_day, last_day)
    )
    reports = production.apply_report_corrections(raw_reports)
    production_date = col("start_time").cast("date")
    loaded_count = warehouse[PRODUCTION_REPORTS].upsert(reports).count
    daily_counts = reports.groupBy(production_date.alias("production_date")).agg(
        count("*").alias("rows_loaded")
    )
    return JobReport(
        {"reports loaded": loaded_count}, daily_counts.orderBy("production_date")
    )


def backfill_stock_snapshots(
    warehouse: Warehouse, source: SourceTables, first_day: date, last_day: date
) -> JobReport:
    """Rebuild the daily stock snapshots in a date range, leaving all other dates unchanged."""
    snapshots = stock.build_daily_snapshots(
        source["stock_entries"], first_day, last_day
    )
    warehouse[STOCK_SNAPSHOTS].replace_days(snapshots, first_day, last_day)
    return JobReport({"days rebuilt": (last_day - first_day).days + 1})
