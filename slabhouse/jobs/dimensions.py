"""Master data job: upserts dimensions one extract at a time and fully reloads the bill of materials."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit

from slabhouse.jobs.steps import JobReport, run_concurrently
from slabhouse.operators.keyed import make_latest_wins_resolver
from slabhouse.plans import master_data
from slabhouse.sinks.table import Table, TableSpec
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import (
    DIM_CUSTOMER,
    DIM_MACHINE,
    DIM_MATERIAL,
    DIM_PRODUCT,
    RECIPES,
    Warehouse,
    loaded_extracts,
)

log = logging.getLogger(__name__)

_REPORT_SCHEMA = """
    dimension string, extract_date date, rows_read bigint, inserted bigint, changed bigint, rows_stored bigint"""


@dataclass(frozen=True)
class Dimension:
    """A dimension's source table, target table and source-to-target transformation."""

    name: str
    source: str
    spec: TableSpec
    shape: Callable[[DataFrame], DataFrame] = lambda df: df


CUSTOMER = Dimension("customer", "plant_customers", DIM_CUSTOMER)
MACHINE = Dimension("machine", "machines", DIM_MACHINE, master_data.machine_dimension)
MATERIAL = Dimension("material", "materials", DIM_MATERIAL)
PRODUCT = Dimension("product", "products", DIM_PRODUCT)
DIMENSIONS = (CUSTOMER, MACHINE, MATERIAL, PRODUCT)


def _collect_extract_dates(extracts: DataFrame) -> set[date]:
    return set(extracts.agg(collect_set("extract_date")).first()[0])


def _sort_extract_dates(dates: set[date], table: Table) -> list[date]:
    if not dates:
        log.warning("No extract to load into %s", table.spec.name)
    return sorted(dates)


def load_dimension(
    warehouse: Warehouse, source: SourceTables, dimension: Dimension
) -> list[DataFrame]:
    """Upsert pending extracts in date order and return a lazily evaluated report row for each.

    Pending extracts are those not yet loaded, plus the latest loaded one, which may have been redelivered.
    A late-arriving extract inserts missing ids but never overwrites newer rows.
    """
    table = warehouse[dimension.spec]
    extract_log = warehouse[loaded_extracts(dimension.spec)]
    extracts = dimension.shape(source[dimension.source])
    key = dimension.spec.key
    loaded_dates = (
        _collect_extract_dates(extract_log.read()) if extract_log.exists() else set()
    )
    pending_dates = _collect_extract_dates(extracts) - set(sorted(loaded_dates)[:-1])
    summaries = []
    for day in _sort_extract_dates(pending_dates, table):
        extract = extracts.filter(col("extract_date") == day)
        counts = master_data.count_upsert_changes(table.read(), extract, *key)
        summaries.append(
            counts.select(
                lit(dimension.name).alias("dimension"),
                lit(day).alias("extract_date"),
                "*",
            )
        )
        table.upsert(extract, resolve=make_latest_wins_resolver(key, "extract_date"))
    # Loading an extract is idempotent, so an interruption before the dates are recorded is safe.
    if new_dates := sorted(pending_dates - loaded_dates):
        extract_log.append(
            warehouse.spark.range(0, 1, 1, 1).select(
                explode(lit(new_dates)).alias("extract_date")
            )
        )
    return summaries


def load_dimensions(warehouse: Warehouse, source: SourceTables) -> JobReport:
    """Load all four dimensions. An empty or failing source is reported and doesn't stop the others."""
    report = JobReport({f"{dimension.name} extracts": 0 for dimension in DIMENSIONS})
    summaries = [warehouse.spark.createDataFrame([], _REPORT_SCHEMA).limit(0)]

    def run_load(dimension: Dimension) -> None:
        with report.tolerating(dimension.name):
            extract_summaries = load_dimension(warehouse, source, dimension)
            report.counts[f"{dimension.name} extracts"] = len(extract_summaries)
            summaries.extend(extract_summaries)

    run_concurrently(
        warehouse.spark, *(partial(run_load, dimension) for dimension in DIMENSIONS)
    )
    report.details = reduce(DataFrame.unionByName, summaries)
    return report


def reload_recipes(warehouse: Warehouse, source: SourceTables) -> JobReport:
    """Overwrite the bill of materials with each extract from the stored date onward, so that deletes propagate."""
    table = warehouse[RECIPES]
    extracts = source["product_materials"]
    if table.exists():
        extracts = extracts.filter(
            col("extract_date") >= max(_collect_extract_dates(table.read()))
        )
    report = JobReport()
    for day in _sort_extract_dates(_collect_extract_dates(extracts), table):
        report.counts[f"recipe rows of {day}"] = table.reload(
            extracts.filter(col("extract_date") == day)
        ).count
    return report
