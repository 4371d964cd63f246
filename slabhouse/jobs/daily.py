"""Daily pipeline: runs all scheduled jobs against one warehouse."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slabhouse import warehouse as tables
from slabhouse.functions.clock import in_date_range
from slabhouse.functions.numbers import zero_if_null
from slabhouse.jobs import (
    dimensions,
    facts,
    intake,
    market_prices,
    news,
    price_forecast,
)
from slabhouse.jobs.steps import JobReport, run_concurrently
from slabhouse.plans.master_data import get_current_recipes
from slabhouse.sinks.table import TableSpec
from slabhouse.sources import price_files
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_TARGETS = {
    "customer": tables.DIM_CUSTOMER,
    "machine": tables.DIM_MACHINE,
    "material": tables.DIM_MATERIAL,
    "product": tables.DIM_PRODUCT,
    "recipe": tables.RECIPES,
    "production": tables.FACT_PRODUCTION,
    "sales": tables.FACT_SALES,
    "stock": tables.FACT_STOCK,
    "power_price": tables.FACT_POWER_PRICE,
    "forecast": tables.FACT_PRICE_FORECAST,
    "steel_price": tables.MARKET_PRICES,
    "news": tables.NEWS,
    "time": tables.DIM_TIME,
}


def _run_forecast(warehouse: Warehouse) -> JobReport:
    points = price_files.points(warehouse.price_history.lines())
    if not warehouse[tables.PRICE_MODEL].exists():
        price_forecast.train(warehouse, price_forecast.prepare_frames(points))
    return price_forecast.forecast_next_day(warehouse, points)


def _compute_table_stats(
    warehouse: Warehouse, target: str, spec: TableSpec
) -> DataFrame:
    df = warehouse[spec].read().withColumnRenamed("order_time_key", "time_key")
    last_time_key = F.max("time_key") if "time_key" in df.columns else lit(None)
    quantity = (
        zero_if_null(F.sum("quantity")) if "quantity" in df.columns else lit(None)
    )
    return df.select(
        lit(target).alias("target"),
        F.count("*").alias("rows_stored"),
        last_time_key.cast("string").alias("last_time_key"),
        quantity.cast("decimal(38,4)").alias("quantity"),
    )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each star schema table's row count and, where applicable, its latest time key and total quantity."""
    return reduce(
        DataFrame.unionByName,
        (_compute_table_stats(warehouse, *target) for target in _TARGETS.items()),
    )


def run_day(
    warehouse: Warehouse,
    source: SourceTables,
    order_files: str,
    position_files: str,
    run_date: date,
    since: date | None = None,
) -> JobReport:
    """Run all scheduled jobs for `run_date` and report the output of `summarize_tables`.

    The fact load depends on the intake, and the forecast depends on the history appended by the power price job.
    If an upstream job fails, its downstream job is skipped. All other jobs run concurrently and independently.
    Reports, orders and fetches dated before `since` are not reloaded into the fact tables.
    """
    report = JobReport()

    def wrap_fetch_job(
        load: Callable[[Warehouse, DataFrame], JobReport],
    ) -> Callable[[], JobReport]:
        return lambda: load(
            warehouse, source["web_fetches"].filter(in_date_range("fetched_at", since))
        )

    def run_intake() -> JobReport:
        recipes = get_current_recipes(source["product_materials"])
        return intake.run_intake(
            warehouse, order_files, position_files, recipes, run_date
        )

    def run_sequentially(**jobs: Callable[[], JobReport]) -> None:
        for name, job in jobs.items():
            if any(upstream in report.failures for upstream in jobs):
                log.warning("Leaving out '%s', which needs a job that has failed", name)
                continue
            with report.tolerating(name):
                job_report = job()
                report.counts.update(
                    {
                        f"{name}, {metric}": count
                        for metric, count in job_report.counts.items()
                    }
                )
                job_report.raise_failures()

    chains = (
        {
            "intake": run_intake,
            "facts": lambda: facts.load_facts(warehouse, source, run_date, True, since),
        },
        {"dimensions": lambda: dimensions.load_dimensions(warehouse, source)},
        {"recipes": lambda: dimensions.reload_recipes(warehouse, source)},
        {
            "power prices": wrap_fetch_job(market_prices.load_power_prices),
            "forecast": lambda: _run_forecast(warehouse),
        },
        {"steel prices": wrap_fetch_job(market_prices.load_steel_prices)},
        {"news": wrap_fetch_job(news.load_news)},
    )
    run_concurrently(
        warehouse.spark, *(partial(run_sequentially, **chain) for chain in chains)
    )
    report.details = summarize_tables(warehouse)
    return report
