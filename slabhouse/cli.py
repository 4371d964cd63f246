"""Command-line interface with one subcommand per scheduled job, plus streams, queries and exports.

Each subcommand is a function whose docstring provides the help text and whose parameters define the options.
"""

import argparse
import inspect
import logging
import sys
import tomllib
from collections import ChainMap
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slabhouse.folder import Folder
from slabhouse.functions.clock import in_date_range
from slabhouse.jobs import (
    daily,
    dimensions,
    extract,
    facts,
    intake,
    market_prices,
    news,
    price_analysis,
    price_forecast,
)
from slabhouse.jobs.steps import FailedSteps, JobReport
from slabhouse.plans import forecast_reports, price_series
from slabhouse.plans.master_data import get_current_recipes
from slabhouse.plans.news import DEFAULT_RULES, NewsRules
from slabhouse.plans.production import SHIFT_HOURS
from slabhouse.queries.catalog import QUERIES
from slabhouse.session import build_session
from slabhouse.sinks.loads import LoadConflict
from slabhouse.sources import price_files, responses
from slabhouse.sources.database import Database
from slabhouse.sources.tables import SourceTables
from slabhouse.streaming import (
    feed_news,
    order_intake,
    power_prices,
    price_lines,
    production_totals,
    stock_alerts,
)
from slabhouse.streaming.running import Pace
from slabhouse.warehouse import TABLES, Warehouse

_STREAMS = {
    "power-prices": power_prices.start,
    "price-lines": price_lines.start,
    "production-totals": production_totals.start,
    "stock-alerts": stock_alerts.start,
}

_OPTIONS = {
    "source": {"help": "folder of source tables"},
    "warehouse": {"help": "folder of the stored tables"},
    "database": {
        "type": Database.from_file,
        "help": "TOML file with the JDBC address and one statement per table",
    },
    "from_intake": {
        "action": "store_true",
        "help": "take sales and stock from the tables that run-intake keeps",
    },
    "run_day": {
        "type": date.fromisoformat,
        "help": "the day to run for, such as 2025-04-30",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "skip input from before this day, which earlier runs have loaded",
    },
    "first_day": {"type": date.fromisoformat, "help": "first day of the range"},
    "last_day": {"type": date.fromisoformat, "help": "last day of the range, included"},
    "orders": {"help": "file or folder with the orders"},
    "positions": {"help": "file or folder with the positions"},
    "path": {"help": "file or folder"},
    "market_id": {"type": int, "help": "the market that the prices belong to"},
    "kind": {"choices": responses.FETCH_KINDS},
    "strict": {
        "action": "store_true",
        "help": "fail on a line with an unreadable time",
    },
    "retrain": {"action": "store_true", "help": "fit a new model even if one is saved"},
    "passes": {
        "type": int,
        "help": "fit a new model in this many passes and show its learning curve",
    },
    "before": {
        "type": date.fromisoformat,
        "help": "use only prices from before this day, to make up a missed run",
    },
    "hours": {"type": int, "help": "how many consecutive hours are needed"},
    "stream": {"choices": _STREAMS},
    "inbox": {"help": "folder in which Parquet files land"},
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "files_per_batch": {
        "type": int,
        "help": "take a backlog in batches of this many files",
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "a name shown by list-queries",
    },
    "settings": {
        "type": tomllib.loads,
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "such as run_day=2025-05-02",
    },
    "rules": {
        "type": NewsRules.from_file,
        "help": "TOML file with keywords, categories and word scores",
    },
    "statement": {"help": "a Spark SQL query over the warehouse's tables"},
}

_COMMANDS: dict[str, Callable[..., JobReport]] = {}


def command(function: Callable[..., JobReport]) -> Callable[..., JobReport]:
    """Register a function as a subcommand under its hyphenated name."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_fetches(source: SourceTables, since: date | None) -> DataFrame:
    return source["web_fetches"].filter(in_date_range("fetched_at", since))


def _read_price_history(warehouse: Warehouse) -> DataFrame:
    return price_files.points(warehouse.price_history.lines())


@command
def extract_tables(source: SourceTables, database: Database) -> JobReport:
    """Extract the operational database into a new directory of source tables."""
    return extract.extract_tables(database, source)


@command
def run_all(
    warehouse: Warehouse,
    source: SourceTables,
    orders: str,
    positions: str,
    run_day: date,
    since: date | None = None,
) -> JobReport:
    """Run all scheduled jobs for a day, from order intake to the price forecast."""
    return daily.run_day(warehouse, source, orders, positions, run_day, since)


@command
def load_dimensions(warehouse: Warehouse, source: SourceTables) -> JobReport:
    """Upsert the customer, machine, material and product dimensions."""
    return dimensions.load_dimensions(warehouse, source)


@command
def reload_recipes(warehouse: Warehouse, source: SourceTables) -> JobReport:
    """Overwrite the bill of materials with the source data."""
    return dimensions.reload_recipes(warehouse, source)


@command
def load_facts(
    warehouse: Warehouse,
    source: SourceTables,
    run_day: date,
    from_intake: bool = False,
    since: date | None = None,
) -> JobReport:
    """Load the production and sales facts and the day's stock snapshot."""
    return facts.load_facts(warehouse, source, run_day, from_intake, since)


@command
def complete_time_dimension(warehouse: Warehouse) -> JobReport:
    """Insert missing time dimension rows referenced by the production, stock and news facts."""
    return facts.complete_time_dimension(warehouse)


@command
def backfill_production(
    warehouse: Warehouse,
    source: SourceTables,
    first_day: date | None = None,
    last_day: date | None = None,
) -> JobReport:
    """Backfill the operational production table for a date range."""
    return facts.backfill_production(warehouse, source, first_day, last_day)


@command
def backfill_stock(
    warehouse: Warehouse, source: SourceTables, first_day: date, last_day: date
) -> JobReport:
    """Rebuild the daily stock snapshots for a date range."""
    return facts.backfill_stock_snapshots(warehouse, source, first_day, last_day)


@command
def take_over(warehouse: Warehouse, source: SourceTables, last_day: date) -> JobReport:
    """Bootstrap the order, purchase and stock tables from a legacy intake system, up to a cutover date."""
    return intake.take_over(warehouse, source, last_day)


@command
def run_intake(
    warehouse: Warehouse,
    source: SourceTables,
    orders: str,
    positions: str,
    run_day: date,
) -> JobReport:
    """Import the order and position CSV files, create purchase orders and update the day's stock."""
    return intake.run_intake(
        warehouse,
        orders,
        positions,
        get_current_recipes(source["product_materials"]),
        run_day,
    )


@command
def load_power_prices(
    warehouse: Warehouse, source: SourceTables, since: date | None = None
) -> JobReport:
    """Load hourly prices from landed JSON responses into the warehouse and the CSV history."""
    return market_prices.load_power_prices(warehouse, _read_fetches(source, since))


@command
def load_steel_prices(
    warehouse: Warehouse, source: SourceTables, since: date | None = None
) -> JobReport:
    """Load steel price quotes from landed pages."""
    return market_prices.load_steel_prices(warehouse, _read_fetches(source, since))


@command
def load_news(
    warehouse: Warehouse,
    source: SourceTables,
    since: date | None = None,
    rules: NewsRules = DEFAULT_RULES,
) -> JobReport:
    """Load news articles from landed section pages and feeds."""
    return news.load_news(warehouse, _read_fetches(source, since), rules)


@command
def load_response_files(
    warehouse: Warehouse, path: str, kind: str, market_id: int = 1
) -> JobReport:
    """Load saved JSON, HTML or RSS files using the loader for the given response kind."""
    loaders = {
        "power_price": market_prices.load_power_prices,
        "steel_price": market_prices.load_steel_prices,
        "news_section": news.load_section_news,
        "news_feed": news.load_feed_news,
    }
    return loaders[kind](
        warehouse, responses.read_response_files(warehouse.spark, path, kind, market_id)
    )


@command
def import_price_file(warehouse: Warehouse, path: str, market_id: int = 1) -> JobReport:
    """Bootstrap a market's CSV history from an existing price file."""
    return market_prices.bootstrap_price_history(
        warehouse, price_files.read_price_file(warehouse.spark, path, market_id)
    )


@command
def import_price_files(warehouse: Warehouse, path: str) -> JobReport:
    """Bootstrap the CSV history for multiple markets from price files in `market_id=<id>` partition directories."""
    return market_prices.bootstrap_price_history(
        warehouse, price_files.read_price_files(warehouse.spark, path)
    )


@command
def update_price_files(
    source: SourceTables, path: str, since: date | None = None
) -> JobReport:
    """Append new hourly prices from landed JSON responses to one plain price file per market."""
    return market_prices.update_price_files(
        Folder(source.spark, path), _read_fetches(source, since)
    )


@command
def export_price_files(warehouse: Warehouse, path: str) -> JobReport:
    """Export the CSV history to a new directory as plain price files, partitioned by market."""
    price_files.write_price_files(warehouse.price_history.lines(), path)
    return JobReport()


@command
def validate_prices(warehouse: Warehouse, strict: bool = False) -> JobReport:
    """Validate every line of the CSV history and store the rejected lines."""
    return price_analysis.validate_prices(
        warehouse, warehouse.price_history.lines(), strict
    )


@command
def explore_prices(warehouse: Warehouse) -> JobReport:
    """Write price statistics and chart data for each market."""
    return price_analysis.explore_prices(warehouse, warehouse.price_history.lines())


@command
def train_model(
    warehouse: Warehouse, retrain: bool = False, passes: int | None = None
) -> JobReport:
    """Train and save the price model, unless a saved model already exists."""
    frames = price_forecast.prepare_frames(_read_price_history(warehouse))
    if passes:
        return price_forecast.train_iteratively(warehouse, frames, passes)
    return price_forecast.train(warehouse, frames, retrain)


@command
def evaluate_model(warehouse: Warehouse) -> JobReport:
    """Evaluate the saved price model on the holdout windows."""
    return price_forecast.evaluate(
        warehouse, price_forecast.prepare_frames(_read_price_history(warehouse))
    )


@command
def forecast_prices(warehouse: Warehouse, before: date | None = None) -> JobReport:
    """Forecast and store the next day's 24 hourly prices for each market."""
    points = _read_price_history(warehouse)
    return price_forecast.forecast_next_day(
        warehouse, price_series.filter_before_day(points, before) if before else points
    )


@command
def find_cheapest_hours(
    warehouse: Warehouse, first_day: date | None = None, hours: int = SHIFT_HOURS
) -> JobReport:
    """Show the hours with the lowest power prices per market and day, based on the stored forecasts."""
    forecasts = price_forecast.read_forecasts(warehouse, first_day)
    return JobReport(details=forecast_reports.cheapest_hours(forecasts, hours))


@command
def check_forecasts(warehouse: Warehouse, first_day: date | None = None) -> JobReport:
    """Evaluate the stored forecasts against actual prices."""
    return price_forecast.check_forecasts(warehouse, first_day)


@command
def follow(
    warehouse: Warehouse,
    stream: str,
    inbox: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> JobReport:
    """Run a streaming query over the files in a landing directory."""
    _STREAMS[stream](
        warehouse, inbox, Pace(interval, files_per_batch)
    ).awaitTermination()
    return JobReport()


@command
def follow_news(
    warehouse: Warehouse,
    inbox: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    rules: NewsRules = DEFAULT_RULES,
) -> JobReport:
    """Stream feed responses from a landing directory and store the economic articles."""
    feed_news.start(
        warehouse, inbox, Pace(interval, files_per_batch), rules
    ).awaitTermination()
    return JobReport()


@command
def follow_orders(
    warehouse: Warehouse,
    source: SourceTables,
    orders: str,
    positions: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> JobReport:
    """Stream order and position files from their landing directories and create purchase orders."""
    order_intake.start(
        warehouse, orders, positions, source, Pace(interval, files_per_batch)
    ).awaitTermination()
    return JobReport()


@command
def compact(warehouse: Warehouse) -> JobReport:
    """Compact the small files created by appends in each table."""
    for spec in TABLES.values():
        warehouse[spec].compact()
    return JobReport()


@command
def list_superseded(warehouse: Warehouse) -> JobReport:
    """List the paths superseded by later loads or orphaned by aborted loads, for cleanup."""
    tables = [warehouse[spec] for spec in TABLES.values()]
    paths = {
        path
        for table in tables
        for path in (*table.superseded_paths(), *table.loads.superseded_versions())
    }
    for path in sorted(paths):
        print(path)
    return JobReport()


@command
def sql(warehouse: Warehouse, statement: str) -> JobReport:
    """Query or export the warehouse tables with Spark SQL."""
    warehouse.create_views()
    return JobReport(details=warehouse.spark.sql(statement))


@command
def query(source: SourceTables, name: str, settings: Sequence[dict] = ()) -> JobReport:
    """Run a report, or a dry run of a job, against the full source tables."""
    return JobReport(
        details=QUERIES[name](source.spark, source.folder, **ChainMap(*settings))
    )


@command
def list_queries() -> JobReport:
    """List each query's name, description and settings with their defaults."""
    for name, function in QUERIES.items():
        parameters = inspect.signature(function).parameters.values()
        defaults = (
            f"[{p.name}={p.default}]".lower()
            for p in parameters
            if isinstance(p.default, date | int)
        )
        print(f"{name}:", inspect.getdoc(function), *defaults)
    return JobReport()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slabhouse")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subparser.set_defaults(function=function)
        parameters = inspect.signature(function).parameters
        for option, parameter in parameters.items():
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **kwargs, **_OPTIONS[option]
            )
        if "warehouse" in parameters:
            subparser.add_argument(
                "--grain",
                choices=("day", "month"),
                default="day",
                help="size of its partitions",
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def _resolve_argument(
    name: str, args: argparse.Namespace, spark: SparkSession
) -> object:
    if name == "warehouse":
        return Warehouse(spark, args.warehouse, args.grain)
    if name == "source":
        return SourceTables(spark, args.source)
    return getattr(args, name)


def _print_report(report: JobReport, output_path: str | None) -> None:
    for name, count in report.counts.items():
        print(f"{name}: {count}")
    if report.details is not None and output_path:
        report.details.write.parquet(output_path)
    elif report.details is not None:
        report.details.show(50, truncate=60)
    for name, error in report.failures.items():
        print(f"{name} failed: {error}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it or any of its steps failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slabhouse").setLevel(logging.INFO)
    parameters = inspect.signature(args.function).parameters
    try:
        report = args.function(
            *(_resolve_argument(name, args, build_session()) for name in parameters)
        )
    except FailedSteps as error:
        report = error.report
    except (
        price_forecast.NoSavedModel,
        price_analysis.BadPriceLine,
        LoadConflict,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    _print_report(report, args.output)
    return 1 if report.failures else 0
