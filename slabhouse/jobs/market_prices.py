"""Power price and steel price ingestion jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slabhouse.folder import Folder
from slabhouse.jobs.steps import (
    JobReport,
    add_time_keys,
    quarantine_rows,
    run_concurrently,
)
from slabhouse.operators.joins import skew_join
from slabhouse.plans import power_prices, steel_prices
from slabhouse.scratch import materialize, staged
from slabhouse.sinks.market_files import append_to_files
from slabhouse.sinks.table import TableSpec
from slabhouse.sources import power_json, price_files, responses, steel_pages
from slabhouse.warehouse import (
    FACT_POWER_PRICE,
    MARKET_PRICES,
    SKIPPED_POWER_RESPONSES,
    SKIPPED_STEEL_PAGES,
    Warehouse,
)


def bootstrap_price_history(warehouse: Warehouse, lines: DataFrame) -> JobReport:
    """Seed each market's CSV history from its existing files, skipping markets that already have a history."""
    history = warehouse.price_history
    with history.files.loads.begin() as load:
        if history.files.exists():
            lines = skew_join(lines, history.ends.read(), ["market_id"], "left_anti")
        return JobReport({"lines adopted": history.append(lines, load).count})


def append_price_history(warehouse: Warehouse, hourly_prices: DataFrame) -> JobReport:
    """Append the hours that the CSV history lacks. The report's details are the new price lines."""
    history = warehouse.price_history
    incoming = materialize(power_prices.build_history_lines(hourly_prices))
    with history.files.loads.begin() as load:
        write_result = history.append(
            power_prices.find_missing_lines(incoming, history.lines_around(incoming)),
            load,
        )
    price_lines = write_result.read().filter(col("raw_line") != price_files.HEADER)
    return JobReport({"new history lines": price_lines.count()}, price_lines)


def update_price_files(folder: Folder, fetches: DataFrame) -> JobReport:
    """Append missing hourly prices to each market's plain-text price file for downstream tools.

    The files are the only state, so a rerun appends only what an interrupted run didn't write.
    """
    hourly_prices = power_prices.aggregate_hourly_readings(
        power_json.readings(power_json.parse_responses(fetches))
    )
    incoming, existing = run_concurrently(
        folder.spark,
        lambda: materialize(power_prices.build_history_lines(hourly_prices)),
        lambda: price_files.read_price_files(folder.spark, folder.make().path),
    )
    with staged(power_prices.find_missing_lines(incoming, existing)) as missing_lines:
        append_to_files(folder, missing_lines)
        return JobReport(
            {
                "new price lines": missing_lines.filter(
                    col("raw_line") != price_files.HEADER
                ).count()
            }
        )


def _store_prices(
    warehouse: Warehouse, spec: TableSpec, prices: DataFrame, time_keys: DataFrame
) -> int:
    add_time_keys(warehouse, time_keys)
    return warehouse[spec].upsert(prices).count


def load_power_prices(warehouse: Warehouse, fetches: DataFrame) -> JobReport:
    """Parse JSON responses into hourly prices and write them to the fact table and the CSV history.

    Responses are parsed once. Each output catches up independently, so an interruption between the writes is safe.
    """
    # Stage to files, which are compressed and re-split. Caching would hold each input split as one much larger block.
    with staged(power_json.parse_responses(fetches)) as parsed:
        hourly_prices, skipped_count = run_concurrently(
            warehouse.spark,
            lambda: materialize(power_prices.resample(power_json.readings(parsed))),
            lambda: quarantine_rows(
                warehouse[SKIPPED_POWER_RESPONSES], responses.skipped(parsed)
            ),
        )
    saved_count, history_report = run_concurrently(
        warehouse.spark,
        lambda: _store_prices(
            warehouse,
            FACT_POWER_PRICE,
            power_prices.get_current_prices(hourly_prices),
            time_keys=hourly_prices,
        ),
        lambda: append_price_history(warehouse, hourly_prices),
    )
    return JobReport(
        {
            "hourly prices saved": saved_count,
            **history_report.counts,
            "responses newly skipped": skipped_count,
        }
    )


def load_steel_prices(warehouse: Warehouse, fetches: DataFrame) -> JobReport:
    """Upsert the latest quote for each local hour and quarantine pages without a quote."""
    pages = materialize(steel_pages.parse_pages(fetches))
    prices = steel_prices.get_hourly_prices(pages)
    saved_count, skipped_count = run_concurrently(
        warehouse.spark,
        lambda: _store_prices(warehouse, MARKET_PRICES, prices, time_keys=prices),
        lambda: quarantine_rows(
            warehouse[SKIPPED_STEEL_PAGES], responses.skipped(pages)
        ),
    )
    return JobReport(
        {"hourly prices saved": saved_count, "pages newly skipped": skipped_count}
    )
