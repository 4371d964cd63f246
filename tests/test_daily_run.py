"""Tests for the end-to-end daily run and the plain-text price files."""

from pathlib import Path

from slabhouse import warehouse as tables
from slabhouse.cli import main
from slabhouse.folder import Folder
from slabhouse.jobs import daily, intake, market_prices
from slabhouse.queries.daily_sql import DAILY_WAREHOUSE_JOB
from slabhouse.queries.dry_run import RUN_DAY, write_scratch_csv_files
from slabhouse.sources.price_files import HEADER
from slabhouse.warehouse import Warehouse
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import (
    assert_matches,
    day,
    make_fetch_row,
    create_df,
    make_power_body,
    collect_sorted_rows,
    run_duckdb_query,
    stop_before_landing,
)


def test_failures_block_only_downstream_jobs_and_rerun_recovers(
    spark, tmp_path, source
):
    warehouse, source = Warehouse(spark, str(tmp_path / "stored"), "month"), source.put(
        **EdgeCaseRowGenerator(seed=5).tables()
    )
    csv_files = [
        write_scratch_csv_files(source, table)
        for table in ("customer_orders", "order_positions")
    ]
    intake.take_over(warehouse, source, day("2025-04-29"))
    market_prices.bootstrap_price_history(warehouse, source["price_history"])

    with stop_before_landing(tables.STOCK_LEDGER), stop_before_landing(
        tables.PRICE_HISTORY_FILES
    ):
        report = daily.run_day(warehouse, source, *csv_files, RUN_DAY)
    assert sorted(report.failures) == ["intake", "power prices"]
    empty_targets = [
        target
        for target, row_count, *_ in collect_sorted_rows(report.details)
        if not row_count
    ]
    assert empty_targets == ["forecast", "production", "sales", "stock"]

    for _ in range(2):
        report = daily.run_day(warehouse, source, *csv_files, RUN_DAY).raise_failures()
        assert_matches(
            report.details, run_duckdb_query(source.folder, DAILY_WAREHOUSE_JOB)
        )
    assert warehouse[tables.PRICE_MODEL].loads.latest().number == 1


def test_update_price_files_appends_in_fetch_order_and_is_idempotent(spark, tmp_path):
    def make_line(hour, price):
        return f"05.02.2025;{hour:02}:00;CET;{hour + 1:02}:00;CET;{price},00"

    def make_power_fetch(fetch_id, market_id, *hours):
        body = make_power_body(
            *((f"2025-02-05T{hour:02}:00:00+01:00", fetch_id) for hour in hours)
        )
        return make_fetch_row(fetch_id, "power_price", body, market_id=market_id)

    def update_files(*fetch_rows):
        report = market_prices.update_price_files(
            Folder(spark, str(folder)), create_df(spark, "web_fetches", fetch_rows)
        )
        return report.counts["new price lines"]

    # The existing file ends with a synthetic corrupt line and no trailing newline.
    folder = tmp_path / "price files"
    existing_text = '\n05.02.2025;07:00;"cut'
    (folder / "market_id=1").mkdir(parents=True)
    (folder / "market_id=1/prices.csv").write_text(existing_text)
    fetch_rows = [
        make_power_fetch(1, 1, 7, 10, 9),
        make_power_fetch(2, 1, 8, 9),
        make_power_fetch(3, -2, 7),
        make_fetch_row(4, "power_price", "{"),
    ]
    assert [
        update_files(*fetch_rows[2:]),
        update_files(*fetch_rows),
        update_files(*fetch_rows),
    ] == [1, 3, 0]
    assert {
        str(file.relative_to(folder)): file.read_text() for file in folder.glob("*/*")
    } == {
        "market_id=1/prices.csv": f"{existing_text}\n{make_line(9, 1)}\n{make_line(10, 1)}\n{make_line(8, 2)}\n",
        "market_id=-2/prices.csv": f"{HEADER}\n{make_line(7, 3)}\n",
    }


def test_price_history_export_import_round_trip(spark, warehouse, tmp_path):
    lines = [
        (1, -3, HEADER),
        (1, 12, ""),
        (2, -3, "05.02.2025;07:00;CET;08:00;CET;1,00"),
        (2, 12, '"x'),
    ]
    market_prices.bootstrap_price_history(
        warehouse, create_df(spark, "price_history", lines)
    )
    target_warehouse = Warehouse(spark, str(tmp_path / "other"))
    export_path = str(Path(tmp_path, "exported"))
    assert (
        main(
            [
                "export-price-files",
                "--warehouse",
                warehouse.folder.path,
                "--path",
                export_path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "import-price-files",
                "--warehouse",
                target_warehouse.folder.path,
                "--path",
                export_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(target_warehouse.price_history.lines()) == lines
