"""Tests that an incremental batch reads and rewrites only the affected partitions, regardless of table size."""

import re
from pathlib import Path
from unittest import mock

from pyspark.sql.functions import spark_partition_id

from slabhouse import warehouse as tables
from slabhouse.jobs import intake, market_prices, news
from slabhouse.plans import power_prices
from slabhouse.sinks.table import Table
from slabhouse.sources import power_json
from slabhouse.streaming import order_intake, stock_alerts
from tests.support import (
    day,
    make_feed_body,
    make_feed_item,
    make_fetch_row,
    create_df,
    make_power_body,
    price_lines,
    collect_sorted_rows,
    settings,
)

LARGE_ID = 1 << 24 | 1 << 14


def get_accessed_partitions(table, operation):
    """Run `operation` and return two lists of existing partition names: those it read and those it replaced."""
    initial_paths = set(table.live_paths())
    with mock.patch.object(
        Table, "_scan", autospec=True, side_effect=Table._scan
    ) as scan_spy:
        operation()
    scanned_paths = {
        path
        for call in scan_spy.call_args_list
        for path in Table._paths(*call.args[:2])
    }
    return [
        sorted(Path(path).name for path in paths)
        for paths in (
            initial_paths & scanned_paths,
            initial_paths - set(table.live_paths()),
        )
    ]


def test_table_reads_use_partition_pruning(spark, warehouse, capsys):
    table = warehouse[tables.FACT_POWER_PRICE]
    for date in ("1999-12-31", "2025-03-01", "2025-03-02", "2040-01-02"):
        table.upsert(create_df(spark, table.spec.columns, [(1, f"{date}:07-00", 1.0)]))
    warehouse.create_views()
    single_day_df = spark.sql(
        "SELECT time_key FROM fact_power_price WHERE day = '2025-03-02'"
    )
    for df in (single_day_df, table.read_days(day("2025-03-02"), day("2040-01-01"))):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        assert re.search(
            r"PartitionFilters: \[[^\]]*= 2025-03-02", capsys.readouterr().out
        )
        assert collect_sorted_rows(df, "time_key") == [("2025-03-02:07-00",)]
    assert table.read_days(day("1999-12-31"), day("2040-01-02")).count() == 4


def test_resampling_thousand_year_gap_balances_tasks_and_limits_table_partitions(
    spark, warehouse
):
    body = make_power_body(("1019-02-05T07:00:00Z", 1), ("2019-02-05T07:00:00Z", 2))
    responses_df = power_json.parse_responses(
        create_df(spark, "web_fetches", [make_fetch_row(1, "power_price", body)])
    )
    hourly_df = power_prices.resample(power_json.readings(responses_df))
    partition_sizes = [
        size for _, size in hourly_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (day("2019-02-05") - day("1019-02-05")).days * 24 + 1
    assert max(partition_sizes) < 1.4 * sum(partition_sizes) / 8
    assert len(warehouse[tables.HOURLY_POWER_PRICES].partitions_of(hourly_df)) == 11


def test_posting_stock_movements_reads_only_run_day_partition(spark, warehouse):
    entries = [
        (1, 1, 100, 0, "2025-04-30"),
        (2, 1, 50, 0, "2025-01-01"),
        (3, 2, 1, 0, None),
    ]
    intake.bootstrap_table(
        warehouse, tables.STOCK_LEDGER, create_df(spark, "stock_entries", entries)
    )
    movements_df = create_df(
        spark,
        "material_id long, movement_date date, inflow long, outflow int",
        [(1, "2025-04-30", 5, 0)],
    )
    for path in warehouse[tables.STOCK_LEDGER].live_paths()[:-1]:
        for file in Path(path).glob("part-*"):
            file.write_text("Made up for the test: reading this file fails.")
    assert collect_sorted_rows(
        intake.post_stock_movements(warehouse, movements_df, day("2025-04-30")).read(),
        "stock_id",
        "quantity",
    ) == [(4, 55)]


def test_appending_prices_reads_only_affected_history_partitions(spark, warehouse):
    market_prices.bootstrap_price_history(
        warehouse, create_df(spark, "price_history", price_lines({1: [4.0] * 49}))
    )
    body = make_power_body(
        ("2025-03-03T00:00:00+01:00", 1), ("2025-03-03T01:00:00+01:00", 2)
    )
    fetches_df = create_df(
        spark, "web_fetches", [make_fetch_row(1, "power_price", body)]
    )
    accessed = get_accessed_partitions(
        warehouse.price_history.files,
        lambda: market_prices.load_power_prices(warehouse, fetches_df),
    )
    assert accessed == [["day=2025-03-03"], []]
    assert collect_sorted_rows(warehouse.price_history.lines())[49:] == [
        (50, 1, "03.03.2025;01:00;CET;02:00;CET;2,00")
    ]


def test_article_date_change_accesses_only_affected_partitions(spark, warehouse):
    def load_articles(**days_by_link):
        items = (
            make_feed_item(link, published=f"Sat, {day_of_month} Mar 2025 07:00:00 GMT")
            for link, day_of_month in days_by_link.items()
        )
        news.load_feed_news(
            warehouse,
            create_df(
                spark,
                "web_fetches",
                [make_fetch_row(1, "news_feed", make_feed_body(*items))],
            ),
        )

    load_articles(stays="01", moves="08")
    assert (
        get_accessed_partitions(
            warehouse[tables.NEWS], lambda: load_articles(moves="15")
        )
        == [["day=2025-03-08"]] * 2
    )
    stored_rows = collect_sorted_rows(warehouse[tables.NEWS].read(), "link", "time_key")
    assert stored_rows == [("moves", "2025-03-15:08-00"), ("stays", "2025-03-01:08-00")]


def test_stock_entry_accesses_only_its_stock_levels_bucket(spark, warehouse):
    def apply_batch(*entries):
        stock_alerts.apply_entries(
            warehouse, create_df(spark, "stock_entries", entries)
        )

    apply_batch((1, 1, 9, 5, None), (2, LARGE_ID, 9, 5, None))
    assert (
        get_accessed_partitions(
            warehouse[tables.STOCK_LEVELS], lambda: apply_batch((3, 1, 4, 5, None))
        )
        == [["bucket_of_1024=0"]] * 2
    )


def test_order_accesses_only_its_waiting_positions_bucket(spark, warehouse):
    def apply_batch(orders, positions):
        batch_dfs = (
            create_df(spark, "customer_orders", orders),
            create_df(spark, "order_positions", positions),
        )
        order_intake.apply_records(
            warehouse, *batch_dfs, create_df(spark, "product_materials", [])
        )

    apply_batch([], [(1, 1, 1, 1, 1, 1), (2, 2, 1, 1, 1, 2), (3, 3, 1, 1, 1, LARGE_ID)])
    waiting_table = warehouse[tables.WAITING_POSITIONS]
    order = (1, 1, 1, "2025-01-01", 1, "2025-01-09")
    assert (
        get_accessed_partitions(waiting_table, lambda: apply_batch([order], []))
        == [["bucket_of_1024=0"]] * 2
    )
    assert collect_sorted_rows(waiting_table.read(), "position_id") == [(2,), (3,)]
