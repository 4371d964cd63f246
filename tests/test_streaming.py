"""Test that streams produce the same tables regardless of batch boundaries, restarts and replays."""

import os
import random
import time
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slabhouse import warehouse as tables
from slabhouse.queries import streams_sql
from slabhouse.streaming import (
    feed_news,
    order_intake,
    power_prices,
    price_lines,
    production_totals,
    stock_alerts,
)
from slabhouse.streaming.running import Pace
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import (
    SourceBuilder,
    assert_matches,
    create_df,
    collect_sorted_rows,
    run_duckdb_query,
    stop_before_landing,
    write_rows,
)

# Stream name -> (module, source tables, target table, SQL for the expected result).
STREAMS = {
    "power prices": (
        power_prices,
        ["web_fetches"],
        tables.HOURLY_POWER_PRICES,
        streams_sql.STREAM_HOURLY_POWER_PRICE,
    ),
    "price lines": (
        price_lines,
        ["price_history"],
        tables.PRICE_POINTS,
        streams_sql.STREAM_PRICE_HISTORY_DEDUP,
    ),
    "totals": (
        production_totals,
        ["production_orders"],
        tables.PRODUCTION_TOTALS,
        streams_sql.STREAM_PRODUCTION_TOTALS,
    ),
    "news": (
        feed_news,
        ["web_fetches"],
        tables.FEED_NEWS,
        f"SELECT * EXCLUDE (first_seen, last_seen) FROM ({streams_sql.STREAM_FEED_NEWS})",
    ),
    "alerts": (
        stock_alerts,
        ["stock_entries"],
        tables.STOCK_ALERTS,
        streams_sql.STREAM_STOCK_ALERTS,
    ),
    "intake": (
        order_intake,
        ["customer_orders", "order_positions"],
        tables.PURCHASES,
        streams_sql.STREAMED_PURCHASE_QUANTITIES,
    ),
}
ORDER_INDEPENDENT_STREAMS = {"power prices", "totals", "news", "alerts"}
NUM_BATCHES = 4
SECONDS_PER_YEAR = 366 * 86400


@pytest.fixture(scope="module")
def odd_source(spark, tmp_path_factory):
    return SourceBuilder.empty(spark, tmp_path_factory.mktemp("odd")).put(
        **EdgeCaseRowGenerator(seed=3).tables()
    )


def split_into_batches(source, table_name, shuffle):
    rows = pq.read_table(f"{source.folder}/{table_name}.parquet")
    rows = rows.sort_by(rows.column_names[0])
    if shuffle:
        rows = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
    batch_size = len(rows) // NUM_BATCHES + 1
    return [
        rows.slice(batch_index * batch_size, batch_size)
        for batch_index in range(NUM_BATCHES)
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_processes_old_files_and_ignores_replays(
    warehouse, odd_source, tmp_path, name
):
    module, source_tables, target_table, expected_sql = STREAMS[name]
    batches_by_dir = {
        tmp_path
        / table: split_into_batches(
            odd_source, table, name in ORDER_INDEPENDENT_STREAMS
        )
        for table in source_tables
    }
    master_data = [odd_source] if module is order_intake else []
    start_stream = partial(
        module.start, warehouse, *map(str, batches_by_dir), *master_data
    )
    expected = run_duckdb_query(odd_source.folder, expected_sql)

    def write_batches(prefix, *batch_indices, age_seconds=0):
        for input_dir, batches in batches_by_dir.items():
            input_dir.mkdir(exist_ok=True)
            for batch_index in batch_indices:
                pq.write_table(
                    batches[batch_index], input_dir / f"{prefix}-{batch_index}.parquet"
                )
                os.utime(
                    input_dir / f"{prefix}-{batch_index}.parquet",
                    (time.time() - age_seconds,) * 2,
                )

    write_batches("first", 0)
    start_stream().awaitTermination()
    write_batches("first", 1, 2)
    with stop_before_landing(target_table), pytest.raises(StreamingQueryException):
        start_stream().awaitTermination()
    write_batches("first", 3, age_seconds=SECONDS_PER_YEAR)
    start_stream().awaitTermination()
    assert_matches(
        warehouse[target_table].read().select(expected.column_names), expected
    )

    write_batches("again", 0, 2)
    start_stream().awaitTermination()
    assert_matches(
        warehouse[target_table].read().select(expected.column_names), expected
    )


def test_backlog_can_be_processed_in_multiple_batches(warehouse, tmp_path):
    for file_index in range(3):
        report = (
            file_index,
            1,
            "2025-01-01 08:00:30",
            float(file_index),
            None,
            1,
            80,
            5.0,
        )
        write_rows(
            tmp_path / f"inbox/{file_index}.parquet", "production_orders", [report]
        )
    query = production_totals.start(
        warehouse, str(tmp_path / "inbox"), Pace(files_per_batch=1)
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert collect_sorted_rows(
        warehouse[tables.PRODUCTION_TOTALS].read(), "reports", "output_qty", "scrap_qty"
    ) == [(1, 2.0, 0.0)]


def test_running_stream_alerts_once_per_material_shortage(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = stock_alerts.start(
        warehouse, str(input_dir), Pace(interval="100 milliseconds")
    )
    try:
        for stock_id, quantity in enumerate((4, None, 3, 5, 2)):
            write_rows(
                tmp_path / "entry.parquet",
                "stock_entries",
                [(stock_id, 1, quantity, 5, None)],
            )
            (tmp_path / "entry.parquet").rename(input_dir / f"{stock_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse[tables.STOCK_ALERTS].read(), "stock_id", "previous_quantity"
    ) == [(0, None), (4, 5)]


def test_running_order_stream_uses_updated_bill_of_materials(
    warehouse, source, tmp_path
):
    orders_dir = tmp_path / "orders"
    positions_dir = tmp_path / "positions"
    write_rows(
        orders_dir / "1.parquet",
        "customer_orders",
        [(1, 1, 1, "2025-01-01", 1, "2025-01-09")],
    )
    positions_dir.mkdir()
    query = order_intake.start(
        warehouse,
        str(orders_dir),
        str(positions_dir),
        source,
        Pace(interval="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        for version in (1, 2):
            source.put(product_materials=[(1, 1, 5, version, f"2025-01-0{version}")])
            write_rows(
                tmp_path / "position.parquet",
                "order_positions",
                [(version, version, 1, 10, 1, 1)],
            )
            (tmp_path / "position.parquet").rename(positions_dir / f"{version}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse[tables.PURCHASES].read(), "position_id", "quantity"
    ) == [(1, 10), (2, 20)]


def test_pending_position_blocks_later_rows_with_same_position_id(spark, warehouse):
    def process_batch(orders, positions):
        batch_dfs = (
            create_df(spark, "customer_orders", orders),
            create_df(spark, "order_positions", positions),
        )
        order_intake.apply_records(
            warehouse,
            *batch_dfs,
            create_df(spark, "product_materials", [(1, 1, 5, 1, "2025-01-01")]),
        )
        return collect_sorted_rows(
            warehouse[tables.PURCHASES].read(), "order_id", "quantity"
        )

    assert process_batch([], [(1, 7, 1, 10, 1, 2)]) == []
    assert (
        process_batch([(1, 1, 1, "2025-01-01", 1, "2025-01-09")], [(2, 7, 1, 99, 1, 1)])
        == []
    )
    assert process_batch([(2, 2, 1, "2030-01-01", 1, "2030-01-09")], []) == [(2, 10)]
    assert collect_sorted_rows(warehouse[tables.WAITING_POSITIONS].read()) == []
