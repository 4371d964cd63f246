"""Data skew tests: power price responses arrive in bursts, so a few input splits can hold all of them."""

import pytest
from pyspark.sql.functions import spark_partition_id

from slabhouse.jobs import market_prices
from slabhouse.plans import power_prices
from slabhouse.queries.daily import daily_warehouse_job
from slabhouse.sources.schemas import SCHEMAS
from slabhouse.warehouse import FACT_POWER_PRICE, SKIPPED_POWER_RESPONSES
from tests.support import (
    SourceBuilder,
    make_fetch_row,
    create_df,
    make_power_body,
    price_lines,
    collect_sorted_rows,
    settings,
    write_rows,
)

MARKETS = 2_000
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "4k",
    "parquet.block.size": "4096",
}


@pytest.fixture
def crowded(spark, tmp_path):
    """Build skewed source tables: one single-row fetch file per core, plus one with a response for every market."""
    empty_tables = {name: () for name in SCHEMAS if name != "web_fetches"}
    source = SourceBuilder(spark, str(tmp_path / "crowded")).put(**empty_tables)
    power_rows = [
        make_fetch_row(
            market,
            "power_price",
            make_power_body(("2025-03-20T07:15:00Z", market / 4)),
            market_id=market,
        )
        for market in range(MARKETS)
    ]
    steel_batches = [
        [make_fetch_row(MARKETS + core, "steel_price", None)]
        for core in range(spark.sparkContext.defaultParallelism)
    ]
    for file_index, rows in enumerate([power_rows, *steel_batches]):
        write_rows(
            f"{source.path_of('web_fetches')}/{file_index}.parquet", "web_fetches", rows
        )
    return source


@pytest.fixture
def readings_by_task(spark, monkeypatch):
    """Configure small input splits and record the per-partition row counts of the input to `resample`."""
    counts = []
    original_resample = power_prices.resample

    def count_and_resample(readings_df):
        counts.extend(
            count
            for _, count in readings_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_resample(readings_df)

    monkeypatch.setattr(power_prices, "resample", count_and_resample)
    with settings(spark, SMALL_SPLITS_CONF):
        yield counts


def test_power_price_load_rebalances_skewed_split(warehouse, crowded, readings_by_task):
    market_prices.load_power_prices(warehouse, crowded["web_fetches"])
    assert sum(readings_by_task) == MARKETS
    assert max(readings_by_task) <= MARKETS / 4
    expected = [(market, "2025-03-20:08-00", market / 4) for market in range(MARKETS)]
    assert collect_sorted_rows(warehouse[FACT_POWER_PRICE].read()) == expected


def test_daily_job_rebalances_skewed_split(spark, crowded, readings_by_task):
    crowded.put(price_history=price_lines({1: [hour % 24 for hour in range(400)]}))
    row_counts = dict(
        collect_sorted_rows(
            daily_warehouse_job(spark, crowded.folder), "target", "rows_stored"
        )
    )
    assert sum(readings_by_task) == row_counts["power_price"] == MARKETS
    assert max(readings_by_task) <= MARKETS / 4
    assert row_counts["forecast"] == 24


def test_staging_handles_malformed_elements_and_preserves_decimal_precision(
    spark, warehouse
):
    # Synthetic responses, deliberately malformed.
    values = [
        "4.105",
        "4.104999999999999999",
        "1e2",
        "-3",
        '"7"',
        "true",
        "null",
        '{"a": [1]}',
    ]
    readings = [
        f'{{"date": "2025-02-05T0{hour}:00:00+01:00", "value": {value}}}'
        for hour, value in enumerate(values)
    ]
    data = ", ".join(["7", "null", "[]", "{}", *readings])
    duplicate_key_body = f'{{"unit": 1, "unit": 2, "data": [7, null, {readings[0]}]}}'
    bodies = [f'{{"data": [{data}]}}', duplicate_key_body, '{"data": []}', "{", None]
    fetch_rows = [
        make_fetch_row(index, "power_price", body, market_id=index)
        for index, body in enumerate(bodies)
    ]
    market_prices.load_power_prices(
        warehouse, create_df(spark, "web_fetches", fetch_rows)
    )

    prices = [
        price for *_, price in collect_sorted_rows(warehouse[FACT_POWER_PRICE].read())
    ]
    assert prices == [4.105, 4.105, 100.0, -3.0, None, None, None, None, 4.105]
    lines = collect_sorted_rows(
        warehouse.price_history.lines(), "market_id", "line_no", "raw_line"
    )
    assert [line.rpartition(";")[2] for *_, line in lines] == [
        "Preis",
        "4,11",
        "4,10",
        "100,00",
        "-3,00",
        "Preis",
        "4,11",
    ]
    skipped = collect_sorted_rows(
        warehouse[SKIPPED_POWER_RESPONSES].read(), "fetch_id", "outcome"
    )
    assert skipped == [(2, "empty"), (3, "invalid_json"), (4, "failed")]
