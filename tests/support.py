"""Test helpers for building input data, comparing results and simulating job crashes."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from slabhouse.folder import Folder
from slabhouse.sources.schemas import SCHEMAS
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import TABLES

day = date.fromisoformat
time = datetime.fromisoformat


def _cast_value(value, arrow_type):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(arrow_type):
        return day(value) if pa.types.is_date(arrow_type) else time(value)
    return value


def create_arrow_table(schema, rows):
    """Create an Arrow table from rows and a DDL schema or source table name.

    Dates, timestamps and decimals may be passed as strings.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        {
            f.name: _cast_value(value, f.type)
            for f, value in zip(arrow_schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_rows(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)


class SourceBuilder(SourceTables):
    """Populates a directory of source tables with test data."""

    @classmethod
    def empty(cls, spark, folder):
        return cls(spark, str(folder)).put(**dict.fromkeys(SCHEMAS, ()))

    def put(self, **tables):
        for name, rows in tables.items():
            write_rows(f"{self.folder}/{name}.parquet", name, rows)
        return self

    def spoil(self, table_name):
        Path(self.folder, f"{table_name}.parquet").write_text(
            "Made up for the test: this is no Parquet file."
        )


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(spark, expression, values, value_type="string"):
    """Evaluate `expression(column)` for each value and return the results in input order."""
    indexed_df = create_df(
        spark, f"place int, value {value_type}", enumerate(values)
    ).repartition(1)
    return [
        result
        for _, result in collect_sorted_rows(
            indexed_df.select("place", expression(col("value")))
        )
    ]


def snapshot_warehouse(warehouse):
    """Return the contents of every existing table so that two warehouses can be compared."""
    dfs_by_table = {
        name: warehouse[spec].read()
        for name, spec in TABLES.items()
        if warehouse[spec].exists()
    }
    return {name: Counter(map(repr, df.collect())) for name, df in dfs_by_table.items()}


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches(df, expected):
    """Assert that the DataFrame has the Arrow table's schema and rows, within floating-point tolerance."""
    actual = df.toArrow()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert actual.num_rows == expected.num_rows
    approx_columns = [
        f.name
        for f in actual.schema
        if pa.types.is_floating(f.type) or pa.types.is_list(f.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in approx_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in approx_columns:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        np.testing.assert_allclose(
            actual_col.to_numpy(),
            expected_col.to_numpy(),
            rtol=1e-9,
            atol=1e-11,
            err_msg=name,
        )


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_before_landing(spec):
    """Simulate a crash after a load writes its data files, but before it writes the version file that commits them."""
    original_create_file = Folder.create_file

    def create_file_or_crash(versions_folder, name, text):
        if Path(versions_folder.path).parent.name == (spec.group or spec.name):
            raise SimulatedCrash
        return original_create_file(versions_folder, name, text)

    with mock.patch.object(Folder, "create_file", create_file_or_crash):
        yield


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_price_line(start, price):
    price_text = f"{price:.2f}".replace(".", ",")
    return f"{start:%d.%m.%Y;%H:%M};CET;{start + timedelta(hours=1):%H:%M};CET;{price_text}"


def price_lines(prices_by_market, start=time("2025-03-01")):
    """Build `price_history` rows with consecutive hourly prices for each market."""
    lines = [
        (market_id, make_price_line(start + timedelta(hours=hour), price))
        for market_id, prices in prices_by_market.items()
        for hour, price in enumerate(prices)
    ]
    return [(line_no, *line) for line_no, line in enumerate(lines, start=1)]


# The helpers below build synthetic responses, pages and feeds.
def make_fetch_row(
    fetch_id, kind, body, fetched_at="2025-03-01 12:00", status=200, market_id=1
):
    return (
        fetch_id,
        kind,
        market_id,
        "https://site.example/",
        fetched_at,
        status,
        body,
    )


def make_power_body(*readings):
    return json.dumps(
        {
            "unit": "ct/kWh",
            "data": [{"date": ts, "value": value} for ts, value in readings],
        }
    )


def steel_body(chart):
    return f"<html><body><script>var ready = true;\nTEChartsMeta = {chart};</script></body></html>"


def make_list_item(link, title, summary):
    return f'<li><h2><a href="{link}">{title}</a></h2><p>{summary}</p></li>'


def make_section_body(*items):
    return (
        f'<html><body><ul class="wide loop-block">{"".join(items)}</ul></body></html>'
    )


def make_feed_item(
    link="l",
    title="Stahl",
    description="Text",
    published="Wed, 05 Feb 2025 07:15:00 +0100",
):
    fields = {
        "title": title,
        "link": link,
        "description": description,
        "pubDate": published,
    }
    return (
        "<item>"
        + "".join(f"<{k}>{v}</{k}>" for k, v in fields.items() if v is not None)
        + "</item>"
    )


def make_feed_body(*items):
    return f'<?xml version="1.0"?><rss version="2.0"><channel><title>T</title>{"".join(items)}</channel></rss>'
