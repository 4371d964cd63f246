"""Tests for physical plan properties that only matter at scale, run on small datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when, xxhash64

from slabhouse.functions.clock import at_hour, in_date_range
from slabhouse.operators import quantiles
from slabhouse.operators.ordered import number_rows
from slabhouse.plans import orders
from slabhouse.plans.power_prices import find_missing_lines
from slabhouse.queries.catalog import QUERIES
from slabhouse.scratch import materialize
from slabhouse.sources.price_files import format_line
from slabhouse.streaming import power_prices
from slabhouse.streaming.running import split_by_range
from tests.support import day, make_fetch_row, collect_sorted_rows, settings, write_rows

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.rpartition("\n+- == Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def plan_of(spark, data_root, final_plan):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: final_plan(QUERIES[name](spark, str(data_root / "sf0.001")))


def test_skewed_order_key_triggers_skew_join(spark, final_plan):
    id_col = col("id")
    orders_df = spark.range(30_000).select(
        id_col.alias("line_no"), id_col.alias("order_id"), id_col.alias("total")
    )
    positions_df = spark.range(90_000).select(
        id_col.alias("position_id"),
        id_col.alias("product_id"),
        when(id_col % 3 == 0, 0).otherwise(id_col % 30_000).alias("order_id"),
    )
    with settings(spark, LARGE_SCALE_CONF):
        sales_df = orders.sales(
            orders.get_first_complete_records(orders_df, "order_id"), positions_df
        )
        assert "skew=true" in final_plan(
            sales_df.groupBy("order_id").agg(F.sum("total"), F.sum("position_id"))
        )


def test_number_rows_avoids_skew_with_duplicate_key_and_time(spark):
    duplicates_df = spark.range(32_000).select(
        "id", lit(1).alias("market_id"), lit(0).alias("time")
    )
    with settings(spark, LARGE_SCALE_CONF):
        files = number_rows(
            duplicates_df, ["market_id"], ["time", "id"], "place"
        ).inputFiles()
    rows_per_file = (
        spark.read.schema("id bigint")
        .parquet(*files)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in rows_per_file) < 2_000


def test_history_is_not_shuffled_when_batch_exceeds_broadcast_threshold(
    spark, final_plan
):
    def make_lines_df(first_hour, num_hours):
        hour = (first_hour + col("id") % num_hours).cast("int")
        start_time = at_hour(lit(day("2025-01-01")), hour)
        return spark.range(2_000 * num_hours).select(
            xxhash64(floor(col("id") / num_hours)).alias("market_id"),
            hour.alias("line_no"),
            start_time.alias("hour_utc"),
            start_time.alias("fetched_at"),
            hour.alias("fetch_id"),
            format_line(start_time, col("id").cast("string")).alias("raw_line"),
        )

    incoming_df = materialize(make_lines_df(25, 10).drop("line_no"))
    history_df = materialize(make_lines_df(0, 30).drop("hour_utc"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        missing_df = find_missing_lines(incoming_df, history_df)
        assert re.search(r"BroadcastHashJoin .* LeftOuter", final_plan(missing_df))
        assert collect_sorted_rows(missing_df.groupBy("line_no").count()) == [
            (line_no, 2_000) for line_no in range(30, 35)
        ]


def test_split_by_range_pushes_down_range_filters(spark, source, capsys):
    lines_df = source.put(price_history=[(line_no, 1, "") for line_no in range(90)])[
        "price_history"
    ]
    splits = split_by_range(lines_df, 3)
    assert [
        row for split_df in splits for row in collect_sorted_rows(split_df)
    ] == collect_sorted_rows(lines_df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        splits[1].select("*").explain()
    assert re.search(
        r"GreaterThan\(line_no,\d+\), LessThanOrEqual\(line_no,\d+\)",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_boxplot",
        "price_by_weekday",
        "price_history_gaps",
        "power_price_hourly",
        "seasonal_baseline_forecast",
    ],
)
def test_input_is_scanned_and_parsed_once(plan_of, final_plan, monkeypatch, name):
    plans = []

    def explain_and_materialize(df):
        plans.append(final_plan(df))
        return materialize(df)

    monkeypatch.setattr(quantiles, "materialize", explain_and_materialize)
    plans.append(plan_of(name))
    assert len(re.findall(r"FileScan .*/sf0\.001/", "\n".join(plans))) == 1


@pytest.mark.parametrize(
    "name, parser",
    [
        ("power_price_hourly", "parseJson"),
        ("news_keyword_filter", "from_xml"),
        ("section_item_dates", ", href)"),
    ],
)
def test_filters_do_not_duplicate_parser_expressions(plan_of, name, parser):
    assert plan_of(name).count(parser) == 1


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("feed_items", "EqualTo(kind,news_feed)"),
        ("stock_as_of_entries", "LessThanOrEqual(stock_date,2024-12-31)"),
        ("production_load_bands", "IsNotNull(product_id)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_date_range_filter_is_pushed_down(spark, source, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        source["web_fetches"].filter(
            in_date_range("fetched_at", day("2025-04-29"), day("2025-04-30"))
        ).explain()
    pushed_filters = "GreaterThanOrEqual(fetched_at,2025-04-29T00:00), LessThan(fetched_at,2025-05-01T00:00)"
    assert pushed_filters in capsys.readouterr().out


def test_streaming_filter_is_pushed_down(spark, warehouse, tmp_path, capsys):
    write_rows(
        tmp_path / "inbox/1.parquet",
        "web_fetches",
        [make_fetch_row(1, "news_feed", None)],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        query = power_prices.start(warehouse, str(tmp_path / "inbox"))
        query.awaitTermination()
        query.explain()
    assert "EqualTo(kind,power_price)" in capsys.readouterr().out


def test_deduplication_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (\S+)", plan_of("production_load_bands"))
    assert "load_pct" in read_schema
    assert "energy_kwh" not in read_schema


@pytest.mark.parametrize("name", ["top_customers_by_quarter", "price_latest_window"])
def test_rank_limits_apply_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_preview_scans_once_and_limits_rows_before_shuffle(plan_of):
    plan = plan_of("price_series_preview")
    assert plan.count("FileScan") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["price_outliers", "price_scaling", "price_history_validation"]
)
def test_second_pass_does_not_reparse_price_lines(plan_of, name):
    assert "raw_line" not in plan_of(name)
