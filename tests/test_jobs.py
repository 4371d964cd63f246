"""Test job behavior: idempotency, crash recovery, source failures and rejected records."""

from contextlib import suppress
from decimal import Decimal

import pytest

from slabhouse import warehouse as tables
from slabhouse.folder import Folder
from slabhouse.jobs import (
    dimensions,
    facts,
    intake,
    market_prices,
    news,
    price_analysis,
    steps,
)
from slabhouse.jobs.steps import FailedSteps
from slabhouse.plans.master_data import get_current_recipes
from slabhouse.queries.catalog import QUERIES
from slabhouse.queries.dry_run import RUN_DAY, write_scratch_csv_files
from slabhouse.sources.price_files import HEADER
from slabhouse.warehouse import Warehouse
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import (
    SourceBuilder,
    SimulatedCrash,
    assert_matches,
    snapshot_warehouse,
    day,
    make_feed_body,
    make_feed_item,
    make_fetch_row,
    create_df,
    make_list_item,
    make_power_body,
    collect_sorted_rows,
    make_section_body,
    steel_body,
    stop_before_landing,
)


@pytest.fixture(scope="module")
def odd_source(spark, tmp_path_factory):
    return SourceBuilder.empty(spark, tmp_path_factory.mktemp("odd")).put(
        **EdgeCaseRowGenerator(seed=2).tables()
    )


def run_intake(warehouse, source):
    files = (
        write_scratch_csv_files(source, table)
        for table in ("customer_orders", "order_positions")
    )
    return intake.run_intake(
        warehouse, *files, get_current_recipes(source["product_materials"]), RUN_DAY
    )


def wrap_fetch_job(job):
    return lambda warehouse, source: job(warehouse, source["web_fetches"])


# Job name -> (job, tables at which to simulate a crash, in order).
JOBS = {
    "dimensions": (dimensions.load_dimensions, [tables.DIM_MACHINE]),
    "recipes": (dimensions.reload_recipes, [tables.RECIPES]),
    "facts": (
        lambda *args: facts.load_facts(*args, RUN_DAY),
        [tables.DIM_TIME, tables.FACT_SALES],
    ),
    "intake": (run_intake, [tables.ORDERS, tables.PURCHASES, tables.STOCK_LEDGER]),
    "production": (facts.backfill_production, [tables.PRODUCTION_REPORTS]),
    "power": (
        wrap_fetch_job(market_prices.load_power_prices),
        [tables.PRICE_HISTORY_FILES, tables.FACT_POWER_PRICE],
    ),
    "steel": (
        wrap_fetch_job(market_prices.load_steel_prices),
        [tables.DIM_TIME, tables.MARKET_PRICES],
    ),
    "news": (wrap_fetch_job(news.load_news), [tables.NEWS, tables.SKIPPED_FEEDS]),
}


@pytest.mark.parametrize("name", JOBS)
def test_reruns_after_crashes_match_clean_run(spark, tmp_path, odd_source, name):
    job, crash_specs = JOBS[name]
    clean, crashed = (
        Warehouse(spark, str(tmp_path / folder)) for folder in ("clean", "troubled")
    )
    assert job(clean, odd_source).failures == {}
    for spec in crash_specs:
        with stop_before_landing(spec), suppress(SimulatedCrash):
            job(crashed, odd_source)
    expected = snapshot_warehouse(clean)
    for _ in range(2):
        assert job(crashed, odd_source).failures == {}
        assert snapshot_warehouse(crashed) == expected


def test_failing_or_empty_source_does_not_block_other_dimensions(warehouse, source):
    source.put(materials=[(1, "Koks", "t", "2025-01-01")]).spoil("machines")
    report = dimensions.load_dimensions(warehouse, source)
    assert list(report.failures) == ["machine"]
    assert report.counts["customer extracts"] == 0
    assert collect_sorted_rows(report.details) == [
        ("material", day("2025-01-01"), 1, 1, 0, 1)
    ]


def test_stale_extract_does_not_overwrite_newer_records(warehouse, source):
    dimensions.load_dimension(
        warehouse,
        source.put(materials=[(1, "new", "t", "2025-02-01")]),
        dimensions.MATERIAL,
    )
    dimensions.load_dimension(
        warehouse,
        source.put(materials=[(1, "old", "t", "2025-01-01")]),
        dimensions.MATERIAL,
    )
    assert collect_sorted_rows(
        warehouse[tables.DIM_MATERIAL].read(), "material_name"
    ) == [("new",)]


def test_late_arriving_extract_inserts_only_new_ids(warehouse, source):
    newer_rows = [(1, "new", "t", day("2025-02-01"))]
    late_rows = [
        (1, "old", "t", day("2025-01-01")),
        (2, "only here", "t", day("2025-01-01")),
    ]
    dimensions.load_dimension(
        warehouse, source.put(materials=newer_rows), dimensions.MATERIAL
    )
    load_stats = dimensions.load_dimension(
        warehouse, source.put(materials=newer_rows + late_rows), dimensions.MATERIAL
    )
    assert collect_sorted_rows(load_stats[0], "inserted", "changed") == [(1, 0)]
    assert collect_sorted_rows(warehouse[tables.DIM_MATERIAL].read()) == [
        *newer_rows,
        late_rows[1],
    ]
    assert len(dimensions.load_dimension(warehouse, source, dimensions.MATERIAL)) == 1


def test_empty_or_unreadable_extract_preserves_recipes(warehouse, source):
    dimensions.reload_recipes(
        warehouse, source.put(product_materials=[(1, 2, 3, "0.5", "2025-01-01")])
    )
    dimensions.reload_recipes(warehouse, source.put(product_materials=[]))
    source.spoil("product_materials")
    with pytest.raises(Exception, match="product_materials"):
        dimensions.reload_recipes(warehouse, source)
    assert collect_sorted_rows(warehouse[tables.RECIPES].read(), "recipe_id") == [(1,)]


def test_sales_are_not_written_when_time_dimension_write_fails(warehouse, odd_source):
    with stop_before_landing(tables.DIM_TIME):
        report = facts.load_facts(warehouse, odd_source, RUN_DAY)
    assert list(report.failures) == ["sales"]
    assert [
        target for target, _, stored in collect_sorted_rows(report.details) if stored
    ] == ["production", "stock"]
    null_product_df = odd_source["production_orders"].filter("product_id IS NULL")
    assert (
        collect_sorted_rows(warehouse[tables.REJECTED_REPORTS].read())
        == collect_sorted_rows(null_product_df)
        != []
    )


def test_all_facts_join_to_completed_time_dimension(warehouse, odd_source):
    facts.load_facts(warehouse, odd_source, day("2025-04-28"))
    news.load_feed_news(warehouse, odd_source["web_fetches"])
    assert facts.complete_time_dimension(warehouse).counts["time rows added"] > 0
    assert facts.complete_time_dimension(warehouse).counts["time rows added"] == 0

    dim_time_df = warehouse[tables.DIM_TIME].read()
    for spec in (tables.FACT_PRODUCTION, tables.FACT_STOCK, tables.NEWS):
        fact_df = warehouse[spec].read()
        assert fact_df.join(dim_time_df, "time_key").count() == fact_df.count() > 0


def test_query_raises_when_upstream_job_partially_fails(spark, source):
    source.spoil("stock_entries")
    with pytest.raises(ExceptionGroup, match="Failed steps: stock"):
        QUERIES["time_dimension_completion"](spark, source.folder)


@pytest.mark.parametrize(
    "name, table, steps",
    [
        ("dimensions_job", "machines", ["machine"]),
        ("facts_job", "order_positions", ["sales"]),
        ("news_job", "web_fetches", ["sections", "feeds"]),
    ],
)
def test_failed_load_raises_instead_of_returning_empty_result(
    spark, source, name, table, steps
):
    source.spoil(table)
    with pytest.raises(FailedSteps) as exc_info:
        QUERIES[name](spark, source.folder)
    assert list(exc_info.value.report.failures) == steps


def test_add_time_keys_inserts_only_missing_keys_after_concurrent_write(
    spark, warehouse, monkeypatch
):
    def make_time_keys(*hours):
        return create_df(
            spark, "time_key string", [(f"2025-01-01:{hour}-00",) for hour in hours]
        )

    def simulate_concurrent_write(*args):
        monkeypatch.undo()
        steps.add_time_keys(warehouse, make_time_keys(10, 11))
        return Folder.create_file(*args)

    monkeypatch.setattr(Folder, "create_file", simulate_concurrent_write)
    assert steps.add_time_keys(warehouse, make_time_keys(11, 12)) == 1
    assert collect_sorted_rows(
        warehouse[tables.DIM_TIME].read(), "time_key"
    ) == collect_sorted_rows(make_time_keys(10, 11, 12))


def test_facts_load_from_intake_tables(warehouse, source):
    source.put(
        customer_orders=[
            (1, 1, 7, "2025-04-01", 9, RUN_DAY),
            (2, 2, 7, "2025-05-01", 9, "2025-05-09"),
        ],
        order_positions=[(1, 1, 3, 10, 9, 1), (2, 2, 3, 10, 9, 2)],
        product_materials=[(1, 3, 5, "0.25", "2025-01-01")],
    )
    run_intake(warehouse, source)
    assert facts.load_facts(warehouse, source, RUN_DAY, from_intake=True).failures == {}
    assert collect_sorted_rows(
        warehouse[tables.FACT_SALES].read(), "order_id", "quantity"
    ) == [(1, 10)]
    assert collect_sorted_rows(
        warehouse[tables.FACT_STOCK].read(), "material_id", "quantity"
    ) == [(5, Decimal("-2.5"))]


def test_incremental_load_leaves_earlier_days_unchanged(warehouse, source):
    def load(quantity, since=None):
        start_times = ("2025-04-28 23:59", "2025-04-29 00:00")
        source.put(
            production_orders=[
                (n, 1, start, quantity, 0, 1, 80, 0)
                for n, start in enumerate(start_times)
            ],
            customer_orders=[
                (n, n, 1, start[:10], 9, RUN_DAY) for n, start in enumerate(start_times)
            ],
            order_positions=[(n, n, 1, quantity, 9, n) for n in range(2)],
        )
        facts.load_facts(warehouse, source, RUN_DAY, since=since)
        return warehouse[tables.FACT_PRODUCTION].live_paths()[0]

    assert load(1) == load(2, since=day("2025-04-29"))
    assert collect_sorted_rows(
        warehouse[tables.FACT_PRODUCTION].read(), "output_qty"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        warehouse[tables.FACT_SALES].read(), "order_id", "quantity"
    ) == [(0, 1), (1, 2)]


def test_stock_snapshot_load_preserves_other_days(warehouse, source):
    source.put(stock_entries=[(1, 7, 10, 5, "2025-01-02"), (2, 7, 3, 5, "2025-01-04")])
    for run_day in ("2025-01-01", "2025-01-04", "2025-01-03"):
        facts.load_stock_snapshot(warehouse, source["stock_entries"], day(run_day))
    assert collect_sorted_rows(
        warehouse[tables.FACT_STOCK].read(), "time_key", "quantity"
    ) == [
        ("2025-01-03:00-00", 10),
        ("2025-01-04:00-00", 3),
    ]


def test_backfill_by_date_ranges_matches_full_backfill(spark, warehouse, odd_source):
    report = facts.backfill_production(
        warehouse, odd_source, first_day=day("2024-10-27")
    )
    assert (
        sum(count for _, count in collect_sorted_rows(report.details))
        == warehouse[tables.PRODUCTION_REPORTS].read().count()
    )
    facts.backfill_production(
        warehouse, odd_source, day("2024-10-26"), day("2024-10-27")
    )
    facts.backfill_production(warehouse, odd_source, last_day=day("2024-10-25"))
    full_backfill_df = QUERIES["production_order_backfill"](spark, odd_source.folder)
    assert collect_sorted_rows(
        warehouse[tables.PRODUCTION_REPORTS].read()
    ) == collect_sorted_rows(full_backfill_df)


def test_deferred_records_are_imported_by_later_run(spark, warehouse):
    orders_df = create_df(
        spark,
        "customer_orders",
        [(1, 1, 1, "2025-05-01", 9, "2025-05-09"), (2, 2, None, None, 9, None)],
    )
    positions_df = create_df(
        spark, "order_positions", [(1, 1, 1, 10, 9, 1), (2, None, 1, 10, 9, 1)]
    )
    recipes_df = create_df(
        spark, "product_materials", [(1, 1, 5, "0.25", "2025-01-01")]
    )
    insert_counts = []
    for run_day in ("2025-04-30", "2025-05-01", "2025-05-02"):
        new_orders = intake.import_orders(warehouse, orders_df, day(run_day))
        new_positions, purchases = intake.import_positions_with_purchases(
            warehouse, positions_df, recipes_df
        )
        insert_counts.append((new_orders.count, new_positions.count, purchases.count))
    assert insert_counts == [(0, 0, 0), (1, 1, 1), (0, 0, 0)]
    for rejected_spec in (tables.REJECTED_ORDERS, tables.REJECTED_POSITIONS):
        assert collect_sorted_rows(warehouse[rejected_spec].read(), "line_no") == [(2,)]


def test_positions_are_not_committed_when_purchase_write_fails(warehouse, odd_source):
    with stop_before_landing(tables.PURCHASES), pytest.raises(SimulatedCrash):
        run_intake(warehouse, odd_source)
    targets = (tables.ORDERS, tables.POSITIONS, tables.PURCHASES, tables.STOCK_LEDGER)
    assert [warehouse[spec].exists() for spec in targets] == [True, False, False, False]


def test_rerun_posts_only_new_stock_movements(spark, warehouse):
    def post(*rows):
        movements_df = create_df(
            spark,
            "material_id bigint, movement_date date, inflow bigint, outflow decimal(28,4)",
            rows,
        )
        return intake.post_stock_movements(warehouse, movements_df, RUN_DAY).count

    intake.bootstrap_table(
        warehouse,
        tables.STOCK_LEDGER,
        create_df(spark, "stock_entries", [(40, 1, 100, None, RUN_DAY)]),
    )
    batch = [(1, RUN_DAY, 10, "0.5"), (2, RUN_DAY, 0, 0)]
    assert [
        post((1, "2025-04-29", 3, 0)),
        post(*batch),
        post(*batch),
        post((1, RUN_DAY, 15, "0.5")),
    ] == [0, 2, 0, 1]
    assert collect_sorted_rows(
        warehouse[tables.STOCK_LEDGER].read(),
        "stock_id",
        "material_id",
        "quantity",
        "minimum",
    ) == [
        (40, 1, 100, None),
        (41, 1, Decimal("109.5"), None),
        (42, 2, 0, 0),
        (43, 1, Decimal("114.5"), None),
    ]


def test_power_prices_are_upserted_and_history_is_append_only(spark, warehouse):
    def load(*rows):
        return market_prices.load_power_prices(
            warehouse, create_df(spark, "web_fetches", rows)
        ).counts

    seven_am = "2025-02-05T07:00:00+01:00"
    eight_am = "2025-02-05T08:00:00+01:00"
    first_counts = load(
        make_fetch_row(1, "power_price", make_power_body((eight_am, 1.005))),
        make_fetch_row(2, "power_price", "{"),
    )
    assert first_counts == {
        "hourly prices saved": 1,
        "new history lines": 1,
        "responses newly skipped": 1,
    }
    load(
        make_fetch_row(3, "power_price", make_power_body((seven_am, 3), (eight_am, 2)))
    )
    assert collect_sorted_rows(
        warehouse[tables.FACT_POWER_PRICE].read(), "time_key", "price"
    ) == [
        ("2025-02-05:07-00", 3.0),
        ("2025-02-05:08-00", 2.0),
    ]
    assert collect_sorted_rows(
        warehouse.price_history.lines(), "line_no", "raw_line"
    ) == [
        (1, HEADER),
        (2, "05.02.2025;08:00;CET;09:00;CET;1,01"),
        (3, "05.02.2025;07:00;CET;08:00;CET;3,00"),
    ]
    assert collect_sorted_rows(warehouse[tables.DIM_TIME].read(), "time_of_day") == [
        ("07:00:00",),
        ("08:00:00",),
    ]
    assert collect_sorted_rows(
        warehouse[tables.SKIPPED_POWER_RESPONSES].read(), "fetch_id", "outcome"
    ) == [(2, "invalid_json")]


def test_prices_exceeding_decimal_range_produce_complete_history_lines(spark, source):
    # Synthetic extreme prices, similar to the placeholder values a faulty feed might send.
    prices = {1: [1e18], 2: [9e14, 9e14], 3: [-4e15, 2.0]}
    bodies = {
        market: make_power_body(*(("2025-02-05T07:00:00Z", p) for p in prices[market]))
        for market in prices
    }
    source.put(
        web_fetches=[
            make_fetch_row(market, "power_price", body, market_id=market)
            for market, body in bodies.items()
        ]
    )

    lines = collect_sorted_rows(
        QUERIES["price_history_append"](spark, source.folder), "market_id", "raw_line"
    )
    means = (10**18, 9 * 10**14, 1 - 2 * 10**15)
    assert [line for _, line in lines] == [
        f"05.02.2025;08:00;CET;09:00;CET;{mean},00" for mean in means
    ]

    source.put(price_history=[(market, market, line) for market, line in lines])
    assert (
        collect_sorted_rows(
            QUERIES["price_feed_reconciliation"](spark, source.folder), "status"
        )
        == [("equal",)] * 3
    )


def test_new_steel_quote_updates_only_price(spark, warehouse):
    price_table = warehouse[tables.MARKET_PRICES]
    price_table.upsert(
        create_df(
            spark,
            price_table.spec.columns,
            [("2025-03-01:13-00", "HRC Stahl", 1.0, "EUR/T")],
        )
    )
    pages = [
        make_fetch_row(n, "steel_price", steel_body(f'[{{"value": {value}}}]'))
        for n, value in enumerate((800, 0))
    ]
    report = market_prices.load_steel_prices(
        warehouse, create_df(spark, "web_fetches", pages)
    )
    assert report.counts == {"hourly prices saved": 1, "pages newly skipped": 1}
    assert collect_sorted_rows(price_table.read(), "price", "unit") == [
        (800.0, "EUR/T")
    ]


def test_news_load_reports_skipped_records_and_continues_after_source_failure(
    spark, warehouse
):
    page = make_section_body(
        make_list_item("dated", "A", "1. Mai 2025"),
        make_list_item("undated", "B", "gestern"),
    )
    pages = [
        make_fetch_row(1, "news_section", page),
        make_fetch_row(2, "news_section", None),
    ]
    feeds = [
        make_fetch_row(3, "news_feed", make_feed_body(make_feed_item())),
        make_fetch_row(4, "news_feed", make_feed_body(make_feed_item(link=None))),
    ]
    fetches_df = create_df(spark, "web_fetches", pages + feeds)
    with stop_before_landing(tables.UNDATED_ARTICLES):
        report = news.load_news(warehouse, fetches_df)
    assert list(report.failures) == ["sections"]
    assert report.counts == {"feed articles saved": 1, "feeds newly skipped": 1}
    assert news.load_news(warehouse, fetches_df).counts["section articles saved"] == 1
    assert collect_sorted_rows(warehouse[tables.UNDATED_ARTICLES].read()) == [
        (1, 2, "undated", "gestern")
    ]
    assert collect_sorted_rows(
        warehouse[tables.SKIPPED_SECTION_PAGES].read(), "fetch_id", "outcome"
    ) == [(2, "failed")]
    assert collect_sorted_rows(
        warehouse[tables.SKIPPED_FEEDS].read(), "fetch_id", "outcome"
    ) == [(4, "incomplete")]
    assert not warehouse[tables.DIM_TIME].exists()


def test_strict_validation_stores_rejected_lines_and_raises(spark, warehouse):
    # Synthetic malformed lines.
    lines = [
        (1, 1, HEADER),
        (2, 1, "01.02.2025;01:00;;;;1"),
        (3, 1, "32.02.2025;01:00;CET;02:00;CET;1"),
    ]
    price_analysis.validate_prices(
        warehouse, create_df(spark, "price_history", lines[:2]), strict=True
    )
    with pytest.raises(price_analysis.BadPriceLine, match="Line 3 of market 1"):
        price_analysis.validate_prices(
            warehouse, create_df(spark, "price_history", lines), strict=True
        )
    assert collect_sorted_rows(warehouse[tables.REJECTED_PRICE_LINES].read()) == [
        (*lines[0], "header"),
        (*lines[2], "bad_time"),
    ]


def test_price_report_writes_all_chart_tables(spark, warehouse, odd_source):
    report_specs = [
        spec
        for spec in tables.TABLES.values()
        if spec.group == tables.PRICE_SERIES.group
    ]
    assert len(report_specs) == 7
    assert not any(warehouse[report_spec].exists() for report_spec in report_specs)
    price_analysis.explore_prices(warehouse, odd_source["price_history"])
    query_by_table = {
        "price_series": "price_history_read",
        "price_statistics": "price_exploration_job",
    }
    for report_spec in report_specs:
        expected_df = QUERIES[query_by_table.get(report_spec.name, report_spec.name)](
            spark, odd_source.folder
        )
        assert_matches(
            warehouse[report_spec].read().select(expected_df.columns),
            expected_df.toArrow(),
        )
