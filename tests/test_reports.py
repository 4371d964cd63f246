"""Test report boundary conditions on small inputs with hand-calculated expected results."""

from decimal import Decimal

import pytest

from slabhouse.queries.catalog import QUERIES
from tests.support import (
    day,
    make_feed_body,
    make_feed_item,
    make_fetch_row,
    make_power_body,
    price_lines,
    collect_sorted_rows,
    steel_body,
)

EXTRACT_DATE = "2024-01-01"


@pytest.fixture
def report(spark, source):
    return lambda name, *columns, **tables: collect_sorted_rows(
        QUERIES[name](spark, source.put(**tables).folder), *columns
    )


def add_row_numbers(*rows):
    return [(row_number, *row) for row_number, row in enumerate(rows, start=1)]


def purchases(order_date, *quantities_and_dates):
    return [
        (5, 1, quantity, order_date, delivery_date)
        for quantity, delivery_date in quantities_and_dates
    ]


def make_delivery_orders(*dates_and_quantities):
    """Build a single-position order for each delivery. Each product unit consumes 0.5 units of material 5."""
    deliveries = add_row_numbers(*dates_and_quantities)
    return {
        "customer_orders": [
            (n, n, 1, EXTRACT_DATE, 0, delivery_date)
            for n, delivery_date, _ in deliveries
        ],
        "order_positions": [(n, n, 3, quantity, 0, n) for n, _, quantity in deliveries],
        "product_materials": [(1, 3, 5, "0.5", EXTRACT_DATE)],
    }


def test_revenue_rollup_counts_distinct_orders_per_group(report):
    positions = add_row_numbers(
        (1, 3, 9, 90, 1),
        (2, 3, 1, 10, 1),
        (3, 4, 2, 20, 1),
        (4, 3, 4, 40, 2),
        (5, 3, 8, 80, 9),
    )
    rows = report(
        "revenue_rollup",
        customer_orders=add_row_numbers(
            (1, 7, "2025-03-31", 999, "2025-04-09"),
            (2, 8, "2025-04-01", 999, "2025-04-09"),
        ),
        order_positions=positions,
        plant_customers=[
            (7, None, None, None, None, "DE", EXTRACT_DATE),
            (7, None, None, None, None, "AT", "2025-01-01"),
        ],
        products=[(3, None, "Coil", 1, EXTRACT_DATE)],
    )
    assert rows == [
        (0, "ALL", "ALL", "ALL", 2, 7, 70),
        (1, "2025-Q1", "ALL", "ALL", 1, 3, 30),
        (1, "2025-Q2", "ALL", "ALL", 1, 4, 40),
        (2, "2025-Q1", "AT", "ALL", 1, 3, 30),
        (2, "2025-Q2", "Unbekannt", "ALL", 1, 4, 40),
        (3, "2025-Q1", "AT", "Coil", 1, 1, 10),
        (3, "2025-Q1", "AT", "Unbekannt", 1, 2, 20),
        (3, "2025-Q2", "Unbekannt", "Coil", 1, 4, 40),
    ]


def test_revenue_rollup_returns_grand_total_row_for_empty_input(report):
    assert report("revenue_rollup") == [(0, "ALL", "ALL", "ALL", 0, None, None)]


def test_top_customers_breaks_tenth_place_tie_by_lower_customer_id(report):
    revenues = {
        **{customer_id: 100 + customer_id for customer_id in range(1, 10)},
        11: 50,
        10: 50,
    }
    rows = report(
        "top_customers_by_quarter",
        *("rank_no", "customer_id", "revenue"),
        customer_orders=[(n, n, n, "2025-01-01", 0, "2025-01-09") for n in revenues],
        order_positions=[(n, n, 1, 1, revenue, n) for n, revenue in revenues.items()],
    )
    assert rows == [
        *((rank, 10 - rank, 110 - rank) for rank in range(1, 10)),
        (10, 10, 50),
    ]


def test_order_total_check_detects_one_cent_mismatch(report):
    totals = {1: "0.30", 2: "0.31", 3: "0.00", 4: "5.00"}
    rows = report(
        "order_total_check",
        *("order_id", "positions", "difference"),
        customer_orders=[
            (n, n, 1, "2025-01-01", total, "2025-01-09") for n, total in totals.items()
        ],
        order_positions=add_row_numbers(
            (1, 1, 1, "0.10", 1),
            (2, 1, 1, "0.20", 1),
            (2, 1, 1, "9", 1),
            (3, 1, 1, "0.30", 2),
        ),
    )
    assert rows == [(2, 1, Decimal("0.01")), (4, 0, 5)]


def test_stock_at_minimum_is_not_a_shortage(report):
    rows = report(
        "stock_shortage_outlook",
        *(
            "material_id",
            "start_quantity",
            "first_short_date",
            "lowest_balance",
            "shortfall",
        ),
        stock_entries=add_row_numbers(
            (5, 20, 10, "2025-04-30"),
            (5, 0, 10, "2025-05-01"),
            (6, 10, 10, "2025-04-01"),
        ),
        purchase_orders=[(5, 1, 50, EXTRACT_DATE, "2025-05-04")],
        **make_delivery_orders(
            ("2025-04-30", 99), ("2025-05-01", 20), ("2025-05-02", 1), ("2025-05-03", 4)
        ),
    )
    assert rows == [(5, 20, day("2025-05-02"), Decimal("7.5"), Decimal("2.5"))]


def test_ledger_replay_accumulates_balance_from_zero_over_movement_dates(report):
    purchase_rows = purchases(
        EXTRACT_DATE,
        (4, "2025-01-05"),
        (4, "2025-01-05"),
        (9, None),
        (None, "2025-02-01"),
    )
    delivery_tables = make_delivery_orders(("2025-01-01", 3), ("2025-01-05", 2))
    assert report(
        "stock_ledger_replay", purchase_orders=purchase_rows, **delivery_tables
    ) == [
        (5, day("2025-01-01"), 0, 0, Decimal("1.5"), Decimal("-1.5")),
        (5, day("2025-01-05"), Decimal("-1.5"), 8, 1, Decimal("5.5")),
        (5, day("2025-02-01"), Decimal("5.5"), 0, 0, Decimal("5.5")),
    ]


def test_ledger_reconciliation_includes_same_day_movements_in_closing_balance(report):
    closing_balances = [
        (10, "2025-01-01"),
        (99, "2025-01-03"),
        (13, "2025-01-03"),
        (12, "2025-01-04"),
    ]
    rows = report(
        "stock_ledger_reconciliation",
        stock_entries=add_row_numbers(
            *(
                (5, quantity, 0, posting_date)
                for quantity, posting_date in closing_balances
            )
        ),
        purchase_orders=[(5, 1, 4, EXTRACT_DATE, "2025-01-02")],
        **make_delivery_orders(("2025-01-01", 50), ("2025-01-03", 2)),
    )
    assert rows == [(5, day("2025-01-04"), day("2025-01-03"), -1, 0, -1)]


def test_energy_cost_uses_hourly_mean_price_across_markets(report):
    energy_by_start = {
        "2025-02-28 23:59": 7.0,
        "2025-03-01 00:59": 999.0,
        "2025-03-01 00:59:30": 100.0,
        "2025-03-01 01:00": 40.0,
    }
    rows = report(
        "production_energy_cost",
        production_orders=add_row_numbers(
            *(
                (1, start, 0.0, 0.0, 1, 80, energy)
                for start, energy in energy_by_start.items()
            )
        ),
        price_history=price_lines({1: [10.0], 2: [20.0]}),
    )
    assert rows == [
        (1, day("2025-02-01"), 7.0, 7.0, 0.0),
        (1, day("2025-03-01"), 140.0, 40.0, 15.0),
    ]


def test_rating_check_rounds_half_up_and_handles_zero_or_missing_capacity(report):
    rows = report(
        "production_rating_check",
        *("machine_id", "expected_output", "expected_energy", "output_ratio"),
        machines=[
            (1, None, None, 100.0, 2.001, EXTRACT_DATE),
            (2, None, None, 100.0, 0.0, EXTRACT_DATE),
        ],
        production_orders=[
            (n, n, "2025-01-01", 2.002, 0.0, 1, 50, 1.0) for n in (1, 2, 3)
        ],
    )
    assert rows == [(1, 1.001, 50.02, 2.0), (2, 0.0, None, None), (3, None, None, None)]


def test_news_joins_last_steel_price_of_same_day_and_week_before(report):
    quotes = {
        "2025-01-29 22:59": 800,
        "2025-01-29 23:00": 700,
        "2025-02-05 22:59": 1000,
        "2025-02-05 23:00": 1,
    }
    pages = [
        make_fetch_row(
            n,
            "steel_price",
            steel_body(f'[{{"value": {quotes[fetched_at]}}}]'),
            fetched_at,
        )
        for n, fetched_at in enumerate(quotes)
    ]
    items = (
        make_feed_item(
            sentiment_word, "Stahl", sentiment_word, "Tue, 04 Feb 2025 23:00:00 GMT"
        )
        for sentiment_word in ("gut", "leicht", "schwach")
    )
    columns = (
        "news_date",
        "articles",
        "positive",
        "negative",
        "steel_price",
        "price_week_before",
        "week_change",
    )
    rows = report(
        "news_market_context",
        *columns,
        web_fetches=[*pages, make_fetch_row(9, "news_feed", make_feed_body(*items))],
    )
    assert rows == [(day("2025-02-05"), 3, 1, 1, 1000.0, 800.0, 0.25)]


def test_list_price_is_effective_from_extract_date(report):
    sales = add_row_numbers(
        ("2025-01-09", 7), ("2025-01-10", 9), ("2025-01-19", 9), ("2025-01-20", 12)
    )
    rows = report(
        "revenue_versus_list_price",
        products=[(3, None, None, 10, "2025-01-10"), (3, None, None, 20, "2025-01-20")],
        customer_orders=[
            (n, n, 1, order_date, 0, "2025-06-01") for n, order_date, _ in sales
        ],
        order_positions=[(n, n, 3, 1, sale_price, n) for n, _, sale_price in sales],
    )
    assert rows == [(3, "2025-Q1", 37, 7, 40, 0.25)]


def test_delivery_on_promised_date_is_not_late(report):
    purchase_rows = purchases(
        "2025-01-31", (1, "2025-02-05"), (2, "2025-02-06"), (4, None)
    )
    assert report("supplier_lead_times", purchase_orders=purchase_rows) == [
        (1, day("2025-01-01"), 3, 1, 5.5, 6, 1, 2)
    ]


def test_seasonal_baseline_error_skips_unseen_hours_of_week(report):
    # Train on 160 of 200 hours. Hours 160 to 167 have no prior-week price; the other 32 exceed it by 3.
    lines = price_lines({1: [5.0] * 160 + [8.0] * 40})
    assert report("seasonal_baseline_error", price_history=lines) == [(1, 32, 8, 9, 3)]


def test_price_reconciliation_applies_same_tolerance_to_large_prices(report):
    feed_prices = {1: 1e12 + 0.004, 2: 1e12 + 0.006, 3: 1.005, 4: 1.0051}
    bodies = {
        market: make_power_body(("2025-03-01T00:00:00+01:00", price))
        for market, price in feed_prices.items()
    }
    rows = report(
        "price_feed_reconciliation",
        *("market_id", "status"),
        web_fetches=[
            make_fetch_row(market, "power_price", body, market_id=market)
            for market, body in bodies.items()
        ],
        price_history=price_lines({1: [1e12], 2: [1e12], 3: [1.0], 4: [1.0]}),
    )
    assert rows == [(1, "equal"), (2, "different"), (3, "equal"), (4, "different")]


def test_scaling_round_trips_large_prices(report):
    prices = [-0.07, 12.34, 1e9, 1e12]
    assert report(
        "price_scaling", "restored", price_history=price_lines({1: prices})
    ) == [(price,) for price in prices]
