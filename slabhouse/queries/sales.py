"""Order, revenue and customer queries."""

from pyspark.sql import DataFrame, SparkSession

from slabhouse.plans import orders, sales_reports, steel_prices
from slabhouse.plans.master_data import get_latest_records
from slabhouse.sources import steel_pages
from slabhouse.sources.tables import SourceTables


def _build_sales(source: SourceTables) -> DataFrame:
    return orders.sales(*orders.get_valid_records(source))


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total differs from the sum of their line items."""
    return sales_reports.find_total_mismatches(
        *orders.get_valid_records(SourceTables(spark, data_dir))
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by quarter, customer country and product type, with subtotals and a grand total."""
    source = SourceTables(spark, data_dir)
    countries = get_latest_records(source["plant_customers"], "customer_id", "country")
    product_types = get_latest_records(source["products"], "product_id", "product_type")
    return sales_reports.revenue_rollup(_build_sales(source), countries, product_types)


def top_customers_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each quarter."""
    source = SourceTables(spark, data_dir)
    companies = get_latest_records(source["plant_customers"], "customer_id", "company")
    return sales_reports.get_top_customers(_build_sales(source), companies)


def selling_price_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale's price per tonne to the steel price as of its order date, without currency conversion."""
    source = SourceTables(spark, data_dir)
    market_prices = steel_prices.get_hourly_prices(
        steel_pages.parse_pages(source["web_fetches"])
    )
    return sales_reports.compare_to_market_prices(
        *orders.get_valid_records(source), market_prices
    )


def revenue_versus_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount per product and quarter, relative to the list price as of each order date."""
    source = SourceTables(spark, data_dir)
    return sales_reports.compute_discounts(_build_sales(source), source["products"])


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 30-day order count and approximate distinct customer count for each order date."""
    valid_orders = orders.get_first_complete_records(
        SourceTables(spark, data_dir)["customer_orders"], "order_id"
    )
    return sales_reports.estimate_active_customers(valid_orders)
