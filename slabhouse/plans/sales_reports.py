"""Reports on orders and sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from slabhouse.functions.clock import format_quarter
from slabhouse.functions.numbers import zero_if_null
from slabhouse.operators.joins import as_of_join, skew_join
from slabhouse.plans import steel_prices
from slabhouse.plans.master_data import UNKNOWN
from slabhouse.plans.orders import sales as sales_of
from slabhouse.scratch import materialize

_MONEY_TYPE = "decimal(28,2)"
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14


def find_total_mismatches(orders: DataFrame, positions: DataFrame) -> DataFrame:
    """Return orders whose `order_total` does not exactly match the sum of their positions."""
    position_totals = positions.groupBy("order_id").agg(
        count("*").alias("positions"), F.sum("line_total").alias("sum")
    )
    compared = orders.join(position_totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_total",
        zero_if_null("positions").alias("positions"),
        zero_if_null("sum").cast(_MONEY_TYPE).alias("position_total"),
        (col("order_total") - zero_if_null("sum"))
        .cast(_MONEY_TYPE)
        .alias("difference"),
    )
    return compared.filter(col("difference") != 0)


def revenue_rollup(
    sales: DataFrame, countries: DataFrame, product_types: DataFrame
) -> DataFrame:
    """Roll up revenue by quarter, country and product type. Subtotals have a lower `depth` and show 'ALL'.

    Each order belongs to one quarter and one country, so distinct order counts are computed only for the two
    finest levels and summed for the rest. This shuffles about half as many rows as a plain `rollup`.
    """
    dimensions = {
        "order_quarter": format_quarter(col("order_date")),
        "country": coalesce("country", lit(UNKNOWN)),
        "product_type": coalesce("product_type", lit(UNKNOWN)),
    }
    enriched = skew_join(sales, countries, ["customer_id"], "left")
    enriched = skew_join(enriched, product_types, ["product_id"], "left").withColumns(
        dimensions
    )
    base_aggregates = enriched.groupingSets(
        [list(dimensions), ["order_quarter", "country"]], *dimensions
    ).agg(
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("revenue"),
    )
    depths = when(col("product_type").isNull(), lit([0, 1, 2])).otherwise(lit([3]))
    labels = (
        when(col("depth") >= depth, col(name)).otherwise("ALL").alias(name)
        for depth, name in enumerate(dimensions, start=1)
    )
    # Ensure the grand total row exists even when there are no sales.
    empty_grand_total = sales.sparkSession.sql("SELECT 0 AS depth, 0L AS order_count")
    return (
        base_aggregates.withColumn("depth", explode(depths))
        .unionByName(empty_grand_total, allowMissingColumns=True)
        .groupBy("depth", *labels)
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").cast(_MONEY_TYPE).alias("revenue"),
        )
    )


def get_top_customers(
    sales: DataFrame, companies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by revenue for each quarter, breaking ties by lowest customer ID."""
    revenue = sales.groupBy(
        format_quarter(col("order_date")).alias("order_quarter"), "customer_id"
    ).agg(
        count_distinct("order_id").alias("order_count"),
        F.sum("line_total").alias("revenue"),
    )
    # Spark applies the rank limit inside each task first, so only a few rows per task are shuffled.
    rank_window = Window.partitionBy("order_quarter").orderBy(
        desc("revenue"), "customer_id"
    )
    top_customers = revenue.withColumn(
        "rank_no", row_number().over(rank_window)
    ).filter(col("rank_no") <= top_n)
    return top_customers.join(companies, "customer_id", "left").select(
        "order_quarter", "rank_no", "customer_id", "company", "order_count", "revenue"
    )


def estimate_active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Count orders and estimate distinct customers over a rolling window ending on each order date.

    Builds one HyperLogLog sketch per day and merges the sketches to avoid replicating orders for each window.
    """
    daily_sketches = orders.groupBy("order_date").agg(
        count("*").alias("orders"),
        hll_sketch_agg("customer_id", _SKETCH_SIZE_LOG2).alias("sketch"),
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    rolling_counts = exploded.groupBy(
        date_add("order_date", "age").alias("order_date")
    ).agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        bool_or(col("age") == 0).alias("is_order_day"),
    )
    return rolling_counts.filter("is_order_day").drop("is_order_day")


def compare_to_market_prices(
    orders: DataFrame, positions: DataFrame, market_prices: DataFrame
) -> DataFrame:
    """Return each sale's price per tonne and the latest steel quote as of its order date."""
    daily_prices = steel_prices.get_prices_as_of(
        market_prices, orders.select(col("order_date").alias("day"))
    )
    orders_with_prices = skew_join(
        orders,
        daily_prices.withColumnRenamed("day", "order_date"),
        ["order_date"],
        "left",
    )
    return sales_of(orders_with_prices, positions).select(
        "order_id",
        "product_id",
        "order_date",
        try_divide(col("line_total").cast("double"), "quantity").alias("unit_price"),
        "quote_date",
        col("price").alias("market_price"),
    )


def compute_discounts(sales: DataFrame, product_extracts: DataFrame) -> DataFrame:
    """Compute revenue, value at list price and the resulting discount per product and quarter.

    The product dimension keeps only the latest price, so list prices come from the latest extract as of the
    order date. Sales without a list price count as `unlisted_revenue` and are excluded from `discount`.
    """
    key_columns = ["product_id", "order_date"]
    # Pre-aggregate to limit skew: even the best-selling product has at most one row per day.
    daily_sales = materialize(
        sales.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in ("quantity", "line_total"))
        )
    )
    list_prices = product_extracts.select(
        "product_id", col("extract_date").alias("order_date"), "unit_price"
    )
    price = col("unit_price")
    amounts = {
        "revenue": col("line_total"),
        "unlisted_revenue": when(price.isNull(), col("line_total")),
        "list_value": col("quantity") * price,
    }
    totals = (
        daily_sales.join(
            as_of_join(daily_sales, list_prices, ["product_id"], "order_date"),
            key_columns,
        )
        .groupBy("product_id", format_quarter(col("order_date")).alias("order_quarter"))
        .agg(
            *(
                zero_if_null(F.sum(amount)).cast(_MONEY_TYPE).alias(name)
                for name, amount in amounts.items()
            )
        )
    )
    listed_revenue = (col("revenue") - col("unlisted_revenue")).cast("double")
    return totals.withColumn(
        "discount", 1 - try_divide(listed_revenue, col("list_value").cast("double"))
    )
