"""Validate and deduplicate orders and positions, and derive sales and purchases from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from slabhouse.functions.clock import date_to_time_key, month_start
from slabhouse.functions.numbers import zero_if_null
from slabhouse.operators.joins import skew_join
from slabhouse.operators.keyed import keep_first, keep_last
from slabhouse.sources.tables import SourceTables

# Material suppliers and possible lead times in days.
SUPPLIER_IDS = (1, 2, 3, 4)
DELIVERY_DAYS = (3, 4, 5)

DATE_COLUMNS = ("order_date", "delivery_date")


def incomplete(records: DataFrame) -> DataFrame:
    """Return records with a null in any column. All loads reject these records."""
    return records.filter(greatest(*(col(name).isNull() for name in records.columns)))


def get_first_complete_records(records: DataFrame, key: str) -> DataFrame:
    """Drop incomplete records, then deduplicate by key, keeping the first record in file order."""
    return keep_first(records.dropna(), [key], ["line_no"]).drop("line_no")


def find_ignored_corrections(records: DataFrame, key: str) -> DataFrame:
    """Find complete records that conflict with the first one for their key, and list the columns that differ."""
    value_columns = [name for name in records.columns if name not in ("line_no", key)]
    complete = records.dropna()
    first_values = (
        min_by(name, "line_no").alias(f"kept_{name}")
        for name in ("line_no", *value_columns)
    )
    duplicate_groups = (
        complete.groupBy(key)
        .agg(*first_values, count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    changed_columns = concat_ws(
        ",", *(when(col(name) != col(f"kept_{name}"), name) for name in value_columns)
    )
    return (
        skew_join(complete, duplicate_groups, [key])
        .select(
            "line_no",
            col(key).alias("record_id"),
            "kept_line_no",
            changed_columns.alias("changed_columns"),
        )
        .filter(col("changed_columns") != "")
    )


def get_valid_records(source: SourceTables) -> tuple[DataFrame, DataFrame]:
    """Return the complete, deduplicated orders and positions, without filtering by date."""
    orders = get_first_complete_records(source["customer_orders"], "order_id")
    return orders, get_first_complete_records(source["order_positions"], "position_id")


def sales(orders: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep the position with the highest ID per order and product, and join it to its order.

    The `positions` column holds the number of positions before deduplication.
    """
    latest_positions = keep_last(
        positions, ["order_id", "product_id"], ["position_id"], count_as="positions"
    )
    return skew_join(latest_positions, orders, ["order_id"])


def with_time_keys(orders: DataFrame) -> DataFrame:
    """Add the time keys of the order date and the delivery date."""
    return orders.withColumns(
        {
            "order_time_key": date_to_time_key(col("order_date")),
            "delivery_time_key": date_to_time_key(col("delivery_date")),
        }
    )


def time_keys(orders: DataFrame) -> DataFrame:
    """Return the `time_key` of each distinct order or delivery date."""
    days = orders.select(explode(array(*DATE_COLUMNS)).alias("day")).distinct()
    return days.select(date_to_time_key(col("day")).alias("time_key"))


def _choose_by_hash(choices: tuple[int, ...], *id_columns: str) -> Column:
    """Distribute rows evenly across the choices by hash, so the result is stable across reruns and task retries."""
    return get(
        lit(list(choices)), pmod(xxhash64(*id_columns), lit(len(choices))).cast("int")
    )


def with_order_dates(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the `DATE_COLUMNS` of each position's order, or nulls if there is no matching order yet."""
    return skew_join(
        positions, orders.select("order_id", *DATE_COLUMNS), ["order_id"], "left"
    )


def purchases(dated_positions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Derive one purchase per position and recipe row of its product.

    Positions without a matching order are skipped. Quantities are rounded up to whole units.
    """
    return skew_join(
        dated_positions.filter(col("order_date").isNotNull()), recipes, ["product_id"]
    ).select(
        "position_id",
        "recipe_id",
        "order_id",
        "material_id",
        _choose_by_hash(SUPPLIER_IDS, "position_id", "recipe_id")
        .cast("bigint")
        .alias("supplier_id"),
        ceil(col("quantity") * col("ratio")).cast("bigint").alias("quantity"),
        "order_date",
        date_add("order_date", _choose_by_hash(DELIVERY_DAYS, "position_id")).alias(
            "delivery_date"
        ),
    )


def compute_lead_times(
    purchases: DataFrame, promised_days: int = max(DELIVERY_DAYS)
) -> DataFrame:
    """Aggregate lead times in days and late deliveries per supplier and order month.

    Purchases with a null supplier form their own group. Those without a delivery date are counted as `undated`.
    """
    lead_time_days = datediff("delivery_date", "order_date")
    is_late = lead_time_days > promised_days
    return purchases.groupBy(
        "supplier_id", month_start(col("order_date")).alias("month_start")
    ).agg(
        count("*").alias("purchases"),
        count_if(lead_time_days.isNull()).alias("undated"),
        avg(lead_time_days).alias("mean_days"),
        F.max(lead_time_days).alias("max_days"),
        count_if(is_late).alias("late"),
        zero_if_null(F.sum(when(is_late, col("quantity")))).alias("late_quantity"),
    )
