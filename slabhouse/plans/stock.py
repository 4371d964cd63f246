"""Stock ledger snapshots and stock movements from purchases and deliveries.

A ledger entry holds a material's absolute stock level, not a delta. Window functions here run on data
already reduced to one row per material and day, so the number of days bounds partition size even for hot keys.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from slabhouse.functions.numbers import zero_if_null
from slabhouse.operators.joins import skew_join
from slabhouse.operators.keyed import keep_last
from slabhouse.operators.ordered import with_lag

_BALANCE_TYPE = "decimal(28,4)"
# IDs are unique, so a 16-bit block holds at most 65,536 entries.
_ALERT_BLOCK_BITS = 16


def _below_minimum() -> Column:
    return (col("quantity") < col("minimum")).alias("below_minimum")


def join_latest_entry(
    entries: DataFrame, materials: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each material to its highest-ID entry, regardless of date. Quantity and minimum are 0 if it has none."""
    latest_entries = keep_last(entries, ["material_id"], ["stock_id"])
    latest_entries = latest_entries.select(
        "material_id", "stock_id", "stock_date", "quantity", "minimum"
    )
    has_no_entry = col("stock_id").isNull()
    zero_filled_columns = {
        name: when(has_no_entry, 0).otherwise(col(name))
        for name in ("quantity", "minimum")
    }
    return materials.join(latest_entries, "material_id", how).withColumns(
        zero_filled_columns
    )


def build_snapshot(entries: DataFrame, as_of_date: date) -> DataFrame:
    """Return each material's latest entry on or before `as_of_date`, breaking ties by highest `stock_id`."""
    return keep_last(
        entries.filter(col("stock_date") <= as_of_date),
        ["material_id"],
        ["stock_date", "stock_id"],
    )


def get_entries_as_of(entries: DataFrame, as_of_date: date) -> DataFrame:
    """Return all entries from each material's latest date on or before `as_of_date`, including ties."""
    entries_to_date = entries.filter(col("stock_date") <= as_of_date)
    latest_dates = entries_to_date.groupBy("material_id").agg(
        F.max("stock_date").alias("stock_date")
    )
    return skew_join(
        entries_to_date, latest_dates, ["material_id", "stock_date"], "left_semi"
    ).select(
        "stock_id", "material_id", "stock_date", "quantity", "minimum", _below_minimum()
    )


def build_daily_snapshots(
    entries: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the `build_snapshot` result for every day in a range in one pass by forward-filling entries."""
    entries_to_date = entries.filter(col("stock_date") <= last_day)
    entries_to_date = entries_to_date.withColumn(
        "valid_from", greatest("stock_date", lit(first_day))
    )
    changes = keep_last(
        entries_to_date, ["material_id", "valid_from"], ["stock_date", "stock_id"]
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("material_id").orderBy("valid_from")
    )
    intervals = changes.withColumn(
        "valid_to", coalesce(date_sub(next_valid_from, 1), lit(last_day))
    )
    return intervals.withColumn(
        "snapshot_date", explode(sequence("valid_from", "valid_to"))
    ).select(
        "snapshot_date",
        "material_id",
        "quantity",
        "minimum",
        datediff("snapshot_date", "stock_date").alias("age_days"),
        _below_minimum(),
    )


def inflow(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by material and delivery date."""
    return (
        purchases.filter(col("delivery_date").isNotNull())
        .groupBy("material_id", "delivery_date")
        .agg(
            count("*").alias("purchases"),
            zero_if_null(F.sum("quantity")).alias("inflow"),
        )
    )


def outflow(orders: DataFrame, positions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Join positions to their orders' delivery dates and apply `compute_consumption`."""
    return compute_consumption(
        skew_join(positions, orders.select("order_id", "delivery_date"), ["order_id"]),
        recipes,
    )


def compute_consumption(dated_positions: DataFrame, recipes: DataFrame) -> DataFrame:
    """Compute daily material consumption from customer deliveries. Unlike purchases, it is not rounded up.

    Both sides are aggregated before the join, so a popular product contributes only one row per day,
    and a position is counted once per material even if its recipe lists that material twice.
    """
    daily_deliveries = dated_positions.groupBy("product_id", "delivery_date").agg(
        count("*").alias("positions"), F.sum("quantity").alias("quantity")
    )
    material_ratios = recipes.groupBy("product_id", "material_id").agg(
        F.sum("ratio").alias("ratio")
    )
    return (
        skew_join(daily_deliveries, material_ratios, ["product_id"])
        .groupBy("material_id", "delivery_date")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum(col("quantity") * col("ratio")).cast(_BALANCE_TYPE).alias("outflow"),
        )
    )


def combine_movements(inflow: DataFrame, outflow: DataFrame) -> DataFrame:
    """Combine inflow and outflow into one row per material and `movement_date`, filling missing values with 0."""
    return (
        inflow.unionByName(outflow, allowMissingColumns=True)
        .groupBy("material_id", col("delivery_date").alias("movement_date"))
        .agg(
            zero_if_null(F.sum("inflow")).alias("inflow"),
            zero_if_null(F.sum("outflow")).cast(_BALANCE_TYPE).alias("outflow"),
        )
    )


def build_ledger_entries(
    latest_entries: DataFrame,
    same_day_entries: DataFrame,
    movements: DataFrame,
    day: date,
) -> DataFrame:
    """Build ledger entries, without IDs, by applying a day's movements to each material's latest entry.

    Amounts that earlier runs posted for the day are subtracted first, so reruns are idempotent
    but still pick up late-arriving movements.
    """
    day_movements = movements.filter(col("movement_date") == day)
    posted_totals = (
        same_day_entries.filter(col("inflow").isNotNull())
        .groupBy("material_id")
        .agg(
            F.sum("inflow").alias("booked_inflow"),
            F.sum("outflow").alias("booked_outflow"),
        )
    )
    unposted_movements = (
        day_movements.join(posted_totals, "material_id", "left")
        .withColumns(
            {
                name: col(name) - zero_if_null(f"booked_{name}")
                for name in ("inflow", "outflow")
            }
        )
        .filter(
            col("booked_inflow").isNull() | (col("inflow") != 0) | (col("outflow") != 0)
        )
    )
    opening_balance = zero_if_null("quantity")
    return join_latest_entry(latest_entries, unposted_movements).select(
        "material_id",
        (opening_balance + col("inflow") - col("outflow"))
        .cast(_BALANCE_TYPE)
        .alias("quantity"),
        "minimum",
        col("movement_date").alias("stock_date"),
        opening_balance.alias("opening"),
        "inflow",
        "outflow",
    )


def compute_running_balance(movements: DataFrame) -> DataFrame:
    """Compute each material's opening and closing balance for every movement date, starting from 0."""
    net_movement = col("inflow") - col("outflow")
    running_window = (
        Window.partitionBy("material_id")
        .orderBy("movement_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return movements.withColumn(
        "closing", F.sum(net_movement).over(running_window).cast(_BALANCE_TYPE)
    ).select(
        "material_id",
        "movement_date",
        (col("closing") - net_movement).cast(_BALANCE_TYPE).alias("opening"),
        "inflow",
        "outflow",
        "closing",
    )


def find_ledger_discrepancies(entries: DataFrame, movements: DataFrame) -> DataFrame:
    """Find ledger dates where the stock change differs from the net movement since the previous ledger date.

    A day's closing balance is its last entry with a non-null quantity. Balances and movements are unioned into
    one timeline per material, which avoids a range join to find the movements between two balances.
    """
    key_columns = ["material_id", "stock_date"]
    closing_balances = keep_last(
        entries.dropna(subset=["stock_date", "quantity"]), key_columns, ["stock_id"]
    ).select(*key_columns, "quantity")
    net = (col("inflow") - col("outflow")).alias("net")
    net_movements = movements.select(
        "material_id", col("movement_date").alias("stock_date"), net
    )

    # Nulls sort first, so a day's movements precede its closing balance.
    window = Window.partitionBy("material_id").orderBy("stock_date", "quantity")
    cumulative_net = zero_if_null(
        F.sum("net").over(window.rowsBetween(Window.unboundedPreceding, 0))
    ).cast(_BALANCE_TYPE)
    balances = (
        closing_balances.unionByName(net_movements, allowMissingColumns=True)
        .withColumn("moved", cumulative_net)
        .dropna(subset="quantity")
    )

    def diff_from_previous(name: str) -> Column:
        return (col(name) - lag(name).over(window)).cast(_BALANCE_TYPE)

    deltas = balances.select(
        *key_columns,
        lag("stock_date").over(window).alias("previous_date"),
        diff_from_previous("quantity").alias("booked_change"),
        diff_from_previous("moved").alias("net_movement"),
    )
    discrepancy = (col("booked_change") - col("net_movement")).cast(_BALANCE_TYPE)
    return deltas.withColumn("unexplained", discrepancy).filter(col("unexplained") != 0)


def forecast_shortages(
    entries: DataFrame, movements: DataFrame, as_of_date: date
) -> DataFrame:
    """Return materials that are below minimum stock on `as_of_date` or will be after future movements."""
    starting_stock = build_snapshot(entries, as_of_date).select(
        "material_id", col("quantity").alias("start_quantity"), "minimum"
    )
    baseline = starting_stock.select(
        "material_id",
        lit(as_of_date).alias("movement_date"),
        lit(0).cast(_BALANCE_TYPE).alias("closing"),
    )
    future_changes = compute_running_balance(
        movements.filter(col("movement_date") > as_of_date)
    ).select(*baseline.columns)
    timeline = (
        future_changes.unionByName(baseline)
        .join(starting_stock, "material_id", "left")
        .fillna(0)
    )
    balance = col("start_quantity") + col("closing")
    minimum = col("minimum")
    return (
        timeline.filter(balance < minimum)
        .groupBy("material_id", "start_quantity", "minimum")
        .agg(
            F.min("movement_date").alias("first_short_date"),
            F.min(balance).cast(_BALANCE_TYPE).alias("lowest_balance"),
        )
        .withColumn("shortfall", (minimum - col("lowest_balance")).cast(_BALANCE_TYPE))
    )


def alerts(entries: DataFrame) -> DataFrame:
    """Return entries that are below minimum stock when the material's previous entry was not.

    Entries must have a quantity and a minimum. The `earlier` struct column holds the same two fields from the
    material's last entry before this batch, or null if there is none.
    """
    stock_level = struct("quantity", "minimum")
    previous_level = coalesce("previous", "earlier")
    block_id = shiftright("stock_id", _ALERT_BLOCK_BITS)
    with_previous = with_lag(
        entries, ["material_id"], "stock_id", block_id, stock_level, "previous"
    )
    was_below_minimum = coalesce(
        previous_level["quantity"] < previous_level["minimum"], lit(False)
    )
    return with_previous.filter(_below_minimum() & ~was_below_minimum).withColumn(
        "previous_quantity", previous_level["quantity"]
    )
