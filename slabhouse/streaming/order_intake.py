"""Join the order and position streams and create purchases exactly once per position."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from slabhouse.jobs.steps import run_concurrently
from slabhouse.plans import orders
from slabhouse.plans.master_data import get_current_recipes
from slabhouse.scratch import staged
from slabhouse.sources.tables import SourceTables, read_stream
from slabhouse.streaming.running import AVAILABLE_NOW, Pace, start_stream
from slabhouse.warehouse import (
    HELD_POSITION_IDS,
    ORDERS,
    POSITIONS,
    PURCHASES,
    WAITING_POSITIONS,
    Warehouse,
)


def _get_pending_positions(
    warehouse: Warehouse, order_records: DataFrame, position_records: DataFrame
) -> DataFrame:
    """Return new positions and those buffered in the incoming orders' partitions, with order dates where known."""
    orders_table = warehouse[ORDERS]
    position_partitions, parent_order_partitions, incoming_order_partitions = (
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[POSITIONS].partitions_of(position_records),
            lambda: orders_table.partitions_of(position_records),
            lambda: orders_table.partitions_of(order_records),
        )
    )
    stored_ids, buffered_ids = (
        warehouse[spec].read(position_partitions).select("position_id")
        for spec in (POSITIONS, HELD_POSITION_IDS)
    )
    new_positions = orders.get_first_complete_records(
        position_records, "position_id"
    ).join(stored_ids.union(buffered_ids), "position_id", "left_anti")
    buffered_positions = warehouse[WAITING_POSITIONS].read(incoming_order_partitions)
    pending = buffered_positions.withColumn("is_new", lit(False)).unionByName(
        new_positions.withColumn("is_new", lit(True))
    )
    return orders.with_order_dates(
        pending, orders_table.read(parent_order_partitions | incoming_order_partitions)
    )


def apply_records(
    warehouse: Warehouse,
    order_records: DataFrame,
    position_records: DataFrame,
    recipes: DataFrame,
) -> None:
    """Insert new orders, then store the positions that now have a matching order and create their purchases.

    Every position is either stored or buffered, and these tables are committed in the same load as the purchases.
    Duplicate positions and replayed batches are therefore deduplicated by position id.
    """
    warehouse[ORDERS].insert_new(
        orders.get_first_complete_records(order_records, "order_id")
    )
    has_order = col("order_date").isNotNull()
    is_new = col("is_new")
    with (
        warehouse[POSITIONS].loads.begin() as load,
        staged(
            _get_pending_positions(warehouse, order_records, position_records)
        ) as pending,
    ):
        matched_order_ids = (
            pending.filter(has_order & ~is_new).select("order_id").distinct()
        )
        unmatched_positions = pending.filter(~has_order & is_new)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse[POSITIONS].append(pending.filter(has_order), load),
            lambda: warehouse[PURCHASES].append(
                orders.purchases(pending, recipes), load
            ),
            lambda: warehouse[WAITING_POSITIONS].exchange(
                matched_order_ids, unmatched_positions, load
            ),
            lambda: warehouse[HELD_POSITION_IDS].append(unmatched_positions, load),
        )


def start(
    warehouse: Warehouse,
    order_inbox: str,
    position_inbox: str,
    source: SourceTables,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stream `customer_orders` and `order_positions` files in one query. Each input must arrive in line order.

    Every batch reads the current bill of materials from `source`.
    """

    def read_tagged_stream(table: str, inbox: str) -> DataFrame:
        records = read_stream(warehouse.spark, table, inbox, pace.files_per_batch)
        return records.select(struct("*").alias(table))

    def apply_batch(target: Warehouse, batch: DataFrame) -> None:
        order_records, position_records = (
            batch.filter(col(table).isNotNull()).select(f"{table}.*")
            for table in batch.columns
        )
        apply_records(
            target,
            order_records,
            position_records,
            get_current_recipes(source["product_materials"]),
        )

    combined_stream = read_tagged_stream("customer_orders", order_inbox).unionByName(
        read_tagged_stream("order_positions", position_inbox), allowMissingColumns=True
    )
    return start_stream("order_intake", combined_stream, warehouse, apply_batch, pace)
