"""Streaming alerts for stock entries that take a material below its minimum level."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from slabhouse.jobs.steps import run_concurrently
from slabhouse.operators.joins import skew_join
from slabhouse.operators.keyed import keep_last, make_latest_wins_resolver
from slabhouse.plans import stock
from slabhouse.sinks.loads import PendingLoad
from slabhouse.sources.tables import read_stream
from slabhouse.streaming.running import AVAILABLE_NOW, Pace, start_stream
from slabhouse.warehouse import ARRIVED_ENTRIES, STOCK_ALERTS, STOCK_LEVELS, Warehouse

_MATERIAL = ["material_id"]


def _raise_alerts(warehouse: Warehouse, new: DataFrame, load: PendingLoad) -> None:
    """Write alerts incrementally, starting from each material's latest stored entry.

    Alerts for materials with out-of-order entries are recomputed from their full history.
    """
    levels = warehouse[STOCK_LEVELS]
    alerts = warehouse[STOCK_ALERTS]
    previous_levels = levels.read(levels.partitions_of(new)).select(
        "material_id",
        col("stock_id").alias("seen_id"),
        struct("quantity", "minimum").alias("earlier"),
    )
    enriched_entries = skew_join(new, previous_levels, _MATERIAL, "left")
    materials_to_recompute = (
        enriched_entries.filter(col("stock_id") < col("seen_id"))
        .select(_MATERIAL)
        .distinct()
    )
    if not levels.exists() or materials_to_recompute.isEmpty():
        alerts.append(stock.alerts(enriched_entries), load)
        return
    histories = skew_join(
        warehouse[ARRIVED_ENTRIES].read().unionByName(new),
        materials_to_recompute,
        _MATERIAL,
        "left_semi",
    )
    entries = skew_join(
        enriched_entries, materials_to_recompute, _MATERIAL, "left_anti"
    ).unionByName(histories, allowMissingColumns=True)
    alerts.exchange(materials_to_recompute, stock.alerts(entries), load)


def apply_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    """Insert new entries, write their alerts and upsert each material's latest entry, all in one load."""
    journal = warehouse[ARRIVED_ENTRIES]
    with journal.loads.begin() as load:
        inserted = journal.insert_new(entries.distinct(), load)
        if inserted.count:
            new_entries = inserted.read()
            latest_entries = keep_last(new_entries, _MATERIAL, ["stock_id"])
            run_concurrently(
                warehouse.spark,
                lambda: _raise_alerts(warehouse, new_entries, load),
                lambda: warehouse[STOCK_LEVELS].upsert(
                    latest_entries,
                    load,
                    make_latest_wins_resolver(_MATERIAL, "stock_id"),
                ),
            )


def start(
    warehouse: Warehouse, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream `stock_entries` files from `inbox`, dropping entries with a null quantity or minimum.

    Files may arrive in any order.
    """
    entries = read_stream(warehouse.spark, "stock_entries", inbox, pace.files_per_batch)
    valid_entries = entries.dropna(subset=["quantity", "minimum"])
    return start_stream("stock_alerts", valid_entries, warehouse, apply_entries, pace)
