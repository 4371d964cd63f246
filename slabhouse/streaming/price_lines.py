"""Streaming ingestion of a typed price history, deduplicated by market and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slabhouse.operators.keyed import keep_first
from slabhouse.sources import price_files
from slabhouse.sources.tables import read_stream
from slabhouse.streaming.running import AVAILABLE_NOW, Pace, start_stream
from slabhouse.warehouse import PRICE_POINTS, Warehouse


def apply_points(warehouse: Warehouse, points: DataFrame) -> None:
    """Insert the first price point for each market and timestamp, skipping keys that already exist."""
    warehouse[PRICE_POINTS].insert_new(
        keep_first(points, PRICE_POINTS.key, ["line_no"])
    )


def start(
    warehouse: Warehouse, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream `price_history` files from `inbox`. Files must arrive in line order."""
    lines = read_stream(warehouse.spark, "price_history", inbox, pace.files_per_batch)
    return start_stream(
        "price_lines", price_files.points(lines), warehouse, apply_points, pace
    )
