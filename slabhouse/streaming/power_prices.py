"""Streaming aggregation of hourly power prices that handles late and revised readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slabhouse.plans import power_prices
from slabhouse.sources import power_json
from slabhouse.sources.tables import read_stream
from slabhouse.streaming.running import AVAILABLE_NOW, Pace, start_stream
from slabhouse.streaming.summaries import refresh_summary
from slabhouse.warehouse import ARRIVED_READINGS, HOURLY_POWER_PRICES, Warehouse


def apply_readings(warehouse: Warehouse, readings: DataFrame) -> None:
    """Recompute the hourly averages affected by the batch, using the latest fetched value per timestamp."""
    refresh_summary(
        warehouse[ARRIVED_READINGS],
        warehouse[HOURLY_POWER_PRICES],
        readings,
        power_prices.revised_hours,
    )


def start(
    warehouse: Warehouse, inbox: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream `web_fetches` files from `inbox`, dropping readings with a null price. Files may arrive in any order."""
    fetches = read_stream(warehouse.spark, "web_fetches", inbox, pace.files_per_batch)
    readings = power_json.readings(power_json.parse_responses(fetches)).dropna(
        subset="price"
    )
    readings_with_hour = power_prices.with_hour(readings).drop("exact_price")
    return start_stream(
        "power_prices", readings_with_hour, warehouse, apply_readings, pace
    )
