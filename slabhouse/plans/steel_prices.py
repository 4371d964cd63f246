"""Market prices for hot-rolled coil (HRC) steel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from slabhouse.functions import clock
from slabhouse.operators.joins import as_of_join
from slabhouse.operators.keyed import keep_last
from slabhouse.scratch import materialize
from slabhouse.sources import responses

# Material and unit quoted on the source pages, and the time zone used for time keys.
MATERIAL_NAME = "HRC Stahl"
UNIT = "USD/T"
TIME_ZONE = "Europe/Berlin"


def get_hourly_prices(pages: DataFrame) -> DataFrame:
    """Return the latest quote for each local hour, ignoring pages without a quote."""
    local_hour = clock.floor_hour(clock.utc_to_zone(col("fetched_at"), TIME_ZONE))
    quotes = responses.filter_accepted_fetches(pages).withColumn(
        "time_key", clock.time_key(local_hour)
    )
    return keep_last(quotes, ["time_key"], responses.FETCH_ORDER).select(
        "time_key",
        lit(MATERIAL_NAME).alias("material_name"),
        "price",
        lit(UNIT).alias("unit"),
    )


def get_prices_as_of(prices: DataFrame, days: DataFrame) -> DataFrame:
    """Return the latest hourly `price` and its `quote_date` as of the end of each distinct `day`."""
    prices_with_day = prices.withColumn("day", clock.time_key_to_date(col("time_key")))
    closing_prices = keep_last(
        prices_with_day, ["material_name", "day"], ["time_key"]
    ).select("material_name", "day", col("day").alias("quote_date"), "price")
    lookup_keys = days.withColumn("material_name", lit(MATERIAL_NAME))
    # Materialize the result (one row per day) so Spark knows it is small enough to broadcast in fact joins.
    return materialize(
        as_of_join(lookup_keys, closing_prices, ["material_name"], "day").drop(
            "material_name"
        )
    )
