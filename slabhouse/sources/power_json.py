"""Power price responses: `{"data": [{"date": "2025-02-05T07:15:00+01:00", "value": 12.345}, ...]}`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit

from slabhouse.functions.clock import parse_iso_instant
from slabhouse.functions.values import json_number, parse_json_array
from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.sources import responses

# Keep `value` as a variant so that a type mismatch invalidates only that reading.
READING_SCHEMA = "struct<date: string, value: variant>"
EXACT_PRICE_TYPE = "decimal(33,18)"


def parse_responses(fetches_df: DataFrame) -> DataFrame:
    """Return one row per power price fetch, with its `outcome` and the `elements` of its data array."""
    document = parse_json_array(col("body"), READING_SCHEMA, "data")
    elements = col("document.content")
    parsed_df = with_pushdown_barrier(
        responses.filter_fetches_by_kind(fetches_df, "power_price"), document=document
    )
    outcome = responses.outcome(
        no_market=col("market_id").isNull(),
        invalid_json=col("document").isNull(),
        empty=coalesce(array_size(elements), lit(0)) == 0,
    )
    return parsed_df.select(
        *responses.FETCH_ORDER, "market_id", outcome, elements.alias("elements")
    )


def readings(parsed_df: DataFrame) -> DataFrame:
    """Return one row per element with a valid timestamp. `price` and `exact_price` are null for non-numeric values."""
    elements_df = responses.explode_accepted_fetches(
        parsed_df, "elements", "reading_no", "market_id"
    )
    readings_df = with_pushdown_barrier(
        elements_df, time_utc=parse_iso_instant(col("date"))
    ).dropna(subset="time_utc")
    value = col("value")
    price_cols = {
        "price": json_number(value),
        "exact_price": json_number(value, EXACT_PRICE_TYPE),
    }
    return readings_df.withColumns(price_cols).drop("date", "value")
