"""Parse steel price pages, which embed the quote as JSON in a script."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    transform,
)

from slabhouse.functions.values import json_number, parse_json_array
from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.sources import responses

# The JavaScript variable holding the chart data, and the schema of the fields read from it.
CHART_VARIABLE = "TEChartsMeta"
QUOTE_SCHEMA = "struct<value: variant>"

# HTML comments also match, with an empty capture group, so commented-out scripts are skipped.
_SCRIPT_PATTERN = r"(?is)<!--.*?-->|<script(?:\s[^>]*)?>(.*?)</script\s*>"
_ASSIGNMENT_PATTERN = rf"(?s)(?<![\w$]){CHART_VARIABLE}\s*=\s*(\[.*?\]);"


def _extract_chart_data(page: Column) -> Column:
    """Return the JSON array text first assigned to `CHART_VARIABLE` in a script, or null if there is none."""
    scripts = regexp_extract_all(page, lit(_SCRIPT_PATTERN), 1)
    json_arrays = transform(
        scripts, lambda script: regexp_extract(script, _ASSIGNMENT_PATTERN, 1)
    )
    return get(array_remove(json_arrays, ""), 0)


def parse_pages(fetches_df: DataFrame) -> DataFrame:
    """Return one row per steel price fetch, with its `outcome` and, when that is 'ok', the quoted `price`."""
    pages_df = with_pushdown_barrier(
        responses.filter_fetches_by_kind(fetches_df, "steel_price"),
        chart_text=_extract_chart_data(col("body")),
    )
    pages_df = with_pushdown_barrier(
        pages_df, chart=parse_json_array(col("chart_text"), QUOTE_SCHEMA)
    )
    # Pages report 0 when no quote is available.
    price = nullif(json_number(get("chart.content", 0)["value"]), lit(0.0))
    outcome = responses.outcome(
        no_chart_data=col("chart_text").isNull(),
        invalid_json=col("chart").isNull(),
        no_value=price.isNull(),
    )
    return pages_df.select("fetch_id", "fetched_at", outcome, price.alias("price"))
