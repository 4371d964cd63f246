"""Helpers for landed HTTP responses. An external poller does the fetching; this library only reads the results.

Each parser in this package returns one row per fetch with an `outcome`, which is either 'ok' or the reason
the fetch produced no records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, posexplode, when, xxhash64

from slabhouse.functions.clock import instant_to_utc
from slabhouse.functions.text import strip_bom
from slabhouse.operators.parsing import ensure_parallelism

FETCH_ORDER = ("fetched_at", "fetch_id")
FETCH_KINDS = ("power_price", "steel_price", "news_section", "news_feed")
OK = "ok"

_HTTP_OK = 200


def read_response_files(
    spark: SparkSession, path: str, kind: str, market_id: int | None = None
) -> DataFrame:
    """Read response bodies, one per file, as `web_fetches` rows. `fetched_at` is the file's modification time."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(
            xxhash64("path", "modificationTime").alias("fetch_id"),
            lit(kind).alias("kind"),
            lit(market_id).cast("bigint").alias("market_id"),
            col("path").alias("url"),
            instant_to_utc(col("modificationTime")).alias("fetched_at"),
            lit(_HTTP_OK).alias("http_status"),
            strip_bom(make_valid_utf8(col("content").cast("string"))).alias("body"),
        )
    )


def filter_fetches_by_kind(fetches_df: DataFrame, kind: str) -> DataFrame:
    """Return fetches of the given kind. Unsuccessful requests have a null `body` and `failed` set to true."""
    body = when(col("http_status") == _HTTP_OK, col("body"))
    return ensure_parallelism(
        fetches_df.filter(col("kind") == kind), "fetch_id"
    ).select(
        *FETCH_ORDER, "market_id", body.alias("body"), body.isNull().alias("failed")
    )


def outcome(**error_conditions: Column) -> Column:
    """Return the name of the first matching error condition, checking 'failed' first, or 'ok' if none match."""
    result = when(col("failed"), "failed")
    for name, condition in error_conditions.items():
        result = result.when(condition, name)
    return result.otherwise(OK).alias("outcome")


def filter_accepted_fetches(parsed_df: DataFrame) -> DataFrame:
    """Return the fetches to load, i.e. those with an 'ok' outcome."""
    return parsed_df.filter(col("outcome") == OK)


def skipped(parsed_df: DataFrame) -> DataFrame:
    """Return the fetches that produced no records, with the reason in `outcome`."""
    return parsed_df.filter(col("outcome") != OK).select(
        "fetch_id", "fetched_at", "outcome"
    )


def explode_accepted_fetches(
    parsed_df: DataFrame, array_col: str, position_col: str, *extra_cols: str
) -> DataFrame:
    """Explode each accepted fetch's array of structs into one row per element, with a 1-based position."""
    exploded_df = filter_accepted_fetches(parsed_df).select(
        *FETCH_ORDER, *extra_cols, posexplode(array_col).alias("_index", "_element")
    )
    return exploded_df.select(
        *FETCH_ORDER, *extra_cols, (col("_index") + 1).alias(position_col), "_element.*"
    )
