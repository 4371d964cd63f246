"""Aggregate 15-minute readings into hourly power prices."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from slabhouse.functions import clock, german
from slabhouse.functions.numbers import mean_in_hundredths, zero_if_null
from slabhouse.operators.joins import skew_join
from slabhouse.operators.keyed import keep_first, keep_last
from slabhouse.scratch import materialize
from slabhouse.sources import price_files
from slabhouse.sources.power_json import EXACT_PRICE_TYPE
from slabhouse.sources.responses import FETCH_ORDER

# Time zone used for power price time keys.
ZONE = "Europe/Vienna"

# Hours are grouped in UTC, so the two 02:00 hours at the end of DST stay separate until mapped to the same time key.
_HOUR_ORDER = (*FETCH_ORDER, "hour_utc")
_HISTORY_PRECISION = Decimal("0.005")
# Even a gap spanning the full 10,000-year date range produces fewer blocks than there are hours per block.
_GAP_BLOCK_HOURS = 10_000


def to_local_time(time_utc: str) -> Column:
    """Convert a UTC timestamp column to the markets' local time."""
    return clock.utc_to_zone(col(time_utc), ZONE)


def with_hour(readings: DataFrame) -> DataFrame:
    """Add the start of each reading's UTC hour as `hour_utc`."""
    return readings.withColumn("hour_utc", clock.floor_hour(col("time_utc")))


def _hourly_means(
    readings: DataFrame, key: Sequence[str], *extra_aggregations: Column
) -> DataFrame:
    """Compute the price count, mean price and any `extra_aggregations` per key and `hour_utc`."""
    grouped = with_hour(readings).groupBy(*key, "hour_utc")
    return grouped.agg(
        count("price").alias("readings"),
        avg("price").alias("price"),
        *extra_aggregations,
    )


def _with_time_key(hours: DataFrame) -> DataFrame:
    return hours.withColumn("time_key", clock.time_key(to_local_time("hour_utc")))


def revised_hours(readings: DataFrame) -> DataFrame:
    """Compute hourly means per market across fetches, using the most recently fetched reading per timestamp."""
    latest = keep_last(
        readings, ["market_id", "time_utc"], [*FETCH_ORDER, "reading_no"]
    )
    return _with_time_key(_hourly_means(latest, ["market_id"]))


def aggregate_hourly_readings(readings: DataFrame) -> DataFrame:
    """Compute hourly means per fetch. `exact_sum` is the decimal sum of an hour's prices, or null on overflow."""
    all_exact = count("exact_price") == count("price")
    exact_sum = when(all_exact, F.sum("exact_price").try_cast(EXACT_PRICE_TYPE)).alias(
        "exact_sum"
    )
    return _with_time_key(
        _hourly_means(readings, [*FETCH_ORDER, "market_id"], exact_sum)
    )


def resample(readings: DataFrame) -> DataFrame:
    """Apply `aggregate_hourly_readings` and fill missing hours within each fetch's time range with a null price.

    One bad timestamp can create a gap of millions of hours, so gaps are split into blocks distributed across tasks.
    """
    hour, last_step, block, step = map(col, ("hour_utc", "last_step", "block", "step"))
    next_observed_hour = lead(hour).over(Window.partitionBy("fetch_id").orderBy(hour))
    # An explicit partition count prevents AQE from coalescing these small partitions.
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = (
        aggregate_hourly_readings(readings)
        .withColumn(
            "last_step", zero_if_null(clock.hours_between(hour, next_observed_hour) - 1)
        )
        .withColumn(
            "block", explode(sequence(lit(0), last_step, lit(_GAP_BLOCK_HOURS)))
        )
        .repartition(num_partitions, "fetch_id", hour, block)
        .withColumn(
            "step",
            explode(sequence(block, least(last_step, block + _GAP_BLOCK_HOURS - 1))),
        )
        .select(
            *FETCH_ORDER,
            "market_id",
            clock.add_hours(hour, step).alias("hour_utc"),
            when(step == 0, col("readings")).otherwise(0).alias("readings"),
            *(
                when(step == 0, col(name)).alias(name)
                for name in ("price", "exact_sum")
            ),
        )
    )
    return _with_time_key(filled)


def get_current_prices(hours: DataFrame) -> DataFrame:
    """Return the most recently fetched row per market and time key, even if its price is null."""
    return keep_last(hours, ["market_id", "time_key"], _HOUR_ORDER)


def build_history_lines(hours: DataFrame) -> DataFrame:
    """Format one `raw_line` per market and local hour from the earliest fetch with a price for that hour."""
    earliest_prices = keep_first(
        hours.filter(col("readings") > 0), ["market_id", "time_key"], _HOUR_ORDER
    )
    exact_mean_text = german.format_hundredths(
        mean_in_hundredths(col("exact_sum"), col("readings"))
    )
    line = price_files.format_line(
        to_local_time("hour_utc"),
        coalesce(exact_mean_text, german.format_double(col("price"))),
    )
    return earliest_prices.select("market_id", *_HOUR_ORDER, line.alias("raw_line"))


def _lookup_stored_labels(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the last stored line number (`stored_at`) per market and incoming `label`.

    All other stored lines are grouped under a null label. Labels are calendar hours, so their cardinality
    is independent of the number of markets. Materializing them gives Spark the size statistics to broadcast
    them, so the history is partially aggregated in the scan stage instead of being shuffled in full.
    """
    labels = materialize(
        incoming.select("label", lit(True).alias("is_offered")).distinct()
    )
    return (
        skew_join(stored, labels, ["label"], "left")
        .groupBy("market_id", when(col("is_offered"), col("label")).alias("label"))
        .agg(F.max("line_no").alias("stored_at"))
    )


def find_missing_lines(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the lines from `build_history_lines` whose hour is not stored yet.

    Line numbers continue from each market's last stored line, in fetch order.
    A header is prepended for markets with no stored lines.
    """
    label = price_files.extract_line_label(col("raw_line"))
    incoming = incoming.withColumn("label", label)
    stored_labels = _lookup_stored_labels(stored.withColumn("label", label), incoming)

    # From here on, each market has at most one row per calendar hour. Headers have a null hour, so they sort first.
    headers = (
        incoming.select("market_id")
        .distinct()
        .withColumn("raw_line", lit(price_files.HEADER))
    )
    joined = incoming.unionByName(headers, allowMissingColumns=True).join(
        stored_labels, ["market_id", "label"], "full"
    )
    market_window = Window.partitionBy("market_id")
    last_line_no = col("last_line_no")
    is_missing = col("stored_at").isNull() & (
        col("hour_utc").isNotNull() | last_line_no.isNull()
    )
    missing = joined.withColumn(
        "last_line_no", F.max("stored_at").over(market_window)
    ).filter(is_missing)
    line_no = zero_if_null(last_line_no) + row_number().over(
        market_window.orderBy(*_HOUR_ORDER)
    )
    return missing.select(line_no.alias("line_no"), "market_id", "raw_line")


def reconcile(prices: DataFrame, points: DataFrame) -> DataFrame:
    """Compare current prices with the price history, which has two decimal places and is never revised."""
    join_keys = ["market_id", "price_time"]
    feed = prices.filter(col("readings") > 0).withColumn(
        "price_time", to_local_time("hour_utc")
    )
    history = keep_last(points, join_keys, ["line_no"]).select(
        *join_keys, col("price").alias("history_price")
    )
    # Compare sums rather than means to keep the arithmetic exact. Values of 10^15 or more fall back to doubles.
    reading_count = col("readings").cast("decimal(7,0)")
    abs_difference = F.abs(
        col("exact_sum")
        - col("history_price").try_cast("decimal(27,12)") * reading_count
    )
    is_close_as_double = F.abs(col("price") - col("history_price")) <= float(
        _HISTORY_PRECISION
    )
    is_close = coalesce(
        abs_difference <= reading_count * lit(_HISTORY_PRECISION), is_close_as_double
    )
    status = (
        when(col("history_price").isNull(), "missing")
        .when(is_close, "equal")
        .otherwise("different")
    )
    return feed.join(history, join_keys, "left").select(
        "market_id",
        "time_key",
        col("price").alias("feed_price"),
        "history_price",
        status.alias("status"),
    )
