"""The distribution, seasonal patterns and autocorrelation of each market's prices."""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    month,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    weekday,
    when,
)

from slabhouse.functions import clock, german
from slabhouse.functions.numbers import evaluate_as_decimal
from slabhouse.operators.joins import skew_join
from slabhouse.operators.quantiles import compute_histogram, summarize_histogram
from slabhouse.operators.segments import (
    SEGMENT_LENGTH,
    split_into_segments,
    map_segments,
)
from slabhouse.plans.price_series import INPUT_POINTS, MARKET_KEY, get_first_points

QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}

# Standard IQR multipliers for a notched box plot, and z-scores for two-sided 95% and 99% confidence bands.
FENCE_FACTOR = Decimal("1.5")
NOTCH_FACTOR = 1.57
CONFIDENCE_Z_SCORES = {"band95": 1.959964, "band99": 2.575829}


def _quartiles_and_fences(histogram: DataFrame) -> DataFrame:
    def compute_fence(quartile: Column, opposite_quartile: Column) -> Column:
        return quartile + (quartile - opposite_quartile) * lit(FENCE_FACTOR)

    q1, q3 = col("q1"), col("q3")
    fences = {
        "fence_low": evaluate_as_decimal(compute_fence, q1, q3),
        "fence_high": evaluate_as_decimal(compute_fence, q3, q1),
    }
    return summarize_histogram(histogram, MARKET_KEY, QUARTILES).withColumns(fences)


def compute_distribution(points: DataFrame) -> DataFrame:
    """Compute per-market inputs for `get_basic_statistics` and `get_boxplot_statistics` in one pass over the points."""
    histogram = compute_histogram(points, MARKET_KEY, "price")
    summary = _quartiles_and_fences(histogram)
    value, weight = col("value"), col("weight")
    is_inlier = value.between(col("fence_low"), col("fence_high"))
    sum_squared_deviations = F.sum(weight * (value - col("mean")) ** 2)
    return (
        skew_join(histogram, summary, MARKET_KEY)
        .groupBy(*summary.columns)
        .agg(
            sqrt(try_divide(sum_squared_deviations, col("points") - 1)).alias(
                "std_price"
            ),
            least("q1", F.min(when(is_inlier, value))).alias("whisker_low"),
            greatest("q3", F.max(when(is_inlier, value))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(weight)).alias("outliers"),
        )
    )


def get_basic_statistics(distribution: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per market."""
    return distribution.select(
        *MARKET_KEY,
        "points",
        col("mean").alias("mean_price"),
        "std_price",
        col("lowest").alias("min_price"),
        *QUARTILES,
        col("highest").alias("max_price"),
    )


def get_boxplot_statistics(distribution: DataFrame) -> DataFrame:
    """Return the quartiles, whiskers (most extreme prices within the fences), median notch and outlier count."""
    notch_half_width = NOTCH_FACTOR * (col("q3") - col("q1")) / sqrt("points")
    return distribution.select(
        *MARKET_KEY,
        "points",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        (col("median_price") - notch_half_width).alias("notch_low"),
        (col("median_price") + notch_half_width).alias("notch_high"),
        "outliers",
    )


def outliers(points: DataFrame) -> DataFrame:
    """Return the points strictly outside their market's box plot fences, along with the fence they exceed."""
    fences = _quartiles_and_fences(compute_histogram(points, MARKET_KEY, "price"))
    price = col("price")
    lower_fence = col("fence_low")
    upper_fence = col("fence_high")
    outlier_points = skew_join(points, fences, MARKET_KEY).filter(
        ~price.between(lower_fence, upper_fence)
    )
    return outlier_points.select(
        *points.columns,
        when(price < lower_fence, "low").otherwise("high").alias("side"),
        when(price < lower_fence, lower_fence).otherwise(upper_fence).alias("fence"),
    )


def _mean_by(points: DataFrame, period: Column) -> DataFrame:
    return points.groupBy(*MARKET_KEY, period).agg(
        count("*").alias("points"), avg("price").alias("mean_price")
    )


def average_by_hour(points: DataFrame) -> DataFrame:
    """Compute the mean price per market and hour of day, without time zone conversion."""
    return _mean_by(points, hour("price_time").alias("hour_of_day"))


def average_by_month(points: DataFrame) -> DataFrame:
    """Compute the mean price per market and calendar month, pooled across years."""
    return _mean_by(points, month("price_time").alias("month_no")).select(
        *MARKET_KEY,
        "month_no",
        german.month_name(col("month_no")).alias("month_name"),
        "points",
        "mean_price",
    )


def summarize_by_weekday(points: DataFrame) -> DataFrame:
    """Compute the min, exact median, mean and max price per market and weekday (Monday = 0)."""
    group_keys = [*MARKET_KEY, "weekday_no"]
    histogram = compute_histogram(
        points.withColumn("weekday_no", weekday("price_time")), group_keys, "price"
    )
    return summarize_histogram(histogram, group_keys, {"median_price": 0.5}).select(
        *group_keys,
        german.weekday_name(col("weekday_no")).alias("weekday_name"),
        "points",
        col("lowest").alias("min_price"),
        "median_price",
        col("mean").alias("mean_price"),
        col("highest").alias("max_price"),
    )


def estimate_monthly_quantiles(
    points: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly price percentiles across all markets using mergeable sketches."""
    estimates = percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], round(1 / rank_error)
    )
    return points.groupBy(
        clock.month_start(col("price_time")).alias("month_start")
    ).agg(
        count("*").alias("points"),
        *(
            estimates[index].alias(f"p{percentile:02d}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def autocorrelation(series: DataFrame, max_lag: int = INPUT_POINTS) -> DataFrame:
    """Compute the autocorrelation per market for lags 1 to `max_lag`, capped at the series length.

    The result is null for a constant series. Each segment sums the lagged products whose first point
    lies in that segment, which avoids generating a row per pair of points.
    """

    def sum_lagged_products(prices: np.ndarray, mean: float) -> list[np.ndarray]:
        centered = prices[:SEGMENT_LENGTH] - mean
        centered_with_overlap = np.pad(
            prices - mean, (0, len(centered) + max_lag - len(prices))
        )
        sums = np.correlate(centered_with_overlap, centered)
        lags = np.arange(1, min(max_lag, len(prices)) + 1, dtype=np.int32)
        return [lags, sums[lags]]

    market_stats = series.groupBy(*MARKET_KEY).agg(
        count("*").alias("points"),
        avg("price").alias("mean"),
        when(F.min("price") < F.max("price"), var_pop("price")).alias("variance"),
    )
    segments = skew_join(
        split_into_segments(series, MARKET_KEY, "point_no", ["price"], max_lag),
        market_stats,
        MARKET_KEY,
    )
    passthrough_columns = [*MARKET_KEY, "points", "variance"]
    products = map_segments(
        segments,
        passthrough_columns,
        ["price", "mean"],
        sum_lagged_products,
        "lag_no int, product double",
    )
    coefficient = try_divide(F.sum("product"), F.max("variance") * col("points"))
    return products.groupBy(*MARKET_KEY, "points", "lag_no").agg(
        coefficient.alias("autocorrelation")
    )


def compute_full_autocorrelation(series: DataFrame) -> DataFrame:
    """Compute the autocorrelation for lags up to the model's input length, omitting lags with no pairs of points."""
    pair_count = col("points") - col("lag_no")
    lags = autocorrelation(series).filter(pair_count > 0)
    return lags.select(
        *MARKET_KEY, "lag_no", pair_count.alias("pairs"), "autocorrelation"
    )


def compute_first_window_autocorrelation(points: DataFrame) -> DataFrame:
    """Compute the autocorrelation of each market's first 336 points, with white noise confidence bands."""
    first_window = get_first_points(points).withColumn("point_no", col("rank_no") - 1)
    bands = (
        (z_score / sqrt("points")).alias(name)
        for name, z_score in CONFIDENCE_Z_SCORES.items()
    )
    return autocorrelation(first_window).select(
        *MARKET_KEY, "lag_no", "autocorrelation", *bands
    )


def count_line_statuses(classified_lines: DataFrame) -> DataFrame:
    """Return the line count and first line number per market and status."""
    return classified_lines.groupBy(*MARKET_KEY, "status").agg(
        count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )
