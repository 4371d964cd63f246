"""Seasonal baseline that predicts the mean price for the same weekday and hour. It requires no training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    explode,
    hour,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    weekday,
    when,
)

from slabhouse.functions import clock
from slabhouse.functions.numbers import zero_if_null
from slabhouse.plans.price_series import MARKET_KEY, TARGET_POINTS

# An MSE below this threshold is floating-point noise and is reported as zero.
_NEGLIGIBLE_MSE = 1e-12


def _hour_of_week(time: Column) -> Column:
    return weekday(time) * 24 + hour(time)


def next_day(points: DataFrame) -> DataFrame:
    """Forecast the 24 hours of the day after each market's last point. Hours with no history get a null forecast."""
    hourly_stats = points.groupBy(
        *MARKET_KEY, _hour_of_week(col("price_time")).alias("slot")
    ).agg(
        struct(count("*").alias("points"), avg("price").alias("mean")).alias("history"),
        F.max("price_time").alias("last_time"),
    )
    # The collected list is bounded at 168 entries per market, one per hour of the week.
    profiles = hourly_stats.groupBy(*MARKET_KEY).agg(
        map_from_entries(collect_list(struct("slot", "history"))).alias("week"),
        clock.next_day(F.max("last_time")).alias("day"),
    )
    forecast_time = clock.at_hour(col("day"), col("hour"))
    history = try_element_at("week", _hour_of_week(forecast_time))
    return profiles.withColumn(
        "hour", explode(sequence(lit(0), lit(TARGET_POINTS - 1)))
    ).select(
        *MARKET_KEY,
        clock.time_key(forecast_time).alias("time_key"),
        zero_if_null(history["points"]).alias("points"),
        history["mean"].alias("forecast"),
    )


def evaluate_holdout(series: DataFrame) -> DataFrame:
    """Compute error metrics on the last 20% of each market's series, using the means of the first 80%.

    A group's sum of squared errors against a constant forecast can be derived from its count, mean and
    variance, which avoids joining the forecasts back to the points.
    """
    price = col("price")
    is_train = col("point_no") < call_function("div", col("points") * 8, lit(10))
    test_price = when(~is_train, price)
    bias = avg(test_price) - avg(when(is_train, price))
    hourly_stats = series.groupBy(*MARKET_KEY, _hour_of_week(col("price_time"))).agg(
        count(test_price).alias("tested"),
        bool_or(is_train).alias("has_forecast"),
        (count(test_price) * (var_pop(test_price) + bias**2)).alias("squares"),
    )
    n_scored = zero_if_null(F.sum(when(col("has_forecast"), col("tested"))))
    mse = try_divide(F.sum("squares"), n_scored)
    mse = when(mse < _NEGLIGIBLE_MSE, 0.0).otherwise(mse)
    return hourly_stats.groupBy(*MARKET_KEY).agg(
        n_scored.alias("scored"),
        (F.sum("tested") - n_scored).alias("skipped"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
    )
