"""Reports on stored forecasts: the cheapest hours for power, and forecast accuracy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lead, sqrt, struct, when

from slabhouse.functions import clock
from slabhouse.plans.price_series import TARGET_POINTS
from slabhouse.plans.production import SHIFT_HOURS

_MARKET_DAY_KEY = ("market_id", "forecast_day")


def _with_forecast_day(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumn("forecast_day", clock.time_key_to_date(col("time_key")))


def cheapest_hours(forecasts: DataFrame, hours: int = SHIFT_HOURS) -> DataFrame:
    """Find the consecutive hours with the lowest mean forecast per market and day. Ties go to the earliest period.

    `saving` is the daily mean minus that period's mean, in ct/kWh.
    """
    if not 1 <= hours <= TARGET_POINTS:
        raise ValueError(f"A day has no stretch of {hours} hours")
    day_window = Window.partitionBy(*_MARKET_DAY_KEY).orderBy("time_key")
    period = struct(
        avg("forecast")
        .over(day_window.rowsBetween(0, hours - 1))
        .alias("mean_forecast"),
        col("time_key").alias("first_key"),
        lead("time_key", hours - 1).over(day_window).alias("last_key"),
    )
    cheapest_period = F.min(when(col("stretch.last_key").isNotNull(), col("stretch")))
    return (
        _with_forecast_day(forecasts)
        .withColumn("stretch", period)
        .groupBy(*_MARKET_DAY_KEY)
        .agg(
            *(
                cheapest_period[name].alias(name)
                for name in ("first_key", "last_key", "mean_forecast")
            ),
            (avg("forecast") - cheapest_period["mean_forecast"]).alias("saving"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute error metrics in ct/kWh per market and day over hours with an actual price; null if there are none yet.

    A positive `bias` means that the forecast was too high.
    """
    error = col("forecast") - col("price")
    return (
        _with_forecast_day(forecasts)
        .join(prices, ["market_id", "time_key"], "left")
        .groupBy(*_MARKET_DAY_KEY)
        .agg(
            count(error).alias("priced_hours"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error**2)).alias("rmse"),
        )
    )
