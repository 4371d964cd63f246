"""Price model scoring: forecasts, backtests and error metrics."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, hour, lit, pmod, size, sqrt, xxhash64

from slabhouse.forecast.model import PriceModel, split_inputs_and_targets, scaled
from slabhouse.functions import clock
from slabhouse.operators.keyed import keep_last
from slabhouse.operators.segments import map_segments
from slabhouse.plans import price_series
from slabhouse.plans.price_series import (
    FRAME_POINTS,
    INPUT_POINTS,
    MARKET_KEY,
    TARGET_POINTS,
)

_SEGMENT_COLUMNS = ["prices", "min_price", "max_price"]
_HOUR_OFFSETS = np.arange(TARGET_POINTS, dtype=np.int32)


def _compute_squared_errors(segments: DataFrame, model: PriceModel) -> DataFrame:
    """Sum the scaled squared errors per segment for the model and a naive baseline that repeats the last 24 inputs."""

    def compute_sse(
        prices: np.ndarray, min_price: float, max_price: float
    ) -> list[np.ndarray]:
        inputs, targets = split_inputs_and_targets(scaled(prices, min_price, max_price))
        sse = (
            ((predicted - targets) ** 2).sum()
            for predicted in (model.predict(inputs), inputs[:, -TARGET_POINTS:])
        )
        return [np.array([value]) for value in (len(targets), *sse)]

    keep_cols = [*MARKET_KEY, "split", "min_price", "max_price"]
    return map_segments(
        segments,
        keep_cols,
        _SEGMENT_COLUMNS,
        compute_sse,
        "frames bigint, model double, baseline double",
    )


def _mean_squared_error(sse: Column) -> Column:
    return F.sum(sse) / (F.sum("frames") * TARGET_POINTS)


def evaluate_by_split(segments: DataFrame, model: PriceModel) -> DataFrame:
    """Compute the MSE on scaled targets for each split, across all markets."""
    return (
        _compute_squared_errors(segments, model)
        .groupBy("split")
        .agg(
            F.sum("frames").alias("frames"),
            _mean_squared_error(col("model")).alias("mse"),
            _mean_squared_error(col("baseline")).alias("baseline_mse"),
        )
    )


def evaluate_holdout(segments: DataFrame, model: PriceModel) -> DataFrame:
    """Compute error metrics in price units for each market, on all frames outside the training split."""
    squared_range = (col("max_price") - col("min_price")) ** 2
    mse = _mean_squared_error(col("model") * squared_range)
    return (
        _compute_squared_errors(segments.filter(col("split") != "train"), model)
        .groupBy(*MARKET_KEY)
        .agg(
            F.sum("frames").alias("test_frames"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            _mean_squared_error(col("baseline") * squared_range).alias("baseline_mse"),
        )
    )


def evaluate_by_horizon(segments: DataFrame, model: PriceModel) -> DataFrame:
    """Compute the test RMSE in price units for each forecast horizon, across all markets."""

    def compute_sse(
        prices: np.ndarray, min_price: float, max_price: float
    ) -> list[np.ndarray]:
        inputs, targets = split_inputs_and_targets(prices)
        forecasts = model.forecast(
            split_inputs_and_targets(scaled(prices, min_price, max_price))[0],
            min_price,
            max_price,
        )
        sse = (
            ((predicted - targets) ** 2).sum(axis=0)
            for predicted in (forecasts, inputs[:, -TARGET_POINTS:])
        )
        return [_HOUR_OFFSETS, np.full(TARGET_POINTS, len(targets)), *sse]

    schema = "hour_offset int, frames bigint, model double, baseline double"
    frame_count = F.sum("frames")
    return (
        map_segments(
            segments.filter(col("split") == "test"),
            [],
            _SEGMENT_COLUMNS,
            compute_sse,
            schema,
        )
        .groupBy("hour_offset")
        .agg(
            frame_count.alias("test_frames"),
            sqrt(F.sum("model") / frame_count).alias("rmse"),
            sqrt(F.sum("baseline") / frame_count).alias("baseline_rmse"),
        )
    )


def _predict_with_actuals(
    segments: DataFrame, model: PriceModel, *keep_cols: str
) -> DataFrame:
    """Return one row per frame and hour, with the forecast and actual price."""

    def score(
        first_no: int,
        times: np.ndarray,
        prices: np.ndarray,
        min_price: float,
        max_price: float,
    ) -> list[np.ndarray]:
        inputs, _ = split_inputs_and_targets(scaled(prices, min_price, max_price))
        frame_numbers = first_no + np.arange(len(inputs))
        per_target = (
            split_inputs_and_targets(times)[1],
            split_inputs_and_targets(prices)[1],
            model.forecast(inputs, min_price, max_price),
        )
        return [
            frame_numbers.repeat(TARGET_POINTS),
            np.tile(_HOUR_OFFSETS, len(inputs)),
            *(values.ravel() for values in per_target),
        ]

    schema = "frame_no bigint, hour_offset int, target_time timestamp_ntz, actual double, forecast double"
    return map_segments(
        segments,
        [*MARKET_KEY, *keep_cols],
        ["first_no", "times", *_SEGMENT_COLUMNS],
        score,
        schema,
    )


def score_test_frames(segments: DataFrame, model: PriceModel) -> DataFrame:
    """Return the forecast and actual price for every hour of every test frame."""
    return _predict_with_actuals(segments.filter(col("split") == "test"), model)


def score_sampled_test_frames(
    segments: DataFrame, model: PriceModel, seed: int
) -> DataFrame:
    """Score one test frame per market, sampled deterministically by hashing the seed and market key."""
    test_start, test_end = price_series.get_split_bounds(col("points"))["test"]
    sampled_frame_no = test_start + pmod(
        xxhash64(lit(seed).cast("bigint"), *MARKET_KEY), test_end - test_start
    )
    offset = (sampled_frame_no - col("first_no")).cast("int")
    contains_sample = sampled_frame_no.between(
        col("first_no"), col("first_no") + size("prices") - FRAME_POINTS
    )
    sliced_cols = {
        name: F.slice(name, offset + 1, FRAME_POINTS) for name in ("times", "prices")
    }
    sampled_frames = segments.filter(
        (col("split") == "test") & contains_sample
    ).withColumns(
        {
            **sliced_cols,
            "first_no": sampled_frame_no,
            "test_frames": test_end - test_start,
        }
    )
    return _predict_with_actuals(sampled_frames, model, "test_frames").select(
        *MARKET_KEY, "hour_offset", "test_frames", "frame_no", "actual", "forecast"
    )


def predict_next_day(points: DataFrame, model: PriceModel) -> DataFrame:
    """Return 24 hourly forecasts per market with a full input window, with the last day's price at each offset.

    Because these forecasts drive decisions, they are clipped to at most one range width outside the market's range.
    """

    def predict_window(
        times: np.ndarray, prices: np.ndarray, min_price: float, max_price: float
    ) -> list[np.ndarray]:
        forecast = model.forecast(
            scaled(prices, min_price, max_price)[np.newaxis], min_price, max_price
        )[0]
        forecast = forecast.clip(
            min_price - (max_price - min_price), max_price + (max_price - min_price)
        )
        return [
            _HOUR_OFFSETS,
            times[-TARGET_POINTS:],
            prices[-TARGET_POINTS:],
            forecast,
        ]

    windows = price_series.with_price_range(
        price_series.get_latest_window(points).filter("complete"), points
    )
    input_mean = (
        aggregate("prices", lit(0.0), lambda acc, price: acc + price) / INPUT_POINTS
    )
    forecasts = map_segments(
        windows.withColumn("input_mean", input_mean),
        [*MARKET_KEY, "forecast_day", "input_mean"],
        ["times", *_SEGMENT_COLUMNS],
        predict_window,
        "hour_offset int, last_time timestamp_ntz, last_price double, forecast double",
    )
    return forecasts.withColumn(
        "time_key",
        clock.time_key(clock.at_hour(col("forecast_day"), col("hour_offset"))),
    )


def backtest(points: DataFrame, model: PriceModel, day: date) -> DataFrame:
    """Forecast from the points before `day` and join that day's actuals. Markets with no actuals are excluded."""
    price_time = col("price_time")
    actuals = keep_last(
        price_series.on_day(points, day), [*MARKET_KEY, "price_time"], ["line_no"]
    )
    hourly_actuals = actuals.filter(price_time == clock.floor_hour(price_time)).select(
        *MARKET_KEY, hour(price_time).alias("hour_offset"), col("price").alias("actual")
    )
    return (
        predict_next_day(price_series.filter_before_day(points, day), model)
        .join(actuals, MARKET_KEY, "left_semi")
        .join(hourly_actuals, [*MARKET_KEY, "hour_offset"], "left")
        .select(
            *MARKET_KEY,
            col("hour_offset").alias("hour_of_day"),
            "actual",
            "input_mean",
            "forecast"
        )
    )
