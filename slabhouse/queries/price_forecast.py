"""Queries for the price model's inputs, training, evaluation and forecasts, and for the seasonal baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slabhouse.forecast import scoring, seasonal, training
from slabhouse.forecast.model import PriceModel
from slabhouse.functions.numbers import round_half_away
from slabhouse.jobs import price_forecast
from slabhouse.operators.keyed import keep_last
from slabhouse.plans import forecast_reports, power_prices, price_series
from slabhouse.plans.production import SHIFT_HOURS
from slabhouse.queries.dry_run import (
    BACKTEST_DAY,
    create_empty_warehouse,
    create_warehouse_with_price_files,
)
from slabhouse.scratch import materialize
from slabhouse.sources import power_json, price_files
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import FACT_PRICE_FORECAST, Warehouse


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_files.points(SourceTables(spark, data_dir)["price_history"])


def _read_points_from_files(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_warehouse_with_price_files(SourceTables(spark, data_dir))
    return warehouse, price_files.points(warehouse.price_history.lines())


def _train_and_reload_model(frames: DataFrame) -> PriceModel:
    warehouse = create_empty_warehouse(frames.sparkSession)
    price_forecast.train(warehouse, frames)
    return price_forecast.load_model(warehouse)


def _train_model_before(points: DataFrame, day: date) -> PriceModel:
    return training.fit(
        price_series.build_frame_segments(
            price_series.with_point_numbers(price_series.filter_before_day(points, day))
        )
    )


def _read_feed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = power_json.readings(
        power_json.parse_responses(SourceTables(spark, data_dir)["web_fetches"])
    )
    return power_prices.get_current_prices(power_prices.resample(readings))


def price_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale prices to [0, 1] per market and return the scaled and inverse-transformed values."""
    points = materialize(
        _read_points(spark, data_dir).select("line_no", "market_id", "price")
    )
    scaled = price_series.scale(col("price"))
    restored = round_half_away(price_series.unscale(scaled), 6)
    return price_series.with_price_range(points, points).select(
        "line_no",
        "market_id",
        "min_price",
        "max_price",
        scaled.alias("scaled"),
        restored.alias("restored"),
    )


def price_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sliding window of 336 scaled inputs and 24 targets in a model-agnostic format."""
    return price_series.frames(
        price_series.build_frame_segments(
            price_series.with_point_numbers(_read_points(spark, data_dir))
        )
    )


def price_frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each window to a chronological split for training (80/10/10) and for evaluation (80/20)."""
    return price_series.assign_frame_splits(
        price_series.with_point_numbers(_read_points(spark, data_dir))
    )


def price_latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's latest input window of 336 prices and its forecast day."""
    return price_series.get_latest_window(_read_points(spark, data_dir)).drop("times")


def price_backtest_slice(
    spark: SparkSession, data_dir: str, day: date = BACKTEST_DAY
) -> DataFrame:
    """Return each market's prices for `day` and the preceding 336 prices."""
    return price_series.get_backtest_slice(_read_points(spark, data_dir), day)


def price_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model on the CSV history; return model and previous-day baseline errors per split."""
    warehouse, points = _read_points_from_files(spark, data_dir)
    return price_forecast.train(
        warehouse, price_forecast.prepare_frames(points)
    ).details


def price_model_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model for ten iterations and return the training and validation error after each."""
    frames = price_forecast.prepare_frames(_read_points(spark, data_dir))
    return price_forecast.train_iteratively(
        create_empty_warehouse(spark), frames
    ).details


def price_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's error in ct/kWh on the last 20% of each market's windows."""
    warehouse, points = _read_points_from_files(spark, data_dir)
    frames = price_forecast.prepare_frames(points)
    price_forecast.train(warehouse, frames)
    return price_forecast.evaluate(warehouse, frames).details


def price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the forecast table: 24 next-day prices per market with enough history."""
    warehouse, points = _read_points_from_files(spark, data_dir)
    series = price_series.with_point_numbers(points)
    price_forecast.train(warehouse, price_series.build_frame_segments(series))
    price_forecast.forecast_next_day(warehouse, series)
    return warehouse[FACT_PRICE_FORECAST].read()


def forecast_cheapest_hours(
    spark: SparkSession, data_dir: str, hours: int = SHIFT_HOURS
) -> DataFrame:
    """Find the cheapest consecutive hours in each market's next-day forecast, to schedule energy-intensive work."""
    return forecast_reports.cheapest_hours(price_forecast_job(spark, data_dir), hours)


def forecast_last_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest forecast with the last 24 observed prices, hour by hour."""
    series = price_series.with_point_numbers(_read_points(spark, data_dir))
    expected_change = (col("forecast") - col("last_price")).alias("expected_change")
    return scoring.predict_next_day(
        series, _train_and_reload_model(price_series.build_frame_segments(series))
    ).select(
        "market_id",
        "hour_offset",
        "last_time",
        "last_price",
        "forecast",
        expected_change,
    )


def forecast_day_backtest(
    spark: SparkSession, data_dir: str, day: date = BACKTEST_DAY
) -> DataFrame:
    """Compare actual prices for `day` with the forecast of a model trained only on earlier data."""
    points = materialize(_read_points(spark, data_dir))
    return scoring.backtest(points, _train_model_before(points, day), day)


def forecast_versus_feed(
    spark: SparkSession, data_dir: str, day: date = BACKTEST_DAY
) -> DataFrame:
    """Evaluate day-ahead forecasts made from data before `day` against the revised feed prices."""
    points = materialize(_read_points(spark, data_dir))
    forecasts = scoring.predict_next_day(
        price_series.filter_before_day(points, day), _train_model_before(points, day)
    )
    return forecast_reports.compute_forecast_errors(
        forecasts, _read_feed_prices(spark, data_dir)
    )


def issued_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest issued forecasts against the revised feed prices, per market and day."""
    latest_forecasts = keep_last(
        SourceTables(spark, data_dir)["price_forecasts"],
        FACT_PRICE_FORECAST.key,
        ["forecast_id"],
    )
    return forecast_reports.compute_forecast_errors(
        latest_forecasts, _read_feed_prices(spark, data_dir)
    )


def forecast_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual prices for every test window."""
    frames = price_forecast.prepare_frames(_read_points(spark, data_dir))
    return scoring.score_test_frames(frames, _train_and_reload_model(frames))


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model and previous-day baseline errors on the test windows for each hour of the forecast horizon."""
    frames = price_forecast.prepare_frames(_read_points(spark, data_dir))
    return scoring.evaluate_by_horizon(frames, _train_and_reload_model(frames))


def forecast_sample_frame(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the forecast and actual prices for one random test window per market, as a spot check."""
    frames = price_forecast.prepare_frames(_read_points(spark, data_dir))
    return scoring.score_sampled_test_frames(
        frames, _train_and_reload_model(frames), seed
    )


def seasonal_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day prices from weekday-hour means, even for markets with too little history for the model."""
    return seasonal.next_day(_read_points(spark, data_dir))


def seasonal_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of the seasonal baseline (weekday-hour means) on the last 20% of each series."""
    return seasonal.evaluate_holdout(
        price_series.with_point_numbers(_read_points(spark, data_dir))
    )
