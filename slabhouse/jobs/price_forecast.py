"""Jobs to train, evaluate and apply the saved power price model."""

from dataclasses import asdict
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slabhouse.forecast import scoring, training
from slabhouse.forecast.model import FEATURES, PriceModel
from slabhouse.jobs.steps import JobReport, add_time_keys
from slabhouse.plans import forecast_reports, price_series
from slabhouse.scratch import materialize, materialize_result
from slabhouse.warehouse import (
    FACT_POWER_PRICE,
    FACT_PRICE_FORECAST,
    PRICE_MODEL,
    Warehouse,
)

_LEARNING_CURVE_SCHEMA = pa.schema(
    {
        "epoch": pa.int32(),
        "train_frames": pa.int64(),
        "validation_frames": pa.int64(),
        "baseline_mse": pa.float64(),
        "train_mse": pa.float64(),
        "validation_mse": pa.float64(),
    }
)


class NoSavedModel(FileNotFoundError):
    """Raised when the warehouse has no usable price model."""


def prepare_frames(points: DataFrame) -> DataFrame:
    """Build packed frames from the price points and materialize them for reuse across passes."""
    return materialize_result(
        lambda: price_series.build_frame_segments(
            price_series.with_point_numbers(points)
        )
    )


def save_model(warehouse: Warehouse, model: PriceModel) -> None:
    """Save the model weights as a table, so the write is atomic like any other load."""
    weights_table = pa.table(
        {
            "input_no": np.arange(len(model.weights), dtype=np.int32),
            "weights": list(model.weights),
        }
    )
    warehouse[PRICE_MODEL].reload(warehouse.spark.createDataFrame(weights_table))


def load_model(warehouse: Warehouse) -> PriceModel:
    """Load the saved model. It has one row per feature regardless of training set size, so it is safe to collect."""
    table = warehouse[PRICE_MODEL]
    if not table.exists():
        raise NoSavedModel(
            f"No price model is saved in {warehouse.folder.path}; train one first."
        )
    weights = np.array([weights for _, weights in sorted(table.read().collect())])
    if len(weights) != FEATURES:
        raise NoSavedModel(
            f"The price model in {warehouse.folder.path} reads other features; retrain it."
        )
    return PriceModel(weights)


def train(warehouse: Warehouse, frames: DataFrame, retrain: bool = False) -> JobReport:
    """Fit and save a model if none exists or `retrain` is set, then report the saved model's error per split."""
    should_fit = retrain or not warehouse[PRICE_MODEL].exists()
    model = training.fit(frames) if should_fit else load_model(warehouse)
    if should_fit:
        save_model(warehouse, model)
    return JobReport(
        {"models fitted": int(should_fit)}, scoring.evaluate_by_split(frames, model)
    )


def train_iteratively(
    warehouse: Warehouse, frames: DataFrame, passes: int = 10
) -> JobReport:
    """Train a new model for `passes` epochs, save the final model and report the errors per epoch."""
    epochs = list(training.fit_iteratively(frames, passes))
    save_model(warehouse, epochs[-1].model)
    learning_curve = [
        {"epoch": epoch_number, **asdict(epoch)}
        for epoch_number, epoch in enumerate(epochs, start=1)
    ]
    return JobReport(
        {"passes": passes},
        warehouse.spark.createDataFrame(
            pa.Table.from_pylist(learning_curve, _LEARNING_CURVE_SCHEMA)
        ),
    )


def evaluate(warehouse: Warehouse, frames: DataFrame) -> JobReport:
    """Report the saved model's error in price units on the holdout set (the last 20% of each market's frames)."""
    return JobReport(details=scoring.evaluate_holdout(frames, load_model(warehouse)))


def forecast_next_day(warehouse: Warehouse, points: DataFrame) -> JobReport:
    """Forecast the 24 prices for the day after each market's last point with the saved model, and upsert them."""
    forecasts = scoring.predict_next_day(points, load_model(warehouse))
    forecasts = materialize(forecasts.select("market_id", "time_key", "forecast"))
    add_time_keys(warehouse, forecasts)
    return JobReport(
        {"forecasts saved": warehouse[FACT_PRICE_FORECAST].upsert(forecasts).count},
        forecasts,
    )


def read_forecasts(warehouse: Warehouse, start_date: date | None = None) -> DataFrame:
    """Read the stored forecasts, optionally from `start_date` onwards."""
    return warehouse[FACT_PRICE_FORECAST].read_days(start_date or date.min, date.max)


def check_forecasts(warehouse: Warehouse, start_date: date | None = None) -> JobReport:
    """Report the error of the stored forecasts against the actual prices received for the same days."""
    forecasts = read_forecasts(warehouse, start_date)
    price_table = warehouse[FACT_POWER_PRICE]
    return JobReport(
        details=forecast_reports.compute_forecast_errors(
            forecasts, price_table.read(price_table.partitions_of(forecasts))
        )
    )
