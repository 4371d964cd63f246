import numpy as np
import pytest

from slabhouse.forecast import scoring, training
from slabhouse.forecast.model import (
    PriceModel,
    split_inputs_and_targets,
    compute_level_and_features,
    scaled,
)
from slabhouse.jobs import price_forecast
from slabhouse.queries.price_forecast import forecast_day_backtest
from slabhouse.sources import price_files
from slabhouse.warehouse import DIM_TIME, FACT_PRICE_FORECAST, PRICE_MODEL
from tests.support import (
    SimulatedCrash,
    day,
    create_df,
    price_lines,
    collect_sorted_rows,
    stop_before_landing,
)


def generate_noisy_series(num_hours, seed):
    daily_cycle = 9 + 4 * np.sin(np.arange(num_hours) * np.pi / 12)
    return np.round(daily_cycle + np.random.default_rng(seed).normal(size=num_hours), 2)


# The first series is long enough for its training windows to span two segments.
SERIES = {
    1: generate_noisy_series(3120, seed=1),
    2: generate_noisy_series(600, seed=2),
    3: np.full(480, 4.1),
    4: generate_noisy_series(335, seed=3),
}


def create_price_points_df(spark, prices_by_market):
    return price_files.points(
        create_df(spark, "price_history", price_lines(prices_by_market))
    )


def build_reference_windows(split):
    """Build the sliding-window inputs and targets for a dataset split without Spark."""
    windows = []
    for prices in SERIES.values():
        scaled_prices, num_windows = scaled(prices, prices.min(), prices.max()), max(
            len(prices) - 360, 0
        )
        boundaries = [
            0,
            int(0.8 * num_windows),
            int(0.8 * num_windows) + int(0.1 * num_windows),
            num_windows,
        ]
        split_index = ("train", "validation", "test").index(split)
        windows += [
            scaled_prices[start : start + 360]
            for start in range(*boundaries[split_index : split_index + 2])
        ]
    return np.hsplit(np.array(windows), [336])


def compute_reference_mse(model, split):
    inputs, targets = build_reference_windows(split)
    return np.mean((model.predict(inputs) - targets) ** 2)


@pytest.fixture(scope="module")
def frames(spark):
    return price_forecast.prepare_frames(create_price_points_df(spark, SERIES))


@pytest.fixture(scope="module")
def model(frames):
    return training.fit(frames)


def test_fit_matches_least_squares_on_training_windows(frames):
    inputs, targets = build_reference_windows("train")
    level, features = compute_level_and_features(inputs)
    expected, *_ = np.linalg.lstsq(features, targets - level)
    np.testing.assert_allclose(
        training.fit(frames, prior_frames=0).weights, expected, atol=1e-8
    )


def test_reported_mse_matches_reference_and_beats_previous_day_baseline(frames, model):
    for split, num_windows, mse, baseline_mse in collect_sorted_rows(
        scoring.evaluate_by_split(frames, model)
    ):
        assert num_windows == len(build_reference_windows(split)[0])
        assert mse == pytest.approx(compute_reference_mse(model, split))
        assert mse < 0.7 * baseline_mse


def test_per_epoch_mse_matches_reference(frames):
    for epoch in training.fit_iteratively(frames, passes=3):
        assert epoch.train_mse == pytest.approx(
            compute_reference_mse(epoch.model, "train")
        )
        assert epoch.validation_mse == pytest.approx(
            compute_reference_mse(epoch.model, "validation")
        )


def generate_challenging_series(kind):
    """Generate 5,040 hourly prices for each of three markets, enough for over 10,000 training windows."""
    rng = np.random.default_rng(4)
    is_evening = np.isin(np.arange(5040) % 24, (18, 19))

    def sample_mask(probability):
        return rng.random(5040) < probability

    generators = {
        "daily peaks": lambda amplitude: amplitude * is_evening
        + rng.normal(0, 0.3, 5040),
        "rare spikes": lambda amplitude: 40 * amplitude * sample_mask(0.004)
        + rng.normal(0, 0.3, 5040),
        "level shifts": lambda amplitude: np.cumsum(
            rng.normal(0, amplitude, 5040) * sample_mask(0.005)
        ),
        "fixed tariff": lambda amplitude: amplitude * is_evening,
    }
    return {amplitude: 10.0 + generators[kind](amplitude) for amplitude in (3, 8, 20)}


@pytest.mark.parametrize(
    "kind", ["daily peaks", "rare spikes", "level shifts", "fixed tariff"]
)
def test_model_beats_baselines_on_challenging_series(spark, kind):
    frames = price_forecast.prepare_frames(
        create_price_points_df(spark, generate_challenging_series(kind))
    )
    first_epoch, *_, last_epoch = training.fit_iteratively(frames)
    assert last_epoch.train_mse < min(first_epoch.train_mse, last_epoch.baseline_mse)

    model = training.fit(frames)
    split_errors = collect_sorted_rows(
        scoring.evaluate_by_split(frames, model), "mse", "baseline_mse"
    )
    if kind == "fixed tariff":
        np.testing.assert_allclose(split_errors, 0, atol=1e-20)
        return
    assert all(mse < baseline for mse, baseline in split_errors)
    holdout_errors = np.sum(
        collect_sorted_rows(
            scoring.evaluate_holdout(frames, model), "mse", "baseline_mse"
        ),
        axis=0,
    )
    horizon_errors = np.square(
        collect_sorted_rows(
            scoring.evaluate_by_horizon(frames, model), "rmse", "baseline_rmse"
        )
    ).sum(axis=0)
    assert all(mse < baseline for mse, baseline in (holdout_errors, horizon_errors))


def test_forecast_is_robust_to_single_outlier(model):
    clean_inputs = split_inputs_and_targets(SERIES[2])[0][:1].copy()
    outlier_inputs = clean_inputs.copy()
    outlier_inputs[0, -24] = 1234.5
    before, after = (
        model.forecast(scaled(inputs, 0, 1234.5), 0, 1234.5)
        for inputs in (clean_inputs, outlier_inputs)
    )
    assert np.abs(after - before).max() < 1.5


def test_model_without_training_windows_predicts_mean_daily_profile(spark):
    points_df = create_price_points_df(spark, {1: np.tile(np.arange(24.0), 14)})
    model = training.fit(price_forecast.prepare_frames(points_df))
    forecasts = collect_sorted_rows(
        scoring.predict_next_day(points_df, model), "hour_offset", "forecast"
    )
    np.testing.assert_allclose(
        forecasts, [(hour, hour) for hour in range(24)], atol=1e-9
    )


def test_sampling_depends_only_on_seed(frames, model):
    def get_sampled_keys(segments_df, seed):
        return set(
            collect_sorted_rows(
                scoring.score_sampled_test_frames(segments_df, model, seed),
                "market_id",
                "frame_no",
            )
        )

    assert (
        get_sampled_keys(frames, 1)
        == get_sampled_keys(frames.repartition(3), 1)
        != get_sampled_keys(frames, 2)
    )
    columns = ("market_id", "frame_no", "hour_offset", "forecast")
    forecasts_by_key = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            scoring.score_test_frames(frames, model), *columns
        )
    }
    for *key, forecast in collect_sorted_rows(
        scoring.score_sampled_test_frames(frames, model, 1), *columns
    ):
        assert forecast == pytest.approx(forecasts_by_key[tuple(key)])


def test_backtest_does_not_leak_future_prices(spark, source):
    def run_backtest(prices):
        source.put(price_history=price_lines({1: prices}))
        return collect_sorted_rows(
            forecast_day_backtest(spark, source.folder, day("2025-03-21")),
            "hour_of_day",
            "forecast",
        )

    expected = run_backtest(SERIES[2])
    assert len(expected) == 24
    np.testing.assert_allclose(
        run_backtest([*SERIES[2][: 20 * 24], *[900.0] * 100]), expected
    )


def test_saved_model_is_reused_and_uncommitted_model_is_ignored(
    warehouse, frames, model
):
    with stop_before_landing(PRICE_MODEL), pytest.raises(SimulatedCrash):
        price_forecast.train(warehouse, frames)
    with pytest.raises(price_forecast.NoSavedModel, match="train one first"):
        price_forecast.evaluate(warehouse, frames)

    price_forecast.save_model(warehouse, PriceModel.untrained())
    assert price_forecast.train(warehouse, frames).counts == {"models fitted": 0}
    np.testing.assert_array_equal(
        price_forecast.load_model(warehouse).weights, PriceModel.untrained().weights
    )

    assert price_forecast.train(warehouse, frames, retrain=True).counts == {
        "models fitted": 1
    }
    np.testing.assert_allclose(
        price_forecast.load_model(warehouse).weights, model.weights, atol=1e-12
    )


def test_iterative_training_saves_final_epoch_model(warehouse, frames):
    loss_curve = collect_sorted_rows(
        price_forecast.train_iteratively(warehouse, frames, passes=2).details,
        "epoch",
        "train_mse",
    )
    assert loss_curve[-1] == (
        2,
        pytest.approx(
            compute_reference_mse(price_forecast.load_model(warehouse), "train")
        ),
    )


def test_rerun_overwrites_forecasts_for_target_day_only(spark, warehouse, model):
    price_forecast.save_model(warehouse, model)
    for prices in ([4.0] * 336, [5.0] * 340, [6.0] * 340):
        price_forecast.forecast_next_day(
            warehouse, create_price_points_df(spark, {1: prices, 2: prices[:335]})
        )
    stored_rows = collect_sorted_rows(warehouse[FACT_PRICE_FORECAST].read())
    assert stored_rows == [
        (1, f"2025-03-{date}:{hour:02d}-00", price)
        for date, price in ((15, 4.0), (16, 6.0))
        for hour in range(24)
    ]
    assert collect_sorted_rows(warehouse[DIM_TIME].read(), "time_key") == [
        (key,) for _, key, _ in stored_rows
    ]
