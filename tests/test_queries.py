"""Test every query on shared, edge-case and empty data, against its reference SQL or, if it has none, its invariants."""

import importlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from slabhouse.queries import (
    intake_sql,
    market_prices_sql,
    price_analysis_sql,
    price_forecast_sql,
    production_sql,
    sales_sql,
    streams_sql,
)
from slabhouse.queries.catalog import QUERIES
from slabhouse.queries.dry_run import BACKTEST_DAY
from tests.odd_rows import EdgeCaseRowGenerator
from tests.support import SourceBuilder, assert_matches, run_duckdb_query

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
GUARANTEES = {}


class QueryDataset:
    def __init__(self, spark, folder, ample):
        self.spark, self.folder = spark, str(folder)
        # Whether there are enough rows for a model to beat its baselines and for random choices to be near uniform.
        self.ample = ample

    def run(self, name):
        return QUERIES[name](self.spark, self.folder)

    def result(self, name, *key):
        return self.run(name).toArrow().to_pandas().set_index(list(key)).sort_index()

    def sql(self, statement, *key):
        return (
            run_duckdb_query(self.folder, statement)
            .to_pandas()
            .set_index(list(key))
            .sort_index()
        )


@pytest.fixture(scope="module", params=["shared", "odd", "empty"])
def data(request, spark, data_root, tmp_path_factory):
    if request.param == "shared":
        return QueryDataset(spark, data_root / "sf0.01", ample=True)
    source = SourceBuilder.empty(spark, tmp_path_factory.mktemp(request.param))
    if request.param == "odd":
        source.put(**EdgeCaseRowGenerator(seed=1).tables())
    return QueryDataset(spark, source.folder, ample=False)


def assert_close(actual, expected):
    assert list(actual.index) == list(expected.index)
    np.testing.assert_allclose(
        actual.astype(float), expected.astype(float), rtol=1e-9, atol=1e-12
    )


def mean_square(errors):
    return (errors**2).mean()


def guarantee(check):
    """Register an invariant check for the query of the same name, whose result cannot be expressed in SQL."""
    GUARANTEES[check.__name__] = check
    return check


def check_purchases(data, name, statement):
    purchases_df = data.run(name)
    assert_matches(
        purchases_df.drop("supplier_id", "delivery_date"),
        run_duckdb_query(data.folder, statement),
    )
    rows = purchases_df.collect()
    lead_times = {
        (row.position_id, (row.delivery_date - row.order_date).days) for row in rows
    }
    assert len(lead_times) == len({row.position_id for row in rows})
    distributions = {
        (3, 4, 5): Counter(days for _, days in lead_times),
        (1, 2, 3, 4): Counter(r.supplier_id for r in rows),
    }
    for allowed, counts in distributions.items():
        assert set(counts) <= set(allowed)
        if data.ample:
            assert list(counts.values()) == pytest.approx(
                [counts.total() / len(allowed)] * len(allowed), rel=0.1
            )


@guarantee
def purchase_order_creation(data):
    check_purchases(data, "purchase_order_creation", intake_sql.PURCHASED_QUANTITIES)


@guarantee
def stream_order_intake(data):
    check_purchases(
        data, "stream_order_intake", streams_sql.STREAMED_PURCHASE_QUANTITIES
    )


def check_quantile_estimates(data, name, statement):
    values_by_key = dict(
        zip(*run_duckdb_query(data.folder, statement).to_pydict().values())
    )
    result_df = data.run(name)
    rows = result_df.collect()
    assert sorted(row[0] for row in rows) == sorted(values_by_key)
    for key, count, *estimates in rows:
        values = np.array(values_by_key[key])
        assert count == len(values)
        assert estimates == sorted(estimates)
        for column, estimate in zip(result_df.columns[2:], estimates):
            probability = int(column.removeprefix("p")) / 100
            assert values.min() <= estimate <= values.max()
            assert (values < estimate).sum() <= (probability + 0.001) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * count - 1


@guarantee
def price_quantiles_approx(data):
    check_quantile_estimates(
        data, "price_quantiles_approx", price_analysis_sql.PRICES_BY_MONTH_START
    )


@guarantee
def scrap_share_quantiles_approx(data):
    check_quantile_estimates(
        data, "scrap_share_quantiles_approx", production_sql.SCRAP_SHARES
    )


@guarantee
def active_customers_approx(data):
    result = data.result("active_customers_approx", "order_date")
    exact = data.sql(sales_sql.EXACT_ACTIVE_CUSTOMERS, "order_date")
    assert_close(result.order_count, exact.order_count)
    assert (abs(result.customers - exact.customers) <= 0.03 * exact.customers).all()


@guarantee
def price_model_training(data):
    result = data.result("price_model_training", "split")
    splits = data.sql(price_forecast_sql.FRAME_BASELINES, "split").groupby("split")
    assert_close(result.frames, splits.size())
    assert_close(result.baseline_mse, splits.last_day_mse.mean())
    assert np.isfinite(result.mse).all()
    if data.ample:
        assert (result.mse < 0.7 * result.baseline_mse).all()


@guarantee
def price_model_evaluation(data):
    result = data.result("price_model_evaluation", "market_id")
    held_out = data.sql(price_forecast_sql.FRAME_BASELINES, "market_id").query(
        "split != 'train'"
    )
    baseline = (held_out.last_day_mse * held_out.width**2).groupby("market_id")
    assert_close(result.test_frames, baseline.size())
    assert_close(result.baseline_mse, baseline.mean())
    assert_close(result.rmse**2, result.mse)
    assert np.isfinite(result.mse).all()
    if data.ample:
        assert result.mse @ result.test_frames < 0.7 * (
            result.baseline_mse @ result.test_frames
        )


@guarantee
def price_model_learning_curve(data):
    curve = data.result("price_model_learning_curve", "epoch")
    frames = data.sql(price_forecast_sql.FRAME_BASELINES, "market_id")
    train = frames.query("split == 'train'")
    assert list(curve.index) == list(range(1, 11))
    assert set(curve.train_frames) == {len(train)}
    assert set(curve.validation_frames) == {(frames.split == "validation").sum()}
    if train.empty:
        assert (
            curve[["baseline_mse", "train_mse", "validation_mse"]].isna().all(axis=None)
        )
    else:
        np.testing.assert_allclose(curve.baseline_mse, train.input_mean_mse.mean())
        assert (np.diff(curve.train_mse) < 0).all()
        assert curve.train_mse[10] < curve.baseline_mse[10]
    if data.ample:
        assert curve.validation_mse[10] < curve.validation_mse[1]


@guarantee
def price_forecast_job(data):
    result = data.result("price_forecast_job", "market_id", "time_key")
    windows = data.sql(price_forecast_sql.PRICE_LATEST_WINDOW, "market_id").query(
        "complete"
    )
    expected_keys = [
        (market, f"{day}:{hour:02d}-00")
        for market, day in windows.forecast_day.items()
        for hour in range(24)
    ]
    assert list(result.index) == expected_keys
    with_stats = result.join(
        data.sql(price_analysis_sql.PRICE_EXPLORATION_JOB, "market_id")
    )
    price_range = with_stats.max_price - with_stats.min_price
    assert with_stats.forecast.between(
        with_stats.min_price - price_range, with_stats.max_price + price_range
    ).all()


@guarantee
def forecast_cheapest_hours(data):
    result = data.result("forecast_cheapest_hours", "market_id")
    forecasts = data.result("price_forecast_job", "market_id", "time_key")
    assert list(result.index) == sorted({market for market, _ in forecasts.index})
    for market, row in result.iterrows():
        day_forecast = forecasts.forecast.loc[market]
        selected_window = day_forecast.loc[row.first_key : row.last_key]
        min_window_mean = min(
            day_forecast.iloc[start : start + 8].mean() for start in range(17)
        )
        assert len(selected_window) == 8
        assert (selected_window.mean(), row.mean_forecast) == pytest.approx(
            (min_window_mean, min_window_mean)
        )
        assert row.saving == pytest.approx(day_forecast.mean() - min_window_mean)


@guarantee
def forecast_last_day_comparison(data):
    result = data.result("forecast_last_day_comparison", "market_id", "hour_offset")
    series = data.sql(price_analysis_sql.PRICE_HISTORY_READ, "market_id", "point_no")
    last_day = (
        series[series.groupby("market_id").price.transform("size") >= 336]
        .groupby("market_id")
        .tail(24)
    )
    assert list(result.last_time) == list(last_day.price_time)
    assert list(result.last_price) == list(last_day.price)
    assert_close(result.expected_change, result.forecast - result.last_price)
    forecasts = data.result("price_forecast_job", "market_id", "time_key")
    np.testing.assert_allclose(result.forecast, forecasts.forecast)


@guarantee
def forecast_day_backtest(data):
    result = data.result("forecast_day_backtest", "market_id", "hour_of_day")
    backtest_slice = data.sql(
        price_forecast_sql.PRICE_BACKTEST_SLICE, "market_id", "relative_no"
    )
    markets = [
        market
        for market, offset in backtest_slice.index
        if offset == 0 and (market, -336) in backtest_slice.index
    ]
    assert list(result.index) == [
        (market, hour) for market in markets for hour in range(24)
    ]
    for market in markets:
        points = backtest_slice.loc[market]
        price_by_time = {
            str(time): price for time, price in zip(points.price_time, points.price)
        }
        actual = [
            price_by_time.get(f"{BACKTEST_DAY} {hour:02d}:00:00", np.nan)
            for hour in range(24)
        ]
        np.testing.assert_array_equal(result.actual[market], actual)
        np.testing.assert_allclose(
            result.input_mean[market], points.query("segment == 'input'").price.mean()
        )
    assert np.isfinite(result.forecast).all()
    if data.ample:
        assert mean_square(result.forecast - result.actual) < 0.7 * mean_square(
            result.input_mean - result.actual
        )


@guarantee
def forecast_versus_feed(data):
    result = data.result("forecast_versus_feed", "market_id")
    backtest_slice = data.sql(
        price_forecast_sql.PRICE_BACKTEST_SLICE, "market_id", "relative_no"
    )
    assert list(result.index) == [
        market for market, offset in backtest_slice.index if offset == -336
    ]

    feed_prices = data.sql(
        market_prices_sql.POWER_PRICE_JOB, "market_id", "time_key"
    ).price.to_dict()
    for market, backtest in data.result(
        "forecast_day_backtest", "market_id", "hour_of_day"
    ).groupby("market_id"):
        if result.forecast_day[market] == BACKTEST_DAY:
            errors = backtest.forecast - [
                feed_prices.get((market, f"{BACKTEST_DAY}:{h:02d}-00"), np.nan)
                for h in range(24)
            ]
            expected = [
                errors.count(),
                errors.mean(),
                errors.abs().mean(),
                mean_square(errors) ** 0.5,
            ]
            np.testing.assert_allclose(
                result.loc[market, "priced_hours":].astype(float), expected, atol=1e-9
            )
    if data.ample:
        assert result.priced_hours.max() == 24


@guarantee
def forecast_test_pairs(data):
    key = ("market_id", "frame_no", "hour_offset")
    result = data.result("forecast_test_pairs", *key)
    expected = data.sql(price_forecast_sql.TEST_TARGETS, *key)
    assert_close(result.actual, expected.actual)
    assert list(result.target_time) == list(expected.target_time)
    assert np.isfinite(result.forecast).all()
    if data.ample:
        assert mean_square(result.forecast - result.actual) < 0.7 * mean_square(
            expected.day_before - result.actual
        )


@guarantee
def forecast_error_by_horizon(data):
    result = data.result("forecast_error_by_horizon", "hour_offset")
    targets = data.sql(price_forecast_sql.TEST_TARGETS, "hour_offset")
    pairs = data.result("forecast_test_pairs", "hour_offset")
    assert_close(result.test_frames, targets.groupby("hour_offset").size())
    assert_close(
        result.baseline_rmse**2,
        (targets.day_before - targets.actual).groupby("hour_offset").agg(mean_square),
    )
    assert_close(
        result.rmse**2,
        (pairs.forecast - pairs.actual).groupby("hour_offset").agg(mean_square),
    )


@guarantee
def forecast_sample_frame(data):
    key = ("market_id", "frame_no", "hour_offset")
    result = data.result("forecast_sample_frame", *key)
    targets = data.sql(price_forecast_sql.TEST_TARGETS, *key)
    assert_close(
        result.groupby("market_id").test_frames.sum(),
        targets.groupby("market_id").size(),
    )
    assert (result.groupby(["market_id", "frame_no"]).size() == 24).all()
    assert_close(result.actual, targets.actual[result.index])
    assert np.isfinite(result.forecast).all()


def check_query(data, name):
    if name in STATEMENTS:
        assert_matches(data.run(name), run_duckdb_query(data.folder, STATEMENTS[name]))
    else:
        GUARANTEES[name](data)


@pytest.fixture(scope="module")
def checks(request, data):
    """Yield futures for the selected query checks. Four run concurrently, since one leaves most cores idle."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(check_query, data, name)
        for name in QUERIES
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql_or_satisfies_invariants(checks, name):
    checks[name].result()
