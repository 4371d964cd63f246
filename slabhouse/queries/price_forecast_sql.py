"""DuckDB SQL equivalents of the `price_forecast` queries, limited to results that don't need a fitted model."""

from slabhouse.queries.shared_sql import POINTS_CTES, POWER_CTES

_FRAMES_CTES = f"""
{POINTS_CTES},
scaled_series AS (
    SELECT *, min(price) OVER market AS min_price, max(price) OVER market AS max_price,
        coalesce((price - min_price) / nullif(max_price - min_price, 0), 0) AS scaled
    FROM series WINDOW market AS (PARTITION BY market_id)),
splits AS (
    SELECT market_id, point_no - 336 AS frame_no, price_time AS target_start,
        CASE WHEN frame_no < floor(0.8 * (n - 360)) THEN 'train'
             WHEN frame_no < floor(0.8 * (n - 360)) + floor(0.1 * (n - 360)) THEN 'validation'
             ELSE 'test' END AS training_split
    FROM series WHERE frame_no >= 0 AND frame_no < n - 360)"""

PRICE_SCALING = f"""
WITH {_FRAMES_CTES}
SELECT line_no, market_id, min_price, max_price, scaled,
    round(min_price + scaled * (max_price - min_price), 6) AS restored
FROM scaled_series"""

PRICE_FRAMES = f"""
WITH {_FRAMES_CTES}
SELECT market_id, point_no AS frame_no, price_time AS input_start, lead(price_time, 336) OVER w AS target_start,
    list(scaled) OVER (w ROWS BETWEEN CURRENT ROW AND 335 FOLLOWING) AS inputs,
    list(scaled) OVER (w ROWS BETWEEN 336 FOLLOWING AND 359 FOLLOWING) AS targets
FROM scaled_series WINDOW w AS (PARTITION BY market_id ORDER BY point_no) QUALIFY point_no < n - 360"""

PRICE_FRAME_SPLIT = f"""
WITH {_FRAMES_CTES} SELECT *, if(training_split = 'train', 'train', 'test') AS evaluation_split FROM splits"""

PRICE_LATEST_WINDOW = f"""
WITH {POINTS_CTES}
SELECT market_id, min(price_time) AS first_time, max(price_time) AS last_time,
    max(price_time)::DATE + 1 AS forecast_day, count(*) = 336 AS complete, list(price ORDER BY point_no) AS prices
FROM series WHERE point_no >= n - 336 GROUP BY ALL"""

PRICE_BACKTEST_SLICE = f"""
WITH {POINTS_CTES}
SELECT line_no, market_id, if(price_time < DATE '2025-04-24', 'input', 'day') AS segment,
    (point_no - count(*) FILTER (price_time < DATE '2025-04-24') OVER (PARTITION BY market_id))::INT AS relative_no,
    price_time, price
FROM series WHERE price_time < DATE '2025-04-25' QUALIFY relative_no >= -336"""

SEASONAL_BASELINE_FORECAST = f"""
WITH {POINTS_CTES},
hours AS (
    SELECT market_id, max(price_time)::DATE + 1 + to_hours(unnest(range(24))) AS t FROM series GROUP BY market_id)
SELECT h.market_id, strftime(t, '%Y-%m-%d:%H-00') AS time_key, count(price) AS points, avg(price) AS forecast
FROM hours h LEFT JOIN series s
    ON s.market_id = h.market_id AND isodow(price_time) = isodow(t) AND hour(price_time) = hour(t)
GROUP BY ALL"""

SEASONAL_BASELINE_ERROR = f"""
WITH {POINTS_CTES},
tested AS (
    SELECT market_id, price - avg(price) FILTER (point_no < floor(0.8 * n)) OVER (
        PARTITION BY market_id, isodow(price_time), hour(price_time)) AS miss
    FROM series QUALIFY point_no >= floor(0.8 * n))
SELECT market_id, count(miss) AS scored, count(*) - count(miss) AS skipped,
    if(avg(miss * miss) < 1e-12, 0, avg(miss * miss)) AS mse, sqrt(mse) AS rmse
FROM tested GROUP BY market_id"""

# Scaled MSE per frame for the two baselines the model is compared against.
FRAME_BASELINES = f"""
WITH ranges AS (SELECT DISTINCT market_id, max_price - min_price AS width FROM ({PRICE_SCALING})),
frames AS (SELECT *, list_avg(inputs) AS input_mean FROM ({PRICE_FRAMES}))
SELECT market_id, training_split AS split, width,
    list_distance(inputs[313:], targets) ^ 2 / 24 AS last_day_mse,
    list_avg(list_transform(targets, lambda target: (target - input_mean) ^ 2)) AS input_mean_mse
FROM frames JOIN ({PRICE_FRAME_SPLIT}) USING (market_id, frame_no) JOIN ranges USING (market_id)"""

# Targets of every test frame, each with the price at lag 24.
TEST_TARGETS = f"""
WITH {_FRAMES_CTES},
wanted AS (SELECT *, unnest(range(24))::INT AS hour_offset FROM splits WHERE training_split = 'test'),
lagged AS (SELECT *, lag(price, 24) OVER (PARTITION BY market_id ORDER BY point_no) AS day_before FROM series)
SELECT w.market_id, frame_no, hour_offset, price_time AS target_time, price AS actual, day_before
FROM wanted w JOIN lagged s ON s.market_id = w.market_id AND point_no = frame_no + 336 + hour_offset"""

ISSUED_FORECAST_ERRORS = f"""
WITH {POWER_CTES},
issued AS (FROM price_forecasts QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY market_id, time_key))
SELECT market_id, time_key[:10]::DATE AS forecast_day, count(forecast - price) AS priced_hours,
    avg(forecast - price) AS bias, avg(abs(forecast - price)) AS mae, sqrt(avg((forecast - price) ** 2)) AS rmse
FROM issued LEFT JOIN power_prices USING (market_id, time_key) GROUP BY market_id, forecast_day"""
