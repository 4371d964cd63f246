"""DuckDB SQL equivalents of the `price_analysis` queries."""

from slabhouse.queries.shared_sql import GERMAN_MONTHS, POINTS_CTES

# Prices have at most six decimal places here, so a scale of 8 represents every quartile exactly.
_FENCES_CTES = f"""
{POINTS_CTES},
quartiles AS (
    SELECT market_id, quantile_cont(price, [0.25, 0.5, 0.75])::DECIMAL(24, 8)[] AS q FROM series GROUP BY ALL),
fenced AS (
    SELECT *, q[1] - 1.5 * (q[3] - q[1]) AS fence_low, q[3] + 1.5 * (q[3] - q[1]) AS fence_high,
        exact_price BETWEEN fence_low AND fence_high AS inside
    FROM series JOIN quartiles USING (market_id))"""

_AUTOCORRELATION_CTES = """
centred AS (
    SELECT market_id, point_no, price - avg(price) OVER market AS d, count(*) OVER market AS n,
        min(price) OVER market < max(price) OVER market AS varies
    FROM examined WINDOW market AS (PARTITION BY market_id)),
correlations AS (
    SELECT a.market_id, a.n, lag_no::INT AS lag_no,
        CASE WHEN a.varies THEN coalesce(sum(a.d * b.d), 0) / sum(a.d * a.d) END AS autocorrelation
    FROM (SELECT *, unnest(generate_series(1, least(n, 336))) AS lag_no FROM centred) a
    LEFT JOIN centred b ON b.market_id = a.market_id AND b.point_no = a.point_no + lag_no
    GROUP BY a.market_id, a.n, a.varies, lag_no)"""

PRICE_HISTORY_READ = f"WITH {POINTS_CTES} SELECT line_no, market_id, point_no, price_time, price FROM series"

PRICE_HISTORY_VALIDATION = f"""
WITH {POINTS_CTES}
SELECT market_id,
    CASE WHEN raw_line = '' THEN 'blank' WHEN f[1] = 'Datum' THEN 'header' WHEN len(f) <> 6 THEN 'field_count'
         WHEN price_time IS NULL THEN 'bad_time' WHEN f[6] = '' THEN 'missing_price'
         WHEN number IS NULL THEN 'bad_price' WHEN '' IN (f[3], f[4], f[5]) THEN 'incomplete'
         ELSE 'ok' END AS status,
    count(*) AS line_count, min(line_no) AS first_line_no
FROM read_lines GROUP BY ALL"""

PRICE_SERIES_PREVIEW = f"""
WITH {POINTS_CTES}
SELECT market_id, 'head' AS side, (point_no + 1)::INT AS rank_no, line_no, price_time, price
FROM series WHERE point_no < 5
UNION ALL SELECT market_id, 'tail', (n - point_no)::INT, line_no, price_time, price
FROM series WHERE point_no >= n - 5"""

PRICE_HISTORY_GAPS = f"""
WITH {POINTS_CTES},
steps AS (
    SELECT market_id, date_trunc('hour', price_time) AS filled,
        lead(filled) OVER (PARTITION BY market_id ORDER BY point_no) AS next_filled
    FROM series)
SELECT market_id, filled + INTERVAL 1 HOUR AS gap_start, next_filled - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', filled, next_filled) - 1 AS missing_hours
FROM steps WHERE missing_hours > 0"""

PRICE_EXPLORATION_JOB = f"""
WITH {POINTS_CTES}
SELECT market_id, count(*) AS points, avg(price) AS mean_price, stddev_samp(price) AS std_price,
    min(price) AS min_price, quantile_cont(price, 0.25) AS q1, median(price) AS median_price,
    quantile_cont(price, 0.75) AS q3, max(price) AS max_price
FROM series GROUP BY ALL"""

PRICE_BOXPLOT = f"""
WITH {_FENCES_CTES}
SELECT market_id, n AS points, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median_price, q[3]::DOUBLE AS q3,
    least(q1, min(price) FILTER (inside)) AS whisker_low, greatest(q3, max(price) FILTER (inside)) AS whisker_high,
    median_price - 1.57 * (q3 - q1) / sqrt(n) AS notch_low, median_price + 1.57 * (q3 - q1) / sqrt(n) AS notch_high,
    count(*) FILTER (NOT inside) AS outliers
FROM fenced GROUP BY market_id, n, q"""

PRICE_OUTLIERS = f"""
WITH {_FENCES_CTES}
SELECT line_no, market_id, price_time, price, if(exact_price < fence_low, 'low', 'high') AS side,
    if(side = 'low', fence_low, fence_high)::DOUBLE AS fence
FROM fenced WHERE NOT inside"""

PRICE_BY_MONTH = f"""
WITH {POINTS_CTES}
SELECT market_id, month(price_time)::INT AS month_no, {GERMAN_MONTHS}[month(price_time)] AS month_name,
    count(*) AS points, avg(price) AS mean_price
FROM series GROUP BY ALL"""

PRICE_BY_HOUR = f"""
WITH {POINTS_CTES}
SELECT market_id, hour(price_time)::INT AS hour_of_day, count(*) AS points, avg(price) AS mean_price
FROM series GROUP BY ALL"""

PRICE_BY_WEEKDAY = f"""
WITH {POINTS_CTES}
SELECT market_id, (isodow(price_time) - 1)::INT AS weekday_no,
    ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag'][isodow(price_time)]
        AS weekday_name,
    count(*) AS points, min(price) AS min_price, median(price) AS median_price, avg(price) AS mean_price,
    max(price) AS max_price
FROM series GROUP BY ALL"""

PRICE_AUTOCORRELATION = f"""
WITH {POINTS_CTES}, examined AS (SELECT * FROM series WHERE point_no < 336), {_AUTOCORRELATION_CTES}
SELECT market_id, lag_no, autocorrelation, 1.959964 / sqrt(n) AS band95, 2.575829 / sqrt(n) AS band99
FROM correlations"""

PRICE_AUTOCORRELATION_FULL = f"""
WITH {POINTS_CTES}, examined AS (SELECT * FROM series), {_AUTOCORRELATION_CTES}
SELECT market_id, lag_no, n - lag_no AS pairs, autocorrelation FROM correlations WHERE lag_no < n"""

# Exact values used to check the rank error of `price_quantiles_approx`.
PRICES_BY_MONTH_START = f"""
WITH {POINTS_CTES} SELECT date_trunc('month', price_time)::DATE, list(price) FROM series GROUP BY ALL"""
