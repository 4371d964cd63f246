"""DuckDB reference SQL for the `market_prices` queries."""

from slabhouse.queries.shared_sql import POINTS_CTES, POWER_CTES, STEEL_CTES

POWER_PRICE_READINGS = f"""
WITH {POWER_CTES}
SELECT fetch_id, reading_no, market_id, time_utc, timezone('Europe/Vienna', instant) AS time_local, price
FROM readings"""

POWER_PRICE_HOURLY = f"""
WITH {POWER_CTES}
SELECT fetch_id, hour_utc, market_id, strftime(hour_local, '%Y-%m-%d:%H-00') AS time_key, readings, price
FROM power_hours"""

POWER_PRICE_JOB = (
    f"WITH {POWER_CTES} SELECT market_id, time_key, price FROM power_prices"
)

_NEW_LINES = f"""
WITH {POWER_CTES},
labelled AS (
    SELECT *, strftime(hour_local, '%d.%m.%Y') AS day_text, strftime(hour_local, '%H:%M') AS start_text,
        (abs(millionths) + 5000 * readings) // (10000 * readings) AS cents
    FROM power_hours WHERE readings > 0
    QUALIFY row_number() OVER (PARTITION BY market_id, hour_local ORDER BY fetched_at, fetch_id, hour_utc) = 1),
stored AS (
    SELECT market_id, split_part(raw_line, ';', 1) AS day_text, split_part(raw_line, ';', 2) AS start_text
    FROM price_history)
SELECT fetched_at, fetch_id, hour_utc, market_id, day_text, start_text,
    printf('%s;%s;CET;%02d:00;CET;%s%d,%02d', day_text, start_text, (hour(hour_local) + 1) % 24,
        if(millionths < 0 AND cents > 0, '-', ''), (cents // 100)::BIGINT, (cents % 100)::INT) AS raw_line
FROM labelled ANTI JOIN stored USING (market_id, day_text, start_text)"""

PRICE_HISTORY_APPEND = (
    f"SELECT market_id, day_text, start_text, raw_line FROM ({_NEW_LINES})"
)

PRICE_FILE_JOB = rf"""
WITH single_lines AS (FROM main.price_history WHERE NOT regexp_matches(raw_line, '[\r\n]')),
new_lines AS (WITH price_history AS (FROM single_lines) FROM ({_NEW_LINES})),
file_lines AS (
    SELECT market_id, raw_line, row_number() OVER (
        PARTITION BY market_id ORDER BY fetched_at NULLS FIRST, fetch_id, hour_utc, line_no) AS line_no
    FROM (FROM single_lines UNION ALL BY NAME FROM new_lines UNION ALL BY NAME
          SELECT DISTINCT market_id, 'header' AS raw_line FROM new_lines ANTI JOIN single_lines USING (market_id)))
FROM (WITH price_history AS (FROM file_lines), {POINTS_CTES}
      SELECT market_id, line_no AS file_line, point_no, price_time, price FROM series)"""

PRICE_FEED_RECONCILIATION = f"""
WITH {POWER_CTES}, {POINTS_CTES},
history AS (SELECT * FROM series QUALIFY line_no = max(line_no) OVER (PARTITION BY market_id, price_time))
SELECT p.market_id, time_key, p.price AS feed_price, h.price AS history_price,
    CASE WHEN h.price IS NULL THEN 'missing'
         WHEN abs(millionths - (exact_price::DECIMAL(28, 6) * 1000000)::HUGEINT * readings) <= 5000 * readings
         THEN 'equal' ELSE 'different' END AS status
FROM power_prices p LEFT JOIN history h ON h.market_id = p.market_id AND price_time = hour_local
WHERE p.price IS NOT NULL"""

STEEL_PAGE_QUOTES = f"WITH {STEEL_CTES} SELECT * FROM steel_pages"

STEEL_PRICE_JOB = f"""
WITH {STEEL_CTES} SELECT time_key, 'HRC Stahl' AS material_name, price, 'USD/T' AS unit FROM steel_prices"""
