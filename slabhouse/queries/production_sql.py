"""DuckDB SQL equivalents of the `production` queries."""

from slabhouse.queries.shared_sql import ORDERS_CTES, POINTS_CTES, PRODUCTION_FACTS_CTE

PRODUCTION_ORDER_BACKFILL = """
SELECT machine_id, start_time, first_value(product_id) OVER (reports ORDER BY production_id) AS product_id,
    output_qty, scrap_qty, load_pct, energy_kwh
FROM production_orders WINDOW reports AS (PARTITION BY machine_id, start_time)
QUALIFY production_id = max(production_id) OVER reports"""

MACHINE_OPERATING_HOURS = """
WITH hourly AS (
    SELECT *, date_trunc('hour', start_time) AS hour_start FROM production_orders
    QUALIFY production_id = max(production_id) OVER (PARTITION BY machine_id, hour_start)),
counted AS (SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY hour_start) AS hours FROM hourly)
SELECT machine_id, hour_start, hours AS operating_hours, hours BETWEEN 2000 AND 4000 AS in_maintenance,
    if(in_maintenance, 0, load_pct) AS load_pct, if(in_maintenance, 0, output_qty) AS output_qty,
    if(in_maintenance, 0, scrap_qty) AS scrap_qty, if(in_maintenance, 0, energy_kwh) AS energy_kwh
FROM counted"""

MACHINE_REPORT_GAPS = """
WITH hours AS (SELECT DISTINCT machine_id, date_trunc('hour', start_time) AS h FROM production_orders),
steps AS (SELECT *, lag(h) OVER (PARTITION BY machine_id ORDER BY h) AS previous FROM hours)
SELECT machine_id, previous + INTERVAL 1 HOUR AS gap_start, h - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', previous, h) - 1 AS missing_hours
FROM steps WHERE missing_hours > 0"""

PRODUCTION_SHIFT_SUMMARY = f"""
WITH {PRODUCTION_FACTS_CTE}
SELECT machine_id, time_bucket(INTERVAL 8 HOUR, start_time) AS shift_start, count(*) AS facts,
    count(DISTINCT product_id) AS product_count, sum(f.output_qty) AS output_qty, sum(f.scrap_qty) AS scrap_qty,
    sum(energy_kwh) AS energy_kwh, avg(load_pct) AS mean_load,
    sum(f.scrap_qty) / nullif(sum(f.output_qty), 0) AS scrap_share
FROM production_facts f GROUP BY ALL"""

PRODUCTION_LOAD_BANDS = f"""
WITH {PRODUCTION_FACTS_CTE},
banded AS (
    SELECT *, if(hour(start_time) >= 10 AND hour(start_time) < 16, 'day', 'night') AS band
    FROM production_facts WHERE load_pct IS NOT NULL)
SELECT machine_id, band, count(*) AS facts, avg(load_pct) AS mean_load,
    count(*) FILTER (load_pct < if(band = 'day', 85, 70)) AS below_plan,
    count(*) FILTER (load_pct > if(band = 'day', 100, 85)) AS above_plan
FROM banded GROUP BY ALL"""

PRODUCTION_RATING_CHECK = """
WITH ratings AS (
    SELECT * FROM machines QUALIFY extract_date = max(extract_date) OVER (PARTITION BY machine_id))
SELECT production_id, machine_id,
    round((capacity * load_pct / 100)::DECIMAL(28, 9), 3)::DOUBLE AS expected_output,
    round((expected_output / nullif(capacity, 0) * energy_rate)::DECIMAL(28, 9), 2)::DOUBLE AS expected_energy,
    output_qty / nullif(expected_output, 0) AS output_ratio,
    energy_kwh / nullif(expected_energy, 0) AS energy_ratio,
    scrap_qty / nullif(output_qty, 0) AS scrap_share
FROM production_orders LEFT JOIN ratings USING (machine_id)"""

PRODUCTION_VERSUS_DELIVERIES = f"""
WITH {PRODUCTION_FACTS_CTE}, {ORDERS_CTES},
made AS (
    SELECT product_id, date_trunc('month', start_time)::DATE AS month_start,
        sum(output_qty) AS produced, sum(scrap_qty) AS scrapped
    FROM production_facts GROUP BY ALL),
due AS (
    SELECT product_id, date_trunc('month', delivery_date)::DATE AS month_start, sum(quantity) AS delivered
    FROM sales GROUP BY ALL)
SELECT product_id, month_start, coalesce(produced, 0) AS output_qty, coalesce(scrapped, 0) AS scrap_qty,
    coalesce(delivered, 0)::BIGINT AS delivered_qty,
    CASE WHEN delivered > 0 THEN (output_qty - scrap_qty) / delivered END AS coverage
FROM made FULL JOIN due USING (product_id, month_start)"""

PRODUCTION_ENERGY_COST = f"""
WITH {PRODUCTION_FACTS_CTE}, {POINTS_CTES},
spot AS (SELECT date_trunc('hour', price_time) AS hour_start, avg(price) AS price FROM series GROUP BY ALL)
SELECT machine_id, date_trunc('month', start_time)::DATE AS month_start, sum(f.energy_kwh) AS energy_kwh,
    sum(if(price IS NULL, f.energy_kwh, 0)) AS unpriced_kwh,
    coalesce(sum(f.energy_kwh * price / 100), 0) AS cost_eur
FROM production_facts f LEFT JOIN spot ON hour_start = date_trunc('hour', start_time)
WHERE f.energy_kwh IS NOT NULL GROUP BY ALL"""

# Exact values used to check the rank error of `scrap_share_quantiles_approx`.
SCRAP_SHARES = f"""
WITH {PRODUCTION_FACTS_CTE}
SELECT product_id, list(scrap_qty / output_qty) FROM production_facts
WHERE output_qty > 0 AND scrap_qty IS NOT NULL GROUP BY ALL"""
