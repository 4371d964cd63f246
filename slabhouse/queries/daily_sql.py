"""DuckDB reference SQL for the `daily` query."""

from slabhouse.queries import (
    facts_sql,
    market_prices_sql,
    master_data_sql,
    news_sql,
    price_forecast_sql,
)
from slabhouse.queries.intake_sql import AFTER_INTAKE_CTES

_FORECAST_HOURS = f"""
WITH price_history AS (
    FROM main.price_history
    UNION ALL SELECT row_number() OVER (), market_id, raw_line FROM appended_lines)
SELECT strftime(forecast_day + to_hours(unnest(range(24))), '%Y-%m-%d:%H-00') AS time_key
FROM ({price_forecast_sql.PRICE_LATEST_WINDOW}) WHERE complete"""

DAILY_WAREHOUSE_JOB = f"""
WITH {AFTER_INTAKE_CTES},
appended_lines AS MATERIALIZED ({market_prices_sql.PRICE_HISTORY_APPEND}),
forecast_hours AS MATERIALIZED ({_FORECAST_HOURS}),
power_facts AS MATERIALIZED ({market_prices_sql.POWER_PRICE_JOB}),
steel_facts AS MATERIALIZED ({market_prices_sql.STEEL_PRICE_JOB}),
sales_facts AS (
    SELECT quantity, strftime(order_date, '%Y-%m-%d:00-00') AS time_key,
        strftime(delivery_date, '%Y-%m-%d:00-00') AS delivery_key
    FROM (FROM imported_positions UNION ALL FROM new_positions) JOIN all_orders USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY position_id DESC) = 1),
ledger AS (
    SELECT material_id, quantity::DECIMAL(28, 4) AS quantity, stock_date, 0 AS is_new, stock_id FROM stock_entries
    UNION ALL SELECT material_id, coalesce(quantity, 0) + net, DATE '2025-04-30', 1, 0
    FROM moved LEFT JOIN last_entries USING (material_id)),
stock_facts AS (
    SELECT quantity, '2025-04-30:00-00' AS time_key FROM ledger WHERE stock_date <= DATE '2025-04-30'
    QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY stock_date DESC, is_new DESC, stock_id DESC) = 1),
time_keys AS (
    SELECT unnest([time_key, delivery_key]) AS time_key FROM sales_facts
    UNION SELECT time_key FROM power_facts UNION SELECT time_key FROM steel_facts UNION FROM forecast_hours),
figures(target, rows_stored, last_time_key, quantity) AS (
    SELECT 'sales', count(*), max(time_key), coalesce(sum(quantity), 0)::DECIMAL(38, 4) FROM sales_facts
    UNION ALL SELECT 'stock', count(*), max(time_key), coalesce(sum(quantity), 0) FROM stock_facts
    UNION ALL SELECT 'customer', count(*), NULL, NULL FROM ({master_data_sql.DIM_CUSTOMER_LOAD})
    UNION ALL SELECT 'machine', count(*), NULL, NULL FROM ({master_data_sql.DIM_MACHINE_LOAD})
    UNION ALL SELECT 'material', count(*), NULL, NULL FROM ({master_data_sql.DIM_MATERIAL_LOAD})
    UNION ALL SELECT 'product', count(*), NULL, NULL FROM ({master_data_sql.DIM_PRODUCT_LOAD})
    UNION ALL SELECT 'recipe', count(*), NULL, NULL FROM ({master_data_sql.RECIPE_FULL_RELOAD})
    UNION ALL SELECT 'production', count(*), max(time_key), NULL FROM ({facts_sql.PRODUCTION_FACT_LOAD})
    UNION ALL SELECT 'power_price', count(*), max(time_key), NULL FROM power_facts
    UNION ALL SELECT 'forecast', count(*), max(time_key), NULL FROM forecast_hours
    UNION ALL SELECT 'steel_price', count(*), max(time_key), NULL FROM steel_facts
    UNION ALL SELECT 'news', count(*), max(time_key), NULL FROM ({news_sql.NEWS_JOB})
    UNION ALL SELECT 'time', count(*), max(time_key), NULL FROM time_keys)
SELECT * REPLACE (quantity::DECIMAL(38, 4) AS quantity) FROM figures"""
