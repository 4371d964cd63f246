"""DuckDB reference SQL for the `facts` queries."""

from slabhouse.queries.shared_sql import ORDERS_CTES, PRODUCTION_FACTS_CTE, STOCK_CTES

FACTS_JOB = f"""
WITH {PRODUCTION_FACTS_CTE}, {ORDERS_CTES}, {STOCK_CTES}
SELECT 'production' AS target, count(product_id) AS rows_offered,
    (SELECT count(*) FROM production_facts) AS rows_stored
FROM production_orders
UNION ALL SELECT 'sales', count(*), (SELECT count(*) FROM sales) FROM sold
UNION ALL SELECT 'time', count(*), count(DISTINCT d) FROM (SELECT unnest([order_date, delivery_date]) d FROM sold)
UNION ALL SELECT 'stock', count(*), count(DISTINCT material_id)
FROM stock_entries SEMI JOIN run_day_stock USING (material_id, stock_date)"""

PRODUCTION_FACT_LOAD = f"""
WITH {PRODUCTION_FACTS_CTE}
SELECT product_id, machine_id, strftime(start_time, '%Y-%m-%d:%H-%M') AS time_key,
    load_pct, output_qty, scrap_qty, energy_kwh
FROM production_facts"""

SALES_FACT_LOAD = f"""
WITH {ORDERS_CTES}
SELECT order_id, product_id, customer_id, strftime(order_date, '%Y-%m-%d:00-00') AS order_time_key,
    strftime(delivery_date, '%Y-%m-%d:00-00') AS delivery_time_key, quantity, line_total, order_total
FROM sales"""

STOCK_SNAPSHOT_LOAD = f"""
WITH {STOCK_CTES}
SELECT '2025-04-30:00-00' AS time_key, material_id, quantity, minimum FROM run_day_stock"""

TIME_DIMENSION_COMPLETION = f"""
WITH {ORDERS_CTES}, {PRODUCTION_FACTS_CTE}, {STOCK_CTES},
used AS (
    SELECT 'fact_production' AS fact_table, date_trunc('minute', start_time) AS t FROM production_facts
    UNION ALL SELECT 'fact_stock', TIMESTAMP '2025-04-30' FROM run_day_stock),
known AS (SELECT unnest([order_date, delivery_date])::TIMESTAMP AS t FROM sold)
SELECT fact_table, date_trunc('month', t)::DATE AS month_start, count(DISTINCT t) AS missing_keys,
    count(*) AS facts_affected
FROM used ANTI JOIN known USING (t) GROUP BY fact_table, month_start"""
