"""DuckDB SQL equivalents of the `master_data` queries."""

from slabhouse.queries.shared_sql import ORDERS_CTES, POWER_CTES, STEEL_CTES

DIMENSIONS_JOB = """
WITH loaded AS (
    SELECT 'customer' AS dimension, extract_date, customer_id AS id,
        [company, street, postcode, city, country] AS content FROM plant_customers
    UNION ALL SELECT 'machine', extract_date, machine_id,
        [machine_type, maintenance_status, energy_rate::VARCHAR] FROM machines
    UNION ALL SELECT 'material', extract_date, material_id, [material_name, unit] FROM materials
    UNION ALL SELECT 'product', extract_date, product_id,
        [product_name, product_type, unit_price::VARCHAR] FROM products),
compared AS (SELECT *, lag(content) OVER (PARTITION BY dimension, id ORDER BY extract_date) AS stored FROM loaded)
SELECT dimension, extract_date, count(*) AS rows_read, count(*) FILTER (stored IS NULL) AS inserted,
    count(*) FILTER (stored IS NOT NULL AND stored IS DISTINCT FROM content) AS changed,
    (sum(inserted) OVER (PARTITION BY dimension ORDER BY extract_date))::BIGINT AS rows_stored
FROM compared GROUP BY dimension, extract_date"""

DIM_CUSTOMER_LOAD = """
SELECT * EXCLUDE (extract_date) FROM plant_customers
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY customer_id)"""

DIM_MACHINE_LOAD = """
SELECT machine_id, machine_type, 'Unbekannt' AS location, maintenance_status, energy_rate AS energy_consumption
FROM machines QUALIFY extract_date = max(extract_date) OVER (PARTITION BY machine_id)"""

DIM_MATERIAL_LOAD = """
SELECT * EXCLUDE (extract_date) FROM materials
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY material_id)"""

DIM_PRODUCT_LOAD = """
SELECT * EXCLUDE (extract_date) FROM products
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY product_id)"""

RECIPE_FULL_RELOAD = """
SELECT * EXCLUDE (extract_date) FROM product_materials QUALIFY extract_date = max(extract_date) OVER ()"""

TIME_DIMENSION_LOAD = f"""
WITH {ORDERS_CTES}, {POWER_CTES}, {STEEL_CTES},
times AS (
    SELECT unnest([order_date, delivery_date])::TIMESTAMP AS t FROM sold
    UNION SELECT hour_local FROM power_hours
    UNION SELECT date_trunc('hour', quoted_at) FROM steel_quotes)
SELECT strftime(t, '%Y-%m-%d:%H-%M') AS time_key, t::DATE AS calendar_date,
    strftime(t, '%H:%M:%S') AS time_of_day, year(t)::INT AS year_no, month(t)::INT AS month_no,
    quarter(t)::INT AS quarter_no, dayname(t) AS weekday_name
FROM times"""

FACT_ORPHAN_AUDIT = """
WITH unmatched(source_table, source_column, missing_id) AS (
    SELECT 'production_orders', 'machine_id', machine_id
    FROM production_orders ANTI JOIN machines USING (machine_id)
    UNION ALL SELECT 'production_orders', 'product_id', product_id
    FROM production_orders ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_positions', 'product_id', product_id
    FROM order_positions ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'order_positions', 'order_id', order_id
    FROM order_positions ANTI JOIN customer_orders USING (order_id)
    UNION ALL SELECT 'customer_orders', 'customer_id', customer_id
    FROM customer_orders ANTI JOIN plant_customers USING (customer_id)
    UNION ALL SELECT 'purchase_orders', 'material_id', material_id
    FROM purchase_orders ANTI JOIN materials USING (material_id)
    UNION ALL SELECT 'stock_entries', 'material_id', material_id
    FROM stock_entries ANTI JOIN materials USING (material_id))
SELECT *, count(*) AS row_count FROM unmatched WHERE missing_id IS NOT NULL GROUP BY ALL"""
