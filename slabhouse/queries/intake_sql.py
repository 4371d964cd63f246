"""DuckDB reference SQL for the `intake` queries."""

from slabhouse.queries.shared_sql import ORDERS_CTES, RECIPES_CTE, STOCK_CTES

_IMPORT_CTES_TEMPLATE = """
complete_orders AS (SELECT * FROM customer_orders WHERE COLUMNS(*) IS NOT NULL),
complete_positions AS (SELECT * FROM order_positions WHERE COLUMNS(*) IS NOT NULL),
imported_orders AS (
    SELECT * EXCLUDE (line_no) FROM complete_orders WHERE order_date <= DATE '{day}'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1),
imported_positions AS (
    SELECT * EXCLUDE (line_no) FROM complete_positions SEMI JOIN imported_orders USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY line_no) = 1)"""
_RUN_DAY_IMPORT_CTES = _IMPORT_CTES_TEMPLATE.format(day="2025-04-30")
_PREVIOUS_DAY_IMPORT_CTES = _IMPORT_CTES_TEMPLATE.format(day="2025-04-29")

ORDER_IMPORT = f"WITH {_RUN_DAY_IMPORT_CTES} SELECT * FROM imported_orders"

POSITION_IMPORT = f"WITH {_RUN_DAY_IMPORT_CTES} SELECT * FROM imported_positions"

# Supplier and delivery date are chosen arbitrarily, so the reference SQL covers only the other columns.
PURCHASED_QUANTITIES = f"""
WITH {_RUN_DAY_IMPORT_CTES}, {RECIPES_CTE}
SELECT position_id, recipe_id, material_id, ceil(quantity * ratio)::BIGINT AS quantity, order_date
FROM imported_positions JOIN imported_orders USING (order_id) JOIN recipes USING (product_id)"""

AFTER_INTAKE_CTES = f"""
{_PREVIOUS_DAY_IMPORT_CTES}, {RECIPES_CTE}, {STOCK_CTES},
new_orders AS (
    SELECT * EXCLUDE (line_no) FROM complete_orders ANTI JOIN imported_orders USING (order_id)
    WHERE order_date <= DATE '2025-04-30'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1),
all_orders AS (FROM imported_orders UNION ALL FROM new_orders),
new_positions AS (
    SELECT * EXCLUDE (line_no)
    FROM complete_positions SEMI JOIN all_orders USING (order_id) ANTI JOIN imported_positions USING (position_id)
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY line_no) = 1),
moved AS (
    SELECT material_id, sum(amount) AS net FROM (
        SELECT material_id, coalesce(quantity, 0) AS amount, delivery_date FROM purchase_orders
        UNION ALL SELECT material_id, -quantity * ratio, delivery_date
        FROM (FROM imported_positions UNION ALL FROM new_positions)
        JOIN all_orders USING (order_id) JOIN recipes USING (product_id))
    WHERE delivery_date = DATE '2025-04-30' GROUP BY material_id)"""

ORDER_INTAKE_JOB = f"""
WITH {AFTER_INTAKE_CTES},
report(target, rows_before, rows_added, amount) AS (
    SELECT 'orders', (SELECT count(*) FROM imported_orders), count(*), sum(order_total)::DECIMAL(28, 4)
    FROM new_orders
    UNION ALL SELECT 'positions', (SELECT count(*) FROM imported_positions), count(*),
        sum(line_total)::DECIMAL(28, 4)
    FROM new_positions
    UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchase_orders), count(*),
        sum(ceil(quantity * ratio))::DECIMAL(28, 4)
    FROM new_positions JOIN recipes USING (product_id)
    UNION ALL SELECT 'stock', (SELECT count(*) FROM stock_entries), count(*),
        sum(coalesce(quantity, 0) + net)::DECIMAL(28, 4)
    FROM moved LEFT JOIN last_entries USING (material_id))
SELECT target, rows_before, rows_added, coalesce(amount, 0)::DECIMAL(28, 4) AS amount_added FROM report"""

IGNORED_ORDER_CORRECTIONS = f"""
WITH {ORDERS_CTES}
SELECT 'customer_orders' AS source_table, r.line_no, order_id AS record_id, k.line_no AS kept_line_no,
    concat_ws(',',
        if(r.customer_id <> k.customer_id, 'customer_id', NULL),
        if(r.order_date <> k.order_date, 'order_date', NULL),
        if(r.order_total <> k.order_total, 'order_total', NULL),
        if(r.delivery_date <> k.delivery_date, 'delivery_date', NULL)) AS changed_columns
FROM (FROM customer_orders WHERE COLUMNS(*) IS NOT NULL) r JOIN counted_orders k USING (order_id)
WHERE changed_columns <> ''
UNION ALL SELECT 'order_positions', r.line_no, position_id, k.line_no,
    concat_ws(',',
        if(r.product_id <> k.product_id, 'product_id', NULL),
        if(r.quantity <> k.quantity, 'quantity', NULL),
        if(r.line_total <> k.line_total, 'line_total', NULL),
        if(r.order_id <> k.order_id, 'order_id', NULL)) AS changed_columns
FROM (FROM order_positions WHERE COLUMNS(*) IS NOT NULL) r JOIN counted_positions k USING (position_id)
WHERE changed_columns <> ''"""
