"""DuckDB reference queries for `sales`."""

from slabhouse.queries.master_data_sql import DIM_CUSTOMER_LOAD, DIM_PRODUCT_LOAD
from slabhouse.queries.shared_sql import ORDERS_CTES, STEEL_CTES

ORDER_TOTAL_CHECK = f"""
WITH {ORDERS_CTES}
SELECT order_id, customer_id, order_total, count(position_id) AS positions,
    coalesce(sum(line_total), 0)::DECIMAL(28, 2) AS position_total,
    (order_total - position_total)::DECIMAL(28, 2) AS difference
FROM counted_orders LEFT JOIN counted_positions USING (order_id)
GROUP BY order_id, customer_id, order_total HAVING difference <> 0"""

REVENUE_ROLLUP = f"""
WITH {ORDERS_CTES},
described AS (
    SELECT order_quarter AS q, coalesce(country, 'Unbekannt') AS c, coalesce(product_type, 'Unbekannt') AS t,
        order_id, quantity, line_total
    FROM sales LEFT JOIN ({DIM_CUSTOMER_LOAD}) USING (customer_id)
    LEFT JOIN ({DIM_PRODUCT_LOAD}) USING (product_id))
SELECT (3 - grouping(q) - grouping(c) - grouping(t))::INT AS depth, coalesce(q, 'ALL') AS order_quarter,
    coalesce(c, 'ALL') AS country, coalesce(t, 'ALL') AS product_type, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS quantity, sum(line_total)::DECIMAL(28, 2) AS revenue
FROM described GROUP BY ROLLUP (q, c, t)"""

TOP_CUSTOMERS_BY_QUARTER = f"""
WITH {ORDERS_CTES},
totals AS (
    SELECT order_quarter, customer_id, count(DISTINCT order_id) AS order_count,
        sum(line_total)::DECIMAL(28, 2) AS revenue
    FROM sales GROUP BY ALL)
SELECT order_quarter,
    (row_number() OVER (PARTITION BY order_quarter ORDER BY revenue DESC, customer_id))::INT AS rank_no,
    customer_id, company, order_count, revenue
FROM totals LEFT JOIN ({DIM_CUSTOMER_LOAD}) USING (customer_id) QUALIFY rank_no <= 10"""

SELLING_PRICE_VERSUS_MARKET = f"""
WITH {ORDERS_CTES}, {STEEL_CTES},
known AS (
    SELECT order_date, quoted_at::DATE AS quote_date, price AS market_price
    FROM (SELECT DISTINCT order_date FROM sales) JOIN steel_quotes ON quoted_at::DATE <= order_date
    QUALIFY row_number() OVER (PARTITION BY order_date ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT order_id, product_id, order_date, line_total::DOUBLE / nullif(quantity, 0) AS unit_price,
    quote_date, market_price
FROM sales LEFT JOIN known USING (order_date)"""

# The exact counts that `active_customers_approx` estimates.
EXACT_ACTIVE_CUSTOMERS = f"""
WITH {ORDERS_CTES}
SELECT d.order_date, count(*) AS order_count, count(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT order_date FROM counted_orders) d
JOIN counted_orders o ON o.order_date BETWEEN d.order_date - 29 AND d.order_date GROUP BY ALL"""

REVENUE_VERSUS_LIST_PRICE = f"""
WITH {ORDERS_CTES}
SELECT s.product_id, order_quarter, sum(line_total)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(line_total) FILTER (unit_price IS NULL), 0)::DECIMAL(28, 2) AS unlisted_revenue,
    coalesce(sum(quantity * unit_price), 0)::DECIMAL(28, 2) AS list_value,
    1 - (revenue - unlisted_revenue)::DOUBLE / nullif(list_value, 0)::DOUBLE AS discount
FROM sales s ASOF LEFT JOIN products p ON p.product_id = s.product_id AND order_date >= extract_date
GROUP BY s.product_id, order_quarter"""
