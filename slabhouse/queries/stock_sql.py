"""DuckDB reference queries for `stock`."""

from slabhouse.queries.shared_sql import ORDERS_CTES, RECIPES_CTE, STOCK_CTES

_MOVEMENTS_CTES = f"""
{ORDERS_CTES}, {RECIPES_CTE},
inflows AS (
    SELECT material_id, delivery_date, count(*) AS purchases, sum(coalesce(quantity, 0))::BIGINT AS inflow
    FROM purchase_orders WHERE delivery_date IS NOT NULL GROUP BY ALL),
outflows AS (
    SELECT material_id, delivery_date, count(DISTINCT position_id) AS positions,
        sum(quantity * ratio)::DECIMAL(28, 4) AS outflow
    FROM sold JOIN recipes USING (product_id) GROUP BY ALL),
movements AS (
    SELECT material_id, delivery_date AS movement_date, coalesce(inflow, 0) AS inflow,
        coalesce(outflow, 0)::DECIMAL(28, 4) AS outflow
    FROM inflows FULL JOIN outflows USING (material_id, delivery_date))"""

MATERIAL_INFLOW = f"WITH {_MOVEMENTS_CTES} SELECT * FROM inflows"

MATERIAL_OUTFLOW = f"WITH {_MOVEMENTS_CTES} SELECT * FROM outflows"

STOCK_LEDGER_UPDATE = f"""
WITH {_MOVEMENTS_CTES}, {STOCK_CTES}
SELECT material_id, movement_date AS stock_date, coalesce(quantity, 0)::DECIMAL(28, 4) AS opening,
    inflow, outflow, (opening + inflow - outflow)::DECIMAL(28, 4) AS closing,
    (CASE WHEN stock_id IS NULL THEN 0 ELSE minimum END)::DECIMAL(18, 4) AS minimum
FROM movements LEFT JOIN last_entries USING (material_id) WHERE movement_date = DATE '2025-04-30'"""

LATEST_STOCK_ENTRY = f"""
WITH {STOCK_CTES}
SELECT material_id, stock_id, stock_date, quantity, minimum FROM last_entries
UNION SELECT material_id, NULL, NULL, 0, 0 FROM materials ANTI JOIN last_entries USING (material_id)"""

STOCK_AS_OF_ENTRIES = """
SELECT stock_id, material_id, stock_date, quantity, minimum, quantity < minimum AS below_minimum
FROM stock_entries WHERE stock_date <= DATE '2024-12-31'
QUALIFY stock_date = max(stock_date) OVER (PARTITION BY material_id)"""

STOCK_SNAPSHOT_BACKFILL = """
WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS snapshot_date)
SELECT snapshot_date, material_id, quantity, minimum, (snapshot_date - stock_date)::INT AS age_days,
    quantity < minimum AS below_minimum
FROM days JOIN stock_entries ON stock_date <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, material_id ORDER BY stock_date DESC, stock_id DESC) = 1"""

STOCK_LEDGER_REPLAY = f"""
WITH {_MOVEMENTS_CTES}
SELECT material_id, movement_date,
    coalesce(sum(inflow - outflow) OVER (
        PARTITION BY material_id ORDER BY movement_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)::DECIMAL(28, 4) AS opening,
    inflow, outflow, (opening + inflow - outflow)::DECIMAL(28, 4) AS closing
FROM movements"""

STOCK_LEDGER_RECONCILIATION = f"""
WITH {_MOVEMENTS_CTES},
closings AS (
    SELECT * FROM stock_entries WHERE stock_date IS NOT NULL AND quantity IS NOT NULL
    QUALIFY stock_id = max(stock_id) OVER (PARTITION BY material_id, stock_date)),
steps AS (
    SELECT material_id, stock_date, lag(stock_date) OVER days AS previous_date,
        (quantity::DECIMAL(28, 4) - lag(quantity) OVER days)::DECIMAL(28, 4) AS booked_change
    FROM closings WINDOW days AS (PARTITION BY material_id ORDER BY stock_date))
SELECT s.*, coalesce(sum(inflow - outflow), 0)::DECIMAL(28, 4) AS net_movement,
    (booked_change - net_movement)::DECIMAL(28, 4) AS unexplained
FROM steps s LEFT JOIN movements m
    ON m.material_id = s.material_id AND movement_date > previous_date AND movement_date <= stock_date
GROUP BY s.material_id, stock_date, previous_date, booked_change HAVING unexplained <> 0"""

STOCK_SHORTAGE_OUTLOOK = f"""
WITH {_MOVEMENTS_CTES}, {STOCK_CTES},
later AS (SELECT * FROM movements WHERE movement_date > DATE '2025-04-30'),
starts AS (
    SELECT material_id, coalesce(quantity, 0)::DECIMAL(18, 4) AS start_quantity,
        coalesce(minimum, 0)::DECIMAL(18, 4) AS minimum
    FROM run_day_stock FULL JOIN (SELECT DISTINCT material_id FROM later) USING (material_id)),
balances AS (
    SELECT material_id, d, sum(amount) OVER (PARTITION BY material_id ORDER BY d) AS balance
    FROM (SELECT material_id, DATE '2025-04-30' AS d, start_quantity AS amount FROM starts
          UNION ALL SELECT material_id, movement_date, inflow - outflow FROM later))
SELECT material_id, start_quantity, minimum, min(d) FILTER (balance < minimum) AS first_short_date,
    min(balance)::DECIMAL(28, 4) AS lowest_balance, (minimum - min(balance))::DECIMAL(28, 4) AS shortfall
FROM starts JOIN balances USING (material_id)
GROUP BY material_id, start_quantity, minimum HAVING min(balance) < minimum"""

SUPPLIER_LEAD_TIMES = """
SELECT supplier_id, date_trunc('month', order_date)::DATE AS month_start, count(*) AS purchases,
    count(*) FILTER (waited IS NULL) AS undated, avg(waited) AS mean_days, max(waited)::INT AS max_days,
    count(*) FILTER (waited > 5) AS late, coalesce(sum(quantity) FILTER (waited > 5), 0)::BIGINT AS late_quantity
FROM (SELECT *, delivery_date - order_date AS waited FROM purchase_orders) GROUP BY supplier_id, month_start"""
