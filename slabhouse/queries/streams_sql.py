"""DuckDB reference queries for the final output tables of `streams`."""

from slabhouse.queries.news_sql import ARTICLES, CLASSIFIED_ITEMS_CTES
from slabhouse.queries.shared_sql import (
    ORDERS_CTES,
    POINTS_CTES,
    POWER_CTES,
    PRODUCTION_FACTS_CTE,
    RECIPES_CTE,
)

STREAM_HOURLY_POWER_PRICE = f"""
WITH {POWER_CTES},
latest AS (
    SELECT * FROM readings WHERE price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, time_utc ORDER BY fetched_at DESC, fetch_id DESC, reading_no DESC) = 1)
SELECT market_id, date_trunc('hour', time_utc) AS hour_utc,
    strftime(timezone('Europe/Vienna', instant), '%Y-%m-%d:%H-00') AS time_key,
    count(*) AS readings, avg(price) AS price
FROM latest GROUP BY ALL"""

STREAM_PRICE_HISTORY_DEDUP = f"""
WITH {POINTS_CTES}
SELECT market_id, price_time, line_no, price FROM series
QUALIFY line_no = min(line_no) OVER (PARTITION BY market_id, price_time)"""

# Supplier and delivery date are assigned arbitrarily, so the reference query covers only the other columns.
STREAMED_PURCHASE_QUANTITIES = f"""
WITH {ORDERS_CTES}, {RECIPES_CTE}
SELECT position_id, recipe_id, order_id, material_id, ceil(quantity * ratio)::BIGINT AS quantity, order_date
FROM sold JOIN recipes USING (product_id)"""

STREAM_PRODUCTION_TOTALS = f"""
WITH {PRODUCTION_FACTS_CTE}
SELECT machine_id, start_time::DATE AS production_date, count(*) AS reports,
    round(sum(coalesce(output_qty, 0)), 3) AS output_qty, round(sum(coalesce(scrap_qty, 0)), 3) AS scrap_qty,
    round(sum(coalesce(energy_kwh, 0)), 3) AS energy_kwh
FROM production_facts GROUP BY ALL"""

STREAM_FEED_NEWS = f"WITH {CLASSIFIED_ITEMS_CTES} {ARTICLES.format(sources='2')}"

STREAM_STOCK_ALERTS = """
SELECT stock_id, material_id, stock_date, quantity, minimum, lag(quantity) OVER booked AS previous_quantity
FROM stock_entries WHERE quantity IS NOT NULL AND minimum IS NOT NULL
WINDOW booked AS (PARTITION BY material_id ORDER BY stock_id)
QUALIFY quantity < minimum AND NOT lag(quantity < minimum, 1, false) OVER booked"""
