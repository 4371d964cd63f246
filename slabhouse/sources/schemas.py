"""Explicit schemas for the source tables. Schema inference is never used.

All columns are nullable except each table's first column and the following: `extract_date`; a production report's
`machine_id` and `start_time`; a purchase order's `order_date`; a stock entry's `material_id`; all price history
columns; a fetch's `kind`, `url` and `fetched_at`; and a forecast's `market_id` and `time_key`.
"""

SCHEMAS = {
    # Master data: full snapshots of each source table, identified by extract_date.
    "plant_customers": """
        customer_id bigint, company string, street string, postcode string, city string, country string,
        extract_date date""",
    "machines": """
        machine_id bigint, machine_type string, maintenance_status string, energy_rate double,
        capacity double, extract_date date""",
    "materials": "material_id bigint, material_name string, unit string, extract_date date",
    "products": """
        product_id bigint, product_name string, product_type string, unit_price decimal(18,2),
        extract_date date""",
    "product_materials": """
        recipe_id bigint, product_id bigint, material_id bigint, ratio decimal(9,4), extract_date date""",
    # Operational records. When the first column is a record ID or line_no, it defines the arrival order.
    "production_orders": """
        production_id bigint, machine_id bigint, start_time timestamp_ntz, output_qty double,
        scrap_qty double, product_id bigint, load_pct int, energy_kwh double""",
    "customer_orders": """
        line_no bigint, order_id bigint, customer_id bigint, order_date date, order_total decimal(18,2),
        delivery_date date""",
    "order_positions": """
        line_no bigint, position_id bigint, product_id bigint, quantity bigint, line_total decimal(18,2),
        order_id bigint""",
    "purchase_orders": """
        material_id bigint, supplier_id bigint, quantity bigint, order_date date, delivery_date date""",
    "stock_entries": """
        stock_id bigint, material_id bigint, quantity decimal(18,4), minimum decimal(18,4),
        stock_date date""",
    # Raw external data: price file lines and HTTP responses.
    "price_history": "line_no bigint, market_id bigint, raw_line string",
    "web_fetches": """
        fetch_id bigint, kind string, market_id bigint, url string, fetched_at timestamp_ntz,
        http_status int, body string""",
    # Output of previous days' forecast runs. A rerun writes the same market and hour again with a higher ID.
    "price_forecasts": "forecast_id bigint, market_id bigint, time_key string, forecast double",
}
