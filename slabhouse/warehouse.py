"""Warehouse table specs and access to the stored tables."""

from dataclasses import replace

from pyspark.sql import SparkSession

from slabhouse.folder import Folder
from slabhouse.sinks.price_history import PriceHistory
from slabhouse.sinks.table import Grain, Table, TableSpec
from slabhouse.sources.schemas import SCHEMAS


class Warehouse:
    """All persisted state under one root folder. Look up a table by its spec, e.g. `warehouse[FACT_SALES]`.

    `grain` is the partition granularity and must not change for a given folder. 'day' keeps daily loads small.
    'month', which also uses fewer id buckets, produces fewer files for low data volumes or
    bulk backfills.
    """

    def __init__(self, spark: SparkSession, path: str, grain: Grain = "day"):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.grain = grain

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.folder, spec, self.grain)

    @property
    def price_history(self) -> PriceHistory:
        return PriceHistory(self[PRICE_HISTORY_FILES], self[PRICE_HISTORY_ENDS])

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temp view of the same name.

        On date-partitioned tables, filtering on `day` (or `month`) enables partition pruning.
        """
        for name, spec in TABLES.items():
            self[spec].view().createOrReplaceTempView(name)
        self.price_history.lines().createOrReplaceTempView("price_history")


def _id_bucket_expr(column: str) -> str:
    """Return SQL that buckets ids into ranges of about 16 million. With increasing ids, new rows touch few buckets."""
    return f"shiftright({column}, 24)"


def loaded_extracts(dimension: TableSpec) -> TableSpec:
    """Return the spec of the table that tracks the extract dates loaded into a dimension."""
    return TableSpec(
        f"{dimension.name}_extracts", "extract_date date", group=dimension.name
    )


def _build_price_report_spec(name: str, columns: str) -> TableSpec:
    return TableSpec(name, f"market_id bigint, {columns}", group="price_report")


_KEY_DAY = "cast(substring_index(time_key, ':', 1) as date)"
_NO_DAY = "date '1900-01-01'"
_MATERIAL_RANGE = "shiftright(material_id, 14)"

# Dimensions. extract_date is the date of the latest extract that contained the id.
DIM_CUSTOMER = TableSpec(
    "dim_customer", SCHEMAS["plant_customers"], key=("customer_id",)
)
DIM_MACHINE = TableSpec(
    "dim_machine",
    """machine_id bigint, machine_type string, location string, maintenance_status string,
    energy_consumption double, extract_date date""",
    key=("machine_id",),
)
DIM_MATERIAL = TableSpec("dim_material", SCHEMAS["materials"], key=("material_id",))
DIM_PRODUCT = TableSpec("dim_product", SCHEMAS["products"], key=("product_id",))
DIM_TIME = TableSpec(
    "dim_time",
    """time_key string, calendar_date date, time_of_day string, year_no int, month_no int, quarter_no int,
    weekday_name string""",
    key=("time_key",),
)
RECIPES = TableSpec("recipes", SCHEMAS["product_materials"], key=("recipe_id",))

# Facts.
FACT_PRODUCTION = TableSpec(
    "fact_production",
    """product_id bigint, machine_id bigint, time_key string, load_pct int, output_qty double,
    scrap_qty double, energy_kwh double""",
    key=("product_id", "machine_id", "time_key"),
    day=_KEY_DAY,
)
# order_total repeats on every row of an order. Revenue is the sum of line_total.
FACT_SALES = TableSpec(
    "fact_sales",
    """order_id bigint, product_id bigint, customer_id bigint, order_time_key string,
    delivery_time_key string, quantity bigint, line_total decimal(18,2), order_total decimal(18,2)""",
    key=("order_id", "product_id"),
    bucket=_id_bucket_expr("order_id"),
)
FACT_STOCK = TableSpec(
    "fact_stock",
    "time_key string, material_id bigint, quantity decimal(28,4), minimum decimal(18,4)",
    key=("time_key", "material_id"),
    day=_KEY_DAY,
)
STOCK_SNAPSHOTS = TableSpec(
    "stock_snapshots",
    """snapshot_date date, material_id bigint, quantity decimal(18,4), minimum decimal(18,4), age_days int,
    below_minimum boolean""",
    key=("snapshot_date", "material_id"),
    day="snapshot_date",
)
FACT_POWER_PRICE = TableSpec(
    "fact_power_price",
    "market_id bigint, time_key string, price double",
    key=("market_id", "time_key"),
    day=_KEY_DAY,
)
FACT_PRICE_FORECAST = TableSpec(
    "fact_price_forecast",
    "market_id bigint, time_key string, forecast double",
    key=("market_id", "time_key"),
    day=_KEY_DAY,
)
MARKET_PRICES = TableSpec(
    "market_prices",
    "time_key string, material_name string, price double, unit string",
    key=("time_key", "material_name"),
    insert_only=("unit",),
)
NEWS = TableSpec(
    "news",
    "link string, title string, summary string, category string, sentiment string, time_key string",
    key=("link",),
    insert_only=("title",),
    day=_KEY_DAY,
    rows_move=True,
)

# The CSV history of power prices, which `Warehouse.price_history` reads as lines, and the model fitted on it.
_LINE_DAY = r"array_join(reverse(split(split_part(value, ';', 3), '\\.')), '-')"
PRICE_HISTORY_FILES = TableSpec(
    "price_history_files",
    "value string",
    day=f"coalesce(try_cast({_LINE_DAY} as date), {_NO_DAY})",
    file_format="text",
)
PRICE_HISTORY_ENDS = TableSpec(
    "price_history_ends",
    "market_id bigint, line_no bigint",
    key=("market_id",),
    group=PRICE_HISTORY_FILES.name,
)
PRICE_MODEL = TableSpec(
    "price_model", "input_no int, weights array<double>", key=("input_no",)
)

# The price report: the cleaned series, its statistics and the data behind each chart.
PRICE_SERIES = _build_price_report_spec(
    "price_series",
    "line_no bigint, point_no bigint, price_time timestamp_ntz, price double",
)
PRICE_STATISTICS = _build_price_report_spec(
    "price_statistics",
    """points bigint, mean_price double, std_price double, min_price double, q1 double, median_price double,
    q3 double, max_price double""",
)
PRICE_BOXPLOT = _build_price_report_spec(
    "price_boxplot",
    """points bigint, q1 double, median_price double, q3 double, whisker_low double, whisker_high double,
    notch_low double, notch_high double, outliers bigint""",
)
PRICE_BY_WEEKDAY = _build_price_report_spec(
    "price_by_weekday",
    """weekday_no int, weekday_name string, points bigint, min_price double, median_price double,
    mean_price double, max_price double""",
)
PRICE_BY_MONTH = _build_price_report_spec(
    "price_by_month",
    "month_no int, month_name string, points bigint, mean_price double",
)
PRICE_BY_HOUR = _build_price_report_spec(
    "price_by_hour", "hour_of_day int, points bigint, mean_price double"
)
PRICE_AUTOCORRELATION = _build_price_report_spec(
    "price_autocorrelation",
    "lag_no int, autocorrelation double, band95 double, band99 double",
)

# Operational tables.
ORDERS = TableSpec(
    "orders",
    "order_id bigint, customer_id bigint, order_date date, order_total decimal(18,2), delivery_date date",
    key=("order_id",),
    bucket=_id_bucket_expr("order_id"),
)
# Stored orders are immutable, so their dates can be denormalized onto their positions.
_POSITION = "position_id bigint, product_id bigint, quantity bigint, line_total decimal(18,2), order_id bigint"
POSITIONS = TableSpec(
    "positions",
    f"{_POSITION}, order_date date, delivery_date date",
    key=("position_id",),
    bucket=_id_bucket_expr("position_id"),
    group="positions_and_purchases",
)
# The first three columns are null for purchases that weren't created from a position.
PURCHASES = TableSpec(
    "purchases",
    f"position_id bigint, recipe_id bigint, order_id bigint, {SCHEMAS['purchase_orders']}",
    day=f"coalesce(delivery_date, {_NO_DAY})",
    group=POSITIONS.group,
)
# The last three columns are null for entries that weren't derived from daily stock movements.
STOCK_LEDGER = TableSpec(
    "stock_ledger",
    """stock_id bigint, material_id bigint, quantity decimal(28,4), minimum decimal(18,4), stock_date date,
    opening decimal(28,4), inflow bigint, outflow decimal(28,4)""",
    key=("stock_id",),
    day=f"coalesce(stock_date, {_NO_DAY})",
)
# The latest entry (highest stock_id) per material, used as the basis for its next ledger entry.
LAST_STOCK_ENTRIES = TableSpec(
    "last_stock_entries",
    STOCK_LEDGER.columns,
    key=("material_id",),
    bucket=_MATERIAL_RANGE,
    group=STOCK_LEDGER.name,
)
PRODUCTION_REPORTS = TableSpec(
    "production_reports",
    """machine_id bigint, start_time timestamp_ntz, product_id bigint, output_qty double, scrap_qty double,
    load_pct int, energy_kwh double""",
    key=("machine_id", "start_time"),
    insert_only=("product_id",),
    day="cast(start_time as date)",
)

# Quarantine tables for rejected or skipped input.
REJECTED_REPORTS = TableSpec(
    "rejected_reports", SCHEMAS["production_orders"], key=("production_id",)
)
REJECTED_ORDERS = TableSpec("rejected_orders", SCHEMAS["customer_orders"])
REJECTED_POSITIONS = TableSpec("rejected_positions", SCHEMAS["order_positions"])
REJECTED_PRICE_LINES = TableSpec(
    "rejected_price_lines", f"{SCHEMAS['price_history']}, status string"
)
UNDATED_ARTICLES = TableSpec(
    "undated_articles",
    "fetch_id bigint, item_no int, link string, date_text string",
    key=("fetch_id", "item_no"),
)
SKIPPED_POWER_RESPONSES = TableSpec(
    "skipped_power_responses",
    "fetch_id bigint, fetched_at timestamp_ntz, outcome string",
    key=("fetch_id",),
)
SKIPPED_STEEL_PAGES = replace(SKIPPED_POWER_RESPONSES, name="skipped_steel_pages")
SKIPPED_SECTION_PAGES = replace(SKIPPED_POWER_RESPONSES, name="skipped_section_pages")
SKIPPED_FEEDS = replace(SKIPPED_POWER_RESPONSES, name="skipped_feeds")

# Tables maintained by the streaming queries.
HOURLY_POWER_PRICES = TableSpec(
    "hourly_power_prices",
    "market_id bigint, hour_utc timestamp_ntz, time_key string, readings bigint, price double",
    key=("market_id", "hour_utc"),
    day="cast(hour_utc as date)",
    group="power_price_stream",
)
ARRIVED_READINGS = TableSpec(
    "arrived_readings",
    """market_id bigint, hour_utc timestamp_ntz, time_utc timestamp_ntz, price double, fetched_at timestamp_ntz,
    fetch_id bigint, reading_no int""",
    day=HOURLY_POWER_PRICES.day,
    group=HOURLY_POWER_PRICES.group,
)
PRICE_POINTS = TableSpec(
    "price_points",
    "market_id bigint, price_time timestamp_ntz, line_no bigint, price double",
    key=("market_id", "price_time"),
    day="cast(price_time as date)",
)
# Buffered positions are co-partitioned with orders. The ids of all positions ever buffered are bucketed by position_id.
WAITING_POSITIONS = replace(
    POSITIONS, name="waiting_positions", columns=_POSITION, bucket=ORDERS.bucket
)
HELD_POSITION_IDS = replace(
    POSITIONS, name="held_position_ids", columns="position_id bigint"
)
PRODUCTION_TOTALS = TableSpec(
    "production_totals",
    """machine_id bigint, production_date date, reports bigint, output_qty double, scrap_qty double,
    energy_kwh double""",
    key=("machine_id", "production_date"),
    day="production_date",
    group="production_stream",
)
ARRIVED_REPORTS = TableSpec(
    "arrived_reports",
    f"{SCHEMAS['production_orders']}, production_date date",
    day=PRODUCTION_TOTALS.day,
    group=PRODUCTION_TOTALS.group,
)
_SIGHTING = "struct<fetched_at: timestamp_ntz, fetch_id: bigint, item_no: int>"
FEED_NEWS = replace(
    NEWS,
    name="feed_news",
    columns=f"{NEWS.columns}, first_seen {_SIGHTING}, last_seen {_SIGHTING}",
)
STOCK_LEVELS = TableSpec(
    "stock_levels",
    SCHEMAS["stock_entries"],
    key=("material_id",),
    bucket=_MATERIAL_RANGE,
    group="stock_alerts",
)
ARRIVED_ENTRIES = replace(
    STOCK_LEVELS,
    name="arrived_entries",
    key=("stock_id",),
    bucket=_id_bucket_expr("stock_id"),
)
STOCK_ALERTS = TableSpec(
    "stock_alerts",
    """stock_id bigint, material_id bigint, stock_date date, quantity decimal(18,4), minimum decimal(18,4),
    previous_quantity decimal(18,4)""",
    key=("stock_id",),
    bucket=_MATERIAL_RANGE,
    group=STOCK_LEVELS.group,
)

_EXTRACTED = (DIM_CUSTOMER, DIM_MACHINE, DIM_MATERIAL, DIM_PRODUCT)
_COMPANIONS = (NEWS.index, FEED_NEWS.index, *map(loaded_extracts, _EXTRACTED))
TABLES = {
    spec.name: spec
    for spec in (*globals().values(), *_COMPANIONS)
    if isinstance(spec, TableSpec)
}
