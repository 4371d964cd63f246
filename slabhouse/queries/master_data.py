"""Queries for dimension loads, the bill of materials and referential integrity checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slabhouse.jobs import dimensions
from slabhouse.jobs.steps import add_time_keys
from slabhouse.plans import master_data, orders, power_prices, steel_prices
from slabhouse.queries.dry_run import create_empty_warehouse
from slabhouse.sources import power_json, steel_pages
from slabhouse.sources.tables import SourceTables
from slabhouse.warehouse import DIM_TIME, RECIPES

# (source table, foreign key column, referenced table)
FOREIGN_KEYS = (
    ("production_orders", "machine_id", "machines"),
    ("production_orders", "product_id", "products"),
    ("order_positions", "product_id", "products"),
    ("order_positions", "order_id", "customer_orders"),
    ("customer_orders", "customer_id", "plant_customers"),
    ("purchase_orders", "material_id", "materials"),
    ("stock_entries", "material_id", "materials"),
)


def dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four dimensions and return the counts of rows read, inserted, changed and stored per extract."""
    return (
        dimensions.load_dimensions(
            create_empty_warehouse(spark), SourceTables(spark, data_dir)
        )
        .raise_failures()
        .details
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    dimensions.load_dimension(warehouse, SourceTables(spark, data_dir), dimension)
    return warehouse[dimension.spec].read().drop("extract_date")


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every extract and return the customer dimension, with the latest values for every id ever loaded."""
    return _load_dimension(spark, data_dir, dimensions.CUSTOMER)


def dim_machine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every extract and return the machine dimension, with capacity omitted and location set to unknown."""
    return _load_dimension(spark, data_dir, dimensions.MACHINE)


def dim_material_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every extract and return the material dimension."""
    return _load_dimension(spark, data_dir, dimensions.MATERIAL)


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every extract and return the product dimension. Price history is not retained (SCD Type 1)."""
    return _load_dimension(spark, data_dir, dimensions.PRODUCT)


def recipe_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill of materials after a full reload from each extract in turn."""
    warehouse = create_empty_warehouse(spark)
    dimensions.reload_recipes(warehouse, SourceTables(spark, data_dir))
    return warehouse[RECIPES].read().drop("extract_date")


def time_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension with every key referenced by the sales, power price and steel price facts."""
    source = SourceTables(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    fetches = source["web_fetches"]
    valid_orders, positions = orders.get_valid_records(source)
    time_key_sources = (
        orders.time_keys(
            valid_orders.join(
                positions.select("order_id").distinct(), "order_id", "left_semi"
            )
        ),
        power_prices.resample(power_json.readings(power_json.parse_responses(fetches))),
        steel_prices.get_hourly_prices(steel_pages.parse_pages(fetches)),
    )
    for df in time_key_sources:
        add_time_keys(warehouse, df)
    return warehouse[DIM_TIME].read()


def fact_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the fact sources. Inner joins would silently drop the affected rows."""
    source = SourceTables(spark, data_dir)
    orphan_dfs = (
        master_data.find_orphan_keys(
            source[table], source[referenced_table], column
        ).select(
            lit(table).alias("source_table"), lit(column).alias("source_column"), "*"
        )
        for table, column, referenced_table in FOREIGN_KEYS
    )
    return reduce(DataFrame.unionByName, orphan_dfs)
