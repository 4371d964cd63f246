"""Transformations for master data, which arrives as full extracts, and the time dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_format,
    lit,
    month,
    quarter,
    struct,
    substring_index,
    translate,
    year,
)

from slabhouse.functions import clock
from slabhouse.operators.keyed import keep_last

# Warehouse placeholder for values missing from the source.
UNKNOWN = "Unbekannt"


def get_latest_records(extracts: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return each key's values from the latest extract that contains it."""
    return keep_last(extracts, [key], ["extract_date"]).select(key, *columns)


def get_current_recipes(extracts: DataFrame) -> DataFrame:
    """Return the latest bill of materials, dropping rows with nulls. Earlier extracts are ignored."""
    latest_date = extracts.select(F.max("extract_date")).scalar()
    return (
        extracts.filter(col("extract_date") == latest_date)
        .dropna()
        .drop("extract_date")
    )


def machine_dimension(machines: DataFrame) -> DataFrame:
    """Map machines to the warehouse dimension schema. The source doesn't provide a location."""
    renamed = machines.withColumnRenamed("energy_rate", "energy_consumption")
    return renamed.withColumn("location", lit(UNKNOWN)).drop("capacity")


def count_upsert_changes(target: DataFrame, extract: DataFrame, key: str) -> DataFrame:
    """Return a single row of read, inserted, changed and stored counts for upserting an extract into a dimension."""
    values = struct(*(name for name in target.columns if name != "extract_date"))
    old, new = col("old"), col("new")
    existing = target.select(
        key, values.alias("old"), col("extract_date").alias("stored_date")
    )
    joined = existing.join(
        extract.select(key, values.alias("new"), "extract_date"), key, "full"
    )
    return joined.agg(
        count(new).alias("rows_read"),
        count_if(old.isNull()).alias("inserted"),
        count_if((old != new) & (col("extract_date") >= col("stored_date"))).alias(
            "changed"
        ),
        count("*").alias("rows_stored"),
    )


def build_time_dimension(time_keys: DataFrame) -> DataFrame:
    """Build one time dimension row for each distinct `time_key`."""
    key = col("time_key")
    day = clock.time_key_to_date(key)
    time_of_day = concat(translate(substring_index(key, ":", -1), "-", ":"), lit(":00"))
    distinct_keys = time_keys.select(key).distinct()
    return distinct_keys.select(
        key,
        day.alias("calendar_date"),
        time_of_day.alias("time_of_day"),
        year(day).alias("year_no"),
        month(day).alias("month_no"),
        quarter(day).alias("quarter_no"),
        date_format(day, "EEEE").alias("weekday_name"),
    )


def find_orphan_keys(source: DataFrame, target: DataFrame, key_col: str) -> DataFrame:
    """Return the non-null `key_col` values in `source` that are missing from `target`, with a row count for each."""
    key_counts = (
        source.dropna(subset=key_col)
        .groupBy(key_col)
        .agg(count("*").alias("row_count"))
    )
    orphan_keys = key_counts.join(
        target.select(key_col).distinct(), key_col, "left_anti"
    )
    return orphan_keys.withColumnRenamed(key_col, "missing_id")
