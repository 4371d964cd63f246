"""Skew joins and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, struct


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `key` so that adaptive query execution can always split hot keys across tasks.

    Spark splits a skewed partition only if no other operator reuses the join's shuffles, but an
    aggregation on the same key just before or after does reuse them. Adding the key's hash to the
    join columns prevents that reuse without changing the result. A side that Spark measures to be
    small is broadcast as usual.
    """
    key_hash = F.hash(*(col(name).try_cast(left.schema[name].dataType) for name in key))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (left, right))
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def as_of_join(
    dates: DataFrame, values: DataFrame, key: Sequence[str], date_col: str
) -> DataFrame:
    """For each key and date in `dates`, return the latest row of `values` on or before that date, or nulls.

    `values` must have one row per key and date. Only distinct dates are unioned, so the window size
    depends on the number of dates per key, not on how many facts later join the result.
    """
    value_cols = [name for name in values.columns if name not in (*key, date_col)]
    history = values.select(
        *key, date_col, struct(*value_cols).alias("_value"), lit(False).alias("_wanted")
    )
    lookup_dates = (
        dates.select(*key, date_col).distinct().withColumn("_wanted", lit(True))
    )
    running_window = (
        Window.partitionBy(*key)
        .orderBy(date_col, "_wanted")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        history.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_value", last("_value", ignorenulls=True).over(running_window))
        .filter("_wanted")
        .select(*key, date_col, "_value.*")
    )
