"""Gap detection for hourly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slabhouse.functions import clock
from slabhouse.operators.ordered import with_lag


def find_hourly_gaps(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Return one row per run of consecutive missing hours between each key's first and last `time_col`."""
    hour = col("hour")
    previous_hour = col("previous_hour")
    observed_hours = df.select(
        *key, clock.floor_hour(col(time_col)).alias("hour")
    ).distinct()
    lagged = with_lag(
        observed_hours, key, "hour", clock.month_start(hour), hour, "previous_hour"
    )
    return lagged.select(
        *key,
        clock.add_hours(previous_hour, 1).alias("gap_start"),
        clock.add_hours(hour, -1).alias("gap_end"),
        (clock.hours_between(previous_hour, hour) - 1).alias("missing_hours"),
    ).filter(col("missing_hours") > 0)
