"""Exact quantiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, spark_partition_id, when

from slabhouse.functions.numbers import evaluate_as_decimal
from slabhouse.operators.ordered import with_running_total
from slabhouse.scratch import materialize


def compute_histogram(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences (`weight`) of each `value` per key. Duplicates are aggregated before the shuffle.

    `range_no` is the range partition id. Partitions are evenly sized regardless of the value distribution.
    """
    counts = df.groupBy(*key, col(value).alias("value")).agg(count("*").alias("weight"))
    return materialize(
        counts.repartitionByRange(*key, "value").withColumn(
            "range_no", spark_partition_id()
        )
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that linearly interpolates ranked values at the 0-based position p(n - 1)."""
    fraction = lit(Decimal(str(probability)))
    position = fraction * (col("points") - 1)
    lower = F.min(when(col("rank_end") > floor(position), col("value")))
    upper = F.min(when(col("rank_end") > ceil(position), col("value")))
    return evaluate_as_decimal(
        lambda low, high: low + (position % 1) * (high - low), lower, upper
    )


def summarize_histogram(
    counts: DataFrame, key: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Aggregate `compute_histogram` output to `points`, `lowest`, `highest`, `mean` and named exact quantiles per key.

    Spark's `percentile` holds all distinct values of a group in one task's memory. Here they are
    ranked per range partition, and only the values around each quantile are kept.
    """
    value, weight = col("value"), col("weight")
    ranked = with_running_total(
        counts, key, "value", col("range_no"), weight, "rank_end"
    )
    ranked = ranked.withColumnRenamed("total", "points")
    min_value, max_value = F.min(value), F.max(value)
    return ranked.groupBy(*key, "points").agg(
        min_value.alias("lowest"),
        max_value.alias("highest"),
        when(min_value == max_value, min_value)
        .otherwise(F.sum(value * weight) / col("points"))
        .alias("mean"),
        *(
            _quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ),
    )
