"""Query plan tuning for steps dominated by per-row work, such as parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters on them don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression.
    It can't do that for a generator's output, while filters on other columns are still pushed down.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Larger scans aren't shuffled.

    Streams are always repartitioned, as their micro-batches tend to contain only one or two files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = df.isStreaming or df.rdd.getNumPartitions() < cores
    return df.repartition(cores, *unique_key) if needs_repartition else df
