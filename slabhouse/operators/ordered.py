"""Row numbers, running totals and lags for keys that are too large for one task.

A window partitioned by a key sorts all of that key's rows in a single task. These operators split
each key into consecutive blocks, process each block, and combine the results using one summary row per block.
Keys must not be null.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    max_by,
    monotonically_increasing_id,
    shiftright,
)

from slabhouse.scratch import cached, materialize

# `monotonically_increasing_id` stores the partition id above this many low bits.
_ROW_BITS = 33


def _with_block_offsets(
    blocks: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Replace each block's `_size` with the total size of the preceding blocks (`_before`) and the key's `total`."""
    window = Window.partitionBy(*key).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("_size")
    offsets = {
        "_before": F.sum(size).over(running_window) - size,
        "total": F.sum(size).over(full_window),
    }
    return blocks.withColumns(offsets).drop("_size")


def _slots_to_row_numbers(
    indexed: DataFrame, key: Sequence[str], block_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Convert `_slot`, which is consecutive within each block, to a 0-based row number across a key's blocks.

    The rows are materialized so that `_slot` stays stable. The offsets are materialized so that Spark
    knows their size and, if they are small, broadcasts them instead of shuffling the rows.
    """
    indexed = materialize(indexed)
    blocks = indexed.groupBy(*key, *block_cols).agg(
        count("*").alias("_size"), F.min("_slot").alias("_start")
    )
    return (
        indexed.join(
            materialize(_with_block_offsets(blocks, key, block_cols)),
            [*key, *block_cols],
        )
        .withColumn(output_col, col("_before") + col("_slot") - col("_start"))
        .drop(*block_cols, "_slot", "_start", "_before")
    )


def _with_block_column(df: DataFrame, key: Sequence[str], block: Column) -> DataFrame:
    """Add `_block`, with the not-null filters that a join on it would infer for only one side.

    The rows and block summaries then share the same subplan, which Spark runs only once.
    """
    keys_not_null = reduce(and_, (col(name).isNotNull() for name in (*key, "_block")))
    return df.withColumn("_block", block).filter(keys_not_null)


def _join_block_summaries(
    block_rows: DataFrame, summaries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each block's summary to its rows. A sort-merge join lets the following window reuse the shuffle."""
    return block_rows.join(summaries.hint("merge"), [*key, "_block"])


def number_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each key as `output_col`, and the key's row count as `total`.

    The blocks are range partitions. `order_by` must be unique within a key,
    so they are evenly sized regardless of skew.
    """
    # Spark reads the input twice, first to sample the range boundaries.
    with cached(df):
        partitioned = df.repartitionByRange(*key, *order_by).sortWithinPartitions(
            *key, *order_by
        )
        indexed = partitioned.withColumn("_slot", monotonically_increasing_id())
        indexed = indexed.withColumn("_range", shiftright("_slot", _ROW_BITS))
        return _slots_to_row_numbers(indexed, key, ["_range"], output_col)


def number_file_rows(scan: DataFrame, key: Sequence[str], output_col: str) -> DataFrame:
    """Add a 1-based row number within each key of a file scan, ordered by file path and position in the file."""
    indexed = scan.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_slot"),
    )
    numbered = _slots_to_row_numbers(indexed, key, ["_file", "_split"], output_col)
    return numbered.select((col(output_col) + 1).alias(output_col), *scan.columns)


def with_running_total(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    block: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of `amount` within each key as `output_col`, and the key's overall sum as `total`.

    `order_by` must be unique within a key. `block` must be non-decreasing in `order_by`, e.g. a timestamp's month.
    """
    block_rows = _with_block_column(df, key, block)
    block_totals = block_rows.groupBy(*key, "_block").agg(F.sum(amount).alias("_size"))
    running_window = (
        Window.partitionBy(*key, "_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _join_block_summaries(
            block_rows, _with_block_offsets(block_totals, key, ["_block"]), key
        )
        .withColumn(output_col, col("_before") + F.sum(amount).over(running_window))
        .drop("_block", "_before")
    )


def with_lag(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    block: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's `value` within each key as `output_col`, or null for the key's first row.

    `value` must not be null. See `with_running_total` for the requirements on `order_by` and `block`.
    """
    block_rows = _with_block_column(df, key, block)
    previous_block_values = (
        block_rows.groupBy(*key, "_block")
        .agg(max_by(value, order_by).alias("_handed_over"))
        .withColumn(
            "_handed_over",
            lag("_handed_over").over(Window.partitionBy(*key).orderBy("_block")),
        )
    )
    lag_in_block = lag(value).over(Window.partitionBy(*key, "_block").orderBy(order_by))
    return (
        _join_block_summaries(block_rows, previous_block_values, key)
        .withColumn(output_col, coalesce(lag_in_block, "_handed_over"))
        .drop("_block", "_handed_over")
    )
