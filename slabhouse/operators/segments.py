"""Sliding-window processing of long series, split into overlapping segments of bounded size.

One row per window would duplicate every value hundreds of times. A segment stores a run of consecutive
values once, as an array, plus enough of the following values to complete its last window. Spark
shuffles the segments; NumPy then creates zero-copy views of each segment's windows inside a task.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    posexplode,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEGMENT_LENGTH = 2048


def split_into_segments(
    series: DataFrame,
    key: Sequence[str],
    position_col: str,
    value_cols: Sequence[str],
    overlap: int,
    length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Return one row per key and segment of `length` positions, with an array for each of `value_cols`.

    The arrays start at position `first_no` and extend `overlap` positions into the next segment.
    Positions must be consecutive within a key, but don't have to start at 0.
    """
    position = col(position_col)
    segment_numbers = sequence(
        floor((position - overlap) / length), floor(position / length)
    )
    grouped = (
        series.withColumn("_segment", explode(segment_numbers))
        .where(col("_segment") >= 0)
        .groupBy(*key, "_segment")
        .agg(sort_array(collect_list(struct(position_col, *value_cols))).alias("_run"))
        .withColumn("first_no", col("_run")[0][position_col])
    )
    has_non_overlap_values = col("first_no") < (col("_segment") + 1) * length
    return grouped.where(has_non_overlap_values).select(
        *key, "first_no", *(f"_run.{name}" for name in value_cols)
    )


def _iter_kernel_args(
    batch: pa.RecordBatch, input_cols: Sequence[str]
) -> Iterator[list]:
    """Yield the values of `input_cols` for each row, converting lists to NumPy arrays."""
    for row in zip(*(batch[name] for name in input_cols)):
        yield [
            cell.values.to_numpy() if isinstance(cell, pa.ListScalar) else cell.as_py()
            for cell in row
        ]


def map_segments(
    segments: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[str],
    kernel: Callable[..., Sequence[np.ndarray]],
    schema: str,
) -> DataFrame:
    """Expand each segment into rows. `kernel` takes the `input_cols` values and returns one array per `schema` column.

    `passthrough_cols` are copied to every output row. A task holds the output of one segment at a time.
    """
    output_schema = StructType(
        segments.select(*passthrough_cols).schema.fields
        + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, args in enumerate(_iter_kernel_args(batch, input_cols)):
                columns = kernel(*args)
                passthrough_arrays = [
                    pa.repeat(batch[name][index], len(columns[0]))
                    for name in passthrough_cols
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *columns], schema=arrow_schema
                )

    return segments.select(*dict.fromkeys([*passthrough_cols, *input_cols])).mapInArrow(
        map_partition, output_schema
    )


def sum_segments(
    segments: DataFrame,
    input_cols: Sequence[str],
    kernel: Callable[..., np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `kernel` to each segment's `input_cols` and sum the resulting arrays, which must have the given `shape`.

    Each task sums its own segments and Spark adds the partial sums element-wise,
    so the driver collects a single array regardless of the number of tasks.
    """
    width = shape[-1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = np.zeros(shape)
        for batch in batches:
            for args in _iter_kernel_args(batch, input_cols):
                subtotal += kernel(*args)
        if subtotal.any():
            matrix = subtotal.reshape(-1, width)
            yield pa.record_batch(
                {"line": np.arange(len(matrix)), "amounts": list(matrix)}
            )

    totals = (
        segments.select(*input_cols)
        .mapInArrow(sum_partition, "line bigint, amounts array<double>")
        .repartition("line")
        .select("line", posexplode("amounts").alias("place", "amount"))
        .groupBy("line", "place")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("line")
        .agg(sort_array(collect_list(struct("place", "amount")))["amount"])
    )
    total = np.zeros(shape)
    for row_index, amounts in totals.collect():
        total.reshape(-1, width)[row_index] = amounts
    return total
