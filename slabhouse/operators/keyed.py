"""Deduplication and upserts by key.

Deduplication uses an aggregation rather than a window, so each task reduces a hot key to one row
before the shuffle. The ordering columns must uniquely identify each row within a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

# Maps (target rows whose key is in the batch, batch) to the row to keep for each key in the batch.
Resolver = Callable[[DataFrame, DataFrame], DataFrame]


def _ordering_key(order_by: Sequence[str]) -> Column:
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def keep_first(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the first row for each key, preserving null values."""
    sort_key = _ordering_key(order_by)
    return df.groupBy(*key).agg(
        *(min_by(name, sort_key).alias(name) for name in df.columns if name not in key)
    )


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    from_first: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row for each key, preserving null values.

    The `from_first` columns come from the key's first row instead. `count_as` names an optional row count column.
    """
    sort_key = _ordering_key(order_by)
    value_aggs = [
        (min_by if name in from_first else max_by)(name, sort_key).alias(name)
        for name in df.columns
        if name not in key
    ]
    count_aggs = [count("*").alias(count_as)] if count_as else []
    return df.groupBy(*key).agg(*value_aggs, *count_aggs)


def _union_with_new_flag(matched: DataFrame, batch: DataFrame) -> DataFrame:
    return matched.withColumn("_is_new", lit(False)).unionByName(
        batch.withColumn("_is_new", lit(True))
    )


def overwrite(
    matched: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Standard resolver: overwrite all but the `insert_only` columns with the batch's values, including nulls."""
    if not insert_only:
        return batch
    return keep_last(
        _union_with_new_flag(matched, batch), key, ["_is_new"], from_first=insert_only
    ).drop("_is_new")


def make_latest_wins_resolver(key: Sequence[str], order_by: str) -> Resolver:
    """Build a resolver for late-arriving batches that keeps the row with the higher `order_by`. The batch wins ties."""

    def resolve(matched: DataFrame, batch: DataFrame) -> DataFrame:
        return keep_last(
            _union_with_new_flag(matched, batch), key, [order_by, "_is_new"]
        ).drop("_is_new")

    return resolve


def merge(
    target: DataFrame, batch: DataFrame, key: Sequence[str], resolver: Resolver
) -> DataFrame:
    """Return `target` with `batch` upserted. Both sides must have unique, non-null keys.

    Spark broadcasts the keys of a small batch, so unmatched target rows aren't shuffled.
    """
    unmatched, matched = (
        target.join(batch, list(key), how) for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(resolver(matched, batch))
