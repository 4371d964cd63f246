"""Helpers for starting streaming queries and replaying stored rows through them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from slabhouse.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available files in one micro-batch and stops.

    Attributes:
        interval: Processing-time trigger interval, such as "1 minute". If set, the stream keeps running.
        files_per_batch: Maximum number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def start_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Warehouse, DataFrame], None],
    trigger_config: Pace,
) -> StreamingQuery:
    """Apply each micro-batch to the warehouse. Restarts resume from a checkpoint in the warehouse folder."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch, _: apply_batch(warehouse, batch)
        )
        .option(
            "checkpointLocation", (warehouse.folder / "stream_progress" / name).path
        )
        .trigger(**trigger)
        .start()
    )


def split_by_range(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split `df` on its first column into ranges of similar row count. Range filters are pushed down to the scan."""
    split_col = col(df.columns[0])
    percentiles = [i / num_splits for i in range(1, num_splits + 1)]
    *boundaries, _ = (
        df.agg(percentile_approx(split_col, percentiles, 100)).first()[0]
        or [0] * num_splits
    )
    lower_filters = [lit(True), *(split_col > boundary for boundary in boundaries)]
    upper_filters = [*(split_col <= boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay(
    dfs_by_inbox: Mapping[str, DataFrame],
    start_query: Callable[[], StreamingQuery],
    num_splits: int = 3,
) -> None:
    """Write each DataFrame to its inbox one split at a time, running the stream to completion after each split.

    Splits are ascending ranges of the first column. The stream is stopped and resumed between splits.
    """
    splits = {
        inbox: split_by_range(df, num_splits) for inbox, df in dfs_by_inbox.items()
    }
    for split_index in range(num_splits):
        for inbox in dfs_by_inbox:
            splits[inbox][split_index].write.parquet(f"{inbox}/delivery-{split_index}")
        start_query().awaitTermination()
