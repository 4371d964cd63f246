"""Incrementally maintained aggregates that handle arbitrarily late corrections."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from slabhouse.operators.joins import skew_join
from slabhouse.sinks.table import Table


def refresh_summary(
    journal: Table,
    summary: Table,
    batch: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch to the journal and recompute the affected summary rows, in one load.

    Each record must contain the summary key, and all records with the same key must share a journal partition.
    The journal is append-only: `summarize` decides which records to include. Since it must also
    deduplicate them, reapplying a batch leaves the summary unchanged.
    """
    key_cols = list(summary.spec.key)
    with journal.loads.begin() as load:
        appended = journal.append(batch, load)
        if appended.count:
            new_records = appended.read()
            existing_records = skew_join(
                journal.read(appended.partitions),
                new_records.select(key_cols).distinct(),
                key_cols,
                "left_semi",
            )
            summary.upsert(summarize(existing_records.unionByName(new_records)), load)
