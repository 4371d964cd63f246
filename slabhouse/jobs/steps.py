"""Shared job utilities: reporting, concurrent steps, quarantining invalid rows and updating the time dimension."""

import logging
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slabhouse.plans.master_data import build_time_dimension
from slabhouse.sinks.loads import LoadConflict
from slabhouse.sinks.table import Table
from slabhouse.warehouse import DIM_TIME, Warehouse

log = logging.getLogger(__name__)

_MAX_CONFLICT_RETRIES = 4
_LOCKS_BY_WAREHOUSE: dict[str, AbstractContextManager] = {}


@dataclass
class JobReport:
    """Summary of a job run: named counts, an optional details DataFrame and any non-fatal step failures."""

    counts: dict[str, int] = field(default_factory=dict)
    details: DataFrame | None = None
    failures: dict[str, Exception] = field(default_factory=dict)

    @contextmanager
    def tolerating(self, step_name: str) -> Iterator[None]:
        """Log and record an exception in the block instead of raising it, so the remaining steps still run."""
        try:
            yield
        except Exception as error:
            log.exception("Step '%s' failed; going on with the others", step_name)
            self.failures[step_name] = error

    def raise_failures(self) -> "JobReport":
        """Raise the recorded failures as a `FailedSteps`, or return the report if there were none."""
        if not self.failures:
            return self
        error = FailedSteps(
            f"Failed steps: {', '.join(self.failures)}", list(self.failures.values())
        )
        error.report = self
        raise error


class FailedSteps(ExceptionGroup):
    """Exceptions from a run's failed steps. `report` holds the results of the other steps."""

    report: JobReport


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to the cluster concurrently and return their results in order.

    Waits for all steps to finish before raising the first error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def quarantine_rows(table: Table, invalid_df: DataFrame) -> int:
    """Write invalid rows to a quarantine table, log a warning and return the number of rows written.

    A keyed table accumulates rows, deduplicated by key. File lines have no stable id, so their table
    has no key and is overwritten on each run.
    """
    # Rebalance to avoid small files: each scan task typically finds only a few invalid rows.
    rebalanced = invalid_df.select(*table.schema.names).hint("rebalance")
    count = (
        table.insert_new(rebalanced)
        if table.spec.key
        else table.reload(rebalanced, allow_empty=True)
    ).count
    if count:
        log.warning("Set aside %d rows in %s", count, table.spec.name)
    return count


def add_time_keys(warehouse: Warehouse, df: DataFrame) -> int:
    """Insert the `time_key` values of `df` that are missing from the time dimension and return their count.

    Loads call this before writing facts, so an interrupted run never leaves a fact without its dimension row.
    Jobs in the same application are serialized by a lock. On a write conflict with another application,
    the insert is retried for the keys that are still missing.
    """
    table = warehouse[DIM_TIME]
    time_rows = build_time_dimension(df)
    with _LOCKS_BY_WAREHOUSE.setdefault(warehouse.folder.path, threading.RLock()):
        for _ in range(_MAX_CONFLICT_RETRIES):
            with suppress(LoadConflict):
                return table.insert_new(time_rows).count
        return table.insert_new(time_rows).count
