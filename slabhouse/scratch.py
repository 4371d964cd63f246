"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from slabhouse.folder import Folder

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def _new_folder(spark: SparkSession) -> Folder:
    return Folder(spark, _get_scratch_root(spark)) / f"slabhouse-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Make a new folder inside `spark.checkpoint.dir` that is removed when the application ends at the latest."""
    folder = _new_folder(spark).make()
    folder.remove_at_exit()
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return a scan of that table.

    Like `checkpoint`, this truncates the lineage. It also enables column pruning downstream and
    gives Spark accurate size statistics for broadcast join decisions.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession) / "rows")


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate scratch tables it created."""
    with ExitStack() as cleanup:
        token = _cleanup.set(cleanup)
        try:
            rows = build_df()
        finally:
            _cleanup.reset(token)
        return materialize(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame within a `with` block. Cleans up on exit, so micro-batches don't fill the disk."""
    folder = _new_folder(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors within a `with` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
