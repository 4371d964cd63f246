"""Write modes for warehouse tables: append, insert-if-new, upsert and full reload.

Spark has no `MERGE` for plain files, so each mode is implemented as a join and a write of the affected partitions.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    expr,
    greatest,
    least,
    lit,
    make_date,
    pmod,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from slabhouse.folder import Folder
from slabhouse.operators import keyed
from slabhouse.operators.joins import skew_join
from slabhouse.scratch import staged
from slabhouse.sinks.loads import PendingLoad, TransactionLog, Partitions, Version

log = logging.getLogger(__name__)

Grain = Literal["day", "month"]

_UNPARTITIONED = ""
# ID ranges are bucketed modulo this count, which bounds the number of files when IDs are sparse.
_BUCKETS = {"day": 1024, "month": 16}
_WRITERS_PER_BUCKET = 32
# Dates outside these years are partitioned by century, so bad dates can't inflate the partition count.
_HOT_YEAR_RANGE = (2020, 2039)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a warehouse table.

    Attributes:
        key: The primary key columns.
        insert_only: Columns that an upsert sets on insert and never updates.
        day: SQL expression for a row's non-null date, if the table is partitioned by date.
        bucket: SQL expression for a row's ID range number, if the table is partitioned by key.
        rows_move: Whether an update can change a row's partition.
        group: A name shared by tables whose changes can be committed in a single load.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    insert_only: tuple[str, ...] = ()
    day: str | None = None
    bucket: str | None = None
    rows_move: bool = False
    group: str | None = None
    file_format: Literal["parquet", "text"] = "parquet"

    @property
    def index(self) -> "TableSpec":
        """Spec for the index of all dates each key was stored under. With `rows_move`, upserts use it for pruning."""
        key = ("key_hash", "stored_on")
        bucket = "pmod(key_hash, 64)"
        columns = "key_hash bigint, stored_on date"
        group = self.group or self.name
        return TableSpec(f"{self.name}_index", columns, key, bucket=bucket, group=group)


@dataclass(frozen=True)
class WriteResult:
    """The number of batch rows written, the partitions written, and a callable to `read` the new files."""

    count: int
    partitions: Collection[str]
    read: Callable[[], DataFrame]


class Table:
    """A table with atomic writes. An empty batch is a no-op.

    Each operation reads and writes only the partitions affected by its batch.
    Methods that are given a `load` join that transaction and commit with it.
    """

    def __init__(self, root: Folder, spec: TableSpec, grain: Grain = "day"):
        self.spark = root.spark
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)
        self.loads = TransactionLog(root / (spec.group or spec.name))
        self._buckets = _BUCKETS[grain]
        self._partitioned_by = (
            grain if spec.day else f"bucket_of_{self._buckets}" if spec.bucket else None
        )
        self._index = Table(root, spec.index, grain) if spec.rows_move else None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to partition names returned by `partitions_of`."""
        current = self._stored()
        return self._scan(
            {
                name: current[name]
                for name in current
                if partitions is None or name in partitions
            }
        )

    def view(self) -> DataFrame:
        """Like `read`, but include the date partition's start as `day` or `month` to enable partition pruning."""
        return self._scan(self._stored(), with_period=bool(self.spec.day))

    def read_days(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range, scanning only the partitions that overlap it."""
        start, end = (
            lit(day.isoformat()).cast("date") for day in (start_date, end_date)
        )
        pruned_df = self.view().filter(
            col(self._partitioned_by).between(self._period(start), end)
        )
        return pruned_df.filter(expr(self.spec.day).between(start, end)).drop(
            self._partitioned_by
        )

    def exists(self) -> bool:
        """Return whether the table contains any rows."""
        return bool(self._stored())

    def live_paths(self) -> list[str]:
        """Return the directories in the current snapshot, for use by external readers."""
        return self._paths(self._stored())

    def superseded_paths(self) -> list[str]:
        """Return directories no longer in the current snapshot. They can be deleted once no running job reads them."""
        version = self.loads.latest()
        all_partitions: Partitions = {}
        for load_name in self.loads.names_up_to(version):
            for partition in self._partitions_in(self.loads.folder / load_name):
                all_partitions.setdefault(partition, []).append(load_name)
        return sorted(
            set(self._paths(all_partitions)) - set(self._paths(self._stored(version)))
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions the rows belong to, at most one per day or bucket."""
        return self._distinct_names(df, self._partition())

    def append(self, df: DataFrame, load: PendingLoad | None = None) -> WriteResult:
        """Append rows without checking for existing keys."""
        with self.loads.begin(load) as load:
            return self._store(load, df)

    def insert_new(
        self, batch_df: DataFrame, load: PendingLoad | None = None
    ) -> WriteResult:
        """Append rows whose key is not already in the table. The batch must have one row per key."""
        key = list(self.spec.key)
        with self.loads.begin(load) as load:
            if not self.exists():
                return self._store(load, batch_df)
            if not self._partitioned_by:
                return self._store(load, batch_df.join(self.read(), key, "left_anti"))
            with self._staged(batch_df) as (staged_df, _, partitions):
                return self._store(
                    load, staged_df.join(self.read(partitions), key, "left_anti")
                )

    def upsert(
        self,
        batch_df: DataFrame,
        load: PendingLoad | None = None,
        resolve: keyed.Resolver | None = None,
        counting: str = "1",
    ) -> WriteResult:
        """Insert or update by key, using `resolve` for conflicts if given. The batch must have one row per key.

        `counting` may name a column holding the number of records each row contributes to the result's count.
        """
        key = list(self.spec.key)
        resolve = resolve or partial(
            keyed.overwrite, key=key, insert_only=self.spec.insert_only
        )
        with self.loads.begin(load) as load:
            if not self.exists():
                return self._record(load, self._write(load, batch_df, counting))
            with self._staged(batch_df, counting) as (staged_df, count, partitions):
                if count and self._index:
                    partitions |= self._former_partitions(staged_df)
                merged_df = keyed.merge(self.read(partitions), staged_df, key, resolve)
                return replace(
                    self._record(
                        load,
                        self._write(load, merged_df),
                        partitions,
                        arrived=staged_df,
                    ),
                    count=count,
                )

    def exchange(
        self, delete_keys_df: DataFrame, df: DataFrame, load: PendingLoad | None = None
    ) -> None:
        """Delete rows matching `delete_keys_df`, whose columns must determine the partition, and insert `df`."""
        partitions = self.partitions_of(delete_keys_df)
        with self.loads.begin(load) as load:
            retained_df = skew_join(
                self.read(partitions),
                delete_keys_df,
                delete_keys_df.columns,
                "left_anti",
            )
            self._store(
                load, retained_df.unionByName(self._conform(df)), replacing=partitions
            )

    def reload(
        self,
        df: DataFrame,
        load: PendingLoad | None = None,
        *,
        allow_empty: bool = False,
    ) -> WriteResult:
        """Overwrite the whole table. Empty input is a no-op unless `allow_empty` is set."""
        with self.loads.begin(load) as load:
            result = self._write(load, df)
            return self._record(
                load,
                result,
                replacing=self._stored() if result.count or allow_empty else (),
            )

    def replace_days(self, df: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite an inclusive date range with `df`, preserving all other dates."""
        if end_date < start_date:
            raise ValueError(
                f"The range of days ends on {end_date}, before it begins on {start_date}"
            )
        offsets_df = self.spark.range((end_date - start_date).days + 1)
        partitions = self._distinct_names(
            offsets_df, self._period(date_add(lit(start_date), col("id").cast("int")))
        )
        with self.loads.begin() as load:
            retained_df = self.read(partitions).filter(
                ~expr(self.spec.day).between(start_date, end_date)
            )
            self._store(
                load, retained_df.unionByName(self._conform(df)), replacing=partitions
            )

    def compact(self) -> None:
        """Rewrite partitions that appends have fragmented across multiple loads."""
        with self.loads.begin() as load:
            if fragmented := {
                name
                for name, load_names in self._stored().items()
                if len(load_names) > 1
            }:
                self._store(load, self.read(fragmented), replacing=fragmented)

    def _stored(self, version: Version | None = None) -> Partitions:
        partitions = (version or self.loads.latest()).tables.get(self.spec.name, {})
        if any(
            name.partition("=")[0] != (self._partitioned_by or _UNPARTITIONED)
            for name in partitions
        ):
            raise ValueError(
                f"{self.loads.folder.path} isn't partitioned by {self._partitioned_by}"
            )
        return partitions

    def _partitions_in(self, load_folder: Folder) -> list[str]:
        if self._partitioned_by:
            return (load_folder / self.spec.name).names("*=*")
        return [_UNPARTITIONED] if load_folder.names(self.spec.name) else []

    def _paths(self, partitions: Partitions) -> list[str]:
        return sorted(
            (self.loads.folder / load_name / self.spec.name / partition).path
            for partition, load_names in partitions.items()
            for load_name in load_names
        )

    def _scan(self, partitions: Partitions, with_period: bool = False) -> DataFrame:
        schema = (
            StructType([*self.schema]).add(self._partitioned_by, "date")
            if with_period
            else self.schema
        )
        if not partitions:
            return self.spark.createDataFrame([], schema).limit(0)
        # Partitions span multiple load directories, which Spark's partition discovery would otherwise reject.
        discovery_options = {
            "ignoreInvalidPartitionPaths": True,
            "basePath": self.loads.folder.path,
        }
        reader = self.spark.read.schema(schema).options(
            **(discovery_options if with_period else {"recursiveFileLookup": True})
        )
        # Split text files on line feeds only, so carriage returns in stored lines are preserved.
        return reader.load(self._paths(partitions), self.spec.file_format, lineSep="\n")

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _period(self, day: Column) -> Column:
        """Return the start date of the partition containing `day`. Monotonically non-decreasing in `day`."""
        year = F.year(day)
        last_hot_year = _HOT_YEAR_RANGE[1]
        cold_start_year = greatest(
            year - pmod(year, 100),
            when(year > last_hot_year, last_hot_year + 1),
            lit(1),
        )
        hot_start = trunc(day, "month") if self._partitioned_by == "month" else day
        cold_start = make_date(least(cold_start_year, lit(9900)), lit(1), lit(1))
        return when(year.between(*_HOT_YEAR_RANGE), hot_start).otherwise(cold_start)

    def _partition(self) -> Column:
        if self.spec.day:
            return self._period(expr(self.spec.day))
        return pmod(expr(self.spec.bucket or "0"), self._buckets)

    def _names(self, values: Iterable[date | int | str]) -> set[str]:
        return {
            (
                f"{self._partitioned_by}={value}"
                if self._partitioned_by
                else _UNPARTITIONED
            )
            for value in values
        }

    def _distinct_names(self, df: DataFrame, partition_expr: Column) -> set[str]:
        return self._names(
            value for (value,) in df.select(partition_expr).distinct().collect()
        )

    def _index_entries(self, df: DataFrame) -> DataFrame:
        return df.select(
            xxhash64(*self.spec.key).alias("key_hash"),
            expr(self.spec.day).alias("stored_on"),
        )

    def _former_partitions(self, batch_df: DataFrame) -> set[str]:
        hashes_df = self._index_entries(batch_df).select("key_hash")
        entries_df = self._index.read(self._index.partitions_of(hashes_df)).join(
            hashes_df, "key_hash", "left_semi"
        )
        return self._distinct_names(entries_df, self._period(col("stored_on")))

    def _with_records(self, df: DataFrame, counting: str) -> DataFrame:
        counted_df = df.select(*self.schema.names, expr(counting).alias("_records"))
        return counted_df.to(StructType([*self.schema]).add("_records", "long"))

    @contextmanager
    def _staged(
        self, batch_df: DataFrame, counting: str = "1"
    ) -> Iterator[tuple[DataFrame, int, set[str]]]:
        """Materialize a batch, collecting its record count and affected partitions in the same pass."""
        observation = Observation()
        metrics = (
            F.sum("_records").alias("rows"),
            collect_set(self._partition().cast("string")).alias("partitions"),
        )
        with staged(
            self._with_records(batch_df, counting)
            .observe(observation, *metrics)
            .drop("_records")
        ) as staged_df:
            yield staged_df, observation.get["rows"] or 0, self._names(
                observation.get["partitions"]
            )

    def _store(
        self, load: PendingLoad, df: DataFrame, replacing: Collection[str] = ()
    ) -> WriteResult:
        return self._record(load, self._write(load, df), replacing)

    def _write(
        self, load: PendingLoad, df: DataFrame, counting: str = "1"
    ) -> WriteResult:
        """Write rows to the load's directory, counting them in the same pass."""
        df = self._with_records(df, counting)
        if self._partitioned_by:
            # Rebalancing produces a few well-sized files per partition and splits large partitions across tasks.
            # Batches tend to be skewed towards a single bucket, so salt the buckets up front.
            salt = (
                pmod(F.hash(*self.spec.key), _WRITERS_PER_BUCKET)
                if self.spec.bucket
                else lit(0)
            )
            df = df.withColumns(
                {self._partitioned_by: self._partition(), "_writer": salt}
            )
            df = df.hint("rebalance", self._partitioned_by, "_writer").drop("_writer")
        observation = Observation()
        df.observe(observation, F.sum("_records").alias("rows")).drop(
            "_records"
        ).write.save(
            (load.folder / self.spec.name).path,
            self.spec.file_format,
            partitionBy=self._partitioned_by,
        )
        count = observation.get["rows"] or 0
        log.info("Stored %d records in %s", count, self.spec.name)
        partitions = (
            {name: [load.folder.name] for name in self._partitions_in(load.folder)}
            if count
            else {}
        )
        return WriteResult(count, set(partitions), partial(self._scan, partitions))

    def _record(
        self,
        load: PendingLoad,
        result: WriteResult,
        replacing: Collection[str] = (),
        arrived: DataFrame | None = None,
    ) -> WriteResult:
        """Register written files in the load's version, superseding the contents of the `replacing` partitions.

        If `arrived` is given, only those incoming rows are indexed, as the rest are already in the index.
        """
        if self._index and result.count:
            self._index.insert_new(self._index_entries(arrived or result.read()), load)
        current = self._stored(load.version)
        retained = {
            name: load_names
            for name, load_names in current.items()
            if name not in replacing
        }
        updated = retained | {
            name: [*retained.get(name, ()), load.folder.name]
            for name in result.partitions
        }
        if updated != current:
            load.version.tables[self.spec.name] = updated
        return result
