import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from slabhouse.folder import Folder
from slabhouse.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    staged,
)
from slabhouse.sinks.loads import LoadConflict
from slabhouse.sinks.table import TableSpec
from slabhouse.warehouse import Warehouse
from tests.support import (
    SimulatedCrash,
    day,
    create_df,
    collect_sorted_rows,
    stop_before_landing,
)

UNPARTITIONED_SPEC = TableSpec(
    "plain", "id bigint, on_day date, title string, amount int", key=("id",)
)
DAY_PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, name="by_day", day="on_day")
BUCKETED_SPEC = replace(UNPARTITIONED_SPEC, name="by_bucket", bucket="id div 2")
MONDAY, TUESDAY, WEDNESDAY = map(day, ("2025-03-31", "2025-04-01", "2025-04-02"))
INITIAL_ROWS = [(1, MONDAY, "a", 1), (2, TUESDAY, "b", 2)]

parametrize_layouts = pytest.mark.parametrize(
    "spec",
    [UNPARTITIONED_SPEC, DAY_PARTITIONED_SPEC, BUCKETED_SPEC],
    ids=lambda spec: spec.name,
)


@pytest.fixture
def batch(spark):
    return lambda *rows: create_df(spark, UNPARTITIONED_SPEC.columns, rows)


@parametrize_layouts
def test_upsert_overwrites_with_nulls_and_preserves_unmatched_rows(
    warehouse, batch, spec
):
    table = warehouse[spec]
    table.upsert(batch(*INITIAL_ROWS))
    changes = [(2, TUESDAY, None, None), (3, TUESDAY, "c", 3)]
    for _ in range(2):
        assert table.upsert(batch(*changes)).count == 2
        assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[0], *changes]


def test_upsert_preserves_insert_only_columns_even_if_null(warehouse, batch):
    table = warehouse[replace(UNPARTITIONED_SPEC, insert_only=("title",))]
    table.upsert(batch((1, MONDAY, None, 1)))
    table.upsert(batch((1, TUESDAY, "late", 5), (2, MONDAY, "new", 6)))
    assert collect_sorted_rows(table.read()) == [
        (1, TUESDAY, None, 5),
        (2, MONDAY, "new", 6),
    ]


def test_upsert_rewrites_only_affected_partitions(warehouse, batch):
    table = warehouse[DAY_PARTITIONED_SPEC]
    table.upsert(batch(*INITIAL_ROWS))
    initial_paths = set(table.live_paths())
    table.upsert(batch((3, TUESDAY, "c", 3)))
    assert [Path(path).name for path in initial_paths & set(table.live_paths())] == [
        f"day={MONDAY}"
    ]


def test_upsert_can_move_last_row_out_of_partition(warehouse, batch):
    table = warehouse[replace(DAY_PARTITIONED_SPEC, rows_move=True)]
    table.upsert(batch(*INITIAL_ROWS))
    table.upsert(batch((1, WEDNESDAY, "moved", 1)))
    assert collect_sorted_rows(table.read()) == [
        (1, WEDNESDAY, "moved", 1),
        INITIAL_ROWS[1],
    ]


@parametrize_layouts
def test_insert_new_does_not_update_existing_rows(warehouse, batch, spec):
    table = warehouse[spec]
    table.insert_new(batch(*INITIAL_ROWS))
    write_result = table.insert_new(
        batch((2, TUESDAY, "other", 9), (3, TUESDAY, "c", 3))
    )
    assert (write_result.count, collect_sorted_rows(write_result.read())) == (
        1,
        [(3, TUESDAY, "c", 3)],
    )
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (3, TUESDAY, "c", 3)]


@parametrize_layouts
def test_reload_deletes_rows_missing_from_batch(warehouse, batch, spec):
    table = warehouse[spec]
    table.reload(batch(*INITIAL_ROWS))
    table.reload(batch(INITIAL_ROWS[1]))
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[1]]
    table.reload(batch(), allow_empty=True)
    assert collect_sorted_rows(table.read()) == []


@parametrize_layouts
@pytest.mark.parametrize("change", ["append", "insert_new", "upsert", "reload"])
def test_empty_batch_is_noop(warehouse, batch, spec, change):
    table = warehouse[spec]
    assert getattr(table, change)(batch()).count == 0
    assert not table.exists()
    table.append(batch(*INITIAL_ROWS))
    initial_files = set(Path(warehouse.folder.path).rglob("*"))
    assert getattr(table, change)(batch()).count == 0
    assert set(Path(warehouse.folder.path).rglob("*")) == initial_files


@pytest.mark.parametrize(
    "spec",
    [UNPARTITIONED_SPEC, replace(DAY_PARTITIONED_SPEC, rows_move=True), BUCKETED_SPEC],
    ids=lambda spec: spec.name,
)
def test_random_load_sequence_matches_dict_model(warehouse, batch, spec):
    table, rng, expected = (
        warehouse[replace(spec, insert_only=("title",))],
        random.Random(spec.name),
        {},
    )
    for step in range(10):
        ids = rng.sample(range(6), rng.randrange(4))
        rows = {
            key: (
                key,
                rng.choice((MONDAY, TUESDAY)),
                rng.choice((None, str(step))),
                step,
            )
            for key in ids
        }
        if step % 5 == 4:
            table.reload(batch(*rows.values()))
            expected = rows or expected
        else:
            table.upsert(batch(*rows.values()))
            expected |= {
                key: (*row[:2], expected.get(key, row)[2], step)
                for key, row in rows.items()
            }
        assert collect_sorted_rows(table.read()) == sorted(expected.values())


@pytest.mark.parametrize("grain", ["day", "month"])
def test_replace_days_overwrites_only_given_date_range(spark, tmp_path, batch, grain):
    table = Warehouse(spark, str(tmp_path), grain)[DAY_PARTITIONED_SPEC]
    table.append(batch(*INITIAL_ROWS, (3, WEDNESDAY, "c", 3)))
    table.replace_days(batch((4, TUESDAY, "d", 4)), MONDAY, TUESDAY)
    assert collect_sorted_rows(table.read(), "id") == [(3,), (4,)]
    with pytest.raises(ValueError, match="before it begins"):
        table.replace_days(batch(), TUESDAY, MONDAY)


@pytest.mark.parametrize(
    "spec, other", [(DAY_PARTITIONED_SPEC, "month"), (BUCKETED_SPEC, "bucket_of_16")]
)
@pytest.mark.parametrize("change", ["append", "upsert"])
def test_rejects_partition_grain_change(spark, warehouse, batch, change, spec, other):
    warehouse[spec].append(batch(*INITIAL_ROWS))
    with pytest.raises(ValueError, match=f"isn't partitioned by {other}"):
        getattr(Warehouse(spark, warehouse.folder.path, "month")[spec], change)(
            batch(*INITIAL_ROWS)
        )
    assert collect_sorted_rows(warehouse[spec].read()) == INITIAL_ROWS


def test_bucket_count_is_bounded_for_sparse_ids(spark, tmp_path, batch):
    table = Warehouse(spark, str(tmp_path), "month")[BUCKETED_SPEC]
    batch_df = batch(*((i * 1_000_003, MONDAY, "a", 1) for i in range(-50, 50)))
    assert [table.insert_new(batch_df).count for _ in range(2)] == [100, 0]
    assert len(table.live_paths()) == 16


@parametrize_layouts
def test_compaction_preserves_rows_and_reduces_folder_count(warehouse, batch, spec):
    table = warehouse[spec]
    for row in (*INITIAL_ROWS, (3, TUESDAY, "c", 3)):
        table.append(batch(row))
    expected_rows = collect_sorted_rows(table.read())
    initial_folder_count = len(table.live_paths())
    table.compact()
    assert collect_sorted_rows(table.read()) == expected_rows
    assert len(table.live_paths()) < initial_folder_count


@parametrize_layouts
def test_interrupted_or_failed_load_is_not_visible_to_readers(warehouse, batch, spec):
    table = warehouse[spec]
    table.upsert(batch(*INITIAL_ROWS))
    with stop_before_landing(spec), pytest.raises(SimulatedCrash):
        table.upsert(batch((1, MONDAY, "lost", 0)))
    with pytest.raises(Exception, match="unreadable"):
        table.reload(
            batch(*INITIAL_ROWS).withColumn(
                "title", raise_error("unreadable").cast("string")
            )
        )
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    table.upsert(batch((2, TUESDAY, "next", 0)))
    assert collect_sorted_rows(table.read(), "title") == [("a",), ("next",)]


def test_grouped_tables_commit_atomically(warehouse, batch):
    first_table, second_table = (
        warehouse[replace(spec, group="pair")]
        for spec in (UNPARTITIONED_SPEC, DAY_PARTITIONED_SPEC)
    )
    with first_table.loads.begin() as load:
        first_table.append(batch(*INITIAL_ROWS), load)
        second_table.append(batch(INITIAL_ROWS[0]), load)
        assert not first_table.exists()
    assert (first_table.read().count(), second_table.read().count()) == (2, 1)


def test_concurrent_load_raises_conflict_instead_of_losing_rows(warehouse, batch):
    table = warehouse[UNPARTITIONED_SPEC]
    with pytest.raises(LoadConflict), table.loads.begin() as load:
        table.upsert(batch(INITIAL_ROWS[0]), load)
        table.upsert(batch(INITIAL_ROWS[1]))
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[1]]


def test_concurrent_load_raises_conflict_after_old_versions_expire(warehouse, batch):
    table = warehouse[UNPARTITIONED_SPEC]
    with pytest.raises(LoadConflict), table.loads.begin() as load:
        table.append(batch((3, MONDAY, "slow", 3)), load)
        for row in INITIAL_ROWS:
            table.append(batch(row))
        (expired_path,) = table.loads.superseded_versions()
        Path(expired_path).unlink()
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


@parametrize_layouts
def test_superseded_paths_lists_only_replaced_and_orphaned_folders(
    warehouse, batch, spec
):
    table = warehouse[spec]
    table.upsert(batch(*INITIAL_ROWS))
    initial_paths = set(table.live_paths())
    with stop_before_landing(spec), pytest.raises(SimulatedCrash):
        table.append(batch((3, TUESDAY, "lost", 3)))
    assert table.superseded_paths() == []

    table.upsert(batch((2, TUESDAY, "next", 0)))
    replaced_paths = initial_paths - set(table.live_paths())
    (orphaned_path,) = set(table.superseded_paths()) - replaced_paths
    assert len(replaced_paths) == 1
    assert replaced_paths < set(table.superseded_paths())
    assert collect_sorted_rows(
        warehouse.spark.read.parquet(orphaned_path), "title"
    ) == [("lost",)]


def test_table_read_does_not_list_folders(warehouse, batch):
    table = warehouse[DAY_PARTITIONED_SPEC]
    for row in INITIAL_ROWS:
        table.append(batch(row))
    with mock.patch.object(Folder, "names", side_effect=AssertionError):
        assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_read_snapshot_is_isolated_from_later_commits(warehouse, batch):
    table = warehouse[UNPARTITIONED_SPEC]
    table.reload(batch(*INITIAL_ROWS))
    snapshot_df = table.read()
    table.reload(batch(INITIAL_ROWS[0]))
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS


def test_price_history_round_trips_raw_lines(spark, warehouse):
    # Synthetic, deliberately corrupted lines.
    lines = [
        (-1, -7, ""),
        (2, 1, ';;"quoted'),
        (3, 1, " padded;ü📈 \r"),
        (10**15, 22, "1;2;3\n4;␛n;␛e␊;7"),
    ]
    assert collect_sorted_rows(warehouse.price_history.lines()) == []
    assert (
        warehouse.price_history.append(create_df(spark, "price_history", lines)).count
        == 4
    )
    assert collect_sorted_rows(warehouse.price_history.lines()) == lines
    warehouse.price_history.append(
        create_df(spark, "price_history", [(10**16, 22, "later")])
    )
    warehouse.price_history.files.compact()
    assert collect_sorted_rows(warehouse.price_history.lines()) == [
        *lines,
        (10**16, 22, "later"),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_uri


def test_staged_files_are_cleaned_up_on_exception(spark):
    with pytest.raises(SimulatedCrash), staged(
        spark.range(3, numPartitions=1)
    ) as staged_df:
        (file_path,) = (Path(urlparse(uri).path) for uri in staged_df.inputFiles())
        assert file_path.exists()
        raise SimulatedCrash
    assert not file_path.parent.exists()


def test_materialize_result_cleans_up_intermediate_tables(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(3)))
        intermediate_dfs.append(
            materialize_result(lambda: intermediate_dfs[0].filter("id > 0"))
        )
        return intermediate_dfs[1].filter("id > 1")

    assert collect_sorted_rows(materialize_result(build)) == [(2,)]
    assert not any(
        Path(urlparse(uri).path).exists()
        for df in intermediate_dfs
        for uri in df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
