"""Append to per-market price files at `<folder>/market_id=<id>/prices.csv`."""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slabhouse.folder import Folder, get_arrow_filesystem
from slabhouse.operators.joins import skew_join
from slabhouse.scratch import staged
from slabhouse.sources.price_files import extract_market_id

FILE_NAME = "prices.csv"


def _append_atomically(uri: str, expected_size: int, lines: Iterator[str]) -> None:
    """Append to a temporary copy and move it over the original, so readers and reruns never see a partial line.

    If the file size differs from `expected_size`, assume an earlier task attempt already appended and skip the write.
    """
    fs, path = get_arrow_filesystem(uri)
    if (fs.get_file_info(path).size or 0) != expected_size:
        return
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as temp_file:
        if expected_size:
            with fs.open_input_file(path) as existing_file:
                temp_file.upload(existing_file)
                if existing_file.read_at(1, expected_size - 1) != b"\n":
                    temp_file.write(b"\n")
        temp_file.writelines(f"{line}\n".encode() for line in lines)
    fs.move(temp_path, path)


def _append_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (market_id, size), lines in groupby(rows, itemgetter("market_id", "size")):
        _append_atomically(
            f"{folder}/market_id={market_id}/{FILE_NAME}",
            size or 0,
            map(itemgetter("raw_line"), lines),
        )
        yield pa.record_batch({"market_id": [market_id]})


def append_to_files(folder: Folder, lines: DataFrame) -> None:
    """Append (`line_no`, `market_id`, `raw_line`) rows to each market's file, ordered by line number.

    Spark's writers cannot append to existing files, so each task streams its markets' sorted lines through PyArrow.
    Appends are atomic per file. Concurrent runs must not write to the same folder.
    """
    reader = lines.sparkSession.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=FILE_NAME
    )
    file_sizes = reader.load(folder.make().path).select(
        extract_market_id(col("path")), col("length").alias("size")
    )
    # Stage the input: it may derive from the files being modified, so a task retry must not recompute it.
    with staged(skew_join(lines, file_sizes, ["market_id"], "left")) as lines:
        sorted_lines = lines.repartition("market_id").sortWithinPartitions(
            "market_id", "line_no"
        )
        sorted_lines.mapInArrow(
            partial(_append_batches, folder.uri), "market_id bigint"
        ).count()
