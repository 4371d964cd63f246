"""Find document boundaries in flat, unindexed token files by scanning for separator tokens."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    size,
)

from slabhouse.folder import get_arrow_filesystem
from slabhouse.operators.ordered import with_running_total, with_lag
from slabhouse.scratch import materialize

_DOCUMENT_ENDS_SCHEMA = "file string, block long, ends array<long>, file_tokens long"
_BLOCKS_PER_TASK = 16
_BLOCKS_PER_SUBTOTAL = 4096


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the token files in a folder as `file` (URI) and `bytes`, without reading their contents."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files.select(
        col("_metadata.file_path").alias("file"), col("length").alias("bytes")
    )


def _scan(
    separator: int,
    token: np.dtype,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read each block and yield its document end offsets. EOF also ends an unterminated document."""
    for batch in batches:
        for row in batch.to_pylist():
            offset = row["block"] * block_tokens
            count = min(block_tokens, row["file_tokens"] - offset)
            filesystem, path = get_arrow_filesystem(row["file"])
            with filesystem.open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(count * token.itemsize, offset * token.itemsize),
                    token,
                    count,
                )
            ends = offset + np.flatnonzero(tokens == separator)
            if offset + count == row["file_tokens"] and tokens[-1] != separator:
                ends = np.append(ends, row["file_tokens"])
            if len(ends):
                columns = [[row["file"]], [row["block"]], [ends], [row["file_tokens"]]]
                yield pa.record_batch(columns, ["file", "block", "ends", "file_tokens"])


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Return each block's count of earlier documents in its file (`before`) and their last end (`previous_end`)."""
    summaries = blocks.select(
        "file",
        "block",
        size("ends").alias("found"),
        array_max("ends").alias("last_end"),
    )
    window_args = (["file"], "block", floor(col("block") / _BLOCKS_PER_SUBTOTAL))
    running_totals = with_running_total(summaries, *window_args, col("found"), "until")
    lagged = with_lag(running_totals, *window_args, col("last_end"), "previous_end")
    return lagged.select(
        "file", "block", (col("until") - col("found")).alias("before"), "previous_end"
    )


def count_tokens(
    files: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 22
) -> DataFrame:
    """Return `file`, zero-based `doc_no`, `start`, `n_tokens` and `terminated` for each document in `files`.

    `files` is the output of `list_token_files`. Each file is a raw array of token ids of NumPy type `dtype`, with
    `separator` after each document. `start` is the token offset within the file, so the result also serves as an
    index. `n_tokens` excludes separators.

    Tasks scan blocks of `block_tokens` independently, so neither a file nor a document has to fit in one task.
    A prefix scan over per-block summaries then gives the number and start offset of each block's first document.
    No tokens are shuffled. The files must be on a filesystem that PyArrow can open, such as HDFS or S3.

    Consecutive separators produce a document with 0 tokens. Tokens after a file's last separator form a document
    that is not `terminated`. A trailing partial token is ignored. Empty files yield no documents, repeated files
    are deduplicated, and rows with a null file or size are skipped. Other columns are ignored.
    """
    token_dtype = np.dtype(dtype)
    file_sizes = (
        files.filter(col("file").isNotNull())
        .groupBy("file")
        .agg(F.max("bytes").alias("bytes"))
    )
    file_sizes = file_sizes.select(
        "file", expr(f"bytes div {token_dtype.itemsize}").alias("file_tokens")
    ).filter("file_tokens > 0")
    block_ids = sequence(lit(0), expr(f"(file_tokens - 1) div {block_tokens}"))
    blocks = materialize(file_sizes.withColumn("block", explode(block_ids)))
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        blocks.count() // _BLOCKS_PER_TASK,
    )
    blocks = materialize(
        blocks.repartition(num_partitions).mapInArrow(
            partial(_scan, separator, token_dtype, block_tokens), _DOCUMENT_ENDS_SCHEMA
        )
    )

    previous_ends = array_prepend("ends", coalesce("previous_end", lit(-1)))
    spans = arrays_zip(
        F.slice(previous_ends, 1, size("ends")).alias("after"), col("ends").alias("end")
    )
    return (
        blocks.join(_prefix_scan(blocks), ["file", "block"])
        .select(
            "file", "file_tokens", "before", posexplode(spans).alias("place", "span")
        )
        .select(
            "file",
            (col("before") + col("place")).alias("doc_no"),
            (col("span.after") + 1).alias("start"),
            (col("span.end") - col("span.after") - 1).alias("n_tokens"),
            (col("span.end") < col("file_tokens")).alias("terminated"),
        )
    )
