"""Find connected components of similar documents within groups of any size, without materialising all pairs.

Each group is partitioned into blocks of bounded weight. Tasks compare the members of a tile (one or two blocks),
skip pairs that they have already connected, and return only the edges of a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from slabhouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_find,
)
from slabhouse.operators.joins import skew_join
from slabhouse.scratch import staged

# Takes the rows of one or more tiles and returns a vectorised similarity predicate over pairs of row indices.
Comparison = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_SAMPLED_ANCHORS = 4
_BYTES_AT_ONCE = 1 << 20


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `tile` into small tables without splitting any tile."""
    pending = []
    for batch in batches:
        chunk_size = max(1, len(batch) * _BYTES_AT_ONCE // max(1, batch.nbytes))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            tiles = chunk["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            if last_tile_start or (
                pending and pending[0]["tile"][0].as_py() != tiles[0]
            ):
                yield pa.Table.from_batches([*pending, chunk.slice(0, last_tile_start)])
                pending = []
            pending.append(chunk.slice(last_tile_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _compare_within_tiles(
    comparison: Comparison, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the subsequent targets in its tile, vectorised across all tiles in a table."""
    for table in _rebatch_by_tile(batches):
        tiles, is_probe, is_target = (
            table[name].to_numpy() for name in ("tile", "is_probe", "is_target")
        )
        doc_ids, nodes = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(doc_ids))
        is_similar = comparison(table)
        targets = np.flatnonzero(is_target)
        probes = np.searchsorted(tiles, tiles[targets])
        while (is_active := (probes < targets) & is_probe[probes]).any():
            probes = probes[is_active]
            targets = targets[is_active]
            is_disconnected = roots[nodes[probes]] != roots[nodes[targets]]
            left = probes[is_disconnected]
            right = targets[is_disconnected]
            is_match = is_similar(left, right)
            roots = union_find(roots, nodes[left[is_match]], nodes[right[is_match]])
            # Stop processing a tile once a probe is connected to every subsequent row.
            should_continue = (
                np.isin(probes, left[~is_match], kind="table") | ~is_target[probes]
            )
            probes = probes[should_continue] + 1
            targets = targets[should_continue]
        yield build_star_edges(doc_ids, roots)


def _find_similarity_edges(
    assignments: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    """Shuffle each document's payload to its `tiles` and return the edges of their spanning forests."""
    return (
        assignments.join(payloads, "doc_id")
        .select(
            explode("tiles").alias("tile"), "is_probe", "is_target", *payloads.columns
        )
        .repartition("tile")
        .sortWithinPartitions("tile", desc("is_probe"), "doc_id")
        .mapInArrow(partial(_compare_within_tiles, comparison), EDGE_SCHEMA)
    )


def _assign_tiles(
    members: DataFrame, tiles: Column, is_probe: bool, is_target: bool
) -> DataFrame:
    role_columns = lit(is_probe).alias("is_probe"), lit(is_target).alias("is_target")
    return members.select("doc_id", tiles.alias("tiles"), *role_columns)


def _hash_to_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_blocks_col))


def _block_range(start: Column, num_blocks_col: str) -> Column:
    return sequence(start, col(num_blocks_col) - 1)


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block. Replicate a few anchors to all of a group's blocks to link most duplicates early."""
    is_sampled = pmod(xxhash64("doc_id", "group"), col("size")) < _SAMPLED_ANCHORS
    is_anchor = is_sampled | (col("doc_id") == col("first"))
    blocks = when(is_anchor, _block_range(lit(0), "blocks")).otherwise(
        array(_hash_to_block("blocks"))
    )
    return _assign_tiles(
        members, transform(blocks, lambda block: xxhash64("group", block)), True, True
    )


def _flag_minor_components(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Return members of multi-component groups, flagging those outside the highest-weight component as `is_stray`."""
    roots = components.withColumnRenamed("node", "doc_id")
    members = members.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
    group_stats = (
        members.groupBy("group", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("main_root"),
            ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
                "stray_blocks"
            ),
        )
    )
    unresolved = skew_join(members, group_stats.filter("stray_blocks > 0"), ["group"])
    return unresolved.withColumn("is_stray", col("root") != col("main_root"))


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile to each pairing of a minor-component block with a block of the full group."""
    group_block = _hash_to_block("blocks")
    minor_block = _hash_to_block("stray_blocks")
    probe_tiles = transform(
        _block_range(lit(0), "blocks"),
        lambda block: xxhash64("group", minor_block, block),
    )
    probe_blocks = _block_range(
        when(col("is_stray"), minor_block).otherwise(0), "stray_blocks"
    )
    target_tiles = transform(
        probe_blocks, lambda probe_block: xxhash64("group", probe_block, group_block)
    )
    return _assign_tiles(members.filter("is_stray"), probe_tiles, True, False).union(
        _assign_tiles(members, target_tiles, False, True)
    )


def find_similarity_components(
    members: DataFrame, payloads: DataFrame, comparison: Comparison, block_weight: int
) -> DataFrame:
    """Return the `connected_components` of all similar pairs that share a group.

    `members` has `group`, `doc_id` and `weight`, the document's memory footprint in a task.
    `payloads` has one row per `doc_id`, with the columns that `comparison` reads.

    Every pair in a group is either compared or already connected, so the result matches an all-pairs comparison.
    A group of near-duplicates takes linear time. Only members of minor components are compared with the full group.
    """
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"),
        F.min("doc_id").alias("first"),
        ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    with staged(
        skew_join(members, group_stats.filter("size > 1"), ["group"])
    ) as members:
        components = connected_components(
            _find_similarity_edges(
                _assign_intra_block_tiles(members), payloads, comparison
            )
        )
        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.count():
            return components
        with staged(
            _flag_minor_components(multi_block_members, components, block_weight)
        ) as unresolved:
            if not unresolved.count():
                return components
            return connected_components(
                components.union(
                    _find_similarity_edges(
                        _assign_cross_block_tiles(unresolved), payloads, comparison
                    )
                )
            )
