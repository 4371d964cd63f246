"""Connected components of a graph given as an edge list of `(node, root)` long ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, least

from slabhouse.operators.joins import skew_join
from slabhouse.scratch import materialize, staged

EDGE_SCHEMA = "node long, root long"


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the `(left, right)` pairs and return the smallest member of each element's set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root."""
    is_child = roots != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_child], "root": ids[roots[is_child]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs that have the same connected components."""
    if edge_arrays := [
        np.stack([batch["node"], batch["root"]], axis=1) for batch in batches
    ]:
        ids, indices = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        yield build_star_edges(
            ids, union_find(np.arange(len(ids)), indices[::2], indices[1::2])
        )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.select("node").union(edges.select("root").distinct())
    return endpoints.groupBy("node").count().filter("count > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("root"), "node").alias("lowest")
    )
    return skew_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("root", "node")))
    return (
        symmetric_edges.filter("root > node")
        .select("root", "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    rewired_edges = _with_min_neighbour(edges).select(
        explode(array("node", "root")), "lowest"
    )
    return rewired_edges.toDF("node", "root").filter("node != root").distinct()


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` to the minimum id (`root`) in its connected component.

    Edges are repartitioned evenly and contracted within each partition. Alternating large-star and small-star steps
    (Kiveris et al., 2014) then merge stars across partitions, in a number of iterations logarithmic in component size.
    No step needs a whole component or all of a node's neighbours in one task.
    """
    edges = edges.distinct()
    while True:
        with staged(edges) as staged_edges:
            num_partitions = staged_edges.count() // links_per_task + 1
            stars = materialize(
                staged_edges.repartition(num_partitions)
                .mapInArrow(_contract_edges, EDGE_SCHEMA)
                .distinct()
            )
        if num_partitions == 1 or _are_disjoint_stars(stars):
            return stars
        edges = _small_star(_large_star(stars))
