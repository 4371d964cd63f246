"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

An inner product is the sum of partial scores over slices of the dimensions. Each shard holds one slice
of one block of vectors and scores one block of queries against it, so it only computes partial scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

from slabhouse.llm.rows import deduplicate_by_id
from slabhouse.operators.joins import skew_join
from slabhouse.scratch import materialize, staged

_PAIR_KEY = ["query_id", "vec_id"]
_MAX_SCORES_PER_BATCH = 1 << 21
# More candidates cost more lookups, but raise the cutoff and prune many more partial scores.
_CANDIDATES_PER_RESULT = 12

# Maps (partial scores, queries, vector ids) to a boolean mask of the scores a shard emits.
_Selector = Callable[[np.ndarray, pa.Table, np.ndarray], np.ndarray]


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize each component to `floor(scale * x)`. Null if the vector or any component is null or not finite."""
    components = embedding.cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return float64, which enables BLAS, if it represents every sum exactly. Otherwise use Python integers."""
    query_max_abs, vector_max_abs = (
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (queries, vectors)
    )
    return (
        np.float64
        if query_max_abs * vector_max_abs * queries.shape[1] < 2**53
        else object
    )


def _score_shard(
    queries: pa.Table, vectors: pa.Table, width: int, selector: _Selector
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's selected partial scores. Vectors are sorted by id, and self-matches score lowest."""
    vectors = vectors.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    left = _to_matrix(queries["vector"], width)
    right = _to_matrix(vectors["vector"], width)
    dtype = _choose_exact_dtype(left, right)
    left = left.astype(dtype)
    right = right.astype(dtype).T
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(vec_ids))
    for start in range(0, len(query_ids), batch_size):
        scores = (left[start : start + batch_size] @ right).astype(np.int64)
        is_self_match = query_ids[start : start + batch_size, None] == vec_ids
        scores[is_self_match] = np.iinfo(np.int64).min
        rows, columns = np.nonzero(
            selector(scores, queries.slice(start, batch_size), vec_ids) & ~is_self_match
        )
        yield pa.record_batch(
            [query_ids[start + rows], vec_ids[columns], scores[rows, columns]],
            [*_PAIR_KEY, "score"],
        )


def _make_top_k_selector(k: int) -> _Selector:
    def select(
        scores: np.ndarray, _queries: pa.Table, _vec_ids: np.ndarray
    ) -> np.ndarray:
        kth_index = max(0, scores.shape[1] - k)
        kth_score = np.partition(scores, kth_index, axis=1)[:, [kth_index]]
        mask = scores >= kth_score
        for row in np.flatnonzero(mask.sum(axis=1) > k):
            excess_ties = mask[row].sum() - k
            mask[row, np.flatnonzero(scores[row] == kth_score[row])[-excess_ties:]] = (
                False
            )
        return mask

    return select


def _make_cutoff_selector(slices: int) -> _Selector:
    def select(
        scores: np.ndarray, queries: pa.Table, vec_ids: np.ndarray
    ) -> np.ndarray:
        cutoff, cutoff_id = (
            queries[name].to_numpy()[:, None] for name in ("cutoff", "cutoff_id")
        )
        # A larger id loses a tie, so it must exceed the cutoff. This avoids emitting large numbers of tied scores.
        tie_threshold, win_threshold = (
            -(-total // slices) for total in (cutoff, cutoff + 1)
        )
        return (scores >= win_threshold) | (
            (scores >= tie_threshold) & (vec_ids <= cutoff_id)
        )

    return select


@dataclass(frozen=True)
class _VectorShards:
    vectors: DataFrame
    slices: int
    width: int
    vector_blocks: int
    query_blocks: int

    def _deal(self, df: DataFrame, key: str) -> DataFrame:
        """Slice each vector, hash it to a block by `key`, and replicate it for every block of the other side."""
        df = df.withColumn("slice", explode(sequence(lit(0), lit(self.slices - 1))))
        df = df.withColumn(
            "vector", F.slice("vector", col("slice") * self.width + 1, self.width)
        )
        for id_col, num_blocks in (
            ("vec_id", self.vector_blocks),
            ("query_id", self.query_blocks),
        ):
            all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
            df = df.withColumn(
                f"{id_col}_block",
                pmod(F.hash(key), lit(num_blocks)) if id_col == key else all_blocks,
            )
        return df

    def ask(self, queries: DataFrame, selector: _Selector) -> DataFrame:
        """Return the selected partial scores from all shards as `query_id`, `vec_id` and `score`."""
        width = self.width
        shard_key = ["slice", "vec_id_block", "query_id_block"]
        schema = pa.schema([(name, pa.int64()) for name in (*_PAIR_KEY, "score")])

        def score_cogroup(query_block: pa.Table, vec_block: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                (
                    _score_shard(query_block, vec_block, width, selector)
                    if query_block and vec_block
                    else []
                ),
                schema,
            )

        # Shards are small but compute-heavy, so adaptive query execution must not coalesce the partitions.
        num_shards = self.slices * self.vector_blocks * self.query_blocks
        query_groups = (
            self._deal(queries, "query_id")
            .repartition(num_shards, *shard_key)
            .groupBy(*shard_key)
        )
        vector_groups = (
            self._deal(self.vectors, "vec_id")
            .repartition(num_shards, *shard_key)
            .groupBy(*shard_key)
        )
        return query_groups.cogroup(vector_groups).applyInArrow(
            score_cogroup, "query_id long, vec_id long, score long"
        )

    def resolve(self, pairs: DataFrame, queries: DataFrame) -> DataFrame:
        """Compute the full inner product of each pair as `score`."""
        pairs = pairs.select(*_PAIR_KEY).join(
            queries.withColumnRenamed("vector", "query"), "query_id"
        )
        products = zip_with("query", "vector", lambda x, y: coalesce(x * y, lit(0)))
        score = aggregate(
            products, lit(0).cast("long"), lambda acc, product: acc + product
        )
        return skew_join(pairs, self.vectors, ["vec_id"]).select(
            *_PAIR_KEY, score.alias("score")
        )


def _keep_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _compute_cutoffs(scored: DataFrame, k: int) -> DataFrame:
    """Return the score and id of each query's k-th best vector so far, a lower bound for its final results."""
    cutoff_aggs = F.min("score").alias("cutoff"), max_by("vec_id", "rank").alias(
        "cutoff_id"
    )
    return _keep_top_k(scored, k).groupBy("query_id").agg(*cutoff_aggs)


def _clean_vectors(df: DataFrame, key: str) -> DataFrame:
    df = df.select(col(key).cast("long"), col("vector").cast("array<long>"))
    return deduplicate_by_id(df, key).filter(
        forall("vector", lambda component: component.isNotNull())
    )


def _run_three_phase_top_k(
    shards: _VectorShards, queries: DataFrame, k: int
) -> DataFrame:
    candidates = _keep_top_k(
        shards.ask(queries, _make_top_k_selector(k)),
        k * shards.slices * _CANDIDATES_PER_RESULT,
    ).select(*_PAIR_KEY)
    with staged(
        _keep_top_k(shards.resolve(candidates.distinct(), queries), k).drop("rank")
    ) as initial_top_k:
        cutoffs = _compute_cutoffs(initial_top_k, k)
        partial_scores = shards.ask(
            queries.join(cutoffs, "query_id"), _make_cutoff_selector(shards.slices)
        )
        partial_sums = partial_scores.groupBy(*_PAIR_KEY).agg(
            F.sum("score").alias("score"), (shards.slices - count("*")).alias("silent")
        )
        with staged(
            partial_sums.join(initial_top_k, _PAIR_KEY, "left_anti")
        ) as partial_sums:
            fully_scored = initial_top_k.unionByName(
                partial_sums.filter("silent = 0").drop("silent")
            )
            slice_thresholds = cutoffs.select(
                "query_id", expr(f"cutoff div {shards.slices}").alias("share")
            )
            bounds = _compute_cutoffs(fully_scored, k).join(
                slice_thresholds, "query_id"
            )
            unresolved = partial_sums.join(bounds, "query_id").filter(
                "silent > 0 AND score + silent * share >= cutoff"
            )
            return materialize(
                _keep_top_k(
                    fully_scored.unionByName(shards.resolve(unresolved, queries)), k
                )
            )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    slices: int = 2,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, `rank` (1-based), `vec_id` and `score`.

    `queries` has `query_id` and `vectors` has `vec_id`. Both have an integer array `vector`, e.g. from `quantize`.
    A query never matches the vector with the same id. Ties go to the smaller `vec_id`.

    1. Each shard emits its top `k` partial scores. The best candidates are fully scored, and the k-th highest
       score becomes the cutoff, a lower bound for every result.
    2. The cutoff is sent to all shards. Every result scores at least `cutoff / slices` in some slice,
       so shards emit only the partial scores that reach this per-slice threshold.
    3. Vectors emitted for all slices raise the cutoff. The rest are fully scored only if their upper bound,
       which substitutes the per-slice threshold for each missing slice, reaches the new cutoff.

    Queries and vectors are compared in blocks of about `block_rows` rows. Scores must fit in 64 bits. Shorter vectors
    are zero-padded. Rows with a null id, vector or component are dropped, and rows are deduplicated by id.
    A query has fewer than `k` rows only if there are fewer candidates. Other columns are ignored.
    """
    # Only the first k of a set of identical vectors can be results. Keep one more in case the query is among them.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = (
        _clean_vectors(vectors, "vec_id")
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    with staged(candidates) as vectors, staged(
        _clean_vectors(queries, "query_id")
    ) as queries:
        num_vectors, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
        width = ceil((dimensions or 1) / slices)
        shards = _VectorShards(
            vectors,
            slices,
            width,
            num_vectors // block_rows + 1,
            queries.count() // block_rows + 1,
        )
        return _run_three_phase_top_k(shards, queries, k)
