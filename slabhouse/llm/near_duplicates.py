"""Near-duplicate document detection and removal using b-bit MinHash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, least, lit

from slabhouse.llm.minhash import SKETCH_SCHEMA, MinHash
from slabhouse.llm.rows import broadcast_if_small, deduplicate_by_id, exclude_ids
from slabhouse.llm.tiles import find_similarity_components
from slabhouse.operators.joins import skew_join
from slabhouse.scratch import materialize, materialize_result, staged

# Number of shingles that count as one document when sizing a block.
_SHINGLES_PER_WEIGHT_UNIT = 256


def _find_candidate_groups(
    sketches: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return `(doc_id, group)` for connected components of documents with a shared LSH band and similar signatures."""
    buckets = sketches.select(
        explode("bands").alias("group"), "doc_id", lit(1).alias("weight")
    )
    edges = find_similarity_components(
        buckets, sketches.select("doc_id", "signature"), minhash.by_estimate, block_size
    )
    return edges.union(edges.select("root", "root").distinct()).toDF("doc_id", "group")


def _verify_candidates(
    groups: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_size: int,
) -> DataFrame:
    """Return the connected components of verified similar pairs. Only the texts in `groups` are shuffled."""
    texts = texts.join(broadcast_if_small(groups), "doc_id")
    with staged(
        texts.join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id")
    ) as candidates:
        block_weight = block_size * _SHINGLES_PER_WEIGHT_UNIT
        weight = least(
            greatest("n_shingles", lit(_SHINGLES_PER_WEIGHT_UNIT)), lit(block_weight)
        )
        members = candidates.select("group", "doc_id", weight.alias("weight"))
        payloads = candidates.select("doc_id", "signature", "text")
        return find_similarity_components(
            members, payloads, minhash.by_full_sets, block_weight
        )


def _assign_components(docs: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    sketches = materialize(texts.mapInArrow(minhash.sketch, SKETCH_SCHEMA))
    canonical_ids = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"))
    )
    distinct_sketches = sketches.join(
        broadcast_if_small(canonical_ids.select(col("node").alias("doc_id"))), "doc_id"
    )
    groups = materialize(_find_candidate_groups(distinct_sketches, minhash, block_size))
    roots = canonical_ids.join(
        _verify_candidates(groups, sketches, texts, minhash, block_size), "node", "left"
    )
    return (
        skew_join(sketches, roots, ["digest"], "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("root", "node", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("component_id") == col("doc_id"))
    )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1024
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest ID in a connected component of similar documents. `kept` is true only for that ID.

    1. Sketch all texts in one scan and deduplicate identical shingle sets, keeping the smallest ID.
    2. Bucket candidates by LSH band key and estimate their similarity with popcounts on the packed signatures.
    3. Fetch each candidate group's texts once and verify its pairs against the full shingle sets.

    Each task holds about two blocks of `block_size` documents, regardless of bucket or duplicate group size.
    In a large group, a candidate that has no verified match is compared with every other member, tile by tile.

    A null or blank text has no shingles and forms its own component. Rows with a null `doc_id` are dropped,
    and the rest are deduplicated by `doc_id` (see `deduplicate_by_id`). Other columns are ignored.
    """
    return materialize_result(
        lambda: _assign_components(
            deduplicate_by_id(docs.select("doc_id", "text")), minhash, block_size
        )
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 1024
) -> DataFrame:
    """Return one row, with all input columns, for each document that `find_near_duplicate_groups` marks as `kept`."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        materialize_result(
            lambda: _assign_components(docs, minhash, block_size)
        ).filter("NOT kept"),
    )
