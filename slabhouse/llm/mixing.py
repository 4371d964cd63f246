"""Weighted mixing of corpus sources into shards that are each a representative sample of the mix."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from slabhouse.llm.rows import deduplicate_by_id
from slabhouse.llm.shard_tree import SCHEDULE_SCHEMA, ShardTree
from slabhouse.operators.ordered import with_running_total
from slabhouse.scratch import materialize

# A mapping of source to weight (missing sources default to 0), or a function from the sorted sources to their weights.
Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Iterable[float]]

MAX_SOURCES = 100_000
_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def allocate_budget(
    budget: Fraction, weights: Sequence[Fraction], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate a budget by weight, capped at `limits`. Any excess is redistributed to entries with spare capacity."""
    allocations = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: limits[i] / weights[i]):
        allocations[i] = min(limits[i], budget * weights[i] / remaining_weight)
        budget = budget - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    words_with_leading_space = split(
        text, f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"
    )
    return array_join(F.slice(words_with_leading_space, 1, num_words.cast("int")), "")


def sort_for_training(df: DataFrame) -> DataFrame:
    """Repartition by shard and sort each shard's rows into training order."""
    return df.repartition("shard").sortWithinPartitions("shard", "slot", "offset")


@dataclass(frozen=True)
class Mix:
    """A data mix plan. `placements` has one row per occurrence of a document in the mix.

    Its columns are `doc_id`, `epoch` (number of earlier occurrences), `words` (number of words sampled), `shard`,
    and `slot` and `offset`, the sort keys within a shard.
    """

    docs: DataFrame
    sizes: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return sampling statistics for each document.

        The columns are `doc_id`, `size`, the source's `source_size` and `target`, `taken` (words sampled) and `source`.
        """
        sampled_words = self.placements.groupBy("doc_id").agg(
            F.sum("words").alias("taken")
        )
        joined = self.sizes.join(sampled_words, "doc_id", "left").fillna({"taken": 0})
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def shards(self) -> DataFrame:
        """Join placements to their documents, in training order. Write the result with `partitionBy("shard")`.

        Placement columns overwrite document columns of the same name.
        """
        placement_cols = [name for name in self.placements.columns if name != "doc_id"]
        docs = self.docs.drop(*placement_cols)
        placements_with_size = self.placements.join(
            self.sizes.select("doc_id", "size"), "doc_id"
        )
        df = docs.select("doc_id", struct("*").alias("doc")).join(
            placements_with_size, "doc_id"
        )
        text = col("doc.text")
        text = when(
            col("words") < col("size"), _truncate_to_words(text, col("words"))
        ).otherwise(text)
        return sort_for_training(
            df.withColumn("doc", col("doc").withField("text", text)).select(
                "doc.*", *placement_cols
            )
        )


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, fraction: float, max_repeats: float
) -> pa.Table:
    """Compute each source's index, word count, document count and target word count."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh up to {MAX_SOURCES} sources. Group them more coarsely."
        )
    names = sources["source"].to_pylist()
    source_sizes = sources["source_size"].to_pylist()
    raw_weights = (
        weights(names)
        if callable(weights)
        else (weights.get(name, 0) for name in names)
    )
    exact_weights = [Fraction(weight) for _, weight in zip(names, raw_weights)]
    if len(exact_weights) < len(names) or any(weight < 0 for weight in exact_weights):
        raise ValueError("Every source needs a weight of 0 or more.")
    limits = [Fraction(max_repeats) * size for size in source_sizes]
    targets = allocate_budget(
        Fraction(fraction) * sum(source_sizes), exact_weights, limits
    )
    return (
        sources.append_column("source_no", pa.array(range(len(names)), pa.int64()))
        .append_column("target", pa.array(map(float, targets), pa.float64()))
        .append_column("quota", pa.array(map(round, targets), pa.int64()))
    )


def _sample_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Sample each source's documents in random order, cycling until its quota is met, and assign them to blocks."""
    # Hash a source's n documents into about sqrt(n) buckets to balance rows per task against the number of subtotals.
    bucket = pmod(xxhash64(lit(seed), "doc_id"), F.ceil(sqrt("documents")))
    ranked = sizes.filter("size > 0").withColumn(
        "rank", struct(xxhash64("doc_id", lit(seed)), "doc_id")
    )
    running_totals = with_running_total(
        ranked.drop("source"), ["source_no"], "rank", bucket, col("size"), "until"
    )
    return (
        running_totals.withColumn("start", col("until") - col("size"))
        .filter("start < quota")
        .withColumn(
            "epoch",
            explode(sequence(lit(0), expr("(quota - start - 1) div source_size"))),
        )
        .withColumn("start", col("start") + col("epoch") * col("source_size"))
        .select(
            "doc_id",
            "source_no",
            "epoch",
            least("size", col("quota") - col("start")).alias("words"),
            expr(f"start div {block_words}").alias("block"),
            (col("start") % block_words).alias("offset"),
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_repeats: float = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `fraction` times the corpus word count, sampling each `source` according to its weight.

    Each source is capped at `max_repeats` epochs, and any shortfall is redistributed to the other sources by weight.
    Word count targets are met exactly: only the document that reaches a source's target may be truncated.

    Each source is divided into blocks of `block_words` words, and a document is assigned to the block it starts in.
    A `ShardTree` distributes the exact per-source block quotas across shards of about `shard_blocks` blocks.
    Planning shuffles only IDs and sizes. The result is deterministic for a given `seed` and input, regardless of
    partitioning.

    Sources are sorted by code point, with nulls last. Null or blank texts have size 0 and are never sampled.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    word_count = coalesce(
        regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)
    ).cast("long")
    sizes = materialize(
        docs.select("doc_id", col("source").cast("string"), word_count.alias("size"))
    )
    sources = _compute_source_targets(sizes, weights, fraction, max_repeats)
    source_lookup = broadcast(
        spark.createDataFrame(sources).withColumnRenamed("source", "name")
    )
    sizes = sizes.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )

    block_quotas = tuple(
        -(-word_quota // block_words) for word_quota in sources["quota"].to_pylist()
    )
    tree = ShardTree(block_quotas, ceil(sum(block_quotas) / shard_blocks), seed)
    schedule = spark.range(tree.shards).mapInArrow(tree.schedule, SCHEDULE_SCHEMA)
    # Force a sort-merge join. Spark estimates the schedule's size from the small input range and would broadcast it.
    placements = _sample_into_blocks(sizes, block_words, seed).join(
        schedule.hint("merge"), ["source_no", "block"]
    )
    return Mix(
        docs,
        sizes,
        materialize(
            placements.select("doc_id", "epoch", "words", "shard", "slot", "offset")
        ),
    )
