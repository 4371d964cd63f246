"""Weakly supervised text quality classifier: a linear model on hashed features that needs no labelled data."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    lit,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slabhouse.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    fit_label_model,
    get_text_shape,
    apply_labellers,
)
from slabhouse.scratch import staged

_EXAMPLE_SCHEMA = StructType().add("features", VectorUDT()).add("good", "double")
# 2^64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words indicate topic and language more than quality, so they get less weight than structural features.
_WORD_WEIGHT = 0.1
_NEGLIGIBLE_WEIGHT = 1e-4


def extract_hashed_features(text: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse features for a non-blank text: square roots of the frequencies in 2^`bits` hash buckets.

    The features cover words, text shape trigrams, and a log2-binned histogram of word bigram counts.
    """
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    shapes = (
        np.ndarray(len(text), "<u4", b" " + get_text_shape(text) + b"  ", strides=(1,))
        & 0xFFFFFF
    )
    _, bigram_counts = np.unique(
        words * _HASH_MULTIPLIER + np.roll(words, 1), return_counts=True
    )
    bigram_histogram = np.bincount(
        np.log2(bigram_counts).astype(int).clip(max=4), bigram_counts
    )
    word_keys, word_counts = np.unique(words, return_counts=True)
    shape_keys, shape_counts = np.unique(shapes, return_counts=True)
    keys = np.concatenate(
        [word_keys, shape_keys, np.arange(len(bigram_histogram), dtype=np.uint64)]
    )
    frequencies = [
        _WORD_WEIGHT * word_counts / len(words),
        shape_counts / len(shapes),
        bigram_histogram / len(words),
    ]
    buckets, bucket_indices = np.unique(
        (keys * _HASH_MULTIPLIER) >> (64 - bits), return_inverse=True
    )
    return buckets.astype(np.int32), np.sqrt(
        np.bincount(bucket_indices, np.concatenate(frequencies))
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression scorer with one weight per hash bucket, and the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def _score(self, text: bytes | None) -> float:
        if not text or text.isspace():
            return 0.0
        buckets, values = extract_hashed_features(
            text, len(self.weights).bit_length() - 1
        )
        return float(
            np.exp(-np.logaddexp(0, -self.intercept - self.weights[buckets] @ values))
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is high quality. Null or blank text scores 0."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._score(raw_text.as_py()) for raw_text in texts], pa.float64()
            )

        return quality_score(text.cast("binary"))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, `score` and a `keep` flag per row. Rows are scored independently, on their text only."""
        scored = docs.select("doc_id", self.score(col("text")).alias("score"))
        return scored.withColumn("keep", col("score") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `classify` flags as `keep`, preserving all columns."""
        return docs.where(self.score(col("text")) >= threshold)


def _label_batches(
    labellers: Sequence[Labeller], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [
            apply_labellers(raw_text.as_py(), labellers) for raw_text in batch["text"]
        ]
        yield pa.record_batch(
            {"hash": batch["hash"], "votes": pa.array(votes, pa.list_(pa.int8()))}
        )


def _build_training_examples(
    labellers: Sequence[Labeller],
    labels: LabelModel,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_example(text: bytes) -> dict:
        buckets, values = extract_hashed_features(text, bits)
        sparse_vector = {
            "type": 0,
            "size": 2**bits,
            "indices": buckets,
            "values": values,
        }
        return {
            "features": sparse_vector,
            "good": labels.posterior(np.array(apply_labellers(text, labellers))),
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [build_example(text.as_py()) for text in batch["text"]],
            to_arrow_schema(_EXAMPLE_SCHEMA),
        )


def _fit_scorer(examples: DataFrame, bits: int) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels. Each text with votes appears in both classes, weighted by posterior."""
    posterior = col("good")
    labelled = examples.where(F.abs(posterior - 0.5) > _NEGLIGIBLE_WEIGHT)
    weighted = labelled.select(
        "features", posexplode(array(1 - posterior, posterior)).alias("label", "weight")
    )
    with staged(weighted.where(col("weight") > _NEGLIGIBLE_WEIGHT)) as weighted:
        classes = weighted.agg(collect_set("label")).first()[0]
        if len(classes) < 2:
            return np.zeros(2**bits), -np.inf if classes == [0] else np.inf
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
            tol=1e-4,
        )
        model = estimator.fit(
            weighted.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
        )
    return model.coefficients.toArray(), model.intercept


def _find_sample_hash_cutoff(
    hashes: DataFrame, total_count: int, sample_size: int
) -> int | None:
    """Return the max of the `sample_size` lowest hashes. Hashes are uniform, so only about twice as many are sorted."""
    upper_bound = (
        min(2**64 * (2 * sample_size + 100) // max(total_count, 1), 2**64 - 1) - 2**63
    )
    lowest_hashes = (
        hashes.where(col("hash") <= upper_bound).orderBy("hash").limit(sample_size)
    )
    return lowest_hashes.agg(F.max("hash")).first()[0]


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_size: int = 20_000,
    bits: int = 16,
) -> QualityModel:
    """Train a quality classifier using only the `text` column of a corpus.

    The labellers vote on every text. Expectation-maximisation estimates their accuracies from the counts of the
    vote patterns, of which there are at most 3^n for n labellers. The resulting posteriors label the
    `sample_size` texts with the lowest hashes, on which Spark ML fits a scorer with 2^`bits` weights.

    Texts are deduplicated so that repeats can't bias the model. Null and blank texts are ignored.
    If all texts are high quality, or the corpus is empty, the model accepts every non-blank text.
    """
    texts = docs.select(xxhash64("text").alias("hash"), col("text").cast("binary"))
    texts = texts.where(col("text").cast("string").rlike(r"\S"))
    with staged(
        texts.mapInArrow(
            partial(_label_batches, labellers), "hash long, votes array<tinyint>"
        ).distinct()
    ) as votes:
        patterns = sorted(votes.groupBy("votes").count().collect())
        counts = [count for _, count in patterns]
        hash_cutoff = _find_sample_hash_cutoff(votes, sum(counts), sample_size)
    vote_matrix = np.array([pattern for pattern, _ in patterns], np.int8).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(vote_matrix, np.array(counts, float))
    sample = texts.where(col("hash") <= lit(hash_cutoff)).select("text").distinct()
    examples = sample.mapInArrow(
        partial(_build_training_examples, labellers, label_model, bits), _EXAMPLE_SCHEMA
    )
    return QualityModel(label_model, *_fit_scorer(examples, bits))
