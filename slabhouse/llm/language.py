"""Language identification: predict the language whose PPM model encodes a text in the fewest bits."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    try_divide,
    when,
)

from slabhouse.llm.ppm import MAX_ORDER, ContextTree, iter_ngram_batches
from slabhouse.operators.joins import skew_join
from slabhouse.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000


def _count_ngrams_by_language(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams per language in each `(lang, text)` batch."""
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            partial_counts = [
                pc.value_counts(ngrams)
                for _, _, ngrams in iter_ngram_batches(texts, order)
            ]
            if partial_counts:
                partial_counts = pa.Table.from_struct_array(
                    pa.chunked_array(partial_counts)
                )
                totals = partial_counts.group_by("values", use_threads=False).aggregate(
                    [("counts", "sum")]
                )
                columns = {
                    "lang": pa.repeat(language, len(totals)),
                    "gram": totals["values"],
                    "seen": totals["counts_sum"],
                }
                yield from pa.table(columns).to_batches()


def _count_ngrams_by_row(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences (`times`) of each highest-order n-gram per text chunk in `(row, text)` batches."""
    for batch in batches:
        for text_indices, offsets, ngrams in iter_ngram_batches(
            batch["text"].to_pylist(), order
        ):
            row_ids = np.repeat(
                batch["row"].to_numpy()[text_indices],
                np.diff(offsets, append=len(ngrams)),
            )
            grouped = pa.table({"row": row_ids, "gram": ngrams}).group_by(
                ["row", "gram"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "times"}
            ).to_batches()


def _build_context_trees(counts: pa.Table) -> dict[str, ContextTree]:
    counts_pdf = counts.to_pandas(strings_to_categorical=True).sort_values("gram")
    by_language = dict(iter(counts_pdf.groupby("lang", observed=True)))
    return {
        lang: ContextTree(*by_language[lang][["gram", "seen"]].to_numpy().T)
        for lang in sorted(by_language)
    }


def _to_list_array(
    matrix: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)


def _encode_if_has_letters(text: Column) -> Column:
    return when(text.rlike(r"\p{L}"), text.cast("binary"))


def _select_best_language(
    scored_docs: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Select the language with the shortest code length for each row. `lengths` has one entry per language."""
    min_bits = col("bits")
    best_language = get(
        lit(list(languages)).cast("array<string>"),
        array_position("lengths", min_bits).cast("int") - 1,
    )
    normaliser = aggregate(
        "lengths", lit(0.0), lambda acc, length: acc + F.pow(2.0, min_bits - length)
    )
    return scored_docs.withColumn("bits", array_min("lengths")).select(
        "doc_id",
        coalesce(best_language, lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(try_divide(lit(1.0), normaliser), lit(0.0)).alias("score"),
        "bits",
    )


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language. All trees are sent to every task to avoid a shuffle."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Return a text-by-language matrix of code lengths in bits, looking up each distinct n-gram once per batch."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_indices, offsets, ngrams in iter_ngram_batches(texts, self.order):
            encoded = pc.dictionary_encode(ngrams)
            distinct_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_index, tree in enumerate(self.trees.values()):
                chunk_bits = np.add.reduceat(
                    tree.bits(distinct_ngrams, self.order)[ngram_indices], offsets
                )
                np.add.at(lengths[:, lang_index], text_indices, chunk_bits)
        return lengths

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score` and the text's code length in that language (`bits`) for each row.

        `score` is the language's posterior probability under a uniform prior. Ties go to the language that sorts
        first. Null texts and texts without letters get `und`, a score of 0 and null `bits`, as does every text
        if the model has no languages. Each row is scored independently, using only its text.
        """

        @arrow_udf("array<double>")
        def code_lengths(texts: pa.Array) -> pa.Array:
            return _to_list_array(self.code_lengths(texts.to_pylist()), texts.is_null())

        lengths = code_lengths(_encode_if_has_letters(col("text")))
        return _select_best_language(
            docs.select("doc_id", lengths.alias("lengths")), list(self.trees)
        )


@dataclass(frozen=True)
class ShardedLanguageModel:
    """Context trees too large for a single task, stored as a DataFrame of `lang`, `gram` and `seen`.

    A byte's code length depends only on the low-order contexts (up to one byte) and on the subtree for the two
    preceding bytes. Low-order contexts are therefore replicated to every shard, and subtrees are hash-partitioned.
    """

    order: int
    languages: Sequence[str]
    counts: DataFrame
    shards: int

    def _costs(self, ngrams: DataFrame) -> DataFrame:
        """Return each `gram` with its code length in bits per language (`costs`)."""

        def score_shard(shard_ngrams: pa.Table, counts: pa.Table) -> pa.Table:
            bits = [
                tree.bits(shard_ngrams["gram"].to_numpy(), order)
                for tree in _build_context_trees(counts).values()
            ]
            return pa.table(
                {
                    "gram": shard_ngrams["gram"],
                    "costs": _to_list_array(np.stack(bits, axis=1)),
                }
            )

        order, ngram = self.order, col("gram")
        shard = pmod(F.hash(shiftright(ngram, 8) % 256**2), lit(self.shards))
        target_shards = when(
            ngram < 256**3, sequence(lit(0), lit(self.shards - 1))
        ).otherwise(array(shard))
        counts_by_shard = self.counts.withColumn(
            "shard", explode(target_shards)
        ).groupBy("shard")
        ngrams_by_shard = ngrams.withColumn("shard", shard).groupBy("shard")
        return ngrams_by_shard.cogroup(counts_by_shard).applyInArrow(
            score_shard, "gram long, costs array<double>"
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Equivalent to `LanguageModel.identify`, but score each distinct n-gram once and join it back to the rows."""
        text = _encode_if_has_letters(col("text")).alias("text")
        indexed_docs = materialize(
            docs.select(monotonically_increasing_id().alias("row"), "doc_id", text)
        )
        count_ngrams = partial(_count_ngrams_by_row, self.order)
        ngram_counts = materialize(
            indexed_docs.select("row", "text").mapInArrow(
                count_ngrams, "row long, gram long, times long"
            )
        )
        scored_ngrams = skew_join(
            ngram_counts, self._costs(ngram_counts.select("gram").distinct()), ["gram"]
        )
        total_bits = (
            F.sum(col("times") * col("costs")[lang_index])
            for lang_index in range(len(self.languages))
        )
        lengths = scored_ngrams.groupBy("row").agg(array(*total_bits).alias("lengths"))
        return _select_best_language(
            indexed_docs.join(lengths, "row", "left"), self.languages
        )


def train_language_model(
    docs: DataFrame, order: int = 3, grams_per_task: int = 2_000_000
) -> LanguageModel | ShardedLanguageModel:
    """Train a model by counting the n-grams of `text` per `lang`, with contexts of up to `order` bytes.

    Counts are aggregated map-side before the shuffle, and no n-grams are pruned. A model with up to `grams_per_task`
    n-grams is collected and sent to the tasks. A larger one stays distributed and computes the same code lengths
    with joins. Rows with a null or empty text or a null language are ignored, and duplicate rows count each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("binary")
    ).dropna()
    highest_order_counts = labelled.mapInArrow(
        partial(_count_ngrams_by_language, order), "lang string, gram long, seen long"
    )
    total_count = F.sum("seen").alias("seen")
    suffixes = array(
        *(col("gram") % 256**length + 256**length for length in range(1, order + 2))
    )
    ngrams = (
        highest_order_counts.groupBy("lang", "gram")
        .agg(total_count)
        .withColumn("gram", explode(suffixes))
    )
    counts = materialize(ngrams.groupBy("lang", "gram").agg(total_count))
    ngrams_per_language = dict(counts.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(ngrams_per_language) > MAX_LANGUAGES:
        raise ValueError(
            f"`lang` holds more than {MAX_LANGUAGES} different values, so they can't be languages."
        )
    num_shards = ceil(sum(ngrams_per_language.values()) / grams_per_task)
    if num_shards > 1:
        return ShardedLanguageModel(
            order, sorted(ngrams_per_language), counts, num_shards
        )
    return LanguageModel(order, _build_context_trees(counts.toArrow()))
