"""Lexicon-based text scoring, for lexicons of any size."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    sha2,
    size,
    transform,
)

from slabhouse.functions.text import lookup, extract_lowercase_words
from slabhouse.operators.joins import skew_join

_SCORE_TYPE = "decimal(18,6)"
_MAX_INLINE_WORDS = 200


def _score_inline(
    rows: DataFrame, text: Column, scores: Mapping[str, float]
) -> DataFrame:
    matched_scores = array_compact(
        transform(
            extract_lowercase_words(text),
            lambda word: lookup(word, scores, _SCORE_TYPE),
        )
    )
    total = aggregate(
        "_scores",
        lit(0).cast(_SCORE_TYPE),
        lambda acc, score: (acc + score).cast(_SCORE_TYPE),
    )
    scored = rows.withColumn("_scores", matched_scores)
    return scored.withColumns({"hits": size("_scores"), "score_total": total}).drop(
        "_scores"
    )


def _score_by_join(
    rows: DataFrame, text: Column, scores: Mapping[str, float]
) -> DataFrame:
    lexicon = rows.sparkSession.createDataFrame(
        pa.table({"word": list(scores), "score": list(scores.values())})
    )
    texts = rows.select(text.alias("text")).distinct()
    words = texts.select(sha2("text", 256).alias("_digest"), "text")
    words = words.select(
        "_digest", explode(extract_lowercase_words(col("text"))).alias("word")
    )
    total = F.sum(col("score").cast(_SCORE_TYPE)).cast(_SCORE_TYPE)
    text_scores = (
        skew_join(words, lexicon, ["word"])
        .groupBy("_digest")
        .agg(count("*").cast("int").alias("hits"), total.alias("score_total"))
    )
    scored = skew_join(
        rows.withColumn("_digest", sha2(text, 256)), text_scores, ["_digest"], "left"
    )
    return scored.fillna(0, ["hits", "score_total"]).drop("_digest")


def with_word_scores(
    rows: DataFrame, text: Column, scores: Mapping[str, float]
) -> DataFrame:
    """Add the number of words that match the lexicon (`hits`) and the exact sum of their scores (`score_total`).

    Matching is case-insensitive, and null text is treated as empty. A small lexicon is inlined to avoid a shuffle.
    A large one is joined to the words of each distinct text.
    """
    lowercase_scores = {word.lower(): float(score) for word, score in scores.items()}
    score_fn = (
        _score_inline if len(lowercase_scores) <= _MAX_INLINE_WORDS else _score_by_join
    )
    return score_fn(rows, coalesce(text, lit("")), lowercase_scores)
