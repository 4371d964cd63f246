"""Build training shards from raw documents: filter, deduplicate, decontaminate, pseudonymise and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. Every stage except the last
preserves the input columns. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from slabhouse.llm.decontamination import drop_contaminated
from slabhouse.llm.mixing import sort_for_training, plan_mix
from slabhouse.llm.near_duplicates import drop_near_duplicates
from slabhouse.llm.pseudonyms import pseudonymise_text
from slabhouse.llm.quality import train_quality_model
from slabhouse.llm.queries import alternating_weights, get_pseudonym_key
from slabhouse.llm.rows import read_table
from slabhouse.scratch import materialize_result
from slabhouse.session import build_session


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and drop rejected, null and blank texts. Duplicate rows are kept."""
    return train_quality_model(docs).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents that share 80 % of their five-word shingles.

    Rows are also deduplicated by id, and null ids are dropped. Null and blank texts never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for ids whose text contains a `benchmark` table item. Rows with a null text or id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms and recompute `n_chars`. Null texts stay null."""
    return _update_char_count(
        docs.withColumn(
            "text", pseudonymise_text(col("text"), get_pseudonym_key(spark))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight and assign them to shards, one row per occurrence, in read order.

    The text that reaches its source's target is truncated at that point, so `n_chars` is recomputed.
    A null source is its own group. Rows with no id or no words are dropped, and duplicate ids count once.
    """
    return _update_char_count(plan_mix(docs, alternating_weights).shards())


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pseudonyms", pseudonymise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    shards = sort_for_training(run(build_session("corpus-pipeline"), args.corpus))
    shards.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
