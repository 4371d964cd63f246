"""Queries that run the corpus operators on the tables in a corpus directory. Each takes `(spark, data_dir)`."""

import logging
from collections.abc import Iterable, Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from slabhouse.llm.decontamination import flag_contaminated
from slabhouse.llm.language import train_language_model
from slabhouse.llm.license_templates import build_common_templates
from slabhouse.llm.licenses import scan_licenses
from slabhouse.llm.minhash import MinHash
from slabhouse.llm.mixing import plan_mix
from slabhouse.llm.near_duplicates import find_near_duplicate_groups
from slabhouse.llm.pseudonyms import pseudonymise
from slabhouse.llm.quality import train_quality_model
from slabhouse.llm.rows import read_table
from slabhouse.llm.top_k import quantize, top_k

log = logging.getLogger(__name__)

# Spark redacts config values in its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.slabhouse.pseudonym.secret"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key in `PSEUDONYM_KEY_SETTING`, or a publicly known default that is only suitable for testing."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key.encode()
    log.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return b"public key for trials"


def alternating_weights(_sources: Sequence[str | None]) -> Iterable[float]:
    """Return the repeating weights 5, 2, 1 for the sorted sources."""
    return cycle((5, 2, 1))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(
        vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=10,
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    return pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), alternating_weights
    ).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = train_language_model(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different parameters."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on weak labels from the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return train_quality_model(docs).classify(docs)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licences declared in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_common_templates(spark)
    )
