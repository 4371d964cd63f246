"""Helpers shared by the corpus operators for reading tables and deduplicating or filtering rows by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, min_by, struct, to_json

MAX_BROADCAST_KEYS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<name>.parquet` in a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def broadcast_if_small(keys: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most `limit` rows. Otherwise shuffle as usual."""
    return broadcast(keys) if keys.count() <= limit else keys


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null ids and keep one row per id: the one whose JSON representation sorts first, nulls last.

    Only the ids are shuffled to find duplicates, which avoids shuffling unique rows.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_ids = (
        df.groupBy(key).agg(count("*").alias("copies")).filter("copies > 1").select(key)
    )
    if not duplicate_ids.count():
        return df
    deduplicated = (
        df.join(broadcast_if_small(duplicate_ids), key, "left_semi")
        .select(key, struct("*").alias("row"))
        .groupBy(key)
        .agg(min_by("row", to_json("row", {"ignoreNullFields": "false"})).alias("row"))
    )
    return exclude_ids(df, duplicate_ids, key).unionByName(deduplicated.select("row.*"))


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose id is not in `ids`, preserving the schema."""
    excluded_ids = broadcast_if_small(ids.select(col(key).alias("unwanted")))
    return df.join(excluded_ids, df[key] == excluded_ids["unwanted"], "left_anti")
