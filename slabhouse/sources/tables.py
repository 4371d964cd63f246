"""Batch and streaming readers for the source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slabhouse.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class SourceTables:
    """Reader for source tables stored under `folder`, each as a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))


def read_stream(
    spark: SparkSession,
    name: str,
    landing_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream source table `name` from the Parquet files arriving in `landing_path`, oldest first.

    `maxFileAge` is raised because by default Spark ignores files over a week older than the newest, such as a backfill.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge="365000d"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)
