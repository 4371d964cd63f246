"""JDBC reader for the operational database."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from slabhouse.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Database:
    """Connection settings and queries for the source tables.

    Attributes:
        url: The JDBC URL. The driver JAR must be on Spark's classpath.
        statements: A `SELECT` per source table that returns its columns in schema order. Column names may differ.
        properties: JDBC properties, such as `user` and `password`.
        connections: The number of ID range partitions to read in parallel per table.
    """

    url: str
    statements: Mapping[str, str]
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if unknown_tables := sorted(self.statements.keys() - SCHEMAS.keys()):
            raise ValueError(f"These are no source tables: {', '.join(unknown_tables)}")

    @classmethod
    def from_file(cls, path: str) -> "Database":
        """Load settings from a TOML file, expanding `$NAME` environment variables in the JDBC properties."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        raw_properties = settings.pop("properties", {})
        properties = {
            name: Template(str(value)).substitute(os.environ)
            for name, value in raw_properties.items()
        }
        return cls(properties=properties, **settings)

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read a source table in parallel, partitioned on its first column, and cast it to its declared schema."""
        schema = StructType.fromDDL(SCHEMAS[table_name])
        subquery = f"({self.statements[table_name]}) source_rows"
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        unpartitioned_df = spark.read.jdbc(self.url, subquery, properties=properties)
        if len(unpartitioned_df.columns) != len(schema):
            raise ValueError(
                f"The statement for {table_name} must select {', '.join(schema.names)}"
            )

        partition_col = unpartitioned_df.columns[0]
        bounds_query = f"(SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {subquery}) id_range"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            self.url,
            subquery,
            partition_col,
            min_id or 0,
            (max_id or 0) + 1,
            self.connections,
            properties=properties,
        )
        return df.toDF(*schema.names).select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )
