"""Read and write order and order position CSV files: comma-separated, with a header and ISO dates.

Columns are mapped by position, so the header may be in any language. `line_no` is not stored in the files;
it is derived from the record order.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from slabhouse.operators.ordered import number_file_rows
from slabhouse.sources.schemas import SCHEMAS

OrderTable = Literal["customer_orders", "order_positions"]

_CSV_OPTIONS = {"header": True, "dateFormat": "yyyy-MM-dd"}


def read_order_files(
    spark: SparkSession, table_name: OrderTable, path: str
) -> DataFrame:
    """Read a file, directory or glob pattern in path order. Unparseable values become null."""
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name != "line_no"
    ]
    raw_df = (
        spark.read.schema(StructType(fields))
        .options(mode="PERMISSIVE", **_CSV_OPTIONS)
        .csv(path)
    )
    return number_file_rows(
        raw_df.withColumn("_table", lit(table_name)), ["_table"], "line_no"
    ).drop("_table")


def write_order_files(df: DataFrame, path: str) -> None:
    """Write order or position records to a new directory of CSV files. File name order follows `line_no`."""
    sorted_df = df.repartitionByRange("line_no").sortWithinPartitions("line_no")
    sorted_df.drop("line_no").write.options(**_CSV_OPTIONS).csv(path)
