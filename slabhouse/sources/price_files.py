"""The hourly power price files: lines such as `05.02.2025;07:00;CET;08:00;CET;12,40`.

Times are local clock times and prices are ct/kWh. Lines are read as text and taken apart by position,
whatever a header says. A CSV parser would unquote fields and pad short lines, which hides why a line
is unusable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

from slabhouse.functions import clock, german
from slabhouse.operators.ordered import number_file_rows
from slabhouse.operators.parsing import with_pushdown_barrier

# The pattern each field must match for a line to be a valid price point.
FIELD_PATTERNS = {
    "day": german.DATE_PATTERN,
    "start": german.TIME_PATTERN,
    "start_zone": "[^;]*",
    "end": "[^;]*",
    "end_zone": "[^;]*",
    "price": german.NUMBER_PATTERN,
}
# Output format for new files and lines. The time zone label does not change with daylight saving time.
SEPARATOR = ";"
HEADER = "Datum;Startzeit;Zeitzone;Endzeit;Zeitzone;Preis"
ZONE_LABEL = "CET"

POINT_STATUSES = ("ok", "incomplete")

_WELL_FORMED = rf"\A{SEPARATOR.join(FIELD_PATTERNS.values())}\z"
_WELL_FORMED_START = (
    rf"\A{FIELD_PATTERNS['day']}{SEPARATOR}{FIELD_PATTERNS['start']}{SEPARATOR}"
)


def read_price_file(spark: SparkSession, path: str, market_id: int) -> DataFrame:
    """Read one market's file or directory of files as (`line_no`, `market_id`, `raw_line`)."""
    lines_df = spark.read.schema("raw_line string").text(path)
    lines_df = lines_df.select(
        lit(market_id).cast("bigint").alias("market_id"), "raw_line"
    )
    return number_file_rows(lines_df, ["market_id"], "line_no")


def extract_market_id(path: Column) -> Column:
    """Extract `market_id` from a file's `market_id=<id>` parent directory. Return null for any other path."""
    return (
        regexp_extract(path, r"/market_id=(-?\d+)/[^/]*\z", 1)
        .try_cast("bigint")
        .alias("market_id")
    )


def read_price_files(spark: SparkSession, base_path: str) -> DataFrame:
    """Like `read_price_file`, but read all `market_id=<id>` directories under `base_path` in a single scan."""
    lines_df = spark.read.schema("raw_line string").text(
        base_path, recursiveFileLookup=True
    )
    lines_df = lines_df.select(
        extract_market_id(col("_metadata.file_path")), "raw_line"
    ).dropna(subset="market_id")
    return number_file_rows(lines_df, ["market_id"], "line_no")


def write_price_files(lines_df: DataFrame, path: str) -> None:
    """Write lines to a new directory partitioned by `market_id`. File name order follows `line_no`."""
    sorted_df = lines_df.repartitionByRange(
        "market_id", "line_no"
    ).sortWithinPartitions("market_id", "line_no")
    sorted_df.select("market_id", "raw_line").write.partitionBy("market_id").text(path)


def points(lines_df: DataFrame) -> DataFrame:
    """Parse lines with a valid timestamp and price into (`line_no`, `market_id`, `price_time`, `price`)."""
    line = col("raw_line")
    parsed_df = with_pushdown_barrier(
        lines_df.filter(line.rlike(_WELL_FORMED)),
        price_time=german.parse_timestamp(line),
        price=german.parse_number(substring_index(line, SEPARATOR, -1)),
    )
    return parsed_df.dropna(subset="price_time").select(
        "line_no", "market_id", "price_time", "price"
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add a `status` column holding one of `POINT_STATUSES` or the first applicable rejection reason."""
    line = col("raw_line")
    has_valid_timestamp = german.parse_timestamp(line).isNotNull()
    point_status = when(line.contains(SEPARATOR * 2), "incomplete").otherwise("ok")
    status = (
        when(line.rlike(_WELL_FORMED) & has_valid_timestamp, point_status)
        .when(line == "", "blank")
        .when(
            substring_index(line, SEPARATOR, 1) == HEADER.partition(SEPARATOR)[0],
            "header",
        )
        .when(size(split(line, SEPARATOR)) != len(FIELD_PATTERNS), "field_count")
        .when(~(line.rlike(_WELL_FORMED_START) & has_valid_timestamp), "bad_time")
        .when(line.endswith(SEPARATOR), "missing_price")
        .otherwise("bad_price")
    )
    return with_pushdown_barrier(lines_df, status=status)


def extract_line_label(raw_line: Column) -> Column:
    """Extract a line's date and start time as text. These identify its hour even if the other fields are invalid."""
    return substring_index(raw_line, SEPARATOR, 2)


def format_line(hour_start: Column, price_text: Column) -> Column:
    """Format the line for the wall-clock hour beginning at `hour_start`."""
    return concat_ws(
        SEPARATOR,
        german.format_date(hour_start),
        clock.format_hour_minute(hour_start),
        lit(ZONE_LABEL),
        clock.format_hour_minute(clock.next_hour(hour_start)),
        lit(ZONE_LABEL),
        price_text,
    )
