"""Append-only CSV history of hourly power prices."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, length, lit, substr, substring_index

from slabhouse.operators.parsing import with_pushdown_barrier
from slabhouse.sinks.loads import PendingLoad
from slabhouse.sinks.table import Table, WriteResult
from slabhouse.sources.price_files import SEPARATOR

# An embedded newline would split a record in two, so escape newlines and the escape character itself.
_ESCAPES = {
    "\N{SYMBOL FOR ESCAPE}": "\N{SYMBOL FOR ESCAPE}e",
    "\n": "\N{SYMBOL FOR ESCAPE}n",
}


@dataclass(frozen=True)
class PriceHistory:
    """Price history for all markets, stored in `files` as semicolon-delimited text partitioned by day.

    Each line is prefixed with its market ID and per-market line number. `ends` tracks each market's last line
    number, so appends don't scan other partitions. `price_files` converts to and from per-market files.
    """

    files: Table
    ends: Table

    def lines(self) -> DataFrame:
        """Read all lines as (`line_no`, `market_id`, `raw_line`), returning no rows if the history does not exist."""
        return _deserialize_lines(self.files.read())

    def lines_around(self, incoming: DataFrame) -> DataFrame:
        """Read the day partitions matching `incoming`, plus a blank placeholder for each market's last line."""
        partitions = self.files.partitions_of(
            _serialize_lines(incoming.withColumn("line_no", lit(0)))
        )
        return _deserialize_lines(self.files.read(partitions)).unionByName(
            self.ends.read().withColumn("raw_line", lit(""))
        )

    def append(self, lines: DataFrame, load: PendingLoad | None = None) -> WriteResult:
        """Append lines to the history. Their line numbers must continue each market's existing sequence."""
        with self.files.loads.begin(load) as load:
            write_result = self.files.append(_serialize_lines(lines), load)
            appended = _deserialize_lines(write_result.read())
            self.ends.upsert(
                appended.groupBy("market_id").agg(F.max("line_no").alias("line_no")),
                load,
            )
        return replace(write_result, read=lambda: appended)


def _replace(text: Column, old_and_new: tuple[str, str]) -> Column:
    return F.replace(text, *map(lit, old_and_new))


def _serialize_lines(lines: DataFrame) -> DataFrame:
    escaped = reduce(_replace, _ESCAPES.items(), col("raw_line"))
    return lines.select(
        concat_ws(SEPARATOR, "market_id", "line_no", escaped).alias("value")
    )


def _deserialize_lines(text: DataFrame) -> DataFrame:
    key_prefix = substring_index("value", SEPARATOR, 2)
    unescapes = [(escaped, plain) for plain, escaped in reversed(_ESCAPES.items())]
    fields = with_pushdown_barrier(
        text,
        line_no=substring_index(key_prefix, SEPARATOR, -1).cast("bigint"),
        market_id=substring_index("value", SEPARATOR, 1).cast("bigint"),
        raw_line=reduce(_replace, unescapes, substr("value", length(key_prefix) + 2)),
    )
    return fields.drop("value")
