"""Parsing and formatting of German numbers, dates and calendar names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat,
    concat_ws,
    date_format,
    element_at,
    format_string,
    get,
    lit,
    lpad,
    regexp_extract,
    replace,
    substring,
    substring_index,
    translate,
    try_make_timestamp_ntz,
    when,
)

from slabhouse.functions.text import trimmed

# Month names start at January, weekday names at Monday.
MONTH_NAMES = (
    "Januar",
    "Februar",
    "März",
    "April",
    "Mai",
    "Juni",
    "Juli",
    "August",
    "September",
    "Oktober",
    "November",
    "Dezember",
)
WEEKDAY_NAMES = (
    "Montag",
    "Dienstag",
    "Mittwoch",
    "Donnerstag",
    "Freitag",
    "Samstag",
    "Sonntag",
)

# Regular expressions for `-1.234,5`, `dd.MM.yyyy` and `HH:mm`.
NUMBER_PATTERN = r"-?(?:\d+|\d{1,3}(?:\.\d{3})++)(?:,\d+)?"
DATE_PATTERN = r"\d\d\.\d\d\.(?!0000)\d{4}"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"

_LONG_DATE_PATTERN = r"\A([0-9]{1,2})(?U:\s)+(\p{L}+)(?U:\s)+((?!0000)[0-9]{4})\z"


def month_name(month_no: Column) -> Column:
    """Return the German name for a month number from 1 to 12."""
    return element_at(lit(list(MONTH_NAMES)), month_no)


def weekday_name(weekday_no: Column) -> Column:
    """Return the German name for a weekday number from 0 (Monday) to 6."""
    return get(lit(list(WEEKDAY_NAMES)), weekday_no)


def parse_number(text: Column) -> Column:
    """Parse a string matching `NUMBER_PATTERN` as a double, normalizing negative zero to zero."""
    return replace(replace(text, lit(".")), lit(","), lit(".")).try_cast("double") + 0.0


def format_hundredths(hundredths: Column) -> Column:
    """Format integer hundredths with a decimal comma and no thousands separator: -123450 becomes `-1234,50`."""
    magnitude = F.abs(hundredths)
    sign = when(hundredths < 0, "-").otherwise("")
    integer_part = call_function("div", magnitude, lit(100))
    return concat(
        sign,
        integer_part.cast("string"),
        lit(","),
        lpad((magnitude % 100).cast("string"), 2, "0"),
    )


def format_double(value: Column) -> Column:
    """Format a double of any magnitude with a decimal comma, two decimal places and no thousands separator."""
    return translate(format_string("%.2f", value), ".", ",")


def format_date(timestamp: Column) -> Column:
    """Format the date part of a timestamp as `dd.MM.yyyy`."""
    return date_format(timestamp.cast("date"), "dd.MM.yyyy")


def parse_timestamp(text: Column) -> Column:
    """Parse a string starting with `DATE_PATTERN`, a separator and `TIME_PATTERN`. Invalid timestamps yield null."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return concat_ws(" ", iso_date, substring(text, 12, 5)).try_cast("timestamp_ntz")


def parse_dateline(text: Column) -> Column:
    """The day in a dateline such as `Linz, 5. März 2025`; null if it names no real day."""
    date_text = replace(trimmed(substring_index(text, ",", -1)), lit("."))
    day, month, year = (
        regexp_extract(date_text, _LONG_DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_no = array_position(lit(list(MONTH_NAMES)), month).cast("int")
    midnight = (lit(0),) * 3
    return try_make_timestamp_ntz(
        year.try_cast("int"), month_no, day.try_cast("int"), *midnight
    ).cast("date")
