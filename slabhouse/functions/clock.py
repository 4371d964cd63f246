"""Column expressions for wall-clock timestamps and the string keys that join facts to the time dimension.

All timestamps are `timestamp_ntz`. Spark's `date_format`, `date_trunc` and `timestamp_diff` convert such values
through the session time zone, which shifts times that fall in a DST gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    convert_timezone,
    date_add,
    lit,
    lpad,
    minute,
    quarter,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

_ISO_DATE = r"(\d{4})-?(\d\d)-?(\d\d)"
_ISO_TIME = r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
_ISO_TIMESTAMP = rf"\A{_ISO_DATE}[T ]{_ISO_TIME}(Z|[+-]\d\d(?::?\d\d)?)\z"
_ISO_DEFAULT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"

# Day and month abbreviations in RFC 2822 dates, as used by email headers and RSS feeds.
_RFC_2822_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_RFC_2822_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_RFC_2822_TIMESTAMP = (
    rf"\A(?:{'|'.join(_RFC_2822_WEEKDAYS)}), \d\d (?:{'|'.join(_RFC_2822_MONTHS)}) (?!0000)\d{{4}} "
    r"\d\d:\d\d:[0-5]\d (?:[+-]\d\d[0-5]\d|GMT)\z"
)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def _parse_int_at(text: Column, start: int, length: int) -> Column:
    """Parse a fixed-width substring as an integer. `start` is 1-based."""
    return substring(text, start, length).try_cast("int")


def format_hour_minute(time: Column, separator: str = ":") -> Column:
    """Format the time of day as `HH:mm`."""
    return concat(
        _pad_two_digits(F.hour(time)), lit(separator), _pad_two_digits(minute(time))
    )


def time_key(time: Column) -> Column:
    """Format a timestamp as a time dimension key, `yyyy-MM-dd:HH-mm`. Keys sort chronologically."""
    return concat(
        time.cast("date").cast("string"), lit(":"), format_hour_minute(time, "-")
    )


def date_to_time_key(day: Column) -> Column:
    """Return the time key for midnight on the given date."""
    return concat(day.cast("string"), lit(":00-00"))


def time_key_to_date(key: Column) -> Column:
    """Extract the date from a time key."""
    return substring_index(key, ":", 1).cast("date")


def at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp `hour` hours after midnight on `day`. Every day has 24 hours, regardless of DST."""
    return add_hours(day.cast("timestamp_ntz"), hour)


def add_hours(time: Column, hours: Column | int) -> Column:
    return timestamp_add("HOUR", lit(hours), time)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock hours from `start` to `end`."""
    return (end - start).cast("interval hour").cast("bigint")


def floor_hour(time: Column) -> Column:
    return at_hour(time.cast("date"), F.hour(time))


def floor_minute(time: Column) -> Column:
    origin = lit("0001-01-01").cast("timestamp_ntz")
    return origin + (time - origin).cast("interval minute")


def next_hour(time: Column) -> Column:
    """Return the start of the next hour, even if the timestamp is already on the hour."""
    return at_hour(time.cast("date"), F.hour(time) + 1)


def next_day(time: Column) -> Column:
    """Return the next calendar date, ignoring the time of day."""
    return date_add(time.cast("date"), 1)


def month_start(time: Column) -> Column:
    return trunc(time.cast("date"), "month")


def in_date_range(
    time: str, first_day: date | None, last_day: date | None = None
) -> Column:
    """Build an inclusive date range filter that supports predicate pushdown. A None bound is open-ended."""
    day = col(time).cast("date")
    predicate = lit(True)
    if first_day:
        predicate &= day >= first_day
    if last_day:
        predicate &= day <= last_day
    return predicate


def format_quarter(day: Column) -> Column:
    """Format a date as its year and quarter, such as `2025-Q1`."""
    return concat(year(day).cast("string"), lit("-Q"), quarter(day).cast("string"))


def utc_to_zone(time: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`."""
    return convert_timezone(lit("UTC"), lit(time_zone), time)


def instant_to_utc(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or `Z` to UTC. Return null for any other input."""
    # Spark only casts the extended format with seconds, so normalize the less common formats first.
    with_separators = regexp_replace(text, _ISO_TIMESTAMP, "$1-$2-$3T$4:$5:$6.$7$8")
    normalized = regexp_replace(with_separators, r"(?<=[:.])(?!\d)", "00")
    instant = coalesce(
        try_to_timestamp(text, lit(_ISO_DEFAULT_FORMAT)),
        when(text.rlike(_ISO_TIMESTAMP), normalized.try_cast("timestamp_ltz")),
    )
    return instant_to_utc(instant)


def parse_mail_time(text: Column) -> Column:
    """The UTC time of a text such as `Wed, 05 Feb 2025 07:15:00 +0100`; null if it is no real time."""
    local_time = try_make_timestamp_ntz(
        _parse_int_at(text, 13, 4),
        array_position(lit(list(_RFC_2822_MONTHS)), substring(text, 9, 3)).cast("int"),
        _parse_int_at(text, 6, 2),
        _parse_int_at(text, 18, 2),
        _parse_int_at(text, 21, 2),
        _parse_int_at(text, 24, 2),
    )
    offset_minutes = coalesce(
        _parse_int_at(text, 28, 2) * 60 + _parse_int_at(text, 30, 2), lit(0)
    )
    minutes_to_utc = when(substring(text, 27, 1) == "-", offset_minutes).otherwise(
        -offset_minutes
    )
    return when(
        text.rlike(_RFC_2822_TIMESTAMP),
        timestamp_add("MINUTE", minutes_to_utc, local_time),
    )
