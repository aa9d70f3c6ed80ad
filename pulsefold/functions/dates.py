"""Date and time expressions. Days, weeks and months use UTC regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsefold.functions.columns import ColumnLike, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_YEAR = "(?!0000)[0-9]{4}"
_ISO_LOCAL_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ISO_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_TIME_12H_PATTERN = r"^(?:0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]\z"
_TIME_24H_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"

# Epoch for spreadsheet serial dates.
_SERIAL_EPOCH = dt.date(1899, 12, 30)


def parse_dmy(text: ColumnLike, separator: str = "/") -> Column:
    """Parse a leading day, month and four-digit year, or return null if the date is invalid.

    Single-digit days and months are accepted, and any text after the year is ignored.
    """
    text = as_column(text)
    sep_pattern = f"[{separator}]"
    padded_pattern = f"^[0-9][0-9]{sep_pattern}[0-9][0-9]{sep_pattern}{_YEAR}"
    unpadded_pattern = (
        f"(?s)^([0-9][0-9]?){sep_pattern}([0-9][0-9]?){sep_pattern}({_YEAR}).*"
    )
    padded_ymd = F.concat_ws(
        "-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)
    )
    ymd = F.when(text.rlike(padded_pattern), padded_ymd).when(
        text.rlike(unpadded_pattern),
        F.regexp_replace(text, unpadded_pattern, "$3-$2-$1"),
    )
    return ymd.try_cast("date")


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a leading yyyy-mm-dd, or return null if the date is invalid."""
    return F.regexp_extract(text, rf"^{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}", 0).try_cast(
        "date"
    )


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset (default: UTC)."""
    text = as_column(text)
    with_offset = F.when(text.rlike(rf"^{_ISO_LOCAL_TIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"^{_ISO_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_clock(text: ColumnLike) -> Column:
    """Parse `9:00 AM`, `1:30 pm` or `13:30` as minutes since midnight; other formats yield null."""
    text = as_column(text)
    hour = F.substring_index(text, ":", 1).try_cast("int")
    after_colon = F.substring_index(text, ":", -1)
    pm_offset = F.when(F.substring(after_colon, 4, 1).isin("P", "p"), 12).otherwise(0)
    hour_of_day = F.when(text.rlike(_TIME_12H_PATTERN), hour % 12 + pm_offset).when(
        text.rlike(_TIME_24H_PATTERN), hour
    )
    return hour_of_day * 60 + F.substring(after_colon, 1, 2).try_cast("int")


def serial_date(serial: ColumnLike) -> Column:
    """Convert a spreadsheet serial number to a date, or null outside the years 1 to 9999."""
    serial = as_column(serial)
    min_serial = (dt.date.min - _SERIAL_EPOCH).days
    max_serial = (dt.date.max - _SERIAL_EPOCH).days
    days = F.floor(F.when((serial >= min_serial) & (serial < max_serial + 1), serial))
    return F.date_add(F.lit(_SERIAL_EPOCH), days.cast("int"))


def timestamp_from_minutes(day: ColumnLike, minutes: ColumnLike) -> Column:
    """Return the timestamp `minutes` after 00:00 UTC on `day`."""
    midnight = F.unix_date(day).cast("long") * SECONDS_PER_DAY
    return F.timestamp_seconds(midnight + as_column(minutes) * 60)


def utc_day(instant: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def week_start(day: ColumnLike) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def coming_monday(day: ColumnLike) -> Column:
    """Return the Monday on or after `day`."""
    return F.next_day(F.date_sub(day, 1), "Mon")


def age_at(day: ColumnLike, birth_date: ColumnLike) -> Column:
    """Return the age on `day`, rounded to the nearest 365-day year rather than completed years."""
    return F.rint(F.datediff(day, birth_date) / 365).cast("int")


def format_dmy(day: ColumnLike) -> Column:
    """Format a date as zero-padded dd/mm/yyyy, the only format that forms accept."""
    return F.date_format(day, "dd/MM/yyyy")


def format_month(day: ColumnLike) -> Column:
    """Format a date as yyyy-mm."""
    return F.date_format(day, "yyyy-MM")


def dmy_problem(text: ColumnLike) -> Column:
    """Validate a strict dd/mm/yyyy date and return an error: `missing`, `layout` or `impossible`.

    The result is null for a valid date.
    """
    text = as_column(text)
    return (
        F.when(text.isNull(), "missing")
        .when(~text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), "layout")
        .when(parse_dmy(text).isNull(), "impossible")
    )
