"""Expressions for parsing, truncating and formatting timestamps.

Timestamps are stored as ``timestamp_ntz`` in UTC. ``date_trunc``, ``date_format`` and
``timestampdiff`` convert such values using the session time zone, so they are avoided here.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.text import PADDING, as_column

_DATE = r"(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"^{PADDING}({_DATE}[ T]\d\d:\d\d(?::\d\d)?)(?:Z|{_OFFSET})?{PADDING}\z"
)


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def clock_time(text: Column | str) -> Column:
    """Parse a timestamp string, ignoring its UTC offset. Return null if it is invalid.

    The expected format is a valid date (``yyyy-MM-dd`` or ``yyyy/MM/dd``), a space or ``T``, ``HH:mm`` or
    ``HH:mm:ss``, and an optional ``Z``, ``+HH:MM`` or ``-HH:MM``.
    """
    local_text = F.nullif(F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit(""))
    return F.replace(local_text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")


def parse_offset_minutes(offset: Column) -> Column:
    """Parse ``+HH:MM`` or ``-HH:MM`` as minutes east of UTC, returning null for other text."""
    is_offset = (offset.startswith("+") | offset.startswith("-")) & offset.rlike(
        rf"^{_OFFSET}\z"
    )
    return F.when(is_offset, _offset_to_minutes(offset))


def _offset_to_minutes(offset: Column) -> Column:
    return offset.cast("interval hour to minute").cast("int")


def extract_offset_minutes(text: Column | str) -> Column:
    """Return the UTC offset of a valid timestamp string in minutes, or null if it has none."""
    text = as_column(text)
    may_have_sign = text.contains("+") | (F.locate("-", text, 17) > 0)
    offset = F.regexp_substr(text, F.lit(_OFFSET))
    return F.when(text.contains("Z"), 0).when(may_have_sign, _offset_to_minutes(offset))


def utc_time(text: Column | str) -> Column:
    """Parse a timestamp string and convert it to UTC. Values without an offset are assumed to be UTC."""
    return clock_time(text) - minutes(
        F.coalesce(extract_offset_minutes(text), F.lit(0))
    )


def instant_to_utc(instant: Column | str) -> Column:
    """Convert a time-zone-aware ``timestamp``, such as a file or broker timestamp, to ``timestamp_ntz`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def is_before(time: Column | str, cutoff: date) -> Column:
    """Return whether the timestamp precedes ``cutoff`` (start of day for a date). Null input returns false."""
    return F.isnotnull(time) & (
        as_column(time) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def floor_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.to_date(time).cast("timestamp_ntz") + hours(F.hour(time))


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(F.to_date(time), "week")


def month_start(time: Column | str) -> Column:
    """Return the date of the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def interval_to_units(interval: Column, unit: str) -> Column:
    """Convert an interval to whole units (``second``, ``minute`` or ``hour``), truncating toward zero."""
    return interval.cast(f"interval {unit}").cast("bigint")


def iso_text(time: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, appending six fractional digits unless they are all zero."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def iso_millis_text(time: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, truncating to milliseconds."""
    return F.concat(
        F.substring(F.concat(iso_text(time), F.lit(".000")), 1, 23), F.lit("Z")
    )


def calendar_parts(time: Column | str, sunday_first: bool = False) -> dict[str, Column]:
    """Extract year, month, day, hour and day of week. Day of week 0 is Monday, or Sunday if ``sunday_first``."""
    return {
        "year": F.year(time),
        "month": F.month(time),
        "day": F.dayofmonth(time),
        "hour": F.hour(time),
        "day_of_week": F.dayofweek(time) - 1 if sunday_first else F.weekday(time),
    }
