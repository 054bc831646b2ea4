"""Time helpers: event time from epoch milliseconds, window bounds and labels.

Windows are tumbling and aligned to the epoch, so they do not depend on the
session time zone. Text and calendar-day helpers render in an explicit zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest |ms| whose microsecond count still fits a Spark timestamp.
_MAX_MS = 9223372036854775


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp; NULL when out of Spark's range."""
    return F.when(ms.between(-_MAX_MS, _MAX_MS), F.timestamp_millis(ms))


def tumbling(ts: Column, size: str) -> Column:
    """Epoch-aligned tumbling window struct (start, end) holding ts in [start, end)."""
    return F.window(ts, size)


def shift_hours(ts: Column, hours: int) -> Column:
    """Relabel a timestamp by a whole number of hours; membership is unchanged."""
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def in_zone(ts: Column, zone: str) -> Column:
    """The wall clock of instant ts in zone, as a timestamp read in the session zone."""
    utc_wall = F.to_utc_timestamp(ts, F.current_timezone())
    return F.from_utc_timestamp(utc_wall, F.lit(zone)) if zone != "UTC" else utc_wall


def format_in_zone(ts: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render instant ts as text in the given zone, whatever the session zone."""
    return F.date_format(in_zone(ts, zone), fmt)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_utc_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds and 'Z', e.g. 2026-03-02T00:00:05.000Z."""
    return format_in_zone(ts, "UTC", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
