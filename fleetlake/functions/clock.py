"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def start_of_day(day: date) -> datetime:
    """Return 00:00 UTC on `day`."""
    return datetime.combine(day, time.min, UTC)


def format_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def _floor_to_units(micros: Column, unit: timedelta) -> Column:
    unit_micros = F.lit(unit // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, unit_micros), unit_micros)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the bucket index of `timestamp`, using buckets of `width` counted from the epoch."""
    return _floor_to_units(F.unix_micros(timestamp), width)


def truncate(timestamp: Column | str, unit: timedelta) -> Column:
    """Truncate `timestamp` to a whole UTC second, hour, day or other `unit`."""
    return F.timestamp_micros(time_bucket(timestamp, unit) * (unit // MICROSECOND))


def shift(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift `timestamp` by exactly `duration`, even across a daylight saving transition."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the time from `start` to `end` in whole units, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros if unit == MICROSECOND else _floor_to_units(micros, unit)


def is_within(start: Column | str, end: Column | str, duration: timedelta) -> Column:
    """Return whether `end` is at most `duration` after `start`, or null if either is null."""
    return elapsed(start, end) <= duration // MICROSECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def iso_week(timestamp: Column | str) -> Column:
    """Return the ISO week number of `timestamp` in UTC."""
    return F.weekofyear(utc_date(timestamp))


def local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Return the hour (0 to 23) of `timestamp` in `time_zone`."""
    return F.pmod(
        time_bucket(F.from_utc_timestamp(timestamp, time_zone), HOUR), F.lit(24)
    )


def local_weekday(timestamp: Column | str, time_zone: str) -> Column:
    """Return the day of the week of `timestamp` in `time_zone`, where Monday is 0."""
    return F.weekday(utc_date(F.from_utc_timestamp(timestamp, time_zone)))


def _format_timestamp(timestamp: Column | str, template: str) -> Column:
    date_parts = [
        extract(utc_date(timestamp)) for extract in (F.year, F.month, F.dayofmonth)
    ]
    moduli = {HOUR: 24, MINUTE: 60, SECOND: 60}
    time_parts = [
        F.pmod(time_bucket(timestamp, unit), F.lit(modulus))
        for unit, modulus in moduli.items()
    ]
    return F.when(
        F.isnotnull(timestamp), F.format_string(template, *date_parts, *time_parts)
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format `timestamp` in UTC without fractional seconds, e.g. `2024-03-05 07:04:00`."""
    return _format_timestamp(timestamp, "%04d-%02d-%02d %02d:%02d:%02d")


def format_utc_unpadded(timestamp: Column | str) -> Column:
    """Format `timestamp` in UTC with no zero padding or fractional seconds: `2024-3-5 7:4:0`."""
    return _format_timestamp(timestamp, "%d-%d-%d %d:%d:%d")
