"""Helpers for snapshot dates, ``yyyyMMdd`` date keys and user-entered date ranges."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapgrid.functions.text import WHITE_SPACE

# Matches a valid Gregorian date (years 1 to 9999) as eight ASCII digits. A regex plus arithmetic
# is about twice as fast as a date formatter, which matters because it runs on every input row.
_DAY_OF_ANY_YEAR = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_LEAP_YEAR = "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
_DATE_KEY = rf"\A(?!0000)(?:[0-9]{{4}}(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})0229)\z"

_PAD = f"{WHITE_SPACE}*+"
RANGE_SPEC = f"{_PAD}([0-9]{{8}}){_PAD}(?:-{_PAD}([0-9]{{8}}|[0-9]{{4}}){_PAD})?"


def day_key(day: date) -> str:
    """Format a date as ``yyyyMMdd``."""
    return day.isoformat().replace("-", "")


def format_period_label(dates: Iterable[date]) -> str:
    """Format a report's distinct dates as comma-separated date keys, newest first."""
    return ",".join(day_key(day) for day in sorted(set(dates), reverse=True))


def date_literal(day: date) -> str:
    """Return a Spark SQL date literal; unlike ``lit``, this also works before the year 1000."""
    return f"DATE '{day.isoformat()}'"


def date_array(dates: Iterable[date]) -> Column:
    """Return a constant array of dates, in the given order."""
    literals = ", ".join(map(date_literal, dates))
    return F.expr(f"CAST(array({literals}) AS array<date>)")


def date_key(day: Column | str) -> Column:
    """Format a date column as a ``yyyyMMdd`` string."""
    return F.date_format(day, "yyyyMMdd")


def is_date_key(text: Column) -> Column:
    """Check whether a string is a valid ``yyyyMMdd`` date, without trimming or lenient parsing."""
    return text.rlike(_DATE_KEY)


def key_to_date(key: Column) -> Column:
    """Convert keys validated by :func:`is_date_key` to dates.

    Invalid keys do not raise an error, but their result is undefined.
    """
    key_int = key.try_cast("int")
    years = F.floor(key_int / 10000)
    months = F.floor(key_int / 100) % 100
    days = key_int % 100
    months_since_1970 = ((years - 1970) * 12 + months - 1).cast("int")
    return F.date_add(
        F.add_months(F.lit(date(1970, 1, 1)), months_since_1970), days - 1
    )


def try_key_to_date(text: Column) -> Column:
    """Convert a ``yyyyMMdd`` string to a date, returning null for invalid input."""
    return F.when(is_date_key(text), key_to_date(text))


def split_date_range(spec: Column) -> tuple[Column, Column]:
    """Split ``yyyyMMdd``, ``yyyyMMdd-yyyyMMdd`` or ``yyyyMMdd-MMdd`` into start and end date keys.

    Whitespace around each date is ignored. Missing leading digits of the end come from the start,
    so an ``MMdd`` end never rolls into the next year. Any other format returns two empty strings.
    """
    start, end = (
        F.regexp_extract(spec, rf"\A{RANGE_SPEC}\z", group) for group in (1, 2)
    )
    return start, F.lpad(end, 8, start)


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return F.trunc(day, "week")


def utc_interval_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return a timestamp's interval index since the Unix epoch, regardless of session time zone."""
    return F.floor(F.unix_seconds(timestamp) / int(interval.total_seconds()))


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date, regardless of session time zone."""
    return F.date_from_unix_date(
        utc_interval_index(timestamp, timedelta(days=1)).cast("int")
    )


def is_on_utc_day(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range to allow predicate pushdown."""
    midnight = datetime.combine(day, time(), UTC)
    return (timestamp >= midnight) & (timestamp < midnight + timedelta(days=1))
