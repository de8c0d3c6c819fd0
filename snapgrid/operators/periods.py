"""Date filters for snapshot tables.

The date column may be stored as a date, a ``yyyyMMdd`` string or a ``yyyyMMdd`` integer. Every
filter compares the raw value to allow predicate pushdown, then casts the column to a date.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import suppress
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from snapgrid.functions.dates import (
    RANGE_SPEC,
    date_literal,
    day_key,
    is_date_key,
    key_to_date,
    split_date_range,
    try_key_to_date,
)
from snapgrid.functions.names import named, quoted

DATE_COLUMN = "target_date"


class Period(NamedTuple):
    """An inclusive date range. It is empty if ``start`` is after ``end``."""

    start: date
    end: date

    def __str__(self) -> str:
        return f"{day_key(self.start)}-{day_key(self.end)}"

    def days(self) -> list[date]:
        """Return every calendar day in the range."""
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]


def with_date_ranges(rows: DataFrame, column: str) -> DataFrame:
    """Parse a column of range specs into ``start_date``, ``end_date`` and ``day_count``.

    Bounds are never swapped: a reversed range has 0 days. A malformed spec gives three nulls.
    """
    bounds = F.transform(F.array(*split_date_range(named(column))), try_key_to_date)
    start = F.get("_bounds", 0)
    end = F.get("_bounds", 1)
    is_valid = start.isNotNull() & end.isNotNull()
    range_columns = {
        "start_date": F.when(is_valid, start),
        "end_date": F.when(is_valid, end),
        "day_count": F.when(
            is_valid, F.greatest(F.datediff(end, start) + 1, F.lit(0))
        ).cast("long"),
    }
    return rows.withColumn("_bounds", bounds).withColumns(range_columns).drop("_bounds")


def resolve_period(period: Period | str) -> Period:
    """Turn a job's argument such as ``20250801-0831`` into a period, or raise ``ValueError``."""
    if not isinstance(period, str):
        return Period(*period)
    if match := re.fullmatch(RANGE_SPEC, period):
        start, end = match.groups(default="")
        with suppress(ValueError):
            return Period(
                *map(date.fromisoformat, [start, start[: 8 - len(end)] + end])
            )
    raise ValueError(
        f"Invalid date range {period!r}: expected yyyyMMdd, yyyyMMdd-yyyyMMdd or yyyyMMdd-MMdd"
    )


def has_valid_date(rows: DataFrame, column: str = DATE_COLUMN) -> Column:
    """Return a predicate that is true for valid calendar dates and never evaluates to null."""
    raw_date = named(column)
    if _is_date_type(rows, column):
        return raw_date.isNotNull()
    return raw_date.isNotNull() & is_date_key(raw_date.cast("string"))


def parse_date_column(rows: DataFrame, column: str = DATE_COLUMN) -> Column:
    """Parse the date column, returning null for invalid dates."""
    raw_date = named(column)
    return (
        raw_date
        if _is_date_type(rows, column)
        else try_key_to_date(raw_date.cast("string"))
    )


def with_valid_dates(rows: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    """Filter to rows with a valid calendar date."""
    return _filter_and_cast_date(rows, has_valid_date(rows, column), column)


def filter_by_period(
    rows: DataFrame, period: Period | str, column: str = DATE_COLUMN
) -> DataFrame:
    """Filter to rows dated within a period or range spec."""
    start, end = _to_date_literals(rows, column, resolve_period(period))
    in_period = named(column).between(F.expr(start), F.expr(end))
    return _filter_and_cast_date(rows, in_period & has_valid_date(rows, column), column)


def split_at_date(
    rows: DataFrame, cutoff_date: date, column: str = DATE_COLUMN
) -> tuple[DataFrame, DataFrame]:
    """Return the rows dated before ``cutoff_date``, and those dated on or after it."""
    is_before = named(column) < F.expr(*_to_date_literals(rows, column, [cutoff_date]))
    before_df = rows.filter(is_before)
    on_or_after_df = rows.filter(~is_before)
    return with_valid_dates(before_df, column), with_valid_dates(on_or_after_df, column)


def filter_by_dates(
    rows: DataFrame, dates: Iterable[date], column: str = DATE_COLUMN
) -> DataFrame:
    """Filter to rows whose date is in ``dates``."""
    in_list = ", ".join(_to_date_literals(rows, column, sorted(dates)))
    condition = f"{quoted(column)} IN ({in_list})" if in_list else "false"
    return _filter_and_cast_date(rows, condition, column)


def _filter_and_cast_date(
    rows: DataFrame, condition: Column | str, column: str
) -> DataFrame:
    """Filter by ``condition``, which must exclude invalid dates, and cast the column to a date."""
    filtered_df = rows.filter(condition)
    return (
        filtered_df
        if _is_date_type(rows, column)
        else filtered_df.withColumn(column, key_to_date(named(column)))
    )


def _is_date_type(rows: DataFrame, column: str) -> bool:
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, (DateType, StringType, IntegralType)):
        raise TypeError(f"{column} must be a date, text or an integer, not {data_type}")
    return isinstance(data_type, DateType)


def _to_date_literals(rows: DataFrame, column: str, dates: Iterable[date]) -> list[str]:
    if _is_date_type(rows, column):
        return [date_literal(day) for day in dates]
    quote = "'" if isinstance(rows.schema[column].dataType, StringType) else ""
    return [f"{quote}{day_key(day)}{quote}" for day in dates]
