"""Operators for the calendar of snapshot dates.

A table has at most one distinct date per day of its history, regardless of row count. This low
cardinality makes it safe to collect the dates, aggregate them into an array or broadcast them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions.dates import date_key
from snapgrid.functions.names import named
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.periods import DATE_COLUMN, with_valid_dates


def distinct_dates(df: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    """Return one row per valid date in ``df``."""
    return with_valid_dates(df.select(named(column)), column).distinct()


def collect_snapshot_dates(df: DataFrame, column: str = DATE_COLUMN) -> list[date]:
    """Collect the distinct valid dates in ``df``, oldest first."""
    return sorted(row[0] for row in distinct_dates(df, column).collect())


def date_list(df: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    """Return one row with a ``dates`` array of the distinct valid dates in ``df``, newest first."""
    dates_desc = F.sort_array(F.collect_list(named(column)), asc=False)
    return distinct_dates(df, column).agg(dates_desc.alias("dates"))


def period_label(df: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    """Return one row with the reporting ``period`` label and ``date_count`` for ``df``."""
    return date_list(df, column).select(
        F.array_join(F.transform("dates", date_key), ",").alias("period"),
        F.size("dates").cast("long").alias("date_count"),
    )


def describe_dates(df: DataFrame, column: str = DATE_COLUMN) -> DataFrame:
    """Return each valid date with its key, rank in both orders, ``row_count`` and period label."""
    daily_counts = (
        with_valid_dates(df, column).groupBy(named(column).alias("day")).count()
    )
    dates_desc = F.sort_array(F.collect_list(F.struct("day", "count")), asc=False)
    numbered = daily_counts.agg(dates_desc.alias("days")).select(
        F.posexplode("days").alias("newer", "entry"),
        F.size("days").alias("date_count"),
        F.array_join(F.transform("days.day", date_key), ",").alias("period"),
    )
    return numbered.select(
        F.col("entry.day").alias(column),
        date_key("entry.day").alias("date_key"),
        F.expr("bigint(date_count - newer) AS oldest_first"),
        F.expr("bigint(newer + 1) AS newest_first"),
        F.col("entry.count").alias("row_count"),
        "period",
    )


def calendar_table(spark: SparkSession, dates: Sequence[date]) -> DataFrame:
    """Return a broadcast table of ``dates`` with ``position``, ``previous_date``, ``next_date``."""
    padded = [None, *sorted(dates), None]
    records = [
        (padded[i], i, padded[i - 1], padded[i + 1]) for i in range(1, len(padded) - 1)
    ]
    schema = f"{DATE_COLUMN} date, position long, previous_date date, next_date date"
    return F.broadcast(create_local_table(spark, records, schema))
