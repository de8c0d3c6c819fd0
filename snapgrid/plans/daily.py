"""Daily aggregates of the snapshot tables, with one row per code and date.

Rows are partially aggregated before the shuffle. The result has at most one row per code and day,
regardless of duplicates in the source, so a window partitioned by code is always small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapgrid.functions.numbers import positive
from snapgrid.operators.joins import union_all
from snapgrid.operators.periods import DATE_COLUMN, with_valid_dates
from snapgrid.sources.tables import (
    GRADES,
    KEY_COLUMNS,
    SCORE_COLUMNS,
    Snapshots,
    filter_valid_rows,
)

ROW_COUNT_COLUMNS = ("listing_rows", "valuation_rows", "rating_rows")


def code_history_window() -> WindowSpec:
    """Return a window partitioned by code and ordered by ascending date."""
    return Window.partitionBy("code").orderBy(DATE_COLUMN)


def aggregate_daily(df: DataFrame, **values: Column) -> DataFrame:
    """Compute the named aggregates per code and date, skipping missing codes and invalid dates."""
    return (
        filter_valid_rows(df)
        .groupBy(*KEY_COLUMNS)
        .agg(*[expr.alias(name) for name, expr in values.items()])
    )


def get_listing_keys(listings: DataFrame) -> DataFrame:
    """Return the distinct date and code pairs in the listings."""
    return filter_valid_rows(listings.select(*KEY_COLUMNS)).distinct()


def get_daily_names(listings: DataFrame) -> DataFrame:
    """Return the maximum name per listed code and date, or null if there is none."""
    return aggregate_daily(listings, name=F.max("name"))


def get_daily_prices(valuations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the maximum finite positive ``price`` for each code and date that has one."""
    return aggregate_daily(
        valuations, price=F.max(positive("price")), **extra_aggs
    ).filter("price IS NOT NULL")


def get_daily_pe_ratios(valuations: DataFrame) -> DataFrame:
    """Return the maximum sector and finite positive ``per`` for each code and date with a P/E."""
    daily_df = aggregate_daily(
        valuations, sector=F.max("sector"), per=F.max(positive("per"))
    )
    return daily_df.filter("per IS NOT NULL")


def get_daily_scores(ratings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the maximum of each of the eleven scores per code and date."""
    return aggregate_daily(
        ratings, **{score: F.max(score) for score in SCORE_COLUMNS}, **extra_aggs
    )


def get_complete_scores(ratings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the rows of :func:`get_daily_scores` where all eleven scores are present."""
    return get_daily_scores(ratings, **extra_aggs).dropna(subset=list(SCORE_COLUMNS))


def best_grade() -> Column:
    """Aggregate ``rating`` to the best grade, ignoring values that are not exactly A to E."""
    # Aggregate the character code: unlike a string, it allows a hash aggregate and avoids a sort.
    return F.char(F.min(F.when(F.col("rating").isin(*GRADES), F.ascii("rating"))))


def count_rows_per_key(sources: Snapshots) -> DataFrame:
    """Count rows per valid date and code in each of the three tables, grouping null codes."""
    return sum_counts(union_keys_with_source_flags(sources))


def union_keys_with_source_flags(sources: Snapshots) -> DataFrame:
    """Union the keys of rows with valid dates, flagging their source in ``ROW_COUNT_COLUMNS``."""
    return union_all(
        with_valid_dates(table).selectExpr(
            *KEY_COLUMNS,
            *[f"{name == source_flag:d}L AS {name}" for name in ROW_COUNT_COLUMNS],
        )
        for source_flag, table in zip(ROW_COUNT_COLUMNS, sources)
    )


def sum_counts(keys: DataFrame) -> DataFrame:
    """Sum the ``ROW_COUNT_COLUMNS`` per key."""
    return keys.groupBy(*KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in ROW_COUNT_COLUMNS]
    )
