"""Integrity audits for the (date, code) key, which the sources do not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.operators.calendar import distinct_dates
from snapgrid.operators.columns import stack
from snapgrid.operators.joins import union_all
from snapgrid.operators.lookups import lookup
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.operators.spelling import UnicodeNormalizer
from snapgrid.plans.daily import ROW_COUNT_COLUMNS, count_rows_per_key, aggregate_daily
from snapgrid.plans.long_table import get_entities_by_date
from snapgrid.plans.spec import ENTITY_KEYS
from snapgrid.sources.tables import (
    KEY_COLUMNS,
    SNAPSHOT_TABLES,
    Snapshots,
    filter_valid_rows,
)
from snapgrid.storage import materialize

# A product of doubles is exact up to this limit, and larger reports are too big to export anyway.
_MAX_EXACT_REPORT_ROWS = 10**12


def find_duplicate_keys(sources: Snapshots) -> DataFrame:
    """List the duplicate keys in each table. A ``version_count`` of 1 means exact duplicates."""

    def find_table_duplicates(table_name: str, df: DataFrame) -> DataFrame:
        versions_df = (
            filter_valid_rows(df).groupBy(*df.columns).agg(F.count("*").alias("copies"))
        )
        return (
            versions_df.groupBy(F.lit(table_name).alias("source_table"), *KEY_COLUMNS)
            .agg(
                F.sum("copies").alias("row_count"), F.count("*").alias("version_count")
            )
            .filter("row_count > 1")
        )

    return union_all(
        find_table_duplicates(table.name, df)
        for table, df in zip(SNAPSHOT_TABLES, sources)
    )


def compute_report_fanout(sources: Snapshots) -> DataFrame:
    """Compute the full-history report row count for each entity with duplicate keys.

    Multiplies per-key row counts, so the report rows are never materialized.
    """
    listings_df, valuations_df, ratings_df = sources
    rating_counts_df = aggregate_daily(ratings_df, rating_rows=F.count("*"))
    counts_df = lookup(
        get_entities_by_date(listings_df, valuations_df), rating_counts_df, KEY_COLUMNS
    )
    daily_fanout_sql = " * ".join(
        f"coalesce(double({name}), 1)" for name in ROW_COUNT_COLUMNS
    )
    total_fanout = F.product("repeats")
    return (
        counts_df.withColumn("repeats", F.expr(daily_fanout_sql))
        .filter("repeats > 1")
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.count("*").alias("repeated_dates"),
            F.max("repeats").try_cast("long").alias("max_repeats"),
            F.when(total_fanout <= _MAX_EXACT_REPORT_ROWS, total_fanout)
            .cast("long")
            .alias("report_rows"),
            F.sum(F.log10("repeats")).alias("log10_rows"),
        )
    )


def compute_join_coverage(sources: Snapshots) -> DataFrame:
    """Compute valuation and rating coverage of listed codes, and count unlisted codes, per date."""
    is_listed, has_valuation, has_rating = (
        F.col(name) > 0 for name in ROW_COUNT_COLUMNS
    )
    return (
        count_rows_per_key(sources)
        .filter("code IS NOT NULL")
        .groupBy(DATE_COLUMN)
        .agg(
            F.count_if(is_listed).alias("listed"),
            F.count_if(is_listed & has_valuation).alias("with_valuation"),
            F.count_if(is_listed & has_rating).alias("with_rating"),
            F.count_if(is_listed & has_valuation & has_rating).alias("with_both"),
            F.count_if(~is_listed).alias("unlisted"),
        )
        .withColumn("complete_share", F.try_divide("with_both", "listed"))
    )


def find_orphan_keys(sources: Snapshots) -> DataFrame:
    """List valuation and rating keys that have no listing, with the reason and a suggested fix.

    The suggested code is the smallest code listed on that date that matches after normalizing
    character width, surrounding whitespace and case.
    """
    is_listed = F.col("listing_rows") > 0
    keys_df = materialize(
        count_rows_per_key(sources)
        .filter("code IS NOT NULL")
        .withColumn(
            "ever_listed", F.bool_or(is_listed).over(Window.partitionBy("code"))
        )
    )
    keys_df = UnicodeNormalizer.of(keys_df, ["code"]).with_normal_form(
        keys_df, "code", "normal_code"
    )
    listed_df = keys_df.filter(is_listed)
    suggestions_df = listed_df.groupBy(DATE_COLUMN, "normal_code").agg(
        F.min("code").alias("suggested_code")
    )
    calendar_df = F.broadcast(
        distinct_dates(listed_df).withColumn("date_listed", F.lit(True))
    )
    orphans_df = lookup(
        keys_df.filter(~is_listed), suggestions_df, [DATE_COLUMN, "normal_code"]
    )
    reason = (
        F.when(F.isnull("date_listed"), "date_unlisted")
        .when(F.isnotnull("suggested_code"), "spelling")
        .when(~F.col("ever_listed"), "code_unlisted")
        .otherwise("missing_day")
    )
    counts_by_table = {
        "valuations": [F.col("valuation_rows").alias("row_count")],
        "ratings": [F.col("rating_rows").alias("row_count")],
    }
    return (
        orphans_df.join(calendar_df, DATE_COLUMN, "left")
        .select("*", stack("source_table", counts_by_table))
        .filter("row_count > 0")
        .select(
            "source_table",
            *KEY_COLUMNS,
            "row_count",
            reason.alias("reason"),
            "suggested_code",
        )
    )


def find_split_entities(listings_df: DataFrame, valuations_df: DataFrame) -> DataFrame:
    """Find codes split across report rows by differing names or by differing or missing sectors."""
    has_valuation = F.isnotnull("valuation_rows")
    has_sector = F.isnotnull("sector")
    # Only dates without a sector matter, so null out the rest and deduplicate before counting.
    causes_df = get_entities_by_date(
        filter_valid_rows(listings_df), valuations_df
    ).select(
        *ENTITY_KEYS,
        F.when(~has_valuation, F.col(DATE_COLUMN)).alias("unvalued"),
        F.when(has_valuation & ~has_sector, F.col(DATE_COLUMN)).alias("null_sector"),
    )
    return (
        causes_df.distinct()
        .groupBy("code")
        .agg(
            F.count_distinct(F.struct("name", "sector")).alias("entity_count"),
            F.count_distinct(F.struct("name")).alias("name_count"),
            F.count_distinct("sector").alias("sector_count"),
            F.count_distinct("unvalued").alias("unvalued_dates"),
            F.count_distinct("null_sector").alias("null_sector_dates"),
        )
        .filter("entity_count > 1")
    )
