"""Individual export steps, exposed as standalone jobs.

Use these to debug a report by running a single step against a data directory and inspecting which
rows a filter keeps, what a join adds, or how the columns are laid out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions import dates as date_functions
from snapgrid.functions import text
from snapgrid.functions.numbers import nan_to_null
from snapgrid.operators import (
    calendar,
    columns,
    joins,
    lookups,
    ordering,
    periods,
    pivot,
)
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.plans import layout
from snapgrid.plans.long_table import long_table, with_report_names
from snapgrid.plans.spec import (
    ENTITY_KEYS,
    REPORT_URL_COLUMNS,
    STOCK_REPORT,
    ReportSpec,
)
from snapgrid.plans.wide_report import pivot_sources
from snapgrid.reports import export, readback
from snapgrid.sinks.targets import CsvSheet, ParquetFolder
from snapgrid.sources.tables import (
    KEY_COLUMNS,
    LISTINGS,
    RATINGS,
    SNAPSHOT_TABLES,
    URL_COLUMNS,
    VALUATION_UPDATES,
    VALUATIONS,
    read_snapshots,
)
from snapgrid.storage import materialize, new_temp_path
from snapgrid.store.corrections import winning_updates


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three snapshot tables with their schemas and union them, tagged by source table."""
    return joins.union_all(
        table.read(spark, data_dir).select(F.lit(table.name).alias("source_table"), "*")
        for table in SNAPSHOT_TABLES
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its row count, parsed date (null if invalid) and date key."""
    date_counts_df = (
        LISTINGS.read(spark, data_dir)
        .groupBy(DATE_COLUMN)
        .agg(F.count("*").alias("listing_rows"))
    )
    parsed_date = periods.parse_date_column(date_counts_df)
    return date_counts_df.select(
        F.col(DATE_COLUMN).cast("string").alias("stored_text"),
        "listing_rows",
        parsed_date.alias(DATE_COLUMN),
        date_functions.date_key(parsed_date).alias("date_key"),
    )


def filter_date_range(
    spark: SparkSession, data_dir: str, period: str = "20250801-0831"
) -> DataFrame:
    """Filter listings to an inclusive date range."""
    return periods.filter_by_period(LISTINGS.read(spark, data_dir), period)


def filter_date_list(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("20250630", "20250731", "20250829"),
) -> DataFrame:
    """Filter listings to the given dates."""
    return periods.filter_by_dates(
        LISTINGS.read(spark, data_dir), map(date.fromisoformat, days)
    )


def snapshot_slice(
    spark: SparkSession, data_dir: str, day: str = "20250808"
) -> DataFrame:
    """Return the joined rows for a single snapshot date."""
    return long_table(*read_snapshots(spark, data_dir).on([date.fromisoformat(day)]))


def sort_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all snapshot dates in both ascending and descending order."""
    dates_df = calendar.describe_dates(LISTINGS.read(spark, data_dir))
    return dates_df.select(DATE_COLUMN, "oldest_first", "newest_first")


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label that lists all snapshot dates, newest first."""
    return calendar.period_label(LISTINGS.read(spark, data_dir))


def join_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join sector and valuation metrics onto the listings."""
    return long_table(
        _read_listing_names(spark, data_dir), VALUATIONS.read(spark, data_dir)
    )


def join_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ratings and scores onto the listings, including those without a valuation."""
    return long_table(
        _read_listing_names(spark, data_dir), RATINGS.read(spark, data_dir)
    )


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full joined history with the column names and order used in reports."""
    return long_table(*read_snapshots(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the long table has the required report columns, and select only those."""
    required_columns = STOCK_REPORT.required_columns
    long_df = long_table(*read_snapshots(spark, data_dir))
    return columns.require_columns(long_df, required_columns, "the long table").select(
        *required_columns
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the date and URL columns from the joined rows, leaving the keys and metrics."""
    return project_alias(spark, data_dir).drop(DATE_COLUMN, *REPORT_URL_COLUMNS)


def drop_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valuation to its pending correction, dropping the correction's conflicting columns."""
    valuations_df = periods.with_valid_dates(VALUATIONS.read(spark, data_dir))
    updates_df = winning_updates(VALUATION_UPDATES.read(spark, data_dir))
    return lookups.lookup(
        valuations_df,
        columns.drop_conflicting_columns(updates_df, valuations_df, KEY_COLUMNS),
        KEY_COLUMNS,
    )


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to listings, ordered by date descending, then by code and name."""
    listings_df = periods.with_valid_dates(_read_listing_names(spark, data_dir))
    return ordering.number_rows(
        listings_df, [F.desc(DATE_COLUMN), *ordering.nulls_last(["code", "name"])]
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and URLs of each code's latest listing across the full history."""
    listings_df = periods.with_valid_dates(LISTINGS.read(spark, data_dir))
    return lookups.latest_per_key(listings_df, ["code"], [DATE_COLUMN, *URL_COLUMNS])


def attach_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct (code, name) pair to the URLs of that code's latest listing."""
    listings_df = with_report_names(
        periods.with_valid_dates(LISTINGS.read(spark, data_dir))
    )
    history_df = lookups.with_salted_key(listings_df, ["code"], salt_from=["name"])
    names_df = history_df.select("code", "name", lookups.SALTED_KEY).distinct()
    return lookups.attach_latest(names_df, history_df, DATE_COLUMN, REPORT_URL_COLUMNS)


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one maximum price column per month, using a null-safe join on the entity keys."""
    prices_df, dates = _read_entity_prices(spark, data_dir)
    monthly_highs_df = materialize(
        prices_df.groupBy(
            *ENTITY_KEYS, F.trunc(DATE_COLUMN, "month").alias(DATE_COLUMN)
        ).max("price")
    )
    headers_by_month = {
        day.replace(day=1): f"high_{date_functions.day_key(day)[:6]}" for day in dates
    }
    monthly_dfs = [
        periods.filter_by_dates(monthly_highs_df, [month])
        .drop(DATE_COLUMN)
        .toDF(*ENTITY_KEYS, header)
        for month, header in headers_by_month.items()
    ]
    return joins.align_snapshots(
        monthly_dfs or [monthly_highs_df.select(*ENTITY_KEYS)], ENTITY_KEYS
    )


def pivot_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each entity's twenty metrics into one column group per snapshot date, oldest first."""
    return _pivot_full_history(
        spark, data_dir, replace(STOCK_REPORT, latest_columns=())
    )[0]


def order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange the pivoted columns in report order: keys, metrics by date (newest first), URLs."""
    wide_df, dates = _pivot_full_history(spark, data_dir)
    return layout.order_columns(wide_df, STOCK_REPORT, dates)


def label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename each pivoted column using its metric's Japanese label and its date."""
    wide_df, dates = _pivot_full_history(spark, data_dir)
    return layout.label_metrics(wide_df, STOCK_REPORT, dates)


def localize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the pivoted table's code, name and sector columns to their Japanese headers."""
    return layout.localize_headers(
        _pivot_full_history(spark, data_dir)[0], STOCK_REPORT
    )


def prepend_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a period label column that lists the pivoted dates."""
    wide_df, dates = _pivot_full_history(spark, data_dir)
    return layout.prepend_period(wide_df, STOCK_REPORT, dates)


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``position`` to the pivoted rows, ordered by code, name and sector with nulls last."""
    add_row_numbers = partial(
        ordering.number_rows, order=ordering.nulls_last(ENTITY_KEYS)
    )
    return layout.localize_headers(
        _pivot_full_history(spark, data_dir, then=[add_row_numbers])[0], STOCK_REPORT
    )


def render_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all valuation columns as spreadsheet cell strings."""
    return text.render_text(VALUATIONS.read(spark, data_dir))


def overwrite_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the long table, overwrite it with the narrower valuations table, and read it back."""
    sources = read_snapshots(spark, data_dir)
    target = ParquetFolder(output or new_temp_path(spark, "published"))
    target.replace(long_table(*sources))
    target.replace(sources.valuations)
    return target.read(spark)


def export_row_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full history in long format and return the row count observed during the write."""
    sheet = CsvSheet(output or new_temp_path(spark, "long-text"))
    row_count = export.export_long_text(read_snapshots(spark, data_dir), sheet)
    return columns.create_local_table(spark, [(row_count,)], "row_count long")


def empty_range(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250908-0912",
    empty: str = "20250912-0908",
    output: str | None = None,
) -> DataFrame:
    """Export a period and then an empty range to the same sheet, and return its final contents."""
    sources = read_snapshots(spark, data_dir)
    sheet = CsvSheet(output or new_temp_path(spark, "report"))
    for export_period in (period, empty):
        export.export_report(sources, export_period, sheet)
    return readback.text_rows(spark, sheet)


def _read_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return LISTINGS.read(spark, data_dir).select(*KEY_COLUMNS, "name")


def _read_entity_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[date]]:
    """Return every listing with its sector and price (NaN as null), and all snapshot dates."""
    prices_df = join_valuations(spark, data_dir).select(
        DATE_COLUMN, *ENTITY_KEYS, nan_to_null("price").alias("price")
    )
    return prices_df, calendar.collect_snapshot_dates(LISTINGS.read(spark, data_dir))


def _pivot_full_history(
    spark: SparkSession,
    data_dir: str,
    spec: ReportSpec = STOCK_REPORT,
    then: Sequence[pivot.PackedTransform] = (),
) -> tuple[DataFrame, list[date]]:
    """Pivot the full history as an export would, and return it with all snapshot dates."""
    sources = read_snapshots(spark, data_dir)
    dates = calendar.collect_snapshot_dates(sources.listings)
    return pivot_sources(sources, dates, spec, then=then), dates
