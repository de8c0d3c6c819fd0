"""Report jobs that run against a data directory.

Jobs that write a report save it under ``output``, which defaults to a new directory in the
cluster's shared storage. They read the result back with a schema that does not depend on the data.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions.dates import date_literal
from snapgrid.operators.calendar import describe_dates, collect_snapshot_dates
from snapgrid.operators.columns import create_local_table, conform_to_schema
from snapgrid.operators.joins import union_all
from snapgrid.operators.periods import (
    DATE_COLUMN,
    filter_by_period,
    filter_by_dates,
    resolve_period,
    with_date_ranges,
)
from snapgrid.operators.pivot import dated_column_name
from snapgrid.plans.layout import (
    build_column_dictionary,
    paginate,
    restore_column_names,
    unpivot_report,
)
from snapgrid.plans.long_table import LONG_COLUMNS, long_table
from snapgrid.plans.spec import ENTITY_KEYS, REPORT_URL_COLUMNS, STOCK_REPORT
from snapgrid.plans.wide_report import build_report
from snapgrid.reports import directory, export, readback, request_log, variants
from snapgrid.reports.backfill import WeeklyReports
from snapgrid.reports.rolling import RollingReport
from snapgrid.session import run_concurrently
from snapgrid.sinks.targets import CsvSheet, CsvWorkbook, ParquetFolder, TextTable
from snapgrid.sources.tables import (
    CUSTOMER,
    EVENTS,
    LISTINGS,
    RATING_LINES,
    REPORT_REQUESTS,
    VALUATION_LINES,
    VALUATION_METRICS,
    VALUATION_UPDATES,
    VALUATIONS,
    read_snapshots,
    read_tables,
    filter_valid_rows,
)
from snapgrid.storage import new_temp_path

logger = logging.getLogger(__name__)


def export_report(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250804-0808",
    output: str | None = None,
) -> DataFrame:
    """Export a date range as a sorted, labelled, all-text CSV report.

    Returns the exported rows, with each row's metric values concatenated with ``|``.
    """
    sheet = CsvSheet(output or new_temp_path(spark, "report"))
    export.export_report(read_snapshots(spark, data_dir), period, sheet)
    return readback.text_rows(spark, sheet)


def export_single_day(
    spark: SparkSession, data_dir: str, day: str = "20250825", table: str | None = None
) -> DataFrame:
    """Export one day's all-text report to a catalog table, creating a new table by default."""
    period = resolve_period(day)
    if period.start != period.end:
        raise ValueError(f"Expected a single day, not the range {day!r}")
    if table:
        target = TextTable(table)
    else:
        target = TextTable(
            f"daily_report_{uuid.uuid4().hex}", new_temp_path(spark, "daily-report")
        )
    export.export_report(read_snapshots(spark, data_dir), period, target)
    metric_columns = [
        dated_column_name(metric, period.start) for metric in STOCK_REPORT.metrics
    ]
    schema = ", ".join(
        f"{name} string"
        for name in ("period", *ENTITY_KEYS, *metric_columns, *REPORT_URL_COLUMNS)
    )
    return conform_to_schema(
        restore_column_names(readback.stored_report(spark, target), STOCK_REPORT),
        schema,
    )


def export_replace_previous(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[str] = (
        "20250804-0808",
        "20250801- 0804",
        "20251228-0105",
        "2025-08-01",
    ),
    output: str | None = None,
) -> DataFrame:
    """Run export requests sequentially against one sheet and summarize its final contents.

    A request that selects rows overwrites the sheet. Empty or malformed requests are skipped.
    """
    sources = read_snapshots(spark, data_dir)
    sheet = CsvSheet(output or new_temp_path(spark, "report"))
    for period_spec in periods:
        try:
            period = resolve_period(period_spec)
        except ValueError as error:
            logger.warning("Request rejected: %s", error)
        else:
            export.export_report(sources, period, sheet)
    return readback.outline(readback.stored_report(spark, sheet)).fillna("")


def export_values_as_delivered(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the report from raw input lines, preserving values such as ``--`` and 4.5.

    Returns the distinct non-empty cells of the exported report.
    """
    sheet = CsvSheet(output or new_temp_path(spark, "delivered-report"))
    tables = read_tables(spark, data_dir, LISTINGS, VALUATION_LINES, RATING_LINES)
    export.export_deliveries(*tables, sheet)
    return readback.report_cells(readback.stored_report(spark, sheet))


def export_month_guarded(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250801-0831",
    output: str | None = None,
) -> DataFrame:
    """Write a month's typed report, quarantining entities whose duplicates would cause fan-out.

    Returns one row per report row and date.
    """
    output_dir = output or new_temp_path(spark, "guarded-report")
    target = ParquetFolder(f"{output_dir}/report")
    quarantine = ParquetFolder(f"{output_dir}/quarantine")
    export.export_guarded(read_snapshots(spark, data_dir), period, target, quarantine)
    return readback.dated_rows(spark, target)


def export_weekly_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full history as weekly reports, skipping weeks already complete in ``output``.

    Returns the size of each stored report.
    """
    reports = WeeklyReports(spark, output or new_temp_path(spark, "weekly-reports"))
    reports.backfill(read_snapshots(spark, data_dir))

    def summarize_week(week_start_date: date) -> DataFrame:
        summary_df = readback.outline(reports.sheet(week_start_date).read(spark)).drop(
            *ENTITY_KEYS
        )
        return summary_df.withColumn(
            "week_start", F.expr(date_literal(week_start_date))
        )

    schema = "week_start date, period string, column_count long, filled_cells long"
    weekly_summaries = run_concurrently(
        spark, [partial(summarize_week, week) for week in reports.finished_weeks()]
    )
    return (
        union_all([create_local_table(spark, [], schema), *weekly_summaries])
        .groupBy("week_start", "period", "column_count")
        .agg(
            F.count("*").alias("row_count"), F.sum("filled_cells").alias("filled_cells")
        )
    )


def export_by_sector(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250825-0829",
    output: str | None = None,
) -> DataFrame:
    """Export a date range as a separate text sheet per sector, and return each sheet's size."""
    workbook = CsvWorkbook(
        output or new_temp_path(spark, "sectors"), STOCK_REPORT.label("sector")
    )
    export.export_report(read_snapshots(spark, data_dir), period, workbook)
    return (
        readback.outline(readback.stored_report(spark, workbook))
        .groupBy("sector")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("code").alias("code_count"),
            F.max("column_count").alias("column_count"),
            F.sum("filled_cells").alias("filled_cells"),
        )
    )


def export_long_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full joined history as long-format CSV and return the exported rows."""
    sheet = CsvSheet(output or new_temp_path(spark, "long-text"))
    export.export_long_text(read_snapshots(spark, data_dir), sheet)
    return sheet.read(spark, LONG_COLUMNS).fillna("")


def merged_long(
    spark: SparkSession, data_dir: str, period: str = "20250801-0831"
) -> DataFrame:
    """Join each listing in a date range to its valuation and rating."""
    return long_table(*read_snapshots(spark, data_dir).within(period))


def wide_report(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("20250802", "20250804", "20250806", "20250808"),
    output: str | None = None,
) -> DataFrame:
    """Write the typed report for ``days``, skipping days without listings.

    Returns one row per report row and date.
    """
    sources = read_snapshots(spark, data_dir)
    dates = collect_snapshot_dates(
        filter_by_dates(sources.listings, map(date.fromisoformat, days))
    )
    target = ParquetFolder(output or new_temp_path(spark, "wide-report"))
    if dates:
        target.replace(build_report(sources, dates))
    return readback.dated_rows(spark, target)


def roll_report_forward(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250805-0807",
    next_day: str = "20250808",
    output: str | None = None,
) -> DataFrame:
    """Write a period's report, then roll it forward using only ``next_day`` from the sources.

    Returns one row per report row and date.
    """
    sources = read_snapshots(spark, data_dir)
    days = resolve_period(period).days()
    report = RollingReport(
        spark, output or new_temp_path(spark, "rolling-report"), len(days)
    )
    report.add(sources.on(days))
    report.advance(
        sources, date.fromisoformat(next_day), since=days[0] + timedelta(days=1)
    )
    return readback.dated_rows(spark, report.target)


def consolidated_month_end_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a typed report of each month's last snapshot with exactly one row per security.

    Returns one row per report row and date.
    """
    sources = read_snapshots(spark, data_dir)
    dates = variants.get_month_end_dates(
        collect_snapshot_dates(filter_valid_rows(sources.listings))
    )
    target = ParquetFolder(output or new_temp_path(spark, "month-ends"))
    if dates:
        target.replace(variants.build_consolidated_report(sources, dates))
    return readback.dated_rows(spark, target)


def price_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per security with a price column per snapshot date, and return it unpivoted."""
    listings_df, valuations_df = read_tables(spark, data_dir, LISTINGS, VALUATIONS)
    target = ParquetFolder(output or new_temp_path(spark, "price-matrix"))
    target.replace(variants.build_price_matrix(listings_df, valuations_df))
    unpivoted_df = unpivot_report(target.read(spark), variants.PRICE_MATRIX_SPEC)
    return conform_to_schema(
        unpivoted_df, f"code string, {DATE_COLUMN} date, price double"
    )


def custom_metric_report(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250908-0912",
    metrics: Sequence[str] = ("pbr", "rating", "price:share_price"),
    fixed_days: Sequence[str] = (
        "20250908",
        "20250909",
        "20250910",
        "20250911",
        "20250912",
    ),
) -> DataFrame:
    """Build a valuation report of user-selected metrics, each given as ``name`` or ``name:label``.

    Metrics missing from the valuations, such as ``rating``, are skipped. Within the period, each
    listing date and each date in ``fixed_days`` gets a group of metric columns.
    """
    labels = {
        name: label or name for name, _, label in (m.partition(":") for m in metrics)
    }
    spec = replace(
        STOCK_REPORT, metrics=tuple(labels), labels=labels, period_header="period"
    )
    listings_df = LISTINGS.read(spark, data_dir)
    valuations_df = VALUATIONS.read(spark, data_dir, optional=VALUATION_METRICS)
    days = map(date.fromisoformat, filter(None, fixed_days))
    return variants.build_valuation_report(
        listings_df, valuations_df, resolve_period(period), spec, days
    )


def event_snapshot_report(
    spark: SparkSession, data_dir: str, period: str = "20240101-0107"
) -> DataFrame:
    """Pivot user events into a wide report with one row per user and a column group per day."""
    events_df, customers_df = read_tables(spark, data_dir, EVENTS, CUSTOMER)
    return variants.build_event_report(events_df, customers_df, resolve_period(period))


def report_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary describing every column of a full-history report."""
    return build_column_dictionary(LISTINGS.read(spark, data_dir), STOCK_REPORT)


def report_sheet_pages(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250804-0808",
    rows_per_page: int = 1000,
) -> DataFrame:
    """Paginate the sorted report, returning each row's position, page and row within the page."""
    sources = read_snapshots(spark, data_dir)
    keys_only_spec = replace(STOCK_REPORT, metrics=(), labels={}, latest_columns=())
    report_df = build_report(
        sources, export.selected_dates(sources, period), keys_only_spec
    )
    paginated_df = paginate(
        report_df.select(*ENTITY_KEYS), keys_only_spec, rows_per_page
    )
    return paginated_df.select("position", "page", "page_row", *ENTITY_KEYS)


def report_to_long(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250804-0806",
    output: str | None = None,
) -> DataFrame:
    """Export a text report, then unpivot it, deriving dates and metrics from the headers alone."""
    sheet = CsvSheet(output or new_temp_path(spark, "report"))
    export.export_report(read_snapshots(spark, data_dir), period, sheet)
    return readback.report_cells(readback.stored_report(spark, sheet))


def report_preview_sample(
    spark: SparkSession, data_dir: str, period: str = "20250801-0831"
) -> DataFrame:
    """Return a deterministic sample of up to 20 report entities per sector."""
    listings_df = filter_by_period(LISTINGS.read(spark, data_dir), period)
    return directory.sample_entities_by_sector(
        listings_df, filter_by_period(VALUATIONS.read(spark, data_dir), period)
    )


def available_dates(
    spark: SparkSession, data_dir: str, period: str = "20250620-0905"
) -> DataFrame:
    """List a range's snapshot dates, ranked in both orders, with row counts and period label."""
    dates_df = describe_dates(filter_by_period(LISTINGS.read(spark, data_dir), period))
    return dates_df.withColumnRenamed("row_count", "listing_rows")


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct (code, name, sector) that can appear in a report."""
    listings_df, valuations_df = read_tables(spark, data_dir, LISTINGS, VALUATIONS)
    return directory.get_distinct_entities(listings_df, valuations_df)


def latest_urls(
    spark: SparkSession, data_dir: str, period: str = "20250616-0808"
) -> DataFrame:
    """Look up each security's three URLs from its latest listing within a date range."""
    return directory.get_latest_urls(
        filter_by_period(LISTINGS.read(spark, data_dir), period)
    )


def parse_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report request's date range string into inclusive start and end dates."""
    parsed_df = with_date_ranges(REPORT_REQUESTS.read(spark, data_dir), "date_spec")
    return parsed_df.select("request_id", "start_date", "end_date", "day_count")


def report_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status (invalid, empty or exported) and result size of every logged request."""
    requests_df = REPORT_REQUESTS.read(spark, data_dir)
    return request_log.compute_request_outcomes(
        requests_df, read_snapshots(spark, data_dir)
    )


def sheet_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the request log to determine the final state of each sheet."""
    return request_log.get_final_sheet_states(
        *read_tables(spark, data_dir, REPORT_REQUESTS, LISTINGS)
    )


def stale_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets made stale by later corrections, and the dates to re-export."""
    tables = read_tables(spark, data_dir, REPORT_REQUESTS, LISTINGS, VALUATION_UPDATES)
    return request_log.find_stale_sheets(*tables)
