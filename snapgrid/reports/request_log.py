"""Batch analysis of the report request log: request outcomes and sheet states."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.functions.dates import date_array, date_key
from snapgrid.operators.calendar import calendar_table, collect_snapshot_dates
from snapgrid.operators.lookups import lookup
from snapgrid.operators.periods import DATE_COLUMN, with_date_ranges
from snapgrid.plans.daily import (
    code_history_window,
    count_rows_per_key,
    get_listing_keys,
    aggregate_daily,
)
from snapgrid.plans.spec import STOCK_REPORT
from snapgrid.sources.tables import KEY_COLUMNS, Snapshots

# Default export target for requests that omit the workbook or sheet name.
DEFAULT_TARGET = {"workbook": "MarketData", "sheet_name": "StockData_統合"}


def compute_request_outcomes(requests_df: DataFrame, sources: Snapshots) -> DataFrame:
    """Classify each request as invalid, empty or exported, and compute its result size.

    The sources are pre-aggregated once per range of snapshot dates. Requests join to that summary,
    so the cost of processing the snapshots does not grow with the number of requests.
    """
    dates = collect_snapshot_dates(sources.listings)
    request_sizes_df = lookup(
        _with_selected_date_positions(requests_df, dates),
        _compute_range_sizes(sources, dates),
        ["first", "last"],
    )
    date_count = F.col("date_count")
    is_valid = date_count.isNotNull()
    has_dates = date_count > 0
    return request_sizes_df.select(
        "request_id",
        F.when(has_dates, "exported")
        .when(is_valid, "empty")
        .otherwise("invalid")
        .alias("status"),
        "date_count",
        F.when(has_dates, F.get(date_array(dates), F.col("last") - 1)).alias(
            "newest_date"
        ),
        (STOCK_REPORT.fixed_width + len(STOCK_REPORT.metrics) * date_count).alias(
            "column_count"
        ),
        *[
            F.when(is_valid, F.zeroifnull(name)).alias(name)
            for name in ("code_count", "long_rows")
        ],
    )


def get_final_sheet_states(requests_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Replay the request log to find the last request that wrote each sheet.

    Invalid and empty requests leave a sheet unchanged, so its contents come from the latest
    request that selected at least one date.
    """
    dates = collect_snapshot_dates(listings_df)
    period = _format_period_label(_slice_to_exported_range(date_array(dates))).alias(
        "period"
    )
    return (
        _replay_requests(requests_df, dates)
        .select("*", "held.request_id", period)
        .drop("held")
    )


def find_stale_sheets(
    requests_df: DataFrame, listings_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """List sheets containing dates for which a listed security was corrected after the export.

    Only each date's latest correction timestamp matters, which avoids joining sheets to updates.
    """
    corrections_df = aggregate_daily(updates_df, fetched_at=F.max("fetched_at"))
    listed_corrections_df = get_listing_keys(listings_df).join(
        corrections_df, KEY_COLUMNS
    )
    corrected_at_by_date = dict(
        listed_corrections_df.groupBy(DATE_COLUMN)
        .agg(F.unix_micros(F.max("fetched_at")))
        .collect()
    )
    dates = collect_snapshot_dates(listings_df)
    correction_timestamps = F.lit(
        [corrected_at_by_date.get(day) for day in dates]
    ).cast("array<long>")
    written_at = F.unix_micros("held.requested_at")
    nullable_stale_dates = F.zip_with(
        _slice_to_exported_range(date_array(dates)),
        _slice_to_exported_range(correction_timestamps),
        lambda day, corrected_at: F.when(corrected_at > written_at, day),
    )
    stale_dates = _format_period_label(F.array_compact(nullable_stale_dates)).alias(
        "stale_dates"
    )
    return (
        _replay_requests(requests_df, dates)
        .select(*DEFAULT_TARGET, "held.request_id", "held.requested_at", stale_dates)
        .filter("stale_dates != ''")
    )


def _replay_requests(requests_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count requests and writes per sheet, and return the latest write in the ``held`` struct."""
    is_write = F.col("date_count") > 0
    write_record = F.when(
        is_write, F.struct("requested_at", "request_id", "first", "date_count")
    )
    return (
        _with_selected_date_positions(requests_df.fillna(DEFAULT_TARGET), dates)
        .groupBy(*DEFAULT_TARGET)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_write).alias("write_count"),
            F.max(write_record).alias("held"),
        )
    )


def _slice_to_exported_range(daily_values: Column) -> Column:
    return F.slice(daily_values, F.col("held.first"), F.col("held.date_count"))


def _format_period_label(ascending_dates: Column) -> Column:
    return F.array_join(F.transform(F.reverse(ascending_dates), date_key), ",")


def _with_selected_date_positions(
    requests_df: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Add the 1-based ``first`` and ``last`` positions of the selected dates, and their count."""
    snapshot_dates = date_array(dates)
    positions = {
        "first": F.size(F.filter(snapshot_dates, lambda day: day < F.col("start_date")))
        + 1,
        "last": F.size(F.filter(snapshot_dates, lambda day: day <= F.col("end_date"))),
    }
    date_count = F.greatest(F.col("last") - F.col("first") + 1, F.lit(0)).cast("long")
    return (
        with_date_ranges(requests_df, "date_spec")
        .withColumns(positions)
        .withColumn("date_count", F.when(F.col("start_date").isNotNull(), date_count))
    )


def _compute_range_sizes(sources: Snapshots, dates: Sequence[date]) -> DataFrame:
    """Count the distinct codes and joined rows for every date range, ``first`` to ``last``.

    A listing is a code's first occurrence in a range if and only if its previous listing precedes
    the range. Counting first occurrences replaces a distinct count per range with two running sums.
    """
    listed_df = count_rows_per_key(sources).filter("listing_rows > 0")
    join_fanout = F.expr(
        "if(code IS NULL, 1, greatest(valuation_rows, 1) * greatest(rating_rows, 1))"
    )
    counts_df = (
        listed_df.join(calendar_table(sources.spark, dates), DATE_COLUMN)
        .withColumn(
            "previous", F.lag("position", default=0).over(code_history_window())
        )
        .groupBy(F.col("position").alias("last"), "previous")
        .agg(
            F.count("code").alias("codes"),
            F.sum(F.col("listing_rows") * join_fanout).alias("rows"),
        )
    )
    # Add a zero-count row at position 0 for each date so every possible range start is covered.
    zero_counts_df = sources.spark.range(1, len(dates) + 1, numPartitions=1).selectExpr(
        "id AS last", "0L AS previous", "0L AS codes", "0L AS rows"
    )
    date_window = Window.partitionBy("last")
    previous_position_window = date_window.orderBy("previous")
    increments_df = (
        counts_df.unionByName(zero_counts_df)
        .select(
            "last",
            "previous",
            F.coalesce(F.lead("previous").over(previous_position_window), "last").alias(
                "until"
            ),
            F.sum("codes").over(previous_position_window).alias("codes"),
            F.sum("rows").over(date_window).alias("rows"),
        )
        .filter("previous < until")
        .withColumn("first", F.expr("explode(sequence(previous + 1, until))"))
    )
    cumulative_window = Window.partitionBy("first").orderBy("last")
    return increments_df.select(
        "first",
        "last",
        F.sum("codes").over(cumulative_window).alias("code_count"),
        F.sum("rows").over(cumulative_window).alias("long_rows"),
    )
