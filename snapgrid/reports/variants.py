"""Variants of the date-pivoted stock report with different entities, metrics or sources."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.functions.numbers import nan_to_null
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.lookups import latest_per_key
from snapgrid.operators.periods import Period, filter_by_period
from snapgrid.plans.daily import (
    code_history_window,
    get_daily_prices,
    get_listing_keys,
    aggregate_daily,
)
from snapgrid.plans.layout import prepend_period
from snapgrid.plans.long_table import with_report_names
from snapgrid.plans.spec import ReportSpec
from snapgrid.plans.wide_report import build_report, reshape
from snapgrid.sources.tables import (
    FORECAST_COLUMNS,
    KEY_COLUMNS,
    SCORE_COLUMNS,
    VALUATION_METRICS,
    Snapshots,
    filter_valid_rows,
)

PRICE_MATRIX_SPEC = ReportSpec(entity_keys=("code",), metrics=("price",))

EVENT_REPORT = ReportSpec(
    entity_keys=("user_id",),
    metrics=("event_count", "top_value"),
    latest_columns=("latest_type",),
    latest_keys=("user_id",),
    date_column="day",
)


def get_month_end_dates(dates: Sequence[date]) -> list[date]:
    """Return the latest of ``dates`` in each calendar month."""
    return list({(day.year, day.month): day for day in sorted(dates)}.values())


def build_consolidated_report(sources: Snapshots, dates: Sequence[date]) -> DataFrame:
    """Build the typed report with exactly one row per code.

    The stock report splits a code across rows after a name change or a day without a valuation.
    This report uses each code's latest non-null name and sector. Each metric is aggregated to its
    daily maximum, ignoring nulls and NaNs, so duplicate records do not cause join fan-out.
    """
    listings_df, valuations_df, ratings_df = sources.on(dates)
    valuation_aggs = {name: F.max(nan_to_null(name)) for name in VALUATION_METRICS}
    forecast_aggs = {name: F.max(nan_to_null(name)) for name in FORECAST_COLUMNS}
    score_aggs = {name: F.max(name) for name in ("rating", *SCORE_COLUMNS)}
    daily_df = (
        aggregate_daily(listings_df, name=F.max("name"))
        .join(
            aggregate_daily(valuations_df, sector=F.max("sector"), **valuation_aggs),
            KEY_COLUMNS,
            "left",
        )
        .join(
            aggregate_daily(ratings_df, **forecast_aggs, **score_aggs),
            KEY_COLUMNS,
            "left",
        )
    )
    history_window = code_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_attributes = {
        name: F.last(name, ignorenulls=True).over(history_window)
        for name in ("name", "sector")
    }
    long_df = with_report_names(daily_df.withColumns(latest_attributes))
    return reshape(
        long_df, dates=dates, latest_from=with_report_names(listings_df), repeats=False
    )


def build_valuation_report(
    listings_df: DataFrame,
    valuations_df: DataFrame,
    period: Period,
    spec: ReportSpec,
    required_dates: Iterable[date] = (),
) -> DataFrame:
    """Build a valuation-only report with one column group per listing date in the period.

    Any ``required_dates`` within the period are included even without listings, for downstream
    consumers that depend on their columns. Dates without listings have null metrics and are
    omitted from the period label.
    """
    listing_dates = collect_snapshot_dates(filter_by_period(listings_df, period))
    pivot_dates = [
        *listing_dates,
        *(day for day in required_dates if period.start <= day <= period.end),
    ]
    report_df = build_report(
        [listings_df, valuations_df], pivot_dates, replace(spec, period_header=None)
    )
    return prepend_period(report_df, spec, listing_dates)


def build_price_matrix(listings_df: DataFrame, valuations_df: DataFrame) -> DataFrame:
    """Return one row per listed code and one ``price_yyyyMMdd`` column per listing date.

    Values are null where the code is unlisted or has no valid price; gaps are not forward-filled.
    """
    prices_df = get_listing_keys(listings_df).join(
        get_daily_prices(valuations_df), KEY_COLUMNS, "left"
    )
    return reshape(
        prices_df,
        PRICE_MATRIX_SPEC,
        collect_snapshot_dates(filter_valid_rows(listings_df)),
        repeats=False,
    )


def build_event_report(
    events_df: DataFrame, customers_df: DataFrame, period: Period
) -> DataFrame:
    """Build a daily activity report, with users as entities and event dates as snapshots.

    Each day in the period has an event count and a maximum value. Name and segment come from the
    user's customer record, and ``latest_type`` from the user's latest event in the period.
    """
    period_events_df = events_df.withColumn("day", F.to_date("ts")).filter(
        F.col("day").between(*period)
    )
    daily_df = period_events_df.groupBy("user_id", "day").agg(
        F.count("*").alias("event_count"),
        F.max(nan_to_null("value")).alias("top_value"),
    )
    renamed_df = period_events_df.withColumnRenamed("event_type", "latest_type")
    latest_events_df = latest_per_key(
        renamed_df, ["user_id"], ["day", "ts", "latest_type"]
    )
    report_df = reshape(
        daily_df,
        EVENT_REPORT,
        period.days(),
        latest_from=latest_events_df,
        repeats=False,
    )
    customer_details_df = customers_df.select("c_custkey", "c_name", "c_mktsegment")
    users_df = customer_details_df.toDF("user_id", "name", "segment")
    return report_df.join(users_df, "user_id", "left").select(
        *users_df.columns, *report_df.columns[1:]
    )
