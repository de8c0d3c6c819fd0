"""Headers and column order for wide reports, and conversion back to long format."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.dates import date_key, format_period_label
from snapgrid.operators.calendar import date_list
from snapgrid.operators.columns import rename_columns, select_columns
from snapgrid.operators.ordering import nulls_last, number_rows, sort_rows
from snapgrid.operators.pivot import dated_column_name, unpivot_by_date
from snapgrid.plans.spec import ReportSpec


class MetricColumn(NamedTuple):
    """A report column that holds one metric on one date."""

    header: str
    metric: str
    day: date


def order_columns(
    wide_df: DataFrame, spec: ReportSpec, dates: Sequence[date]
) -> DataFrame:
    """Select the keys, the metric columns by descending date, then the latest-value columns."""
    dates_desc = sorted(dates, reverse=True)
    metric_columns = [
        dated_column_name(metric, day) for day in dates_desc for metric in spec.metrics
    ]
    return select_columns(
        wide_df, [*spec.entity_keys, *metric_columns, *spec.latest_columns]
    )


def label_metrics(
    wide_df: DataFrame, spec: ReportSpec, dates: Sequence[date]
) -> DataFrame:
    """Rename each ``{metric}_{yyyyMMdd}`` to ``{label}_{yyyyMMdd}``."""
    headers = {
        dated_column_name(metric, day): dated_column_name(spec.label(metric), day)
        for day in dates
        for metric in spec.metrics
    }
    return rename_columns(wide_df, headers)


def localize_headers(wide_df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Rename the entity key columns to their display headers."""
    return rename_columns(wide_df, dict(zip(spec.entity_keys, spec.key_headers)))


def prepend_period(
    wide_df: DataFrame, spec: ReportSpec, dates: Sequence[date]
) -> DataFrame:
    """Add the period label as the first column if ``spec.period_header`` is set."""
    if not spec.period_header:
        return wide_df
    return wide_df.select(
        F.lit(format_period_label(dates)).alias(spec.period_header), "*"
    )


def apply_report_layout(
    wide_df: DataFrame, spec: ReportSpec, dates: Sequence[date]
) -> DataFrame:
    """Apply the report's column order, display headers and period label to pivoted rows."""
    labelled_df = label_metrics(order_columns(wide_df, spec, dates), spec, dates)
    return prepend_period(localize_headers(labelled_df, spec), spec, dates)


def sort_report(report_df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Sort a report by its entity keys in code point order, with nulls last."""
    return sort_rows(report_df, nulls_last(spec.key_headers))


def paginate(report_df: DataFrame, spec: ReportSpec, rows_per_page: int) -> DataFrame:
    """Add each row's ``position`` in the sorted report, its ``page`` and its ``page_row``."""
    if rows_per_page < 1:
        raise ValueError("A page must hold at least one row")
    return number_rows(report_df, nulls_last(spec.key_headers)).selectExpr(
        "*",
        f"(position - 1) DIV {rows_per_page} + 1 AS page",
        f"(position - 1) % {rows_per_page} + 1 AS page_row",
    )


def build_column_dictionary(df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Describe each column of a report over all dates in ``df``, without building the report."""

    def build_entry(
        header: Column, metric: str | None = None, day: Column | None = None
    ) -> Column:
        return F.struct(
            header.alias("header"),
            F.lit(metric).cast("string").alias("metric"),
            F.lit(day).cast("date").alias(spec.date_column),
        )

    def build_metric_entries(day: Column) -> Column:
        date_suffix = date_key(day)
        return F.array(
            *[
                build_entry(F.concat(F.lit(f"{spec.label(m)}_"), date_suffix), m, day)
                for m in spec.metrics
            ]
        )

    entries = F.concat(
        F.array(*[build_entry(F.lit(header)) for header in spec.leading_headers]),
        F.flatten(F.transform("dates", build_metric_entries)),
        F.array(*[build_entry(F.lit(header)) for header in spec.latest_columns]),
    )
    exploded_df = date_list(df, spec.date_column).select(F.posexplode(entries))
    return exploded_df.selectExpr("bigint(pos + 1) AS position", "col.*")


def parse_metric_columns(report_df: DataFrame, spec: ReportSpec) -> list[MetricColumn]:
    """Parse the metric and date from each of a report's ``{label}_{yyyyMMdd}`` headers."""
    metrics_by_label = {spec.label(metric): metric for metric in spec.metrics}
    matches = (
        re.fullmatch(r"(.*)_([0-9]{8})", header, re.DOTALL)
        for header in report_df.columns
    )
    return [
        MetricColumn(match[0], metrics_by_label[match[1]], date.fromisoformat(match[2]))
        for match in matches
        if match and match[1] in metrics_by_label
    ]


def restore_column_names(report_df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Rename display headers back to ``period``, the entity keys and ``{metric}_{yyyyMMdd}``."""
    metric_columns = parse_metric_columns(report_df, spec)
    renames = {
        column.header: dated_column_name(column.metric, column.day)
        for column in metric_columns
    }
    renames.update(zip(spec.key_headers, spec.entity_keys))
    if spec.period_header:
        renames[spec.period_header] = "period"
    return rename_columns(report_df, renames)


def unpivot_report(report_df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Unpivot to one row per report row and date, using the long table's column names."""
    metric_columns = parse_metric_columns(report_df, spec)
    dates = sorted({column.day for column in metric_columns})
    metrics = list(dict.fromkeys(column.metric for column in metric_columns))
    long_df = unpivot_by_date(
        restore_column_names(report_df, spec), spec.date_column, dates, metrics
    )
    output_columns = [
        spec.date_column,
        *spec.entity_keys,
        *metrics,
        *spec.latest_columns,
    ]
    return select_columns(long_df, output_columns)
