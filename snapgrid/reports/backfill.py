"""Resumable backfill that exports the full history as one report per week."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession

from snapgrid import storage
from snapgrid.functions.dates import format_period_label, week_start
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.joins import SUBSET_KEY_JOIN_CONF
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.plans.long_table import long_table
from snapgrid.plans.spec import STOCK_REPORT, ReportSpec
from snapgrid.plans.wide_report import validate_source_columns, reshape
from snapgrid.session import settings, run_concurrently
from snapgrid.sinks.partitioned import PartitionedTable
from snapgrid.sinks.targets import CsvSheet
from snapgrid.sources.tables import Snapshots

logger = logging.getLogger(__name__)

_FOLDER_PREFIX = "week-"


@dataclass(frozen=True)
class WeeklyReports:
    """A directory containing one text report per Monday-to-Sunday week.

    A week is complete once its directory contains a marker file listing the exported dates. The
    marker is written last, so a partially written week has none, and a week that has gained a date
    since its export has a stale marker.
    """

    spark: SparkSession
    path: str
    spec: ReportSpec = STOCK_REPORT

    def sheet(self, week_start_date: date) -> CsvSheet:
        """Return the CSV target for a week's report."""
        return CsvSheet(f"{self.path}/{_FOLDER_PREFIX}{week_start_date}")

    def finished_weeks(self) -> list[date]:
        """List the start dates of the weeks that have a completion marker."""
        weeks = [
            date.fromisoformat(name.removeprefix(_FOLDER_PREFIX))
            for name in storage.list_folder(self.spark, self.path)
            if name.startswith(_FOLDER_PREFIX)
        ]
        return [
            week
            for week in weeks
            if storage.read_metadata_file(self.spark, self._note(week))
        ]

    def backfill(self, sources: Snapshots) -> dict[date, int]:
        """Export every incomplete or stale week and return the row counts by week start date."""
        validate_source_columns(sources, self.spec)
        dates_by_week = {
            week: list(days)
            for week, days in groupby(
                collect_snapshot_dates(sources.listings), _week_start
            )
        }
        pending_weeks = {
            week: dates
            for week, dates in dates_by_week.items()
            if storage.read_metadata_file(self.spark, self._note(week))
            != format_period_label(dates)
        }
        if not pending_weeks:
            return {}
        staging_table = self._join_once(
            sources.on(list(chain.from_iterable(pending_weeks.values())))
        )
        export_tasks = [
            partial(self._export, staging_table.read([week]), week, days)
            for week, days in pending_weeks.items()
        ]
        return dict(zip(pending_weeks, run_concurrently(self.spark, export_tasks)))

    def _join_once(self, sources: Snapshots) -> PartitionedTable:
        """Stage the long table, partitioned by week, to avoid rescanning the sources per report.

        Rows for the same code are contiguous, which compresses well on disk and in the pivot's
        shuffle. Metrics keep their native types, which are smaller than strings, until export.
        """
        long_df = long_table(*sources, week=week_start(DATE_COLUMN))
        staging_path = storage.new_temp_path(self.spark, "weeks")
        staging_table = PartitionedTable(
            self.spark, staging_path, long_df.schema, ["week"], rebalance=False
        )
        with settings(self.spark, SUBSET_KEY_JOIN_CONF):
            staging_table.overwrite(long_df)
        return staging_table

    def _export(
        self, long_df: DataFrame, week_start_date: date, dates: Sequence[date]
    ) -> int:
        report_df = reshape(long_df, self.spec, dates)
        row_count = self.sheet(week_start_date).replace(
            report_df, self.spec.key_headers
        )
        storage.write_note(
            self.spark, self._note(week_start_date), format_period_label(dates)
        )
        logger.info("Exported %d rows for the week of %s", row_count, week_start_date)
        return row_count

    def _note(self, week_start_date: date) -> str:
        return f"{self.sheet(week_start_date).path}/_finished"


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())
