"""A persisted report over a rolling window of the most recent snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.plans.long_table import LONG_SCHEMA, long_table
from snapgrid.plans.wide_report import reshape
from snapgrid.sinks.batches import BatchTable
from snapgrid.sinks.targets import ParquetFolder
from snapgrid.sources.tables import Snapshots


class RollingReport:
    """A typed report of the latest ``window_size`` listing dates, stored in ``{path}/report``.

    The report cannot be updated incrementally from its own output, because its rows fan out across
    dates and retain only the latest URLs. The joined long table is therefore persisted in
    ``{path}/long``, and the report is rebuilt from it without rereading the sources.
    """

    def __init__(self, spark: SparkSession, path: str, window_size: int) -> None:
        if window_size < 1:
            raise ValueError("A report must show at least one date")
        self._length = window_size
        self._long = BatchTable(spark, f"{path}/long", LONG_SCHEMA)
        self.target = ParquetFolder(f"{path}/report")

    def advance(
        self, sources: Snapshots, snapshot_date: date, since: date = date.min
    ) -> None:
        """Load one snapshot date, overwriting any data a previous call loaded for that date."""
        self.add(sources.on([snapshot_date]), since=since)

    def add(
        self, sources: Snapshots, batch_id: int = 0, since: date = date.min
    ) -> None:
        """Add a batch of listings and rebuild the report if its window is affected.

        Dates before ``since`` are excluded even if fewer than ``window_size`` remain. Adding the
        same dates with the same ``batch_id`` is idempotent.
        """
        stored_dates = self._long.dates()
        incoming_dates = collect_snapshot_dates(sources.listings)
        window_dates = sorted(
            day for day in {*stored_dates, *incoming_dates} if day >= since
        )[-self._length :]
        dates_to_write = [day for day in incoming_dates if day in window_dates]
        if dates_to_write:
            self._long.write(long_table(*sources.on(dates_to_write)), batch_id)
        if dates_to_write or window_dates != stored_dates[-self._length :]:
            self.target.replace(
                reshape(self._long.read(window_dates), dates=window_dates)
            )
