"""Upsert late-arriving valuation corrections and track their version history.

A correction either replaces the full row for a date and code, or withdraws (deletes) that key. If
a key has several corrections, the latest ``fetched_at`` wins, then the highest ``update_id``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.lookups import latest_per_key, lookup
from snapgrid.operators.ordering import with_position_and_successor
from snapgrid.plans.daily import get_listing_keys
from snapgrid.plans.long_table import long_table
from snapgrid.sinks.batches import RunningAggregate
from snapgrid.sinks.partitioned import PartitionedTable
from snapgrid.sinks.versioned import VersionedTable
from snapgrid.sources.tables import (
    KEY_COLUMNS,
    VALUATION_METRICS,
    VALUATION_UPDATES,
    Snapshots,
    filter_valid_rows,
)
from snapgrid.storage import materialize

_PRECEDENCE_COLUMNS = ("fetched_at", "update_id")
_VALUE_COLUMNS = ("sector", *VALUATION_METRICS)
_STORED_UPDATE_SCHEMA = VALUATION_UPDATES.schema(DateType())


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest correction for each valid date and code."""
    return latest_per_key(
        filter_valid_rows(updates),
        KEY_COLUMNS,
        [*_PRECEDENCE_COLUMNS, "withdrawn", *_VALUE_COLUMNS],
    )


def apply_updates(valuations: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply corrections to the valid valuations. Keys without a correction keep all their rows."""
    merged_df = _upsert_rows(filter_valid_rows(valuations), winning_updates(updates))
    return merged_df.filter("withdrawn IS NOT TRUE").select(
        *KEY_COLUMNS, *_VALUE_COLUMNS
    )


class CorrectedValuations:
    """A persisted valuations table that supports upserting corrections.

    Each corrected key retains its latest correction, with withdrawals kept as tombstones. A stale
    correction therefore cannot overwrite or restore a key, and merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _STORED_UPDATE_SCHEMA)
        self._streamed = RunningAggregate(
            spark, f"{path}/streamed", _STORED_UPDATE_SCHEMA, winning_updates
        )

    def create(self, valuations: DataFrame) -> None:
        """Create the table from the valid valuations if it does not already exist."""
        self._table.create(filter_valid_rows(valuations))

    def merge(self, updates: DataFrame) -> None:
        """Rewrite each affected date partition once. Idempotent and safe to interrupt."""
        valid_updates = filter_valid_rows(updates)
        if affected_dates := collect_snapshot_dates(valid_updates):
            self._table.rewrite(
                affected_dates,
                lambda existing_df: _merge_corrections(existing_df, valid_updates),
            )

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's latest corrections for merge-on-read, without rewriting dates."""
        self._streamed.add(filter_valid_rows(updates), batch_id)

    def read(self) -> DataFrame:
        """Return the current rows; ``update_id`` and ``fetched_at`` are null if uncorrected."""
        df = self._table.read()
        if not self._streamed.is_empty():
            df = _merge_corrections(df, self._streamed.read())
        return df.filter("withdrawn IS NOT TRUE").select(
            *KEY_COLUMNS, *_VALUE_COLUMNS, "update_id", "fetched_at"
        )


def refresh_long_table(
    target: PartitionedTable, sources: Snapshots, updates: DataFrame
) -> list[date]:
    """Rebuild the long table partitions where a listed key is corrected, and return their dates.

    Corrections are logged in the table's ``_corrections`` directory, so a rebuilt partition
    retains those from earlier runs, regardless of run order.
    """
    latest_updates = materialize(winning_updates(updates))
    dates = collect_snapshot_dates(latest_updates)
    change_log = PartitionedTable(
        target.spark, f"{target.path}/_corrections", _STORED_UPDATE_SCHEMA
    )
    change_log.append(latest_updates.join(change_log.read(dates), "update_id", "anti"))
    affected_dates = collect_snapshot_dates(
        latest_updates.join(get_listing_keys(target.read(dates)), KEY_COLUMNS)
    )
    if affected_dates:
        listings, valuations, ratings = sources.on(affected_dates)
        corrected_df = apply_updates(valuations, change_log.read(affected_dates))
        target.replace_partitions(long_table(listings, corrected_df, ratings))
    return affected_dates


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: numbered versions per key with contiguous validity intervals."""
    versions = with_position_and_successor(
        filter_valid_rows(updates).distinct(), KEY_COLUMNS, _PRECEDENCE_COLUMNS
    )
    return versions.selectExpr(
        "update_id",
        *KEY_COLUMNS,
        *_VALUE_COLUMNS,
        "withdrawn",
        "position AS version",
        "fetched_at AS valid_from",
        "successor.fetched_at AS valid_to",
        "successor IS NULL AND NOT withdrawn AS is_current",
    )


def get_valuations_as_of(
    valuations: DataFrame, updates: DataFrame, as_of: datetime
) -> DataFrame:
    """Return point-in-time valuations, applying only corrections fetched at or before ``as_of``."""
    return apply_updates(valuations, updates.filter(F.col("fetched_at") <= as_of))


def _merge_corrections(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    latest_updates = winning_updates(
        updates.unionByName(existing_df.filter("update_id IS NOT NULL"))
    )
    return _upsert_rows(existing_df.filter("update_id IS NULL"), latest_updates)


def _upsert_rows(existing_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
    unchanged_df = lookup(
        existing_df, latest_updates.select(*KEY_COLUMNS), KEY_COLUMNS, "anti"
    )
    return unchanged_df.unionByName(latest_updates, allowMissingColumns=True)
