"""Incremental tables written in numbered batches, which may be replayed after a restart.

Writes are idempotent: a replayed batch overwrites its own partitions instead of adding duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapgrid import storage
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.lookups import lookup
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.sinks.partitioned import PartitionedTable

BATCH_COLUMN = "batch"

_FOLDED_AT_ONCE = 8


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting its partition if it exists."""
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return PartitionedTable(
            self.spark, self.path, self.schema, [BATCH_COLUMN]
        ).read()


@dataclass(frozen=True)
class RunningAggregate:
    """An incremental aggregate over all batches, such as the sum or latest row per key.

    ``combine`` must accept its own output. Each batch stores only its partial aggregate, so write
    cost is proportional to batch size, and partial aggregates are merged on read. To keep reads
    fast, every 8th batch compacts the previous 7 into its partition, every 64th also merges the
    previous 7 compacted partitions, and so on. Batch IDs must be consecutive from 0, as in
    Structured Streaming.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Aggregate and write one batch, compacting earlier ones when due, then mark it complete."""
        previous_df = self._folders.read(
            _iter_covering_folders(batch_id - _span(batch_id) + 1, batch_id - 1)
        )
        combined_df = self.combine(
            previous_df.unionByName(df.select(*self.schema.names))
        )
        BatchLog(self.spark, self.path, self.schema).write(combined_df, batch_id)
        storage.write_note(self.spark, self._note(batch_id), "")

    def is_empty(self) -> bool:
        """Return True if no batch has been written, without scanning data."""
        return not self._folders.partitions()

    def read(self) -> DataFrame:
        """Return the aggregate as of the latest batch with a completion marker."""
        batch_ids = sorted(map(int, self._folders.partitions()), reverse=True)
        latest_complete_id = next(
            (n for n in batch_ids if storage.exists(self.spark, self._note(n))), -1
        )
        return self.combine(
            self._folders.read(_iter_covering_folders(0, latest_complete_id))
        )

    @property
    def _folders(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path, self.schema, [BATCH_COLUMN])

    def _note(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}/_complete"


class BatchTable:
    """A Parquet table partitioned by date and batch ID, allowing partition pruning by date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str = DATE_COLUMN,
    ) -> None:
        schema_with_batch = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
        self._date_column = date_column
        self._table = PartitionedTable(
            spark, path, schema_with_batch, [date_column, BATCH_COLUMN]
        )

    def dates(self) -> list[date]:
        """List the stored dates, oldest first."""
        return [date.fromisoformat(value) for value in self._table.partitions()]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Return the rows of all batches, optionally filtered to ``dates``."""
        return self._table.read(dates).drop(BATCH_COLUMN)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, overwriting any matching (date, batch) partitions."""
        self._table.replace_partitions(
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        )

    def write_unseen(
        self, df: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Write and return the distinct rows whose ``keys`` do not appear in any earlier batch.

        Rows with equal keys must be exact duplicates. The table itself is the deduplication state,
        so keys never expire, executors hold no state, and only the batch's date partitions are
        read. Map-side deduplication before the shuffle prevents skew from heavily duplicated rows.
        """
        dates = collect_snapshot_dates(df, self._date_column)
        existing_df = self._table.read(dates).filter(F.col(BATCH_COLUMN) < batch_id)
        self.write(
            lookup(df.distinct(), existing_df.select(*keys), keys, "anti"), batch_id
        )
        return (
            self._table.read(dates)
            .filter(F.col(BATCH_COLUMN) == batch_id)
            .drop(BATCH_COLUMN)
        )


def _span(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's partition, including itself."""
    num_batches = 1
    while (batch_id + 1) % (num_batches * _FOLDED_AT_ONCE) == 0:
        num_batches *= _FOLDED_AT_ONCE
    return num_batches


def _iter_covering_folders(first: int, last: int) -> Iterator[int]:
    """Yield the IDs of the partitions that cover batches ``first`` through ``last`` exactly once."""
    while last >= first:
        yield last
        last -= _span(last)
