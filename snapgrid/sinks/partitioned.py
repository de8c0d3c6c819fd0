"""Parquet tables that support partition-level reads and overwrites."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapgrid import storage
from snapgrid.operators.columns import create_local_table, conform_to_schema
from snapgrid.operators.periods import DATE_COLUMN


@dataclass(frozen=True)
class PartitionedTable:
    """A Hive-style partitioned Parquet table. Concurrent writers are not supported.

    :meth:`read` prunes on the first ``partition_by`` column, which must be a non-null date or a
    small integer such as a batch ID, so that its values can be listed.

    Rebalancing writes one file per small partition and splits large ones across tasks. With
    ``rebalance`` disabled, there is no shuffle, and each task writes one file per partition value.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = (DATE_COLUMN,)
    rebalance: bool = True

    def partitions(self) -> list[str]:
        """List the values of the first partition column as strings, without scanning data."""
        prefix = f"{self.partition_by[0]}="
        names = storage.list_folder(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, partition_values: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        requested_values = (
            None if partition_values is None else set(map(str, partition_values))
        )
        selected_values = [
            value
            for value in self.partitions()
            if requested_values is None or value in requested_values
        ]
        if not selected_values:
            return create_local_table(self.spark, [], self.schema)
        partition_paths = [
            f"{self.path}/{self.partition_by[0]}={value}" for value in selected_values
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless a previous call completed successfully."""
        marker_path = f"{self.path}/_created"
        if not storage.exists(self.spark, marker_path):
            self.overwrite(df)
            storage.write_note(self.spark, marker_path, "")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

        Safe to retry after a failure, provided that ``df`` is not derived from those partitions.
        """
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self._write(df, "append")

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        df = conform_to_schema(df, self.schema)
        if self.rebalance:
            df = df.hint("rebalance", self.partition_by[0])
        writer = df.write.mode(mode).options(**options)
        writer.partitionBy(*self.partition_by).parquet(self.path)
