"""A copy-on-write table whose date partitions can be safely read and rewritten in a single write."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapgrid import storage
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.sinks.partitioned import PartitionedTable


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer Parquet table partitioned as ``version=N/target_date=D``.

    Each write creates a new version directory, then commits a manifest mapping each date to its
    current version. Readers see the previous state until the manifest is complete, so a failed
    write loses no data. Directories not referenced by the latest manifest can safely be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``dates``."""
        partition_paths = [
            f"{self.path}/version={version}/{DATE_COLUMN}={day}"
            for day, version in self._manifest()[1].items()
            if dates is None or date.fromisoformat(day) in dates
        ]
        if not partition_paths:
            return create_local_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless a version has already been committed."""
        if not self._manifest()[0]:
            self.rewrite([], lambda _: df)

    def rewrite(
        self, dates: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows for ``dates`` and commit the result as a new version."""
        latest_version, versions_by_date = self._manifest()
        staged_table = PartitionedTable(
            self.spark, f"{self.path}/version={latest_version + 1}", self.schema
        )
        staged_table.overwrite(transform(self.read(dates)))
        retained_versions = {
            day: version
            for day, version in versions_by_date.items()
            if date.fromisoformat(day) not in dates
        }
        manifest_json = json.dumps(
            retained_versions
            | dict.fromkeys(staged_table.partitions(), latest_version + 1)
        )
        storage.write_note(
            self.spark, f"{self.path}/_manifests/{latest_version + 1}", manifest_json
        )

    def _manifest(self) -> tuple[int, dict[str, int]]:
        """Return the latest committed version and its manifest, or ``(0, {})`` if there is none."""
        file_names = storage.list_folder(self.spark, f"{self.path}/_manifests")
        for version in sorted(
            (int(name) for name in file_names if name.isdigit()), reverse=True
        ):
            manifest_json = storage.read_metadata_file(
                self.spark, f"{self.path}/_manifests/{version}"
            )
            with suppress(json.JSONDecodeError):
                return version, json.loads(manifest_json)
        return 0, {}
