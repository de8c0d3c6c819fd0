"""Output targets that hold a single report and are fully overwritten on each write.

A target is created if it does not exist. Writes use Spark's overwrite mode, which is not atomic:
a job that fails mid-write leaves the target incomplete until it is rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from snapgrid import storage
from snapgrid.functions.names import named, quoted
from snapgrid.functions.text import cast_to_strings, render_text
from snapgrid.operators.ordering import nulls_last, sort_rows
from snapgrid.sources.files import CSV_OPTIONS

SHEET = "sheet"

# Multiline CSV files are not splittable (one task reads each file), so cap the records per file.
_SHEET_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": "250000"}


class Target(Protocol):
    """Interface for export destinations."""

    def replace(self, df: DataFrame, order: Sequence[str] = ()) -> int:
        """Overwrite the data and schema, sorting by ``order`` if the format preserves row order.

        Returns the number of rows written.
        """

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the target exists."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the stored rows."""


@dataclass(frozen=True)
class _FolderTarget:
    path: str

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, self.path)


class ParquetFolder(_FolderTarget):
    """A Parquet target that preserves column types."""

    def replace(self, df: DataFrame, order: Sequence[str] = ()) -> int:
        return _overwrite_and_count(df, lambda writer: writer.parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


class CsvSheet(_FolderTarget):
    """UTF-8 CSV files for spreadsheets, each with a header row; file names sort in row order.

    Nulls are written as empty fields and empty strings as ``""``. A spreadsheet shows both as a
    blank cell, but :meth:`read` preserves the distinction.
    """

    def replace(self, df: DataFrame, order: Sequence[str] = ()) -> int:
        return self._write(df, order)

    def read(self, spark: SparkSession, header: Sequence[str] = ()) -> DataFrame:
        """Return the stored rows. Pass ``header`` to skip the scan that infers column names."""
        # Spark reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
        reader = spark.read.options(**_SHEET_OPTIONS, nullValue=uuid.uuid4().hex)
        if header:
            schema = ", ".join(f"{quoted(name)} string" for name in header)
            reader = reader.schema(schema).option("enforceSchema", "false")
        return reader.csv(self.path)

    def _write(
        self, df: DataFrame, order: Sequence[str], *partition_columns: str
    ) -> int:
        sorted_df = (
            sort_rows(df, [*partition_columns, *nulls_last(order)]) if order else df
        )
        return _overwrite_and_count(
            cast_to_strings(sorted_df),
            lambda writer: writer.partitionBy(*partition_columns)
            .options(**_SHEET_OPTIONS)
            .csv(self.path),
        )


@dataclass(frozen=True)
class CsvWorkbook(CsvSheet):
    """One :class:`CsvSheet` per value of the ``split_by`` column, partitioned as ``sheet=NAME``.

    Each name consists of the value's ASCII letters and digits plus a hash, which avoids collisions
    on any file system regardless of characters, case or length. Nulls go to the ``missing`` sheet.
    Large sheets are written by multiple tasks.
    """

    split_by: str

    def replace(self, df: DataFrame, order: Sequence[str] = ()) -> int:
        split_value = named(self.split_by).cast("string")
        sanitized_prefix = F.substring(
            F.regexp_replace(split_value, "[^A-Za-z0-9]", ""), 1, 24
        )
        sheet_name = F.coalesce(
            F.concat(sanitized_prefix, F.lit("_"), F.sha1(split_value)),
            F.lit("missing"),
        )
        return self._write(df.withColumn(SHEET, sheet_name), order, SHEET)


@dataclass(frozen=True)
class TextTable:
    """A catalog table of non-null, spreadsheet-formatted strings, stored at ``location`` if set."""

    name: str
    location: str | None = None

    def replace(self, df: DataFrame, order: Sequence[str] = ()) -> int:
        options = {"path": self.location} if self.location else {}
        return _overwrite_and_count(
            render_text(df),
            lambda writer: writer.saveAsTable(self.name, "parquet", **options),
        )

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


def _overwrite_and_count(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write ``df`` in overwrite mode and return the row count, computed in the same pass."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    save(observed_df.write.mode("overwrite").option("partitionOverwriteMode", "static"))
    return observation.get["rows"]
