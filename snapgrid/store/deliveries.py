"""Ingest delivered files, which may contain malformed or redelivered lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from snapgrid.functions.numbers import nan_to_null
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.joins import union_all
from snapgrid.operators.periods import DATE_COLUMN, filter_by_dates, with_valid_dates
from snapgrid.sinks.partitioned import PartitionedTable
from snapgrid.sinks.targets import ParquetFolder
from snapgrid.sources.lines import OK
from snapgrid.sources.tables import KEY_COLUMNS, Table
from snapgrid.storage import cached, materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionSink:
    """A sink that writes accepted lines to a typed table and quarantines all others."""

    spark: SparkSession
    path: str
    table: Table

    @property
    def accepted(self) -> ParquetFolder:
        """The accepted, typed rows, each with its ``line_id``."""
        return ParquetFolder(f"{self.path}/accepted")

    @property
    def quarantine(self) -> ParquetFolder:
        """The rejected lines with their file name, raw text and ``reason``."""
        return ParquetFolder(f"{self.path}/quarantine")

    def load(self, parsed_df: DataFrame) -> None:
        """Write the output of a parser from ``snapgrid.sources.lines``."""
        with cached(parsed_df) as lines_df:
            is_ok = F.col("status") == OK
            accepted_df = lines_df.filter(is_ok).select(
                "line_id", *self.table.schema().names
            )
            rejected_df = lines_df.filter(~is_ok).select(
                "line_id", "file_name", "raw_line", "status"
            )
            accepted_count = self.accepted.replace(accepted_df)
            rejected_count = self.quarantine.replace(
                rejected_df.withColumnRenamed("status", "reason")
            )
        logger.info(
            "Accepted %d lines of %s, quarantined %d",
            accepted_count,
            self.table.name,
            rejected_count,
        )

    def verdicts(self) -> DataFrame:
        """Return each stored line's parse status, with its typed values if it was accepted."""
        accepted_df = self.accepted.read(self.spark).withColumn("status", F.lit(OK))
        rejected_df = self.quarantine.read(self.spark).withColumnRenamed(
            "reason", "status"
        )
        return union_all([accepted_df, rejected_df]).select(
            "line_id", "status", *self.table.schema().names
        )


class DeliveredTable:
    """A date-partitioned snapshot table where each delivery overwrites the partitions it covers."""

    def __init__(self, spark: SparkSession, path: str, table: Table) -> None:
        schema = table.schema(DateType()).add("origin", StringType())
        self._table = PartitionedTable(spark, path, schema)

    def create(self, df: DataFrame) -> None:
        """Create the table from the rows with a valid date if it does not already exist."""
        self._table.create(with_valid_dates(df).withColumn("origin", F.lit("stored")))

    def deliver(self, parsed_df: DataFrame) -> None:
        """Overwrite each partition with an accepted line. Idempotent, even after interruption."""
        accepted_df = parsed_df.filter(F.col("status") == OK)
        self._table.replace_partitions(
            accepted_df.withColumn("origin", F.lit("delivered"))
        )

    def read(self) -> DataFrame:
        """Return all rows; ``origin`` distinguishes the initial load from later deliveries."""
        return self._table.read()


def compute_delivery_impact(existing_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Count the codes that a delivery would add, remove, change or leave unchanged on each date.

    A delivery overwrites whole date partitions, so a truncated one silently removes securities. A
    code is unchanged if it has the same distinct rows before and after, treating NaN as null.
    """
    delivered_df = materialize(
        parsed_df.filter(F.col("status") == OK).select(*existing_df.columns)
    )
    double_columns = [name for name, dtype in existing_df.dtypes if dtype == "double"]
    replaced_df = filter_by_dates(
        existing_df, collect_snapshot_dates(delivered_df)
    ).filter("code IS NOT NULL")
    diff_inputs = [
        replaced_df.withColumns({name: nan_to_null(name) for name in double_columns}),
        delivered_df,
    ]
    in_before = F.col("before")
    in_after = F.col("after")
    is_unchanged = F.col("same")
    return (
        union_all(
            df.withColumn("is_new", F.lit(df is delivered_df)) for df in diff_inputs
        )
        .groupBy(*existing_df.columns)
        .agg(
            F.bool_or(~F.col("is_new")).alias("before"),
            F.bool_or("is_new").alias("after"),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.bool_or(in_before).alias("before"),
            F.bool_or(in_after).alias("after"),
            F.bool_and(in_before & in_after).alias("same"),
        )
        .groupBy(DATE_COLUMN)
        .agg(
            F.count_if(~in_before).alias("added"),
            F.count_if(~in_after).alias("removed"),
            F.count_if(in_before & in_after & ~is_unchanged).alias("changed"),
            F.count_if(is_unchanged).alias("unchanged"),
        )
    )
