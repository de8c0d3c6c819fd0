"""Store the three snapshot tables partitioned by date, so reports can use partition pruning."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from snapgrid.operators.joins import union_all
from snapgrid.operators.periods import DATE_COLUMN, has_valid_date, with_valid_dates
from snapgrid.session import run_concurrently
from snapgrid.sinks.partitioned import PartitionedTable
from snapgrid.sinks.targets import ParquetFolder
from snapgrid.sources.tables import KEY_COLUMNS, SNAPSHOT_TABLES, Snapshots, Table


@dataclass(frozen=True)
class SnapshotStore:
    """A data directory partitioned by a typed date column, usable as input to any batch job."""

    spark: SparkSession
    path: str

    def table(self, table: Table) -> PartitionedTable:
        """Return a stored table whose date partitions can be read or overwritten individually."""
        return PartitionedTable(
            self.spark, table.location(self.path), table.schema(DateType())
        )

    def quarantine(self, table: Table) -> ParquetFolder:
        """Return the sink for a table's rows with invalid dates, which keep their raw date text."""
        return ParquetFolder(f"{self.path}/quarantine/{table.name}")

    def load(self, sources: Snapshots) -> None:
        """Overwrite the store. All source schemas are validated before anything is written."""
        writes = []
        for table, source_df in zip(SNAPSHOT_TABLES, sources):
            df = table.conform(source_df)
            invalid_df = df.filter(~has_valid_date(df))
            writes.append(partial(self.table(table).overwrite, with_valid_dates(df)))
            writes.append(partial(self.quarantine(table).replace, invalid_df))
        run_concurrently(self.spark, writes)

    def inventory(self) -> DataFrame:
        """Count the stored rows and codes per table and date; quarantined rows have a null date."""
        dfs = []
        for table in SNAPSHOT_TABLES:
            source_col = F.lit(table.name).alias("source_table")
            dfs.append(self.table(table).read().select(source_col, *KEY_COLUMNS))
            dfs.append(
                self.quarantine(table).read(self.spark).select(source_col, "code")
            )
        return (
            union_all(dfs)
            .groupBy("source_table", DATE_COLUMN)
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("code").alias("code_count"),
                F.count_if(F.isnull("code")).alias("null_code_rows"),
            )
        )
