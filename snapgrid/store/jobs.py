"""Ingestion and maintenance jobs that read from a data directory.

Jobs write their tables under ``output``, which defaults to a new path in the cluster's shared
directory, and return the results read back from those tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions.dates import is_on_utc_day
from snapgrid.operators.joins import union_all
from snapgrid.plans.long_table import LONG_SCHEMA, long_table
from snapgrid.session import run_concurrently
from snapgrid.sinks.partitioned import PartitionedTable
from snapgrid.sinks.targets import ParquetFolder
from snapgrid.sources.lines import parse_csv_lines, parse_json_lines
from snapgrid.sources.tables import (
    RATING_LINES,
    RATINGS,
    VALUATION_LINES,
    VALUATION_UPDATES,
    VALUATIONS,
    read_snapshots,
    read_tables,
    filter_invalid_rows,
)
from snapgrid.storage import new_temp_path
from snapgrid.store import cleaning, corrections, deliveries
from snapgrid.store.deliveries import DeliveredTable, IngestionSink
from snapgrid.store.repair import RepairedSnapshots
from snapgrid.store.snapshots import SnapshotStore


def load_snapshot_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw tables into a date-partitioned store and return counts per table and date."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "snapshots"))
    store.load(read_snapshots(spark, data_dir))
    return store.inventory()


def ingest_valuation_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse delivered CSV lines into typed valuations, with a parse status for every line."""
    sink = IngestionSink(
        spark, output or new_temp_path(spark, "valuation-intake"), VALUATIONS
    )
    sink.load(parse_csv_lines(VALUATION_LINES.read(spark, data_dir), VALUATIONS))
    return sink.verdicts()


def ingest_rating_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse delivered JSON lines into typed ratings, with a parse status for every line."""
    sink = IngestionSink(
        spark, output or new_temp_path(spark, "rating-intake"), RATINGS
    )
    sink.load(parse_json_lines(RATING_LINES.read(spark, data_dir), RATINGS))
    return sink.verdicts()


def replace_delivered_dates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered valuations into the stored table, overwriting redelivered date partitions."""
    table = DeliveredTable(
        spark, output or new_temp_path(spark, "valuations"), VALUATIONS
    )
    table.create(VALUATIONS.read(spark, data_dir))
    table.deliver(parse_csv_lines(VALUATION_LINES.read(spark, data_dir), VALUATIONS))
    return table.read()


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview what loading the delivered valuations would add, remove and change (dry run)."""
    valuations, lines_df = read_tables(spark, data_dir, VALUATIONS, VALUATION_LINES)
    return deliveries.compute_delivery_impact(
        valuations, parse_csv_lines(lines_df, VALUATIONS)
    )


def upsert_valuations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving corrections and withdrawals into the stored valuations.

    Rows from either input with a null code or an invalid date are quarantined.
    """
    output_dir = output or new_temp_path(spark, "corrected-valuations")
    inputs = {
        table.name: table.read(spark, data_dir)
        for table in (VALUATIONS, VALUATION_UPDATES)
    }
    invalid_df = union_all(
        filter_invalid_rows(df).withColumn("source_table", F.lit(name))
        for name, df in inputs.items()
    )
    table = corrections.CorrectedValuations(spark, f"{output_dir}/table")
    quarantine = ParquetFolder(f"{output_dir}/quarantine")
    run_concurrently(
        spark,
        [
            lambda: table.create(inputs[VALUATIONS.name]),
            lambda: quarantine.replace(invalid_df),
        ],
    )
    table.merge(inputs[VALUATION_UPDATES.name])
    return table.read().drop("fetched_at")


def valuation_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each correction as a version with its validity interval (SCD Type 2)."""
    target = ParquetFolder(output or new_temp_path(spark, "valuation-versions"))
    target.replace(
        corrections.build_version_history(VALUATION_UPDATES.read(spark, data_dir))
    )
    return target.read(spark)


def valuations_as_known(
    spark: SparkSession, data_dir: str, moment: str = "2025-08-15T00:00:00Z"
) -> DataFrame:
    """Reconstruct the valuations as of a past timestamp, for auditing an earlier report."""
    valuations, updates = read_tables(spark, data_dir, VALUATIONS, VALUATION_UPDATES)
    return corrections.get_valuations_as_of(
        valuations, updates, datetime.fromisoformat(moment)
    )


def refresh_long_table(
    spark: SparkSession,
    data_dir: str,
    period: str = "20250801-0831",
    fetched_on: str = "20250808",
    output: str | None = None,
) -> DataFrame:
    """Apply one day's corrections to a stored long table, rewriting only the affected partitions.

    The first run for an ``output`` creates the long table for ``period``; later runs apply their
    corrections incrementally.
    """
    sources = read_snapshots(spark, data_dir)
    target = PartitionedTable(
        spark, output or new_temp_path(spark, "long-table"), LONG_SCHEMA
    )
    target.create(long_table(*sources.within(period)))
    fetch_date_filter = is_on_utc_day(
        F.col("fetched_at"), date.fromisoformat(fetched_on)
    )
    updates = VALUATION_UPDATES.read(spark, data_dir).filter(fetch_date_filter)
    corrections.refresh_long_table(target, sources, updates)
    return target.read()


def deduplicate_valuations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the most complete valuation row per date and code, and quarantine all other rows."""
    output_dir = output or new_temp_path(spark, "clean-valuations")
    valuations = VALUATIONS.read(spark, data_dir)
    table = ParquetFolder(f"{output_dir}/table")
    table.replace(cleaning.deduplicate(valuations))
    deduplicated_df = table.read(spark)
    ParquetFolder(f"{output_dir}/quarantine").replace(
        cleaning.get_discarded_rows(valuations, deduplicated_df)
    )
    return deduplicated_df


def repair_snapshot_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair malformed dates and codes, write the snapshot tables and return the repair log."""
    store = RepairedSnapshots(spark, output or new_temp_path(spark, "repaired"))
    store.load(read_snapshots(spark, data_dir))
    return store.log.read(spark)
