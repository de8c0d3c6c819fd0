"""Streaming jobs over a data directory.

Each job processes the available files and returns its stored result. Rerun it with the same
``output`` to process only new files; the default is a new directory under the cluster's shared
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapgrid.sources.tables import (
    LISTINGS,
    RATINGS,
    SNAPSHOT_TABLES,
    VALUATION_UPDATES,
    VALUATIONS,
    Snapshots,
    read_tables,
)
from snapgrid.storage import new_temp_path
from snapgrid.streaming import corrections, listings
from snapgrid.streaming.runner import read_table_stream


def stream_merged_long(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich listings as they arrive and append them to the stored long table."""
    output_dir = output or new_temp_path(spark, "long-table")
    return listings.merged_long(
        _read_streaming_sources(spark, data_dir), output_dir
    ).catch_up()


def stream_wide_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the report of the two latest snapshots and return one row per report row and date."""
    output_dir = output or new_temp_path(spark, "wide-report")
    return listings.build_wide_report_job(
        _read_streaming_sources(spark, data_dir), output_dir
    ).catch_up()


def stream_latest_urls(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each security's latest URLs from listings that may arrive late."""
    output_dir = output or new_temp_path(spark, "latest-urls")
    return listings.build_latest_urls_job(
        read_table_stream(spark, LISTINGS, data_dir), output_dir
    ).catch_up()


def stream_deduplicate_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered listings so they do not produce duplicate report rows."""
    output_dir = output or new_temp_path(spark, "distinct-listings")
    return listings.build_distinct_listings_job(
        read_table_stream(spark, LISTINGS, data_dir), output_dir
    ).catch_up()


def stream_snapshot_readiness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track which listed securities are still missing a valuation or a rating."""
    sources = Snapshots(
        *(read_table_stream(spark, table, data_dir) for table in SNAPSHOT_TABLES)
    )
    return listings.build_snapshot_readiness_job(
        sources, output or new_temp_path(spark, "readiness")
    ).catch_up()


def stream_upsert_valuations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections into the stored valuations, handling out-of-order arrival."""
    output_dir = output or new_temp_path(spark, "corrected-valuations")
    updates = read_table_stream(spark, VALUATION_UPDATES, data_dir)
    job = corrections.build_valuation_upsert_job(
        VALUATIONS.read(spark, data_dir), updates, output_dir
    )
    return job.catch_up()


def stream_hourly_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the correction feed per hour: volume, withdrawals and changes to past snapshots."""
    updates = read_table_stream(spark, VALUATION_UPDATES, data_dir)
    return corrections.build_hourly_counts_job(
        updates, output or new_temp_path(spark, "hourly")
    ).catch_up()


def stream_correction_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each security's corrections into bursts, to refresh its reports once per burst."""
    updates = read_table_stream(spark, VALUATION_UPDATES, data_dir)
    return corrections.build_correction_bursts_job(
        updates, output or new_temp_path(spark, "bursts")
    ).catch_up()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when a correction changes a published price by more than 10%."""
    output_dir = output or new_temp_path(spark, "price-alerts")
    updates = read_table_stream(spark, VALUATION_UPDATES, data_dir)
    return corrections.build_price_alerts_job(
        VALUATIONS.read(spark, data_dir), updates, output_dir
    ).catch_up()


def _read_streaming_sources(spark: SparkSession, data_dir: str) -> Snapshots:
    valuations, ratings = read_tables(spark, data_dir, VALUATIONS, RATINGS)
    return Snapshots(read_table_stream(spark, LISTINGS, data_dir), valuations, ratings)
