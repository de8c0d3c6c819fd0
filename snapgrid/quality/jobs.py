"""Data quality audit jobs that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapgrid.operators.periods import filter_by_period
from snapgrid.quality import keys, values
from snapgrid.sources.tables import (
    LISTINGS,
    RATING_METRICS,
    RATINGS,
    VALUATION_METRICS,
    VALUATION_UPDATES,
    VALUATIONS,
    read_snapshots,
    read_tables,
)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that cause fan-out, distinguishing exact duplicates from conflicts."""
    return keys.find_duplicate_keys(read_snapshots(spark, data_dir))


def report_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities whose duplicate keys would cause fan-out in a full-history report."""
    return keys.compute_report_fanout(read_snapshots(spark, data_dir))


def join_coverage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed securities with a valuation and a rating per date to reveal outages."""
    return keys.compute_join_coverage(read_snapshots(spark, data_dir))


def orphan_metric_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List metric keys that reports omit because no listing matches, with a suggested fix."""
    return keys.find_orphan_keys(read_snapshots(spark, data_dir))


def split_entity_audit(
    spark: SparkSession, data_dir: str, period: str = "20250801-0831"
) -> DataFrame:
    """Find codes that are split across multiple rows of a period's report, with the causes."""
    listings_df = filter_by_period(LISTINGS.read(spark, data_dir), period)
    return keys.find_split_entities(
        listings_df, filter_by_period(VALUATIONS.read(spark, data_dir), period)
    )


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric metric per date: missing and infinite counts, min, max and mean."""
    valuation_profile_df = values.profile_metrics(
        VALUATIONS.read(spark, data_dir), VALUATION_METRICS
    )
    return valuation_profile_df.unionByName(
        values.profile_metrics(RATINGS.read(spark, data_dir), RATING_METRICS)
    )


def price_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag one-day price spikes that are likely data collection errors."""
    return values.detect_price_spikes(VALUATIONS.read(spark, data_dir))


def corrected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each published metric value that the pending corrections would change."""
    tables = read_tables(spark, data_dir, LISTINGS, VALUATIONS, VALUATION_UPDATES)
    return values.find_corrected_cells(*tables)
