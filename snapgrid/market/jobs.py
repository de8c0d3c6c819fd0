"""Market analysis jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapgrid.market import listings, prices, ratings, sectors
from snapgrid.sources.tables import (
    LISTINGS,
    RATINGS,
    VALUATIONS,
    read_snapshots,
    read_tables,
)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect securities added, returned, removed or renamed between consecutive snapshots."""
    return listings.listing_changes(LISTINGS.read(spark, data_dir))


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each security's name from the daily listings."""
    return listings.name_history(LISTINGS.read(spark, data_dir))


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the snapshot date ranges in which a security is missing, for backfilling."""
    return listings.listing_gaps(LISTINGS.read(spark, data_dir))


def security_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track issuers across code changes so that each has one continuous history."""
    return listings.build_lineages(LISTINGS.read(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add returns, moving averages and volatility to each security's price history."""
    return prices.price_trend(VALUATIONS.read(spark, data_dir))


def weekly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily prices into weekly OHLC bars, for a narrower report."""
    return prices.weekly_bars(VALUATIONS.read(spark, data_dir))


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's total return and maximum drawdown over its full history."""
    return prices.summarize_performance(VALUATIONS.read(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best and ten worst returns between consecutive snapshots."""
    return prices.top_movers(*read_tables(spark, data_dir, LISTINGS, VALUATIONS))


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily listing to the latest rating and forecasts as of its date."""
    return ratings.ratings_as_of(*read_tables(spark, data_dir, LISTINGS, RATINGS))


def latest_known_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's last known value of every numeric metric, and how stale it is."""
    return ratings.latest_known_metrics(read_snapshots(spark, data_dir))


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating transitions between consecutive observations."""
    return ratings.rating_transitions(RATINGS.read(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every revision of the sales and profit forecasts from the daily snapshots."""
    return ratings.forecast_revisions(RATINGS.read(spark, data_dir))


def score_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between each score and the forward return, per date."""
    return ratings.score_return_correlation(
        *read_tables(spark, data_dir, VALUATIONS, RATINGS)
    )


def sector_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise valuation ratios per date and sector, with a whole-market row for each date."""
    return sectors.daily_summary(VALUATIONS.read(spark, data_dir))


def valuation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every security by P/E ratio on each date, within its sector and market-wide."""
    return sectors.valuation_ranks(VALUATIONS.read(spark, data_dir))


def value_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the latest snapshot for well-rated securities with a P/E below their sector median."""
    return sectors.value_screen(read_snapshots(spark, data_dir))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chain-linked index from each sector's median daily price ratio."""
    return sectors.sector_index(VALUATIONS.read(spark, data_dir))


def clipped_sector_per(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P/E statistics per date and sector after iterative sigma clipping of outliers."""
    return sectors.sigma_clip_pe_ratios(VALUATIONS.read(spark, data_dir))
