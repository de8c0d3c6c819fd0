"""Estimation jobs over a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapgrid.models import labels, peers, prices, scores, sketches
from snapgrid.sinks.targets import ParquetFolder
from snapgrid.sources.tables import LISTINGS, RATINGS, VALUATIONS, read_tables
from snapgrid.storage import new_temp_path


def approx_report_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the size of weekly, monthly and full reports from persisted daily sketches."""
    sketch_store = ParquetFolder(output or new_temp_path(spark, "daily-sketches"))
    listings, valuations = read_tables(spark, data_dir, LISTINGS, VALUATIONS)
    sketch_store.replace(sketches.build_daily_sketches(listings, valuations))
    return sketches.estimate_period_counts(sketch_store.read(spark))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valuation metric's quantiles per sector, for colour scales and outlier limits."""
    return sketches.estimate_metric_quantiles(VALUATIONS.read(spark, data_dir))


def similar_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each security's five approximate nearest neighbours by score profile, market-wide."""
    return peers.find_nearest_peers(
        scores.get_latest_score_profiles(RATINGS.read(spark, data_dir))
    )


def predict_rating(
    spark: SparkSession, data_dir: str, since: str = "20250901"
) -> DataFrame:
    """Predict ratings from the eleven scores, to suggest values for those missing from a report."""
    return labels.predict_ratings(
        RATINGS.read(spark, data_dir), date.fromisoformat(since)
    )


def impute_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sectors of rated securities with a model trained on labelled securities' scores."""
    return labels.impute_sectors(*read_tables(spark, data_dir, RATINGS, VALUATIONS))


def fill_missing_scores(
    spark: SparkSession, data_dir: str, hidden: str = "20250820"
) -> DataFrame:
    """Impute missing scores from the rest of the panel, holding out the ``hidden`` date as a test."""
    return scores.impute_scores(
        RATINGS.read(spark, data_dir), date.fromisoformat(hidden)
    )


def score_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities into eight styles by their score profiles."""
    return scores.cluster_by_style(RATINGS.read(spark, data_dir))


def score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the eleven scores to three principal components, for a more compact report."""
    return scores.principal_components(RATINGS.read(spark, data_dir))


def fair_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which securities trade above or below the P/B ratio of peers with equal scores."""
    return prices.estimate_fair_values(
        *read_tables(spark, data_dir, VALUATIONS, RATINGS)
    )


def forecast_next_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each security's next five prices with a 90% prediction interval."""
    return prices.forecast_prices(*read_tables(spark, data_dir, VALUATIONS, RATINGS))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the price forecasts on the last five snapshots to measure their accuracy."""
    return prices.backtest_forecasts(*read_tables(spark, data_dir, VALUATIONS, RATINGS))
