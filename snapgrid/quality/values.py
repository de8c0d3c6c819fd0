"""Data quality audits for metric values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.numbers import finite_or_null, nan_to_null
from snapgrid.operators.columns import stack
from snapgrid.operators.periods import DATE_COLUMN, with_valid_dates
from snapgrid.plans.daily import (
    code_history_window,
    get_daily_prices,
    get_listing_keys,
    aggregate_daily,
)
from snapgrid.sources.tables import KEY_COLUMNS, VALUATION_METRICS
from snapgrid.store.corrections import winning_updates


def profile_metrics(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Count missing and infinite values and summarize finite values per metric and date."""
    metrics_df = with_valid_dates(df).select(
        DATE_COLUMN, *[F.col(name).cast("double") for name in metrics]
    )
    return (
        metrics_df.unpivot(DATE_COLUMN, list(metrics), "metric", "value")
        .groupBy(DATE_COLUMN, "metric")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(nan_to_null("value").isNull()).alias("missing_count"),
            F.count_if(F.abs("value") == float("inf")).alias("infinite_count"),
            F.min(finite_or_null("value")).alias("min_value"),
            F.max(finite_or_null("value")).alias("max_value"),
            F.avg(finite_or_null("value")).alias("mean_value"),
        )
    )


def detect_price_spikes(valuations_df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Flag daily prices over ``factor`` times higher or lower than both adjacent prices."""
    price = F.col("price")
    previous_price = F.col("previous_price")
    next_price = F.col("next_price")
    is_high = (price > factor * previous_price) & (price > factor * next_price)
    is_low = (previous_price > factor * price) & (next_price > factor * price)
    return (
        get_daily_prices(valuations_df)
        .select(
            "code",
            DATE_COLUMN,
            price,
            F.lag(price).over(code_history_window()).alias("previous_price"),
            F.lead(price).over(code_history_window()).alias("next_price"),
        )
        .filter(is_high | is_low)
        .withColumn("direction", F.when(is_high, "up").otherwise("down"))
    )


def find_corrected_cells(
    listings_df: DataFrame, valuations_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """List the metrics of listed securities that the corrections would fill, clear or change."""
    published_df = aggregate_daily(
        valuations_df, **{f"old_{m}": F.max(nan_to_null(m)) for m in VALUATION_METRICS}
    )
    values_by_metric = {
        metric: [
            F.col(f"old_{metric}").alias("old_value"),
            F.when(~F.col("withdrawn"), nan_to_null(metric)).alias("new_value"),
        ]
        for metric in VALUATION_METRICS
    }
    change_type = (
        F.when(F.isnull("old_value"), "filled")
        .when(F.isnull("new_value"), "cleared")
        .otherwise("changed")
    )
    return (
        winning_updates(updates_df)
        .join(get_listing_keys(listings_df), KEY_COLUMNS)
        .join(published_df, KEY_COLUMNS, "left")
        .select(*KEY_COLUMNS, stack("metric", values_by_metric), "update_id")
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *KEY_COLUMNS,
            "metric",
            "old_value",
            "new_value",
            change_type.alias("change"),
            "update_id",
        )
    )
