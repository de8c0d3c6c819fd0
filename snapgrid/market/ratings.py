"""Ratings, forecasts and scores over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.functions.numbers import finite_or_null, nan_to_null
from snapgrid.operators.columns import stack
from snapgrid.operators.joins import union_all
from snapgrid.operators.lookups import lookup
from snapgrid.operators.ordering import assign_range_buckets, with_running_totals
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.plans.daily import (
    best_grade,
    code_history_window,
    get_daily_prices,
    get_daily_scores,
    get_listing_keys,
    aggregate_daily,
)
from snapgrid.sources.tables import (
    FORECAST_COLUMNS,
    KEY_COLUMNS,
    RATING_METRICS,
    SCORE_COLUMNS,
    VALUATION_METRICS,
    Snapshots,
    filter_valid_rows,
)
from snapgrid.storage import materialize

# Correlations below this magnitude are floating-point noise and are reported as zero.
_MIN_CORRELATION = 1e-12


def ratings_as_of(listings: DataFrame, ratings: DataFrame) -> DataFrame:
    """As-of join each listing to the latest rating on or before its date, with no age limit.

    Both tables are unioned and forward-filled per code, so a listing matches at most one rating.
    """
    forecasts = [nan_to_null(name).alias(name) for name in FORECAST_COLUMNS]
    daily_ratings = aggregate_daily(
        ratings, view=F.max(F.struct(DATE_COLUMN, *forecasts, "rating"))
    )
    # The window frame includes all rows of the current date, so a same-day rating matches.
    latest_rating = F.last("view", ignorenulls=True).over(code_history_window())
    return (
        union_all([get_listing_keys(listings), daily_ratings])
        .withColumn("newest", latest_rating)
        .filter("view IS NULL")
        .select(
            *KEY_COLUMNS,
            F.col(f"newest.{DATE_COLUMN}").alias("rating_date"),
            F.datediff(DATE_COLUMN, f"newest.{DATE_COLUMN}")
            .cast("long")
            .alias("age_days"),
            *[f"newest.{name}" for name in ("rating", *FORECAST_COLUMNS)],
        )
    )


def latest_known_metrics(snapshots: Snapshots) -> DataFrame:
    """Return each listed code's latest finite value of every metric as of its last listing date."""
    last_listed = (
        filter_valid_rows(snapshots.listings)
        .groupBy("code")
        .agg(F.max(DATE_COLUMN).alias("last_listed"))
    )

    def get_latest_values(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
        value_dates = {
            name: F.when(F.isnotnull(name), F.col(DATE_COLUMN)) for name in metrics
        }
        latest_exprs = [
            F.struct(
                F.max_by(name, value_date).alias("value"),
                F.max(value_date).alias("value_date"),
            ).alias(name)
            for name, value_date in value_dates.items()
        ]
        return (
            aggregate_daily(
                df,
                **{
                    name: F.max(finite_or_null(name)).cast("double") for name in metrics
                },
            )
            .join(last_listed, "code")
            .filter(F.col(DATE_COLUMN) <= F.col("last_listed"))
            .groupBy("code", "last_listed")
            .agg(*latest_exprs)
            .unpivot(["code", "last_listed"], list(metrics), "metric", "newest")
        )

    latest_dfs = [
        get_latest_values(snapshots.valuations, VALUATION_METRICS),
        get_latest_values(snapshots.ratings, RATING_METRICS),
    ]
    stale_days = (
        F.datediff("last_listed", "newest.value_date").cast("long").alias("stale_days")
    )
    return (
        union_all(latest_dfs)
        .select("code", "metric", "newest.*", stale_days)
        .dropna(subset="value")
    )


def rating_transitions(ratings: DataFrame) -> DataFrame:
    """Count transitions between each code's consecutive ratings, with their share per source grade."""
    transitions = (
        aggregate_daily(ratings, from_rating=best_grade())
        .filter("from_rating IS NOT NULL")
        .withColumn("to_rating", F.lead("from_rating").over(code_history_window()))
        .filter("to_rating IS NOT NULL")
        .groupBy("from_rating", "to_rating")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("code").alias("code_count"),
        )
    )
    from_rating_total = F.sum("transition_count").over(
        Window.partitionBy("from_rating")
    )
    return transitions.withColumn(
        "share", F.col("transition_count") / from_rating_total
    )


def forecast_revisions(ratings: DataFrame) -> DataFrame:
    """List every change of a code's sales or profit forecast from its previous finite value."""
    metric_window = Window.partitionBy("code", "metric").orderBy(DATE_COLUMN)
    return (
        aggregate_daily(
            ratings, **{name: F.max(finite_or_null(name)) for name in FORECAST_COLUMNS}
        )
        .unpivot(KEY_COLUMNS, list(FORECAST_COLUMNS), "metric", "new_value")
        .filter("new_value IS NOT NULL")
        .select(
            "code",
            "metric",
            DATE_COLUMN,
            F.lag(DATE_COLUMN).over(metric_window).alias("previous_date"),
            F.lag("new_value").over(metric_window).alias("old_value"),
            "new_value",
        )
        .filter("new_value != old_value")
        .withColumn(
            "change_rate", F.expr("try_divide(new_value - old_value, abs(old_value))")
        )
    )


def score_return_correlation(valuations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the Spearman correlation between each score and the forward return, per date.

    Each score is null for different codes, so returns are ranked separately per score. All eleven
    rankings come from a single sort of each date's returns, with a running count per score.
    """
    forward_ratio = F.lead("price").over(code_history_window()) / F.col("price")
    returns = (
        get_daily_prices(valuations)
        .select(*KEY_COLUMNS, forward_ratio.alias("move"))
        .dropna()
    )
    scored_returns = materialize(
        returns.join(get_daily_scores(ratings), KEY_COLUMNS).drop("code")
    )
    count_cols = [f"{score}_count" for score in SCORE_COLUMNS]
    return_counts = scored_returns.groupBy(DATE_COLUMN, "move").agg(
        *[F.count(s).alias(f"{s}_count") for s in SCORE_COLUMNS]
    )
    running_counts = with_running_totals(
        assign_range_buckets(return_counts, [DATE_COLUMN, "move"]),
        [DATE_COLUMN],
        "move",
        count_cols,
    )
    return_ranks = running_counts.select(
        DATE_COLUMN,
        "move",
        *[_centred_rank(f"{s}_count").alias(f"{s}_rank") for s in SCORE_COLUMNS],
    )
    value_rank_pairs = {
        s: [F.col(s).alias("value"), F.col(f"{s}_rank").alias("rank")]
        for s in SCORE_COLUMNS
    }
    value_stats = (
        lookup(scored_returns, return_ranks, [DATE_COLUMN, "move"])
        .select(DATE_COLUMN, stack("score", value_rank_pairs))
        .filter("value IS NOT NULL")
        .groupBy(DATE_COLUMN, "score", "value")
        .agg(
            F.count("*").alias("n"),
            F.sum("rank").alias("y"),
            F.expr("sum(rank * rank) AS yy"),
        )
    )
    group_cols = [DATE_COLUMN, "score"]
    ranked = with_running_totals(
        assign_range_buckets(value_stats, [*group_cols, "value"]),
        group_cols,
        "value",
        ["n"],
    )
    score_rank = _centred_rank("n")
    code_count = F.sum("n")
    denominator = F.sqrt(F.sum(F.col("n") * score_rank * score_rank) * F.sum("yy"))
    correlation = F.when(
        code_count >= 3, F.try_divide(F.sum(score_rank * F.col("y")), denominator)
    )
    thresholded = F.when(F.abs(correlation) < _MIN_CORRELATION, 0.0).otherwise(
        correlation
    )
    return ranked.groupBy(*group_cols).agg(
        code_count.alias("code_count"), thresholded.alias("rank_correlation")
    )


def _centred_rank(count_col: str) -> Column:
    """Compute the mean-centred rank from running totals, using the average rank for ties."""
    return F.expr(f"{count_col}_below + ({count_col} - {count_col}_total) / 2")
