"""Valuation and price forecasting models for securities."""

from __future__ import annotations

import math
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.numbers import finite_or_null, positive
from snapgrid.models.linear import compute_moments, predicted, fit_ridge_per_group
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.periods import DATE_COLUMN, split_at_date
from snapgrid.plans.daily import (
    code_history_window,
    get_complete_scores,
    get_daily_prices,
    get_daily_scores,
    aggregate_daily,
)
from snapgrid.sources.tables import KEY_COLUMNS, SCORE_MIDPOINT, SCORE_COLUMNS
from snapgrid.storage import materialize

# All returns are log returns. A jump is treated as a data collection error until the next price
# confirms it, and each return is clipped to +/- _MAX_LOG_RETURN.
_JUMP_THRESHOLD = math.log(3)
_MAX_LOG_RETURN = 0.25
# Each code's variance is shrunk toward the market variance, weighted as this many observations.
_MARKET_WEIGHT = 20
_DEFAULT_VARIANCE = 0.02**2
_DRIFT_PENALTY = 1000.0


def estimate_fair_values(
    valuations: DataFrame, ratings: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Compare each price-to-book ratio with that of peers with the same scores on the same date.

    Fits one ridge regression per date of the log ratio on the eleven scores. A ``premium`` above
    1 means the security is more expensive than its peers.
    """
    ratios = aggregate_daily(valuations, pbr=F.max(positive("pbr"))).filter(
        "pbr IS NOT NULL"
    )
    df = materialize(ratios.join(get_complete_scores(ratings), KEY_COLUMNS)).withColumn(
        "y", F.log("pbr")
    )
    fair_pbr = F.exp(predicted(SCORE_COLUMNS))
    return df.join(
        fit_ridge_per_group(df, DATE_COLUMN, SCORE_COLUMNS, "y", penalty), DATE_COLUMN
    ).select(
        *KEY_COLUMNS,
        "pbr",
        fair_pbr.alias("fair_pbr"),
        F.try_divide("pbr", fair_pbr).alias("premium"),
    )


def forecast_prices(
    valuations: DataFrame, ratings: DataFrame, horizons: int = 5, coverage: float = 0.9
) -> DataFrame:
    """Forecast each code's next ``horizons`` daily prices from its latest date, ``as_of_date``.

    The log price is modelled as a random walk. Drift comes from a ridge regression of the next
    return on recent returns, ratios and scores, pooled over all codes and dates. The prediction
    interval targets the given ``coverage`` and widens with the code's own volatility.
    """
    features = _build_features()
    features_df = materialize(
        _compute_log_returns(valuations, ratings).select(
            *KEY_COLUMNS,
            "level",
            *[F.zeroifnull(value).alias(name) for name, value in features.items()],
            F.lead("step").over(code_history_window()).alias("next_step"),
            F.count("step").over(code_history_window()).alias("steps"),
            F.zeroifnull(F.sum(F.pow("step", 2)).over(code_history_window())).alias(
                "squares"
            ),
        )
    )
    drift = F.lit(0.0)
    market_variance = _DEFAULT_VARIANCE
    moments = compute_moments(features_df, [*features, "next_step"])
    if moments and moments.count > _MARKET_WEIGHT:
        drift = predicted(list(features), moments.ridge(_DRIFT_PENALTY))
        market_variance = max(float(moments.scatter[-1, -1]), 0.0) / moments.count

    sum_of_squares = F.col("squares") + _MARKET_WEIGHT * market_variance
    variance = F.col("horizon") * sum_of_squares / (F.col("steps") + _MARKET_WEIGHT)
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * F.sqrt(variance)
    expected_log_price = F.col("level") + F.col("horizon") * drift
    return (
        features_df.filter("next_step IS NULL")
        .withColumn(
            "horizon", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(horizons)))
        )
        .select(
            "code",
            F.col(DATE_COLUMN).alias("as_of_date"),
            "horizon",
            F.exp(expected_log_price).alias("forecast_price"),
            F.exp(expected_log_price - margin).alias("lower_price"),
            F.exp(expected_log_price + margin).alias("upper_price"),
        )
    )


def backtest_forecasts(
    valuations: DataFrame, ratings: DataFrame, horizons: int = 5
) -> DataFrame:
    """Hold out the last ``horizons`` snapshots, forecast them, and evaluate each horizon.

    ``band_coverage`` is the fraction of prices inside the prediction interval. ``median_error``
    is the approximate median absolute log error.
    """
    holdout_dates = collect_snapshot_dates(valuations)[-horizons:]
    cutoff = min(holdout_dates, default=date.max)
    (train_valuations, test_valuations), (train_ratings, _) = split_at_date(
        valuations, cutoff
    ), split_at_date(ratings, cutoff)
    actual_prices = get_daily_prices(test_valuations).withColumn(
        "horizon", F.row_number().over(code_history_window())
    )
    is_in_interval = F.col("price").between(F.col("lower_price"), F.col("upper_price"))
    error = F.abs(F.log("price") - F.log("forecast_price"))
    return (
        forecast_prices(train_valuations, train_ratings, horizons)
        .join(actual_prices, ["code", "horizon"])
        .groupBy("horizon")
        .agg(
            F.count("*").alias("code_count"),
            F.avg(is_in_interval.cast("int")).alias("band_coverage"),
            F.percentile_approx(error, 0.5).alias("median_error"),
        )
    )


def _compute_log_returns(valuations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the daily log price (``level``) and log return (``step``), with ratios and scores."""
    ratios = {
        "pbr": F.max(positive("pbr")),
        "earning_yield": F.max(finite_or_null("earning_yield")),
    }
    log_price = F.log("price")
    lag_1, lag_2 = (F.lag(log_price, n).over(code_history_window()) for n in (1, 2))
    is_unconfirmed_jump = (F.abs(log_price - lag_1) > _JUMP_THRESHOLD) & (
        F.abs(log_price - lag_2) > _JUMP_THRESHOLD
    )
    log_return = _clip(
        F.col("level") - F.lag("level").over(code_history_window()), _MAX_LOG_RETURN
    )
    return (
        get_daily_prices(valuations, **ratios)
        .join(get_daily_scores(ratings), KEY_COLUMNS, "left")
        .withColumn("level", F.when(is_unconfirmed_jump, lag_1).otherwise(log_price))
        .withColumn("step", log_return)
    )


def _build_features() -> dict[str, Column]:
    """Build point-in-time features on comparable scales, with 0 as the neutral value."""

    def forward_fill(name: str) -> Column:
        return F.last(name, ignorenulls=True).over(code_history_window())

    return {
        "last_move": 100 * F.col("step"),
        "recent_moves": 100
        * F.avg("step").over(code_history_window().rowsBetween(-4, 0)),
        "book_ratio": _clip(F.log(forward_fill("pbr")), 3),
        "earnings": _clip(forward_fill("earning_yield") / 5, 5),
        **{
            f"{s}_score": _clip(forward_fill(s) - SCORE_MIDPOINT, 5)
            for s in SCORE_COLUMNS
        },
    }


def _clip(value: Column, bound: float) -> Column:
    return F.when(F.abs(value) > bound, bound * F.signum(value)).otherwise(value)
