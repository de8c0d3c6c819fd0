"""Price history analysis. A code's daily price is its maximum finite positive price that day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from snapgrid.functions.dates import week_start
from snapgrid.market.listings import listing_calendar
from snapgrid.operators.columns import stack
from snapgrid.operators.ordering import top_n_per_group
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.operators.smoothing import with_exponential_smoothing
from snapgrid.plans.daily import code_history_window, get_daily_names, get_daily_prices
from snapgrid.sources.tables import KEY_COLUMNS


def price_ratio() -> Column:
    """Return the daily price divided by the code's previous price, regardless of date gaps."""
    return F.col("price") / F.lag("price").over(code_history_window())


def price_trend(valuations: DataFrame) -> DataFrame:
    """Add the return, 5-period mean, 20-period volatility and smoothed price to each daily price.

    Periods are a code's priced dates, ignoring gaps. Rolling metrics are null until the window is full.
    """

    def trailing_window(periods: int) -> WindowSpec:
        return code_history_window().rowsBetween(1 - periods, 0)

    row_number = F.row_number().over(code_history_window())
    returns = get_daily_prices(valuations).select(
        "code", DATE_COLUMN, "price", (price_ratio() - 1).alias("daily_return")
    )
    rolling_stats = returns.select(
        "*",
        F.when(row_number >= 5, F.avg("price").over(trailing_window(5))).alias(
            "mean_5"
        ),
        F.when(
            row_number > 20, F.stddev_samp("daily_return").over(trailing_window(20))
        ).alias("volatility_20"),
    )
    return with_exponential_smoothing(
        rolling_stats, code_history_window(), "price", 0.2, "smoothed"
    )


def weekly_bars(valuations: DataFrame) -> DataFrame:
    """Aggregate daily prices into weekly open, high, low and close (OHLC) bars per code."""
    return (
        get_daily_prices(valuations)
        .groupBy("code", week_start(DATE_COLUMN).alias("week_start"))
        .agg(
            F.min_by("price", DATE_COLUMN).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", DATE_COLUMN).alias("close_price"),
            F.count("*").alias("date_count"),
        )
    )


def summarize_performance(valuations: DataFrame) -> DataFrame:
    """Compute each code's total return and maximum drawdown over its full history."""
    drawdown = 1 - F.col("price") / F.max("price").over(code_history_window())
    return (
        get_daily_prices(valuations)
        .withColumn("fall", drawdown)
        .groupBy("code")
        .agg(
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
            F.count("*").alias("date_count"),
            (F.max_by("price", DATE_COLUMN) / F.min_by("price", DATE_COLUMN) - 1).alias(
                "total_return"
            ),
            F.max("fall").alias("max_drawdown"),
        )
    )


def top_movers(
    listings: DataFrame, valuations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the listed codes with the best and worst returns since the previous snapshot."""
    priced_on_previous_snapshot = F.lag(DATE_COLUMN).over(
        code_history_window()
    ) == F.col("previous_date")
    returns = (
        get_daily_prices(valuations)
        .join(listing_calendar(listings), DATE_COLUMN)
        .select(
            *KEY_COLUMNS,
            F.when(priced_on_previous_snapshot, price_ratio() - 1).alias(
                "daily_return"
            ),
        )
        .filter("daily_return IS NOT NULL")
    )
    daily_return = F.col("daily_return")
    sides = stack(
        "side",
        {
            "best": [(-daily_return).alias("order")],
            "worst": [daily_return.alias("order")],
        },
    )
    candidates = returns.join(get_daily_names(listings), KEY_COLUMNS).select("*", sides)
    ranked = top_n_per_group(
        candidates, [DATE_COLUMN, "side"], ["order", "code"], top_n, "position"
    )
    return ranked.select(
        DATE_COLUMN, "side", "position", "code", "name", "daily_return"
    )
