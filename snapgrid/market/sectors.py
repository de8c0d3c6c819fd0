"""Sector-level and market-wide comparisons of securities.

Rows can be heavily skewed by date or sector, so ranks and medians use
``snapgrid.operators.ordering`` instead of a window or a collected list over the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.functions.numbers import finite_or_null
from snapgrid.market.prices import price_ratio
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.columns import stack
from snapgrid.operators.joins import union_all
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.operators.ordering import compute_medians, with_ranks
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.plans.daily import (
    best_grade,
    get_daily_names,
    get_daily_pe_ratios,
    get_daily_prices,
    aggregate_daily,
)
from snapgrid.sources.tables import KEY_COLUMNS, Snapshots, filter_valid_rows
from snapgrid.storage import cached, materialize, materialize_with_count

# Sigma clipping computes moments on values normalised by a per-group origin and unit. Both are
# reset if the range is narrow enough to lose precision, or if squares would overflow or underflow.
_OFFSET_SQL = "({} - origin) / unit"
_NEEDS_RESCALING_SQL = """min_per < max_per AND (
    max_per - min_per < 1e-3 * abs(min_per - origin)
    OR (max_per - min_per) / unit NOT BETWEEN 1e-100 AND 1e100)"""


def daily_summary(valuations: DataFrame) -> DataFrame:
    """Return each date's code count, median ratios and mean yield, by sector and overall."""
    ratios = {
        name: F.max(finite_or_null(name)) for name in ("per", "pbr", "yield_rate")
    }
    daily = materialize(
        aggregate_daily(valuations, sector=F.max("sector"), **ratios).drop("code")
    )
    null_sector = F.lit(None).cast("string").alias("sector")
    levels = stack("level", {"sector": [F.col("sector")], "market": [null_sector]})
    stacked = daily.select(DATE_COLUMN, levels, *ratios)
    group_cols = [DATE_COLUMN, "level", "sector"]
    totals = stacked.groupBy(*group_cols).agg(
        F.count("*").alias("code_count"), F.avg("yield_rate").alias("mean_yield")
    )
    ratio_values = stacked.unpivot(group_cols, ["per", "pbr"], "ratio", "value")
    grouped_medians = compute_medians(
        ratio_values, [*group_cols, "ratio"], "value"
    ).groupBy(*group_cols)
    pivoted_medians = grouped_medians.agg(
        F.expr("max(median) FILTER (WHERE ratio = 'per') AS median_per"),
        F.expr("max(median) FILTER (WHERE ratio = 'pbr') AS median_pbr"),
    )
    summary = lookup(totals, pivoted_medians, group_cols)
    return summary.select(
        *group_cols, "code_count", "median_per", "median_pbr", "mean_yield"
    )


def valuation_ranks(valuations: DataFrame) -> DataFrame:
    """Rank each date's codes by P/E ratio, overall and by sector; ties share a rank."""
    rank_groups = {"market_rank": [DATE_COLUMN], "sector_rank": [DATE_COLUMN, "sector"]}
    ranked = with_ranks(
        get_daily_pe_ratios(valuations), rank_groups, "per", spread_by="code"
    )
    percentile = (
        "(sector_rank - 1) / greatest(sector_rank_of - 1, 1) AS sector_percentile"
    )
    return ranked.selectExpr(*KEY_COLUMNS, "sector", "per", *rank_groups, percentile)


def value_screen(snapshots: Snapshots) -> DataFrame:
    """Return the latest snapshot's codes rated A or B with a P/E below their sector median."""
    listings, valuations, ratings = snapshots.on(
        collect_snapshot_dates(filter_valid_rows(snapshots.listings))[-1:]
    )
    pe_ratios = (
        get_daily_names(listings)
        .join(get_daily_pe_ratios(valuations), KEY_COLUMNS)
        .filter("sector IS NOT NULL")
    )
    candidates = materialize(
        pe_ratios.join(
            aggregate_daily(ratings, rating=best_grade()), KEY_COLUMNS, "left"
        )
    )
    sector_medians = compute_medians(candidates, ["sector"], "per").selectExpr(
        "sector", "median AS sector_median_per"
    )
    return (
        lookup(
            candidates.filter("rating IN ('A', 'B')"),
            sector_medians,
            ["sector"],
            "inner",
        )
        .filter("per < sector_median_per")
        .select("code", "name", "sector", "rating", "per", "sector_median_per")
    )


def sector_index(valuations: DataFrame) -> DataFrame:
    """Build a chain-linked index (base 100) from each sector's median daily price ratio."""
    price_ratios = get_daily_prices(valuations, sector=F.max("sector")).withColumn(
        "move", price_ratio()
    )
    cumulative_growth = F.product("median").over(
        Window.partitionBy("sector").orderBy(DATE_COLUMN)
    )
    return compute_medians(
        price_ratios.filter("sector IS NOT NULL"), ["sector", DATE_COLUMN], "move"
    ).select(
        "sector",
        DATE_COLUMN,
        F.col("value_count").alias("code_count"),
        F.col("median").alias("median_move"),
        (100 * cumulative_growth).alias("index_level"),
    )


def sigma_clip_pe_ratios(valuations: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute P/E statistics per date and sector, sigma clipping until no outliers remain.

    Each iteration removes values more than ``num_stddevs`` sample standard deviations from the
    mean of the current inliers. Inliers always form an interval, so only one row of state per
    group is carried between iterations. Converged groups are excluded from later iterations.
    """
    if num_stddevs < 1:
        raise ValueError("Less than one deviation could remove every value")
    group_cols = [DATE_COLUMN, "sector"]
    converged: list[DataFrame] = []
    with cached(get_daily_pe_ratios(valuations).drop("code")) as pe_ratios:
        initial_state = (
            "bigint(NULL) AS code_count",
            "0L AS rounds",
            "0D AS origin",
            "1D AS unit",
        )
        inliers = pe_ratios.selectExpr("*", *initial_state)
        while True:
            flagged_stats = _with_iteration_flags(
                inliers.groupBy(*group_cols).agg(*_inlier_statistics(num_stddevs))
            )
            group_stats, unconverged_count = materialize_with_count(
                flagged_stats, "is_off_scale OR has_outliers"
            )
            converged.append(group_stats.filter("NOT (is_off_scale OR has_outliers)"))
            if not unconverged_count:
                break
            bounds = broadcast_if_small(
                group_stats.filter("is_off_scale OR has_outliers"), unconverged_count
            )
            inliers = (
                lookup(pe_ratios, bounds, group_cols, "inner")
                .filter("per BETWEEN min_per AND max_per")
                .filter(
                    f"is_off_scale OR abs({_OFFSET_SQL.format('per')} - centre) <= reach"
                )
                .withColumn("rounds", F.expr("rounds + int(has_outliers)"))
                .withColumn("origin", F.expr("if(is_off_scale, min_per, origin)"))
                .withColumn("unit", F.expr("if(is_off_scale, max_per - min_per, unit)"))
            )
    removed_count = (F.col("code_count") - F.col("kept_count")).alias("removed_count")
    return union_all(converged).select(
        *group_cols,
        "kept_count",
        removed_count,
        "rounds",
        "mean_per",
        "min_per",
        "max_per",
    )


def _inlier_statistics(num_stddevs: float) -> list[Column]:
    """Return inlier aggregates, with the normalised mean (``centre``) and threshold (``reach``)."""
    normalised = F.expr(_OFFSET_SQL.format("per"))
    return [
        F.count("*").alias("kept_count"),
        F.coalesce(F.max("code_count"), F.count("*")).alias("code_count"),
        *[F.max(name).alias(name) for name in ("rounds", "origin", "unit")],
        F.avg("per").alias("mean_per"),
        F.min("per").alias("min_per"),
        F.max("per").alias("max_per"),
        F.avg(normalised).alias("centre"),
        (num_stddevs * F.stddev_samp(normalised)).alias("reach"),
    ]


def _with_iteration_flags(group_stats: DataFrame) -> DataFrame:
    """Flag the groups that need another iteration to remove outliers or to rescale."""
    low_deviation, high_deviation = (
        f"abs({_OFFSET_SQL.format(bound)} - centre)" for bound in ("min_per", "max_per")
    )
    has_outliers = f"min_per < max_per AND NOT is_off_scale AND greatest({low_deviation}, {high_deviation}) > reach"
    flagged = group_stats.withColumn("is_off_scale", F.expr(_NEEDS_RESCALING_SQL))
    return flagged.withColumn("has_outliers", F.expr(has_outliers))
