"""Approximate distinct counts and quantiles from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.dates import week_start
from snapgrid.functions.names import row_hash
from snapgrid.functions.numbers import finite_or_null
from snapgrid.operators.columns import stack
from snapgrid.operators.periods import DATE_COLUMN, with_valid_dates
from snapgrid.plans.long_table import get_entities_by_date
from snapgrid.plans.spec import ENTITY_KEYS
from snapgrid.sources.tables import VALUATION_METRICS

# 2^14 registers take 8 kB and give a standard error of 0.8%.
_SKETCH_BITS = 14

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The rank error of an estimate is at most the value count divided by this accuracy.
_QUANTILE_ACCURACY = 1000


def build_daily_sketches(listings: DataFrame, valuations: DataFrame) -> DataFrame:
    """Return HyperLogLog sketches of the ``codes`` and ``entities`` for each date."""
    code_hash = F.when(F.isnotnull("code"), row_hash(["code"]))
    return (
        get_entities_by_date(listings, valuations)
        .groupBy(DATE_COLUMN)
        .agg(
            F.hll_sketch_agg(code_hash, _SKETCH_BITS).alias("codes"),
            F.hll_sketch_agg(row_hash(ENTITY_KEYS), _SKETCH_BITS).alias("entities"),
        )
    )


def estimate_period_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per week, per month and overall."""
    period_starts = {
        "week": week_start(DATE_COLUMN),
        "month": F.trunc(DATE_COLUMN, "month"),
        "all": F.lit(None),
    }
    periods = {
        grain: [start.cast("date").alias("start")]
        for grain, start in period_starts.items()
    }
    return (
        sketches.select("*", stack("grain", periods))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min(DATE_COLUMN)).alias("period_start"),
            F.count("*").alias("date_count"),
            F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("approx_codes"),
            F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("approx_entities"),
        )
        .drop("start")
    )


def estimate_metric_quantiles(valuations: DataFrame) -> DataFrame:
    """Estimate five quantiles of each metric's finite values per sector, with their exact count."""
    probabilities = list(_QUANTILES.values())
    by_sector = with_valid_dates(valuations).groupBy("sector")
    summaries = by_sector.agg(
        *[
            F.struct(
                F.count(finite_or_null(metric)).alias("value_count"),
                F.percentile_approx(
                    finite_or_null(metric), probabilities, _QUANTILE_ACCURACY
                ).alias("quantiles"),
            ).alias(metric)
            for metric in VALUATION_METRICS
        ]
    )
    quantiles = [
        f"summary.quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)
    ]
    return (
        summaries.unpivot("sector", list(VALUATION_METRICS), "metric", "summary")
        .selectExpr("sector", "metric", "summary.value_count", *quantiles)
        .filter("value_count > 0")
    )
