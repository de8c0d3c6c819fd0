"""Deduplicate valuations by date and code to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.dates import date_key
from snapgrid.functions.numbers import nan_to_null
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.operators.repeats import subtract_rows
from snapgrid.sources.tables import (
    KEY_COLUMNS,
    VALUATION_METRICS,
    filter_invalid_rows,
    filter_valid_rows,
)

_TIEBREAKER_COLUMNS = (*VALUATION_METRICS, "sector")


def deduplicate(valuations: DataFrame) -> DataFrame:
    """Keep the most complete row per key and count its duplicates in ``dropped_rows``.

    NaN is converted to null. Ties are broken by the metrics and then by sector. Values from
    different rows are never combined.
    """
    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in _TIEBREAKER_COLUMNS)
    )
    best_row = F.max(F.struct(non_null_count.alias("filled"), *_TIEBREAKER_COLUMNS))
    return (
        _normalize_valuations(valuations)
        .groupBy(*KEY_COLUMNS)
        .agg(best_row.alias("best"), (F.count("*") - 1).alias("dropped_rows"))
        .select(
            *KEY_COLUMNS,
            *[f"best.{name}" for name in ("sector", *VALUATION_METRICS)],
            "dropped_rows",
        )
    )


def get_discarded_rows(valuations: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the valuations dropped from ``deduplicated_df``, with a string date and ``reason``."""
    duplicates_df = subtract_rows(
        _normalize_valuations(valuations), deduplicated_df.drop("dropped_rows")
    )
    flagged_df = duplicates_df.withColumns(
        {DATE_COLUMN: date_key(DATE_COLUMN), "reason": F.lit("repeated_key")}
    )
    return flagged_df.unionByName(filter_invalid_rows(valuations))


def _normalize_valuations(valuations: DataFrame) -> DataFrame:
    return filter_valid_rows(valuations).withColumns(
        {name: nan_to_null(name) for name in VALUATION_METRICS}
    )
