"""Helpers for cleaning numeric columns that may contain null, NaN or infinite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted


def nan_to_null(name: str) -> Column:
    """Replace NaN with null."""
    return _null_unless(name, "NOT isnan({0})")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return _null_unless(name, "abs(double({0})) < double('inf')")


def positive(name: str) -> Column:
    """Keep finite, positive values and replace the rest with null."""
    return _null_unless(name, "{0} > 0 AND {0} < double('inf')")


def _null_unless(name: str, condition: str) -> Column:
    column = quoted(name)
    return F.expr(f"CASE WHEN {condition.format(column)} THEN {column} END")
