"""Exponential smoothing using window functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

_BLOCKS_PER_PASS = 8


def with_exponential_smoothing(
    df: DataFrame,
    window: WindowSpec,
    value_column: str,
    alpha: float,
    output_column: str,
) -> DataFrame:
    """Add the column ``s = alpha * value + (1 - alpha) * previous s``, seeded with the first value.

    A window function cannot reference its own output, so the recurrence is unrolled. If every row
    holds the decayed sum of its last n terms, combining eight such sums, n rows apart, gives the
    sum of the last 8n. Iteration stops when the decay factor underflows to zero, which takes four
    passes at an alpha of 0.2 regardless of series length. All passes share one sort.
    """
    if not 0 < alpha <= 1:
        raise ValueError("The weight must be above 0 and at most 1")
    weight = F.when(F.row_number().over(window) == 1, 1.0).otherwise(alpha)
    smoothed_df = df.withColumn(output_column, weight * F.col(value_column))
    span = 1
    while (1 - alpha) ** span > 0:
        lag_offsets = range(span, span * _BLOCKS_PER_PASS, span)
        lagged_sum = sum(
            (1 - alpha) ** n * F.lag(output_column, n, 0.0).over(window)
            for n in lag_offsets
        )
        smoothed_df = smoothed_df.withColumn(
            output_column, F.col(output_column) + lagged_sum
        )
        span *= _BLOCKS_PER_PASS
    return smoothed_df
