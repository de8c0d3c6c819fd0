"""Linear models fitted in a single pass over the data.

Spark sums the columns and their pairwise products. These sufficient statistics, whose size is
independent of the row count, give exact solutions for ridge regression, LDA and PCA. An iterative
solver would scan the data dozens of times and fit only one group at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from snapgrid.functions.names import named, quoted
from snapgrid.operators.columns import create_local_table


@dataclass(frozen=True)
class Moments:
    """The row count, column means and scatter matrix (sums of centred cross products)."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_sums(cls, row: Row) -> Moments:
        """Build centred moments from one row of :func:`sum_cross_products`."""
        sums = np.array(row.sums)
        products = np.zeros((len(sums), len(sums)))
        upper_indices = np.triu_indices(len(sums))
        products[upper_indices] = products.T[upper_indices] = row.products
        return cls(row.n, sums / row.n, products - np.outer(sums, sums) / row.n)

    def ridge(self, penalty: float) -> list[float]:
        """Regress the last column on the others; return the unpenalised intercept, then weights."""
        regularised_scatter = self.scatter[:-1, :-1] + penalty * np.eye(
            len(self.mean) - 1
        )
        weights = np.linalg.solve(regularised_scatter, self.scatter[:-1, -1])
        return [float(self.mean[-1] - weights @ self.mean[:-1]), *weights.tolist()]


def sum_cross_products(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` and their pairwise products per group, skipping rows missing any of them."""
    quoted_cols = [quoted(name) for name in columns]
    numeric_df = df.dropna(subset=quoted_cols).withColumns(
        {n: F.col(n).cast("double") for n in columns}
    )
    sums_sql = ", ".join(f"sum({name})" for name in quoted_cols)
    products_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(quoted_cols, 2)
    )
    group_sums = numeric_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.expr(f"array({sums_sql}) AS sums"),
        F.expr(f"array({products_sql}) AS products"),
    )
    return group_sums.filter("n > 0")


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of ``columns`` over complete rows, or ``None`` if there are none."""
    sums = sum_cross_products(df, [], columns).collect()
    return Moments.from_sums(sums[0]) if sums else None


def fit_ridge_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    target_col: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per group and return a broadcast table of their ``weights``.

    ``group_col`` must hold dates or values from a fixed list, so that the table size is bounded.
    """
    group_sums = sum_cross_products(df, [group_col], [*features, target_col]).collect()
    group_weights = [
        (row[0], Moments.from_sums(row).ridge(penalty)) for row in group_sums
    ]
    schema = StructType([df.schema[group_col]]).add("weights", ArrayType(DoubleType()))
    return F.broadcast(create_local_table(df.sparkSession, group_weights, schema))


def predicted(
    features: Sequence[str], weights: Sequence[float] | Column | str = "weights"
) -> Column:
    """Return the linear prediction; ``weights`` is a sequence or array column, intercept first."""
    coefficients = named(weights) if isinstance(weights, str) else weights
    terms = (
        F.lit(coefficients[i]) * named(feature) for i, feature in enumerate(features, 1)
    )
    return sum(terms, F.lit(coefficients[0]))
