"""Connected components, in a number of iterations logarithmic in the longest path length.

The algorithm alternates the large-star and small-star operations of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither operation increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.operators.lookups import lookup
from snapgrid.storage import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component; roots get no row.

    ``edges_df`` has two columns of non-null nodes. Edge direction and duplicates are ignored.
    """
    non_loop_edges = edges_df.toDF("a", "b").filter("a != b")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    is_unconverged = F.bool_or("has_lesser") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges).toDF("low", "least"), ["low"])
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
