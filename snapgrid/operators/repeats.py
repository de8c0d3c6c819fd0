"""Row replication with bounded memory use, for arbitrarily large counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted

_CHUNK_SIZE = 4096


def repeat_rows(
    df: DataFrame, count_expr: str, value_expr: str, output_column: str
) -> DataFrame:
    """Repeat each row ``count_expr`` times, adding ``value_expr`` as ``output_column``.

    Both expressions are SQL. The count must be positive, and the value may reference ``number``,
    the 0-based copy index. Copies are generated in chunks to avoid building one huge array.
    """
    # Generators over lambdas are excluded from whole-stage codegen, which would buffer all rows.
    chunk_starts = f"transform(sequence(0, (_count - 1) DIV {_CHUNK_SIZE}), run -> run * {_CHUNK_SIZE})"
    copy_indices = f"sequence(_first, least(_first + {_CHUNK_SIZE}, _count) - 1)"
    return (
        df.selectExpr("*", f"{count_expr} AS _count")
        .selectExpr("*", f"explode({chunk_starts}) AS _first")
        .selectExpr(
            "*",
            f"explode(transform({copy_indices}, number -> {value_expr})) AS {quoted(output_column)}",
        )
        .drop("_count", "_first")
    )


def subtract_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Remove one matching row from ``df`` for each row in ``other_df``.

    Equivalent to ``DataFrame.exceptAll``, but avoids building all copies of a row in memory.
    """
    signed_df = df.withColumn("_copies", F.lit(1)).unionByName(
        other_df.withColumn("_copies", F.lit(-1))
    )
    net_counts_df = signed_df.groupBy(*map(quoted, df.columns)).agg(
        F.sum("_copies").alias("_copies")
    )
    replicated_df = repeat_rows(
        net_counts_df.filter("_copies > 0"), "_copies", "number", "_copy"
    )
    return replicated_df.drop("_copies", "_copy")
