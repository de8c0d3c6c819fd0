"""Exact row numbers, ranks and medians for groups that are too large for one task.

A window partitioned by date or sector would sort the whole group in a single task. These
operators instead split the rows into *range buckets*, compute within each bucket, and add offsets
from the group's preceding buckets, which takes one summary row per bucket.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.functions.names import named, quoted
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.storage import materialize, materialize_with_metrics

RANGE_BUCKET = "_slice"


def nulls_last(names: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last; strings sort by code point."""
    return [named(name).asc_nulls_last() for name in names]


def sort_rows(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort like ``orderBy``, but without sending all tied rows to a single task."""
    # Breaking ties by row content and source partition lets tied rows span range partitions.
    hashable_columns = [
        quoted(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    tiebreaker = F.expr(
        f"xxhash64({', '.join(['spark_partition_id()', *hashable_columns])})"
    )
    return rows.withColumn("_tie", tiebreaker).orderBy(*order, "_tie").drop("_tie")


def assign_range_buckets(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``RANGE_BUCKET``.

    Tied rows share a bucket, so count or deduplicate them first. The result is materialized
    because Spark samples new boundaries each time it plans a range partitioning.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(RANGE_BUCKET, F.spark_partition_id())
    )


def with_running_totals(
    bucketed: DataFrame, group_keys: Sequence[str], value: str, weights: Sequence[str]
) -> DataFrame:
    """Add ``{weight}_below``, the sum over the group's lower values, and ``{weight}_total``.

    Values must be non-null and unique per group, and ``RANGE_BUCKET`` must follow their order.
    """
    group_window = Window.partitionBy(*group_keys)
    bucket_totals = bucketed.groupBy(*group_keys, RANGE_BUCKET).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    # Each bucket gets an offset row with a null value, so it sorts first and seeds the running sums.
    offsets = bucket_totals.select(
        *group_keys,
        RANGE_BUCKET,
        *[
            (F.sum(w).over(group_window.orderBy(RANGE_BUCKET)) - F.col(w)).alias(w)
            for w in weights
        ],
        *[F.sum(w).over(group_window).alias(f"{w}_total") for w in weights],
    )
    bucket_window = Window.partitionBy(*group_keys, RANGE_BUCKET).orderBy(value)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sums = {
        f"{w}_below": F.sum(w).over(running_window) - F.col(w) for w in weights
    }
    totals = {f"{w}_total": F.max(f"{w}_total").over(running_window) for w in weights}
    with_offsets = bucketed.unionByName(offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(prefix_sums | totals)
        .filter(F.col(value).isNotNull())
        .drop(RANGE_BUCKET)
    )


def value_counts(rows: DataFrame, group_keys: Sequence[str], value: str) -> DataFrame:
    """Return the row counts ``n``, ``n_below`` and ``n_total`` per group and non-null value."""
    non_null_df = rows.filter(F.col(value).isNotNull())
    counts = non_null_df.groupBy(*group_keys, value).agg(F.count("*").alias("n"))
    return with_running_totals(
        assign_range_buckets(counts, [*group_keys, value]), group_keys, value, ["n"]
    )


def compute_medians(
    rows: DataFrame, group_keys: Sequence[str], value: str
) -> DataFrame:
    """Return ``value_count`` and the exact ``median`` of each group that has non-null values."""
    # Keep the value at the group's midpoint, or two values if it falls exactly between them.
    middle_values = value_counts(rows, group_keys, value).filter(
        "2 * n_below <= n_total AND 2 * (n_below + n) >= n_total"
    )
    low, high = F.min(value), F.max(value)
    return middle_values.groupBy(*group_keys).agg(
        F.max("n_total").alias("value_count"),
        F.when(low == high, low).otherwise(low / 2 + high / 2).alias("median"),
    )


def with_ranks(
    rows: DataFrame, groupings: Mapping[str, Sequence[str]], value: str, spread_by: str
) -> DataFrame:
    """For each named grouping, add the rank by non-null ``value`` and group size ``{name}_of``.

    Ties share their lowest rank, and ``spread_by`` lets them span buckets. Every grouping must
    start with the columns of the first. Rows are ranked within their buckets and materialized
    once, then offset using one summary row per group and bucket.
    """
    prefix_keys = next(iter(groupings.values()))
    partitioned = rows.repartitionByRange(*prefix_keys, value, spread_by)
    ranked = partitioned.withColumn(RANGE_BUCKET, F.spark_partition_id())
    for name, group_keys in groupings.items():
        bucket_window = Window.partitionBy(RANGE_BUCKET, *group_keys).orderBy(value)
        ranked = ranked.withColumn(name, F.rank().over(bucket_window).cast("long"))
    first_rank_counts = {name: F.count_if(F.col(name) == 1) for name in groupings}
    materialized, max_offset_rows = materialize_with_metrics(
        ranked, **first_rank_counts
    )
    result = materialized
    for name, group_keys in groupings.items():
        offsets = broadcast_if_small(
            _compute_rank_offsets(materialized, group_keys, value, name),
            max_offset_rows[name],
        )
        tied_rank = F.when(
            F.col("_tie._value") == F.col(value), -F.col("_tie.negated_rank")
        )
        rank = tied_rank.otherwise(F.col("_earlier") + F.col(name))
        result = lookup(result, offsets, [RANGE_BUCKET, *group_keys]).withColumn(
            name, rank
        )
        result = result.drop("_earlier", "_tie")
    return result.drop(RANGE_BUCKET)


def _compute_rank_offsets(
    ranked: DataFrame, group_keys: Sequence[str], value: str, rank_column: str
) -> DataFrame:
    """Per group and bucket, compute the preceding buckets' row count (``_earlier``) and ``_tie``.

    ``_tie`` holds their maximum value and its negated group-wide rank, for ties that span buckets.
    """
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy(RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_tie = F.struct(
        "_value", (-F.col("_earlier") - F.col("_rank")).alias("negated_rank")
    )
    return (
        ranked.groupBy(RANGE_BUCKET, *group_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.max(value).alias("_value"),
            F.max(rank_column).alias("_rank"),
        )
        .withColumn(
            "_earlier", F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
        )
        .withColumn("_tie", F.max(boundary_tie).over(preceding_window))
        .select(
            RANGE_BUCKET,
            *group_keys,
            "_earlier",
            "_tie",
            F.sum("_rows").over(group_window).alias(f"{rank_column}_of"),
        )
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Number all rows from 1 in the given order; tied rows get consecutive numbers."""
    id_columns = {
        RANGE_BUCKET: F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    bucketed = materialize(sort_rows(rows, order).withColumns(id_columns))
    bucket_stats = sorted(
        bucketed.groupBy(RANGE_BUCKET).agg(F.count("*"), F.max(name)).collect()
    )
    end_positions = accumulate(size for _, size, _ in bucket_stats)
    offsets = [
        (bucket, end - last_id)
        for (bucket, _, last_id), end in zip(bucket_stats, end_positions)
    ]
    offsets_df = create_local_table(
        rows.sparkSession, offsets, f"{RANGE_BUCKET} int, _shift long"
    )
    joined = bucketed.join(F.broadcast(offsets_df), RANGE_BUCKET)
    return joined.withColumn(name, F.col(name) + F.col("_shift")).drop(
        RANGE_BUCKET, "_shift"
    )


def with_position_and_successor(
    rows: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's ``position`` in its group, and the next row's ``order`` as ``successor``.

    Equivalent to ``row_number`` and ``lead`` for groups of any size. Rows in a group must not tie.
    """
    bucketed = assign_range_buckets(rows, [*group_keys, *order])
    group_window = Window.partitionBy(*group_keys).orderBy(RANGE_BUCKET)
    bucket_stats = bucketed.groupBy(*group_keys, RANGE_BUCKET).agg(
        F.count("*").alias("n"), F.min(F.struct(*order)).alias("first")
    )
    # Only a bucket's first and last groups can cross its boundaries, which keeps this table small.
    boundaries = bucket_stats.select(
        *group_keys,
        RANGE_BUCKET,
        (F.sum("n").over(group_window) - F.col("n")).alias("_earlier"),
        F.lead("first").over(group_window).alias("_next"),
    ).filter("_earlier > 0 OR _next IS NOT NULL")
    bucket_window = Window.partitionBy(*group_keys, RANGE_BUCKET).orderBy(*order)
    new_columns = {
        "position": F.row_number().over(bucket_window)
        + F.coalesce("_earlier", F.lit(0)),
        "successor": F.coalesce(F.lead(F.struct(*order)).over(bucket_window), "_next"),
    }
    joined = lookup(bucketed, F.broadcast(boundaries), [*group_keys, RANGE_BUCKET])
    return joined.withColumns(new_columns).drop(RANGE_BUCKET, "_earlier", "_next")


def top_n_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Keep each group's first ``count`` rows, numbered from 1 in the column ``name``.

    Spark pushes limits of up to 1,000 down to each task before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    top_rows = rows.withColumn(name, position).filter(F.col(name) <= count)
    return top_rows.withColumn(name, F.col(name).cast("long"))
