"""Hot key salting for skewed joins and pivots.

A join combines a key's rows from several tables, and a pivot combines them from several dates;
this module calls each table or date a *part*. When a key has too many combinations for one task,
the rows of each part are salted into shards. A *salt bucket* consists of one shard from every
part, and each row is replicated to all buckets that include its shard. Every combination of rows
then occurs in exactly one bucket, so adding the bucket ID to the shuffle key distributes the work
without changing the result.

For example, a key with 300,000 listings and one valuation gets three buckets. Each listing goes
to one of them and the valuation is replicated to all three.

The session setting ``snapgrid.skew.rowsPerLane`` is the target number of combinations per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.operators.repeats import repeat_rows
from snapgrid.storage import materialize_with_count

ROWS_PER_SALT_BUCKET_KEY = "snapgrid.skew.rowsPerLane"

PART_COLUMN = "_part"
SALT_COLUMN = "_lane"
SHARD_COUNTS_COLUMN = "_shards"
PART_SIZES_COLUMN = "_sizes"


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys that need salting.

    A salt bucket ID is a mixed-radix number with one digit per part. For each key, ``table`` holds
    the radices in ``SHARD_COUNTS_COLUMN``, and the strides followed by the bucket count in
    ``_places``.
    """

    keys: Sequence[str]
    table: DataFrame

    @classmethod
    def of(
        cls, sizes_df: DataFrame, keys: Sequence[str], bucket_size: int
    ) -> HotKeys | None:
        """Select the keys for which the product of ``PART_SIZES_COLUMN`` exceeds ``bucket_size``.

        The sizes may be estimates: they affect only partitioning, never the result.
        """
        # Shard each part to fit the bucket capacity left by the preceding parts.
        capacity = f"greatest(1, aggregate(slice({PART_SIZES_COLUMN}, 1, i), {bucket_size}D, (room, n) -> room / n))"
        stride = array_product_sql(f"slice({SHARD_COUNTS_COLUMN}, 1, i)")
        # Sharding is quadratic in the number of parts, so first drop keys that fit in one bucket.
        hot_keys_df, key_count = materialize_with_count(
            sizes_df.filter(exceeds_salt_bucket_size(bucket_size))
            .withColumn(
                SHARD_COUNTS_COLUMN,
                F.expr(
                    f"transform({PART_SIZES_COLUMN}, (n, i) -> ceil(n / {capacity}))"
                ),
            )
            .filter(F.array_max(SHARD_COUNTS_COLUMN) > 1)
            .withColumn(
                "_places",
                F.expr(
                    f"transform(sequence(0, size({SHARD_COUNTS_COLUMN})), i -> {stride})"
                ),
            )
            .select(*map(quoted, keys), SHARD_COUNTS_COLUMN, "_places")
        )
        return (
            cls(keys, broadcast_if_small(hot_keys_df, key_count)) if key_count else None
        )

    def spread(self, df: DataFrame, part: int | str, salt: Column) -> DataFrame:
        """Replicate rows to their salt buckets, adding ``SALT_COLUMN`` and ``SHARD_COUNTS_COLUMN``.

        Keys that are not hot get a single bucket. ``part`` is a part index or the name of a column
        holding one. ``salt`` selects the row's shard and must be deterministic across task retries.
        """
        shard_count = f"{SHARD_COUNTS_COLUMN}[{part}]"
        stride = f"_places[{part}]"
        copy_count = f"coalesce(element_at(_places, -1) DIV {shard_count}, 1)"
        # The copy index supplies every digit of the bucket ID except the one for the row's part.
        upper_digits = (
            f"number DIV {stride} * {shard_count} + pmod(_salt, {shard_count})"
        )
        bucket_id = f"coalesce(({upper_digits}) * {stride} + number % {stride}, 0)"
        joined_df = lookup(df.withColumn("_salt", salt), self.table, self.keys)
        return repeat_rows(joined_df, copy_count, bucket_id, SALT_COLUMN).drop(
            "_salt", "_places"
        )


def get_rows_per_salt_bucket(spark: SparkSession) -> int:
    """Return the configured target number of row combinations per salt bucket."""
    return int(spark.conf.get(ROWS_PER_SALT_BUCKET_KEY, "100000"))


def compute_part_sizes(
    df: DataFrame, keys: Sequence[str], part_count: int, fraction: float = 1.0
) -> DataFrame:
    """Return the keys duplicated within a part, with per-part row counts in ``PART_SIZES_COLUMN``.

    ``PART_COLUMN`` is 0-based. If ``df`` is a sample, pass its sampling ``fraction``.
    """
    key_columns = [quoted(key) for key in keys]
    sizes_expr = f"transform(sequence(0, {part_count - 1}), i -> coalesce(_found[i] / {fraction}D, 1))"
    return (
        df.groupBy(*key_columns, PART_COLUMN)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .groupBy(*key_columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(PART_COLUMN, "_rows"))).alias(
                "_found"
            )
        )
        .selectExpr(*key_columns, f"{sizes_expr} AS {PART_SIZES_COLUMN}")
    )


def exceeds_salt_bucket_size(bucket_size: int) -> str:
    """Return a SQL predicate: the product of ``PART_SIZES_COLUMN`` exceeds ``bucket_size``."""
    return (
        f"aggregate({PART_SIZES_COLUMN}, 1D, (total, n) -> total * n) > {bucket_size}"
    )


def is_complete_salt_bucket(has_rows: Sequence[Column]) -> Column:
    """Check whether a salt bucket has rows from every sharded part, given one predicate per part.

    An empty shard does not mean the key has no rows in that part, so its buckets must be dropped.
    """
    part_checks = [
        (F.get(SHARD_COUNTS_COLUMN, part) == 1) | is_present
        for part, is_present in enumerate(has_rows)
    ]
    return F.col(SHARD_COUNTS_COLUMN).isNull() | ~F.array_contains(
        F.array(*part_checks), False
    )


def array_product_sql(counts_expr: str) -> str:
    """Return SQL that computes the product of an array of counts and fails on overflow."""
    overflow_error = "raise_error('The repeated rows of one key have too many combinations to compute')"
    return f"aggregate({counts_expr}, 1L, (total, n) -> coalesce(try_multiply(total, n), {overflow_error}))"
