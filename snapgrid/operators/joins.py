"""Many-to-many joins, in which duplicate keys multiply the output rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted, row_hash
from snapgrid.operators.columns import drop_conflicting_columns
from snapgrid.operators.lookups import lookup
from snapgrid.operators.sizing import bounded_partitions, shuffle, estimate_task_count
from snapgrid.operators.skew import (
    SALT_COLUMN,
    PART_COLUMN,
    SHARD_COUNTS_COLUMN,
    PART_SIZES_COLUMN,
    HotKeys,
    is_complete_salt_bucket,
    compute_part_sizes,
    get_rows_per_salt_bucket,
)
from snapgrid.storage import materialize, materialize_with_metrics

# Without this setting, Spark partitions a join by all of its keys.
SUBSET_KEY_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_SAMPLED_ROWS_PER_LANE = 50


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


@dataclass(frozen=True)
class JoinKeyStats:
    """Skew and fan-out statistics, computed from join key counts without running the join.

    ``hot`` holds the keys that need salting. ``fan_out`` is an upper bound on the product, across
    dates, of any entity's joined row counts. ``repeated`` holds that bound as ``_fan_out`` for
    each duplicate key. ``tasks`` is the number of tasks needed for the input size.
    """

    hot: HotKeys | None
    fan_out: float
    repeated: DataFrame
    tasks: int | None

    @classmethod
    def take(
        cls,
        tables: Sequence[DataFrame],
        keys: Sequence[str],
        entity_keys: Sequence[str],
    ) -> JoinKeyStats:
        """Count rows per key in the :func:`enrich` inputs, spine first; ``keys`` include the date."""
        quoted_keys = [quoted(key) for key in keys]
        table_indices = range(len(tables))
        extra_entity_keys = [name for name in entity_keys if name not in keys]
        keys_df = union_all(
            table.select(
                *quoted_keys,
                F.lit(table_index).alias(PART_COLUMN),
                row_hash(
                    [name for name in extra_entity_keys if name in table.columns]
                ).alias("_entity"),
            )
            for table_index, table in enumerate(_drop_null_fact_keys(tables, keys))
        )

        def aggregate_per_table(agg_func: str) -> list[str]:
            return [
                f"coalesce({agg_func}(_rows) FILTER (WHERE {PART_COLUMN} = {i}), 1D)"
                for i in table_indices
            ]

        rows_per_bucket = get_rows_per_salt_bucket(keys_df.sparkSession)
        # The window omits the date key, so each partition has at most one row per day of history.
        entity_window = Window.partitionBy(
            *[quoted(key) for key in keys if key in entity_keys]
        )
        tasks = estimate_task_count(tables)
        with bounded_partitions(keys_df, keys_df.columns, tasks) as partitioned:
            key_stats = (
                partitioned.groupBy(*quoted_keys, PART_COLUMN, "_entity")
                .agg(F.count("*").alias("_rows"))
                .groupBy(*quoted_keys)
                .agg(
                    F.expr(
                        f"array({', '.join(aggregate_per_table('sum'))}) AS {PART_SIZES_COLUMN}"
                    ),
                    F.expr(
                        f"{' * '.join(aggregate_per_table('sum'))} > {rows_per_bucket} AS _is_hot"
                    ),
                    F.expr(f"{' * '.join(aggregate_per_table('max'))} AS _repeats"),
                )
            )
            hot_or_duplicate_keys, metrics = materialize_with_metrics(
                key_stats.filter("_is_hot OR _repeats > 1").withColumn(
                    "_fan_out", F.product("_repeats").over(entity_window)
                ),
                hot=F.count_if("_is_hot"),
                fan_out=F.coalesce(F.max("_fan_out"), F.lit(1.0)),
            )
        hot_keys = (
            HotKeys.of(hot_or_duplicate_keys, keys, rows_per_bucket)
            if metrics["hot"]
            else None
        )
        return cls(hot_keys, metrics["fan_out"], hot_or_duplicate_keys, tasks)


@dataclass(frozen=True)
class SampledJoinKeyStats:
    """Single-scan variant of :class:`JoinKeyStats`, with ``hot`` estimated and no fan-out."""

    hot: HotKeys | None
    tasks: int | None

    @classmethod
    def take(
        cls, tables: Sequence[DataFrame], keys: Sequence[str]
    ) -> SampledJoinKeyStats:
        """Sample the :func:`enrich` inputs, spine first, and count their rows in the same scan."""
        observation = Observation()
        keys_df = _union_join_keys(tables, keys).observe(
            observation, F.count("*").alias("rows")
        )
        # Materialize first: adaptive execution drops the observed count if no key is duplicated.
        sample = materialize(
            keys_df.sample(_sample_fraction(keys_df.sparkSession), seed=0)
        )
        hot_keys = _estimate_hot_keys(sample, keys, len(tables))
        return cls(hot_keys, estimate_task_count(tables, observation.get["rows"]))


def enrich(
    spine: DataFrame,
    facts: Sequence[DataFrame],
    keys: Sequence[str],
    key_stats: JoinKeyStats | SampledJoinKeyStats | None = None,
    tasks: int | None = None,
    partition_by: Sequence[str] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda table: table,
) -> DataFrame:
    """Left-join each fact table to ``spine`` on the spine's ``keys``.

    Null keys never match and duplicate keys multiply rows. If column names conflict, the earlier
    table's column is kept. Each table is shuffled at most once, since all joins use the same keys.
    Adaptive execution cannot split skewed partitions in such a join chain, so hot keys are salted
    here. They come from ``key_stats`` if given, and are otherwise estimated from a sample.

    If ``tasks`` is set, the join runs in that many tasks. With ``SUBSET_KEY_JOIN_CONF``, rows are
    then co-partitioned by ``partition_by``, a subset of the join keys.

    ``prepare`` applies a row-wise filter or transformation to each table before the join. The
    sample is drawn first, so only the join runs this step on all rows.
    """

    def join_tables(dfs: Sequence[DataFrame], *salt_columns: str) -> DataFrame:
        if tasks:
            dfs = [
                shuffle(df, [*(partition_by or keys), *salt_columns], tasks)
                for df in dfs
            ]
        return _left_join_all(dfs, [*keys, *salt_columns])

    tables = _drop_null_fact_keys([prepare(table) for table in (spine, *facts)], keys)
    if key_stats:
        hot_keys = key_stats.hot
    else:
        fraction = _sample_fraction(spine.sparkSession)
        samples = [prepare(table.sample(fraction, seed=0)) for table in (spine, *facts)]
        hot_keys = _estimate_hot_keys(
            _union_join_keys(samples, keys), keys, len(tables)
        )
    if hot_keys is None:
        return join_tables(tables)

    presence_flags = [f"_has_{i}" for i in range(len(tables))]
    salted_tables = [
        hot_keys.spread(table, i, _salt(table, keys)).withColumn(
            presence_flags[i], F.lit(True)
        )
        for i, table in enumerate(tables)
    ]
    return (
        join_tables(salted_tables, SALT_COLUMN)
        .filter(
            is_complete_salt_bucket(
                [F.col(flag).isNotNull() for flag in presence_flags]
            )
        )
        .drop(SALT_COLUMN, SHARD_COUNTS_COLUMN, *presence_flags)
    )


def align_snapshots(snapshots: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine snapshots with the equivalent of a null-safe full outer join on ``keys``.

    This takes one join per snapshot and suits a few snapshots with different columns. To pivot
    the same metrics across dates, ``pivot_by_date`` gives the same rows with one shuffle.
    """
    entities = union_all(df.select(*map(quoted, keys)) for df in snapshots).distinct()
    return reduce(
        lambda acc, df: lookup(acc, drop_conflicting_columns(df, acc, keys), keys),
        snapshots,
        entities,
    )


def _drop_null_fact_keys(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    spine, *facts = tables
    return [spine, *(fact.dropna(subset=list(map(quoted, keys))) for fact in facts)]


def _union_join_keys(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return union_all(
        table.select(*map(quoted, keys), F.lit(table_index).alias(PART_COLUMN))
        for table_index, table in enumerate(_drop_null_fact_keys(tables, keys))
    )


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_LANE / get_rows_per_salt_bucket(spark))


def _estimate_hot_keys(
    sample: DataFrame, keys: Sequence[str], num_tables: int
) -> HotKeys | None:
    spark = sample.sparkSession
    key_counts = compute_part_sizes(sample, keys, num_tables, _sample_fraction(spark))
    return HotKeys.of(key_counts, keys, get_rows_per_salt_bucket(spark))


def _salt(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the partition ID, which can separate identical rows and is stable across retries.

    One non-key column is included to balance the shards. Hashing all would prevent column pruning.
    """
    non_key_columns = [quoted(name) for name in df.columns if name not in keys]
    return F.xxhash64(F.spark_partition_id(), *non_key_columns[:1])


def _left_join_all(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return reduce(
        lambda left, right: left.join(
            drop_conflicting_columns(right, left, keys), list(keys), "left"
        ),
        tables,
    )
