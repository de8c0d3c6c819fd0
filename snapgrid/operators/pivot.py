"""Pivoting between long format (a row per entity and date) and wide format (columns per date)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions.dates import date_array, date_literal, day_key
from snapgrid.functions.names import named, quoted
from snapgrid.operators.periods import filter_by_dates
from snapgrid.operators.repeats import repeat_rows
from snapgrid.operators.sizing import get_aggregation_config, shuffle
from snapgrid.operators.skew import (
    SALT_COLUMN,
    PART_COLUMN,
    SHARD_COUNTS_COLUMN,
    PART_SIZES_COLUMN,
    HotKeys,
    exceeds_salt_bucket_size,
    is_complete_salt_bucket,
    compute_part_sizes,
    array_product_sql,
    get_rows_per_salt_bucket,
)
from snapgrid.session import settings
from snapgrid.storage import materialize_with_count

# An entity's rows are collected in memory, so pivots need much smaller salt buckets than joins.
_ROWS_PER_LIST = 2000
_TAGS_PER_DATE = 2**32

# A transform that runs while pivoted values are packed in one column. It must preserve that column.
PackedTransform = Callable[[DataFrame], DataFrame]


def dated_column_name(name: str, day: date) -> str:
    """Return the pivoted column name, ``{name}_{yyyyMMdd}``."""
    return f"{name}_{day_key(day)}"


def get_max_rows_per_entity(spark: SparkSession) -> int:
    """Return the maximum number of pivoted rows an entity can have before it is salted."""
    return min(get_rows_per_salt_bucket(spark), _ROWS_PER_LIST)


def pivot_by_date(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    dates: Sequence[date],
    metrics: Sequence[str],
) -> DataFrame:
    """Pivot to ``keys`` plus a ``{metric}_{yyyyMMdd}`` column per date and metric, in given order.

    Values are not aggregated: they keep their types and are null on dates where the entity has no
    row. Key comparison is null-safe. An entity with several rows on a date produces the Cartesian
    product across its dates, so two rows on each of two dates produce four.
    """
    pivot = Pivot(date_column, dates, metrics)
    hot_keys = pivot.large_entities(df, keys)
    return (
        pivot.in_lanes(df, keys, hot_keys) if hot_keys else pivot.whole(df, keys, keys)
    )


@dataclass(frozen=True)
class EntitySummary:
    """A stored row per entity, and whether any entity has too many combinations for one task.

    ``rows`` hold the keys, the values of the entity's newest row and its rows per date, ``SIZES``.
    """

    rows: DataFrame
    has_large: bool


@dataclass(frozen=True)
class Pivot:
    """The individual steps of :func:`pivot_by_date`.

    Salted and unsalted pivots both use one shuffle and one aggregation, regardless of the number
    of dates and metrics. The shuffle uses ``tasks`` partitions, or the session default if unset.

    Every operator copies rows field by field, which is slow for thousands of columns. Pass joins
    and sorts as ``transforms`` so that they run before the values are unpacked into columns.
    """

    date_column: str
    dates: Sequence[date]
    metrics: Sequence[str]
    tasks: int | None = None

    def summarize(
        self, df: DataFrame, keys: Sequence[str], latest_columns: Sequence[str]
    ) -> EntitySummary:
        """Compute each entity's row counts, latest date and ``latest_columns`` in a single scan.

        Every row is evaluated against one counter per date, so use this only with a few dates.
        """
        date_col = named(self.date_column)
        counts = [
            F.count_if(date_col == F.expr(date_literal(day))) for day in self.dates
        ]
        summary_df = (
            filter_by_dates(df, self.dates, self.date_column)
            .groupBy(*map(quoted, keys))
            .agg(
                F.array(*[F.greatest(count, F.lit(1.0)) for count in counts]).alias(
                    PART_SIZES_COLUMN
                ),
                F.max(
                    F.struct(*map(quoted, [self.date_column, *latest_columns]))
                ).alias("_latest"),
            )
            .select(*map(quoted, keys), PART_SIZES_COLUMN, "_latest.*")
        )
        is_skewed = exceeds_salt_bucket_size(get_max_rows_per_entity(df.sparkSession))
        with settings(df.sparkSession, get_aggregation_config(self.tasks)):
            materialized_df, skewed_count = materialize_with_count(
                summary_df, is_skewed
            )
        return EntitySummary(materialized_df, skewed_count > 0)

    def large_entities(
        self, df: DataFrame, keys: Sequence[str], summary: EntitySummary | None = None
    ) -> HotKeys | None:
        """Find the entities that have too many combinations for one task.

        All rows are counted, since a sample would miss a few repeats on each of many dates.
        A ``summary`` of the same rows saves counting them again.
        """
        if not self.dates or (summary and not summary.has_large):
            return None
        if summary:
            sizes_df = summary.rows
        else:
            sizes_df = compute_part_sizes(
                self._observations(df, keys), keys, len(self.dates)
            )
        with settings(df.sparkSession, get_aggregation_config(self.tasks)):
            return HotKeys.of(sizes_df, keys, get_max_rows_per_entity(df.sparkSession))

    def whole(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str],
        transforms: Sequence[PackedTransform] = (),
    ) -> DataFrame:
        """Pivot without salting, partitioning by keys that a downstream join can reuse."""
        observations_df = self._observations(df, keys)
        if not self.dates:
            return _apply_transforms(
                transforms, observations_df.select(*map(quoted, keys))
            )
        # Shuffle first: collect_list does not shrink the data, so map-side aggregation cannot help.
        shuffled_df = shuffle(observations_df, partition_by, self.tasks)
        return self._cells(self._gather(shuffled_df, keys), keys, transforms)

    def in_lanes(
        self,
        df: DataFrame,
        keys: Sequence[str],
        hot_keys: HotKeys,
        transforms: Sequence[PackedTransform] = (),
    ) -> DataFrame:
        """Pivot with salting, splitting ``hot_keys`` across tasks. Other entities use one task."""
        observations_df = self._observations(df, keys)
        # Round-robin salting separates even identical rows; sorting first makes it deterministic.
        sorted_df = observations_df.sortWithinPartitions(
            *map(named, observations_df.columns)
        )
        salted_df = hot_keys.spread(
            sorted_df, PART_COLUMN, F.monotonically_increasing_id()
        )
        # Salt buckets are small until exploded, so AQE must not coalesce their partitions.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shuffled_df = shuffle(
            salted_df, [*keys, SALT_COLUMN], max(num_partitions, self.tasks or 0)
        )
        has_rows = [
            F.array_contains(f"_rows.{PART_COLUMN}", i) for i in range(len(self.dates))
        ]
        buckets_df = self._gather(
            shuffled_df, [*keys, SALT_COLUMN, SHARD_COUNTS_COLUMN]
        ).filter(is_complete_salt_bucket(has_rows))
        return self._cells(buckets_df, keys, transforms)

    def _observations(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if len(self.dates) > int(df.sparkSession.conf.get("spark.sql.pivotMaxValues")):
            raise ValueError(
                "The dates exceed spark.sql.pivotMaxValues; use a long layout"
            )
        date_index = (
            F.array_position(date_array(self.dates), named(self.date_column)).cast(
                "int"
            )
            - 1
        )
        filtered_df = filter_by_dates(df, self.dates, self.date_column)
        return filtered_df.select(
            *map(quoted, keys),
            date_index.alias(PART_COLUMN),
            *map(quoted, self.metrics),
        )

    def _gather(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Collect each key's rows into the array column ``_rows``."""
        metrics_struct = F.struct(*map(quoted, self.metrics)).alias("_block")
        collected_rows = F.collect_list(F.struct(PART_COLUMN, metrics_struct)).alias(
            "_rows"
        )
        return df.groupBy(*map(quoted, keys)).agg(collected_rows)

    def _cells(
        self,
        grouped_df: DataFrame,
        keys: Sequence[str],
        transforms: Sequence[PackedTransform],
    ) -> DataFrame:
        metric_exprs = [
            f"_chosen[{i}].{quoted(metric)} AS {quoted(dated_column_name(metric, day))}"
            for i, day in enumerate(self.dates)
            for metric in self.metrics
        ]
        combinations_df = _generate_combinations(grouped_df, len(self.dates)).select(
            *map(quoted, keys), "_chosen"
        )
        with settings(grouped_df.sparkSession, get_aggregation_config(self.tasks)):
            packed_df = _apply_transforms(transforms, combinations_df)
        columns = [quoted(name) for name in packed_df.columns]
        packed_index = packed_df.columns.index("_chosen")
        return packed_df.selectExpr(
            *columns[:packed_index], *metric_exprs, *columns[packed_index + 1 :]
        )


def unpivot_by_date(
    wide_df: DataFrame, date_column: str, dates: Sequence[date], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the dated metric columns into one row per date, repeating the other columns."""
    metric_columns = {
        dated_column_name(metric, day) for day in dates for metric in metrics
    }
    id_columns = [
        quoted(name) for name in wide_df.columns if name not in metric_columns
    ]
    if not dates:
        return wide_df.selectExpr(
            *id_columns, f"date(NULL) AS {quoted(date_column)}"
        ).filter("false")

    def build_struct_sql(day: date) -> str:
        fields = (
            f", {quoted(dated_column_name(metric, day))} AS {quoted(metric)}"
            for metric in metrics
        )
        return f"struct({date_literal(day)} AS {quoted(date_column)}{''.join(fields)})"

    return wide_df.selectExpr(
        *id_columns, f"inline(array({', '.join(map(build_struct_sql, dates))}))"
    )


def _apply_transforms(
    transforms: Sequence[PackedTransform], df: DataFrame
) -> DataFrame:
    return reduce(lambda acc, transform: transform(acc), transforms, df)


def _generate_combinations(grouped_df: DataFrame, date_count: int) -> DataFrame:
    """Explode ``_rows`` into its Cartesian product across dates, as the array column ``_chosen``.

    Each combination has a mixed-radix index whose digits, one per date, select the rows to use.
    """
    # Tag each row with its date index in the high 32 bits and its 1-based position in the low 32.
    # After sorting with one sentinel per date, each date's tags lie between two sentinels.
    tags = (
        f"transform(_rows.{PART_COLUMN}, (part, i) -> part * {_TAGS_PER_DATE} + i + 1)"
    )
    sentinels = f"sequence(0L, {date_count * _TAGS_PER_DATE}, {_TAGS_PER_DATE})"
    start_offsets = (
        f"filter(sequence(1, size(_tags)), i -> _tags[i - 1] % {_TAGS_PER_DATE} = 0)"
    )
    row_counts = f"transform(slice(_starts, 2, {date_count}), (next, i) -> next - _starts[i] - 1)"
    indexed_df = (
        grouped_df.withColumn(
            "_tags", F.expr(f"sort_array(concat({tags}, {sentinels}))")
        )
        .withColumn("_starts", F.expr(start_offsets))
        .withColumn("_choices", F.expr(row_counts))
    )
    stride = array_product_sql("array_remove(slice(_choices, 1, i), 0)")
    row_offset = f"if(choices = 1, 0, int(number DIV {stride} % choices))"
    metrics_struct = f"element_at(_rows, int(_tags[_starts[i] + {row_offset}] % {_TAGS_PER_DATE}))._block"
    combination = (
        f"transform(_choices, (choices, i) -> if(choices = 0, NULL, {metrics_struct}))"
    )
    return repeat_rows(
        indexed_df,
        array_product_sql("array_remove(_choices, 0)"),
        combination,
        "_chosen",
    )
