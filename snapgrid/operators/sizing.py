"""Shuffle partition sizing based on row counts.

Spark starts from a fixed number of partitions and coalesces them by compressed size, so a
task's sort or hash table grows with the input until it spills. The session setting
``snapgrid.shuffle.rowsPerTask`` sets a target number of rows per task instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted
from snapgrid.session import settings

ROWS_PER_TASK_KEY = "snapgrid.shuffle.rowsPerTask"

# Files split only at row group boundaries, and a few times the target size is not worth a shuffle.
_SCAN_TOLERANCE_FACTOR = 3


def estimate_task_count(
    tables: Sequence[DataFrame], row_count: int | None = None
) -> int | None:
    """Return the number of tasks to use for ``tables``, or ``None`` if one task is enough.

    The tables are scanned unless their total ``row_count`` is given.
    """
    spark = tables[0].sparkSession
    if row_count is None:
        row_count = reduce(
            lambda a, b: a.union(b), (table.select() for table in tables)
        ).count()
    min_tasks = ceil(row_count / _rows_per_task(spark))
    parallelism = spark.sparkContext.defaultParallelism
    return ceil(min_tasks / parallelism) * parallelism if min_tasks > 1 else None


def get_aggregation_config(tasks: int | None) -> dict[str, str]:
    """Return AQE settings that run an aggregation on ``tasks`` partitions with little coalescing.

    Unlike :func:`shuffle`, this preserves map-side aggregation, which mitigates hot keys.
    """
    if not tasks:
        return {}
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }


def shuffle(rows: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions, or let Spark choose if unset."""
    key_columns = [quoted(key) for key in keys]
    return (
        rows.repartition(tasks, *key_columns)
        if tasks
        else rows.repartition(*key_columns)
    )


@contextmanager
def bounded_partitions(
    rows: DataFrame, keys: Sequence[str], tasks: int | None
) -> Iterator[DataFrame]:
    """Yield ``rows`` in partitions small enough to group by ``keys`` inside the ``with`` block.

    Map-side aggregation builds one hash table per partition, but scans size their partitions by
    compressed bytes, so files are read in smaller splits. The rows are shuffled into ``tasks``
    partitions only if a partition is still too large, for example because of a huge row group.
    """
    if not tasks:
        yield rows
        return
    spark = rows.sparkSession
    partition_id = F.spark_partition_id()
    with settings(spark, {"spark.sql.files.minPartitionNum": str(tasks)}):
        partition_sizes_df = (
            rows.select(partition_id.alias("_origin")).groupBy("_origin").count()
        )
        within_limit = partition_sizes_df.filter(
            F.col("count") > _SCAN_TOLERANCE_FACTOR * _rows_per_task(spark)
        ).isEmpty()
        with settings(spark, get_aggregation_config(tasks)):
            # Salt with the source partition ID so that a hot key's rows do not all go to one task.
            yield (
                rows
                if within_limit
                else rows.repartition(tasks, *map(quoted, keys), partition_id)
            )


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))
