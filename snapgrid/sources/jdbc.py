"""JDBC reader for a date range of a snapshot table.

The date filter is pushed down to the database, and the read is partitioned across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from snapgrid.functions.dates import day_key
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.periods import (
    DATE_COLUMN,
    Period,
    filter_by_period,
    resolve_period,
)
from snapgrid.sources.tables import Table

_ROWS_PER_FETCH = 10_000


def read_jdbc(
    spark: SparkSession,
    table: Table,
    url: str,
    period: Period | str,
    table_name: str | None = None,
    code_splits: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC for the given period. Dates must be ``yyyyMMdd`` strings.

    The read uses one partition per date, or one per date and code range if ``code_splits`` gives
    the range boundaries, sorted in the database's collation order. The JDBC driver must be on
    Spark's classpath.
    """
    source_table = table_name or table.name
    period = resolve_period(period)
    connection_properties = {"fetchsize": str(_ROWS_PER_FETCH), **(properties or {})}

    def read_relation(relation: str, predicates: list[str] | None = None) -> DataFrame:
        df = spark.read.jdbc(
            url, relation, predicates=predicates, properties=connection_properties
        )
        return df.toDF(*map(str.lower, df.columns))

    date_predicate = (
        f"{DATE_COLUMN} BETWEEN '{day_key(period.start)}' AND '{day_key(period.end)}'"
    )
    dates = collect_snapshot_dates(
        read_relation(
            f"(SELECT DISTINCT {DATE_COLUMN} FROM {source_table} WHERE {date_predicate}) days"
        )
    )
    predicates = [
        f"{DATE_COLUMN} = '{day_key(day)}' AND ({code_predicate})"
        for day in dates
        for code_predicate in _build_code_range_predicates(code_splits)
    ]
    return filter_by_period(
        table.conform(read_relation(source_table, predicates or ["1 = 0"])), period
    )


def _build_code_range_predicates(code_splits: Sequence[str]) -> list[str]:
    quoted_bounds = ["'" + code.replace("'", "''") + "'" for code in code_splits]
    if not quoted_bounds:
        return ["1 = 1"]
    bounded_predicates = [
        f"code >= {lower} AND code < {upper}"
        for lower, upper in pairwise(quoted_bounds)
    ]
    return [
        f"code IS NULL OR code < {quoted_bounds[0]}",
        *bounded_predicates,
        f"code >= {quoted_bounds[-1]}",
    ]
