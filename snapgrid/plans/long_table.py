"""The long table: listings joined to their valuations and ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from snapgrid.functions.names import quoted
from snapgrid.operators.columns import rename_columns, select_columns
from snapgrid.operators.joins import JoinKeyStats, SampledJoinKeyStats, enrich
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.operators.periods import DATE_COLUMN, with_valid_dates
from snapgrid.operators.pivot import get_max_rows_per_entity
from snapgrid.operators.sizing import get_aggregation_config
from snapgrid.plans.spec import ENTITY_KEYS, REPORT_URL_COLUMNS, STOCK_REPORT
from snapgrid.session import settings
from snapgrid.sources.tables import (
    KEY_COLUMNS,
    SNAPSHOT_TABLES,
    URL_COLUMNS,
    filter_valid_rows,
)
from snapgrid.storage import materialize, materialize_with_count

# Source columns that are renamed in reports.
REPORT_COLUMN_ALIASES = {"roe": "roe_n", **dict(zip(URL_COLUMNS, REPORT_URL_COLUMNS))}

LONG_COLUMNS = (DATE_COLUMN, *ENTITY_KEYS, *STOCK_REPORT.metrics, *REPORT_URL_COLUMNS)

_COLUMN_TYPES = {
    REPORT_COLUMN_ALIASES.get(field.name, field.name): field.dataType
    for table in SNAPSHOT_TABLES
    for field in table.schema(DateType())
}
LONG_SCHEMA = StructType(
    [StructField(name, _COLUMN_TYPES[name]) for name in LONG_COLUMNS]
)


def with_report_names(df: DataFrame) -> DataFrame:
    """Apply the report aliases and long-table column order, with unknown columns last."""
    renamed_df = rename_columns(df, REPORT_COLUMN_ALIASES)
    return select_columns(
        renamed_df, dict.fromkeys([*LONG_COLUMNS, *renamed_df.columns])
    )


def long_table(
    listings: DataFrame, *facts: DataFrame, **period_columns: Column
) -> DataFrame:
    """Left-join listings with valid dates to fact tables, usually valuations and ratings.

    Codes must match exactly and null codes never match. Duplicate join keys fan out, and unmatched
    fact rows are dropped. Values are passed through unchanged.

    ``period_columns`` are extra columns derived from the date, such as its week. When given, a
    large result is sorted by period and code within partitions, ready to be written by period.
    """
    if not period_columns:
        return with_report_names(
            enrich(listings, facts, KEY_COLUMNS, prepare=with_valid_dates)
        )
    base_df, *fact_dfs = (
        with_valid_dates(table).withColumns(period_columns)
        for table in (listings, *facts)
    )
    partition_keys = [*period_columns, "code"]
    join_keys = [*partition_keys, DATE_COLUMN]
    key_stats = SampledJoinKeyStats.take([base_df, *fact_dfs], join_keys)
    return with_report_names(
        enrich(base_df, fact_dfs, join_keys, key_stats, key_stats.tasks, partition_keys)
    )


def build_long_table_for_pivot(
    tables: Sequence[DataFrame], entity_keys: Sequence[str]
) -> tuple[DataFrame, bool, int | None]:
    """Return the same rows as :func:`long_table`, plus a skew flag and a task count.

    The flag is set if an entity may be too large for one task. One count over the tables' keys
    determines this and finds the join's hot keys. If the flag is set, the result is materialized
    so that finding those entities does not recompute the join. The task count is the one used by
    the join, and the pivot should use it too.
    """
    listings, *facts = valid_tables = [with_valid_dates(table) for table in tables]
    key_stats = JoinKeyStats.take(valid_tables, KEY_COLUMNS, entity_keys)
    long_df = with_report_names(
        enrich(listings, facts, KEY_COLUMNS, key_stats, key_stats.tasks)
    )
    may_be_skewed = _may_have_skewed_entities(valid_tables, entity_keys, key_stats)
    return (
        materialize(long_df) if may_be_skewed else long_df,
        may_be_skewed,
        key_stats.tasks,
    )


def _may_have_skewed_entities(
    tables: Sequence[DataFrame], entity_keys: Sequence[str], key_stats: JoinKeyStats
) -> bool:
    """Check for skewed entities by joining only the codes whose fan-out bound exceeds the limit.

    The bound can overestimate, because it multiplies the duplicate counts of all entities that
    share a code, such as the null code.
    """
    max_rows = get_max_rows_per_entity(tables[0].sparkSession)
    if key_stats.fan_out <= max_rows or "code" not in entity_keys:
        return key_stats.fan_out > max_rows
    codes_df = (
        key_stats.repeated.filter(F.col("_fan_out") > max_rows)
        .select("code")
        .distinct()
    )
    candidates_df = broadcast_if_small(*materialize_with_count(codes_df))
    listings, *facts = (
        lookup(table, candidates_df, ["code"], "semi") for table in tables
    )
    joined_df = with_report_names(
        enrich(listings, facts, KEY_COLUMNS, key_stats, key_stats.tasks)
    )
    key_columns = [quoted(key) for key in entity_keys]
    duplicate_counts_df = (
        joined_df.groupBy(*key_columns, DATE_COLUMN)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    sizes_df = duplicate_counts_df.groupBy(*key_columns).agg(
        F.product("_rows").alias("_rows")
    )
    with settings(joined_df.sparkSession, get_aggregation_config(key_stats.tasks)):
        return not sizes_df.filter(F.col("_rows") > max_rows).isEmpty()


def get_entities_by_date(listings: DataFrame, valuations: DataFrame) -> DataFrame:
    """Return one row per date, code, name and sector combination that appears in a report.

    Duplicates are aggregated before the join to avoid fan-out. ``listing_rows`` and
    ``valuation_rows`` hold the source row counts; the latter is null if no valuation matches.
    """
    listing_counts_df = (
        with_valid_dates(listings)
        .groupBy(*KEY_COLUMNS, "name")
        .agg(F.count("*").alias("listing_rows"))
    )
    grouped_valuations = filter_valid_rows(valuations).groupBy(*KEY_COLUMNS, "sector")
    return lookup(
        listing_counts_df,
        grouped_valuations.agg(F.count("*").alias("valuation_rows")),
        KEY_COLUMNS,
    )
