"""Build the wide report: one row per entity, with a labelled group of metric columns per date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted
from snapgrid.functions.text import cast_to_strings
from snapgrid.operators.calendar import collect_snapshot_dates
from snapgrid.operators.columns import MissingColumnsError, require_columns
from snapgrid.operators.lookups import (
    SALTED_KEY,
    attach_latest,
    latest_per_key,
    lookup,
    with_salted_key,
)
from snapgrid.operators.periods import filter_by_dates
from snapgrid.operators.pivot import PackedTransform, Pivot
from snapgrid.operators.sizing import shuffle
from snapgrid.plans.layout import apply_report_layout
from snapgrid.plans.long_table import (
    REPORT_COLUMN_ALIASES,
    build_long_table_for_pivot,
    with_report_names,
)
from snapgrid.plans.spec import STOCK_REPORT, ReportSpec
from snapgrid.sources.tables import KEY_COLUMNS

_SMALL_DATE_COUNT = 7


def reshape(
    long_df: DataFrame,
    spec: ReportSpec = STOCK_REPORT,
    dates: Sequence[date] | None = None,
    latest_from: DataFrame | None = None,
    repeats: bool = True,
) -> DataFrame:
    """Pivot a long table into a typed wide report.

    An entity with multiple rows on a date yields the Cartesian product of its rows across dates.

    Args:
        long_df: Long-format rows keyed by entity and date. Columns not in the spec are dropped.
        spec: The report layout.
        dates: The dates to pivot into columns. Defaults to all dates in ``long_df``.
        latest_from: The source table for the entities and latest-value columns of ``long_df``.
            Passing it avoids computing the upstream joins of ``long_df`` twice.
        repeats: Whether to check for skew caused by duplicate keys. Pass ``False`` to skip the
            count only if no entity has enough duplicates to overload a task.

    Raises:
        MissingColumnsError: The date column, a key column or a latest-value column is missing.
    """
    if latest_from is None:
        latest_from = require_columns(long_df, spec.required_columns, "the long table")
    else:
        lookup_columns = set(spec.latest_columns).intersection(latest_from.columns)
        require_columns(
            long_df, set(spec.required_columns) - lookup_columns, "the long table"
        )
    dates = (
        collect_snapshot_dates(long_df, spec.date_column)
        if dates is None
        else sorted(set(dates))
    )
    return apply_report_layout(
        pivot_to_wide(long_df, spec, dates, latest_from, repeats), spec, dates
    )


def pivot_to_wide(
    long_df: DataFrame,
    spec: ReportSpec,
    dates: Sequence[date],
    latest_from: DataFrame,
    repeats: bool,
    tasks: int | None = None,
    then: Sequence[PackedTransform] = (),
) -> DataFrame:
    """Pivot to wide format like :func:`reshape`, without ordering or labelling the columns."""
    keys = spec.entity_keys
    latest_columns = spec.latest_columns
    pivot = Pivot(
        spec.date_column,
        dates,
        [m for m in spec.metrics if m in long_df.columns],
        tasks,
    )
    history_df, summary = filter_by_dates(latest_from, dates, spec.date_column), None
    if (
        repeats
        and latest_columns
        and latest_from is long_df
        and 0 < len(dates) <= _SMALL_DATE_COUNT
    ):
        # Find both the skewed entities and each key's candidate latest rows in a single scan.
        summary = pivot.summarize(long_df, keys, latest_columns)
        history_df = summary.rows

    def move_latest_columns_to_end(df: DataFrame) -> DataFrame:
        return df.select(
            *map(quoted, sorted(df.columns, key=latest_columns.__contains__))
        )

    if repeats and (skewed_entities := pivot.large_entities(long_df, keys, summary)):
        if latest_columns:
            # Join before the pivot; joining after would put a skewed entity back in one partition.
            latest_df = latest_per_key(
                history_df, spec.latest_keys, [spec.date_column, *latest_columns]
            )
            base_df = long_df.drop(*latest_columns)
            long_df = lookup(
                base_df, latest_df.drop(spec.date_column), spec.latest_keys
            )
        return pivot.in_lanes(
            long_df,
            [*keys, *latest_columns],
            skewed_entities,
            [move_latest_columns_to_end, *then],
        )
    if not latest_columns:
        return pivot.whole(long_df, keys, keys, then)

    # Co-partition the pivot with the lookup that follows to avoid shuffling the wide rows.
    salt_columns = [key for key in keys if key in history_df.columns]
    add_salted_key = partial(
        with_salted_key, keys=spec.latest_keys, salt_from=salt_columns, tasks=tasks
    )
    salted_df, history_df = add_salted_key(long_df), add_salted_key(history_df)
    if tasks:
        # Repartition so the sort that finds the latest row does not buffer a whole input split.
        history_df = shuffle(history_df, [SALTED_KEY], tasks)
    join_latest = partial(
        attach_latest, history=history_df, date=spec.date_column, columns=latest_columns
    )
    return pivot.whole(
        salted_df, [*keys, SALTED_KEY], [SALTED_KEY], [join_latest, *then]
    )


def validate_source_columns(
    sources: Sequence[DataFrame], spec: ReportSpec = STOCK_REPORT
) -> None:
    """Raise ``MissingColumnsError`` if a join key or a column required by ``spec`` is missing."""
    source_names = {alias: name for name, alias in REPORT_COLUMN_ALIASES.items()}
    available_columns = {
        REPORT_COLUMN_ALIASES.get(name, name) for df in sources for name in df.columns
    }
    missing_columns = {
        source_names.get(name, name)
        for name in set(spec.required_columns) - available_columns
    }
    missing_columns.update(
        key for df in sources for key in KEY_COLUMNS if key not in df.columns
    )
    if missing_columns:
        raise MissingColumnsError("the sources", missing_columns)


def pivot_sources(
    tables: Sequence[DataFrame],
    dates: Sequence[date],
    spec: ReportSpec,
    as_text: bool = False,
    then: Sequence[PackedTransform] = (),
) -> DataFrame:
    """Join listings and fact tables for ``dates`` and pivot them with :func:`pivot_to_wide`.

    Dates are in ascending order. With ``as_text``, metrics are cast to strings before the pivot,
    while each is still a single column. The transforms in ``then`` are applied to the pivoted rows
    before their cells are unpacked into columns.
    """
    filtered_tables = [filter_by_dates(table, dates) for table in tables]
    long_df, repeats, tasks = build_long_table_for_pivot(
        filtered_tables, spec.entity_keys
    )
    pivot_input_df = cast_to_strings(long_df, spec.metrics) if as_text else long_df
    listings_df = with_report_names(tables[0])
    return pivot_to_wide(
        pivot_input_df, spec, sorted(set(dates)), listings_df, repeats, tasks, then
    )


def build_report(
    sources: Sequence[DataFrame],
    dates: Sequence[date],
    spec: ReportSpec = STOCK_REPORT,
    as_text: bool = False,
) -> DataFrame:
    """Build the wide report for ``dates``, casting metrics to strings if ``as_text`` is set.

    Name and sector are part of the entity key, so a name change or a day without a valuation
    splits a code across multiple rows. These rows share the URLs of its latest selected listing.
    """
    validate_source_columns(sources, spec)
    return apply_report_layout(
        pivot_sources(sources, dates, spec, as_text), spec, sorted(set(dates))
    )


def find_entities_with_duplicates(
    long_df: DataFrame, spec: ReportSpec = STOCK_REPORT
) -> DataFrame:
    """Return the keys of entities with multiple rows on any date, including exact duplicates."""
    keys = [quoted(key) for key in spec.entity_keys]
    counts_df = long_df.groupBy(*keys, quoted(spec.date_column)).agg(
        F.count("*").alias("_rows")
    )
    return counts_df.filter("_rows > 1").select(*keys).distinct()
