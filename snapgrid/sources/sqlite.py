"""Read a date range of the snapshot tables directly from the collector's SQLite file.

The date filter is pushed down to SQLite, using an index if available, and reads are partitioned by
rowid range. SQLite is dynamically typed, so values are not coerced to their declared column type.
"""

from __future__ import annotations

import sqlite3
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from snapgrid import storage
from snapgrid.functions.dates import day_key
from snapgrid.functions.names import quoted
from snapgrid.operators.columns import MissingColumnsError, conform_to_schema
from snapgrid.operators.periods import (
    DATE_COLUMN,
    Period,
    filter_by_period,
    resolve_period,
)
from snapgrid.session import distribute_package, run_concurrently
from snapgrid.sources.tables import SNAPSHOT_TABLES, Snapshots, Table

_ROWS_PER_FETCH = 10_000
# A column's distinct storage classes; "long" marks integers a double cannot represent exactly.
_COLUMN_TYPES_SQL = (
    "group_concat(DISTINCT CASE WHEN typeof({0}) = 'integer' AND {0} != CAST({0} AS REAL) "
    "THEN 'long' ELSE typeof({0}) END)"
)


class SqliteFile:
    """A read-only SQLite database on any filesystem. The file must not change during a job.

    As with Spark's built-in readers, a ``file:`` path must be mounted on all executors. Files on
    other filesystems are copied to each executor, since SQLite can only open local files.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_task: int = 1_000_000
    ) -> None:
        uri = storage.qualify_path(spark, path)
        if not storage.exists(spark, uri):
            raise ValueError(f"There is no database at {path}")
        self._spark = spark
        self._path = path
        self._rows_per_task = rows_per_task
        if uri.startswith("file:"):
            self._local = _LocalFile(uri.removeprefix("file:"), is_shipped=False)
        else:
            # Spark distributes a file name only once per application, so use a unique name.
            temp_dir = storage.new_temp_path(spark, "sqlite")
            name = f"{uuid.uuid4().hex}.db"
            spark.sparkContext.addFile(
                storage.copy_file(spark, uri, f"{temp_dir}/{name}")
            )
            self._local = _LocalFile(name, is_shipped=True)
        distribute_package(spark)

    def snapshots(
        self,
        period: Period | str,
        table_names: Mapping[str, str] | None = None,
        as_text: bool = False,
    ) -> Snapshots:
        """Read listings, valuations and ratings; ``table_names`` maps them to their SQLite names.

        Fetching is the bottleneck, so each table is checkpointed for reuse by later actions.
        """

        def materialize_table(table: Table) -> DataFrame:
            return storage.materialize(
                self.read(table, period, source_names.get(table.name), as_text)
            )

        source_names = table_names or {}
        return Snapshots(
            *run_concurrently(
                self._spark, [partial(materialize_table, t) for t in SNAPSHOT_TABLES]
            )
        )

    def read(
        self,
        table: Table,
        period: Period | str,
        name: str | None = None,
        as_text: bool = False,
    ) -> DataFrame:
        """Read one table, optionally overriding its SQLite table name with ``name``.

        Each metric is inferred as bigint or double if that type fits all selected values, and
        otherwise stays spreadsheet text. ``as_text`` reads all metrics as strings, which skips the
        schema inference pass.

        Raises ``ValueError`` if the table or one of its columns is missing.
        """
        source = quoted(name or table.name)
        columns = table.schema().names
        with self._local.connect() as conn:
            source_columns = {
                row[1].lower() for row in conn.execute(f"PRAGMA table_info({source})")
            }
            if not source_columns:
                raise ValueError(f"There is no table {source} in {self._path}")
            if missing := set(columns) - source_columns:
                raise MissingColumnsError(f"{source} of {self._path}", missing)
            splits = self._pieces(conn, source, resolve_period(period))
        df = self._select({column: column for column in columns}, splits)
        if table.metrics and not as_text:
            df = conform_to_schema(df, self._schema(table, splits))
        return filter_by_period(df, period)

    def _pieces(
        self, conn: sqlite3.Connection, source: str, period: Period
    ) -> list[str]:
        """Split a period into rowid ranges, scanning any date index with one task per date."""
        start, end = map(day_key, period)
        # Dates may be stored as text or integers. Match both, as a cast would prevent index use.
        date_ranges = [(f"'{start}'", f"'{end}'"), (start, end)]
        date_filter = " OR ".join(
            f"{DATE_COLUMN} BETWEEN {low} AND {high}" for low, high in date_ranges
        )
        plan = conn.execute(
            f"EXPLAIN QUERY PLAN SELECT rowid FROM {source} WHERE {date_filter}"
        )
        if any(detail.startswith("SEARCH") for *_, detail in plan):
            date_splits = [
                f"{source} WHERE {DATE_COLUMN} = {day} GROUP BY rowid / {self._rows_per_task}"
                for day in _get_stored_date_literals(conn, source, date_ranges)
            ]
            bound_exprs = {
                "day": f"quote({DATE_COLUMN})",
                "low": "min(rowid)",
                "high": "max(rowid)",
            }
            bounds = self._select(bound_exprs, date_splits).collect()
            ranges = [
                (f"{DATE_COLUMN} = {day}", low, high) for day, low, high in bounds
            ]
        else:
            bounds = _iter_row_id_ranges(conn, source, self._rows_per_task)
            ranges = [(date_filter, low, high) for low, high in bounds]
        return [
            f"{source} WHERE ({predicate}) AND rowid BETWEEN {low} AND {high}"
            for predicate, low, high in ranges
        ]

    def _schema(self, table: Table, splits: Sequence[str]) -> str:
        types = {field.name: field.dataType.simpleString() for field in table.fields}
        split_types = self._select(
            {m: _COLUMN_TYPES_SQL.format(m) for m in table.metrics}, splits
        ).collect()
        for metric in table.metrics:
            sqlite_types = {
                dtype
                for row in split_types
                for dtype in (row[metric] or "null").split(",")
            }
            if sqlite_types <= {"null"}:
                continue
            if sqlite_types <= {"null", "integer", "long"}:
                types[metric] = "bigint"
            else:
                types[metric] = (
                    "double"
                    if sqlite_types <= {"null", "integer", "real"}
                    else "string"
                )
        return ", ".join(f"{name} {dtype}" for name, dtype in types.items())

    def _select(self, values: Mapping[str, str], splits: Sequence[str]) -> DataFrame:
        """Select the named SQL expressions in ``values`` as strings, with one task per split."""
        local_file = self._local
        arrow_schema = pa.schema([(name, pa.string()) for name in values])

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch[0].to_pylist()):
                with local_file.connect() as conn:
                    cursor = conn.execute(
                        f"SELECT {', '.join(values.values())} FROM {split}"
                    )
                    while records := cursor.fetchmany(_ROWS_PER_FETCH):
                        yield pa.record_batch(
                            list(map(_to_string_array, zip(*records))),
                            schema=arrow_schema,
                        )

        # Use an RDD because it has no size estimate. With a local list, Spark would estimate the
        # output size from the list of splits and could broadcast an arbitrarily large table.
        splits_rdd = self._spark.sparkContext.parallelize(splits, max(len(splits), 1))
        splits_df = self._spark.createDataFrame(splits_rdd, "string")
        return splits_df.mapInArrow(
            fetch_batches, ", ".join(f"{name} string" for name in values)
        )


@dataclass(frozen=True)
class _LocalFile:
    """A mounted path, or the name of a file distributed with ``SparkContext.addFile``."""

    name: str
    is_shipped: bool

    def connect(self) -> closing[sqlite3.Connection]:
        path = Path(SparkFiles.get(self.name) if self.is_shipped else self.name)
        return closing(sqlite3.connect(f"{path.resolve().as_uri()}?mode=ro", uri=True))


def _to_string_array(values: Sequence[object]) -> pa.Array:
    """Convert a column to Arrow strings, with fast paths for all-string or all-integer values."""
    value_types = set(map(type, values)) - {type(None)}
    if value_types == {int}:
        return pa.array(values, pa.int64()).cast(pa.string())
    if value_types - {str}:
        values = [value if value is None else str(value) for value in values]
    return pa.array(values, pa.string())


def _get_stored_date_literals(
    conn: sqlite3.Connection, source: str, date_ranges: Sequence[tuple[str, str]]
) -> list[str]:
    """Return the distinct dates in the ranges as SQL literals, using one index lookup per date."""
    literals = set()
    for start, end in date_ranges:
        query_prefix = f"SELECT {DATE_COLUMN}, quote({DATE_COLUMN}) FROM {source} WHERE {DATE_COLUMN} <= {end} AND {DATE_COLUMN}"
        row = conn.execute(f"{query_prefix} >= {start} ORDER BY 1 LIMIT 1").fetchone()
        while row:
            day, literal = row
            literals.add(literal)
            row = conn.execute(
                f"{query_prefix} > ? ORDER BY 1 LIMIT 1", [day]
            ).fetchone()
    return sorted(literals)


def _iter_row_id_ranges(
    conn: sqlite3.Connection, source: str, range_size: int
) -> Iterator[tuple[int, int]]:
    """Yield inclusive rowid ranges that cover the table, using one lookup per range."""
    (first,) = conn.execute(f"SELECT min(rowid) FROM {source}").fetchone()
    while first is not None:
        last = min(first + range_size, 2**63) - 1
        yield first, last
        next_rowid_query = f"SELECT min(rowid) FROM {source} WHERE rowid > {last}"
        (first,) = conn.execute(next_rowid_query).fetchone()
