"""Repair malformed date and code keys that would otherwise drop rows from reports.

Only formatting is normalized: character width, padding, case, and ``-`` or ``/`` date separators.
Ambiguous values are never inferred, so ``2025805`` stays unusable.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from snapgrid.functions.dates import date_key, is_date_key, key_to_date
from snapgrid.operators.joins import union_all
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.operators.periods import DATE_COLUMN
from snapgrid.operators.spelling import UnicodeNormalizer
from snapgrid.session import run_concurrently
from snapgrid.sinks.targets import ParquetFolder
from snapgrid.sources.tables import KEY_COLUMNS, SNAPSHOT_TABLES, Snapshots, Table
from snapgrid.storage import materialize_with_count

_RAW_KEY_COLUMNS = ["raw_date", "raw_code"]
_RAW_DATE_PATTERN = r"\A[0-9]{4}([-/]?)[0-9]{2}\1[0-9]{2}\z"


@dataclass(frozen=True)
class RepairedSnapshots:
    """A directory of the three snapshot tables with repaired keys, quarantined rows and a repair log."""

    spark: SparkSession
    path: str

    def table(self, table: Table) -> ParquetFolder:
        """Return the target for a table's clean and repaired rows, with dates as ``yyyyMMdd`` strings."""
        return ParquetFolder(table.location(self.path))

    def quarantine(self, table: Table) -> ParquetFolder:
        """Return the target for a table's rows with unusable keys, which are stored unchanged."""
        return ParquetFolder(f"{self.path}/quarantine/{table.name}")

    @property
    def log(self) -> ParquetFolder:
        """The repair log, with one row per raw key that is ``repaired`` or ``unusable``.

        ``collides`` flags distinct raw keys that became equal after repair, which causes
        join fan-out in reports.
        """
        return ParquetFolder(f"{self.path}/log")

    def load(self, sources: Snapshots) -> None:
        """Overwrite the directory's contents, routing each source row to its table or to quarantine."""
        conformed_dfs = {
            table.name: table.conform(df) for table, df in zip(SNAPSHOT_TABLES, sources)
        }
        raw_key_dfs = {
            name: _with_raw_key(df, name) for name, df in conformed_dfs.items()
        }
        normalizer = UnicodeNormalizer.of(
            union_all(df.select(_RAW_KEY_COLUMNS) for df in raw_key_dfs.values()),
            _RAW_KEY_COLUMNS,
        )
        write_tasks, key_status_dfs = [], []
        for table in SNAPSHOT_TABLES:
            columns = conformed_dfs[table.name].columns
            classified_df = _with_repaired_keys(raw_key_dfs[table.name], normalizer)
            is_unusable = F.col("status").eqNullSafe("unusable")
            repaired_df = classified_df.withColumns(
                {DATE_COLUMN: F.col("_date"), "code": F.col("_code")}
            )
            write_tasks += [
                partial(
                    self.table(table).replace,
                    repaired_df.filter(~is_unusable).select(columns),
                ),
                partial(
                    self.quarantine(table).replace,
                    classified_df.filter(is_unusable).select(columns),
                ),
            ]
            key_status_dfs.append(
                repaired_df.select(
                    "source_table", *_RAW_KEY_COLUMNS, *KEY_COLUMNS, "status"
                )
            )
        run_concurrently(
            self.spark,
            [
                lambda: self.log.replace(_build_repair_log(union_all(key_status_dfs))),
                *write_tasks,
            ],
        )


def _with_raw_key(df: DataFrame, table_name: str) -> DataFrame:
    is_date_type = df.schema[DATE_COLUMN].dataType == DateType()
    raw_date = (
        date_key(DATE_COLUMN) if is_date_type else F.col(DATE_COLUMN).cast("string")
    )
    raw_key_exprs = {
        "source_table": F.lit(table_name),
        "raw_date": raw_date,
        "raw_code": F.col("code"),
    }
    return df.withColumns(raw_key_exprs)


def _with_repaired_keys(df: DataFrame, normalizer: UnicodeNormalizer) -> DataFrame:
    """Add the repaired ``_date`` and ``_code``, and a ``status`` that is null for a clean key."""
    normalized_df = normalizer.with_normal_form(df, "raw_date", "_date")
    normalized_df = normalizer.with_normal_form(normalized_df, "raw_code", "_code")
    date_col = F.col("_date")
    code_col = F.col("_code")
    date_digits = F.translate(date_col, "-/", "")
    repaired_key_exprs = {
        "_date": F.when(
            date_col.rlike(_RAW_DATE_PATTERN) & is_date_key(date_digits), date_digits
        ),
        "_code": F.when(code_col != "", code_col),
    }
    status = F.when(date_col.isNull() | code_col.isNull(), "unusable").when(
        (date_col != F.col("raw_date")) | (code_col != F.col("raw_code")), "repaired"
    )
    # Wrap the status in a generator so Spark evaluates it once instead of inlining it into each filter.
    return normalized_df.withColumns(repaired_key_exprs).withColumn(
        "status", F.explode_outer(F.array(status))
    )


def _build_repair_log(keys: DataFrame) -> DataFrame:
    """Count rows per repaired or unusable raw key and flag collisions; clean keys are not shuffled."""
    join_keys = ["source_table", *KEY_COLUMNS]
    grouped_keys = keys.filter("status IS NOT NULL").groupBy(keys.columns)
    log_df, log_row_count = materialize_with_count(
        grouped_keys.agg(F.count("*").alias("row_count"))
    )
    repaired_keys_df = log_df.filter("status = 'repaired'").select(join_keys)
    clean_keys_df = keys.filter("status IS NULL").select(join_keys)
    matched_clean_keys_df = lookup(
        clean_keys_df,
        broadcast_if_small(repaired_keys_df, log_row_count),
        join_keys,
        "semi",
    ).distinct()
    collisions_df = (
        repaired_keys_df.union(matched_clean_keys_df)
        .groupBy(join_keys)
        .agg((F.count("*") > 1).alias("collides"))
    )
    return lookup(log_df, collisions_df, join_keys).withColumn(
        DATE_COLUMN, key_to_date(F.col(DATE_COLUMN))
    )
