"""Input table definitions and schemas.

The three snapshot tables come from a source without constraints: any value may be null, dates may
be malformed and the logical key (date, code) may have duplicates.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from snapgrid.operators.columns import require_columns, conform_to_schema
from snapgrid.operators.periods import (
    DATE_COLUMN,
    Period,
    has_valid_date,
    filter_by_period,
    filter_by_dates,
    with_valid_dates,
)
from snapgrid.session import run_concurrently

KEY_COLUMNS = [DATE_COLUMN, "code"]
URL_COLUMNS = ("nikkeiurl", "quickurl", "sbiurl")
VALUATION_METRICS = ("price", "per", "yield_rate", "pbr", "roe", "earning_yield")
FORECAST_COLUMNS = ("sales", "profit")
SCORE_COLUMNS = (
    "scale",
    "cheap",
    "growth",
    "profitab",
    "safety",
    "risk",
    "return_rate",
    "liquidity",
    "trend",
    "forex",
    "technical",
)
# Scores range from 1 to 10.
SCORE_MIDPOINT = 5.5
RATING_METRICS = (*FORECAST_COLUMNS, *SCORE_COLUMNS)
GRADES = ("A", "B", "C", "D", "E")


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Return nullable fields of the given type."""
    return [StructField(name, data_type) for name in names]


@dataclass(frozen=True)
class Table:
    """An input table, stored in a data directory as the file or directory ``{name}.parquet``.

    The declared types of ``metrics`` are only defaults: a source may use any other type.
    """

    name: str
    fields: Sequence[StructField]
    metrics: Sequence[str] = ()

    def schema(self, date_type: DataType = StringType()) -> StructType:
        """Return the schema with the snapshot date column typed as ``date_type``."""
        date_field = StructField(DATE_COLUMN, date_type)
        return StructType(
            [
                date_field if field.name == DATE_COLUMN else field
                for field in self.fields
            ]
        )

    def conform(self, df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
        """Select the table's columns and cast them to their declared types.

        The date and metrics keep their source types, except for integer widening and ``NullType``.

        Raises ``MissingColumnsError`` if a column not listed in ``optional`` is missing.
        """
        require_columns(df, set(self.schema().names).difference(optional), self.name)
        source_fields = {field.name: field for field in df.schema}
        target_fields = [
            self._kept(f, source_fields[f.name])
            for f in self.fields
            if f.name in source_fields
        ]
        return conform_to_schema(df, StructType(target_fields))

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, data_dir: str, optional: Collection[str] = ()
    ) -> DataFrame:
        """Read the table from ``data_dir`` and conform it to its schema."""
        return self.conform(spark.read.parquet(self.location(data_dir)), optional)

    def _kept(self, declared: StructField, actual: StructField) -> StructField:
        allows_any_type = declared.name == DATE_COLUMN or declared.name in self.metrics
        can_widen = all(
            isinstance(field.dataType, IntegralType) for field in (declared, actual)
        )
        return (
            actual
            if allows_any_type and not can_widen and actual.dataType != NullType()
            else declared
        )


LISTINGS = Table("listings", fields(StringType(), *KEY_COLUMNS, "name", *URL_COLUMNS))
VALUATIONS = Table(
    "valuations",
    fields(StringType(), *KEY_COLUMNS, "sector")
    + fields(DoubleType(), *VALUATION_METRICS),
    VALUATION_METRICS,
)
RATINGS = Table(
    "ratings",
    fields(StringType(), *KEY_COLUMNS, "rating")
    + fields(DoubleType(), *FORECAST_COLUMNS)
    + fields(LongType(), *SCORE_COLUMNS),
    RATING_METRICS,
)
SNAPSHOT_TABLES = (LISTINGS, VALUATIONS, RATINGS)

VALUATION_UPDATES = Table(
    "valuation_updates",
    fields(LongType(), "update_id")
    + fields(TimestampType(), "fetched_at")
    + fields(BooleanType(), "withdrawn")
    + list(VALUATIONS.fields),
)

_RAW_LINE_FIELDS = fields(LongType(), "line_id") + fields(
    StringType(), "file_name", "raw_line"
)
VALUATION_LINES = Table("valuation_lines", _RAW_LINE_FIELDS)
RATING_LINES = Table("rating_lines", _RAW_LINE_FIELDS)

REPORT_REQUESTS = Table(
    "report_requests",
    fields(LongType(), "request_id")
    + fields(TimestampType(), "requested_at")
    + fields(StringType(), "date_spec", "workbook", "sheet_name"),
)

EVENTS = Table(
    "events",
    fields(TimestampNTZType(), "ts")
    + fields(LongType(), "user_id")
    + fields(StringType(), "event_type")
    + fields(DoubleType(), "value"),
)
CUSTOMER = Table(
    "customer",
    fields(LongType(), "c_custkey") + fields(StringType(), "c_name", "c_mktsegment"),
)


class Snapshots(NamedTuple):
    """The source tables of a report. Only listings determine which dates and securities exist."""

    listings: DataFrame
    valuations: DataFrame
    ratings: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.listings.sparkSession

    def within(self, period: Period | str) -> Snapshots:
        """Filter all three tables to a period or range spec."""
        return Snapshots(*(filter_by_period(df, period) for df in self))

    def on(self, dates: Sequence[date]) -> Snapshots:
        """Filter all three tables to the given dates."""
        return Snapshots(*(filter_by_dates(df, dates) for df in self))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from ``data_dir``, listing files and validating schemas concurrently."""
    return run_concurrently(
        spark, [partial(table.read, spark, data_dir) for table in tables]
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Read listings, valuations and ratings from ``data_dir``."""
    return Snapshots(*read_tables(spark, data_dir, *SNAPSHOT_TABLES))


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null code and a valid date, and convert the date to ``DateType``."""
    return with_valid_dates(df.filter("code IS NOT NULL"))


def filter_invalid_rows(df: DataFrame) -> DataFrame:
    """Return rows rejected by :func:`filter_valid_rows`, with a string date and a ``reason``."""
    reason = F.when(~has_valid_date(df), "bad_date").when(
        F.col("code").isNull(), "no_code"
    )
    flagged_df = df.withColumns(
        {"reason": reason, DATE_COLUMN: F.col(DATE_COLUMN).cast("string")}
    )
    return flagged_df.filter("reason IS NOT NULL")
