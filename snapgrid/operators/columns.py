"""Column validation and transformation helpers; none of them triggers a Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from snapgrid.functions.names import quoted


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns; ``names`` lists them in sorted order."""

    def __init__(self, table: str, names: Iterable[str]) -> None:
        self.names = sorted(names)
        super().__init__(f"Missing columns in {table}: {self.names}")


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the input"
) -> DataFrame:
    """Return ``df``, or raise :class:`MissingColumnsError` if any of ``names`` is missing."""
    if missing := set(names).difference(df.columns):
        raise MissingColumnsError(table, missing)
    return df


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the columns in ``names``, in that order, skipping any that do not exist."""
    existing_columns = set(df.columns)
    return df.selectExpr(*[quoted(name) for name in names if name in existing_columns])


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null.

    A value that the target type cannot represent, such as 3.5 for an integer, fails the job.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        source_type = source_types.get(field.name)
        cast_expr = f"CAST({'NULL' if source_type is None else name} AS {field.dataType.simpleString()})"
        if isinstance(source_type, FractionalType) and isinstance(
            field.dataType, IntegralType
        ):
            error_expr = (
                f"raise_error(concat('An integer column cannot hold ', {name}))"
            )
            cast_expr = f"if({cast_expr} != {name}, {error_expr}, {cast_expr})"
        return f"{cast_expr} AS {name}"

    return df.selectExpr(*map(build_cast_expr, _parse_schema(schema)))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so a new name may reuse another column's old name."""
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def drop_conflicting_columns(
    right: DataFrame, left: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prepare ``right`` for a join by dropping the non-key columns that ``left`` already has."""
    return right.drop(*sorted(set(left.columns).difference(keys)))


def stack(label_column: str, records: Mapping[str, Sequence[Column]]) -> Column:
    """Generate a row per entry of ``records``: its key in ``label_column``, then its columns.

    Unlike ``DataFrame.unpivot``, each generated row can have multiple value columns.
    """
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias(label_column), *values)
                for name, values in records.items()
            ]
        )
    )


def create_local_table(
    spark: SparkSession, records: Sequence[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that has optimizer size statistics and needs no Python worker."""
    parsed_schema = _parse_schema(schema)
    columns = {
        name: [record[i] for record in records]
        for i, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
