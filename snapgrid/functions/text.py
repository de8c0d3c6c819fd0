"""String formatting of column values for spreadsheet output."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from snapgrid.functions.names import quoted

# Unicode whitespace, as a regex character class that behaves the same in Java and Python.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Spark's cast uses scientific notation outside [1e-3, 1e7); this only does outside [1e-4, 1e16).
_DOUBLE_TO_STRING_SQL = """
CASE
    WHEN {0} IS NULL OR isnan({0}) THEN NULL
    WHEN {0} = 0 OR abs({0}) >= 1e-3 AND abs({0}) < 1e7 THEN string({0})
    WHEN abs({0}) < 1e15 AND {0} = rint({0}) THEN concat(bigint({0}), '.0')
    WHEN abs({0}) >= 1e-4 AND abs({0}) < 1e16
        THEN regexp_replace(string(CAST({0} AS DECIMAL(38, 20))), '(?<=[0-9])0++$', '')
    WHEN abs({0}) = double('inf') THEN if({0} > 0, 'inf', '-inf')
    ELSE string({0})
END"""

# Java 17 prints extra digits at extreme magnitudes, so format those rare values with Spark's
# bundled Jackson library. That call does not support codegen, so it runs in a separate projection.
_EXPONENT_TO_STRING_SQL = """
CASE
    WHEN {0} IS NULL OR NOT contains({0}, 'E') THEN {0}
    WHEN double(format_string('%.0e', double({0}))) = double({0})
        THEN format_string('%.0e', double({0}))
    ELSE replace(regexp_replace(
        regexp_replace(
            java_method(
                'com.fasterxml.jackson.core.io.NumberOutput', 'toString', double({0}), true),
            'E(?!-)', 'E+'),
        'E-(?=[0-9]$)', 'E-0'), 'E', 'e')
END"""


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, such as tabs and U+3000."""
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def cast_to_strings(df: DataFrame, subset: Collection[str] | None = None) -> DataFrame:
    """Cast all columns, or those in ``subset``, to strings, mapping null and NaN to null.

    Integers have no decimal places. Doubles use the shortest round-trip representation: plain
    notation for zero and magnitudes in [1e-4, 1e16), otherwise forms like ``5e-05``, ``2.5e+16``
    and ``inf``. Each value is formatted independently of other rows.
    """
    fields = [
        field
        for field in df.schema
        if not isinstance(field.dataType, StringType)
        and (subset is None or field.name in subset)
    ]
    float_cols = [
        f.name for f in fields if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    string_exprs = {field.name: F.expr(_to_string_sql(field)) for field in fields}
    exponent_exprs = {
        name: F.expr(_EXPONENT_TO_STRING_SQL.format(quoted(name)))
        for name in float_cols
    }
    return df.withColumns(string_exprs).withColumns(exponent_exprs)


def render_text(df: DataFrame) -> DataFrame:
    """Apply :func:`cast_to_strings` and replace missing values with empty strings."""
    return cast_to_strings(df).fillna("")


def _to_string_sql(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, DoubleType):
        return _DOUBLE_TO_STRING_SQL.format(column)
    if isinstance(field.dataType, FloatType):
        return _DOUBLE_TO_STRING_SQL.format(f"double(string({column}))")
    return f"string({column})"
