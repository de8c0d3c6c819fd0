"""Normalization of keys with full-width characters, lowercase letters or surrounding whitespace."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.functions.text import strip
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.storage import materialize_with_count


@dataclass(frozen=True)
class UnicodeNormalizer:
    """A lookup from a table's non-ASCII strings to their NFKC forms.

    Spark has no built-in Unicode normalization. NFKC leaves ASCII unchanged, so only distinct
    non-ASCII strings are sent to the pandas UDF.
    """

    forms: DataFrame

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> UnicodeNormalizer:
        """Build a normalizer from the values in the given string columns."""

        @F.pandas_udf("string")
        def normalize_nfkc(text: pd.Series) -> pd.Series:
            return text.str.normalize("NFKC")

        values_df = df.select(F.explode(F.array(*columns)).alias("text"))
        non_ascii_df = values_df.where(
            F.octet_length("text") > F.length("text")
        ).distinct()
        forms_with_count = materialize_with_count(
            non_ascii_df.select("text", normalize_nfkc("text"))
        )
        return cls(broadcast_if_small(*forms_with_count))

    def with_normal_form(
        self, df: DataFrame, column: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column``: the trimmed NFKC form of ``column``, with ASCII uppercased."""
        trimmed = strip(F.coalesce("_form", column))
        uppercased = F.translate(
            trimmed, string.ascii_lowercase, string.ascii_uppercase
        )
        joined_df = lookup(df, self.forms.toDF(column, "_form"), [column])
        return joined_df.withColumn(output_column, uppercased).drop("_form")
