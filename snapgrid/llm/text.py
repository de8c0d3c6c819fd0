"""Column expressions shared by several operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def utf8_bytes(name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name; nulls become empty bytes."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary").alias(name)


def is_held_out() -> Column:
    """Flag the 25% of documents held out from all training; null ids are never held out."""
    return (
        F.pmod(F.crc32(F.col("doc_id").cast("string")), 4)
        .eqNullSafe(2)
        .alias("held_out")
    )
