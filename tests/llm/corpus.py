"""Helpers for building small test corpora from a synthetic vocabulary."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.operators.columns import create_local_table

WORDS = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiouéü", "bdgklmnrs", "aeio")
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score kept key label size copies content version node words chunk position host path
    verdict rule whole start n_chars spans tie draw features held_out _key_0 _slice""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 !!!",
    "\x00",
    "İSTANBUL ẞ ΟΔΟΣ",
    "日本語。\u3000😀 a\u00a0b",
]


def random_words(seed: int, num_words: int) -> list[str]:
    """Return ``num_words`` random words, deterministic for a given seed."""
    return random.Random(seed).choices(WORDS, k=num_words)


def edited(words: Sequence[str], *places: int) -> str:
    """Join the words with spaces, appending ``x`` to those at the indices in ``places``."""
    return " ".join(f"{word}x" if i in places else word for i, word in enumerate(words))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating ``None`` as an empty string."""
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_local_table(spark, list(rows), schema)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).repartition(3)
