"""Helpers for column names derived from labels, which may contain dots, spaces or Unicode."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Return ``name`` as a backtick-quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name``, treating special characters literally."""
    return F.col(quoted(name))


def make_unique_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Prefix ``candidate`` with underscores until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate = f"_{candidate}"
    return candidate


def row_hash(names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns; unlike Spark's hashes, it depends on null positions."""
    columns = [named(name) for name in names]
    return F.xxhash64(F.lit(seed), *columns, *[column.isNull() for column in columns])
