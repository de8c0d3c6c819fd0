"""Null-safe many-to-one joins.

Null-safe keys force a separate shuffle on each side, even if the right side was just aggregated
by those keys. This plan shape lets adaptive execution split a hot key on the left side across
several tasks, or broadcast the right side based on its runtime size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgrid.functions.names import quoted, row_hash, make_unique_name
from snapgrid.operators.columns import rename_columns

SALTED_KEY = "_salted_key"

_SALTS_PER_PARTITION = 4
_MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; larger tables are shuffled."""
    return F.broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` on null-safe ``keys``; ``how`` is left, inner, semi or anti."""
    existing_columns = [*rows.columns, *lookup_df.columns]
    aliases = {
        key: make_unique_name(f"_key_{i}", existing_columns)
        for i, key in enumerate(keys)
    }
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(
        rename_columns(lookup_df, aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key with the ``order`` columns of its latest row.

    Columns are compared in order with nulls lowest, so the leading ones define "latest" and the
    rest break ties. All values, including nulls, come from the same row. Partial aggregation
    runs before the shuffle, so hot keys do not cause skew.
    """
    latest = F.max(F.struct(*map(quoted, order))).alias("_latest")
    return (
        rows.groupBy(*map(quoted, keys))
        .agg(latest)
        .select(*map(quoted, keys), "_latest.*")
    )


def with_salted_key(
    rows: DataFrame,
    keys: Sequence[str],
    salt_from: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Add ``SALTED_KEY``, combining ``keys`` with a hash of ``salt_from`` to distribute hot keys.

    It is a struct, so null fields compare equal in a regular equi-join. There are enough salts
    for a hot key to reach all ``tasks`` or all shuffle partitions, whichever count is larger.
    """
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks or 0
    )
    salt = F.pmod(row_hash(salt_from), _SALTS_PER_PARTITION * num_partitions).alias(
        "_salt"
    )
    return rows.withColumn(
        SALTED_KEY, F.struct(F.struct(*map(quoted, keys)).alias("key"), salt)
    )


def attach_latest(
    rows: DataFrame, history: DataFrame, date: str, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` from each key's latest record in ``history`` to ``rows``.

    Both inputs come from :func:`with_salted_key`, and every salted key in ``rows`` must exist in
    ``history``. The latest record is found per salt and then across the key's salts, so no task
    processes an entire hot key, and rows already partitioned by salted key are not reshuffled.
    """
    latest_in_salt = F.max(F.struct(*map(quoted, [date, *columns]))).alias("_latest")
    latest_in_key = F.max("_latest").over(Window.partitionBy(f"{SALTED_KEY}.key"))
    latest_df = (
        history.groupBy(SALTED_KEY)
        .agg(latest_in_salt)
        .withColumn("_latest", latest_in_key)
    )
    latest_values = latest_df.select(SALTED_KEY, "_latest.*").drop(date)
    return rows.join(latest_values, SALTED_KEY, "left").drop(SALTED_KEY)
