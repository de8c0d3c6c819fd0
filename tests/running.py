"""Helpers for running small Spark jobs concurrently, since a single job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

from snapgrid.operators.skew import ROWS_PER_SALT_BUCKET_KEY

# Spark settings that force small test inputs through the code paths used for large inputs.
LARGE_SCALE_CONFIG = {
    ROWS_PER_SALT_BUCKET_KEY: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


@contextmanager
def in_background(
    spark: SparkSession,
    names: Iterable[str],
    run: Callable[[SparkSession, str], object],
    config: Mapping[str, str] | None = None,
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` for each name in a separate SparkSession and yield the futures by name."""

    def run_in_new_session(name: str) -> object:
        session = spark.newSession()
        for key, value in (config or {}).items():
            session.conf.set(key, value)
        return run(session, name)

    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(run_in_new_session, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
