"""Streaming file source and job runner.

Jobs set no watermark, because late rows must never be dropped, and keep no state on the
executors. Spark can replay a batch after a restart, so every job's writes are idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapgrid.sources.tables import Table


def read_table_stream(
    spark: SparkSession, table: Table, data_dir: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream a table's Parquet files with its declared schema, oldest first.

    Each micro-batch reads up to ``batch_bytes``, so a large backlog is processed in bounded steps.
    """
    # Using a glob lets the path be a single file or a directory that does not exist yet.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", data_dir)
    reader = spark.readStream.schema(table.schema()).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{escaped_dir}/{{{table.name}.parquet}}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its ``foreachBatch`` handler and result reader.

    The checkpoint is stored under ``folder``, so a job rebuilt with the same folder resumes.
    """

    rows: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``1 minute``.

        Without an interval, the query processes the available files and stops.
        """
        writer = self.rows.writeStream.foreachBatch(self.store)
        triggered_writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self) -> DataFrame:
        """Process the files that have arrived since the last run, and return the stored result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()
