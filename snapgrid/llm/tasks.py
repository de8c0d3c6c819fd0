"""Helpers for running vectorised Python over a text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapgrid.llm.arrays import (
    lengths_to_bounds,
    from_list_array,
    run_starts,
    to_list_array,
)
from snapgrid.llm.text import utf8_bytes
from snapgrid.session import distribute_package

Batches = Iterator[pa.RecordBatch]

# Arrays built from a chunk of this size fit in the CPU cache.
_CHUNK_BYTES = 256 << 10
_BYTES_PER_ROW = 128
_STRIPE_SIZE = 512
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain sequences of columns, in schema order."""
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _to_arrow_array(c, field.type)
                for c, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def iter_text_chunks(
    batches: Batches, text_col: str = "text", piece_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches on row boundaries into similarly sized chunks and yield each with its texts."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).to_numpy() + _BYTES_PER_ROW
        starts = run_starts(lengths_to_bounds(sizes)[:-1] // piece_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            chunk = batch.slice(start, end - start)
            yield chunk, chunk[text_col].to_pylist()


def map_texts(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[[list[bytes]], Sequence],
    added_schema: str,
    text: str = "text",
) -> DataFrame:
    """Return ``keep_cols`` plus the columns that ``func`` computes from each row's text.

    No other columns are read, so they cannot collide with those in ``added_schema``.
    """

    def process_batches(batches: Batches) -> Iterator[Sequence]:
        for chunk, texts in iter_text_chunks(batches, text):
            yield *chunk.columns[:-1], *func(texts)

    projected = df.select(*keep_cols, utf8_bytes(text))
    schema = StructType(
        projected.schema.fields[:-1] + StructType.fromDDL(added_schema).fields
    )
    return map_batches(projected, process_batches, schema)


def filter_by_text(
    df: DataFrame, predicate: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Keep the rows whose ``text`` satisfies ``predicate``; no other column is sent to Python."""
    _prepare_workers(df.sparkSession)

    @F.arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(iter([pa.record_batch({"text": texts})]))
        return pa.array(
            [flag for _, chunk in chunks for flag in predicate(chunk)], pa.bool_()
        )

    return df.where(matches_predicate(utf8_bytes()))


def bincount_texts(
    df: DataFrame, extract_ids: Callable[[list[bytes]], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count occurrences of each id below ``num_bins`` that ``extract_ids`` finds across all texts.

    Each task pre-aggregates its counts and emits fixed-size stripes, which are summed in parallel.
    """
    num_stripes = -(-num_bins // _STRIPE_SIZE)

    def count_partition(batches: Batches) -> Iterator[Sequence]:
        counts = np.zeros((num_stripes, _STRIPE_SIZE), np.int64)
        for _, texts in iter_text_chunks(batches):
            np.add.at(counts.reshape(-1), extract_ids(texts), 1)
        non_empty = np.flatnonzero(counts.any(1))
        yield non_empty, to_list_array(
            counts[non_empty].reshape(-1), np.arange(len(non_empty) + 1) * _STRIPE_SIZE
        )

    def merge_counts(batches: Batches) -> Iterator[Sequence]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            counts = from_list_array(batch["counts"])[0].reshape(-1, _STRIPE_SIZE)
            for stripe, stripe_counts in zip(batch["stripe"].to_pylist(), counts):
                totals[stripe] = totals.get(stripe, 0) + stripe_counts
        yield list(totals), list(totals.values())

    schema = "stripe int, counts array<long>"
    partial_counts = map_batches(df.select(utf8_bytes()), count_partition, schema)
    merged = map_batches(
        partial_counts.repartition("stripe"), merge_counts, schema
    ).toArrow()
    counts = np.zeros((num_stripes, _STRIPE_SIZE), np.int64)
    counts[merged["stripe"].to_numpy()] = from_list_array(merged["counts"])[0].reshape(
        -1, _STRIPE_SIZE
    )
    return counts.reshape(-1)[:num_bins]


def _prepare_workers(spark: SparkSession) -> None:
    """Distribute the package and limit Arrow batches to 1 MB, unless the session sets a limit.

    Buffers of that size are reused, whereas Spark's 64 MB default allocates new memory for every
    batch in both the JVM and Python.
    """
    distribute_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "1m")


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
