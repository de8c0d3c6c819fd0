"""Token ids stored as wavelet matrices, one compressed file per shard.

The format supports both full decoding for training and analytical queries (random access, token
counts and occurrence lookups) that run without decoding the shard.

Each shard is a single-row, Zstandard-compressed Parquet file, so Spark's commit protocol publishes
it on any storage, and a failed task leaves no partial output. The schema is:

=================  ========================================================================
``part``           Id of the ``doc_id`` range that the shard belongs to.
``start_in_part``  Number of tokens in the preceding shards of that range.
``n_tokens``       Number of tokens in this shard. Documents never span shards.
``first_doc_id``   Minimum ``doc_id`` in the shard, used to order the ranges.
``last_doc_id``    Maximum ``doc_id`` in the shard.
``doc_ids``        Document ids in ascending order.
``doc_ends``       Exclusive end offset of each document, just past its end token.
``planes``         Bit planes, most significant first, each followed by its rank directory.
=================  ========================================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgrid.llm.arrays import lengths_to_bounds, run_starts, to_list_array
from snapgrid.llm.tasks import Batches, map_batches, iter_text_chunks
from snapgrid.llm.text import utf8_bytes
from snapgrid.llm.tokenizing import Vocabulary, encoder_for
from snapgrid.llm.wavelet import BitPlane, WaveletMatrix
from snapgrid.operators.columns import create_local_table
from snapgrid.operators.ordering import sort_rows

_SHARD_SCHEMA = (
    "part long, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_ends array<long>, planes array<binary>"
)
_WRITER_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}
_ROWS_PER_BATCH = 1 << 16


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int = 1 << 24,
    from_files: bool = False,
) -> TokenStore:
    """Tokenize each ``text`` in full and write the ids to a new folder in ``doc_id`` order.

    A shard is flushed once it reaches ``shard_tokens`` tokens; documents are never split. A null or
    empty text produces only the end token. All rows are stored, including duplicates. Null ids sort
    first, and ties are broken by a hash of the text. Other columns are ignored, and empty input
    produces an empty store.

    Set ``from_files`` when ``docs`` comes directly from a file scan. The ``doc_id`` range of each
    file split is then checked first, and the shuffle is skipped if the ranges are disjoint.
    """

    def build_shards(batches: Batches) -> Iterator[Sequence]:
        encoder = encoder_for(vocabulary)
        first_part = TaskContext.get().partitionId() << 32
        for part, part_batches in enumerate(_group_by_origin(batches), first_part):
            chunks, start = (
                iter_text_chunks(part_batches, piece_bytes=min(shard_tokens, 1 << 18)),
                0,
            )
            encoded = (
                (*encoder.encode(texts), rows["doc_id"]) for rows, texts in chunks
            )
            for ids, lengths, doc_ids in _coalesce_chunks(encoded, shard_tokens):
                matrix = WaveletMatrix.build(ids, encoder.bit_count)
                planes = pa.array(
                    [plane.to_bytes() for plane in matrix.planes], pa.binary()
                )
                list_columns = [
                    _to_single_list_array(values)
                    for values in (doc_ids, lengths.cumsum(), planes)
                ]
                yield [part], [start], [len(ids)], doc_ids[:1], doc_ids[
                    -1:
                ], *list_columns
                start += len(ids)

    shards = map_batches(
        _sort_for_sharding(docs, from_files), build_shards, _SHARD_SCHEMA
    )
    shards.write.options(**_WRITER_OPTIONS).parquet(folder)
    return TokenStore(docs.sparkSession, folder)


@dataclass(frozen=True)
class Shard:
    """The documents in one shard file; ``bounds`` holds their offsets into ``tokens``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    @classmethod
    def open(cls, path: str) -> Shard:
        """Read a shard file without Spark, e.g. from a training job."""
        return cls.from_row(pq.read_table(path), 0)

    @classmethod
    def from_row(cls, batch: pa.RecordBatch | pa.Table, row_index: int) -> Shard:
        """Create a shard from an Arrow row without copying its bit planes."""
        bounds = np.concatenate(([0], batch["doc_ends"][row_index].values))
        serialized = batch["planes"][row_index].values
        planes = [
            BitPlane.from_buffer(int(bounds[-1]), plane.as_buffer())
            for plane in serialized
        ]
        return cls(batch["doc_ids"][row_index].values, bounds, WaveletMatrix(planes))


class TokenStore:
    """Spark queries over a folder of shards. Token positions are global and zero-based."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(folder)
        # Safe to collect: there is only one part per write task or input split.
        part_stats = shards.groupBy("part").agg(
            F.min_by("first_doc_id", "start_in_part"),
            F.max("last_doc_id"),
            F.sum("n_tokens"),
        )
        sorted_parts = sorted(
            (
                first_id is not None,
                first_id,
                last_id is not None,
                last_id,
                part,
                n_tokens,
            )
            for part, first_id, last_id, n_tokens in part_stats.collect()
        )
        starts = accumulate((n_tokens for *_, n_tokens in sorted_parts), initial=0)
        records = [(part, start) for (*_, part, _), start in zip(sorted_parts, starts)]
        part_offsets = F.broadcast(
            create_local_table(spark, records, "part long, part_start long")
        )
        start = F.col("part_start") + F.col("start_in_part")
        self.folder = folder
        self._shards = shards.join(part_offsets, "part").withColumn("start", start)

    def documents(self) -> DataFrame:
        """Decode all shards and return each document's ``doc_id``, ``start`` and token ``ids``."""

        def decode_shard(shard: Shard, start: int) -> Iterator[Sequence]:
            ids = to_list_array(shard.tokens.decode().astype(np.int32), shard.bounds)
            yield shard.doc_ids, start + shard.bounds[:-1], ids

        return self._each(decode_shard, "doc_id long, start long, ids array<int>")

    def checksums(self) -> DataFrame:
        """Decode all shards and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

        The CRC-32 is computed over a document's ids as little-endian unsigned 32-bit integers.
        """

        def checksum_shard(shard: Shard, start: int) -> Iterator[Sequence]:
            ids, bounds = shard.tokens.decode(), shard.bounds
            crcs = [
                zlib.crc32(ids[a:b].astype("<u4")) for a, b in pairwise(bounds.tolist())
            ]
            yield shard.doc_ids, start + bounds[:-1], np.diff(bounds), crcs

        return self._each(
            checksum_shard, "doc_id long, start long, n_tokens long, ids_crc32 long"
        )

    def tokens(self, first: int, end: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for the half-open range ``[first, end)``."""

        def read_tokens(shard: Shard, start: int) -> Iterator[Sequence]:
            for offsets in _iter_index_batches(
                max(first - start, 0), min(end - start, len(shard.tokens))
            ):
                yield start + offsets, shard.tokens.access(offsets)

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > first)
        return self._each(read_tokens, "position long, token_id int", overlaps)

    def counts(self, token_ids: Iterable[int]) -> DataFrame:
        """Return the number of ``occurrences`` of each requested ``token_id``."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: int) -> Iterator[Sequence]:
            yield unique_ids, [shard.tokens.count(token_id) for token_id in unique_ids]

        shard_counts = self._each(count_tokens, "token_id int, occurrences long")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and in-document ``offset`` of each occurrence."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[Sequence]:
            for ranks in _iter_index_batches(0, shard.tokens.count(token_id)):
                offsets = shard.tokens.select(token_id, ranks)
                doc_idx = np.searchsorted(shard.bounds, offsets, "right") - 1
                yield start + offsets, shard.doc_ids.take(
                    doc_idx
                ), offsets - shard.bounds[doc_idx]

        return self._each(find_occurrences, "position long, doc_id long, offset long")

    def _each(
        self,
        func: Callable[[Shard, int], Iterable[Sequence]],
        schema: str,
        condition: Column | str = "true",
    ) -> DataFrame:
        def map_shards(batches: Batches) -> Iterator[Sequence]:
            for batch in batches:
                for row_index, start in enumerate(batch["start"].to_pylist()):
                    yield from func(Shard.from_row(batch, row_index), start)

        return map_batches(self._shards.filter(condition), map_shards, schema)


def _sort_for_sharding(docs: DataFrame, from_files: bool) -> DataFrame:
    """Sort rows so that each ``origin`` within a partition covers its own ``doc_id`` range."""
    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes()).withColumn(
        "tie", F.xxhash64("text")
    )
    if from_files:
        # Collects one row per file split; Spark already holds the list of splits on the driver.
        split_id = F.xxhash64(F.input_file_name(), F.input_file_block_start())
        by_split = (
            texts.select("doc_id").withColumn("origin", split_id).groupBy("origin")
        )
        ranges = by_split.agg(
            F.min("doc_id"), F.max("doc_id"), F.every(F.isnotnull("doc_id"))
        ).collect()
        valid_ranges = sorted(
            (min_id, max_id) for _, min_id, max_id, no_nulls in ranges if no_nulls
        )
        if len(valid_ranges) == len(ranges) and all(
            a[1] < b[0] for a, b in pairwise(valid_ranges)
        ):
            return texts.withColumn("origin", split_id).sortWithinPartitions(
                "doc_id", "tie"
            )
    return sort_rows(texts, ["doc_id", "tie"]).withColumn("origin", F.lit(0))


def _group_by_origin(batches: Batches) -> Iterator[Batches]:
    """Group consecutive rows by ``origin``, slicing batches at group boundaries."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch["origin"].to_numpy()).tolist(), len(batch)]
        )
    )
    return (
        group for _, group in groupby(chunks, lambda chunk: chunk["origin"][0].as_py())
    )


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray, pa.Array]], min_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Merge consecutive ``(ids, lengths, doc_ids)`` chunks until they reach ``min_tokens``."""
    ids, lengths, doc_ids, n_tokens = [], [], [], 0

    def flush() -> tuple[np.ndarray, np.ndarray, pa.Array]:
        merged = (
            np.concatenate(ids),
            np.concatenate(lengths),
            pa.array(doc_ids, pa.int64()),
        )
        for buffer in (ids, lengths, doc_ids):
            buffer.clear()
        return merged

    for chunk_token_ids, chunk_lengths, chunk_doc_ids in chunks:
        ids.append(chunk_token_ids)
        lengths.append(chunk_lengths)
        # Copy to a list: an Arrow slice would keep the entire batch's texts in memory.
        doc_ids += chunk_doc_ids.to_pylist()
        n_tokens += len(chunk_token_ids)
        if n_tokens >= min_tokens:
            n_tokens = 0
            yield flush()
    if n_tokens:
        yield flush()


def _to_single_list_array(values: Sequence) -> pa.ListArray:
    return to_list_array(values, lengths_to_bounds([len(values)]))


def _iter_index_batches(first: int, end: int) -> Iterator[np.ndarray]:
    for start in range(first, end, _ROWS_PER_BATCH):
        yield np.arange(start, min(start + _ROWS_PER_BATCH, end))
