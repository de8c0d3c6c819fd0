"""Detect benchmark passages in training text, tolerating some word substitutions.

A *spaced seed* hashes only the words of a window selected by a mask, so a substitution affects
only the seeds that include that word. Benchmark and training text are joined on seed hashes. Each
hit gives a candidate alignment of an item with a document, which is then verified word by word.

The corpus is scanned once and never shuffled: a bounded-size Bloom filter reduces it to excerpts
around seeds that may occur in the benchmark. The benchmark itself can be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    to_list_array,
)
from snapgrid.llm.tasks import Batches, map_batches, map_texts, iter_text_chunks
from snapgrid.llm.text import utf8_bytes
from snapgrid.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch, window_hashes
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.storage import materialize, materialize_with_count

_HASHED_SCHEMA = "words array<long>, seeds array<long>, offsets array<int>"
_MAX_FILTER_WORDS = 1 << 24


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and seed masks for overlap detection.

    An overlap requires ``min_matches`` matching words within ``window`` consecutive aligned words.
    Items shorter than ``min_matches`` must match in full, and items shorter than ``min_item_words``
    are skipped because they could match by chance. In ``masks``, 1 marks a word included in the
    seed. The default masks are lossless: whenever 12 of 16 words match, at least one seed matches.
    """

    window: int = 16
    min_matches: int = 12
    min_item_words: int = 8
    masks: Sequence[str] = (
        "1110111",
        "111001011",
        "1100100111",
        "110100001011",
        "1110000000111",
    )

    def seeds(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """For each mask, yield the seed hash at every word position and the mask length."""
        for mask_index, mask in enumerate(self.masks):
            offsets = [offset for offset, flag in enumerate(mask) if flag == "1"]
            yield window_hashes(hashes, offsets) + np.uint64(mask_index), len(mask)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlap between a benchmark ``item_id`` and a ``doc_id``.

    ``first_word`` and ``last_word`` are zero-based word positions in the document; ``n_matched`` of
    the item's ``n_item_words`` match in that span. Matching ignores ASCII case and punctuation.

    Null and empty texts on either side never match. Duplicate rows count once, null ids are treated
    as regular ids, and other columns are ignored. Empty input returns no rows.
    """
    items = materialize(_hash_benchmark_items(benchmark, config))
    item_seeds = _explode_seeds(items, "item").toDF("item", "seed", "item_offset")
    excerpts = materialize(
        _extract_excerpts(docs, _SeedBloomFilter.of(item_seeds), config)
    )
    alignments = (
        _explode_seeds(excerpts, "excerpt")
        .join(item_seeds, "seed")
        .selectExpr("excerpt", "item", "offset - item_offset AS shift")
        .distinct()
    )
    with_words = lookup(
        alignments, _select_word_hashes(excerpts, "excerpt"), ["excerpt"], "inner"
    )
    verified = _verify_alignments(
        lookup(with_words, _select_word_hashes(items, "item"), ["item"], "inner"),
        config,
    )
    return (
        excerpts.select("excerpt", "doc_id", "start")
        .join(verified.join(items.select("item", "item_id"), "item"), "excerpt")
        .selectExpr(
            "doc_id",
            "item_id",
            "start + first AS first_word",
            "start + last AS last_word",
            "n_matched",
            "n_item_words",
        )
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag each row as ``contaminated`` if :func:`find_overlaps` matches its ``doc_id``.

    Also returns the overlap count, ``n_overlaps``, and the ``item_id`` and ``n_matched`` of the
    longest overlap. Ties are broken by the largest ``item_id``.
    """
    longest = F.max(F.struct("n_matched", "item_id")).alias("longest")
    overlaps_by_doc = find_overlaps(docs, benchmark, config).groupBy("doc_id")
    overlap_stats = overlaps_by_doc.agg(F.count("*").alias("n_overlaps"), longest)
    return lookup(docs.select("doc_id"), overlap_stats, ["doc_id"]).selectExpr(
        "doc_id",
        "n_overlaps IS NOT NULL AS contaminated",
        "coalesce(n_overlaps, 0) AS n_overlaps",
        "longest.item_id",
        "coalesce(longest.n_matched, 0) AS n_matched",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` overlaps any benchmark item, preserving all columns."""
    ids_with_count = materialize_with_count(
        find_overlaps(docs, benchmark, config).select("doc_id").distinct()
    )
    return lookup(docs, broadcast_if_small(*ids_with_count), ["doc_id"], "anti")


@dataclass(frozen=True)
class _SeedBloomFilter:
    """A blocked Bloom filter of at most 128 MiB; each seed sets three bits of one 64-bit word.

    The false positive rate rises beyond about ten million seeds, but the join drops those hits.
    """

    words: np.ndarray
    shift: int

    @classmethod
    def of(cls, seeds: DataFrame) -> _SeedBloomFilter:
        """Build the filter on the executors, collecting at most one row per 64-bit word."""
        index_bits = (
            min(max(8 * seeds.count(), 2), _MAX_FILTER_WORDS) - 1
        ).bit_length()
        shift = 64 - index_bits
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in (22, 28, 34)
        )
        nonzero_words = seeds.groupBy(F.shiftrightunsigned("seed", shift)).agg(
            F.bit_or(F.expr(bitmask))
        )
        indices, values = (
            column.to_numpy() for column in nonzero_words.toArrow().columns
        )
        words = np.zeros(1 << index_bits, np.uint64)
        words[indices] = values.view(np.uint64)
        return cls(words, shift)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        words = self.words.take((seeds >> self.shift).view(np.int64))
        candidates = np.flatnonzero(words != 0)
        for n in (22, 28, 34):
            candidates = candidates[
                words[candidates] >> (seeds[candidates] >> n & 63) & 1 == 1
            ]
        return candidates


def _hash_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each ``item_id`` with its word hashes, seeds and a content hash, ``item``."""

    def hash_texts(texts: list[bytes]) -> Sequence:
        words = WordBatch.split(texts, PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        seeds, positions = _find_seeds(hashes, words.bounds, config, None)
        return _build_hashed_columns(
            hashes, words.bounds[:-1], words.bounds[1:], seeds, positions
        )

    items = map_texts(benchmark, ["item_id"], hash_texts, _HASHED_SCHEMA)
    eligible_items = items.filter(F.size("words") >= config.min_item_words)
    return eligible_items.withColumn("item", F.xxhash64("words"))


def _extract_excerpts(
    docs: DataFrame, wanted: _SeedBloomFilter, config: OverlapConfig
) -> DataFrame:
    """Extract the words within a window of each Bloom filter hit, keyed by content hash."""

    def extract_from_batches(batches: Batches) -> Iterator[Sequence]:
        for rows, texts in iter_text_chunks(batches):
            words = WordBatch.split(texts, PUNCTUATION_SPLIT_TABLE)
            hashes = words.hashes()
            seeds, positions = _find_seeds(hashes, words.bounds, config, wanted)
            if not len(seeds):
                continue
            doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
            starts = np.maximum(positions - config.window, words.bounds[doc_indices])
            ends = np.minimum(positions + config.window, words.bounds[doc_indices + 1])
            is_disjoint = starts[1:] >= ends[:-1]
            is_start = np.append(True, is_disjoint)
            is_end = np.append(is_disjoint, True)
            doc_indices = doc_indices[is_start]
            starts = starts[is_start]
            ends = ends[is_end]
            hashed_cols = _build_hashed_columns(hashes, starts, ends, seeds, positions)
            yield rows["doc_id"].take(doc_indices), starts - words.bounds[
                doc_indices
            ], *hashed_cols

    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes())
    excerpts = map_batches(
        texts, extract_from_batches, f"doc_id long, start long, {_HASHED_SCHEMA}"
    )
    return excerpts.withColumn("excerpt", F.xxhash64("words"))


def _find_seeds(
    hashes: np.ndarray,
    bounds: np.ndarray,
    config: OverlapConfig,
    wanted: _SeedBloomFilter | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds that do not cross a text boundary and their positions, sorted by position.

    If ``wanted`` is given, only seeds that pass that Bloom filter are returned.
    """
    all_seeds, all_positions = [], []
    for seeds, span in config.seeds(hashes):
        positions = wanted.passing(seeds) if wanted else np.arange(len(seeds))
        valid_positions = positions[
            positions + span <= bounds[np.searchsorted(bounds, positions, "right")]
        ]
        all_seeds.append(seeds[valid_positions])
        all_positions.append(valid_positions)
    positions = np.concatenate(all_positions)
    order = np.argsort(positions, kind="stable")
    return np.concatenate(all_seeds)[order], positions[order]


def _build_hashed_columns(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    seeds: np.ndarray,
    positions: np.ndarray,
) -> Sequence:
    """Return the word hashes, seeds and seed offsets of disjoint spans that cover all seeds."""
    seed_bounds = np.append(0, np.searchsorted(positions, ends))
    return (
        to_list_array(
            hashes[concat_ranges(starts, ends - starts)].view(np.int64),
            lengths_to_bounds(ends - starts),
        ),
        to_list_array(seeds.view(np.int64), seed_bounds),
        to_list_array(positions - starts[segment_ids(seed_bounds)], seed_bounds),
    )


def _explode_seeds(df: DataFrame, key: str) -> DataFrame:
    deduped = df.select(key, "seeds", "offsets").distinct()
    return deduped.select(
        key, F.inline(F.arrays_zip("seeds", "offsets")).alias("seed", "offset")
    )


def _select_word_hashes(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.col("words").alias(f"{key}_words")).distinct()


def _verify_alignments(alignments: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep alignments that meet the match threshold within a window.

    ``first`` and ``last`` are the word offsets of the matched span in the excerpt.
    """
    match_sql = "if(get(excerpt_words, i + shift) = word, i + shift, NULL)"
    window_start_sql = (
        f"if(get(matches, i + needed - 1) - place < {config.window}, i, NULL)"
    )
    return (
        alignments.selectExpr(
            "excerpt",
            "item",
            "bigint(size(item_words)) AS n_item_words",
            f"least(size(item_words), {config.min_matches}) AS needed",
            f"array_compact(transform(item_words, (word, i) -> {match_sql})) AS matches",
        )
        .withColumn(
            "openings", F.expr(f"transform(matches, (place, i) -> {window_start_sql})")
        )
        .withColumn("low", F.array_min("openings"))
        .withColumn("high", F.expr("array_max(openings) + needed - 1"))
        # Explode to zero or one row; a filter would be pushed down and re-evaluate the comparison.
        .selectExpr(
            "*", "explode(array_compact(array(bigint(high - low + 1)))) AS n_matched"
        )
        .selectExpr("*", "get(matches, low) AS first", "get(matches, high) AS last")
    )
