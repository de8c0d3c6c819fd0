"""Exact connected components within families of near-duplicate candidates of any size.

Each family is split into blocks, and its most central member, the *hub*, is replicated to all of
them. This links every member connected to the hub within its block, at a constant cost per member.

The remaining *outliers* (``stray`` in column names) may still have edges to other blocks. A shingle
unique to one member cannot be in any intersection, so counting unique shingles bounds the set size
of an outlier's possible matches. When members only share a template, or are independent edits of
one text, usually no member falls within those bounds. Any that do are compared, so no edge within
a family is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.arrays import label_components, segment_ids, mix64
from snapgrid.llm.minhash import ShingleSets, find_similar_pairs
from snapgrid.llm.tasks import Batches, map_batches, iter_text_chunks
from snapgrid.operators.components import find_connected_components
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.storage import materialize, materialize_with_count

_SIZE_CLASS_KEYS = ["family", "size_class"]
_TILE_KEYS = [*_SIZE_CLASS_KEYS, "block", "stray_block"]
# Comparison cost also grows with the documents per block, so each counts as at least this many
# shingles. Hub blocks can be small; outlier blocks are replicated pairwise, so fewer are better.
_HUB_COMPARISON_WEIGHT = 8192
_OUTLIER_COMPARISON_WEIGHT = 1024
_SIZE_CLASS_RATIO = 1.02
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JaccardVerifier:
    """Compares the full shingle sets of ``texts`` (columns ``node``, ``version`` and ``text``)."""

    texts: DataFrame
    similarity: Fraction
    shingle_words: int
    block_shingles: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return each ``node`` and its ``component_id``, the minimum node linked by verified edges.

        Each member also needs ``version``, ``n_shingles``, ``family`` and a ``closeness`` score.
        """
        families = members.groupBy("family").agg(
            F.max(F.struct("closeness", "node"))["node"].alias("hub"),
            self._block_count(_HUB_COMPARISON_WEIGHT).alias("blocks"),
        )
        members, count = materialize_with_count(lookup(members, families, ["family"]))
        labels = materialize(self._label_blocks(members, count))
        multi_block_members, outlier_count = materialize_with_count(
            members.filter("blocks > 1").drop("blocks").join(labels, "node"),
            "NOT reaches_hub",
        )
        edges = multi_block_members.filter("reaches_hub").select("label", "hub")
        if outlier_count:
            tiles, count = materialize_with_count(self.stray_tiles(multi_block_members))
            if count:
                verified = self._confirm(self._with_texts(tiles, count))
                edges = edges.union(verified.select("label", "least"))
        roots = find_connected_components(edges).toDF("label", "root")
        with_roots = lookup(labels, roots, ["label"])
        return with_roots.selectExpr("node", "coalesce(root, label) AS component_id")

    def stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each block of outliers with each block of their candidates."""
        eligible = materialize(self._with_partner_sizes(members))
        candidates = eligible.withColumn("size_class", _size_class("n_shingles"))
        size_classes = candidates.groupBy(_SIZE_CLASS_KEYS).agg(
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("largest_welcome"),
            self._block_count(_OUTLIER_COMPARISON_WEIGHT).alias("blocks"),
        )
        class_range = F.sequence(
            _size_class("smallest_partner"), _size_class("largest_partner")
        )
        outliers = eligible.filter("NOT reaches_hub").withColumn(
            "size_class", F.explode(class_range)
        )
        probes = lookup(outliers, size_classes, _SIZE_CLASS_KEYS, "inner").filter(
            "smallest <= largest_partner AND n_shingles <= largest_welcome"
        )
        probed_classes = probes.groupBy(*_SIZE_CLASS_KEYS, "blocks").agg(
            self._block_count(_OUTLIER_COMPARISON_WEIGHT).alias("stray_blocks")
        )
        combined = candidates.withColumn("probes", F.lit(False)).unionByName(
            probes.select(*candidates.columns, F.lit(True).alias("probes"))
        )
        return (
            lookup(combined, probed_classes, _SIZE_CLASS_KEYS, "inner")
            .withColumn("block", _assign_blocks("blocks", to_all=F.col("probes")))
            .withColumn(
                "stray_block", _assign_blocks("stray_blocks", to_all=~F.col("probes"))
            )
            .select("node", "version", *_TILE_KEYS, "hub", "label", "probes")
        )

    def _label_blocks(self, members: DataFrame, count: int) -> DataFrame:
        """Label each node with the minimum connected node in its block, and add ``reaches_hub``."""
        rows = self._with_texts(members, count).selectExpr(
            "*",
            "node AS label",
            "true AS probes",
            "0 AS size_class",
            "0 AS stray_block",
        )
        in_blocks = rows.withColumn(
            "block", _assign_blocks("blocks", to_all=F.expr("node = hub"))
        )
        by_node = self._confirm(in_blocks).groupBy(F.col("label").alias("node"))
        return by_node.agg(
            F.min("least").alias("label"), F.bool_or("reaches_hub").alias("reaches_hub")
        )

    def _with_partner_sizes(self, members: DataFrame) -> DataFrame:
        """Add size bounds for each member's matches, and drop members that cannot have any."""
        shingle_words = self.shingle_words

        def count_shingles(batches: Batches) -> Iterator[Sequence]:
            for rows, texts in iter_text_chunks(batches, piece_bytes=2 << 20):
                sets = ShingleSets.of(texts, shingle_words)
                row_idx = segment_ids(sets.bounds)
                keys = (
                    sets.hashes
                    + mix64(rows["family"].to_numpy().view(np.uint64))[row_idx]
                )
                distinct, first_idx, counts = np.unique(
                    keys, return_index=True, return_counts=True
                )
                yield distinct.view(np.int64), rows["node"].take(
                    row_idx[first_idx]
                ), counts

        keys = members.select("node", "version", "family")
        unique_shingle_counts = (
            map_batches(
                self._with_texts(keys, keys.count()),
                count_shingles,
                "key long, node long, n long",
            )
            .groupBy("key")
            .agg(F.sum("n").alias("holders"), F.max("node").alias("node"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(F.count("*").alias("private"))
        )
        numerator, denominator = self.similarity.as_integer_ratio()
        max_overlap = "(n_shingles - coalesce(private, 0))"
        with_bounds = members.join(unique_shingle_counts, "node", "left").selectExpr(
            *members.columns,
            f"({numerator} * n_shingles + {denominator - 1}) DIV {denominator} AS smallest_partner",
            f"{numerator + denominator} * {max_overlap} DIV {numerator} - n_shingles AS largest_partner",
        )
        return with_bounds.filter("smallest_partner <= largest_partner")

    def _block_count(self, min_weight: int) -> Column:
        total_weight = F.sum(F.greatest("n_shingles", F.lit(min_weight)))
        return F.least(F.ceil(total_weight / self.block_shingles), F.count("*"))

    def _with_texts(self, df: DataFrame, count: int) -> DataFrame:
        return self.texts.join(broadcast_if_small(df, count), ["node", "version"])

    def _confirm(self, tiles: DataFrame) -> DataFrame:
        """Compare the probe rows of each tile with all of its rows, using full shingle sets.

        Rows sharing a ``label`` are already known to be connected. Returns each label, the minimum
        label connected to it in the tile (``least``), and a ``reaches_hub`` flag.
        """
        similarity = self.similarity
        shingle_words = self.shingle_words
        columns = [*_TILE_KEYS, "hub", "label", "probes"]

        def shingle_rows(batches: Batches) -> Iterator[tuple]:
            for rows, texts in iter_text_chunks(batches):
                sets = ShingleSets.of(texts, shingle_words).split()
                yield from zip(*(rows[name].to_pylist() for name in columns), sets)

        def label_tiles(batches: Batches) -> Iterator[Sequence]:
            results: list[tuple[int, int, bool]] = []
            for (*_, hub), rows in groupby(
                shingle_rows(batches), itemgetter(slice(-3))
            ):
                *_, row_labels, is_probe, sets = zip(*rows)
                labels, label_idx = np.unique(row_labels, return_inverse=True)
                a, b = find_similar_pairs(sets, np.flatnonzero(is_probe), similarity)
                roots = labels[
                    label_components(len(labels), label_idx[a], label_idx[b])
                ]
                reaches_hub = np.isin(roots, roots[labels == hub])
                results += zip(labels.tolist(), roots.tolist(), reaches_hub.tolist())
                if len(results) >= _ROWS_PER_BATCH:
                    yield tuple(zip(*results))
                    results.clear()
            if results:
                yield tuple(zip(*results))

        partitioned = (
            tiles.select(*columns, "text")
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
        )
        return map_batches(
            partitioned, label_tiles, "label long, least long, reaches_hub boolean"
        )


def _size_class(size_col: str) -> Column:
    return F.floor(F.log(_SIZE_CLASS_RATIO, size_col))


def _assign_blocks(count_col: str, to_all: Column) -> Column:
    """Assign a node to one block by hash, or replicate it to every block where ``to_all`` holds."""
    hash_block = F.array(F.pmod(F.xxhash64("node"), count_col))
    return F.explode(
        F.when(to_all, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(hash_block)
    )
