"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree uses its own slice of the MinHash signature as a key. Sorting a tree's leaves by key makes
the documents with the longest common prefix adjacent. Candidates need only a short common prefix in
sparse regions, and a longer one in dense regions. The work per document is therefore constant, and
a dense region simply spans more range partitions.

A *branch* is the set of leaves sharing a minimum-length prefix. In a dense branch, near duplicates
may sort arbitrarily far apart, so all its leaves are mutual candidates regardless of their sketches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgrid.llm.arrays import label_components, to_list_array
from snapgrid.llm.minhash import ShingleSets
from snapgrid.llm.tasks import Batches, map_batches
from snapgrid.operators.lookups import broadcast_if_small, lookup
from snapgrid.storage import materialize_with_count

# A key is 64 bits: the tree index followed by this many signature bytes.
_MAX_DEPTH = 7
_BYTE_LIMITS = np.array([1 << 8 * n for n in range(_MAX_DEPTH + 1)], np.uint64)
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class LshForest:
    """Searches each of ``trees`` for ``neighbours`` sharing at least ``min_depth`` prefix bytes.

    With the defaults, the probability that a pair shares no such prefix is 2e-6 at similarity 0.85
    and below 1e-4 at similarity 0.8.
    """

    trees: int = 18
    min_depth: int = 4
    neighbours: int = 16

    def __post_init__(self) -> None:
        if not (
            0 < self.trees <= 128
            and self.trees % 2 == 0
            and 0 < self.min_depth <= _MAX_DEPTH
        ):
            raise ValueError(
                "A forest has an even number of trees up to 128, of depth 1 to 7"
            )

    def sign(self, sets: ShingleSets) -> tuple[pa.Array, list[bytes]]:
        """Return each set's ``keys`` and ``sketch`` (the low four bits of every signature byte)."""
        signatures = sets.signatures(self.trees * _MAX_DEPTH)
        keys = np.empty((len(signatures), self.trees, _MAX_DEPTH + 1), np.uint8)
        keys[:, :, 0] = np.arange(self.trees)
        keys[:, :, 1:] = signatures.reshape(-1, self.trees, _MAX_DEPTH)
        bounds = np.arange(len(signatures) + 1) * self.trees
        sketches = signatures[:, ::2] << 4 | signatures[:, 1::2] & 15
        key_lists = to_list_array(keys.view(">i8").reshape(-1).astype(np.int64), bounds)
        return key_lists, [sketch.tobytes() for sketch in sketches]

    def candidates(self, signatures: DataFrame, similarity: float) -> DataFrame:
        """Link nodes whose ``keys`` and ``sketch`` suggest they meet the similarity threshold.

        Instead of all pairs, returns for each key range of a tree one edge from every ``node`` with
        candidates to its minimum connected node (``least``). ``closeness`` sums the node's sketch
        agreement scores with its candidates. A branch with more than ``neighbours`` leaves becomes
        a single component, using one edge per leaf.
        """
        leaves = signatures.select(
            F.explode_outer("keys").alias("key"), "node", "sketch"
        )
        leaves = leaves.withColumn(
            "branch", F.shiftright("key", 8 * (_MAX_DEPTH - self.min_depth))
        )
        branches = leaves.groupBy("branch").agg(
            F.min("node").alias("least"), F.count("*").alias("size")
        )
        dense_branches, count = materialize_with_count(
            branches.filter(F.col("size") > self.neighbours)
        )
        leaves = lookup(
            leaves, broadcast_if_small(dense_branches.drop("size"), count), ["branch"]
        )
        is_dense = F.col("least").isNotNull()
        # Only dense branches may span partitions; any other must be compared within a single task.
        split_keys = [F.when(is_dense, F.col(name)) for name in ("key", "node")]
        sorted_leaves = leaves.repartitionByRange(
            "branch", *split_keys
        ).sortWithinPartitions("key", "node")
        edges = map_batches(
            sorted_leaves.select("key", "node", "sketch"),
            lambda batches: self._sweep(batches, similarity),
            "node long, least long, closeness long",
        )
        return edges.union(
            leaves.filter(is_dense).selectExpr("node", "least", "0L AS closeness")
        )

    def neighbour_pairs(
        self, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of sorted keys that share the prefix required by the local density.

        The required prefix is the longest one under which a key still has enough neighbours.
        """
        window_size = self.neighbours
        window_depth = np.full(len(keys) + window_size, self.min_depth)
        window_depth[window_size : len(keys)] = _common_prefix_depth(
            keys, window_size
        ).clip(self.min_depth)
        depth = sliding_window_view(window_depth, window_size + 1).max(1)
        for distance in range(1, window_size + 1):
            required_depth = np.minimum(depth[:-distance], depth[distance:])
            left = np.flatnonzero(
                _common_prefix_depth(keys, distance) >= required_depth
            )
            yield left, left + distance

    def _sweep(self, batches: Batches, similarity: float) -> Iterator[Sequence]:
        n_hashes = self.trees * _MAX_DEPTH
        match_prob = similarity + (1 - similarity) / 16
        std_error = math.sqrt(n_hashes * match_prob * (1 - match_prob))
        min_agreement = math.floor(n_hashes * match_prob - _STANDARD_ERRORS * std_error)
        previous_tail: list[pa.RecordBatch] = []
        for batch in batches:
            leaves = pa.concat_batches([*previous_tail, batch])
            previous_tail = [leaves[-2 * self.neighbours :]]
            nodes, node_idx = np.unique(leaves["node"].to_numpy(), return_inverse=True)
            sketches = np.frombuffer(b"".join(leaves["sketch"].to_pylist()), np.uint8)
            sketches = sketches.reshape(len(leaves), -1)
            edges = []
            closeness = np.zeros(len(nodes), np.int64)
            for left, right in self.neighbour_pairs(
                leaves["key"].to_numpy().view(np.uint64)
            ):
                differences = sketches[left] ^ sketches[right]
                agreement = (differences < 16).sum(1) + (differences & 15 == 0).sum(1)
                is_candidate = agreement >= min_agreement
                edges.append(
                    node_idx[np.stack([left[is_candidate], right[is_candidate]])]
                )
                for endpoints in edges[-1]:
                    np.add.at(
                        closeness,
                        endpoints,
                        agreement[is_candidate] - min_agreement + 1,
                    )
            roots = label_components(len(nodes), *np.hstack(edges))
            has_edges = closeness > 0
            yield nodes[has_edges], nodes[roots[has_edges]], closeness[has_edges]


def _common_prefix_depth(keys: np.ndarray, distance: int) -> np.ndarray:
    """Return the common prefix depth of keys ``distance`` positions apart, or -1 across trees."""
    return _MAX_DEPTH - np.searchsorted(
        _BYTE_LIMITS, keys[:-distance] ^ keys[distance:], "right"
    )
