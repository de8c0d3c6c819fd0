"""Word shingle sets, MinHash signatures, and exact Jaccard comparison within a block of sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd

from snapgrid.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    mix64,
)
from snapgrid.llm.words import WHITE_SPACE_SPLIT_TABLE, WordBatch, window_hashes

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles.

        A text with fewer words produces one shingle, and a text with no words produces none.
        """
        words = WordBatch.split(texts, WHITE_SPACE_SPLIT_TABLE)
        padded_bounds = lengths_to_bounds(np.maximum(words.counts, width))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = mix64(
            window_hashes(padded, range(width))[
                concat_ranges(padded_bounds[:-1], counts)
            ]
        )
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[bounds[:-1][counts > 0]] = True
        distinct = np.flatnonzero(is_new)
        return cls(hashes[distinct], np.searchsorted(distinct, bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def split(self) -> list[np.ndarray]:
        """Return each set as a separate array."""
        return np.split(self.hashes, self.bounds[1:-1])

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return a MinHash signature of ``num_perm`` bytes for each set.

        Each byte is a hash of the set's minimum under a different permutation. The fraction of
        matching bytes in two signatures approximates the Jaccard similarity of their sets.
        """
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        shingles = self.hashes.astype(np.uint32)
        min_hashes = np.zeros((num_perm, len(self.sizes)), np.uint64)
        multipliers = (
            mix64(np.arange(1, num_perm + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(min_hashes, multipliers):
            np.multiply(shingles, multiplier, out=permuted)
            row[non_empty] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes).T.astype(np.uint8, order="C")


def find_similar_pairs(
    sets: Sequence[np.ndarray], probes: np.ndarray, similarity: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the sets indexed by ``probes`` with all sets and return the indices of similar pairs.

    Intersection sizes are computed as products of the incidence matrix, in chunks of columns.
    Shingles that occur in only one set, or in no probe, are left out of the matrix.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    row = segment_ids(lengths_to_bounds(sizes))
    column, distinct = pd.factorize(np.concatenate(sets))
    in_probe = np.bincount(column[np.isin(row, probes)], minlength=len(distinct)) > 0
    shared = in_probe & (np.bincount(column) > 1)
    row = row[shared[column]]
    column = (shared.cumsum() - 1)[column[shared[column]]]
    intersections = np.zeros((len(probes), len(sets)), np.int64)
    column_count = int(shared.sum())
    step = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, column_count, step):
        incidence = np.zeros((len(sets), min(step, column_count - start)), np.float32)
        in_chunk = (column >= start) & (column < start + step)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersections += (incidence[probes] @ incidence.T).astype(np.int64)
    num, denom = similarity.as_integer_ratio()
    probe, other = np.nonzero(
        intersections * (num + denom) >= num * (sizes[probes, None] + sizes)
    )
    return probes[probe], other
