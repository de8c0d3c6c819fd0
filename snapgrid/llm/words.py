"""Vectorized word splitting and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from snapgrid.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    concat_ranges,
    mix64,
    sums,
)

_SPACE = 0x20
_LANE_BYTES = 8
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Return a translation table that lowercases A-Z and maps the separators to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = _SPACE
    return bytes(table)


WHITE_SPACE = b" \t\n\v\f\r"
WHITE_SPACE_SPLIT_TABLE = _build_translation_table(WHITE_SPACE)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class WordBatch:
    """Words in a batch of texts, as byte ranges of ``folded``; ``bounds`` delimits the texts."""

    folded: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], table: bytes) -> WordBatch:
        """Apply a translation table such as ``PUNCTUATION_SPLIT_TABLE``, then split on spaces."""
        folded = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(table)
        in_word = np.frombuffer(folded, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        text_starts = lengths_to_bounds([len(text) + 1 for text in texts])
        return cls(
            folded, starts, edges[1::2] - starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self.first_bytes(_LANE_BYTES))
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > _LANE_BYTES)
        n_extra_lanes = (self.lengths[long_words] - 1) // _LANE_BYTES
        word_indices = np.repeat(long_words, n_extra_lanes)
        offsets = (
            concat_ranges(np.ones_like(n_extra_lanes), n_extra_lanes) * _LANE_BYTES
        )
        lanes = self._read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        lane_hashes = mix64(mix64(lanes) + offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += sums(lane_hashes, lengths_to_bounds(n_extra_lanes))
        return hashes

    def first_bytes(self, count: int, skip: int = 0) -> np.ndarray:
        """Pack up to ``count`` bytes (max 8) of each word, from offset ``skip``, into a uint64."""
        offsets = np.minimum(self.lengths, skip) if skip else 0
        return self._read(
            self.starts + offsets, np.minimum(self.lengths - offsets, count)
        )

    def spell(self, indices: np.ndarray) -> list[bytes]:
        """Return the bytes of the words at the given indices."""
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self.folded[start : start + length] for start, length in spans]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.folded) - _LANE_BYTES, "<u8", self.folded, strides=1
        )
        return sliding_view[starts] & _LANE_MASKS.take(lengths, mode="clip")


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at the ascending ``offsets`` of each complete sliding window."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + n_windows]
        combined *= GOLDEN_GAMMA
    return combined
