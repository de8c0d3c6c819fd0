"""Wavelet matrix: an integer sequence stored as bit planes, supporting access, rank and select.

Plane 0 holds the most significant bit of every value. Each subsequent plane holds the next bit,
after a stable sort of the values by the previous bit. Mapping a position through the planes reads
its value, and mapping a range counts a value's occurrences. See Claude, Navarro and Ordóñez,
"The wavelet matrix" (2015).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike

from snapgrid.llm.arrays import lengths_to_bounds

_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
_LOW_BITS = np.array([(1 << n) - 1 for n in range(_WORD_BITS + 1)], np.uint64)
# Process planes in chunks of this size so that temporary arrays fit in the CPU cache.
_STRIDE = 1 << 15


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in 512-bit blocks, with a per-block rank directory (6% space overhead)."""

    length: int
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, shift: int) -> BitPlane:
        """Build a plane from bit ``shift`` of each value."""
        blocks = np.zeros((len(values) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        byte_view = blocks.reshape(-1).view(np.uint8)
        for start in range(0, len(values), _STRIDE):
            bits = (values[start : start + _STRIDE] & 1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            byte_view[start // 8 : start // 8 + len(packed)] = packed
        return cls(
            len(values),
            blocks,
            lengths_to_bounds(np.bitwise_count(blocks).sum(1)).astype("<u4"),
        )

    @classmethod
    def from_buffer(cls, length: int, buffer: bytes | memoryview) -> BitPlane:
        """Deserialize the output of :meth:`to_bytes` without copying it."""
        n_words = (length // _BLOCK_BITS + 1) * _BLOCK_WORDS
        blocks = np.frombuffer(buffer, "<u8", n_words).reshape(-1, _BLOCK_WORDS)
        return cls(length, blocks, np.frombuffer(buffer, "<u4", offset=blocks.nbytes))

    def to_bytes(self) -> bytes:
        """Serialize the blocks (LSB first) followed by the rank directory, all little-endian."""
        return self.blocks.tobytes() + self.ones_before.tobytes()

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self.ones_before[-1])

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield (source slice, indices within it, target slice) for a stable sort by this bit."""
        byte_view = self.blocks.reshape(-1).view(np.uint8)
        cursors = [0, self.zeros]
        for start in range(0, self.length, _STRIDE):
            count = min(_STRIDE, self.length - start)
            bits = np.unpackbits(
                byte_view[start // 8 :], count=count, bitorder="little"
            ).view(bool)
            for bit, mask in enumerate((~bits, bits)):
                (indices,) = mask.nonzero()
                target_start, cursors[bit] = cursors[bit], cursors[bit] + len(indices)
                yield slice(start, start + count), indices, slice(
                    target_start, cursors[bit]
                )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.blocks.reshape(-1).view(np.uint8)[positions // 8] >> positions % 8 & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block_idx, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = bit_offsets[:, None] - _WORD_BITS * np.arange(_BLOCK_WORDS)
        masked = self.blocks[block_idx] & _LOW_BITS[mask_widths.clip(0, _WORD_BITS)]
        return self.ones_before[block_idx] + np.bitwise_count(masked).sum(1, np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        block_ranks = self.ones_before.astype(np.int64)
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.blocks[block_idx] if bit else ~self.blocks[block_idx]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining = ranks - block_ranks[block_idx]
        precedes_target = popcounts.cumsum(1) <= remaining[:, None]
        remaining -= (popcounts * precedes_target).sum(1)
        word_idx = precedes_target.sum(1)
        target_words = words[np.arange(len(word_idx)), word_idx]
        bit_offsets = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                np.bitwise_count(target_words & _LOW_BITS[bit_offsets + step])
                <= remaining
            )
        return block_idx * _BLOCK_BITS + word_idx * _WORD_BITS + bit_offsets

    def descend(self, positions: np.ndarray, bits: ArrayLike) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of fewer than 2**32 unsigned integers. Access and count are O(planes)."""

    planes: Sequence[BitPlane]

    @classmethod
    def build(cls, values: np.ndarray, bit_count: int) -> WaveletMatrix:
        """Build a wavelet matrix from values less than ``2 ** bit_count``."""
        planes = []
        upper = values.copy()
        lower = np.empty_like(values)
        for shift in reversed(range(bit_count)):
            planes.append(BitPlane.of(upper, shift))
            for source, indices, target in planes[-1].moves() if shift else ():
                upper[source].take(indices, out=lower[target], mode="wrap")
            upper, lower = lower, upper
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def decode(self) -> np.ndarray:
        """Decode all values. Much faster than calling :meth:`access` on every position."""
        lower, upper = np.zeros(
            (2, len(self)), np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            lower[plane.zeros :] |= 1 << shift
            for source, indices, target in plane.moves():
                upper[source][indices] = lower[target]
            upper, lower = lower, upper
        return lower

    def access(self, positions: ArrayLike) -> np.ndarray:
        """Return the values at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= len(self))):
            raise IndexError("A position lies outside the sequence")
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            values = values << 1 | bits
            positions = plane.descend(positions, bits)
        return values

    def rank(self, value: int, positions: ArrayLike) -> np.ndarray:
        """Count the occurrences of ``value`` before each position."""
        bounds = self._follow(value, np.concatenate(([0], positions)).astype(np.int64))
        return (bounds[1:] - bounds[0]) * (0 <= value < 1 << len(self.planes))

    def count(self, value: int) -> int:
        """Count all occurrences of ``value``."""
        return int(self.rank(value, [len(self)])[0])

    def select(self, value: int, ranks: ArrayLike) -> np.ndarray:
        """Return the positions of the occurrences of ``value`` with the given zero-based ranks."""
        positions = self._follow(value, np.zeros(1, np.int64)) + np.asarray(
            ranks, np.int64
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bit = value >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _follow(self, value: int, positions: np.ndarray) -> np.ndarray:
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend(positions, value >> shift & 1)
        return positions
