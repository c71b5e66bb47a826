"""Elias-Fano encoding of sorted sequences, with vectorised search directly on the encoded data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Lookup table of set-bit positions for each byte value, least significant bit first.
_SET_BIT_POSITIONS = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of n integers up to u, stored in about 2 + log2(u / n) bits each.

    `lows` stores the lowest `low_bits` bits of each integer. `highs` stores the remaining bits in
    unary: a 0 for each possible high-bits value (bucket), followed by a 1 per integer in that bucket.
    """

    low_bits: int
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.ascontiguousarray(values, "<i8")
        low_bits = min(56, max(0, (int(values[-1]) // len(values)).bit_length() - 1))
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_bits,
            bitorder="little",
        )
        highs = np.zeros((int(values[-1]) >> low_bits) + len(values) + 3, bool)
        highs[(values >> low_bits) + np.arange(1, len(values) + 1)] = True
        lows = np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))
        return cls(low_bits, lows, np.packbits(highs, bitorder="little"))

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (
            _select(*self._ones, indices) - indices - 1
        ) << self.low_bits | self._low(indices)

    def successors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match.

        A value's high bits select its bucket. Only the selected buckets are decoded, once each.
        """
        high = np.minimum(values >> self.low_bits, self._zeros[1][-1] - 2)
        buckets, inverse = np.unique_inverse(high)
        start, end = (
            _select(*self._zeros, bucket) - bucket for bucket in (buckets, buckets + 1)
        )
        sizes = end - start
        offsets = end - np.cumsum(sizes)
        indices = np.arange(sizes.sum()) + np.repeat(offsets, sizes)
        decoded = np.repeat(buckets << self.low_bits, sizes) | self._low(indices)
        positions = np.searchsorted(decoded, values)
        return positions + offsets[inverse], np.append(decoded, -1)[positions] == values

    def _low(self, indices: np.ndarray) -> np.ndarray:
        unaligned_words = np.ndarray(len(self.lows) - 7, "<i8", self.lows, strides=(1,))
        bit_offsets = indices * self.low_bits
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.low_bits) - 1
        )

    @cached_property
    def _ones(self) -> tuple[np.ndarray, np.ndarray]:
        return _build_rank_index(self.highs)

    @cached_property
    def _zeros(self) -> tuple[np.ndarray, np.ndarray]:
        return _build_rank_index(~self.highs)


def _build_rank_index(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bits, np.cumulative_sum(
        np.bitwise_count(bits), dtype=np.int64, include_initial=True
    )


def _select(bits: np.ndarray, rank_index: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with each zero-based rank in `ranks`."""
    byte_idx = np.searchsorted(rank_index, ranks, "right") - 1
    return 8 * byte_idx + _SET_BIT_POSITIONS.take(
        8 * bits.take(byte_idx).astype(np.int64) + ranks - rank_index.take(byte_idx)
    )
