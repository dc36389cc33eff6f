"""Ascending integers in near-minimal space, each found again without unpacking the others."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

_HEAD = struct.Struct("<QQB")
# Bits of the upper part between two entries of the select directory.
_BLOCK = 512


@dataclass
class EliasFano:
    """n ascending integers up to u in about n * (2 + log2(u / n)) bits.

    Each integer is cut into ``low_bits`` lower bits, stored side by side, and an upper part,
    stored as the distance of one set bit from the one before. The position of the i-th set
    bit, less i, is the i-th upper part; counts of set bits per block, four bytes each, say in
    which block to look.
    """

    count: int
    largest: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // count).bit_length() - 1) if count else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8), bitorder="little")
        bits = np.zeros(-(-(count + (largest >> low_bits) + 1) // _BLOCK) * _BLOCK, np.uint8)
        bits[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)] = 1
        return cls(count, largest, low_bits, low, np.packbits(bits, bitorder="little"), cls._directory(bits))

    @staticmethod
    def _directory(bits: np.ndarray) -> np.ndarray:
        ones = bits.reshape(-1, _BLOCK).sum(1, dtype=np.int64)
        return (np.cumsum(ones) - ones).astype(np.uint32)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The integers at the given places, counted from 0."""
        ranks = np.asarray(ranks, np.int64)
        blocks = np.searchsorted(self.ones_before, ranks, side="right") - 1
        wanted, inverse = np.unique(blocks, return_inverse=True)
        rows = np.unpackbits(self.high.reshape(-1, _BLOCK // 8)[wanted], axis=1, bitorder="little")
        block, place = np.nonzero(rows)
        first = np.searchsorted(block, np.arange(len(wanted)))
        at = place[first[inverse] + ranks - self.ones_before[blocks]]
        high = blocks * _BLOCK + at - ranks
        spots = ranks[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[spots >> 3] >> (spots & 7) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)
        return (high << self.low_bits) | low

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, self.largest, self.low_bits) + self.low.tobytes() + self.high.tobytes() + self.ones_before.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The structure stored at an offset, and the offset behind it."""
        count, largest, low_bits = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        blocks = -(-(count + (largest >> low_bits) + 1) // _BLOCK)
        low = np.frombuffer(data, np.uint8, -(-count * low_bits // 8), at)
        high = np.frombuffer(data, np.uint8, blocks * _BLOCK // 8, at + len(low))
        ones_before = np.frombuffer(data, "<u4", blocks, at + len(low) + len(high))
        return cls(count, largest, low_bits, low, high, ones_before), at + len(low) + len(high) + 4 * blocks
