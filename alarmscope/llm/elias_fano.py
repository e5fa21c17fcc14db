"""Elias-Fano code for a non-decreasing sequence of numbers, with selection of any element.

n numbers up to u take about 2 + log2(u / n) bits each. The low bits are packed
as they are; the high bits are counted in unary, one set bit for each number. A
count of set bits for every block of the unary part leads straight to the block
that holds the number asked for.
"""

from __future__ import annotations

import numpy as np

BLOCK_BITS = 512


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).reshape(-1), bitorder="little")


class EliasFano:
    """``low``: packed low bits; ``high``: unary high bits; ``counts``: set bits before each block of ``high``."""

    def __init__(self, size: int, width: int, low: np.ndarray, high: np.ndarray, counts: np.ndarray):
        self.size, self.width, self.low, self.high, self.counts = size, width, low, high, counts

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values`` must be unsigned and must not decrease."""
        values = np.asarray(values, np.uint64)
        size = len(values)
        if not size:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(1, np.uint32))
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the numbers must not decrease")
        width = max(int(values[-1]) // size, 1).bit_length() - 1
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(size)
        blocks = int(places[-1]) // BLOCK_BITS + 1
        bits = np.zeros(blocks * BLOCK_BITS, np.uint8)
        bits[places] = 1
        counts = np.concatenate([[0], np.cumsum(bits.reshape(blocks, -1).sum(1, dtype=np.int64))]).astype(np.uint32)
        return cls(size, width, _pack(values, width), np.packbits(bits, bitorder="little"), counts)

    def select(self, index) -> np.ndarray:
        """The numbers at the given positions, from 0."""
        index = np.atleast_1d(np.asarray(index, np.int64))
        if len(index) and (index.min() < 0 or index.max() >= self.size):
            raise IndexError("position outside the sequence")
        block = np.searchsorted(self.counts, index, "right") - 1
        rows = self.high.reshape(-1, BLOCK_BITS // 8)
        wanted = index - self.counts[block] + 1
        out = np.zeros(len(index), np.uint64)
        for at in range(0, len(index), 4096):
            part = slice(at, at + 4096)
            seen = np.cumsum(np.unpackbits(rows[block[part]], axis=1, bitorder="little"), axis=1, dtype=np.int16)
            place = (seen < wanted[part, None]).sum(1) + block[part] * BLOCK_BITS
            out[part] = (place - index[part]).astype(np.uint64) << np.uint64(self.width)
        for bit in range(self.width):
            place = index * self.width + bit
            out |= ((self.low[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(np.uint64) << np.uint64(bit)
        return out

    def decode(self) -> np.ndarray:
        """All numbers in order."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        low = np.unpackbits(self.low, count=self.size * self.width, bitorder="little").reshape(self.size, self.width)
        value = (places - np.arange(self.size)).astype(np.uint64) << np.uint64(self.width)
        for bit in range(self.width):
            value |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return value

    def to_bytes(self) -> bytes:
        head = np.array([self.size, self.width, len(self.low), len(self.high)], "<i8")
        return head.tobytes() + self.low.tobytes() + self.high.tobytes() + self.counts.astype("<u4").tobytes()

    @classmethod
    def from_buffer(cls, data: np.ndarray) -> tuple[EliasFano, int]:
        """Read from bytes without copying them; also how many bytes it took."""
        size, width, low, high = (int(x) for x in data[:32].view("<i8"))
        blocks = high * 8 // BLOCK_BITS + 1
        ends = np.cumsum([32, low, high, 4 * blocks])
        counts = np.frombuffer(data[ends[2]:ends[3]].tobytes(), "<u4")
        return cls(size, width, data[ends[0]:ends[1]], data[ends[1]:ends[2]], counts), int(ends[3])
