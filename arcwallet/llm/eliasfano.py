"""Elias-Fano encoding of non-decreasing numbers, with select.

``n`` numbers below ``u`` take about ``2 + log2(u / n)`` bits each: the low bits
of every number are stored as they are, the high bits as a bit vector in which
the i-th one stands at position ``high(i) + i``.  The position of every
``SAMPLE``-th one is kept, so ``select`` reads a few bytes instead of the whole
vector.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEAD = struct.Struct("<QQBQQ")     # numbers, first number, low bits, bytes of lows, bytes of highs


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing 64-bit integers; the smallest is kept apart, so any range will do."""
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0, 0, 0)
    base = int(values[0])
    v = values.astype(np.int64).view(np.uint64) - np.uint64(base % 2**64)
    bits = max(0, (int(v[-1]) // n).bit_length() - 1)
    low = ((v[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    lows = np.packbits(low.ravel(), bitorder="little").tobytes()
    ones = (v >> np.uint64(bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, np.uint8)
    high[ones] = 1
    highs = np.packbits(high, bitorder="little").tobytes()
    return _HEAD.pack(n, base % 2**64, bits, len(lows), len(highs)) + lows + highs + ones[::SAMPLE].astype("<u4").tobytes()


class EliasFano:
    """Reads encoded numbers from a buffer without unpacking them all."""

    def __init__(self, buffer: bytes | memoryview, at: int = 0):
        self.n, self.base, self.bits, lows, highs = _HEAD.unpack_from(buffer, at)
        at += _HEAD.size
        self.low = np.frombuffer(buffer, np.uint8, lows, at)
        self.high = np.frombuffer(buffer, np.uint8, highs, at + lows)
        samples = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(buffer, "<u4", samples, at + lows + highs)
        self.end = at + lows + highs + 4 * samples

    def _signed(self, value: int) -> int:
        value = (value + self.base) % 2**64
        return value - 2**64 if value >= 2**63 else value

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE + 1, at // 8
        skip = at % 8
        while True:     # ones from the sampled one on
            some = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
            some[:skip] = 0
            ones = np.flatnonzero(some)
            if len(ones) >= left:
                break
            left, byte, skip = left - len(ones), byte + 64, 0
        high = byte * 8 + int(ones[left - 1]) - i
        first = i * self.bits
        word = int.from_bytes(self.low[first // 8:(first + self.bits + 7) // 8].tobytes(), "little")
        return self._signed((high << self.bits) | ((word >> (first % 8)) & ((1 << self.bits) - 1)))

    def all(self) -> np.ndarray:
        """All numbers at once."""
        if not self.n:
            return np.zeros(0, np.int64)
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        high = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.bits)
        low = np.unpackbits(self.low, bitorder="little")[:self.n * self.bits].reshape(self.n, self.bits).astype(np.uint64)
        low = (low << np.arange(self.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high + low + np.uint64(self.base)).view(np.int64)
