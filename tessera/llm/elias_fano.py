"""Elias-Fano coding of increasing integers, with successor search over many queries at once.

A value is split into high and low bits.  The high parts are written in unary
(a one per value, a zero after each bucket), which gives monotone pointers to
the buckets at two bits a value; the low bits are packed side by side.
"""

from __future__ import annotations

import numpy as np

U = np.uint64


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Arrays that hold the strictly increasing ``values`` below ``universe`` (at most 2**63)."""
    n = len(values)
    low = max(0, (universe // max(n, 1)).bit_length() - 1)
    buckets = (universe >> low) + 1
    ones = (values >> U(low)).astype(np.int64) + np.arange(n)
    bits = np.zeros(-(-(n + buckets) // 64) * 64, bool)
    bits[ones] = True
    high = np.packbits(bits, bitorder="little").view(U)
    zeros = np.zeros(len(high) + 1, np.int64)
    np.cumsum(64 - np.bitwise_count(high).astype(np.int64), out=zeros[1:])
    packed = []
    for k in range(0, n if low else 0, 1 << 16):  # whole words at each cut, as 64 divides the step
        part = values[k : k + (1 << 16)]
        flat = ((part[:, None] >> np.arange(low, dtype=U)) & U(1)).astype(bool).reshape(-1)
        packed.append(np.packbits(np.pad(flat, (0, -len(flat) % 64)), bitorder="little").view(U))
    return {"head": np.array([n, low], np.int64), "high": high, "zeros": zeros, "low": np.concatenate([*packed, np.zeros(2, U)])}


class EliasFano:
    """Search over the arrays that ``encode`` made."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.n, self.bits = map(int, arrays["head"])
        self.high, self.zeros, self.low = arrays["high"], arrays["zeros"], arrays["low"]
        self.mask = U((1 << self.bits) - 1)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.bits
        word, shift = bit >> 6, (bit & 63).astype(U)
        return ((self.low[word] >> shift) | ((self.low[word + 1] << (U(63) - shift)) << U(1))) & self.mask

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Position of the k-th zero of the unary part."""
        word = np.searchsorted(self.zeros, k, side="right") - 1
        rest, left, at = ~self.high[word], (k - self.zeros[word]), word << 6
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(rest & U((1 << width) - 1))
            step = (left >= count) * width
            left = left - count * (step > 0)
            rest = rest >> step.astype(U)
            at = at + step
        return at

    def _next_zero(self, at: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Position of the k-th zero, which follows the one at ``at``; mostly in the same machine word."""
        rest = ~self.high[at >> 6] & (~U(1) << (at & 63).astype(U))
        found = (at & ~63) + np.bitwise_count((rest & (~rest + U(1))) - U(1))
        far = np.flatnonzero(rest == 0)
        found[far] = self._zero(k[far])
        return found

    def find(self, values: np.ndarray) -> np.ndarray:
        """Rank of each value, or -1 where it is absent: the successor within its bucket, compared."""
        if not self.n or not len(values):
            return np.full(len(values), -1, np.int64)
        bucket = (values >> U(self.bits)).astype(np.int64)
        wanted = values & self.mask
        before = np.maximum(bucket - 1, 0)
        zero = self._zero(before)
        high = np.where(bucket > 0, self._next_zero(zero, bucket) - bucket, zero)
        lo, hi = np.where(bucket > 0, zero - before, 0), high.copy()
        open_ = np.flatnonzero(lo < hi)
        while len(open_):
            mid = (lo[open_] + hi[open_]) >> 1
            less = self._low(mid) < wanted[open_]
            lo[open_[less]] = mid[less] + 1
            hi[open_[~less]] = mid[~less]
            open_ = open_[lo[open_] < hi[open_]]
        found = np.flatnonzero(lo < high)
        found = found[self._low(lo[found]) == wanted[found]]
        out = np.full(len(values), -1, np.int64)
        out[found] = lo[found]
        return out
