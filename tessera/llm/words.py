"""Words of an Arrow text column as 63-bit hashes, without a Python object per word.

A text column arrives as one byte buffer plus row offsets.  Word bounds come
from a lookup table over the bytes, and a word's hash is a difference of
prefix sums of a polynomial, so the cost is a few array operations per byte.
UTF-8 keeps ASCII bytes out of other characters, which makes byte tables safe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

U = np.uint64
BLANKS = b" \t\n\x0b\x0c\r"  # what separates words: \x20 and \x09-\x0D
BASE = 0x9E3779B97F4A7C15
END = 0x5851F42D4C957F2D  # hash that stands for the end of a text


def held_out(key: Column, folds: int) -> Column:
    """True for the rows kept out of training: CRC-32 of the key's text, modulo ``folds``, is 0 (a null key counts as '')."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds == 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a bijection."""
    x = x.astype(U, copy=True)
    x ^= x >> U(30)
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


def byte_table(members: bytes) -> np.ndarray:
    """Boolean table over the 256 byte values."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def text_chunks(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (first row, bytes, row bounds within them).

    Every row is whole; a longer text makes a longer run. Null counts as ''.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, at, data = column.buffers()
    if not len(column):
        return
    bounds = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_bounds(data: np.ndarray, rows: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row and the total) of the runs of bytes outside ``separator``; rows never share a word."""
    inside = ~separator[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[rows] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[rows] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, rows)


class ByteHasher:
    """Hashes of byte ranges; ``fold_case`` makes A-Z equal to a-z."""

    def __init__(self, fold_case: bool = False):
        self.table = mix(np.arange(1, 257, dtype=U) * U(BASE))
        if fold_case:
            self.table[65:91] = self.table[97:123]
        self.power = self.inverse = np.ones(1, U)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.power) <= len(data):
            steps = np.full(len(data) + 1, BASE, U)
            steps[0] = 1
            self.power = np.cumprod(steps, dtype=U)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self.inverse = np.cumprod(steps, dtype=U)
        total = np.zeros(len(data) + 1, U)
        np.cumsum(self.table[data] * self.power[: len(data)], dtype=U, out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverse[starts]) >> U(1)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words (63 bits)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, U)
    out = words[:n].copy()
    for k in range(1, size):
        out = mix(out + U(k)) + words[k : k + n]
    return mix(out) >> U(1)


def as_text(values: pa.RecordBatch, name: str = "text") -> pa.Array:
    """The named text column of a record batch."""
    return values.column(values.schema.get_field_index(name))


def extended(schema: T.StructType, more: str) -> T.StructType:
    """The columns of ``schema`` but ``text``, and those that ``more`` declares."""
    return T.StructType([f for f in schema if f.name != "text"] + T.StructType.fromDDL(more).fields)
