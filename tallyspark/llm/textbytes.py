"""Vectorised hashing of words and word runs over Arrow columns of UTF-8 bytes.

Python workers receive whole texts in Arrow batches. These helpers work on the
column's byte buffer with numpy, a slice of documents at a time, so memory
follows the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD1342543DE82EF95)
_BASE_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that near values land far apart."""
    out = values ^ (values >> np.uint64(30))
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


def seeds(count: int, start: int = 1) -> np.ndarray:
    """``count`` odd 64-bit multipliers, the same in every process."""
    return mix(np.arange(start, start + count, dtype=np.uint64) * _MIX) | np.uint64(1)


_BYTE_VALUES = seeds(256, 1000)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, length: int) -> np.ndarray:
    """``base ** 0 .. base ** (length - 1)`` modulo 2**64; the table grows to the longest text seen."""
    table = _powers.get(int(base))
    if table is None or table.size < length:
        factors = np.full(max(length, 2 * SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(factors)
    return table[:length]


def text_bytes(column: Column | str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, data)`` of a binary column without nulls."""
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return offsets.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: ``(first, last, data, offsets)`` with offsets from 0."""
    if not len(column):
        return
    offsets, data = buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of a slice of texts, with running sums from which any part of a word is hashed."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
        inside = ~separators[data]
        edges = offsets[(offsets > 0) & (offsets < data.size)]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[edges] = inside[edges]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        closes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)  # of each text, and the end
        self._sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(_LOWER_VALUES[data] * _power(_BASE, data.size), out=self._sums[1:])
        self._scale = _power(_BASE_INVERSE, data.size + 1)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """A hash of each word, A-Z lower-cased; with ``length``, of its first bytes (0 for shorter words)."""
        ends = self.ends if length is None else np.minimum(self.starts + length, self.ends)
        out = mix((self._sums[ends] - self._sums[self.starts]) * self._scale[self.starts] + np.uint64(length or 0))
        if length is not None:
            out[self.ends - self.starts < length] = 0
        return out


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words of each text, sorted: ``(values, offsets)``.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    texts = first.size - 1
    runs = words[: max(0, words.size - size + 1)].copy()
    for k in range(1, size):
        runs = mix(runs * _MIX + words[k : words.size - size + 1 + k])
    out, counts = [], np.zeros(texts, np.int64)
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        if b - a >= size:
            own = np.sort(runs[a : b - size + 1])
            fresh = np.empty(own.size, bool)
            fresh[0] = True
            np.not_equal(own[1:], own[:-1], out=fresh[1:])
            own = own[fresh]
        elif b > a:
            own = words[a : a + 1].copy()
            for k in range(a + 1, b):
                own = mix(own * _MIX + words[k : k + 1])
            own = mix(own + np.uint64(b - a))
        else:
            continue
        out.append(own)
        counts[i] = own.size
    offsets = np.concatenate([[0], np.cumsum(counts)])
    return (np.concatenate(out) if out else np.empty(0, np.uint64)), offsets
