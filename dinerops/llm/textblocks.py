"""Vectorised access to the words of a text column inside Arrow tasks.

Texts reach a task as Arrow batches.  The helpers here look at their UTF-8 bytes as
one NumPy array, so that splitting, hashing and counting words costs a few array
operations for each block of texts instead of a Python step for each word.  Words are
runs of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes; a longer text has its own block.
BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that equal sums of parts become unlikely."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_PLACE = mix(np.arange(1001, 1065, dtype=np.uint64) * np.uint64(_ODD)) | np.uint64(1)
_BASE = 0xD1342543DE82EF95
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for n places."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


class Words(NamedTuple):
    """Where the words of a block lie: byte offsets, and the row each belongs to."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    @property
    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=len(self.offsets) - 1)


def spans(sizes: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to the limit at most, or a single larger row."""
    total = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield start, end
        start = end


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of a string array that hold about `limit` bytes each; null texts become empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    for start, end in spans(pc.binary_length(texts).to_numpy(zero_copy_only=False), limit):
        yield texts.slice(start, end - start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings, and the offsets at which each begins and ends."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or not data.size:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """Find the words of a block of texts; `lower` turns A-Z into a-z first.

    `between` marks the bytes that separate words.
    """
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~between[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[inner] = inside[1:-1][inner]
    ends = inside[1:-1] & ~inside[2:]
    ends[inner - 1] = inside[1:-1][inner - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, "right") - 1)


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; equal ranges have equal hashes anywhere."""
    power, inverse = _power(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of `size` words, in order of rows.

    A text with fewer words, but at least one, gives its whole sequence as one run.
    """
    word, row, count = hashes(found.data, found.start, found.end), found.row, found.per_row
    n = max(0, len(word) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += word[k : k + n] * _PLACE[k]
    whole = row[:n] == row[size - 1 : size - 1 + n]
    total, rows = mix(total[whole]), row[:n][whole]
    few = np.flatnonzero((count > 0) & (count < size))
    if len(few):
        first = np.searchsorted(row, few)
        short = np.isin(row, few)
        place = np.arange(len(row)) - np.repeat(np.searchsorted(row, np.arange(len(count))), count)
        parts = word[short] * _PLACE[place[short]]
        sums = np.add.reduceat(parts, np.concatenate([[0], np.cumsum(count[few])[:-1]])) if len(first) else parts
        total = np.concatenate([total, mix(sums + count[few].astype(np.uint64))])
        rows = np.concatenate([rows, few])
        order = np.argsort(rows, kind="stable")
        total, rows = total[order], rows[order]
    return total, rows


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between each pair of neighbouring offsets; 0 for an empty range."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=total[1:], dtype=kind)
    return total[offsets[1:]] - total[offsets[:-1]]


def tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs (or the sum of its counts)."""
    if not len(keys):
        return keys, np.empty(0, np.int64)
    if counts is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.diff(np.append(first, len(keys)))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


class Tally:
    """Counts keys over many blocks; holds at most about `limit` distinct keys at a time."""

    def __init__(self, limit: int = 1_000_000):
        self.limit, self.parts, self.size = limit, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        self.parts.append(tally(keys, counts))
        self.size += len(self.parts[-1][0])
        if self.size > 2 * self.limit:
            self.parts = [self._joined()]
            self.size = len(self.parts[0][0])

    def _joined(self) -> tuple[np.ndarray, np.ndarray]:
        return tally(*(np.concatenate(x) for x in zip(*self.parts)))

    @property
    def full(self) -> bool:
        return self.size > self.limit and len(self.parts) == 1

    def take(self) -> tuple[np.ndarray, np.ndarray] | None:
        """What has been counted since the last take."""
        found = self._joined() if self.parts else None
        self.parts, self.size = [], 0
        return found
