"""Texts as arrays of UTF-8 bytes, for numpy work over many documents at once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

# Bytes worked on at once.  A longer text makes a block of its own; texts are never cut.
BLOCK = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# A-Z to a-z; all else, bytes of other letters included, as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# The base of the polynomial hash (odd, so it has an inverse) and random values of the bytes.
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows: first row, row after the last, their bytes, and where each text starts.

    The starts have one entry more than there are rows.  Null texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def by_block(make: Callable[[], Callable], schema: pa.Schema, text: str = "text") -> Callable:
    """A function for ``mapInArrow`` from one that works on blocks.

    ``make`` runs once per task and returns ``f(rows, data, starts)``, which gets a block with
    its other columns and returns the output columns as a list of arrays.  If ``f`` has a
    method ``finish``, it gives the last rows, after all blocks of the task.
    """
    def table(columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [x if isinstance(x, pa.Array) else pa.array(x, t.type) for x, t in zip(columns, schema, strict=True)],
            schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = make()
        for batch in batches:
            rows = batch.drop_columns([text])
            for first, last, data, starts in blocks(batch.column(text)):
                yield table(f(rows.slice(first, last - first), data, starts))
        if hasattr(f, "finish"):
            yield table(f.finish())
        # The worker waits for its next task without what this one needed.
        pa.default_memory_pool().release_unused()
    return run


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2^64."""
    room = BLOCK + 1
    if size <= room:
        up, down = _powers(room)
        return up[:size], down[:size]
    return _powers.__wrapped__(size)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a difference in any bit over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted, each value once.  Unlike ``np.unique``, which builds a hash table, it only sorts."""
    x = np.sort(x)
    new = np.ones(len(x), bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def merged(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """The positions in either array, in order; none is above ``most``."""
    held = np.zeros(most + 1, bool)
    held[a] = held[b] = True
    return np.flatnonzero(held)


class PrefixHash:
    """Polynomial hashes of any stretch of some bytes, each in constant time."""

    def __init__(self, data: np.ndarray):
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]


def word_bounds(data: np.ndarray, starts: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word between white space, and the first word of each text.

    The last has one entry more than there are texts.  ``between`` tells for every byte value
    whether it parts words.
    """
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = between[data]
    first = ~gap[1:-1] & gap[:-2]
    last = ~gap[1:-1] & gap[2:]
    inner = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(data))]
    first[inner] = ~gap[inner + 1]
    last[inner - 1] = ~gap[inner]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    return mixed(PrefixHash(data)(begin, end))
