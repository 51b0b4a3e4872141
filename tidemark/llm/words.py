"""Word hashes of whole Arrow string columns, computed a quarter of a megabyte at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; a longer text is a block of its own.
#: Hashing takes about 40 times as much memory, in every Python worker.
BLOCK_BYTES = 1 << 18
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random number per byte, the same for A-Z as for a-z."""
    values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = np.full((2, n), 1, dtype=np.uint64)
    both[0, 1:], both[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
    return tuple(np.multiply.accumulate(both, axis=1))


@lru_cache(maxsize=1)
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    """The powers for a whole block, which are kept; those for a longer text are not."""
    return _powers(BLOCK_BYTES)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a string column: first row, bytes, and where each row begins (and the last ends)."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1)
        yield at, data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and the number of words before each offset."""
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[:-1] = _SPACE[data]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[offsets] = True
    inside = ~gap[:-1]
    before = np.ones(len(data), dtype=bool)
    before[1:] = gap[:-2]
    first = np.flatnonzero(inside & (before | begins[:-1]))
    end = np.flatnonzero(inside & (gap[1:] | begins[1:])) + 1
    return first, end, np.searchsorted(first, offsets)


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, ignoring the case of A-Z."""
    powers, inverses = _block_powers() if len(data) <= BLOCK_BYTES else _powers(len(data))
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * powers[: len(data)], out=running[1:])
    return mix64((running[end] - running[first]) * inverses[first])
