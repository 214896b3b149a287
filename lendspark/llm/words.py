"""Words of a batch of texts as 64-bit hashes, computed over whole byte buffers.

A word is a longest run of characters other than space and the control
characters 0x09-0x0D; only the letters A-Z are lower-cased.  A word is known by
the hash of its bytes: among a billion distinct words, two share a hash with a
chance of about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_BYTE_VALUES = mix((_LOWERED.astype(np.uint64) + np.uint64(1)) * _BASE)


def _raised(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)]))
                 for b in (_BASE, _INVERSE))


_kept_powers = lru_cache(1)(_raised)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers; those for a single very long word are not kept."""
    size = 1 << max(10, (n - 1).bit_length())
    return _kept_powers(size) if size <= 2 * SLICE_BYTES else _raised(n)


def text_slices(batch: pa.RecordBatch, column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows of about `max_bytes` of text: rows, text bytes, byte offsets.

    A null text counts as empty.  A single longer text forms a run of its own.
    """
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield (batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
               offsets[start:stop + 1] - offsets[start])
        start = stop


def _next_space(data: np.ndarray, start: int) -> int:
    """The place of the first space at or after `start`, or the end."""
    while start < len(data):
        spaces = np.flatnonzero(_IS_SPACE[data[start:start + SLICE_BYTES]])
        if len(spaces):
            return start + int(spaces[0])
        start += SLICE_BYTES
    return len(data)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (with the end).

    One text longer than a slice is read in parts that end at a space.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    if len(offsets) == 2 and len(data) > SLICE_BYTES:
        parts, start = [], 0
        while start < len(data):
            stop = _next_space(data, min(start + SLICE_BYTES // 4, len(data)))
            parts.append(_hashes(data[start:stop], np.array([0, stop - start]))[0])
            start = stop
        words = np.concatenate(parts)
        return words, np.array([0, len(words)])
    return _hashes(data, offsets)


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _powers(len(data))
    sums = np.cumsum(_BYTE_VALUES[data] * up[:len(data)])
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    return mix((sums[last] - before) * down[first]), np.searchsorted(first, offsets)
