"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Each word gets a 64-bit hash of its bytes, so later
steps work on integers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are turned into arrays at a time; one longer text is
#: still taken whole.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into (first row, bytes, row offsets) slices of
    about ``SLICE_BYTES``; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = (np.frombuffer(data, np.uint8) if data is not None and data.size
            else np.zeros(0, np.uint8))
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def word_spans(data: np.ndarray, at: np.ndarray,
               between: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """Start, end and text number of every word; words never cross texts.
    ``between`` tells for each byte value whether it separates words."""
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return start, end, np.searchsorted(at, start, "right") - 1


def span_hashes(data: np.ndarray, start: np.ndarray,
                end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every span."""
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)],
              out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start]
               + (end - start).astype(np.uint64))


def spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans ``data[start:end]``, in rising order, as binary values."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[start] += 1
    edges[end] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    ends = np.concatenate(([0], np.cumsum(end - start)))
    return pa.Array.from_buffers(
        pa.large_binary(), len(start),
        [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])])
