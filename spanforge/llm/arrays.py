"""Vectorised views of the texts in an Arrow batch: slices, words, hashes and winnowed anchors.

Tasks receive whole texts as Arrow batches. The helpers here work on the bytes
of many texts at once, in slices of a few megabytes, so that memory per task
stays bounded whatever the batch size; one very long text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 21

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


class _PowerTable:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


class RangeHash:
    """64-bit hashes of any ranges of a sequence, from one pass of prefix sums."""

    def __init__(self, values: np.ndarray):
        up, self._down = _TABLE.get(len(values) + 1)
        self._prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=self._prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._prefix[ends] - self._prefix[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` values, by its start."""
        n = max(0, len(self._prefix) - length)
        return mix((self._prefix[length:] - self._prefix[:n]) * self._down[:n] + np.uint64(length))


#: Longer byte ranges are hashed one by one. :class:`RangeHash` is a sum, and
#: different texts with equal sums can be written down from some hundred values on.
SUMMED = 32
#: Bytes whose prefix sums are held at once; they take 50 times this memory.
SUMS_AT_ONCE = 1 << 18


def content_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges in ascending order: equal bytes have equal hashes, wherever they stand."""
    out = np.zeros(len(starts), np.uint64)
    borders = np.searchsorted(starts, np.arange(0, len(data) + SUMS_AT_ONCE, SUMS_AT_ONCE)).tolist()
    for at, (a, b) in enumerate(zip(borders, borders[1:])):
        if a < b:
            first = at * SUMS_AT_ONCE
            part = data[first : first + SUMS_AT_ONCE + SUMMED]
            out[a:b] = RangeHash(part).of(starts[a:b] - first, np.minimum(ends[a:b] - first, len(part)))
    long = np.flatnonzero(ends - starts > SUMMED)
    view = memoryview(np.ascontiguousarray(data))
    out[long] = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist())), np.uint64, len(long))
    return out


@dataclass
class TextSlice:
    """Some texts of a batch: rows ``first`` to ``last``, their bytes end to end, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()) if column.null_count == 0 else column.fill_null("").cast(pa.large_binary())
    n = len(column)
    if not n:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield TextSlice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice: byte ranges, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(part: TextSlice, separators: np.ndarray = _IS_SPACE) -> Words:
    """Maximal runs of bytes that are no separators (by default ASCII white space), never across two texts."""
    n = len(part.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[part.data]
    edge = np.zeros(n + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


@dataclass
class Anchors:
    """Winnowed anchors. Anchor ``i`` stands at ``position[i]`` and was chosen by
    the ``count[i]`` consecutive windows that start at ``window[i]``."""

    value: np.ndarray
    position: np.ndarray
    window: np.ndarray
    count: np.ndarray


def winnow(values: np.ndarray, bounds: np.ndarray, seed: int, length: int) -> Anchors:
    """Choose one anchor for every window of ``length`` items.

    ``values`` holds the sequence end to end and ``bounds`` the borders of its
    texts. Each window picks its smallest seed hash (the leftmost of equal
    ones), a seed being ``seed`` consecutive items. The choice depends on the
    content of the window alone, so equal windows always share an anchor, at
    the same place.
    """
    none = np.zeros(0, np.int64)
    n_windows = len(values) - length + 1
    if n_windows <= 0:
        return Anchors(np.zeros(0, np.uint64), none, none, none)
    seeds = RangeHash(values).windows(seed)
    bits = np.uint64(int(len(seeds)).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    best = (seeds & ~low) | np.arange(len(seeds), dtype=np.uint64)
    span, size = length - seed + 1, 1
    while size * 2 <= span:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < span:
        best = np.minimum(best[: len(best) - (span - size)], best[span - size :])
    whole = np.zeros(len(values) + 1, np.int32)
    lengths = np.diff(bounds)
    has = lengths >= length
    whole[bounds[:-1][has]] += 1
    np.subtract.at(whole, bounds[1:][has] - length + 1, 1)
    starts = np.flatnonzero(np.cumsum(whole[:n_windows]) > 0)
    if not len(starts):
        return Anchors(np.zeros(0, np.uint64), none, none, none)
    chosen = (best[starts] & low).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(chosen) != 0) | (np.diff(starts) != 1)
    at = np.flatnonzero(new)
    return Anchors(seeds[chosen[at]], chosen[at], starts[at], np.diff(np.append(at, len(starts))))
