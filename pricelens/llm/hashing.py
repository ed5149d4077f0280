"""Vectorised word hashing over Arrow text columns.

Python tasks of this package read text as Arrow batches and never build one
Python string per word. Words are found on the UTF-8 bytes, and each gets a
64-bit hash from prefix sums of a polynomial, so the cost is a few array
passes per batch whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = [0x20, *range(0x09, 0x0E)]


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A") : ord("Z") + 1] += 32
    space = np.zeros(256, dtype=bool)
    space[_SPACES] = True
    symbol = np.zeros(256, dtype=bool)
    symbol[:128] = [not chr(c).isalnum() for c in range(128)]
    return lower, space, symbol


LOWER, SPACE, SYMBOL = _tables()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for every span, dependent on order, not on position."""
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose text has at most ``max_bytes``, or one row if that is longer."""
    for batch in batches:
        offsets, first = text_bytes(batch.column(batch.schema.get_field_index(column)))[1], 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each row in them, with the end as the last."""
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        width = np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def line_starts(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every line of every row, and the index of each row's first line.

    Lines are what splitting a row at each newline gives, so every row has
    at least one. The last element of both results marks the end.
    """
    breaks = np.flatnonzero(raw == 10)
    before = np.searchsorted(breaks, offsets)
    first = before + np.arange(len(offsets))
    starts = np.empty(len(breaks) + len(offsets), np.int64)
    inner = np.ones(len(starts), bool)
    inner[first] = False
    starts[first] = offsets
    starts[inner] = breaks + 1
    return starts, first


def word_hashes(raw: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the index of the first word of each unit.

    ``bounds`` holds the start of every unit (row or line) and the end;
    words never span units. A-Z count as a-z; ``separator`` says which bytes
    part words.
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    apart = separator[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    before = edge[:-1].copy()
    before[1:] |= apart[:-1]
    after = edge[1:].copy()
    after[:-1] |= apart[1:]
    start = np.flatnonzero(before & ~apart)
    end = np.flatnonzero(after & ~apart) + 1
    return _span_hashes(LOWER[raw].astype(np.uint16) + 1, start, end), np.searchsorted(start, bounds)


def sequence_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per unit over its whole sequence of words."""
    return _span_hashes(words, first[:-1], first[1:])


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Per unit, the sorted distinct hashes of its runs of ``width`` words.

    A unit with fewer words has its whole sequence as the only member; one
    without words has none.
    """
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        runs += words[i : i + len(runs)] * np.uint64(pow(_BASE, 2 * i + 1, 1 << 64))
    runs, whole = mix(runs), sequence_hashes(words, first)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        else:
            yield whole[i : i + 1] if b > a else runs[:0]


def plain_units(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each unit's words with A-Z as a-z and one space between them, as bytes, and the bounds of the units in these."""
    word = ~SYMBOL[raw]
    start = word.copy()
    start[1:] &= ~word[:-1]
    edges = bounds[bounds < len(raw)]
    start[edges] = word[edges]
    starts = np.flatnonzero(start)
    # A unit's first word has no space before it; what stands there may be part of the unit before.
    first = np.searchsorted(starts, bounds[:-1])
    inner = np.ones(len(starts) + 1, bool)
    inner[first] = False
    keep = word.copy()
    keep[starts[inner[:-1]] - 1] = True
    return np.where(word, LOWER[raw], np.uint8(0x20))[keep], np.append(0, np.cumsum(keep))[bounds]


def minhashes(raw: np.ndarray, bounds: np.ndarray, width: int, count: int) -> np.ndarray:
    """``count`` independent MinHashes (rows) of each unit's runs of ``width`` bytes, at most eight.

    Two units agree on a MinHash with the share of runs that they have in
    common. Each unit must have at least one run.
    """
    runs = np.zeros(max(0, len(raw) - width + 1), np.uint64)
    for i in range(width):
        runs |= raw[i : i + len(runs)].astype(np.uint64) << np.uint64(8 * i)
    inside = np.zeros(len(raw) + 1, np.int64)
    inside[bounds[:-1]] += 1
    inside[bounds[1:] - width + 1] -= 1
    inside = np.cumsum(inside)
    hashes = (mix(runs[inside[: len(runs)] > 0]) >> np.uint64(32)).astype(np.uint32)
    sizes = np.diff(bounds) - width + 1
    start, seeds = np.cumsum(sizes) - sizes, mix(np.arange(1, 2 * count + 1, dtype=np.uint64)).astype(np.uint32)
    out = np.empty((count, len(sizes)), np.uint32)
    for i in range(count if len(sizes) else 0):
        out[i] = np.minimum.reduceat((hashes ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint32(1)), start)
    return out
