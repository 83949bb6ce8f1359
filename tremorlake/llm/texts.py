"""Whole texts as flat byte arrays, so one numpy call handles many documents.

Spark hands a task its texts as Arrow arrays.  These helpers view them as one UTF-8
buffer with document offsets and find words, spans and hashes in it.  Work is cut into
chunks of whole documents, which bounds the memory of a task; a single text larger than
a chunk is a chunk of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class Texts(NamedTuple):
    """``data[offsets[i]:offsets[i + 1]]`` are the UTF-8 bytes of document ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Word ``k`` is ``data[starts[k]:ends[k]]`` and belongs to document ``doc[k]``."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each document's first word, and the total at the end


def utf8(column: pa.Array) -> Texts:
    """The texts of an Arrow string array; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets - offsets[0])


def chunks(column: pa.Array, max_rows: int = 1 << 14, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Row ranges of at most ``max_rows`` and about ``max_bytes`` of text, at least one row long."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + max_bytes, "right"))
        stop = max(start + 1, min(stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def by_chunk(column: pa.Array, score: Callable[[Texts], tuple[np.ndarray, ...]], width: int,
             max_rows: int = 1 << 14) -> list[np.ndarray]:
    """``score`` applied chunk by chunk; its ``width`` per-document arrays joined."""
    parts = [score(utf8(column[rows])) for rows in chunks(column, max_rows)]
    return [np.concatenate([part[k] for part in parts]) if parts else np.zeros(0) for k in range(width)]


def find_words(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are not separators, never across documents."""
    gap = separators[texts.data]
    n = len(gap)
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before[edges], after[edges - 1] = True, True
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    first = np.searchsorted(starts, texts.offsets)
    return Words(starts, ends, np.repeat(np.arange(texts.count), np.diff(first)), first)


def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions of each document are marked."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    filled = np.diff(offsets) > 0
    if filled.any():
        counts[filled] = np.add.reduceat(mask, offsets[:-1][filled], dtype=np.int64)
    return counts


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]  # of the base and its inverse, grown on demand


def _powers_upto(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            _powers[k] = np.full(size + size // 4, base, np.uint64)
            _powers[k][0] = 1
            np.cumprod(_powers[k], out=_powers[k])
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    up, down = _powers_upto(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=prefix[1:])
    return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring values."""
    count = max(len(values) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + values[k:k + count]
    return mix(total)
