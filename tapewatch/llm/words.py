"""Word and character hashes of whole Arrow text columns, computed with numpy.

Texts stay UTF-8 bytes: a word is a maximal run of bytes that a 256-entry table
marks as word bytes, and its hash depends only on its bytes. Columns are worked
through in slices of a few megabytes, so memory does not grow with the batch; a
single longer text is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def _table(excluded: list[tuple[int, int]]) -> np.ndarray:
    keep = np.ones(256, dtype=bool)
    for low, high in excluded:
        keep[low : high + 1] = False
    return keep


#: Words are runs of anything but ASCII white space.
SPACED = _table([(0x20, 0x20), (0x09, 0x0D)])
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = _table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

IDENTITY = np.arange(256, dtype=np.uint8)
LOWER = np.where((IDENTITY >= 65) & (IDENTITY <= 90), IDENTITY + 32, IDENTITY).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    out = []
    for factor in (BASE, inverse):
        p = np.full(n, factor, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Ranges:
    """Hashes of any byte ranges of ``data``, from one running polynomial sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(21, int(len(data)).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a text column as (index of the first text, bytes, n + 1 offsets); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield first, data[part[0] : part[-1]], part - part[0]
        first = last


class Words(NamedTuple):
    """The words of a slice: ``first[d]`` to ``first[d + 1]`` are those of its text d."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray) -> Words:
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(offsets), dtype=np.int64), none, none, none.astype(np.uint64))
    inside = keep[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(np.searchsorted(starts, offsets), starts, ends, Ranges(data).hashes(starts, ends))


def grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n words from each word on, and whether they lie within one text."""
    total = len(found.hashes)
    size = max(total - n + 1, 0)
    h = np.zeros(size, dtype=np.uint64)
    factor = int(BASE)
    for k in range(n):
        factor = factor * 0xD1342543DE82EF95 % (1 << 64) | 1
        h += found.hashes[k : k + size] * np.uint64(factor)
    whole = np.ones(size, dtype=bool)
    for end in found.first[1:-1]:
        whole[max(end - n + 1, 0) : end] = False
    return mix(h), whole


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's BIGINT."""
    return x.view(np.int64)
