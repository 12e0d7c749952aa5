"""Words of whole texts as 64-bit hashes, read straight from Arrow's string buffers.

In UTF-8 every character beyond ASCII consists of bytes from 0x80 up, so a word
pattern that keeps or excludes such characters as a whole can be applied byte by
byte, to many texts at once.  Hashes depend on a word's bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 19

#: Bytes of A-Z mapped to a-z, others kept.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def byte_class(excluded: bytes) -> np.ndarray:
    """Which of the 256 bytes belong to words: all but the ``excluded`` ones."""
    inside = np.ones(256, bool)
    inside[list(excluded)] = False
    return inside


@dataclass
class Words:
    """The words of some texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def grams(self, length: int) -> np.ndarray:
        """A hash for each run of ``length`` words, by its first word; runs may cross texts."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for i in range(length):
            total *= STEP
            total += self.hashes[i:i + count]
        return mix(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``x`` over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE9846AF9B1A615D)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xE9846AF9B1A615D)
    return x ^ (x >> np.uint64(28))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of slices of about 512 KB; NULL counts as empty, no text is cut."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """The words of texts that lie one after another in ``data``, A-Z taken as a-z."""
    data = LOWER[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    here = np.append(inside[data], False)
    before = np.concatenate(([False], here[:-1]))
    starts = np.flatnonzero(here & (~before | cut))
    ends = np.flatnonzero(before & (~here | cut))
    size = 1 << max(len(data), 1).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, size)[:len(data)], out=sums[1:])
    # dividing by the power at the word's start makes the hash independent of its place
    inverse = _powers(pow(BASE, -1, 1 << 64), size)
    return Words(mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets))
