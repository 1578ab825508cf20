"""Words and shingles of whole texts as arrays of 64-bit hashes.

Texts stay in Arrow's contiguous buffers and are hashed with array operations,
a slice of documents at a time, so memory follows the slice and not the batch.
Words of document ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier, so that it has an inverse modulo 2**64.
MULTIPLIER = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20
SPACES = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``limit`` bytes with the index of the first one."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def terminated(texts: pa.Array, end: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, each text followed by ``end``, and where each text starts."""
    kind = pa.large_binary()
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), "").cast(kind),
                                         pa.scalar(b"", kind), pa.scalar(end, kind))
    _, offsets, data = joined.buffers()
    starts = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[:starts[-1]], starts


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, MULTIPLIER, np.uint64), np.full(n, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=8)
def _symbols(separators: bytes) -> np.ndarray:
    """A random value per byte: 0 for separators, equal for both cases of A-Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def word_hashes(texts: pa.Array, separators: bytes = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ``separators``, case-folded for A-Z, and their bounds."""
    return placed_words(texts, separators)[:2]


def placed_words(texts: pa.Array, separators: bytes) -> tuple[np.ndarray, ...]:
    """As ``word_hashes``, with where each word starts and ends in the slice's bytes.

    Null has no words. A word's hash is a difference of two prefix sums, so its
    cost does not depend on its length.
    """
    data, starts = terminated(texts, separators[:1])
    values = _symbols(separators)[data]
    inside = np.concatenate(([False], values != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    return run_hashes(values, first, last), np.searchsorted(first, starts), first, last


def run_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of ``values[first:last]`` for each pair of places."""
    up, down = _powers(1 << max(20, int(len(values)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])))
    return mix((sums[last] - sums[first]) * down[first])


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``size`` words of each text, and their bounds.

    A text of fewer words, but not none, has its whole sequence as its one shingle.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(len(hashes), np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    left = np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    short = np.repeat(counts < size, counts)
    for i in range(size):
        word = padded[i:i + len(hashes)]
        rolled = mix(rolled * np.uint64(MULTIPLIER) + np.where(left > i, word, 0) if short.any()
                     else rolled * np.uint64(MULTIPLIER) + word)
    keep = (left >= size) | (short & (left == counts[owner]))
    rolled, owner = rolled[keep], owner[keep]
    again = pd.Series(mix(rolled + owner.astype(np.uint64) * np.uint64(MULTIPLIER))).duplicated()
    rolled, owner = rolled[~again.to_numpy()], owner[~again.to_numpy()]
    return rolled, np.searchsorted(owner, np.arange(len(counts) + 1))
