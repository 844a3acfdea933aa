"""Words and word windows of a whole Arrow batch as 64-bit hashes.

Tasks that compare texts by words work on arrays of hashes instead of Python
strings: all words of a batch are found and hashed by a few numpy passes, in
blocks, so memory stays bounded for very long texts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 20  # bytes hashed at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = {"up": _powers(_BASE, _BLOCK + 4096), "down": _powers(_INVERSE, _BLOCK + 4096)}


def _grown(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size <= len(_POWERS["up"]):
        return _POWERS["up"], _POWERS["down"]
    return _powers(_BASE, size), _powers(_INVERSE, size)  # one word longer than a block


def text_blocks(texts: pa.Array, max_rows: int = 2000, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """First row and number of rows of the runs in which a task takes ``texts``.

    A run has at most ``max_rows`` texts and ``max_bytes``, or one longer text
    more, so that the arrays built for it stay small beside Spark's own memory. Memory
    of earlier runs goes back to the system, as a worker outlives its tasks.
    """
    if not len(texts):
        return
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size, dtype=np.int64) // max_bytes + np.arange(len(size)) // max_rows
    cuts = np.flatnonzero(np.diff(run, prepend=run[0] - 1, append=run[-1] + 1)).tolist()
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield a, b - a
    pa.default_memory_pool().release_unused()


@dataclass
class Words:
    """The words of a batch of texts, one after the other.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and
    ``ends`` are their places in ``data``, the bytes of all texts.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        i = 0
        while i < len(out):
            first = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.starts, first + _BLOCK - 1)))
            last = self.ends[j - 1]
            if last - first > _BLOCK and j > i + 1:
                j -= 1
                last = self.ends[j - 1]
            up, down = _grown(int(last - first) + 1)
            sums = np.zeros(last - first + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[self.data[first:last]] * up[:last - first], out=sums[1:])
            a, b = self.starts[i:j] - first, self.ends[i:j] - first
            out[i:j] = mix((sums[b] - sums[a]) * down[a])
            i = j
        return out


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of each text; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]  # a text's end also ends its last word
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and each one's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0x100000001B3) + hashes[k:k + n]
    crossing = np.zeros(n + size, dtype=bool)
    for edge in range(1, size):  # runs that begin less than size words before a text's end
        at = bounds[1:] - edge
        crossing[at[(at >= 0) & (at < n)]] = True
    first = np.flatnonzero(~crossing[:n])
    return mix(out[first]), first
