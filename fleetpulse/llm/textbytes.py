"""Whole Arrow batches of texts as flat byte arrays, so that words and fingerprints of many
documents are computed at once instead of text by text.

Words are maximal runs of bytes other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19  # a worker needs some 100 bytes for each
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Chunk(NamedTuple):
    """Texts ``first`` to ``first + n - 1`` of a batch; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    n: int
    data: np.ndarray
    bounds: np.ndarray


def text_chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The UTF-8 bytes of a string column in runs of about ``most`` bytes; a longer text is a
    run of its own. A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, at, data = texts.buffers()
    bounds = np.frombuffer(at, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, side="right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, last - first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
        x = np.full(n + 1, base, dtype=np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(12, int(len(data)).bit_length())
        self._power, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._power[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """The words of a chunk: byte spans, the text each is in, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray  # one more entry than texts


def words_of(chunk: Chunk) -> Words:
    inside = ~IS_SPACE[chunk.data]
    n = len(inside)
    edge = np.zeros(n + 1, dtype=bool)  # a text begins here
    edge[chunk.bounds] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (edge[:n] | ~before))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    first = np.searchsorted(start, chunk.bounds)
    return Words(start, end, np.repeat(np.arange(chunk.n), np.diff(first)), first)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the entries ``first[i]`` to ``first[i + 1] - 1``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]
