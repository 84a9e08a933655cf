"""Words of whole Arrow batches, found and hashed with numpy.

The operators on texts work on word hashes. A batch of texts arrives from
Spark as one run of UTF-8 bytes with offsets; words are maximal runs of bytes
outside a set of separators, and never cross from one text into the next. All
separators used here are ASCII, so bytes and characters agree on the borders.

A word's hash is a 64-bit polynomial over its bytes, mixed at the end. Two
different words share a hash with a chance of about 5e-20 per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 19  # bytes hashed at a time; working arrays stay near the CPU cache
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Separators: the space and the control characters tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Separators: every ASCII character but digits and lower-case letters.
NON_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def small_batches(batches: Iterable[pa.RecordBatch], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes, or of one row where a row is longer."""
    for batch in batches:
        parts = max(1, min(batch.num_rows, -(-batch.nbytes // most)))
        size = max(1, -(-batch.num_rows // parts))
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and their offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    found = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[found[0] : found[-1]], found - found[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit sways every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def unmix(x: np.ndarray) -> np.ndarray:
    """What :func:`mix` made ``x`` from."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x *= np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x ^= (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x *= np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    x ^= (x >> np.uint64(30)) ^ (x >> np.uint64(60))
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base & _MASK, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``data[start:end]`` for each pair; the spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    values, at = _byte_values(), 0
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(ends, low + _BLOCK, "right")), at + 1)
        size = int(ends[to - 1] - low)
        powers, inverse = _powers(max(_BLOCK, 1 << (size - 1).bit_length()) + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low : low + size]] * powers[:size], out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        at = to
    return out


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def find_words(texts: pa.Array | pa.ChunkedArray, separators: bytes, lower: bool = False) -> Words:
    """The words of each text: maximal runs of bytes that are no separators."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    flags = inside[data]
    # A word starts at a word byte that follows a separator or opens a text,
    # and ends before a separator or with its text.
    first, last = flags.copy(), np.zeros(len(flags) + 1, bool)
    first[1:] &= ~flags[:-1]
    last[1:-1] = flags[:-1] & ~flags[1:]
    opened, closed = offsets[offsets < len(flags)], offsets[offsets > 0]
    first[opened[flags[opened]]] = True
    last[closed[flags[closed - 1]]] = True
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last)
    bounds = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, bounds, span_hashes(data, starts, ends))


def shingle_hashes(words: Words, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each ``size`` consecutive words, by the position of the first.

    Only positions whose ``size`` words lie in one text mean anything; see
    :func:`whole_shingles`. Another ``seed`` gives an independent hash.
    """
    values = mix(words.hashes + np.uint64(seed)) if seed else words.hashes
    out = np.empty(len(values), np.uint64)
    powers, inverse = _powers(_BLOCK + 1)
    step = _BLOCK - size
    for at in range(0, len(values), step):
        part = values[at : at + step + size]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        first = np.arange(min(step, len(values) - at))
        stop = np.minimum(first + size, len(part))
        out[at : at + len(first)] = mix((sums[stop] - sums[first]) * inverse[first] + np.uint64(size))
    return out


def whole_shingles(words: Words, size: int) -> np.ndarray:
    """For each word, whether it and the next ``size - 1`` lie in one text."""
    ends = np.repeat(words.bounds[1:], words.counts)
    return np.arange(len(words.hashes)) + size <= ends


class HashSet:
    """A set of 64-bit hashes; a bit field answers for most hashes that aren't in it."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.keys = np.unique(np.asarray(hashes, np.uint64))
        self._mask = np.uint64((1 << max(12, (16 * len(self.keys)).bit_length())) - 1)
        self._bits = np.zeros(int(self._mask) + 1, bool)
        self._bits[(self.keys & self._mask).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are in the set, and their places in ``keys``."""
        near = np.flatnonzero(self._bits[(hashes & self._mask).astype(np.int64)])
        if not near.size:
            return near, near
        at = np.minimum(np.searchsorted(self.keys, hashes[near]), len(self.keys) - 1)
        hit = self.keys[at] == hashes[near]
        return near[hit], at[hit]
