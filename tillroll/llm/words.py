"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the space and the controls tab to carriage
return; A-Z count as a-z.  Everything works on the UTF-8 bytes of an Arrow text
column, so a batch costs a few array passes and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SPACE_OR_SIGN = _SPACE.copy()
_SPACE_OR_SIGN[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# A random 64-bit value per byte, and an odd base with its inverse modulo 2^64.
_VALUES = np.random.RandomState(20_011).randint(0, 1 << 63, 256, dtype=np.int64).astype(U64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i < n, kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES), base, dtype=U64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= 2 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, every other byte as it is."""
    return _LOWER[data]


@dataclass
class Words:
    """The words of several texts, one after another.

    ``bounds[i]:bounds[i + 1]`` are those of text ``i``; ``starts`` and ``ends``
    are byte positions in ``data``, where text ``i`` begins at ``text_starts[i]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each; a longer text has one to itself."""
    _, offsets = _buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def words_of(texts: pa.Array, split_at_signs: bool = False, breaks: np.ndarray | None = None) -> Words:
    """``split_at_signs``: ASCII punctuation parts words too and belongs to none.
    ``breaks``: a flag per byte value, set for those that part words instead."""
    data, offsets = _buffers(texts)
    n = len(data)
    if breaks is None:
        breaks = _SPACE_OR_SIGN if split_at_signs else _SPACE
    inside = ~breaks[data]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    begins = offsets[:-1]
    before[begins[begins < n]] = False
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[begins[(begins > 0) & (begins <= n)] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    sums = np.zeros(n + 1, dtype=U64)
    np.cumsum(_VALUES[data] * _powers(_BASE, n), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), n)
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(U64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, begins)


def windows(hashes: np.ndarray, offsets: tuple[int, ...], seed: int = 0) -> np.ndarray:
    """A hash per position of the words at ``position + offset`` for each offset, in order.

    The last ``offsets[-1]`` positions have no full window and are left out."""
    n = len(hashes) - offsets[-1]
    if n <= 0:
        return np.zeros(0, dtype=U64)
    total = np.full(n, (seed * 0xD6E8FEB86659FD93 + 1) % (1 << 64), dtype=U64)
    for k, step in enumerate(offsets):
        total += hashes[step : step + n] * U64(pow(_BASE, k + 2, 1 << 64))
    return mix(total)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of every text: their hashes, sorted within
    a text, and the text each belongs to.  A text with fewer words has its whole
    sequence as its only shingle; one without words has none."""
    counts = words.counts
    full = np.maximum(counts - size + 1, 0)
    owner = np.repeat(np.arange(len(counts)), full)
    place = np.arange(len(owner)) + np.repeat(words.bounds[:-1] - (np.cumsum(full) - full), full)
    found = windows(words.hashes, tuple(range(size)))[place]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = np.array(
            [
                int(windows(words.hashes[words.bounds[i] : words.bounds[i + 1]], tuple(range(counts[i])), int(counts[i]))[0])
                for i in short
            ],
            dtype=U64,
        )
        found, owner = np.concatenate([found, total]), np.concatenate([owner, short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], owner[new]
