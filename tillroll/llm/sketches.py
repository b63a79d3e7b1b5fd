"""Fast similarity sketches: fixed-size signatures whose agreement estimates Jaccard similarity.

A sketch has ``bins`` coordinates.  In round i every element of the set is hashed
into one bin with a value that starts with i, and a bin keeps its least value, so
later rounds only matter to bins that are still empty.  Sets larger than about
``bins * ln(bins)`` need one round; small sets need more.  From round ``bins`` on,
round ``bins + j`` places every element in bin j, which fills whatever is left.
Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, and the share of agreeing coordinates is concentrated around it.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.words import U64, mix

EMPTY = np.iinfo(np.uint64).max


def similarity_sketches(elements: np.ndarray, owners: np.ndarray, sets: int, bins: int) -> np.ndarray:
    """One row of ``bins`` coordinates per set.

    ``elements`` are 64-bit hashes grouped by ``owners`` (ascending numbers below
    ``sets``).  The row of a set without elements holds ``EMPTY`` throughout."""
    flat = np.full(sets * bins, EMPTY, dtype=U64)
    for i in range(2 * bins):
        if not len(elements):
            break
        hashed = mix(elements + U64((i + 1) * 0xA0761D6478BD642F % (1 << 64)))
        if i < bins:
            at = (((hashed >> U64(32)) * U64(bins)) >> U64(32)).astype(np.int64)
        else:
            at = np.full(len(elements), i - bins)
        at += owners * bins
        values = (hashed & U64(0xFFFFFFFF)) | U64(i << 32)
        free = flat[at] == EMPTY
        np.minimum.at(flat, at[free], values[free])
        open_sets = (flat.reshape(sets, bins) == EMPTY).any(axis=1)
        still = open_sets[owners]
        if not still.all():
            elements, owners = elements[still], owners[still]
    return flat.reshape(sets, bins)


def band_keys(sketches: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` neighbouring coordinates; the band's number is part of it."""
    sets, bins = sketches.shape
    bands = sketches.reshape(sets, bins // rows, rows)
    total = np.broadcast_to(np.arange(1, bins // rows + 1, dtype=U64), (sets, bins // rows)).copy()
    for k in range(rows):
        total = mix(total * U64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return total
