"""Simple-8b: unsigned integers packed into 64-bit words.

A word's top four bits select how many values share its other 60 bits. Small
ids pack densely; a value too wide for the shared layouts escapes to a word of
its own.
"""

from __future__ import annotations

import numpy as np

# Values in a word, and bits of each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def pack(values: np.ndarray) -> np.ndarray:
    """values (below 2**60) as words."""
    n = len(values)
    values = np.append(values.astype(np.uint64), np.zeros(60, np.uint64))  # the last word is filled up with zeros
    least = np.searchsorted(np.uint64(1) << BITS.astype(np.uint64), values, "right").astype(np.int8)  # selector wide enough
    selector = np.full(n, len(COUNTS) - 1)
    for s in range(len(COUNTS) - 2, -1, -1):
        wide = np.append(np.int32(0), np.cumsum(least > s, dtype=np.int32))
        fits = wide[COUNTS[s] : COUNTS[s] + n] == wide[:n]
        if not fits.any():
            break  # neither do narrower layouts
        selector[fits] = s
    steps, starts, i = COUNTS[selector].tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    at = np.array(starts, np.int64)
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            words[rows] |= values[at[rows] + k] << np.uint64(k * BITS[s])
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first n values of words."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[chosen]
    first = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            values[first[rows] + k] = words[rows] >> np.uint64(k * BITS[s]) & mask
    return values[:n]
