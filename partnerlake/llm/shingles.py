"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SCAN_BYTES = 500_000
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

# A-Z to lower case; the six ASCII blanks to a space.
LOWER = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, extended when needed."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for i, base in enumerate(self.bases):
                table = np.full(2 * n, base, np.uint64)
                table[0] = 1
                self.tables[i] = np.multiply.accumulate(table)
        return self.tables[0][:n], self.tables[1][:n]


_POWERS = Powers(BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of values; a run ends where the next one starts."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.append(np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1]))
    return mix((np.append(sums[starts[1:]], sums[-1]) - sums[starts]) * down[starts])


def word_hashes(texts: list[str]) -> Iterator[np.ndarray]:
    """Hashes of each text's words, in order. Words are parted by ASCII blanks; A-Z counts as a-z."""
    raw = [text.encode() for text in texts]
    data = np.frombuffer((b" ".join(raw) + b" ").translate(LOWER), np.uint8)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1]))
    inside = np.concatenate([[False], data != 32])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    hashes = mix((sums[stops] - sums[starts]) * down[starts])
    yield from np.split(hashes, np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw])[:-1]))


def shingle_sets(texts: list[str], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of size words. A shorter text is one shingle; one without words has none."""
    group: list[str] = []
    length = 0
    for i, text in enumerate(texts):
        group.append(text)
        length += len(text)
        if length < SCAN_BYTES and i < len(texts) - 1:
            continue
        for words in word_hashes(group):
            width = min(size, len(words))
            n = len(words) - width + 1 if width else 0
            shingles = np.full(n, width, np.uint64)
            for k in range(width):
                shingles = mix(shingles ^ words[k : k + n]) + np.uint64(k)
            yield np.unique(shingles)
        group, length = [], 0


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(large, small)
    at[at == len(large)] = 0
    return int((large[at] == small).sum()) if len(large) else 0
