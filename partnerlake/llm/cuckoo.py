"""Cuckoo filters: compact sets of 64-bit keys from which keys can be removed again."""

from __future__ import annotations

import numpy as np

BUCKET = 4
# Rounds of moving entries after which a filter counts as full; half full ones need a few dozen.
MOVES = 5000


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each fingerprint has two possible buckets.

    contains never misses a key that was added, and rarely reports one that was
    not. Remove only keys that were added. Keys should be hashes.
    """

    def __init__(self, buckets: int):
        """An empty filter; buckets is a power of two. Keep it at most three quarters full."""
        self.slots = np.zeros((buckets, BUCKET), np.uint16)

    @classmethod
    def from_bytes(cls, content: bytes) -> CuckooFilter:
        """A stored filter (see to_bytes)."""
        found = cls(0)
        found.slots = np.frombuffer(content, "<u2").reshape(-1, BUCKET).copy()
        return found

    def to_bytes(self) -> bytes:
        return self.slots.astype("<u2").tobytes()

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The second bucket of each fingerprint, and from there the first one again."""
        jump = (marks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)
        return bucket ^ (jump & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and first bucket of each key."""
        marks = np.maximum(keys & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return marks, ((keys >> np.uint64(16)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been added."""
        marks, bucket = self._places(keys)
        both = (self.slots[bucket] == marks[:, None]) | (self.slots[self._other(bucket, marks)] == marks[:, None])
        return both.any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not in the filter."""
        marks, bucket = self._places(keys)
        for move in range(MOVES):
            if not len(marks):
                return
            _, turn = np.unique(bucket, return_index=True)  # one entry for each bucket at a time
            at, new = bucket[turn], marks[turn]
            free = self.slots[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), move % BUCKET)
            moved = self.slots[at, slot]
            self.slots[at, slot] = new
            out = moved != 0
            wait = np.ones(len(marks), bool)
            wait[turn] = False
            bucket = np.concatenate([bucket[wait], self._other(at[out], moved[out])])
            marks = np.concatenate([marks[wait], moved[out]])
        raise ValueError("the cuckoo filter is full")

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added."""
        marks, first = self._places(keys)
        second = self._other(first, marks)
        for mark, *buckets in zip(marks, first.tolist(), second.tolist()):
            for bucket in buckets:
                if len(held := np.flatnonzero(self.slots[bucket] == mark)):
                    self.slots[bucket, held[0]] = 0
                    break
