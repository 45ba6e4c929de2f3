"""A cuckoo filter: a small set of fingerprints that allows deletion."""

from __future__ import annotations

import numpy as np

from revgov.llm.text import mix

#: Fingerprints in a bucket, and moves before the filter counts as full.
SLOTS, MOVES = 4, 500


class CuckooFilter:
    """Tells whether a 128-bit key may have been inserted.

    It never denies a key that it holds. Keys are rows of two 64-bit values.
    Each has a 16-bit fingerprint in one of two buckets; either bucket follows
    from the other and the fingerprint, so fingerprints can move.
    """

    def __init__(self, table: np.ndarray) -> None:
        self._table = table  # buckets by slots; 0 is a free slot

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of ``keys``, about half full."""
        buckets = 1 << max(2, int(2 * len(keys) // SLOTS).bit_length())
        while not (found := cls(np.zeros((buckets, SLOTS), np.uint16))).insert(keys):
            buckets *= 2
        return found

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (keys[:, 0] % np.uint64(len(self._table))).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        step = mix(np.asarray(mark, np.uint64).reshape(-1)) % np.uint64(len(self._table))
        return bucket ^ step.astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return (self._table[first] == marks[:, None]).any(axis=1) | (self._table[second] == marks[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if they don't all fit, and the filter is then of no use."""
        marks, first, second = self._places(keys)
        left = np.arange(len(keys))
        for bucket in (first, second):
            for slot in range(SLOTS):  # one key at a time for each bucket
                free = left[self._table[bucket[left], slot] == 0]
                _, k = np.unique(bucket[free], return_index=True)
                self._table[bucket[free[k]], slot] = marks[free[k]]
                left = np.setdiff1d(left, free[k], assume_unique=True)
        return all(self._push(int(second[k]), int(marks[k])) for k in left.tolist())

    def _push(self, bucket: int, mark: int) -> bool:
        for move in range(MOVES):
            row = self._table[bucket]
            free = np.flatnonzero(row == 0)
            slot = int(free[0]) if len(free) else move % SLOTS
            row[slot], mark = mark, int(row[slot])
            if not mark:
                return True
            bucket = int(self._other(np.array([bucket]), np.array([mark]))[0])
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Delete keys that are in the filter."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for bucket in buckets:
                found = np.flatnonzero(self._table[bucket] == mark)
                if len(found):
                    self._table[bucket, found[0]] = 0
                    break
