"""A cuckoo filter over 64-bit hashes with bulk insertion, lookup and deletion."""

from __future__ import annotations

import numpy as np

from marketfold.llm.batches import mixed

SLOTS = 4
KICKS = 100


class CuckooFilter:
    """Tables of 16-bit fingerprints, four to a bucket; each has two possible buckets.

    A lookup may be wrong for about one unknown hash in 8,000, never for a
    known one. Fingerprints that find no room go to a further table, so an
    insertion cannot fail. Only hashes that were inserted may be deleted.
    """

    def __init__(self, tables: list[np.ndarray]):
        self.tables = tables
        self.mask = np.int64(len(tables[0]) - 1)

    @classmethod
    def sized(cls, expected: int) -> CuckooFilter:
        """An empty filter that ``expected`` hashes fill to about 80 % at most."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(1, expected) / (0.8 * SLOTS)))))
        return cls([np.zeros((buckets, SLOTS), np.uint16)])

    @classmethod
    def load(cls, tables: list[bytes]) -> CuckooFilter:
        return cls([np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables])

    def dump(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def _marks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint, never 0, and first bucket of each hash."""
        hashes = mixed(hashes)
        return np.maximum(hashes >> np.uint64(48), 1).astype(np.uint16), hashes.astype(np.int64) & self.mask

    def _other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mixed(marks.astype(np.uint64)).astype(np.int64) & self.mask)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        marks, first = self._marks(hashes)
        second = self._other(marks, first)
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            found |= ((table[first] == marks[:, None]) | (table[second] == marks[:, None])).any(axis=1)
        return found

    def insert(self, hashes: np.ndarray) -> None:
        marks, buckets = self._marks(hashes)
        for table in self.tables:
            marks, buckets = self._fill(table, marks, buckets)
        while len(marks):
            self.tables.append(np.zeros_like(self.tables[0]))
            marks, buckets = self._fill(self.tables[-1], marks, buckets)

    def _fill(self, table: np.ndarray, marks: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put fingerprints into one table, all at once in each round; what finds no room is returned."""
        for kick in range(KICKS):
            for _ in range(2):
                order = np.argsort(buckets, kind="stable")
                marks, buckets = marks[order], buckets[order]
                nth = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
                free = table[buckets] == 0
                fits = nth < free.sum(axis=1)
                slot = np.argsort(~free[fits], axis=1, kind="stable")[np.arange(fits.sum()), nth[fits]]
                table[buckets[fits], slot] = marks[fits]
                marks, buckets = marks[~fits], buckets[~fits]
                if not len(marks):
                    return marks, buckets
                buckets = self._other(marks, buckets)
            # One fingerprint of each full bucket changes places with a newcomer and tries its other bucket.
            _, newcomer = np.unique(buckets, return_index=True)
            at, slot = buckets[newcomer], (marks[newcomer] + kick) % SLOTS
            out = table[at, slot].copy()
            table[at, slot] = marks[newcomer]
            empty = out == 0
            marks[newcomer] = out
            buckets[newcomer] = self._other(out, at)
            if empty.any():
                kept = np.ones(len(marks), bool)
                kept[newcomer[empty]] = False
                marks, buckets = marks[kept], buckets[kept]
        return marks, buckets

    def delete(self, hashes: np.ndarray) -> None:
        marks, first = self._marks(hashes)
        for table in self.tables:
            for away in (False, True):
                pending = np.arange(len(marks))
                while len(pending):
                    at = self._other(marks[pending], first[pending]) if away else first[pending]
                    match = table[at] == marks[pending, None]
                    held = match.any(axis=1)
                    pending, at, match = pending[held], at[held], match[held]
                    place = at * SLOTS + match.argmax(axis=1)
                    _, one = np.unique(place, return_index=True)  # equal fingerprints take a slot each
                    table.reshape(-1)[place[one]] = 0
                    marks[pending[one]] = 0
                    pending = np.delete(pending, one)
                left = marks != 0
                marks, first = marks[left], first[left]
