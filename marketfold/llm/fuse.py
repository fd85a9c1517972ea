"""Static binary-fuse filters: about nine bits for each 64-bit key, built once and never changed."""

from __future__ import annotations

import numpy as np

from marketfold.llm.batches import BASE, mixed


class FuseFilter:
    """One fingerprint of 8 bits per cell; a key's own is the exclusive or of its three cells.

    The cells of a key lie in three consecutive segments. A lookup may be
    wrong for one unknown key in 256, never for a known one.
    """

    def __init__(self, seed: int, segment: int, cells: np.ndarray):
        self.seed, self.segment, self.cells = seed, segment, cells

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """A filter of ``keys``, which may repeat; a seed that leaves a knot of keys is followed by the next."""
        keys = np.unique(keys)
        n = max(2, len(keys))
        segment = 1 << int(np.log(n) / np.log(3.33) + 2.25)
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        size = (max(1, -(-int(room) // segment) - 2) + 2) * segment
        seed = 0
        while True:
            made = cls(seed, segment, np.zeros(size, np.uint8))
            if made._fill(keys):
                return made
            seed += 1

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The three cells of each key, and its fingerprint."""
        hashes = mixed(keys + np.uint64(self.seed * BASE % (1 << 64)))
        starts = np.uint64(len(self.cells) - 2 * self.segment)
        inner = np.uint64(self.segment - 1)
        first = ((hashes >> np.uint64(32)) * starts) >> np.uint64(32)
        second = (first + np.uint64(self.segment)) ^ ((hashes >> np.uint64(18)) & inner)
        third = (first + np.uint64(2 * self.segment)) ^ (hashes & inner)
        return np.stack([first, second, third]).astype(np.int64), (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Take away, in rounds, all keys that are alone in some cell; the last ones out choose their cells first."""
        places, marks = self._places(keys)
        held = np.bincount(places.ravel(), minlength=len(self.cells))
        total = np.bincount(places.ravel(), np.tile(np.arange(len(keys), dtype=float), 3), len(self.cells)).astype(np.int64)
        rounds, out = [], 0
        alone = np.flatnonzero(held == 1)
        while len(alone):
            which, first = np.unique(total[alone], return_index=True)
            rounds.append((which, alone[first]))
            out += len(which)
            touched = places[:, which].ravel()
            np.subtract.at(held, touched, 1)
            np.subtract.at(total, touched, np.tile(which, 3))
            alone = np.unique(touched[held[touched] == 1])
        if out < len(keys):
            return False
        for which, cell in reversed(rounds):
            self.cells[cell] = marks[which] ^ np.bitwise_xor.reduce(self.cells[places[:, which]], axis=0)
        return True

    def contains(self, keys: np.ndarray) -> np.ndarray:
        places, marks = self._places(keys)
        return np.bitwise_xor.reduce(self.cells[places], axis=0) == marks

    def dump(self) -> bytes:
        return np.array([self.seed, self.segment], "<i8").tobytes() + self.cells.tobytes()

    @classmethod
    def load(cls, data: bytes) -> FuseFilter:
        seed, segment = np.frombuffer(data, "<i8", 2).tolist()
        return cls(seed, segment, np.frombuffer(data, np.uint8, offset=16))
