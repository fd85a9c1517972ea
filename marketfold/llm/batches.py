"""Arrow batches in memory-bounded runs, and word hashes of whole columns of text."""

from __future__ import annotations

import ctypes
import gc
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX_1, MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
BASE = 0x9E3779B97F4A7C15
WHITE_SPACE = re.compile(rb"[ \t-\r]")


def release() -> None:
    """Return freed memory, which a worker otherwise keeps through all later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def bounded(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in runs whose ``column`` holds about ``limit`` bytes at most; a longer value is a run of its own."""
    release()  # what the worker's last task held
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's bounds in them (rows + 1 offsets); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(33))) * MIX_1
    values = (values ^ (values >> np.uint64(33))) * MIX_2
    return values ^ (values >> np.uint64(33))


class Words:
    """The words of many texts at once: hash, document and byte bounds of each, found without a loop over words.

    ``table`` maps each byte to the byte that counts; 0 marks a separator. A
    word's hash is a polynomial in 64-bit arithmetic over random byte values,
    read off running sums, so the cost is a few passes over the bytes. With
    ``kinds``, a word also ends between bytes of kinds 1 and 2.
    """

    _values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

    def __init__(self, texts: pa.Array, table: np.ndarray, kinds: np.ndarray | None = None):
        raw, offsets = utf8_bytes(texts)
        # A separator after every text keeps words from running into the next one.
        rows = len(offsets) - 1
        self.bytes = np.zeros(len(raw) + rows + 1, np.uint8)
        self.text_starts = offsets + np.arange(rows + 1) + 1
        place = np.ones(len(self.bytes), bool)
        place[self.text_starts - 1] = False
        self.bytes[place] = table[raw]
        inside = self.bytes != 0
        if kinds is None:
            edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
            self.starts, self.ends = edges[0::2], edges[1::2]
        else:
            kind = kinds[self.bytes]
            cut = kind[1:] * kind[:-1] == 2
            self.starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1])) + 1
            self.ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:])) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)  # of each text, and the end
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        """Hashes in blocks of whole words, so that the 8-byte sums stay small."""
        out = np.empty(len(self.starts), np.uint64)
        step = 1 << 20
        at = 0
        while at < len(out):
            stop = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + step, side="right")))
            low, high = self.starts[at], self.ends[stop - 1]
            power, inverse = _powers(int(high - low) + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self._values[self.bytes[low:high]] * power[: high - low], out=sums[1:])
            s, e = self.starts[at:stop] - low, self.ends[at:stop] - low
            out[at:stop] = mixed((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
            at = stop
        return out

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def windows(self, size: int) -> np.ndarray:
        """The hash of each run of ``size`` consecutive words, by its first word; runs may cross texts."""
        return windows(self.hashes, size)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(BASE)
        out += hashes[k : k + n]
    return mixed(out)


def next_space(raw: bytes, at: int) -> int:
    """The first ASCII white space from ``at`` on, or the end."""
    found = WHITE_SPACE.search(raw, at)
    return found.start() if found else len(raw)


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, kept for the next call unless a word is very long."""
    if _POWERS and len(_POWERS[0]) >= n:
        return _POWERS[0], _POWERS[1]
    made = [np.full(max(n, (1 << 20) + 1), b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))]
    for a in made:
        a[0] = 1
        np.cumprod(a, out=a)
    if len(made[0]) <= 1 << 22:
        _POWERS[:] = made
    return made[0], made[1]


def byte_table(word: bytes) -> np.ndarray:
    """A table for ``Words``: the bytes in ``word`` and all beyond ASCII belong to words, with A-Z as a-z."""
    table = np.zeros(256, np.uint8)
    table[list(word)] = list(word.lower())
    table[128:] = np.arange(128, 256)
    return table


#: Words are what white space separates.
BY_SPACE = byte_table(bytes(set(range(1, 128)) - {32, *range(9, 14)}))
BY_SPACE[0] = ord("A")  # a zero byte is part of a word; no other byte becomes this one
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BY_LETTERS = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
