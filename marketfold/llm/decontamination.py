"""Removal of benchmark text from training documents.

The benchmark's windows of consecutive words, normalised, form a hash set that
every task receives. A scan over the documents' own windows looks each up,
compares the words of every hit with the benchmark's, and marks them. The hash
set covers a bounded amount of benchmark text; a larger benchmark is scanned
for in several passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from marketfold.llm.batches import BY_LETTERS, Words, bounded
from marketfold.llm.tables import free_name, landed

#: Words of a window.
WINDOW = 10
#: Bytes of benchmark text whose windows one pass looks for.
PASS_BYTES = 1 << 20


class WindowSet:
    """The windows of some benchmark items by their hash.

    A window is ``size`` consecutive words; an item with fewer words is one
    window, an item without words has none.
    """

    def __init__(self, items: list[tuple[int, str]], size: int = WINDOW):
        self.items: dict[int, dict[bytes, set[int]]] = {}  # by the window's number of words
        found: dict[int, list[np.ndarray]] = {}
        for item_id, text in items:
            words = Words(pa.array([text], pa.string()), BY_LETTERS)
            n = min(size, len(words.hashes))
            if n:
                held = self.items.setdefault(n, {})
                for i in range(len(words.hashes) - n + 1):
                    held.setdefault(window_bytes(words, i, n), set()).add(item_id)
                found.setdefault(n, []).append(words.windows(n))
        self.hashes = {n: np.unique(np.concatenate(h)) for n, h in found.items()}
        self.bits = {n: np.zeros(1 << 22, bool) for n in found}
        for n, h in self.hashes.items():
            self.bits[n][h & np.uint64(0x3FFFFF)] = True

    def scan(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[set[int]]]:
        """The texts' words, which of them lie in a benchmark window, and the items found in each text."""
        words = Words(texts, BY_LETTERS)
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        items: list[set[int]] = [set() for _ in range(len(texts))]
        for n, held in self.items.items():
            hashes = words.windows(n)
            likely = np.flatnonzero(self.bits[n][hashes & np.uint64(0x3FFFFF)])
            likely = likely[np.isin(hashes[likely], self.hashes[n])]
            row = np.searchsorted(words.first, likely, side="right") - 1
            for i, r in zip(likely.tolist(), row.tolist()):
                if i + n <= words.first[r + 1] and (ids := held.get(window_bytes(words, i, n))):
                    edges[i] += 1
                    edges[i + n] -= 1
                    items[r] |= ids
        return words, np.cumsum(edges[:-1]) > 0, items


def window_bytes(words: Words, at: int, n: int) -> bytes:
    """``n`` words from the one at ``at``, joined by a space."""
    bounds = zip(words.starts[at : at + n].tolist(), words.ends[at : at + n].tolist())
    return b" ".join(words.bytes[s:e].tobytes() for s, e in bounds)


def passes(benchmark: DataFrame, size: int = WINDOW, pass_bytes: int = PASS_BYTES) -> Iterator[tuple[bool, WindowSet]]:
    """The windows of all items in sets of about ``pass_bytes`` of text, each with whether it is the last.

    Items without id or text are left out.
    """
    held = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    many = max(1, -(-(held.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes))
    for k in range(many):
        share = held if many == 1 else held.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(many)) == k)
        yield k == many - 1, WindowSet([tuple(r) for r in share.collect()], size)


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """What each document shares with the benchmark: ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside any occurring benchmark window and
    ``items`` lists the items with such windows. Null and empty texts have no
    words. Rows keep a null or repeated ``doc_id``; other columns are left out.
    """
    state = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hits"), F.array().cast("array<long>").alias("items"))
    for last, windows in passes(benchmark, size, pass_bytes):
        state = state.mapInArrow(
            _marking(windows, last), "doc_id long, text string, hits binary, items array<long>, n_words long, n_hit long"
        )
        if not last:
            state = landed(state.drop("n_words", "n_hit"), "benchmark-hits")
    return state.select("doc_id", "n_words", "n_hit", "items")


def _marking(windows: WindowSet, last: bool):
    """Adds one pass's hits to those of earlier passes; the last pass counts them instead of carrying text and hits on."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text"):
            words, hit, items = windows.scan(run.column("text"))
            bounds = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
            for r, (old, (a, b)) in enumerate(zip(run.column("hits").to_pylist(), bounds)):
                if old:
                    hit[a:b] |= np.unpackbits(np.frombuffer(old, np.uint8), count=b - a).astype(bool)
            found = [sorted(x.union(y)) for x, y in zip(items, run.column("items").to_pylist())]
            total = np.concatenate([[0], np.cumsum(hit)])[words.first]
            kept = [None if last else np.packbits(hit[a:b]).tobytes() for a, b in bounds]
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.nulls(len(run), pa.string()) if last else run.column("text"),
                    pa.array(kept, pa.binary()),
                    pa.array(found, pa.list_(pa.int64())),
                    pa.array(words.counts()),
                    pa.array(np.diff(total)),
                ],
                ["doc_id", "text", "hits", "items", "n_words", "n_hit"],
            )

    return mark


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, spans: bool = False, size: int = WINDOW, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``docs`` without contaminated documents or, with ``spans``, without their contaminated spans.

    A span runs from the first to the last of consecutive hit words. All
    columns stay as they are, whatever their names. Null and empty texts have
    no hits and stay; repeated rows share their fate. Between the passes of a
    large benchmark, the documents are written to the shared folder.
    """
    if spans:
        return _without_spans(docs, benchmark, size, pass_bytes)

    def removing(windows: WindowSet):
        def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in bounded(batches, "text"):
                words, hit, _ = windows.scan(run.column("text"))
                hits = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
                yield run.filter(pa.array(hits == 0))

        return remove

    for last, windows in passes(benchmark, size, pass_bytes):
        docs = docs.mapInArrow(removing(windows), docs.schema)
        if not last:
            docs = landed(docs, "clean-documents")
    return docs


def _without_spans(docs: DataFrame, benchmark: DataFrame, size: int, pass_bytes: int) -> DataFrame:
    """Every pass marks its hits on the whole text, in a column of their own; the last one cuts what any has marked."""
    hits = free_name("hits", docs.columns)
    marked = StructType([*docs.schema.fields, StructField(hits, BinaryType())])

    def cutting(windows: WindowSet, last: bool):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in bounded(batches, "text"):
                words, hit, _ = windows.scan(run.column("text"))
                bounds = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
                for old, (a, b) in zip(run.column(hits).to_pylist(), bounds):
                    if old:
                        hit[a:b] |= np.unpackbits(np.frombuffer(old, np.uint8), count=b - a).astype(bool)
                if last:
                    at, texts = run.schema.get_field_index("text"), run.column("text").to_pylist()
                    texts = [_cut(t, words, hit, r) if hit[a:b].any() else t for r, (t, (a, b)) in enumerate(zip(texts, bounds))]
                    changed = pa.array(texts, run.schema.field(at).type)
                else:
                    at = run.schema.get_field_index(hits)
                    changed = pa.array([np.packbits(hit[a:b]).tobytes() if hit[a:b].any() else None for a, b in bounds], run.schema.field(at).type)
                yield run.set_column(at, run.schema.field(at), changed)

        return cut

    found = docs.withColumn(hits, F.lit(None).cast("binary"))
    for last, windows in passes(benchmark, size, pass_bytes):
        found = found.mapInArrow(cutting(windows, last), marked)
        if not last:
            found = landed(found, "benchmark-hits")
    return found.drop(hits)


def _cut(text: str, words: Words, hit: np.ndarray, row: int) -> str:
    """The text without the spans of its hit words."""
    a, b = words.first[row], words.first[row + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]])))
    raw, out, done = text.encode(), [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        out.append(raw[done : words.starts[a + first] - words.text_starts[row]])
        done = words.ends[a + end - 1] - words.text_starts[row]
    return b"".join([*out, raw[done:]]).decode()


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of every document below ``root``.

    ``items_sha256`` is the digest of the found items' ids, sorted as strings
    and joined by commas.
    """
    documents, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    named = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
