"""Packing of tokenised documents into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which the capacity
bounds however many documents there are. Patterns of up to three lengths that
fill a sequence are enumerated on a grid; a non-negative least-squares fit to
the histogram says how often to use each; the counts are rounded down, and the
pieces that no pattern takes are packed best fit first, longest first. The
plan is a short list of intervals over all pieces ordered by length, so every
task places its own pieces by their rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm.tables import landed
from marketfold.llm.tokens import encoded_rows, word_tokenizer_path


def length_patterns(top: int) -> np.ndarray:
    """Every multiset of one to three grid lengths 1..``top`` that sums to ``top``; 0 stands for no piece."""
    a, b = np.meshgrid(np.arange(top + 1), np.arange(top + 1), indexing="ij")
    c = top - a - b
    held = (a <= b) & (b <= c)
    return np.stack([a[held], b[held], c[held]], axis=1)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: the non-negative x with the least squared error of pieces used against ``counts``.

    Active-set method: the pattern that would reduce the error most joins the
    fitted set; patterns that would turn negative leave it. ``counts[0]`` is
    ignored.
    """
    target = counts.astype(float)
    target[0] = 0
    x = np.zeros(len(patterns))
    fitted: list[int] = []
    columns = np.zeros((len(counts), 0))

    def column(j: int) -> np.ndarray:
        made = np.bincount(patterns[j], minlength=len(counts)).astype(float)
        made[0] = 0
        return made

    left = target.copy()
    for _ in range(3 * len(counts)):
        gain = left[patterns].sum(axis=1)
        gain[fitted] = 0
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, target.max()):
            break
        fitted.append(best)
        columns = np.column_stack([columns, column(best)])
        while True:
            normal = columns.T @ columns
            normal[np.diag_indices_from(normal)] += 1e-9
            solved = np.linalg.solve(normal, columns.T @ target)
            if solved.min() > 0:
                x[fitted] = solved
                break
            old = x[fitted]
            low = solved <= 0
            share = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-300))
            moved = old + share * (solved - old)
            moved[low & (moved <= 1e-9)] = 0
            if moved.min() > 0:
                moved[np.argmin(moved)] = 0
            x[fitted] = moved
            kept = moved > 0
            fitted, columns = [j for j, k in zip(fitted, kept) if k], columns[:, kept]
            if not fitted:
                break
        left = target - columns @ x[fitted]
        left[0] = 0
    return x


class Plan:
    """Where each piece goes, by its rank among all pieces in ascending order of length."""

    def __init__(self, counts: np.ndarray, grid: int = 4):
        """``counts[n]`` pieces have length n; the capacity is the last index and a multiple of ``grid``."""
        self.base = np.concatenate([[0], np.cumsum(counts)])  # the first rank of each length
        self.rows: list[tuple[int, int, int]] = []  # first rank, its sequence, place in the sequence
        self.sequences = 0
        capacity = len(counts) - 1
        cells = -(-np.arange(capacity + 1) // grid)
        free = self.base[np.searchsorted(cells, np.arange(capacity // grid + 2))]  # first free rank of each cell
        ends = free[1:].copy()
        patterns = length_patterns(capacity // grid)
        repeats = np.floor(fitted_repeats(patterns, ends - free[:-1]) + 1e-6).astype(np.int64)
        for j in np.flatnonzero(repeats):
            cell, times = np.unique(patterns[j][patterns[j] > 0], return_counts=True)
            n = int(min(repeats[j], ((ends[cell] - free[cell]) // times).min()))
            if n:
                place = 0
                for b in np.repeat(cell, times).tolist():
                    self.rows.append((int(free[b]), self.sequences, place))
                    free[b] += n
                    place += 1
                self.sequences += n
        self._best_fit(capacity, cells, free)
        self.rows.sort()
        self.first, self.sequence, self.place = np.array(self.rows or [(0, 0, 0)], np.int64).T

    def _best_fit(self, capacity: int, cells: np.ndarray, free: np.ndarray) -> None:
        """Longest first, pieces of one length at a time, into the open sequences with the least room that holds them."""
        room: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]  # sequence, how many, next place
        for n in range(capacity, 0, -1):
            rank, end = int(max(self.base[n], free[cells[n]])), int(self.base[n + 1])
            while rank < end:
                fit = next((r for r in range(n, capacity) if room[r]), None)
                if fit is None:
                    opened = -(-(end - rank) // (capacity // n))
                    fit, (first, many, place) = capacity, (self.sequences, opened, 0)
                    self.sequences += opened
                else:
                    first, many, place = room[fit].pop()
                used = min(many, end - rank)
                self.rows.append((rank, first, place))
                if used < many:
                    room[fit].append((first + used, many - used, place))
                room[fit - n].append((first, used, place + 1))
                rank += used

    def __call__(self, lengths: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and place of the ``nth`` piece of each length."""
        rank = self.base[lengths] + nth
        row = np.searchsorted(self.first, rank, side="right") - 1
        return self.sequence[row] + rank - self.first[row], self.place[row]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its text's ids and ``end_id``; null texts count as empty.
    Only documents beyond ``capacity`` ids are cut. ``part`` and ``nth`` number
    the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for run, found in encoded_rows(batches, tokenizer, end_id):
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(found)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            sums = [zlib.crc32(found[r][s : s + capacity].astype("<u4")) for r, s in zip(row.tolist(), start.tolist())]
            order = np.argsort(length, kind="stable")
            heads = np.concatenate([[0], np.flatnonzero(np.diff(length[order])) + 1])
            nth = np.empty(len(row), np.int64)
            nth[order] = np.arange(len(row)) - np.repeat(heads, np.diff(np.append(heads, len(row))))
            nth += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = [piece.astype(np.int32), start, length, np.array(sums, np.int64), nth]
            doc_id, part = (run.column(c).take(pa.array(row)) for c in ("doc_id", "part"))
            yield pa.RecordBatch.from_arrays(
                [doc_id, *map(pa.array, columns), part], ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "part"]
            )

    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, nth long, part int"
    )


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces with ``part``, ``nth`` and ``length``.

    The histogram, one row per length, is all that reaches the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = Plan(counts)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("part", "length").agg(F.count("*").alias("n")).select(
        "part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth, more = (batch.column(c).to_numpy() for c in ("length", "nth", "before"))
            kept = [c for c in batch.schema.names if c not in ("nth", "before", "part")]
            sequence, at = plan(length, nth + more)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(at)], [*kept, "sequence_id", "place"]
            )

    ahead = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.join(before, ["part", "length"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", "nth", "before")
        .mapInArrow(
            place,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, place long",
        )
        .withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))
        .drop("place")
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Pack the tokens of every text into sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Null texts count as empty and
    are the end id alone. Rows that share a doc_id, or have none, are packed as
    documents of their own.
    """
    return packed(landed(token_pieces(docs, tokenizer, end_id, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of at most 2048 ids from all documents below ``root``, one row per piece."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), word_tokenizer_path())
