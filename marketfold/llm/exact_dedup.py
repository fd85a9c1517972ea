"""Exact duplicates of documents that arrive in batches, white space aside.

Each batch becomes a snapshot that never changes. It holds the batch's texts
without white space, one row for each different text, and per shard a
binary-fuse filter of the texts that it was the first to hold. The texts of a
new batch are grouped among themselves first, so a text that a third of all
rows share is one row from then on. One digest of each group then meets the
filters of all earlier snapshots; what they let through is looked up in the
snapshots' exact tables and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.batches import bounded
from marketfold.llm.fuse import FuseFilter
from marketfold.llm.tables import write_table
from marketfold.session import scratch_path

WHITE = b" \t\n\v\f\r"
#: Documents for each shard of the filters, about.
SHARD_DOCS = 20_000
DOCUMENTS = "row long, doc_id long, n_chars long, digest binary, text binary"
GROUPS = "shard int, key long, digest binary, row long, n_rows long, best struct<n_chars: long, rank: long>, origin int"
FILTERS = "shard int, filter binary"


def normalised(docs: DataFrame) -> DataFrame:
    """Each row's text without white space, its SHA-256, and the code points of the text as it was; null counts as empty."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text"):
            texts = pc.fill_null(run.column("text"), "")
            bare = [t.translate(None, WHITE) for t in texts.cast(pa.binary()).to_pylist()]
            digests = [hashlib.sha256(t).digest() for t in bare]
            columns = [run.column("doc_id"), pc.utf8_length(texts).cast(pa.int64()), pa.array(digests, pa.binary()), pa.array(bare, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "digest", "text"])

    return docs.select("doc_id", "text").mapInArrow(normalise, "doc_id long, n_chars long, digest binary, text binary")


class Snapshots:
    """All batches so far; ``add`` writes one more below ``folder`` and leaves the others as they are."""

    def __init__(self, spark: SparkSession, folder: str, shards: int, many: int = 0):
        self.spark, self.folder, self.shards, self.many = spark, folder, shards, many

    @classmethod
    def sized(cls, spark: SparkSession, expected: int) -> Snapshots:
        """A new folder without snapshots, with shards for about ``expected`` documents."""
        return cls(spark, scratch_path(spark, "exact-snapshots"), max(16, expected // SHARD_DOCS))

    def _table(self, name: str, schema: str) -> DataFrame:
        """The rows of all snapshots, with ``snapshot`` as their number."""
        held = [
            self.spark.read.schema(schema).parquet(f"{self.folder}/snapshot={n}/{name}").withColumn("snapshot", F.lit(n))
            for n in range(1, self.many + 1)
        ]
        return reduce(DataFrame.unionByName, held) if held else self.spark.createDataFrame([], f"{schema}, snapshot int")

    def add(self, docs: DataFrame) -> Snapshots:
        """These snapshots and one of ``docs``."""
        after = Snapshots(self.spark, self.folder, self.shards, self.many + 1)
        folder = f"{self.folder}/snapshot={after.many}"
        write_table(normalised(docs).withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents", "zstd")
        key = F.xxhash64("digest")
        # Most code points first, then the smallest id: its complement is the largest.
        best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("rank")))
        grouped = (
            self.spark.read.schema(DOCUMENTS).parquet(f"{folder}/documents")
            .groupBy("digest")
            .agg(F.min("row").alias("row"), F.count("*").alias("n_rows"), best.alias("best"))
            .select(F.pmod(key, F.lit(self.shards)).cast("int").alias("shard"), key.alias("key"), "digest", "row", "n_rows", "best")
        )
        if self.many:
            write_table(grouped, f"{folder}/arrived")
            grouped = self.spark.read.schema(GROUPS).parquet(f"{folder}/arrived").drop("origin")
            grouped = grouped.join(self._known(grouped, after), "digest", "left")
        else:
            grouped = grouped.withColumn("origin", F.lit(None).cast("int"))
        write_table(grouped.withColumn("origin", F.coalesce("origin", F.lit(after.many))), f"{folder}/groups")

        def build(keys: pa.Table) -> pa.Table:
            made = FuseFilter.of(keys.column("key").to_numpy().view(np.uint64))
            return pa.table({"shard": keys.column("shard").slice(0, 1), "filter": pa.array([made.dump()], pa.binary())})

        first = self.spark.read.schema(GROUPS).parquet(f"{folder}/groups").where(F.col("origin") == after.many)
        write_table(first.select("shard", "key").groupBy("shard").applyInArrow(build, FILTERS), f"{folder}/filters")
        return after

    def screened(self, arrived: DataFrame) -> DataFrame:
        """``key``, ``digest`` and ``row`` of the groups that a filter knows, with its ``snapshot``."""

        def screen(new: pa.Table, filters: pa.Table) -> pa.Table:
            keys, found = new.column("key").to_numpy().view(np.uint64), []
            for snapshot, held in zip(filters.column("snapshot").to_pylist(), filters.column("filter").to_pylist()):
                likely = new.select(["key", "digest", "row"]).filter(pa.array(FuseFilter.load(held).contains(keys)))
                found.append(likely.append_column("snapshot", pa.array([snapshot] * len(likely), pa.int32())))
            return pa.concat_tables(found) if found else new.select(["key", "digest", "row"]).slice(0, 0).append_column("snapshot", pa.array([], pa.int32()))

        filters = self._table("filters", FILTERS)
        return arrived.select("shard", "key", "digest", "row").groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
            screen, "key long, digest binary, row long, snapshot int"
        )

    def _known(self, arrived: DataFrame, after: Snapshots) -> DataFrame:
        """``digest`` of the groups whose text an earlier snapshot holds, byte for byte, and ``origin``, the first that does."""
        first = self._table("groups", GROUPS).where("origin = snapshot").select("snapshot", "key", F.col("row").alias("old"))
        likely = self.screened(arrived).join(first, ["snapshot", "key"])
        texts = self.spark.read.schema(DOCUMENTS).parquet(f"{after.folder}/snapshot={after.many}/documents").select("row", "text")
        held = self._table("documents", DOCUMENTS).select("snapshot", F.col("row").alias("old"), "text")
        same = likely.join(texts, "row").join(held, ["snapshot", "old", "text"])
        return same.groupBy("digest").agg(F.min("snapshot").alias("origin"))

    def duplicates(self) -> DataFrame:
        """Every row of every batch: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Of equal texts, the row with the most code points before white space
        was taken out stays, then the smallest ``doc_id``. Null texts count as
        empty and all empty texts are equal. A row without ``doc_id`` stays
        only if no other has one. Repeated rows count each, and are all marked
        as kept if one is.
        """
        groups = self._table("groups", GROUPS)
        whole = groups.groupBy("origin", "digest").agg(F.sum("n_rows").alias("group_size"), F.max("best").alias("best"))
        placed = groups.select("snapshot", "origin", "digest").join(whole, ["origin", "digest"]).drop("origin")
        kept = (F.col("n_chars") == F.col("best.n_chars")) & F.bitwise_not("doc_id").eqNullSafe(F.col("best.rank"))
        return self._table("documents", DOCUMENTS).select("snapshot", "digest", "doc_id", "n_chars").join(placed, ["snapshot", "digest"]).select(
            "doc_id", F.bitwise_not("best.rank").alias("keep_id"), "group_size", kept.alias("kept"), "digest"
        )


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """``Snapshots.duplicates`` of documents that arrive in ``batches`` parts, chosen by ``doc_id``."""
    held = Snapshots.sized(docs.sparkSession, docs.count())
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    for n in range(batches):
        held = held.add(docs.where(part == n))
    return held.duplicates()


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document below ``root`` with the one that stays of all with its text."""
    found = exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
