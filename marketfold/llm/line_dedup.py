"""Removal of lines that repeat across documents, with an index that documents can join and leave.

The index has three tables, sharded by the lines' keys. ``references`` says
which document holds which line. ``counts`` has the exact number of documents
for each line and the smallest of them, which keeps it. ``filters`` has a
cuckoo filter per shard of the lines that at least two documents share. Most
lines are unique: the filter rules them out in memory, and only what it lets
through is looked up in the counts. As cuckoo filters can forget, a deleted
document gives its lines back to the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.batches import bounded
from marketfold.llm.cuckoo import CuckooFilter
from marketfold.llm.tables import free_name, write_table
from marketfold.session import scratch_path

#: Code points of the shortest key that counts.
MIN_KEY = 10
#: Documents whose lines make up a shard, about.
SHARD_DOCS = 2000
#: References that are tested against a filter at a time.
GROUP_ROWS = 20_000
WHITE = " \t\n\v\f\r"
KEY = ["shard", "high", "low"]


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's first line, and the end; the 128-bit keys of all lines; whether each key is long enough.

    A key is the line without white space at its ends and with A-Z in lower case.
    """
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITE))
    long = pc.greater_equal(pc.utf8_length(keys), MIN_KEY).to_numpy(zero_copy_only=False)
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_pylist()))
    first = lines.offsets.to_numpy().astype(np.int64)
    return first - first[0], np.frombuffer(digests, np.int64).reshape(-1, 2), long


def line_references(docs: DataFrame, shards: int) -> DataFrame:
    """``shard``, ``high``, ``low`` and ``doc_id``: each document's distinct lines; rows without ``doc_id`` have none."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text"):
            first, keys, long = line_keys(run.column("text"))
            row = np.repeat(np.arange(len(run)), np.diff(first))[long]
            high, low = keys[long].T
            shard = (high % shards).astype(np.int32)
            ids = run.column("doc_id").take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(high), pa.array(low), ids], [*KEY, "doc_id"])

    held = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    return held.mapInArrow(refer, "shard int, high long, low long, doc_id long").distinct()


class LineIndex:
    """The lines of a set of documents; every change writes a new version below ``folder`` and returns it."""

    def __init__(self, spark: SparkSession, folder: str, shards: int, version: int = 0):
        self.spark, self.folder, self.shards, self.version = spark, folder, shards, version

    @classmethod
    def of(cls, docs: DataFrame) -> LineIndex:
        """An index in a new folder with ``docs`` in it and shards for about their number."""
        shards = max(256, docs.count() // SHARD_DOCS)
        return cls(docs.sparkSession, scratch_path(docs.sparkSession, "line-index"), shards).insert(docs)

    def _table(self, name: str, schema: str) -> DataFrame:
        if not self.version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/version={self.version}/{name}")

    @property
    def references(self) -> DataFrame:
        return self._table("references", "shard int, high long, low long, doc_id long")

    @property
    def counts(self) -> DataFrame:
        """``n_docs`` and ``first_doc`` of each line; ``was`` is ``n_docs`` of the version before."""
        return self._table("counts", "shard int, high long, low long, n_docs long, first_doc long, was long")

    @property
    def filters(self) -> DataFrame:
        return self._table("filters", "shard int, tables array<binary>")

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with ``docs``, whose ids it must not hold yet."""
        target = LineIndex(self.spark, self.folder, self.shards, self.version + 1)
        fresh = f"{self.folder}/version={target.version}/inserted"
        write_table(line_references(docs, self.shards), fresh)
        inserted = self.spark.read.schema("shard int, high long, low long, doc_id long").parquet(fresh)
        added = inserted.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"))
        added = added.withColumn("was", F.lit(0).cast("long"))
        if not self.version:
            return self._next(target, inserted, added)
        held = self.counts.where("n_docs > 0").withColumn("was", F.col("n_docs"))
        summed = held.unionByName(added).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"), F.sum("was").alias("was")
        )
        return self._next(target, self.references.unionByName(inserted), summed)

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ``doc_id`` is in ``ids``."""
        target = LineIndex(self.spark, self.folder, self.shards, self.version + 1)
        gone = self.references.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(*KEY).distinct()
        left = self.references.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*KEY, "doc_id")
        recount = left.join(gone, KEY, "left_semi").groupBy(*KEY).agg(
            F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc")
        )
        held = self.counts.where("n_docs > 0").select(*KEY, "n_docs", "first_doc", F.col("n_docs").alias("was"))
        changed = held.select(*KEY, "was").join(gone, KEY, "left_semi").join(recount, KEY, "left").select(
            *KEY, F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "first_doc", "was"
        )
        return self._next(target, left, held.join(gone, KEY, "left_anti").unionByName(changed))

    def _next(self, target: LineIndex, references: DataFrame, counts: DataFrame) -> LineIndex:
        """Write the tables of ``target``; its filters are this version's with the lines that became or ceased to be shared."""
        folder = f"{self.folder}/version={target.version}"
        write_table(references, f"{folder}/references")
        write_table(counts, f"{folder}/counts")
        turned = target.counts.where("(was >= 2) <> (n_docs >= 2)").select("shard", "high", (F.col("n_docs") >= 2).alias("shared"))

        def turn(changes: pa.Table, held: pa.Table) -> pa.Table:
            shard = (changes if len(changes) else held).column("shard")[0].as_py()
            hashes = changes.column("high").to_numpy().view(np.uint64)
            shared = changes.column("shared").to_numpy()
            known = CuckooFilter.load(held.column("tables")[0].as_py()) if len(held) else CuckooFilter.sized(len(hashes))
            known.delete(hashes[~shared])
            known.insert(hashes[shared])
            return pa.table({"shard": pa.array([shard], pa.int32()), "tables": pa.array([known.dump()], pa.list_(pa.binary()))})

        filters = turned.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(turn, "shard int, tables array<binary>")
        write_table(filters, f"{folder}/filters")
        return target

    def dropped(self) -> DataFrame:
        """``doc_id`` and ``high`` of the lines that documents lose: shared ones, except in the smallest document.

        A shard's references are tested in groups of bounded size, so a line
        that a third of all documents hold is dealt out to many tasks.
        """
        loads = self.counts.groupBy("shard").agg(F.ceil(F.sum("n_docs") / GROUP_ROWS).cast("int").alias("groups"))
        own = F.pmod(F.xxhash64("doc_id"), F.col("groups")).cast("int")
        references = self.references.join(loads, "shard").withColumn("group", own).drop("groups")
        filters = self.filters.join(loads, "shard").select(
            "shard", "tables", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")
        )

        def test(held: pa.Table, known: pa.Table) -> pa.Table:
            held = held.select([*KEY, "doc_id"])
            if not len(known) or not len(held):
                return held.slice(0, 0)
            hashes = held.column("high").to_numpy().view(np.uint64)
            return held.filter(pa.array(CuckooFilter.load(known.column("tables")[0].as_py()).contains(hashes)))

        likely = references.groupBy("shard", "group").cogroup(filters.groupBy("shard", "group")).applyInArrow(
            test, "shard int, high long, low long, doc_id long"
        )
        shared = self.counts.where("n_docs >= 2").select(*KEY, "first_doc")
        return likely.join(shared, KEY).where("doc_id <> first_doc").select("doc_id", "high")

    def without_repeats(self, docs: DataFrame, report: bool = False) -> DataFrame:
        """``docs``, which the index holds, without the lines that they lose.

        With ``report``, the columns are ``doc_id``, ``text``, ``n_lines``
        before dropping and ``n_dropped``, and a null text is one empty line.
        Otherwise all columns stay, and null texts stay null. Rows that share a
        ``doc_id`` are one document; rows without one keep all their lines.
        """
        schema = "doc_id long, text string, n_lines long, n_dropped long" if report else docs.schema
        names = ["doc_id", "text"] if report else docs.columns
        extra = free_name("lost_lines", names)

        def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in bounded(batches, "text"):
                first, keys, long = line_keys(run.column("text"))
                texts = run.column("text").to_pylist()
                losses = np.zeros(len(run), np.int64)
                for r, lost in enumerate(run.column(extra).to_pylist()):
                    if lost:
                        a, b = first[r], first[r + 1]
                        kept = ~(np.isin(keys[a:b, 0], lost) & long[a:b])
                        losses[r] = len(kept) - kept.sum()
                        texts[r] = "\n".join(x for x, k in zip(texts[r].split("\n"), kept.tolist()) if k)
                columns = {n: run.column(n) for n in names} | {"text": pa.array(texts, pa.string())}
                if report:
                    columns |= {"n_lines": pa.array(np.diff(first)), "n_dropped": pa.array(losses)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        lost = self.dropped().groupBy("doc_id").agg(F.collect_list("high").alias(extra))
        return docs.select(*names).join(lost.hint("shuffle_hash"), "doc_id", "left").select(
            *names, extra
        ).mapInArrow(rebuild, schema)


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Each document below ``root`` after line de-duplication: its lines, those dropped, and the rest's SHA-256."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = LineIndex.of(docs).without_repeats(docs, report=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
