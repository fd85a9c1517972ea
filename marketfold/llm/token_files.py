"""Token files: documents as frequency-ranked ids in a byte-aligned code of variable length.

A folder of token files holds two tables. ``vocabulary`` maps ranks to token
ids; rank 0 is the most frequent id of the corpus. ``documents`` holds one row
per document in ascending ``doc_id`` order:

=============  ====================================================
doc_id         the document
part, before   its file part, and the ids in that part before it
n_tokens       its ids
control        two bits for each id: bytes of its rank less one
data           the ranks' bytes, little-endian, without leading zeros
=============  ====================================================

Frequent ids take one byte and the control bytes lie apart from the data, so a
reader finds all lengths of a document with one table lookup per control byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm.batches import bounded
from marketfold.llm.tables import write_table
from marketfold.llm.tokens import id_type, token_ids, word_tokenizer_path
from marketfold.session import scratch_path

#: The four code lengths that each control byte holds.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.int64) + 1
#: What counts of four bytes read at the start of a code, by the code's length.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit ``values``."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[: len(values)] = extra
    control = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    kept = np.arange(4) <= extra[:, None]
    return control.sum(axis=1, dtype=np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[kept].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` encoded."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(lengths) - lengths
    words = np.ndarray((len(data),), "<u4", data + b"\0\0\0", strides=(1,))
    return words[starts] & MASKS[lengths]


def token_counts(ids: DataFrame, kind: str) -> DataFrame:
    """``token_id`` and ``n``: how often each id occurs in all rows of ``ids``, binary of integers of type ``kind``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for run in bounded(batches, "ids"):
            found = np.bincount(np.frombuffer(b"".join(run.column("ids").to_pylist()), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["token_id", "n"])

    parts = ids.select("ids").mapInArrow(count, "token_id long, n long")
    return parts.groupBy("token_id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text of ``docs`` and write ``vocabulary`` and ``documents`` below ``folder``.

    Null texts count as empty; each document ends with ``end_id``. Rows with a
    null ``doc_id`` come first, rows that share one are ordered by their ids.
    The only table that reaches the driver is the vocabulary, whose size the
    tokenizer bounds.
    """
    spark = docs.sparkSession
    encoded = f"{folder}/encoded"
    write_table(token_ids(docs, tokenizer, end_id), encoded, "zstd")
    ids = spark.read.schema("doc_id long, ids binary").parquet(encoded)
    kind = id_type(tokenizer)
    ranked = token_counts(ids, kind).orderBy(F.desc("n"), "token_id").toPandas()["token_id"].to_numpy(np.int64)
    spark.createDataFrame([(ranked.tolist(),)], "token_ids array<int>").coalesce(1).write.parquet(f"{folder}/vocabulary")
    rank_of = np.zeros(int(ranked.max(initial=0)) + 1, np.uint32)
    rank_of[ranked] = np.arange(len(ranked))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for run in bounded(batches, "ids"):
            values = [np.frombuffer(x, kind) for x in run.column("ids").to_pylist()]
            sizes = np.fromiter(map(len, values), np.int64, len(values))
            codes = [pack(rank_of[x]) for x in values]
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    run.column("part"),
                    pa.array(before + np.cumsum(sizes) - sizes),
                    pa.array(sizes),
                    pa.array([c for c, _ in codes], pa.binary()),
                    pa.array([d for _, d in codes], pa.binary()),
                ],
                ["doc_id", "part", "before", "n_tokens", "control", "data"],
            )
            before += int(sizes.sum())

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    coded = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        encode, "doc_id long, part int, before long, n_tokens long, control binary, data binary"
    )
    write_table(coded, f"{folder}/documents", "zstd")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are the
    token ids as little-endian unsigned 32-bit integers.
    """
    token_of = np.array(spark.read.parquet(f"{folder}/vocabulary").first()[0], "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "data", 4 << 20):
            columns = (run.column(c).to_pylist() for c in ("control", "data", "n_tokens"))
            ids = pa.array([token_of[unpack(*row)].tobytes() for row in zip(*columns)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(run.column(c) for c in ("doc_id", "part", "before", "n_tokens")), ids],
                ["doc_id", "part", "before", "n_tokens", "ids"],
            )

    documents = spark.read.parquet(f"{folder}/documents")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = documents.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")
    )
    decoded = documents.mapInArrow(decode, "doc_id long, part int, before long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def token_file_digests(spark: SparkSession, root: str, end_id: int = 2) -> DataFrame:
    """Write token files of every document below ``root`` and read them back.

    One row per document: ``doc_id``, ``start``, ``n_tokens`` with the end id,
    and ``ids_crc32``, the checksum of all its ids.
    """
    folder = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, word_tokenizer_path(), end_id)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
