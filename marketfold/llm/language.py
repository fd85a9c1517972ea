"""Language identification by compression.

Each language has a dictionary of sample text. A text is compressed with each
of them, and the language whose dictionary gives the fewest bytes is its own.
A long text is compressed in pieces, each with the dictionary alone: otherwise
its own beginning would soon serve as well as any dictionary.
Only letters count: case, digits and marks say nothing about the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.batches import bounded
from marketfold.llm.quality import held_out

#: Bytes of a language's dictionary, and of the excerpt from each document in it.
DICTIONARY, EXCERPT = 32 << 10, 1000
#: Labelled documents of a language that excerpts are taken from, about.
SAMPLE = 200
#: Bytes of the pieces that long texts are compressed in, at most.
PIECE = 2000
#: The compression level: the first at which short texts are told apart.
LEVEL = 6
UNDETERMINED = "und"

#: Lower-case ASCII letters and all bytes beyond ASCII stay; others are spaces.
LETTERS = bytes(i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256))
SPACES = re.compile(b" +")


def letters(text: str) -> bytes:
    """The text's words in lower case with a space around each."""
    return SPACES.sub(b" ", b" " + text.lower().encode().translate(LETTERS) + b" ")


class Dictionaries:
    """A compressor for each language, made from sample text."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = list(samples)  # the most frequent first: it wins ties
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PIECE, dict_size=DICTIONARY, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        self.compressors = []
        for sample in samples.values():
            held = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=held, compression_params=settings))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language and how much better its dictionary does than the next, from 0 to 1."""
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        words = letters(text)
        pieces = [words[i : i + PIECE] for i in range(0, len(words), PIECE)]
        sizes = [sum(len(c.compress(piece)) for piece in pieces) for c in self.compressors]
        best, *others = sorted(range(len(sizes)), key=sizes.__getitem__)
        return self.languages[best], 1 - sizes[best] / sizes[others[0]] if others else 1.0


def language_samples(docs: DataFrame) -> dict[str, bytes]:
    """Sample text of each ``lang`` from labelled documents that are not held out, most frequent language first.

    Documents, and where in their texts the excerpt begins, are chosen by the
    hash of their id, about ``SAMPLE`` of each language, so what reaches the driver is bounded however many there are.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null").where(~held_out()).select("doc_id", "lang", "text")
    counts = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], min(1.0, SAMPLE / r["count"]))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share[F.col("lang")]
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.lit(1), F.length("text") - EXCERPT + 1)).cast("int") + 1
    chosen = known.where(drawn).select("lang", F.col("text").substr(start, F.lit(EXCERPT)).alias("text"), F.xxhash64("doc_id").alias("at"))
    samples = {r["lang"]: b"" for r in counts}
    for row in chosen.orderBy("at", "text").collect():
        if len(samples[row["lang"]]) < DICTIONARY:
            samples[row["lang"]] += letters(row["text"])
    return {lang: text[:DICTIONARY] for lang, text in samples.items()}


def identify_languages(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of each row; other columns are left out.

    ``lang_pred`` is ``und`` for null texts and those without a letter.
    ``score`` is the share of bytes that the best dictionary saves against the
    next, and a row is accepted if that is above ``margin``.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionaries = Dictionaries(samples)
        for run in bounded(batches, "text"):
            found = [dictionaries.identify(t) for t in run.column("text").to_pylist()]
            columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), *columns], ["doc_id", "lang_pred", "score"])

    found = docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
    return found.withColumn("accepted", (F.col("score") > margin) & (F.col("lang_pred") != UNDETERMINED))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document below ``root``; margins under 1 % are not accepted."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_languages(docs, language_samples(docs), margin=0.01)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
