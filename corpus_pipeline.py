"""From raw documents to training sequences: filter, de-duplicate, decontaminate and pack a corpus.

Each stage takes (spark, docs, root) and works on all documents that the one
before it kept. Its result is written as Parquet and read again as the next
stage's input, so a lost executor costs a stage's tasks, not the run. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.decontamination import without_benchmark
from marketfold.llm.line_dedup import LineIndex
from marketfold.llm.ngram_join import near_duplicates
from marketfold.llm.packing import pack_documents
from marketfold.llm.quality import fitted_model, good_documents
from marketfold.llm.tables import landed, write_table
from marketfold.llm.tokens import word_tokenizer_path
from marketfold.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject; null texts count as empty."""
    return good_documents(docs, fitted_model(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that an earlier document has; those left without any text go.

    ``n_chars`` follows the text. Documents that were empty before stay.
    """
    kept = LineIndex.of(docs).without_repeats(docs)
    emptied = (F.length("text") == 0) & (F.col("n_chars") > 0)
    kept = kept.where(~F.coalesce(emptied, F.lit(False)))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row of all with the same ``doc_id`` and text; only rows whose id occurs again are compared."""
    again = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if again.isEmpty():
        return docs
    single = docs.join(again, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return landed(single.unionByName(repeated), "single-documents")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    A row that repeats another's id and text, as after loading a file twice,
    goes. Rows with one id and different texts are one document: they stay or
    go together. Null texts and texts without words resemble nothing and stay.
    """
    docs = without_repeated_rows(docs)
    others = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no run of words with the benchmark; null and empty texts stay."""
    return without_benchmark(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 2048, one row per piece; null texts count as empty."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        write_table(stage(spark, docs, root), f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
