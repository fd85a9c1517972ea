"""Text files of a folder tree as rows of (file path, line number, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _files_without_text(spark: SparkSession, folder: str) -> list[str]:
    """Files of no bytes below ``folder``, relative to it; names that start with '_' or '.' are passed over."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
    start = len(_absolute(spark, folder)) + 1
    found = []
    while files.hasNext():
        f = files.next()
        if f.getLen() == 0:
            name = f.getPath().toUri().getPath()[start:]
            if not any(part[0] in "_." for part in name.split("/")):
                found.append(name)
    return found


def _absolute(spark: SparkSession, folder: str) -> str:
    """The folder's absolute path without scheme and host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")


def read_text_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder``, subfolders included.

    ``file_path`` is relative to ``folder`` and ``line_no`` counts from 1. A
    file holds one ticker's bars or one set of factors, some megabytes at
    most, so it is read whole and its lines are numbered where it is read. A
    last line break ends the last line. Spark's text source leaves out files
    of no bytes; they are added with one empty line.
    """
    encoded = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(encoded), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    start = len(_absolute(spark, folder)) + 2
    texts = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(F.substring(path, F.lit(start), F.length(path)).alias("file_path"), "value")
    )
    empty = spark.createDataFrame([(name, "") for name in _files_without_text(spark, folder)], "file_path string, value string")
    lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)
    numbered = texts.unionByName(empty).select("file_path", F.posexplode(lines).alias("at", "line"))
    return numbered.select("file_path", (F.col("at") + 1).alias("line_no"), "line")
