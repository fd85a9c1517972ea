"""Intermediate tables of the operators in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketfold.session import scratch_path

#: Removes a query's shuffle files when it ends instead of at some later garbage collection.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write ``df`` as Parquet; the shuffles behind it, which nothing reads again, are freed at once."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", compression).parquet(path)
    finally:
        conf.set(CLEANUP, before)


def landed(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written below the shared folder and read back, which cuts its lineage."""
    folder = scratch_path(df.sparkSession, purpose)
    write_table(df, folder, compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores after it if a column is called so."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name
