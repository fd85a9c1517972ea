"""Publishing job results as catalog tables and landing raw snapshots.

Every run writes into a fresh folder and then points the catalog to it:
curated and result tables as a whole, raw tables snapshot by snapshot. A
DataFrame that a job returned keeps reading the files of its own run, whatever
is built later, and a failed run changes no table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketfold.session import checkpoint_root
from marketfold.sources.landing import register_snapshots, write_curated, write_rejects, write_snapshot


def table_location(df: DataFrame, area: str, name: str, location: str | None = None) -> str:
    root = location or f"{checkpoint_root(df.sparkSession)}/{area}"
    return f"{root.rstrip('/')}/{name}"


def run_folder(base: str) -> str:
    """A fresh folder of one run below a table's location."""
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def publish(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    series: Sequence[str] = (),
    buckets: int = 16,
) -> DataFrame:
    """Replace catalog table ``name`` by ``df`` and return what was written.

    With ``series`` (a key and its order), the table is bucketed by the key.
    """
    path = run_folder(table_location(df, "tables", name, location))
    write_curated(df, name, path, partition_by, series, buckets)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def land(df: DataFrame, name: str, sort_by: Sequence[str] = (), location: str | None = None) -> DataFrame:
    """Land snapshot rows, show their snapshots in table ``raw_<name>``, and return what was written."""
    spark = df.sparkSession
    area = table_location(df, "raw", name, location)
    path = run_folder(area)
    write_snapshot(df, path, sort_by=sort_by)
    landed = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name != "ingestion_date"]
    snapshots = [r[0] for r in landed.select("ingestion_date").distinct().collect()]
    register_snapshots(spark, f"raw_{name}", area, ", ".join([*cols, "ingestion_date string"]), path, snapshots)
    return landed


def reject_list(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str],
    fields: Sequence[str],
    covered: DataFrame | None = None,
    location: str | None = None,
) -> DataFrame:
    """Renew the reject lists of the ``covered`` partitions, or the whole list, and return ``df``."""
    write_rejects(df, table_location(df, "rejects", name, location), partition_by, fields, covered)
    return df
