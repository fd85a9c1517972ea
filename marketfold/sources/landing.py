"""Writers: raw snapshot partitions, reject lists, curated and result tables.

Snapshot writes use dynamic partition overwrite, so re-running one snapshot
replaces that snapshot's partition only and any number of reruns give the
same table. Reject lists are written only when there is something to list,
under a root kept apart from the accepted data, and cleared by a clean rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.session import materialize


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("ingestion_date",),
    fmt: str = "parquet",
    sort_by: Sequence[str] = (),
) -> None:
    """Land rows under ``path`` partitioned by snapshot, replacing only the snapshots written."""
    out = df
    if sort_by:
        # Range partitioning on (snapshot, sort keys) spreads a large snapshot
        # over many writers, each file holding one sorted key range.
        keys = [*partition_by, *sort_by]
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    if fmt == "csv":
        # Raw text is landed exactly: no trimming of leading or trailing spaces.
        writer = (
            writer.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whichever store it lies."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def write_rejects(
    df: DataFrame, path: str, partition_by: Sequence[str], fields: Sequence[str], covered: DataFrame | None = None
) -> bool:
    """Write reject lines (``fields`` joined by commas) per partition; return whether any line is listed now.

    The lists of all partitions in ``covered`` are replaced, also by nothing;
    without ``covered``, the whole list is. Nothing is written while there has
    never been anything to list.
    """
    spark = df.sparkSession
    lines = df.select(*[F.col(c).cast("string") for c in partition_by], F.concat_ws(",", *[F.col(c) for c in fields]).alias("value"))
    if path_exists(spark, path):
        if covered is not None:
            schema = ", ".join(["value string", *(f"`{c}` string" for c in partition_by)])
            renewed = covered.select(*[F.col(c).cast("string") for c in partition_by]).distinct()
            listed = spark.read.schema(schema).text(path).join(renewed, [*partition_by], "left_anti")
            lines = lines.unionByName(listed)
        lines = materialize(lines)  # read before its own files are replaced
    elif df.isEmpty():
        return False
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).text(path)
    return not lines.isEmpty()


def register_snapshots(spark: SparkSession, name: str, area: str, schema: str, path: str, snapshots: Sequence[str]) -> None:
    """Show the ``snapshots`` (by ingestion_date) that lie below ``path`` in catalog table ``name``.

    Each partition names its own folder, so a snapshot that landed again is
    replaced by one catalog entry and others stay as they are.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet PARTITIONED BY (ingestion_date) LOCATION '{area}'")
    if not snapshots:
        return
    # One statement for all of them: each one has the catalog look up the whole table.
    parts = {day: f"PARTITION (ingestion_date = '{day}')" for day in snapshots}
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(parts.values())}")
    spark.sql(f"ALTER TABLE {name} ADD {' '.join(f"{part} LOCATION '{path}/ingestion_date={day}'" for day, part in parts.items())}")


def write_curated(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = (), series: Sequence[str] = (), buckets: int = 16
) -> None:
    """Overwrite a curated or result table as a whole and register it under ``name``.

    ``series`` names the key of the table's series and then their order, such
    as ticker and date. Each partition is then dealt into ``buckets`` files by
    the key, and windows or joins over the table's series need no shuffle. One
    task reads a bucket of all partitions: larger tables need more buckets.
    """
    writers = df
    if series:
        writers = df.repartition(buckets, series[0])  # each task holds one bucket
    elif partition_by:
        # Deals rows to as many writers as a partition needs instead of a small file from each task.
        writers = df.hint("rebalance", *partition_by)
    writer = writers.write.mode("overwrite").option("partitionOverwriteMode", "static").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if series:
        writer = writer.bucketBy(buckets, series[0]).sortBy(*series)
    writer.format("parquet").saveAsTable(name)
