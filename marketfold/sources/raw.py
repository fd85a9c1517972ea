"""Readers of the raw tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketfold.functions import without_nan
from marketfold.schemas import CONSTITUENTS, FUNDAMENTALS, RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, keep_nan: bool = False) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    NaN in double columns becomes null unless ``keep_nan`` is set: every job
    of the workload counts NaN as a missing value.
    """
    df = spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))
    return df if keep_nan else without_nan(df)


def table_version(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """A text that changes whenever files of the raw tables ``names`` are added, removed or written anew."""
    found = []
    for name in names:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


CORRUPT = "_corrupt_record"


def read_snapshot_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read landed CSV snapshots (header, quoted fields) with a declared schema.

    Fields may hold commas and doubled quotes, so quotes escape themselves.
    ``ingestion_date`` comes from the ``ingestion_date=`` folder and stays a
    string. Lines that do not fit the schema keep their text in
    ``_corrupt_record`` instead of failing the read.
    """
    data_fields = [f for f in schema.fields if f.name != "ingestion_date"]
    read_schema = T.StructType([*data_fields, T.StructField(CORRUPT, T.StringType(), True), T.StructField("ingestion_date", T.StringType(), True)])
    return (
        spark.read.schema(read_schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )


def read_constituents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Constituent snapshots landed as CSV under ``ingestion_date=`` folders."""
    return read_snapshot_csv(spark, path, CONSTITUENTS)


def read_fundamentals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Fundamentals snapshots landed as CSV under ``ingestion_date=`` folders."""
    return without_nan(read_snapshot_csv(spark, path, FUNDAMENTALS))


def show_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Partitions of a registered raw table."""
    return spark.sql(f"SHOW PARTITIONS {table}")
