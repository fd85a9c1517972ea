"""Shared fixtures: one local Spark session and DuckDB views of the raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketfold.schemas import RAW_TABLES


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return f"{base.rstrip('/')}/{sf}"


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="marketfold-ckpt-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("marketfold-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(checkpoints)
    yield s
    s.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="marketfold-test-", dir="/tmp")


def duck(sf: str):
    import duckdb

    con = duckdb.connect()
    root = data_root(sf)
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con
