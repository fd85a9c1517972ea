"""Nightly streaming jobs: restart without skips or repeats, refresh equals rebuild."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marketfold.plans.curate import fact_prices
from marketfold.schemas import  NIGHTLY_BARS
from marketfold.sources.landing import write_rejects, write_snapshot

T = dt.datetime


def _night(ticker, day, close, run, ing):
    return (ticker, T(2024, 12, day), close, close + 1, close - 1, close, None, 100, run, ing)


def _land(spark, rows, landing):
    df = spark.createDataFrame(rows, NIGHTLY_BARS)
    df.repartition("run_id").write.mode("append").partitionBy("run_id").parquet(landing)


def test_snapshot_rerun_replaces_only_its_partition(spark, scratch):
    path = os.path.join(scratch, "constituents")
    a = spark.createDataFrame([("ABC", "2024-01-01"), ("DEF", "2024-02-01")], "ticker string, ingestion_date string")
    write_snapshot(a, path)
    write_snapshot(a.where(F.col("ingestion_date") == "2024-02-01"), path)
    back = spark.read.parquet(path)
    assert back.count() == 2


def test_rejects_written_only_when_present(spark, scratch):
    path = os.path.join(scratch, "rejects")
    empty = spark.createDataFrame([], "ticker string, ingestion_date string")
    assert write_rejects(empty, path, ["ingestion_date"], ["ticker"]) is False
    assert not os.path.exists(path)
    some = spark.createDataFrame([("ABC", "2024-01-01")], "ticker string, ingestion_date string")
    assert write_rejects(some, path, ["ingestion_date"], ["ticker"]) is True
    assert spark.read.text(path).count() == 1
    other = spark.createDataFrame([("DEF", "2024-02-01")], "ticker string, ingestion_date string")
    write_rejects(other, path, ["ingestion_date"], ["ticker"], covered=other)  # another snapshot leaves the first list
    assert sorted(r.value for r in spark.read.text(path).select("value").collect()) == ["ABC", "DEF"]
    assert write_rejects(empty, path, ["ingestion_date"], ["ticker"], covered=some) is True  # a clean rerun clears its list
    assert [r.value for r in spark.read.text(path).select("value").collect()] == ["DEF"]
    assert write_rejects(empty, path, ["ingestion_date"], ["ticker"]) is False


def test_csv_snapshot_round_trip(spark, scratch):
    from marketfold.sources.raw import read_constituents_csv

    path = os.path.join(scratch, "constituents_csv")
    # made-up constituent rows with a comma, quotes, non-ASCII letters and a no-break space
    rows = [
        ("ABCD.B", 'Made-up "Quoted", Inc.', "Industrials", None, "2024-09-16"),
        (" EFGH ", "Société Fictive", "Utilities", "Multi-Utilities", "2024-09-16"),
        ("IJKL", "Plain Co", "Financials", "Banks", "2025-06-02"),
    ]
    df = spark.createDataFrame(rows, "ticker string, company_name string, gics_sector string, gics_sub_industry string, ingestion_date string")
    write_snapshot(df, path, fmt="csv")
    back = read_constituents_csv(spark, path)
    rows_back = back.collect()
    assert all(r["_corrupt_record"] is None for r in rows_back)
    got = sorted(tuple(v for k, v in r.asDict().items() if k != "_corrupt_record") for r in rows_back)
    assert got == sorted(rows)


def test_land_registers_snapshot_partitions(spark, scratch):
    from marketfold.plans.publish import land
    from marketfold.sources.raw import show_partitions

    df = spark.createDataFrame(
        [("ABC", "Made-up Co", "2024-09-16"), ("DEF", "Other Co", "2025-06-02")],
        "ticker string, company_name string, ingestion_date string",
    )
    first = land(df, "made_up_members", location=scratch)
    again = land(df.where(F.col("ingestion_date") == "2025-06-02"), "made_up_members", location=scratch)
    assert first.count() == 2 and again.count() == 1  # each landing returns its own snapshots
    assert spark.table("raw_made_up_members").count() == 2
    parts = sorted(r[0] for r in show_partitions(spark, "raw_made_up_members").collect())
    assert parts == ["ingestion_date=2024-09-16", "ingestion_date=2025-06-02"]


def _empty_file(spark, run_id, landing):
    spark.createDataFrame([], NIGHTLY_BARS).drop("run_id").coalesce(1).write.parquet(f"{landing}/run_id={run_id}")


def test_snapshots_are_registered_together(spark, scratch, monkeypatch):
    from marketfold.sources.landing import register_snapshots

    days = [f"2024-12-{d:02}" for d in range(2, 8)]
    write_snapshot(spark.createDataFrame([("ABC", d) for d in days], "ticker string, ingestion_date string"), f"{scratch}/bars")
    asked, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: asked.append(text) or sql(self, text, *a, **k))
    for _ in range(2):
        register_snapshots(spark, "raw_made_up_days", scratch, "ticker string, ingestion_date string", f"{scratch}/bars", days)
    assert len(asked) == 6 and spark.table("raw_made_up_days").count() == 6
