"""The vendor's and factor files as they lie on disk: taking stock of them, and completing the price fact from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.functions import date_key, round_half_away, strip_space, without_nan
from marketfold.operators.merge import with_daily_return
from marketfold.plans.curate import load_fact_prices
from marketfold.plans.ingest import VendorArchive, extract_monthly_factors, vendor_day, vendor_header
from marketfold.plans.publish import publish

BAR = ("close", "volume", "open", "high", "low")


def _stock(found: DataFrame, kind: str) -> DataFrame:
    """Per file: its data rows and their period from ``day``, and its status."""
    counts = found.groupBy("file_path").agg(
        F.count("day").alias("data_rows"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.bool_or("has_text").alias("has_text"),
    )
    status = F.when(F.col("data_rows") > 0, "ok").when(F.col("has_text"), "unreadable").otherwise("empty")
    return counts.select(F.lit(kind).alias("kind"), "file_path", "data_rows", "first_date", "last_date", status.alias("status"))


def file_inventory(bar_lines: DataFrame, factor_lines: DataFrame) -> DataFrame:
    """One row per vendor bar file and factor file: data rows, period covered and whether it can be loaded.

    Both inputs hold ``file_path``, ``line_no`` and ``line``. A file is 'ok'
    with at least one line that loading would take, 'empty' without text
    beside a bar file's header, and else 'unreadable'.
    """
    has_text = strip_space("line") != ""
    bars = bar_lines.where(F.lower("file_path").endswith(".us.txt"))
    headed = bars.join(vendor_header(bars).withColumn("headed", F.lit(True)), "file_path", "left")
    is_header = F.col("headed").isNotNull() & (F.col("line_no") == 1)
    day = F.when(F.col("headed") & (F.col("line_no") > 1), F.to_date(vendor_day()))
    factors = factor_lines.withColumnRenamed("file_path", "file_name")
    month_end = F.last_day(F.to_date(F.try_to_timestamp("date", F.lit("yyyyMM"))))
    months = extract_monthly_factors(factors).select(F.col("file_name").alias("file_path"), month_end.alias("day"), F.lit(True).alias("has_text"))
    lines = factor_lines.select("file_path", F.lit(None).cast("date").alias("day"), has_text.alias("has_text"))
    return _stock(headed.select("file_path", day.alias("day"), (has_text & ~is_header).alias("has_text")), "bars").unionByName(
        _stock(lines.unionByName(months), "factors")
    )


def backfilled_prices(prices: DataFrame, archive_bars: DataFrame) -> DataFrame:
    """The price fact with the archive's bars on days that it has no row for.

    The fact's own bars never change, but returns are taken anew, as a row may
    get a nearer predecessor. Of several archive bars of one day, the one with
    the greatest close counts, then volume, open, high and low. One
    aggregation chooses between both sources, without a join.
    """
    bars = without_nan(archive_bars).where(F.col("date").isNotNull())
    added = bars.select(
        "ticker",
        F.to_date("date").alias("price_date"),
        *("open", "high", "low", "close"),
        round_half_away("volume").cast("bigint").alias("volume"),
        F.lit(False).alias("own"),
    )
    both = prices.select("ticker", "price_date", *BAR, F.lit(True).alias("own")).unionByName(added)
    one = both.groupBy("ticker", "price_date").agg(F.max(F.struct("own", *BAR)).alias("bar")).select("ticker", "price_date", "bar.*")
    return with_daily_return(one).select(
        "ticker",
        "price_date",
        date_key("price_date").alias("date_key"),
        *("open", "high", "low", "close", "volume", "daily_return"),
        F.year("price_date").alias("year"),
        (~F.col("own")).alias("backfilled"),
    )


def build_backfilled_prices(spark: SparkSession, root: str, vendor_lines: DataFrame) -> DataFrame:
    """Price fact completed from the universe's files in ``vendor_lines``, published by year; fails when no file matches."""
    archive = VendorArchive(spark, root, vendor_lines)
    archive.require_match()
    return publish(backfilled_prices(load_fact_prices(spark, root), archive.bars()), "fact_prices_backfilled", partition_by=("year",))
