"""Merging overlapping bar feeds into one row per ticker and day.

Every price fact is built the same way: the sources are stacked with a
priority, duplicates of a (ticker, day) are resolved by a fixed tie order,
and a return is taken against the ticker's previous surviving row.

De-duplication is a hash aggregation, not a window: the winning row is the
maximum of a struct whose leading fields encode the tie order. Spark computes
that maximum partially on the map side, so a hot ticker that arrives in every
nightly batch file (the benchmark does) collapses before the shuffle instead
of landing whole in one task. After de-duplication a ticker holds at most one
row per trading day, so the per-ticker return window is bounded by the
calendar, never by the raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.functions import date_key, round_half_away

BAR_VALUES = ("open", "high", "low", "close", "volume")


def tag_source(df: DataFrame, priority: int, *, adj_close: bool = False, run_id: bool = False) -> DataFrame:
    """Project a bar feed onto the merge layout and tag it with a priority.

    Missing ``adj_close`` and ``run_id`` columns are padded with nulls, so
    feeds with different layouts stack by name.
    """
    cols = [
        F.col("ticker"),
        F.to_date("date").alias("price_date"),
        F.lit(priority).alias("priority"),
        F.col("ingestion_date"),
        (F.col("run_id") if run_id else F.lit(None).cast("string")).alias("run_id"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("double").alias("volume"),
        (F.col("adj_close") if adj_close else F.lit(None).cast("double")).alias("adj_close"),
    ]
    return df.select(*cols)


def _winner(values: Sequence[str], *before: Column) -> Column:
    """The row that survives among duplicates, as a struct; the greatest ``before`` decides ahead of the tie order."""
    return F.max(
        F.struct(
            *before,
            (-F.col("priority")).alias("neg_priority"),
            F.col("ingestion_date"),
            F.col("run_id"),
            F.col("close").alias("close_key"),
            F.col("volume").alias("volume_key"),
            *[F.col(c) for c in values],
        )
    ).alias("w")


def dedupe_by_priority(bars: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Keep one row per (ticker, price_date).

    Tie order: lowest priority, then greatest ingestion_date, then greatest
    run_id, then greatest close, then greatest volume, nulls last; rows still
    tied are decided by the greatest open, high, low (and adj_close), so the
    result never depends on arrival order. Struct comparison puts nulls
    first, so the maximum prefers present values.
    """
    values = list(BAR_VALUES) + list(extra)
    return bars.groupBy("ticker", "price_date").agg(_winner(values)).select(
        "ticker", "price_date", *[F.col(f"w.{c}").alias(c) for c in values]
    )


def last_closes(bars: DataFrame) -> DataFrame:
    """The surviving close of each ticker's last day in ``bars``, in one aggregation that keeps a row per ticker."""
    last = bars.where("price_date is not null").groupBy("ticker").agg(_winner(["close"], F.col("price_date").alias("day")))
    return last.select("ticker", F.col("w.day").alias("price_date"), "w.close")


def with_daily_return(bars: DataFrame, price: Column | None = None) -> DataFrame:
    """Add ``daily_return`` against the ticker's previous row, across date gaps.

    ``price`` defaults to ``close``; the return is null on a ticker's first
    row, when either price is null, or when the previous price is 0.
    """
    value = F.col("close") if price is None else price
    w = Window.partitionBy("ticker").orderBy("price_date")
    prev = F.lag(value).over(w)
    return bars.withColumn("daily_return", F.try_divide(value - prev, prev))


def merge_bars(
    sources: Sequence[DataFrame],
    *,
    total_return: bool = False,
    with_year: bool = False,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Stack tagged sources, de-duplicate and add date key, volume and return.

    ``earlier`` may hold closes (``ticker``, ``price_date``, ``close``) of days
    that the sources leave out: returns are taken against them too, but they
    are no rows of the result. With ``total_return`` the return is taken on ``adj_close`` where present,
    else ``close``, and ``adj_close`` is kept after ``close``.
    """
    stacked = sources[0]
    for s in sources[1:]:
        stacked = stacked.unionByName(s)
    extra = ("adj_close",) if total_return else ()
    one = dedupe_by_priority(stacked, extra)
    price = F.coalesce(F.col("adj_close"), F.col("close")) if total_return else None
    if earlier is not None:
        known = earlier.select("ticker", "price_date", "close", F.lit(True).alias("_known"))
        one = one.withColumn("_known", F.lit(False)).unionByName(known, allowMissingColumns=True)
    with_ret = with_daily_return(one, price)
    if earlier is not None:
        with_ret = with_ret.where(~F.col("_known"))
    cols = [
        F.col("ticker"),
        F.col("price_date"),
        date_key("price_date").alias("date_key"),
        "open",
        "high",
        "low",
        "close",
        *(["adj_close"] if total_return else []),
        round_half_away("volume").cast("bigint").alias("volume"),
        "daily_return",
    ]
    if with_year:
        cols.append(F.year("price_date").alias("year"))
    return with_ret.select(*cols)
