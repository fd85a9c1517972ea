"""Market-wide tables over time: calendar, index membership, sector indices, momentum, similar stocks and how closes settle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.operators.peers import closest_peers
from marketfold.plans.curate import conform_constituents, dim_date, load_fact_prices, load_recent_prices
from marketfold.plans.ingest import run_of
from marketfold.plans.publish import publish
from marketfold.plans.screener import trailing_bounds
from marketfold.session import materialize
from marketfold.sources.raw import read_table

#: The tables whose days the price facts hold.
PRICE_TABLES = ("history_bars", "nightly_bars", "benchmark_history", "fund_history")
MEMBER = ("company_name", "gics_sector", "gics_sub_industry")


def security_history(constituents: DataFrame) -> DataFrame:
    """One row per ticker and run of snapshots that list it with the same name and sectors.

    ``valid_to`` is the first snapshot without it, null while it is current.
    Of a ticker's copies in one snapshot, the least by name and sectors counts.
    """
    snapshots = constituents.agg(F.sort_array(F.collect_set("ingestion_date")).alias("s")).scalar()  # a few per year
    least = F.min(F.struct(*(x for c in MEMBER for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))))).alias("m")
    rows = (
        conform_constituents(constituents)
        .groupBy("ticker", "ingestion_date")
        .agg(least)
        .select("ticker", *(F.col(f"m.{c}") for c in MEMBER), F.array_position(snapshots, F.col("ingestion_date")).alias("at"))
    )
    by_ticker = Window.partitionBy("ticker").orderBy("at")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_ticker)) for c in MEMBER])
    starts = ~F.coalesce(same & (F.col("at") == F.lag("at").over(by_ticker) + 1), F.lit(False))
    runs = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_ticker))
    periods = runs.groupBy("ticker", "run", *MEMBER).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return periods.select(
        "ticker",
        *MEMBER,
        F.try_element_at(snapshots, F.col("first").cast("int")).alias("valid_from"),
        F.try_element_at(snapshots, F.col("last").cast("int") + 1).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def is_held(history: DataFrame):
    """Whether a period of ``history`` covers the ``price_date`` beside it; the first snapshot also covers all days before it."""
    first = history.select(F.min("valid_from")).scalar()
    day = F.col("price_date").cast("string")
    return ((F.col("valid_from") == first) | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def sector_index(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Daily equal-weighted return and running index of each sector over its members of the day.

    Days before the first snapshot use its members. Returns of -1 or less come
    from bad bars and are left out.
    """
    periods = history.select("ticker", F.col("gics_sector").alias("sector"), "valid_from", "valid_to")
    returns = prices.where("daily_return > -1").select("ticker", "price_date", "daily_return").join(periods, "ticker").where(is_held(history))
    means = returns.groupBy("sector", "price_date").agg(F.count("*").alias("n_tickers"), F.avg("daily_return").alias("mean_return"))
    so_far = Window.partitionBy("sector").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    return means.withColumn("index_level", F.product(F.col("mean_return") + 1).over(so_far))


def momentum_groups(prices: DataFrame, history: DataFrame, lookback: int = 126, groups: int = 5) -> DataFrame:
    """Next month's mean return of each month's index members, grouped by momentum; group 1 holds the winners.

    A ticker counts at its last close of the month if it was a member that
    day and has ``lookback`` closes before it. Closes of 0 or less are bad bars.
    """
    by_ticker = Window.partitionBy("ticker").orderBy("price_date")
    bars = prices.where("close > 0").select(
        "ticker",
        "price_date",
        "close",
        F.last_day("price_date").alias("month_end_date"),
        (F.col("close") / F.lag("close", lookback).over(by_ticker) - 1).alias("momentum"),
        F.last_day(F.lead("price_date").over(by_ticker)).alias("next_month"),
    )
    months = bars.where(~F.col("next_month").eqNullSafe(F.col("month_end_date")))
    follows = F.col("next_month") == F.last_day(F.add_months("month_end_date", 1))
    returns = months.withColumn("next_return", F.when(follows, F.lead("close").over(by_ticker) / F.col("close") - 1))
    periods = history.select("ticker", "valid_from", "valid_to")
    members = returns.where(F.col("momentum").isNotNull()).join(periods, "ticker").where(is_held(history))
    # A month's rows are the index's members, some hundreds.
    group = F.ntile(groups).over(Window.partitionBy("month_end_date").orderBy(F.desc("momentum"), "ticker"))
    return members.withColumn("momentum_group", group).groupBy("month_end_date", "momentum_group").agg(
        F.count("*").alias("n_tickers"), F.avg("momentum").alias("mean_momentum"), F.avg("next_return").alias("mean_next_return")
    )


def similar_stocks(prices: DataFrame, history: DataFrame, peers: int = 5, min_days: int = 126) -> DataFrame:
    """The ``peers`` index members whose daily returns went most alike with each member's over the trailing year.

    Only current members are compared. Returns of -1 or less come from bad
    bars and are left out.
    """
    bounds = trailing_bounds(prices)
    window = F.col("price_date").between(bounds.select("window_start").scalar(), bounds.select("window_end").scalar())
    members = history.where("is_current").select("ticker").distinct()
    returns = prices.where(window & (F.col("daily_return") > -1)).join(members, "ticker", "left_semi")
    return closest_peers(materialize(returns.select("ticker", "price_date", "daily_return")), peers, min_days)


def close_settlement_by_age(nightly: DataFrame) -> DataFrame:
    """How far nightly closes are from the bar's final one, by the bar's age in days when it was pulled."""
    pulls = nightly.groupBy("ticker", F.to_date("date").alias("day"), "ingestion_date", run_of().alias("run")).agg(F.max("close").alias("close"))
    pull = F.struct("ingestion_date", "run", "close")
    last = F.max(pull).over(Window.partitionBy("ticker", "day"))
    compared = pulls.where(F.col("close").isNotNull()).select("*", pull.alias("pull"), last.alias("last")).where((F.col("last.close") != 0) & (F.col("pull") != F.col("last")))
    change = F.abs(F.col("close") / F.col("last.close") - 1)
    return compared.groupBy(F.datediff(F.to_date("ingestion_date"), "day").alias("age_days")).agg(
        F.count("*").alias("pulls"),
        F.count_if(F.col("close") != F.col("last.close")).alias("changed"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )


# --------------------------------------------------------------------------
# jobs over raw tables


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension from the first to the last day of all price tables, published."""
    days = reduce(DataFrame.unionByName, [read_table(spark, root, t).select(F.to_date("date").alias("day")) for t in PRICE_TABLES])
    first, last = days.agg(F.min("day").cast("string"), F.max("day").cast("string")).first()
    return publish(dim_date(spark, first, last), "dim_date")


def build_security_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity periods of index members over all constituent snapshots, published."""
    return publish(security_history(read_table(spark, root, "constituents")), "security_history")


def build_sector_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted sector indices over the whole price history."""
    return sector_index(load_fact_prices(spark, root), security_history(read_table(spark, root, "constituents")))


def build_momentum_groups(spark: SparkSession, root: str) -> DataFrame:
    """Whether past winners of the index kept winning, month by month."""
    return momentum_groups(load_fact_prices(spark, root), security_history(read_table(spark, root, "constituents")))


def build_similar_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Five closest movers of every index member."""
    prices = materialize(load_recent_prices(spark, root).select("ticker", "price_date", "daily_return"))
    return similar_stocks(prices, security_history(read_table(spark, root, "constituents")))


def build_close_settlement_by_age(spark: SparkSession, root: str) -> DataFrame:
    """How much nightly closes still change, by age of the bar."""
    return close_settlement_by_age(read_table(spark, root, "nightly_bars"))
