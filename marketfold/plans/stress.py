"""What today's tier portfolios would have lost in the worst periods of the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.constants import BENCHMARK, FUNDS
from marketfold.plans.curate import load_fact_asset_class
from marketfold.plans.risk import RiskModel
from marketfold.session import materialize

#: Trading days of a month, a quarter and half a year.
HORIZONS = (21, 63, 126)


def comparable_days(panel: DataFrame, asset_class: DataFrame) -> DataFrame:
    """Returns of the days on which every fund has one.

    A fund's return from an unadjusted to an adjusted price, or back, is a
    jump that no holder saw; such days are left out.
    """
    by_fund = Window.partitionBy("ticker").orderBy("price_date")
    adjusted = F.col("adj_close").isNotNull()
    jumps = asset_class.select("price_date", (adjusted != F.lag(adjusted).over(by_fund)).alias("jump")).where("jump")
    complete = panel.groupBy("price_date").agg(F.count("daily_return").alias("n")).where(F.col("n") == len(FUNDS))
    return panel.join(complete.select("price_date"), "price_date", "left_semi").join(jumps, "price_date", "left_anti")


def current_portfolios(weights: DataFrame) -> DataFrame:
    """Weights of each tier's latest solved rebalance; tier 0 is the benchmark alone."""
    solved = weights.where(F.col("status") == "optimal")
    latest = solved.groupBy("tier_key").agg(F.max("rebal_date").alias("rebal_date"))
    benchmark = weights.sparkSession.createDataFrame([(0, BENCHMARK, 1.0)], "tier_key int, ticker string, weight double")
    return solved.join(latest, ["tier_key", "rebal_date"], "left_semi").select("tier_key", "ticker", "weight").unionByName(benchmark)


def stress_losses(days: DataFrame, portfolios: DataFrame, horizons: tuple[int, ...] = HORIZONS, tail: float = 0.05) -> DataFrame:
    """Worst and ``tail`` returns of each portfolio over all windows of ``horizons`` consecutive days.

    A portfolio is bought once at the window's start and not rebalanced, so
    its return is the weighted sum of the funds' own growth.
    """
    by_fund = Window.partitionBy("ticker").orderBy("price_date")

    def window(h: int):
        growth = F.product(F.col("daily_return") + 1).over(by_fund.rowsBetween(1 - h, 0))
        start = F.lag("price_date", h - 1).over(by_fund)
        return F.when(start.isNotNull(), F.struct(F.lit(h).alias("horizon_days"), start.alias("start"), growth.alias("growth")))

    ending = days.select("ticker", F.array(*map(window, horizons)).alias("windows"))
    windows = ending.select("ticker", F.explode("windows").alias("w")).where(F.col("w").isNotNull()).select("ticker", "w.*")
    key = ["tier_key", "horizon_days"]
    returns = materialize(windows.join(portfolios, "ticker").groupBy(*key, "start").agg((F.sum(F.col("weight") * F.col("growth")) - 1).alias("r")))
    worst = returns.groupBy(*key).agg(
        F.count("*").alias("n_windows"), F.min(F.struct("r", "start")).alias("worst"), F.percentile("r", F.lit(tail)).alias("loss_quantile")
    )
    return (
        returns.join(worst, key)
        .where(F.col("r") <= F.col("loss_quantile"))
        .groupBy(*key, "n_windows", F.col("worst.r").alias("worst_return"), F.col("worst.start").alias("worst_start"), "loss_quantile")
        .agg(F.avg("r").alias("tail_mean"))
    )


def build_stress_losses(spark: SparkSession, root: str) -> DataFrame:
    """Losses of each tier's current portfolio and of the benchmark in the worst past month, quarter and half-year."""
    risk = RiskModel(spark, root)
    return stress_losses(comparable_days(risk.fs.panel, load_fact_asset_class(spark, root)), current_portfolios(risk.weights()))
