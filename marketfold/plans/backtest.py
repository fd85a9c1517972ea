"""Cost-aware backtest of the tier portfolios against the benchmark.

Weights drift between rebalances. Within one period the drift has a closed
form: each asset's holding is its target weight times the running product of
(1 + r) since the period started, and the portfolio value is their sum. So
the backtest is windows partitioned by (tier, period, asset) and a sum per
(tier, day), with no day-by-day loop. Days map to their period by exploding
each period's calendar days and equi-joining them to the trading days.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.constants import (
    BENCHMARK,
    BENCHMARK_BACKTEST_NAME,
    BENCHMARK_METRICS_NAME,
    FUNDS,
    METRICS_SORT_KEYS,
    TRADING_DAYS,
    TURNOVER_COST_RATE,
)
from marketfold.operators.rolling import equity_curve
from marketfold.plans.curate import fact_factor_returns
from marketfold.plans.risk import RiskModel
from marketfold.session import materialize
from marketfold.sources.raw import read_table


def backtest_days(wide: DataFrame, weights: DataFrame, assets: tuple[str, ...] = FUNDS) -> DataFrame:
    """Dates with every fund's return, from the first optimal rebalance on."""
    first = weights.where(F.col("status") == "optimal").select(F.min("rebal_date")).scalar()
    complete = F.lit(True)
    for a in assets:
        complete = complete & F.col(a).isNotNull()
    return wide.where(complete & (F.col("price_date") >= first)).select("price_date")


def asof_rebalance(days: DataFrame, weights: DataFrame, lag: int = 0) -> DataFrame:
    """Latest optimal rebalance on or before each backtest day, per tier.

    A period runs from a rebalance date to the day before the next one; its
    calendar days are exploded and equi-joined to the trading days. With
    ``lag`` both ends move by that many days, so with 1 the weights of a date
    first earn the next backtest day's return.
    """
    rebals = weights.where(F.col("status") == "optimal").select("tier_key", "rebal_date").distinct()
    last_day = days.select(F.max("price_date")).scalar()
    nxt = F.lead("rebal_date").over(Window.partitionBy("tier_key").orderBy("rebal_date"))
    start = F.date_add("rebal_date", lag)
    periods = rebals.withColumn("period_end", F.coalesce(F.date_add(nxt, lag - 1), last_day))
    spread = periods.where(F.col("period_end") >= start).select(
        "tier_key", "rebal_date", F.explode(F.sequence(start, "period_end")).alias("price_date")
    )
    begins = F.col("rebal_date")
    if lag:
        begins = F.min("price_date").over(Window.partitionBy("tier_key", "rebal_date"))
    return spread.join(days, "price_date").select(
        "tier_key", "price_date", "rebal_date", (F.col("price_date") == begins).alias("is_rebalance")
    )


def _holdings(asof: DataFrame, weights: DataFrame, panel: DataFrame) -> DataFrame:
    """Per (tier, day, asset): target weight, return and holding H = w * growth in the period."""
    w = weights.where(F.col("status") == "optimal").select("tier_key", "rebal_date", "ticker", "weight")
    r = panel.select("price_date", "ticker", "daily_return")
    rows = asof.join(w, ["tier_key", "rebal_date"]).join(r, ["price_date", "ticker"])
    grow = Window.partitionBy("tier_key", "rebal_date", "ticker").orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return rows.withColumn("holding", F.col("weight") * F.product(F.col("daily_return") + 1).over(grow))


def portfolio_returns(
    asof: DataFrame, weights: DataFrame, panel: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Gross daily return per tier, with the holdings and portfolio values behind it."""
    h = _holdings(asof, weights, panel)
    value = h.groupBy("tier_key", "rebal_date", "price_date").agg(F.sum("holding").alias("value"))
    prev = F.lag("value", 1, 1.0).over(Window.partitionBy("tier_key", "rebal_date").orderBy("price_date"))
    gross = value.withColumn("gross_return", F.col("value") / prev - 1)
    return gross, h, value


def drifted_weights(holdings: DataFrame, value: DataFrame) -> DataFrame:
    """Weights at the end of each period: H_i / V on the period's last day."""
    last = holdings.groupBy("tier_key", "rebal_date", "ticker").agg(
        F.max(F.struct("price_date", "holding")).alias("h")
    )
    end_value = value.groupBy("tier_key", "rebal_date").agg(F.max(F.struct("price_date", "value")).alias("v"))
    return last.join(end_value, ["tier_key", "rebal_date"]).select(
        "tier_key", "rebal_date", "ticker", (F.col("h.holding") / F.col("v.value")).alias("drifted")
    )


def turnover_costs(
    asof: DataFrame, weights: DataFrame, panel: DataFrame, rate: float = TURNOVER_COST_RATE
) -> DataFrame:
    """Gross return, turnover, cost and net return per tier and day.

    On each rebalance but a tier's first, turnover is the sum of absolute
    differences between new targets and the previous period's drifted weights.
    """
    gross, h, value = portfolio_returns(asof, weights, panel)
    drift = drifted_weights(h, value)
    prev_drift = drift.withColumn(
        "prev_drifted",
        F.lag("drifted").over(Window.partitionBy("tier_key", "ticker").orderBy("rebal_date")),
    )
    targets = weights.where(F.col("status") == "optimal").select("tier_key", "rebal_date", "ticker", "weight")
    turn = (
        targets.join(prev_drift.select("tier_key", "rebal_date", "ticker", "prev_drifted"), ["tier_key", "rebal_date", "ticker"])
        .groupBy("tier_key", "rebal_date")
        .agg(
            F.when(F.count("prev_drifted") > 0, F.sum(F.abs(F.col("weight") - F.col("prev_drifted")))).alias("turn")
        )
    )
    out = gross.join(turn, ["tier_key", "rebal_date"], "left").join(asof, ["tier_key", "price_date", "rebal_date"])
    turnover = F.when(F.col("is_rebalance"), F.coalesce("turn", F.lit(0.0))).otherwise(F.lit(0.0))
    return out.select(
        "tier_key",
        "price_date",
        "gross_return",
        turnover.alias("turnover"),
        (turnover * rate).alias("cost"),
        (F.col("gross_return") - turnover * rate).alias("net_return"),
    )


def benchmark_series(wide: DataFrame, days: DataFrame, ticker: str = BENCHMARK) -> DataFrame:
    """The benchmark's return on the backtest days, as tier_key 0."""
    return wide.join(days, "price_date").select(
        F.lit(0).alias("tier_key"), "price_date", F.col(ticker).alias("daily_return")
    )


def equity_curves(costs: DataFrame, bench: DataFrame, net: bool = True) -> DataFrame:
    """Equity and drawdown of every tier (net or gross of cost) and of the benchmark."""
    r = "net_return" if net else "gross_return"
    tiers = costs.select("tier_key", "price_date", F.col(r).alias("daily_return"))
    return equity_curve(tiers.unionByName(bench), "tier_key", "price_date").select(
        "tier_key", "price_date", "daily_return", "equity", "drawdown"
    )


def performance_metrics(curves: DataFrame) -> DataFrame:
    """Cumulative and annualised return, volatility, Sharpe ratio and drawdown per series."""
    agg = curves.groupBy("tier_key").agg(
        F.count("*").alias("n_days"),
        F.max(F.struct("price_date", "equity")).alias("last"),
        (F.stddev_samp("daily_return") * math.sqrt(TRADING_DAYS)).alias("annualized_vol"),
        F.min("drawdown").alias("max_drawdown"),
    )
    e = F.col("last.equity")
    ann = F.pow(e, F.lit(float(TRADING_DAYS)) / F.col("n_days")) - 1
    return agg.select(
        "tier_key",
        "n_days",
        (e - 1).alias("cumulative_return"),
        ann.alias("annualized_return"),
        "annualized_vol",
        F.when(F.col("annualized_vol") != 0, ann / F.col("annualized_vol")).alias("sharpe_ratio"),
        "max_drawdown",
    )


def fact_metrics(net: DataFrame, gross: DataFrame, tier_names: DataFrame) -> DataFrame:
    """Net metrics, gross cumulative return and cost drag per tier, plus the benchmark row."""
    g = gross.select("tier_key", F.col("cumulative_return").alias("cum_gross"))
    names = tier_names.select("tier_key", "tier_name").distinct().unionByName(
        tier_names.sparkSession.createDataFrame([(0, BENCHMARK_METRICS_NAME)], "tier_key int, tier_name string")
    )
    m = net.join(g, "tier_key").join(names, "tier_key")
    keys = F.create_map(*[F.lit(x) for kv in METRICS_SORT_KEYS.items() for x in kv])
    return m.select(
        "tier_name",
        "cumulative_return",
        "cum_gross",
        "annualized_return",
        "annualized_vol",
        "sharpe_ratio",
        "max_drawdown",
        (F.col("cum_gross") - F.col("cumulative_return")).alias("cost_drag"),
        F.coalesce(F.try_element_at(keys, F.col("tier_name")), F.lit(9)).cast("int").alias("sort_key"),
    )


def execution_lag_impact(days: DataFrame, weights: DataFrame, panel: DataFrame) -> DataFrame:
    """Performance of each tier if new weights earn the return of their own date (lag 0) or the next day's (lag 1).

    Both are summarised over the tier's backtest days after its first rebalance.
    """
    first = weights.where(F.col("status") == "optimal").groupBy("tier_key").agg(F.min("rebal_date").alias("first"))
    found = []
    for lag in (0, 1):
        costs = turnover_costs(asof_rebalance(days, weights, lag), weights, panel)
        returns = costs.join(first, "tier_key").where("price_date > first").select("tier_key", "price_date", F.col("net_return").alias("daily_return"))
        metrics = performance_metrics(equity_curve(returns, "tier_key", "price_date"))
        found.append(metrics.withColumn("execution_lag", F.lit(lag)))
    measures = [c for c in metrics.columns if c != "tier_key"]
    return found[0].unionByName(found[1]).select("tier_key", "execution_lag", *measures)


FACTORS = ("mkt_rf", "smb", "hml")
MISSING_FACTOR = -99.99


def _regressed(months: pd.DataFrame) -> pd.DataFrame:
    """Least squares of one series' monthly excess returns on the factors; a series has a few hundred months."""
    x = np.column_stack([np.ones(len(months)), months[list(FACTORS)].to_numpy(float)])
    y = months["excess"].to_numpy(float)
    found = [None] * 5
    if len(y) >= 5 and np.linalg.matrix_rank(x) == x.shape[1]:
        fit = np.linalg.lstsq(x, y, rcond=None)[0]
        spread = ((y - y.mean()) ** 2).sum()
        found = [*fit, 1 - ((y - x @ fit) ** 2).sum() / spread if spread > 1e-24 else None]
    return pd.DataFrame([[months["tier_key"].iloc[0], len(y), *found]])


def factor_exposures(curves: DataFrame, factors: DataFrame) -> DataFrame:
    """Regression of each series' monthly excess return on the market factors.

    A series' first and last months are partial and left out, and so are
    months without all factors. With fewer than 5 months or dependent factors
    the coefficients are null.
    """
    month = F.trunc("price_date", "month").alias("month")
    monthly = curves.groupBy("tier_key", month).agg((F.product(F.col("daily_return") + 1) - 1).alias("r"))
    series = Window.partitionBy("tier_key")
    whole = monthly.select("*", F.min("month").over(series).alias("first"), F.max("month").over(series).alias("last"))
    names = [*FACTORS, "rf"]
    known = factors.where(" and ".join(f"{c} is not null and not isnan({c}) and {c} <> {MISSING_FACTOR}" for c in names))
    rates = known.select(F.trunc("month_end_date", "month").alias("month"), *((F.col(c) / 100).alias(c) for c in names))
    rows = whole.where("month > first and month < last").join(rates, "month", "left").select(
        "tier_key", *FACTORS, (F.col("r") - F.col("rf")).alias("excess")
    )
    schema = "tier_key int, n_months bigint, alpha double, beta_mkt double, beta_smb double, beta_hml double, r_squared double"
    fitted = rows.where("excess is not null").groupBy("tier_key").applyInPandas(_regressed, schema)
    return curves.select("tier_key").distinct().join(fitted, "tier_key", "left").withColumn("n_months", F.coalesce("n_months", F.lit(0).cast("bigint")))


class Backtest:
    """The backtest of one set of target weights over the fund panel."""

    def __init__(self, spark: SparkSession, risk: RiskModel, weights: DataFrame):
        self.spark = spark
        self.risk = risk
        self.weights = weights
        self.wide = risk.wide
        self.days = backtest_days(self.wide, weights)
        self.asof = materialize(asof_rebalance(self.days, weights))
        self.costs = materialize(turnover_costs(self.asof, weights, risk.fs.panel))
        self.bench = benchmark_series(self.wide, self.days)

    def gross_returns(self) -> DataFrame:
        return self.costs.select("tier_key", "price_date", "gross_return")

    def curves(self, net: bool = True) -> DataFrame:
        return equity_curves(self.costs, self.bench, net)

    def metrics(self) -> DataFrame:
        return fact_metrics(
            performance_metrics(self.curves(True)), performance_metrics(self.curves(False)), self.risk.tiers
        )

    def fact_backtest(self) -> DataFrame:
        names = self.risk.tiers.select("tier_key", "tier_name").distinct().unionByName(
            self.spark.createDataFrame([(0, BENCHMARK_BACKTEST_NAME)], "tier_key int, tier_name string")
        )
        return self.curves(True).join(names, "tier_key").select(
            F.col("price_date").alias("date"), "daily_return", "equity", "drawdown", "tier_key", "tier_name"
        )


def baseline_backtest(spark: SparkSession, root: str) -> Backtest:
    """Backtest of the persistence-forecast weights."""
    risk = RiskModel(spark, root)
    return Backtest(spark, risk, risk.weights())


# --------------------------------------------------------------------------
# jobs over raw tables


def build_asof_rebalance(spark: SparkSession, root: str) -> DataFrame:
    """Backtest days mapped to the latest rebalance of each tier."""
    return baseline_backtest(spark, root).asof


def build_portfolio_returns(spark: SparkSession, root: str) -> DataFrame:
    """Gross daily return of each tier with drifting weights."""
    return baseline_backtest(spark, root).gross_returns()


def build_turnover_costs(spark: SparkSession, root: str) -> DataFrame:
    """Turnover, cost and net return of each tier and day."""
    return baseline_backtest(spark, root).costs


def build_equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Net equity and drawdown of each tier and the benchmark."""
    return baseline_backtest(spark, root).curves(True)


def build_performance_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Summary metrics of each net series and the benchmark."""
    return performance_metrics(baseline_backtest(spark, root).curves(True))


def build_baseline_allocation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Metrics table of the whole backtest with persistence forecasts."""
    return baseline_backtest(spark, root).metrics()


def build_factor_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Market factor exposures of every tier and the benchmark."""
    return factor_exposures(baseline_backtest(spark, root).curves(True), fact_factor_returns(read_table(spark, root, "factor_rows")))


def build_execution_lag_impact(spark: SparkSession, root: str) -> DataFrame:
    """How much each tier's performance rests on trading at once."""
    test = baseline_backtest(spark, root)
    return execution_lag_impact(test.days, test.weights, test.risk.fs.panel)
