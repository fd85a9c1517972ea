"""Invariants of the learned forecasts, the tier weights and the backtest built on them."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketfold.constants import FEATURES, FUNDS, LABEL
from marketfold.plans import forecast
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_walk_forward_refits_on_earlier_rows_only(spark):
    # Made-up features: the label equals the trailing volatility until 2024-03-01 and is ten times that from then on.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    rows = [
        (t, d, *(0.01 * (i % 7 + 1) + k / 1e3 for k in range(len(FEATURES))), 0.01 * (i % 7 + 1) * (10 if d >= dt.date(2024, 3, 1) else 1))
        for t in FUNDS
        for i, d in enumerate(days)
    ]
    schema = "ticker string, price_date date, " + ", ".join(f"{c} double" for c in (*FEATURES, LABEL))
    table = spark.createDataFrame(rows, schema)
    coverage = spark.createDataFrame([(dt.date(2024, 3, 1), "usable"), (dt.date(2024, 2, 1), "skipped"), (dt.date(2024, 3, 29), "usable")], "rebal_date date, status string")
    walk = forecast.walk_forward_forecast(table, table, coverage, maxIter=5, stepSize=0.3)
    found = {(r.rebal_date, r.ticker): r for r in walk.collect()}
    assert len(found) == 2 * len(FUNDS) and all(math.isfinite(r.vol_hat_ml) for r in found.values())
    assert found[(dt.date(2024, 3, 1), "SPY")].vol_hat_ml < 0.08 < found[(dt.date(2024, 3, 29), "SPY")].vol_hat_ml
    hybrid = {r.ticker: r for r in forecast.hybrid_forecast(walk.where("rebal_date = '2024-03-29'")).collect()}
    assert hybrid["GLD"].source == "ml" and hybrid["GLD"].vol_hat == found[(dt.date(2024, 3, 29), "GLD")].vol_hat_ml
    assert hybrid["BIL"].source == "baseline" and hybrid["BIL"].vol_hat == found[(dt.date(2024, 3, 29), "BIL")].vol_21


def test_default_forecast_is_the_trailing_volatility(spark, root):
    rows = forecast.build_hybrid_forecast(spark, root).collect()
    usable = forecast.risk_model(spark, root).fs.coverage().where(F.col("status") == "usable").count()
    assert len(rows) == usable * len(FUNDS) and all(r.vol_hat > 0 and r.source == "baseline" for r in rows)


def test_tier_weights_are_feasible(spark, root):
    w = forecast.build_fact_tier_weights(spark, root)
    tiers = forecast.risk_model(spark, root).tiers
    sums = w.groupBy("rebal_date", "tier_key").agg(F.sum("weight").alias("s"), F.count("*").alias("n"))
    assert sums.where((F.abs(F.col("s") - 1) > 1e-9) | (F.col("n") != len(FUNDS))).count() == 0
    out = w.join(tiers.select("tier_key", "ticker", "min_weight", "max_weight"), ["tier_key", "ticker"])
    bad = (F.col("weight") < F.col("min_weight") - 1e-4) | (F.col("weight") > F.col("max_weight") + 1e-4)
    assert out.where(bad).count() == 0


def test_backtest_equity_is_running_product(spark, root):
    bt = forecast.build_fact_backtest(spark, root)
    w = Window.partitionBy("tier_key").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    check = bt.withColumn("eq2", F.product(F.col("daily_return") + 1).over(w)).withColumn(
        "dd2", F.col("eq2") / F.max("eq2").over(w) - 1
    )
    assert check.where((F.abs(F.col("equity") - F.col("eq2")) > 1e-9) | (F.abs(F.col("drawdown") - F.col("dd2")) > 1e-9)).count() == 0
    days = bt.groupBy("tier_key").count().collect()
    assert len(days) == 6 and len({r["count"] for r in days}) == 1
    metrics = {r.tier_name: r for r in forecast.build_fact_metrics(spark, root).collect()}
    assert metrics["SPY (benchmark)"].cost_drag == 0 and metrics["SPY (benchmark)"].sort_key == 6
    assert all(r.cum_gross >= r.cumulative_return - 1e-12 for r in metrics.values())


def test_pooled_model_reports(spark, root):
    imp = forecast.build_feature_importance(spark, root).collect()
    assert len(imp) == 5 and sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == [1, 2, 3, 4, 5]
    scored = forecast.build_fit_volatility_model(spark, root).collect()
    assert scored and all(math.isfinite(r.prediction) for r in scored)
    by = {r.ticker: r for r in forecast.build_errors_by_asset(spark, root).collect()}
    assert by["POOLED"].n == len(scored)
    err = forecast.build_forecast_errors(spark, root).first()
    assert err.n_rows == len(scored) and err.model_rmse >= 0
