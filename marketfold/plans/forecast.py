"""Volatility forecasts: pooled model, walk-forward refits, hybrid forecast,
and the tier weights, backtest and reports built from them.

The pooled model is an MLlib ``GBTRegressor`` trained on the time split. The
walk-forward forecast refits the same regressor at every usable rebalance date
on strictly earlier rows, several fits at a time. As that takes hours for many
dates, the jobs built on a forecast take it as an input, and use the trailing
volatility where none is given.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.constants import BENCHMARK_BACKTEST_NAME, FEATURES, LABEL, ML_ASSETS
from marketfold.plans.backtest import Backtest, performance_metrics
from marketfold.plans.features import features_complete
from marketfold.plans.profiles import build_dim_user_profile, load_user_profiles
from marketfold.plans.publish import publish
from marketfold.plans.risk import RiskModel, complete_vols, covariance, reported
from marketfold.session import materialize
from marketfold.sources.raw import table_version

GBT_PARAMS = dict(maxIter=300, maxDepth=4, stepSize=0.03, subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=42)
TRAIN_PARTITIONS = 4


def fit_regressor(train: DataFrame, partitions: int = TRAIN_PARTITIONS, **params):
    """Boosted-tree regressor of the forward volatility on complete ``train`` rows.

    Boosting passes over its input once per tree, so the assembled rows are
    cached. Rows are sampled per partition: ``partitions`` belongs to the
    model's settings, and rows are dealt to them by ticker and date, so a fit
    does not depend on the cluster.
    """
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train)
    dealt = assembled.repartition(partitions, "ticker", "price_date").sortWithinPartitions("ticker", "price_date")
    data = dealt.select("features", LABEL).cache()
    try:
        return GBTRegressor(labelCol=LABEL, featuresCol="features", lossType="squared", **{**GBT_PARAMS, **params}).fit(data)
    finally:
        data.unpersist()


def fit_pooled_model(split: DataFrame):
    """The regressor of all funds' 'train' rows."""
    return fit_regressor(split.where(F.col("split") == "train"))


def score_test(model, split: DataFrame) -> DataFrame:
    """Model predictions on the 'test' rows, next to the label and the baseline."""
    test = split.where(F.col("split") == "test")
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(test)
    return model.transform(assembled).select("ticker", "price_date", LABEL, "vol_21", "prediction")


def feature_importance(spark: SparkSession, model) -> DataFrame:
    """Importance of each feature in the pooled model, ranked."""
    imp = model.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(FEATURES, imp)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return df.withColumn("rank", rank.cast("int"))


def forecast_errors(scored: DataFrame) -> DataFrame:
    """RMSE and MAE of the model and of the persistence baseline, and the improvement."""
    e = F.col("prediction") - F.col(LABEL)
    b = F.col("vol_21") - F.col(LABEL)
    agg = scored.agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(e * e)).alias("model_rmse"),
        F.avg(F.abs(e)).alias("model_mae"),
        F.sqrt(F.avg(b * b)).alias("base_rmse"),
        F.avg(F.abs(b)).alias("base_mae"),
    )
    return agg.withColumn(
        "improvement_pct", (F.col("base_rmse") - F.col("model_rmse")) / F.col("base_rmse") * 100
    )


def errors_by_asset(scored: DataFrame) -> DataFrame:
    """Per-fund and pooled error breakdown (a rollup over ticker)."""
    e = F.col("prediction") - F.col(LABEL)
    b = F.col("vol_21") - F.col(LABEL)
    agg = scored.rollup("ticker").agg(
        F.grouping("ticker").alias("g"),
        F.count("*").alias("n"),
        F.avg(LABEL).alias("mean_target"),
        F.sqrt(F.avg(b * b)).alias("base_rmse"),
        F.sqrt(F.avg(e * e)).alias("model_rmse"),
    )
    return agg.select(
        F.when(F.col("g") == 1, F.lit("POOLED")).otherwise(F.col("ticker")).alias("ticker"),
        "n",
        "mean_target",
        "base_rmse",
        "model_rmse",
        F.when(F.col("base_rmse") == 0, F.lit(0.0))
        .otherwise((F.col("base_rmse") - F.col("model_rmse")) / F.col("base_rmse") * 100)
        .alias("improvement_pct"),
        F.when(F.col("mean_target") != 0, F.col("model_rmse") / F.col("mean_target")).alias("rmse_over_mean"),
    )


def walk_forward_forecast(training: DataFrame, features: DataFrame, coverage: DataFrame, at_once: int = 8, **params) -> DataFrame:
    """Refit at each usable date on rows strictly before it and forecast that date's funds.

    ``training`` and ``features`` are read once per date and should be
    materialised. ``at_once`` fits share the cluster; ``params`` replace the
    regressor's settings.
    """
    dates = sorted(r[0] for r in coverage.where(F.col("status") == "usable").select("rebal_date").collect())  # one a month
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def forecast(day) -> DataFrame:
        model = fit_regressor(training.where(F.col("price_date") < F.lit(day)), **params)
        rows = features.where(features_complete() & (F.col("price_date") == F.lit(day)))
        return materialize(
            model.transform(assembler.transform(rows)).select(F.col("price_date").alias("rebal_date"), "ticker", "vol_21", F.col("prediction").alias("vol_hat_ml"))
        )

    with ThreadPoolExecutor(at_once) as pool:
        found = list(pool.map(forecast, dates))
    empty = training.sparkSession.createDataFrame([], "rebal_date date, ticker string, vol_21 double, vol_hat_ml double")
    return reduce(DataFrame.unionByName, found, empty)


def hybrid_forecast(walk: DataFrame, ml_assets: tuple[str, ...] = ML_ASSETS) -> DataFrame:
    """Model forecast for the ``ml_assets`` funds, trailing volatility for the others.

    Where no model has made a forecast (null), the trailing volatility stands in and is marked so.
    """
    ml = F.col("ticker").isin(*ml_assets) & F.col("vol_hat_ml").isNotNull()
    return walk.select(
        "rebal_date",
        "ticker",
        F.when(ml, F.col("vol_hat_ml")).otherwise(F.col("vol_21")).alias("vol_hat"),
        F.when(ml, F.lit("ml")).otherwise(F.lit("baseline")).alias("source"),
    )


# --------------------------------------------------------------------------
# per-session cache of the expensive intermediates

INPUTS = ("fund_history", "benchmark_history", "nightly_bars")
_CACHE: dict[tuple[str, str, str], object] = {}


def _cached(spark: SparkSession, root: str, name: str, build):
    # Keyed by the application, so that no session sees another's results, and
    # by the files of the inputs, so that newly landed data is noticed.
    key = (spark.sparkContext.applicationId, table_version(spark, root, INPUTS), name)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def risk_model(spark: SparkSession, root: str) -> RiskModel:
    return _cached(spark, root, "risk", lambda: RiskModel(spark, root))


def pooled_model(spark: SparkSession, root: str):
    rm = risk_model(spark, root)
    return _cached(spark, root, "pooled", lambda: (fit_pooled_model(rm.fs.split()), materialize(rm.fs.split())))


def default_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The trailing volatility in the place of a walk-forward forecast."""
    vols = risk_model(spark, root).vols
    return vols.select("rebal_date", "ticker", F.col("vol").alias("vol_21"), F.lit(None).cast("double").alias("vol_hat_ml"))


def tier_weights(spark: SparkSession, root: str, forecast: DataFrame | None = None) -> DataFrame:
    """Optimal weights from hybrid forecasts and shrunk correlations, with status."""
    rm = risk_model(spark, root)

    def build():
        hyb = hybrid_forecast(default_forecast(spark, root) if forecast is None else forecast)
        vols = hyb.select("rebal_date", "ticker", F.col("vol_hat").alias("vol"))
        return rm.weights(covariance(rm.corr, complete_vols(vols)))

    return build() if forecast is not None else _cached(spark, root, "weights", build)


def ml_backtest(spark: SparkSession, root: str) -> Backtest:
    rm = risk_model(spark, root)
    return _cached(spark, root, "backtest", lambda: Backtest(spark, rm, tier_weights(spark, root)))


def fact_tier_weights(spark: SparkSession, root: str) -> DataFrame:
    return tier_weights(spark, root).where(F.col("status") == "optimal").select(
        "rebal_date", "tier_key", "tier_name", "ticker", "weight"
    )


def fact_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _cached(spark, root, "fact_backtest", lambda: materialize(ml_backtest(spark, root).fact_backtest()))


# --------------------------------------------------------------------------
# reports over the result tables


def growth_vs_benchmark(backtest: DataFrame, tier: str = "moderate") -> DataFrame:
    """Daily growth of one unit for a tier and the benchmark, to 3 places."""
    return (
        backtest.where(F.col("tier_name").isin(tier, BENCHMARK_BACKTEST_NAME))
        .select("date", "tier_name", F.round("equity", 3).alias("growth_of_1"))
        .orderBy("date", "tier_name")
    )


def drawdown_vs_benchmark(backtest: DataFrame, tier: str = "moderate") -> DataFrame:
    """Maximum drawdown in percent of a tier and the benchmark."""
    return (
        backtest.where(F.col("tier_name").isin(tier, BENCHMARK_BACKTEST_NAME))
        .groupBy("tier_name")
        .agg(F.round(F.min("drawdown") * 100, 2).alias("max_drawdown_pct"))
        .orderBy(F.desc("max_drawdown_pct"))
    )


def tier_kpis(backtest: DataFrame) -> DataFrame:
    """Mean daily return, ending equity and maximum drawdown per series."""
    return backtest.groupBy("tier_name").agg(
        F.avg("daily_return").alias("avg_daily_return"),
        F.max(F.struct("date", "equity"))["equity"].alias("ending_equity"),
        F.min("drawdown").alias("max_drawdown"),
    )


def tier_allocation(weights: DataFrame, tier: str = "moderate") -> DataFrame:
    """Mean weight per fund over all rebalances of a tier, in percent."""
    return (
        weights.where(F.col("tier_name") == tier)
        .groupBy("tier_name", "ticker")
        .agg(F.round(F.avg("weight") * 100, 2).alias("allocation_pct"))
        .orderBy(F.desc("allocation_pct"))
    )


def profile_portfolios(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """Each investor's tier weights over all rebalances (null row for an orphan)."""
    w = weights.select(F.col("tier_name").alias("final_tier_name"), "rebal_date", "ticker", "weight")
    # The join key has five values, so a shuffle join would put each tier's
    # investors in one task. The weights are bounded by tiers x rebalance
    # months x funds and are broadcast instead.
    return profiles.select("persona_id", "final_tier_name").join(F.broadcast(w), "final_tier_name", "left").select(
        "persona_id", "final_tier_name", "rebal_date", "ticker", "weight"
    )


def orphan_profiles(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """Weight rows of each investor's tier; zero marks an orphan.

    Weight rows are counted per tier first, so the join is one row per investor.
    """
    per_tier = weights.groupBy(F.col("tier_name").alias("final_tier_name")).agg(F.count("*").alias("n"))
    # One row per tier: broadcast, so the investors are never shuffled by tier.
    return profiles.join(F.broadcast(per_tier), "final_tier_name", "left").select(
        "persona_id", "label", "final_tier_name", F.coalesce("n", F.lit(0).cast("bigint")).alias("n_weight_rows")
    )


def investor_growth_paths(profiles: DataFrame, backtest: DataFrame) -> DataFrame:
    """Each investor's tier ending equity and worst drawdown, next to the benchmark's."""
    k = tier_kpis(backtest)
    bench = k.where(F.col("tier_name") == BENCHMARK_BACKTEST_NAME)
    b_end = bench.select("ending_equity").scalar()
    b_dd = bench.select("max_drawdown").scalar()
    tiers = k.select(F.col("tier_name").alias("final_tier_name"), "ending_equity", "max_drawdown")
    # One row per series: broadcast, so the investors are never shuffled by tier.
    return profiles.join(F.broadcast(tiers), "final_tier_name", "left").select(
        "persona_id",
        "final_tier_name",
        "ending_equity",
        "max_drawdown",
        b_end.alias("benchmark_ending_equity"),
        b_dd.alias("benchmark_max_drawdown"),
    )


RESULT_TABLES = ("dim_user_profile", "fact_tier_weights", "fact_backtest", "fact_metrics")


def result_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each persisted result table."""
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


# --------------------------------------------------------------------------
# jobs over raw tables


def build_fit_volatility_model(spark: SparkSession, root: str) -> DataFrame:
    """Pooled model predictions on the test split."""
    model, split = pooled_model(spark, root)
    return score_test(model, split)


def build_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Feature importances of the pooled model."""
    model, _ = pooled_model(spark, root)
    return feature_importance(spark, model)


def build_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Model against baseline errors on the test split."""
    model, split = pooled_model(spark, root)
    return forecast_errors(score_test(model, split))


def build_errors_by_asset(spark: SparkSession, root: str) -> DataFrame:
    """Per-fund and pooled test errors."""
    model, split = pooled_model(spark, root)
    return errors_by_asset(score_test(model, split))


def build_hybrid_forecast(spark: SparkSession, root: str, forecast: DataFrame | None = None) -> DataFrame:
    """Hybrid volatility forecast per rebalance date and fund, from ``forecast`` or the trailing volatility."""
    return hybrid_forecast(default_forecast(spark, root) if forecast is None else forecast)


def build_fact_tier_weights(spark: SparkSession, root: str) -> DataFrame:
    """Monthly target weights of the five tiers from hybrid forecasts, published.

    Failed solves are reported on stdout and left out of the table.
    """
    reported(tier_weights(spark, root))
    return publish(fact_tier_weights(spark, root), "fact_tier_weights")


def build_fact_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Daily net return, equity and drawdown of each tier and the benchmark, published."""
    return publish(fact_backtest(spark, root), "fact_backtest")


def build_fact_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Net and gross performance metrics with cost drag, published."""
    return publish(ml_backtest(spark, root).metrics(), "fact_metrics")


def build_growth_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Growth of one unit of the moderate tier next to the benchmark."""
    return growth_vs_benchmark(fact_backtest(spark, root))


def build_drawdown_vs_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Maximum drawdown of the moderate tier next to the benchmark."""
    return drawdown_vs_benchmark(fact_backtest(spark, root))


def build_tier_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures per tier and the benchmark."""
    return tier_kpis(fact_backtest(spark, root))


def build_tier_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Average allocation of the moderate tier per fund."""
    return tier_allocation(fact_tier_weights(spark, root))


def build_profile_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """Tier weights attached to every investor."""
    return profile_portfolios(load_user_profiles(spark, root), fact_tier_weights(spark, root))


def build_orphan_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Weight rows per investor's tier."""
    return orphan_profiles(load_user_profiles(spark, root), fact_tier_weights(spark, root))


def build_investor_growth_paths(spark: SparkSession, root: str) -> DataFrame:
    """Growth and drawdown of each investor's tier next to the benchmark."""
    return investor_growth_paths(load_user_profiles(spark, root), fact_backtest(spark, root))


def build_result_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four result tables, each read back from the files that a run published."""
    built = (build_dim_user_profile, build_fact_tier_weights, build_fact_backtest, build_fact_metrics)
    return result_row_counts({name: build(spark, root) for name, build in zip(RESULT_TABLES, built)})
