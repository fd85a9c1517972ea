"""Shrunk correlations, covariances, their diagnostics and the allocation problems.

Correlation windows are the last 126 rows of the wide return table up to each
rebalance date. Each window is materialised by exploding the row indices it
covers and equi-joining them to the indexed wide table, so a date's window is
126 rows no matter how long the history is. With the five fund returns in one
row, all 25 pairwise statistics are plain column aggregates of that row: no
self-join over asset pairs is needed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.constants import FUNDS
from marketfold.operators.minvar import solve_batches
from marketfold.operators.prefix import rows_before
from marketfold.plans.curate import dim_risk_tier
from marketfold.plans.features import FeatureSet, returns_wide
from marketfold.session import materialize

def indexed_wide(panel: DataFrame, assets: tuple[str, ...] = FUNDS) -> DataFrame:
    """Wide returns with a dense row index in date order (1 + dates before)."""
    wide = returns_wide(panel, assets)
    idx = rows_before(wide.select("price_date"), "price_date").select("price_date", (F.col("before") + 1).alias("idx"))
    return wide.join(idx, "price_date")


def shrunk_correlation(
    wide: DataFrame, dates: DataFrame, window: int = 126, assets: tuple[str, ...] = FUNDS
) -> DataFrame:
    """Ledoit-Wolf correlation (target the identity) over each date's trailing window.

    ``wide`` is ``indexed_wide``; ``dates`` has a ``rebal_date`` column. A
    date is skipped when its window is short, holds a null or has a constant
    column. Returns (rebal_date, ticker_i, ticker_j, corr, lambda).
    """
    at = dates.select("rebal_date").distinct().join(
        wide.select(F.col("price_date").alias("rebal_date"), F.col("idx").alias("k")), "rebal_date"
    )
    spread = at.where(F.col("k") >= window).select(
        "rebal_date", F.explode(F.sequence(F.col("k") - (window - 1), F.col("k"))).alias("idx")
    )
    rows = spread.join(wide.drop("price_date"), "idx")
    w = Window.partitionBy("rebal_date")
    z = rows.select(
        "rebal_date",
        *[
            ((F.col(a) - F.avg(a).over(w)) / F.stddev_pop(a).over(w)).alias(f"z{i}")
            for i, a in enumerate(assets)
        ],
        *[F.count(a).over(w).alias(f"n{i}") for i, a in enumerate(assets)],
        *[F.stddev_pop(a).over(w).alias(f"s{i}") for i, a in enumerate(assets)],
    )
    pairs = list(product(range(len(assets)), repeat=2))
    valid = F.lit(True)
    for i in range(len(assets)):
        valid = valid & (F.col(f"n{i}") == window) & (F.col(f"s{i}") > 0)
    z = z.where(valid)
    stats = z.groupBy("rebal_date").agg(
        *[F.avg(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"S_{i}_{j}") for i, j in pairs],
        *[F.avg(F.col(f"z{i}") ** 2 * F.col(f"z{j}") ** 2).alias(f"Q_{i}_{j}") for i, j in pairs],
    )
    d2 = sum((F.col(f"S_{i}_{j}") - (1.0 if i == j else 0.0)) ** 2 for i, j in pairs)
    b2 = sum(F.col(f"Q_{i}_{j}") - F.col(f"S_{i}_{j}") ** 2 for i, j in pairs) / window
    lam = F.when(d2 == 0, F.lit(0.0)).otherwise(F.least(b2, d2) / d2)
    with_lam = stats.withColumn("lambda", lam)
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(assets[i]).alias("ticker_i"),
                    F.lit(assets[j]).alias("ticker_j"),
                    ((1 - F.col("lambda")) * F.col(f"S_{i}_{j}") + F.col("lambda") * (1.0 if i == j else 0.0)).alias(
                        "corr"
                    ),
                )
                for i, j in pairs
            ]
        )
    ).alias("c")
    return with_lam.select("rebal_date", cells, "lambda").select(
        "rebal_date", "c.ticker_i", "c.ticker_j", "c.corr", "lambda"
    )


def complete_vols(vols: DataFrame, assets: tuple[str, ...] = FUNDS) -> DataFrame:
    """Forecasts (rebal_date, ticker, vol) of dates that have one for every asset."""
    ok = vols.where(F.col("vol").isNotNull() & F.col("ticker").isin(*assets))
    full = ok.groupBy("rebal_date").agg(F.count_distinct("ticker").alias("n")).where(F.col("n") == len(assets))
    return ok.join(full.select("rebal_date"), "rebal_date", "left_semi")


def covariance(corr: DataFrame, vols: DataFrame) -> DataFrame:
    """cov_ij = vol_i * corr_ij * vol_j; dates lacking any forecast are skipped."""
    v = complete_vols(vols)
    vi = v.select("rebal_date", F.col("ticker").alias("ticker_i"), F.col("vol").alias("vol_i"))
    vj = v.select("rebal_date", F.col("ticker").alias("ticker_j"), F.col("vol").alias("vol_j"))
    return (
        corr.join(vi, ["rebal_date", "ticker_i"])
        .join(vj, ["rebal_date", "ticker_j"])
        .select("rebal_date", "ticker_i", "ticker_j", (F.col("vol_i") * F.col("corr") * F.col("vol_j")).alias("cov"))
    )


def _min_eigenvalue(flat: pd.Series) -> pd.Series:
    n = len(FUNDS)
    mats = np.stack([np.asarray(x, dtype=float).reshape(n, n) for x in flat])
    mats = (mats + np.transpose(mats, (0, 2, 1))) / 2
    return pd.Series(np.linalg.eigvalsh(mats)[:, 0])


def _flat_matrix(value: str, assets: tuple[str, ...] = FUNDS):
    return F.array(
        *[F.max(F.when((F.col("ticker_i") == a) & (F.col("ticker_j") == b), F.col(value))) for a in assets for b in assets]
    )


def matrix_diagnostics(corr: DataFrame, cov: DataFrame, vols: DataFrame) -> DataFrame:
    """Least eigenvalues and diagonal checks of each date's correlation and covariance.

    Matrices are gathered as 25-element arrays by conditional aggregation and
    their eigenvalues computed in vectorised batches by a pandas UDF.
    """
    min_eig = F.pandas_udf(_min_eigenvalue, "double")
    c = corr.join(cov.select("rebal_date"), "rebal_date", "left_semi").groupBy("rebal_date").agg(
        _flat_matrix("corr").alias("cm"),
        F.max(F.when(F.col("ticker_i") == F.col("ticker_j"), F.abs(F.col("corr") - 1))).alias("corr_diag_err"),
    )
    v = complete_vols(vols).select(F.col("ticker").alias("ticker_i"), "rebal_date", "vol")
    diag = cov.where(F.col("ticker_i") == F.col("ticker_j")).join(v, ["rebal_date", "ticker_i"])
    s = cov.groupBy("rebal_date").agg(_flat_matrix("cov").alias("sm"))
    dg = diag.groupBy("rebal_date").agg(
        F.bool_and(F.abs(F.col("cov") - F.col("vol") ** 2) <= 1e-9 * F.col("vol") ** 2).alias("cov_diag_ok")
    )
    out = c.join(s, "rebal_date").join(dg, "rebal_date", "left")
    out = out.select(
        "rebal_date", min_eig("cm").alias("min_eig_corr"), min_eig("sm").alias("min_eig_cov"), "corr_diag_err", "cov_diag_ok"
    )
    return out.select(
        "rebal_date",
        "min_eig_corr",
        "min_eig_cov",
        (F.col("min_eig_corr") >= -1e-8).alias("corr_psd"),
        (F.col("min_eig_cov") >= -1e-8).alias("cov_psd"),
        (F.col("corr_diag_err") <= 0.05).alias("corr_diag_ok"),
        F.coalesce("cov_diag_ok", F.lit(False)).alias("cov_diag_ok"),
    )


def allocation_problems(cov: DataFrame, tiers: DataFrame, assets: tuple[str, ...] = FUNDS) -> DataFrame:
    """Every covariance date with every tier and fund: bounds by ticker and the covariance row."""
    rows = cov.groupBy("rebal_date", F.col("ticker_i").alias("ticker")).agg(
        F.array(*[F.max(F.when(F.col("ticker_j") == a, F.col("cov"))) for a in assets]).alias("cov_row")
    )
    bounds = tiers.where(F.col("ticker").isin(*assets)).select("tier_key", "tier_name", "ticker", "min_weight", "max_weight")
    return rows.join(bounds, "ticker").select(
        "rebal_date", "tier_key", "tier_name", "ticker", "min_weight", "max_weight", "cov_row"
    )


def min_variance_weights(problems: DataFrame, assets: tuple[str, ...] = FUNDS) -> DataFrame:
    """Bounded minimum-variance weights per (rebal_date, tier); failed problems keep null weights."""

    def by_asset(col: str):
        return F.array(*[F.max(F.when(F.col("ticker") == a, F.col(col))) for a in assets])

    one = problems.groupBy("rebal_date", "tier_key", "tier_name").agg(
        F.flatten(by_asset("cov_row")).alias("cov"),
        by_asset("min_weight").alias("lo"),
        by_asset("max_weight").alias("hi"),
    )
    # Problems are few rows but heavy to solve: spread them over explicit
    # partitions, which adaptive execution does not coalesce into one task.
    parts = max(1, problems.sparkSession.sparkContext.defaultParallelism * 2)
    solved = one.repartition(parts, "rebal_date", "tier_key").mapInPandas(
        solve_batches, "rebal_date date, tier_key int, tier_name string, weights array<double>, status string"
    )
    tick = F.array(*[F.lit(a) for a in assets])
    return solved.select(
        "rebal_date",
        "tier_key",
        "tier_name",
        F.posexplode(tick).alias("pos", "ticker"),
        "weights",
        "status",
    ).select(
        "rebal_date", "tier_key", "tier_name", "ticker", F.try_element_at("weights", F.col("pos") + 1).alias("weight"), "status"
    )


def tier_feasibility(tiers: DataFrame) -> DataFrame:
    """Per tier: the bound sums and whether a fully invested portfolio can meet them."""
    sums = tiers.groupBy("tier_key", "tier_name").agg(
        F.sum("min_weight").alias("sum_min"), F.sum("max_weight").alias("sum_max")
    )
    return sums.withColumn("feasible", (F.col("sum_min") <= 1 + 1e-12) & (F.col("sum_max") >= 1 - 1e-12))


def reported(weights: DataFrame) -> DataFrame:
    """``weights``, after a warning on stdout if any problem was not solved."""
    failed = weights.where(F.col("status") != "optimal").select("rebal_date", "tier_key").distinct().count()
    if failed:
        print(f"warning: {failed} allocation problems failed and have no weights")
    return weights


def weight_bound_violations(weights: DataFrame, tiers: DataFrame) -> DataFrame:
    """Solved and failed problems per tier and tickers that ever leave their bounds."""
    problems = weights.groupBy("tier_key", "tier_name", "rebal_date").agg(F.first("status").alias("status"))
    counts = problems.groupBy("tier_key", "tier_name").agg(
        F.count_if(F.col("status") == "optimal").alias("solved"),
        F.count_if(F.col("status") != "optimal").alias("failed"),
    )
    bounds = tiers.select("tier_key", "ticker", "min_weight", "max_weight")
    out = weights.join(bounds, ["tier_key", "ticker"])
    bad = (F.col("weight") < F.col("min_weight") - 1e-4) | (F.col("weight") > F.col("max_weight") + 1e-4)
    per_ticker = out.groupBy("tier_key", "ticker").agg(F.bool_or(F.coalesce(bad, F.lit(False))).alias("bad"))
    viol = per_ticker.groupBy("tier_key").agg(F.count_if("bad").alias("violating_assets"))
    return counts.join(viol, "tier_key", "left").select(
        "tier_key", "tier_name", "solved", "failed", F.coalesce("violating_assets", F.lit(0).cast("bigint")).alias("violating_assets")
    )


def persistence_vols(features: DataFrame, dates: DataFrame) -> DataFrame:
    """Trailing 21-row volatility of each fund on each date, as the forecast."""
    return features.join(dates.select(F.col("rebal_date").alias("price_date")).distinct(), "price_date").select(
        F.col("price_date").alias("rebal_date"), "ticker", F.col("vol_21").alias("vol")
    )


class RiskModel:
    """Usable dates, shrunk correlations and persistence covariances of one data root or of a given return panel.

    Dates in ``solved`` (``rebal_date``) stay usable but get no matrices.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, panel: DataFrame | None = None, solved: DataFrame | None = None):
        self.spark = spark
        self.fs = FeatureSet(spark, root, panel)
        with ThreadPoolExecutor(1) as pool:
            wide = pool.submit(lambda: materialize(indexed_wide(self.fs.panel)))
            self.usable = materialize(self.fs.coverage()).where(F.col("status") == "usable").select("rebal_date")
            self.wide = wide.result()
        due = self.usable if solved is None else self.usable.join(solved, "rebal_date", "left_anti")
        self.corr = materialize(shrunk_correlation(self.wide, due))
        self.vols = persistence_vols(self.fs.features, self.corr.select("rebal_date").distinct())
        self.cov = covariance(self.corr, self.vols)
        self.tiers = dim_risk_tier(spark)

    def problems(self, cov: DataFrame | None = None) -> DataFrame:
        return allocation_problems(self.cov if cov is None else cov, self.tiers)

    def weights(self, cov: DataFrame | None = None) -> DataFrame:
        return materialize(min_variance_weights(self.problems(cov)))


# --------------------------------------------------------------------------
# jobs over raw tables


def build_shrunk_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk correlation matrices at each usable rebalance date."""
    return RiskModel(spark, root).corr


def build_covariance_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Covariances from shrunk correlations and trailing volatility."""
    return RiskModel(spark, root).cov


def build_matrix_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalue and diagonal checks of every correlation and covariance matrix."""
    rm = RiskModel(spark, root)
    return matrix_diagnostics(rm.corr, rm.cov, rm.vols)


def build_allocation_problems(spark: SparkSession, root: str) -> DataFrame:
    """Every covariance date paired with every risk tier and fund."""
    return RiskModel(spark, root).problems()


def build_min_variance_weights(spark: SparkSession, root: str) -> DataFrame:
    """Minimum-variance weights of every date and tier; the number of failed solves is printed."""
    return reported(RiskModel(spark, root).weights())


def build_weight_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    """Solved and failed counts and bound violations per tier."""
    rm = RiskModel(spark, root)
    return weight_bound_violations(rm.weights(), rm.tiers)


# --------------------------------------------------------------------------
# the same results as DuckDB SQL (used as checks)


def _risk_sql() -> tuple[str, str]:
    from marketfold.plans.features import FEATURES_CTE

    funds = ", ".join(f"'{a}'" for a in FUNDS)
    long_rows = " UNION ALL ".join(
        f"SELECT rebal_date, idx, '{a}' AS ticker, {a} AS x FROM win" for a in FUNDS
    )
    cte = f"""{FEATURES_CTE},
wide_idx AS (SELECT *, row_number() OVER (ORDER BY price_date) AS idx FROM returns_wide),
usable AS (SELECT rebal_date FROM forecast_coverage WHERE status = 'usable'),
at_k AS (SELECT u.rebal_date, w.idx AS k FROM usable u JOIN wide_idx w ON w.price_date = u.rebal_date WHERE w.idx >= 126),
win AS (SELECT a.rebal_date, w.* FROM at_k a JOIN wide_idx w ON w.idx BETWEEN a.k - 125 AND a.k),
wlong AS ({long_rows}),
wstats AS (SELECT rebal_date, ticker, count(x) AS n, avg(x) AS mu, stddev_pop(x) AS sd FROM wlong GROUP BY rebal_date, ticker),
valid AS (SELECT rebal_date FROM wstats GROUP BY rebal_date HAVING count(*) FILTER (WHERE n = 126 AND sd > 0) = 5),
z AS (SELECT l.rebal_date, l.idx, l.ticker, (l.x - s.mu) / s.sd AS z
  FROM wlong l JOIN wstats s USING (rebal_date, ticker) JOIN valid v USING (rebal_date)),
pairs AS (SELECT a.rebal_date, a.ticker AS ticker_i, b.ticker AS ticker_j, avg(a.z * b.z) AS s,
    avg(a.z * a.z * b.z * b.z) AS q
  FROM z a JOIN z b ON a.rebal_date = b.rebal_date AND a.idx = b.idx GROUP BY a.rebal_date, a.ticker, b.ticker),
lw AS (SELECT rebal_date, sum(power(s - CASE WHEN ticker_i = ticker_j THEN 1 ELSE 0 END, 2)) AS d2,
    sum(q - s * s) / 126 AS b2 FROM pairs GROUP BY rebal_date),
shrunk_correlation AS (
  SELECT p.rebal_date, p.ticker_i, p.ticker_j,
    (1 - lam.l) * p.s + lam.l * CASE WHEN p.ticker_i = p.ticker_j THEN 1 ELSE 0 END AS corr, lam.l AS lambda
  FROM pairs p JOIN (SELECT rebal_date, CASE WHEN d2 = 0 THEN 0 ELSE least(b2, d2) / d2 END AS l FROM lw) lam
    USING (rebal_date)),
pvols AS (SELECT r.price_date AS rebal_date, r.ticker, r.vol_21 AS vol FROM rolling_features r
  WHERE r.ticker IN ({funds}) AND r.vol_21 IS NOT NULL
    AND r.price_date IN (SELECT DISTINCT rebal_date FROM shrunk_correlation)),
full_vols AS (SELECT * FROM pvols WHERE rebal_date IN
  (SELECT rebal_date FROM pvols GROUP BY rebal_date HAVING count(DISTINCT ticker) = 5)),
covariance_matrices AS (
  SELECT c.rebal_date, c.ticker_i, c.ticker_j, vi.vol * c.corr * vj.vol AS cov
  FROM shrunk_correlation c JOIN full_vols vi ON vi.rebal_date = c.rebal_date AND vi.ticker = c.ticker_i
    JOIN full_vols vj ON vj.rebal_date = c.rebal_date AND vj.ticker = c.ticker_j)"""
    return (
        f"WITH {cte} SELECT * FROM shrunk_correlation",
        f"WITH {cte} SELECT * FROM covariance_matrices",
    )


SHRUNK_CORRELATION_SQL, COVARIANCE_MATRICES_SQL = _risk_sql()
