"""Five-fund return panel, volatility features and labels, splits and calendars.

The panel stacks the asset-class funds' total returns with the benchmark's
price returns. Features are trailing row-count windows per ticker and the
label is the realised volatility of the next 30 rows. Everything that walks
over dates (folds, calendars) works on distinct dates, which are bounded by
the calendar, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.constants import ASSET_CLASS_FUNDS, BENCHMARK, FEATURES, FUNDS, LABEL, MIN_TRAIN_ROWS
from marketfold.operators.prefix import rows_before
from marketfold.operators.rolling import forward_vol, momentum, trailing_vol
from marketfold.session import materialize
from marketfold.plans.curate import FACT_ASSET_CLASS_CTE, FACT_BENCHMARK_CTE, load_fact_asset_class, load_fact_benchmark

PANEL_COLUMNS = ("ticker", "price_date", "daily_return")
FEATURE_COLUMNS = (*PANEL_COLUMNS, *FEATURES, LABEL)


def return_panel(asset_class: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Long (ticker, price_date, daily_return) panel of the five funds, without null returns."""
    funds = asset_class.where(F.col("ticker").isin(*ASSET_CLASS_FUNDS)).select(*PANEL_COLUMNS)
    bench = benchmark.where(F.col("ticker") == BENCHMARK).select(*PANEL_COLUMNS)
    return funds.unionByName(bench).where(F.col("daily_return").isNotNull())


def check_panel(panel: DataFrame) -> DataFrame:
    """Unique keys and no null returns, as one row of counts with an ``ok`` flag."""
    per_key = panel.groupBy("ticker", "price_date").agg(
        F.count("*").alias("n"), F.count_if(F.col("daily_return").isNull()).alias("nulls")
    )
    out = per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.sum("nulls").cast("bigint").alias("null_returns"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
        "duplicate_keys",
        F.coalesce("null_returns", F.lit(0).cast("bigint")).alias("null_returns"),
    )
    return out.withColumn("ok", (F.col("duplicate_keys") == 0) & (F.col("null_returns") == 0))


def assert_panel(check: DataFrame) -> None:
    """Fail when the panel check found a repeated key or a null return."""
    row = check.first()
    if not row["ok"]:
        raise ValueError(
            f"return panel check failed: {row['duplicate_keys']} repeated keys, {row['null_returns']} null returns"
        )


def rolling_features(panel: DataFrame) -> DataFrame:
    """Trailing volatility and momentum features and the forward 30-row label per ticker."""
    r = "daily_return"
    return panel.select(
        *PANEL_COLUMNS,
        trailing_vol(r, 21).alias("vol_21"),
        trailing_vol(r, 63).alias("vol_63"),
        momentum(r, 21).alias("mom_21"),
        momentum(r, 63).alias("mom_63"),
        momentum(r, 126).alias("mom_126"),
        forward_vol(r, 30).alias(LABEL),
    )


def features_complete() -> Column:
    """True when all five features are present."""
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def _within_tolerance(diff: Column, value: Column) -> Column:
    return diff <= F.lit(1e-12) * F.greatest(F.lit(1.0), F.abs(value))


def training_table(features: DataFrame) -> DataFrame:
    """Rows with all five features and the label present."""
    return features.dropna(subset=[*FEATURES, LABEL])


def _deviation(values: Column) -> Column:
    """Annualised sample deviation of an array, from its mean in a second pass over it."""

    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda t, x: t + x)

    mean = F.try_divide(total(values), F.size(values))
    squares = total(F.transform(values, lambda x: (x - mean) * (x - mean)))
    return F.sqrt(F.try_divide(squares, F.size(values) - 1)) * F.sqrt(F.lit(252.0))


def lookahead_audit(panel: DataFrame, training: DataFrame, feature_rows: int = 21, label_rows: int = 30) -> DataFrame:
    """Recompute vol_21 and the label of every training row by a separate route.

    Each row gets the numbered rows around it as one array. The numbers, not
    the frame, decide which of them belong to the feature and which to the
    label window, and both deviations are computed from the values themselves.
    The label window must start after the feature window ends. Every row is
    shuffled once, without its neighbours.
    """
    checked = training.select("ticker", "price_date", "vol_21", F.col(LABEL).alias("label"), F.lit(True).alias("checked"))
    series = Window.partitionBy("ticker").orderBy("price_date")
    numbered = panel.select(*PANEL_COLUMNS).join(checked, ["ticker", "price_date"], "left").withColumn("idx", F.row_number().over(series))
    near = F.collect_list(F.struct("idx", "price_date", "daily_return")).over(series.rowsBetween(-feature_rows, label_rows + 1))
    around = numbered.withColumn("near", near).where("checked")

    def rows(first: int, last: int) -> Column:
        return F.filter("near", lambda x: (x["idx"] - F.col("idx")).between(first, last))

    windows = around.select("ticker", "price_date", "vol_21", "label", rows(1 - feature_rows, 0).alias("f"), rows(1, label_rows).alias("l"))
    found = windows.select(
        "ticker",
        "price_date",
        "vol_21",
        "label",
        F.array_min("f.price_date").alias("feature_start"),
        F.array_max("f.price_date").alias("feature_end"),
        F.array_min("l.price_date").alias("label_start"),
        F.array_max("l.price_date").alias("label_end"),
        F.abs(_deviation(F.col("f.daily_return")) - F.col("vol_21")).alias("vol_21_diff"),
        F.abs(_deviation(F.col("l.daily_return")) - F.col("label")).alias("label_diff"),
        ((F.size("f") == feature_rows) & (F.size("l") == label_rows)).alias("full"),
    )
    passed = (
        (F.col("label_start") > F.col("feature_end"))
        & F.col("full")
        & _within_tolerance(F.col("vol_21_diff"), F.col("vol_21"))
        & _within_tolerance(F.col("label_diff"), F.col("label"))
    )
    return found.withColumn("passed", F.coalesce(passed, F.lit(False))).drop("vol_21", "label", "full")


def split_cutoff(training: DataFrame, q: float = 0.8) -> DataFrame:
    """Exact interpolated q-quantile of the row dates, as a day number and a date.

    Spark's exact percentile keeps one counter per distinct value, so its
    state is bounded by the number of distinct dates, not by the rows.
    """
    cut = training.agg(F.percentile(F.unix_date("price_date"), F.lit(q)).alias("cutoff"))
    return cut


def time_split(training: DataFrame, q: float = 0.8) -> DataFrame:
    """Label rows 'train' up to the interpolated q-quantile of dates and 'test' after it."""
    cutoff = split_cutoff(training, q).select("cutoff").scalar()
    day = F.unix_date("price_date")
    cutoff_day = training.where(day <= cutoff).select(F.max("price_date")).scalar()
    return training.select(
        "*",
        F.when(day <= cutoff, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        cutoff_day.alias("cutoff_day"),
    )


def approx_split_cutoff(training: DataFrame, q: float = 0.8, accuracy: int = 10_000) -> DataFrame:
    """Approximate q-quantile date with rank error about 1/accuracy, in one pass."""
    return training.agg(
        F.date_from_unix_date(F.percentile_approx(F.unix_date("price_date"), q, accuracy)).alias("cutoff_day"),
        F.count("*").alias("n_rows"),
    )


def common_window(training: DataFrame) -> DataFrame:
    """Latest first date to earliest last date across tickers, and the rows inside."""
    per = training.groupBy("ticker").agg(F.min("price_date").alias("lo"), F.max("price_date").alias("hi"))
    bounds = per.agg(
        F.max("lo").alias("common_start"), F.min("hi").alias("common_end"), F.count("*").alias("tickers")
    )
    start = bounds.select("common_start").scalar()
    end = bounds.select("common_end").scalar()
    rows = training.where(F.col("price_date").between(start, end)).select(F.count("*")).scalar()
    return bounds.select("common_start", "common_end", "tickers", F.coalesce(rows, F.lit(0)).alias("rows"))


def rebalance_calendar(features: DataFrame, window: DataFrame) -> DataFrame:
    """Last observed date of each month inside the common window."""
    start = window.select("common_start").scalar()
    end = window.select("common_end").scalar()
    dates = features.where(F.col("price_date").between(start, end)).select("price_date").distinct()
    monthly = dates.groupBy(F.year("price_date").alias("year"), F.month("price_date").alias("month")).agg(
        F.max("price_date").alias("rebal_date")
    )
    return monthly.select("rebal_date", "year", "month")


def returns_wide(panel: DataFrame, assets: tuple[str, ...] = FUNDS) -> DataFrame:
    """One row per date with one return column per fund, null where it has none."""
    return panel.groupBy("price_date").pivot("ticker", list(assets)).agg(F.first("daily_return"))


def complete_dates(features: DataFrame, assets: tuple[str, ...] = FUNDS) -> DataFrame:
    """Dates on which every fund has all five features (the label may be missing)."""
    ok = features.where(features_complete() & F.col("ticker").isin(*assets))
    return ok.groupBy("price_date").agg(F.count_distinct("ticker").alias("n")).where(
        F.col("n") == len(assets)
    ).select("price_date")


def fold_sizes(training: DataFrame, rebalances: DataFrame, min_train: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Training rows strictly before each rebalance date.

    Training dates weighted by their row counts are stacked with the
    rebalance dates (weight 0); the rows strictly before each key come from
    a distributed prefix count over the distinct dates.
    """
    daily = training.groupBy("price_date").agg(F.count("*").alias("n"))
    rebals = rebalances.select(F.col("rebal_date").alias("price_date"), F.lit(0).cast("bigint").alias("n"))
    before = rows_before(daily.unionByName(rebals), "price_date", weight="n")
    return rebalances.select("rebal_date").join(
        before.select(F.col("price_date").alias("rebal_date"), F.col("before").alias("n_train")), "rebal_date"
    ).select("rebal_date", "n_train", (F.col("n_train") >= min_train).alias("usable"))


def coverage(features: DataFrame, folds: DataFrame, assets: tuple[str, ...] = FUNDS, min_train: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Mark each rebalance date usable (enough training rows, all funds featured) or skipped."""
    featured = features.where(features_complete()).select("ticker", F.col("price_date").alias("rebal_date"))
    per_date = folds.join(featured, "rebal_date", "left").groupBy("rebal_date", "n_train").agg(
        F.count_distinct("ticker").alias("n_assets"),
        F.count_distinct(F.when(F.col("ticker").isin(*assets), F.col("ticker"))).alias("n_funds"),
    )
    status = F.when((F.col("n_train") >= min_train) & (F.col("n_funds") == len(assets)), "usable").otherwise("skipped")
    return per_date.select("rebal_date", "n_train", "n_assets", status.alias("status"))


def persistence_forecast(split: DataFrame) -> DataFrame:
    """Baseline forecast: trailing 21-row volatility stands in for the next 30 rows."""
    return split.select("ticker", "price_date", LABEL, F.col("vol_21").alias("forecast"), "split")


# --------------------------------------------------------------------------
# cached building blocks of the jobs


class FeatureSet:
    """Panel, features and training rows of one data root or of a given panel, built once per job."""

    def __init__(self, spark: SparkSession, root: str | None = None, panel: DataFrame | None = None):
        self.spark = spark
        self.root = root
        if panel is None:
            panel = return_panel(load_fact_asset_class(spark, root), load_fact_benchmark(spark, root))
        self.panel = materialize(panel)
        self.features = materialize(rolling_features(self.panel))
        self.training = training_table(self.features)

    def window(self) -> DataFrame:
        return common_window(self.training)

    def calendar(self) -> DataFrame:
        return rebalance_calendar(self.features, self.window())

    def folds(self) -> DataFrame:
        return fold_sizes(self.training, self.calendar())

    def coverage(self) -> DataFrame:
        return coverage(self.features, self.folds())

    def split(self) -> DataFrame:
        return time_split(self.training)


# --------------------------------------------------------------------------
# jobs over raw tables


def build_return_panel(spark: SparkSession, root: str) -> DataFrame:
    """Five-fund daily return panel."""
    return FeatureSet(spark, root).panel


def build_check_return_panel(spark: SparkSession, root: str) -> DataFrame:
    """Key and null checks of the return panel; fails when either is violated."""
    check = check_panel(FeatureSet(spark, root).panel)
    assert_panel(check)
    return check


def build_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing features and forward label per fund and day."""
    return FeatureSet(spark, root).features


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Complete feature-and-label rows."""
    return FeatureSet(spark, root).training


def build_lookahead_audit(spark: SparkSession, root: str) -> DataFrame:
    """Independent recomputation of vol_21 and the label on every training row."""
    fs = FeatureSet(spark, root)
    return lookahead_audit(fs.panel, fs.training)


def build_time_split(spark: SparkSession, root: str) -> DataFrame:
    """Train and test split of the training rows at the 80% date quantile."""
    return FeatureSet(spark, root).split().select("ticker", "price_date", "split", "cutoff_day")


def build_approx_time_split_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 80% date cutoff of the training rows."""
    return approx_split_cutoff(FeatureSet(spark, root).training)


def build_common_window(spark: SparkSession, root: str) -> DataFrame:
    """Window in which every fund has complete training rows."""
    return FeatureSet(spark, root).window()


def build_rebalance_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rebalance dates inside the common window."""
    return FeatureSet(spark, root).calendar()


def build_returns_wide(spark: SparkSession, root: str) -> DataFrame:
    """Return panel pivoted to one column per fund."""
    return returns_wide(FeatureSet(spark, root).panel)


def build_complete_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates on which all five funds have all features."""
    return complete_dates(FeatureSet(spark, root).features)


def build_walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training fold size before each rebalance date."""
    return FeatureSet(spark, root).folds()


def build_forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Usable or skipped status of each rebalance date."""
    return FeatureSet(spark, root).coverage()


def build_persistence_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-volatility forecast of every training row with its split."""
    return persistence_forecast(FeatureSet(spark, root).split())


# --------------------------------------------------------------------------
# the same results as DuckDB SQL (used as checks)

PANEL_CTE = f"""{FACT_ASSET_CLASS_CTE},
{FACT_BENCHMARK_CTE},
return_panel AS (
  SELECT ticker, price_date, daily_return FROM fact_asset_class
  WHERE ticker IN ('AGG', 'VXUS', 'GLD', 'BIL') AND daily_return IS NOT NULL
  UNION ALL
  SELECT ticker, price_date, daily_return FROM fact_benchmark WHERE ticker = 'SPY' AND daily_return IS NOT NULL)"""

FEATURES_CTE = f"""{PANEL_CTE},
rolling_features AS (
  SELECT ticker, price_date, daily_return,
    CASE WHEN count(daily_return) OVER w21 = 21 THEN stddev_samp(daily_return) OVER w21 * sqrt(252) END AS vol_21,
    CASE WHEN count(daily_return) OVER w63 = 63 THEN stddev_samp(daily_return) OVER w63 * sqrt(252) END AS vol_63,
    CASE WHEN count(daily_return) OVER w21 = 21 THEN product(1 + daily_return) OVER w21 - 1 END AS mom_21,
    CASE WHEN count(daily_return) OVER w63 = 63 THEN product(1 + daily_return) OVER w63 - 1 END AS mom_63,
    CASE WHEN count(daily_return) OVER w126 = 126 THEN product(1 + daily_return) OVER w126 - 1 END AS mom_126,
    CASE WHEN count(daily_return) OVER f30 = 30 THEN stddev_samp(daily_return) OVER f30 * sqrt(252) END AS target_fwd_vol_30
  FROM return_panel
  WINDOW w21 AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW),
    w63 AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW),
    w126 AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 125 PRECEDING AND CURRENT ROW),
    f30 AS (PARTITION BY ticker ORDER BY price_date ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING)),
training AS (
  SELECT * FROM rolling_features WHERE vol_21 IS NOT NULL AND vol_63 IS NOT NULL AND mom_21 IS NOT NULL
    AND mom_63 IS NOT NULL AND mom_126 IS NOT NULL AND target_fwd_vol_30 IS NOT NULL),
split_cut AS (SELECT quantile_cont(date_diff('day', DATE '1970-01-01', price_date), 0.8) AS cutoff FROM training),
time_split AS (
  SELECT t.*, CASE WHEN date_diff('day', DATE '1970-01-01', t.price_date) <= c.cutoff THEN 'train' ELSE 'test' END AS split,
    (SELECT max(price_date) FROM training WHERE date_diff('day', DATE '1970-01-01', price_date) <= c.cutoff) AS cutoff_day
  FROM training t, split_cut c),
cw_per AS (SELECT ticker, min(price_date) AS lo, max(price_date) AS hi FROM training GROUP BY ticker),
cw_bounds AS (SELECT max(lo) AS common_start, min(hi) AS common_end, count(*) AS tickers FROM cw_per),
common_window AS (
  SELECT b.common_start, b.common_end, b.tickers,
    (SELECT count(*) FROM training WHERE price_date BETWEEN b.common_start AND b.common_end) AS rows
  FROM cw_bounds b),
rebalance_calendar AS (
  SELECT max(price_date) AS rebal_date, CAST(year(price_date) AS INTEGER) AS year, CAST(month(price_date) AS INTEGER) AS month
  FROM (SELECT DISTINCT price_date FROM rolling_features) d, common_window c
  WHERE d.price_date BETWEEN c.common_start AND c.common_end
  GROUP BY year(price_date), month(price_date)),
walk_forward_folds AS (
  SELECT r.rebal_date, (SELECT count(*) FROM training t WHERE t.price_date < r.rebal_date) AS n_train,
    (SELECT count(*) FROM training t WHERE t.price_date < r.rebal_date) >= 2000 AS usable
  FROM rebalance_calendar r),
forecast_coverage AS (
  SELECT f.rebal_date, f.n_train,
    (SELECT count(DISTINCT ticker) FROM rolling_features x WHERE x.price_date = f.rebal_date AND x.vol_21 IS NOT NULL
      AND x.vol_63 IS NOT NULL AND x.mom_21 IS NOT NULL AND x.mom_63 IS NOT NULL AND x.mom_126 IS NOT NULL) AS n_assets,
    CASE WHEN f.n_train >= 2000 AND (SELECT count(DISTINCT ticker) FROM rolling_features x WHERE x.price_date = f.rebal_date
      AND x.ticker IN ('SPY', 'AGG', 'VXUS', 'GLD', 'BIL') AND x.vol_21 IS NOT NULL AND x.vol_63 IS NOT NULL
      AND x.mom_21 IS NOT NULL AND x.mom_63 IS NOT NULL AND x.mom_126 IS NOT NULL) = 5 THEN 'usable' ELSE 'skipped' END AS status
  FROM walk_forward_folds f),
returns_wide AS (
  SELECT price_date, max(daily_return) FILTER (WHERE ticker = 'SPY') AS SPY,
    max(daily_return) FILTER (WHERE ticker = 'AGG') AS AGG, max(daily_return) FILTER (WHERE ticker = 'VXUS') AS VXUS,
    max(daily_return) FILTER (WHERE ticker = 'GLD') AS GLD, max(daily_return) FILTER (WHERE ticker = 'BIL') AS BIL
  FROM return_panel GROUP BY price_date)"""

RETURN_PANEL_SQL = f"WITH {PANEL_CTE} SELECT * FROM return_panel"
CHECK_RETURN_PANEL_SQL = f"""WITH {PANEL_CTE},
k AS (SELECT ticker, price_date, count(*) AS n, count(*) FILTER (WHERE daily_return IS NULL) AS nulls
  FROM return_panel GROUP BY ticker, price_date)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
  CAST(coalesce(sum(nulls), 0) AS BIGINT) AS null_returns,
  count(*) FILTER (WHERE n > 1) = 0 AND coalesce(sum(nulls), 0) = 0 AS ok FROM k"""
ROLLING_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM rolling_features"
TRAINING_TABLE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM training"
TIME_SPLIT_SQL = f"WITH {FEATURES_CTE} SELECT ticker, price_date, split, cutoff_day FROM time_split"
COMMON_WINDOW_SQL = f"WITH {FEATURES_CTE} SELECT * FROM common_window"
REBALANCE_CALENDAR_SQL = f"WITH {FEATURES_CTE} SELECT * FROM rebalance_calendar"
RETURNS_WIDE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM returns_wide"
COMPLETE_DATES_SQL = f"""WITH {FEATURES_CTE}
SELECT price_date FROM rolling_features
WHERE ticker IN ('SPY', 'AGG', 'VXUS', 'GLD', 'BIL') AND vol_21 IS NOT NULL AND vol_63 IS NOT NULL
  AND mom_21 IS NOT NULL AND mom_63 IS NOT NULL AND mom_126 IS NOT NULL
GROUP BY price_date HAVING count(DISTINCT ticker) = 5"""
WALK_FORWARD_FOLDS_SQL = f"WITH {FEATURES_CTE} SELECT * FROM walk_forward_folds"
FORECAST_COVERAGE_SQL = f"WITH {FEATURES_CTE} SELECT * FROM forecast_coverage"
PERSISTENCE_FORECAST_SQL = f"""WITH {FEATURES_CTE}
SELECT ticker, price_date, target_fwd_vol_30, vol_21 AS forecast, split FROM time_split"""
LOOKAHEAD_AUDIT_SQL = f"""WITH {FEATURES_CTE},
pidx AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY price_date) AS i FROM return_panel),
t AS (SELECT tr.ticker, tr.price_date, tr.vol_21, tr.target_fwd_vol_30, x.i
  FROM training tr JOIN pidx x ON tr.ticker = x.ticker AND tr.price_date = x.price_date),
f AS (SELECT t.ticker, t.price_date, min(p.price_date) AS fs, max(p.price_date) AS fe,
    stddev_samp(p.daily_return) * sqrt(252) AS v, count(*) AS n
  FROM t JOIN pidx p ON p.ticker = t.ticker AND p.i BETWEEN t.i - 20 AND t.i GROUP BY t.ticker, t.price_date),
l AS (SELECT t.ticker, t.price_date, min(p.price_date) AS ls, max(p.price_date) AS le,
    stddev_samp(p.daily_return) * sqrt(252) AS v, count(*) AS n
  FROM t JOIN pidx p ON p.ticker = t.ticker AND p.i BETWEEN t.i + 1 AND t.i + 30 GROUP BY t.ticker, t.price_date)
SELECT t.ticker, t.price_date, f.fs AS feature_start, f.fe AS feature_end, l.ls AS label_start, l.le AS label_end,
  abs(f.v - t.vol_21) AS vol_21_diff, abs(l.v - t.target_fwd_vol_30) AS label_diff,
  coalesce(l.ls > f.fe AND f.n = 21 AND l.n = 30
    AND abs(f.v - t.vol_21) <= 1e-12 * greatest(1.0, abs(t.vol_21))
    AND abs(l.v - t.target_fwd_vol_30) <= 1e-12 * greatest(1.0, abs(t.target_fwd_vol_30)), false) AS passed
FROM t JOIN f USING (ticker, price_date) JOIN l USING (ticker, price_date)"""
