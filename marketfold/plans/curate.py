"""Curated star schema: price facts, benchmark, asset classes, dimensions, factors.

The three price facts share one merge (``operators.merge``): history feeds
take priority 1, nightly pulls priority 2, duplicates resolve by the fixed tie
order and returns are taken on the surviving rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.constants import ASSET_CLASS_FUNDS, BENCHMARK, RISK_TIERS, TRADING_DAYS
from marketfold.functions import canonical_ticker, date_key
from marketfold.operators.merge import last_closes, merge_bars, tag_source
from marketfold.plans.publish import publish
from marketfold.sources.raw import read_table


# --------------------------------------------------------------------------
# transformations


def fact_prices(
    history: DataFrame, nightly: DataFrame, exclude: tuple[str, ...] = (BENCHMARK,), earlier: DataFrame | None = None
) -> DataFrame:
    """Daily stock price fact: bulk history merged with nightly pulls.

    Nightly rows of the ``exclude`` tickers (the benchmark) are left out; the
    funds stay, as the nightly feed carries them next to the stocks.
    """
    return merge_bars(stock_sources(history, nightly, exclude), with_year=True, earlier=earlier)


def stock_sources(history: DataFrame, nightly: DataFrame, exclude: tuple[str, ...] = (BENCHMARK,)) -> list[DataFrame]:
    """The two feeds of the price fact, tagged for the merge."""
    return [tag_source(history, 1), tag_source(nightly.where(~F.col("ticker").isin(*exclude)), 2, run_id=True)]


def recent_prices(history: DataFrame, nightly: DataFrame, n: int = TRADING_DAYS) -> DataFrame:
    """The rows of ``fact_prices`` that reports on the present need, without merging the years before them.

    These are the rows of the latest year and of the newest ``n`` market-wide
    trading dates. Of everything older, one close per ticker is aggregated,
    against which its first return is taken.
    """
    days = reduce(DataFrame.unionByName, [s.select("price_date") for s in stock_sources(history, nightly)]).distinct()
    newest = days.orderBy(F.desc("price_date")).limit(n)
    start = newest.agg(F.least(F.min("price_date"), F.trunc(F.max("price_date"), "year"))).first()[0]
    if start is None:
        return fact_prices(history, nightly)
    first = F.lit(start).cast("timestamp_ntz")
    old = stock_sources(history.where(F.col("date") < first), nightly.where(F.col("date") < first))
    earlier = last_closes(reduce(DataFrame.unionByName, old))
    return fact_prices(history.where(F.col("date") >= first), nightly.where(F.col("date") >= first), earlier=earlier)


def fact_benchmark(history: DataFrame, nightly: DataFrame, ticker: str = BENCHMARK) -> DataFrame:
    """Daily benchmark fact with price returns (no dividends)."""
    return merge_bars(
        [
            tag_source(history, 1),
            tag_source(nightly.where(F.col("ticker") == ticker), 2, run_id=True),
        ]
    )


def fact_asset_class(
    backfill: DataFrame,
    nightly: DataFrame,
    funds: tuple[str, ...] = ASSET_CLASS_FUNDS,
    use_nightly_adj: bool = False,
) -> DataFrame:
    """Daily fund fact with total returns on adjusted close where known.

    The nightly ``adj_close`` is dropped before the merge unless
    ``use_nightly_adj`` is set, so by default a return can mix an adjusted and
    an unadjusted price where the two sources meet.
    """
    return merge_bars(
        [
            tag_source(backfill, 1, adj_close=True),
            tag_source(nightly.where(F.col("ticker").isin(*funds)), 2, adj_close=use_nightly_adj, run_id=True),
        ],
        total_return=True,
    )


def latest_snapshot(df: DataFrame, col: str = "ingestion_date") -> DataFrame:
    """Rows at the table-wide greatest snapshot (a scalar subquery, not per key)."""
    return df.where(F.col(col) == df.select(F.max(col)).scalar())


def conform_constituents(constituents: DataFrame) -> DataFrame:
    """Constituent rows with canonical tickers; other columns unchanged."""
    return constituents.select(
        canonical_ticker("ticker").alias("ticker"),
        "company_name",
        "gics_sector",
        "gics_sub_industry",
        "ingestion_date",
    )


def accepted_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Fundamentals records the vendor resolved (quotetype present)."""
    return fundamentals.where(F.col("quotetype").isNotNull())


def dim_security(constituents: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Security dimension: latest constituents left-joined to latest accepted fundamentals."""
    left = latest_snapshot(conform_constituents(constituents))
    # Rows sharing (ingestion_date, ticker) are copies, so one per ticker is kept.
    right = latest_snapshot(accepted_fundamentals(fundamentals)).dropDuplicates(["ticker"])
    right = right.select(
        "ticker",
        F.col("sector").alias("yf_sector"),
        F.col("industry").alias("yf_industry"),
        "marketcap",
        "trailingpe",
        "forwardpe",
        "beta",
        "dividendyield",
        "currency",
        "quotetype",
    )
    return left.drop("ingestion_date").join(right, "ticker", "left").select(
        "ticker",
        "company_name",
        "gics_sector",
        "gics_sub_industry",
        "yf_sector",
        "yf_industry",
        "marketcap",
        "trailingpe",
        "forwardpe",
        "beta",
        "dividendyield",
        "currency",
        "quotetype",
    )


def fact_factor_returns(factor_rows: DataFrame) -> DataFrame:
    """Monthly factor returns of the latest snapshot, keyed by calendar month end.

    Only dates of exactly six digits are months; padded and four-digit annual
    dates are dropped. Values stay in percent; -99.99 is kept as given.
    """
    months = latest_snapshot(factor_rows).where(F.col("date").rlike(r"^[0-9]{6}$"))
    first = F.to_date(F.try_to_timestamp(F.col("date"), F.lit("yyyyMM")))
    month_end = F.last_day(first)
    return months.select(
        F.substring("date", 1, 4).cast("int").alias("year"),
        F.substring("date", 5, 2).cast("int").alias("month"),
        month_end.alias("month_end_date"),
        date_key(month_end).alias("date_key"),
        "mkt_rf",
        "smb",
        "hml",
        "rf",
    )


def dim_risk_tier(spark: SparkSession) -> DataFrame:
    """Five tiers by five asset classes with weight bounds (25 fixed rows)."""
    return spark.createDataFrame(
        list(RISK_TIERS),
        "tier_key int, tier_name string, risk_level int, asset_class string, ticker string, "
        "min_weight double, max_weight double",
    )


def dim_date(spark: SparkSession, start: str = "1962-01-01", end: str = "2030-12-31") -> DataFrame:
    """Calendar dimension, one row per day with both ends included.

    The days are generated by a distributed range, not by one exploded array.
    ``day_of_week`` is ISO (Monday 1 .. Sunday 7); month end is the calendar one.
    """
    n = spark.range(1).select(F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date"))).first()[0]
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    days = spark.range(n + 1).select(d.alias("full_date"))
    dow = F.weekday("full_date") + 1
    return days.select(
        "full_date",
        date_key("full_date").alias("date_key"),
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.dayofmonth("full_date").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        (dow <= 5).alias("is_weekday"),
        (F.col("full_date") == F.last_day("full_date")).alias("is_month_end"),
    )


# --------------------------------------------------------------------------
# jobs over raw tables


def load_fact_prices(spark: SparkSession, root: str) -> DataFrame:
    return fact_prices(read_table(spark, root, "history_bars"), read_table(spark, root, "nightly_bars"))


def load_recent_prices(spark: SparkSession, root: str) -> DataFrame:
    return recent_prices(read_table(spark, root, "history_bars"), read_table(spark, root, "nightly_bars"))


def load_fact_benchmark(spark: SparkSession, root: str) -> DataFrame:
    return fact_benchmark(read_table(spark, root, "benchmark_history"), read_table(spark, root, "nightly_bars"))


def load_fact_asset_class(spark: SparkSession, root: str) -> DataFrame:
    return fact_asset_class(read_table(spark, root, "fund_history"), read_table(spark, root, "nightly_bars"))


def load_dim_security(spark: SparkSession, root: str) -> DataFrame:
    return dim_security(read_table(spark, root, "constituents"), read_table(spark, root, "fundamentals"))


def build_fact_prices(spark: SparkSession, root: str) -> DataFrame:
    """Merged daily stock prices with returns, published partitioned by year."""
    return publish(load_fact_prices(spark, root), "fact_prices", partition_by=("year",), series=("ticker", "price_date"))


def build_fact_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Merged daily benchmark prices with price returns, published."""
    return publish(load_fact_benchmark(spark, root), "fact_benchmark")


def build_fact_asset_class(spark: SparkSession, root: str) -> DataFrame:
    """Merged daily fund prices with total returns on adjusted close, published."""
    return publish(load_fact_asset_class(spark, root), "fact_asset_class")


def build_dim_security(spark: SparkSession, root: str) -> DataFrame:
    """One security dimension row per latest constituent, published."""
    return publish(load_dim_security(spark, root), "dim_security")


def build_fact_factor_returns(spark: SparkSession, root: str) -> DataFrame:
    """Monthly factor returns from the latest factor snapshot, published."""
    return publish(fact_factor_returns(read_table(spark, root, "factor_rows")), "fact_factor_returns")


# --------------------------------------------------------------------------
# the same results as DuckDB SQL, over views named like the tables (used as checks)


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _bars_sql(table: str, priority: int, where: str = "TRUE", adj: str | None = None, run_id: bool = False) -> str:
    adj_expr = _nan(adj) if adj else "CAST(NULL AS DOUBLE)"
    run = "run_id" if run_id else "CAST(NULL AS VARCHAR)"
    return (
        f"SELECT ticker, CAST(date AS DATE) AS price_date, {priority} AS priority, ingestion_date, "
        f"{run} AS run_id, {_nan('open')} AS open, {_nan('high')} AS high, {_nan('low')} AS low, "
        f"{_nan('close')} AS close, {_nan('CAST(volume AS DOUBLE)')} AS volume, {adj_expr} AS adj_close "
        f"FROM {table} WHERE {where}"
    )


def _merge_sql(name: str, union: str, total_return: bool = False, year: bool = False) -> str:
    price = "coalesce(adj_close, close)" if total_return else "close"
    return f"""{name}_src AS ({union}),
{name}_one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, price_date ORDER BY priority,
      ingestion_date DESC, run_id DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, adj_close DESC NULLS LAST) AS rn
    FROM {name}_src) WHERE rn = 1),
{name} AS (
  SELECT ticker, price_date, CAST(strftime(price_date, '%Y%m%d') AS INTEGER) AS date_key,
    open, high, low, close,{' adj_close,' if total_return else ''}
    CAST(round(volume) AS BIGINT) AS volume,
    ({price} - lag({price}) OVER w) / NULLIF(lag({price}) OVER w, 0) AS daily_return
    {', CAST(year(price_date) AS INTEGER) AS year' if year else ''}
  FROM {name}_one WINDOW w AS (PARTITION BY ticker ORDER BY price_date))"""


FACT_PRICES_CTE = _merge_sql(
    "fact_prices",
    _bars_sql("history_bars", 1) + " UNION ALL " + _bars_sql("nightly_bars", 2, "ticker <> 'SPY'", run_id=True),
    year=True,
)
FACT_BENCHMARK_CTE = _merge_sql(
    "fact_benchmark",
    _bars_sql("benchmark_history", 1) + " UNION ALL " + _bars_sql("nightly_bars", 2, "ticker = 'SPY'", run_id=True),
)
FACT_ASSET_CLASS_CTE = _merge_sql(
    "fact_asset_class",
    _bars_sql("fund_history", 1, adj="adj_close")
    + " UNION ALL "
    + _bars_sql("nightly_bars", 2, "ticker IN ('AGG', 'VXUS', 'GLD', 'BIL')", run_id=True),
    total_return=True,
)
DIM_SECURITY_CTE = r"""dim_security_left AS (
  SELECT replace(upper(regexp_replace(ticker, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '.', '-') AS ticker,
    company_name, gics_sector, gics_sub_industry
  FROM constituents WHERE ingestion_date = (SELECT max(ingestion_date) FROM constituents)),
dim_security_right AS (
  SELECT DISTINCT ON (ticker) ticker, sector AS yf_sector, industry AS yf_industry,
    CASE WHEN isnan(marketcap) THEN NULL ELSE marketcap END AS marketcap,
    CASE WHEN isnan(trailingpe) THEN NULL ELSE trailingpe END AS trailingpe,
    CASE WHEN isnan(forwardpe) THEN NULL ELSE forwardpe END AS forwardpe,
    CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta,
    CASE WHEN isnan(dividendyield) THEN NULL ELSE dividendyield END AS dividendyield,
    currency, quotetype
  FROM fundamentals WHERE quotetype IS NOT NULL
    AND ingestion_date = (SELECT max(ingestion_date) FROM fundamentals WHERE quotetype IS NOT NULL)),
dim_security AS (
  SELECT l.ticker, l.company_name, l.gics_sector, l.gics_sub_industry, r.yf_sector, r.yf_industry,
    r.marketcap, r.trailingpe, r.forwardpe, r.beta, r.dividendyield, r.currency, r.quotetype
  FROM dim_security_left l LEFT JOIN dim_security_right r ON l.ticker = r.ticker)"""

FACT_PRICES_SQL = f"WITH {FACT_PRICES_CTE} SELECT * FROM fact_prices"
FACT_BENCHMARK_SQL = f"WITH {FACT_BENCHMARK_CTE} SELECT * FROM fact_benchmark"
FACT_ASSET_CLASS_SQL = f"WITH {FACT_ASSET_CLASS_CTE} SELECT * FROM fact_asset_class"
DIM_SECURITY_SQL = f"WITH {DIM_SECURITY_CTE} SELECT * FROM dim_security"
FACT_FACTOR_RETURNS_SQL = """
SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(substr(date, 5, 2) AS INTEGER) AS month,
  last_day(strptime(date || '01', '%Y%m%d')::DATE) AS month_end_date,
  CAST(strftime(last_day(strptime(date || '01', '%Y%m%d')::DATE), '%Y%m%d') AS INTEGER) AS date_key,
  mkt_rf, smb, hml, rf
FROM factor_rows
WHERE ingestion_date = (SELECT max(ingestion_date) FROM factor_rows) AND regexp_full_match(date, '[0-9]{6}')
"""
