"""Row-count windows over time series: trailing volatility, momentum, forward
volatility, equity curves.

Windows count rows, not calendar days, and a statistic is null until its
frame is full (Spark would otherwise aggregate partial frames). Series are
partitioned by their key, so each task holds whole series; a daily series is
bounded by the calendar, whatever the size of the raw feeds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.constants import TRADING_DAYS


def _frame(keys: Sequence[str], order: str, lo: int, hi: int):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(lo, hi)


def trailing_vol(r: str, n: int, keys: Sequence[str] = ("ticker",), order: str = "price_date") -> Column:
    """Sample deviation of the last n values (current included) times sqrt(252)."""
    w = _frame(keys, order, 1 - n, 0)
    return F.when(F.count(r).over(w) == n, F.stddev_samp(r).over(w) * math.sqrt(TRADING_DAYS))


def momentum(r: str, n: int, keys: Sequence[str] = ("ticker",), order: str = "price_date") -> Column:
    """Product of (1 + r) over the last n rows (current included), minus 1."""
    w = _frame(keys, order, 1 - n, 0)
    return F.when(F.count(r).over(w) == n, F.product(F.col(r) + 1).over(w) - 1)


def forward_vol(r: str, n: int, keys: Sequence[str] = ("ticker",), order: str = "price_date") -> Column:
    """Sample deviation of the next n values (rows t+1 .. t+n) times sqrt(252)."""
    w = _frame(keys, order, 1, n)
    return F.when(F.count(r).over(w) == n, F.stddev_samp(r).over(w) * math.sqrt(TRADING_DAYS))


def equity_curve(returns: DataFrame, key: str, order: str, r: str = "daily_return") -> DataFrame:
    """Growth of one unit and drawdown per series.

    equity is the running product of (1 + r); drawdown is equity over its
    running maximum minus 1, the maximum starting at the first day's equity.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    with_eq = returns.withColumn("equity", F.product(F.col(r) + 1).over(w))
    return with_eq.withColumn("drawdown", F.col("equity") / F.max("equity").over(w) - 1)
