"""The series most correlated with each series of a table, over the days that both have.

Series are dealt into blocks, and each pair of blocks is one group of the
shuffle, worked on with matrix products. Only the best peers of each series
leave a group, so neither days nor pairs are ever written out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1000  # series in a block: a few matrices of 8 MB in a task


def _candidates(x: np.ndarray, y: np.ndarray, peers: int, min_days: int, same: bool) -> np.ndarray:
    """Pairs of rows that may be among the best of either row; missing values are NaN.

    Matrix products round differently from place to place, so close calls are
    kept, and so are pairs with hardly any variance.
    """
    mx, my = (~np.isnan(v) * 1.0 for v in (x, y))
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    n = mx @ my.T
    some = np.maximum(n, 1)
    sx, sy, sxx, syy = x @ my.T, mx @ y.T, x**2 @ my.T, mx @ (y**2).T
    vx, vy = sxx - sx**2 / some, syy - sy**2 / some
    unsure = (vx <= 1e-6 * sxx) | (vy <= 1e-6 * syy)
    allowed = n >= min_days
    if same:
        np.fill_diagonal(allowed, False)
    r = (x @ y.T - sx * sy / some) / np.sqrt(np.where(unsure, 1, vx * vy))
    r[unsure | ~allowed] = -np.inf
    keep = unsure.copy()
    for axis in (1,) if same else (0, 1):
        k = min(peers, r.shape[axis])
        keep |= r >= np.partition(r, -k, axis=axis).take([-k], axis=axis) - 1e-7
    return np.argwhere(keep & allowed)


def _correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and common days of each row of ``x`` with the same row of ``y``; NaN if either is constant.

    Values are added in the order of days: equal series give equal results.
    """
    both = ~np.isnan(x) & ~np.isnan(y)
    n = both.sum(axis=1)
    moves, parts = np.ones(len(x), bool), []
    for v in (x, y):
        moves &= np.where(both, v, np.inf).min(axis=1) < np.where(both, v, -np.inf).max(axis=1)
        v = np.where(both, v, 0)
        parts.append(np.where(both, v - (v.sum(axis=1) / n)[:, None], 0))
    dx, dy = parts
    scale = np.sqrt((dx**2).sum(axis=1)) * np.sqrt((dy**2).sum(axis=1))
    return np.where(moves & (scale > 0), (dx * dy).sum(axis=1) / np.where(scale > 0, scale, 1), np.nan), n


def closest_peers(returns: DataFrame, peers: int, min_days: int) -> DataFrame:
    """The ``peers`` series of greatest correlation with each series in ``returns`` (ticker, price_date, daily_return).

    Pairs need ``min_days`` common days and must both move on them; ties go to
    the lesser name. ``returns`` holds one row per series and day, over some
    hundreds of days.
    """
    days = np.array(sorted(r[0] for r in returns.select(F.unix_date("price_date")).distinct().collect()), dtype="int64")
    series = returns.groupBy("ticker").agg(
        F.collect_list(F.unix_date("price_date")).alias("days"), F.collect_list("daily_return").alias("returns"),
        (F.min("daily_return") < F.max("daily_return")).alias("moves"), F.count("*").alias("n"),
    ).where(F.col("moves") & (F.col("n") >= min_days))  # others have no peers
    blocks = max(1, -(-series.count() // BLOCK))
    own, other = F.pmod(F.xxhash64("ticker"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = series.select("ticker", "days", "returns", own.alias("block"), other.alias("other"))
    pairs = dealt.select("ticker", "days", "returns", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        out = np.full((len(rows), len(days)), np.nan)
        for k, (at, values) in enumerate(zip(rows["days"], rows["returns"])):
            out[k, np.searchsorted(days, at)] = values
        return out

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        same = key[0] == key[1]
        left = rows[rows["block"] == key[0]]
        right = left if same else rows[rows["block"] == key[1]]
        return pd.concat(found(left, right, same), ignore_index=True)

    def found(left: pd.DataFrame, right: pd.DataFrame, same: bool) -> Iterator[pd.DataFrame]:
        none = pd.DataFrame({"ticker": [], "peer": [], "correlation": [], "common_days": []})
        yield none.astype({"ticker": object, "peer": object, "common_days": "int64"})
        if left.empty or right.empty:
            return
        x, y = matrix(left), matrix(right)
        at = _candidates(x, y, peers, min_days, same)
        if not len(at):
            return
        parts = [_correlations(x[p[:, 0]], y[p[:, 1]]) for p in np.array_split(at, -(-len(at) // 10_000))]
        r, n = (np.concatenate(p) for p in zip(*parts))
        names = left["ticker"].to_numpy()[at[:, 0]], right["ticker"].to_numpy()[at[:, 1]]
        for ticker, peer in (names,) if same else (names, names[::-1]):
            all_found = pd.DataFrame({"ticker": ticker, "peer": peer, "correlation": r, "common_days": n}).dropna()
            yield all_found.sort_values(["correlation", "peer"], ascending=[False, True]).groupby("ticker").head(peers)

    # A partition for each pair of blocks, which hold too few bytes for Spark to keep them apart by itself.
    groups = pairs.repartition(min(blocks * (blocks + 1) // 2, 1000), "a", "b").groupBy("a", "b")
    best = groups.applyInPandas(compare, "ticker string, peer string, correlation double, common_days bigint")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("peer_rank", rank).where(F.col("peer_rank") <= peers).select("ticker", "peer_rank", "peer", "correlation", "common_days")
