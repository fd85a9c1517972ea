"""Bounded, fully invested minimum-variance weights of small portfolios.

Each problem minimises w' S w subject to sum(w) = 1 and lo <= w <= hi. With a
handful of assets the optimum is found exactly by checking the KKT conditions
of every assignment of assets to {free, at lower bound, at upper bound}: on a
convex problem any assignment whose equality-constrained solution is feasible
and whose multipliers have the right signs is optimal. Problems are solved in
``mapInPandas``, one row per problem, so the work spreads over all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd

TOL = 1e-9


def _assignments(n: int) -> list[np.ndarray]:
    # 0 free, 1 at lower bound, 2 at upper bound; fewer free assets first.
    states = [np.array(s) for s in product((0, 1, 2), repeat=n)]
    return sorted(states, key=lambda s: int((s == 0).sum()), reverse=True)


_CACHE: dict[int, list[np.ndarray]] = {}


def _solve_systems(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solutions of many linear systems; a singular one gets its least-squares solution."""
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        if len(a) == 1:
            return np.linalg.lstsq(a[0], b[0], rcond=None)[0][None]
        half = len(a) // 2
        return np.concatenate([_solve_systems(a[:half], b[:half]), _solve_systems(a[half:], b[half:])])


def solve_problems(cov: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """Optimal weights of many problems, one a row; NaN when the bounds are infeasible or no KKT point is found.

    Each assignment is tried on all problems that are still open at once.
    """
    n = lo.shape[1]
    bad = ~np.isfinite(cov).all((1, 2)) | (lo > hi + TOL).any(1) | (lo.sum(1) > 1 + 1e-9) | (hi.sum(1) < 1 - 1e-9)
    left = np.flatnonzero(~bad)
    scale = np.abs(np.diagonal(cov, axis1=1, axis2=2)).mean(1)
    scaled = cov / np.where(scale == 0, 1.0, scale)[:, None, None]
    best = np.full(lo.shape, np.nan)
    for st in _CACHE.setdefault(n, _assignments(n)):
        if not len(left):
            break
        s, low, high = scaled[left], lo[left], hi[left]
        free, at_lo, at_hi = st == 0, st == 1, st == 2
        w = np.where(at_lo, low, np.where(at_hi, high, 0.0))
        budget = 1.0 - w[:, ~free].sum(1)
        k = int(free.sum())
        if k == 0:
            g = 2 * (s @ w[..., None])[..., 0]
            mu_hi = g[:, at_lo].min(1, initial=np.inf)
            mu_lo = g[:, at_hi].max(1, initial=-np.inf)
            wrong = (np.abs(budget) > 1e-9) | (mu_lo > mu_hi + 1e-7)
        else:
            a = np.zeros((len(left), k + 1, k + 1))
            a[:, :k, :k] = 2 * s[:, free][:, :, free]
            a[:, :k, k] = -1.0
            a[:, k, :k] = 1.0
            b = np.zeros((len(left), k + 1))
            b[:, :k] = -2 * (s[:, free][:, :, ~free] @ w[:, ~free, None])[..., 0]
            b[:, k] = budget
            sol = _solve_systems(a, b)
            wrong = ~np.isfinite(sol).all(1)
            sol[wrong] = 0.0
            wrong |= np.abs((a @ sol[..., None])[..., 0] - b).max(1) > 1e-7
            w[:, free] = sol[:, :k]
            wrong |= ((w < low - 1e-9) | (w > high + 1e-9))[:, free].any(1)
            over = 2 * (s @ w[..., None])[..., 0] - sol[:, k:]
            wrong |= (over[:, at_lo] < -1e-7).any(1) | (over[:, at_hi] > 1e-7).any(1)
        # On a convex problem every KKT point is a global minimum.
        best[left[~wrong]] = w[~wrong]
        left = left[wrong]
    best = np.clip(best, 0.0, None)
    total = best.sum(1, keepdims=True)
    return np.divide(best, total, out=np.full(lo.shape, np.nan), where=total > 0)


def solve_min_variance(cov: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray | None:
    """Optimal weights of one problem, or None when it has none."""
    (w,) = solve_problems(cov[None], lo[None], hi[None])
    return None if np.isnan(w).any() else w


def solve_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``mapInPandas`` body: rows with ``cov`` (flattened n x n), ``lo`` and ``hi`` arrays."""
    for pdf in batches:
        out = pdf.drop(columns=["cov", "lo", "hi"])
        if len(pdf):
            cov, lo, hi = (np.array([np.asarray(x, dtype=float) for x in pdf[c]]) for c in ("cov", "lo", "hi"))
            n = lo.shape[1]
            found = solve_problems(cov.reshape(-1, n, n), lo, hi)
            out["weights"] = [None if np.isnan(w).any() else w.tolist() for w in found]
            out["status"] = ["failed" if w is None else "optimal" for w in out["weights"]]
            yield out
