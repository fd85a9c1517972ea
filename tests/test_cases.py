"""Worked cases on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketfold.functions import canonical_ticker, match_key
from marketfold.operators.minvar import solve_batches, solve_min_variance
from marketfold.operators.rolling import equity_curve
from marketfold.plans import backtest, curate, features, ingest, profiles, risk
from marketfold.plans.publish import publish
from marketfold.schemas import FUND_HISTORY, HISTORY_BARS, INVESTOR_ANSWERS, NIGHTLY_BARS

D = dt.date
T = dt.datetime


def _bars(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def _hist(ticker, day, close, ing="2024-01-01", volume=10.0):
    return (ticker, T(day.year, day.month, day.day), close, close, close, close, volume, ing)


def _night(ticker, day, close, run, ing, adj=None, volume=10):
    return (ticker, T(day.year, day.month, day.day), close, close, close, close, adj, volume, run, ing)


def test_merge_prefers_history_then_newest_pull(spark):
    d = [D(2024, 1, i) for i in (1, 2, 3, 4, 5)]
    hist = _bars(spark, HISTORY_BARS, [_hist("ABC", d[0], 100.0), _hist("ABC", d[1], 110.0)])
    nightly = _bars(
        spark,
        NIGHTLY_BARS,
        [
            _night("ABC", d[1], 111.0, "20240103T210000Z-b000000", "2024-01-03"),
            _night("ABC", d[2], 120.0, "20240103T210000Z-b000000", "2024-01-03"),
            _night("ABC", d[2], 121.0, "20240105T210000Z-b000000", "2024-01-05"),
            _night("ABC", d[3], 0.0, "20240105T210000Z-b000000", "2024-01-05"),
            _night("ABC", d[4], 50.0, "20240105T210000Z-b000000", "2024-01-05"),
            # the benchmark never enters the stock fact
            _night("SPY", d[4], 400.0, "20240105T210000Z-b000000", "2024-01-05"),
        ],
    )
    out = curate.fact_prices(hist, nightly).orderBy("price_date").collect()
    assert [r.close for r in out] == [100.0, 110.0, 121.0, 0.0, 50.0]
    rets = [r.daily_return for r in out]
    assert rets[0] is None and rets[4] is None
    assert rets[1] == pytest.approx(0.1) and rets[2] == pytest.approx(0.1) and rets[3] == pytest.approx(-1.0)
    assert out[0].date_key == 20240101 and out[0].year == 2024


def test_two_runs_one_day_tie_breaks_by_run_id(spark):
    day = D(2024, 1, 2)
    nightly = _bars(
        spark,
        NIGHTLY_BARS,
        [
            _night("ABC", day, 10.0, "20240102T200000Z-b000000", "2024-01-02"),
            _night("ABC", day, 11.0, "20240102T230000Z-b000000", "2024-01-02"),
        ],
    )
    hist = _bars(spark, HISTORY_BARS, [])
    assert curate.fact_prices(hist, nightly).first().close == 11.0


def test_fractional_volume_rounds_half_away(spark):
    hist = _bars(spark, HISTORY_BARS, [_hist("ABC", D(2024, 1, 2), 1.0, volume=2.5), _hist("ABD", D(2024, 1, 2), 1.0, volume=2.4)])
    out = {r.ticker: r.volume for r in curate.fact_prices(hist, _bars(spark, NIGHTLY_BARS, [])).collect()}
    assert out == {"ABC": 3, "ABD": 2}


def test_asset_class_total_return(spark):
    backfill = _bars(
        spark,
        FUND_HISTORY,
        [
            ("AGG", T(2024, 1, 1), 100.0, 100.0, 100.0, 100.0, 90.0, 5, "2024-01-01"),
            ("AGG", T(2024, 1, 2), 101.0, 101.0, 101.0, 101.0, 91.8, 5, "2024-01-01"),
        ],
    )
    nightly = _bars(spark, NIGHTLY_BARS, [_night("AGG", D(2024, 1, 3), 102.0, "r-b000000", "2024-01-03", adj=93.636)])
    rets = [r.daily_return for r in curate.fact_asset_class(backfill, nightly).orderBy("price_date").collect()]
    assert rets[0] is None
    assert rets[1] == pytest.approx(0.02) and rets[2] == pytest.approx(102 / 91.8 - 1)
    adj = curate.fact_asset_class(backfill, nightly, use_nightly_adj=True).orderBy("price_date").collect()
    assert adj[2].daily_return == pytest.approx(0.02)


def test_rolling_windows_on_200_rows(spark):
    rng = np.random.default_rng(1)
    rows = [("SPY", D(2020, 1, 1) + dt.timedelta(days=i), float(r)) for i, r in enumerate(rng.normal(0, 0.01, 200))]
    panel = spark.createDataFrame(rows, "ticker string, price_date date, daily_return double")
    feats = features.rolling_features(panel).orderBy("price_date").collect()
    assert sum(r.vol_21 is None for r in feats) == 20
    assert sum(r.mom_126 is None for r in feats) == 125
    assert all(r.target_fwd_vol_30 is None for r in feats[-30:]) and feats[-31].target_fwd_vol_30 is not None
    assert features.training_table(features.rolling_features(panel)).count() == 45
    x = np.array([r[2] for r in rows])
    assert feats[20].vol_21 == pytest.approx(np.std(x[0:21], ddof=1) * math.sqrt(252))
    assert feats[125].mom_126 == pytest.approx(np.prod(1 + x[0:126]) - 1)
    assert feats[0].target_fwd_vol_30 == pytest.approx(np.std(x[1:31], ddof=1) * math.sqrt(252))


def test_lookahead_audit_passes_every_row(spark):
    rng = np.random.default_rng(2)
    rows = [(t, D(2020, 1, 1) + dt.timedelta(days=i), float(r)) for t in ("AGG", "GLD") for i, r in enumerate(rng.normal(0, 0.01, 220))]
    panel = spark.createDataFrame(rows, "ticker string, price_date date, daily_return double")
    training = features.training_table(features.rolling_features(panel))
    audit = features.lookahead_audit(panel, training)
    assert audit.count() == training.count()
    assert audit.where(~F.col("passed")).count() == 0
    first = audit.orderBy("ticker", "price_date").first()
    assert (first.price_date - first.feature_start).days == 20 and first.feature_end == first.price_date
    assert (first.label_start - first.price_date).days == 1 and (first.label_end - first.price_date).days == 30


def test_lookahead_audit_finds_labels_that_overlap_the_features(spark):
    rng = np.random.default_rng(3)
    rows = [("AGG", D(2020, 1, 1) + dt.timedelta(days=i), float(r)) for i, r in enumerate(rng.normal(0, 0.01, 200))]
    panel = spark.createDataFrame(rows, "ticker string, price_date date, daily_return double")
    early = features.rolling_features(panel).withColumn("target_fwd_vol_30", F.lag("target_fwd_vol_30").over(Window.orderBy("price_date")))
    audit = features.lookahead_audit(panel, features.training_table(early))
    assert audit.count() > 0 and audit.where("passed").count() == 0


def test_recent_prices_are_the_end_of_the_fact(spark):
    """GONE stopped long ago, RARE has its last close before the window two years back, in two versions."""
    hist = [_hist("ABC", T(y, m, 3), 10.0 * m + y - 2000) for y in (2021, 2022, 2023, 2024) for m in (1, 4, 7, 10)]
    hist += [_hist("GONE", T(2021, 2, 1), 5.0), _hist("RARE", T(2022, 4, 3), 8.0), _hist("RARE", T(2024, 7, 3), 6.0)]
    nightly = [_night("RARE", T(2022, 4, 3), 99.0, "r-b000000", "2024-10-04"), _night("SPY", T(2024, 12, 31), 1.0, "r-b000000", "2024-12-31")]
    feeds = _bars(spark, HISTORY_BARS, hist), _bars(spark, NIGHTLY_BARS, nightly)
    whole = curate.fact_prices(*feeds)
    for n, start in ((2, "2024-01-01"), (6, "2023-07-03"), (99, "2021-01-01")):
        recent = curate.recent_prices(*feeds, n=n)
        assert sorted(recent.collect()) == sorted(whole.where(F.col("price_date") >= start).collect())
    rare = curate.recent_prices(*feeds, n=2).where("ticker = 'RARE'").collect()
    assert [r.daily_return for r in rare] == [pytest.approx(6 / 8 - 1)]
    assert curate.recent_prices(*(f.limit(0) for f in feeds)).count() == 0


def test_time_split_interpolated_cutoff(spark):
    days = [D(2020, 1, 1), D(2020, 1, 1), D(2020, 1, 2), D(2020, 1, 5), D(2020, 1, 9)]
    df = spark.createDataFrame([("X", d) for d in days], "ticker string, price_date date")
    out = features.time_split(df).collect()
    nums = np.array([(d - D(1970, 1, 1)).days for d in days])
    cutoff = np.quantile(nums, 0.8)
    for r in out:
        assert r.split == ("train" if (r.price_date - D(1970, 1, 1)).days <= cutoff else "test")
        assert r.cutoff_day == D(2020, 1, 5)


def test_shrunk_correlation_example(spark):
    x = [1, 1, 1, 1, -1, -1, -1, -1]
    y = [1, 1, 1, -1, -1, -1, -1, 1]
    rows = [(D(2020, 1, 1) + dt.timedelta(days=i), t, float(v)) for t, s in (("X", x), ("Y", y)) for i, v in enumerate(s)]
    panel = spark.createDataFrame(rows, "price_date date, ticker string, daily_return double")
    dates = spark.createDataFrame([(D(2020, 1, 8),)], "rebal_date date")
    out = risk.shrunk_correlation(risk.indexed_wide(panel, ("X", "Y")), dates, 8, ("X", "Y")).collect()
    by = {(r.ticker_i, r.ticker_j): r for r in out}
    assert by[("X", "Y")].corr == pytest.approx(0.3125)
    assert by[("X", "X")].corr == pytest.approx(1.0)
    assert by[("X", "Y")]["lambda"] == pytest.approx(0.375)


def test_shrunk_correlation_skips_constant_or_short_windows(spark):
    rows = [(D(2020, 1, 1) + dt.timedelta(days=i), t, v) for i in range(8) for t, v in (("X", 0.5), ("Y", float(i % 2)))]
    panel = spark.createDataFrame(rows, "price_date date, ticker string, daily_return double")
    dates = spark.createDataFrame([(D(2020, 1, 8),), (D(2020, 1, 3),)], "rebal_date date")
    assert risk.shrunk_correlation(risk.indexed_wide(panel, ("X", "Y")), dates, 8, ("X", "Y")).count() == 0


def _brute_force(cov, lo, hi, steps=200):
    best, best_w = np.inf, None
    n = len(lo)
    grid = np.linspace(0, 1, steps + 1)
    for head in itertools.product(grid, repeat=n - 1):
        w = np.array([*head, 1 - sum(head)])
        if np.all(w >= lo - 1e-12) and np.all(w <= hi + 1e-12):
            v = w @ cov @ w
            if v < best:
                best, best_w = v, w
    return best_w


def test_min_variance_examples_and_brute_force():
    w = solve_min_variance(np.diag([0.01, 0.04]), np.zeros(2), np.ones(2))
    assert w == pytest.approx([0.8, 0.2])
    w = solve_min_variance(np.diag([0.01, 0.04]), np.zeros(2), np.array([0.6, 1.0]))
    assert w == pytest.approx([0.6, 0.4])
    assert solve_min_variance(np.eye(2), np.array([0.6, 0.6]), np.ones(2)) is None
    rng = np.random.default_rng(3)
    for _ in range(5):
        a = rng.normal(size=(3, 3))
        cov = a @ a.T + 0.01 * np.eye(3)
        lo = np.array([0.0, 0.1, 0.05])
        hi = np.array([0.7, 0.6, 0.5])
        got = solve_min_variance(cov, lo, hi)
        ref = _brute_force(cov, lo, hi)
        assert got @ cov @ got <= ref @ cov @ ref + 1e-9
        assert np.all(got >= lo - 1e-9) and np.all(got <= hi + 1e-9) and got.sum() == pytest.approx(1.0)


def test_many_allocation_problems_are_solved_together(monkeypatch):
    """Each assignment of bounds is one call for all open problems; an infeasible problem fails alone."""
    rng = np.random.default_rng(5)
    returns = rng.normal(size=(400, 60, 5))
    cov = np.einsum("mti,mtj->mij", returns, returns) / 60
    lo, hi = rng.choice([0.0, 0.1], (400, 5)), rng.choice([0.3, 0.6], (400, 5))
    lo[7] = 0.3
    alone = [solve_min_variance(*problem) for problem in zip(cov, lo, hi)]
    calls, solve = [], np.linalg.solve
    monkeypatch.setattr(np.linalg, "solve", lambda *a: calls.append(1) or solve(*a))
    (found,) = solve_batches(iter([pd.DataFrame({"id": range(400), "cov": [*cov.reshape(400, 25)], "lo": [*lo], "hi": [*hi]})]))
    assert len(calls) < 3**5
    assert [i for i, status in enumerate(found["status"]) if status == "failed"] == [7] and found["weights"][7] is None
    assert all(np.allclose(w, a, atol=1e-12) for w, a in zip(found["weights"], alone) if a is not None)


def test_min_variance_job_on_rows(spark):
    cov = spark.createDataFrame(
        [(D(2020, 1, 31), a, b, v) for a, b, v in (("SPY", "SPY", 0.01), ("SPY", "AGG", 0.0), ("AGG", "SPY", 0.0), ("AGG", "AGG", 0.04))],
        "rebal_date date, ticker_i string, ticker_j string, cov double",
    )
    tiers = spark.createDataFrame(
        [(1, "t", "SPY", 0.0, 1.0), (1, "t", "AGG", 0.0, 1.0), (2, "u", "SPY", 0.7, 1.0), (2, "u", "AGG", 0.7, 1.0)],
        "tier_key int, tier_name string, ticker string, min_weight double, max_weight double",
    )
    w = risk.min_variance_weights(risk.allocation_problems(cov, tiers, ("SPY", "AGG")), ("SPY", "AGG")).collect()
    ok = {(r.tier_key, r.ticker): r for r in w}
    assert ok[(1, "SPY")].weight == pytest.approx(0.8) and ok[(1, "SPY")].status == "optimal"
    assert ok[(2, "SPY")].status == "failed" and ok[(2, "SPY")].weight is None


def test_drift_turnover_and_costs(spark):
    d1, d2, d3 = D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)
    asof = spark.createDataFrame(
        [(1, d1, d1, True), (1, d2, d1, False), (1, d3, d3, True)],
        "tier_key int, price_date date, rebal_date date, is_rebalance boolean",
    )
    weights = spark.createDataFrame(
        [(d, 1, "t", a, 0.5, "optimal") for d in (d1, d3) for a in ("A", "B")],
        "rebal_date date, tier_key int, tier_name string, ticker string, weight double, status string",
    )
    panel = spark.createDataFrame(
        [("A", d1, 0.1), ("A", d2, 0.1), ("A", d3, -0.1), ("B", d1, 0.0), ("B", d2, 0.0), ("B", d3, 0.0)],
        "ticker string, price_date date, daily_return double",
    )
    out = backtest.turnover_costs(asof, weights, panel).orderBy("price_date").collect()
    assert [r.gross_return for r in out] == pytest.approx([0.05, 0.052381, -0.05], abs=1e-6)
    assert out[0].turnover == 0 and out[1].turnover == 0
    assert out[2].turnover == pytest.approx(0.095023, abs=1e-6)
    assert out[2].net_return == pytest.approx(-0.050095, abs=1e-6)
    eq = np.prod([1 + r.net_return for r in out])
    assert eq == pytest.approx(1.049645, abs=1e-6)


def test_asof_rebalance_maps_rebalance_day_to_itself(spark):
    days = spark.createDataFrame([(D(2024, 1, i),) for i in (2, 3, 5, 8, 9)], "price_date date")
    weights = spark.createDataFrame(
        [(D(2024, 1, 3), 1, "t", "A", 1.0, "optimal"), (D(2024, 1, 8), 1, "t", "A", 1.0, "optimal"), (D(2024, 1, 5), 1, "t", "A", None, "failed")],
        "rebal_date date, tier_key int, tier_name string, ticker string, weight double, status string",
    )
    got = {r.price_date: (r.rebal_date, r.is_rebalance) for r in backtest.asof_rebalance(days, weights).collect()}
    assert D(2024, 1, 2) not in got
    assert got[D(2024, 1, 3)] == (D(2024, 1, 3), True)
    assert got[D(2024, 1, 5)] == (D(2024, 1, 3), False)
    assert got[D(2024, 1, 9)] == (D(2024, 1, 8), False)


def test_first_day_loss_is_no_drawdown(spark):
    df = spark.createDataFrame([(0, D(2024, 1, 1), -0.1), (0, D(2024, 1, 2), 0.0)], "k int, d date, daily_return double")
    out = equity_curve(df, "k", "d").orderBy("d").collect()
    assert [r.equity for r in out] == pytest.approx([0.9, 0.9])
    assert [r.drawdown for r in out] == pytest.approx([0.0, 0.0])


def test_personas_scores_and_gates(spark):
    rows = [
        ("P1", "made-up persona", 32, 30, "buy_more", "very_secure", True, False, "growth"),
        ("P2", "made-up persona", 45, 15, "buy_more", "stable", True, False, "growth"),
        ("P3", "made-up persona", 40, 20, "buy_more", "very_secure", True, True, "growth"),
        ("P4", "made-up persona", 60, 2, "sell", "stable", True, False, "income"),
        ("P5", "made-up persona", 28, 25, "buy_more", "stable", False, False, "growth"),
        ("P6", "made-up persona", 70, 1, "hold", "unstable", False, True, "income"),
        ("Q1", "made-up persona", 50, 7, "Sell ", "stable", True, False, "income"),
        ("Q2", "made-up persona", 50, None, "hold", "stable", True, False, "income"),
    ]
    answers = spark.createDataFrame(rows, INVESTOR_ANSWERS)
    out = {r.persona_id: r for r in profiles.user_profiles(answers).collect()}
    assert set(out) == {"P1", "P2", "P3", "P4", "P5", "P6"}
    expect = {
        "P1": (7, 5, 5, "none"),
        "P2": (5, 4, 4, "none"),
        "P3": (7, 5, 3, "liquidity event->cap Moderate"),
        "P4": (1, 1, 1, "horizon<3yr->cap Conservative"),
        "P5": (6, 4, 2, "no e-fund->cap Mod-Conservative"),
        "P6": (
            1,
            1,
            1,
            "horizon<3yr->cap Conservative; no e-fund->cap Mod-Conservative; liquidity event->cap Moderate",
        ),
    }
    for pid, (pts, scored, final, gates) in expect.items():
        r = out[pid]
        assert (r.score_pts, r.scored_tier, r.final_tier, r.gates_applied) == (pts, scored, final, gates)
    assert out["P3"].final_tier_name == "moderate" and out["P1"].scored_tier_name == "aggressive"
    assert {r.persona_id for r in profiles.quarantined_answers(answers).collect()} == {"Q1", "Q2"}


def test_horizon_boundaries(spark):
    rows = [(f"H{h}", "made-up", 30, h, "sell", "unstable", True, False, "x") for h in (-1, 2, 3, 7, 8, 15, 16, 51)]
    answers = spark.createDataFrame(rows, INVESTOR_ANSWERS)
    pts = {r.persona_id: r.horizon_pts for r in profiles.score_answers(answers).collect()}
    assert pts == {"H-1": 0, "H2": 0, "H3": 1, "H7": 1, "H8": 2, "H15": 2, "H16": 3, "H51": 3}


def test_ticker_spellings(spark):
    df = spark.createDataFrame([("BRK.B",), ("BRK-B",), ("brk-b.us",), (" abcd.B",), (" XYZ ",)], "t string")
    out = df.select(match_key("t").alias("k"), canonical_ticker("t").alias("c")).collect()
    assert [r.k for r in out[:3]] == ["BRKB"] * 3
    assert out[3].c == "ABCD-B" and out[4].c == "XYZ"
    assert out[3].k == " ABCDB"


def test_factor_month_keys(spark):
    rows = [("202402", 1.0, 2.0, 3.0, 0.1, "2026-03-02"), ("2024", 1.0, 2.0, 3.0, 0.1, "2026-03-02"),
            (" 202403", 1.0, 2.0, 3.0, 0.1, "2026-03-02"), ("202401", -99.99, 2.0, 3.0, 0.1, "2026-03-02"),
            ("202312", 9.0, 9.0, 9.0, 9.0, "2024-09-16")]
    df = spark.createDataFrame(rows, "date string, mkt_rf double, smb double, hml double, rf double, ingestion_date string")
    out = {(r.year, r.month): r for r in curate.fact_factor_returns(df).collect()}
    assert set(out) == {(2024, 2), (2024, 1)}
    assert out[(2024, 2)].month_end_date == D(2024, 2, 29) and out[(2024, 2)].date_key == 20240229
    assert out[(2024, 1)].mkt_rf == -99.99


def test_monthly_block_stops_at_first_blank(spark):
    name = "raw/factors/ingestion_date=2024-09-16/made_up_factors.csv"
    lines = ["made-up preamble 202401", "", ",Mkt-RF,SMB,HML,RF", "202401,  1.00, 2.00, 3.00, 0.10",
             " 202402 , -1.5, 0.5, 0.25, 0.2", "   ", "202403, 9, 9, 9, 9", "", "2024, 1, 1, 1, 1"]
    df = spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no int, line string")
    out = ingest.extract_monthly_factors(df).orderBy("date").collect()
    assert [r.date for r in out] == ["202401", "202402"]
    assert out[1].mkt_rf == -1.5 and out[0].ingestion_date == "2024-09-16"


def test_vendor_files_parse_and_skip(spark):
    header = "<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>,<OPENINT>"
    files = {
        "data/daily/us/nyse stocks/1/abcd-b.us.txt": [header, "ABCD-B.US,D,20240102,000000,1.0,2.0,0.5,1.5,100.5,0", ""],
        "data/daily/us/nyse stocks/1/efgh.US.TXT": [header],
        "data/daily/us/nyse stocks/1/ijkl.us.txt": [""],
        # made-up unreadable file content
        "data/daily/us/nyse stocks/1/mnop.us.txt": ["\x00\x1f garbled"],
    }
    vf = spark.createDataFrame(
        [(p, i + 1, s) for p, ls in files.items() for i, s in enumerate(ls)], "file_path string, line_no int, line string"
    )
    universe = spark.createDataFrame([("ABCD-B",), ("EFGH",), ("IJKL",), ("MNOP",), ("QRST",)], "ticker string")
    matched = ingest.match_vendor_universe(universe, vf)
    assert matched.count() == 4
    bars = ingest.parse_vendor_bars(matched, vf).collect()
    assert len(bars) == 1 and bars[0].ticker == "ABCD-B" and bars[0].volume == 100.5
    assert bars[0].date == T(2024, 1, 2)
    missing = {r.ticker: r.reason for r in ingest.missing_symbols(universe, matched, ingest.parse_vendor_bars(matched, vf)).collect()}
    assert missing == {"EFGH": "no_bars", "IJKL": "no_bars", "MNOP": "no_bars", "QRST": "no_file"}


def test_dim_date_calendar(spark):
    cal = curate.dim_date(spark)
    assert cal.count() == 25202
    r = cal.where(F.col("full_date") == F.lit("2024-01-07").cast("date")).first()
    assert (r.day_of_week, r.day_name, r.is_weekday, r.date_key) == (7, "Sunday", False, 20240107)
    assert cal.where(F.col("full_date") == F.lit("2024-02-29").cast("date")).first().is_month_end


def test_risk_tiers_are_feasible(spark):
    t = curate.dim_risk_tier(spark).groupBy("tier_key").agg(F.sum("min_weight").alias("lo"), F.sum("max_weight").alias("hi"))
    for r in t.collect():
        assert r.lo <= 1 <= r.hi


def test_tier_feasibility_flags_bad_bounds(spark):
    tiers = spark.createDataFrame(
        [(1, "ok", "A", 0.2, 0.6), (1, "ok", "B", 0.2, 0.6), (2, "bad", "A", 0.6, 0.9), (2, "bad", "B", 0.6, 0.9)],
        "tier_key int, tier_name string, ticker string, min_weight double, max_weight double",
    )
    got = {r.tier_name: r.feasible for r in risk.tier_feasibility(tiers).collect()}
    assert got == {"ok": True, "bad": False}
    assert all(r.feasible for r in risk.tier_feasibility(curate.dim_risk_tier(spark)).collect())


def test_distributed_rank_matches_brute_force(spark):
    from marketfold.operators.prefix import rows_before, with_both_ranks, with_rank

    rng = np.random.default_rng(7)
    vals = [None if i % 9 == 0 else float(rng.integers(0, 40)) for i in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: (r.rd, r.ra) for r in with_rank(with_rank(df, "v", "rd", descending=True), "v", "ra").collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            want = (len(present) + 1, len(present) + 1)
        else:
            want = (1 + sum(x > v for x in present), 1 + sum(x < v for x in present))
        assert got[i] == want
    weighted = spark.createDataFrame([(1, 5), (3, 2), (3, 4), (7, 1)], "k int, n int")
    both = {r.id: (r.rd, r.ra) for r in with_both_ranks(df, "v", "rd", "ra").collect()}
    assert both == got
    before = {r.k: r.before for r in rows_before(weighted, "k", weight="n", partitions=3).collect()}
    assert before == {1: 0, 3: 5, 7: 11}


def test_windows_over_the_published_prices_need_no_shuffle(spark, scratch):
    hist = [_hist(t, T(y, 1, d), float(d)) for t in ("ABC", "XYZ") for y in (2023, 2024) for d in (2, 3, 4)]
    prices = curate.fact_prices(_bars(spark, HISTORY_BARS, hist), _bars(spark, NIGHTLY_BARS, []))
    written = publish(prices, "made_up_prices", ("year",), scratch, series=("ticker", "price_date"), buckets=4)
    assert sorted(written.collect()) == sorted(prices.collect())
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("price_date"))
    moved = spark.table("made_up_prices").select("ticker", "price_date", "close", before.alias("before"))
    assert moved.where("before is not null").count() == 10
    assert "Exchange" not in moved._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in written.select(before)._jdf.queryExecution().executedPlan().toString()
