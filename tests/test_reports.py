"""Reports and checks over small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketfold.constants import BENCHMARK_BACKTEST_NAME, FUNDS
from marketfold.plans import backtest, features, forecast, ingest, market, profiles, risk, stress
from marketfold.schemas import CONSTITUENTS, HISTORY_BARS, NIGHTLY_BARS

D, T = dt.date, dt.datetime


@pytest.fixture
def curves(spark):
    rows = [
        (D(2024, 1, 2), 0.1, 1.1, 0.0, 3, "moderate"),
        (D(2024, 1, 3), -0.5, 0.55, -0.5, 3, "moderate"),
        (D(2024, 1, 2), 0.2, 1.2, 0.0, 0, BENCHMARK_BACKTEST_NAME),
        (D(2024, 1, 3), 0.0, 1.2, 0.0, 0, BENCHMARK_BACKTEST_NAME),
        (D(2024, 1, 2), 0.3, 1.3, 0.0, 5, "aggressive"),
    ]
    return spark.createDataFrame(rows, "date date, daily_return double, equity double, drawdown double, tier_key int, tier_name string")


@pytest.fixture
def weights(spark):
    rows = [(D(2024, m, 1), 3, "moderate", t, w) for m, w in ((1, 0.2), (2, 0.3)) for t in ("SPY", "AGG")]
    return spark.createDataFrame(rows, "rebal_date date, tier_key int, tier_name string, ticker string, weight double")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_growth_and_drawdown_next_to_benchmark(curves):
    growth = [tuple(r) for r in forecast.growth_vs_benchmark(curves).collect()]
    assert growth == sorted(growth) and len(growth) == 4
    assert (D(2024, 1, 3), "moderate", 0.55) in growth
    drawdown = {r.tier_name: r.max_drawdown_pct for r in forecast.drawdown_vs_benchmark(curves).collect()}
    assert drawdown == {"moderate": -50.0, BENCHMARK_BACKTEST_NAME: 0.0}


def test_tier_kpis_and_allocation(curves, weights):
    kpis = {r.tier_name: r for r in forecast.tier_kpis(curves).collect()}
    assert kpis["moderate"].avg_daily_return == pytest.approx(-0.2) and kpis["moderate"].ending_equity == 0.55
    assert rows(forecast.tier_allocation(weights)) == [("moderate", "AGG", 25.0), ("moderate", "SPY", 25.0)]


def test_investors_with_and_without_portfolio(spark, curves, weights):
    people = spark.createDataFrame([("p1", "One", "moderate"), ("p2", "Two", "unknown")], "persona_id string, label string, final_tier_name string")
    assert forecast.profile_portfolios(people, weights).where("persona_id = 'p1'").count() == 4
    assert rows(forecast.profile_portfolios(people, weights).where("persona_id = 'p2'")) == [("p2", "unknown", None, None, None)]
    assert [r[-1] for r in rows(forecast.orphan_profiles(people, weights))] == [4, 0]
    paths = {r.persona_id: r for r in forecast.investor_growth_paths(people, curves).collect()}
    assert paths["p1"].ending_equity == 0.55 and paths["p1"].benchmark_ending_equity == 1.2 and paths["p2"].ending_equity is None


def test_result_row_counts(curves, weights):
    assert rows(forecast.result_row_counts({"a": curves, "b": weights})) == [("a", 5), ("b", 4)]


def test_performance_metrics(spark):
    made = spark.createDataFrame([(1, D(2024, 1, 2), 0.1, 1.1, 0.0), (1, D(2024, 1, 3), -0.1, 0.99, -0.1)], "tier_key int, price_date date, daily_return double, equity double, drawdown double")
    m = backtest.performance_metrics(made).first()
    assert m.n_days == 2 and m.cumulative_return == pytest.approx(-0.01)
    assert m.annualized_return == pytest.approx(0.99**126 - 1)
    assert m.annualized_vol == pytest.approx((0.02 * 252) ** 0.5)
    assert m.sharpe_ratio == pytest.approx(m.annualized_return / m.annualized_vol) and m.max_drawdown == -0.1


def test_weight_bound_violations(spark):
    solved = [(D(2024, 1, 1), 1, "t", "SPY", 0.9, "optimal"), (D(2024, 1, 1), 1, "t", "AGG", 0.1, "optimal"), (D(2024, 2, 1), 1, "t", "SPY", None, "failed")]
    w = spark.createDataFrame(solved, "rebal_date date, tier_key int, tier_name string, ticker string, weight double, status string")
    tiers = spark.createDataFrame([(1, "SPY", 0.0, 0.5), (1, "AGG", 0.0, 0.5)], "tier_key int, ticker string, min_weight double, max_weight double")
    assert rows(risk.weight_bound_violations(w, tiers)) == [(1, "t", 1, 1, 1)]


def test_failed_solves_are_printed(spark, capsys):
    w = spark.createDataFrame([(D(2024, 1, 1), 1, "failed"), (D(2024, 1, 1), 2, "optimal")], "rebal_date date, tier_key int, status string")
    risk.reported(w)
    assert "1 allocation problems failed" in capsys.readouterr().out


def test_matrix_diagnostics(spark):
    day = D(2024, 1, 31)
    corr = spark.createDataFrame([(day, a, b, 1.0 if a == b else 0.0) for a in FUNDS for b in FUNDS], "rebal_date date, ticker_i string, ticker_j string, corr double")
    vols = spark.createDataFrame([(day, t, 0.1 * (i + 1)) for i, t in enumerate(FUNDS)], "rebal_date date, ticker string, vol double")
    found = risk.matrix_diagnostics(corr, risk.covariance(corr, vols), vols).first()
    assert found.min_eig_corr == pytest.approx(1.0) and found.min_eig_cov == pytest.approx(0.01)
    assert found.corr_psd and found.cov_psd and found.corr_diag_ok and found.cov_diag_ok


def test_approximate_cutoff(spark):
    days = spark.createDataFrame([(D(2024, 1, d),) for d in range(1, 11)], "price_date date")
    assert tuple(features.approx_split_cutoff(days).first()) == (D(2024, 1, 8), 10)


def bar(ticker, day, close, snapshot="2024-01-31"):
    return (ticker, T(2024, 1, day), close, close, close, close, 10.0, snapshot)


def test_promoted_snapshot_is_profiled_and_unchanged(spark, scratch, capsys):
    history = spark.createDataFrame([bar("ABC", 2, 0.0), bar("ABC", 3, -1.0), bar("OLD", 2, 1.0, "2023-12-31")], HISTORY_BARS)
    for _ in range(2):
        landed, profile = ingest.promote_history_snapshot(history, location=scratch)
    assert rows(landed) == rows(history.where("ticker = 'ABC'")) and spark.table("raw_history_bars").count() == 2
    assert profile.first().zeros == 1 and profile.first().negatives == 1
    assert "warning" in capsys.readouterr().out


def test_vendor_files_shared_by_two_tickers(spark):
    head = "<TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>,<OPENINT>"
    files = spark.createDataFrame([("d/abcd.us.txt", 1, head), ("d/abcd.us.txt", 2, "ABCD.US,D,20240102,000000,1,2,0.5,1.5,7,0")], "file_path string, line_no int, line string")
    universe = spark.createDataFrame([("ABCD",), ("ABC-D",)], "ticker string")
    found = ingest.parse_vendor_bars(ingest.match_vendor_universe(universe, files), files)
    assert rows(found) == [(t, T(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 7.0) for t in ("ABC-D", "ABCD")]


def test_unscored_questionnaires_are_listed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(profiles, "reject_list", lambda df, *a, **k: df.write.csv(str(tmp_path / "list")))
    schema = "persona_id string, label string, age int, horizon_years int, risk_reaction string, income_stability string, has_emergency_fund boolean, liquidity_event_1_5yr boolean, primary_goal string"
    profiles.quarantine(spark.createDataFrame([("p1", "x", 40, 10, None, "stable", True, False, "growth"), ("p2", "x", 40, 10, "hold", "stable", True, False, "growth")], schema))
    assert [r[0] for r in spark.read.csv(str(tmp_path / "list")).collect()] == ["p1"]


def members(spark, rows):
    return spark.createDataFrame([(t, n, s, None, day) for t, n, s, day in rows], CONSTITUENTS)


def test_security_history(spark):
    days = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01"]
    listed = [("AB.C", "One", "X", d) for d in days[:2]] + [("AB.C", "New name", "X", days[2])]
    listed += [("DEF", "Two", "Y", days[0]), ("DEF", "Two", "Y", days[2]), ("DEF", "Two", "Y", days[3]), (" AB-C", "Zzz", "X", days[0])]
    found = rows(market.security_history(members(spark, listed)).select("ticker", "company_name", "valid_from", "valid_to", "is_current"))
    assert found == [
        ("AB-C", "New name", days[2], days[3], False),
        ("AB-C", "One", days[0], days[2], False),
        ("DEF", "Two", days[0], days[1], False),
        ("DEF", "Two", days[2], None, True),
    ]


def test_sector_index(spark):
    history = market.security_history(members(spark, [("A", "a", "X", "2024-01-03"), ("B", "b", "X", "2024-01-03")]))
    made = [("A", D(2024, 1, 2), 0.1), ("B", D(2024, 1, 2), 0.3), ("A", D(2024, 1, 4), -0.5), ("B", D(2024, 1, 4), -1.0), ("SPY", D(2024, 1, 2), 0.9)]
    found = rows(market.sector_index(spark.createDataFrame(made, "ticker string, price_date date, daily_return double"), history))
    assert [(r[1].day, r[2]) for r in found] == [(2, 2), (4, 1)]
    assert [r[4] for r in found] == pytest.approx([1.2, 0.6])


def test_close_settlement_by_age(spark):
    pulls = [("A", T(2024, 1, 2), c, c, c, c, None, 1, f"2024010{d}T210000Z-b00000{b}", f"2024-01-0{d}") for d, c, b in ((2, 10.0, 0), (2, 10.0, 1), (3, 11.0, 0), (4, 11.0, 0))]
    found = rows(market.close_settlement_by_age(spark.createDataFrame(pulls, NIGHTLY_BARS)))
    assert [r[:3] for r in found] == [(0, 1, 1), (1, 1, 0)] and found[0][3] == pytest.approx(1 / 11)


def test_calendar_span(spark):
    from marketfold.plans.curate import dim_date

    found = {r.full_date: r for r in dim_date(spark, "2024-02-28", "2024-03-01").collect()}
    assert len(found) == 3 and tuple(found[D(2024, 2, 29)])[1:] == (20240229, 2024, 2, 1, 29, 4, "Thursday", "February", True, True)


def test_factor_exposures_of_the_market_itself(spark):
    months = [(2024, m, D(2024, m, 28), float(m % 5), float(m % 3), float(m % 2), 0.0 if m != 6 else -99.99) for m in range(1, 13)]
    factors = spark.createDataFrame(months, "year int, month int, month_end_date date, mkt_rf double, smb double, hml double, rf double")
    made = [(1, D(2024, m, 15), (m % 5) / 100) for m in range(1, 13)] + [(2, D(2024, m, 15), 0.0) for m in range(1, 4)]
    found = {r.tier_key: r for r in backtest.factor_exposures(spark.createDataFrame(made, "tier_key int, price_date date, daily_return double"), factors).collect()}
    assert found[1].n_months == 9  # without the first and last months and the one that lacks a rate
    assert tuple(found[1])[2:] == pytest.approx((0.0, 1.0, 0.0, 0.0, 1.0), abs=1e-9)
    assert found[2].n_months == 1 and found[2].alpha is None


def test_execution_lag_moves_returns_and_costs_by_a_day(spark):
    days = [D(2024, 1, d) for d in (2, 3, 4, 5)]
    returns = {"A": (0.0, 0.1, 0.2, 0.0), "B": (0.0, 0.0, 0.0, 0.1)}
    panel = spark.createDataFrame([(t, d, r) for t, rs in returns.items() for d, r in zip(days, rs)], "ticker string, price_date date, daily_return double")
    targets = [(1, days[k], t, float(t == held), "optimal") for k, held in ((0, "A"), (2, "B")) for t in "AB"]
    weights = spark.createDataFrame(targets, "tier_key int, rebal_date date, ticker string, weight double, status string")
    found = {r.execution_lag: r for r in backtest.execution_lag_impact(panel.select("price_date").distinct(), weights, panel).collect()}
    assert found[0].n_days == found[1].n_days == 3
    assert found[0].cumulative_return == pytest.approx(1.1 * (1 - 0.002) * 1.1 - 1)
    assert found[1].cumulative_return == pytest.approx(1.1 * 1.2 * (1.1 - 0.002) - 1)


def test_run_before_the_first_snapshot_fails(spark):
    nightly = spark.createDataFrame([("ABC", T(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, None, 1, "20240102T210000Z-b000000", "2024-01-02")], NIGHTLY_BARS)
    with pytest.raises(Exception, match="day of run 20240102T210000Z"):
        ingest.nightly_rejected_tickers(nightly, members(spark, [("ABC", "a", "x", "2024-01-03")])).collect()
    assert ingest.nightly_rejected_tickers(nightly, members(spark, [("ABC", "a", "x", "2024-01-02")])).count() == 5


def test_momentum_groups(spark):
    """Ten members with one close a month; ticker 9 rose most. X is no member, and A8 skips the last month."""
    months = [D(2024, m, 28) for m in (1, 2, 3)]
    closes = [(f"A{i}", d, (1 + i / 10) ** k) for i in range(10) for k, d in enumerate(months) if (i, k) != (8, 2)]
    prices = spark.createDataFrame([*closes, *[("X", d, 1.0) for d in months], ("A9", D(2024, 2, 27), -1.0)], "ticker string, price_date date, close double")
    history = market.security_history(members(spark, [(f"A{i}", "n", "s", "2024-01-01") for i in range(10)]))
    found = {(r.month_end_date, r.momentum_group): r for r in market.momentum_groups(prices, history, lookback=1, groups=4).collect()}
    february = [found[D(2024, 2, 29), g] for g in (1, 2, 3, 4)]
    assert len(found) == 8 and [r.n_tickers for r in february] == [3, 3, 2, 2]
    assert february[0].mean_momentum == pytest.approx(0.8) and february[0].mean_next_return == pytest.approx((0.9 + 0.7) / 2)
    assert found[D(2024, 3, 31), 1].mean_next_return is None


def test_similar_stocks(spark):
    """B moves like A, C against it, and D not at all."""
    days = [D(2024, 1, d) for d in range(2, 12)]
    returns = {"A": lambda k: k % 3 / 100, "B": lambda k: k % 3 / 50, "C": lambda k: -(k % 3) / 100 + k / 1e4, "D": lambda k: 0.01, "X": lambda k: k % 3 / 100}
    prices = spark.createDataFrame([(t, d, f(k)) for t, f in returns.items() for k, d in enumerate(days) if (t, k) != ("B", 0)], "ticker string, price_date date, daily_return double")
    history = market.security_history(members(spark, [(t, "n", "s", "2024-01-01") for t in "ABCD"]))
    found = {(r.ticker, r.peer_rank): r for r in market.similar_stocks(prices, history, peers=1, min_days=9).collect()}
    assert {k: r.peer for k, r in found.items()} == {("A", 1): "B", ("B", 1): "A", ("C", 1): found["C", 1].peer}
    assert found["A", 1].correlation == pytest.approx(1) and found["A", 1].common_days == 9 and found["C", 1].correlation < -0.9
    assert market.similar_stocks(prices, history, min_days=11).count() == 0


def test_peers_are_found_across_blocks(spark, monkeypatch):
    """Forty made-up stocks, half of them copies of the others, compared in several blocks with missing days."""
    import numpy as np

    from marketfold.operators import peers

    monkeypatch.setattr(peers, "BLOCK", 7)
    values = np.random.default_rng(5).normal(0, 0.01, (20, 30))
    series = {f"{c}{k:02}": np.where(np.arange(30) % 11 == k % 11, np.nan, v) for k, v in enumerate(values) for c in "AB"}
    rows = [(t, D(2024, 1, d + 1), float(v)) for t, s in series.items() for d, v in enumerate(s) if v == v]
    found = peers.closest_peers(spark.createDataFrame(rows, "ticker string, price_date date, daily_return double"), 4, 20).collect()
    expected = {}
    for t, s in series.items():
        both = {o: ~np.isnan(s) & ~np.isnan(v) for o, v in series.items() if o != t}
        r = {o: round(float(np.corrcoef(s[b], series[o][b])[0, 1]), 9) for o, b in both.items()}
        expected |= {(t, k + 1): (o, r[o]) for k, o in enumerate(sorted(r, key=lambda o: (-r[o], o))[:4])}
    assert {(r.ticker, r.peer_rank): (r.peer, round(r.correlation, 9)) for r in found} == expected


def test_stress_losses(spark):
    """Five days with one fall of the benchmark by half; the sixth mixes adjusted and other prices."""
    days = [D(2024, 1, d) for d in range(2, 8)]
    panel = spark.createDataFrame([(t, d, -0.5 if t == "SPY" and k == 2 else 0.0) for t in FUNDS for k, d in enumerate(days)], "ticker string, price_date date, daily_return double")
    prices = spark.createDataFrame([("GLD", d, 1.0 if k < 5 else None) for k, d in enumerate(days)], "ticker string, price_date date, adj_close double")
    weights = spark.createDataFrame([(D(2024, m, 1), 1, t, w, s) for m, t, w, s in ((1, "SPY", 1.0, "optimal"), (2, "SPY", 0.2, "optimal"), (2, "GLD", 0.8, "optimal"), (3, "SPY", None, "failed"))], "rebal_date date, tier_key int, ticker string, weight double, status string")
    found = {(r.tier_key, r.horizon_days): r for r in stress.stress_losses(stress.comparable_days(panel, prices), stress.current_portfolios(weights), (1, 2, 9)).collect()}
    assert set(found) == {(t, h) for t in (0, 1) for h in (1, 2)}
    assert [found[0, h].n_windows for h in (1, 2)] == [5, 4]
    assert found[0, 2].worst_return == -0.5 and found[1, 1].worst_return == pytest.approx(-0.1)
    assert found[1, 1].worst_start == days[2] and found[0, 2].worst_start == days[1] and found[0, 1].loss_quantile == pytest.approx(-0.4)
    assert found[0, 1].tail_mean == -0.5
