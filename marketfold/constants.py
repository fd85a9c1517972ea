"""Fixed values of the workload: funds, risk tiers, questionnaire labels."""

from __future__ import annotations

# The benchmark fund and the four asset-class funds.
BENCHMARK = "SPY"
ASSET_CLASS_FUNDS = ("AGG", "VXUS", "GLD", "BIL")
# Fixed fund order of every wide return row and covariance row.
FUNDS = ("SPY", "AGG", "VXUS", "GLD", "BIL")
# Funds whose volatility the learned model forecasts in the hybrid forecast.
ML_ASSETS = ("SPY", "GLD", "VXUS")

TRADING_DAYS = 252
TURNOVER_COST_RATE = 0.001

# Risk tiers: tier_key, tier_name, risk_level, asset_class, ticker, min_weight, max_weight.
RISK_TIERS = (
    (1, "conservative", 1, "us_equity", "SPY", 0.10, 0.30),
    (1, "conservative", 1, "intl_equity", "VXUS", 0.00, 0.10),
    (1, "conservative", 1, "fixed_income", "AGG", 0.40, 0.70),
    (1, "conservative", 1, "alternatives", "GLD", 0.00, 0.10),
    (1, "conservative", 1, "cash", "BIL", 0.10, 0.30),
    (2, "moderate_conservative", 2, "us_equity", "SPY", 0.20, 0.45),
    (2, "moderate_conservative", 2, "intl_equity", "VXUS", 0.05, 0.15),
    (2, "moderate_conservative", 2, "fixed_income", "AGG", 0.30, 0.55),
    (2, "moderate_conservative", 2, "alternatives", "GLD", 0.00, 0.10),
    (2, "moderate_conservative", 2, "cash", "BIL", 0.05, 0.20),
    (3, "moderate", 3, "us_equity", "SPY", 0.30, 0.55),
    (3, "moderate", 3, "intl_equity", "VXUS", 0.05, 0.20),
    (3, "moderate", 3, "fixed_income", "AGG", 0.20, 0.45),
    (3, "moderate", 3, "alternatives", "GLD", 0.00, 0.15),
    (3, "moderate", 3, "cash", "BIL", 0.00, 0.15),
    (4, "moderate_aggressive", 4, "us_equity", "SPY", 0.40, 0.70),
    (4, "moderate_aggressive", 4, "intl_equity", "VXUS", 0.10, 0.25),
    (4, "moderate_aggressive", 4, "fixed_income", "AGG", 0.10, 0.30),
    (4, "moderate_aggressive", 4, "alternatives", "GLD", 0.00, 0.15),
    (4, "moderate_aggressive", 4, "cash", "BIL", 0.00, 0.10),
    (5, "aggressive", 5, "us_equity", "SPY", 0.50, 0.85),
    (5, "aggressive", 5, "intl_equity", "VXUS", 0.10, 0.30),
    (5, "aggressive", 5, "fixed_income", "AGG", 0.00, 0.20),
    (5, "aggressive", 5, "alternatives", "GLD", 0.00, 0.20),
    (5, "aggressive", 5, "cash", "BIL", 0.00, 0.05),
)

# Tier names by tier key.
TIER_NAMES = {
    1: "conservative",
    2: "moderate_conservative",
    3: "moderate",
    4: "moderate_aggressive",
    5: "aggressive",
}

# Labels of the benchmark series in the backtest and in the metrics table.
BENCHMARK_BACKTEST_NAME = "SPY_benchmark"
BENCHMARK_METRICS_NAME = "SPY (benchmark)"
# Display order of the metrics table: tiers 1-5, then the benchmark, else 9.
METRICS_SORT_KEYS = {
    "conservative": 1,
    "moderate_conservative": 2,
    "moderate": 3,
    "moderate_aggressive": 4,
    "aggressive": 5,
    "SPY (benchmark)": 6,
}

# Questionnaire answer points.
REACTION_POINTS = {"sell": 0, "hold": 1, "buy_more": 2}
CAPACITY_POINTS = {"unstable": 0, "stable": 1, "very_secure": 2}
# Safety-gate notes, in the order they are listed.
GATE_HORIZON = "horizon<3yr->cap Conservative"
GATE_NO_FUND = "no e-fund->cap Mod-Conservative"
GATE_LIQUIDITY = "liquidity event->cap Moderate"

# Features of the volatility model and its label.
FEATURES = ("vol_21", "vol_63", "mom_21", "mom_63", "mom_126")
LABEL = "target_fwd_vol_30"
MIN_TRAIN_ROWS = 2000
