"""Column expressions shared by the jobs; all are built-in Spark functions."""

from marketfold.functions.columns import (
    canonical_ticker,
    date_key,
    file_stem,
    match_key,
    nan_to_null,
    round_half_away,
    strip_space,
    without_nan,
)

__all__ = [
    "canonical_ticker",
    "date_key",
    "file_stem",
    "match_key",
    "nan_to_null",
    "round_half_away",
    "strip_space",
    "without_nan",
]
