"""Explicit schemas of the raw tables, so no reader ever infers types."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONSTITUENTS = _schema(
    ("ticker", S), ("company_name", S), ("gics_sector", S), ("gics_sub_industry", S),
    ("ingestion_date", S),
)
FUNDAMENTALS = _schema(
    ("ticker", S), ("sector", S), ("industry", S), ("marketcap", D), ("trailingpe", D),
    ("forwardpe", D), ("beta", D), ("dividendyield", D), ("currency", S), ("quotetype", S),
    ("ingestion_date", S),
)
HISTORY_BARS = _schema(
    ("ticker", S), ("date", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", D), ("ingestion_date", S),
)
NIGHTLY_BARS = _schema(
    ("ticker", S), ("date", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("adj_close", D), ("volume", L), ("run_id", S), ("ingestion_date", S),
)
BENCHMARK_HISTORY = _schema(
    ("ticker", S), ("date", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", L), ("ingestion_date", S),
)
FUND_HISTORY = _schema(
    ("ticker", S), ("date", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("adj_close", D), ("volume", L), ("ingestion_date", S),
)
FACTOR_ROWS = _schema(
    ("date", S), ("mkt_rf", D), ("smb", D), ("hml", D), ("rf", D), ("ingestion_date", S),
)
FACTOR_TEXT = _schema(("file_name", S), ("line_no", I), ("line", S))
VENDOR_FILES = _schema(("file_path", S), ("line_no", I), ("line", S))
INVESTOR_ANSWERS = _schema(
    ("persona_id", S), ("label", S), ("age", I), ("horizon_years", I), ("risk_reaction", S),
    ("income_stability", S), ("has_emergency_fund", B), ("liquidity_event_1_5yr", B),
    ("primary_goal", S),
)

RAW_TABLES: dict[str, T.StructType] = {
    "constituents": CONSTITUENTS,
    "fundamentals": FUNDAMENTALS,
    "history_bars": HISTORY_BARS,
    "nightly_bars": NIGHTLY_BARS,
    "benchmark_history": BENCHMARK_HISTORY,
    "fund_history": FUND_HISTORY,
    "factor_rows": FACTOR_ROWS,
    "factor_text": FACTOR_TEXT,
    "vendor_files": VENDOR_FILES,
    "investor_answers": INVESTOR_ANSWERS,
}

# Schema of parsed daily bars from the vendor archive.
VENDOR_BARS = _schema(
    ("ticker", S), ("date", TS), ("open", D), ("high", D), ("low", D), ("close", D),
    ("volume", D),
)
