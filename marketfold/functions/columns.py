"""Column expressions: ticker spellings, NaN handling, rounding and date keys.

Everything here is a native Catalyst expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space trimmed from ticker spellings: ASCII space characters, Unicode
# separators (no-break space among them) and the other Unicode white space.
_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Trim white space, including the no-break space, from both ends."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def canonical_ticker(c: str | Column) -> Column:
    """Canonical ticker: trimmed, upper-cased, share-class '.' written as '-'."""
    return F.translate(F.upper(strip_space(c)), ".", "-")


def match_key(c: str | Column) -> Column:
    """Spelling-independent key: upper-case, drop every '.US', then '.' and '-'.

    'BRK.B', 'BRK-B' and 'brk-b.us' all give 'BRKB'. White space is kept.
    """
    return F.translate(F.replace(F.upper(_col(c)), F.lit(".US"), F.lit("")), ".-", "")


def file_stem(path: str | Column) -> Column:
    """File name after the last '/', without a final '.us.txt' in any case."""
    name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    return F.when(
        F.lower(name).endswith(F.lit(".us.txt")),
        F.substring(name, F.lit(1), F.length(name) - F.lit(7)),
    ).otherwise(name)


def nan_to_null(c: str | Column) -> Column:
    """NaN counts as missing: turn it into null."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column, keeping column order."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def round_half_away(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero on the decimal value of a double."""
    return F.round(_col(c), scale)


def date_key(d: str | Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    col = _col(d)
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")
