"""Ingestion: conform raw snapshots, parse vendor and factor text, profile feeds.

Text sources (vendor bar files, factor files) arrive as rows of
(file, line number, line). Parsing is column expressions over those rows:
headers are joined back to their file's lines by file path, and block
boundaries are per-file aggregates, so no file is ever gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.constants import FUNDS
from marketfold.functions import file_stem, match_key, strip_space
from marketfold.operators.prefix import rows_before
from marketfold.plans.curate import accepted_fundamentals, conform_constituents, latest_snapshot
from marketfold.plans.publish import land, publish, reject_list
from marketfold.session import scratch_path
from marketfold.sources.landing import write_snapshot
from marketfold.sources.raw import read_table

SNAPSHOT_TABLES = (
    "constituents",
    "fundamentals",
    "history_bars",
    "nightly_bars",
    "benchmark_history",
    "fund_history",
    "factor_rows",
)
BAR_TABLES = ("history_bars", "nightly_bars", "benchmark_history", "fund_history")
VENDOR_FIELDS = ("DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOL")


# --------------------------------------------------------------------------
# spellings and fundamentals


def ticker_match_keys(constituents: DataFrame, fundamentals: DataFrame, vendor_files: DataFrame) -> DataFrame:
    """Every distinct ticker spelling per source with its match key."""
    spellings = [
        constituents.select(F.lit("constituents").alias("source"), F.col("ticker").alias("spelling")),
        fundamentals.select(F.lit("fundamentals").alias("source"), F.col("ticker").alias("spelling")),
        vendor_files.select(F.lit("vendor").alias("source"), file_stem("file_path").alias("spelling")),
    ]
    stacked = reduce(DataFrame.unionByName, spellings).distinct()
    return stacked.select("source", "spelling", match_key("spelling").alias("match_key"))


def rejected_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """Records the vendor could not resolve (no quote type), one row each."""
    return fundamentals.where(F.col("quotetype").isNull()).select("ticker", "ingestion_date")


def shifted_fundamental_rows(fundamentals: DataFrame) -> DataFrame:
    """Latest-snapshot rows whose text fields hold a double quote (damage from quoting)."""
    latest = latest_snapshot(fundamentals)
    quoted = reduce(
        lambda a, b: a | b, [F.coalesce(F.col(c).contains('"'), F.lit(False)) for c in ("sector", "industry", "quotetype")]
    )
    return latest.agg(F.count_if(quoted).alias("shifted_rows"), F.count("*").alias("rows"))


# --------------------------------------------------------------------------
# snapshots and profiles


def list_snapshots(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every snapshot partition of each table."""
    counts = [
        df.groupBy("ingestion_date").agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "ingestion_date", "rows"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def profile_bars(name: str, bars: DataFrame) -> DataFrame:
    """Per-snapshot profile of a bar table: counts, dates, nulls, negatives, high below low.

    NaN must already be null. Bad rows are counted, never removed.
    """
    negatives = reduce(
        lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("open", "high", "low", "close", "volume")]
    )
    return bars.groupBy("ingestion_date").agg(
        F.count("*").alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.to_date(F.min("date")).alias("min_date"),
        F.to_date(F.max("date")).alias("max_date"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ("open", "high", "low", "close", "volume")],
        F.count_if(negatives).alias("negatives"),
        F.count_if(F.coalesce(F.col("high") < F.col("low"), F.lit(False))).alias("high_below_low"),
    ).select(F.lit(name).alias("table_name"), "*")


# --------------------------------------------------------------------------
# vendor archive


def latest_universe(constituents: DataFrame) -> DataFrame:
    """Distinct canonical tickers of the latest constituent snapshot."""
    return latest_snapshot(conform_constituents(constituents)).select("ticker").distinct()


def vendor_file_index(vendor_files: DataFrame) -> DataFrame:
    """Distinct vendor files named ``*.us.txt`` (any case) with their stems and match keys."""
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    files = vendor_files.select("file_path").distinct().where(F.lower(name).endswith(".us.txt"))
    return files.select("file_path", file_stem("file_path").alias("file_stem")).withColumn(
        "match_key", match_key("file_stem")
    )


def match_vendor_universe(universe: DataFrame, vendor_files: DataFrame) -> DataFrame:
    """Pairs of universe ticker and vendor file with equal match keys."""
    keyed = universe.select("ticker", match_key("ticker").alias("match_key"))
    return keyed.join(vendor_file_index(vendor_files), "match_key").select(
        "ticker", "match_key", "file_path", "file_stem"
    )


def vendor_header(vendor_files: DataFrame) -> DataFrame:
    """Position of each needed field (``p_DATE`` ..) in the files whose line 1 names them all."""
    names = F.transform(
        F.split(F.col("line"), ","), lambda x: F.upper(strip_space(F.regexp_replace(x, "[<>]", "")))
    )
    header = vendor_files.where(F.col("line_no") == 1).select(
        "file_path", *[F.array_position(names, f).cast("int").alias(f"p_{f}") for f in VENDOR_FIELDS]
    )
    return header.where(reduce(lambda a, b: a & b, [F.col(f"p_{f}") > 0 for f in VENDOR_FIELDS]))


def vendor_cell(field: str):
    """The trimmed cell of a field in a line that is joined to its file's header."""
    return strip_space(F.try_element_at(F.split("line", ","), F.col(f"p_{field}")))


def vendor_day():
    """The day of such a line; null unless its DATE is a valid yyyyMMdd."""
    return F.when(vendor_cell("DATE").rlike("^[0-9]{8}$"), F.try_to_timestamp(vendor_cell("DATE"), F.lit("yyyyMMdd")))


def parse_vendor_bars(matched: DataFrame, vendor_files: DataFrame) -> DataFrame:
    """Typed daily bars of the matched files, under the universe's ticker spelling.

    Line 1 of a file is its header; field positions come from it, so column
    order may differ between files. Files that are empty, have no data line
    or lack a needed header name yield nothing.
    """
    lines = vendor_files.join(matched.select("file_path", "ticker"), "file_path")
    # One header row per file, however many tickers share the file's match key.
    header = vendor_header(vendor_files.join(matched.select("file_path").distinct(), "file_path", "left_semi"))
    data = lines.where((F.col("line_no") > 1) & (strip_space("line") != "")).join(header, "file_path")
    return data.select(
        "ticker",
        F.to_timestamp_ntz(vendor_day()).alias("date"),
        vendor_cell("OPEN").try_cast("double").alias("open"),
        vendor_cell("HIGH").try_cast("double").alias("high"),
        vendor_cell("LOW").try_cast("double").alias("low"),
        vendor_cell("CLOSE").try_cast("double").alias("close"),
        vendor_cell("VOL").try_cast("double").alias("volume"),
    )


def missing_symbols(universe: DataFrame, matched: DataFrame, bars: DataFrame) -> DataFrame:
    """Universe tickers with no bars: 'no_file' when unmatched, else 'no_bars'."""
    missing = universe.join(bars.select("ticker").distinct(), "ticker", "left_anti")
    has_file = matched.select("ticker").distinct().withColumn("has_file", F.lit(True))
    return missing.join(has_file, "ticker", "left").select(
        "ticker", F.when(F.col("has_file"), "no_bars").otherwise("no_file").alias("reason")
    )


class VendorArchive:
    """Universe, matched files and parsed bars of one data root, or of other ``vendor_files``, such as those of a folder tree."""

    def __init__(self, spark: SparkSession, root: str, vendor_files: DataFrame | None = None):
        self.vendor_files = read_table(spark, root, "vendor_files") if vendor_files is None else vendor_files
        self.universe = latest_universe(read_table(spark, root, "constituents"))
        self.matched = match_vendor_universe(self.universe, self.vendor_files)

    def bars(self) -> DataFrame:
        return parse_vendor_bars(self.matched, self.vendor_files)

    def require_match(self) -> None:
        if self.matched.isEmpty():
            raise ValueError("no vendor file matches the constituent universe")

    def text_bytes(self) -> DataFrame:
        lines = self.vendor_files.join(self.matched.select("file_path").distinct(), "file_path")
        return lines.agg(F.sum(F.octet_length("line") + 1).cast("bigint").alias("text_bytes"))


# --------------------------------------------------------------------------
# factor files


def extract_monthly_factors(factor_text: DataFrame) -> DataFrame:
    """Monthly rows of each factor file, up to the first blank line after the data starts."""
    cells = F.split(F.col("line"), ",")
    first = strip_space(F.element_at(cells, 1))
    typed = factor_text.select(
        "file_name",
        "line_no",
        "line",
        first.rlike(r"^[0-9]{6}$").alias("is_data"),
        (strip_space("line") == "").alias("is_blank"),
    )
    starts = typed.where("is_data").groupBy("file_name").agg(F.min("line_no").alias("start"))
    ends = (
        typed.where("is_blank")
        .join(starts, "file_name")
        .where(F.col("line_no") > F.col("start"))
        .groupBy("file_name")
        .agg(F.min("line_no").alias("stop"))
    )
    block = (
        typed.where("is_data")
        .join(starts, "file_name")
        .join(ends, "file_name", "left")
        .where((F.col("line_no") >= F.col("start")) & (F.col("stop").isNull() | (F.col("line_no") < F.col("stop"))))
    )

    def num(i: int):
        return strip_space(F.try_element_at(cells, F.lit(i))).try_cast("double")

    return block.select(
        "file_name",
        first.alias("date"),
        num(2).alias("mkt_rf"),
        num(3).alias("smb"),
        num(4).alias("hml"),
        num(5).alias("rf"),
        F.regexp_extract("file_name", r"ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).alias("ingestion_date"),
    )


# --------------------------------------------------------------------------
# nightly runs


def snapshot_asof(days: DataFrame, day_col: str, snapshots: DataFrame) -> DataFrame:
    """Attach to each day the greatest snapshot on or before it (null if none).

    Days are keyed 2 * day + 1 and snapshots 2 * day, so the snapshots on or
    before a day are exactly the keys strictly before the day's key; a
    distributed prefix count over the keys gives that number, which is the
    rank of the day's snapshot.
    """
    d = days.select(day_col).distinct().select(
        F.col(day_col).alias("_d"), (F.unix_date(F.to_date(day_col)) * 2 + 1).alias("_key"), F.lit(0).alias("_w")
    )
    s = snapshots.select(F.col("ingestion_date").alias("snapshot")).distinct().select(
        "snapshot", (F.unix_date(F.to_date("snapshot")) * 2).alias("_key"), F.lit(1).alias("_w")
    )
    before = rows_before(d.select("_key", "_w").unionByName(s.select("_key", "_w")), "_key", weight="_w")
    day_k = d.join(before, "_key").select(F.col("_d").alias(day_col), F.col("before").alias("_k"))
    snap_k = s.join(before, "_key").select("snapshot", (F.col("before") + 1).alias("_k"))
    found = day_k.join(snap_k, "_k", "left").select(day_col, "snapshot")
    return days.join(found, day_col, "left")


def universe_of_snapshot(constituents: DataFrame) -> DataFrame:
    """Canonical tickers per constituent snapshot, plus the five funds where absent."""
    members = conform_constituents(constituents).select("ingestion_date", "ticker")
    snaps = constituents.select("ingestion_date").distinct()
    funds = snaps.select("ingestion_date", F.explode(F.array(*[F.lit(f) for f in FUNDS])).alias("ticker"))
    return members.unionByName(funds).distinct()


def nightly_universe(constituents: DataFrame, run_day: str | None = None) -> DataFrame:
    """Tickers a run on ``run_day`` pulls: latest snapshot on or before it plus the funds."""
    snaps = constituents.select("ingestion_date").distinct()
    if run_day is None:
        chosen = snaps.select(F.max("ingestion_date")).first()[0]
    else:
        chosen = snaps.where(F.col("ingestion_date") <= run_day).select(F.max("ingestion_date")).first()[0]
    if chosen is None:
        raise ValueError(f"no constituent snapshot on or before {run_day}")
    return universe_of_snapshot(constituents.where(F.col("ingestion_date") == chosen)).select("ticker")


def lookback_slice(nightly: DataFrame, run_day: str | None = None, days: int = 5) -> DataFrame:
    """Bars a run should carry: dates from ``days`` calendar days before the run day through it.

    With ``run_day`` the rows of that run day are sliced; without it every
    run day's rows are sliced against their own day.
    """
    rows = nightly if run_day is None else nightly.where(F.col("ingestion_date") == run_day)
    d = F.to_date("ingestion_date")
    day = F.to_date("date")
    return rows.where((day >= F.date_sub(d, days)) & (day <= d))


def run_of(run_id: str = "run_id"):
    """The run a batch belongs to: its id up to (not including) '-b'."""
    return F.substring_index(F.col(run_id), "-b", 1)


def nightly_rejected_tickers(nightly: DataFrame, constituents: DataFrame) -> DataFrame:
    """Universe tickers of each run that returned no bars in any batch of the run.

    A run before the first constituent snapshot has no universe: the job fails and names it.
    """
    runs = nightly.select(run_of().alias("run_id"), "ingestion_date").distinct()
    snaps = constituents.select("ingestion_date").distinct()
    missing = F.raise_error(F.concat(F.lit("no constituent snapshot on or before the day of run "), F.col("run_id")))
    with_snap = snapshot_asof(runs, "ingestion_date", snaps).withColumn("snapshot", F.coalesce("snapshot", missing.cast("string")))
    universe = universe_of_snapshot(constituents).withColumnRenamed("ingestion_date", "snapshot")
    expected = with_snap.join(universe, "snapshot").select("run_id", "ingestion_date", "ticker")
    returned = nightly.select(run_of().alias("run_id"), "ticker").distinct()
    return expected.join(returned, ["run_id", "ticker"], "left_anti").select("run_id", "ingestion_date", "ticker")


# --------------------------------------------------------------------------
# jobs over raw tables


def build_ticker_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Match keys of every ticker spelling in constituents, fundamentals and vendor files."""
    return ticker_match_keys(
        read_table(spark, root, "constituents"),
        read_table(spark, root, "fundamentals"),
        read_table(spark, root, "vendor_files"),
    )


def build_ingest_constituents(spark: SparkSession, root: str) -> DataFrame:
    """Constituent snapshots with canonical tickers, landed in the raw area."""
    return land(conform_constituents(read_table(spark, root, "constituents")), "constituents")


def build_ingest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Accepted fundamentals records landed per snapshot; rejects listed apart."""
    fundamentals = read_table(spark, root, "fundamentals")
    reject_list(rejected_fundamentals(fundamentals), "fundamentals", ["ingestion_date"], ["ticker"], covered=fundamentals)
    return land(accepted_fundamentals(fundamentals), "fundamentals")


def build_rejected_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Fundamentals records rejected for lacking a quote type, listed per snapshot."""
    fundamentals = read_table(spark, root, "fundamentals")
    return reject_list(rejected_fundamentals(fundamentals), "fundamentals", ["ingestion_date"], ["ticker"], covered=fundamentals)


def build_shifted_fundamental_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest-snapshot fundamentals rows damaged by quoting."""
    return shifted_fundamental_rows(read_table(spark, root, "fundamentals"))


def build_list_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Row count per snapshot of every raw table."""
    return list_snapshots({t: read_table(spark, root, t) for t in SNAPSHOT_TABLES})


def build_profile_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per-snapshot quality profile of the four bar tables."""
    return reduce(DataFrame.unionByName, [profile_bars(t, read_table(spark, root, t)) for t in BAR_TABLES])


def build_match_vendor_universe(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers paired with their vendor files."""
    return VendorArchive(spark, root).matched


def build_ingest_vendor_history(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily bars parsed from the matched vendor files, landed sorted; fails when nothing matches.

    The snapshot is named after the constituent snapshot whose universe it
    covers. Universe tickers without bars are listed apart.
    """
    archive = VendorArchive(spark, root)
    archive.require_match()
    bars = archive.bars()
    snapshot = read_table(spark, root, "constituents").select(F.max("ingestion_date")).first()[0]
    landed = land(bars.withColumn("ingestion_date", F.lit(snapshot)), "vendor_bars", sort_by=("ticker", "date")).select(*bars.columns)
    list_missing(archive, landed)
    return landed


def list_missing(archive: VendorArchive, bars: DataFrame) -> DataFrame:
    """Renew and return the list of universe tickers without a vendor file or usable bars."""
    missing = missing_symbols(archive.universe, archive.matched, bars)
    return reject_list(missing, "vendor_missing", [], ["ticker", "reason"])


def build_missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers without a vendor file or without usable bars, listed apart."""
    archive = VendorArchive(spark, root)
    return list_missing(archive, archive.bars())


def convert_vendor_to_parquet(spark: SparkSession, archive: VendorArchive, path: str) -> DataFrame:
    """Write parsed vendor bars as Parquet under ``path``; report counts and sizes."""
    write_snapshot(
        archive.bars().withColumn("ingestion_date", F.lit("vendor")),
        path,
        partition_by=("ingestion_date",),
        sort_by=("ticker", "date"),
    )
    written = spark.read.parquet(path)
    counts = written.agg(F.count("*").alias("rows"), F.count_distinct("ticker").alias("tickers"))
    sizes = written.select("_metadata.file_path", "_metadata.file_size").distinct().agg(
        F.sum("file_size").cast("bigint").alias("columnar_bytes")
    )
    text_bytes = archive.text_bytes().select("text_bytes").scalar()
    columnar_bytes = sizes.select("columnar_bytes").scalar()
    return counts.select(
        "rows",
        "tickers",
        text_bytes.alias("text_bytes"),
        columnar_bytes.alias("columnar_bytes"),
        (text_bytes / columnar_bytes).alias("ratio"),
    )


def build_convert_vendor_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Vendor bars converted to Parquet below the checkpoint root, with the size report."""
    return convert_vendor_to_parquet(spark, VendorArchive(spark, root), scratch_path(spark, "vendor-parquet"))


def build_load_monthly_factors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly factor rows extracted from the raw factor files."""
    return extract_monthly_factors(read_table(spark, root, "factor_text"))


def promote_history_snapshot(history: DataFrame, snapshot: str | None = None, location: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Copy one bulk-history snapshot unchanged to the raw area; return it and its profile.

    The profile is printed and published as ``history_bars_profile``. Bad bars
    only warn: nulls, negative or zero values and highs below lows. Promoting
    a snapshot again replaces it.
    """
    if snapshot is None:
        snapshot = history.select(F.max("ingestion_date")).first()[0]
    rows = history.where(F.col("ingestion_date") == snapshot)
    zeros = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) == 0, F.lit(False)) for c in ("open", "high", "low", "close", "volume")])
    zero_rows = rows.groupBy("ingestion_date").agg(F.count_if(zeros).alias("zeros"))
    profile = publish(profile_bars("history_bars", rows).join(zero_rows, "ingestion_date"), "history_bars_profile", location=location)
    for row in profile.collect():  # one snapshot, one row
        found = row.asDict()
        print(f"history_bars {snapshot}: " + ", ".join(f"{k} {v}" for k, v in found.items() if k not in ("table_name", "ingestion_date")))
        if bad := {k: v for k, v in found.items() if v and (k.startswith("null_") or k in ("negatives", "zeros", "high_below_low"))}:
            print(f"warning: snapshot {snapshot} of history_bars has {bad}")
    return land(rows, "history_bars", location=location), profile


def build_promote_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest bulk-history snapshot, profiled, copied into the raw area and registered."""
    return promote_history_snapshot(read_table(spark, root, "history_bars"))[0]


def build_nightly_universe(spark: SparkSession, root: str) -> DataFrame:
    """Tickers the latest nightly run pulls."""
    return nightly_universe(read_table(spark, root, "constituents"))


def build_nightly_lookback_slice(spark: SparkSession, root: str) -> DataFrame:
    """Nightly rows within each run day's five-day lookback."""
    return lookback_slice(read_table(spark, root, "nightly_bars"))


def build_nightly_rejected_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Universe tickers each nightly run returned no bars for, listed per run."""
    nightly = read_table(spark, root, "nightly_bars")
    rejects = nightly_rejected_tickers(nightly, read_table(spark, root, "constituents"))
    return reject_list(rejects, "nightly", ["run_id"], ["ticker"], covered=nightly.select(run_of().alias("run_id")))


# --------------------------------------------------------------------------
# the same results as DuckDB SQL (used as checks)

_STRIP = r"regexp_replace({0}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_CANON = "replace(upper(" + _STRIP.format("ticker") + "), '.', '-')"
_STEM = (
    "CASE WHEN lower(regexp_extract(file_path, '([^/]*)$', 1)) LIKE '%.us.txt' "
    "THEN left(regexp_extract(file_path, '([^/]*)$', 1), length(regexp_extract(file_path, '([^/]*)$', 1)) - 7) "
    "ELSE regexp_extract(file_path, '([^/]*)$', 1) END"
)


def _mkey(c: str) -> str:
    return f"replace(replace(replace(upper({c}), '.US', ''), '.', ''), '-', '')"


TICKER_MATCH_KEYS_SQL = f"""WITH s AS (
  SELECT DISTINCT 'constituents' AS source, ticker AS spelling FROM constituents
  UNION SELECT DISTINCT 'fundamentals', ticker FROM fundamentals
  UNION SELECT DISTINCT 'vendor', {_STEM} FROM vendor_files)
SELECT source, spelling, {_mkey('spelling')} AS match_key FROM s"""
INGEST_CONSTITUENTS_SQL = f"""SELECT {_CANON} AS ticker, company_name, gics_sector, gics_sub_industry, ingestion_date
FROM constituents"""
INGEST_FUNDAMENTALS_SQL = """SELECT ticker, sector, industry,
  CASE WHEN isnan(marketcap) THEN NULL ELSE marketcap END AS marketcap,
  CASE WHEN isnan(trailingpe) THEN NULL ELSE trailingpe END AS trailingpe,
  CASE WHEN isnan(forwardpe) THEN NULL ELSE forwardpe END AS forwardpe,
  CASE WHEN isnan(beta) THEN NULL ELSE beta END AS beta,
  CASE WHEN isnan(dividendyield) THEN NULL ELSE dividendyield END AS dividendyield,
  currency, quotetype, ingestion_date
FROM fundamentals WHERE quotetype IS NOT NULL"""
REJECTED_FUNDAMENTALS_SQL = "SELECT ticker, ingestion_date FROM fundamentals WHERE quotetype IS NULL"
SHIFTED_FUNDAMENTAL_ROWS_SQL = """SELECT count(*) FILTER (WHERE coalesce(contains(sector, '"'), false)
    OR coalesce(contains(industry, '"'), false) OR coalesce(contains(quotetype, '"'), false)) AS shifted_rows,
  count(*) AS rows
FROM fundamentals WHERE ingestion_date = (SELECT max(ingestion_date) FROM fundamentals)"""
LIST_SNAPSHOTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ingestion_date, count(*) AS rows FROM {t} GROUP BY ingestion_date"
    for t in SNAPSHOT_TABLES
)


def _profile_sql(t: str) -> str:
    def isnull(c: str) -> str:
        return f"({c} IS NULL OR isnan({c}))"

    neg = " OR ".join(f"coalesce({c} < 0, false)" for c in ("open", "high", "low", "close", "volume"))
    return (
        f"SELECT '{t}' AS table_name, ingestion_date, count(*) AS rows, count(DISTINCT ticker) AS tickers, "
        f"CAST(min(date) AS DATE) AS min_date, CAST(max(date) AS DATE) AS max_date, "
        + ", ".join(
            f"count(*) FILTER (WHERE {isnull(c if c != 'volume' else 'CAST(volume AS DOUBLE)')}) AS null_{c}"
            for c in ("open", "high", "low", "close", "volume")
        )
        + f", count(*) FILTER (WHERE {neg}) AS negatives, "
        f"count(*) FILTER (WHERE NOT isnan(high) AND NOT isnan(low) AND high < low) AS high_below_low "
        f"FROM {t} GROUP BY ingestion_date"
    )


PROFILE_BARS_SQL = " UNION ALL ".join(_profile_sql(t) for t in BAR_TABLES)

VENDOR_CTE = f"""universe AS (
  SELECT DISTINCT {_CANON} AS ticker FROM constituents
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM constituents)),
vfiles AS (
  SELECT DISTINCT file_path FROM vendor_files WHERE lower(regexp_extract(file_path, '([^/]*)$', 1)) LIKE '%.us.txt'),
vindex AS (SELECT file_path, {_STEM} AS file_stem FROM vfiles),
matched AS (
  SELECT u.ticker, {_mkey('u.ticker')} AS match_key, v.file_path, v.file_stem
  FROM universe u JOIN vindex v ON {_mkey('u.ticker')} = {_mkey('v.file_stem')})"""
MATCH_VENDOR_UNIVERSE_SQL = f"WITH {VENDOR_CTE} SELECT * FROM matched"

NIGHTLY_UNIVERSE_SQL = f"""WITH snap AS (SELECT max(ingestion_date) AS d FROM constituents)
SELECT DISTINCT {_CANON} AS ticker FROM constituents, snap WHERE ingestion_date = snap.d
UNION SELECT * FROM (VALUES ('SPY'), ('AGG'), ('VXUS'), ('GLD'), ('BIL')) f(ticker)"""
NIGHTLY_LOOKBACK_SLICE_SQL = """SELECT ticker, date,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close, volume, run_id, ingestion_date
FROM nightly_bars
WHERE CAST(date AS DATE) >= CAST(ingestion_date AS DATE) - INTERVAL 5 DAY AND CAST(date AS DATE) <= CAST(ingestion_date AS DATE)"""
NIGHTLY_REJECTED_TICKERS_SQL = f"""WITH runs AS (
  SELECT DISTINCT split_part(run_id, '-b', 1) AS run_id, ingestion_date FROM nightly_bars),
snaps AS (SELECT DISTINCT ingestion_date AS snap FROM constituents),
run_snap AS (
  SELECT r.run_id, r.ingestion_date, (SELECT max(snap) FROM snaps WHERE snap <= r.ingestion_date) AS snap FROM runs r),
members AS (
  SELECT DISTINCT ingestion_date AS snap, {_CANON} AS ticker FROM constituents
  UNION SELECT s.snap, f.ticker FROM snaps s, (VALUES ('SPY'), ('AGG'), ('VXUS'), ('GLD'), ('BIL')) f(ticker)),
expected AS (SELECT r.run_id, r.ingestion_date, m.ticker FROM run_snap r JOIN members m ON r.snap = m.snap),
returned AS (SELECT DISTINCT split_part(run_id, '-b', 1) AS run_id, ticker FROM nightly_bars)
SELECT e.* FROM expected e ANTI JOIN returned r ON e.run_id = r.run_id AND e.ticker = r.ticker"""
LOAD_MONTHLY_FACTORS_SQL = r"""WITH t AS (
  SELECT file_name, line_no, line,
    regexp_full_match(regexp_replace(split_part(line, ',', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]{6}') AS is_data,
    regexp_replace(line, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = '' AS is_blank
  FROM factor_text),
s AS (SELECT file_name, min(line_no) AS start FROM t WHERE is_data GROUP BY file_name),
e AS (SELECT t.file_name, min(t.line_no) AS stop FROM t JOIN s USING (file_name) WHERE is_blank AND t.line_no > s.start GROUP BY t.file_name)
SELECT t.file_name, trim(split_part(t.line, ',', 1)) AS date,
  TRY_CAST(trim(split_part(t.line, ',', 2)) AS DOUBLE) AS mkt_rf, TRY_CAST(trim(split_part(t.line, ',', 3)) AS DOUBLE) AS smb,
  TRY_CAST(trim(split_part(t.line, ',', 4)) AS DOUBLE) AS hml, TRY_CAST(trim(split_part(t.line, ',', 5)) AS DOUBLE) AS rf,
  regexp_extract(t.file_name, 'ingestion_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS ingestion_date
FROM t JOIN s USING (file_name) LEFT JOIN e USING (file_name)
WHERE t.is_data AND t.line_no >= s.start AND (e.stop IS NULL OR t.line_no < e.stop)"""

_CELL_STRIP = r"regexp_replace({0}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
VENDOR_BARS_CTE = (
    VENDOR_CTE
    + r""",
vlines AS (SELECT v.file_path, v.line_no, v.line, m.ticker FROM vendor_files v JOIN matched m USING (file_path)),
vheader AS (
  SELECT file_path,
    list_transform(string_split(line, ','), lambda x: upper(regexp_replace(regexp_replace(x, '[<>]', '', 'g'),
      '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) AS names
  FROM vlines WHERE line_no = 1),
vpos AS (
  SELECT file_path, coalesce(list_position(names, 'DATE'), 0) AS p_date, coalesce(list_position(names, 'OPEN'), 0) AS p_open,
    coalesce(list_position(names, 'HIGH'), 0) AS p_high, coalesce(list_position(names, 'LOW'), 0) AS p_low,
    coalesce(list_position(names, 'CLOSE'), 0) AS p_close, coalesce(list_position(names, 'VOL'), 0) AS p_vol
  FROM vheader),
vok AS (SELECT * FROM vpos WHERE p_date > 0 AND p_open > 0 AND p_high > 0 AND p_low > 0 AND p_close > 0 AND p_vol > 0),
vendor_bars AS (
  SELECT l.ticker,
    CAST(try_strptime(""" + _CELL_STRIP.format("string_split(l.line, ',')[o.p_date]") + r""", '%Y%m%d') AS TIMESTAMP) AS date,
    TRY_CAST(""" + _CELL_STRIP.format("string_split(l.line, ',')[o.p_open]") + r""" AS DOUBLE) AS open,
    TRY_CAST(""" + _CELL_STRIP.format("string_split(l.line, ',')[o.p_high]") + r""" AS DOUBLE) AS high,
    TRY_CAST(""" + _CELL_STRIP.format("string_split(l.line, ',')[o.p_low]") + r""" AS DOUBLE) AS low,
    TRY_CAST(""" + _CELL_STRIP.format("string_split(l.line, ',')[o.p_close]") + r""" AS DOUBLE) AS close,
    TRY_CAST(""" + _CELL_STRIP.format("string_split(l.line, ',')[o.p_vol]") + r""" AS DOUBLE) AS volume
  FROM vlines l JOIN vok o USING (file_path)
  WHERE l.line_no > 1 AND """ + _CELL_STRIP.format("l.line") + " <> '')"
)
INGEST_VENDOR_HISTORY_SQL = f"WITH {VENDOR_BARS_CTE} SELECT * FROM vendor_bars"
MISSING_SYMBOLS_SQL = f"""WITH {VENDOR_BARS_CTE}
SELECT u.ticker, CASE WHEN u.ticker IN (SELECT ticker FROM matched) THEN 'no_bars' ELSE 'no_file' END AS reason
FROM universe u WHERE u.ticker NOT IN (SELECT DISTINCT ticker FROM vendor_bars)"""
