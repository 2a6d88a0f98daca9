"""Actuarial jobs: ingest of landed text tables, compaction and yield histories."""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.numbers import parse_int
from fieldledger.functions.text import blank_to_null
from fieldledger.operators import yields as Y
from fieldledger.operators.typing import (
    apply_levels,
    category_levels,
    merge_levels,
    compact_types,
    infer_types,
    normalize_keys,
    parse_date_columns,
    sanitize_text,
)
from fieldledger.session import list_dirs, new_output_dir
from fieldledger.sources.storage import cluster_by_year, not_stored, read_stored
from fieldledger.sources.tables import read_table
from fieldledger.sources.versions import describe_version, publish_years, read_levels, read_version, stored_years

# Record codes of the actuarial tables this library ingests and their names.
ACTUARIAL_TABLES = {
    "A01115": "historical_yield_trend",
    "A00030": "insurance_offer",
}


def offers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yield_offers")


def trends(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yield_trends")


def join_offer_trends_report(spark: SparkSession, root: str) -> DataFrame:
    return Y.join_offer_trends(offers(spark, root), trends(spark, root))


def pool_yield_means_report(spark: SparkSession, root: str) -> DataFrame:
    return Y.pool_yield_means(join_offer_trends_report(spark, root))


def min_age_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return Y.min_age_rows(pool_yield_means_report(spark, root))


def reconcile_yields_report(spark: SparkSession, root: str) -> DataFrame:
    return Y.reconcile_yields(min_age_rows_report(spark, root))


def warn_releases_without_trends(offer_rows: DataFrame, trend_rows: DataFrame) -> list[int]:
    """Release years that have offers but no trend rows (a short list of years)."""
    o = {r[0] for r in Y.typed_offers(offer_rows).select("commodity_year").distinct().collect()}
    t = {r[0] for r in Y.typed_trends(trend_rows).select("commodity_year").distinct().collect()}
    missing = sorted(y for y in o - t if y is not None)
    if missing:
        warnings.warn(f"releases without trend rows: {missing}", stacklevel=2)
    return missing


def store_yield_history(history: DataFrame, path: str, by_year: bool = False) -> DataFrame:
    """Write the history table, optionally one folder per yield year, and return it."""
    w = (cluster_by_year(history, "commodity_year") if by_year else history).write.mode("overwrite").option("compression", "gzip")
    if by_year:
        w = w.partitionBy("commodity_year")
    w.parquet(path)
    return read_stored(history.sparkSession, path, history.schema)


def county_yield_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled county yield history across every release, stored by yield year."""
    o, t = offers(spark, root), trends(spark, root)
    warn_releases_without_trends(o, t)
    history = Y.county_yield_history(o, t)
    return store_yield_history(history, new_output_dir(spark, "county_yield_history"), by_year=True)


def normalize_keys_report(spark: SparkSession, root: str) -> DataFrame:
    return normalize_keys(offers(spark, root))


def infer_types_report(spark: SparkSession, root: str) -> DataFrame:
    return infer_types(trends(spark, root), overrides={"historical_yield_trend_id": "string"})


def category_levels_report(spark: SparkSession, root: str) -> DataFrame:
    return category_levels(offers(spark, root), "yield_offers")


def clean_actuarial(df: DataFrame) -> DataFrame:
    """Clean a landed actuarial text table and give it its types.

    Text is made ASCII and trimmed (empty is null); code and id columns stay
    text while the other columns are typed from all of their values; the
    numeric pool and plan keys become integers; date columns are parsed.
    Columns named like dates are held as text while types are guessed, so
    compact dates such as '20240115' become dates rather than integers.
    """
    df = sanitize_text(df)
    dates = {c: "string" for c in df.columns if "date" in c.lower()}
    df = infer_types(df, overrides=dates, exclude_codes=True)
    df = normalize_keys(df)
    return parse_date_columns(df)


def add_years(typed: DataFrame, raw: DataFrame, path: str, key: str, year_col: str, names: tuple[str, ...] = ()) -> None:
    """Publish the typed rows of new years with the category levels of all years so far."""
    levels, held = category_levels(raw, key), read_levels(raw.sparkSession, path)
    publish_years(typed, path, year_col, levels if held is None else merge_levels(held, levels), names)


def write_compact(df: DataFrame, path: str, dataset_key: str, year_col: str = "commodity_year", years: Iterable[int] | None = None, overwrite: bool = False) -> DataFrame:
    """Store a table compactly, partitioned by year, with its category levels beside it.

    Safely numeric text becomes numbers and other text is made ASCII (see
    ``compact_types``). Only years not yet stored are written unless
    ``overwrite``; a rerun without overwrite changes nothing. Each load
    publishes a new version of the table at once (see ``sources.versions``),
    so readers never see half a load, and a column has one type over all years.
    """
    spark = df.sparkSession
    if years is not None:
        df = df.filter(F.col(year_col).try_cast("int").isin([int(y) for y in years]))
    if not overwrite:
        df = not_stored(df, blank_to_null(F.col(year_col)), stored_years(spark, path))
    if not df.isEmpty():
        add_years(compact_types(df), df, path, dataset_key, year_col)
    return read_version(spark, path).select(*df.columns)


def write_compact_report(spark: SparkSession, root: str) -> DataFrame:
    """The historical yield trend text table, stored compactly by release year."""
    return write_compact(trends(spark, root), new_output_dir(spark, "compact_trends"), "yield_trends")


def ingest_actuarial(
    tables: dict[str, DataFrame],
    out_root: str,
    years: Iterable[int] | None = None,
    overwrite: bool = False,
    year_col: str = "commodity_year",
    names: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Clean landed actuarial text tables into one stored table per record code.

    ``tables`` maps a record code to its landed text rows, ``names`` a code to
    the names its table can be found by. Each becomes a versioned gzip Parquet
    table partitioned by year at ``<out_root>/<code>``, with its category
    levels. Years already stored are skipped unless ``overwrite``, before any
    cleaning; a rerun without overwrite changes nothing. Returns the folder of
    each table, to be read with ``read_version``.
    """
    out, known = {}, {**{c: [n] for c, n in ACTUARIAL_TABLES.items()}, **(names or {})}
    for code, raw in tables.items():
        path = f"{out_root.rstrip('/')}/{code.lower()}"
        year = parse_int(F.col(year_col))
        todo = raw if years is None else raw.filter(year.isin([int(y) for y in years]))
        if not overwrite:
            todo = not_stored(todo, year, stored_years(raw.sparkSession, path))
        if not todo.isEmpty():
            called = known.get(code) or known.get(code.upper()) or [code.lower()]
            add_years(clean_actuarial(todo), todo, path, called[0], year_col, names=(code, *called))
        out[code.upper()] = path
    return out


def _norm(s: str) -> str:
    return s.replace("_", "").lower()


def stored_actuarial_tables(spark: SparkSession, out_root: str) -> dict[str, list[str]]:
    """Folder -> record code and names of every actuarial table stored under ``out_root``."""
    paths = [f"{out_root.rstrip('/')}/{d}" for d in list_dirs(spark, out_root)]
    return {p: table["names"] for p in paths if (table := describe_version(spark, p))}


def matching_tables(request: str, choices: dict[str, list[str]]) -> list[str]:
    """Which tables a loosely written name means: those it names exactly, else those whose names contain it.

    ``choices`` lists the names of each table. Case and underscores are ignored.
    """
    want = _norm(request)
    return [t for t, names in choices.items() if want in map(_norm, names)] or [t for t, names in choices.items() if any(want in _norm(n) for n in names)]


def scan_dataset(spark: SparkSession, out_root: str, dataset: str, years: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
    """Read a stored actuarial table chosen by name or record code.

    Matching ignores case and underscores: an exact name or code wins, else a
    unique substring match; none or several is an error listing the
    choices. Years prune partitions. ``version`` reads an earlier version.
    """
    choices = stored_actuarial_tables(spark, out_root)
    listing = "; ".join(sorted(", ".join(names) for names in choices.values()))
    hits = matching_tables(dataset, choices)
    if len(hits) != 1:
        raise ValueError(f"'{dataset}' matches {'several stored tables' if hits else 'no stored table'}; choices: {listing}")
    df = read_version(spark, hits[0], version)
    if years is not None:
        df = df.filter(F.col(describe_version(spark, hits[0], version)["year"]).isin([int(y) for y in years]))
    return df


TREND_COLUMNS = (
    "record_type_code", "reinsurance_year", "commodity_year", "historical_yield_trend_id", "yield_year",
    "yield_amount", "trended_yield_amount", "detrended_yield_amount",
)


def ingest_actuarial_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest both landed actuarial tables; return the stored trend table."""
    out_root = new_output_dir(spark, "actuarial")
    paths = ingest_actuarial({"A01115": trends(spark, root), "A00030": offers(spark, root)}, out_root)
    return read_version(spark, paths["A01115"]).select(*TREND_COLUMNS)


def scan_dataset_report(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, then read the trend table by a loosely written name for 2015-2020."""
    out_root = new_output_dir(spark, "actuarial")
    ingest_actuarial({"A01115": trends(spark, root), "A00030": offers(spark, root)}, out_root)
    return scan_dataset(spark, out_root, "Historical_Yield_TREND", years=range(2015, 2021)).select(*TREND_COLUMNS)


# Reference SQL (DuckDB) for the reconciled county yield history.
_TYPED_JOIN_SQL = """
WITH o AS (
  SELECT DISTINCT TRY_CAST(trim(commodity_year) AS INTEGER) AS commodity_year,
    TRY_CAST(trim(state_code) AS INTEGER) AS state_code, TRY_CAST(trim(county_code) AS INTEGER) AS county_code,
    TRY_CAST(trim(commodity_code) AS INTEGER) AS commodity_code, TRY_CAST(trim(type_code) AS INTEGER) AS type_code,
    TRY_CAST(trim(practice_code) AS INTEGER) AS practice_code, nullif(historical_yield_trend_id, '') AS tid
  FROM yield_offers WHERE nullif(historical_yield_trend_id, '') IS NOT NULL
), t AS (
  SELECT TRY_CAST(trim(commodity_year) AS INTEGER) AS commodity_year, nullif(historical_yield_trend_id, '') AS tid,
    TRY_CAST(trim(yield_year) AS INTEGER) AS yield_year,
    TRY_CAST(nullif(trim(yield_amount), '') AS DOUBLE) AS yield_amount,
    TRY_CAST(nullif(trim(trended_yield_amount), '') AS DOUBLE) AS trended_yield_amount,
    TRY_CAST(nullif(trim(detrended_yield_amount), '') AS DOUBLE) AS detrended_yield_amount
  FROM yield_trends
), j AS (
  SELECT o.commodity_year, o.state_code, o.county_code, o.commodity_code, o.type_code, o.practice_code,
         o.tid AS historical_yield_trend_id, t.yield_year, t.yield_amount, t.trended_yield_amount, t.detrended_yield_amount
  FROM o JOIN t ON o.commodity_year IS NOT DISTINCT FROM t.commodity_year AND o.tid = t.tid
), m AS (
  SELECT state_code, county_code, commodity_code, type_code, practice_code, commodity_year, yield_year,
         avg(yield_amount) AS yield_amount, avg(trended_yield_amount) AS trended_yield_amount,
         avg(detrended_yield_amount) AS detrended_yield_amount
  FROM j GROUP BY ALL
), a AS (
  SELECT *, CAST(yield_year - commodity_year AS INTEGER) AS age,
         CAST(min(yield_year - commodity_year) OVER (PARTITION BY state_code, county_code, commodity_code, type_code, practice_code, yield_year) AS INTEGER) AS age_min
  FROM m WHERE yield_year - commodity_year IS NOT NULL
)
"""
JOIN_OFFER_TRENDS_SQL = _TYPED_JOIN_SQL + "SELECT * FROM j"
POOL_YIELD_MEANS_SQL = _TYPED_JOIN_SQL + "SELECT * FROM m"
MIN_AGE_ROWS_SQL = _TYPED_JOIN_SQL + "SELECT * FROM a WHERE age = age_min"
COUNTY_YIELD_HISTORY_SQL = _TYPED_JOIN_SQL + """
SELECT state_code, county_code, commodity_code, type_code, practice_code, yield_year AS commodity_year,
       avg(yield_amount) AS yield_amount, avg(trended_yield_amount) AS trended_yield_amount,
       avg(detrended_yield_amount) AS detrended_yield_amount
FROM a WHERE age = age_min GROUP BY state_code, county_code, commodity_code, type_code, practice_code, yield_year
"""

# Reference SQL for code normalisation of the offer table.
NORMALIZE_KEYS_SQL = """
SELECT record_type_code,
  TRY_CAST(trim(commodity_year) AS INTEGER) AS commodity_year, TRY_CAST(trim(state_code) AS INTEGER) AS state_code,
  TRY_CAST(trim(county_code) AS INTEGER) AS county_code, TRY_CAST(trim(commodity_code) AS INTEGER) AS commodity_code,
  TRY_CAST(trim(insurance_plan_code) AS INTEGER) AS insurance_plan_code, TRY_CAST(trim(type_code) AS INTEGER) AS type_code,
  TRY_CAST(trim(practice_code) AS INTEGER) AS practice_code, historical_yield_trend_id
FROM yield_offers
"""
