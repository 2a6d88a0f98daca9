"""Row filters over business detail and report tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.codes import python_fips_pairs
from fieldledger.functions.text import trim_edges

# Delivery types of the summary of business and the coverage type they select.
DELIVERY_TYPES = {"RBUP": "A", "RCAT": "C"}
# Commodity categories: standard crops, livestock, or both.
COMMODITY_CATEGORIES = ("S", "L", "B")


def _as_list(v) -> list | None:
    if v is None:
        return None
    if isinstance(v, (str, int, float, Decimal)):
        return [v]
    return list(v)


def filter_business(
    df: DataFrame,
    crops: Iterable[int] | None = None,
    plans: Iterable[int] | None = None,
    states: Iterable[int] | None = None,
    counties: Iterable[int] | None = None,
    coverage_levels: Iterable | None = None,
) -> DataFrame:
    """Keep rows whose codes are in every given list (AND of IN-lists).

    An omitted list passes every row; a null value fails a given list.
    Coverage levels compare as decimals, so 0.7 equals 0.700000. Plain
    column predicates, so Catalyst pushes them into the Parquet scan.
    """
    conds = []
    for col, values in (
        ("commodity_code", crops),
        ("insurance_plan_code", plans),
        ("state_code", states),
        ("county_code", counties),
    ):
        vals = _as_list(values)
        if vals is not None:
            conds.append(F.col(col).isin([int(v) for v in vals]))
    levels = _as_list(coverage_levels)
    if levels is not None:
        conds.append(F.col("coverage_level_percent").isin([Decimal(str(v)) for v in levels]))
    for c in conds:
        df = df.filter(c)
    return df


def filter_fips(df: DataFrame, fips: Sequence[str] | str, state_col: str = "state_code", county_col: str = "county_code") -> DataFrame:
    """Keep rows whose (state, county) pair is named by a five-digit FIPS code.

    Codes are trimmed; four digits get a leading zero; other lengths are
    ignored. One code may be given as plain text. Each code is one pair, so a state of one code never combines
    with a county of another.
    """
    pairs = python_fips_pairs(_as_list(fips))
    if not pairs:
        return df.limit(0)
    cond = None
    for s, c in pairs:
        p = (F.col(state_col) == s) & (F.col(county_col) == c)
        cond = p if cond is None else cond | p
    return df.filter(cond)


def filter_geography(
    df: DataFrame,
    geo: DataFrame | None = None,
    state: Sequence | None = None,
    county: Sequence[str] | None = None,
    fips: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows of the named places.

    ``fips`` overrides the other arguments. ``state`` takes numeric codes,
    or names and abbreviations resolved through ``geo`` (columns
    ``state_code, state_name, state_abbreviation, county_code, county_name``).
    A county name needs a state and matches within it, as a pair.
    """
    if fips:
        return filter_fips(df, fips)
    states = _as_list(state)
    counties = _as_list(county)
    if counties and not states:
        raise ValueError("a county filter needs a state")
    if not states:
        return df
    codes = [int(s) for s in states if isinstance(s, int) or str(s).strip().isdigit()]
    names = [str(s).strip().lower() for s in states if not (isinstance(s, int) or str(s).strip().isdigit())]
    if names:
        if geo is None:
            raise ValueError("state names need a geography table")
        hit = geo.filter(F.lower(trim_edges(F.col("state_name"))).isin(names) | F.lower(trim_edges(F.col("state_abbreviation"))).isin(names))
        codes += [r[0] for r in hit.select("state_code").distinct().collect()]
        if not codes:
            raise ValueError(f"unknown states: {names}")
    if not counties:
        return df.filter(F.col("state_code").isin(codes))
    ccodes = [int(c) for c in counties if str(c).strip().isdigit()]
    cnames = [str(c).strip().lower() for c in counties if not str(c).strip().isdigit()]
    pairs = [(s, c) for s in codes for c in ccodes]
    if cnames:
        if geo is None:
            raise ValueError("county names need a geography table")
        hit = geo.filter(F.col("state_code").isin(codes) & F.lower(trim_edges(F.col("county_name"))).isin(cnames))
        pairs += [(r[0], r[1]) for r in hit.select("state_code", "county_code").distinct().collect()]
    if not pairs:
        return df.limit(0)
    cond = None
    for s, c in sorted(set(pairs)):
        p = (F.col("state_code") == s) & (F.col("county_code") == c)
        cond = p if cond is None else cond | p
    return df.filter(cond)


def filter_segment(
    df: DataFrame,
    delivery_type: str | None = None,
    comm_cat: str = "B",
    category_col: str | None = None,
) -> DataFrame:
    """Keep buy-up (``RBUP``) or catastrophic (``RCAT``) policies of a category.

    The coverage type is compared trimmed and upper-cased; null fails.
    ``comm_cat`` 'B' adds no predicate; 'S' or 'L' needs a column holding
    the category of each row.
    """
    if delivery_type is not None:
        key = delivery_type.strip().upper()
        if key not in DELIVERY_TYPES:
            raise ValueError(f"delivery_type must be one of {sorted(DELIVERY_TYPES)}")
        df = df.filter(F.upper(trim_edges(F.col("coverage_type_code"))) == DELIVERY_TYPES[key])
    cat = (comm_cat or "B").strip().upper()
    if cat not in COMMODITY_CATEGORIES:
        raise ValueError(f"comm_cat must be one of {COMMODITY_CATEGORIES}")
    if cat != "B":
        if category_col is None:
            raise ValueError("a standard or livestock filter needs a category column")
        df = df.filter(F.upper(trim_edges(F.col(category_col))) == cat)
    return df


def drop_empty(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row, then rows null in every column.

    One aggregate pass counts the non-null values of every column; only that
    one-row profile reaches the driver.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).collect()[0].asDict()
    keep = [c for c in df.columns if counts[c] > 0]
    return df.select(*keep).dropna(how="all")


def clean_state_rows(df: DataFrame, state_col: str = "state", dollars_col: str = "dollars", dollars_text_col: str | None = None) -> DataFrame:
    """Clean state names of a long state report.

    Rows whose state or dollars text contains 'Footnote' drop, as do rows
    with null dollars. The state is trimmed, 'All Other' becomes 'All Other
    States' (once), asterisks go and the result is trimmed again. A null
    state stays null. Applying it twice equals applying it once.
    """
    text = F.col(dollars_text_col) if dollars_text_col else F.col(dollars_col).cast("string")
    foot = F.coalesce(F.col(state_col).contains("Footnote"), F.lit(False)) | F.coalesce(text.contains("Footnote"), F.lit(False))
    s = trim_edges(F.col(state_col))
    s = F.regexp_replace(s, r"All Other(?! States)", "All Other States")
    s = trim_edges(F.regexp_replace(s, r"\*", ""))
    return df.filter(~foot & F.col(dollars_col).isNotNull()).withColumn(state_col, s)
