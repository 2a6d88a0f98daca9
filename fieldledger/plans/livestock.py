"""Livestock jobs: price protection sales, rate snapshots and their typing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.dates import file_date
from fieldledger.functions.text import blank_to_null
from fieldledger.operators import aggregates as agg
from fieldledger.operators.asof import as_of_join
from fieldledger.operators.lookups import add_commodity_names
from fieldledger.operators.snapshots import select_snapshots, snapshot_files, snapshots_on
from fieldledger.operators.typing import (
    apply_positional_schema,
    apply_schema,
    parse_date_columns,
    profile_numeric,
)
from fieldledger.schemas import DRP_LAYOUT, LGM_LAYOUT, LIVESTOCK_RATE_LAYOUT
from fieldledger.session import new_output_dir
from fieldledger.sources.delimited import clean_lines
from fieldledger.sources.storage import write_by_year
from fieldledger.sources.tables import read_table

SNAPSHOT_COLUMNS = (
    "year", "source_file", "file_date", "commodity_code", "sales_effective_date", "endorsement_length",
    "expected_end_value", "coverage_level_percent", "coverage_price", "rate", "state_abbreviation",
)


def lrp_sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lrp_sales")


def rate_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lrp_rate_rows")


def with_program(df: DataFrame, program: str) -> DataFrame:
    """Trim every text column (empty becomes null) and tag the program."""
    dtypes = dict(df.dtypes)
    cols = [blank_to_null(F.col(c)).alias(c) if dtypes[c] == "string" else F.col(c) for c in df.columns]
    return df.select(*cols, F.lit(program).alias("insurance_plan_abbreviation"))


def livestock_lrp(sales: DataFrame) -> DataFrame:
    """Typed price protection rows with the program abbreviation 'LRP'."""
    return with_program(sales, "LRP")


def livestock_lines(lines: DataFrame, program: str, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed participation rows of a headerless DRP or LGM archive.

    ``lines`` holds one row per text line (see ``read_zip_lines``); fields are
    named and typed by the program's layout and the program is attached.
    ``keep`` columns pass through first.
    """
    layouts = {"DRP": DRP_LAYOUT, "LGM": LGM_LAYOUT}
    if program not in layouts:
        raise ValueError(f"program must be one of {sorted(layouts)}")
    typed = apply_positional_schema(clean_lines(lines, line_col), line_col, layouts[program], keep)
    return typed.withColumn("insurance_plan_abbreviation", F.lit(program))


def livestock_drp(lines: DataFrame) -> DataFrame:
    return livestock_lines(lines, "DRP")


def livestock_lgm(lines: DataFrame) -> DataFrame:
    return livestock_lines(lines, "LGM")


def livestock_lrp_report(spark: SparkSession, root: str) -> DataFrame:
    """Typed price protection rows, stored by reinsurance year."""
    return write_by_year(livestock_lrp(lrp_sales(spark, root)), new_output_dir(spark, "livestock_lrp"), "reinsurance_year")


def livestock_drp_report(spark: SparkSession, root: str) -> DataFrame:
    """Typed dairy revenue protection rows of the landed archives."""
    return livestock_drp(read_table(spark, root, "livestock_lines").where(F.col("archive").startswith("drp_")))


def livestock_lgm_report(spark: SparkSession, root: str) -> DataFrame:
    """Typed gross margin rows of the landed archives."""
    return livestock_lgm(read_table(spark, root, "livestock_lines").where(F.col("archive").startswith("lgm_")))


def livestock_totals_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.livestock_totals(lrp_sales(spark, root))


def apply_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return apply_schema(rate_rows(spark, root), LIVESTOCK_RATE_LAYOUT)


def parse_date_columns_report(spark: SparkSession, root: str) -> DataFrame:
    return parse_date_columns(rate_rows(spark, root))


def profile_numeric_report(spark: SparkSession, root: str) -> DataFrame:
    return profile_numeric(rate_rows(spark, root))


def add_commodity_names_report(spark: SparkSession, root: str) -> DataFrame:
    return add_commodity_names(rate_rows(spark, root), read_table(spark, root, "commodity_codes"))


def typed_rate_rows(rows: DataFrame) -> DataFrame:
    """Rate rows typed by their layout, with the file date of their snapshot."""
    typed = apply_schema(rows, LIVESTOCK_RATE_LAYOUT)
    return typed.withColumn("file_date", file_date(F.col("source_file")))


def livestock_actuarial(rows: DataFrame, codes: DataFrame, mode: str = "all", as_of=None) -> DataFrame:
    """Livestock rate snapshot rows, typed, with file date and newest commodity name.

    ``mode`` is 'all' (every file), 'latest' (newest file per year) or
    'as_of' (newest file per year dated on or before ``as_of``).
    """
    if mode == "latest":
        rows = select_snapshots(rows).drop("year", "file_date")
    elif mode == "as_of":
        if as_of is None:
            raise ValueError("mode 'as_of' needs a date")
        rows = select_snapshots(rows, as_of).drop("year", "file_date")
    elif mode != "all":
        raise ValueError("mode must be 'all', 'latest' or 'as_of'")
    typed = add_commodity_names(typed_rate_rows(rows), codes)
    return typed.select(
        "source_file", "file_date", "reinsurance_year", "commodity_year", "commodity_code", "commodity_name",
        "commodity_abbreviation", "type_code", "practice_code", "sales_effective_date", "endorsement_length",
        "expected_end_value", "coverage_level_percent", "coverage_price", "rate", "state_abbreviation",
    )


def livestock_actuarial_report(spark: SparkSession, root: str) -> DataFrame:
    return livestock_actuarial(rate_rows(spark, root), read_table(spark, root, "commodity_codes"))


def _snapshot_rows(rows: DataFrame, as_of=None) -> DataFrame:
    chosen = select_snapshots(rows, as_of)
    typed = apply_schema(chosen, LIVESTOCK_RATE_LAYOUT, keep=("year", "file_date"))
    return typed.select(*SNAPSHOT_COLUMNS)


def latest_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot_rows(rate_rows(spark, root))


def snapshot_as_of_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each year's newest snapshot dated on or before 2024-03-15."""
    return _snapshot_rows(rate_rows(spark, root), "2024-03-15")


def lrp_price_series(actuarial: DataFrame) -> DataFrame:
    """Daily average expected end value per commodity and endorsement length."""
    v = actuarial.filter(F.col("expected_end_value").isNotNull())
    return v.groupBy("file_date", "commodity_code", "endorsement_length").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("expected_end_value").alias("avg_expected_end_value"),
        F.count_distinct("source_file").alias("files"),
    )


def lrp_price_series_report(spark: SparkSession, root: str) -> DataFrame:
    return lrp_price_series(livestock_actuarial_report(spark, root))


QUOTE_KEYS = ("commodity_code", "type_code", "endorsement_length")


def sale_quotes(sales: DataFrame, rate_rows: DataFrame) -> DataFrame:
    """Price protection sales with the expected end value last published on or before the day of sale.

    A day's quote is the mean over its files. ``value_gap`` is how far the
    value in the sale lies from that quote, as a part of it.
    """
    quotes = typed_rate_rows(rate_rows).where("expected_end_value is not null").groupBy(*QUOTE_KEYS, F.col("file_date").alias("quoted_on"))
    quotes = quotes.agg(F.avg("expected_end_value").alias("quoted_value"))
    sold = sales.withColumn("_day", F.col("sales_effective_date").cast("date"))
    quoted = as_of_join(sold, quotes, QUOTE_KEYS, "_day", "quoted_on", ["quoted_value"])
    gap = F.round(F.try_divide("expected_end_value", "quoted_value") - 1, 6)
    return quoted.select(
        "reinsurance_year", "location_state_code", "location_county_code", *QUOTE_KEYS, "sales_effective_date",
        "liability_amount", "expected_end_value", "quoted_on", "quoted_value", gap.alias("value_gap"),
    )


def sale_quotes_report(spark: SparkSession, root: str) -> DataFrame:
    return sale_quotes(lrp_sales(spark, root), rate_rows(spark, root))


def values_at_month_ends(sales: DataFrame, rate_rows: DataFrame) -> DataFrame:
    """Expected end values as they stood at the end of every month with sales.

    For each month end, each year's newest snapshot up to then counts. Files
    are summed up once, before they are matched with the months.
    """
    months = sales.select(F.last_day(F.col("sales_effective_date").cast("date")).alias("month_end"))
    chosen = snapshots_on(snapshot_files(rate_rows), months, "month_end")
    values = typed_rate_rows(rate_rows).groupBy("source_file", "commodity_code").agg(
        F.count("expected_end_value").alias("quotes"), F.avg("expected_end_value").alias("mean_value")
    )
    return chosen.join(values, "source_file").select("month_end", "year", "source_file", "file_date", "commodity_code", "quotes", "mean_value")


def values_at_month_ends_report(spark: SparkSession, root: str) -> DataFrame:
    return values_at_month_ends(lrp_sales(spark, root), rate_rows(spark, root))


# Reference SQL (DuckDB) for sales against the value last quoted before them.
_QUOTED_SQL = """
SELECT TRY_CAST(trim(commodity_code) AS INTEGER) AS commodity_code, TRY_CAST(trim(type_code) AS INTEGER) AS type_code,
  TRY_CAST(trim(endorsement_length) AS INTEGER) AS endorsement_length, source_file,
  try_strptime(regexp_extract(source_file, '([0-9]{8})(_Qtr[0-9]+)?\\.zip$', 1), '%Y%m%d')::DATE AS file_date,
  TRY_CAST(trim(expected_end_value) AS DOUBLE) AS v
FROM lrp_rate_rows
"""
SALE_QUOTES_SQL = f"""
WITH q AS (
  SELECT commodity_code, type_code, endorsement_length, file_date AS quoted_on, avg(v) AS quoted_value
  FROM ({_QUOTED_SQL}) WHERE v IS NOT NULL GROUP BY ALL
)
SELECT s.reinsurance_year, s.location_state_code, s.location_county_code, s.commodity_code, s.type_code, s.endorsement_length,
  s.sales_effective_date, s.liability_amount, s.expected_end_value, q.quoted_on, q.quoted_value,
  CASE WHEN q.quoted_value <> 0 THEN round(s.expected_end_value / q.quoted_value - 1, 6) END AS value_gap
FROM lrp_sales s ASOF LEFT JOIN q ON s.commodity_code = q.commodity_code AND s.type_code = q.type_code
  AND s.endorsement_length = q.endorsement_length AND s.sales_effective_date::DATE >= q.quoted_on
"""

# Reference SQL for the values as they stood at month ends.
VALUES_AT_MONTH_ENDS_SQL = f"""
WITH f AS (SELECT DISTINCT source_file, TRY_CAST(substr(source_file, 1, 4) AS INTEGER) AS year, file_date FROM ({_QUOTED_SQL})),
m AS (SELECT DISTINCT last_day(sales_effective_date::DATE) AS month_end FROM lrp_sales WHERE sales_effective_date IS NOT NULL),
c AS (
  SELECT month_end, year, source_file, file_date FROM f JOIN m ON file_date <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, year ORDER BY file_date DESC, source_file) = 1
)
SELECT month_end, year, source_file, c.file_date, commodity_code, count(v) AS quotes, avg(v) AS mean_value
FROM c JOIN ({_QUOTED_SQL}) USING (source_file) GROUP BY ALL
"""

# Reference SQL (DuckDB) for the livestock totals per reinsurance year and commodity.
LIVESTOCK_TOTALS_SQL = """
SELECT reinsurance_year, commodity_code,
  CAST(coalesce(sum(endorsements_earning_premium), 0) AS BIGINT) AS endorsements,
  coalesce(sum(net_number_of_head), 0)::DOUBLE AS head,
  CAST(coalesce(sum(liability_amount), 0) AS DECIMAL(20,4)) AS liability,
  CAST(coalesce(sum(total_premium_amount), 0) AS DECIMAL(20,4)) AS total_premium,
  CAST(coalesce(sum(subsidy_amount), 0) AS DECIMAL(20,4)) AS subsidy,
  CAST(coalesce(sum(indemnity_amount), 0) AS DECIMAL(20,4)) AS indemnity,
  CASE WHEN coalesce(sum(total_premium_amount), 0) = 0 THEN 0.0
       ELSE round(coalesce(sum(indemnity_amount), 0)::DOUBLE / sum(total_premium_amount)::DOUBLE, 2) END AS loss_ratio
FROM lrp_sales GROUP BY ALL
"""

# Reference SQL for the newest-name lookup on raw rate rows.
ADD_COMMODITY_NAMES_SQL = """
WITH n AS (
  SELECT commodity_code AS code,
         arg_max(trim(commodity_name), commodity_year) AS commodity_name,
         arg_max(trim(commodity_abbreviation), commodity_year) AS commodity_abbreviation
  FROM commodity_codes GROUP BY commodity_code
)
SELECT r.*, n.commodity_name, n.commodity_abbreviation
FROM lrp_rate_rows r LEFT JOIN n ON TRY_CAST(trim(r.commodity_code) AS INTEGER) = n.code
"""

# Reference SQL for the dated snapshot choice as of 2024-03-15.
_SNAPSHOT_BODY = """
WITH f AS (
  SELECT DISTINCT source_file, TRY_CAST(substr(source_file, 1, 4) AS INTEGER) AS year,
         try_strptime(regexp_extract(source_file, '([0-9]{{8}})(_Qtr[0-9]+)?\\.zip$', 1), '%Y%m%d')::DATE AS file_date
  FROM lrp_rate_rows
), c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY file_date DESC, source_file) AS r
    FROM f WHERE file_date IS NOT NULL {cond}
  ) WHERE r = 1
)
SELECT c.year, c.source_file, c.file_date,
  TRY_CAST(trim(commodity_code) AS INTEGER) AS commodity_code,
  CASE WHEN regexp_matches(trim(sales_effective_date), '^[0-9]{{8}}$')
       THEN try_strptime(trim(sales_effective_date), '%Y%m%d')::DATE END AS sales_effective_date,
  TRY_CAST(trim(endorsement_length) AS INTEGER) AS endorsement_length,
  TRY_CAST(trim(expected_end_value) AS DOUBLE) AS expected_end_value,
  TRY_CAST(trim(coverage_level_percent) AS DOUBLE) AS coverage_level_percent,
  TRY_CAST(trim(coverage_price) AS DOUBLE) AS coverage_price,
  TRY_CAST(trim(rate) AS DOUBLE) AS rate,
  nullif(trim(state_abbreviation), '') AS state_abbreviation
FROM lrp_rate_rows r JOIN c USING (source_file)
"""
SNAPSHOT_AS_OF_SQL = _SNAPSHOT_BODY.format(cond="AND file_date <= DATE '2024-03-15'")
LATEST_SNAPSHOT_SQL = _SNAPSHOT_BODY.format(cond="")


# Reference SQL (DuckDB) pieces: the edge characters trimmed from text
# (white space and NUL) and the number patterns the parsers accept.
_EDGE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(0)"
_DEC_RE_SQL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
_INT_RE_SQL = "'^[+-]?[0-9]+(\\.0*)?$'"
_LRP_TEXT = (
    "location_state_abbreviation", "location_county_name", "commodity_name", "insurance_plan_name",
    "type_code_name", "practice_code_name",
)
_LRP_COLUMNS = (
    "reinsurance_year", "commodity_year", "location_state_code", "location_state_abbreviation", "location_county_code",
    "location_county_name", "commodity_code", "commodity_name", "insurance_plan_code", "insurance_plan_name", "type_code",
    "type_code_name", "practice_code", "practice_code_name", "sales_effective_date", "endorsement_length", "coverage_price",
    "expected_end_value", "coverage_level_percent", "rate", "cost_per_cwt", "end_date", "endorsements_earning_premium",
    "endorsements_indemnified", "net_number_of_head", "total_weight", "subsidy_amount", "total_premium_amount",
    "producer_premium_amount", "liability_amount", "indemnity_amount",
)

# Reference SQL for the typed price protection rows with the program attached.
LIVESTOCK_LRP_SQL = "SELECT " + ", ".join(
    f"nullif(trim({c}, {_EDGE_SQL}), '') AS {c}" if c in _LRP_TEXT else c for c in _LRP_COLUMNS
) + ", 'LRP' AS insurance_plan_abbreviation FROM lrp_sales"


def _rate_field_sql(name: str, dtype: str) -> str:
    t = f"trim({name}, {_EDGE_SQL})"
    if dtype == "string":
        return f"nullif({t}, '') AS {name}"
    if dtype == "int":
        return f"CASE WHEN regexp_matches({t}, {_INT_RE_SQL}) THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,10)) AS INTEGER) END AS {name}"
    if dtype == "double":
        return f"CASE WHEN regexp_matches({t}, {_DEC_RE_SQL}) THEN TRY_CAST({t} AS DOUBLE) END AS {name}"
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{8}}$') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END AS {name}"


# Reference SQL for the rate rows typed by their declared layout.
APPLY_SCHEMA_SQL = "SELECT " + ", ".join(_rate_field_sql(n, t) for n, t in LIVESTOCK_RATE_LAYOUT) + " FROM lrp_rate_rows"
