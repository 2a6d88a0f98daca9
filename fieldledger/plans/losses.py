"""Cause-of-loss jobs over raw archive lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.numbers import DECIMAL_PATTERN
from fieldledger.functions.text import remove_nul, trim_edges
from fieldledger.operators import aggregates as agg
from fieldledger.operators.typing import apply_positional_schema
from fieldledger.schemas import CAUSE_OF_LOSS_LAYOUT
from fieldledger.session import new_output_dir
from fieldledger.sources.delimited import scan_zip_delimited
from fieldledger.sources.storage import write_by_year
from fieldledger.sources.tables import read_table

COL_NAMES = tuple(n for n, _ in CAUSE_OF_LOSS_LAYOUT)
COL_NUMERIC = tuple(n for n, t in CAUSE_OF_LOSS_LAYOUT if t != "string")


def cause_of_loss_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "col_lines")


def parse_cause_of_loss(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Typed cause-of-loss rows: 22 numeric and 8 trimmed text columns.

    NUL bytes are removed; blank lines give no row. Fields are split by
    position; unparsable numbers are null. ``keep`` columns come first, unchanged.
    """
    cleaned = lines.withColumn("line", remove_nul(F.col("line"))).filter(trim_edges(F.col("line")) != "")
    return apply_positional_schema(cleaned, "line", CAUSE_OF_LOSS_LAYOUT, keep=keep)


def cause_of_loss(lines: DataFrame, years=None) -> DataFrame:
    """Typed rows of the requested years (all when None); none present is an error."""
    df = parse_cause_of_loss(lines)
    if years is not None:
        years = [int(y) for y in years]
        df = df.filter(F.col("commodity_year").isin(years))
        if df.limit(1).count() == 0:
            raise ValueError(f"no cause-of-loss data for years {years}")
    return df


def quarantine_reason(line: F.Column) -> F.Column:
    """Why a raw line cannot be loaded, or null for a good line.

    'blank' if empty after NUL removal, 'field_count' if it does not have
    exactly 30 fields, 'bad_number' if a numeric field is non-empty and not
    a number. The numeric fields are checked as one array with ``exists``,
    which keeps the generated code small.
    """
    clean = remove_nul(line)
    values = F.split(clean, r"\|", -1)
    positions = [i + 1 for i, (_, t) in enumerate(CAUSE_OF_LOSS_LAYOUT) if t != "string"]
    nums = F.array(*[F.coalesce(trim_edges(F.try_element_at(values, F.lit(p))), F.lit("")) for p in positions])
    bad_num = F.exists(nums, lambda v: (v != "") & ~v.rlike(DECIMAL_PATTERN))
    return (
        F.when(trim_edges(clean) == "", "blank")
        .when(F.size(values) != len(CAUSE_OF_LOSS_LAYOUT), "field_count")
        .when(bad_num, "bad_number")
    )


def col_quarantine(lines: DataFrame) -> DataFrame:
    """The lines that cannot be loaded, with the first applicable reason."""
    return lines.select("line_id", "archive", quarantine_reason(F.col("line")).alias("reason")).filter(F.col("reason").isNotNull())


def cause_of_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Every year of cause-of-loss lines, typed and stored by crop year."""
    df = cause_of_loss(cause_of_loss_lines(spark, root))
    return write_by_year(df, new_output_dir(spark, "cause_of_loss"), "commodity_year")


def scan_zip_delimited_report(spark: SparkSession, root: str) -> DataFrame:
    """Cause-of-loss lines split into their 30 text fields."""
    return scan_zip_delimited(cause_of_loss_lines(spark, root), COL_NAMES)


def col_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    return col_quarantine(cause_of_loss_lines(spark, root))


def loss_by_cause_month_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.loss_by_cause_month(parse_cause_of_loss(cause_of_loss_lines(spark, root)))


def cause_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Each cause of loss's share of its crop year's indemnity."""
    return agg.cause_share_by_year(parse_cause_of_loss(cause_of_loss_lines(spark, root)))


def col_sob_reconcile_report(spark: SparkSession, root: str) -> DataFrame:
    col = parse_cause_of_loss(cause_of_loss_lines(spark, root))
    return agg.col_sob_reconcile(col, read_table(spark, root, "sob_units"))


# Reference SQL (DuckDB) that splits the raw lines into their 30 text fields.
_FIELDS_SQL = ",\n       ".join(
    f"nullif(string_split(l, '|')[{i + 1}], '') AS {n}" for i, n in enumerate(COL_NAMES)
)
SCAN_ZIP_DELIMITED_SQL = f"""
WITH c AS (SELECT line_id, replace(line, chr(0), '') AS l FROM col_lines)
SELECT line_id,
       {_FIELDS_SQL}
FROM c WHERE trim(l, ' \t\r\n') <> ''
"""

# Reference SQL for the quarantine of unloadable lines.
_NUM_CHECKS = " OR ".join(
    f"(trim(coalesce(string_split(l, '|')[{i + 1}], ''), ' \t\r\n') <> '' AND NOT regexp_matches(trim(string_split(l, '|')[{i + 1}], ' \t\r\n'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'))"
    for i, (n, t) in enumerate(CAUSE_OF_LOSS_LAYOUT)
    if t != "string"
)
COL_QUARANTINE_SQL = f"""
WITH c AS (SELECT line_id, archive, replace(line, chr(0), '') AS l FROM col_lines),
r AS (
  SELECT line_id, archive,
    CASE WHEN trim(l, ' \t\r\n') = '' THEN 'blank'
         WHEN len(string_split(l, '|')) <> 30 THEN 'field_count'
         WHEN {_NUM_CHECKS} THEN 'bad_number' END AS reason
  FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""

# Reference SQL for indemnity by crop year, cause and month of loss.
LOSS_BY_CAUSE_MONTH_SQL = """
WITH c AS (SELECT replace(line, chr(0), '') AS l FROM col_lines),
f AS (SELECT string_split(l, '|') AS v FROM c WHERE trim(l, ' \t\r\n') <> ''),
t AS (
  SELECT TRY_CAST(trim(v[1]) AS INTEGER) AS commodity_year, TRY_CAST(trim(v[12]) AS INTEGER) AS col_code,
         nullif(trim(v[13]), '') AS col_name, TRY_CAST(trim(v[14]) AS INTEGER) AS month_of_loss_code,
         TRY_CAST(trim(v[18]) AS BIGINT) AS policies_indemnified, TRY_CAST(trim(v[29]) AS DECIMAL(20,4)) AS indem_amount
  FROM f
), n AS (
  SELECT commodity_year, col_code, month_of_loss_code, col_name, count(*) AS k
  FROM t WHERE col_name IS NOT NULL GROUP BY ALL
), m AS (
  SELECT commodity_year, col_code, month_of_loss_code, arg_min(col_name, (-k, col_name)) AS col_name
  FROM n GROUP BY ALL
), s AS (
  SELECT commodity_year, col_code, month_of_loss_code,
         CAST(sum(indem_amount) AS DECIMAL(20,4)) AS indemnity, CAST(sum(policies_indemnified) AS BIGINT) AS policies_indemnified
  FROM t GROUP BY ALL
)
SELECT s.commodity_year, s.col_code, s.month_of_loss_code, m.col_name, s.indemnity, s.policies_indemnified
FROM s LEFT JOIN m ON s.commodity_year IS NOT DISTINCT FROM m.commodity_year AND s.col_code IS NOT DISTINCT FROM m.col_code
  AND s.month_of_loss_code IS NOT DISTINCT FROM m.month_of_loss_code
"""

# Reference SQL for each cause's share of its crop year's indemnity.
CAUSE_SHARE_SQL = """
WITH c AS (SELECT replace(line, chr(0), '') AS l FROM col_lines),
f AS (SELECT string_split(l, '|') AS v FROM c WHERE trim(l, ' \t\r\n') <> ''),
t AS (
  SELECT TRY_CAST(trim(v[1]) AS INTEGER) AS commodity_year, TRY_CAST(trim(v[12]) AS INTEGER) AS col_code,
         nullif(trim(v[13]), '') AS col_name, TRY_CAST(trim(v[29]) AS DECIMAL(20,4)) AS indem_amount
  FROM f
), n AS (
  SELECT commodity_year, col_code, col_name, count(*) AS k FROM t WHERE col_name IS NOT NULL GROUP BY ALL
), m AS (
  SELECT commodity_year, col_code, arg_min(col_name, (-k, col_name)) AS col_name FROM n GROUP BY ALL
), s AS (
  SELECT commodity_year, col_code, CAST(sum(indem_amount) AS DECIMAL(20,4)) AS indemnity FROM t GROUP BY ALL
), y AS (
  SELECT s.*, sum(indemnity) OVER (PARTITION BY commodity_year) AS total FROM s
)
SELECT y.commodity_year, y.col_code, m.col_name, y.indemnity,
       CASE WHEN coalesce(y.total, 0) = 0 THEN 0.0 ELSE round(y.indemnity::DOUBLE / y.total::DOUBLE, 4) END AS share
FROM y LEFT JOIN m ON y.commodity_year IS NOT DISTINCT FROM m.commodity_year AND y.col_code IS NOT DISTINCT FROM m.col_code
"""

# Reference SQL pieces for the typed parse: white space trimmed from a field,
# then each field read by its declared type (integers integral only).
_EDGE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_DEC_RE_SQL = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
_INT_RE_SQL = "'^[+-]?[0-9]+(\\.0*)?$'"
_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "decimal(20,4)": "DECIMAL(20,4)"}


def _typed_field_sql(i: int, name: str, dtype: str) -> str:
    t = f"trim(v[{i}], {_EDGE_SQL})"
    if dtype == "string":
        return f"nullif({t}, '') AS {name}"
    if dtype in ("int", "bigint"):
        return f"CASE WHEN regexp_matches({t}, {_INT_RE_SQL}) THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,10)) AS {_SQL_TYPES[dtype]}) END AS {name}"
    return f"CASE WHEN regexp_matches({t}, {_DEC_RE_SQL}) THEN TRY_CAST({t} AS {_SQL_TYPES[dtype]}) END AS {name}"


_TYPED_FIELDS_SQL = ",\n       ".join(_typed_field_sql(i + 1, n, t) for i, (n, t) in enumerate(CAUSE_OF_LOSS_LAYOUT))
_BAD_NUMBER_SQL = " OR ".join(
    f"(trim(coalesce(v[{i + 1}], ''), {_EDGE_SQL}) <> '' AND NOT regexp_matches(trim(v[{i + 1}], {_EDGE_SQL}), {_DEC_RE_SQL}))"
    for i, (_, t) in enumerate(CAUSE_OF_LOSS_LAYOUT)
    if t != "string"
)

# Reference SQL for the typed rows of every non-blank line.
CAUSE_OF_LOSS_SQL = f"""
WITH c AS (SELECT line_id, replace(line, chr(0), '') AS l FROM col_lines),
f AS (SELECT line_id, string_split(l, '|') AS v FROM c WHERE trim(l, {_EDGE_SQL}) <> '')
SELECT line_id,
       {_TYPED_FIELDS_SQL}
FROM f
"""

# Reference SQL for continuous ingest: good lines only, a line repeated in
# the same archive once under its smallest id, then the typed parse.
STREAM_COL_INGEST_SQL = f"""
WITH c AS (SELECT line_id, archive, replace(line, chr(0), '') AS l FROM col_lines),
g AS (
  SELECT line_id, archive, l, string_split(l, '|') AS v FROM c
  WHERE trim(l, {_EDGE_SQL}) <> '' AND len(string_split(l, '|')) = {len(CAUSE_OF_LOSS_LAYOUT)}
),
ok AS (SELECT * FROM g WHERE NOT ({_BAD_NUMBER_SQL})),
d AS (SELECT min(line_id) AS line_id, arg_min(v, line_id) AS v FROM ok GROUP BY archive, l)
SELECT line_id,
       {_TYPED_FIELDS_SQL}
FROM d
"""
