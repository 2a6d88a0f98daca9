"""Typing of landed text: declared layouts, profiles, guessed types and levels.

Profiles that decide a column's type are computed in one aggregate pass over
every value (never a sample); only the small per-column verdicts reach the
driver, which then builds a single ``select`` that types every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import parse_digits_date, parse_yyyymmdd
from fieldledger.functions.numbers import (
    DECIMAL_PATTERN,
    NUMBER_PATTERN,
    PLAIN_DIGITS,
    ZERO_PADDED,
    parse_by_type,
    parse_int,
)
from fieldledger.functions.text import blank_to_null, snake_case_name, to_ascii, trim_edges, unique_names
from fieldledger.schemas import NUMERIC_KEYS, is_code_name, never_numeric_name
from fieldledger.session import storage_root

_TIMESTAMP_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy", "yyyyMMdd")


def parse_timestamp(col: F.Column) -> F.Column:
    """Wall-clock timestamp (no zone) from the date and time forms the files use."""
    t = trim_edges(col)
    return F.coalesce(*[F.try_to_timestamp(t, F.lit(f)).cast("timestamp_ntz") for f in _TIMESTAMP_FORMATS])


def typed_value(col: F.Column, dtype: str, trim: bool = True) -> F.Column:
    """One text value parsed to a declared type; bad values become null."""
    d = dtype.lower()
    if d == "string":
        return blank_to_null(col) if trim else F.when(col != "", col)
    if d == "date":
        return parse_yyyymmdd(col)
    if d in ("timestamp", "timestamp_ntz"):
        return parse_timestamp(col)
    return parse_by_type(col, d, trim)


def apply_schema(df: DataFrame, layout: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Type text columns by a declared layout.

    Numbers are parsed from trimmed text (integers accept integral values
    only), dates are yyyyMMdd, text is trimmed with empty as null; anything
    unparsable is null. ``keep`` columns pass through first, unchanged.
    Values are trimmed in one projection and parsed in the next, so each
    trim runs once per value and the generated code stays small.
    """
    trimmed = df.select(*keep, *[trim_edges(F.col(n)).alias(n) for n, _ in layout])
    return trimmed.select(*keep, *[typed_value(F.col(n), t, trim=False).alias(n) for n, t in layout])


def apply_positional_schema(df: DataFrame, line_col: str, layout: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Name the pipe-separated fields of a line by position and type them.

    The line is split once; missing trailing fields are null and extra
    fields are ignored.
    """
    split = df.select(*keep, F.split(F.col(line_col), r"\|", -1).alias("_values"))
    fields = split.select(*keep, *[F.try_element_at(F.col("_values"), F.lit(i + 1)).alias(n) for i, (n, _) in enumerate(layout)])
    return apply_schema(fields, layout, keep)


def _is_text(df: DataFrame, c: str) -> bool:
    return dict(df.dtypes)[c] == "string"


# Columns of digits with fewer distinct values per row are codes.
FEW_VALUES = 0.1
# Relative standard error of the sketched distinct counts.
DISTINCT_ERROR = 0.02


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Whether each text column can be stored as numbers without loss.

    In order: not if the name is code-like; not if any trimmed value is
    zero-padded digits; not if distinct non-blank values / rows < 0.1 and
    every non-blank value is plain digits; else yes if every non-blank value
    parses as a number (an all-blank column is numeric). Columns that are
    already numeric are numeric. One pass decides all columns; distinct values
    are counted with a sketch, and exactly only in columns so close to the
    limit that the sketch's error could matter.
    """
    columns = list(columns or df.columns)
    text_cols = [c for c in columns if _is_text(df, c) and not never_numeric_name(c)]
    spark = df.sparkSession
    verdict: dict[str, bool] = {}
    for c in columns:
        if not _is_text(df, c):
            verdict[c] = True
        elif never_numeric_name(c):
            verdict[c] = False
    if text_cols:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in text_cols:
            v = F.nullif(trim_edges(F.col(c)), F.lit(""))
            aggs += [
                F.approx_count_distinct(v, DISTINCT_ERROR).alias(f"{c}__distinct"),
                F.coalesce(F.bool_or(v.rlike(ZERO_PADDED)), F.lit(False)).alias(f"{c}__padded"),
                F.coalesce(F.bool_and(v.rlike(PLAIN_DIGITS)), F.lit(False)).alias(f"{c}__digits"),
                F.coalesce(F.bool_and(v.rlike(NUMBER_PATTERN)), F.lit(True)).alias(f"{c}__parses"),
            ]
        prof = df.agg(*aggs).collect()[0].asDict()
        share = {c: prof[f"{c}__distinct"] / (prof["rows"] or 1) for c in text_cols}
        # Only digits without padding are told apart by their number of distinct values.
        close = [c for c in text_cols if prof[f"{c}__digits"] and not prof[f"{c}__padded"] and abs(share[c] / FEW_VALUES - 1) < 8 * DISTINCT_ERROR]
        for c in close:
            share[c] = df.select(trim_edges(F.col(c)).alias("v")).where("v != ''").distinct().count() / prof["rows"]
        for c in text_cols:
            few = prof[f"{c}__digits"] and share[c] < FEW_VALUES
            verdict[c] = not prof[f"{c}__padded"] and not few and prof[f"{c}__parses"]
    rows = [(c, verdict.get(c, True)) for c in columns]
    return spark.createDataFrame(rows, "column_name string, numeric boolean")


def numeric_columns(df: DataFrame) -> list[str]:
    return [r["column_name"] for r in profile_numeric(df).collect() if r["numeric"]]


def _ordinal_levels(pairs: DataFrame, group_col: str, value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """1-based rank of each distinct value within its group, in byte order.

    Computed without holding a whole group in one task: the pairs are range
    partitioned by (group, value) and stored, each task ranks its own slice,
    and a small table of per-(group, slice) counts gives each slice its offset.
    """
    spark = pairs.sparkSession
    storage_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = pairs.repartitionByRange(n, group_col, value_col).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(group_col, "_pid").orderBy(value_col)))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy(group_col, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(group_col, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return local.join(offsets, [group_col, "_pid"]).select(group_col, value_col, (F.col("_off") + F.col("_local")).cast("int").alias(out_col))


def category_levels(df: DataFrame, dataset_key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Sorted category levels of each non-numeric text column.

    Values are trimmed; blank is no level. A column is categorical if
    distinct / non-null < 0.5 or distinct < 1000. ``level_no`` is the
    1-based position in ascending byte order within the column. The
    per-column counts (one row per column) decide on the driver which
    columns are categorical; levels are ranked across range partitions.
    """
    numeric = set(numeric_columns(df))
    cols = [c for c in (columns or df.columns) if _is_text(df, c) and c not in numeric]
    spark = df.sparkSession
    schema = "dataset_key string, column_name string, level_no int, level string"
    if not cols:
        return spark.createDataFrame([], schema)
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), blank_to_null(F.col(c)).alias("v")) for c in cols])).alias("p")
    ).select(F.col("p.k").alias("column_name"), F.col("p.v").alias("level")).filter(F.col("level").isNotNull())
    per_value = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("d"), F.sum("n").alias("nn")).collect()
    categorical = {r["column_name"]: r["d"] for r in stats if r["d"] / r["nn"] < 0.5 or r["d"] < 1000}
    if not categorical:
        return spark.createDataFrame([], schema)
    pairs = per_value.filter(F.col("column_name").isin(sorted(categorical))).select("column_name", "level")
    ranked = _ordinal_levels(pairs, "column_name", "level", "level_no")
    return ranked.select(F.lit(dataset_key).alias("dataset_key"), "column_name", "level_no", "level")


def merge_levels(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Levels of both tables, each once, numbered anew within their column."""
    keys = stored.select("dataset_key").union(new.select("dataset_key")).distinct().limit(2).collect()
    if len(keys) != 1:
        return stored.union(new.select(stored.columns)) if keys else stored
    both = stored.select("column_name", "level").union(new.select("column_name", "level")).distinct()
    ranked = _ordinal_levels(both, "column_name", "level", "level_no")
    return ranked.select(F.lit(keys[0][0]).alias("dataset_key"), "column_name", "level_no", "level")


# Levels of all columns together that are sent to every task.
BROADCAST_LEVELS = 500_000


def apply_levels(df: DataFrame, levels: DataFrame, dataset_key: str | None = None) -> DataFrame:
    """Hold columns to stored category levels.

    For each column with stored levels, a trimmed value that is not a level
    becomes null and kept values are output trimmed; other columns pass
    unchanged. Row count and column order are unchanged. Up to
    ``BROADCAST_LEVELS`` levels in all are broadcast, so every column is held
    to its list in the same pass; longer lists are joined by shuffling.
    """
    if dataset_key is not None:
        levels = levels.filter(F.col("dataset_key") == dataset_key)
    # The level table is joined once per column: compute it once and keep it
    # in the shared checkpoint folder instead of recomputing its plan.
    levels = levels.select("column_name", "level").checkpoint(eager=True)
    counted = {r[0]: r[1] for r in levels.groupBy("column_name").count().collect()}
    small = sum(counted.values()) <= BROADCAST_LEVELS
    order = df.columns
    out = df
    for c in order:
        if c not in counted:
            continue
        lv = levels.filter(F.col("column_name") == c).select(F.col("level").alias(f"_lv_{c}")).distinct()
        out = out.withColumn(f"_t_{c}", trim_edges(F.col(c)))
        out = out.join(F.broadcast(lv) if small else lv, F.col(f"_t_{c}") == F.col(f"_lv_{c}"), "left")
        out = out.withColumn(c, F.col(f"_lv_{c}")).drop(f"_t_{c}", f"_lv_{c}")
    return out.select(*order)


def normalize_keys(df: DataFrame, numeric_keys: Sequence[str] = NUMERIC_KEYS) -> DataFrame:
    """Make code columns text, then the numeric pool and plan keys numbers.

    Columns named like codes or ids become text; then each numeric key that
    is present becomes an integer parsed from its trimmed text ('017' is 17),
    else null. ``coverage_level_percent`` becomes a decimal instead.
    """
    cols = []
    dtypes = dict(df.dtypes)
    for c in df.columns:
        e = F.col(c)
        if is_code_name(c) and dtypes[c] != "string":
            e = e.cast("string")
        if c in numeric_keys:
            if c == "coverage_level_percent":
                e = parse_by_type(e.cast("string"), "decimal(7,6)")
            else:
                e = parse_int(e.cast("string"))
        cols.append(e.alias(c))
    return df.select(*cols)


def parse_date_columns(df: DataFrame) -> DataFrame:
    """Parse columns whose name contains 'date' as yyyyMMdd after removing non-digits.

    A column is replaced only if at least one value parses (decided in one
    aggregate pass); otherwise it stays as it was.
    """
    cands = [c for c in df.columns if "date" in c.lower() and _is_text(df, c)]
    if not cands:
        return df
    hits = df.agg(*[F.count(parse_digits_date(F.col(c))).alias(c) for c in cands]).collect()[0].asDict()
    return df.select(*[parse_digits_date(F.col(c)).alias(c) if hits.get(c, 0) > 0 else F.col(c) for c in df.columns])


def sanitize_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Plain-ASCII text in every (or the given) text column; null stays null."""
    cols = set(columns or [c for c in df.columns if _is_text(df, c)])
    return df.select(*[to_ascii(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


_INT = r"^-?(0|[1-9][0-9]*)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_LOGICAL = r"^(T|F|TRUE|FALSE|true|false)$"
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def is_logical(v: F.Column) -> F.Column:
    return v.rlike(_LOGICAL)


def is_iso_date(v: F.Column) -> F.Column:
    return v.rlike(_ISO_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()


def iso_time(v: F.Column) -> F.Column:
    """Wall-clock time written yyyy-MM-dd HH:mm:ss, or with a T for the blank; else null."""
    return F.when(v.rlike(_ISO_TIME), F.replace(v, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def infer_types(df: DataFrame, overrides: dict[str, str] | None = None, null_tokens: Sequence[str] = ("NA",), exclude_codes: bool = False) -> DataFrame:
    """Make names unique snake_case and guess each text column's type from all of its values.

    Blank and ``null_tokens`` are null. Integer if every value is an optional
    minus and digits without a leading zero (bigint when a value exceeds the
    int range); double if every value is a decimal number and none is
    zero-padded digits; date if every value is yyyy-MM-dd; boolean if every
    value is T, F, TRUE, FALSE, true or false; timestamp if every value is
    yyyy-MM-dd HH:mm:ss (or with a T); else text. An all-null column is text. ``overrides`` (column -> type) win; with
    ``exclude_codes`` code-named columns stay text.
    """
    df = df.toDF(*unique_names([snake_case_name(c) for c in df.columns]))
    overrides = dict(overrides or {})
    text_cols = [c for c in df.columns if _is_text(df, c) and c not in overrides and not (exclude_codes and is_code_name(c))]
    cleaned = {c: blank_to_null(F.col(c), tuple(null_tokens)) for c in df.columns if _is_text(df, c)}
    kinds: dict[str, str] = {}
    if text_cols:
        aggs = []
        for c in text_cols:
            v = cleaned[c]
            aggs += [
                F.count(v).alias(f"{c}__n"),
                F.count(F.when(v.rlike(_INT), 1)).alias(f"{c}__int"),
                F.count(F.when(v.rlike(_INT) & v.try_cast("int").isNotNull(), 1)).alias(f"{c}__i32"),
                F.count(F.when(v.rlike(DECIMAL_PATTERN), 1)).alias(f"{c}__dec"),
                F.count(F.when(v.rlike(ZERO_PADDED), 1)).alias(f"{c}__pad"),
                F.count(F.when(is_iso_date(v), 1)).alias(f"{c}__date"),
                F.count(F.when(is_logical(v), 1)).alias(f"{c}__bool"),
                F.count(iso_time(v)).alias(f"{c}__time"),
            ]
        prof = df.agg(*aggs).collect()[0].asDict()
        for c in text_cols:
            n = prof[f"{c}__n"]
            if n == 0:
                kinds[c] = "string"
            elif prof[f"{c}__int"] == n:
                kinds[c] = "int" if prof[f"{c}__i32"] == n else "bigint"
            elif prof[f"{c}__dec"] == n and prof[f"{c}__pad"] == 0:
                kinds[c] = "double"
            elif prof[f"{c}__date"] == n:
                kinds[c] = "date"
            elif prof[f"{c}__bool"] == n:
                kinds[c] = "boolean"
            elif prof[f"{c}__time"] == n:
                kinds[c] = "timestamp_ntz"
            else:
                kinds[c] = "string"
    if exclude_codes:
        for c in df.columns:
            if is_code_name(c) and _is_text(df, c) and c not in overrides:
                kinds[c] = "string"
    kinds.update(overrides)
    cols = []
    for c in df.columns:
        k = kinds.get(c)
        if k is None:
            cols.append(F.col(c))
            continue
        v = cleaned.get(c, F.col(c))
        if k == "string":
            cols.append(v.alias(c))
        elif k == "date":
            cols.append(F.try_to_date(v, "yyyy-MM-dd").alias(c))
        elif k == "boolean":
            cols.append(F.when(is_logical(v), F.upper(v).startswith("T")).alias(c))
        elif k == "timestamp_ntz":
            cols.append(iso_time(v).alias(c))
        else:
            cols.append(parse_by_type(v, k).alias(c))
    return df.select(*cols)


def compact_types(df: DataFrame) -> DataFrame:
    """Safely numeric text columns become double; other text is made ASCII.

    Numeric, date and boolean columns pass through.
    """
    numeric = set(numeric_columns(df))
    cols = []
    for c in df.columns:
        if not _is_text(df, c):
            cols.append(F.col(c))
        elif c in numeric:
            cols.append(F.when(trim_edges(F.col(c)) != "", trim_edges(F.col(c)).try_cast("double")).alias(c))
        else:
            cols.append(to_ascii(F.col(c)).alias(c))
    return df.select(*cols)
