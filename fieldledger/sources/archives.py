"""Tables inside landed actuarial archives.

An archive holds headed, pipe-separated text files. Files of one dataset form
one table, whatever their header's case, separators or column order, so
columns are found by name in each file's own header.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldledger.functions.dates import parse_yyyymmdd
from fieldledger.functions.text import trim_edges


#: Names of the livestock datasets by the code in their files' names; crop datasets are named by their files.
LIVESTOCK_NAMES = {
    "A00831": "drp_draw",
    "A00832": "drp_milk_yield",
    "A00833": "drp_daily_price",
    "A00834": "drp_actual_price",
    "A00835": "drp_fmmo_pricing",
    "ADMLivestockLgm": "lgm",
    "ADMLivestockLrp": "lrp",
}


def header_names(header: Column) -> Column:
    """Column names of a header line, by position: words in lower case joined by '_'.

    Words are runs of letters and digits; a capital after a small letter
    begins a new one. A repeated name gets _2, _3 and so on; a field without
    words has an empty name.
    """
    def name(field: Column) -> Column:
        apart = F.regexp_replace(field, r"(\p{Ll})(?=\p{Lu})", "$1 ")
        return F.lower(F.array_join(F.regexp_extract_all(apart, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), "_"))

    def numbered(names: Column) -> Column:
        def add(n: Column, at: Column) -> Column:
            so_far = F.size(F.filter(F.slice(names, 1, at + 1), lambda x: x == n))
            return F.when((so_far > 1) & (n != ""), F.concat(n, F.lit("_"), so_far.cast("string"))).otherwise(n)

        return F.transform(names, add)

    return numbered(F.transform(F.split(header, r"\|", -1), name))


def dataset_code(member: Column) -> Column:
    """'A' and five digits in the file name, else 'ADMLivestock' and the letters after it; null without either."""
    return F.coalesce(*[F.nullif(F.regexp_extract(member, p, 0), F.lit("")) for p in (r"A[0-9]{5}", r"ADMLivestock[A-Za-z]*")])


def dataset_names(lines: DataFrame, datasets: Iterable[str] | None = None) -> dict[str, list[str]]:
    """Code of every dataset (or the given ones) with the names it goes by: a few rows, one per name."""
    title = F.nullif(F.regexp_extract("member", r"_A[0-9]{5}_([^_.]+)", 1), F.lit(""))
    found = archive_files(lines, datasets).select("dataset_code", title.alias("title")).distinct().orderBy("dataset_code", "title").collect()
    names: dict[str, list[str]] = {}
    for code, name in found:
        known = LIVESTOCK_NAMES.get(code, name)
        if known and known not in names.setdefault(code, []):
            names[code].append(known)
    return names


def member_date(member: Column) -> Column:
    """Date in a file name, before an optional quarter."""
    return parse_yyyymmdd(F.regexp_extract(member, r"([0-9]{8})(_Qtr[0-9]+)?\.txt$", 1))


def archive_files(lines: DataFrame, datasets: Iterable[str] | None = None) -> DataFrame:
    """Lines of the datasets' text files (all datasets if none are named) with dataset_code and year."""
    named = lines.where(F.col("member").endswith(".txt")).select(
        "archive", "member", "line_no", "line",
        dataset_code(F.col("member")).alias("dataset_code"),
        F.regexp_extract("member", r"[0-9]{4}", 0).try_cast("int").alias("year"),
    )
    return named.where(F.col("dataset_code").isNotNull() if datasets is None else F.col("dataset_code").isin(list(datasets)))


def archive_rows(lines: DataFrame, datasets: Iterable[str] | None = None) -> DataFrame:
    """One row per data line: dataset_code, year, archive, member, names and fields by position.

    Files without a header line and lines of white space only give no rows.
    """
    files = archive_files(lines, datasets)
    headers = files.where("line_no = 1").groupBy("archive", "member").agg(header_names(F.min("line")).alias("names"))
    rows = files.where((F.col("line_no") > 1) & F.col("line").rlike(r"\S"))
    return rows.join(headers, ["archive", "member"]).select("dataset_code", "year", "archive", "member", "names", F.split("line", r"\|", -1).alias("fields"))


def named_field(name: str) -> Column:
    """Text of the field with that name; null if the file lacks it or the value is empty or 'NA'."""
    value = trim_edges(F.try_element_at("fields", F.nullif(F.array_position("names", name), F.lit(0)).cast("int")))
    return F.when(~value.isin("", "NA"), value)


def archive_inventory(lines: DataFrame, datasets: Iterable[str] | None = None) -> DataFrame:
    """Per dataset and year: number of files, their data rows and the sorted distinct column names."""
    files = archive_files(lines, datasets).groupBy("dataset_code", "year", "archive", "member").agg(
        F.min(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if((F.col("line_no") > 1) & F.col("line").rlike(r"\S")).alias("rows"),
    )
    names = F.flatten(F.collect_set(header_names(F.col("header"))))
    return files.where("header is not null").groupBy("dataset_code", "year").agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("row_count"),
        F.array_sort(F.array_remove(F.array_distinct(names), "")).alias("column_names"),
    )


def warn_archives_without_text(lines: DataFrame) -> None:
    """Warn of each archive that holds no text file."""
    texts = lines.groupBy("archive").agg(F.max(F.col("member").endswith(".txt")).alias("has_text"))
    for row in texts.where("not has_text").toLocalIterator():
        warnings.warn(f"archive without a .txt member: {row.archive}", stacklevel=2)
