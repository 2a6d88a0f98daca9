"""Dairy and livestock market datasets: newest snapshots, snapshots up to a date, or all of them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.functions.dates import parse_yyyymmdd
from fieldledger.functions.numbers import parse_double, parse_int
from fieldledger.operators.lookups import add_commodity_names
from fieldledger.sources.archives import LIVESTOCK_NAMES, archive_files, archive_rows, member_date, named_field
from fieldledger.sources.delimited import read_zip_members
from fieldledger.sources.tables import read_table

#: The datasets by name, with the code in their files' names.
MARKET_DATASETS = {name: code for code, name in LIVESTOCK_NAMES.items() if name != "lrp"}
CODES = ("commodity_year", "commodity_code", "practice_code", "state_code", "month_number", "draw_number")
VALUES = (
    "draw_value", "expected_milk_yield", "actual_milk_yield", "expected_class_iii_price", "expected_class_iv_price",
    "actual_class_iii_price", "actual_class_iv_price", "factor_value", "expected_margin",
)
SNAPSHOT_COLUMNS = (
    "dataset", "year", "file_date", "commodity_year", "commodity_code", "commodity_name", "practice_code", "state_code", "sales_effective_date",
    "month_number", "draw_number", *VALUES[:7], "factor_name", *VALUES[7:],
)


def market_snapshots(lines: DataFrame, codes: DataFrame, datasets: str | Sequence[str] | None = None, mode: str = "latest", as_of: dt.date | str | None = None) -> DataFrame:
    """Typed rows of dated market files, all datasets in one table with commodity names.

    ``mode`` is 'latest' (each dataset's newest file per year), 'as_of' (the
    newest one dated on or before ``as_of``) or 'all'. Of files with one date
    the smaller name counts. ``datasets`` chooses some by name. Columns that a
    dataset lacks are null. Files are chosen from their names, before any line
    is split.
    """
    wanted = [datasets] if isinstance(datasets, str) else list(datasets or MARKET_DATASETS)
    if unknown := set(wanted) - set(MARKET_DATASETS):
        raise ValueError(f"unknown datasets {sorted(unknown)}; choices: {sorted(MARKET_DATASETS)}")
    if mode not in ("latest", "as_of", "all") or (mode == "as_of") != (as_of is not None):
        raise ValueError("mode must be 'latest', 'all', or 'as_of' with a date")
    names = {MARKET_DATASETS[d]: d for d in wanted}
    files = archive_files(lines, names).where("line_no = 1").select("dataset_code", "year", "archive", "member", member_date(F.col("member")).alias("file_date"))
    files = files.where("file_date is not null").distinct()
    if as_of is not None:
        files = files.where(F.col("file_date") <= F.lit(as_of).cast("date"))
    if mode != "all":
        newest = Window.partitionBy("dataset_code", "year").orderBy(F.desc("file_date"), "member", "archive")
        files = files.withColumn("place", F.row_number().over(newest)).where("place = 1")
    chosen = lines.join(files.select("archive", "member"), ["archive", "member"], "left_semi")
    typed = archive_rows(chosen, names).select(
        F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("dataset_code")].alias("dataset"),
        "year",
        member_date(F.col("member")).alias("file_date"),
        *[parse_int(named_field(c)).alias(c) for c in CODES],
        parse_yyyymmdd(named_field("sales_effective_date")).alias("sales_effective_date"),
        *[parse_double(named_field(c)).alias(c) for c in VALUES],
        named_field("factor_name").alias("factor_name"),
    )
    return add_commodity_names(typed, codes).select(*SNAPSHOT_COLUMNS)


def market_snapshots_from_zips(spark: SparkSession, archives: str | Sequence[str], codes: DataFrame, **choice) -> DataFrame:
    """:func:`market_snapshots` of landed ZIP archives; an archive without a text file is an error."""
    return market_snapshots(read_zip_members(spark, archives), codes, **choice)


def market_snapshots_report(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot of every market dataset and year."""
    return market_snapshots(read_table(spark, root, "archive_lines"), read_table(spark, root, "commodity_codes"))
