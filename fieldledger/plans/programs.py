"""Stored tables of the livestock programs, kept up to date year by year."""

from __future__ import annotations

import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.plans.livestock import livestock_lines, livestock_lrp
from fieldledger.sources.versions import publish_years, read_version, stored_years

YEAR = "archive_year"


def program_rows(lines: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of each livestock program with the year they landed under.

    Dairy and margin rows come from archives named by program and year, price
    protection rows from the sales by reinsurance year.
    """
    year = F.regexp_extract("archive", r"^(?:drp|lgm)_([0-9]{4})\.zip$", 1).try_cast("int")
    dated = lines.withColumn(YEAR, year).where(F.col(YEAR).isNotNull())
    own = {p: livestock_lines(dated.where(F.col("archive").startswith(f"{p.lower()}_")), p, keep=(YEAR,)) for p in ("DRP", "LGM")}
    return {**own, "LRP": livestock_lrp(sales).withColumn(YEAR, F.col("reinsurance_year"))}


def load_program_years(spark: SparkSession, store: str, programs: dict[str, DataFrame], years: Iterable[int]) -> DataFrame:
    """Load the requested years that each program's stored table lacks; returns what was done.

    A year held for one program still loads for another. Held years are
    neither read from the input nor written again, and a program without new
    years gets no new version. Result: program, year, action ('kept', 'loaded'
    or 'unavailable', with a warning) and the stored rows.
    """
    wanted, done = sorted({int(y) for y in years}), []
    for program, rows in programs.items():
        path = f"{store.rstrip('/')}/{program.lower()}"
        held = {int(y) for y in stored_years(spark, path)}
        missing = [y for y in wanted if y not in held]
        new = rows.where(F.col(YEAR).isin(missing))
        found = {r[0] for r in new.select(YEAR).distinct().collect()} if missing else set()
        if found:
            publish_years(new, path, YEAR, names=(program,))
        if absent := [y for y in missing if y not in found]:
            warnings.warn(f"{program}: no rows for {absent}", stacklevel=2)
        counts = {r[0]: r[1] for r in read_version(spark, path).groupBy(YEAR).count().collect()} if held or found else {}
        for y in sorted(held | set(wanted)):
            done.append((program, y, "kept" if y in held else "loaded" if y in found else "unavailable", counts.get(y, 0)))
    return spark.createDataFrame(done, "program string, year int, action string, row_count bigint")
