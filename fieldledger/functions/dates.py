"""Date parsing for compact and human-written date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.text import trim_edges

# A file date: eight digits right before an optional _QtrN and the final .zip.
FILE_DATE_PATTERN = r"([0-9]{8})(_Qtr[0-9]+)?\.zip$"


def parse_yyyymmdd(col: Column) -> Column:
    """yyyyMMdd text to a date; anything else or an impossible date is null."""
    s = trim_edges(col)
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def parse_digits_date(col: Column) -> Column:
    """Remove every non-digit, then read what is left as yyyyMMdd."""
    return parse_yyyymmdd(F.regexp_replace(col, r"[^0-9]", ""))


def parse_iso_or_compact(col: Column) -> Column:
    """Try yyyy-MM-dd, then yyyyMMdd, per value."""
    s = trim_edges(col)
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    return F.coalesce(iso, parse_yyyymmdd(s))


def file_date(name: Column) -> Column:
    """Snapshot date encoded in an archive file name."""
    return parse_yyyymmdd(F.regexp_extract(name, FILE_DATE_PATTERN, 1))


def file_year(name: Column) -> Column:
    """Year prefix of a file name (its first four characters), else null."""
    y = F.substring(name, 1, 4)
    return F.when(y.rlike(r"^[0-9]{4}$"), y.cast("int"))


def release_parts(text: Column) -> dict[str, Column]:
    """'M/D/YYYY' or 'M/YYYY' release text to month, day, year and date.

    Parsed by pattern, so '2/9/2024' is 9 February and padded and unpadded
    forms agree. A missing day is 1; an impossible date nulls every part.
    """
    t = trim_edges(text)
    full = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    short = r"^([0-9]{1,2})/([0-9]{4})$"
    month = F.when(t.rlike(full), F.regexp_extract(t, full, 1)).when(
        t.rlike(short), F.regexp_extract(t, short, 1)
    ).cast("int")
    day = F.when(t.rlike(full), F.regexp_extract(t, full, 2).cast("int")).when(
        t.rlike(short), F.lit(1)
    )
    year = F.when(t.rlike(full), F.regexp_extract(t, full, 3)).when(
        t.rlike(short), F.regexp_extract(t, short, 2)
    ).cast("int")
    date = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")
    ok = date.isNotNull()
    return {
        "data_release_month": F.when(ok, month),
        "data_release_day": F.when(ok, day),
        "data_release_year": F.when(ok, year),
        "data_release_date": date,
    }
