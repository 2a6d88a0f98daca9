"""Code expressions: county FIPS and reinsurance fund names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.text import trim_edges


def fips_from_parts(state: Column, county: Column) -> Column:
    """Five-digit FIPS from numeric state and county codes.

    Null when either part is null, negative or too long for its width
    (2 digits of state, 3 of county); ``lpad`` would silently truncate.
    """
    ok = (
        state.isNotNull()
        & county.isNotNull()
        & (state >= 0)
        & (state <= 99)
        & (county >= 0)
        & (county <= 999)
    )
    return F.when(ok, F.concat(F.lpad(state.cast("string"), 2, "0"), F.lpad(county.cast("string"), 3, "0")))


def normalize_fips_text(code: Column) -> Column:
    """A FIPS text: five digits pass, four digits get a leading zero, else null."""
    t = trim_edges(code)
    return F.when(t.rlike(r"^[0-9]{5}$"), t).when(t.rlike(r"^[0-9]{4}$"), F.concat(F.lit("0"), t))


def split_fips(code: Column) -> tuple[Column, Column]:
    """(state, county) integers of a FIPS text, via :func:`normalize_fips_text`."""
    f = normalize_fips_text(code)
    return F.substring(f, 1, 2).cast("int"), F.substring(f, 3, 3).cast("int")


def python_fips_pairs(codes: list[str]) -> list[tuple[int, int]]:
    """Driver-side twin of :func:`split_fips` for request parameters."""
    pairs = []
    for c in codes:
        t = str(c).strip()
        if not t.isdigit():
            continue
        if len(t) == 4:
            t = "0" + t
        if len(t) != 5:
            continue
        pairs.append((int(t[:2]), int(t[2:])))
    return sorted(set(pairs))


# Reinsurance fund abbreviations and their names, as the reports print them.
FUND_NAMES = {
    "A": "Assigned Risk",
    "AR": "Assigned Risk",
    "C": "CAT Commercial",
    "CC": "CAT Commercial",
    "CD": "CAT Developmental",
    "OA": "Other Assigned Risk",
    "OC": "Other Commercial",
    "OD": "Other Developmental",
    "RC": "Revenue Commercial",
    "RD": "Revenue Developmental",
    "Total": "Total (All Funds)",
}


def fund_name(abb: Column) -> Column:
    """Fund name for an abbreviation (exact, case-sensitive); unknown is null."""
    pairs = []
    for k, v in FUND_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), abb)


# The fifty states: name, postal abbreviation and federal code.
US_STATES = """
Alabama AL 01, Alaska AK 02, Arizona AZ 04, Arkansas AR 05, California CA 06, Colorado CO 08, Connecticut CT 09, Delaware DE 10,
Florida FL 12, Georgia GA 13, Hawaii HI 15, Idaho ID 16, Illinois IL 17, Indiana IN 18, Iowa IA 19, Kansas KS 20, Kentucky KY 21,
Louisiana LA 22, Maine ME 23, Maryland MD 24, Massachusetts MA 25, Michigan MI 26, Minnesota MN 27, Mississippi MS 28, Missouri MO 29,
Montana MT 30, Nebraska NE 31, Nevada NV 32, New Hampshire NH 33, New Jersey NJ 34, New Mexico NM 35, New York NY 36,
North Carolina NC 37, North Dakota ND 38, Ohio OH 39, Oklahoma OK 40, Oregon OR 41, Pennsylvania PA 42, Rhode Island RI 44,
South Carolina SC 45, South Dakota SD 46, Tennessee TN 47, Texas TX 48, Utah UT 49, Vermont VT 50, Virginia VA 51, Washington WA 53,
West Virginia WV 54, Wisconsin WI 55, Wyoming WY 56
"""


def us_states() -> list[tuple[str, str, str]]:
    """(name, abbreviation, code) of every state."""
    return [tuple(state.strip().rsplit(" ", 2)) for state in US_STATES.replace("\n", " ").split(",")]
