"""Data dictionary, column forms, table lookup and program loads against plain Python."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldledger.operators.typing import infer_types, profile_numeric
from fieldledger.plans.archives import find_tables
from fieldledger.plans.dictionary import code_columns_report, column_forms, schema_drift, schema_drift_report

from .conftest import bag
from .test_archives import lines_of


def parses(value, form):
    try:
        return bool(dt.datetime.strptime(value, form))
    except ValueError:
        return False


def plain_type(name, values):
    """Type of a column from all of its values, the first that applies."""
    values = [v.strip() for v in values if v is not None and v.strip() not in ("", "NA")]
    if not values:
        return None
    if re.search("_(code|id)$", name) or any(re.fullmatch("0[0-9]+", v) for v in values):
        return "text"
    is_date = lambda v: (re.fullmatch("....-..-..", v) and parses(v, "%Y-%m-%d")) or ("date" in name and re.fullmatch("[0-9]{8}", v) and parses(v, "%Y%m%d"))
    kinds = {
        "logical": lambda v: v in "T F TRUE FALSE true false".split(),
        "date": is_date,
        "timestamp": lambda v: re.fullmatch("....-..-..[ T]..:..:..", v) and parses(v.replace("T", " "), "%Y-%m-%d %H:%M:%S"),
        "number": lambda v: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v),
    }
    return next((k for k, test in kinds.items() if all(map(test, values))), "text")


def test_landed_columns_match_a_plain_dictionary(spark, small):
    lines = spark.read.parquet(f"{small}/archive_lines.parquet").collect()
    headers, values = {}, defaultdict(lambda: defaultdict(list))
    for r in lines:
        if r.member.endswith(".txt") and r.line_no == 1:
            headers[r.archive, r.member] = [h.strip().lower().replace(" ", "_") for h in r.line.split("|")]
    for r in lines:
        if (names := headers.get((r.archive, r.member))) and (r.line_no == 1 or r.line.strip()):
            code = re.search("A[0-9]{5}|ADMLivestock[A-Za-z]*", r.member)[0]
            fields = r.line.split("|") if r.line_no > 1 else []
            for k, name in enumerate(names):
                values[code, int(r.member[:4])][name] += fields[k : k + 1]
    want = []
    for (code, year), columns in values.items():
        earlier = [y for c, y in values if c == code and y < year]
        before = values[code, max(earlier)] if earlier else None
        for name in {*columns, *(before or ())}:
            now = plain_type(name, columns[name]) if name in columns else None
            had = plain_type(name, before[name]) if before and name in before else None
            change = None if before is None else "dropped" if name not in columns else "added" if name not in before else "retyped" if now and had and now != had else "same"
            want.append((code, year, name, now, change))
    got = schema_drift_report(spark, small)
    assert bag(got.collect()) == bag(want)


def test_types_narrow_by_every_value(spark):
    # Made-up columns, one for each type.
    text = ["flag|seen_at|day|released_date|n|plan_code|empty|mixed", "T|2024-01-02 03:04:05|2024-01-02|20240102|-1.5|7|NA|1", "false|2024-01-02T03:04:05|2024-01-03|2024-01-03|2||| x "]
    lines = lines_of(spark, {("a.zip", "2023_A00001_Things.txt"): text, ("b.zip", "2024_A00001_Things.txt"): ["flag|day|more", "yes|2024-13-01|1"]})
    got = {(r.year, r.column_name): (r.column_type, r.change) for r in schema_drift(lines).collect()}
    types = {"flag": "logical", "seen_at": "timestamp", "day": "date", "released_date": "date", "n": "number", "plan_code": "text", "empty": None, "mixed": "text"}
    assert {k: v for k, v in got.items() if k[0] == 2023} == {(2023, c): (t, None) for c, t in types.items()}
    assert (got[2024, "flag"], got[2024, "more"], got[2024, "n"]) == (("text", "retyped"), ("number", "added"), (None, "dropped"))
    guessed = infer_types(spark.createDataFrame([("T", "2024-01-02T03:04:05"), ("false", " 2024-01-02 03:04:06"), ("NA", "")], "flag string, seen_at string"))
    assert guessed.collect() == [(True, dt.datetime(2024, 1, 2, 3, 4, 5)), (False, dt.datetime(2024, 1, 2, 3, 4, 6)), (None, None)]


@pytest.mark.parametrize("distinct", [50, 99, 100, 101, 150])
def test_numeric_verdict_is_exact_at_the_limit(spark, distinct):
    values = [str(k % distinct) for k in range(1000)]
    random.Random(1).shuffle(values)
    got = profile_numeric(spark.createDataFrame([(v,) for v in values], "amount string")).first()
    assert got.numeric == (distinct >= 100)


def test_column_forms(spark, small):
    known = spark.createDataFrame([("name", "Corn "), ("code", "41"), ("name", "Soy"), ("code", "81"), ("abbreviation", "CO")], "form string, value string")
    rows = [("corn", "0041", "Corn", None), (" SOY", "81", "41", " "), (None, "0081", "Wheat ", None)]
    got = {r.column_name: (r.form, r.unknown_values) for r in column_forms(spark.createDataFrame(rows, "a string, b string, c string, d string"), tuple("abcd"), known).collect()}
    assert got == {"a": ("name", []), "b": ("code", []), "c": (None, ["Wheat"]), "d": (None, [])}
    landed = {(r.table_name, r.column_name): r for r in code_columns_report(spark, small).collect()}
    assert len(landed) == 13 and landed["sob_units", "state_name"].form == "name" and landed["yield_offers", "state_code"].form == "code"
    assert landed["lrp_rate_rows", "state_abbreviation"].form == "abbreviation"


def test_tables_are_found_by_loose_names(spark):
    lines = lines_of(spark, {(f"{k}.zip", m): ["a|b", "1|2"] for k, m in enumerate(["2021_A01010_BaseRate_YTD.txt", "2022_A01010_BaseRate_YTD.txt", "2021_A00810_Price.txt", "2021_A00833_ADMDrpDailyPrice_Daily_20210105.txt"])})
    got = {r.request: (r.dataset_code, r.years, r.row_count, r.candidates) for r in find_tables(lines, ["base_RaTe", "price", "daily", "a008", "none"]).collect()}
    assert got["base_RaTe"] == ("A01010", [2021, 2022], 2, ["A01010"]) and got["price"][0] == "A00810" and got["daily"][0] == "A00833"
    assert got["a008"] == (None, None, None, ["A00810", "A00833"]) and got["none"][3] == ["A00810", "A00833", "A01010"]
