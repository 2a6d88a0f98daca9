import warnings

import pytest
from pyspark.sql import functions as F

from fieldledger.functions.text import to_ascii
from fieldledger.operators.typing import apply_schema, parse_date_columns, profile_numeric
from fieldledger.plans import livestock, losses
from fieldledger.schemas import LIVESTOCK_RATE_LAYOUT
from tests.conftest import assert_same_as_sql

GOOD = "2022|5|AR|3|Toralsal  |0011|Wheat|90|APH|A|PF|71|Plant Disease|12|DEC|2022|238|28|173.2|0|124416|2585|1163|1422|0|0|0|17.32|35538.295|13.75"


def _lines(spark):
    # Made-up archive lines: a good line, one with a NUL byte, one with N/A,
    # a short line, a blank line and a repeat under a new id.
    rows = [
        (1, "colsom_2022.zip", "colsom_2022.txt", GOOD),
        (2, "colsom_2022.zip", "colsom_2022.txt", GOOD.replace("|0011|", "|0041|") + "\x00"),
        (3, "colsom_2022.zip", "colsom_2022.txt", GOOD.replace("|238|", "|N/A|")),
        (4, "colsom_2022.zip", "colsom_2022.txt", "2022|5|AR"),
        (5, "colsom_2022.zip", "colsom_2022.txt", "  \x00 "),
        (6, "colsom_2022.zip", "colsom_2022.txt", GOOD),
    ]
    return spark.createDataFrame(rows, "line_id bigint, archive string, member string, line string")


def test_parse_cause_of_loss_types_and_cleans(spark):
    rows = {r["line_id"]: r for r in losses.parse_cause_of_loss(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6]
    assert rows[1]["county_name"] == "Toralsal" and rows[1]["commodity_code"] == 11
    assert rows[2]["commodity_code"] == 41 and rows[2]["loss_ratio"] == 13.75
    assert str(rows[1]["indem_amount"]) == "35538.2950"
    assert rows[3]["policies_earning_prem"] is None
    assert rows[4]["state_abbrv"] == "AR" and rows[4]["county_code"] is None


def test_quarantine_reasons(spark):
    got = {r[0]: r[2] for r in losses.col_quarantine(_lines(spark)).collect()}
    assert got == {3: "bad_number", 4: "field_count", 5: "blank"}


def test_cause_of_loss_missing_year_is_error(spark):
    with pytest.raises(ValueError):
        losses.cause_of_loss(_lines(spark), years=[1999])


@pytest.mark.parametrize(
    "job,sql",
    [
        ("scan_zip_delimited_report", losses.SCAN_ZIP_DELIMITED_SQL),
        ("col_quarantine_report", losses.COL_QUARANTINE_SQL),
        ("loss_by_cause_month_report", losses.LOSS_BY_CAUSE_MONTH_SQL),
        ("cause_share_report", losses.CAUSE_SHARE_SQL),
        ("cause_of_loss_report", losses.CAUSE_OF_LOSS_SQL),
    ],
)
def test_loss_jobs_match_sql(spark, small, duck, job, sql):
    assert_same_as_sql(getattr(losses, job)(spark, small), duck, sql)


def _held(spark):
    return spark.createDataFrame([(1, 2011, 1.0), (2, 2012, 2.0)], "line_id bigint, commodity_year int, v double")


def _rates(spark):
    # Made-up snapshot rows: two files share a date (plain and _Qtr1), one
    # year has only a file after the target date, and a padded code.
    rows = [
        ("2024_ADMLivestockLrp_Daily_20240310.zip", "2024", "2024", "0801", "997", "997", "20240310", "13", "100.5", "0.9", "90", "0.01", " TX "),
        ("2024_ADMLivestockLrp_Daily_20240315.zip", "2024", "2024", "801", "997", "997", "N/A", "13", "101.5", "0.9", "91", "0.02", "TX"),
        ("2024_ADMLivestockLrp_Daily_20240315_Qtr1.zip", "2024", "2024", "801", "997", "997", "20240315", "13", "1", "0.9", "91", "", "TX"),
        ("2025_ADMLivestockLrp_Daily_20240601.zip", "2025", "2025", "815", "997", "997", "20240601", "x", "50", "0.9", "45", "0.03", "IA"),
    ]
    names = [n for n, _ in LIVESTOCK_RATE_LAYOUT]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))


def test_apply_schema_and_dates(spark):
    rows = {r["source_file"][-12:]: r for r in apply_schema(_rates(spark), LIVESTOCK_RATE_LAYOUT).collect()}
    r = rows["20240310.zip"]
    assert r["commodity_code"] == 801 and r["state_abbreviation"] == "TX" and str(r["sales_effective_date"]) == "2024-03-10"
    assert rows["315_Qtr1.zip"]["rate"] is None and rows["20240601.zip"]["endorsement_length"] is None
    parsed = parse_date_columns(_rates(spark))
    assert dict(parsed.dtypes)["sales_effective_date"] == "date" and dict(parsed.dtypes)["source_file"] == "string"


def test_profile_numeric_rules(spark):
    # Made-up text columns, one per rule of the numeric profile.
    rows = [(str(i % 3), f"0{i}", f"{i}.5", "", "AB", str(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "few string, padded string, money string, blank string, text string, type_code string")
    got = {r[0]: r[1] for r in profile_numeric(df).collect()}
    assert got == {"few": False, "padded": False, "money": True, "blank": True, "text": False, "type_code": False}


@pytest.mark.parametrize(
    "job,sql",
    [
        ("livestock_totals_report", livestock.LIVESTOCK_TOTALS_SQL),
        ("add_commodity_names_report", livestock.ADD_COMMODITY_NAMES_SQL),
        ("snapshot_as_of_report", livestock.SNAPSHOT_AS_OF_SQL),
        ("latest_snapshot_report", livestock.LATEST_SNAPSHOT_SQL),
        ("livestock_lrp_report", livestock.LIVESTOCK_LRP_SQL),
        ("apply_schema_report", livestock.APPLY_SCHEMA_SQL),
    ],
)
def test_livestock_jobs_match_sql(spark, small, duck, job, sql):
    assert_same_as_sql(getattr(livestock, job)(spark, small), duck, sql)


def test_drp_lines_are_typed_by_layout(spark):
    # A made-up dairy revenue protection line with 31 fields.
    fields = ["2024", "2024", "55", "WI", "001", "Adams", "0847", "Milk", "80", "DRP", "A", "Buy-up", "997", "None", "997",
              "None", "2024-01-15", "0.95", "1", "0.5", "0.5", "3.5", "3.0", "2", "0", "120000", "100.00", "300.00", "200.00",
              "5000.00", "0.00"]
    lines = spark.createDataFrame([("|".join(fields),)], "line string")
    r = livestock.livestock_drp(lines).collect()[0]
    assert r["commodity_code"] == 847 and r["insurance_plan_abbreviation"] == "DRP"
    assert str(r["sales_effective_date"]) == "2024-01-15 00:00:00" and str(r["liability_amount"]) == "5000.0000"


def test_to_ascii(spark):
    # Made-up text with accents, ligatures, curly quotes and a non-Latin letter.
    df = spark.createDataFrame([("Peña Æsir straße “ok” – ø…ł Ωx",), ("plain\tASCII",), (None,)], "t string")
    got = [r[0] for r in df.select(to_ascii(F.col("t"))).collect()]
    assert got == ['Pena AEsir strasse "ok" - o...l x', "plain\tASCII", None]
    twice = df.select(to_ascii(to_ascii(F.col("t")))).collect()
    assert [r[0] for r in twice] == got
    # Made-up bytes: 'A', an invalid byte, 'B', then a truncated two-byte sequence.
    bad = spark.range(1).select(F.unhex(F.lit("41FF42C3")).cast("string").alias("t"))
    assert bad.select(to_ascii(F.col("t"))).first()[0] == "AB"
