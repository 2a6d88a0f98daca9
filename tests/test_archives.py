"""Landed actuarial archives and comparisons across programs, on made-up lines and against SQL."""

import datetime as dt

import pytest

from fieldledger.plans import comparisons as C
from fieldledger.plans.archives import dairy_price_gap, offer_terms, refresh_plan
from fieldledger.sources.archives import archive_inventory

from .conftest import assert_same_as_sql

LINES = "archive string, member string, landed_date date, line_no int, line string"


def lines_of(spark, files):
    """Archive lines from (archive, member) -> text lines, the header first; all made up."""
    rows = [(a, m, dt.date(2022, 3, 1), k, line) for (a, m), text in files.items() for k, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture(scope="module")
def crop_lines(spark):
    return lines_of(spark, {
        ("adm_ytd_2021_00.zip", "2021_A00030_InsuranceOffer_YTD.txt"): ["adm_insurance_offer_id|commodity_year|commodity_code", "1|2021|0041", "1|2021|0041", " 2 |2021|x", "|2021|0081", "  "],
        ("adm_ytd_2022_00.zip", "2022_A00030_InsuranceOffer_YTD.txt"): ["Record Type Code|CommodityCode|Adm Insurance Offer Id|Commodity Year|--|Commodity Code", "A|41|1|2022|?|7"],
        ("adm_ytd_2021_00.zip", "2021_A01010_BaseRate_YTD.txt"): ["adm_insurance_offer_id|reference_rate", "1|0.5", "|0.7", "9|0.1"],
        ("adm_ytd_2021_00.zip", "2021_A00810_Price_YTD.txt"): ["adm_insurance_offer_id|projected_price|harvest_price", "1|4.5|NA", "1|4.6|5", "1|4.6|5"],
        ("adm_ytd_2021_00.zip", "2021_Layout.csv"): ["table|field", "a|b"],
        ("layouts.zip", "2021_Layout.csv"): ["table|field"],
    })


def test_offers_take_rates_and_prices_of_their_year(crop_lines):
    got = {(r.commodity_year, r.adm_insurance_offer_id, r.commodity_code, r.reference_rate, r.projected_price, r.harvest_price) for r in offer_terms(crop_lines).collect()}
    assert got == {(2021, "1", 41, 0.5, 4.5, None), (2021, "1", 41, 0.5, 4.6, 5.0), (2021, "2", None, None, None, None), (2021, None, 81, None, None, None), (2022, "1", 41, None, None, None)}


def test_inventory_counts_files_and_rows(crop_lines):
    got = {(r.dataset_code, r.year): (r.files, r.row_count, r.column_names) for r in archive_inventory(crop_lines).collect()}
    assert got["A00030", 2021] == (1, 4, ["adm_insurance_offer_id", "commodity_code", "commodity_year"])
    assert got["A00030", 2022][2] == ["adm_insurance_offer_id", "commodity_code", "commodity_code_2", "commodity_year", "record_type_code"]
    assert len(got) == 4


def test_dairy_prices_come_from_the_newest_file_that_quotes_them(spark):
    head, settled = "COMMODITY_YEAR|PRACTICE_CODE|EXPECTED_CLASS_III_PRICE|EXPECTED_CLASS_IV_PRICE", "practice_code|commodity_year|actual_class_iii_price"
    lines = lines_of(spark, {
        ("a.zip", "2021_A00833_Daily_20210105.txt"): [head, "2021|801|10|20"],
        ("b.zip", "2021_A00833_Daily_20210106.txt"): [head, "2021|801|12|NA", "2021|801|14|", "|801|1|1"],
        ("c.zip", "2021_A00833_Daily.txt"): [head, "2021|801|99|99"],
        ("d.zip", "2021_A00834_Quarterly_20210410_Qtr1.txt"): [settled, "801|2021|26", "802|2021|5"],
    })
    got = {(r.practice_code, r.milk_class): tuple(r)[3:] for r in dairy_price_gap(lines).collect()}
    assert got == {
        (801, "III"): (dt.date(2021, 1, 6), 13.0, 26.0, 1.0),
        (801, "IV"): (dt.date(2021, 1, 5), 20.0, None, None),
        (802, "III"): (None, None, 5.0, None),
    }


def test_refresh_plan(spark, crop_lines):
    entry = '{} 12:{} AM  9 <a href="./{}">x</a>\n'
    pages = [
        ("http://h/adm/2021/", entry.format("02/01/2022", "05", "2021_ADM_YTD.zip") + entry.format("01/01/2022", "05", "z_ytd.zip") + entry.format("01/01/2022", "05", "2021_Layout.zip")),
        ("http://h/adm/2022/", entry.format("03/02/2022", "05", "2022_ADM_YTD.zip")),
        ("http://h/adm/2023/", entry.format("03/02/2023", "05", "2023_ADM_YTD.zip")),
        ("http://h/adm/test_2024/", entry.format("03/02/2023", "05", "2024_ADM_YTD.zip")),
    ]
    got = {r.year: r for r in refresh_plan(spark.createDataFrame(pages, "url string, html string"), crop_lines).collect()}
    assert {y: r.action for y, r in got.items()} == {2021: "skip", 2022: "reload", 2023: "load"}
    assert got[2021].data_url == "http://h/adm/2021/2021_ADM_YTD.zip" and got[2021].updated_at == dt.datetime(2022, 2, 1, 0, 5)
    assert got[2021].layout_url == "http://h/adm/2021/2021_Layout.zip" and got[2022].layout_url is None


@pytest.mark.parametrize("job, sql", [
    (C.code_audit_report, C.CODE_AUDIT_SQL), (C.yield_losses_report, C.YIELD_LOSSES_SQL), (C.program_totals_report, C.PROGRAM_TOTALS_SQL),
])
def test_comparisons_match_sql(spark, small, duck, job, sql):
    assert_same_as_sql(job(spark, small), duck, sql)
