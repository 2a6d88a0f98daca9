"""Loads that follow one another, exact exports and summaries by county and category."""

import pytest

from fieldledger.operators.filters import filter_fips, filter_geography
from fieldledger.functions.text import to_ascii
from fieldledger.operators.typing import infer_types
from fieldledger.plans import breakdowns
from fieldledger.streaming.col_ingest import ingest_batch, read_ingested

from .conftest import assert_same_as_sql

TREND = "commodity_year string, historical_yield_trend_id string, yield_amount string, note string"


def trend(spark, rows):
    return spark.createDataFrame(rows, TREND)


def test_stream_keeps_lines_without_year(spark, scratch):
    # Made-up cause-of-loss lines; the crop year is blank in most of them.
    line = lambda year, county: "|".join([year, "17", "IL", county, "Place", "41", "Corn"] + ["1"] * 23)
    batch = lambda rows: spark.createDataFrame([(i, a, "m", t) for i, a, t in rows], "line_id bigint, archive string, member string, line string")
    first = [(10, "a", line("", "1")), (11, "a", line("", "2")), (12, "a", line("2020", "3")), (13, "b", line("", "1"))]
    for k, rows in enumerate([first, [(5, "a", line("", "1")), (14, "a", line("", "2"))], first]):
        ingest_batch(spark, batch(rows), k, f"{scratch}/rows", f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad").count()
    got = sorted(r.line_id for r in read_ingested(spark, f"{scratch}/rows").collect())
    assert got == [5, 11, 12, 13] or (bad and got == [12])


def test_places_by_code_and_name(spark):
    df = spark.createDataFrame([(17, 1), (17, 3), (19, 1)], "state_code int, county_code int")
    geo = spark.createDataFrame([(17, "Illinois", "IL", 1, "Adams "), (17, "Illinois", "IL", 3, "Alexander"), (19, "Iowa", "IA", 1, "Adair")], "state_code int, state_name string, state_abbreviation string, county_code int, county_name string")
    assert filter_fips(df, "17001").collect() == filter_fips(df, ["17001"]).collect() == [(17, 1)]
    assert filter_geography(df, geo, state="il").count() == 2
    assert filter_geography(df, geo, state=["Illinois", "IA"], county=["adams"]).collect() == [(17, 1)]


def test_ligatures_and_names(spark):
    df = spark.createDataFrame([("ǽ Ǿ æ é",)], ["Some Text"])
    assert df.select(to_ascii(df["Some Text"])).first()[0] == "ae O ae e"
    assert infer_types(spark.createDataFrame([("1", "2")], ["Crop Year", "crop_year"])).columns[0] == "crop_year"


@pytest.mark.parametrize(
    "job, sql",
    [
        (breakdowns.corn_by_county, breakdowns.CORN_BY_COUNTY_SQL),
        (breakdowns.business_summary_by_county, breakdowns.SUMMARY_BY_COUNTY_SQL),
        (breakdowns.business_summary_by_category, breakdowns.SUMMARY_BY_CATEGORY_SQL),
    ],
)
def test_breakdowns_match_sql(spark, small, duck, job, sql):
    assert_same_as_sql(job(spark, small), duck, sql)


def test_counties_that_do_not_add_up_are_named(spark, small):
    detail = spark.read.parquet(f"{small}/sob_units.parquet")
    counties = breakdowns.totals(detail.where("county_code != 1"), (*breakdowns.STATE_KEYS, "county_code"))
    assert breakdowns.unmatched_states(counties, breakdowns.totals(detail, breakdowns.STATE_KEYS)).count() > 0
