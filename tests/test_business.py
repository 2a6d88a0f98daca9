import warnings
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldledger.functions.numbers import ratio
from fieldledger.operators import aggregates as agg
from fieldledger.operators.filters import filter_business, filter_fips, filter_segment
from fieldledger.plans import business
from tests.conftest import assert_same_as_sql

SQL_QUERIES = [
    ("business_summary_report", business.BUSINESS_SUMMARY_SQL),
    ("business_rollup_report", business.BUSINESS_ROLLUP_SQL),
    ("indemnity_by_year_report", business.INDEMNITY_BY_YEAR_SQL),
    ("filter_business_example", business.FILTER_BUSINESS_SQL),
    ("filter_geography_example", business.FILTER_GEOGRAPHY_SQL),
    ("filter_segment_example", business.FILTER_SEGMENT_SQL),
    ("code_dimension_report", business.CODE_DIMENSION_SQL),
    ("validate_crop_names", business.VALIDATE_CODES_SQL),
    ("add_fips_report", business.ADD_FIPS_SQL),
    ("top_loss_counties_report", business.TOP_LOSS_COUNTIES_SQL),
    ("county_reach_report", business.COUNTY_REACH_SQL),
    ("subsidy_by_coverage_report", business.SUBSIDY_BY_COVERAGE_SQL),
    ("merge_releases_report", business.MERGE_RELEASES_SQL),
    ("resolve_crops_example", business.RESOLVE_CROPS_SQL),
    ("resolve_plans_example", business.RESOLVE_PLANS_SQL),
    ("export_summary", business.BUSINESS_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_QUERIES, ids=[j for j, _ in SQL_QUERIES])
def test_business_jobs_match_sql(spark, small, duck, job, sql):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert_same_as_sql(getattr(business, job)(spark, small), duck, sql)


def test_rollup_levels_add_up(spark, small):
    r = business.business_rollup_report(spark, small)
    county = r.filter(F.col("level") == "county").groupBy("commodity_year", "state_code").agg(F.sum("liabilities").alias("c"))
    state = r.filter(F.col("level") == "state").select("commodity_year", "state_code", F.col("liabilities").alias("s"))
    assert county.join(state, ["commodity_year", "state_code"]).filter(F.col("c") != F.col("s")).count() == 0
    st = r.filter(F.col("level") == "state").groupBy("commodity_year").agg(F.sum("liabilities").alias("s"))
    nat = r.filter(F.col("level") == "national").select("commodity_year", F.col("liabilities").alias("n"))
    assert st.join(nat, "commodity_year").filter(F.col("s") != F.col("n")).count() == 0


def test_ratio_rounds_half_up_and_zero_denominator(spark):
    df = spark.createDataFrame(
        [(Decimal("1.25"), Decimal("10")), (Decimal("86032"), Decimal("1147099")), (Decimal("5"), Decimal("0")), (Decimal("5"), None)],
        "n decimal(20,4), d decimal(20,4)",
    )
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [0.13, 0.07, 0.0, 0.0]


def _detail(spark):
    # Made-up detail rows for the filter tests, including a null coverage level.
    rows = [
        (2020, 17, 1, 41, 2, "A", Decimal("0.700000")),
        (2020, 19, 1, 81, 1, " c ", Decimal("0.750000")),
        (2020, 1, 903, 41, 2, "C", Decimal("0.800000")),
        (2020, 17, 903, 41, 2, None, None),
        (2020, 17, 1, 41, 2, "A", Decimal("0.700000")),
    ]
    return spark.createDataFrame(
        rows,
        "commodity_year int, state_code int, county_code int, commodity_code int, insurance_plan_code int, "
        "coverage_type_code string, coverage_level_percent decimal(7,6)",
    )


def test_filter_business_is_and_of_lists(spark):
    df = _detail(spark)
    assert filter_business(df).count() == 5
    kept = filter_business(df, crops=[41], coverage_levels=["0.7", "0.8"])
    assert kept.count() == 3
    assert filter_business(df, crops=[41], coverage_levels=["0.7", "0.8"], states=[17]).count() == 2
    assert filter_business(df, coverage_levels=[0.7]).filter(F.col("coverage_level_percent").isNull()).count() == 0


def test_filter_fips_matches_pairs_only(spark):
    df = _detail(spark)
    got = sorted((r[0], r[1]) for r in filter_fips(df, ["1903", " 19001 ", "190011", "17"]).select("state_code", "county_code").collect())
    assert got == [(1, 903), (19, 1)]


def test_filter_segment_trims_and_uppercases(spark):
    df = _detail(spark)
    assert filter_segment(df, "RCAT").count() == 2
    assert filter_segment(df, "RBUP").count() == 2
    with pytest.raises(ValueError):
        filter_segment(df, comm_cat="L")


def _crops(spark):
    # Made-up crop code rows; one name gains a trailing blank in a later year.
    return spark.createDataFrame(
        [(2020, 41, "Corn", "CORN", "Y"), (2021, 41, "Corn ", "CORN", "Y"), (2020, 81, "Soybeans", "SOYBEANS", "Y")],
        "commodity_year int, commodity_code int, commodity_name string, commodity_abbreviation string, annual_planting_code string",
    )


def test_business_detail_errors(spark, small):
    sob = spark.read.parquet(f"{small}/sob_units.parquet")
    codes = spark.read.parquet(f"{small}/commodity_codes.parquet")
    plans = spark.read.parquet(f"{small}/plan_codes.parquet")
    with pytest.raises(ValueError):
        business.business_detail(sob, codes, plans, years=[1900])
    with pytest.raises(ValueError):
        business.business_detail(sob, codes, plans, years=[2020], crop="not a crop")
    df = business.business_detail(sob, codes, plans, years=range(2015, 2025), crop="corn", plan="RP")
    assert df.columns[0] == "commodity_year" and "source_file" not in df.columns
    assert df.filter(F.col("county_name") != F.trim(F.col("county_name"))).count() == 0


def test_merge_releases_one_at_a_time_equals_all(spark, small, scratch):
    sob = spark.read.parquet(f"{small}/sob_units.parquet")
    all_at_once = business.merge_releases(sob)
    dates = sorted(r[0] for r in sob.select("file_date").distinct().collect())
    path = f"{scratch}/current"
    for d in dates[:3]:
        business.merge_release_into(spark, path, sob.filter(F.col("file_date") == d))
    business.merge_release_into(spark, path, sob.filter(F.col("file_date") > dates[2]))
    cols = all_at_once.columns
    stored = spark.read.parquet(path).select(*cols)
    assert stored.exceptAll(all_at_once).count() == 0 and all_at_once.exceptAll(stored).count() == 0
    before = stored.count()
    business.merge_release_into(spark, path, sob.filter(F.col("file_date") == dates[-1]))
    assert spark.read.parquet(path).count() == before


def test_summary_filters_become_keys(spark, small):
    df = spark.read.parquet(f"{small}/sob_units.parquet")
    out = agg.business_summary(df, crop=[41], county=[1], state=[17])
    assert {"commodity_code", "state_code", "county_code"} <= set(out.columns)
    assert out.filter(F.col("commodity_code") != 41).count() == 0
