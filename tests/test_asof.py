"""As-of joins against plain Python, and the jobs built on them against SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fieldledger.operators.aggregates import business_summary
from fieldledger.operators.asof import as_of_join
from fieldledger.operators.yields import join_offer_trends
from fieldledger.plans import livestock

from .conftest import assert_same_as_sql, bag


def test_as_of_join_equals_a_search_per_row(spark):
    deal = random.Random(5)
    keys = ["a", "b", None]
    left = [(k, deal.choice(keys), deal.choice([None, *range(20)])) for k in range(300)] + [(7, "a", 3)] * 200
    right = [(deal.choice(keys), deal.choice([None, *range(20)]), deal.choice([None, 1.0, 2.0])) for _ in range(60)]

    def latest(key, at):
        if key is None or at is None:
            return None, None
        known = [(t, v) for k, t, v in right if k == key and t is not None and t <= at]
        return max(known, key=lambda x: (x[0], x[1] is not None, x[1] or 0), default=(None, None))

    got = as_of_join(spark.createDataFrame(left, "id int, key string, at int"), spark.createDataFrame(right, "key string, since int, value double"), ["key"], "at", "since", ["value"])
    assert got.columns == ["id", "key", "at", "since", "value"]
    assert bag(got.collect()) == bag([(*r, *latest(r[1], r[2])) for r in left])


@pytest.mark.parametrize("job, sql", [
    (livestock.sale_quotes_report, livestock.SALE_QUOTES_SQL), (livestock.values_at_month_ends_report, livestock.VALUES_AT_MONTH_ENDS_SQL),
])
def test_quotes_match_sql(spark, small, duck, job, sql):
    assert_same_as_sql(job(spark, small), duck, sql)


def test_summary_of_standard_crops_or_livestock(spark, small):
    detail, groups = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("sob_units", "commodity_groups"))
    livestock_codes = {r.commodity_code for r in groups.where("commodity_category = 'L'").collect()}
    for category in "SL":
        kept = {r.commodity_code for r in business_summary(detail, ["crop"], comm_cat=category, groups=groups).collect()}
        assert all((c in livestock_codes) == (category == "L") for c in kept)
        assert kept == {r.commodity_code for r in business_summary(detail, ["crop"], comm_cat=category).collect()}
    assert business_summary(detail, ["crop"], comm_cat="S").count() > 0


def test_trend_ids_are_compared_as_written(spark):
    offers = spark.createDataFrame([("2020", "17", "1", "41", "1", "2", i) for i in ("001", " 001", "")], "commodity_year string, state_code string, county_code string, commodity_code string, type_code string, practice_code string, historical_yield_trend_id string")
    trends = spark.createDataFrame([("2020", "001", "2019", "5"), ("2020", "", "2019", "6")], "commodity_year string, historical_yield_trend_id string, yield_year string, yield_amount string")
    assert [r.historical_yield_trend_id for r in join_offer_trends(offers, trends.withColumns({c: F.lit("1") for c in ("trended_yield_amount", "detrended_yield_amount")})).collect()] == ["001"]
