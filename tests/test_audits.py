"""Audits against SQL, and the laws between them and other jobs."""

import pytest
from pyspark.sql import functions as F

from fieldledger.plans import audits as A
from fieldledger.plans.business import merge_releases

from .conftest import assert_same_as_sql


@pytest.mark.parametrize("job, sql", [
    (A.offer_uptake_report, A.OFFER_UPTAKE_SQL),
    (A.subsidy_audit_report, A.SUBSIDY_AUDIT_SQL),
    (A.county_loss_profile_report, A.COUNTY_LOSS_PROFILE_SQL),
    (A.yield_outlook_report, A.YIELD_OUTLOOK_SQL),
    (A.release_revisions_report, A.RELEASE_REVISIONS_SQL),
])
def test_audits_match_sql(spark, small, duck, job, sql):
    assert_same_as_sql(job(spark, small), duck, sql)


def test_changes_of_all_releases_add_up_to_the_merged_table(spark, small):
    detail = spark.read.parquet(f"{small}/sob_units.parquet")
    changes = A.release_revisions(detail).agg(F.sum("liability_change"), F.sum("indemnity_change")).first()
    assert tuple(changes) == tuple(merge_releases(detail).agg(F.sum("liability_amount"), F.sum("indemnity_amount")).first())


def test_trend_of_a_straight_line(spark):
    pool = [(17, 1, 41, 1, 2, y, 100.0 + 2 * (y - 2000)) for y in (2001, 2003, 2010)] + [(17, 1, 41, 1, 3, 2001, 5.0)]
    history = spark.createDataFrame(pool, "state_code int, county_code int, commodity_code int, type_code int, practice_code int, commodity_year int, yield_amount double")
    got = A.yield_outlook(history).collect()
    assert [(r.practice_code, r.years, r.last_year, r.yearly_gain) for r in got] == [(2, 3, 2010, 2.0)] and abs(got[0].expected_yield - 122) < 1e-9
