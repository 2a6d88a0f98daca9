import datetime as dt
import warnings

import pytest
from pyspark.sql import functions as F

from fieldledger.operators import yields as Y
from fieldledger.operators.filters import clean_state_rows, drop_empty
from fieldledger.operators.typing import apply_levels, category_levels, infer_types, normalize_keys
from fieldledger.plans import actuarial
from tests.conftest import assert_same_as_sql

OFFER_COLS = "record_type_code string, commodity_year string, state_code string, county_code string, commodity_code string, insurance_plan_code string, type_code string, practice_code string, historical_yield_trend_id string"
TREND_COLS = "record_type_code string, reinsurance_year string, commodity_year string, historical_yield_trend_id string, yield_year string, yield_amount string, trended_yield_amount string, detrended_yield_amount string"


def _offers(spark):
    # Made-up offers: one pool under two plans (counts once), padded codes,
    # an empty trend id, and a second release of the same pool.
    rows = [
        ("A00030", "2020", "17", "001", "0041", "01", "016", "003", "000000000001"),
        ("A00030", "2020", "17", "1", "41", "02", "16", "3", "000000000001"),
        ("A00030", "2020", "17", "001", "0041", "02", "016", "003", ""),
        ("A00030", "2021", "17", "001", "0041", "01", "016", "003", "000000000001"),
    ]
    return spark.createDataFrame(rows, OFFER_COLS)


def _trends(spark):
    rows = [
        ("A01115", "2020", "2020", "000000000001", "2018", "100", "110", "90"),
        ("A01115", "2020", "2020", "000000000001", "2019", "", "", ""),
        ("A01115", "2021", "2021", "000000000001", "2018", "200", "210", "190"),
        ("A01115", "2021", "2021", "000000000001", "2019", "300", "", "290"),
        ("A01115", "2021", "2021", "000000000001", "2019", "301", "", "291"),
    ]
    return spark.createDataFrame(rows, TREND_COLS)


def test_newest_release_wins(spark):
    got = {r["commodity_year"]: (r["yield_amount"], r["trended_yield_amount"]) for r in Y.county_yield_history(_offers(spark), _trends(spark)).collect()}
    assert got == {2018: (200.0, 210.0), 2019: (300.5, None)}


def test_offers_repeated_under_plans_count_once(spark):
    j = Y.join_offer_trends(_offers(spark), _trends(spark))
    assert j.filter(F.col("commodity_year") == 2020).count() == 2


@pytest.mark.parametrize(
    "job,sql",
    [
        ("join_offer_trends_report", actuarial.JOIN_OFFER_TRENDS_SQL),
        ("pool_yield_means_report", actuarial.POOL_YIELD_MEANS_SQL),
        ("min_age_rows_report", actuarial.MIN_AGE_ROWS_SQL),
        ("reconcile_yields_report", actuarial.COUNTY_YIELD_HISTORY_SQL),
        ("county_yield_history_report", actuarial.COUNTY_YIELD_HISTORY_SQL),
        ("normalize_keys_report", actuarial.NORMALIZE_KEYS_SQL),
    ],
)
def test_yield_jobs_match_sql(spark, small, duck, job, sql):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert_same_as_sql(getattr(actuarial, job)(spark, small), duck, sql)


def test_infer_types(spark):
    # Made-up text columns covering each guessed type.
    df = spark.createDataFrame(
        [("1", "1.5", "007", "2020-01-02", "NA", "x"), ("-20", "2", "8", "2020-02-03", "", "1")],
        "i string, d string, padded string, dt string, empty string, t string",
    )
    out = infer_types(df, overrides={"t": "string"})
    assert dict(out.dtypes) == {"i": "int", "d": "double", "padded": "string", "dt": "date", "empty": "string", "t": "string"}
    assert [r[0] for r in out.select("i").collect()] == [1, -20]


def test_clean_actuarial_parses_compact_dates(spark):
    # Made-up actuarial rows: compact and slashed release dates, a bad date,
    # a padded code and a non-ASCII name.
    df = spark.createDataFrame(
        [("A00420", "017", "20240115", "2024/02/01", "Côte"), ("A00420", "019", "20241301", "", "Ærø")],
        "record_type_code string, state_code string, released_date string, deleted_date string, name string",
    )
    out = actuarial.clean_actuarial(df)
    assert dict(out.dtypes)["released_date"] == "date" and dict(out.dtypes)["deleted_date"] == "date"
    rows = [tuple(r) for r in out.orderBy("state_code").collect()]
    assert rows == [
        ("A00420", 17, dt.date(2024, 1, 15), dt.date(2024, 2, 1), "Cote"),
        ("A00420", 19, None, None, "AEro"),
    ]


def test_normalize_keys(spark):
    out = normalize_keys(_offers(spark))
    r = out.collect()[0]
    assert r["county_code"] == 1 and r["commodity_code"] == 41 and r["historical_yield_trend_id"] == "000000000001"


def test_category_levels_match_brute_force(spark):
    # Made-up codes spread over many partitions so the ranking crosses slices.
    vals = [f"v{i % 37:03d}" for i in range(2000)] + [" v000 ", ""]
    df = spark.createDataFrame([(v, "x") for v in vals], "code_text string, other string").repartition(7)
    lv = category_levels(df, "t")
    got = [(r["level_no"], r["level"]) for r in lv.filter(F.col("column_name") == "code_text").orderBy("level_no").collect()]
    want = list(enumerate(sorted({v.strip() for v in vals if v.strip()}), start=1))
    assert got == want
    held = apply_levels(spark.createDataFrame([(" v001 ",), ("zzz",)], "code_text string"), lv)
    assert [r[0] for r in held.collect()] == ["v001", None]


def _cells(spark):
    # A made-up state report grid: title, As-of, header, data with blanks and
    # an unnamed total row, footnote.
    rows = [
        ("r/sra_state_2020.xlsx", 2020, 1, 1, "State Fund Summary"),
        ("r/sra_state_2020.xlsx", 2020, 2, 1, "As of 2/9/2021"),
        ("r/sra_state_2020.xlsx", 2020, 4, 1, "State"),
        ("r/sra_state_2020.xlsx", 2020, 4, 2, "Fund"),
        ("r/sra_state_2020.xlsx", 2020, 4, 4, "Gross Liability"),
        ("r/sra_state_2020.xlsx", 2020, 5, 1, " Iowa "),
        ("r/sra_state_2020.xlsx", 2020, 5, 2, "A"),
        ("r/sra_state_2020.xlsx", 2020, 5, 4, "1,234"),
        ("r/sra_state_2020.xlsx", 2020, 6, 1, "All Other *"),
        ("r/sra_state_2020.xlsx", 2020, 6, 2, "CD"),
        ("r/sra_state_2020.xlsx", 2020, 6, 4, ""),
        ("r/sra_state_2020.xlsx", 2020, 7, 2, "Total"),
        ("r/sra_state_2020.xlsx", 2020, 7, 4, "-5"),
        ("r/sra_state_2020.xlsx", 2020, 8, 1, "Footnote"),
        ("r/sra_state_2020.xlsx", 2020, 9, 1, "Figures are made up."),
    ]
    return spark.createDataFrame(rows, "path string, reinsurance_year int, row_idx int, col_idx int, value string")


def test_clean_state_rows_is_idempotent(spark):
    df = spark.createDataFrame(
        [("All Other *", 1.0), ("All Other States", 2.0), (" Ohio ", None), (None, 3.0), ("Footnote x", 4.0)], "state string, dollars double"
    )
    once = clean_state_rows(df)
    assert sorted((r[0] or "", r[1]) for r in once.collect()) == [("", 3.0), ("All Other States", 1.0), ("All Other States", 2.0)]
    assert clean_state_rows(once).exceptAll(once).count() == 0


def test_drop_empty(spark):
    df = spark.createDataFrame([("a", None, None), (None, None, None), ("", None, "x")], "c1 string, c2 string, c3 string")
    out = drop_empty(df)
    assert out.columns == ["c1", "c3"] and out.count() == 2


def test_distributed_ranking_matches_brute_force(spark):
    from fieldledger.operators.typing import _ordinal_levels

    # Made-up (group, value) pairs spread over several range partitions.
    pairs = [(f"g{i % 3}", f"{(i * 7919) % 1000:04d}") for i in range(3000)]
    df = spark.createDataFrame(pairs, "g string, v string").distinct()
    got = {(r[0], r[1]): r[2] for r in _ordinal_levels(df, "g", "v", "n", partitions=5).collect()}
    want = {}
    for g in {p[0] for p in pairs}:
        for i, v in enumerate(sorted({p[1] for p in pairs if p[0] == g}), start=1):
            want[(g, v)] = i
    assert got == want
