"""Audits of the business data: offers against sales, subsidies against published rates, losses, yields and releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.functions.numbers import parse_decimal, parse_int
from fieldledger.operators.yields import county_yield_history
from fieldledger.plans.actuarial import COUNTY_YIELD_HISTORY_SQL
from fieldledger.plans.losses import CAUSE_OF_LOSS_SQL, cause_of_loss_lines, parse_cause_of_loss
from fieldledger.schemas import BUSINESS_DETAIL_COLUMNS, BUSINESS_RELEASE_KEYS, POOL_KEYS
from fieldledger.sources.archives import archive_rows, named_field
from fieldledger.sources.tables import read_table

#: County code that stands for several counties.
SEVERAL_COUNTIES = 999
COUNTY, PLAN = ("state_code", "county_code"), ("commodity_year", "commodity_code", "insurance_plan_code")


def money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(20,4)")


def offer_uptake(offers: DataFrame, detail: DataFrame) -> DataFrame:
    """In how many of the counties where a plan is offered it is bought, and what is sold without an offer.

    Offers and sales are reduced to one row per plan and county before they meet.
    """
    keys = [*PLAN, *COUNTY]
    offered = offers.select(*[parse_int(F.col(c)).alias(c) for c in keys]).dropna().distinct()
    years = offered.select("commodity_year").distinct()
    offered = offered.where(F.col("county_code") != SEVERAL_COUNTIES).withColumn("offered", F.lit(True))
    sold = detail.where(F.col("county_code") != SEVERAL_COUNTIES).groupBy(*keys).agg(money(F.sum("liability_amount")).alias("liability"), F.lit(True).alias("sold"))
    both = offered.join(sold.join(F.broadcast(years), "commodity_year", "left_semi"), keys, "full")
    counted = both.groupBy(*PLAN).agg(
        F.count("offered").alias("offered_counties"),
        F.count_if(F.col("offered") & F.col("sold")).alias("sold_counties"),
        F.count_if(F.col("offered").isNull()).alias("unoffered_counties"),
        money(F.sum(F.when(F.col("offered").isNull(), F.col("liability")))).alias("unoffered_liability"),
    )
    uptake = F.try_divide("sold_counties", "offered_counties").alias("uptake")
    return counted.select(*PLAN, "offered_counties", "sold_counties", "unoffered_counties", uptake, "unoffered_liability")


def offer_uptake_report(spark: SparkSession, root: str) -> DataFrame:
    return offer_uptake(read_table(spark, root, "yield_offers"), read_table(spark, root, "sob_units"))


def subsidy_audit(detail: DataFrame, lines: DataFrame) -> DataFrame:
    """Subsidies paid on buy-up policies against the published percentage of their year, plan and coverage level."""
    level = ["commodity_year", "insurance_plan_code", "coverage_level_percent"]
    published = archive_rows(lines, ["A00070"]).select(
        *[parse_int(named_field(c)).alias(c) for c in level[:2]],
        *[parse_decimal(named_field(c), "decimal(7,6)").alias(a) for c, a in (("coverage_level_percent", "coverage_level_percent"), ("subsidy_percent", "published_percent"))],
    ).dropna().distinct()
    bought = detail.where("coverage_type_code = 'A' and total_premium_amount is not null and subsidy_amount is not null")
    paid = bought.groupBy(*level).agg(money(F.sum("total_premium_amount")).alias("total_prem"), money(F.sum("subsidy_amount")).alias("subsidy"))
    paid = paid.join(published.select("commodity_year").distinct(), "commodity_year", "left_semi")
    due = F.col("total_prem").cast("decimal(22,4)") * F.col("published_percent")
    return paid.join(published, level, "left").select(
        *level, "total_prem", "subsidy", "published_percent",
        F.try_divide(F.col("subsidy").cast("double"), F.col("total_prem").cast("double")).alias("paid_percent"),
        F.round(F.col("subsidy") - due, 4).cast("decimal(20,4)").alias("excess_subsidy"),
    )


def subsidy_audit_report(spark: SparkSession, root: str) -> DataFrame:
    return subsidy_audit(read_table(spark, root, "sob_units"), read_table(spark, root, "archive_lines"))


def county_loss_profile(detail: DataFrame, causes: DataFrame) -> DataFrame:
    """Average yearly loss cost of every insured county and crop, its spread, the worst year and the costliest cause.

    Detail and causes are each summed to a few rows per county and crop
    before they are joined.
    """
    place = ["state_code", "county_code", "commodity_code"]
    yearly = detail.groupBy(*place, "commodity_year").agg(money(F.sum("liability_amount")).alias("liabilities"), money(F.sum("indemnity_amount")).alias("indemnity"))
    cost = (F.col("indemnity").cast("double") / F.col("liabilities").cast("double")).alias("cost")
    profile = yearly.where("liabilities > 0").select(*place, "commodity_year", cost).groupBy(*place).agg(
        F.count("*").cast("int").alias("years"),
        F.round(F.avg("cost"), 6).alias("mean_loss_cost"),
        F.round(F.stddev_samp("cost"), 6).alias("sd_loss_cost"),
        F.max(F.struct("cost", "commodity_year"))["commodity_year"].alias("worst_year"),
    )
    summed = causes.where("col_code is not null").groupBy(*place, "col_code").agg(money(F.sum("indem_amount")).alias("paid")).where("paid > 0")
    main = summed.groupBy(*place).agg(F.max(F.struct("paid", (-F.col("col_code")).alias("code"))).alias("main"))
    return profile.join(main, place, "left").select(*profile.columns, (-F.col("main.code")).alias("main_cause_code"), F.col("main.paid").alias("main_cause_indemnity"))


def county_loss_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return county_loss_profile(read_table(spark, root, "sob_units"), parse_cause_of_loss(cause_of_loss_lines(spark, root)))


def yield_outlook(history: DataFrame) -> DataFrame:
    """Straight yield trend of every pool with two yields or more, and its value in the year after the last."""
    year, amount = F.col("commodity_year").cast("double"), F.col("yield_amount")
    fitted = history.where("yield_amount is not null").groupBy(*POOL_KEYS).agg(
        F.count("*").cast("int").alias("years"), F.max("commodity_year").alias("last_year"),
        F.regr_slope(amount, year).alias("gain"), F.avg(year).alias("middle"), F.avg(amount).alias("mean"),
    )
    expected = F.col("mean") + F.col("gain") * (F.col("last_year") + 1 - F.col("middle"))
    return fitted.where("years > 1").select(*POOL_KEYS, "years", "last_year", F.round("gain", 6).alias("yearly_gain"), expected.alias("expected_yield"))


def yield_outlook_report(spark: SparkSession, root: str) -> DataFrame:
    return yield_outlook(county_yield_history(read_table(spark, root, "yield_offers"), read_table(spark, root, "yield_trends")))


def release_revisions(detail: DataFrame) -> DataFrame:
    """What every release changed: new, revised and unchanged entries, and the money added or withdrawn.

    An entry is a set of dimension values; its rows in one release are few,
    so their set is compared as a whole with that of the release before.
    """
    keys = list(BUSINESS_RELEASE_KEYS)
    content = [c for c in detail.columns if c not in (*keys, "source_file", "file_date")]
    releases = detail.distinct().groupBy(*keys, "file_date").agg(
        F.array_sort(F.collect_set(F.struct(*content))).alias("rows"),
        *[money(F.sum(f"{m}_amount")).alias(m) for m in ("liability", "indemnity")],
    )
    order = Window.partitionBy(*keys).orderBy("file_date")
    compared = releases.select(
        "file_date", "commodity_year",
        (F.row_number().over(order) == 1).alias("new"), F.col("rows").eqNullSafe(F.lag("rows").over(order)).alias("same"),
        *[(F.col(m) - F.coalesce(F.lag(m).over(order), F.lit(0))).alias(m) for m in ("liability", "indemnity")],
    )
    return compared.groupBy("file_date", "commodity_year").agg(
        F.count_if("new").alias("new_keys"),
        F.count_if(~F.col("new") & ~F.col("same")).alias("revised_keys"),
        F.count_if(~F.col("new") & F.col("same")).alias("unchanged_keys"),
        *[money(F.sum(m)).alias(f"{m}_change") for m in ("liability", "indemnity")],
    )


def release_revisions_report(spark: SparkSession, root: str) -> DataFrame:
    return release_revisions(read_table(spark, root, "sob_units"))


# Reference SQL (DuckDB) for the audits.
_OFFERED_SQL = "SELECT DISTINCT " + ", ".join(f"TRY_CAST(trim({c}) AS INTEGER) AS {c}" for c in (*PLAN, *COUNTY)) + " FROM yield_offers"
OFFER_UPTAKE_SQL = f"""
WITH o AS ({_OFFERED_SQL}), b AS (
  SELECT commodity_year, commodity_code, insurance_plan_code, state_code, county_code, coalesce(sum(liability_amount), 0) AS liability
  FROM sob_units WHERE county_code <> 999 AND commodity_year IN (SELECT commodity_year FROM o) GROUP BY ALL
), p AS (
  SELECT *, o.county_code IS NOT NULL AS offered, b.county_code IS NOT NULL AS sold
  FROM (SELECT * FROM o WHERE county_code <> 999) o FULL JOIN b USING (commodity_year, commodity_code, insurance_plan_code, state_code, county_code)
)
SELECT commodity_year, commodity_code, insurance_plan_code, count_if(offered)::BIGINT AS offered_counties, count_if(offered AND sold)::BIGINT AS sold_counties,
  count_if(NOT offered)::BIGINT AS unoffered_counties, CASE WHEN count_if(offered) > 0 THEN count_if(offered AND sold) / count_if(offered) END AS uptake,
  coalesce(sum(liability) FILTER (WHERE NOT offered), 0) AS unoffered_liability
FROM p GROUP BY ALL
"""

YIELD_OUTLOOK_SQL = f"""
SELECT state_code, county_code, commodity_code, type_code, practice_code, count(*)::INTEGER AS years, max(commodity_year) AS last_year,
  round(regr_slope(yield_amount, commodity_year), 6) AS yearly_gain,
  avg(yield_amount) + regr_slope(yield_amount, commodity_year) * (max(commodity_year) + 1 - avg(commodity_year)) AS expected_yield
FROM ({COUNTY_YIELD_HISTORY_SQL}) WHERE yield_amount IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

COUNTY_LOSS_PROFILE_SQL = f"""
WITH y AS (
  SELECT state_code, county_code, commodity_code, commodity_year, coalesce(sum(indemnity_amount), 0)::DOUBLE / sum(liability_amount)::DOUBLE AS cost
  FROM sob_units GROUP BY ALL HAVING sum(liability_amount) > 0
), c AS (
  SELECT state_code, county_code, commodity_code, col_code, sum(indem_amount) AS paid
  FROM ({CAUSE_OF_LOSS_SQL}) WHERE col_code IS NOT NULL GROUP BY state_code, county_code, commodity_code, col_code HAVING sum(indem_amount) > 0
  QUALIFY row_number() OVER (PARTITION BY state_code, county_code, commodity_code ORDER BY paid DESC, col_code) = 1
)
SELECT y.state_code, y.county_code, y.commodity_code, count(*)::INTEGER AS years, round(avg(cost), 6) AS mean_loss_cost, round(stddev_samp(cost), 6) AS sd_loss_cost,
  arg_max(commodity_year, (cost, commodity_year)) AS worst_year, any_value(c.col_code) AS main_cause_code, any_value(c.paid) AS main_cause_indemnity
FROM y LEFT JOIN c USING (state_code, county_code, commodity_code) GROUP BY ALL
"""

SUBSIDY_AUDIT_SQL = """
WITH f AS (
  SELECT archive, member, list_transform(string_split(line, '|'), lambda x: lower(replace(trim(x), ' ', '_'))) AS h
  FROM archive_lines WHERE line_no = 1 AND member LIKE '%A00070%.txt'
), v AS (SELECT h, list_transform(string_split(line, '|'), lambda x: trim(x)) AS v FROM archive_lines JOIN f USING (archive, member) WHERE line_no > 1),
t AS (
  SELECT DISTINCT TRY_CAST(v[list_position(h, 'commodity_year')] AS INTEGER) AS commodity_year, TRY_CAST(v[list_position(h, 'insurance_plan_code')] AS INTEGER) AS insurance_plan_code,
    TRY_CAST(v[list_position(h, 'coverage_level_percent')] AS DECIMAL(7,6)) AS coverage_level_percent, TRY_CAST(v[list_position(h, 'subsidy_percent')] AS DECIMAL(7,6)) AS published_percent
  FROM v
), p AS (SELECT * FROM t WHERE commodity_year + insurance_plan_code + coverage_level_percent + published_percent IS NOT NULL)
SELECT b.*, p.published_percent, CASE WHEN total_prem <> 0 THEN subsidy::DOUBLE / total_prem::DOUBLE END AS paid_percent,
  round(subsidy - total_prem * p.published_percent, 4) AS excess_subsidy
FROM (
  SELECT commodity_year, insurance_plan_code, coverage_level_percent, sum(total_premium_amount)::DECIMAL(20,4) AS total_prem, sum(subsidy_amount)::DECIMAL(20,4) AS subsidy
  FROM sob_units WHERE coverage_type_code = 'A' AND total_premium_amount IS NOT NULL AND subsidy_amount IS NOT NULL GROUP BY ALL
) b LEFT JOIN p USING (commodity_year, insurance_plan_code, coverage_level_percent)
WHERE commodity_year IN (SELECT commodity_year FROM p)
"""

_KEYS_SQL = ", ".join(BUSINESS_RELEASE_KEYS)
_CONTENT_SQL = ", ".join(c for c in BUSINESS_DETAIL_COLUMNS if c not in BUSINESS_RELEASE_KEYS)
RELEASE_REVISIONS_SQL = f"""
WITH r AS (
  SELECT {_KEYS_SQL}, file_date, list_sort(list(DISTINCT row({_CONTENT_SQL}))) AS entries,
    coalesce(sum(liability_amount), 0) AS liability, coalesce(sum(indemnity_amount), 0) AS indemnity
  FROM (SELECT DISTINCT * FROM sob_units) GROUP BY {_KEYS_SQL}, file_date
), c AS (
  SELECT file_date, commodity_year, row_number() OVER w = 1 AS fresh, entries IS NOT DISTINCT FROM lag(entries) OVER w AS same,
    liability - coalesce(lag(liability) OVER w, 0) AS liability, indemnity - coalesce(lag(indemnity) OVER w, 0) AS indemnity
  FROM r WINDOW w AS (PARTITION BY {_KEYS_SQL} ORDER BY file_date)
)
SELECT file_date, commodity_year, count_if(fresh)::BIGINT AS new_keys, count_if(NOT fresh AND NOT same)::BIGINT AS revised_keys, count_if(NOT fresh AND same)::BIGINT AS unchanged_keys,
  sum(liability) AS liability_change, sum(indemnity) AS indemnity_change
FROM c GROUP BY ALL
"""
