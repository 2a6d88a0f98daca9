"""Business summaries broken down by county and by commodity category."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.numbers import ratio
from fieldledger.functions.text import trim_edges
from fieldledger.operators.aggregates import zero_pad
from fieldledger.operators.filters import filter_business
from fieldledger.operators.lookups import resolve_crops
from fieldledger.sources.tables import read_table

MONEY = {"liabilities": "liability_amount", "total_prem": "total_premium_amount", "subsidy": "subsidy_amount", "indemnity": "indemnity_amount"}
ACRES = "companion_endorsed_acres"
STATE_KEYS = ("commodity_year", "commodity_code", "commodity_name", "state_code", "state_abbreviation", "insurance_plan_code", "reporting_level_type")


def totals(df: DataFrame, keys: Sequence[str], *more: F.Column) -> DataFrame:
    """Quantity, endorsed acres and money summed per key; nulls are skipped."""
    return df.groupBy(*keys).agg(
        *more,
        F.sum("net_reporting_level_amount").alias("quantity"),
        F.sum("endorsed_commodity_reporting_level_amount").alias(ACRES),
        *[F.sum(source).cast("decimal(20,4)").alias(name) for name, source in MONEY.items()],
    )


def county_name() -> F.Column:
    return F.max(trim_edges(F.col("county_name"))).alias("county_name")


def renamed() -> dict[str, F.Column]:
    """Output columns that aren't taken over as they are."""
    return {
        "state_code": zero_pad(F.col("state_code"), 2),
        "county_code": zero_pad(F.col("county_code"), 3),
        "state_abbrv": F.col("state_abbreviation"),
        "quantity_type": F.col("reporting_level_type"),
        "loss_ratio": ratio(F.col("indemnity"), F.col("total_prem")),
        "earn_prem_rate": ratio(F.col("total_prem"), F.col("liabilities")),
    }


def presented(df: DataFrame, columns: str) -> DataFrame:
    return df.select(*[renamed().get(c, F.col(c)).alias(c) for c in columns.split()])


def crop_by_county(detail: DataFrame, codes: DataFrame, crop: str, year: int) -> DataFrame:
    """One crop's quantity, money and loss ratio by county in one year; an unknown crop is an error."""
    crops = resolve_crops(codes, crop, years=[year], on_miss="error").select("commodity_code").distinct().collect()
    rows = filter_business(detail.filter(F.col("commodity_year") == year), crops=[r[0] for r in crops])
    keys = ("commodity_year", "commodity_code", "state_code", "state_abbreviation", "county_code", "reporting_level_type")
    return presented(
        totals(rows, keys, county_name()),
        "commodity_year commodity_code state_code state_abbrv county_code county_name quantity_type quantity liabilities total_prem subsidy indemnity loss_ratio",
    )


def unmatched_states(counties: DataFrame, states: DataFrame) -> DataFrame:
    """State rows whose measures aren't the sum of their county rows, or that have none."""
    measures = ["quantity", ACRES, *MONEY]
    summed = counties.groupBy(*STATE_KEYS).agg(*[F.sum(m).alias(f"_{m}") for m in measures], F.lit(True).alias("_found"))
    same = F.coalesce(F.col("_found"), F.lit(False))
    for m in measures:
        a, b = F.col(m).cast("double"), F.col(f"_{m}").cast("double")
        close = F.abs(a - b) <= F.greatest(F.lit(1e-3), F.abs(a) * 1e-9)
        same &= F.coalesce(close, a.isNull() & b.isNull())
    other = summed.toDF(*[f"_k_{c}" if c in STATE_KEYS else c for c in summed.columns])
    return states.join(other, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in STATE_KEYS], "left").filter(~same).select(*STATE_KEYS)


def summary_by_county(detail: DataFrame) -> DataFrame:
    """The business summary by county; raises if counties don't add up to separately computed state rows."""
    counties = totals(detail, (*STATE_KEYS, "county_code"), county_name())
    wrong = unmatched_states(counties, totals(detail, STATE_KEYS)).limit(10).collect()
    if wrong:
        raise ValueError(f"county rows don't add up to these state rows: {[tuple(r) for r in wrong]}")
    return presented(
        counties,
        "commodity_year commodity_code commodity_name state_code state_abbrv county_code county_name insurance_plan_code quantity_type "
        "quantity companion_endorsed_acres liabilities total_prem subsidy indemnity loss_ratio earn_prem_rate",
    )


def summary_by_category(detail: DataFrame, groups: DataFrame, categories: Iterable[str] = ("S", "L")) -> DataFrame:
    """National totals per year for standard commodities (S), livestock (L) and all together (B).

    The detail is summed per commodity once; categories are attached to that
    small result.
    """
    by_crop = totals(detail, ("commodity_year", "commodity_code", "reporting_level_type"))
    listed = groups.filter(F.col("commodity_category").isin(list(categories))).select("commodity_code", "commodity_category")
    both = by_crop.join(listed, "commodity_code", "left").withColumn("comm_cat", F.explode(F.array_compact(F.array(F.lit("B"), "commodity_category"))))
    summed = both.groupBy("commodity_year", "comm_cat", "reporting_level_type").agg(F.sum("quantity").alias("quantity"), *[F.sum(m).cast("decimal(20,4)").alias(m) for m in MONEY])
    return presented(summed, "commodity_year comm_cat quantity_type quantity liabilities total_prem subsidy indemnity loss_ratio")


def corn_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Corn in 2022 by county."""
    return crop_by_county(read_table(spark, root, "sob_units"), read_table(spark, root, "commodity_codes"), "corn", 2022)


def business_summary_by_county(spark: SparkSession, root: str) -> DataFrame:
    return summary_by_county(read_table(spark, root, "sob_units"))


def business_summary_by_category(spark: SparkSession, root: str) -> DataFrame:
    return summary_by_category(read_table(spark, root, "sob_units"), read_table(spark, root, "commodity_groups"))


_MEASURES_SQL = """
  sum(net_reporting_level_amount) AS quantity,{acres}
  CAST(sum(liability_amount) AS DECIMAL(20,4)) AS liabilities, CAST(sum(total_premium_amount) AS DECIMAL(20,4)) AS total_prem,
  CAST(sum(subsidy_amount) AS DECIMAL(20,4)) AS subsidy, CAST(sum(indemnity_amount) AS DECIMAL(20,4)) AS indemnity,
  CASE WHEN coalesce(sum(total_premium_amount), 0) = 0 THEN 0.0
       ELSE round(sum(indemnity_amount)::DOUBLE / sum(total_premium_amount)::DOUBLE, 2) END AS loss_ratio"""

# Reference SQL for corn in 2022 by county.
CORN_BY_COUNTY_SQL = f"""
SELECT commodity_year, commodity_code, printf('%02d', state_code) AS state_code, state_abbreviation AS state_abbrv,
  printf('%03d', county_code) AS county_code, max(trim(county_name)) AS county_name, reporting_level_type AS quantity_type,
  {_MEASURES_SQL.format(acres="")}
FROM sob_units WHERE commodity_year = 2022 AND commodity_code IN
  (SELECT commodity_code FROM commodity_codes WHERE commodity_year = 2022 AND lower(trim(commodity_name)) = 'corn')
GROUP BY commodity_year, commodity_code, sob_units.state_code, state_abbreviation, sob_units.county_code, reporting_level_type
"""

# Reference SQL for the business summary by county.
SUMMARY_BY_COUNTY_SQL = f"""
SELECT commodity_year, commodity_code, commodity_name, printf('%02d', state_code) AS state_code, state_abbreviation AS state_abbrv,
  printf('%03d', county_code) AS county_code, max(trim(county_name)) AS county_name, insurance_plan_code, reporting_level_type AS quantity_type,
  {_MEASURES_SQL.format(acres=" sum(endorsed_commodity_reporting_level_amount) AS companion_endorsed_acres,")},
  CASE WHEN coalesce(sum(liability_amount), 0) = 0 THEN 0.0
       ELSE round(sum(total_premium_amount)::DOUBLE / sum(liability_amount)::DOUBLE, 2) END AS earn_prem_rate
FROM sob_units
GROUP BY commodity_year, commodity_code, commodity_name, sob_units.state_code, state_abbreviation, sob_units.county_code, insurance_plan_code, reporting_level_type
"""

# Reference SQL for national totals by commodity category.
SUMMARY_BY_CATEGORY_SQL = f"""
SELECT commodity_year, comm_cat, reporting_level_type AS quantity_type, {_MEASURES_SQL.format(acres="")}
FROM (SELECT *, 'B' AS comm_cat FROM sob_units
      UNION ALL BY NAME SELECT s.*, g.commodity_category AS comm_cat FROM sob_units s JOIN commodity_groups g USING (commodity_code))
GROUP BY ALL
"""
