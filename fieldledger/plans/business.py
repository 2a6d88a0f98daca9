"""Business detail jobs: summaries, roll-ups, filtered detail and releases."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.functions.codes import fips_from_parts
from fieldledger.functions.text import trim_edges
from fieldledger.operators import aggregates as agg
from fieldledger.operators.filters import filter_business, filter_fips, filter_segment
from fieldledger.operators.lookups import code_dimension, resolve_crops, resolve_plans, validate_codes
from fieldledger.schemas import BUSINESS_DETAIL_COLUMNS, BUSINESS_RELEASE_KEYS
from fieldledger.session import new_output_dir
from fieldledger.sources.storage import cluster_by_year, write_by_year
from fieldledger.sources.tables import read_table

SUMMARY_COLUMNS = (
    "commodity_year", "commodity_code", "commodity_name", "state_code", "state_abbrv",
    "insurance_plan_code", "quantity_type", "quantity", "companion_endorsed_acres", "liabilities",
    "total_prem", "subsidy", "indemnity", "loss_ratio", "earn_prem_rate",
)


def business(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sob_units")


def business_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Summary of business by year, crop, state, plan and quantity type."""
    out = agg.business_summary(business(spark, root), group_by=("crop", "state", "plan"))
    return out.select(*SUMMARY_COLUMNS)


def county_summary(spark: SparkSession, root: str, crop: str = "corn", years=None) -> DataFrame:
    """Liability, premium, indemnity and loss ratio of one crop by county.

    The crop name is resolved through the crop code table of the requested
    years before filtering.
    """
    codes_dim = read_table(spark, root, "commodity_codes")
    crops = resolve_crops(codes_dim, crop, years=years, on_miss="error")
    codes = sorted({r[0] for r in crops.select("commodity_code").distinct().collect()})
    df = business(spark, root)
    if years is not None:
        df = df.filter(F.col("commodity_year").isin(list(years)))
    return agg.business_summary(df, group_by=("county",), crop=codes)


def business_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.business_rollup(business(spark, root))


def indemnity_by_year_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.indemnity_by_year(business(spark, root))


def filter_business_example(spark: SparkSession, root: str) -> DataFrame:
    """Corn and soybean RP/YP detail in Illinois and Iowa at 70-80 % coverage."""
    return filter_business(
        business(spark, root), crops=[41, 81], plans=[1, 2], states=[17, 19], coverage_levels=["0.70", "0.75", "0.80"]
    )


def filter_geography_example(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of a handful of counties named by FIPS code."""
    return filter_fips(business(spark, root), ["17001", "19001", "48999", "1903", "190011"])


def filter_segment_example(spark: SparkSession, root: str) -> DataFrame:
    """Catastrophic-level detail rows of every commodity category."""
    return filter_segment(business(spark, root), delivery_type="RCAT", comm_cat="B")


def code_dimension_report(spark: SparkSession, root: str) -> DataFrame:
    return code_dimension(business(spark, root))


def validate_crop_names(spark: SparkSession, root: str) -> DataFrame:
    """Which crop names of the business detail the crop code table knows."""
    return validate_codes(business(spark, root), "commodity_name", read_table(spark, root, "commodity_codes"), "commodity_name")


def add_fips_report(spark: SparkSession, root: str) -> DataFrame:
    """FIPS code of every (state, county) pair present in the business detail."""
    pairs = business(spark, root).select("state_code", "county_code").distinct()
    return pairs.withColumn("fips", fips_from_parts(F.col("state_code"), F.col("county_code")))


def top_loss_counties_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.top_loss_counties(business(spark, root))


def loss_ratio_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.loss_ratio_quantiles(business(spark, root))


def subsidy_by_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Premium subsidy share per crop year, coverage type and coverage level."""
    return agg.subsidy_by_coverage(business(spark, root))


def county_reach_report(spark: SparkSession, root: str) -> DataFrame:
    return agg.county_reach(business(spark, root))


def business_detail(
    sob: DataFrame,
    crop_dim: DataFrame,
    plan_dim: DataFrame,
    years,
    crop=None,
    plan=None,
    state=None,
    county=None,
    fips=None,
    cov_lvl=None,
) -> DataFrame:
    """Typed, filtered business detail rows (27 columns).

    Crop and plan names resolve through the code tables of the requested
    years first; an unknown crop or plan, or no requested year present, is
    an error. Text columns are trimmed; release bookkeeping columns drop.
    """
    years = [int(y) for y in years]
    df = sob.filter(F.col("commodity_year").isin(years))
    if df.limit(1).count() == 0:
        raise ValueError(f"no business detail for years {years}")
    crops = plans = None
    if crop is not None:
        crops = [r[0] for r in resolve_crops(crop_dim, crop, years=years, on_miss="error").select("commodity_code").distinct().collect()]
    if plan is not None:
        plans = [r[0] for r in resolve_plans(plan_dim, plan, years=years).select("insurance_plan_code").distinct().collect()]
    df = filter_business(df, crops=crops, plans=plans, states=state, counties=county, coverage_levels=cov_lvl)
    if fips:
        df = filter_fips(df, fips)
    dtypes = dict(df.dtypes)
    return df.select(*[trim_edges(F.col(c)).alias(c) if dtypes[c] == "string" else F.col(c) for c in BUSINESS_DETAIL_COLUMNS])


def business_detail_report(spark: SparkSession, root: str) -> DataFrame:
    """Corn revenue-protection detail for 2015-2024, stored by year."""
    df = business_detail(
        business(spark, root),
        read_table(spark, root, "commodity_codes"),
        read_table(spark, root, "plan_codes"),
        years=range(2015, 2025),
        crop="corn",
        plan="RP",
    )
    return write_by_year(df, new_output_dir(spark, "business_detail"), "commodity_year")


def merge_releases(current: DataFrame, release: DataFrame | None = None, keys=BUSINESS_RELEASE_KEYS) -> DataFrame:
    """Upsert republished detail: the latest release of a key replaces earlier ones.

    Per dimension key (nulls equal nulls) only rows of the key's latest
    ``file_date`` survive; exact repeats within it collapse to one. Rows are
    shuffled once, by key: the latest date is a window over the key and the
    de-duplication reuses that partitioning.
    """
    df = current if release is None else current.unionByName(release)
    latest = F.max("file_date").over(Window.partitionBy(*keys))
    return df.withColumn("_latest", latest).filter("file_date = _latest").drop("_latest").distinct()


def merge_releases_report(spark: SparkSession, root: str) -> DataFrame:
    return merge_releases(business(spark, root))


def merge_release_into(spark: SparkSession, table_path: str, release: DataFrame, keys=BUSINESS_RELEASE_KEYS) -> DataFrame:
    """Merge one release into a stored current table, in place by year.

    Only the crop-year partitions the release touches are read, merged,
    checkpointed to the shared folder (cutting the read of the old files)
    and overwritten; other years are not rewritten. Re-merging a release
    already merged leaves the table unchanged.
    """
    from fieldledger.session import path_exists

    release = release.select(*BUSINESS_DETAIL_COLUMNS, "source_file", "file_date")
    if not path_exists(spark, table_path):
        merged = cluster_by_year(merge_releases(release, keys=keys), "commodity_year")
        merged.write.mode("overwrite").partitionBy("commodity_year").parquet(table_path)
        return spark.read.parquet(table_path)
    years = [r[0] for r in release.select("commodity_year").distinct().collect()]
    current = spark.read.parquet(table_path).filter(F.col("commodity_year").isin(years))
    merged = merge_releases(current.select(*release.columns), release, keys=keys).checkpoint(eager=True)
    (
        cluster_by_year(merged, "commodity_year").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("commodity_year")
        .parquet(table_path)
    )
    return spark.read.parquet(table_path)


def warn_missing(what: str, items) -> None:
    if items:
        warnings.warn(f"{what}: {sorted(items)}", stacklevel=3)


# Reference SQL (DuckDB, tables as views) for the business summary by crop, state and plan.
BUSINESS_SUMMARY_SQL = """
SELECT commodity_year, commodity_code, commodity_name,
       printf('%02d', state_code) AS state_code, state_abbreviation AS state_abbrv,
       insurance_plan_code, reporting_level_type AS quantity_type,
       sum(net_reporting_level_amount) AS quantity,
       sum(endorsed_commodity_reporting_level_amount) AS companion_endorsed_acres,
       CAST(sum(liability_amount) AS DECIMAL(20,4)) AS liabilities,
       CAST(sum(total_premium_amount) AS DECIMAL(20,4)) AS total_prem,
       CAST(sum(subsidy_amount) AS DECIMAL(20,4)) AS subsidy,
       CAST(sum(indemnity_amount) AS DECIMAL(20,4)) AS indemnity,
       CASE WHEN coalesce(sum(total_premium_amount), 0) = 0 THEN 0.0
            ELSE round(sum(indemnity_amount)::DOUBLE / sum(total_premium_amount)::DOUBLE, 2) END AS loss_ratio,
       CASE WHEN coalesce(sum(liability_amount), 0) = 0 THEN 0.0
            ELSE round(sum(total_premium_amount)::DOUBLE / sum(liability_amount)::DOUBLE, 2) END AS earn_prem_rate
FROM sob_units
GROUP BY ALL
"""

# Reference SQL for the county / state / national roll-up.
BUSINESS_ROLLUP_SQL = """
WITH g AS (
  SELECT commodity_year, state_code, county_code,
         sum(liability_amount) AS l, sum(total_premium_amount) AS p, sum(indemnity_amount) AS i,
         grouping(state_code, county_code) AS gid
  FROM sob_units
  GROUP BY GROUPING SETS ((commodity_year, state_code, county_code), (commodity_year, state_code), (commodity_year))
)
SELECT commodity_year,
       CASE gid WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'national' END AS level,
       CASE WHEN state_code IS NULL THEN NULL ELSE printf('%02d', state_code) END AS state_code,
       CASE WHEN county_code IS NULL THEN NULL ELSE printf('%03d', county_code) END AS county_code,
       CAST(l AS DECIMAL(20,4)) AS liabilities, CAST(p AS DECIMAL(20,4)) AS total_prem,
       CAST(i AS DECIMAL(20,4)) AS indemnity,
       CASE WHEN coalesce(p, 0) = 0 THEN 0.0 ELSE round(i::DOUBLE / p::DOUBLE, 2) END AS loss_ratio
FROM g
"""

# Reference SQL for indemnity per crop year in billions.
INDEMNITY_BY_YEAR_SQL = """
SELECT commodity_year, coalesce(sum(indemnity_amount), 0)::DOUBLE / 1e9 AS indemnity_billions
FROM sob_units GROUP BY commodity_year
"""

# Reference SQL for the filtered detail example.
FILTER_BUSINESS_SQL = """
SELECT * FROM sob_units
WHERE commodity_code IN (41, 81) AND insurance_plan_code IN (1, 2) AND state_code IN (17, 19)
  AND coverage_level_percent IN (0.70, 0.75, 0.80)
"""

# Reference SQL for the FIPS place filter example.
FILTER_GEOGRAPHY_SQL = """
SELECT * FROM sob_units
WHERE (state_code, county_code) IN ((17, 1), (19, 1), (48, 999), (1, 903))
"""

# Reference SQL for the catastrophic segment filter.
FILTER_SEGMENT_SQL = """
SELECT * FROM sob_units WHERE upper(trim(coverage_type_code)) = 'C'
"""

# Reference SQL for the crop dimension of the detail.
CODE_DIMENSION_SQL = """
SELECT DISTINCT commodity_year, commodity_code, trim(commodity_name) AS commodity_name
FROM sob_units WHERE commodity_year IS NOT NULL AND commodity_code IS NOT NULL
"""

# Reference SQL for known crop names.
VALIDATE_CODES_SQL = """
WITH v AS (SELECT DISTINCT trim(commodity_name) AS value FROM sob_units WHERE commodity_name IS NOT NULL),
k AS (SELECT DISTINCT lower(trim(commodity_name)) AS k FROM commodity_codes),
f AS (SELECT value, lower(value) IN (SELECT k FROM k) AS known FROM v)
SELECT value, known, (SELECT coalesce(bool_and(known), true) FROM f) AS column_valid FROM f
"""

# Reference SQL for FIPS codes of the detail's places.
ADD_FIPS_SQL = """
SELECT DISTINCT state_code, county_code,
  CASE WHEN state_code BETWEEN 0 AND 99 AND county_code BETWEEN 0 AND 999
       THEN printf('%02d%03d', state_code, county_code) END AS fips
FROM sob_units
"""

# Reference SQL for the ten counties with the largest indemnity per year.
TOP_LOSS_COUNTIES_SQL = """
WITH t AS (
  SELECT commodity_year, state_code, county_code, CAST(sum(indemnity_amount) AS DECIMAL(20,4)) AS indemnity
  FROM sob_units GROUP BY ALL HAVING sum(indemnity_amount) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY commodity_year ORDER BY indemnity DESC, state_code, county_code) AS rank FROM t
)
SELECT commodity_year, CAST(rank AS INTEGER) AS rank, state_code, county_code, indemnity FROM r WHERE rank <= 10
"""

# Reference SQL for the exact count of insured counties.
COUNTY_REACH_SQL = """
SELECT commodity_year, commodity_code, count(DISTINCT (state_code, county_code)) AS counties
FROM sob_units WHERE state_code IS NOT NULL AND county_code IS NOT NULL GROUP BY ALL
"""

# Reference SQL for the release merge.
MERGE_RELEASES_SQL = """
SELECT DISTINCT * EXCLUDE (_latest) FROM (
  SELECT *, max(file_date) OVER (PARTITION BY commodity_year, state_code, county_code, commodity_code,
      insurance_plan_code, coverage_type_code, coverage_level_percent, delivery_id, type_code, practice_code,
      unit_structure_code, reporting_level_type) AS _latest
  FROM sob_units
) WHERE file_date = _latest
"""


def export_summary(spark: SparkSession, root: str) -> DataFrame:
    """The business summary saved as a headed CSV folder; returns the rows as written."""
    from fieldledger.sources.storage import export_table

    return export_table(business_summary_report(spark, root), new_output_dir(spark, "business_summary_csv"), "csv")

# Reference SQL for running totals per crop year and crop.
BUSINESS_TOTALS_SQL = """
SELECT commodity_year, commodity_code, count(*) AS rows,
  CAST(coalesce(sum(liability_amount), 0) AS DECIMAL(20,4)) AS liabilities,
  CAST(coalesce(sum(total_premium_amount), 0) AS DECIMAL(20,4)) AS total_prem,
  CAST(coalesce(sum(indemnity_amount), 0) AS DECIMAL(20,4)) AS indemnity
FROM sob_units GROUP BY ALL
"""


def resolve_crops_example(spark: SparkSession, root: str) -> DataFrame:
    """Crop rows of 2020-2022 for a request mixing known and unknown names."""
    return resolve_crops(read_table(spark, root, "commodity_codes"), ["CORN", "soybeans", "not a crop"], years=range(2020, 2023))


def resolve_plans_example(spark: SparkSession, root: str) -> DataFrame:
    """Plan rows of 2020-2022 for an abbreviation and a full name (the abbreviation tier answers)."""
    return resolve_plans(read_table(spark, root, "plan_codes"), ["rp", "Yield Protection"], years=range(2020, 2023))


# Reference SQL for the crop lookup example.
RESOLVE_CROPS_SQL = """
SELECT DISTINCT commodity_year, commodity_code, trim(commodity_name) AS commodity_name, commodity_abbreviation, annual_planting_code
FROM commodity_codes
WHERE commodity_year BETWEEN 2020 AND 2022 AND lower(trim(commodity_name)) IN ('corn', 'soybeans', 'not a crop')
"""

# Reference SQL for the plan lookup example.
RESOLVE_PLANS_SQL = """
SELECT DISTINCT commodity_year, insurance_plan_code, insurance_plan, insurance_plan_abbrv
FROM plan_codes
WHERE commodity_year BETWEEN 2020 AND 2022 AND lower(trim(insurance_plan_abbrv)) IN ('rp', 'yield protection')
"""

# Reference SQL for the premium subsidy share per crop year and coverage level.
SUBSIDY_BY_COVERAGE_SQL = """
SELECT commodity_year, coverage_type_code, coverage_level_percent,
       CAST(sum(liability_amount) AS DECIMAL(20,4)) AS liability,
       CAST(sum(total_premium_amount) AS DECIMAL(20,4)) AS total_premium,
       CAST(sum(subsidy_amount) AS DECIMAL(20,4)) AS subsidy,
       CAST(coalesce(sum(total_premium_amount), 0) - coalesce(sum(subsidy_amount), 0) AS DECIMAL(20,4)) AS producer_paid_premium,
       CASE WHEN coalesce(sum(total_premium_amount), 0) = 0 THEN 0.0
            ELSE round(sum(subsidy_amount)::DOUBLE / sum(total_premium_amount)::DOUBLE, 4) END AS subsidy_rate
FROM sob_units
GROUP BY ALL
"""
