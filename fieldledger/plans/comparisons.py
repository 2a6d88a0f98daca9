"""Comparisons across programs and tables: livestock programs, code tables, yields against losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.numbers import MONEY, ratio
from fieldledger.functions.text import blank_to_null, trim_edges
from fieldledger.operators.yields import county_yield_history
from fieldledger.plans.actuarial import COUNTY_YIELD_HISTORY_SQL
from fieldledger.plans.livestock import livestock_drp, livestock_lgm
from fieldledger.sources.tables import read_table

#: Sums of the livestock programs, by the name they get.
PROGRAM_SUMS = {
    "endorsements": "endorsements_earning_premium",
    "indemnified": "endorsements_indemnified",
    "liability": "liability_amount",
    "total_premium": "total_premium_amount",
    "subsidy": "subsidy_amount",
    "producer_premium": "producer_premium_amount",
    "indemnity": "indemnity_amount",
}


def total(column: str, kind: str = MONEY) -> Column:
    """Sum that skips nulls; 0 if there is nothing else."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def program_totals(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Totals of the three livestock programs per reinsurance year, from archive lines and price protection sales."""
    programs = {
        "DRP": livestock_drp(lines.where(F.col("archive").startswith("drp_"))),
        "LGM": livestock_lgm(lines.where(F.col("archive").startswith("lgm_"))),
        "LRP": sales,
    }
    parts = [
        rows.where("reinsurance_year is not null").groupBy(F.lit(program).alias("program"), "reinsurance_year").agg(
            F.count("*").alias("sales"),
            *[total(column, "bigint" if column.startswith("endorsements") else MONEY).alias(name) for name, column in PROGRAM_SUMS.items()],
        )
        for program, rows in programs.items()
    ]
    return parts[0].union(parts[1]).union(parts[2]).withColumn("loss_ratio", ratio(F.col("indemnity"), F.col("total_premium")))


def program_totals_report(spark: SparkSession, root: str) -> DataFrame:
    return program_totals(read_table(spark, root, "livestock_lines"), read_table(spark, root, "lrp_sales"))


def audit_codes(detail: DataFrame, known: DataFrame, field: str, code: str, label: str, known_label: str) -> DataFrame:
    """Codes of the business detail that their year's code table lacks or labels differently.

    The detail is summed per code and label first, so only these few rows
    meet the code table.
    """
    used = detail.groupBy("commodity_year", F.col(code).alias("code"), blank_to_null(F.col(label)).alias("label")).agg(
        F.count("*").alias("row_count"), total("liability_amount").alias("liabilities"), total("indemnity_amount").alias("indemnity")
    )
    table = known.groupBy("commodity_year", F.col(code).alias("code")).agg(F.min(trim_edges(F.col(known_label))).alias("expected_label"), F.lit(True).alias("found"))
    problem = F.when(F.col("found").isNull(), "unknown code").when(F.lower("label") != F.lower("expected_label"), "other label")
    audited = used.join(table, ["commodity_year", "code"], "left").withColumn("problem", problem).where("problem is not null")
    return audited.select(F.lit(field).alias("field"), "commodity_year", "code", "label", "problem", "expected_label", "row_count", "liabilities", "indemnity")


def code_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Crop and plan codes with a problem, and the money on them."""
    detail = read_table(spark, root, "sob_units")
    crops = audit_codes(detail, read_table(spark, root, "commodity_codes"), "crop", "commodity_code", "commodity_name", "commodity_name")
    plans = audit_codes(detail, read_table(spark, root, "plan_codes"), "plan", "insurance_plan_code", "insurance_plan_abbreviation", "insurance_plan_abbrv")
    return crops.union(plans)


def yield_losses(history: DataFrame, detail: DataFrame) -> DataFrame:
    """County crop yields against their own average and the insured loss of the same year."""
    crop = ["state_code", "county_code", "commodity_code"]
    yields = history.groupBy(*crop, "commodity_year").agg(F.avg("detrended_yield_amount").alias("detrended_yield")).where("detrended_yield is not null")
    average = yields.groupBy(*crop).agg(F.avg("detrended_yield").alias("average_yield"))
    losses = detail.groupBy(*crop, "commodity_year").agg(F.sum("liability_amount").cast(MONEY).alias("liabilities"), F.sum("indemnity_amount").cast(MONEY).alias("indemnity"))
    return yields.join(average, crop).join(losses, [*crop, "commodity_year"]).select(
        *crop, "commodity_year", "detrended_yield", "average_yield",
        (F.try_divide("detrended_yield", "average_yield") - 1).alias("yield_deviation"),
        "liabilities", "indemnity",
        F.try_divide(F.col("indemnity").cast("double"), F.col("liabilities").cast("double")).alias("loss_cost"),
    )


def yield_losses_report(spark: SparkSession, root: str) -> DataFrame:
    history = county_yield_history(read_table(spark, root, "yield_offers"), read_table(spark, root, "yield_trends"))
    return yield_losses(history, read_table(spark, root, "sob_units"))


CODE_AUDIT_SQL = """
WITH used AS (
    SELECT 'crop' AS field, commodity_year, commodity_code AS code, nullif(trim(commodity_name), '') AS label, liability_amount, indemnity_amount FROM sob_units
    UNION ALL
    SELECT 'plan', commodity_year, insurance_plan_code, nullif(trim(insurance_plan_abbreviation), ''), liability_amount, indemnity_amount FROM sob_units
), known AS (
    SELECT DISTINCT 'crop' AS field, commodity_year, commodity_code AS code, trim(commodity_name) AS expected_label FROM commodity_codes
    UNION
    SELECT DISTINCT 'plan', commodity_year, insurance_plan_code, trim(insurance_plan_abbrv) FROM plan_codes
)
SELECT field, commodity_year, code, label,
    CASE WHEN k.code IS NULL THEN 'unknown code' ELSE 'other label' END AS problem, expected_label,
    count(*) AS row_count, coalesce(sum(liability_amount), 0) AS liabilities, coalesce(sum(indemnity_amount), 0) AS indemnity
FROM used u LEFT JOIN known k USING (field, commodity_year, code)
WHERE k.code IS NULL OR lower(label) <> lower(expected_label)
GROUP BY ALL
"""

YIELD_LOSSES_SQL = f"""
WITH yields AS (
    SELECT state_code, county_code, commodity_code, commodity_year, avg(detrended_yield_amount) AS detrended_yield
    FROM ({COUNTY_YIELD_HISTORY_SQL}) GROUP BY ALL HAVING count(detrended_yield_amount) > 0
), compared AS (
    SELECT *, avg(detrended_yield) OVER (PARTITION BY state_code, county_code, commodity_code) AS average_yield FROM yields
), losses AS (
    SELECT state_code, county_code, commodity_code, commodity_year, sum(liability_amount) AS liabilities, sum(indemnity_amount) AS indemnity
    FROM sob_units GROUP BY ALL
)
SELECT state_code, county_code, commodity_code, commodity_year, detrended_yield, average_yield,
    detrended_yield / nullif(average_yield, 0) - 1 AS yield_deviation, liabilities, indemnity,
    indemnity::DOUBLE / nullif(liabilities::DOUBLE, 0) AS loss_cost
FROM compared JOIN losses USING (state_code, county_code, commodity_code, commodity_year)
"""

PROGRAM_TOTALS_SQL = """
WITH fields AS (
    SELECT upper(archive[1:3]) AS program, string_split(replace(line, chr(0), ''), '|') AS f
    FROM livestock_lines WHERE (archive LIKE 'drp^_%' ESCAPE '^' OR archive LIKE 'lgm^_%' ESCAPE '^') AND regexp_matches(line, '\\S')
), texts AS (
    SELECT program, f[1] AS y, CASE program WHEN 'DRP' THEN [f[24], f[25], f[30], f[28], f[27], f[29], f[31]]
        ELSE [f[47], f[48], f[53], f[54], f[55], f[56], f[57]] END AS v FROM fields
), rows AS (
    SELECT program, try_cast(trim(y) AS INT) AS reinsurance_year, list_transform(v, lambda x: try_cast(trim(x) AS DECIMAL(20, 4))) AS v FROM texts
    UNION ALL
    SELECT 'LRP', reinsurance_year, [endorsements_earning_premium, endorsements_indemnified, liability_amount, total_premium_amount,
        subsidy_amount, producer_premium_amount, indemnity_amount]::DECIMAL(20, 4)[] FROM lrp_sales
), sums AS (
    SELECT program, reinsurance_year, count(*) AS sales, coalesce(sum(v[1]), 0) AS endorsements, coalesce(sum(v[2]), 0) AS indemnified,
        coalesce(sum(v[3]), 0) AS liability, coalesce(sum(v[4]), 0) AS total_premium, coalesce(sum(v[5]), 0) AS subsidy,
        coalesce(sum(v[6]), 0) AS producer_premium, coalesce(sum(v[7]), 0) AS indemnity
    FROM rows WHERE reinsurance_year IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN total_premium = 0 THEN 0 ELSE round(indemnity::DOUBLE / total_premium::DOUBLE + 1e-12, 2) END AS loss_ratio FROM sums
"""
