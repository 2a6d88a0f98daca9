"""Business, loss and livestock aggregates.

Every aggregate here is a hash aggregate with a partial (map-side) step, so
a crop holding a large share of the rows is combined inside each task before
the shuffle and cannot overload one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.functions.numbers import ratio
from fieldledger.operators.filters import DELIVERY_TYPES, filter_business, filter_fips, filter_segment
from fieldledger.operators.sizing import small_side

# Dimensions a business summary can group by, with the output columns each adds.
SUMMARY_DIMENSIONS = {
    "crop": ("commodity_code", "commodity_name"),
    "state": ("state_code", "state_abbrv"),
    "county": ("county_code", "county_name"),
    "plan": ("insurance_plan_code",),
    "delivery_type": ("delivery_type",),
    "cov_lvl": ("coverage_level_percent",),
}
SUMMARY_ORDER = ("crop", "state", "county", "plan", "delivery_type", "cov_lvl")


def zero_pad(col: F.Column, width: int) -> F.Column:
    """Zero-padded text of an integer code ('%0Nd'); values too wide keep all digits."""
    text = col.cast("string")
    return F.when((col >= 0) & (col < 10**width), F.lpad(text, width, "0")).otherwise(text)


def _delivery_type() -> F.Column:
    delivery = F.lit(None).cast("string")
    for name, code in DELIVERY_TYPES.items():
        delivery = F.when(F.upper(F.trim(F.col("coverage_type_code"))) == code, F.lit(name)).otherwise(delivery)
    return delivery


# Grouping expressions per output column; codes are grouped as integers and
# padded only on the (small) aggregated result.
_GROUP_COLUMNS = {
    "commodity_code": lambda: F.col("commodity_code"),
    "commodity_name": lambda: F.col("commodity_name"),
    "state_code": lambda: F.col("state_code"),
    "state_abbrv": lambda: F.col("state_abbreviation"),
    "county_code": lambda: F.col("county_code"),
    "county_name": lambda: F.col("county_name"),
    "insurance_plan_code": lambda: F.col("insurance_plan_code"),
    "delivery_type": _delivery_type,
    "coverage_level_percent": lambda: F.col("coverage_level_percent"),
}
_PADDED = {"state_code": 2, "county_code": 3}


# Range of the commodity codes of livestock and its products.
LIVESTOCK_CODES = (800, 899)


def business_summary(
    df: DataFrame,
    group_by: Sequence[str] = (),
    crop: Sequence[int] | None = None,
    plan: Sequence[int] | None = None,
    state: Sequence[int] | None = None,
    county: Sequence[int] | None = None,
    fips: Sequence[str] | None = None,
    cov_lvl: Sequence | None = None,
    delivery_type: str | None = None,
    comm_cat: str = "B",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Summary of business: participation, premium and loss totals.

    Year and quantity type are always keys; ``group_by`` adds dimensions and
    every filtered dimension is also a key; a county key implies the state
    key. ``comm_cat`` only filters: 'S' keeps standard crops, 'L' livestock, by
    the categories in ``groups`` (commodity_code, commodity_category) or else
    by the code range of livestock. Sums skip nulls; ``loss_ratio`` and
    ``earn_prem_rate`` are ratios of the sums rounded half up to 2 places,
    0 when the denominator is 0 or null.
    """
    dims = [g for g in group_by]
    if crop is not None:
        dims.append("crop")
    if plan is not None:
        dims.append("plan")
    if state is not None or fips:
        dims.append("state")
    if county is not None or fips:
        dims.append("county")
    if cov_lvl is not None:
        dims.append("cov_lvl")
    if delivery_type is not None:
        dims.append("delivery_type")
    if "county" in dims:
        dims.append("state")
    unknown = set(dims) - set(SUMMARY_DIMENSIONS)
    if unknown:
        raise ValueError(f"unknown grouping dimensions: {sorted(unknown)}")
    dims = [d for d in SUMMARY_ORDER if d in dims]

    df = filter_business(df, crops=crop, plans=plan, states=state, counties=county, coverage_levels=cov_lvl)
    if fips:
        df = filter_fips(df, fips)
    if groups is not None:
        listed = groups.select("commodity_code", F.col("commodity_category").alias("_category")).dropDuplicates(["commodity_code"])
        df = df.join(small_side(listed), "commodity_code", "left")
    else:
        df = df.withColumn("_category", F.when(F.col("commodity_code").between(*LIVESTOCK_CODES), "L").otherwise("S"))
    df = filter_segment(df, delivery_type=delivery_type, comm_cat=comm_cat, category_col="_category")

    names = ["commodity_year"] + [c for d in dims for c in SUMMARY_DIMENSIONS[d]] + ["quantity_type"]
    keys = [F.col("commodity_year")]
    for d in dims:
        keys += [_GROUP_COLUMNS[c]().alias(c) for c in SUMMARY_DIMENSIONS[d]]
    keys.append(F.col("reporting_level_type").alias("quantity_type"))
    agg = df.groupBy(*keys).agg(
        F.sum("net_reporting_level_amount").alias("quantity"),
        F.sum("endorsed_commodity_reporting_level_amount").alias("companion_endorsed_acres"),
        F.sum("liability_amount").cast("decimal(20,4)").alias("liabilities"),
        F.sum("total_premium_amount").cast("decimal(20,4)").alias("total_prem"),
        F.sum("subsidy_amount").cast("decimal(20,4)").alias("subsidy"),
        F.sum("indemnity_amount").cast("decimal(20,4)").alias("indemnity"),
    )
    measures = ["quantity", "companion_endorsed_acres", "liabilities", "total_prem", "subsidy", "indemnity"]
    return agg.select(
        *[zero_pad(F.col(c), _PADDED[c]).alias(c) if c in _PADDED else F.col(c) for c in names],
        *measures,
        ratio(F.col("indemnity"), F.col("total_prem")).alias("loss_ratio"),
        ratio(F.col("total_prem"), F.col("liabilities")).alias("earn_prem_rate"),
    )


def business_rollup(df: DataFrame) -> DataFrame:
    """Totals per year at county, state and national level in one result.

    The detail is aggregated once to county level; the state and national
    rows are rolled up from that small result, so the detail is shuffled
    once and the levels add up by construction. Codes are zero-padded text.
    """
    county = df.groupBy("commodity_year", "state_code", "county_code").agg(
        F.sum("liability_amount").alias("l"),
        F.sum("total_premium_amount").alias("p"),
        F.sum("indemnity_amount").alias("i"),
    )
    rolled = county.rollup("commodity_year", "state_code", "county_code").agg(
        F.sum("l").cast("decimal(20,4)").alias("liabilities"),
        F.sum("p").cast("decimal(20,4)").alias("total_prem"),
        F.sum("i").cast("decimal(20,4)").alias("indemnity"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "county").when(F.col("_g") == 1, "state").when(F.col("_g") == 3, "national")
    return rolled.filter(F.col("_g") < 7).select(
        "commodity_year",
        level.alias("level"),
        zero_pad(F.col("state_code"), 2).alias("state_code"),
        zero_pad(F.col("county_code"), 3).alias("county_code"),
        "liabilities",
        "total_prem",
        "indemnity",
        ratio(F.col("indemnity"), F.col("total_prem")).alias("loss_ratio"),
    )


def indemnity_by_year(df: DataFrame, scale: float = 1e9, amount_col: str = "indemnity_amount") -> DataFrame:
    """Total indemnity per crop year in units of ``scale`` (billions by default)."""
    total = F.coalesce(F.sum(amount_col), F.lit(0)).cast("double")
    return df.groupBy("commodity_year").agg((total / F.lit(scale)).alias("indemnity_billions"))


def loss_by_cause_month(col: DataFrame) -> DataFrame:
    """Indemnity and policies indemnified per crop year, cause and month of loss.

    ``col_name`` is the most frequent trimmed name of the group, ties to the
    smallest (``mode`` with deterministic ties). One aggregate over one
    scan; its partial step keeps only name counts per group, so a large
    group is combined inside each task before the shuffle.
    """
    keys = ["commodity_year", "col_code", "month_of_loss_code"]
    return col.groupBy(*keys).agg(
        F.mode(F.col("col_name"), deterministic=True).alias("col_name"),
        F.sum("indem_amount").cast("decimal(20,4)").alias("indemnity"),
        F.sum("policies_indemnified").cast("bigint").alias("policies_indemnified"),
    )


def top_loss_counties(df: DataFrame, k: int = 10) -> DataFrame:
    """Per crop year, the ``k`` counties with the largest total indemnity.

    Counties are first reduced to one row each (a partial aggregate), so the
    ranking window holds one year's counties, bounded by the geography.
    """
    totals = (
        df.groupBy("commodity_year", "state_code", "county_code")
        .agg(F.sum("indemnity_amount").cast("decimal(20,4)").alias("indemnity"))
        .filter(F.col("indemnity").isNotNull())
    )
    w = Window.partitionBy("commodity_year").orderBy(F.col("indemnity").desc(), "state_code", "county_code")
    return totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "commodity_year", "rank", "state_code", "county_code", "indemnity"
    )


def col_sob_reconcile(col: DataFrame, sob: DataFrame) -> DataFrame:
    """Cause-of-loss against business detail indemnity per year, state and crop.

    Both sides are aggregated before the full outer join, so only the small
    per-key totals are shuffled for the join.
    """
    keys = ["commodity_year", "state_code", "commodity_code"]
    a = col.groupBy(*keys).agg(F.sum("indem_amount").alias("col_total")).dropna(subset=keys)
    b = sob.groupBy(*keys).agg(F.sum("indemnity_amount").alias("sob_total")).dropna(subset=keys)
    j = a.join(b, keys, "full")
    ct = F.coalesce(F.col("col_total"), F.lit(0)).cast("decimal(20,4)")
    st = F.coalesce(F.col("sob_total"), F.lit(0)).cast("decimal(20,4)")
    return j.select(*keys, ct.alias("col_total"), st.alias("sob_total"), (ct - st).cast("decimal(20,4)").alias("difference"))


def livestock_totals(df: DataFrame) -> DataFrame:
    """Livestock price protection totals per reinsurance year and commodity."""
    def z(c):
        return F.coalesce(F.sum(c), F.lit(0))

    agg = df.groupBy("reinsurance_year", "commodity_code").agg(
        z("endorsements_earning_premium").cast("bigint").alias("endorsements"),
        z("net_number_of_head").cast("double").alias("head"),
        z("liability_amount").cast("decimal(20,4)").alias("liability"),
        z("total_premium_amount").cast("decimal(20,4)").alias("total_premium"),
        z("subsidy_amount").cast("decimal(20,4)").alias("subsidy"),
        z("indemnity_amount").cast("decimal(20,4)").alias("indemnity"),
    )
    return agg.withColumn("loss_ratio", ratio(F.col("indemnity"), F.col("total_premium")))


def loss_ratio_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row loss ratios.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the data; with the default accuracy the rank error is
    within 0.01 % of the group size.
    """
    r = df.filter((F.col("total_premium_amount") > 0) & F.col("indemnity_amount").isNotNull()).select(
        "commodity_year",
        "commodity_code",
        (F.col("indemnity_amount").cast("double") / F.col("total_premium_amount").cast("double")).alias("r"),
    )
    q = F.percentile_approx("r", [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("commodity_year", "commodity_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "commodity_year", "commodity_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def county_reach(df: DataFrame) -> DataFrame:
    """Distinct insured counties per crop year and crop.

    Counted exactly in two aggregate steps: distinct (year, crop, state,
    county) tuples, bounded by the geography, then a count per group.
    """
    return (
        df.filter(F.col("state_code").isNotNull() & F.col("county_code").isNotNull())
        .select("commodity_year", "commodity_code", "state_code", "county_code")
        .distinct()
        .groupBy("commodity_year", "commodity_code")
        .agg(F.count(F.lit(1)).alias("counties"))
    )


def subsidy_by_coverage(df: DataFrame) -> DataFrame:
    """Premium subsidy share per crop year, coverage type and coverage level.

    Subsidy rates are set by coverage level, so this shows how much of the
    premium the program pays at each level and what producers pay
    themselves. One aggregate with a map-side step; ``subsidy_rate`` is
    subsidy / premium rounded half up to 4 places, 0 without premium.
    """
    keys = ["commodity_year", "coverage_type_code", "coverage_level_percent"]
    g = df.groupBy(*keys).agg(
        F.sum("liability_amount").cast("decimal(20,4)").alias("liability"),
        F.sum("total_premium_amount").cast("decimal(20,4)").alias("total_premium"),
        F.sum("subsidy_amount").cast("decimal(20,4)").alias("subsidy"),
    )
    producer_paid = (F.coalesce(F.col("total_premium"), F.lit(0)) - F.coalesce(F.col("subsidy"), F.lit(0))).cast("decimal(20,4)")
    return g.select(
        *keys, "liability", "total_premium", "subsidy", producer_paid.alias("producer_paid_premium"),
        ratio(F.col("subsidy"), F.col("total_premium"), 4).alias("subsidy_rate"),
    )


def cause_share_by_year(col: DataFrame) -> DataFrame:
    """Each cause of loss's share of the indemnity of its crop year.

    Rows are first reduced to one per (year, cause) by an aggregate with a
    map-side step; the year total is then a window sum over those few rows
    per year (one per cause), so no year's detail is gathered in one task.
    ``share`` is rounded half up to 4 places, 0 when the year paid nothing.
    """
    keys = ["commodity_year", "col_code"]
    per_cause = col.groupBy(*keys).agg(
        F.mode(F.col("col_name"), deterministic=True).alias("col_name"),
        F.sum("indem_amount").cast("decimal(20,4)").alias("indemnity"),
    )
    year_total = F.sum("indemnity").over(Window.partitionBy("commodity_year"))
    return per_cause.select(*keys, "col_name", "indemnity", ratio(F.col("indemnity"), year_total, 4).alias("share"))
