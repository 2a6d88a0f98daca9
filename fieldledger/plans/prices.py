"""Price feed jobs: XML records, typed prices and price change ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.functions.numbers import parse_double, parse_int
from fieldledger.operators.reshape import records_from_fields
from fieldledger.operators.typing import parse_timestamp
from fieldledger.sources.tables import read_table
from fieldledger.sources.xmlfeed import PRICE_FEED_FIELDS, feed_field_list, scan_xml_feed

# Field-name fragments of display and bookkeeping fields dropped from prices.
DISPLAY_FIELD_MARKERS = ("RSS", "Display", "row", "Composite", "Actuarial")
PRICE_INT_FIELDS = ("CommodityYear", "CommodityCode", "TypeCode", "PracticeCode", "StateCode")
PRICE_DATE_FIELDS = ("ProjectedPriceBeginDate", "ProjectedPriceEndDate", "HarvestPriceBeginDate", "HarvestPriceEndDate")
PRICE_DOUBLE_FIELDS = ("ProjectedPrice", "ApprovedPriceVolatilityPercent", "HarvestPrice")


def feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_feeds")


def prices(records: DataFrame, years=None, crop=None, state=None) -> DataFrame:
    """Typed projected and harvest price records, display fields dropped.

    Codes become integers ('0041' is 41), the begin and end dates wall-clock
    timestamps, prices doubles; names keep their CamelCase. Optional year,
    crop code and state code lists filter the typed rows.
    """
    keep = [c for c in records.columns if not any(m in c for m in DISPLAY_FIELD_MARKERS)]
    cols = []
    for c in keep:
        if c in PRICE_INT_FIELDS:
            cols.append(parse_int(F.col(c)).alias(c))
        elif c in PRICE_DATE_FIELDS:
            cols.append(parse_timestamp(F.col(c)).alias(c))
        elif c in PRICE_DOUBLE_FIELDS:
            cols.append(parse_double(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    out = records.select(*cols)
    for col, values in (("CommodityYear", years), ("CommodityCode", crop), ("StateCode", state)):
        if values is not None:
            vals = [values] if isinstance(values, (int, str)) else list(values)
            out = out.filter(F.col(col).isin([int(v) for v in vals]))
    return out


def price_change_ratio(typed: DataFrame) -> DataFrame:
    """Harvest-to-projected price ratio per crop year and crop."""
    r = typed.filter(F.col("HarvestPrice").isNotNull() & (F.col("ProjectedPrice") > 0)).select(
        "CommodityYear", "CommodityCode", (F.col("HarvestPrice") / F.col("ProjectedPrice")).alias("r")
    )
    return r.groupBy("CommodityYear", "CommodityCode").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("r").alias("mean_ratio"),
        F.min("r").alias("min_ratio"),
        F.max("r").alias("max_ratio"),
    )


def scan_xml_feed_report(spark: SparkSession, root: str) -> DataFrame:
    return scan_xml_feed(feeds(spark, root))


def prices_report(spark: SparkSession, root: str) -> DataFrame:
    return prices(scan_xml_feed(feeds(spark, root)))


def price_change_ratio_report(spark: SparkSession, root: str) -> DataFrame:
    return price_change_ratio(prices_report(spark, root))


def records_from_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Records rebuilt from each feed's ordered field list (nth occurrence -> record n)."""
    fields = feed_field_list(feeds(spark, root))
    out = records_from_fields(fields, "feed_id", PRICE_FEED_FIELDS)
    return out.select("feed_id", "record_no", *PRICE_FEED_FIELDS)
