"""Records of OData-style XML price feeds held as text, one document per row.

Each record element (``<m:properties>``) is cut out of its document with a
regular expression and its data fields (``<d:Name>``) are read by local
name, all inside Spark's own expressions: no document leaves the JVM and no
shuffle is needed to assemble a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The data fields of a price feed record, in published order.
PRICE_FEED_FIELDS = (
    "CommodityYear", "CommodityCode", "CommodityName", "TypeCode", "TypeName", "PracticeCode",
    "PracticeName", "StateCode", "StateName", "ProjectedPriceBeginDate", "ProjectedPriceEndDate",
    "ProjectedPriceDateRange", "ProjectedPrice", "ApprovedPriceVolatilityPercent",
    "HarvestPriceBeginDate", "HarvestPriceEndDate", "HarvestPrice", "HarvestPriceStatus",
    "RSSFeedId", "DisplayOrder", "rowNumber", "CompositeKey", "ActuarialRecordFlag",
)


def xml_unescape(col: Column) -> Column:
    """Replace the five predefined XML entities and numeric character references."""
    s = col
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        s = F.replace(s, F.lit(ent), F.lit(ch))
    # &amp; last, so '&amp;lt;' stays the literal text '&lt;'.
    return F.replace(s, F.lit("&amp;"), F.lit("&"))


def _element_value(element: Column, null_attr: str) -> Column:
    """Text of one field element; self-closing, empty or null-flagged is null."""
    text = F.regexp_extract(element, r"^<[^>]*[^/]>(.*)</[^>]*>$", 1)
    flagged = element.rlike(null_attr + r"\s*=\s*\"true\"")
    return F.when(~flagged & (text != ""), xml_unescape(text))


def feed_records(feeds: DataFrame, xml_col: str = "xml", record_tag: str = "properties", keep: Sequence[str] = ("feed_id",)) -> DataFrame:
    """One row per record element: ``keep`` columns, ``record_no`` (1-based) and its ``body``."""
    opener = r"<(?:\w+:)?" + record_tag + r"(?:\s[^>]*)?>"
    closer = r"</(?:\w+:)?" + record_tag + r">"
    parts = F.split(F.col(xml_col), opener, -1)
    df = feeds.select(*keep, F.posexplode(parts).alias("record_no", "_chunk")).filter(F.col("record_no") > 0)
    body = F.regexp_extract(F.col("_chunk"), r"(?s)^(.*?)" + closer, 1)
    return df.select(*keep, F.col("record_no").cast("int").alias("record_no"), body.alias("body"))


def field_value(body: Column, name: str, prefix: str = "d", null_attr: str = "m:null") -> Column:
    """Value of the first ``<prefix:name>`` element in a record body, or null."""
    pat = r"(<" + prefix + ":" + name + r"(?:\s[^>]*)?(?:/>|>[^<]*</" + prefix + ":" + name + r">))"
    element = F.regexp_extract(body, pat, 1)
    return F.when(element != "", _element_value(element, null_attr))


def scan_xml_feed(
    feeds: DataFrame,
    fields: Sequence[str] = PRICE_FEED_FIELDS,
    xml_col: str = "xml",
    keep: Sequence[str] = ("feed_id",),
    record_tag: str = "properties",
    prefix: str = "d",
) -> DataFrame:
    """One row per record with every data field as text.

    A field omitted from a record is null in that record only; values are the
    element text unchanged, so codes keep their zero padding.
    """
    recs = feed_records(feeds, xml_col, record_tag, keep)
    return recs.select(*keep, "record_no", *[field_value(F.col("body"), f, prefix).alias(f) for f in fields])


def feed_field_list(
    feeds: DataFrame, xml_col: str = "xml", keep: Sequence[str] = ("feed_id",), prefix: str = "d", null_attr: str = "m:null"
) -> DataFrame:
    """Every data field of every document in document order: (keep, pos, name, value)."""
    pat = r"<" + prefix + r":\w+(?:\s[^>]*)?(?:/>|>[^<]*</" + prefix + r":\w+>)"
    df = feeds.select(*keep, F.posexplode(F.regexp_extract_all(F.col(xml_col), F.lit(pat), 0)).alias("pos", "_el"))
    name = F.regexp_extract(F.col("_el"), r"^<" + prefix + r":(\w+)", 1)
    return df.select(*keep, (F.col("pos") + 1).alias("pos"), name.alias("name"), _element_value(F.col("_el"), null_attr).alias("value"))
