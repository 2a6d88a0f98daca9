import io
import os
import warnings
import zipfile

from pyspark.sql import functions as F
from fieldledger.sources.xmlfeed import scan_xml_feed
from fieldledger.streaming import business_totals, col_ingest
from tests.conftest import assert_same_as_sql

# A made-up feed: the second record omits ProjectedPrice and has a null field.
FEED = (
    '<feed xmlns:d="urn:d" xmlns:m="urn:m"><entry><content><m:properties>'
    "<d:CommodityCode>0041</d:CommodityCode><d:CommodityName>Corn &amp; Co</d:CommodityName><d:ProjectedPrice>4.5</d:ProjectedPrice>"
    "</m:properties></content></entry><entry><content><m:properties>"
    '<d:CommodityCode>0081</d:CommodityCode><d:CommodityName m:null="true" /><d:HarvestPrice></d:HarvestPrice>'
    "</m:properties></content></entry></feed>"
)


def test_business_totals_stream_restarts_exactly(spark, small, scratch):
    sob = spark.read.parquet(f"{small}/sob_units.parquet")
    src = os.path.join(scratch, "landing")
    parts = sob.randomSplit([1.0, 1.0, 1.0], seed=3)
    parts[0].write.parquet(f"{src}/p0")
    base = os.path.join(scratch, "out")
    glob = f"{src}/*/*.parquet"
    q = business_totals.start_business_totals(spark, glob, f"{base}/t", f"{base}/ck", sob.schema)
    q.awaitTermination()
    parts[1].write.parquet(f"{src}/p1")
    parts[2].write.parquet(f"{src}/p2")
    q = business_totals.start_business_totals(spark, glob, f"{base}/t", f"{base}/ck", sob.schema, max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{base}/t")
    want = business_totals.business_totals_batch(sob)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_col_ingest_stream_dedupes_and_quarantines(spark, scratch):
    good = "2022|5|AR|3|X|0011|Wheat|90|APH|A|PF|71|D|12|DEC|2022|1|1|1|0|1|1|1|1|0|0|0|1|10.5|1"
    # Made-up landed line files: a repeat with a smaller id arrives later.
    first = [(20, "colsom_2022.zip", "m", good), (21, "colsom_2022.zip", "m", "bad|line"), (22, "colsom_2022.zip", "m", good + "\x00")]
    second = [(5, "colsom_2022.zip", "m", good), (23, "colsom_2022.zip", "m", good.replace("|71|", "|72|"))]
    schema = col_ingest.LINES_SCHEMA
    src = os.path.join(scratch, "lines")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{src}/a")
    base = os.path.join(scratch, "ing")
    glob = f"{src}/*/*.parquet"
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        q = col_ingest.start_col_ingest(spark, glob, f"{base}/rows", f"{base}/q", f"{base}/ck")
        q.awaitTermination()
        spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{src}/b")
        q = col_ingest.start_col_ingest(spark, glob, f"{base}/rows", f"{base}/q", f"{base}/ck")
        q.awaitTermination()
        q = col_ingest.start_col_ingest(spark, glob, f"{base}/rows", f"{base}/q", f"{base}/ck")
        q.awaitTermination()
    rows = col_ingest.read_ingested(spark, f"{base}/rows")
    assert sorted((r["line_id"], r["col_code"]) for r in rows.collect()) == [(5, 71), (23, 72)]
    bad = spark.read.parquet(f"{base}/q").collect()
    assert [(r["line_id"], r["reason"]) for r in bad] == [(21, "field_count")]


def test_col_ingest_report_matches_sql(spark, small, duck):
    from fieldledger.plans import losses

    assert_same_as_sql(col_ingest.stream_col_ingest_report(spark, small), duck, losses.STREAM_COL_INGEST_SQL)
