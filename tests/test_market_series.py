"""Price records, price ratios, rate series and loss-ratio quantiles against plain Python."""

import datetime as dt
import math
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from fieldledger.operators.aggregates import loss_ratio_quantiles
from fieldledger.plans import livestock, prices

INT_FIELDS = ("CommodityYear", "CommodityCode", "TypeCode", "PracticeCode", "StateCode")
DATE_FIELDS = ("ProjectedPriceBeginDate", "ProjectedPriceEndDate", "HarvestPriceBeginDate", "HarvestPriceEndDate")
DOUBLE_FIELDS = ("ProjectedPrice", "ApprovedPriceVolatilityPercent", "HarvestPrice")
DROPPED = ("RSS", "Display", "row", "Composite", "Actuarial")
PRICE_COLUMNS = (
    "CommodityYear", "CommodityCode", "CommodityName", "TypeCode", "TypeName", "PracticeCode", "PracticeName",
    "StateCode", "StateName", "ProjectedPriceBeginDate", "ProjectedPriceEndDate", "ProjectedPriceDateRange",
    "ProjectedPrice", "ApprovedPriceVolatilityPercent", "HarvestPriceBeginDate", "HarvestPriceEndDate",
    "HarvestPrice", "HarvestPriceStatus",
)
META = "{urn:example:meta}"


def _typed(name, text):
    if text is None:
        return None
    s = text.strip()
    if name in INT_FIELDS:
        return int(float(s)) if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", s) else None
    if name in DATE_FIELDS:
        for f in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            try:
                return dt.datetime.strptime(s, f)
            except ValueError:
                pass
        return None
    if name in DOUBLE_FIELDS:
        return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None
    return text


def brute_prices(feeds):
    """Every m:properties element in document order, typed field by field."""
    out = []
    for feed_id, xml in feeds:
        root = ET.fromstring(xml.encode("utf-8"))
        recs = [e for e in root.iter() if e.tag.endswith("}properties")]
        for no, rec in enumerate(recs, start=1):
            fields = {}
            for child in rec:
                name = child.tag.split("}")[-1]
                if any(m in name for m in DROPPED):
                    continue
                empty = child.get(f"{META}null") == "true" or not (child.text or "")
                fields[name] = None if empty else child.text
            out.append((feed_id, no, *[_typed(n, fields.get(n)) for n in PRICE_COLUMNS]))
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def root(data_root, request):
    return os.path.join(data_root, request.param)


def test_prices_match_element_tree(spark, root):
    got = prices.prices_report(spark, root)
    assert got.columns == ["feed_id", "record_no", *PRICE_COLUMNS]
    feeds = [(r.feed_id, r.xml) for r in spark.read.parquet(f"{root}/price_feeds.parquet").collect()]
    assert Counter(tuple(r) for r in got.collect()) == Counter(brute_prices(feeds))


def _feed(*records):
    body = "".join(f'<entry><content type="application/xml"><m:properties>{r}</m:properties></content></entry>' for r in records)
    return (
        '<?xml version="1.0" encoding="utf-8"?><feed xmlns="http://www.w3.org/2005/Atom" '
        f'xmlns:d="urn:example:data" xmlns:m="urn:example:meta">{body}</feed>'
    )


def test_prices_on_odd_records(spark):
    # Made-up feed records: an omitted field, an m:null price, padded codes,
    # a non-numeric price and a record holding only display fields.
    xml = _feed(
        "<d:CommodityYear>2024</d:CommodityYear><d:CommodityCode>0041</d:CommodityCode>"
        "<d:ProjectedPrice>4.66</d:ProjectedPrice><d:HarvestPrice m:null=\"true\" /><d:RSSFeedId>9</d:RSSFeedId>",
        "<d:CommodityYear>2024</d:CommodityYear><d:StateCode>017</d:StateCode><d:ProjectedPrice>n/a</d:ProjectedPrice>"
        "<d:HarvestPrice>5.1</d:HarvestPrice><d:ProjectedPriceBeginDate>2023-08-15T00:00:00</d:ProjectedPriceBeginDate>",
        "<d:DisplayOrder>3</d:DisplayOrder>",
    )
    feeds = spark.createDataFrame([(7, 2024, 17, xml)], "feed_id bigint, request_year int, request_state_code int, xml string")
    got = prices.prices(prices.scan_xml_feed(feeds))
    assert Counter(tuple(r) for r in got.collect()) == Counter(brute_prices([(7, xml)]))
    first = got.filter("record_no = 1").first()
    assert first.CommodityCode == 41 and first.HarvestPrice is None and first.StateCode is None
    assert got.filter("record_no = 2").first().ProjectedPrice is None


def test_price_change_ratio_matches_python(spark, root):
    typed = prices.prices_report(spark, root)
    got = {(r[0], r[1]): tuple(r[2:]) for r in prices.price_change_ratio(typed).collect()}
    groups = defaultdict(list)
    for r in typed.collect():
        if r.HarvestPrice is not None and r.ProjectedPrice is not None and r.ProjectedPrice > 0:
            groups[(r.CommodityYear, r.CommodityCode)].append(r.HarvestPrice / r.ProjectedPrice)
    assert set(got) == set(groups)
    for k, ratios in groups.items():
        n, mean, lo, hi = got[k]
        assert n == len(ratios)
        assert mean == pytest.approx(sum(ratios) / len(ratios), rel=1e-12)
        assert (lo, hi) == (min(ratios), max(ratios))


def test_lrp_price_series_matches_python(spark, root):
    rows = livestock.livestock_actuarial_report(spark, root)
    got = {tuple(r[:3]): tuple(r[3:]) for r in livestock.lrp_price_series(rows).collect()}
    groups = defaultdict(list)
    for r in rows.collect():
        if r.expected_end_value is not None:
            groups[(r.file_date, r.commodity_code, r.endorsement_length)].append((r.expected_end_value, r.source_file))
    assert set(got) == set(groups)
    for k, vals in groups.items():
        n, avg, files = got[k]
        assert n == len(vals)
        assert avg == pytest.approx(sum(v for v, _ in vals) / len(vals), rel=1e-12)
        assert files == len({f for _, f in vals})


def _check_quantiles(got_rows, groups):
    got = {(r.commodity_year, r.commodity_code): r for r in got_rows}
    assert set(got) == set(groups)
    for k, ratios in groups.items():
        ratios.sort()
        n = len(ratios)
        r = got[k]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ratios) if x == v]
            assert ranks, f"{k} q={q}: {v} is not one of the group's ratios"
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks), (k, q, v, target)


def test_loss_ratio_quantiles_within_rank_tolerance(spark, root):
    sob = spark.read.parquet(f"{root}/sob_units.parquet")
    groups = defaultdict(list)
    for r in sob.select("commodity_year", "commodity_code", "total_premium_amount", "indemnity_amount").collect():
        if r.total_premium_amount is not None and r.total_premium_amount > 0 and r.indemnity_amount is not None:
            groups[(r.commodity_year, r.commodity_code)].append(float(r.indemnity_amount) / float(r.total_premium_amount))
    _check_quantiles(loss_ratio_quantiles(sob).collect(), groups)


def test_loss_ratio_quantiles_hot_group_and_odd_rows(spark):
    # Made-up detail rows: one crop holds most rows, with ties, zero and
    # missing premiums, a missing indemnity and a single-row group.
    rows = [(2024, 41, f"{p}.0000", f"{(i * 37) % 101}.5000") for i, p in enumerate([100] * 3000 + [250] * 1000)]
    rows += [(2024, 41, "0.0000", "5.0000"), (2024, 41, None, "5.0000"), (2024, 41, "10.0000", None)]
    rows += [(2024, 81, "4.0000", "1.0000"), (2023, 41, "2.0000", "0.0000"), (2023, 41, "2.0000", "0.0000")]
    df = spark.createDataFrame(rows, "commodity_year int, commodity_code int, p string, i string").selectExpr(
        "commodity_year", "commodity_code",
        "cast(p as decimal(20,4)) as total_premium_amount", "cast(i as decimal(20,4)) as indemnity_amount",
    )
    groups = defaultdict(list)
    for y, c, p, i in rows:
        if p is not None and float(p) > 0 and i is not None:
            groups[(y, c)].append(float(i) / float(p))
    _check_quantiles(loss_ratio_quantiles(df).collect(), groups)
