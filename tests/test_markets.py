"""Market snapshots against a plain-Python reading of the archive lines, and from ZIP archives."""

import datetime as dt
import re
import zipfile
from collections import defaultdict

import pytest

from fieldledger.plans.markets import MARKET_DATASETS, SNAPSHOT_COLUMNS, market_snapshots

from .conftest import bag

INTS = {"commodity_year", "commodity_code", "practice_code", "state_code", "month_number", "draw_number"}
DATED = re.compile(r"([0-9]{8})(_Qtr[0-9]+)?\.txt$")


def plain_snapshots(lines, codes, as_of=None, every=False):
    """Expected rows, from whole files held in memory."""
    files, named = defaultdict(dict), {}
    for r in codes:
        if r.commodity_year >= named.get(r.commodity_code, (0,))[0]:
            named[r.commodity_code] = (r.commodity_year, r.commodity_name.strip())
    for r in lines:
        files[r.archive, r.member][r.line_no] = r.line
    groups = defaultdict(list)
    for archive, member in files:
        for dataset, code in MARKET_DATASETS.items():
            if code in member and DATED.search(member) and 1 in files[archive, member]:
                day = dt.datetime.strptime(DATED.search(member)[1], "%Y%m%d").date()
                if as_of is None or day <= as_of:
                    groups[dataset, int(member[:4])].append((-day.toordinal(), member, archive))
    out = []
    for (dataset, year), found in groups.items():
        for day, member, archive in sorted(found)[: None if every else 1]:
            text = files[archive, member]
            header = [h.strip().lower().replace(" ", "_") for h in text[1].split("|")]
            for no, line in text.items():
                if no == 1 or not line.strip():
                    continue
                row = {h: v.strip() for h, v in zip(header, line.split("|")) if v.strip() not in ("", "NA")}
                row |= {"dataset": dataset, "year": year, "file_date": dt.date.fromordinal(-day)}
                for c in row.keys() - {"dataset", "year", "file_date", "factor_name"}:
                    row[c] = int(row[c]) if c in INTS else dt.datetime.strptime(row[c], "%Y%m%d").date() if c == "sales_effective_date" else float(row[c])
                row["commodity_name"] = named.get(row.get("commodity_code"), (0, None))[1]
                out.append(tuple(row.get(c) for c in SNAPSHOT_COLUMNS))
    return out


@pytest.fixture(scope="module")
def landed(spark, small):
    return [spark.read.parquet(f"{small}/{t}.parquet") for t in ("archive_lines", "commodity_codes")]


def test_snapshots_equal_the_plain_reading(landed):
    rows = [df.collect() for df in landed]
    assert bag(market_snapshots(*landed).collect()) == bag(plain_snapshots(*rows))
    day = dt.date(2021, 6, 30)
    assert bag(market_snapshots(*landed, mode="as_of", as_of=day).collect()) == bag(plain_snapshots(*rows, as_of=day))
    every = market_snapshots(*landed, datasets="lgm", mode="all").collect()
    assert bag(every) == bag(r for r in plain_snapshots(*rows, every=True) if r[0] == "lgm") and every
    with pytest.raises(ValueError, match="drp_draw"):
        market_snapshots(*landed, datasets="eggs")


def write_zip(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)
