"""Versioned tables: type changes, loads that stop halfway, and lookup by name."""

import pytest

from fieldledger.plans.actuarial import scan_dataset
from fieldledger.plans.archives import load_archives

from .conftest import bag
from .test_archives import lines_of


def test_stored_tables_are_found_by_the_names_of_their_files(spark, scratch):
    # Made-up archive lines of a crop table and two livestock tables.
    files = {
        ("a.zip", "2021_A01010_BaseRate_YTD.txt"): ["adm_insurance_offer_id|reference_rate", "1|0.5", "9|0.1"],
        ("b.zip", "2021_A00831_ADMDrpDraw_Quarterly_20210410_Qtr1.txt"): ["commodity_year|draw_value", "2021|4"],
        ("c.zip", "2021_ADMLivestockLgm_Daily_20210314.txt"): ["commodity_year|expected_margin", "2021|7"],
    }
    load_archives(lines_of(spark, files), scratch)
    by_name, by_code = (scan_dataset(spark, scratch, n, years=[2021]) for n in ("base_RaTe", "a01010"))
    assert bag(by_name.collect()) == bag(by_code.collect()) and by_code.count() == 2
    assert scan_dataset(spark, scratch, "drp_draw").first().draw_value == 4
    assert scan_dataset(spark, scratch, "lgm").first().expected_margin == 7
    with pytest.raises(ValueError, match="several.*BaseRate"):
        scan_dataset(spark, scratch, "a0")
