"""Layouts, key lists and column-name rules of the insurance datasets."""

from __future__ import annotations

import re

# Pool: the actuarial unit a county yield history describes.
POOL_KEYS = ("state_code", "county_code", "commodity_code", "type_code", "practice_code")
# Election: what a producer chooses within a pool.
ELECTION_KEYS = ("unit_structure_code", "insurance_plan_code", "coverage_type_code", "coverage_level_percent")
# Election keys after recoding unit structure and plan.
RECODED_ELECTION_KEYS = ("unit_structure_recode", "insurance_plan_recode", "coverage_type_code", "coverage_level_percent")
# Keys stored as numbers so that padded and unpadded codes join.
NUMERIC_KEYS = POOL_KEYS + ("commodity_year", "record_category_code", "insurance_plan_code", "coverage_level_percent")

# Cause-of-loss archive lines: 30 pipe-separated fields, in file order, with types.
CAUSE_OF_LOSS_LAYOUT = (
    ("commodity_year", "int"),
    ("state_code", "int"),
    ("state_abbrv", "string"),
    ("county_code", "int"),
    ("county_name", "string"),
    ("commodity_code", "int"),
    ("commodity_name", "string"),
    ("insurance_plan_code", "int"),
    ("insurance_plan_abbrv", "string"),
    ("delivery_type", "string"),
    ("stage_code", "string"),
    ("col_code", "int"),
    ("col_name", "string"),
    ("month_of_loss_code", "int"),
    ("month_of_loss_name", "string"),
    ("year_of_loss", "int"),
    ("policies_earning_prem", "bigint"),
    ("policies_indemnified", "bigint"),
    ("net_planted_qty", "double"),
    ("net_endorsed_acres", "double"),
    ("liability", "decimal(20,4)"),
    ("total_premium", "decimal(20,4)"),
    ("producer_paid_premium", "decimal(20,4)"),
    ("subsidy", "decimal(20,4)"),
    ("state_subsidy", "decimal(20,4)"),
    ("addnl_subsidy", "decimal(20,4)"),
    ("efa_prem_discount", "decimal(20,4)"),
    ("indemnified_quantity", "double"),
    ("indem_amount", "decimal(20,4)"),
    ("loss_ratio", "double"),
)

# Business detail (type, practice and unit structure) columns, in published order.
BUSINESS_DETAIL_COLUMNS = (
    "commodity_year", "state_code", "state_name", "state_abbreviation", "county_code", "county_name",
    "commodity_code", "commodity_name", "insurance_plan_code", "insurance_plan_abbreviation",
    "coverage_type_code", "coverage_level_percent", "delivery_id", "type_code", "type_name",
    "practice_code", "practice_name", "unit_structure_code", "unit_structure_name",
    "net_reporting_level_amount", "reporting_level_type", "liability_amount", "total_premium_amount",
    "subsidy_amount", "indemnity_amount", "loss_ratio", "endorsed_commodity_reporting_level_amount",
)

# Dimension key of a business detail row across releases.
BUSINESS_RELEASE_KEYS = (
    "commodity_year", "state_code", "county_code", "commodity_code", "insurance_plan_code",
    "coverage_type_code", "coverage_level_percent", "delivery_id", "type_code", "practice_code",
    "unit_structure_code", "reporting_level_type",
)

# Livestock rate snapshot rows as typed by their declared layout.
LIVESTOCK_RATE_LAYOUT = (
    ("source_file", "string"),
    ("reinsurance_year", "int"),
    ("commodity_year", "int"),
    ("commodity_code", "int"),
    ("type_code", "int"),
    ("practice_code", "int"),
    ("sales_effective_date", "date"),
    ("endorsement_length", "int"),
    ("expected_end_value", "double"),
    ("coverage_level_percent", "double"),
    ("coverage_price", "double"),
    ("rate", "double"),
    ("state_abbreviation", "string"),
)

# Dairy Revenue Protection archive lines: the 31 fields of a headerless file, in order.
DRP_LAYOUT = (
    ("reinsurance_year", "int"),
    ("commodity_year", "int"),
    ("location_state_code", "int"),
    ("location_state_abbreviation", "string"),
    ("location_county_code", "int"),
    ("location_county_name", "string"),
    ("commodity_code", "int"),
    ("commodity_name", "string"),
    ("insurance_plan_code", "int"),
    ("insurance_plan_name", "string"),
    ("coverage_type_code", "string"),
    ("coverage_type_description", "string"),
    ("type_code", "int"),
    ("type_code_name", "string"),
    ("practice_code", "int"),
    ("practice_code_name", "string"),
    ("sales_effective_date", "timestamp_ntz"),
    ("coverage_level_percent", "double"),
    ("protection_factor", "double"),
    ("class_price_weighting_factor", "double"),
    ("component_price_weighting_factor", "double"),
    ("declared_butterfat_test", "double"),
    ("declared_protein_test", "double"),
    ("endorsements_earning_premium", "bigint"),
    ("endorsements_indemnified", "bigint"),
    ("net_declared_covered_milk_production", "double"),
    ("subsidy_amount", "decimal(20,4)"),
    ("total_premium_amount", "decimal(20,4)"),
    ("producer_premium_amount", "decimal(20,4)"),
    ("liability_amount", "decimal(20,4)"),
    ("indemnity_amount", "decimal(20,4)"),
)

# Livestock Gross Margin archive lines: the 57 fields of a headerless file, in
# order. The numbered monthly columns stay wide, as published.
LGM_LAYOUT = (
    ("reinsurance_year", "int"),
    ("commodity_year", "int"),
    ("location_state_code", "int"),
    ("location_state_abbreviation", "string"),
    ("location_county_code", "int"),
    ("location_county_name", "string"),
    ("commodity_code", "int"),
    ("commodity_name", "string"),
    ("insurance_plan_code", "int"),
    ("insurance_plan_name", "string"),
    ("type_code", "int"),
    ("type_code_name", "string"),
    ("practice_code", "int"),
    ("practice_code_name", "string"),
    ("sales_effective_date", "timestamp_ntz"),
    ("target_marketings_1", "double"),
    ("target_marketings_2", "double"),
    ("target_marketings_3", "double"),
    ("target_marketings_4", "double"),
    ("target_marketings_5", "double"),
    ("target_marketings_6", "double"),
    ("target_marketings_7", "double"),
    ("target_marketings_8", "double"),
    ("target_marketings_9", "double"),
    ("target_marketings_10", "double"),
    ("target_marketings_11", "double"),
    ("corn_equivalent_2", "double"),
    ("corn_equivalent_3", "double"),
    ("corn_equivalent_4", "double"),
    ("corn_equivalent_5", "double"),
    ("corn_equivalent_6", "double"),
    ("corn_equivalent_7", "double"),
    ("corn_equivalent_8", "double"),
    ("corn_equivalent_9", "double"),
    ("corn_equivalent_10", "double"),
    ("corn_equivalent_11", "double"),
    ("soybean_meal_equivalent_2", "double"),
    ("soybean_meal_equivalent_3", "double"),
    ("soybean_meal_equivalent_4", "double"),
    ("soybean_meal_equivalent_5", "double"),
    ("soybean_meal_equivalent_6", "double"),
    ("soybean_meal_equivalent_7", "double"),
    ("soybean_meal_equivalent_8", "double"),
    ("soybean_meal_equivalent_9", "double"),
    ("soybean_meal_equivalent_10", "double"),
    ("soybean_meal_equivalent_11", "double"),
    ("endorsements_earning_premium", "bigint"),
    ("endorsements_indemnified", "bigint"),
    ("deductible", "double"),
    ("live_cattle_target_weight_quantity", "double"),
    ("feeder_cattle_target_weight_quantity", "double"),
    ("corn_target_weight_quantity", "double"),
    ("liability_amount", "decimal(20,4)"),
    ("total_premium_amount", "decimal(20,4)"),
    ("subsidy_amount", "decimal(20,4)"),
    ("producer_premium_amount", "decimal(20,4)"),
    ("indemnity_amount", "decimal(20,4)"),
)

# Names that are codes or ids: always text before any key normalisation.
_TEXT_CODE_NAME = re.compile(r"(_code$|_id$|class_code|sub_class)", re.IGNORECASE)
# Names never guessed to be numeric when profiling text columns.
_NOT_NUMERIC_NAME = re.compile(
    r"(_code$|_id$|^state_|^county_|^commodity_|^type_code|^class_code|^sub_class|^record_type"
    r"|^program_type|^unit_structure|^insurance_plan_code)",
    re.IGNORECASE,
)


def is_code_name(name: str) -> bool:
    """Column names that hold codes and must stay text."""
    return bool(_TEXT_CODE_NAME.search(name))


def never_numeric_name(name: str) -> bool:
    """Column names excluded from numeric guessing by name alone."""
    return bool(_NOT_NUMERIC_NAME.search(name))
