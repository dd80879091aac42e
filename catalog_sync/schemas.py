"""Schemas of the catalog tables the nightly sync maintains.

Dates are ``timestamp_ntz`` (second precision, no zone), money is
``decimal(18,2)``, surrogate IDs are ``long`` and flags are one-letter text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIT = "last_mod_by string, last_mod_date timestamp_ntz"

RATE_PLAN = (
    "rate_plan_id long, rate_plan_code string, market_id long, rate_plan_type_code string, "
    "service_type_code string, activation_level_code string, status_code string, name string, "
    "default_contract_id long, zone_code string, standard_bucket int, other_bucket int, mtm_bucket int, "
    "additional_cost_per_unit decimal(18,2), price decimal(18,2), start_date timestamp_ntz, "
    "end_date timestamp_ntz, expired string, min_services int, max_services int, external_id long, "
    "spending_limit decimal(18,2), total_recurring_charge decimal(18,2), " + AUDIT
)

PACKAGE = (
    "package_id long, package_code string, price_charge_code string, package_type_code string, "
    "service_type_code string, activation_level_code string, name string, price decimal(18,2), "
    "start_date timestamp_ntz, end_date timestamp_ntz, expired string, external_id long, "
    "duration int, duration_ind string, " + AUDIT
)

CHARGE = (
    "charge_id long, charge_code string, conflict_code string, charge_type_code string, "
    "charge_sub_type_code string, service_type_code string, priority int, name string, "
    "description string, frequency int, num_occurrences int, default_price decimal(18,2), "
    "is_displayed_on_bill string, prorate_type_code string, feature_attribute_name string, "
    "requires_new_phone_number string, switch_add_command string, switch_delete_command string, "
    "start_date timestamp_ntz, end_date timestamp_ntz, external_ind string, " + AUDIT
)

RATE_PLAN_AVAILABILITY = (
    "rate_plan_id long, rate_plan_type_code string, start_date timestamp_ntz, end_date timestamp_ntz, expired string"
)

RATE_PLAN_PACKAGES = (
    "rate_plan_id long, package_id long, start_date timestamp_ntz, end_date timestamp_ntz, "
    "relationship_code string, price decimal(18,2), mandatory_ind string"
)

RATE_PLAN_CHARGES = (
    "rate_plan_id long, charge_id long, start_date timestamp_ntz, end_date timestamp_ntz, "
    "relationship_code string, price decimal(18,2)"
)

PACKAGE_CHARGES = (
    "package_id long, charge_id long, start_date timestamp_ntz, end_date timestamp_ntz, "
    "relationship_code string, price decimal(18,2)"
)

CHARGE_RELATIONSHIPS = (
    "charge_id long, related_charge_id long, charge_code string, related_charge_code string, "
    "conflict_code string, default_relationship_code string, relationship_code string, "
    "start_date timestamp_ntz, end_date timestamp_ntz, " + AUDIT
)

PACKAGE_RELATIONSHIPS = (
    "package_id long, related_package_id long, package_code string, related_package_code string, "
    "alt_package_code string, alt_related_package_code string, "
    "default_relationship_code string, relationship_code string, start_date timestamp_ntz, "
    "end_date timestamp_ntz, expired string, " + AUDIT
)

PLAN_PACKAGE_OVERRIDES = (
    "rate_plan_code string, package_code string, relationship_code string, "
    "is_runtime_relationship string, " + AUDIT
)

PLAN_CHARGE_OVERRIDES = "rate_plan_code string, charge_code string, relationship_code string"

CHARGE_ATTRIBUTES = "charge_code string, feature_attribute_name string"

MOBILE_NETWORK = "mnc string, name string, description string"

PHONE_NUMBER_LOCATION = (
    "location_code string, alt_location_code string, market_id long, description string"
)

NPANXX = (
    "npanxx string, market_id long, description string, phone_number_location_code string, "
    "num_available long, start_date timestamp_ntz, end_date timestamp_ntz, " + AUDIT
)

OFFER_PARAMS = (
    "soc_cd string, item_cd string, param_name string, description string, populate_level string, "
    "param_category string, param_type string"
)

LOCATION_COMP_LINK = "location_id long, comp_id string"

PROCESS_LOG = "event_id long, server_start_date timestamp_ntz"

CATALOG_TABLES = {
    "rate_plan": RATE_PLAN,
    "package": PACKAGE,
    "charge": CHARGE,
    "rate_plan_availability": RATE_PLAN_AVAILABILITY,
    "rate_plan_packages": RATE_PLAN_PACKAGES,
    "rate_plan_charges": RATE_PLAN_CHARGES,
    "package_charges": PACKAGE_CHARGES,
    "charge_relationships": CHARGE_RELATIONSHIPS,
    "package_relationships": PACKAGE_RELATIONSHIPS,
    "plan_charge_overrides": PLAN_CHARGE_OVERRIDES,
    "charge_attributes": CHARGE_ATTRIBUTES,
    "mobile_network": MOBILE_NETWORK,
    "phone_number_location": PHONE_NUMBER_LOCATION,
    "npanxx": NPANXX,
    "pag_npanxx": NPANXX,
    "offer_params": OFFER_PARAMS,
    "location_comp_link": LOCATION_COMP_LINK,
}


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty table with the given DDL schema (a first night's target)."""
    return spark.createDataFrame([], ddl)


def empty_catalog(spark: SparkSession) -> dict[str, DataFrame]:
    """Every catalog table, empty."""
    return {name: empty(spark, ddl) for name, ddl in CATALOG_TABLES.items()}
