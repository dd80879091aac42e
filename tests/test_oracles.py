"""Each first-night and two-night query against its DuckDB statement, on
the smallest tables and on the copy with NULLs, repeated rows and keys."""

from __future__ import annotations

import os

import pytest

from catalog_sync import jobs
from catalog_sync.plans import charges_sql, inventory_sql, links_sql, packages_sql, rate_plans_sql
from tests.oracle import assert_same, duck

CASES = {
    "effective_offer_versions": (jobs.effective_offer_versions, inventory_sql.EFFECTIVE_OFFER_VERSIONS_SQL),
    "offer_feature_rates": (jobs.offer_feature_rates, inventory_sql.OFFER_FEATURE_RATES_SQL),
    "plan_extract": (jobs.plan_extract, rate_plans_sql.PLAN_EXTRACT_SQL),
    "plan_expire": (jobs.plan_expire, rate_plans_sql.PLAN_EXPIRE_SQL),
    "plan_merge_actions": (jobs.plan_merge_actions, rate_plans_sql.PLAN_MERGE_ACTIONS_SQL),
    "plan_id_assignment": (jobs.plan_id_assignment, rate_plans_sql.PLAN_ID_ASSIGNMENT_SQL),
    "plan_history_backfill": (jobs.plan_history_backfill, rate_plans_sql.PLAN_HISTORY_BACKFILL_SQL),
    "plan_spending_limit": (jobs.plan_spending_limit, rate_plans_sql.PLAN_SPENDING_LIMIT_SQL),
    "plan_charge_overrides": (jobs.plan_charge_overrides, links_sql.PLAN_CHARGE_OVERRIDES_SQL),
    "package_extract": (jobs.package_extract, packages_sql.PACKAGE_EXTRACT_SQL),
    "package_merge_actions": (jobs.package_merge_actions, packages_sql.PACKAGE_MERGE_ACTIONS_SQL),
    "package_id_assignment": (jobs.package_id_assignment, packages_sql.PACKAGE_ID_ASSIGNMENT_SQL),
    "charge_attributes": (jobs.charge_attributes, charges_sql.CHARGE_ATTRIBUTES_SQL),
    "charge_extract": (jobs.charge_extract, charges_sql.CHARGE_EXTRACT_SQL),
    "charge_conflicts": (jobs.charge_conflicts, charges_sql.CHARGE_CONFLICTS_SQL),
    "charge_merge_changed_source": (jobs.charge_merge_changed_source, charges_sql.CHARGE_HISTORY_CHANGED_SOURCE_SQL),
    "feature_title_case": (jobs.feature_title_case, charges_sql.FEATURE_TITLE_CASE_SQL),
    "optional_package_staging": (jobs.optional_package_staging, links_sql.OPTIONAL_PACKAGE_STAGING_SQL),
    "plan_total_price_first_night": (jobs.plan_total_price_first_night, links_sql.PLAN_TOTAL_PRICE_FIRST_NIGHT_SQL),
    "plan_charge_staging": (jobs.plan_charge_staging, links_sql.PLAN_CHARGE_STAGING_SQL),
    "package_charge_staging": (jobs.package_charge_staging, links_sql.PACKAGE_CHARGE_STAGING_SQL),
    "package_rule_edges": (jobs.package_rule_edges, links_sql.PACKAGE_RULE_EDGES_SQL),
    "package_reduced_edges": (jobs.package_reduced_edges, links_sql.PACKAGE_REDUCED_EDGES_SQL),
    "package_bogo_edges": (jobs.package_bogo_edges, links_sql.PACKAGE_BOGO_EDGES_SQL),
    "package_conflict_edges": (jobs.package_conflict_edges, links_sql.PACKAGE_CONFLICT_EDGES_SQL),
    "package_edge_staging": (jobs.package_edge_staging, links_sql.PACKAGE_EDGE_STAGING_SQL),
    "import_mobile_network_codes": (jobs.import_mobile_network_codes, inventory_sql.IMPORT_MOBILE_NETWORK_CODES_SQL),
    "unseen_codes_null_aware": (jobs.unseen_codes_null_aware, inventory_sql.UNSEEN_CODES_NULL_AWARE_SQL),
    "number_locations": (jobs.number_locations, inventory_sql.NUMBER_LOCATIONS_SQL),
    "prefix_inventory": (jobs.prefix_inventory, inventory_sql.PREFIX_INVENTORY_SQL),
    "prefix_inventory_all": (jobs.prefix_inventory_all, inventory_sql.PREFIX_INVENTORY_ALL_SQL),
    "exchanges_without_ranges": (jobs.exchanges_without_ranges, inventory_sql.EXCHANGES_WITHOUT_RANGES_SQL),
    "exchange_range_envelope": (jobs.exchange_range_envelope, inventory_sql.EXCHANGE_RANGE_ENVELOPE_SQL),
    "exchange_availability_counts": (jobs.exchange_availability_counts,
                                     inventory_sql.EXCHANGE_AVAILABILITY_COUNTS_SQL),
    "sync_findings": (jobs.sync_findings, inventory_sql.SYNC_FINDINGS_SQL),
    "prefix_inventory_all_refresh": (jobs.prefix_inventory_all_refresh,
                                     inventory_sql.PREFIX_INVENTORY_ALL_REFRESH_SQL),
    "source_quarantine": (jobs.source_quarantine, inventory_sql.SOURCE_QUARANTINE_SQL),
    "package_edge_invalidation": (jobs.package_edge_invalidation, links_sql.PACKAGE_EDGE_INVALIDATION_SQL),
    "market_number_availability": (jobs.market_number_availability,
                                   inventory_sql.MARKET_NUMBER_AVAILABILITY_SQL),
    "dealer_deposit_flag": (jobs.dealer_deposit_flag, inventory_sql.DEALER_DEPOSIT_FLAG_SQL),
    "dealer_archive_flag": (jobs.dealer_archive_flag, inventory_sql.DEALER_ARCHIVE_FLAG_SQL),
    "import_user_attributes": (jobs.import_user_attributes, inventory_sql.IMPORT_USER_ATTRIBUTES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_statement(spark, folder, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), con, sql)
