"""DuckDB SQL stating what the offer, inventory, dealer and findings
queries return, over the source extracts registered as views under their
table names."""

from __future__ import annotations

from catalog_sync.plans.charges_sql import CHARGE_ATTRIBUTES_CTE, CHARGE_EXTRACT_CTE
from catalog_sync.plans.rate_plans_sql import TONIGHT

EFFECTIVE_OFFER_VERSIONS_SQL = f"""SELECT soc, effective_date, expiration_date, service_type, soc_status FROM soc
WHERE effective_date < {TONIGHT} AND (expiration_date IS NULL OR expiration_date > {TONIGHT})"""

OFFER_FEATURE_RATES_SQL = """SELECT s.soc, s.effective_date, f.feature_code, r.rc_type, r.rate,
       s.expiration_date AS soc_expiration_date, f.expiration_date AS feature_expiration_date,
       r.expiration_date AS rate_expiration_date
FROM soc s JOIN rated_feature f ON f.soc = s.soc AND f.effective_date = s.effective_date
JOIN pp_rc_rate r ON r.soc = s.soc AND r.effective_date = s.effective_date AND r.feature_code = f.feature_code"""

IMPORT_MOBILE_NETWORK_CODES_SQL = """SELECT alt_code AS mnc, description AS name, description
FROM ref_code WHERE code_set = 'SIM MNC'"""

UNSEEN_CODES_NULL_AWARE_SQL = """SELECT DISTINCT ngp FROM ctn_inv
WHERE ngp NOT IN (SELECT code FROM ref_code WHERE code_set = 'number_group')"""

NUMBER_LOCATIONS_CTE = """
locs AS (
  SELECT g.code AS location_code, g.alt_code AS alt_location_code,
         (SELECT min(TRY_CAST(m.code AS BIGINT)) FROM ref_code m
          WHERE m.code_set = 'market' AND m.alt_code = substr(g.description, 1, 3)) AS market_id,
         CASE WHEN length(g.description) >= 5 THEN substr(g.description, 5, 200) END AS description
  FROM ref_code g WHERE g.code_set = 'number_group')"""

NUMBER_LOCATIONS_SQL = f"WITH {NUMBER_LOCATIONS_CTE}\nSELECT * FROM locs"


def _exchanges(pool_filter: str, name: str) -> str:
    return f"""
{name}_c AS (
  SELECT substr(ctn, 1, 3) AS npa, substr(ctn, 4, 3) AS nxx,
         count(*) FILTER (WHERE ctn_status = 'AA') AS num_available, min(ngp) AS ngp
  FROM ctn_inv WHERE {pool_filter} GROUP BY ALL),
{name} AS (
  SELECT c.npa, c.nxx, c.npa || c.nxx AS npanxx, l.market_id, l.description,
         l.location_code AS phone_number_location_code, c.num_available,
         coalesce(r.s, {TONIGHT}) AS start_date, CASE WHEN r.npa IS NULL THEN {TONIGHT} ELSE r.e END AS end_date,
         r.npa IS NOT NULL AS has_range
  FROM {name}_c c JOIN locs l ON l.alt_location_code = c.ngp
  LEFT JOIN (SELECT npa, nxx, min(effective_date) AS s, max(expiration_date) AS e FROM npa_nxx_lr
             WHERE expiration_date IS NULL OR expiration_date > {TONIGHT} GROUP BY ALL) r
    ON r.npa = c.npa AND r.nxx = c.nxx)"""


GENERAL_POOL_FILTER = "rtrim(nl) = 'GNRL'"
GENERAL_EXCHANGES_CTES = f"{NUMBER_LOCATIONS_CTE},{_exchanges(GENERAL_POOL_FILTER, 'gen')}"
ALL_EXCHANGES_CTES = f"{_exchanges('true', 'every')}"
EXCHANGE_COLUMNS = "npanxx, market_id, description, phone_number_location_code, num_available, start_date, end_date"

PREFIX_INVENTORY_SQL = f"WITH {GENERAL_EXCHANGES_CTES}\nSELECT {EXCHANGE_COLUMNS} FROM gen"

PREFIX_INVENTORY_ALL_SQL = f"WITH {NUMBER_LOCATIONS_CTE},{ALL_EXCHANGES_CTES}\nSELECT {EXCHANGE_COLUMNS} FROM every"

PREFIX_INVENTORY_ALL_REFRESH_SQL = f"""WITH tonight AS ({PREFIX_INVENTORY_ALL_SQL}),
before AS (SELECT unnest(exchange) FROM catalog_record WHERE exchange IS NOT NULL AND exchange.pool = 'ALL')
SELECT npanxx, market_id, description, phone_number_location_code, num_available, start_date, end_date,
       'NIGHTLY' AS last_mod_by, {TONIGHT} AS last_mod_date FROM tonight
UNION ALL
SELECT npanxx, market_id, description, phone_number_location_code, -1, start_date, end_date,
       CASE WHEN num_available = -1 THEN last_mod_by ELSE 'NIGHTLY' END,
       CASE WHEN num_available = -1 THEN last_mod_date ELSE {TONIGHT} END
FROM before WHERE npanxx NOT IN (SELECT npanxx FROM tonight)"""

SOURCE_QUARANTINE_SQL = """WITH code AS (SELECT code_set, rtrim(alt_code) AS alt, flag FROM ref_code),
found AS (
  SELECT 'soc' AS source_table, rtrim(s.soc) AS item, 'overlap' AS reason FROM soc s
  WHERE EXISTS (SELECT 1 FROM soc o WHERE rtrim(o.soc) = rtrim(s.soc) AND o.effective_date < s.effective_date
                AND (o.expiration_date IS NULL OR o.expiration_date > s.effective_date))
  UNION ALL SELECT 'soc_sub_market', rtrim(sub_market), 'unknown_market' FROM soc_sub_market s
  WHERE trim(sub_market) <> '' AND NOT EXISTS (SELECT 1 FROM code WHERE code_set = 'market' AND alt = rtrim(s.sub_market))
  UNION ALL SELECT 'rated_feature', rtrim(feature_code), 'unknown_feature' FROM rated_feature r
  WHERE NOT EXISTS (SELECT 1 FROM feature f WHERE rtrim(f.feature_code) = rtrim(r.feature_code))
  UNION ALL SELECT 'feature', rtrim(feature_code), 'unmapped_group' FROM feature f
  WHERE NOT EXISTS (SELECT 1 FROM code WHERE code_set = 'charge_type' AND flag = 'Y' AND alt = rtrim(f.feature_group))
  UNION ALL SELECT 'ctn_inv', rtrim(substr(ctn, 1, 6)), 'unknown_location' FROM ctn_inv c
  WHERE NOT EXISTS (SELECT 1 FROM code WHERE code_set = 'number_group' AND alt = rtrim(c.ngp))
  UNION ALL SELECT 'user_alt_system', rtrim(user_name), 'unknown_dealer' FROM user_alt_system u
  WHERE system_id = 400 AND NOT EXISTS (
    SELECT 1 FROM dealer_profile d WHERE regexp_full_match(trim(u.identifier), '[0-9]+')
    AND d.dealer = TRY_CAST(trim(u.identifier) AS BIGINT)))
SELECT source_table, item, reason, count(*) AS num_rows FROM found GROUP BY ALL"""

EXCHANGES_WITHOUT_RANGES_SQL = f"WITH {GENERAL_EXCHANGES_CTES}\nSELECT npa, nxx FROM gen WHERE NOT has_range"

EXCHANGE_RANGE_ENVELOPE_SQL = f"""SELECT npa, nxx, min(effective_date) AS start_date, max(expiration_date) AS end_date
FROM npa_nxx_lr WHERE expiration_date IS NULL OR expiration_date > {TONIGHT} GROUP BY ALL"""

EXCHANGE_AVAILABILITY_COUNTS_SQL = """SELECT ngp, count(*) AS total,
       count(*) FILTER (WHERE ctn_status = 'AA') AS available_all,
       count(*) FILTER (WHERE ctn_status = 'AA' AND rtrim(nl) = 'GNRL') AS available_general
FROM ctn_inv GROUP BY ngp"""

SYNC_FINDINGS_SQL = f"""WITH {CHARGE_ATTRIBUTES_CTE},{CHARGE_EXTRACT_CTE},{GENERAL_EXCHANGES_CTES},{ALL_EXCHANGES_CTES}
SELECT 'attribute' AS kind, charge_code AS item,
       'WARNING:  Charge ' || charge_code || ' requires additional information.' AS message FROM attrs
UNION ALL
SELECT 'charge', charge_code, 'New Charge #' || CAST(row_number() OVER (ORDER BY charge_code) AS VARCHAR)
       || ' (' || charge_code || ') created of type ' || charge_type_code FROM extract
UNION ALL
SELECT 'exchange', npa || nxx, 'WARNING:  NPA/NXX ' || npa || '/' || nxx || ' not found in npa_nxx_lr table.'
FROM gen WHERE NOT has_range
UNION ALL
SELECT 'exchange_all', npa || nxx, 'WARNING:  pagNPA/NXX ' || npa || '/' || nxx || ' not found in npa_nxx_lr table.'
FROM every WHERE NOT has_range"""

DEALER_MATCH_CTE = """
u AS (
  SELECT *, CASE WHEN regexp_full_match(trim(identifier), '[0-9]+') THEN TRY_CAST(trim(identifier) AS BIGINT) END
    AS dealer FROM user_alt_system),
dep AS (
  SELECT p.dealer, CASE WHEN max(t.flag) = 'N' THEN 'N' WHEN max(t.flag) IS NULL OR max(t.flag) = 'Y' THEN 'Y'
                        ELSE 'N' END AS flag
  FROM dealer_profile p JOIN (SELECT DISTINCT code, flag FROM ref_code WHERE code_set = 'dealer_type') t
    ON t.code = p.sales_channel
  GROUP BY p.dealer),
arc AS (
  SELECT dealer, CASE WHEN bool_or(coalesce(archive_ind = 'Y', false)) THEN 'Y' ELSE 'N' END AS flag
  FROM dealer_profile GROUP BY dealer)"""

DEALER_DEPOSIT_FLAG_SQL = f"""WITH {DEALER_MATCH_CTE}
SELECT u.user_name, u.identifier, CASE WHEN dep.dealer IS NOT NULL THEN dep.flag ELSE u.deposit_allow_ind END
  AS deposit_allow_ind
FROM u LEFT JOIN dep ON dep.dealer = u.dealer WHERE u.system_id = 400"""

DEALER_ARCHIVE_FLAG_SQL = f"""WITH {DEALER_MATCH_CTE}
SELECT u.user_name, u.system_id, CASE WHEN arc.dealer IS NOT NULL THEN arc.flag ELSE u.archive_ind END AS archive_ind
FROM u LEFT JOIN arc ON arc.dealer = u.dealer"""

IMPORT_USER_ATTRIBUTES_SQL = f"""WITH {DEALER_MATCH_CTE}
SELECT u.system_id, u.user_name, u.field_name, u.identifier,
       CASE WHEN u.system_id = 400 AND dep.dealer IS NOT NULL THEN dep.flag ELSE u.deposit_allow_ind END
         AS deposit_allow_ind,
       CASE WHEN arc.dealer IS NOT NULL THEN arc.flag ELSE u.archive_ind END AS archive_ind
FROM u LEFT JOIN dep ON dep.dealer = u.dealer LEFT JOIN arc ON arc.dealer = u.dealer"""

MARKET_NUMBER_AVAILABILITY_SQL = f"""WITH {GENERAL_EXCHANGES_CTES},{ALL_EXCHANGES_CTES},
g AS (SELECT market_id, count(*) AS ge, sum(num_available) AS ag FROM gen GROUP BY market_id),
a AS (SELECT market_id, count(*) AS ae, sum(num_available) AS aa FROM every GROUP BY market_id)
SELECT coalesce(g.market_id, a.market_id) AS market_id, coalesce(g.ge, 0) AS general_exchanges,
       coalesce(g.ag, 0) AS available_general, coalesce(a.ae, 0) AS all_exchanges,
       coalesce(a.aa, 0) AS available_all
FROM g FULL JOIN a ON g.market_id IS NOT DISTINCT FROM a.market_id"""
