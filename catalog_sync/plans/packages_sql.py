"""DuckDB SQL stating what the package queries return, over the source
extracts registered as views under their table names."""

from __future__ import annotations

from catalog_sync.plans.rate_plans_sql import LAST_NIGHT, TONIGHT, _t


def package_extract_ctes(at: str, name: str) -> str:
    """CTEs ending in ``name``: the package extract at ``at``."""
    return f"""
{name}_v AS (
  SELECT {_t('soc')} AS code, s.effective_date, {_t('soc_description')} AS name, t.code AS package_type_code,
         nullif(concat(coalesce({_t('product_type')}, ''), coalesce({_t('product_sub_type')}, '')), '') AS alt_service,
         {_t('soc_level_code')} AS level, sale_eff_date, sale_exp_date, external_id
  FROM soc s JOIN (SELECT alt_code, min(code) AS code FROM ref_code WHERE code_set = 'package_type'
                   GROUP BY alt_code) t ON t.alt_code = {_t('s.service_type')}
  WHERE {_t('soc_status')} = 'A' AND {_t('for_sale_ind')} = 'Y'
    AND s.effective_date < {at} AND (s.expiration_date IS NULL OR s.expiration_date > {at})
    AND (sale_exp_date IS NULL OR sale_exp_date > {at})),
{name}_pr AS (
  SELECT f.code, f.effective_date, f.fc, r.rate
  FROM (SELECT {_t('soc')} AS code, effective_date, {_t('feature_code')} AS fc FROM rated_feature
        WHERE effective_date < {at} AND (expiration_date IS NULL OR expiration_date > {at})) f
  JOIN (SELECT {_t('soc')} AS code, effective_date, {_t('feature_code')} AS fc, rate FROM pp_rc_rate
        WHERE effective_date < {at} AND (expiration_date IS NULL OR expiration_date > {at})) r
    ON r.code = f.code AND r.effective_date = f.effective_date AND r.fc = f.fc),
{name}_rows AS (
  SELECT v.*, p.fc, p.rate,
         row_number() OVER (PARTITION BY v.code ORDER BY p.rate DESC NULLS LAST, v.effective_date DESC, p.fc DESC) AS rn
  FROM {name}_v v JOIN {name}_pr p ON p.code = v.code AND p.effective_date = v.effective_date),
{name} AS (
  SELECT r.code AS package_code, r.fc AS price_charge_code, r.package_type_code,
         coalesce((SELECT min(code) FROM ref_code WHERE code_set = 'service_type' AND alt_code = r.alt_service), 'PCS')
           AS service_type_code,
         coalesce((SELECT min(code) FROM ref_code WHERE code_set = 'activation_level' AND alt_code = r.level), 'S')
           AS activation_level_code,
         r.name, CAST(r.rate AS DECIMAL(18,2)) AS price, r.sale_eff_date AS start_date, r.sale_exp_date AS end_date,
         r.external_id
  FROM {name}_rows r WHERE rn = 1)"""


def live_package_ctes(at: str, name: str) -> str:
    """CTEs ending in ``name``: extract rows at ``at`` that have started and not ended."""
    return f"""{package_extract_ctes(at, name + '_all')},
{name} AS (
  SELECT * FROM {name}_all
  WHERE start_date < {at} AND (end_date IS NULL OR end_date > {at}))"""


def open_package_ctes(at: str, name: str) -> str:
    """CTEs ending in ``name``: extract rows at ``at`` whose end is open."""
    return f"""{package_extract_ctes(at, name + '_all')},
{name} AS (SELECT * FROM {name}_all WHERE end_date IS NULL OR end_date > {at})"""


PACKAGE_EXTRACT_SQL = f"WITH {package_extract_ctes(TONIGHT, 'e')}\nSELECT * FROM e"

PACKAGE_MERGE_ACTIONS_SQL = f"""WITH {package_extract_ctes(LAST_NIGHT, 'c')},
{package_extract_ctes(TONIGHT, 'e')},
x AS (
  SELECT c.package_code FROM c
  WHERE (c.end_date IS NULL OR c.end_date > {TONIGHT})
    AND NOT EXISTS (
      SELECT 1 FROM soc s
      WHERE {_t('s.soc')} = c.package_code AND {_t('s.soc_status')} = 'A' AND {_t('s.for_sale_ind')} = 'Y'
        AND {_t('s.service_type')} IS NOT NULL AND {_t('s.service_type')} NOT IN ('P', 'M')
        AND s.effective_date < {TONIGHT} AND (s.expiration_date IS NULL OR s.expiration_date > {TONIGHT})
        AND (s.sale_exp_date IS NULL OR s.sale_exp_date > {TONIGHT})
        AND s.external_id IS NOT DISTINCT FROM c.external_id)),
live AS (SELECT * FROM c WHERE package_code NOT IN (SELECT package_code FROM x)),
from_e AS (
  SELECT e.package_code,
    CASE
      WHEN l.package_code IS NULL THEN
        CASE WHEN e.package_code IN (SELECT package_code FROM x) THEN 'expire_insert' ELSE 'insert' END
      WHEN coalesce(l.price_charge_code <> e.price_charge_code, false) OR coalesce(l.name <> e.name, false)
        OR coalesce(l.price <> e.price, false) OR coalesce(l.start_date <> e.start_date, false)
        OR l.end_date IS DISTINCT FROM e.end_date
        OR l.service_type_code IS DISTINCT FROM e.service_type_code
        OR l.activation_level_code IS DISTINCT FROM e.activation_level_code
        OR coalesce(l.external_id, 0) <> coalesce(e.external_id, 0) THEN 'version'
      ELSE 'keep' END AS action
  FROM e LEFT JOIN live l ON l.package_code = e.package_code),
only_c AS (
  SELECT c.package_code, CASE WHEN c.package_code IN (SELECT package_code FROM x) THEN 'expire' ELSE 'keep' END
  FROM c WHERE c.package_code NOT IN (SELECT package_code FROM e))
SELECT * FROM from_e UNION ALL SELECT * FROM only_c"""

PACKAGE_ID_ASSIGNMENT_SQL = f"""WITH {package_extract_ctes(LAST_NIGHT, 'c')},
{package_extract_ctes(TONIGHT, 'e')}
SELECT package_code, (SELECT count(*) FROM c) + row_number() OVER (ORDER BY package_code) AS package_id
FROM e WHERE package_code NOT IN (SELECT package_code FROM c)"""
