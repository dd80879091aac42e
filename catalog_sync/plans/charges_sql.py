"""DuckDB SQL stating what the charge queries return, over the source
extracts registered as views under their table names."""

from __future__ import annotations

from catalog_sync.plans.rate_plans_sql import _t


def title_case_sql(col: str) -> str:
    """Each run of letters and digits capitalised, the rest lower case."""
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({col}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '') END")


CHARGE_ATTRIBUTES_CTE = f"""
attrs AS (
  SELECT {_t('feature_code')} AS charge_code,
         CASE WHEN msisdn_ind = 'Y' THEN 'MSISDN' ELSE '<NOT DETERMINED>' END AS feature_attribute_name
  FROM feature WHERE csm_param_req_ind = 'Y')"""

def charge_extract_ctes(source: str = "feature", name: str = "extract") -> str:
    """CTEs ending in ``name``: the charge extract of the feature table ``source``."""
    return f"""
{name}_ct AS (SELECT alt_code, min(code) AS code, min_by(int_value, code) AS occ FROM ref_code
       WHERE code_set = 'charge_type' AND flag = 'Y' GROUP BY alt_code),
{name}_fx AS (
  SELECT f.*, {_t('f.feature_code')} AS charge_code, ct.code AS t, ct.occ,
         nullif(trim(f.feature_desc), '') AS d
  FROM {source} f JOIN {name}_ct ct ON ct.alt_code = {_t('f.feature_group')}),
{name} AS (
  SELECT charge_code,
    CASE WHEN t = 'FEE' AND charge_code LIKE 'ACT%' THEN 'ACT' WHEN fm_type IS NOT NULL THEN 'MIN' ELSE t END
      AS charge_type_code,
    CASE WHEN t = 'FEE' AND charge_code LIKE 'ACT%' THEN NULL
         WHEN fm_type IS NOT NULL THEN coalesce((SELECT min(code) FROM ref_code
                                                 WHERE code_set = 'charge_sub_type' AND alt_code = fx.fm_type), '*')
    END AS charge_sub_type_code,
    coalesce((SELECT min(code) FROM ref_code WHERE code_set = 'service_type' AND alt_code =
       nullif(concat(coalesce({_t('product_type')}, ''), coalesce({_t('product_sub_type')}, '')), '')), 'PCS')
      AS service_type_code,
    mps_rating_priority AS priority,
    substr(d, 1, 40) AS name,
    {title_case_sql('d')} AS description,
    CASE WHEN dup_ftr_allow_ind = 'N' THEN {_t('mps_feature_code')} END AS conflict_code,
    occ AS num_occurrences,
    coalesce(online_display_ind, 'Y') AS is_displayed_on_bill,
    (SELECT min(code) FROM ref_code WHERE code_set = 'prorate_type' AND alt_code = {_t('fx.proration_ind')})
      AS prorate_type_code,
    CASE WHEN msisdn_ind = 'Y' THEN 'MSISDN' WHEN csm_param_req_ind = 'Y' THEN '<NOT DETERMINED>' END
      AS feature_attribute_name,
    CASE WHEN switch_act_needed = 'Y' THEN switch_code END AS switch_add_command,
    CASE WHEN switch_act_needed = 'Y' THEN switch_code END AS switch_delete_command,
    external_ind
  FROM {name}_fx fx)"""

CHARGE_EXTRACT_CTE = charge_extract_ctes()

CHARGE_ATTRIBUTES_SQL = f"WITH {CHARGE_ATTRIBUTES_CTE}\nSELECT * FROM attrs"

CHARGE_EXTRACT_SQL = f"WITH {CHARGE_EXTRACT_CTE}\nSELECT * FROM extract"

CHARGE_CONFLICTS_SQL = f"""WITH {CHARGE_EXTRACT_CTE}
SELECT a.charge_code, b.charge_code AS related_charge_code, a.conflict_code,
       CASE WHEN a.charge_code = b.charge_code THEN 'X' ELSE '?' END AS relationship_code
FROM extract a JOIN extract b ON a.conflict_code = b.conflict_code"""

FEATURE_TITLE_CASE_SQL = f"""SELECT feature_code, {title_case_sql("nullif(trim(feature_desc), '')")} AS description
FROM feature"""

CHARGE_HISTORY_CHANGED_SOURCE_SQL = f"""WITH {charge_extract_ctes('feature', 'e1')},{charge_extract_ctes('feature_next', 'e2')},
phone AS (SELECT {_t('a.feature_code')} AS code, coalesce(a.msisdn_ind, 'N') <> coalesce(b.msisdn_ind, 'N') AS changed
          FROM feature a JOIN feature_next b ON {_t('a.feature_code')} = {_t('b.feature_code')}),
actions AS (
  SELECT coalesce(a.charge_code, b.charge_code) AS charge_code, a.conflict_code AS old_group, b.conflict_code AS new_group,
    CASE WHEN a.charge_code IS NULL THEN 'insert'
      WHEN a.charge_code NOT IN (SELECT {_t('feature_code')} FROM feature_next) THEN 'expire'
      WHEN b.charge_code IS NULL THEN 'keep'
      WHEN a.conflict_code IS DISTINCT FROM b.conflict_code OR a.external_ind IS DISTINCT FROM b.external_ind
        OR a.prorate_type_code IS DISTINCT FROM b.prorate_type_code
        OR a.feature_attribute_name IS DISTINCT FROM b.feature_attribute_name
        OR a.charge_type_code <> b.charge_type_code OR a.charge_sub_type_code <> b.charge_sub_type_code
        OR a.priority <> b.priority OR a.description <> b.description OR a.num_occurrences <> b.num_occurrences
        OR a.is_displayed_on_bill <> b.is_displayed_on_bill OR a.switch_add_command <> b.switch_add_command
        OR (SELECT changed FROM phone WHERE code = a.charge_code) THEN 'version'
      ELSE 'keep' END AS action
  FROM e1 a FULL JOIN e2 b ON a.charge_code = b.charge_code),
first AS (
  SELECT row_number() OVER (ORDER BY charge_code) AS charge_id, charge_code, action, old_group AS conflict_code,
         TIMESTAMP '2026-01-01' AS start_date,
         CASE WHEN action IN ('expire', 'version') THEN TIMESTAMP '2026-06-01' END AS end_date, true AS seed
  FROM actions WHERE action <> 'insert'),
second AS (
  SELECT (SELECT count(*) FROM first) + row_number() OVER (ORDER BY charge_code) AS charge_id, charge_code, action,
         new_group AS conflict_code, TIMESTAMP '2026-06-01' AS start_date, CAST(NULL AS TIMESTAMP) AS end_date,
         action = 'insert' OR old_group IS DISTINCT FROM new_group AS seed
  FROM actions WHERE action IN ('insert', 'version')),
still_open AS (SELECT * FROM second UNION ALL SELECT * FROM first WHERE end_date IS NULL)
SELECT 'charge' AS kind, charge_id, charge_id AS related_charge_id, charge_code, charge_code AS related_charge_code,
       action AS code, start_date, end_date
FROM (SELECT * FROM second UNION ALL SELECT * FROM first WHERE action <> 'version')
UNION ALL
SELECT 'edge', a.charge_id, b.charge_id, a.charge_code, b.charge_code, CASE WHEN a.charge_id = b.charge_id THEN 'X' ELSE '?' END,
       a.start_date, least(a.end_date, b.end_date)
FROM first a JOIN first b ON a.conflict_code = b.conflict_code
UNION ALL
SELECT 'edge', a.charge_id, b.charge_id, a.charge_code, b.charge_code, CASE WHEN a.charge_id = b.charge_id THEN 'X' ELSE '?' END,
       TIMESTAMP '2026-06-01', NULL
FROM still_open a JOIN still_open b ON a.conflict_code = b.conflict_code
WHERE a.action IN ('insert', 'version') AND a.seed OR b.action IN ('insert', 'version') AND b.seed"""
