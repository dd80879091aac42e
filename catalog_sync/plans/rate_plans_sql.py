"""DuckDB SQL stating what the rate-plan queries return, over the source
extracts registered as views under their table names.  Tests compare the
Spark jobs with these statements."""

from __future__ import annotations

from catalog_sync.plans.plan_history import MONTHLY_NIGHTS

TONIGHT = "TIMESTAMP '2026-06-01 00:00:00'"
LAST_NIGHT = "TIMESTAMP '2026-01-01 00:00:00'"


def _t(col: str) -> str:
    """Trailing blanks removed, all-blank as NULL."""
    return f"nullif(rtrim({col}), '')"


def saleable_plan_versions(at: str, name: str = "v") -> str:
    """CTE ``name``: saleable plan versions at ``at`` with trimmed text, and
    ``name``_m: the markets each version reaches."""
    return f"""
{name} AS (
  SELECT {_t('soc')} AS code, effective_date, {_t('soc_description')} AS name,
         nullif(concat(coalesce({_t('customer_type')}, ''), coalesce({_t('customer_subtype')}, '')), '') AS alt_type,
         nullif(concat(coalesce({_t('product_type')}, ''), coalesce({_t('product_sub_type')}, '')), '') AS alt_service,
         {_t('soc_level_code')} AS level, minimum_no_months, sale_eff_date, sale_exp_date,
         min_req_ctns, max_allowed_ctns, external_id
  FROM soc
  WHERE {_t('soc_status')} = 'A' AND {_t('for_sale_ind')} = 'Y'
    AND {_t('service_type')} IN ('P', 'M')
    AND ({_t('soc_appearance')} IS NULL OR {_t('soc_appearance')} IN ('A', 'C'))
    AND effective_date < {at} AND (expiration_date IS NULL OR expiration_date > {at})
    AND (sale_exp_date IS NULL OR sale_exp_date > {at})),
{name}_mk AS (
  SELECT TRY_CAST(code AS BIGINT) AS market_id, alt_code FROM ref_code WHERE code_set = 'market'),
{name}_sm AS (
  SELECT {_t('soc')} AS code, effective_date, {_t('sub_market')} AS sub
  FROM soc_sub_market WHERE expiration_date IS NULL OR expiration_date > {at}),
{name}_m AS (
  SELECT v.code, v.effective_date, mk.market_id
  FROM {name} v JOIN {name}_sm s ON s.code = v.code AND s.effective_date = v.effective_date
  JOIN {name}_mk mk ON mk.alt_code = s.sub
  UNION
  SELECT v.code, v.effective_date, mk.market_id
  FROM {name} v JOIN {name}_sm s ON s.code = v.code AND s.effective_date = v.effective_date, {name}_mk mk
  WHERE s.sub IS NULL
  UNION
  SELECT v.code, v.effective_date, mk.market_id
  FROM {name} v, {name}_mk mk
  WHERE NOT EXISTS (SELECT 1 FROM soc_sub_market a
                    WHERE {_t('a.soc')} = v.code AND a.effective_date = v.effective_date))"""


def plan_extract_ctes(at: str, name: str) -> str:
    """CTEs ending in ``name``: the plan extract at ``at``."""
    v = f"{name}_v"
    return f"""{saleable_plan_versions(at, v)},
{name}_pr AS (
  SELECT f.code, f.effective_date, f.fc, r.rate
  FROM (SELECT {_t('soc')} AS code, effective_date, {_t('feature_code')} AS fc FROM rated_feature
        WHERE effective_date < {at} AND (expiration_date IS NULL OR expiration_date > {at})) f
  JOIN (SELECT {_t('soc')} AS code, effective_date, {_t('feature_code')} AS fc, rate FROM pp_rc_rate
        WHERE {_t('rc_type')} = 'R' AND effective_date < {at} AND (expiration_date IS NULL OR expiration_date > {at})) r
    ON r.code = f.code AND r.effective_date = f.effective_date AND r.fc = f.fc
  WHERE f.fc IN ('STD', 'DATARC')),
{name}_rows AS (
  SELECT v.*, m.market_id, p.fc, p.rate,
         row_number() OVER (PARTITION BY v.code, m.market_id
                            ORDER BY p.rate DESC NULLS LAST, v.effective_date DESC, p.fc DESC) AS rn
  FROM {v} v JOIN {name}_pr p ON p.code = v.code AND p.effective_date = v.effective_date
  JOIN {v}_m m ON m.code = v.code AND m.effective_date = v.effective_date),
{name} AS (
  SELECT r.code AS rate_plan_code, r.market_id, r.name,
         coalesce((SELECT min(code) FROM ref_code WHERE code_set = 'rate_plan_type' AND alt_code = r.alt_type), 'X')
           AS rate_plan_type_code,
         coalesce((SELECT min(code) FROM ref_code WHERE code_set = 'service_type' AND alt_code = r.alt_service), 'PCS')
           AS service_type_code,
         coalesce((SELECT min(code) FROM ref_code WHERE code_set = 'activation_level' AND alt_code = r.level), 'S')
           AS activation_level_code,
         coalesce((SELECT min(TRY_CAST(code AS BIGINT)) FROM ref_code
                   WHERE code_set = 'contract' AND int_value = r.minimum_no_months), 3) AS contract_id,
         CAST(r.rate AS DECIMAL(18,2)) AS price, r.sale_eff_date AS start_date, r.sale_exp_date AS end_date,
         r.min_req_ctns AS min_services, r.max_allowed_ctns AS max_services, r.external_id
  FROM {name}_rows r WHERE rn = 1)"""


def plan_expire_ctes(catalog: str, at: str, name: str) -> str:
    """CTEs ending in ``name``: rows of ``catalog`` with no saleable plan
    version at ``at`` for their code, market and external id."""
    v = f"{name}_v"
    return f"""{saleable_plan_versions(at, v)},
{name} AS (
  SELECT DISTINCT c.rate_plan_code, c.market_id, {at} AS end_date
  FROM {catalog} c
  WHERE (c.end_date IS NULL OR c.end_date > {at})
    AND NOT EXISTS (SELECT 1 FROM {v} v JOIN {v}_m m ON m.code = v.code AND m.effective_date = v.effective_date
                    WHERE v.code = c.rate_plan_code AND m.market_id = c.market_id
                      AND v.external_id IS NOT DISTINCT FROM c.external_id))"""


PLAN_EXTRACT_SQL = f"WITH {plan_extract_ctes(TONIGHT, 'e')}\nSELECT * FROM e"

PLAN_EXPIRE_SQL = f"""WITH {plan_extract_ctes(LAST_NIGHT, 'c')},
{plan_expire_ctes('c', TONIGHT, 'x')}
SELECT * FROM x"""

PLAN_MERGE_ACTIONS_SQL = f"""WITH {plan_extract_ctes(LAST_NIGHT, 'c')},
{plan_extract_ctes(TONIGHT, 'e')},
{plan_expire_ctes('c', TONIGHT, 'x')},
live AS (
  SELECT c.* FROM c
  WHERE (c.end_date IS NULL OR c.end_date > {TONIGHT})
    AND NOT EXISTS (SELECT 1 FROM x WHERE x.rate_plan_code = c.rate_plan_code AND x.market_id = c.market_id)),
from_e AS (
  SELECT e.rate_plan_code, e.market_id,
    CASE
      WHEN l.rate_plan_code IS NULL THEN
        CASE WHEN EXISTS (SELECT 1 FROM x WHERE x.rate_plan_code = e.rate_plan_code AND x.market_id = e.market_id)
             THEN 'expire_insert' ELSE 'insert' END
      WHEN coalesce(l.rate_plan_type_code <> e.rate_plan_type_code, false)
        OR coalesce(l.contract_id <> e.contract_id, false)
        OR coalesce(l.price <> e.price, false)
        OR l.service_type_code IS DISTINCT FROM e.service_type_code
        OR l.activation_level_code IS DISTINCT FROM e.activation_level_code
        OR coalesce(l.external_id, 0) <> coalesce(e.external_id, 0) THEN 'version'
      WHEN coalesce(l.name <> e.name, false) OR coalesce(l.start_date <> e.start_date, false)
        OR l.end_date IS DISTINCT FROM e.end_date THEN 'update'
      ELSE 'keep' END AS action
  FROM e LEFT JOIN live l ON l.rate_plan_code = e.rate_plan_code AND l.market_id = e.market_id),
only_c AS (
  SELECT DISTINCT c.rate_plan_code, c.market_id,
    CASE WHEN EXISTS (SELECT 1 FROM x WHERE x.rate_plan_code = c.rate_plan_code AND x.market_id = c.market_id)
         THEN 'expire' ELSE 'keep' END AS action
  FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.rate_plan_code = c.rate_plan_code AND e.market_id = c.market_id))
SELECT * FROM from_e UNION ALL SELECT * FROM only_c"""

PLAN_ID_ASSIGNMENT_SQL = f"""WITH {plan_extract_ctes(LAST_NIGHT, 'c')},
{plan_extract_ctes(TONIGHT, 'e')},
n AS (
  SELECT e.rate_plan_code, e.market_id FROM e
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.rate_plan_code = e.rate_plan_code AND c.market_id = e.market_id))
SELECT rate_plan_code, market_id,
       (SELECT count(*) FROM c) + row_number() OVER (ORDER BY rate_plan_code, market_id) AS rate_plan_id
FROM n"""


def plan_history_ctes(nights: list[str], changed_from: int | None = None) -> str:
    """CTEs ending in ``plans``: the plan table after the plan import of each of ``nights``, one after
    the other.  From night ``changed_from`` on, offers and rates are those of the ``_next`` tables."""
    changed = """coalesce(l.rate_plan_type_code <> e.rate_plan_type_code, false)
        OR coalesce(l.contract_id <> e.contract_id, false)
        OR coalesce(l.price <> e.price, false)
        OR l.service_type_code IS DISTINCT FROM e.service_type_code
        OR l.activation_level_code IS DISTINCT FROM e.activation_level_code
        OR coalesce(l.external_id, 0) <> coalesce(e.external_id, 0)"""
    columns = """rate_plan_code, market_id, name, rate_plan_type_code, service_type_code, activation_level_code, contract_id,
      price, start_date, end_date, expired, external_id, inserted_at"""
    parts = []
    for k, night in enumerate(nights):
        at = f"TIMESTAMP '{night}'"
        extract = plan_extract_ctes(at, f"e{k}")
        if changed_from is not None and k >= changed_from:
            extract = extract.replace("FROM soc\n", "FROM soc_next\n").replace("FROM pp_rc_rate\n", "FROM pp_rc_rate_next\n")
        parts.append(extract)
        same = "l.rate_plan_code = e.rate_plan_code AND l.market_id = e.market_id"
        before = f"h{k - 1}" if k else f"(SELECT *, 'N' AS expired, {at} AS inserted_at FROM e0 WHERE false)"
        live = f"(l.expired = 'N' AND (l.end_date IS NULL OR l.end_date > {at}))"
        parts.append(f"""
f{k} AS MATERIALIZED (
  SELECT l.*, {live} AS live,
    EXISTS (SELECT 1 FROM e{k}_v v JOIN e{k}_v_m m ON m.code = v.code AND m.effective_date = v.effective_date
            WHERE v.code = l.rate_plan_code AND m.market_id = l.market_id
              AND v.external_id IS NOT DISTINCT FROM l.external_id) AS found
  FROM {before} l),
h{k} AS MATERIALIZED (
  SELECT l.rate_plan_code, l.market_id, CASE WHEN u THEN e.name ELSE l.name END AS name,
    l.rate_plan_type_code, l.service_type_code, l.activation_level_code, l.contract_id, l.price,
    CASE WHEN u THEN e.start_date ELSE l.start_date END AS start_date,
    CASE WHEN closes THEN {at} WHEN u THEN e.end_date ELSE l.end_date END AS end_date,
    CASE WHEN closes THEN 'Y' ELSE l.expired END AS expired, l.external_id, l.inserted_at
  FROM f{k} l LEFT JOIN e{k} e ON {same} AND l.live,
    LATERAL (SELECT l.live AND (NOT l.found OR e.rate_plan_code IS NOT NULL AND ({changed})) AS closes) c,
    LATERAL (SELECT l.live AND NOT closes AND e.rate_plan_code IS NOT NULL AND (coalesce(l.name <> e.name, false)
             OR coalesce(l.start_date <> e.start_date, false) OR l.end_date IS DISTINCT FROM e.end_date) AS u) d
  UNION ALL
  SELECT e.rate_plan_code, e.market_id, e.name, e.rate_plan_type_code, e.service_type_code, e.activation_level_code,
    e.contract_id, e.price, e.start_date, e.end_date, 'N', e.external_id, {at}
  FROM e{k} e
  WHERE NOT EXISTS (SELECT 1 FROM f{k} l WHERE {same} AND l.live AND l.found AND NOT ({changed})))""")
    last = f"h{len(nights) - 1}"
    return f"""{','.join(parts)},
plans AS (SELECT row_number() OVER (ORDER BY inserted_at, rate_plan_code, market_id) AS rate_plan_id, {columns} FROM {last})"""


PLAN_HISTORY_BACKFILL_SQL = f"WITH {plan_history_ctes(MONTHLY_NIGHTS)}\nSELECT * FROM plans"

TWO_NIGHT_PLANS_CTES = plan_history_ctes(["2026-01-01 00:00:00", "2026-06-01 00:00:00"], changed_from=1)

PLAN_SPENDING_LIMIT_SQL = f"""WITH {TWO_NIGHT_PLANS_CTES},
limited AS (
  SELECT DISTINCT {_t('a.kept.soc')} AS code
  FROM (SELECT soc_acc_type AS kept FROM catalog_record WHERE soc_acc_type IS NOT NULL) a
  JOIN ref_code r ON r.code_set = 'rate_plan_type'
    AND r.alt_code = {_t("concat(coalesce(a.kept.acc_type, ''), coalesce(a.kept.acc_sub_type, ''))")}
  WHERE (SELECT min(code) FROM ref_code WHERE code_set = 'rate_plan_type' AND alt_code = r.alt_code) IN ('BUS', 'IND'))
SELECT p.rate_plan_id, p.rate_plan_code, p.market_id,
       CASE WHEN p.rate_plan_code IN (SELECT code FROM limited) THEN
         (SELECT max(amount) FROM ref_code WHERE code_set = 'market' AND TRY_CAST(code AS BIGINT) = p.market_id) END AS spending_limit
FROM plans p"""
