"""DuckDB SQL stating what the first-night link and edge queries return,
over the source extracts registered as views under their table names."""

from __future__ import annotations

from catalog_sync.plans.charges_sql import CHARGE_EXTRACT_CTE
from catalog_sync.plans.packages_sql import live_package_ctes, open_package_ctes
from catalog_sync.plans.rate_plans_sql import LAST_NIGHT, TONIGHT, TWO_NIGHT_PLANS_CTES, _t, plan_extract_ctes

OPTIONAL_PACKAGE_STAGING_CTES = f"""{plan_extract_ctes(TONIGHT, 'pl')},
{open_package_ctes(TONIGHT, 'pk')},
staged AS (
  SELECT DISTINCT p.rate_plan_code, p.market_id, k.package_code, k.price,
    CASE WHEN r.must_incl_ind IS NULL OR r.must_incl_ind = 'N' THEN 'A' WHEN r.must_incl_ind = 'Y' THEN 'I' END
      AS relationship_code,
    (SELECT min(int_value) FROM ref_code WHERE code_set = 'package_type' AND code = k.package_type_code) AS priority,
    greatest({TONIGHT}, k.start_date) AS start_date,
    CASE WHEN r.expiration_date IS NULL THEN k.end_date WHEN k.end_date IS NULL THEN r.expiration_date
         ELSE least(r.expiration_date, k.end_date) END AS end_date,
    r.must_incl_ind AS mandatory_ind
  FROM soc_relation r
  JOIN pl p ON p.rate_plan_code = {_t('r.soc_src')}
  JOIN pk k ON k.package_code = {_t('r.soc_dest')}
  WHERE (p.end_date IS NULL OR p.end_date > {TONIGHT})
    AND (r.expiration_date IS NULL OR r.expiration_date > {TONIGHT})
    AND r.src_effective_date < {TONIGHT} AND r.dest_effective_date < {TONIGHT})"""

OPTIONAL_PACKAGE_STAGING_SQL = f"WITH {OPTIONAL_PACKAGE_STAGING_CTES}\nSELECT * FROM staged"

PLAN_TOTAL_PRICE_FIRST_NIGHT_SQL = f"""WITH {OPTIONAL_PACKAGE_STAGING_CTES},
inc AS (
  SELECT DISTINCT s.rate_plan_code, s.market_id, s.package_code, s.price
  FROM staged s JOIN pk k ON k.package_code = s.package_code
  WHERE s.relationship_code = 'I' AND k.package_type_code = 'OPT'),
sums AS (SELECT rate_plan_code, market_id, coalesce(sum(price), 0) AS s FROM inc GROUP BY ALL)
SELECT p.rate_plan_code, p.market_id, p.price,
       CASE WHEN (p.end_date IS NULL OR p.end_date > {TONIGHT}) AND s.rate_plan_code IS NOT NULL
            THEN CAST(p.price + s.s AS DECIMAL(18,2)) END AS total_recurring_charge
FROM pl p LEFT JOIN sums s ON s.rate_plan_code = p.rate_plan_code AND s.market_id = p.market_id"""

PLAN_CHARGE_STAGING_SQL = f"""WITH {plan_extract_ctes(TONIGHT, 'pl')},
{CHARGE_EXTRACT_CTE},
rf AS (
  SELECT {_t('soc')} AS code, {_t('feature_code')} AS charge_code, expiration_date FROM rated_feature
  WHERE effective_date < {TONIGHT} AND (expiration_date IS NULL OR expiration_date > {TONIGHT})
    AND {_t('feature_code')} IN (SELECT charge_code FROM extract)),
per AS (
  SELECT code, charge_code, CASE WHEN count(*) = count(expiration_date) THEN max(expiration_date) END AS end_date
  FROM rf GROUP BY ALL)
SELECT p.rate_plan_code, p.market_id, r.charge_code,
       CASE r.charge_code WHEN 'STD' THEN '$' WHEN 'CPKG' THEN '-' ELSE 'I' END AS relationship_code,
       CAST(0 AS DECIMAL(18,2)) AS price, {TONIGHT} AS start_date, r.end_date
FROM pl p JOIN per r ON r.code = p.rate_plan_code"""

PACKAGE_CHARGE_STAGING_CTES = f"""{open_package_ctes(TONIGHT, 'pk')},
{CHARGE_EXTRACT_CTE},
pairs AS (
  SELECT {_t('s.soc')} AS package_code, {_t('f.feature_code')} AS charge_code, f.expiration_date
  FROM soc s JOIN rated_feature f ON f.soc = s.soc AND f.effective_date = s.effective_date
  WHERE {_t('s.service_type')} NOT IN ('P', 'M')
    AND s.effective_date < {TONIGHT} AND (s.expiration_date IS NULL OR s.expiration_date > {TONIGHT})
    AND f.effective_date < {TONIGHT} AND (f.expiration_date IS NULL OR f.expiration_date > {TONIGHT})
    AND {_t('f.feature_code')} IN (SELECT charge_code FROM extract)),
per AS (
  SELECT package_code, charge_code, count(*) AS n, max(expiration_date) AS fe FROM pairs GROUP BY ALL),
pcs AS (
  SELECT k.package_code, r.charge_code,
         CASE WHEN r.charge_code = k.price_charge_code THEN '$' WHEN r.charge_code = 'CPKG' THEN '-' ELSE 'I' END
           AS relationship_code,
         CAST(0 AS DECIMAL(18,2)) AS price, greatest({TONIGHT}, k.start_date) AS start_date,
         CASE WHEN r.n > 1 THEN NULL WHEN r.fe IS NULL THEN k.end_date WHEN k.end_date IS NULL THEN r.fe
              ELSE least(r.fe, k.end_date) END AS end_date
  FROM pk k JOIN per r ON r.package_code = k.package_code)"""

PACKAGE_CHARGE_STAGING_SQL = f"WITH {PACKAGE_CHARGE_STAGING_CTES}\nSELECT * FROM pcs"

RULE_EDGES_CTES = f"""{live_package_ctes(TONIGHT, 'lp')},
rule_edges AS (
  SELECT DISTINCT {_t('e.base_soc')} AS package_code, {_t('e.related_soc')} AS related_package_code,
         coalesce((SELECT min(code) FROM ref_code WHERE code_set = 'relationship' AND alt_code = e.relation_type), 'X')
           AS relationship_code
  FROM soc_eligibility e
  WHERE e.effective_date < {TONIGHT} AND (e.expiration_date IS NULL OR e.expiration_date > {TONIGHT})
    AND {_t('e.base_soc')} IN (SELECT package_code FROM lp)
    AND {_t('e.related_soc')} IN (SELECT package_code FROM lp))"""

RELATION_EDGE_FILTER = f"""r.src_effective_date < {TONIGHT} AND r.dest_effective_date < {TONIGHT}
    AND (r.expiration_date IS NULL OR r.expiration_date > {TONIGHT})"""

REDUCED_EDGES_CTE = f"""
reduced_edges AS (
  SELECT DISTINCT d.package_code, s.package_code AS related_package_code, s.package_code AS alt_package_code,
         d.package_code AS alt_related_package_code, 'R' AS relationship_code
  FROM soc_relation r JOIN lp s ON s.package_code = {_t('r.soc_src')} AND s.package_type_code = 'RED'
  JOIN lp d ON d.package_code = {_t('r.soc_dest')}
  WHERE r.relation_type = 'F' AND {RELATION_EDGE_FILTER})"""

BOGO_EDGES_CTE = f"""
bogo_edges AS (
  SELECT DISTINCT s.package_code, d.package_code AS related_package_code, 'B' AS relationship_code
  FROM soc_relation r JOIN lp s ON s.package_code = {_t('r.soc_src')}
  JOIN lp d ON d.package_code = {_t('r.soc_dest')} AND d.package_type_code = 'PRO'
  WHERE r.relation_type = 'A' AND {RELATION_EDGE_FILTER})"""

CONFLICT_EDGES_CTE = """
conflict_edges AS (
  SELECT p.package_code, q.package_code AS related_package_code, max(a.rel) AS relationship_code
  FROM (SELECT x.charge_code AS a, y.charge_code AS b,
               CASE WHEN x.charge_code = y.charge_code THEN 'X' ELSE '?' END AS rel
        FROM extract x JOIN extract y ON x.conflict_code = y.conflict_code) a
  JOIN pcs p ON p.charge_code = a.a JOIN pcs q ON q.charge_code = a.b
  GROUP BY ALL)"""

PACKAGE_RULE_EDGES_SQL = f"WITH {RULE_EDGES_CTES}\nSELECT * FROM rule_edges"

PACKAGE_REDUCED_EDGES_SQL = f"WITH {live_package_ctes(TONIGHT, 'lp')},{REDUCED_EDGES_CTE}\nSELECT * FROM reduced_edges"

PACKAGE_BOGO_EDGES_SQL = f"WITH {live_package_ctes(TONIGHT, 'lp')},{BOGO_EDGES_CTE}\nSELECT * FROM bogo_edges"

PACKAGE_CONFLICT_EDGES_SQL = f"WITH {PACKAGE_CHARGE_STAGING_CTES},{CONFLICT_EDGES_CTE}\nSELECT * FROM conflict_edges"

PACKAGE_EDGE_STAGING_SQL = f"""WITH {RULE_EDGES_CTES},{REDUCED_EDGES_CTE},{BOGO_EDGES_CTE},
{PACKAGE_CHARGE_STAGING_CTES},{CONFLICT_EDGES_CTE},
src AS (
  SELECT package_code, related_package_code, relationship_code, 1 AS rank FROM rule_edges
  UNION ALL SELECT package_code, related_package_code, relationship_code, 2 FROM conflict_edges
  UNION ALL SELECT package_code, related_package_code, relationship_code, 3 FROM reduced_edges
  UNION ALL SELECT package_code, related_package_code, relationship_code, 4 FROM bogo_edges),
firsts AS (SELECT package_code, related_package_code, min(rank) AS rank FROM src GROUP BY ALL)
SELECT s.package_code, s.related_package_code, max(s.relationship_code) AS relationship_code
FROM src s JOIN firsts f USING (package_code, related_package_code, rank)
GROUP BY ALL"""

PACKAGE_EDGE_INVALIDATION_SQL = f"""WITH held AS ({PACKAGE_CHARGE_STAGING_SQL}),
grouped AS (SELECT alt_code FROM ref_code WHERE code_set = 'charge_type' AND flag = 'Y'),
old AS (SELECT rtrim(feature_code) AS charge_code, CASE WHEN dup_ftr_allow_ind = 'N' THEN nullif(rtrim(mps_feature_code), '') END AS conflict
        FROM feature WHERE rtrim(feature_group) IN (FROM grouped)),
new AS (SELECT rtrim(feature_code) AS charge_code, CASE WHEN dup_ftr_allow_ind = 'N' THEN nullif(rtrim(mps_feature_code), '') END AS conflict
        FROM feature_next WHERE rtrim(feature_group) IN (FROM grouped)),
regrouped AS (SELECT charge_code FROM old JOIN new USING (charge_code) WHERE old.conflict IS DISTINCT FROM new.conflict),
edge AS (SELECT unnest(package_edge) FROM catalog_record WHERE package_edge IS NOT NULL),
still AS (SELECT * FROM edge WHERE end_date IS NULL OR end_date > {TONIGHT}),
hit AS (SELECT package_code AS a, related_package_code AS b FROM still WHERE default_relationship_code IS NOT NULL
        AND package_code IN (SELECT package_code FROM held WHERE charge_code IN (FROM regrouped)))
SELECT package_code, related_package_code, default_relationship_code, relationship_code, start_date,
       {TONIGHT} AS end_date, 'Y' AS expired
FROM still WHERE (package_code, related_package_code) IN (SELECT (a, b) FROM hit UNION SELECT (b, a) FROM hit)"""


def _charge_night(k: int, at: str) -> str:
    """CTEs for one night of plan-to-charge links: ``s{k}`` staged, ``k{k}`` the links after it."""
    staged = f"""
s{k} AS MATERIALIZED (
  SELECT p.rate_plan_id, f.charge_code, f.end_date,
    CASE WHEN f.charge_code = 'STD' THEN '$' WHEN f.charge_code = 'CPKG' THEN '-'
         WHEN o.last_mod_date < {at} THEN o.relationship_code ELSE 'I' END AS code
  FROM plans p
  JOIN (SELECT {_t('soc')} AS code, {_t('feature_code')} AS charge_code,
               CASE WHEN count(*) = count(expiration_date) THEN max(expiration_date) END AS end_date
        FROM rated_feature WHERE effective_date < {at} AND (expiration_date IS NULL OR expiration_date > {at})
        GROUP BY ALL) f ON f.code = p.rate_plan_code
  LEFT JOIN by_hand o ON o.plan = p.rate_plan_code AND o.charge = f.charge_code
  WHERE f.charge_code IN (SELECT charge_code FROM extract) AND p.inserted_at <= {at}
    AND (p.expired = 'N' OR p.end_date > {at}))"""
    if k == 0:
        return f"""{staged},
k0 AS (SELECT rate_plan_id, charge_code, code, {at} AS start_date, end_date FROM s0 WHERE code <> 'X')"""
    return f"""{staged},
c{k} AS MATERIALIZED (
  SELECT l.rate_plan_id, l.charge_code, l.code, l.start_date,
    CASE WHEN (l.end_date IS NULL OR l.end_date > {at})
           AND l.rate_plan_id IN (SELECT rate_plan_id FROM plans WHERE start_date <= {at} AND (end_date IS NULL OR end_date > {at}))
           AND NOT EXISTS (SELECT 1 FROM s{k} s WHERE s.rate_plan_id = l.rate_plan_id AND s.charge_code = l.charge_code AND s.code = l.code)
         THEN {at} ELSE l.end_date END AS end_date
  FROM k{k - 1} l),
k{k} AS (
  SELECT * FROM c{k}
  UNION ALL
  SELECT rate_plan_id, charge_code, code, {at}, end_date FROM s{k} s
  WHERE code <> 'X' AND NOT EXISTS (SELECT 1 FROM c{k} l WHERE l.rate_plan_id = s.rate_plan_id AND l.charge_code = s.charge_code
                                    AND (l.end_date IS NULL OR l.end_date > {at})))"""


PLAN_CHARGE_OVERRIDES_SQL = f"""WITH {TWO_NIGHT_PLANS_CTES},{CHARGE_EXTRACT_CTE},
by_hand AS (
  SELECT {_t('kept.rate_plan_code')} AS plan, {_t('kept.charge_code')} AS charge, kept.relationship_code, kept.last_mod_date
  FROM (SELECT plan_charge_override AS kept FROM catalog_record WHERE plan_charge_override IS NOT NULL)),
{_charge_night(0, LAST_NIGHT)},
{_charge_night(1, TONIGHT)}
SELECT rate_plan_id, charge_code, code AS relationship_code, start_date, end_date FROM k1"""
