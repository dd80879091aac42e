"""Rate plans: extract saleable plans, expire vanished ones, merge versions,
open availability and set spending limits.

A plan is an offer version whose service type is P or M, sold in one or
more markets; the catalog keeps one row per (plan code, market) and a new
surrogate ID per version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.functions.columns import concat_key, rtrim_null, trimmed_in
from catalog_sync.operators.filters import is_effective, is_open
from catalog_sync.operators.ids import assign_ids, pick_greatest
from catalog_sync.operators.joins import join_wildcard, lookup_default
from catalog_sync.operators.reconcile import (
    cascade_expiry,
    close_where,
    fold_expiry,
    merge_actions,
    scd_merge,
    update_from,
)
from catalog_sync.plans.lookups import Lookups
from catalog_sync.session import cut_lineage, ts_lit

PLAN_PRICING_FEATURES = ("STD", "DATARC")  # features that carry a plan's recurring price
PRICED = ("spending_limit", "total_recurring_charge")  # set after the merge; new versions start without
ACTOR = "NIGHTLY"


def saleable_offers(soc: DataFrame, kind: str, as_of, package_types: DataFrame | None = None) -> DataFrame:
    """Offer versions on sale at ``as_of`` (whatever their dates if it is
    None), with text trimmed.

    Every kind needs status ``A``, for-sale ``Y``, an effective version and a
    sale that has not ended.  ``plan``: service type P or M and appearance
    NULL, A or C.  ``package``: service type listed in ``package_types``
    (``alt_code``), or when none is given any type but P, M and NULL.
    ``regular``: service type R.
    """
    st = rtrim_null("service_type")
    cond = trimmed_in("soc_status", "A") & trimmed_in("for_sale_ind", "Y")
    if as_of is not None:
        cond = cond & is_effective("effective_date", "expiration_date", as_of) & is_open("sale_exp_date", as_of)
    if kind == "plan":
        app = rtrim_null("soc_appearance")
        cond = cond & trimmed_in("service_type", "P", "M") & (app.isNull() | app.isin("A", "C"))
    elif kind == "package":
        cond = cond & ~st.isin("P", "M")
    elif kind == "regular":
        cond = cond & trimmed_in("service_type", "R")
    else:
        raise ValueError(kind)
    out = soc.where(cond).withColumns(
        {
            "code": rtrim_null("soc"),
            "service_type": st,
            "soc_appearance": rtrim_null("soc_appearance"),
            "name": rtrim_null("soc_description"),
            "soc_level_code": rtrim_null("soc_level_code"),
            "alt_rate_plan_type": concat_key(rtrim_null("customer_type"), rtrim_null("customer_subtype")),
            "alt_service_type": concat_key(rtrim_null("product_type"), rtrim_null("product_sub_type")),
        }
    )
    if kind == "package" and package_types is not None:
        out = out.join(
            package_types.select(F.col("alt_code").alias("service_type"), "package_type_code", "priority"),
            "service_type",
            "inner",
        )
    return out


def version_markets(versions: DataFrame, sub_market: DataFrame, lookups: Lookups, as_of) -> DataFrame:
    """(code, effective_date, market_id) for each version's markets.

    The version's market rows that are still open at ``as_of`` name markets
    by sub-market code.  A version with no market rows at all, or an open
    row with a blank code, is sold in every market; a version whose rows
    have all ended or name unknown markets is sold nowhere.
    """
    keys = versions.select("code", "effective_date").distinct()
    sm = sub_market.select(
        rtrim_null("soc").alias("code"),
        "effective_date",
        F.col("expiration_date").alias("_sm_end"),
        rtrim_null("sub_market").alias("_sub"),
    )
    j = keys.join(sm, ["code", "effective_date"], "left").where(is_open("_sm_end", as_of))
    markets = lookups.markets().select(F.col("alt_market_code").alias("_sub"), "market_id")
    return join_wildcard(j.select("code", "effective_date", "_sub"), markets, "_sub").select(
        "code", "effective_date", "market_id"
    ).distinct()


def priced_features(rated_feature: DataFrame, pp_rc_rate: DataFrame, as_of,
                    features: tuple[str, ...] | None = None, rc_type: str | None = None) -> DataFrame:
    """Effective (code, effective_date, feature_code, rate) rows: a feature
    of a version joined to its effective recurring rate."""
    rf_cond = is_effective("effective_date", "expiration_date", as_of)
    pr_cond = is_effective("effective_date", "expiration_date", as_of)
    if rc_type is not None:
        pr_cond = pr_cond & trimmed_in("rc_type", rc_type)
    if features is not None:
        rf_cond = rf_cond & trimmed_in("feature_code", *features)
        pr_cond = pr_cond & trimmed_in("feature_code", *features)
    rf = rated_feature.where(rf_cond).select(
        rtrim_null("soc").alias("code"), "effective_date", rtrim_null("feature_code").alias("feature_code")
    )
    pr = pp_rc_rate.where(pr_cond).select(
        rtrim_null("soc").alias("code"), "effective_date", rtrim_null("feature_code").alias("feature_code"), "rate"
    )
    return rf.join(pr, ["code", "effective_date", "feature_code"], "inner")


def plan_extract(soc: DataFrame, sub_market: DataFrame, rated_feature: DataFrame, pp_rc_rate: DataFrame,
                 lookups: Lookups, as_of) -> DataFrame:
    """One candidate catalog row per saleable plan and market.

    Of several priced versions or features for one (plan, market), the one
    with the greatest rate (NULL lowest), then the latest version, then the
    greatest feature code wins.
    """
    v = saleable_offers(soc, "plan", as_of)
    priced = v.join(
        priced_features(rated_feature, pp_rc_rate, as_of, PLAN_PRICING_FEATURES, "R"),
        ["code", "effective_date"],
        "inner",
    )
    markets = version_markets(v, sub_market, lookups, as_of)
    rows = priced.join(markets, ["code", "effective_date"], "inner").select(
        F.col("code").alias("rate_plan_code"),
        "market_id",
        "effective_date",
        "feature_code",
        "rate",
        "name",
        "alt_rate_plan_type",
        "alt_service_type",
        "soc_level_code",
        "minimum_no_months",
        "sale_eff_date",
        "sale_exp_date",
        "min_req_ctns",
        "max_allowed_ctns",
        "external_id",
    )
    best = pick_greatest(rows, ["rate_plan_code", "market_id"], ["rate", "effective_date", "feature_code"])
    best = lookup_default(best, lookups.by_alt("rate_plan_type"), "alt_rate_plan_type", "alt_code", "code",
                          "rate_plan_type_code", "X")
    best = lookup_default(best, lookups.by_alt("service_type"), "alt_service_type", "alt_code", "code",
                          "service_type_code", "PCS")
    best = lookup_default(best, lookups.by_alt("activation_level"), "soc_level_code", "alt_code", "code",
                          "activation_level_code", "S")
    best = lookup_default(best, lookups.contracts(), "minimum_no_months", "contract_length", "contract_id",
                          "contract_id", F.lit(3).cast("long"))
    return best.select(
        "rate_plan_code",
        "market_id",
        "name",
        "rate_plan_type_code",
        "service_type_code",
        "activation_level_code",
        F.col("contract_id").cast("long").alias("contract_id"),
        F.col("rate").cast("decimal(18,2)").alias("price"),
        F.col("sale_eff_date").alias("start_date"),
        F.col("sale_exp_date").alias("end_date"),
        F.col("min_req_ctns").alias("min_services"),
        F.col("max_allowed_ctns").alias("max_services"),
        "external_id",
    )


def saleable_plan_reach(soc: DataFrame, sub_market: DataFrame, lookups: Lookups, as_of) -> DataFrame:
    """(rate_plan_code, market_id, external_id) of saleable plan versions,
    whatever their rates and features."""
    v = saleable_offers(soc, "plan", as_of)
    m = version_markets(v, sub_market, lookups, as_of)
    return v.select("code", "effective_date", "external_id").join(m, ["code", "effective_date"]).select(
        F.col("code").alias("rate_plan_code"), "market_id", "external_id"
    ).distinct()


def plan_expire(catalog: DataFrame, soc: DataFrame, sub_market: DataFrame, lookups: Lookups, as_of,
                live: Column | None = None) -> DataFrame:
    """Catalog plans with no saleable version tonight for their code, market
    and external ID (NULL equals NULL; 0 is a value of its own).

    ``live`` selects the catalog rows to test (default: end open at ``as_of``).
    Returns ``rate_plan_code, market_id, end_date = as_of``.
    """
    cond = is_open("end_date", as_of) if live is None else live
    cur = catalog.where(cond).select("rate_plan_code", "market_id", "external_id")
    reach = saleable_plan_reach(soc, sub_market, lookups, as_of)
    c, r = cur.alias("c"), reach.alias("r")
    on = (
        (F.col("c.rate_plan_code") == F.col("r.rate_plan_code"))
        & (F.col("c.market_id") == F.col("r.market_id"))
        & F.col("c.external_id").eqNullSafe(F.col("r.external_id"))
    )
    return c.join(r, on, "left_anti").select(
        "rate_plan_code", "market_id", ts_lit(as_of).alias("end_date")
    ).distinct()


VERSION_ON = {
    "rate_plan_type_code": "plain",
    "contract_id": "plain",
    "price": "plain",
    "service_type_code": "null_safe",
    "activation_level_code": "null_safe",
    "external_id": "zero_null",
}
UPDATE_ON = {"name": "plain", "start_date": "plain", "end_date": "null_safe"}


def plan_merge_actions(last_night: DataFrame, tonight: DataFrame, expired: DataFrame, as_of) -> DataFrame:
    """Merge decision per (plan code, market) between two nights' extracts:
    insert, expire_insert, version, update, keep or expire."""
    keys = ["rate_plan_code", "market_id"]
    live = last_night.where(is_open("end_date", as_of)).join(expired.select(*keys), keys, "left_anti")
    acts = merge_actions(live, tonight, keys, VERSION_ON, UPDATE_ON, expired=None)
    acts = acts.join(expired.select(*keys).withColumn("_exp", F.lit(True)), keys, "left")
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    was_exp = F.col("_exp").isNotNull()
    action = (
        F.when(in_s & ~in_t, F.when(was_exp, "expire_insert").otherwise("insert"))
        .when(in_s, F.col("_action"))
    )
    from_tonight = acts.where(in_s).select(*keys, action.alias("action"))
    only_last = last_night.select(*keys).distinct().join(tonight.select(*keys), keys, "left_anti")
    only_last = only_last.join(expired.select(*keys).withColumn("_exp", F.lit(True)), keys, "left").select(
        *keys, F.when(F.col("_exp").isNotNull(), "expire").otherwise("keep").alias("action")
    )
    return from_tonight.unionByName(only_last)


def to_catalog_rows(extract: DataFrame) -> DataFrame:
    """Extract rows under the plan-table column names."""
    return extract.withColumnRenamed("contract_id", "default_contract_id")


def catalog_current(plans: DataFrame, as_of) -> Column:
    """Current plan rows: real (ID >= 0), unexpired, end not before ``as_of``."""
    return (F.col("rate_plan_id") >= 0) & (F.col("expired") == "N") & (
        F.col("end_date").isNull() | (F.col("end_date") > ts_lit(as_of))
    )


def plan_merge(plans: DataFrame, extract: DataFrame, soc: DataFrame, sub_market: DataFrame,
               lookups: Lookups, as_of, actor: str = ACTOR) -> tuple[DataFrame, DataFrame]:
    """Apply tonight's extract to the plan table.

    Vanished plans are closed and flagged first.  Then each (code, market)
    is inserted, re-versioned under a new ID (inheriting buckets, unit cost,
    status and service limits), updated in place (name, dates) or kept.
    Returns ``(next plan table, actions)``.
    """
    expired = cut_lineage(plan_expire(plans, soc, sub_market, lookups, as_of,
                                      live=catalog_current(plans, as_of) & (F.col("rate_plan_id") > 0)))
    exp_keys = expired.select("rate_plan_code", "market_id").withColumn("_exp", F.lit(True))
    marked = plans.join(exp_keys, ["rate_plan_code", "market_id"], "left")
    hit = F.col("_exp").isNotNull() & catalog_current(plans, as_of) & (F.col("rate_plan_id") > 0)
    after_expire = cut_lineage(close_where(marked, hit, as_of, "end_date",
                                           {"expired": "Y", "last_mod_by": actor,
                                            "last_mod_date": ts_lit(as_of)}).drop("_exp"))
    ext = to_catalog_rows(extract)
    next_plans, actions = scd_merge(
        after_expire,
        ext,
        ["rate_plan_code", "market_id"],
        current=catalog_current(after_expire, as_of),
        version_on={("default_contract_id" if k == "contract_id" else k): m for k, m in VERSION_ON.items()},
        as_of=as_of,
        id_col="rate_plan_id",
        id_order=["rate_plan_code", "market_id"],
        update_on=UPDATE_ON,
        update_cols=["name", "start_date", "end_date"],
        carry={
            "standard_bucket": 0,
            "other_bucket": 0,
            "mtm_bucket": 0,
            "additional_cost_per_unit": 0,
            "status_code": "N",
            "min_services": None,
            "max_services": None,
        },
        new_values={"zone_code": "DEF", "expired": "N", "last_mod_by": actor, "last_mod_date": ts_lit(as_of),
                    **dict.fromkeys(PRICED)},
        close_values={"expired": "Y", "last_mod_by": actor, "last_mod_date": ts_lit(as_of)},
        update_values={"last_mod_by": actor, "last_mod_date": ts_lit(as_of)},
    )
    return next_plans, fold_expiry(actions, expired, ["rate_plan_code", "market_id"])


def plan_availability(availability: DataFrame, plans_next: DataFrame, actions: DataFrame,
                      closed_plans: DataFrame, account_types: DataFrame, lookups: Lookups, as_of) -> DataFrame:
    """Open one availability row per account type for plans inserted tonight
    (new keys and new versions), and close the rows of plans replaced or
    expired tonight.

    ``account_types``: (rate_plan_code, alt_account_type) pairs; the type is
    mapped through the rate-plan-type lookup and unmapped types are skipped.
    """
    new_keys = actions.where(F.col("action").isin("insert", "expire_insert", "version")).select(
        "rate_plan_code", "market_id"
    )
    new_ids = (
        plans_next.where((F.col("expired") == "N") & (F.col("last_mod_date") == ts_lit(as_of)))
        .join(new_keys, ["rate_plan_code", "market_id"], "left_semi")
        .select("rate_plan_id", "rate_plan_code")
    )
    types = account_types.join(
        lookups.by_alt("rate_plan_type").select(F.col("alt_code").alias("alt_account_type"),
                                                F.col("code").alias("rate_plan_type_code")),
        "alt_account_type",
        "inner",
    ).select("rate_plan_code", "rate_plan_type_code").distinct()
    opened = new_ids.join(types, "rate_plan_code", "inner").select(
        "rate_plan_id", "rate_plan_type_code", ts_lit(as_of).alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"), F.lit("N").alias("expired"),
    )
    base = availability.join(opened.select("rate_plan_id").distinct(), "rate_plan_id", "left_anti")
    closed = cascade_expiry(base, closed_plans, {"rate_plan_id": "rate_plan_id"}, as_of, extra={"expired": "Y"})
    return closed.unionByName(opened)


SPENDING_LIMIT_TYPES = ("BUS", "IND")  # business and individual rate-plan types of the code table


def plan_spending_limit(plans: DataFrame, availability: DataFrame, lookups: Lookups,
                        types=SPENDING_LIMIT_TYPES) -> DataFrame:
    """Real plans with an unexpired availability of a business or individual
    type (``types``) take their market's credit-limit suspension amount."""
    eligible = availability.where((F.col("expired") == "N") & F.col("rate_plan_type_code").isin(*types)).select(
        "rate_plan_id"
    ).distinct()
    limits = (
        plans.where(F.col("rate_plan_id") > 0)
        .select("rate_plan_id", "market_id")
        .join(eligible, "rate_plan_id", "left_semi")
        .join(lookups.markets().select("market_id", "credit_limit"), "market_id", "inner")
        .select("rate_plan_id", "credit_limit")
    )
    return update_from(plans, limits, ["rate_plan_id"], {"spending_limit": "credit_limit"})


def plan_id_assignment(last_night: DataFrame, tonight: DataFrame) -> DataFrame:
    """IDs for plan rows new tonight, continuing after last night's rows
    (numbered 1, 2, ... in (code, market) order)."""
    keys = ["rate_plan_code", "market_id"]
    start = last_night.select(F.count(F.lit(1)).cast("long")).scalar()
    new = tonight.select(*keys).distinct().join(last_night.select(*keys), keys, "left_anti")
    return assign_ids(new, keys, "rate_plan_id", start)


def plan_price_changes(plans: DataFrame, actions: DataFrame, as_of) -> DataFrame:
    """Plans re-versioned at ``as_of`` whose recurring price changed: the
    version closed tonight and the one opened in its place, per plan code
    and market.

    ``plans`` is the plan table after the night, ``actions`` the night's
    merge decisions.  Closed and new versions each meet the re-versioned
    keys once, so the result is one row per key.
    """
    keys = ["rate_plan_code", "market_id"]
    versioned = actions.where(F.col("action") == "version").select(*keys).distinct()
    real = plans.where(F.col("rate_plan_id") > 0)
    closed = real.where((F.col("expired") == "Y") & (F.col("end_date") == ts_lit(as_of))).join(
        versioned, keys, "left_semi").select(*keys, F.col("rate_plan_id").alias("old_rate_plan_id"),
                                              F.col("price").alias("old_price"))
    opened = real.where((F.col("expired") == "N") & (F.col("last_mod_date") == ts_lit(as_of))
                        & is_open("end_date", as_of)).join(versioned, keys, "left_semi").select(
        *keys, F.col("rate_plan_id").alias("new_rate_plan_id"), F.col("price").alias("new_price"))
    both = closed.join(opened, keys, "inner")
    return both.where(~F.col("old_price").eqNullSafe(F.col("new_price"))).select(
        *keys, "old_rate_plan_id", "new_rate_plan_id", "old_price", "new_price",
        (F.col("new_price") - F.col("old_price")).cast("decimal(18,2)").alias("price_change"),
    )
