"""Packages: add-on offers (any service type but P and M) with one price
feature each.  The catalog keeps one unexpired row per package code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.functions.columns import rtrim_null
from catalog_sync.operators.filters import is_effective, is_open
from catalog_sync.operators.ids import assign_ids, pick_greatest
from catalog_sync.operators.joins import lookup_default
from catalog_sync.operators.reconcile import cascade_expiry, close_where, fold_expiry, merge_actions, scd_merge
from catalog_sync.plans.lookups import Lookups
from catalog_sync.plans.rate_plans import ACTOR, priced_features, saleable_offers
from catalog_sync.session import cut_lineage, ts_lit


def package_extract(soc: DataFrame, rated_feature: DataFrame, pp_rc_rate: DataFrame, lookups: Lookups, as_of,
                    promotion_terms: DataFrame | None = None) -> DataFrame:
    """One candidate catalog row per saleable package code.

    The version needs an effective feature with an effective rate of any
    type; of several, the greatest rate (NULL lowest), then the latest
    version, then the greatest feature code wins.  ``promotion_terms``
    (soc, effective_date, duration, duration_ind) is optional.
    """
    v = saleable_offers(soc, "package", as_of, lookups.package_types())
    priced = v.join(priced_features(rated_feature, pp_rc_rate, as_of), ["code", "effective_date"], "inner")
    if promotion_terms is not None:
        pt = promotion_terms.select(
            rtrim_null("soc").alias("code"), "effective_date", "duration", "duration_ind"
        )
        priced = priced.join(pt, ["code", "effective_date"], "left")
    else:
        priced = priced.withColumns(
            {"duration": F.lit(None).cast("int"), "duration_ind": F.lit(None).cast("string")}
        )
    rows = priced.select(
        F.col("code").alias("package_code"),
        "effective_date",
        "feature_code",
        "rate",
        "package_type_code",
        "alt_service_type",
        "soc_level_code",
        "name",
        "sale_eff_date",
        "sale_exp_date",
        "external_id",
        "duration",
        "duration_ind",
    )
    best = pick_greatest(rows, ["package_code"], ["rate", "effective_date", "feature_code"])
    best = lookup_default(best, lookups.by_alt("service_type"), "alt_service_type", "alt_code", "code",
                          "service_type_code", "PCS")
    best = lookup_default(best, lookups.by_alt("activation_level"), "soc_level_code", "alt_code", "code",
                          "activation_level_code", "S")
    return best.select(
        "package_code",
        F.col("feature_code").alias("price_charge_code"),
        "package_type_code",
        "service_type_code",
        "activation_level_code",
        "name",
        F.col("rate").cast("decimal(18,2)").alias("price"),
        F.col("sale_eff_date").alias("start_date"),
        F.col("sale_exp_date").alias("end_date"),
        "external_id",
        "duration",
        "duration_ind",
    )


EXTRACT_COLUMNS = [
    "package_code", "price_charge_code", "package_type_code", "service_type_code", "activation_level_code",
    "name", "price", "start_date", "end_date", "external_id",
]


def saleable_package_reach(soc: DataFrame, as_of) -> DataFrame:
    """(package_code, external_id) of every saleable non-plan version."""
    return saleable_offers(soc, "package", as_of).select(
        F.col("code").alias("package_code"), "external_id"
    ).distinct()


def package_expire(current: DataFrame, soc: DataFrame, as_of, live: Column | None = None) -> DataFrame:
    """Package codes of ``current`` rows (end open at ``as_of`` unless ``live``
    says otherwise) with no saleable version for their code and external ID
    (null-safe)."""
    cond = is_open("end_date", as_of) if live is None else live
    c = current.where(cond).select("package_code", "external_id").alias("c")
    r = saleable_package_reach(soc, as_of).alias("r")
    on = (F.col("c.package_code") == F.col("r.package_code")) & F.col("c.external_id").eqNullSafe(
        F.col("r.external_id")
    )
    return c.join(r, on, "left_anti").select("package_code").distinct()


VERSION_ON = {
    "price_charge_code": "plain",
    "name": "plain",
    "price": "plain",
    "start_date": "plain",
    "end_date": "null_safe",
    "service_type_code": "null_safe",
    "activation_level_code": "null_safe",
    "external_id": "zero_null",
}


def package_merge_actions(last_night: DataFrame, tonight: DataFrame, soc: DataFrame, as_of) -> DataFrame:
    """Merge decision per package code between two nights' extracts:
    insert, expire_insert, expire, version or keep."""
    keys = ["package_code"]
    expired = package_expire(last_night, soc, as_of)
    live = last_night.join(expired, keys, "left_anti")
    acts = merge_actions(live.select(*EXTRACT_COLUMNS), tonight.select(*EXTRACT_COLUMNS), keys, VERSION_ON,
                         expired=None)
    acts = acts.join(expired.withColumn("_exp", F.lit(True)), keys, "left")
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    was_exp = F.col("_exp").isNotNull()
    action = (
        F.when(in_s & ~in_t, F.when(was_exp, "expire_insert").otherwise("insert"))
        .when(in_s, F.col("_action"))
    )
    from_tonight = acts.where(in_s).select(*keys, action.alias("action"))
    only_last = (
        last_night.select(*keys).distinct().join(tonight.select(*keys), keys, "left_anti")
        .join(expired.withColumn("_exp", F.lit(True)), keys, "left")
        .select(*keys, F.when(F.col("_exp").isNotNull(), "expire").otherwise("keep").alias("action"))
    )
    return from_tonight.unionByName(only_last)


def package_merge(packages: DataFrame, extract: DataFrame, soc: DataFrame, as_of,
                  actor: str = ACTOR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply tonight's extract to the package table.

    Packages with no saleable version for their code and external ID are
    closed and flagged; then each code is matched among unexpired rows
    (whatever their end) and inserted, re-versioned under a new ID or kept.
    Type and duration are stored but never trigger a version.
    Returns ``(next package table, actions, packages closed tonight)``.
    """
    unexpired = F.col("expired") == "N"
    expired = cut_lineage(package_expire(packages, soc, as_of, live=unexpired & is_open("end_date", as_of)))
    marked = packages.join(expired.withColumn("_exp", F.lit(True)), "package_code", "left")
    hit = F.col("_exp").isNotNull() & unexpired & is_open("end_date", as_of)
    audit = {"expired": "Y", "last_mod_by": actor, "last_mod_date": ts_lit(as_of)}
    after = close_where(marked, hit, as_of, "end_date", audit).drop("_exp")
    nxt, actions = scd_merge(
        after,
        extract,
        ["package_code"],
        current=F.col("expired") == "N",
        version_on=VERSION_ON,
        as_of=as_of,
        id_col="package_id",
        id_order=["package_code"],
        new_values={"expired": "N", "last_mod_by": actor, "last_mod_date": ts_lit(as_of)},
        close_values=audit,
    )
    closed = nxt.where((F.col("expired") == "Y") & (F.col("last_mod_date") == ts_lit(as_of))).select(
        "package_id", "package_code", "end_date"
    )
    return nxt, fold_expiry(actions, expired, ["package_code"]), closed


def package_edge_expiry(edges: DataFrame, packages: DataFrame, as_of, actor: str = ACTOR) -> DataFrame:
    """Close unexpired package edges with an ended, expired package at
    either end."""
    dead = packages.where((F.col("expired") == "Y") & (F.col("end_date") <= ts_lit(as_of))).select("package_id")
    live_edges = edges.where(F.col("expired") == "N")
    rest = edges.where(~(F.col("expired") == "N") | F.col("expired").isNull())
    closed = cascade_expiry(
        live_edges, dead, {"package_id": "package_id", "related_package_id": "package_id"}, as_of,
        extra={"expired": "Y", "last_mod_by": actor, "last_mod_date": ts_lit(as_of)},
    )
    return rest.unionByName(closed)


def package_id_assignment(last_night: DataFrame, tonight: DataFrame) -> DataFrame:
    """IDs for package codes new tonight, continuing after last night's codes
    (numbered 1, 2, ... in binary order of code)."""
    start = last_night.select(F.count_distinct("package_code").cast("long")).scalar()
    new = tonight.select("package_code").distinct().join(last_night.select("package_code"), "package_code",
                                                        "left_anti")
    return assign_ids(new, ["package_code"], "package_id", start)
