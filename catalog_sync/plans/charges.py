"""Charges: catalog charges built from billing features, the list of charges
that need a feature attribute, and conflict edges between charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalog_sync import schemas
from catalog_sync.functions.columns import classify, concat_key, rtrim_null, slice_text, title_case, trim_null
from catalog_sync.operators.filters import is_open
from catalog_sync.operators.joins import group_pairs, lookup_default
from catalog_sync.operators.reconcile import close_edge_pairs, close_where, expire_missing, insert_missing, scd_merge
from catalog_sync.plans.lookups import Lookups
from catalog_sync.plans.rate_plans import ACTOR
from catalog_sync.session import cut_lineage, ts_lit

NEEDS_ATTRIBUTE = "<NOT DETERMINED>"  # placeholder attribute for charges awaiting manual input
PHONE_ATTRIBUTE = "MSISDN"  # attribute of charges tied to a phone number


def charge_attributes(target: DataFrame, feature: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next state of the attribute list, and the codes added tonight.

    The list holds exactly the features flagged ``csm_param_req_ind = 'Y'``.
    Listed codes keep their row; new codes get ``MSISDN`` when the feature
    has ``msisdn_ind = 'Y'``, else the placeholder.
    """
    flagged = feature.where(F.col("csm_param_req_ind") == "Y").select(
        rtrim_null("feature_code").alias("charge_code"),
        F.when(F.col("msisdn_ind") == "Y", F.lit(PHONE_ATTRIBUTE)).otherwise(F.lit(NEEDS_ATTRIBUTE)).alias(
            "feature_attribute_name"
        ),
    )
    kept = target.join(flagged.select("charge_code"), "charge_code", "left_semi")
    new = flagged.join(target.select("charge_code"), "charge_code", "left_anti")
    return kept.unionByName(new.select(*target.columns)), new


def charge_extract(feature: DataFrame, attributes: DataFrame, lookups: Lookups) -> DataFrame:
    """One candidate catalog charge per feature whose group maps to a default
    charge type."""
    f = feature.select(
        rtrim_null("feature_code").alias("charge_code"),
        rtrim_null("feature_group").alias("_group"),
        "mps_rating_priority",
        trim_null("feature_desc").alias("_desc"),
        F.when(F.col("dup_ftr_allow_ind") == "N", rtrim_null("mps_feature_code")).alias("conflict_code"),
        F.coalesce(F.col("online_display_ind"), F.lit("Y")).alias("is_displayed_on_bill"),
        rtrim_null("proration_ind").alias("_prorate"),
        concat_key("product_type", "product_sub_type").alias("_service"),
        "fm_type",
        "msisdn_ind",
        "csm_param_req_ind",
        F.when(F.col("switch_act_needed") == "Y", F.col("switch_code")).alias("switch_add_command"),
        F.when(F.col("switch_act_needed") == "Y", F.col("switch_code")).alias("switch_delete_command"),
        "external_ind",
    )
    f = f.join(
        lookups.default_charge_types().select(F.col("alt_code").alias("_group"), "charge_type", "num_occurrences"),
        "_group",
        "inner",
    )
    f = lookup_default(f, lookups.by_alt("charge_sub_type"), "fm_type", "alt_code", "code", "_sub", None)
    f = lookup_default(f, lookups.by_alt("prorate_type"), "_prorate", "alt_code", "code", "prorate_type_code", None)
    f = lookup_default(f, lookups.by_alt("service_type"), "_service", "alt_code", "code", "service_type_code", "PCS")
    f = f.join(attributes.select("charge_code", F.col("feature_attribute_name").alias("_attr")), "charge_code",
               "left")
    is_act = (F.col("charge_type") == "FEE") & F.col("charge_code").startswith("ACT")
    has_fm = F.col("fm_type").isNotNull()
    return f.select(
        "charge_code",
        classify([(is_act, F.lit("ACT")), (has_fm, F.lit("MIN"))], F.col("charge_type")).alias("charge_type_code"),
        classify([(is_act, F.lit(None).cast("string")), (has_fm, F.coalesce(F.col("_sub"), F.lit("*")))],
                 F.lit(None).cast("string")).alias("charge_sub_type_code"),
        "service_type_code",
        F.col("mps_rating_priority").alias("priority"),
        slice_text("_desc", 1, 40).alias("name"),
        title_case("_desc").alias("description"),
        "conflict_code",
        F.col("num_occurrences").cast("int").alias("num_occurrences"),
        "is_displayed_on_bill",
        "prorate_type_code",
        F.coalesce(F.col("_attr"), F.when(F.col("msisdn_ind") == "Y", F.lit(PHONE_ATTRIBUTE))).alias(
            "feature_attribute_name"
        ),
        "switch_add_command",
        "switch_delete_command",
        "external_ind",
        F.coalesce(F.col("msisdn_ind"), F.lit("N")).alias("requires_new_phone_number"),
    )


EXTRACT_COLUMNS = [
    "charge_code", "charge_type_code", "charge_sub_type_code", "service_type_code", "priority", "name",
    "description", "conflict_code", "num_occurrences", "is_displayed_on_bill", "prorate_type_code",
    "feature_attribute_name", "switch_add_command", "switch_delete_command", "external_ind",
]

VERSION_ON = {
    "conflict_code": "null_safe",
    "external_ind": "null_safe",
    "prorate_type_code": "null_safe",
    "feature_attribute_name": "null_safe",
    "charge_type_code": "plain",
    "charge_sub_type_code": "plain",
    "priority": "plain",
    "description": "plain",
    "num_occurrences": "plain",
    "default_price": "plain",
    "is_displayed_on_bill": "plain",
    "requires_new_phone_number": "plain",
    "switch_add_command": "plain",
    "switch_delete_command": "plain",
}


def charge_merge(charges: DataFrame, extract: DataFrame, feature: DataFrame, as_of,
                 actor: str = ACTOR) -> tuple[DataFrame, DataFrame]:
    """Apply tonight's extract to the charge history.

    Open charges whose code left the raw feature table are closed.  Then each
    code is matched among open charges: inserted (starting at ``as_of``),
    re-versioned under a new ID when a tracked column changed or the open
    row already carries an end date, or kept.
    Returns ``(next charge table, actions)`` where actions also say whether
    the conflict code changed (``conflict_changed``).
    """
    codes = feature.select(rtrim_null("feature_code").alias("charge_code"))
    after = expire_missing(charges, codes, ["charge_code"], as_of,
                           extra={"last_mod_by": actor, "last_mod_date": ts_lit(as_of)})
    ext = extract.withColumns({"default_price": F.lit(0).cast("decimal(18,2)"), "frequency": F.lit(1),
                               "start_date": ts_lit(as_of), "end_date": F.lit(None).cast("timestamp_ntz")})
    current = F.col("end_date").isNull() | (F.col("end_date") > ts_lit(as_of))
    version_on = dict(VERSION_ON)
    version_on["end_date"] = "null_safe"
    nxt, actions = scd_merge(
        after, ext, ["charge_code"], current=current, version_on=version_on, as_of=as_of,
        id_col="charge_id", id_order=["charge_code"],
        new_values={"last_mod_by": actor, "last_mod_date": ts_lit(as_of)},
        close_values={"last_mod_by": actor, "last_mod_date": ts_lit(as_of)},
    )
    old = after.where(current).select("charge_code", F.col("conflict_code").alias("_old_conflict"))
    actions = actions.join(old, "charge_code", "left").join(
        extract.select("charge_code", F.col("conflict_code").alias("_new_conflict")), "charge_code", "left"
    ).select(
        "charge_code", "action",
        (F.col("action").isin("version") & ~F.col("_old_conflict").eqNullSafe(F.col("_new_conflict"))).alias(
            "conflict_changed"
        ),
    )
    return nxt, actions


def charge_conflict_pairs(charges: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """(charge_code, related_charge_code, conflict_code, relationship_code)
    for charges sharing a conflict code, both ways, each with itself: ``X``
    for the self pair, ``?`` otherwise."""
    pairs = group_pairs(
        charges.select("charge_code", "conflict_code"), "conflict_code", "charge_code",
        seeds=None if seeds is None else seeds.select("charge_code", "conflict_code"),
        out=("charge_code", "related_charge_code"),
    )
    return pairs.select(
        "charge_code", "related_charge_code", "conflict_code",
        F.when(F.col("charge_code") == F.col("related_charge_code"), "X").otherwise("?").alias("relationship_code"),
    )


def charge_conflicts(edges: DataFrame, charges_next: DataFrame, changed: DataFrame, as_of,
                     actor: str = ACTOR) -> DataFrame:
    """Rebuild conflict edges for charges inserted or regrouped tonight.

    Each such charge is paired both ways with every open charge sharing its
    conflict code (pairs already present are skipped); then edges touching a
    closed charge are closed.
    """
    open_charges = charges_next.where(F.col("end_date").isNull()).select("charge_id", "charge_code", "conflict_code")
    seeds = open_charges.join(changed.select("charge_code"), "charge_code", "left_semi")
    pairs = charge_conflict_pairs(open_charges, seeds)
    ids = open_charges.select("charge_code", "charge_id")
    staged = (
        pairs.join(ids, "charge_code")
        .join(ids.select(F.col("charge_code").alias("related_charge_code"), F.col("charge_id").alias("related_charge_id")),
              "related_charge_code")
        .select(
            "charge_id", "related_charge_id", "charge_code", "related_charge_code", "conflict_code",
            F.col("relationship_code").alias("default_relationship_code"), "relationship_code",
            ts_lit(as_of).alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"),
            F.lit(actor).alias("last_mod_by"), ts_lit(as_of).alias("last_mod_date"),
        )
    )
    grown = insert_missing(edges, staged, ["charge_id", "related_charge_id"])
    closed_ids = charges_next.where(~is_open("end_date", as_of) | (F.col("end_date") == ts_lit(as_of))).select(
        "charge_id"
    ).distinct()
    hit = grown.join(closed_ids.withColumn("_a", F.lit(True)), "charge_id", "left").join(
        closed_ids.select(F.col("charge_id").alias("related_charge_id")).withColumn("_b", F.lit(True)),
        "related_charge_id", "left",
    )
    cond = is_open("end_date", as_of) & (F.col("_a").isNotNull() | F.col("_b").isNotNull())
    return close_where(hit, cond, as_of, "end_date",
                       {"last_mod_by": actor, "last_mod_date": ts_lit(as_of)}).select(*edges.columns)


def conflict_edge_history(charges: DataFrame) -> DataFrame:
    """All conflict edges that a charge history implies, closed ones included.

    ``charges`` has one row per charge version (``charge_id, charge_code,
    conflict_code, start_date, end_date``).  Each is a stay in a conflict group.
    Two stays in one group that overlap share an edge from the later start to
    the earlier end, if a charge came into the group at that start: a version
    that follows another in the same group opens no edges of its own.
    """
    before = Window.partitionBy("charge_code").orderBy("start_date")
    follows = (F.lag("end_date").over(before) == F.col("start_date")) & F.lag("conflict_code").over(before).eqNullSafe(F.col("conflict_code"))
    stays = charges.withColumn("joins", ~F.coalesce(follows, F.lit(False))).where(F.col("conflict_code").isNotNull())
    a = stays.select("conflict_code", *[F.col(c) for c in ("charge_id", "charge_code", "start_date", "end_date", "joins")])
    b = stays.select("conflict_code", *[F.col(c).alias(f"related_{c}") for c in ("charge_id", "charge_code", "start_date", "end_date", "joins")])
    start, end = F.greatest("start_date", "related_start_date"), F.least("end_date", "related_end_date")
    joined = (F.col("joins") & (F.col("start_date") == start)) | (F.col("related_joins") & (F.col("related_start_date") == start))
    return a.join(b, "conflict_code").where((end.isNull() | (start < end)) & joined).select(
        "charge_id", "related_charge_id", "charge_code", "related_charge_code", "conflict_code",
        F.when(F.col("charge_id") == F.col("related_charge_id"), "X").otherwise("?").alias("relationship_code"),
        start.alias("start_date"), end.alias("end_date"),
    )


def charge_nights(features: Sequence[tuple[object, DataFrame]], lookups: Lookups) -> tuple[DataFrame, DataFrame]:
    """The charge history after the import of each night's feature table, from an empty one.

    ``features`` lists (run instant, feature table).  Returns the charge table and the last
    night's action per charge code: insert, version, expire or keep.  A code that was
    closed on an earlier night has none.
    """
    spark = features[0][1].sparkSession
    charges = schemas.empty(spark, schemas.CHARGE)
    for as_of, feature in features:
        attributes, _ = charge_attributes(schemas.empty(spark, schemas.CHARGE_ATTRIBUTES), feature)
        extract = cut_lineage(charge_extract(feature, attributes, lookups))
        charges, merged = charge_merge(charges, extract, feature, as_of)
        charges = cut_lineage(charges)
    closed = charges.where(F.col("end_date") == ts_lit(as_of)).select("charge_code").distinct().withColumn("_closed", F.lit(True))
    actions = merged.select("charge_code", "action").join(closed, "charge_code", "full")
    return charges, actions.select("charge_code", F.coalesce("action", F.lit("expire")).alias("action"))


def conflict_invalidation(charge_edges: DataFrame, package_edges: DataFrame, package_charges: DataFrame,
                          charges_before: DataFrame, changed: DataFrame, as_of,
                          actor: str = ACTOR) -> tuple[DataFrame, DataFrame]:
    """When a charge changes conflict group: close its batch-made charge
    edges, the open batch-made package edges leaving any package that holds
    it, and the reverses of those package edges whoever made them.

    ``changed`` holds the regrouped charge codes.  Returns the next
    (charge edges, package edges).
    """
    old_ids = charges_before.where(F.col("end_date").isNull() | (F.col("end_date") >= ts_lit(as_of))).join(
        changed.select("charge_code"), "charge_code", "left_semi"
    ).select("charge_id").distinct()
    audit = {"last_mod_by": actor, "last_mod_date": ts_lit(as_of)}
    ce = charge_edges.join(old_ids.withColumn("_hit", F.lit(True)), "charge_id", "left")
    ce_next = close_where(
        ce, F.col("_hit").isNotNull() & F.col("default_relationship_code").isNotNull() & is_open("end_date", as_of),
        as_of, "end_date", audit,
    ).select(*charge_edges.columns)
    holders = package_charges.where(is_open("end_date", as_of)).join(old_ids, "charge_id", "left_semi").select(
        "package_id"
    ).distinct()
    hits = package_edges.where(
        is_open("end_date", as_of) & F.col("default_relationship_code").isNotNull()
    ).join(holders, "package_id", "left_semi").select("package_id", "related_package_id")
    pe_next = close_edge_pairs(package_edges, hits, "package_id", "related_package_id", as_of, "end_date",
                               dict(audit, expired="Y"))
    return ce_next, pe_next
