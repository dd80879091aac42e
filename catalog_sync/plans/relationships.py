"""Package-to-package edges: eligibility rules, lifted charge conflicts,
reduced-price and buy-one-get-one relations, and their edge history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_sync.functions.columns import rtrim_null
from catalog_sync.operators.filters import is_effective, is_open
from catalog_sync.operators.reconcile import close_edge_pairs, close_where, lift_edges
from catalog_sync.operators.sets import union_by_priority
from catalog_sync.plans.lookups import Lookups
from catalog_sync.plans.rate_plans import ACTOR
from catalog_sync.session import ts_lit

EDGE_KEYS = ["package_code", "related_package_code"]
ALT_CODES = ["alt_package_code", "alt_related_package_code"]  # the relation's source and destination


def live_packages(packages: DataFrame, as_of) -> DataFrame:
    """Packages already started and not ended at ``as_of``."""
    return packages.where((F.col("start_date") < ts_lit(as_of)) & is_open("end_date", as_of))


def _relations(soc_relation: DataFrame, relation_type: str, as_of) -> DataFrame:
    return soc_relation.where(
        (F.col("relation_type") == relation_type)
        & (F.col("src_effective_date") < ts_lit(as_of))
        & (F.col("dest_effective_date") < ts_lit(as_of))
        & is_open("expiration_date", as_of)
    ).select(rtrim_null("soc_src").alias("_src"), rtrim_null("soc_dest").alias("_dst"))


def package_rule_edges(packages: DataFrame, soc_eligibility: DataFrame, lookups: Lookups, as_of) -> DataFrame:
    """Edges from effective eligibility rules whose both ends are live
    packages; an unmapped or missing rule type gives ``X``.  A pair with
    rules of several codes gives one edge per code."""
    live = live_packages(packages, as_of).select("package_code")
    rules = soc_eligibility.where(is_effective("effective_date", "expiration_date", as_of)).select(
        rtrim_null("base_soc").alias("package_code"),
        rtrim_null("related_soc").alias("related_package_code"),
        F.col("relation_type").alias("alt_code"),
    )
    rules = rules.join(live, "package_code", "left_semi").join(
        live.select(F.col("package_code").alias("related_package_code")), "related_package_code", "left_semi"
    )
    coded = rules.join(lookups.by_alt("relationship"), "alt_code", "left")
    return coded.select(*EDGE_KEYS, F.coalesce("code", F.lit("X")).alias("relationship_code")).distinct()


def package_conflict_edges(charge_edges: DataFrame, package_charges: DataFrame, packages: DataFrame,
                           as_of) -> DataFrame:
    """Lift charge conflict edges to the open packages holding the charges;
    the greatest code per package pair wins (``X`` beats ``?``)."""
    open_codes = packages.where(is_open("end_date", as_of)).select("package_code")
    holders = package_charges.where(is_open("end_date", as_of)).select("package_code", "charge_code").join(
        open_codes, "package_code", "left_semi"
    )
    return lift_edges(
        charge_edges.select("charge_code", "related_charge_code", "relationship_code"),
        holders, "charge_code", "related_charge_code", "relationship_code",
        member="charge_code", container="package_code", out=tuple(EDGE_KEYS),
    )


def package_group_edges(charges: DataFrame, package_charges: DataFrame, packages: DataFrame, as_of) -> DataFrame:
    """What :func:`package_conflict_edges` gives for charges as they are grouped now.

    Open packages with charges of one conflict group share a ``?`` edge, those
    with the same charge of a group an ``X`` edge.  Each package meets the group
    once, so the pairs of charges, which grow with the square of a group, are
    never built.  A charge without a conflict group gives no edge.
    """
    open_codes = packages.where(is_open("end_date", as_of)).select("package_code")
    held = (
        package_charges.where(is_open("end_date", as_of)).select("package_code", "charge_code")
        .join(open_codes, "package_code", "left_semi")
        .join(charges.where(F.col("conflict_code").isNotNull()).select("charge_code", "conflict_code"), "charge_code")
    )

    def sharing(column: str, code: str) -> DataFrame:
        a = held.select(column, "package_code").distinct()
        b = a.withColumnRenamed("package_code", "related_package_code")
        return a.join(b, column).select(*EDGE_KEYS, F.lit(code).alias("relationship_code"))

    edges = sharing("conflict_code", "?").unionByName(sharing("charge_code", "X"))
    return edges.groupBy(*EDGE_KEYS).agg(F.max("relationship_code").alias("relationship_code"))


def package_reduced_edges(packages: DataFrame, soc_relation: DataFrame, as_of) -> DataFrame:
    """``R`` edges for effective type-``F`` relations from a live ``RED``
    package to a live package.  The edge runs destination -> source, while
    the ``alt_`` code columns keep source -> destination."""
    live = live_packages(packages, as_of)
    red = live.where(F.col("package_type_code") == "RED").select(F.col("package_code").alias("_src"))
    rel = _relations(soc_relation, "F", as_of).join(red, "_src", "left_semi").join(
        live.select(F.col("package_code").alias("_dst")), "_dst", "left_semi"
    )
    return rel.select(
        F.col("_dst").alias("package_code"), F.col("_src").alias("related_package_code"),
        F.col("_src").alias("alt_package_code"), F.col("_dst").alias("alt_related_package_code"),
        F.lit("R").alias("relationship_code"),
    ).distinct()


def package_bogo_edges(packages: DataFrame, soc_relation: DataFrame, as_of) -> DataFrame:
    """``B`` edges for effective type-``A`` relations from a live package to
    a live ``PRO`` package."""
    live = live_packages(packages, as_of)
    pro = live.where(F.col("package_type_code") == "PRO").select(F.col("package_code").alias("_dst"))
    rel = _relations(soc_relation, "A", as_of).join(live.select(F.col("package_code").alias("_src")), "_src",
                                                    "left_semi").join(pro, "_dst", "left_semi")
    return rel.select(
        F.col("_src").alias("package_code"), F.col("_dst").alias("related_package_code"),
        F.lit("B").alias("relationship_code"),
    ).distinct()


def edges_of_regrouped(edges: DataFrame, held: DataFrame, regrouped: DataFrame, as_of) -> DataFrame:
    """The open edges that close because a package holds a charge whose
    conflict group changed, as closed at ``as_of``.

    A batch-made edge closes when its first package holds such a charge; the
    open edge of the reversed pair closes with it, whoever made it.
    ``held``: (package_code, charge_code); ``regrouped``: charge_code.
    """
    holders = held.join(regrouped, "charge_code", "left_semi").select("package_code").distinct()
    still_open = edges.where(is_open("end_date", as_of))
    hits = still_open.where(F.col("default_relationship_code").isNotNull()).join(holders, "package_code", "left_semi")
    closed = close_edge_pairs(still_open, hits, *EDGE_KEYS, as_of, extra={"expired": "Y"})
    return closed.where(F.col("end_date") == ts_lit(as_of))


def package_edge_staging(rule: DataFrame, conflict: DataFrame, reduced: DataFrame, bogo: DataFrame) -> DataFrame:
    """One staged edge per ordered pair: the first source in the order
    rule, conflict, reduced, buy-one-get-one that has the pair gives its
    code (the greatest, when that source has several).  The ``alt_`` codes
    are the pair's own, except where the source gives others."""
    def coded(edges: DataFrame) -> DataFrame:
        alt = {a: F.col(k) for a, k in zip(ALT_CODES, EDGE_KEYS, strict=True) if a not in edges.columns}
        return edges.withColumns(alt).select(*EDGE_KEYS, F.struct("relationship_code", *ALT_CODES).alias("edge"))

    staged = union_by_priority([coded(e) for e in (rule, conflict, reduced, bogo)], EDGE_KEYS, "edge")
    return staged.select(*EDGE_KEYS, "edge.*")


def package_relationships(edges: DataFrame, staged: DataFrame, packages: DataFrame, as_of,
                          actor: str = ACTOR, protect_manual: bool = False) -> DataFrame:
    """Fold staged package edges into the edge history.

    * an open batch-made edge whose pair left staging closes only when its
      code was edited away from its default;
    * a staged pair with no open edge is inserted, its default code = code;
    * an open edge whose code or ``alt_`` codes differ from staging is closed
      and a new version opened with the staged ones (skipped for hand-made
      edges with ``protect_manual``).
    ``staged`` is the result of :func:`package_edge_staging`; IDs come from
    the current unexpired packages.
    """
    ids = packages.where(F.col("expired") == "N").groupBy("package_code").agg(F.max("package_id").alias("package_id"))
    st = staged.join(ids, "package_code").join(
        ids.select(F.col("package_code").alias("related_package_code"), F.col("package_id").alias("related_package_id")),
        "related_package_code",
    ).select("package_id", "related_package_id", *EDGE_KEYS, *ALT_CODES, F.col("relationship_code").alias("_st_code"))
    audit = {"last_mod_by": actor, "last_mod_date": ts_lit(as_of), "expired": "Y"}
    keys = ["package_id", "related_package_id"]
    j = edges.join(st.select(*keys, "_st_code", *[F.col(c).alias(f"_st_{c}") for c in ALT_CODES]), keys, "left")
    open_now = is_open("end_date", as_of)
    batch_made = F.col("default_relationship_code").isNotNull()
    left_staging = F.col("_st_code").isNull()
    edited = ~F.col("relationship_code").eqNullSafe(F.col("default_relationship_code"))
    differs = ~left_staging & (
        ~F.col("relationship_code").eqNullSafe(F.col("_st_code"))
        | ~F.col("alt_package_code").eqNullSafe(F.col("_st_alt_package_code"))
        | ~F.col("alt_related_package_code").eqNullSafe(F.col("_st_alt_related_package_code"))
    )
    if protect_manual:
        differs = differs & batch_made
    close = open_now & ((left_staging & batch_made & edited) | differs)
    closed = close_where(j, close, as_of, "end_date", audit)
    nxt = closed.select(*edges.columns)
    still_open = nxt.where(open_now).select(*keys)
    new = st.join(still_open, keys, "left_anti")
    new = new.select(
        *keys, *EDGE_KEYS, *ALT_CODES, F.col("_st_code").alias("default_relationship_code"),
        F.col("_st_code").alias("relationship_code"), ts_lit(as_of).alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"), F.lit("N").alias("expired"),
        F.lit(actor).alias("last_mod_by"), ts_lit(as_of).alias("last_mod_date"),
    )
    return nxt.unionByName(new.select(*edges.columns))
