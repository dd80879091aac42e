"""Runnable jobs: each reads the source extracts from a folder of Parquet
tables (``<folder>/<table>.parquet``) and returns its result DataFrame.

Run instants are parameters.  ``as_of`` is tonight; the two-night jobs
also take ``last_night``, whose extract stands for the catalog the previous
run left behind.  Jobs that write catalog tables do so under the session's
shared checkpoint folder, one new folder per run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_sync import DEFAULT_AS_OF, schemas
from catalog_sync.functions.columns import rtrim_null, title_case, trim_null
from catalog_sync.operators.filters import effective_rows
from catalog_sync.operators.joins import join_versions
from catalog_sync.operators.reconcile import expire_missing, scd_merge, update_from
from catalog_sync.operators.sets import rows_on_one_side
from catalog_sync.plans import charges as ch
from catalog_sync.plans import dealers as dl
from catalog_sync.plans import inventory as inv
from catalog_sync.plans import links as lnk
from catalog_sync.plans import nightly as nt
from catalog_sync.plans import packages as pkg
from catalog_sync.plans import plan_history as ph
from catalog_sync.plans import quarantine as qr
from catalog_sync.plans import rate_plans as rp
from catalog_sync.plans import relationships as rel
from catalog_sync.plans.lookups import Lookups
from catalog_sync.session import cut_lineage, ts_lit, work_dir
from catalog_sync.sources.sinks import CatalogStore
from catalog_sync.sources.tables import (
    SOURCE_TABLES,
    catalog_records,
    files_digest,
    read_source,
    read_tables,
    table_path,
)

LAST_NIGHT = "2026-01-01 00:00:00"


def _src(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder)


def _store(spark: SparkSession, name: str) -> CatalogStore:
    return CatalogStore(spark, work_dir(spark, name))


def _plans(s, lk, at) -> DataFrame:
    """The plan extract at ``at``, materialised once for the jobs that read it
    several times."""
    return cut_lineage(rp.plan_extract(s["soc"], s["soc_sub_market"], s["rated_feature"], s["pp_rc_rate"], lk, at))


def _packages(s, lk, at) -> DataFrame:
    """The package extract at ``at``, materialised once."""
    return cut_lineage(pkg.package_extract(s["soc"], s["rated_feature"], s["pp_rc_rate"], lk, at))


# ---- offers ---------------------------------------------------------------

def effective_offer_versions(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Offer versions in force at ``as_of`` (both bounds strict), as stored."""
    soc = _src(spark, folder)["soc"]
    return effective_rows(soc, "effective_date", "expiration_date", as_of).select(
        "soc", "effective_date", "expiration_date", "service_type", "soc_status"
    )


def offer_feature_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Offer versions x their rated features x recurring rates, values as stored."""
    s = _src(spark, folder)
    offers = s["soc"].select("soc", "effective_date", F.col("expiration_date").alias("soc_expiration_date"))
    feats = s["rated_feature"].select("soc", "effective_date", "feature_code",
                                      F.col("expiration_date").alias("feature_expiration_date"))
    rates = s["pp_rc_rate"].select("soc", "effective_date", "feature_code", "rc_type", "rate",
                                   F.col("expiration_date").alias("rate_expiration_date"))
    return join_versions(offers, feats, rates).select(
        "soc", "effective_date", "feature_code", "rc_type", "rate", "soc_expiration_date",
        "feature_expiration_date", "rate_expiration_date",
    )


def offer_version_history(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Type-2 history of offers over two nights: each night's version in
    force per offer code; a changed version closes the old row and opens a
    new one under a new ID; an offer with no version in force is closed; every
    past row is kept."""
    soc = _src(spark, folder)["soc"]

    def night(t) -> DataFrame:
        live = effective_rows(soc, "effective_date", "expiration_date", t).select(
            rtrim_null("soc").alias("offer_code"), "effective_date", rtrim_null("soc_description").alias("name"),
            rtrim_null("soc_status").alias("status"), rtrim_null("service_type").alias("service_type"),
            "external_id",
        )
        latest = live.groupBy("offer_code").agg(F.max(F.struct("effective_date", "name", "status", "service_type",
                                                               "external_id")).alias("_v"))
        return latest.select("offer_code", "_v.*")

    ddl = ("offer_id long, offer_code string, effective_date timestamp_ntz, name string, status string, "
           "service_type string, external_id long, start_date timestamp_ntz, end_date timestamp_ntz")
    history = schemas.empty(spark, ddl)
    compare = {"effective_date": "null_safe", "name": "null_safe", "status": "null_safe",
               "service_type": "null_safe", "external_id": "null_safe"}
    for t in (last_night, as_of):
        rows = cut_lineage(night(t).withColumn("start_date", ts_lit(t)))
        history = expire_missing(history, rows, ["offer_code"], t)
        history, _ = scd_merge(history, rows, ["offer_code"], F.col("end_date").isNull(), compare, t,
                               "offer_id", ["offer_code"])
    return history


# ---- rate plans -----------------------------------------------------------

def plan_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    return rp.plan_extract(s["soc"], s["soc_sub_market"], s["rated_feature"], s["pp_rc_rate"],
                           Lookups(s["ref_code"]), as_of)


def plan_expire(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Last night's plans with no saleable version tonight for their code,
    market and external ID."""
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    catalog = _plans(s, lk, last_night)
    return rp.plan_expire(catalog, s["soc"], s["soc_sub_market"], lk, as_of)


def plan_history_backfill(spark: SparkSession, folder: str, nights=ph.MONTHLY_NIGHTS) -> DataFrame:
    """The plan history that monthly runs of the plan import would have built from today's dated sources."""
    s = _src(spark, folder)
    return ph.plan_history([(nights, s)], Lookups(s["ref_code"]))


def _changed_nights(spark: SparkSession, folder: str) -> list[tuple[str, dict[str, DataFrame]]]:
    """Two nights and their sources: offers, rates and features have changed by the second one."""
    s = _src(spark, folder)
    s |= {kind: _kept_records(spark, folder, kind) for kind in ("soc_acc_type", "promotion_terms")}
    changed = {name: read_source(spark, table_path(folder, f"{name}_next")) for name in ("soc", "pp_rc_rate", "feature")}
    return [(LAST_NIGHT, s), (DEFAULT_AS_OF, s | changed)]


def _two_night_plans(spark: SparkSession, folder: str) -> DataFrame:
    nights = _changed_nights(spark, folder)
    return cut_lineage(ph.plan_history([([at], s) for at, s in nights], Lookups(nights[0][1]["ref_code"])))


def _kept_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    return catalog_records(read_source(spark, table_path(folder, "catalog_record")), kind)


def plan_charge_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Plan-to-charge links after two nights, with the codes that people keep by hand: excluded
    charges are left out and vanished or recoded links closed."""
    s = _src(spark, folder)
    charges = _first_night_charges(spark, s)[2]
    by_hand = _kept_records(spark, folder, "plan_charge_override")
    plans = _two_night_plans(spark, folder)
    return ph.plan_charge_links(plans, charges, s["rated_feature"], by_hand, [LAST_NIGHT, DEFAULT_AS_OF])


def plan_merge_actions(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    c = _plans(s, lk, last_night)
    e = _plans(s, lk, as_of)
    expired = cut_lineage(rp.plan_expire(c, s["soc"], s["soc_sub_market"], lk, as_of))
    return rp.plan_merge_actions(c, e, expired, as_of)


def plan_id_assignment(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    c = _plans(s, lk, last_night)
    e = _plans(s, lk, as_of)
    return rp.plan_id_assignment(c, e).select("rate_plan_code", "market_id", "rate_plan_id")


# ---- packages -------------------------------------------------------------

def package_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    return pkg.package_extract(s["soc"], s["rated_feature"], s["pp_rc_rate"], Lookups(s["ref_code"]), as_of).select(
        *pkg.EXTRACT_COLUMNS
    )


def package_merge_actions(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    c = _packages(s, lk, last_night)
    e = _packages(s, lk, as_of)
    return pkg.package_merge_actions(c, e, s["soc"], as_of)


def package_id_assignment(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    c = _packages(s, lk, last_night)
    e = _packages(s, lk, as_of)
    return pkg.package_id_assignment(c, e).select("package_code", "package_id")


# ---- charges --------------------------------------------------------------

def feature_title_case(spark: SparkSession, folder: str) -> DataFrame:
    f = _src(spark, folder)["feature"]
    return f.select("feature_code", title_case(trim_null("feature_desc")).alias("description"))


def _first_night_charges(spark: SparkSession, s) -> tuple[DataFrame, DataFrame, DataFrame]:
    attrs, new = ch.charge_attributes(schemas.empty(spark, schemas.CHARGE_ATTRIBUTES), s["feature"])
    return attrs, new, cut_lineage(ch.charge_extract(s["feature"], attrs, Lookups(s["ref_code"])))


def charge_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The attribute list after a first night (empty list before), written with the findings on new codes."""
    attributes, new = ch.charge_attributes(schemas.empty(spark, schemas.CHARGE_ATTRIBUTES), _src(spark, folder)["feature"])
    store = _store(spark, "attributes")
    store.replace("findings", nt.attribute_findings(new))
    return store.replace("charge_attributes", attributes)


def charge_extract(spark: SparkSession, folder: str) -> DataFrame:
    return _first_night_charges(spark, _src(spark, folder))[2].select(*ch.EXTRACT_COLUMNS)


def charge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """First-night conflict edges between the extracted charges."""
    return ch.charge_conflict_pairs(_first_night_charges(spark, _src(spark, folder))[2])


def charge_merge_changed_source(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What a changed feature table does to charges: tonight's action for each charge code
    (kind ``charge``), and all conflict edges with the nights on which they opened and closed
    (kind ``edge``)."""
    features = [read_source(spark, table_path(folder, name)) for name in ("feature", "feature_next")]
    lookups = Lookups(read_source(spark, table_path(folder, "ref_code")))
    charges, actions = ch.charge_nights(list(zip((last_night, as_of), features, strict=True)), lookups)
    latest = charges.groupBy("charge_code").agg(F.max(F.struct("charge_id", "start_date", "end_date")).alias("v"))
    rows = latest.join(actions, "charge_code").select(
        F.lit("charge").alias("kind"), "v.charge_id", F.col("v.charge_id").alias("related_charge_id"), "charge_code",
        F.col("charge_code").alias("related_charge_code"), F.col("action").alias("code"), "v.start_date", "v.end_date",
    )
    edges = ch.conflict_edge_history(charges).withColumn("kind", F.lit("edge")).withColumnRenamed("relationship_code", "code")
    return rows.unionByName(edges.select(rows.columns))


# ---- links and edges ------------------------------------------------------

def optional_package_staging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    plans = rp.plan_extract(s["soc"], s["soc_sub_market"], s["rated_feature"], s["pp_rc_rate"], lk, as_of)
    packages = pkg.package_extract(s["soc"], s["rated_feature"], s["pp_rc_rate"], lk, as_of)
    return lnk.optional_package_staging(plans, packages, s["soc_relation"], lk, as_of)


def plan_total_price_first_night(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """First-night monthly total per plan row (empty catalog)."""
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    plans, packages = _plans(s, lk, as_of), _packages(s, lk, as_of)
    staged = lnk.optional_package_staging(plans, packages, s["soc_relation"], lk, as_of)
    links = staged.groupBy("rate_plan_code", "market_id", "package_code").agg(
        F.when(F.max(F.col("relationship_code") == "I"), "I").otherwise(F.max("relationship_code")).alias(
            "relationship_code"),
        F.max(F.struct(F.col("end_date").isNull(), F.col("end_date"))).getField("end_date").alias("end_date"),
    )
    p = plans.withColumn("total_recurring_charge", F.lit(None).cast("decimal(18,2)"))
    out = lnk.plan_total_price(p, links, packages, as_of, plan_keys=("rate_plan_code", "market_id"),
                               package_key="package_code")
    return out.select("rate_plan_code", "market_id", "price", "total_recurring_charge")


def plan_charge_staging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    plans = rp.plan_extract(s["soc"], s["soc_sub_market"], s["rated_feature"], s["pp_rc_rate"],
                            Lookups(s["ref_code"]), as_of)
    charges = _first_night_charges(spark, s)[2]
    return lnk.plan_charge_staging(plans, charges.select("charge_code"), s["rated_feature"], as_of)


def package_charge_staging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    packages = pkg.package_extract(s["soc"], s["rated_feature"], s["pp_rc_rate"], Lookups(s["ref_code"]), as_of)
    charges = _first_night_charges(spark, s)[2]
    return lnk.package_charge_staging(packages, charges.select("charge_code"), s["soc"], s["rated_feature"], as_of)


def package_rule_edges(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    packages = pkg.package_extract(s["soc"], s["rated_feature"], s["pp_rc_rate"], lk, as_of)
    return rel.package_rule_edges(packages, s["soc_eligibility"], lk, as_of)


def package_reduced_edges(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    packages = _packages(s, Lookups(s["ref_code"]), as_of)
    return rel.package_reduced_edges(packages, s["soc_relation"], as_of)


def package_bogo_edges(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    packages = _packages(s, Lookups(s["ref_code"]), as_of)
    return rel.package_bogo_edges(packages, s["soc_relation"], as_of)


def _conflict_edges(spark, s, packages, as_of):
    charges = _first_night_charges(spark, s)[2]
    links = lnk.package_charge_staging(packages, charges.select("charge_code"), s["soc"], s["rated_feature"], as_of)
    return rel.package_group_edges(charges, links, packages, as_of)


def package_conflict_edges(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    return _conflict_edges(spark, s, _packages(s, Lookups(s["ref_code"]), as_of), as_of)


def package_edge_staging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    packages = _packages(s, lk, as_of)
    return rel.package_edge_staging(
        rel.package_rule_edges(packages, s["soc_eligibility"], lk, as_of),
        _conflict_edges(spark, s, packages, as_of),
        rel.package_reduced_edges(packages, s["soc_relation"], as_of),
        rel.package_bogo_edges(packages, s["soc_relation"], as_of),
    ).select(*rel.EDGE_KEYS, "relationship_code")


def package_edge_invalidation(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Edges of the catalog's package-edge records that close tonight because a
    package holds a charge whose conflict group differs between the feature
    table and the next night's."""
    s = read_tables(spark, folder, (*SOURCE_TABLES, "feature_next", "catalog_record"))
    charges = _first_night_charges(spark, s)[2]
    changed = _first_night_charges(spark, dict(s, feature=s["feature_next"]))[2]
    regrouped = charges.alias("c").join(changed.alias("n"), "charge_code").where(
        ~F.col("c.conflict_code").eqNullSafe(F.col("n.conflict_code"))
    ).select("charge_code")
    held = lnk.package_charge_staging(_packages(s, Lookups(s["ref_code"]), as_of), charges.select("charge_code"),
                                      s["soc"], s["rated_feature"], as_of)
    edges = catalog_records(s["catalog_record"], "package_edge")
    return rel.edges_of_regrouped(edges, held, regrouped, as_of).select(
        *rel.EDGE_KEYS, "default_relationship_code", "relationship_code", "start_date", "end_date", "expired"
    )


# ---- inventory ------------------------------------------------------------

def exchange_range_envelope(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return inv.open_ranges(_src(spark, folder)["npa_nxx_lr"], as_of)


def exchange_availability_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inv.exchange_availability_counts(_src(spark, folder)["ctn_inv"])


def unseen_codes_null_aware(spark: SparkSession, folder: str) -> DataFrame:
    """Number groups used by the inventory but absent from the group list."""
    s = _src(spark, folder)
    target = Lookups(s["ref_code"]).code_set("number_group").select("code")
    return inv.unseen_codes(s["ctn_inv"], "ngp", target, "code")


def number_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The location table, replaced as a whole."""
    return _store(spark, "locations").replace("phone_number_location", inv.number_locations(Lookups(_src(spark, folder)["ref_code"])))


def _exchanges(spark, folder, as_of):
    s = _src(spark, folder)
    counts = cut_lineage(inv.exchange_counts(s["ctn_inv"]))
    locs = inv.number_locations(Lookups(s["ref_code"]))
    ranges = inv.open_ranges(s["npa_nxx_lr"], as_of)
    return counts, locs, ranges


def _first_night_exchanges(spark: SparkSession, table: str, exchanges: DataFrame, as_of) -> DataFrame:
    """Write the exchange table after a first night (empty before), and the warnings on exchanges without a range."""
    store, exchanges = _store(spark, "exchanges"), cut_lineage(exchanges)
    store.replace("findings", nt.exchange_warnings(exchanges, *nt.EXCHANGE_LABELS[table]))
    return store.replace(table, inv.refresh_exchanges(schemas.empty(spark, schemas.NPANXX), exchanges, as_of)).select(
        *inv.EXCHANGE_COLUMNS
    )


def prefix_inventory(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The general-pool exchange table after a first night."""
    return _first_night_exchanges(spark, "npanxx", inv.prefix_inventory(*_exchanges(spark, folder, as_of), as_of), as_of)


def prefix_inventory_all(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The exchange table over all pools after a first night."""
    return _first_night_exchanges(spark, "pag_npanxx", inv.prefix_inventory_all(*_exchanges(spark, folder, as_of), as_of), as_of)


def exchanges_without_ranges(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    counts, locs, ranges = _exchanges(spark, folder, as_of)
    return inv.exchanges_without_ranges(inv.prefix_inventory(counts, locs, ranges, as_of))


def market_number_availability(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per market, exchanges and available numbers in the general pool and
    over every pool, from one scan of the inventory."""
    counts, locs, ranges = _exchanges(spark, folder, as_of)
    return inv.market_number_availability(inv.prefix_inventory(counts, locs, ranges, as_of),
                                          inv.prefix_inventory_all(counts, locs, ranges, as_of))


def prefix_inventory_refresh(spark: SparkSession, folder: str, last_night=LAST_NIGHT, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Second-night refresh of the general-pool exchange table: the table a
    first night wrote at ``last_night`` is upserted with tonight's exchanges
    (range dates follow the run instant); exchanges gone from tonight's
    inventory are marked -1 and stamped once."""
    s = _src(spark, folder)
    lk = Lookups(s["ref_code"])
    locs = inv.number_locations(lk)
    ranges_1 = inv.open_ranges(s["npa_nxx_lr"], last_night)
    counts = cut_lineage(inv.exchange_counts(s["ctn_inv"]))
    first = inv.refresh_exchanges(schemas.empty(spark, schemas.NPANXX),
                                  inv.prefix_inventory(counts, locs, ranges_1, last_night), last_night)
    tonight = inv.prefix_inventory(counts, locs, inv.open_ranges(s["npa_nxx_lr"], as_of), as_of)
    return inv.refresh_exchanges(first, tonight, as_of)


def prefix_inventory_all_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The all-pool exchange table that the night before left (the catalog's
    exchange records), upserted with tonight's exchanges and written.
    Vanished exchanges are marked -1 and stamped once."""
    counts, locs, ranges = _exchanges(spark, folder, as_of)
    records = catalog_records(read_source(spark, table_path(folder, "catalog_record")), "exchange")
    before = records.where(F.col("pool") == "ALL").select(*schemas.empty(spark, schemas.NPANXX).columns)
    tonight = inv.prefix_inventory_all(counts, locs, ranges, as_of)
    return _store(spark, "exchanges").replace("pag_npanxx", inv.refresh_exchanges(before, tonight, as_of))


# ---- source checks --------------------------------------------------------

def source_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that a night can't resolve or would count twice: the rows
    are written to a quarantine table, the result counts them per item and reason."""
    rows = _store(spark, "quarantine").replace("quarantine", qr.quarantined_rows(_src(spark, folder)))
    return rows.groupBy("source_table", "item", "reason").agg(F.count(F.lit(1)).alias("num_rows"))


# ---- dealers --------------------------------------------------------------

def dealer_deposit_flag(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return dl.dealer_deposit_flag(s["user_alt_system"], s["dealer_profile"], Lookups(s["ref_code"])).select(
        "user_name", "identifier", "deposit_allow_ind"
    )


def dealer_archive_flag(spark: SparkSession, folder: str) -> DataFrame:
    s = _src(spark, folder)
    return dl.dealer_archive_flag(s["user_alt_system"], s["dealer_profile"])


def import_user_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """The user table after the flag refresh, written back as the next state."""
    s = _src(spark, folder)
    nxt = dl.user_attributes(s["user_alt_system"], s["dealer_profile"], Lookups(s["ref_code"]))
    return _store(spark, "users").replace("user_alt_system", nxt)


def import_mobile_network_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Append unseen SIM network codes to the (first-run, empty) network table."""
    s = _src(spark, folder)
    store = _store(spark, "networks")
    store.replace("mobile_network", schemas.empty(spark, schemas.MOBILE_NETWORK))
    target = store.read("mobile_network")
    return store.append("mobile_network", inv.network_codes(target, Lookups(s["ref_code"])))


def sync_findings(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Findings of a first night, written as the findings table."""
    findings = nt.sync_findings(spark, _src(spark, folder), as_of)
    return _store(spark, "findings").replace("findings", findings)


# ---- whole nights ---------------------------------------------------------

_NIGHTS: dict[tuple, tuple] = {}


def two_nights(spark: SparkSession, folder: str, more: Mapping[str, DataFrame] | None = None):
    """Run a first night on an empty catalog and a second one, with changed sources, on the
    written state.  ``more`` adds sources.  Returns (store, first night's tables, second night's)."""
    store = _store(spark, "nightly")
    first, second = [nt.nightly_sync(spark, s | dict(more or {}), store, at) for at, s in _changed_nights(spark, folder)]
    return store, first, second


def nights_on_demand(spark: SparkSession, folder: str) -> tuple[nt.Night, nt.Night]:
    """The same two nights, of which only the steps are run that a table needs when it is asked for.

    Later calls in the same session with the same unchanged extracts go on with the same
    nights, so jobs that share steps don't repeat them.
    """
    key = (id(spark), spark.sparkContext.applicationId, folder, files_digest(spark, folder))
    if key not in _NIGHTS:
        (at, s), (next_at, changed) = _changed_nights(spark, folder)
        first = nt.Night(spark, s, _store(spark, "first-night"), at)
        _NIGHTS[key] = first, nt.Night(spark, changed, _store(spark, "second-night"), next_at, earlier=first)
    return _NIGHTS[key]


def _tonight(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return nights_on_demand(spark, folder)[1][table]


def nightly_catalog_sync(spark: SparkSession, folder: str, more: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Two nights of the whole run; the result lists each catalog table with its rows and open
    rows after the second night.  ``more`` adds sources that the folder lacks."""
    return nt.catalog_manifest(two_nights(spark, folder, more)[2], DEFAULT_AS_OF)


def import_rate_plans(spark: SparkSession, folder: str) -> DataFrame:
    """The plan table after two nights: extracted, expired, re-versioned or updated plans, with
    availability-driven spending limits and monthly totals."""
    return _tonight(spark, folder, "rate_plan")


def plan_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The plan history after two nights between which offers and rates changed: closed, new and
    updated rows.  New versions carry what people had set on the plan in the meantime."""
    plans = schemas.empty(spark, schemas.RATE_PLAN)
    settings = _kept_records(spark, folder, "plan_setting")
    for at, s in _changed_nights(spark, folder):
        lk = Lookups(s["ref_code"])
        plans, _ = rp.plan_merge(plans, _plans(s, lk, at), s["soc"], s["soc_sub_market"], lk, at)
        if at == LAST_NIGHT:
            kept = [c for c in settings.columns if c not in ph.KEYS]
            kept = {("min_services" if c == "min_num_services" else "max_services" if c == "max_num_services" else c): c for c in kept}
            plans = update_from(plans, settings, ph.KEYS, kept)
        plans = cut_lineage(plans)
    return plans


def plan_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Availability rows after two nights: opened per account type for plans inserted tonight,
    closed for plans replaced or expired tonight."""
    return _tonight(spark, folder, "rate_plan_availability")


def import_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The package table after two nights: expired, re-versioned and new packages."""
    return _tonight(spark, folder, "package")


def package_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The package history after two nights, with the second night's decision on each package code:
    insert, expire_insert, version, keep or expire."""
    return _tonight(spark, folder, "package").join(_tonight(spark, folder, "package_actions"), "package_code", "left")


def import_charges(spark: SparkSession, folder: str) -> DataFrame:
    """The charge table after two nights."""
    return _tonight(spark, folder, "charge")


def charge_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The charge history after two nights, with the second night's decision on each charge code
    and whether its conflict group changed."""
    return _tonight(spark, folder, "charge").join(_tonight(spark, folder, "charge_actions"), "charge_code", "left")


def conflict_invalidation(spark: SparkSession, folder: str) -> DataFrame:
    """Charge conflict edges after two nights: edges of regrouped charges closed, new ones opened."""
    return _tonight(spark, folder, "charge_relationships")


def import_rate_plan_packages(spark: SparkSession, folder: str) -> DataFrame:
    """The plan-to-package link history after two nights."""
    return _tonight(spark, folder, "rate_plan_packages")


def plan_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Which packages each plan may take after two nights: manual overrides kept, batch-owned
    ones rebuilt, and the defaults of the template plans that plans reach."""
    return nt.eligibility(nights_on_demand(spark, folder)[1])


def import_rate_plan_charges(spark: SparkSession, folder: str) -> DataFrame:
    """The plan-to-charge link history after two nights."""
    return _tonight(spark, folder, "rate_plan_charges")


def import_package_charges(spark: SparkSession, folder: str) -> DataFrame:
    """The package-to-charge link history after two nights."""
    return _tonight(spark, folder, "package_charges")


def import_package_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """The package-to-package edge history after two nights."""
    return _tonight(spark, folder, "package_relationships")


def import_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Both exchange tables after two nights, for the general pool (``GNRL``) and over all pools
    (``ALL``): counts refreshed, vanished exchanges marked -1."""
    pools = [_tonight(spark, folder, table).withColumn("pool", F.lit(pool)) for table, pool in (("npanxx", "GNRL"), ("pag_npanxx", "ALL"))]
    return pools[0].unionByName(pools[1])


def package_edge_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Package edges after tonight's expiry cascade: unexpired edges with an ended, expired
    package at either end closed."""
    return _tonight(spark, folder, "package_relationships_expired")


def optional_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Tonight's staged plan-package links (optional, included and template
    packages, overrides applied) after a first night."""
    return _tonight(spark, folder, "staged_plan_packages")


def plan_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Open plan-package links after two nights, with their plan and package codes."""
    t = nights_on_demand(spark, folder)[1]
    links = t["rate_plan_packages"].where(F.col("end_date").isNull() | (F.col("end_date") > ts_lit(DEFAULT_AS_OF)))
    return links.join(t["rate_plan"].select("rate_plan_id", "rate_plan_code", "market_id"), "rate_plan_id").join(
        t["package"].select("package_id", "package_code"), "package_id"
    )


def plan_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Plans whose recurring price changed on the second night, with the
    closed and the new version."""
    t = nights_on_demand(spark, folder)[1]
    return rp.plan_price_changes(t["rate_plan"], t["plan_actions"], DEFAULT_AS_OF)


def plan_spending_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The credit limit of each plan sold to businesses or individuals, after two nights; a closed
    plan keeps its limit, other plans have none."""
    s = _src(spark, folder)
    sold_to = nt.plan_account_types(s["soc"], _kept_records(spark, folder, "soc_acc_type"))
    return ph.spending_limits(_two_night_plans(spark, folder), sold_to, Lookups(s["ref_code"]), rp.SPENDING_LIMIT_TYPES)


def catalog_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Restart tonight's run on the written state and compare it with the
    completed run: rows that differ between the two, per table (expected:
    none).  The store is reopened from its manifest as it stood before
    tonight's run; the restart writes new versions of its own, so the
    completed run's tables stay as they are."""
    store, _, done = two_nights(spark, folder)
    at, sources = _changed_nights(spark, folder)[1]
    again = nt.nightly_sync(spark, sources, CatalogStore.open(spark, store.root, before_run=at), at)
    parts = []
    for name in (*nt.CATALOG_OUTPUTS, "plan_templates", "template_eligibility"):
        differing = rows_on_one_side(done[name], again[name], "_side", ("first_run_only", "rerun_only"))
        parts.append(differing.select(F.lit(name).alias("table"), F.col("_side").alias("side"),
                                      F.to_json(F.struct(*done[name].columns)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
