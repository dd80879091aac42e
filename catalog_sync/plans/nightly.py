"""The whole nightly run and its findings.

A night has fourteen steps.  Each names the tables that it writes and asks for
those of other steps by name, so :class:`Night` runs whatever a wanted table
needs and nothing else; ``nightly_sync`` asks for all.  A step's tables are
written to the catalog store before other steps read them.  That cuts the
lineage (later steps reuse the dimensions many times) and lets a stopped night
go on after its last finished step.  A whole night runs steps side by side that
don't need each other, as most of them are too short to fill a cluster alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalog_sync import schemas
from catalog_sync.functions.columns import concat_key, rtrim_null
from catalog_sync.operators.filters import is_open
from catalog_sync.operators.ids import assign_ids
from catalog_sync.operators.reconcile import update_from
from catalog_sync.operators.sets import union_sources
from catalog_sync.plans import charges as ch
from catalog_sync.plans import dealers as dl
from catalog_sync.plans import housekeeping as hk
from catalog_sync.plans import inventory as inv
from catalog_sync.plans import links as lnk
from catalog_sync.plans import packages as pkg
from catalog_sync.plans import rate_plans as rp
from catalog_sync.plans import relationships as rel
from catalog_sync.plans.lookups import Lookups
from catalog_sync.session import cut_lineage, lookup_broadcasts, ts_lit
from catalog_sync.sources.sinks import CatalogStore

ACTOR = rp.ACTOR


def account_types(soc: DataFrame) -> DataFrame:
    """(code, alt_account_type) of offers: the offer's own customer type and
    subtype, used when no separate account-type extract is supplied."""
    return soc.select(
        rtrim_null("soc").alias("code"),
        concat_key(rtrim_null("customer_type"), rtrim_null("customer_subtype")).alias("alt_account_type"),
    ).distinct()


def plan_account_types(soc: DataFrame, acc: DataFrame | None = None) -> DataFrame:
    """(rate_plan_code, alt_account_type) from an account-type extract
    (soc, acc_type, acc_sub_type) when given, else from the offers."""
    if acc is not None:
        a = acc.select(rtrim_null("soc").alias("rate_plan_code"),
                       rtrim_null(F.concat_ws("", "acc_type", "acc_sub_type")).alias("alt_account_type"))
    else:
        a = account_types(soc).withColumnRenamed("code", "rate_plan_code")
    return a.distinct()


def attribute_findings(new_attributes: DataFrame) -> DataFrame:
    """Notices for charges that need an attribute."""
    return new_attributes.select(
        F.lit("attribute").alias("kind"), F.col("charge_code").alias("item"),
        F.format_string("WARNING:  Charge %s requires additional information.", "charge_code").alias("message"),
    )


def charge_findings(new_attributes: DataFrame, charge_actions: DataFrame, charges_next: DataFrame,
                    as_of) -> DataFrame:
    """Notices for charges: ones that need an attribute, and ones created
    tonight (with their ID and type)."""
    created = charges_next.where(F.col("start_date") == ts_lit(as_of)).join(
        charge_actions.where(F.col("action").isin("insert", "expire_insert")).select("charge_code"), "charge_code",
        "left_semi",
    )
    new = created.select(
        F.lit("charge").alias("kind"), F.col("charge_code").alias("item"),
        F.format_string("New Charge #%d (%s) created of type %s", "charge_id", "charge_code",
                        "charge_type_code").alias("message"),
    )
    return attribute_findings(new_attributes).unionByName(new)


#: Kind and label of the warnings on each exchange table.
EXCHANGE_LABELS = {"npanxx": ("exchange", "NPA/NXX"), "pag_npanxx": ("exchange_all", "pagNPA/NXX")}


def exchange_warnings(exchanges: DataFrame, kind: str, label: str) -> DataFrame:
    """Warnings for exchanges with no open number range."""
    return inv.exchanges_without_ranges(exchanges).select(
        F.lit(kind).alias("kind"), F.concat("npa", "nxx").alias("item"),
        F.format_string(f"WARNING:  {label} %s/%s not found in npa_nxx_lr table.", "npa", "nxx").alias("message"),
    )


def exchange_findings(general: DataFrame, all_pools: DataFrame) -> DataFrame:
    """The warnings on both exchange tables."""
    return exchange_warnings(general, *EXCHANGE_LABELS["npanxx"]).unionByName(
        exchange_warnings(all_pools, *EXCHANGE_LABELS["pag_npanxx"]))


def sync_findings(spark: SparkSession, src: Mapping[str, DataFrame], as_of) -> DataFrame:
    """Findings of a first night on an empty catalog: charges needing an
    attribute, new charges (IDs 1, 2, ... in code order) and exchanges with
    no open number range."""
    lk = Lookups(src["ref_code"])
    attrs, new_attrs = ch.charge_attributes(schemas.empty(spark, schemas.CHARGE_ATTRIBUTES), src["feature"])
    extract = ch.charge_extract(src["feature"], attrs, lk)
    numbered = assign_ids(extract.select("charge_code", "charge_type_code"), ["charge_code"], "charge_id", 0)
    acts = numbered.select("charge_code", F.lit("insert").alias("action"))
    chg = numbered.withColumn("start_date", ts_lit(as_of))
    counts = cut_lineage(inv.exchange_counts(src["ctn_inv"]))
    locs = inv.number_locations(lk)
    ranges = inv.open_ranges(src["npa_nxx_lr"], as_of)
    general = inv.prefix_inventory(counts, locs, ranges, as_of)
    every = inv.prefix_inventory_all(counts, locs, ranges, as_of)
    return charge_findings(new_attrs, acts, chg, as_of).unionByName(exchange_findings(general, every))


#: Each table that a night writes, and the step that writes it.
STEPS: dict[str, Callable[[Night], dict[str, DataFrame]]] = {}
#: Tables that only grow, and those written in folders by a column.
APPENDED = {"mobile_network"}
PARTITIONED = {"process_log": [hk.LOG_DAY]}
#: Steps of a whole night that run or wait for others at the same time.
SIDE_BY_SIDE = 8


def step(*tables: str):
    """Register a function of the night as the step that writes ``tables``."""
    def register(run: Callable[[Night], dict[str, DataFrame]]):
        STEPS.update(dict.fromkeys(tables, run))
        return run
    return register


class Night:
    """One night's run against the catalog in ``store``.

    ``night[table]`` gives a table of the next catalog state and first runs the
    step that writes it, and the steps that this one asks for in turn, each
    once.  ``before(table)`` is the table as the last night left it: as ``store``
    has it, or as the night ``earlier`` gives it, which then runs what is asked
    of it too.  With ``resume``, steps that a stopped attempt at the same instant
    finished aren't run again.  Several threads may ask for tables at once.
    """

    def __init__(self, spark: SparkSession, src: Mapping[str, DataFrame], store: CatalogStore, as_of,
                 actor: str = ACTOR, resume: bool = False, earlier: Night | None = None):
        self.spark, self.src, self.store, self.as_of, self.actor = spark, src, store, as_of, actor
        self.lookups = Lookups(src["ref_code"])
        self._before = {n: store.read(n, schemas.empty(spark, ddl)) for n, ddl in schemas.CATALOG_TABLES.items()}
        self._earlier = earlier
        self._shared: dict[str, DataFrame] = {}
        self._locks: dict[object, Lock] = {}
        self._tables = store.begin_run(as_of, resume)

    def before(self, table: str) -> DataFrame:
        return self._earlier[table] if self._earlier is not None and table in STEPS else self._before[table]

    def merged_before(self) -> DataFrame:
        """Last night's plans as the merge needs them.

        It decides nothing by limits and totals, so a night that runs on demand need not work them out
        first; ``price_plans`` takes them over for the plans that stay.
        """
        return self.before("rate_plan") if self._earlier is None else self._earlier["rate_plan_merged"]

    def priced_before(self, plans: DataFrame) -> DataFrame:
        """``plans`` with the limits and totals that they had after last night."""
        if self._earlier is None:
            return plans
        return update_from(plans, self.before("rate_plan"), ["rate_plan_id"], {c: c for c in rp.PRICED})

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A frame that several steps read, worked out by the first of them."""
        with self._locks.setdefault(name, Lock()):
            if name not in self._shared:
                self._shared[name] = cut_lineage(make())
            return self._shared[name]

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            with self._locks.setdefault(STEPS[table], Lock()):
                if table not in self._tables:
                    self._run(STEPS[table])
        return self._tables[table]

    def _run(self, run_step: Callable[[Night], dict[str, DataFrame]]) -> None:
        written = {}
        with lookup_broadcasts(self.spark):
            for name, rows in run_step(self).items():
                if name in APPENDED:
                    written[name] = self.store.append(name, rows)
                else:
                    written[name] = self.store.replace(name, rows, PARTITIONED.get(name))
        self.store.finish_step(written)
        self._tables.update(written)


@step("rate_plan_merged", "plan_actions")
def merge_plans(night: Night) -> dict[str, DataFrame]:
    s, at = night.src, night.as_of
    extract = cut_lineage(rp.plan_extract(s["soc"], s["soc_sub_market"], s["rated_feature"], s["pp_rc_rate"],
                                          night.lookups, at))
    plans, actions = rp.plan_merge(night.merged_before(), extract, s["soc"], s["soc_sub_market"], night.lookups,
                                   at, night.actor)
    return {"rate_plan_merged": plans, "plan_actions": actions}


@step("rate_plan_availability")
def open_availability(night: Night) -> dict[str, DataFrame]:
    plans = night["rate_plan_merged"]
    closed = plans.where((F.col("expired") == "Y") & (F.col("end_date") == ts_lit(night.as_of))).select("rate_plan_id")
    types = plan_account_types(night.src["soc"], night.src.get("soc_acc_type"))
    return {"rate_plan_availability": rp.plan_availability(
        night.before("rate_plan_availability"), plans, night["plan_actions"], closed, types, night.lookups, night.as_of)}


@step("package", "package_actions")
def merge_packages(night: Night) -> dict[str, DataFrame]:
    s = night.src
    extract = cut_lineage(pkg.package_extract(s["soc"], s["rated_feature"], s["pp_rc_rate"], night.lookups, night.as_of,
                                              s.get("promotion_terms")))
    packages, actions, _ = pkg.package_merge(night.before("package"), extract, s["soc"], night.as_of, night.actor)
    return {"package": packages, "package_actions": actions}


@step("package_relationships_expired")
def expire_package_edges(night: Night) -> dict[str, DataFrame]:
    return {"package_relationships_expired": pkg.package_edge_expiry(
        night.before("package_relationships"), night["package"], night.as_of, night.actor)}


@step("charge_attributes", "new_charge_attributes")
def list_charge_attributes(night: Night) -> dict[str, DataFrame]:
    listed, new = ch.charge_attributes(night.before("charge_attributes"), night.src["feature"])
    return {"charge_attributes": listed, "new_charge_attributes": new}


@step("charge", "charge_actions")
def merge_charges(night: Night) -> dict[str, DataFrame]:
    feature = night.src["feature"]
    extract = cut_lineage(ch.charge_extract(feature, night["charge_attributes"], night.lookups))
    charges, actions = ch.charge_merge(night.before("charge"), extract, feature, night.as_of, night.actor)
    return {"charge": charges, "charge_actions": actions}


def _invalidated(night: Night, package_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Charge and package edges once those of regrouped charges are closed."""
    regrouped = night["charge_actions"].where(F.col("conflict_changed")).select("charge_code")
    return ch.conflict_invalidation(night.before("charge_relationships"), package_edges, night.before("package_charges"),
                                    night.before("charge"), regrouped, night.as_of, night.actor)


@step("charge_relationships")
def rebuild_charge_edges(night: Night) -> dict[str, DataFrame]:
    edges, _ = _invalidated(night, night.before("package_relationships"))
    fresh = F.col("action").isin("insert", "expire_insert") | F.col("conflict_changed")
    seeds = night["charge_actions"].where(fresh).select("charge_code")
    return {"charge_relationships": ch.charge_conflicts(edges, night["charge"], seeds, night.as_of, night.actor)}


@step("offer_params")
def copy_offer_params(night: Night) -> dict[str, DataFrame]:
    return {"offer_params": hk.offer_params(night.src["csm_offer_param"])}


def _current(df: DataFrame) -> DataFrame:
    return df.where(F.col("expired") == "N")


@step("staged_plan_packages")
def stage_plan_packages(night: Night) -> dict[str, DataFrame]:
    s, at = night.src, night.as_of
    plans, packages = _current(night["rate_plan_merged"]), _current(night["package"])
    staged = lnk.optional_package_staging(plans, packages, s["soc_relation"], night.lookups, at).unionByName(
        lnk.template_packages(plans.where(F.col("rate_plan_id") < 0), packages, s["soc"], s["soc_sub_market"],
                              account_types(s["soc"]), night.lookups, at)
    )
    return {"staged_plan_packages": lnk.plan_package_overrides(staged, night.before("plan_package_overrides"))}


@step("plan_templates", "template_eligibility")
def match_template_plans(night: Night) -> dict[str, DataFrame]:
    plans = night["rate_plan_merged"]
    return {"plan_templates": lnk.plan_templates(plans, night["rate_plan_availability"], night.as_of),
            "template_eligibility": lnk.template_eligibility(plans, night["staged_plan_packages"])}


@step("plan_package_overrides")
def rebuild_eligibility(night: Night) -> dict[str, DataFrame]:
    return {"plan_package_overrides": lnk.plan_eligibility(
        night.before("plan_package_overrides"), night["plan_templates"], night["template_eligibility"],
        night.src["soc_eligibility"], night.lookups, night.as_of)}


@step("rate_plan_packages")
def sync_plan_packages(night: Night) -> dict[str, DataFrame]:
    return {"rate_plan_packages": lnk.plan_packages(
        night.before("rate_plan_packages"), night["staged_plan_packages"], night["rate_plan_merged"], night.as_of)}


@step("rate_plan")
def price_plans(night: Night) -> dict[str, DataFrame]:
    """Spending limits and monthly totals: the plan table's last touch."""
    limited = rp.plan_spending_limit(night.priced_before(night["rate_plan_merged"]), night["rate_plan_availability"], night.lookups)
    return {"rate_plan": lnk.plan_total_price(limited, night["rate_plan_packages"], night["package"], night.as_of)}


def _open_charges(night: Night) -> DataFrame:
    return night["charge"].where(is_open("end_date", night.as_of)).select("charge_id", "charge_code")


@step("rate_plan_charges")
def sync_plan_charges(night: Night) -> dict[str, DataFrame]:
    plans = night["rate_plan_merged"]
    live = _current(plans).where((F.col("rate_plan_id") > 0) & F.col("market_id").isNotNull())
    staged = lnk.plan_charge_staging(live, _open_charges(night), night.src["rated_feature"], night.as_of,
                                     night.before("plan_charge_overrides"))
    return {"rate_plan_charges": lnk.plan_charges(night.before("rate_plan_charges"), staged, plans, night.as_of)}


@step("package_charges")
def sync_package_charges(night: Night) -> dict[str, DataFrame]:
    staged = lnk.package_charge_staging(_current(night["package"]), _open_charges(night), night.src["soc"],
                                        night.src["rated_feature"], night.as_of)
    return {"package_charges": lnk.package_charges(night.before("package_charges"), staged, night.as_of)}


@step("package_relationships")
def sync_package_edges(night: Night) -> dict[str, DataFrame]:
    s, at, packages = night.src, night.as_of, _current(night["package"])
    held = night["package_charges"].join(packages.select("package_id", "package_code"), "package_id").join(
        night["charge"].select("charge_id", "charge_code"), "charge_id"
    ).select("package_code", "charge_code", "end_date")
    staged = rel.package_edge_staging(
        rel.package_rule_edges(packages, s["soc_eligibility"], night.lookups, at),
        rel.package_conflict_edges(night["charge_relationships"].where(is_open("end_date", at)), held, packages, at),
        rel.package_reduced_edges(packages, s["soc_relation"], at),
        rel.package_bogo_edges(packages, s["soc_relation"], at),
    )
    _, edges = _invalidated(night, night["package_relationships_expired"])
    return {"package_relationships": rel.package_relationships(cut_lineage(edges), staged, night["package"], at, night.actor)}


@step("mobile_network")
def add_networks(night: Night) -> dict[str, DataFrame]:
    return {"mobile_network": inv.network_codes(night.before("mobile_network"), night.lookups)}


@step("phone_number_location")
def rebuild_locations(night: Night) -> dict[str, DataFrame]:
    return {"phone_number_location": inv.number_locations(night.lookups)}


def _exchanges(night: Night, count: Callable) -> DataFrame:
    """Tonight's exchanges by ``count``, from one scan of the inventory (the largest extract)."""
    counts = night.once("exchange_counts", lambda: inv.exchange_counts(night.src["ctn_inv"]))
    return count(counts, night["phone_number_location"], inv.open_ranges(night.src["npa_nxx_lr"], night.as_of), night.as_of)


@step("npanxx")
def refresh_general_pool(night: Night) -> dict[str, DataFrame]:
    return {"npanxx": inv.refresh_exchanges(night.before("npanxx"), _exchanges(night, inv.prefix_inventory), night.as_of,
                                            night.actor)}


@step("pag_npanxx")
def refresh_all_pools(night: Night) -> dict[str, DataFrame]:
    return {"pag_npanxx": inv.refresh_exchanges(night.before("pag_npanxx"), _exchanges(night, inv.prefix_inventory_all),
                                                night.as_of, night.actor)}


@step("location_comp_link")
def copy_dealer_locations(night: Night) -> dict[str, DataFrame]:
    return {"location_comp_link": dl.dealer_locations(night.src["location_compid_link"])}


@step("process_log")
def purge_log(night: Night) -> dict[str, DataFrame]:
    log = night.src["process_log"]
    return {"process_log": hk.purge_log(log if hk.LOG_DAY in log.columns else hk.with_log_day(log), night.as_of)}


@step("user_alt_system")
def refresh_user_flags(night: Night) -> dict[str, DataFrame]:
    return {"user_alt_system": dl.user_attributes(night.src["user_alt_system"], night.src["dealer_profile"], night.lookups)}


@step("findings")
def list_findings(night: Night) -> dict[str, DataFrame]:
    charges = charge_findings(night["new_charge_attributes"], night["charge_actions"], night["charge"], night.as_of)
    exchanges = exchange_findings(_exchanges(night, inv.prefix_inventory), _exchanges(night, inv.prefix_inventory_all))
    return {"findings": charges.unionByName(exchanges)}


#: Steps that copy a source which not every catalog has.
OPTIONAL_SOURCES = {
    "offer_params": "csm_offer_param", "location_comp_link": "location_compid_link", "process_log": "process_log",
}


def nightly_sync(spark: SparkSession, src: Mapping[str, DataFrame], store: CatalogStore, as_of,
                 actor: str = ACTOR, tables: Iterable[str] | None = None, resume: bool = False) -> dict[str, DataFrame]:
    """Run one night against ``store`` (the previous catalog state) and write
    the next state back to it.

    Returns the written tables, the night's ``findings`` and merge actions
    among them.  With ``tables``, only the steps that these need are run; the
    other tables stay as they were.  ``resume``: see :class:`Night`.
    """
    night = Night(spark, src, store, as_of, actor, resume)
    wanted = [t for t in STEPS if OPTIONAL_SOURCES.get(t, "ref_code") in src] if tables is None else list(tables)
    first_of_step = {STEPS[table]: table for table in reversed(wanted)}
    # The limit is the session's, so it must hold until the last step has ended.
    with lookup_broadcasts(spark), ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        ask = inheritable_thread_target(spark)(night.__getitem__)
        asked = [pool.submit(ask, table) for table in reversed(first_of_step.values())]
        try:
            for step_run in asked:
                step_run.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise
    out = {table: night[table] for table in wanted}
    store.commit()
    return out


CATALOG_OUTPUTS = (
    "rate_plan", "rate_plan_availability", "package", "charge", "charge_attributes", "charge_relationships",
    "rate_plan_packages", "plan_package_overrides", "rate_plan_charges", "package_charges",
    "package_relationships", "mobile_network", "phone_number_location", "npanxx", "pag_npanxx",
    "user_alt_system",
)


def eligibility(tables: Mapping[str, DataFrame] | Night) -> DataFrame:
    """All rows that say which packages a plan may take: overrides of single pairs (kind ``override``),
    the packages of template plans (``default``) and the template plans that each plan reaches (``template``)."""
    kinds = {"override": "plan_package_overrides", "default": "template_eligibility", "template": "plan_templates"}
    return union_sources(*[tables[name].withColumn("kind", F.lit(kind)) for kind, name in kinds.items()])


def catalog_manifest(tables: Mapping[str, DataFrame], as_of) -> DataFrame:
    """(table, rows, open_rows) for each catalog table of a run."""
    parts = []
    for name in (*CATALOG_OUTPUTS, *[t for t in OPTIONAL_SOURCES if t in tables]):
        df = tables[name]
        open_rows = is_open("end_date", as_of) if "end_date" in df.columns else F.lit(True)
        parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                            F.count_if(open_rows).cast("long").alias("open_rows")).select(
            F.lit(name).alias("table"), "rows", "open_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
