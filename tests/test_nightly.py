"""Properties of two nightly runs (a first night on an empty catalog, then
a second on the written state) and of a restart at the same instant."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from catalog_sync import jobs
from catalog_sync.operators.filters import is_open
from catalog_sync.plans import nightly
from catalog_sync.session import BROADCAST_LIMITS, work_dir
from catalog_sync.sources.sinks import CatalogStore

AS_OF = jobs.DEFAULT_AS_OF


@pytest.fixture(scope="module")
def nights(spark, small_dir):
    return jobs.two_nights(spark, small_dir)


def _dupes(df, *keys) -> int:
    return df.groupBy(*keys).count().where(F.col("count") > 1).count()


@pytest.mark.parametrize("table,id_col", [("rate_plan", "rate_plan_id"), ("package", "package_id"),
                                          ("charge", "charge_id")])
def test_ids_are_unique(nights, table, id_col):
    _, first, second = nights
    for night in (first, second):
        assert _dupes(night[table], id_col) == 0


def test_one_current_row_per_key(nights):
    _, _, t = nights
    plans = t["rate_plan"].where((F.col("rate_plan_id") > 0) & (F.col("expired") == "N") & is_open("end_date", AS_OF))
    assert _dupes(plans, "rate_plan_code", "market_id") == 0
    assert _dupes(t["package"].where(F.col("expired") == "N"), "package_code") == 0
    assert _dupes(t["charge"].where(F.col("end_date").isNull()), "charge_code") == 0


@pytest.mark.parametrize("table,keys", [("rate_plan_packages", ("rate_plan_id", "package_id")),
                                        ("rate_plan_charges", ("rate_plan_id", "charge_id")),
                                        ("package_charges", ("package_id", "charge_id")),
                                        ("package_relationships", ("package_id", "related_package_id"))])
def test_one_open_link_per_pair(nights, table, keys):
    _, _, t = nights
    assert _dupes(t[table].where(is_open("end_date", AS_OF)), *keys) == 0


@pytest.mark.parametrize("table,id_col", [("rate_plan", "rate_plan_id"), ("package", "package_id"),
                                          ("charge", "charge_id")])
def test_history_keeps_every_row(nights, table, id_col):
    _, first, second = nights
    lost = first[table].select(id_col).join(second[table].select(id_col), id_col, "left_anti")
    assert lost.count() == 0


def test_second_night_changes_plans_and_charges(nights):
    _, _, t = nights
    plans = {r["action"] for r in t["plan_actions"].select("action").distinct().collect()}
    charges = {r["action"] for r in t["charge_actions"].select("action").distinct().collect()}
    assert {"insert", "version", "keep"} <= plans | {"keep"} and {"insert", "version", "keep"} <= charges


def test_a_table_runs_only_the_steps_it_needs(spark, small_dir):
    first, second = jobs.nights_on_demand(spark, small_dir)
    assert second["charge_relationships"].count() > 0
    for night in (first, second):
        assert "charge" in night._tables and "rate_plan_merged" not in night._tables


def test_on_demand_and_whole_nights_agree(spark, small_dir, nights):
    tonight = jobs.nights_on_demand(spark, small_dir)[1]
    for table in ("charge_relationships", "package_charges"):
        assert tonight[table].exceptAll(nights[2][table]).count() == 0
        assert tonight[table].count() == nights[2][table].count()


def test_stopped_night_goes_on_behind_its_last_step(spark, small_dir, monkeypatch):
    at, sources = jobs._changed_nights(spark, small_dir)[0]
    store = CatalogStore(spark, work_dir(spark, "stopped"))
    whole = nightly.STEPS["charge_relationships"]

    def lost(night):
        raise RuntimeError("executors lost")

    monkeypatch.setitem(nightly.STEPS, "charge_relationships", lost)
    with pytest.raises(RuntimeError, match="executors lost"):
        nightly.nightly_sync(spark, sources, store, at, tables=["charge", "charge_relationships"])
    monkeypatch.setitem(nightly.STEPS, "charge_relationships", whole)
    monkeypatch.setitem(nightly.STEPS, "charge", lost)  # must not run again
    again = CatalogStore.open(spark, store.root, create=True)
    tables = nightly.nightly_sync(spark, sources, again, at, tables=["charge", "charge_relationships"], resume=True)
    assert tables["charge"].count() > 0 and tables["charge_relationships"].count() > 0
    reopened = CatalogStore.open(spark, store.root)
    assert reopened.read("charge").count() == tables["charge"].count()


def test_steps_run_side_by_side(spark, small_dir, monkeypatch):
    at, sources = jobs._changed_nights(spark, small_dir)[0]
    both_run = Barrier(2, timeout=60)
    wanted = ["mobile_network", "phone_number_location"]
    for table in wanted:
        monkeypatch.setitem(nightly.STEPS, table, lambda night, run=nightly.STEPS[table]: both_run.wait() >= 0 and run(night))
    store, limits = CatalogStore(spark, work_dir(spark, "side-by-side")), [spark.conf.get(x, None) for x in BROADCAST_LIMITS]
    tables = nightly.nightly_sync(spark, sources, store, at, tables=wanted)
    assert list(tables) == wanted and all(t.count() > 0 for t in tables.values())
    assert [spark.conf.get(x, None) for x in BROADCAST_LIMITS] == limits
    assert set(CatalogStore.open(spark, store.root).snapshot()) == set(wanted)


def test_restart_gives_the_same_catalog(spark, small_dir):
    assert jobs.catalog_rerun(spark, small_dir).count() == 0


def test_price_changes_pair_closed_and_new_versions(spark, small_dir, nights):
    changes = jobs.plan_price_changes(spark, small_dir).collect()
    for r in changes:
        assert r["new_rate_plan_id"] > r["old_rate_plan_id"]
        assert r["old_price"] != r["new_price"]
    keys = [(r["rate_plan_code"], r["market_id"]) for r in changes]
    assert len(keys) == len(set(keys))


def test_plan_charges_do_not_wait_for_prices(spark, small_dir, nights, monkeypatch):
    monkeypatch.setattr(jobs, "_NIGHTS", {})
    first, second = jobs.nights_on_demand(spark, small_dir)
    assert second["rate_plan_charges"].exceptAll(nights[2]["rate_plan_charges"]).count() == 0
    assert second["rate_plan_charges"].count() == nights[2]["rate_plan_charges"].count()
    assert not {"rate_plan", "package", "staged_plan_packages"} & {*first._tables, *second._tables}
    # Asked for later, limits and totals are those of whole nights, for plans that stay too.
    assert second["rate_plan"].exceptAll(nights[2]["rate_plan"]).count() == 0
    assert second["rate_plan"].count() == nights[2]["rate_plan"].count()
