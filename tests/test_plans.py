"""Physical-plan checks: the jobs plan no Python UDF, no Cartesian product
and no nested-loop join, and the validity filters reach the Parquet scans."""

from __future__ import annotations

import re

import pytest

from catalog_sync import jobs

JOBS = [
    jobs.effective_offer_versions, jobs.offer_feature_rates, jobs.plan_extract, jobs.plan_expire,
    jobs.plan_merge_actions, jobs.plan_id_assignment, jobs.package_extract, jobs.package_merge_actions,
    jobs.charge_extract, jobs.charge_conflicts, jobs.optional_package_staging, jobs.plan_charge_staging,
    jobs.package_charge_staging, jobs.package_edge_staging, jobs.unseen_codes_null_aware, jobs.prefix_inventory,
    jobs.prefix_inventory_all, jobs.exchange_availability_counts, jobs.market_number_availability,
    jobs.dealer_deposit_flag, jobs.dealer_archive_flag, jobs.feature_title_case,
]
SLOW_PATHS = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_slow_paths(spark, small_dir, job):
    found = SLOW_PATHS.findall(_plan(job(spark, small_dir)))
    assert not found, found


def test_validity_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.effective_offer_versions(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    assert "LessThan(effective_date," in pushed
    assert "GreaterThan(expiration_date," in pushed
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "soc_description" not in schema


def test_purge_prunes_day_partitions(spark):
    """A made-up log stored by day: the purge is a partition filter."""
    import datetime as dt
    import tempfile

    from catalog_sync.plans.housekeeping import LOG_DAY, purge_log, with_log_day
    from catalog_sync.sources.sinks import full_refresh

    rows = [(1, dt.datetime(2024, 1, 10, 23, 59, 59)), (2, dt.datetime(2024, 1, 11)), (3, None),
            (4, dt.datetime(2024, 2, 1)), (5, dt.datetime(2023, 12, 1))]
    log = with_log_day(spark.createDataFrame(rows, "event_id long, server_start_date timestamp_ntz"))
    path = tempfile.mkdtemp(prefix="process-log-") + "/log"
    full_refresh(log, path, [LOG_DAY])
    kept = purge_log(spark.read.parquet(path), "2024-01-25 12:00:00")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(kept)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^\]]*log_day", plan)
    assert sorted(r[0] for r in kept.select("event_id").collect()) == [2, 3, 4]


def test_first_night_tables_are_written_with_their_findings(spark, small_dir, monkeypatch):
    from catalog_sync import jobs

    stores = []
    make = jobs._store
    monkeypatch.setattr(jobs, "_store", lambda *args: stores.append(make(*args)) or stores[-1])
    for job, table, kind in (
        (jobs.charge_attributes, "charge_attributes", "attribute"),
        (jobs.prefix_inventory, "npanxx", "exchange"),
        (jobs.prefix_inventory_all, "pag_npanxx", "exchange_all"),
        (jobs.number_locations, "phone_number_location", None),
    ):
        rows = job(spark, small_dir)
        assert stores[-1].read(table).count() == rows.count() > 0
        if kind:
            assert {r["kind"] for r in stores[-1].read("findings").collect()} == {kind}
