"""The versioned catalog store: versions never change once written, and a
reopened store sees what the runs before a given instant left."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException

from catalog_sync.session import work_dir
from catalog_sync.sources.sinks import CatalogStore, full_refresh


def _vals(df):
    return sorted(r[0] for r in df.collect())


def test_replace_append_and_reopen(spark):
    root = tempfile.mkdtemp(prefix="catalog-store-")
    store = CatalogStore(spark, root)
    store.replace("t", spark.createDataFrame([(1,)], "v int"))
    store.begin_run("2026-01-01 00:00:00")
    first = store.replace("t", spark.createDataFrame([(1,), (2,)], "v int"))
    store.commit()
    store.begin_run("2026-06-01 00:00:00")
    store.append("t", spark.createDataFrame([(3,)], "v int"))
    store.replace("u", spark.createDataFrame([(9,)], "v int"))
    assert _vals(CatalogStore.open(spark, root).read("t")) == [1, 2]
    store.commit()

    assert _vals(first) == [1, 2]
    assert _vals(store.read("t")) == [1, 2, 3]
    assert _vals(CatalogStore.open(spark, root).read("t")) == [1, 2, 3]
    before = CatalogStore.open(spark, root, before_run="2026-06-01 00:00:00")
    assert _vals(before.read("t")) == [1, 2]
    assert before.path("u") is None
    seeded = CatalogStore.open(spark, root, before_run="2026-01-01 00:00:00")
    assert _vals(seeded.read("t")) == [1]


def test_open_without_manifest_needs_create(spark):
    root = tempfile.mkdtemp(prefix="catalog-store-")
    with pytest.raises(AnalysisException):
        CatalogStore.open(spark, root)
    assert CatalogStore.open(spark, root, create=True).snapshot() == {}


def test_partitioned_table_without_rows_keeps_its_columns(spark):
    store = CatalogStore(spark, work_dir(spark, "empty"))
    rows = spark.createDataFrame([(1, "a")], "v int, day string")
    assert store.replace("t", rows.where("v > 1"), ["day"]).schema.names == ["v", "day"]
    assert store.replace("t", rows, ["day"]).count() == 1


def test_a_busy_day_is_written_by_several_tasks(spark, tmp_path):
    log = spark.range(200_000, numPartitions=8).selectExpr("id", "xxhash64(id) AS body", "if(id % 1000 = 0, 'quiet', 'busy') AS day")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        full_refresh(log, str(tmp_path / "log"), ["day"])
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "log" / "day=busy").glob("*.parquet"))) > 1
    assert spark.read.parquet(str(tmp_path / "log")).exceptAll(log).isEmpty()
    full_refresh(log.where("id < 5000"), str(tmp_path / "short"), ["day"])
    assert len(list((tmp_path / "short").glob("day=*/*.parquet"))) == 2


def test_steps_broadcast_lookups_only(spark, monkeypatch):
    """A table of some megabytes is joined by a shuffle while a night's step is written, and the session's limits return."""
    from catalog_sync.plans import nightly

    big = spark.range(200_000).selectExpr("id", "uuid() AS text")
    stored = CatalogStore(spark, work_dir(spark, "broadcasts")).replace("big", big)
    plans = []

    def joined(night):
        rows = spark.range(10_000_000).join(stored, "id")
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return {"joined": rows.limit(1)}

    monkeypatch.setitem(nightly.STEPS, "joined", joined)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    codes = spark.createDataFrame([], "code_set string")
    night = nightly.Night(spark, {"ref_code": codes}, CatalogStore(spark, work_dir(spark, "broadcasts")), "2026-06-01 00:00:00")
    assert night["joined"].count() == 1
    assert "BroadcastHashJoin" not in plans[0]
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
