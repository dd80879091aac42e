"""Session-level helpers: run instants, lineage cuts and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_timestamp(value) -> _dt.datetime:
    """Parse a run instant given as ``datetime`` or ``'YYYY-MM-DD HH:MM:SS'`` text."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal, so comparisons with the extracts need no zone."""
    text = as_timestamp(value).strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder for checkpoints and written catalog tables.

    The folder the context already uses wins; else the one the cluster names
    in ``spark.checkpoint.dir`` is applied.  A session on a ``local`` master
    with neither gets a scratch folder of its own; on a cluster, ``None``.
    """
    sc = spark.sparkContext
    found = sc._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named and sc.master.startswith("local"):
        named = tempfile.mkdtemp(prefix="catalog-sync-ck-")
    if not named:
        return None
    sc.setCheckpointDir(named)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for written tables.

    Each call names a new folder, so a rerun never overwrites what an earlier
    run wrote and a failed run leaves the previous state untouched.
    """
    root = checkpoint_dir(spark)
    if root is None:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; catalog tables need a shared folder"
        )
    return f"{root.rstrip('/')}/catalog_sync/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the result.

    Reliable checkpoints survive the loss of executors.  A cluster must name
    the folder in ``spark.checkpoint.dir``.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("spark.checkpoint.dir is not set; checkpoints need a shared folder")
    return df.checkpoint(eager=True)


BROADCAST_LIMITS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


@contextmanager
def lookup_broadcasts(spark: SparkSession, limit: str = "256k") -> Iterator[None]:
    """Joins that run inside the block broadcast code lookups and other tables under ``limit`` only.

    Spark compares its limit with the size of the compressed files, of which a few megabytes
    fill many times that once they are collected and built into a hash table on the driver.  A
    night has dozens of joins, so their broadcasts add up.  The session's own limits hold again after the block.
    """
    before = {name: spark.conf.get(name, None) for name in BROADCAST_LIMITS}
    try:
        for name in BROADCAST_LIMITS:
            spark.conf.set(name, limit)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


SCALE_SETTINGS = {
    # Re-plan joins and partition counts from measured stage outputs.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split hot keys (the dominant market, the pricing feature, the largest
    # number group) across tasks in sort-merge joins.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits that fit an executor core's memory with room for sorts.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Only the fixed code lookups and small per-night sets fall under this.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Set the runtime SQL settings the jobs are planned for.  Shuffle
    partitions stay as the session has them unless given (AQE coalesces
    them to the advisory size at run time)."""
    for k, v in SCALE_SETTINGS.items():
        spark.conf.set(k, v)
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
