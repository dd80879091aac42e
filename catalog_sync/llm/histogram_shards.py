"""Shards of nearly equal bytes, by a histogram sort.

Rows are ordered by a key.  The sort looks for the keys that cut the bytes
evenly: in each turn it counts the exact bytes and rows below candidate keys,
and takes new candidates from between the two that enclose a cut, until every
cut is close enough.  The counted ranges then give each row its shard and its
place in it after a single exchange.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_sync.llm.storage import stored

#: Candidate keys taken for each open cut in a turn.
PROBES = 64


def grouping_key(group: Column, member: Column) -> Column:
    """A 64-bit sort key that keeps equal ``group`` values side by side, yet can be cut inside a large group."""
    low = (1 << 24) - 1
    return F.xxhash64(group).bitwiseAND(F.lit(~low)).bitwiseOR(F.xxhash64(member).bitwiseAND(F.lit(low)))


def _range_of(df: DataFrame, probes: np.ndarray):
    """The number of probes at or below a key."""
    shared = df.sparkSession.sparkContext.broadcast(probes)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(), side="right").astype(np.int32))

    return place


def balanced_shards(df: DataFrame, key: str, size: str, shards: int, tolerance: float = 0.001) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps in each shard).

    ``key`` and ``size`` name non-null whole-number columns.  Each shard's first
    key lies where the sizes before it sum up to its even share, within
    ``tolerance`` of a shard or as close as the rows of one key allow.  Rows of
    one key share a shard, in no fixed order.  An empty table stays empty.
    ``shard`` and ``slot`` replace columns of these names.
    """
    slim = stored(df.select(F.col(key).alias("key"), F.col(size).alias("size")), "shard-keys")
    total = slim.agg(F.sum("size")).first()[0] or 0
    goals = np.arange(1, shards) * total / shards
    probes = np.zeros(0, dtype=np.int64)
    turn = 0
    while True:
        counted = slim.groupBy(_range_of(slim, probes)("key").alias("range")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        sizes, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
        for r in counted.collect():  # at most one row for each probe
            sizes[r.range], rows[r.range] = r["size"], r.n
        below = np.concatenate([[0], np.cumsum(sizes)])  # ``below[i]``: before range ``i``
        after = np.clip(np.searchsorted(below, goals), 1, len(probes) + 1)
        nearest = np.where(goals - below[after - 1] <= below[after] - goals, after - 1, after)
        unsure = np.abs(below[nearest] - goals) > tolerance * total / shards
        open_ranges = np.unique(after[unsure] - 1)
        if not len(open_ranges):
            break
        inside = slim.select("key", _range_of(slim, probes)("key").alias("range")).where(F.col("range").isin(open_ranges.tolist()))
        fresh = inside.select("key").distinct().where(~F.col("key").isin(probes[open_ranges[open_ranges > 0] - 1].tolist()))
        taken = fresh.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PROBES * len(open_ranges)).collect()
        turn += 1
        if not taken:  # no key lies between: the cuts are as close as they can be
            break
        probes = np.union1d(probes, np.array([r.key for r in taken], dtype=np.int64))

    shard_of = np.searchsorted(nearest, np.arange(len(sizes)), side="right")
    rows_before = np.concatenate([[0], np.cumsum(rows)[:-1]])
    first = rows_before[np.searchsorted(shard_of, shard_of)]
    places = df.sparkSession.createDataFrame(
        pd.DataFrame({"range": np.arange(len(sizes), dtype=np.int32), "shard": shard_of.astype(np.int32), "before": rows_before - first})
    )
    place = Window.partitionBy("range").orderBy(key)
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    return (
        df.select(*kept, _range_of(df, probes)(key).alias("range"))
        .withColumn("place", F.row_number().over(place) - 1)
        .join(F.broadcast(places), "range")
        .select(*kept, "shard", (F.col("before") + F.col("place")).cast("long").alias("slot"))
    )
