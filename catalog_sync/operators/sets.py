"""Unions of staged rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(*dfs: DataFrame) -> DataFrame:
    """Stage several queries into one set, matching columns by name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def rows_on_one_side(a: DataFrame, b: DataFrame, side: str = "side", labels: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Rows that one table has more often than the other, as often as it has them more, with the
    table's label in ``side``.

    What ``exceptAll`` gives both ways, from one reading and one grouping of the two tables.
    """
    cols = a.columns
    counted = a.withColumn("_n", F.lit(1)).unionByName(b.select(*cols).withColumn("_n", F.lit(-1)))
    surplus = counted.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    label = F.when(F.col("_n") > 0, labels[0]).otherwise(labels[1])
    return surplus.select(label.alias(side), *cols, F.explode(F.array_repeat(F.lit(0), F.abs("_n").cast("int"))).alias("_n")).drop("_n")


def union_by_priority(dfs: Sequence[DataFrame], keys: Sequence[str], value: str) -> DataFrame:
    """One row per key: the first source (in ``dfs`` order) that has the key
    wins; within that source the greatest ``value`` in binary order wins.

    Two hash aggregates instead of a window: each combines map-side, so a key
    repeated across many rows is reduced before the shuffle.
    """
    tagged = union_sources(*[d.select(*keys, value).withColumn("_rank", F.lit(i)) for i, d in enumerate(dfs)])
    per_source = tagged.groupBy(*keys, "_rank").agg(F.max(value).alias(value))
    return per_source.groupBy(*keys).agg(F.min_by(value, "_rank").alias(value))
