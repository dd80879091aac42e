"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_sync.llm.storage import stored


def _rooted(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` (never larger than ``node``) to each tree's root by pointer doubling."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        jumped = stored(
            parents.join(up, "parent", "left").select(
                "node",
                F.coalesce("grand", "parent").alias("parent"),
                (F.coalesce("grand", "parent") != F.col("parent")).alias("moved"),
            ),
            "roots",
        )
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable.  In each turn every node
    points to its smallest neighbour, the trees shrink to their roots and the
    edges between roots are kept for the next turn, so the number of turns
    grows with the logarithm of the longest chain.  A null end is no edge; an
    empty table gives an empty one.
    """
    edges = stored(edges.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b"), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        roots = _rooted(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("least"))
            .select("node", F.least("node", "least").alias("parent"))
        )
        up = roots.select(F.col("node").alias("component"), F.col("parent").alias("root"))
        labels = (
            roots.withColumnRenamed("parent", "component")
            if labels is None
            else labels.join(up, "component", "left").select(
                "node", F.coalesce("root", "component").alias("component")
            )
        )
        a = roots.select(F.col("node").alias("a"), F.col("parent").alias("root_a"))
        b = roots.select(F.col("node").alias("b"), F.col("parent").alias("root_b"))
        edges = stored(
            edges.join(a, "a")
            .join(b, "b")
            .where("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .distinct(),
            "edges",
        )
    return labels
