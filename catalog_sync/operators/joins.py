"""Join shapes used by the catalog jobs.

Join strategies are left to Spark: lookups built from the small code table
are broadcast by the planner because their measured size is under
``spark.sql.autoBroadcastJoinThreshold``; everything else shuffles on its
keys, and adaptive execution splits skewed keys at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_versions(offers: DataFrame, features: DataFrame, rates: DataFrame,
                  version_keys: Sequence[str] = ("soc", "effective_date"),
                  feature_key: str = "feature_code") -> DataFrame:
    """Offer versions x their features x the features' rates.

    Offers join features on the version key; rates join on the version key
    and the feature code.  The inputs must carry distinct non-key names.
    """
    vk = list(version_keys)
    return offers.join(features, vk, "inner").join(rates, vk + [feature_key], "inner")


def join_optional(left: DataFrame, right: DataFrame, keys, post_filter: Column | None = None) -> DataFrame:
    """Left outer join; ``post_filter`` applies after the join, so it can drop
    rows whose only match failed it."""
    out = left.join(right, keys, "left")
    return out if post_filter is None else out.where(post_filter)


def lookup_default(df: DataFrame, lookup: DataFrame, on: str, key: str, value: str,
                   out: str, default=None) -> DataFrame:
    """Translate ``df[on]`` through ``lookup[key] -> lookup[value]`` into ``out``.

    Unmatched and NULL keys take ``default``.  The lookup must be unique on
    ``key``.
    """
    lk = lookup.select(F.col(key).alias("_lk_key"), F.col(value).alias("_lk_val"))
    joined = df.join(lk, F.col(on) == F.col("_lk_key"), "left")
    d = default if isinstance(default, Column) else F.lit(default)
    return joined.withColumn(out, F.coalesce(F.col("_lk_val"), d)).drop("_lk_key", "_lk_val")


def join_wildcard(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` equals a dimension row's, plus rows whose ``key``
    is NULL paired with every dimension row (NULL means "all").

    ``dim`` is a bounded lookup (such as the market list of the code table).
    Its rows reach the NULL-key rows as one array that is exploded, so the
    keyed half is an equi-join and no cross join is planned.  Every
    dimension row counts for a NULL key, its own key NULL or not.
    """
    keyed = df.where(F.col(key).isNotNull()).join(dim, key, "inner")
    every = dim.select(F.collect_list(F.struct(*dim.columns))).scalar()
    wild = df.where(F.col(key).isNull()).drop(key).withColumn("_dim_row", F.explode(every))
    wild = wild.select(*[c for c in df.columns if c != key], "_dim_row.*")
    return keyed.unionByName(wild.select(*keyed.columns))


def join_derived_key(df: DataFrame, dim: DataFrame, expr: Column, key: str, how: str = "inner") -> DataFrame:
    """Join on a key computed from ``df`` (trimmed, concatenated, sliced or
    cast) against ``dim[key]``; ``key`` is dropped from the result."""
    out = df.join(dim, expr == dim[key], how)
    return out.drop(dim[key])


def semi_join(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (``EXISTS``)."""
    return df.join(other, on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` without a match in ``other`` (``NOT EXISTS``)."""
    return df.join(other, on, "left_anti")


def not_in(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """``key NOT IN (SELECT other_key FROM other)`` with SQL NULL semantics.

    A NULL among ``other``'s keys blocks every row.  A NULL key in ``df``
    qualifies only when ``other`` is empty.  Planned as a shuffled anti join
    plus two uncorrelated ``EXISTS``, so neither side needs to fit in memory.
    """
    ok = other_key or key
    keys = other.select(F.col(ok).alias("_ni_key"))
    blocked = keys.where(F.col("_ni_key").isNull()).exists()
    any_key = keys.exists()
    kept = df.join(keys.where(F.col("_ni_key").isNotNull()), F.col(key) == F.col("_ni_key"), "left_anti")
    return kept.where(~blocked & (F.col(key).isNotNull() | ~any_key))


def resolve_edges(edges: DataFrame, nodes: DataFrame, src: str, dst: str,
                  node_key: str, node_cols: Sequence[str], prefixes=("src_", "dst_")) -> DataFrame:
    """Join one node table twice, attaching columns of both endpoints."""
    a, b = prefixes
    left = nodes.select(F.col(node_key).alias(src), *[F.col(c).alias(a + c) for c in node_cols])
    right = nodes.select(F.col(node_key).alias(dst), *[F.col(c).alias(b + c) for c in node_cols])
    return edges.join(left, src, "inner").join(right, dst, "inner")


def group_pairs(members: DataFrame, group: str, member: str, seeds: DataFrame | None = None,
                out=("member", "related_member")) -> DataFrame:
    """Pairs of members sharing ``group``: each seed with every member, both
    ways, itself included.  Without ``seeds`` every member is a seed.

    The output is the pairs themselves, so its size is the sum of
    seeds-in-group x group-size; the join is an equi-join on ``group``.
    """
    m = members.where(F.col(group).isNotNull()).select(group, member)
    s = m if seeds is None else seeds.where(F.col(group).isNotNull()).select(group, member)
    a, b = out
    forward = s.select(group, F.col(member).alias(a)).join(
        m.select(group, F.col(member).alias(b)), group, "inner"
    )
    backward = forward.select(group, F.col(b).alias(a), F.col(a).alias(b))
    pairs = forward if seeds is None else forward.unionByName(backward)
    return pairs.distinct() if seeds is not None else pairs
