"""Validity filters and row predicates over effective-dated tables.

Source extracts are tested strictly against the run instant: a row that
starts or ends exactly at ``as_of`` is not in force.  Every filter is a plain
Column predicate, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.session import ts_lit


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_open(end, as_of) -> Column:
    """End is NULL or later than ``as_of``."""
    e = _col(end)
    return e.isNull() | (e > ts_lit(as_of))


def is_effective(starts, end, as_of) -> Column:
    """Every start is before ``as_of`` and the end is open (both bounds strict)."""
    if isinstance(starts, (str, Column)):
        starts = [starts]
    cond = is_open(end, as_of)
    for s in starts:
        cond = cond & (_col(s) < ts_lit(as_of))
    return cond


def effective_rows(df: DataFrame, starts, end, as_of) -> DataFrame:
    """Rows in force at ``as_of``."""
    return df.where(is_effective(starts, end, as_of))


def open_rows(df: DataFrame, end, as_of) -> DataFrame:
    """Rows not yet ended at ``as_of`` (future-dated rows pass)."""
    return df.where(is_open(end, as_of))


def split_templates(plans: DataFrame, id_col: str = "rate_plan_id") -> tuple[DataFrame, DataFrame]:
    """(template plans with a negative ID, real plans with a positive ID)."""
    return plans.where(F.col(id_col) < 0), plans.where(F.col(id_col) > 0)


def differs(a: Column, b: Column, mode: str) -> Column:
    """Change test between an old and a new value.

    ``plain``: ``a <> b``, so a change to or from NULL is no change.
    ``null_safe``: NULL is a value of its own.
    ``zero_null``: like ``null_safe``, but 0 and NULL are the same value.
    """
    if mode == "plain":
        return F.coalesce(a != b, F.lit(False))
    if mode == "null_safe":
        return ~a.eqNullSafe(b)
    if mode == "zero_null":
        return ~F.coalesce(a, F.lit(0)).eqNullSafe(F.coalesce(b, F.lit(0)))
    raise ValueError(f"unknown comparison mode {mode!r}")


def any_differs(pairs: Sequence[tuple[Column, Column, str]]) -> Column:
    """OR of :func:`differs` over (old, new, mode) triples."""
    cond = F.lit(False)
    for a, b, mode in pairs:
        cond = cond | differs(a, b, mode)
    return cond


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str],
                 compare: Mapping[str, str]) -> DataFrame:
    """Keys present on both sides where a tracked column differs.

    ``compare`` maps column name to comparison mode (see :func:`differs`).
    Returns the new rows.
    """
    o = old.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in compare])
    joined = new.join(o, list(keys), "inner")
    cond = any_differs([(F.col(f"_old_{c}"), F.col(c), m) for c, m in compare.items()])
    return joined.where(cond).select(*new.columns)


def stamp_rows(df: DataFrame, actor: str, as_of, constants: Mapping[str, object] | None = None,
               by_col: str = "last_mod_by", date_col: str = "last_mod_date") -> DataFrame:
    """Add constant columns and the audit pair (who, when)."""
    cols = {k: (v if isinstance(v, Column) else F.lit(v)) for k, v in (constants or {}).items()}
    cols[by_col] = F.lit(actor)
    cols[date_col] = ts_lit(as_of)
    return df.withColumns(cols)
