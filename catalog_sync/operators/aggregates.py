"""Grouped aggregates.  All are hash aggregates with a map-side partial step,
so a hot key is combined before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Grouped sum; a group whose values are all NULL sums to 0."""
    dtype = dict(df.dtypes)[value]
    zero = F.lit(0).cast(dtype)
    return df.groupBy(*keys).agg(F.coalesce(F.sum(value), zero).cast(dtype).alias(out or value))


def count_where_by(df: DataFrame, keys: Mapping[str, Column] | Sequence[str],
                   counts: Mapping[str, Column], mins: Mapping[str, Column] | None = None) -> DataFrame:
    """Conditional counts (and minima) over possibly computed keys.

    Groups whose condition never holds stay, with a count of 0.
    """
    if isinstance(keys, Mapping):
        df = df.withColumns(dict(keys))
        names = list(keys)
    else:
        names = list(keys)
    aggs = [F.count_if(c).cast("long").alias(n) for n, c in counts.items()]
    aggs += [F.min(c).alias(n) for n, c in (mins or {}).items()]
    return df.groupBy(*names).agg(*aggs)


def max_code_by(df: DataFrame, keys: Sequence[str], code: str, out: str | None = None) -> DataFrame:
    """Greatest code per group in binary order (``X`` beats ``?``, ``Y`` beats ``N``)."""
    return df.groupBy(*keys).agg(F.max(code).alias(out or code))


def date_envelope(df: DataFrame, keys: Sequence[str], start: str, end: str,
                  start_out: str = "start_date", end_out: str = "end_date") -> DataFrame:
    """Earliest start and latest non-NULL end per group.

    ``max`` ignores NULL, so a dated end beats an open one; a group whose ends
    are all open gets a NULL end.
    """
    return df.groupBy(*keys).agg(F.min(start).alias(start_out), F.max(end).alias(end_out))


def latest_end(end: str) -> Column:
    """The latest of a group's ends, NULL (no end) being latest."""
    return F.when(F.count_if(F.col(end).isNull()) == 0, F.max(end))


def max_id(df: DataFrame, id_col: str, where: Column | None = None) -> Column:
    """The greatest ID (0 when there is none) as a scalar subquery Column."""
    src = df if where is None else df.where(where)
    return src.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def distinct_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT cols``."""
    return df.select(*cols).distinct()
