"""Column transforms that clean and recode whole tables.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  The billing extracts store blank-padded text; the catalog
stores trimmed text where an all-blank value means "no value".
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_sync.session import ts_lit


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_null(c) -> Column:
    """Trailing blanks removed; an all-blank value becomes NULL."""
    return F.nullif(F.rtrim(_col(c)), F.lit(""))


def trimmed_in(c, *values: str) -> Column:
    """The value, trailing blanks removed, is one of ``values``.

    Also states the raw-prefix condition each match implies, which the
    Parquet scan can push down (``StringStartsWith``) where the trimmed
    comparison cannot; the result is the same.
    """
    raw = _col(c)
    prefix = None
    for v in values:
        p = raw.startswith(v)
        prefix = p if prefix is None else prefix | p
    return prefix & rtrim_null(raw).isin(*values)


def trim_null(c) -> Column:
    """Leading and trailing blanks removed; an all-blank value becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def trim_columns(df: DataFrame, cols: Iterable[str], both: bool = False) -> DataFrame:
    """Trim ``cols`` in place (trailing only, or both sides with ``both``)."""
    fn = trim_null if both else rtrim_null
    return df.withColumns({c: fn(c) for c in cols})


def concat_key(*cols) -> Column:
    """Concatenation that treats NULL as empty; all-empty gives NULL."""
    return F.nullif(F.concat_ws("", *[_col(c) for c in cols]), F.lit(""))


def slice_text(c, start: int, length: int | None = None) -> Column:
    """1-based substring; a slice past the end gives NULL."""
    col = _col(c)
    piece = col.substr(F.lit(start), F.lit(length if length is not None else 1 << 30))
    return F.nullif(piece, F.lit(""))


def title_case(c) -> Column:
    """Capitalise each maximal run of letters and digits, lower-case the rest.

    Any other character ends a word and is kept: ``3-way call/fwd`` becomes
    ``3-Way Call/Fwd``.  Letters of every script count (``é`` is a letter).
    """
    runs = F.regexp_extract_all(
        _col(c), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"), 1
    )
    cased = F.transform(
        runs,
        lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(cased, "")
    )


def recode(c, cases: Sequence[tuple[object, object]], default=None) -> Column:
    """``DECODE``: NULL matches NULL; a case or result may be a Column."""
    col = _col(c)
    expr = None
    for match, result in cases:
        m = match if isinstance(match, Column) else F.lit(match)
        r = result if isinstance(result, Column) else F.lit(result)
        cond = col.eqNullSafe(m)
        expr = F.when(cond, r) if expr is None else expr.when(cond, r)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """``NVL`` over several columns."""
    return df.withColumns(
        {k: F.coalesce(F.col(k), v if isinstance(v, Column) else F.lit(v)) for k, v in defaults.items()}
    )


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching rule wins."""
    expr = None
    for cond, result in rules:
        r = result if isinstance(result, Column) else F.lit(result)
        expr = F.when(cond, r) if expr is None else expr.when(cond, r)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def later_of(*cols) -> Column:
    """The later of several instants; NULL counts as unbounded in the past."""
    return F.greatest(*[_col(c) for c in cols])


def earlier_of(*cols) -> Column:
    """The earlier of several instants; NULL counts as unbounded in the future."""
    return F.least(*[_col(c) for c in cols])


def clamp_validity(df: DataFrame, starts: Sequence, ends: Sequence,
                   start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """Latest start and earliest end of several ranges (NULL is unbounded)."""
    return df.withColumns({start_col: later_of(*starts), end_col: earlier_of(*ends)})


def age_in_days(ts, as_of) -> Column:
    """Whole calendar days from the day of ``ts`` to the day of ``as_of``."""
    return F.datediff(F.to_date(ts_lit(as_of)), F.to_date(_col(ts)))


def format_timestamp(ts) -> Column:
    """``mm/dd/yyyy hh24:mi`` text."""
    return F.date_format(_col(ts), "MM/dd/yyyy HH:mm")


def add_amounts(a, b) -> Column:
    """Exact decimal addition; NULL propagates."""
    return (_col(a) + _col(b)).cast("decimal(18,2)")


def digits_as_long(c) -> Column:
    """Text that is a decimal integer after trimming blanks, as a long; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
