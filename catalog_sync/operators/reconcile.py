"""Table reconciliation: each operator returns the next state of its target.

Parquet tables cannot be updated in place, and a plan must not overwrite
the table it reads, so every ``UPDATE``/``DELETE``/``MERGE`` of the nightly
sync becomes a join that computes new column values, unioned with the rows
it leaves alone.  Callers write the result to a new location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_sync.operators.filters import any_differs, is_open
from catalog_sync.operators.ids import assign_ids, pick_greatest
from catalog_sync.session import cut_lineage, ts_lit


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def key_condition(left: str, right: str, keys: Sequence[str], null_safe: Sequence[str] = ()) -> Column:
    """Equality of ``keys`` between two aliased frames; ``null_safe`` keys
    treat NULL as a value."""
    cond = F.lit(True)
    for k in keys:
        a, b = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        cond = cond & (a.eqNullSafe(b) if k in null_safe else a == b)
    return cond


def _marked(df: DataFrame, keys: Sequence[str], mark: str) -> DataFrame:
    return df.select(*keys).distinct().withColumn(mark, F.lit(True))


def close_where(df: DataFrame, cond: Column, as_of, end_col: str = "end_date",
                extra: Mapping[str, object] | None = None) -> DataFrame:
    """Set ``end_col`` to ``as_of`` (and ``extra`` columns) where ``cond`` holds."""
    c = F.coalesce(cond, F.lit(False))
    updates = {end_col: F.when(c, ts_lit(as_of)).otherwise(F.col(end_col))}
    for k, v in (extra or {}).items():
        updates[k] = F.when(c, _lit(v)).otherwise(F.col(k))
    return df.withColumns(updates)


def expire_missing(target: DataFrame, source: DataFrame, keys: Sequence[str], as_of,
                   scope: Column | None = None, end_col: str = "end_date",
                   null_safe: Sequence[str] = (), extra: Mapping[str, object] | None = None) -> DataFrame:
    """Close open, in-scope target rows whose key has left ``source``."""
    src = source.select(*keys).distinct().alias("s")
    t = target.alias("t")
    joined = t.join(src.withColumn("_hit", F.lit(True)).alias("s"), key_condition("t", "s", keys, null_safe), "left")
    joined = joined.select("t.*", F.col("s._hit").alias("_hit"))
    cond = is_open(end_col, as_of) & F.col("_hit").isNull()
    if scope is not None:
        cond = cond & scope
    return close_where(joined, cond, as_of, end_col, extra).drop("_hit")


def cascade_expiry(child: DataFrame, closed_parents: DataFrame, fks: Mapping[str, str], as_of,
                   end_col: str = "end_date", extra: Mapping[str, object] | None = None) -> DataFrame:
    """Close open children that reference a closed parent through any of the
    foreign keys ``fks`` (child column -> parent key column)."""
    out = child
    hits = []
    for i, (fk, pk) in enumerate(fks.items()):
        mark = f"_hit{i}"
        keys = closed_parents.select(F.col(pk).alias(fk)).distinct().withColumn(mark, F.lit(True))
        out = out.join(keys, fk, "left")
        hits.append(F.col(mark).isNotNull())
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    out = close_where(out, is_open(end_col, as_of) & any_hit, as_of, end_col, extra)
    return out.select(*child.columns)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target plus source rows whose key the target lacks; nothing is updated."""
    new = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def sync_membership(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep target rows whose key is still in source (with their edits), drop
    vanished keys and add new ones from source."""
    kept = target.join(source.select(*keys).distinct(), list(keys), "left_semi")
    new = source.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(new.select(*target.columns))


def without_repeats(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """The same rows; a key that occurs twice stops the job instead of multiplying rows in the join that follows.

    Rows are counted in the partitions that the join needs anyway.  A key with a NULL in it matches
    nothing, so it may repeat.
    """
    repeated = (F.col("_n") > 1) & F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    shown = F.concat(F.lit(f"repeated key in {side}: "), F.to_json(F.struct(*keys)))
    counted = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where(F.when(repeated, F.raise_error(shown)).otherwise(F.lit(True))).drop("_n")


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                assignments: Mapping[str, str | Column]) -> DataFrame:
    """Correlated update: matched rows take ``assignments`` (target column ->
    source column or expression over source columns); unmatched rows stay.

    A key that ``source`` has twice is an error.
    """
    src_cols = {f"_u_{k}": (F.col(v) if isinstance(v, str) else v) for k, v in assignments.items()}
    src = source.select(*keys, *[c.alias(n) for n, c in src_cols.items()])
    src = without_repeats(src, keys, "the update's source").withColumn("_u_hit", F.lit(True))
    joined = target.join(src, list(keys), "left")
    hit = F.col("_u_hit").isNotNull()
    updated = joined.withColumns(
        {k: F.when(hit, F.col(f"_u_{k}")).otherwise(F.col(k)) for k in assignments}
    )
    return updated.select(*target.columns)


def apply_overrides(df: DataFrame, overrides: DataFrame, keys: Sequence[str], col: str,
                    override_col: str | None = None) -> DataFrame:
    """A matching override replaces ``col``, even with NULL.  ``overrides``
    must be unique on ``keys``."""
    oc = override_col or col
    ov = overrides.select(*keys, F.col(oc).alias("_ov_val")).withColumn("_ov_hit", F.lit(True))
    joined = df.join(ov, list(keys), "left")
    return joined.withColumn(
        col, F.when(F.col("_ov_hit").isNotNull(), F.col("_ov_val")).otherwise(F.col(col))
    ).drop("_ov_val", "_ov_hit")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Update matched rows from ``source`` (a source NULL overwrites) and
    insert unmatched source rows.  Target-only rows stay."""
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.select(*keys, *cols).withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, key_condition("t", "s", keys), "full")
    in_s = F.col("s._in_s").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c in cols:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def upsert_with_tombstones(target: DataFrame, source: DataFrame, keys: Sequence[str],
                           cols: Sequence[str], marker: str, as_of, actor: str,
                           by_col: str = "last_mod_by", date_col: str = "last_mod_date",
                           tombstone: int = -1) -> DataFrame:
    """:func:`upsert`, and target rows absent from ``source`` get ``marker`` =
    ``tombstone``.  The audit pair is stamped on updates, inserts and on the
    first absence only; a row already marked keeps its old stamp."""
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.select(*keys, *cols).withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, key_condition("t", "s", keys), "full")
    in_s = F.col("s._in_s").isNotNull()
    first_absence = ~in_s & ~F.col(f"t.{marker}").eqNullSafe(F.lit(tombstone))
    stamp = in_s | first_absence
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        elif c == marker:
            out.append(
                F.when(in_s, F.col(f"s.{c}")).otherwise(F.lit(tombstone).cast(dict(target.dtypes)[c])).alias(c)
            )
        elif c in cols:
            out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == by_col:
            out.append(F.when(stamp, F.lit(actor)).otherwise(F.col(f"t.{c}")).alias(c))
        elif c == date_col:
            out.append(F.when(stamp, ts_lit(as_of)).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return j.select(*out)


def replace_owned(target: DataFrame, source: DataFrame, keys: Sequence[str], owner_col: str,
                  owner: str) -> DataFrame:
    """Rebuild the rows owned by ``owner``.  Other owners' rows (NULL owner
    included) survive and block their keys from the rebuilt rows."""
    others = target.where(~F.col(owner_col).eqNullSafe(F.lit(owner)))
    rebuilt = source.join(others.select(*keys).distinct(), list(keys), "left_anti")
    return others.unionByName(rebuilt.select(*target.columns))


def _one_per_key(rows: DataFrame, keys: Sequence[str], code: str) -> DataFrame:
    """One staged row per link key: the first open row on a key blocks the
    rest, so of several codes the greatest wins (``I`` over ``A``), then the
    greatest remaining values."""
    return pick_greatest(rows, keys, [code]).select(*rows.columns)


def sync_links(target: DataFrame, staged: DataFrame, keys: Sequence[str], code: str, as_of,
               scope: Column | None = None, exclude: Sequence[str] = (),
               end_col: str = "end_date") -> DataFrame:
    """Close open in-scope links missing from staging on keys + code, then
    insert staged links that have no open row on keys after those closes.

    Staged rows with a code in ``exclude`` or a NULL code never become links.
    ``staged`` must carry every target column.
    """
    closed = expire_missing(target, staged, list(keys) + [code], as_of, scope=scope, end_col=end_col)
    still_open = closed.where(is_open(end_col, as_of)).select(*keys).distinct()
    cand = staged.where(F.col(code).isNotNull() & ~F.col(code).isin(*exclude)) if exclude else staged.where(
        F.col(code).isNotNull()
    )
    new = _one_per_key(cand.join(still_open, list(keys), "left_anti").select(*target.columns), keys, code)
    return closed.unionByName(new)


def sync_links_revive(target: DataFrame, staged: DataFrame, keys: Sequence[str], code: str, as_of,
                      scope: Column | None = None, exclude: Sequence[str] = (),
                      start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """Like :func:`sync_links`, but an open link that matches staging on keys +
    code takes the staged end date, and a closed link with the same keys and
    start takes the staged code and end instead of a second row being
    inserted.  Other columns are copied from staging only for new links.
    """
    kc = list(keys) + [code]
    st = staged.where(F.col(code).isNotNull())
    if exclude:
        st = st.where(~F.col(code).isin(*exclude))
    st_end = st.groupBy(*kc).agg(F.max(F.struct(F.col(end_col).isNull(), F.col(end_col))).alias("_se"))
    st_end = st_end.select(*kc, F.col("_se").getField(end_col).alias("_staged_end")).withColumn("_st_hit", F.lit(True))
    j = target.join(st_end, kc, "left")
    in_scope = F.lit(True) if scope is None else F.coalesce(scope, F.lit(False))
    open_now = is_open(end_col, as_of)
    matched = F.col("_st_hit").isNotNull()
    nxt = j.withColumn(
        end_col,
        F.when(open_now & in_scope & matched, F.col("_staged_end"))
        .when(open_now & in_scope & ~matched, ts_lit(as_of))
        .otherwise(F.col(end_col)),
    ).drop("_staged_end", "_st_hit")
    # Staged rows with no open link on keys: revive the closed link of the same start, else insert.
    still_open = nxt.where(is_open(end_col, as_of)).select(*keys).distinct()
    cand = _one_per_key(st.join(still_open, list(keys), "left_anti").select(*target.columns), keys, code)
    twin_keys = [*keys, start_col]
    twins = cand.select(
        *twin_keys, F.col(code).alias("_rev_code"), F.col(end_col).alias("_rev_end"), F.lit(True).alias("_rev")
    )
    revived = F.col("_rev").isNotNull()
    nxt = nxt.join(twins, twin_keys, "left").withColumns({
        code: F.when(revived, F.col("_rev_code")).otherwise(F.col(code)),
        end_col: F.when(revived, F.col("_rev_end")).otherwise(F.col(end_col)),
    })
    inserts = cand.join(target.select(*twin_keys).distinct(), twin_keys, "left_anti")
    return nxt.select(*target.columns).unionByName(inserts.select(*target.columns))


def close_edge_pairs(edges: DataFrame, hits: DataFrame, src: str, dst: str, as_of,
                     end_col: str = "end_date", extra: Mapping[str, object] | None = None) -> DataFrame:
    """Close each open edge in ``hits`` and its reverse."""
    h = hits.select(src, dst)
    sym = h.unionByName(h.select(F.col(dst).alias(src), F.col(src).alias(dst))).distinct()
    j = edges.join(sym.withColumn("_pair_hit", F.lit(True)), [src, dst], "left")
    return close_where(j, is_open(end_col, as_of) & F.col("_pair_hit").isNotNull(), as_of, end_col, extra).select(
        *edges.columns
    )


def lift_edges(edges: DataFrame, membership: DataFrame, src: str, dst: str, code: str,
               member: str, container: str, out=("container", "related_container")) -> DataFrame:
    """Turn member-level edges into container-level edges, keeping the
    greatest code per container pair.

    The first hop is reduced to distinct (container, member) pairs before the
    second hop, so the fan-out of a member held by many containers is paid
    once per distinct pair, not once per edge.
    """
    a, b = out
    m = membership.select(container, member).distinct()
    hop1 = edges.select(src, dst, code).join(
        m.select(F.col(member).alias(src), F.col(container).alias(a)), src, "inner"
    )
    hop1 = hop1.groupBy(a, dst).agg(F.max(code).alias(code))
    hop2 = hop1.join(m.select(F.col(member).alias(dst), F.col(container).alias(b)), dst, "inner")
    return hop2.groupBy(a, b).agg(F.max(code).alias(code))


def merge_actions(current: DataFrame, incoming: DataFrame, keys: Sequence[str],
                  version_on: Mapping[str, str], update_on: Mapping[str, str] | None = None,
                  expired: DataFrame | None = None) -> DataFrame:
    """The merge decision per key between live target rows and tonight's rows.

    ``current`` holds the live target rows.  A key that it or ``incoming`` has
    twice is an error. ``expired`` the keys
    expired tonight.  Returns ``keys + _action`` and both sides' columns
    (target ones prefixed ``_t_``): ``insert`` (``expire_insert`` when the key
    was just expired), ``version``, ``update``, ``keep`` or, for target-only
    keys, ``keep``/``expire``.
    """
    keys = list(keys)
    current = without_repeats(current, keys, "the current rows")
    incoming = without_repeats(incoming, keys, "tonight's rows")
    tcols = [c for c in current.columns if c not in keys]
    t = current.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in tcols]).withColumn("_in_t", F.lit(True))
    s = incoming.withColumn("_in_s", F.lit(True))
    j = s.join(t, keys, "full")
    if expired is not None:
        j = j.join(expired.select(*keys).distinct().withColumn("_was_expired", F.lit(True)), keys, "left")
    else:
        j = j.withColumn("_was_expired", F.lit(None).cast("boolean"))
    in_s, in_t = F.col("_in_s").isNotNull(), F.col("_in_t").isNotNull()
    was_exp = F.col("_was_expired").isNotNull()
    version = any_differs([(F.col(f"_t_{c}"), F.col(c), m) for c, m in version_on.items()])
    update = any_differs([(F.col(f"_t_{c}"), F.col(c), m) for c, m in (update_on or {}).items()])
    action = (
        F.when(in_s & ~in_t, F.when(was_exp, "expire_insert").otherwise("insert"))
        .when(~in_s, F.when(was_exp, "expire").otherwise("keep"))
        .when(version, "version")
        .when(update, "update")
        .otherwise("keep")
    )
    return j.withColumn("_action", action)


def fold_expiry(actions: DataFrame, expired: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report expiries among merge actions: a key expired tonight and not in
    tonight's rows becomes ``expire``; one that came back as a new row
    becomes ``expire_insert``."""
    keys = list(keys)
    ex = expired.select(*keys).distinct().withColumn("_expired", F.lit(True))
    j = actions.join(ex, keys, "full")
    was = F.col("_expired").isNotNull()
    action = (
        F.when(F.col("action").isNull(), F.lit("expire"))
        .when(was & (F.col("action") == "insert"), F.lit("expire_insert"))
        .otherwise(F.col("action"))
    )
    return j.withColumn("action", action).select(*actions.columns)


def scd_merge(target: DataFrame, incoming: DataFrame, keys: Sequence[str], current: Column,
              version_on: Mapping[str, str], as_of, id_col: str, id_order: Sequence[str],
              update_on: Mapping[str, str] | None = None, update_cols: Sequence[str] = (),
              carry: Mapping[str, object] | None = None, new_values: Mapping[str, object] | None = None,
              close_values: Mapping[str, object] | None = None, id_floor: Column | None = None,
              end_col: str = "end_date",
              update_values: Mapping[str, object] | None = None) -> tuple[DataFrame, DataFrame]:
    """Type-2 merge of tonight's rows into a history table.

    * a key with no current row is inserted under a new ID;
    * a current row whose ``version_on`` columns changed is closed
      (``end_col`` = ``as_of`` plus ``close_values``) and a new version is
      inserted under a new ID, inheriting the ``carry`` columns;
    * otherwise ``update_cols`` are updated in place when an ``update_on``
      column changed (the hybrid form; ``update_values`` sets further
      columns, such as the audit stamp), or the row is kept;
    * history rows (not ``current``) are kept as they are.

    ``carry`` maps each inherited column to its value for a brand-new key;
    ``new_values`` sets further columns on every inserted row.  IDs continue
    after the target's greatest ID (or ``id_floor``), in ``id_order`` order.

    Returns ``(next_state, actions)`` where ``actions`` is ``keys + action``.
    """
    keys = list(keys)
    cur_flag = F.coalesce(current, F.lit(False))
    flagged = target.withColumn("_cur", cur_flag)
    cur = flagged.where(F.col("_cur")).drop("_cur")
    hist = flagged.where(~F.col("_cur")).drop("_cur")
    # The decision feeds the kept, closed and new rows and the ID offsets:
    # materialise it once instead of replanning the join for each.
    acts = cut_lineage(merge_actions(cur, incoming, keys, version_on, update_on))
    cols = target.columns

    def tcol(c: str) -> Column:
        return F.col(c) if c in keys else F.col(f"_t_{c}")

    in_t = F.col("_in_t").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    a = F.col("_action")
    # Current rows: kept, updated in place, or closed.
    kept_cols = []
    for c in cols:
        v = tcol(c)
        if c in update_cols:
            v = F.when(a == "update", F.col(c)).otherwise(v)
        elif update_values and c in update_values:
            v = F.when(a == "update", _lit(update_values[c])).otherwise(v)
        if c == end_col:
            v = F.when(a == "version", ts_lit(as_of)).otherwise(v)
        elif close_values and c in close_values:
            v = F.when(a == "version", _lit(close_values[c])).otherwise(v)
        kept_cols.append(v.cast(dict(target.dtypes)[c]).alias(c))
    current_next = acts.where(in_t).select(*kept_cols)
    # New rows: inserts and new versions.
    new_src = acts.where(in_s & a.isin("insert", "expire_insert", "version"))
    ncols = []
    src_cols = set(incoming.columns)
    for c in cols:
        if c == id_col:
            continue
        if carry and c in carry:
            v = F.when(a == "version", F.col(f"_t_{c}")).otherwise(_lit(carry[c]))
        elif new_values and c in new_values:
            v = _lit(new_values[c])
        elif c in src_cols:
            v = F.col(c)
        else:
            v = F.lit(None)
        ncols.append(v.cast(dict(target.dtypes)[c]).alias(c))
    new_rows = new_src.select(*ncols)
    floor = id_floor if id_floor is not None else target.select(
        F.coalesce(F.max(F.when(F.col(id_col) > 0, F.col(id_col))), F.lit(0)).cast("long")
    ).scalar()
    new_rows = assign_ids(new_rows, id_order, id_col, floor).select(*cols)
    next_state = hist.unionByName(current_next).unionByName(new_rows)
    return next_state, acts.select(*keys, F.col("_action").alias("action"))
