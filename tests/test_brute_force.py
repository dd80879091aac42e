"""Operators against brute-force Python versions of the row-by-row rules,
on small generated tables (NULL codes, repeated keys and rows included)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalog_sync.operators.reconcile import sync_links
from catalog_sync.operators.sets import union_by_priority
from catalog_sync.plans.charges import charge_conflict_pairs
from catalog_sync.plans.relationships import package_conflict_edges, package_group_edges

AS_OF = "2026-06-01 00:00:00"
T = dt.datetime(2026, 6, 1)
ENDS = [None, dt.datetime(2026, 1, 1), T, dt.datetime(2026, 9, 1)]
CODES = ["A", "I", "E", None]
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

links_st = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(CODES[:3]), st.sampled_from(ENDS)), max_size=6)
staged_st = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(CODES)), max_size=6)


def _is_open(end):
    return end is None or end > T


def brute_sync(links, staged):
    """Close open links whose (key, code) left staging; then insert, per key
    with no open link left, the staged row of greatest code (E and NULL
    never become links)."""
    staged_pairs = {(k, c) for k, c in staged}
    out = []
    for k, c, e in links:
        out.append((k, c, T if _is_open(e) and (k, c) not in staged_pairs else e))
    open_keys = {k for k, c, e in out if _is_open(e)}
    best = {}
    for k, c in staged:
        if c is None or c == "E" or k in open_keys:
            continue
        best[k] = max(best.get(k, c), c)
    return sorted(out + [(k, c, None) for k, c in best.items()], key=repr)


@SLOW
@given(links=links_st, staged=staged_st)
def test_sync_links_matches_row_rules(spark, links, staged):
    ddl = "k int, code string, end_date timestamp_ntz"
    t = spark.createDataFrame(links, ddl)
    s = spark.createDataFrame([(k, c, None) for k, c in staged], ddl)
    got = sorted((tuple(r) for r in sync_links(t, s, ["k"], "code", AS_OF, exclude=("E",)).collect()), key=repr)
    assert got == brute_sync(links, staged)


sources_st = st.lists(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["?", "X", "B", "R"])), max_size=5),
                      min_size=1, max_size=4)


@SLOW
@given(sources=sources_st)
def test_union_by_priority_matches_first_source(spark, sources):
    frames = [spark.createDataFrame(rows, "k int, code string") for rows in sources]
    got = sorted(tuple(r) for r in union_by_priority(frames, ["k"], "code").collect())
    want = {}
    for rows in sources:
        for k in {k for k, _ in rows} - set(want):
            want[k] = max(c for kk, c in rows if kk == k)
    assert got == sorted(want.items())


target_st = st.lists(st.tuples(st.booleans(), st.booleans(), st.sampled_from([None, "a", "b"])), min_size=4,
                     max_size=4)
incoming_st = st.dictionaries(st.integers(1, 5), st.sampled_from([None, "a", "b"]), max_size=5)


@SLOW
@given(shape=target_st, incoming=incoming_st)
def test_scd_merge_matches_row_rules(spark, shape, incoming):
    from pyspark.sql import functions as F

    from catalog_sync.operators.reconcile import scd_merge

    old = dt.datetime(2025, 1, 1)
    target, next_id = [], 1
    for k, (has_history, has_current, v) in enumerate(shape, start=1):
        if has_history:
            target.append((next_id, k, "old", old))
            next_id += 1
        if has_current:
            target.append((next_id, k, v, None))
            next_id += 1
    ddl = "id long, k int, v string, end_date timestamp_ntz"
    t = spark.createDataFrame(target, ddl)
    s = spark.createDataFrame(sorted(incoming.items()), "k int, v string")
    nxt, _ = scd_merge(t, s, ["k"], F.col("end_date").isNull(), {"v": "null_safe"}, AS_OF, "id", ["k"])
    got = sorted(tuple(r) for r in nxt.select("id", "k", "v", "end_date").collect())

    current = {k: (i, v) for i, k, v, e in target if e is None}
    want = [(i, k, v, e) for i, k, v, e in target if e is not None]
    fresh = next_id
    for k in sorted(set(current) | set(incoming)):
        if k in current:
            i, v = current[k]
            changed = k in incoming and incoming[k] != v
            want.append((i, k, v, T if changed else None))
            if not changed:
                continue
        want.append((fresh, k, incoming[k], None))
        fresh += 1
    assert got == sorted(want)


upsert_target_st = st.dictionaries(st.integers(1, 5), st.tuples(st.sampled_from([-1, 0, 3]), st.booleans()),
                                   max_size=5)
upsert_source_st = st.dictionaries(st.integers(1, 6), st.one_of(st.none(), st.integers(0, 4)), max_size=5)


@SLOW
@given(target=upsert_target_st, source=upsert_source_st)
def test_upsert_with_tombstones_matches_row_rules(spark, target, source):
    from catalog_sync.operators.reconcile import upsert_with_tombstones

    old = dt.datetime(2026, 1, 1)
    rows = [(k, n, "OLD", old if stamped else None) for k, (n, stamped) in target.items()]
    t = spark.createDataFrame(rows, "k int, n long, last_mod_by string, last_mod_date timestamp_ntz")
    s = spark.createDataFrame(sorted(source.items()), "k int, n long")
    out = upsert_with_tombstones(t, s, ["k"], ["n"], "n", AS_OF, "NIGHT")
    got = sorted(tuple(r) for r in out.select("k", "n", "last_mod_by", "last_mod_date").collect())

    want = []
    for k in sorted(set(target) | set(source)):
        if k in source:
            want.append((k, source[k], "NIGHT", T))
        else:
            n, stamped = target[k]
            if n == -1:
                want.append((k, -1, "OLD", old if stamped else None))
            else:
                want.append((k, -1, "NIGHT", T))
    assert got == sorted(want)


expire_target_st = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(ENDS), st.booleans()), max_size=6)
expire_source_st = st.lists(st.one_of(st.none(), st.integers(1, 4)), max_size=5)


@SLOW
@given(target=expire_target_st, source=expire_source_st)
def test_expire_missing_matches_row_rules(spark, target, source):
    from pyspark.sql import functions as F

    from catalog_sync.operators.reconcile import expire_missing

    t = spark.createDataFrame([(i, k, e, s) for i, (k, e, s) in enumerate(target)],
                              "id int, k int, end_date timestamp_ntz, in_scope boolean")
    src = spark.createDataFrame([(k,) for k in source], "k int")
    out = expire_missing(t, src, ["k"], AS_OF, scope=F.col("in_scope"))
    got = sorted((r["id"], r["end_date"] or dt.datetime.min) for r in out.collect())
    keys = set(source)
    want = sorted((i, (T if _is_open(e) and s and k not in keys else e) or dt.datetime.min)
                  for i, (k, e, s) in enumerate(target))
    assert got == want


pick_st = st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 3)), st.sampled_from("abc")),
                   max_size=8)


@SLOW
@given(rows=pick_st)
def test_pick_greatest_matches_sorting(spark, rows):
    from catalog_sync.operators.ids import pick_greatest

    df = spark.createDataFrame(rows, "k int, rate int, tag string")
    got = sorted(tuple(r) for r in pick_greatest(df, ["k"], ["rate", "tag"]).collect())
    want = {}
    for k, rate, tag in rows:
        rank = (rate is not None, rate if rate is not None else 0, tag)
        if k not in want or rank > want[k][0]:
            want[k] = (rank, (k, rate, tag))
    assert got == sorted(v for _, v in want.values())


edges_st = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), st.sampled_from(ENDS)), max_size=7)
closed_st = st.lists(st.integers(1, 4), max_size=3)


@SLOW
@given(edges=edges_st, closed=closed_st)
def test_cascade_expiry_matches_row_rules(spark, edges, closed):
    """An open edge closes when either end is a closed parent."""
    from catalog_sync.operators.reconcile import cascade_expiry

    child = spark.createDataFrame([(i, a, b, e) for i, (a, b, e) in enumerate(edges)],
                                  "id int, a int, b int, end_date timestamp_ntz")
    parents = spark.createDataFrame([(p,) for p in closed], "pid int")
    out = cascade_expiry(child, parents, {"a": "pid", "b": "pid"}, AS_OF)
    got = sorted((r["id"], r["end_date"] or dt.datetime.min) for r in out.collect())
    dead = set(closed)
    want = sorted((i, (T if _is_open(e) and (a in dead or b in dead) else e) or dt.datetime.min)
                  for i, (a, b, e) in enumerate(edges))
    assert got == want


@SLOW
@given(edges=edges_st, hits=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4)), max_size=3))
def test_close_edge_pairs_matches_row_rules(spark, edges, hits):
    """A hit closes its open edge and the open reverse edge."""
    from catalog_sync.operators.reconcile import close_edge_pairs

    df = spark.createDataFrame(edges, "a int, b int, end_date timestamp_ntz")
    h = spark.createDataFrame(hits, "a int, b int")
    got = sorted((r["a"], r["b"], r["end_date"] or dt.datetime.min)
                 for r in close_edge_pairs(df, h, "a", "b", AS_OF).collect())
    pairs = set(hits) | {(b, a) for a, b in hits}
    want = sorted((a, b, (T if _is_open(e) and (a, b) in pairs else e) or dt.datetime.min) for a, b, e in edges)
    assert got == want


owned_st = st.dictionaries(st.integers(1, 5), st.tuples(st.sampled_from(["E", "I"]),
                                                         st.sampled_from(["EADB", "ADMIN", None])), max_size=5)
rebuilt_st = st.dictionaries(st.integers(1, 6), st.sampled_from(["E", "W"]), max_size=5)


@SLOW
@given(target=owned_st, rebuilt=rebuilt_st)
def test_replace_owned_matches_row_rules(spark, target, rebuilt):
    """The owner's rows are rebuilt; other owners' rows stay and block their keys."""
    from catalog_sync.operators.reconcile import replace_owned

    t = spark.createDataFrame([(k, c, o) for k, (c, o) in target.items()], "k int, code string, owner string")
    s = spark.createDataFrame([(k, c, "EADB") for k, c in rebuilt.items()], "k int, code string, owner string")
    got = sorted(tuple(r) for r in replace_owned(t, s, ["k"], "owner", "EADB").collect())
    others = {k: (c, o) for k, (c, o) in target.items() if o != "EADB"}
    want = [(k, c, o) for k, (c, o) in others.items()]
    want += [(k, c, "EADB") for k, c in rebuilt.items() if k not in others]
    assert got == sorted(want)


@SLOW
@given(target=st.dictionaries(st.integers(1, 5), st.sampled_from(["MSISDN", "edited"]), max_size=5),
       source=st.lists(st.integers(1, 6), max_size=6))
def test_sync_membership_matches_row_rules(spark, target, source):
    """Kept keys keep their edits, vanished keys go, new keys come in."""
    from catalog_sync.operators.reconcile import sync_membership

    t = spark.createDataFrame(sorted(target.items()), "k int, v string")
    s = spark.createDataFrame([(k, "new") for k in sorted(set(source))], "k int, v string")
    got = sorted(tuple(r) for r in sync_membership(t, s, ["k"]).collect())
    want = [(k, v) for k, v in target.items() if k in set(source)] + [(k, "new") for k in set(source) - set(target)]
    assert got == sorted(want)


@SLOW
@given(target=st.dictionaries(st.integers(1, 5), st.one_of(st.none(), st.integers(0, 3)), max_size=5),
       source=st.dictionaries(st.integers(1, 6), st.one_of(st.none(), st.integers(5, 8)), max_size=5))
def test_update_and_overrides_match_row_rules(spark, target, source):
    """Matched rows take the source value, NULL included; others stay."""
    from catalog_sync.operators.reconcile import apply_overrides, update_from

    t = spark.createDataFrame(sorted(target.items()), "k int, v int")
    s = spark.createDataFrame(sorted(source.items()), "k int, v int")
    want = sorted((k, source[k] if k in source else v) for k, v in target.items())
    got = sorted(tuple(r) for r in update_from(t, s.withColumnRenamed("v", "nv"), ["k"], {"v": "nv"}).collect())
    assert sorted(got, key=repr) == sorted(want, key=repr)
    got = sorted(tuple(r) for r in apply_overrides(t, s, ["k"], "v").select("k", "v").collect())
    assert sorted(got, key=repr) == sorted(want, key=repr)


held_st = st.lists(st.tuples(st.sampled_from("PQRS"), st.sampled_from("abcd"), st.sampled_from(ENDS)), max_size=9)
groups_st = st.lists(st.sampled_from(["g", "h", None]), min_size=4, max_size=4)


@SLOW
@given(held=held_st, groups=groups_st)
def test_package_edges_through_conflict_groups(spark, held, groups):
    """Packages P to R are open, S has ended; charge pairs, lifted one by one, give the same edges."""
    group = dict(zip("abcd", groups, strict=True))
    expected = {}
    for p, a, p_end in held:
        for q, b, q_end in held:
            if "S" not in (p, q) and _is_open(p_end) and _is_open(q_end) and group[a] and group[a] == group[b]:
                expected[p, q] = max(expected.get((p, q), "?"), "X" if a == b else "?")
    charges = spark.createDataFrame(list(group.items()), "charge_code string, conflict_code string")
    links = spark.createDataFrame(held, "package_code string, charge_code string, end_date timestamp_ntz")
    packages = spark.createDataFrame([(p, T if p == "S" else None) for p in "PQRS"], "package_code string, end_date timestamp_ntz")
    rows = sorted((*pair, code) for pair, code in expected.items())
    assert sorted(map(tuple, package_group_edges(charges, links, packages, AS_OF).collect())) == rows
    lifted = package_conflict_edges(charge_conflict_pairs(charges), links, packages, AS_OF)
    assert sorted(map(tuple, lifted.collect())) == rows
