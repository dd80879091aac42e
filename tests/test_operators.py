"""Reusable table operators on small made-up tables, with NULLs, repeated
rows and boundary instants.  Every input here is invented for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from catalog_sync.functions.columns import (
    concat_key,
    digits_as_long,
    earlier_of,
    later_of,
    recode,
    rtrim_null,
    slice_text,
    title_case,
)
from catalog_sync.operators.aggregates import date_envelope, max_code_by, sum_by
from catalog_sync.operators.filters import changed_rows, effective_rows, open_rows
from catalog_sync.operators.ids import assign_ids, pick_greatest
from catalog_sync.operators.joins import group_pairs, join_derived_key, join_wildcard, not_in
from catalog_sync.operators.reconcile import (
    apply_overrides,
    cascade_expiry,
    close_edge_pairs,
    expire_missing,
    insert_missing,
    lift_edges,
    merge_actions,
    replace_owned,
    scd_merge,
    sync_links,
    sync_links_revive,
    sync_membership,
    update_from,
    upsert,
    upsert_with_tombstones,
)
from catalog_sync.operators.sets import union_by_priority

AS_OF = "2026-06-01 00:00:00"
T = dt.datetime(2026, 6, 1)
BEFORE = dt.datetime(2026, 5, 1)
AFTER = dt.datetime(2026, 7, 1)


def _key(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def _rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()), key=_key)


def test_effective_rows_has_strict_bounds(spark):
    df = spark.createDataFrame(
        [(1, BEFORE, None), (2, T, None), (3, BEFORE, T), (4, BEFORE, AFTER), (5, AFTER, None), (6, None, None)],
        "id int, s timestamp_ntz, e timestamp_ntz",
    )
    assert _rows(effective_rows(df, "s", "e", AS_OF), "id") == [(1,), (4,)]
    assert _rows(open_rows(df, "e", AS_OF), "id") == [(1,), (2,), (4,), (5,), (6,)]


def test_text_cleaning(spark):
    df = spark.createDataFrame(
        [(" ab  ", "x", "3-way call/fwd"), ("   ", None, "éCOLE du SOIR"), (None, "", None)],
        "a string, b string, d string",
    )
    out = df.select(rtrim_null("a").alias("a"), concat_key(rtrim_null("a"), "b").alias("k"),
                    title_case("d").alias("t"), slice_text("a", 5, 2).alias("s")).collect()
    assert [tuple(r) for r in out] == [
        (" ab", " abx", "3-Way Call/Fwd", " "),
        (None, None, "École Du Soir", None),
        (None, None, None, None),
    ]


def test_title_case_is_idempotent(spark):
    df = spark.createDataFrame([("mIxEd-CASE 2go",), ("ÜBER  éclair",)], "d string")
    once = df.select(title_case("d").alias("d"))
    assert _rows(once.select(title_case("d").alias("d"))) == _rows(once)


def test_recode_and_dates(spark):
    df = spark.createDataFrame([("Y", BEFORE, None), ("N", None, AFTER), (None, T, T), ("Q", None, None)],
                               "f string, a timestamp_ntz, b timestamp_ntz")
    out = df.select(
        recode(F.coalesce("f", F.lit("N")), [("N", "A"), ("Y", "I")]).alias("code"),
        later_of("a", "b").alias("late"), earlier_of("a", "b").alias("early"),
    ).collect()
    assert [tuple(r) for r in out] == [("I", BEFORE, BEFORE), ("A", AFTER, AFTER), ("A", T, T), (None, None, None)]


def test_digits_as_long(spark):
    df = spark.createDataFrame([(" 0042 ",), ("A42",), ("N/A",), (None,), ("7 ",)], "s string")
    assert [r[0] for r in df.select(digits_as_long("s")).collect()] == [42, None, None, None, 7]


def test_not_in_null_semantics(spark):
    src = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    empty = spark.createDataFrame([], "k string")
    some = spark.createDataFrame([("a",)], "k string")
    with_null = spark.createDataFrame([("a",), (None,)], "k string")
    assert _rows(not_in(src, empty, "k")) == [(None,), ("a",), ("b",)]
    assert _rows(not_in(src, some, "k")) == [("b",)]
    assert not_in(src, with_null, "k").count() == 0


def test_assign_ids_is_dense_and_layout_free(spark):
    keys = [(f"c{i % 7}", i) for i in range(50)]
    df = spark.createDataFrame(keys, "code string, n int")
    a = assign_ids(df.repartition(5), ["code", "n"], "id", 100, partitions=3)
    b = assign_ids(df.repartition(1), ["code", "n"], "id", 100, partitions=8)
    ra, rb = _rows(a, "code", "n", "id"), _rows(b, "code", "n", "id")
    assert ra == rb
    ordered = sorted(keys)
    assert [r[2] for r in sorted(ra, key=lambda r: (r[0], r[1]))] == list(range(101, 101 + len(ordered)))


def test_pick_greatest_null_lowest(spark):
    df = spark.createDataFrame(
        [("p", None, BEFORE, "X"), ("p", Decimal("5.00"), BEFORE, "A"), ("p", Decimal("5.00"), T, "B"),
         ("q", None, BEFORE, "A"), ("q", None, BEFORE, "A")],
        "k string, rate decimal(18,2), eff timestamp_ntz, fc string",
    )
    out = pick_greatest(df, ["k"], ["rate", "eff", "fc"])
    assert _rows(out) == [("p", Decimal("5.00"), T, "B"), ("q", None, BEFORE, "A")]


def test_aggregates(spark):
    df = spark.createDataFrame([("a", Decimal("1.10"), "?"), ("a", None, "X"), ("b", None, None)],
                               "k string, v decimal(18,2), c string")
    assert _rows(sum_by(df, ["k"], "v")) == [("a", Decimal("1.10")), ("b", Decimal("0.00"))]
    assert _rows(max_code_by(df, ["k"], "c")) == [("a", "X"), ("b", None)]
    rng = spark.createDataFrame([("1", BEFORE, None), ("1", T, AFTER), ("2", BEFORE, None)],
                                "x string, s timestamp_ntz, e timestamp_ntz")
    assert _rows(date_envelope(rng, ["x"], "s", "e")) == [("1", BEFORE, AFTER), ("2", BEFORE, None)]


def test_union_by_priority(spark):
    a = spark.createDataFrame([("p", "q", "A"), ("p", "q", "I")], "x string, y string, c string")
    b = spark.createDataFrame([("p", "q", "Z"), ("q", "p", "?"), ("q", "p", "X")], "x string, y string, c string")
    c = spark.createDataFrame([("q", "p", "B"), ("r", "s", "B")], "x string, y string, c string")
    out = union_by_priority([a, b, c], ["x", "y"], "c")
    assert _rows(out) == [("p", "q", "I"), ("q", "p", "X"), ("r", "s", "B")]


def test_group_pairs_both_ways(spark):
    m = spark.createDataFrame([("g", "a"), ("g", "b"), ("h", "c"), (None, "d")], "g string, m string")
    all_pairs = group_pairs(m, "g", "m")
    assert all_pairs.count() == 5
    seeds = spark.createDataFrame([("g", "b")], "g string, m string")
    assert _rows(group_pairs(m, "g", "m", seeds), "member", "related_member") == [
        ("a", "b"), ("b", "a"), ("b", "b")]


def test_expire_cascade_and_close_pairs(spark):
    target = spark.createDataFrame(
        [(1, "a", None), (2, "b", None), (3, "c", BEFORE), (4, "d", AFTER)],
        "id int, k string, end_date timestamp_ntz")
    src = spark.createDataFrame([("a",), ("a",)], "k string")
    out = expire_missing(target, src, ["k"], AS_OF)
    assert _rows(out, "id", "end_date") == [(1, None), (2, T), (3, BEFORE), (4, T)]
    parents = spark.createDataFrame([(2,)], "pid int")
    child = spark.createDataFrame([(10, 2, None), (11, 1, None)], "cid int, fk int, end_date timestamp_ntz")
    assert _rows(cascade_expiry(child, parents, {"fk": "pid"}, AS_OF), "cid", "end_date") == [(10, T), (11, None)]
    edges = spark.createDataFrame([(1, 2, None), (2, 1, None), (1, 3, None), (3, 1, BEFORE)],
                                  "a int, b int, end_date timestamp_ntz")
    hits = spark.createDataFrame([(1, 2)], "a int, b int")
    assert _rows(close_edge_pairs(edges, hits, "a", "b", AS_OF)) == [
        (1, 2, T), (1, 3, None), (2, 1, T), (3, 1, BEFORE)]


def test_membership_and_inserts(spark):
    target = spark.createDataFrame([("a", "edited"), ("b", "old")], "k string, v string")
    source = spark.createDataFrame([("a", "new"), ("c", "new"), ("c", "new")], "k string, v string")
    assert _rows(sync_membership(target, source.distinct(), ["k"])) == [("a", "edited"), ("c", "new")]
    assert _rows(insert_missing(target, source.distinct(), ["k"])) == [("a", "edited"), ("b", "old"), ("c", "new")]


def test_upserts(spark):
    target = spark.createDataFrame(
        [("a", 5, "x", dt.datetime(2026, 1, 1)), ("b", 3, "y", dt.datetime(2026, 1, 1)),
         ("z", -1, "w", dt.datetime(2026, 2, 1))],
        "k string, n long, other string, last_mod_date timestamp_ntz").withColumn("last_mod_by", F.lit("OLD"))
    source = spark.createDataFrame([("a", None), ("c", 7)], "k string, n long")
    plain = upsert(target.drop("last_mod_by", "last_mod_date"), source, ["k"], ["n"])
    assert _rows(plain) == [("a", None, "x"), ("b", 3, "y"), ("c", 7, None), ("z", -1, "w")]
    tomb = upsert_with_tombstones(target, source, ["k"], ["n"], "n", AS_OF, "NIGHT")
    got = {r["k"]: (r["n"], r["last_mod_by"], r["last_mod_date"]) for r in tomb.collect()}
    assert got["a"] == (None, "NIGHT", T)
    assert got["b"] == (-1, "NIGHT", T)
    assert got["z"] == (-1, "OLD", dt.datetime(2026, 2, 1))
    assert got["c"] == (7, "NIGHT", T)


def test_overrides_and_owned_rows(spark):
    df = spark.createDataFrame([("p", "k", "A"), ("p", "m", "I")], "plan string, pkg string, code string")
    ov = spark.createDataFrame([("p", "k", None)], "plan string, pkg string, code string")
    assert _rows(apply_overrides(df, ov, ["plan", "pkg"], "code")) == [("p", "k", None), ("p", "m", "I")]
    target = spark.createDataFrame([("p", "k", "E", "EADB"), ("p", "m", "I", "ADMIN"), ("p", "n", "E", None)],
                                   "plan string, pkg string, code string, owner string")
    rebuilt = spark.createDataFrame([("p", "m", "E", "EADB"), ("p", "q", "E", "EADB")],
                                    "plan string, pkg string, code string, owner string")
    assert _rows(replace_owned(target, rebuilt, ["plan", "pkg"], "owner", "EADB")) == [
        ("p", "m", "I", "ADMIN"), ("p", "n", "E", None), ("p", "q", "E", "EADB")]


def test_sync_links(spark):
    ddl = "a int, b int, code string, start_date timestamp_ntz, end_date timestamp_ntz"
    links = spark.createDataFrame(
        [(1, 1, "I", BEFORE, None), (1, 2, "A", BEFORE, None), (1, 3, "A", BEFORE, BEFORE)], ddl)
    staged = spark.createDataFrame(
        [(1, 1, "I", T, None), (1, 2, "I", T, None), (1, 4, "E", T, None), (1, 5, None, T, None)], ddl)
    out = sync_links(links, staged, ["a", "b"], "code", AS_OF, exclude=("E",))
    assert _rows(out) == [(1, 1, "I", BEFORE, None), (1, 2, "A", BEFORE, T), (1, 2, "I", T, None),
                          (1, 3, "A", BEFORE, BEFORE)]
    revive_staged = spark.createDataFrame([(1, 3, "A", BEFORE, AFTER), (1, 1, "I", T, AFTER)], ddl)
    out = sync_links_revive(links, revive_staged, ["a", "b"], "code", AS_OF)
    assert _rows(out) == [(1, 1, "I", BEFORE, AFTER), (1, 2, "A", BEFORE, T), (1, 3, "A", BEFORE, AFTER)]


def test_lift_edges_keeps_greatest_code(spark):
    edges = spark.createDataFrame([("c1", "c2", "?"), ("c1", "c1", "X"), ("c2", "c1", "?")],
                                  "s string, d string, code string")
    member = spark.createDataFrame([("P", "c1"), ("P", "c2"), ("Q", "c2"), ("Q", "c2")],
                                   "pkg string, chg string")
    out = lift_edges(edges, member, "s", "d", "code", "chg", "pkg")
    assert _rows(out) == [("P", "P", "X"), ("P", "Q", "?"), ("Q", "P", "?")]


def test_scd_merge_actions(spark):
    ddl = "id long, k string, v string, name string, start_date timestamp_ntz, end_date timestamp_ntz, by string"
    target = spark.createDataFrame(
        [(1, "a", "1", "n", BEFORE, None, "old"), (2, "b", "1", "n", BEFORE, None, "old"),
         (3, "c", "1", "n", BEFORE, None, "old"), (4, "d", "1", "n", dt.datetime(2025, 1, 1), BEFORE, "old")], ddl)
    incoming = spark.createDataFrame(
        [("a", "1", "n"), ("b", "2", "n"), ("c", "1", "renamed"), ("e", "1", "n")], "k string, v string, name string")
    nxt, acts = scd_merge(target, incoming, ["k"], F.col("end_date").isNull(), {"v": "null_safe"}, AS_OF,
                          "id", ["k"], update_on={"name": "plain"}, update_cols=["name"],
                          new_values={"start_date": F.lit(T).cast("timestamp_ntz")}, update_values={"by": "new"})
    assert _rows(nxt.where("by = 'new'"), "id") == [(3,)]
    assert dict(_rows(acts)) == {"a": "keep", "b": "version", "c": "update", "e": "insert"}
    got = _rows(nxt, "id", "k", "v", "name", "end_date")
    assert got == [(1, "a", "1", "n", None), (2, "b", "1", "n", T), (3, "c", "1", "renamed", None),
                   (4, "d", "1", "n", BEFORE), (5, "b", "2", "n", None), (6, "e", "1", "n", None)]


def test_changed_rows_modes(spark):
    old = spark.createDataFrame([("a", None, 0), ("b", "x", None), ("c", "x", 1)], "k string, s string, n long")
    new = spark.createDataFrame([("a", "y", None), ("b", "x", 0), ("c", None, 1)], "k string, s string, n long")
    plain = changed_rows(old, new, ["k"], {"s": "plain"})
    assert plain.count() == 0
    assert _rows(changed_rows(old, new, ["k"], {"s": "null_safe"}), "k") == [("a",), ("c",)]
    assert changed_rows(old, new, ["k"], {"n": "zero_null"}).count() == 0


def test_assign_ids_unique_beyond_the_range_sample(spark):
    """Far more rows than the range partitioner samples, arriving in a
    shuffled order: every ID is used exactly once."""
    n = 60000
    df = spark.range(n).select(F.format_string("k%07d", (F.col("id") * 7919) % n).alias("code")).repartition(7)
    out = assign_ids(df, ["code"], "id", 10, partitions=6)
    stats = out.agg(F.count("id").alias("c"), F.countDistinct("id").alias("d"), F.min("id").alias("lo"),
                    F.max("id").alias("hi")).first()
    assert (stats["c"], stats["d"], stats["lo"], stats["hi"]) == (n, n, 11, 10 + n)
    first = out.where(F.col("code") == "k0000000").select("id").first()[0]
    assert first == 11


def test_join_wildcard_pairs_null_with_every_row(spark):
    df = spark.createDataFrame([("o1", "M01"), ("o2", None), ("o3", "ZZ9")], "offer string, sub string")
    markets = spark.createDataFrame([("M01", 1), ("M02", 2), (None, 3)], "sub string, market_id int")
    out = join_wildcard(df, markets, "sub")
    assert _rows(out, "offer", "market_id") == [("o1", 1), ("o2", 1), ("o2", 2), ("o2", 3)]


def test_join_derived_key(spark):
    groups = spark.createDataFrame([("g1", "M01 label"), ("g2", "ZZ9 x"), ("g3", None)], "g string, d string")
    mk = spark.createDataFrame([("M01", 1)], "alt string, market_id int")
    out = join_derived_key(groups, mk, F.substring("d", 1, 3), "alt", "left")
    assert _rows(out, "g", "market_id") == [("g1", 1), ("g2", None), ("g3", None)]
    assert "alt" not in out.columns


def test_package_relationships_sync(spark):
    """Made-up edge history and staging for five package pairs."""
    from catalog_sync import schemas
    from catalog_sync.plans.relationships import package_edge_staging, package_relationships

    edge_ddl = schemas.PACKAGE_RELATIONSHIPS
    old = dt.datetime(2026, 1, 1)

    def edge(a, b, default, code):
        return (a, b, f"P{a}", f"P{b}", f"P{a}", f"P{b}", default, code, old, None, "N", "NIGHTLY", old)

    edges = spark.createDataFrame([
        edge(1, 2, "X", "A"),   # edited batch edge, left staging: closes
        edge(1, 3, "X", "X"),   # unedited batch edge, left staging: stays open
        edge(1, 4, None, "N"),  # hand-made edge, left staging: stays open
        edge(1, 5, "?", "?"),   # staged with another code: closes, new version opens
    ], edge_ddl)
    packages = spark.createDataFrame([(i, f"P{i}", "N") for i in range(1, 7)],
                                     "package_id long, package_code string, expired string")
    pair = "package_code string, related_package_code string, "
    conflict = spark.createDataFrame([("P1", "P5", "X")], pair + "relationship_code string")
    reduced = spark.createDataFrame([("P1", "P6", "P6", "P1", "R")],
                                    pair + "alt_package_code string, alt_related_package_code string, relationship_code string")
    staged = package_edge_staging(conflict.limit(0), conflict, reduced, conflict.limit(0))
    out = package_relationships(edges, staged, packages, AS_OF)
    got = _rows(out, "package_id", "related_package_id", "relationship_code", "default_relationship_code",
                "end_date")
    assert got == [(1, 2, "A", "X", T), (1, 3, "X", "X", None), (1, 4, "N", None, None), (1, 5, "?", "?", T),
                   (1, 5, "X", "X", None), (1, 6, "R", "R", None)]
    # A reduced edge runs from destination to source; its alt codes keep the relation's direction.
    assert _rows(out.where("relationship_code = 'R'"), "package_code", "alt_package_code", "alt_related_package_code") == [
        ("P1", "P6", "P1")]
    again = package_relationships(out, staged, packages, AS_OF)
    assert _rows(again) == _rows(out)


def test_edges_of_regrouped_charges_close_with_their_reverse(spark):
    """Made-up edges: package P1 holds a charge that changed its conflict group."""
    from catalog_sync.plans.relationships import edges_of_regrouped

    edges = spark.createDataFrame([
        ("P1", "P2", "?", None), ("P2", "P1", None, None), ("P3", "P1", "?", None), ("P1", "P4", None, None),
        ("P1", "P5", "?", BEFORE),
    ], "package_code string, related_package_code string, default_relationship_code string, end_date timestamp_ntz")
    edges = edges.withColumn("expired", F.lit("N"))
    held = spark.createDataFrame([("P1", "c1"), ("P3", "c2")], "package_code string, charge_code string")
    regrouped = spark.createDataFrame([("c1",)], "charge_code string")
    out = edges_of_regrouped(edges, held, regrouped, AS_OF)
    assert _rows(out, "package_code", "related_package_code", "end_date", "expired") == [
        ("P1", "P2", T, "Y"), ("P2", "P1", T, "Y")]


def test_repeated_keys_stop_updates_and_merges(spark):
    target = spark.createDataFrame([(1, 5), (2, 6)], "k int, v int")
    twice = spark.createDataFrame([(1, 7), (1, 8)], "k int, v int")
    odd = spark.createDataFrame([(None, 7), (None, 8), (2, 9)], "k int, v int")
    with pytest.raises(Exception, match="repeated key in the update's source"):
        update_from(target, twice, ["k"], {"v": "v"}).collect()
    assert sorted(map(tuple, update_from(target, odd, ["k"], {"v": "v"}).collect())) == [(1, 5), (2, 9)]
    for current, incoming in ((target, twice), (twice, target)):
        with pytest.raises(Exception, match="repeated key"):
            merge_actions(current, incoming, ["k"], {"v": "plain"}).select("k", "_action").collect()


def test_rows_on_one_side_counts_repeats(spark):
    from catalog_sync.operators.sets import rows_on_one_side

    a = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, None), (3, "z")], "k int, v string")
    b = spark.createDataFrame([("x", 1), (None, 2), (None, 2), ("y", 3)], "v string, k int")
    found = sorted(map(tuple, rows_on_one_side(a, b).collect()), key=str)
    assert found == sorted([("a", 1, "x"), ("a", 1, "x"), ("a", 3, "z"), ("b", 2, None), ("b", 3, "y")], key=str)
    plan = rows_on_one_side(a, b)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
