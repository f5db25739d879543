"""Joins, cogroup and set operations with repeated and NULL keys."""

from __future__ import annotations

from quarry.session import scratch_path, session_conf
from quarry.operators import relational as rel
from quarry.operators import sets
from tests.conftest import as_multiset

LEFT = [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)]
RIGHT = [("a", 10), ("b", 20), ("b", 21), (None, 30), ("d", 40)]


def frames(spark):
    return (spark.createDataFrame(LEFT, "k string, lv int"),
            spark.createDataFrame(RIGHT, "k string, rv int"))


def brute(how):
    out = []
    matched_right = set()
    for lk, lv in LEFT:
        hits = [(j, rv) for j, (rk, rv) in enumerate(RIGHT) if lk is not None and lk == rk]
        for j, rv in hits:
            out.append((lk, lv, rv))
            matched_right.add(j)
        if not hits and how in ("left", "full"):
            out.append((lk, lv, None))
    if how in ("right", "full"):
        for j, (rk, rv) in enumerate(RIGHT):
            if j not in matched_right:
                out.append((rk, None, rv))
    return out


def test_inner_multiplies_repeated_keys(spark):
    left, right = frames(spark)
    got = rel.join_inner(left, right, "k").select("k", "lv", "rv").collect()
    assert as_multiset(got) == as_multiset(brute("inner"))


def test_outer_joins(spark):
    left, right = frames(spark)
    for how, fn in [("left", rel.join_left_outer), ("right", rel.join_right_outer),
                    ("full", rel.join_full_outer)]:
        got = fn(left, right, "k").select("k", "lv", "rv").collect()
        assert as_multiset(got) == as_multiset(brute(how)), how


def test_composite_key_needs_both(spark):
    a = spark.createDataFrame([("x", "y", 1), ("x", "z", 2), (None, "y", 3)], "f string, l string, v int")
    b = spark.createDataFrame([("x", "y", "t1"), ("x", "y", "t2"), (None, "y", "t3")],
                              "f string, l string, t string")
    got = rel.join_composite_key(a, b, ["f", "l"]).select("v", "t").collect()
    assert sorted(tuple(r) for r in got) == [(1, "t1"), (1, "t2")]


def test_lookup_tables_are_broadcast_by_size_without_a_job(spark):
    left, right = (spark.read.parquet(_stored(df)) for df in frames(spark))
    group = "planning-only"
    spark.sparkContext.setJobGroup(group, "no rows may be counted while a join is planned")
    plans = [rel.join_broadcast_lookup(left, right, "k"),
             rel.join_broadcast_anti(left, "k", rel.blocklist_frame(spark, ["a"], "k"))]
    texts = [p._jdf.queryExecution().executedPlan().toString() for p in plans]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == 0
    spark.sparkContext._jsc.clearJobGroup()
    assert all("BroadcastHashJoin" in text for text in texts)
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        plan = rel.join_broadcast_lookup(left, right, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan


def _stored(df) -> str:
    path = scratch_path(df.sparkSession, "lookup")
    df.write.parquet(path)
    return path


def test_cogroup_keeps_missing_sides_empty_and_nulls(spark):
    left = spark.createDataFrame([("a", "n1"), ("b", "n2")], "k string, name string")
    right = spark.createDataFrame([("a", 3), ("a", None), ("a", 1), ("c", 5)], "k string, pay long")
    got = {r["k"]: (r["lefts"], r["rights"]) for r in
           rel.cogroup(left, right, "k", "name", "pay").collect()}
    assert got["a"] == (["n1"], [None, 1, 3])
    assert got["b"] == (["n2"], [])
    assert got["c"] == ([], [5])


def test_subtract_keeps_survivor_duplicates(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "w string")
    right = spark.createDataFrame([("a",), (None,)], "w string")
    got = sorted(r["w"] for r in sets.subtract_keep_duplicates(left, right).collect())
    assert got == ["b", "b"]


def test_intersect_distinct_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1,), (1,), (None,), (2,)], "v int")
    b = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    got = sorted((r["v"] is None, r["v"]) for r in sets.intersect_distinct(a, b).collect())
    assert got == [(False, 1), (True, None)]


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([("k", [1, 2])], "k string, v array<int>")
    b = spark.createDataFrame([("k", [1, 2]), ("j", [3])], "k string, v array<int>")
    assert sets.union_all(a, b).count() == 3
