"""Chain depth by pointer jumping, against a walk up the tree."""

from __future__ import annotations

from quarry.operators.hierarchy import chain_depth


def brute(rows):
    parent = dict(rows)
    out = {}
    for node in parent:
        seen, cur, depth = set(), node, 0
        while True:
            p = parent.get(cur)
            if p is None or p not in parent:
                out[node] = (depth, cur)
                break
            if cur in seen:
                out[node] = (None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


def test_chain_depth_with_cycle_and_dangling(spark):
    rows = [("r", None), ("a", "r"), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "x-missing"),
            ("f", "e"), ("c1", "c2"), ("c2", "c1"), ("t", "c1")]
    rows += [(f"n{i}", f"n{i - 1}" if i else "r") for i in range(40)]
    df = spark.createDataFrame(rows, "id string, parent string")
    got = {r["id"]: (r["depth"], r["top_id"]) for r in chain_depth(df, "id", "parent").collect()}
    assert got == brute(rows)
    assert got["n39"] == (40, "r")
    assert got["c1"] == (None, None) and got["t"] == (None, None)
