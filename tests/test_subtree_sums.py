"""Sums over everyone below, against a plain walk upwards. All trees are made up for the tests."""

from __future__ import annotations

import random

import pytest

from quarry.operators.hierarchy import subtree_sums


def plain(nodes: dict) -> dict:
    """Each node adds its value to every node on its way up, once."""
    totals = dict.fromkeys(nodes, 0)
    for start, (_, value) in nodes.items():
        seen, at = set(), start
        while at in nodes and at not in seen:
            seen.add(at)
            totals[at] += value or 0
            at = nodes[at][0]
    return totals


def forest(seed: int) -> dict:
    rng = random.Random(seed)
    nodes = {i: (rng.choice([None, 10_000, *range(max(0, i - 5), i)]), rng.choice([None, 1, 5, 7])) for i in range(150)}
    if seed % 2:
        # Cycles of one, two and nine nodes, with trees below them, and a long way into one of them.
        nodes[0], nodes[10], nodes[11] = (0, 1), (11, 2), (10, 3)
        nodes |= {200 + i: (200 + (i + 1) % 9, i) for i in range(9)}
        nodes |= {300 + i: (299 + i if i else 204, 1) for i in range(40)}
    return nodes


@pytest.mark.parametrize("nodes", [forest(0), forest(1), forest(3), {i: (i - 1, 1) for i in range(300)}, {1: (None, None)},
                                   {i: (0, 1) for i in range(50)}], ids=["forest", "cycles", "more-cycles", "chain", "single", "star"])
def test_sums_equal_a_plain_walk(spark, nodes):
    df = spark.createDataFrame([(i, parent, value) for i, (parent, value) in nodes.items()], "id long, up long, value long")
    assert dict(subtree_sums(df, "id", "up", ["value"]).collect()) == plain(nodes)


def test_no_nodes(spark):
    assert subtree_sums(spark.createDataFrame([], "id long, up long, value long"), "id", "up", ["value"]).collect() == []
