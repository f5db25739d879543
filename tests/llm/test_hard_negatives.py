"""Mined negatives against a comparison of all vectors. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as module
from quarry.llm.hard_negatives import SortedLists, hard_negatives


def plain(rows, every: int, positives: int, negatives: int, least: int, most: int):
    rows = [r for r in rows if r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    codes = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    result = []
    for anchor, _, label in rows:
        if anchor % every:
            continue
        order = sorted((-sum(a * b for a, b in zip(codes[anchor], codes[i])), i, other) for i, _, other in rows if i != anchor)
        for p, positive, _ in [o for o in order if o[2] == label][:positives]:
            fitting = [(i, -s) for s, i, other in order if other != label and least * -p <= 100 * -s <= most * -p]
            result += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)]
    return sorted(result)


def vectors(rows: int, width: int, labels: int):
    """Small whole steps make many equal scores; some vectors repeat, some are unusable."""
    rng = np.random.default_rng(width)
    found = [(i, (rng.integers(-3, 4, width) / 8).tolist(), int(rng.integers(labels))) for i in range(rows)]
    found += [(rows + i, found[3][1], i % labels) for i in range(20)]
    return found + [(1000, None, 1), (1001, [math.nan] * width, 1), (1002, [math.inf] + [0.0] * (width - 1), 1), (1003, [0.0] * width, 1),
                    (1004, found[0][1], None), (1005, [None] * width, 0), (1006, [0.0] * width, 0)]


@pytest.mark.parametrize("width,labels,block", [(3, 2, 1 << 19), (8, 4, 200), (8, 1, 1 << 19)])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, width, labels, block):
    """Also where vectors and anchors are cut into many small blocks."""
    monkeypatch.setattr(module, "BLOCK_COMPONENTS", block)
    monkeypatch.setattr(module, "ANCHORS", 7)
    rows = vectors(200, width, labels)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, block string")
    found = hard_negatives(table, F.col("vec_id") % 4 == 0, positives=3, negatives=4, least=20, most=80)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 4, 3, 4, 20, 80)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label string")
    assert hard_negatives(table, F.col("vec_id") == 0).collect() == []


def test_the_walk_stops_early():
    """One dimension decides here, so that a few entries of its list are enough."""
    codes = np.zeros((10_000, 4))
    codes[:, 0] = np.arange(10_000)
    rows, scores = SortedLists(codes).search(np.array([2.0, 0, 0, 0]), np.ones(10_000, bool), np.array([-np.inf]), np.array([np.inf]), 5)
    assert len(rows) < 100 and max(scores) == 19_998
    rows, _ = SortedLists(codes).search(np.array([-1.0, 0, 0, 0]), np.ones(10_000, bool), np.array([-3.0]), np.array([0.0]), 9)
    assert len(rows) < 100 and {0, 1, 2, 3} <= set(rows)
