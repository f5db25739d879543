"""Approximate quantiles stay within the stated rank error and return values from the data."""

from __future__ import annotations

import random

from quarry.operators.sketches import approx_median_by_key, approx_quantiles


def test_quantiles_rank_error(spark):
    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(3, 1), 2) for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "price double")
    r = approx_quantiles(df, "price", [0.25, 0.5, 0.75, 0.99], ["p25", "p50", "p75", "p99"]).collect()[0]
    data = sorted(v for v in values if v is not None)
    n = len(data)
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        got = r[name]
        assert got in set(data)
        lo = sum(1 for v in data if v < got)
        hi = sum(1 for v in data if v <= got)
        # Some rank of the returned value lies within 1 % of q * n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    assert r["p25"] <= r["p50"] <= r["p75"] <= r["p99"]


def test_median_by_key_counts_exactly(spark):
    rows = [(k, t) for k in range(3) for t in range(k * 10, k * 10 + 101)] + [(None, 5), (7, None)]
    df = spark.createDataFrame(rows, "k long, t int")
    got = {r["k"]: (r["n"], r["median"]) for r in approx_median_by_key(df, "k", "t").collect()}
    assert got[0] == (101, 50) and got[1] == (101, 60) and got[None] == (1, 5)
    assert 7 not in got
