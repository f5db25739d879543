"""Sorting, top-k and strict casts on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators import cleaning, ranking

ROWS = [(3, 2.5, "c"), (1, 10.01, "a"), (2, 1.95, "b"), (2, None, "d"), (None, 2.0, "e")]


def frame(spark):
    return spark.createDataFrame(ROWS, "k int, v double, s string")


def test_sort_by_key_both_ways(spark):
    up = [r["k"] for r in ranking.sort_by_key(frame(spark), "k").collect()]
    down = [r["k"] for r in ranking.sort_by_key(frame(spark), "k", ascending=False).collect()]
    assert up == [None, 1, 2, 2, 3] and down == [3, 2, 2, 1, None]


def test_sort_multi_column_sorts_numbers_as_numbers(spark):
    got = [r["s"] for r in ranking.sort_multi_column(frame(spark), [F.col("v").asc_nulls_first(), "s"]).collect()]
    assert got == ["d", "b", "e", "c", "a"]


def test_top_k_ranked_numbers_in_order(spark):
    got = [(r["rank"], r["s"]) for r in
           ranking.top_k_ranked(frame(spark), 3, [F.desc_nulls_last("v"), F.asc("s")]).collect()]
    assert got == [(1, "a"), (2, "c"), (3, "e")]


def test_cast_fields_strict_fails_and_lenient_nulls(spark):
    df = spark.createDataFrame([("1", "x"), ("2", "3")], "a string, b string")
    schema = StructType.fromDDL("a int, b int")
    assert [tuple(r) for r in cleaning.cast_fields(df, schema, strict=False).collect()] == [(1, None), (2, 3)]
    with pytest.raises(Exception):
        cleaning.cast_fields(df, schema, strict=True).collect()


def test_group_by_expression_and_parity(spark):
    from quarry.operators.aggregates import group_by_expression, parity

    df = spark.createDataFrame([(i,) for i in [5, 2, 8, 1]], "id long")
    got = {r["bucket"]: r["values"] for r in group_by_expression(df, parity("id"), "id").collect()}
    assert got == {"even": [2, 8], "odd": [1, 5]}
