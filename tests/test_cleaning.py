"""Cleaning helpers: date shapes, lenient numbers, blanks, header maps, nesting."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from quarry.operators import cleaning


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_fill_blank_fields_keeps_trailing_and_spaces(spark):
    df = one_col(spark, ["a,,", " ,x,", ""])
    from quarry.functions.text import split_literal

    got = [r["f"] for r in df.select(cleaning.fill_blank_fields(split_literal("v", ",")).alias("f")).collect()]
    assert got == [["a", "0", "0"], [" ", "x", "0"], ["0"]]


def test_rows_to_maps_cut_and_last_wins(spark):
    df = spark.createDataFrame([(["id", "topic", "id"], ["u1", "t", "u2", "extra"]),
                                (["id", "topic", "hits"], ["u3"])],
                               "names array<string>, vals array<string>")
    got = [r["m"] for r in df.select(cleaning.rows_to_maps(F.col("names"), F.col("vals")).alias("m")).collect()]
    assert got == [{"id": "u2", "topic": "t"}, {"id": "u3"}]


def test_record_value_equals_map_lookup(spark):
    df = spark.createDataFrame([(["id", "topic", "id"], ["u1", "t", "u2", "extra"]),
                                (["id", "topic", "hits"], ["u3"]),
                                (["topic", "hits"], ["x", "1"]),
                                (["topic", "id"], ["x"])],
                               "names array<string>, vals array<string>")
    got = df.select(cleaning.record_value(F.col("names"), F.col("vals"), "id").alias("v"),
                    F.try_element_at(cleaning.rows_to_maps(F.col("names"), F.col("vals")),
                                     F.lit("id")).alias("m")).collect()
    assert [r["v"] for r in got] == [r["m"] for r in got] == ["u2", "u3", None, None]


def test_filter_map_value_keeps_rows_without_key(spark):
    df = spark.createDataFrame([({"id": "myself"},), ({"id": "u1"},), ({"topic": "x"},)],
                               "m map<string,string>")
    assert cleaning.filter_map_value(df, "m", "id", "myself").count() == 2


def test_nest_then_flatten_round_trip(spark):
    rows = [(1, 10, 1.5), (1, 11, 2.5), (2, 12, None), (2, 12, None)]
    df = spark.createDataFrame(rows, "o long, i long, p double")
    nested = cleaning.nest_by_key(df, "o", ["i", "p"])
    flat = cleaning.flatten_nested(nested, ["o"], "items")
    assert sorted(tuple(r) for r in flat.collect()) == sorted(rows, key=lambda r: (r[0], r[1]))
    empty = spark.createDataFrame([(3, [])], "o long, items array<struct<i:long,p:double>>")
    assert cleaning.flatten_nested(empty, ["o"], "items").count() == 0


def test_dedup_by_key_counts_distinct_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (3, "c")]
    df = spark.createDataFrame(rows, "id long, v string")
    assert cleaning.dedup_by_key(df, ["id"]).count() == 3


def test_price_with_tax_order_of_operations(spark):
    df = spark.createDataFrame([(2900.0,), (None,)], "price double")
    got = [r["total"] for r in cleaning.price_with_tax(df, "price", 13).collect()]
    assert got == [2900.0 + 2900.0 / 100 * 13, None]
