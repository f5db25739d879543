"""User-defined aggregates: same result at any partition count, NULL instead of NaN."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.custom import (
    combine_by_key,
    register_row_function,
    exact_mean_combiner,
    map_rows,
    mean_combiner,
    register_mean_merge,
)

ROWS = [(1, 2), (1, 4), (1, None), (2, None), (None, 5), (None, 7), (3, 1)] + [(4, i % 5) for i in range(200)]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_combine_by_key_equals_builtin(spark, parts):
    df = spark.createDataFrame(ROWS, "k long, v int").repartition(parts)
    got = {r["k"]: (r["n"], r["mean"]) for r in
           combine_by_key(df, ["k"], ["v"], exact_mean_combiner(), num_partitions=parts).collect()}
    want = {r["k"]: (r["n"], r["mean"]) for r in
            df.groupBy("k").agg(F.count("v").alias("n"), F.avg("v").alias("mean")).collect()}
    assert got == want
    assert got[2] == (0, None)


def test_combine_keeps_large_keys_apart_beside_null(spark):
    big = 1 << 53
    df = spark.createDataFrame([(big, 1), (big + 1, 3), (None, 5), (big + 1, None)], "k long, v long").coalesce(1)
    got = {r["k"]: (r["n"], r["mean"]) for r in combine_by_key(df, ["k"], ["v"], exact_mean_combiner()).collect()}
    assert got == {big: (1, 1.0), big + 1: (1, 3.0), None: (1, 5.0)}


def test_combine_many_keys_in_few_tasks(spark):
    df = spark.range(0, 1_000_000, 1, 2).select((F.col("id") % 500_000).alias("k"), F.col("id").alias("v"))
    got = combine_by_key(df, ["k"], ["v"], exact_mean_combiner(), num_partitions=2)
    wrong = got.where("n != 2 OR mean != k + 250000")
    assert got.count() == 500_000 and wrong.isEmpty()


def test_combine_plans_partial_step_before_shuffle(spark):
    df = spark.createDataFrame(ROWS, "k long, v int")
    plan = combine_by_key(df, ["k"], ["v"], mean_combiner())._jdf.queryExecution().executedPlan().toString()
    # Two Python map stages around one exchange: states are folded before the shuffle.
    assert plan.count("MapInArrow") == 2 and "Exchange" in plan
    assert plan.index("Exchange") < plan.rindex("MapInArrow")


def test_mean_merge_registered_for_sql(spark):
    register_mean_merge(spark, "mean_merge_test")
    spark.createDataFrame([(10, 2), (5, 1)], "total long, n long").createOrReplaceTempView("states_t")
    assert spark.sql("SELECT mean_merge_test(total, n) AS m FROM states_t").collect()[0]["m"] == 5.0
    spark.createDataFrame([(None, 0)], "total long, n long").createOrReplaceTempView("states_e")
    assert spark.sql("SELECT mean_merge_test(total, n) AS m FROM states_e").collect()[0]["m"] is None


def test_map_rows_can_expand(spark):
    df = spark.createDataFrame([("a b",), ("c",)], "s string")

    def split_rows(pdf):
        return pdf.assign(w=pdf["s"].str.split(" ")).explode("w")[["w"]]

    got = sorted(r["w"] for r in map_rows(df, split_rows, "w string").collect())
    assert got == ["a", "b", "c"]


def test_row_function_for_sql(spark):
    def pairs(text):
        for i, piece in enumerate((text or "").split(",")):
            if piece:
                yield i, piece

    register_row_function(spark, "pieces_test", pairs, "pos int, piece string")
    spark.createDataFrame([(1, "a,,b"), (2, None)], "id int, v string").createOrReplaceTempView("rows_t")
    got = spark.sql("SELECT r.id, p.pos, p.piece FROM rows_t r, LATERAL pieces_test(r.v) p").collect()
    assert sorted(tuple(x) for x in got) == [(1, 0, "a"), (1, 2, "b")]
