"""Laws that hold whatever the data layout: partition counts, routing totals, range splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators import aggregates as agg
from quarry.plans import feedback
from quarry.session import load, scratch_path, session_conf
from quarry.sources import files
from quarry.sources.jdbc import range_predicates
from tests.conftest import as_multiset


def _runs(spark, build, parts):
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(parts),
                              "spark.sql.adaptive.enabled": "false"}):
        return as_multiset(build().collect())


def test_valid_plus_invalid_equals_input(spark, sf001):
    out = scratch_path(spark, "routing")
    routed = feedback.feedback_date_routing(spark, sf001, out_path=out)
    total = load(spark, sf001, "feedback_lines").count()
    valid = spark.read.parquet(out + "/is_valid=true").count()
    invalid = spark.read.parquet(out + "/is_valid=false").count()
    assert valid + invalid == total == routed.count()
    assert valid > 0 and invalid > 0


def test_concat_and_fold_agree(spark):
    rows = [(3, "b", 2), (3, "a", 1), (4, "cc", 5), (3, "d", 9)]
    df = spark.createDataFrame(rows, "k int, v string, o int")
    concat = {r["key"]: r["text"] for r in agg.concat_by_key(df, "k", "v", "o").collect()}
    folded = {r["key"]: r["result"] for r in
              agg.fold_by_key(df, "k", "v", F.lit(""), lambda a, x: F.concat(a, x), "o").collect()}
    assert concat == folded == {3: "abd", 4: "cc"}


def test_count_rows_and_counts_by_value(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    assert agg.count_rows(df).collect()[0]["n"] == 4
    got = {r["v"]: r["n"] for r in agg.count_by_value(df).collect()}
    assert got == {1: 2, 2: 1, None: 1}


def test_scan_text_lines_keeps_every_line(spark):
    path = scratch_path(spark, "lines")
    spark.createDataFrame([("a",), ("",), ("\tb ",)], "value string").coalesce(1).write.text(path)
    assert sorted(r["value"] for r in files.scan_text_lines(spark, path).collect()) == ["", "\tb ", "a"]


def test_jdbc_range_predicates_cover_each_row_once(spark):
    numbers = spark.createDataFrame([(k,) for k in (-3, 0, 5, 9, 10, 11, 400, None)], "k long")
    names = spark.createDataFrame([(k,) for k in ("", "E1", "E5", "Eabc", "O'Hara", "x", None)], "k string")
    for rows, bounds in ((numbers, [0, 10, 20]), (names, ["E5", "O'Hara"]), (numbers, [7]), (names, [])):
        found = [r["k"] for clause in range_predicates("k", bounds) for r in rows.where(clause).collect()]
        assert sorted(found, key=repr) == sorted((r["k"] for r in rows.collect()), key=repr)
