"""Sinks and catalog tables: read back what was written; file counts, codecs and folders."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from quarry.session import scratch_path
from quarry.sources import catalog, files


def test_multichar_delimited_keeps_padding(spark):
    path = scratch_path(spark, "storms")
    lines = ["1    N     8    x", "2     SW    10    y ", "3        7    "]
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.text(path)
    schema = files.schema_of(("id", files.LongType()), ("dir", files.StringType()),
                             ("speed", files.IntegerType()), ("tag", files.StringType()))
    got = sorted(tuple(r) for r in files.scan_multichar_delimited(spark, path, schema).collect())
    assert got == [(1, "N ", 8, "x"), (2, " SW", 10, "y "), (3, None, 7, None)]


def test_delimited_typed_fails_on_bad_number(spark):
    path = scratch_path(spark, "badcsv")
    spark.createDataFrame([("1,2",), ("x,3",)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception):
        files.scan_delimited_typed(spark, path, "a int, b int").collect()


def test_text_table_create_twice_and_append(spark):
    name = "kv_text_test_" + os.path.basename(scratch_path(spark, "t")).replace("-", "_")
    path = scratch_path(spark, "kvfile")
    spark.createDataFrame([("1\u0001val_1",), ("\u0001no key",), ('3\u0001"quoted, with comma',)],
                          "value string").coalesce(1).write.text(path)
    for run in (1, 2):
        catalog.table_create_text(spark, name, "key int, value string")
        catalog.table_load_append(spark, name, path)
        assert spark.sql(f"SELECT COUNT(*) AS n FROM {name}").collect()[0]["n"] == 3 * run
    rows = sorted(spark.table(name).collect(), key=lambda r: (r["key"] is None, r["key"]))
    assert (rows[0]["key"], rows[0]["value"]) == (1, "val_1") and rows[-1]["key"] is None
    assert ('3', '"quoted, with comma') in {(str(r["key"]), r["value"]) for r in rows}


def test_columnar_create_fails_when_present_and_save_replaces(spark):
    suffix = os.path.basename(scratch_path(spark, "c")).replace("-", "_")
    catalog.table_create_columnar(spark, f"p_{suffix}", "key int, value string", "parquet")
    catalog.table_create_columnar(spark, f"o_{suffix}", "key int, value string", "orc")
    with pytest.raises(Exception):
        catalog.table_create_columnar(spark, f"p_{suffix}", "key int, value string", "parquet")
    df = spark.createDataFrame([(1, "a"), (1, "a")], "key int, value string")
    catalog.table_save_overwrite(df, f"m_{suffix}")
    assert catalog.table_save_overwrite(df, f"m_{suffix}").count() == 2


def test_global_view_from_new_session(spark):
    name = catalog.view_global_temp(spark.range(5), "g_" + os.path.basename(scratch_path(spark, "g")).replace("-", "_"))
    assert spark.newSession().table(name).count() == 5


def test_records_range_inclusive(spark):
    df = catalog.source_records_range(spark, 1, 100)
    assert df.count() == 100
    assert df.where("key = 100").collect()[0]["value"] == "val_100"


def test_text_glob_relative_names(spark):
    root = scratch_path(spark, "glob")
    for rel, body in [("a/x.txt", "l1\n\n"), ("b/c/y.txt", "\tz \n"), ("s p/a+b%20.txt", "q\n")]:
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as handle:
            handle.write(body)
    got = sorted(tuple(r) for r in files.scan_text_glob(spark, root).collect())
    assert got == [("a/x.txt", ""), ("a/x.txt", "l1"), ("b/c/y.txt", "\tz "),
                   ("s p/a+b%20.txt", "q")]
