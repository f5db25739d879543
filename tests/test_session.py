"""Session helpers: shared folder, scoped settings, table paths."""

from __future__ import annotations

import os

from quarry.session import scratch_path, session_conf, shared_root, table_path


def test_shared_root_is_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root.rstrip("/").endswith("checkpoints")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_scratch_paths_are_fresh_and_under_the_root(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and not os.path.exists(a)
    assert a.startswith(shared_root(spark).replace("file:", "").rstrip("/"))


def test_session_conf_restores_previous_values(spark):
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    with session_conf(spark, {key: "12345", "spark.sql.caseSensitive": "true"}):
        assert spark.conf.get(key) == "12345"
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_table_path():
    assert table_path("/data/", "orders") == "/data/orders.parquet"
