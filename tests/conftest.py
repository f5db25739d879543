"""Shared fixtures: one local session for the whole run and the test-data folder."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    session = build_session(
        "quarry-tests", "local[4]", 8,
        {"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
         "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
         "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_over(folder: str):
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys, when present."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return folder


def norm(value):
    """A comparable, hashable form of a result value (floats rounded, nested values flattened)."""
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (2, int(value))
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, round(value, 6) if abs(value) < 1e9 else float(f"{value:.12g}"))
    if isinstance(value, int):
        return (1, float(value))
    if isinstance(value, dict):
        return (3, tuple(sorted((k, norm(v)) for k, v in value.items())))
    if isinstance(value, (datetime.date, datetime.datetime)):
        return (5, value.isoformat())
    if isinstance(value, (list, tuple)):
        return (4, tuple(norm(v) for v in value))
    return (6, str(value))


def as_multiset(rows) -> list:
    return sorted(norm(tuple(r)) for r in rows)
