"""Helpers shared by the named jobs: output places and unique names."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quarry.session import run_token, scratch_path


def output_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's shared folder."""
    return scratch_path(spark, job)


def unique_table(base: str) -> str:
    """A catalog table name for one run: ``base`` plus a random suffix."""
    return f"{base}_{run_token()}"
