"""Checks of a finished load over all delivered tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.audit import load_audit
from quarry.plans.common import output_path
from quarry.session import load

TABLES = ["order_items", "storm_readings", "storm_deliveries", "stations", "gauge_readings", "exchange_rates",
          "text_lines", "feedback_lines", "employees", "salaries", "skills", "kv_records", "topic_lines"]


def table_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered table: rows, distinct rows and missing values, in one report."""
    return load_audit({name: load(spark, root, name) for name in TABLES})


TABLE_LOAD_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS n_distinct_rows,
       (SELECT CAST(SUM(n) AS BIGINT) FROM (UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM {name})
                                            ON COLUMNS(*) INTO NAME field VALUE n)) AS n_nulls
""" for name in TABLES)


#: Each column, with the table and column that its values must be listed in.
REFERENCES = [("salaries", "emp_id", "employees", "emp_id"), ("employees", "manager_id", "employees", "emp_id"),
              ("storm_readings", "station_id", "stations", "station_id"),
              ("storm_deliveries", "station_id", "stations", "station_id")]


def broken_references(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Values that refer to nothing, and the number of rows with each.

    The rows themselves are written apart, unchanged and with their repeats, as Parquet: one folder
    ``<table>.<column>`` per reference under ``out_path``. A NULL refers to nothing on purpose and is not broken.
    """
    out_path = out_path or output_path(spark, "broken_references")
    counts = []
    for table, column, listed_in, key in REFERENCES:
        rows = load(spark, root, table)
        listed = load(spark, root, listed_in).select(F.col(key).alias("__listed"))
        path = f"{out_path}/{table}.{column}"
        (rows.where(F.col(column).isNotNull()).join(listed, F.col(column) == F.col("__listed"), "left_anti")
         .write.parquet(path))
        broken = spark.read.schema(rows.schema).parquet(path)
        counts.append(broken.groupBy(F.lit(f"{table}.{column}").alias("reference"),
                                     F.col(column).cast("string").alias("missing_id")).agg(F.count("*").alias("n_rows")))
    return reduce(DataFrame.union, counts)


BROKEN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{table}.{column}' AS reference, CAST({column} AS VARCHAR) AS missing_id, COUNT(*) AS n_rows
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {listed_in}) GROUP BY {column}
""" for table, column, listed_in, key in REFERENCES)
